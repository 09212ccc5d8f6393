"""Streaming ingestion of new CSV files from a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tartan.models import BlockModel
from tartan.operators.assignment import score_rows
from tartan.sources.delimited import (
    NON_HEADER_FILTER,
    get_valid_lines,
    parse_csv,
    get_rejected_lines,
)
from tartan.sources.keyed_table import NumberedTableStore
from tartan.sources.lines import numbered_lines, with_file_metadata
from tartan.streaming.base import StreamJob


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from new files in `folder`, recursively. Files must be moved in atomically, not written in place."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return with_file_metadata(
        spark.readStream.options(recursiveFileLookup=True, **rate_limit_options).text(
            folder
        )
    )


class CsvFolderCounts(StreamJob):
    """Assigns the rows of each new CSV file to clusters, and appends the file's cluster counts and rejected lines.

    A gzip or zstd file must be decompressed by a single task. With `compressed` set, that task only numbers the lines,
    which are then repartitioned so that parsing and assignment use every core. The setting does not affect results.
    """

    COUNTS_SCHEMA = "file_path string, file_name string, row_cluster int, n_rows bigint, squared_error double"
    QUARANTINE_SCHEMA = "file_path string, file_name string, line_no bigint, raw_text string, reason string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: BlockModel,
        has_class: bool = True,
        compressed: bool = False,
    ):
        super().__init__(spark, folder, model)
        self._has_class = has_class
        self._compressed = compressed
        self._counts = NumberedTableStore(spark, f"{folder}/counts", self.COUNTS_SCHEMA)
        self._quarantine = NumberedTableStore(
            spark, f"{folder}/quarantine", self.QUARANTINE_SCHEMA
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._count_files)

    def counts(self) -> DataFrame:
        """Return `n_rows` and `squared_error` per file and row cluster."""
        return self._counts.read(*self._counts.numbers())

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source file, `line_no` and `reason`."""
        return self._quarantine.read(*self._quarantine.numbers())

    def _parse(self, lines: DataFrame) -> DataFrame:
        return parse_csv(lines, self.model.width, self._has_class, has_header=False)

    def _count_files(self, lines: DataFrame, batch_no: int) -> None:
        regular_df, unsplittable_df = (
            (lines.limit(0), lines) if self._compressed else (lines, None)
        )
        with numbered_lines(regular_df, self._parse, unsplittable_df) as parsed_df:
            data_lines = parsed_df.filter(NON_HEADER_FILTER)
            self._quarantine.write(batch_no, get_rejected_lines(data_lines))
            counts = (
                score_rows(get_valid_lines(data_lines), self.model)
                .groupBy("file_path", "file_name", "row_cluster")
                .agg(
                    F.expr("count(*) AS n_rows"),
                    F.expr("sum(sq_dist) AS squared_error"),
                )
            )
            self._counts.write(batch_no, counts)
