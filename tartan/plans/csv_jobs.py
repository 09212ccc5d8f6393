"""Jobs that load CSV files into a matrix table, or reorder the matrix so that its blocks are contiguous.

`source` is a file, folder or glob of CSV files with one header each, or a table of their lines. Under
`output`, a job writes `quarantine` (rejected lines with reasons), `matrix` (its result) and, if it trains,
`model`. A rerun overwrites only those three.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tartan.functions.batches import TIE_TOLERANCE
from tartan.models import BlockModel
from tartan.operators.ordering import reorganize_lines
from tartan.sources.delimited import NON_HEADER_FILTER, parse_csv, quarantine
from tartan.sources.lines import LineSource, parsed_lines
from tartan.sources.model_store import save_model
from tartan.sources.sinks import write_ordered_csv
from tartan.storage import write_table
from tartan.training.coclustering import BlockFit, fit_blocks
from tartan.training.settings import DEFAULT_SEED, TOPOLOGICAL_SETTINGS, FitSettings
from tartan.training.starts import random_model


@contextmanager
def _open_csv_rows(
    spark: SparkSession, source: LineSource, output: str, width: int, has_class: bool
) -> Iterator[DataFrame]:
    with parsed_lines(
        spark, source, lambda df: parse_csv(df, width, has_class, has_header=False)
    ) as parsed_df:
        yield quarantine(
            parsed_df.filter(NON_HEADER_FILTER), f"{output}/quarantine"
        ).withColumnRenamed("line_id", "row_id")


def _write_reorganized(
    df: DataFrame, model: BlockModel, output: str, truncate: bool, tolerance: float
) -> DataFrame:
    ordered_lines = reorganize_lines(df, model, truncate, tolerance)
    write_ordered_csv(ordered_lines, f"{output}/matrix")
    return ordered_lines.rows.selectExpr(
        "row_id AS line_id", "row_cluster", "row_pos", "out_line"
    )


def load_csv(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    width: int,
    has_class: bool = True,
) -> DataFrame:
    """Write the valid lines as a Parquet matrix (row_id, file_name, line_no, features, cls), and return it."""
    with _open_csv_rows(spark, source, output, width, has_class) as valid_df:
        return write_table(valid_df, f"{output}/matrix")


def cocluster_csv(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    width: int,
    n_row_clusters: int = 10,
    n_col_clusters: int = 10,
    settings: FitSettings = TOPOLOGICAL_SETTINGS,
    start: BlockModel | None = None,
    seed: int = DEFAULT_SEED,
    has_class: bool = True,
    truncate: bool = True,
) -> tuple[DataFrame, BlockFit]:
    """Train on the CSV files and write the reordered matrix, truncated to integers unless `truncate` is False.

    If no `start` model is supplied, one is initialised randomly with the given cluster counts. Returns the
    written lines (line_id, row_cluster, row_pos, out_line) and the fit.
    """
    if start:
        start.require_width(width)
    with _open_csv_rows(spark, source, output, width, has_class) as valid_df:
        start = start or random_model(
            valid_df, width, n_row_clusters, n_col_clusters, seed
        )
        fit = fit_blocks(valid_df, start, settings, from_cache=True)
        save_model(spark, f"{output}/model", fit.model, fit.report())
        return (
            _write_reorganized(valid_df, fit.model, output, truncate, TIE_TOLERANCE),
            fit,
        )


def apply_model_to_csv(
    spark: SparkSession,
    source: LineSource,
    output: str,
    model: BlockModel,
    *,
    width: int,
    has_class: bool = True,
    truncate: bool = True,
    tolerance: float = 0.0,
) -> DataFrame:
    """Reorder the CSV data with a saved model, write it, and return the written lines."""
    model.require_width(width)
    with _open_csv_rows(spark, source, output, width, has_class) as valid_df:
        return _write_reorganized(valid_df, model, output, truncate, tolerance)
