"""The change feed: messages that insert, update and delete matrix rows."""

from pyspark.sql import DataFrame, SparkSession

from tartan.sources.keyed_table import get_latest_versions

FEED_SCHEMA = (
    "arrival_id bigint, row_id bigint, source_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz,"
    " withdrawn boolean, features array<double>"
)
# Messages for the same row are ordered by these columns, and the latest takes precedence.
VERSION_COLUMNS = ("sent_at", "arrival_id")
VERSIONED_ID_SCHEMA = "row_id bigint, sent_at timestamp_ntz, arrival_id bigint"


def read_feed(
    spark: SparkSession, feed_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the change feed from a directory of Parquet files, oldest files first."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(feed_dir)
    )


def to_row_versions(feed_df: DataFrame) -> DataFrame:
    """Convert feed messages to row versions: `row_id`, the `VERSION_COLUMNS` and `features` (null for deletes)."""
    return feed_df.selectExpr(
        "row_id", *VERSION_COLUMNS, "IF(withdrawn, NULL, features) AS features"
    )


def to_initial_versions(matrix_df: DataFrame) -> DataFrame:
    """Convert a stored matrix to the `to_row_versions` schema, with null versions that sort before any message."""
    return matrix_df.selectExpr(
        "row_id",
        "CAST(NULL AS timestamp_ntz) AS sent_at",
        "bigint(NULL) AS arrival_id",
        "features",
    )


def apply_change_feed(matrix_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Apply each row's latest insert, update or delete to the matrix, returning `row_id` and `features`."""
    latest_df = get_latest_versions(
        feed_df.select("row_id", *VERSION_COLUMNS, "withdrawn", "features"),
        ["row_id"],
        VERSION_COLUMNS,
    )
    unchanged_df = matrix_df.select("row_id", "features").join(
        feed_df.select("row_id").distinct(), "row_id", "left_anti"
    )
    return unchanged_df.union(
        latest_df.filter("NOT withdrawn").select("row_id", "features")
    )
