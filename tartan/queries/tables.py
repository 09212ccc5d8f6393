"""Input tables for the built-in queries. Each is a Parquet file or directory with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from tartan.models import BlockModel, UnitMap
from tartan.operators.sparse import SparseLog
from tartan.sources.feed import FEED_SCHEMA
from tartan.sources.model_store import (
    get_map_by_name,
    get_model_by_name,
    collect_models,
)

# Expected feature counts of `observations` (including its change feed and CSV files), `wide_rows` and `labeled_lines`.
WIDTH, WIDE_WIDTH, LABELED_WIDTH = 40, 1000, 8
# Train/test split: observations matching this predicate are used for training; the rest are held out for testing.
EARLY_ROW_FILTER = "measured_at < TIMESTAMP_NTZ '2025-03-24 00:00:00'"

LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, raw_text string"
SCHEMAS = {
    "observations": "row_id bigint, source_id bigint, measured_at timestamp_ntz, features array<double>, cls int",
    "row_arrivals": FEED_SCHEMA,
    "csv_lines": LINES_SCHEMA,
    "labeled_lines": LINES_SCHEMA,
    "typed_rows": (
        "row_id bigint, x1 double, x2 double, x3 float, x4 smallint, x5 int, x6 bigint, x7 decimal(9,3), x8 string"
    ),
    "wide_rows": "row_id bigint, features array<double>",
    "cell_entries": "row_id bigint, col_id bigint, amount double",
    "sparse_columns": "col_id bigint, col_index int, col_name string",
    "block_models": "model_name string, col_clusters array<int>, prototypes array<array<double>>",
    "map_units": "unit_id bigint, map_name string, grid_row int, grid_col int, point array<double>",
    "fit_requests": (
        "request_name string, model_name string, kernel string, step_order string, iterations int,"
        " t_max double, t_min double"
    ),
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "part": "p_partkey bigint, p_brand string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `observations`, the main dense matrix."""
    return read_table(spark, data_dir, "observations")


def read_usage_log(spark: SparkSession, data_dir: str) -> SparseLog:
    """Read the sparse matrix of usage amounts."""
    return SparseLog(
        read_table(spark, data_dir, "cell_entries"),
        read_table(spark, data_dir, "sparse_columns"),
    )


def load_catalog_model(
    spark: SparkSession, data_dir: str, name: str, width: int = WIDTH
) -> BlockModel:
    """Load a block model from the catalog, raising if its width is not `width`."""
    return get_model_by_name(
        read_table(spark, data_dir, "block_models"), name
    ).require_width(width)


def load_catalog_models(
    spark: SparkSession, data_dir: str, width: int = WIDTH
) -> dict[str, BlockModel]:
    """Load all block models of the given width from the catalog."""
    return collect_models(
        read_table(spark, data_dir, "block_models").filter(
            f"size(col_clusters) = {width:d}"
        )
    )


def load_catalog_map(
    spark: SparkSession, data_dir: str, name: str, width: int = WIDTH
) -> UnitMap:
    """Load a unit map from the catalog, raising if its width is not `width`."""
    return get_map_by_name(
        read_table(spark, data_dir, "map_units"), name
    ).require_width(width)
