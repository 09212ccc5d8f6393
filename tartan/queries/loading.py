"""Queries that load, validate and profile matrices from text and typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tartan.functions.numbers import truncate_all
from tartan.operators import matrix
from tartan.plans.csv_jobs import load_csv
from tartan.plans.labeled_jobs import load_labeled
from tartan.queries import sql
from tartan.queries.tables import WIDTH, read_observations, read_table
from tartan.sources.delimited import validate_csv
from tartan.storage import resolve_output_folder

VARIABLES = [f"x{i}" for i in range(1, 9)]


def csv_matrix_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV lines into a stored numeric matrix, dropping headers and class labels; quarantine invalid lines."""
    lines = read_table(spark, data_dir, "csv_lines")
    rows = load_csv(
        spark, lines, resolve_output_folder(spark, output, "csv-matrix"), width=WIDTH
    )
    return rows.selectExpr("row_id AS line_id", "file_name", "features")


CSV_MATRIX_SQL = sql.CSV_ROWS


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each CSV file's valid lines, and its invalid lines by rejection reason."""
    return validate_csv(spark, read_table(spark, data_dir, "csv_lines"), WIDTH)


CSV_FILE_VALIDATION_SQL = f"""
SELECT file_name,
    count(*) FILTER (outcome <> 'header') AS n_lines,
    count(*) FILTER (outcome = 'blank') AS n_blank,
    count(*) FILTER (outcome = 'width') AS n_wrong_width,
    count(*) FILTER (outcome = 'number') AS n_bad_number,
    count(*) FILTER (outcome = 'valid') AS n_valid
FROM (
    SELECT file_name, CASE
        WHEN line_no = 1 THEN 'header'
        WHEN trim(raw_text, ' ' || chr(9)) = '' THEN 'blank'
        WHEN len(features) <> 41 THEN 'width'
        WHEN list_count(features) <> 41 THEN 'number'
        ELSE 'valid' END AS outcome
    FROM ({sql.CSV_NUMBERS}))
GROUP BY file_name"""


def labeled_text_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the labeled lines into feature vectors with integer class labels; quarantine invalid lines."""
    lines = read_table(spark, data_dir, "labeled_lines")
    rows = load_labeled(
        spark, lines, resolve_output_folder(spark, output, "labeled-matrix")
    )
    return rows.select("line_id", "features", "cls")


LABELED_VECTORS_SQL = sql.LABELED_ROWS


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble eight mixed-type columns into a feature vector per row, or report the row's first invalid column."""
    assembled_df = matrix.assemble_features(
        read_table(spark, data_dir, "typed_rows"), VARIABLES
    )
    return assembled_df.select("row_id", "features", "first_bad")


ASSEMBLED_FEATURES_SQL = f"""
SELECT row_id, CASE WHEN bad IS NULL THEN cells END AS features, 'x' || bad AS first_bad
FROM (
    SELECT row_id,
        [x1, x2, x3::DOUBLE, x4::DOUBLE, x5::DOUBLE, x6::DOUBLE, x7::DOUBLE, {sql.parse_decimal("x8")}] AS cells,
        list_position(list_transform(cells, lambda v: coalesce(isfinite(v), false)), false) AS bad
    FROM typed_rows)"""


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both stored dense matrices: row count, width, value range and invalid row counts by reason."""
    narrow_profile_df, wide_profile_df = (
        matrix.profile_matrix(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("matrix_name"), "*"
        )
        for name in ("observations", "wide_rows")
    )
    return narrow_profile_df.unionByName(wide_profile_df)


MATRIX_SHAPE_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS matrix_name, count(*) AS n_rows,
    arg_min(width, row_id) AS first_width, max(common) AS common_width,
    count(*) FILTER (width IS NULL) AS n_null,
    count(*) FILTER (width <> common) AS n_ragged,
    count(*) FILTER (width = common AND n_finite < width) AS n_non_finite,
    count(*) FILTER (width = common AND n_finite = width) AS n_valid,
    min(list_min(features)) FILTER (width = common AND n_finite = width) AS min_value,
    max(list_max(features)) FILTER (width = common AND n_finite = width) AS max_value
FROM (
    SELECT *, len(features)::INT AS width, len(list_filter(features, lambda v: isfinite(v))) AS n_finite,
        (SELECT len(features)::INT FROM {name} WHERE features IS NOT NULL
         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS common
    FROM {name})""" for name in ("observations", "wide_rows"))


def matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the complete observations into one row per cell."""
    return matrix.explode_to_cells(
        matrix.filter_complete_rows(read_observations(spark, data_dir), WIDTH), "row_id"
    )


MATRIX_CELLS_SQL = f"""
SELECT row_id, unnest(range(40))::INT AS col_index, unnest(features) AS cell_value FROM ({sql.OBSERVATIONS})"""


def truncate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the features of all observations, including invalid ones, to 32-bit integers."""
    return read_observations(spark, data_dir).select(
        "row_id", truncate_all(F.col("features")).alias("whole_values")
    )


WHOLE_VALUES_SQL = f"""
SELECT row_id, list_transform(features, lambda v: {sql.truncate_to_int("v")}) AS whole_values FROM observations"""
