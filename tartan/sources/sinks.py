"""Text export writers and readers. Exports are written in parallel and replace previous output only on success."""

from pyspark.sql import DataFrame, SparkSession

from tartan.operators.ordering import OrderedRows, with_positions
from tartan.sources.delimited import parse_csv
from tartan.sources.lines import parsed_lines
from tartan.storage import published


def write_ordered_csv(lines: OrderedRows, path: str) -> None:
    """Write `out_line` without a header. Reading the files in name order yields the lines in `row_pos` order."""
    with published(lines.rows.sparkSession, path) as staging_path:
        lines.rows.select("out_line").write.text(staging_path)


def read_ordered_csv(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read `write_ordered_csv` output as `row_pos` (derived from file and line order) and `features`."""
    with parsed_lines(
        spark,
        path,
        lambda lines: parse_csv(lines, width, has_class=False, has_header=False),
    ) as df:
        return with_positions(df.select("line_id", "features"), "line_id").rows.select(
            "row_pos", "features"
        )


def build_attribute_exprs(width: int) -> list[str]:
    """Build SQL expressions that expand `features` into columns attr0, attr1 and so on."""
    return [f"features[{col_index}] AS attr{col_index}" for col_index in range(width)]


def write_assignment_json(df: DataFrame, width: int, path: str) -> None:
    """Write rows assigned to map units as JSON Lines: attributes, `cls` as a string, and `unit_id` as `clusterId`."""
    records = df.selectExpr(
        *build_attribute_exprs(width),
        "CAST(cls AS string) AS cls",
        "unit_id AS clusterId",
    )
    with published(df.sparkSession, path) as staging_path:
        records.write.json(staging_path, ignoreNullFields=False)


def read_assignment_json(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read `write_assignment_json` output as `features`, `cls` and `unit_id`."""
    attr_cols = [f"attr{col_index}" for col_index in range(width)]
    schema = ", ".join(
        [*(f"{name} double" for name in attr_cols), "cls string", "clusterId bigint"]
    )
    records = spark.read.json(path, schema, mode="FAILFAST")
    return records.selectExpr(
        f"array({', '.join(attr_cols)}) AS features",
        "int(cls) AS cls",
        "clusterId AS unit_id",
    )
