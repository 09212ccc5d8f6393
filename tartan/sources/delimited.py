"""Parsers for delimited numeric text. Malformed lines never fail a job; they are tagged with a `reason` for quarantine."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tartan.errors import TooFewRows
from tartan.frames import ObservedDataFrame
from tartan.functions.numbers import parse_numbers, truncate
from tartan.functions.vectors import all_finite
from tartan.sources.lines import LineSource, parsed_lines, read_raw_lines
from tartan.storage import checkpoint, write_table

log = logging.getLogger(__name__)

REJECTION_REASONS = ("blank", "wrong_width", "bad_number")
SEMICOLONS_OR_SPACES = r"[;\s]+"
NON_HEADER_FILTER = "line_no <> 1"


def _parse_fields(
    lines: DataFrame, has_valid_width: Column, has_class: bool, is_well_formed: Column
) -> DataFrame:
    """Add `reason`, `features` and `cls` to lines already split into `fields`. Only rejected lines retain `raw_text`."""
    numbers = F.col("numbers")
    is_valid = F.col("reason").isNull()
    reason = (
        F.when(F.expr(r"trim(BOTH ' \t' FROM raw_text) = ''"), "blank")
        .when(~has_valid_width, "wrong_width")
        .when(~(is_well_formed & all_finite(numbers)), "bad_number")
    )
    return (
        lines.withColumn(
            "numbers", F.when(has_valid_width, parse_numbers(F.col("fields")))
        )
        .withColumn("reason", reason)
        .withColumns(
            {
                "features": F.when(
                    is_valid,
                    (
                        F.expr("slice(numbers, 1, size(numbers) - 1)")
                        if has_class
                        else numbers
                    ),
                ),
                "cls": F.when(
                    is_valid & F.lit(has_class),
                    truncate(F.expr("try_element_at(numbers, -1)")),
                ),
                "raw_text": F.when(~is_valid, F.col("raw_text")),
            }
        )
        .drop("fields", "numbers")
    )


def parse_csv(
    lines: DataFrame, width: int, has_class: bool = True, has_header: bool = True
) -> DataFrame:
    """Parse CSV lines of `width` numbers and an optional class label, skipping each file's first line if `has_header`.

    Whitespace around numbers and trailing empty fields are ignored. Quoting is not supported.
    """
    data_df = lines.filter(NON_HEADER_FILTER) if has_header else lines
    fields_df = data_df.withColumn(
        "fields", F.expr("split(trim(TRAILING ',' FROM raw_text), ',')")
    )
    return _parse_fields(
        fields_df, F.size("fields") == width + has_class, has_class, F.lit(True)
    )


def parse_labeled(
    lines: DataFrame, separator: str = SEMICOLONS_OR_SPACES, width: int | None = None
) -> DataFrame:
    """Parse headerless lines of numbers delimited by the `separator` regex, truncating the last to get the class label.

    If `width` is omitted, lines may differ in length. Empty fields are allowed only at the end of a line.
    """
    tokens_df = lines.withColumn("pieces", F.split("raw_text", separator))
    fields_df = tokens_df.withColumn("fields", F.array_remove("pieces", ""))
    has_valid_width = (
        F.size("fields") >= 2 if width is None else F.size("fields") == width + 1
    )
    is_well_formed = F.expr("NOT array_position(pieces, '') BETWEEN 1 AND size(fields)")
    return _parse_fields(fields_df, has_valid_width, True, is_well_formed).drop(
        "pieces"
    )


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed lines, with `features` and `cls`."""
    return parsed_df.filter("reason IS NULL").drop("reason", "raw_text")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with `raw_text` and `reason`."""
    return parsed_df.filter("reason IS NOT NULL").drop("features", "cls")


def quarantine(parsed_df: DataFrame, path: str) -> DataFrame:
    """Write the rejected lines to the quarantine table at `path` and return the valid lines."""
    rejected = ObservedDataFrame(get_rejected_lines(parsed_df), "count(*) AS n_lines")
    write_table(rejected.rows, path)
    log.info("%d lines were set aside in %s", rejected.values()["n_lines"], path)
    return get_valid_lines(parsed_df)


def common_width(
    spark: SparkSession,
    source: LineSource,
    separator: str = ",",
    has_class: bool = True,
) -> int:
    """Infer the most common width of valid lines, taking the smallest on ties. Declaring a width avoids this scan."""
    valid_df = get_valid_lines(parse_labeled(read_raw_lines(spark, source), separator))
    most_common = (
        valid_df.groupBy(F.size("features").alias("width"))
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    if most_common is None:
        raise TooFewRows("no line holds two or more numbers to take the width from")
    return most_common.width + (not has_class)


def validate_csv(
    spark: SparkSession, source: LineSource, width: int, has_class: bool = True
) -> DataFrame:
    """Count valid lines and rejections by reason for each file, including header-only files."""
    predicates = {
        "lines": "true",
        **{reason: f"reason = '{reason}'" for reason in REJECTION_REASONS},
        "valid": "reason IS NULL",
    }
    count_exprs = [
        F.expr(f"count_if({NON_HEADER_FILTER} AND {predicate}) AS n_{name}")
        for name, predicate in predicates.items()
    ]

    def validate_lines(lines: DataFrame) -> DataFrame:
        return parse_csv(lines, width, has_class, has_header=False).drop(
            "features", "cls", "raw_text"
        )

    if not isinstance(source, str):
        return validate_lines(source).groupBy("file_name").agg(*count_exprs)
    with parsed_lines(spark, source, validate_lines) as validated_df:
        return checkpoint(validated_df.groupBy("file_name").agg(*count_exprs))
