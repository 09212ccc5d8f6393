"""Jobs that read labelled text files and export each row's map unit assignment as JSON lines.

`source` is a file, folder or glob of headerless text files, or a table of their lines. Under `output`,
a job writes `quarantine` (rejected lines with reasons), `matrix` or `assignments`, and, if it trains, `map`.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tartan.functions.batches import TIE_TOLERANCE
from tartan.models import UnitMap
from tartan.operators.assignment import assign_units
from tartan.sources.delimited import SEMICOLONS_OR_SPACES, parse_labeled, quarantine
from tartan.sources.lines import LineSource, parsed_lines
from tartan.sources.model_store import save_model
from tartan.sources.sinks import write_assignment_json
from tartan.storage import checkpoint, write_table
from tartan.training.maps import CONVERGENCE_SCHEDULE, MapFit, fit_map
from tartan.training.settings import DEFAULT_SEED, Schedule
from tartan.training.starts import random_map


@contextmanager
def _open_labeled_rows(
    spark: SparkSession,
    source: LineSource,
    output: str,
    separator: str,
    width: int | None,
) -> Iterator[DataFrame]:
    with parsed_lines(
        spark, source, lambda df: parse_labeled(df, separator, width)
    ) as parsed_df:
        yield quarantine(parsed_df, f"{output}/quarantine")


def _export_assignments(
    df: DataFrame, unit_map: UnitMap, output: str, tolerance: float
) -> DataFrame:
    # The export has no line ids, so checkpoint the returned rows to make them outlive the parsed lines' cache.
    assigned_df = checkpoint(
        assign_units(df, unit_map, tolerance).select(
            "line_id", "features", "cls", "unit_id"
        )
    )
    write_assignment_json(assigned_df, unit_map.width, f"{output}/assignments")
    return assigned_df


def load_labeled(
    spark: SparkSession,
    source: LineSource,
    output: str,
    separator: str = SEMICOLONS_OR_SPACES,
) -> DataFrame:
    """Write the valid lines, of any width, as a table (line_id, file_name, line_no, features, cls), and return it."""
    with _open_labeled_rows(spark, source, output, separator, None) as valid_df:
        return write_table(valid_df, f"{output}/matrix")


def export_labeled(
    spark: SparkSession,
    source: LineSource,
    output: str,
    unit_map: UnitMap,
    separator: str = SEMICOLONS_OR_SPACES,
) -> DataFrame:
    """Export every line matching the map's width with its nearest unit. Returns (line_id, features, cls, unit_id)."""
    with _open_labeled_rows(
        spark, source, output, separator, unit_map.width
    ) as valid_df:
        return _export_assignments(valid_df, unit_map, output, 0.0)


def train_and_export_labeled(
    spark: SparkSession,
    source: LineSource,
    output: str,
    start: UnitMap | tuple[int, int],
    *,
    width: int,
    schedule: Schedule = CONVERGENCE_SCHEDULE,
    separator: str = SEMICOLONS_OR_SPACES,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, MapFit]:
    """Train a self-organizing map from an initial map, or a random one of a given grid size, and export assignments."""
    if isinstance(start, UnitMap):
        start.require_width(width)
    with _open_labeled_rows(spark, source, output, separator, width) as valid_df:
        if not isinstance(start, UnitMap):
            start = random_map(
                valid_df.withColumnRenamed("line_id", "row_id"), width, *start, seed
            )
        fit = fit_map(valid_df, start, schedule, from_cache=True)
        save_model(spark, f"{output}/map", fit.model, fit.report())
        return _export_assignments(valid_df, fit.model, output, TIE_TOLERANCE), fit
