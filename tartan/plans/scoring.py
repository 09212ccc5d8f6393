"""Jobs that write a table to `output`/table, alongside a `report.json` with counts of used and excluded input rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tartan.functions.batches import TIE_TOLERANCE
from tartan.functions.vectors import is_complete
from tartan.models import BlockModel, UnitIndex, UnitMap
from tartan.operators.assignment import (
    assign_units,
    assign_units_by_index,
    assign_rows_with_second_best,
    score_rows,
)
from tartan.operators.matrix import RowFilterCounter
from tartan.operators.ordering import slot_ids_to_positions, reorganize_with_slot_ids
from tartan.operators.sparse import SparseLog
from tartan.sources.model_store import load_model
from tartan.storage import write_json, write_table

log = logging.getLogger(__name__)


def _filter_and_count_rows(
    df: DataFrame, width: int
) -> tuple[DataFrame, RowFilterCounter]:
    counter = RowFilterCounter()
    return counter.keep(df, is_complete(F.col("features"), width)), counter


def _report_row_counts(
    spark: SparkSession, counts: dict[str, int], output: str
) -> None:
    write_json(spark, f"{output}/report.json", counts)
    log.info(
        "%s: %d input rows were used and %d left out",
        output,
        counts["n_used"],
        counts["n_left_out"],
    )


def _write_result_with_counts(
    result_df: DataFrame, counter: RowFilterCounter, output: str
) -> DataFrame:
    stored_df = write_table(result_df, f"{output}/table")
    _report_row_counts(result_df.sparkSession, counter.counts(), output)
    return stored_df


def store_assignments(
    df: DataFrame, width: int, model: BlockModel, output: str, tolerance: float = 0.0
) -> DataFrame:
    """Write each complete row's best and second-best row cluster, with their distances."""
    valid_df, counter = _filter_and_count_rows(df, width)
    assigned_df = assign_rows_with_second_best(
        valid_df, model.require_width(width), tolerance
    )
    columns = "row_id", "row_cluster", "sq_dist", "second_cluster", "second_sq_dist"
    return _write_result_with_counts(assigned_df.select(*columns), counter, output)


def store_unit_assignments(
    df: DataFrame, width: int, model: UnitMap | UnitIndex, output: str
) -> DataFrame:
    """Write each complete row's nearest unit (approximate when using an index), with its grid position and distance."""
    valid_df, counter = _filter_and_count_rows(df, width)
    assign = assign_units_by_index if isinstance(model, UnitIndex) else assign_units
    assigned_df = assign(valid_df, model.require_width(width))
    return _write_result_with_counts(
        assigned_df.select("row_id", "unit_id", "grid_row", "grid_col", "sq_dist"),
        counter,
        output,
    )


def store_message_scores(
    messages_df: DataFrame, width: int, model_folder: str, output: str
) -> DataFrame:
    """Write deduplicated scores for messages with complete rows, using a saved model. Ties break as in training."""
    model = load_model(messages_df.sparkSession, model_folder).require_width(width)
    scored_df = score_rows(messages_df.filter("NOT withdrawn"), model, TIE_TOLERANCE)
    counter = RowFilterCounter()
    deduplicated_df = scored_df.select(
        "arrival_id", "row_id", "row_cluster", "sq_dist"
    ).dropDuplicates(["arrival_id"])
    return _write_result_with_counts(
        counter.keep(deduplicated_df, F.col("row_cluster").isNotNull()), counter, output
    )


def store_reorganized(
    df: DataFrame,
    width: int,
    model: BlockModel,
    output: str,
    truncate: bool = False,
    tolerance: float = 0.0,
) -> DataFrame:
    """Write the complete rows with both axes reordered, truncated to integers if `truncate` is set.

    The sorted rows are written once, directly to the table, and file name order matches row order. Returns the same
    result as `read_reorganized`.
    """
    # The sort samples its input in a separate pass, so an upstream counter would double-count rows.
    sorted_df = reorganize_with_slot_ids(
        df, model.require_width(width), tolerance, truncate
    )
    ordered = slot_ids_to_positions(
        write_table(sorted_df, f"{output}/table"), "row_cluster"
    )
    _report_row_counts(
        df.sparkSession,
        {"n_used": ordered.n_rows, "n_left_out": df.count() - ordered.n_rows},
        output,
    )
    return ordered.rows


def read_reorganized(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `store_reorganized`: row_id, row_cluster, features, row_pos and cluster_pos."""
    return slot_ids_to_positions(
        spark.read.parquet(f"{output}/table"), "row_cluster"
    ).rows


def store_sparse_rows(sparse_log: SparseLog, output: str) -> DataFrame:
    """Write the log aggregated into sparse rows, the input format of training and `dense_features`."""
    counter = RowFilterCounter()
    return _write_result_with_counts(sparse_log.rows(counter), counter, output)
