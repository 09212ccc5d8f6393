"""Train one block model per group of rows, for any number of groups of any size.

A group that fits in a task is shuffled to one and trained locally, so millions of small groups cost a
single shuffle. Larger groups stay distributed and are trained in waves: batches of groups that share
each pass over the data.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tartan.frames import broadcast_if_small, dataframe_from_rows
from tartan.functions.batches import DenseRows
from tartan.models import BlockModel
from tartan.operators.matrix import filter_complete_rows
from tartan.operators.ordering import with_positions
from tartan.sources.keyed_table import NumberedTableStore
from tartan.storage import stage, new_work_folder
from tartan.training.coclustering import BlockFit, train_together
from tartan.training.passes import InMemoryMatrix, cached_matrix, tagged_run
from tartan.training.settings import DOUBLE_KMEANS_SETTINGS, FitSettings

MAX_TASK_CELLS = 4_000_000
MAX_WAVE_VALUES = 250_000
MODEL_SCHEMA = (
    "n_rows bigint, prototypes array<array<double>>, col_clusters array<int>,"
    " cluster_sizes array<bigint>, squared_error double"
)


def _fit_to_record(fit: BlockFit) -> tuple:
    totals, state = fit.totals, fit.model.to_dict()
    return (
        totals.n_rows,
        state["prototypes"],
        state["col_clusters"],
        totals.sizes.tolist(),
        totals.squared_error,
    )


def _fit_small_groups(
    df: DataFrame, group_col: str, start: BlockModel, settings: FitSettings
) -> DataFrame:
    schema = StructType([df.schema[group_col], *StructType.fromDDL(MODEL_SCHEMA)])
    to_table = partial(pa.table, schema=to_arrow_schema(schema))

    def fit_group(table: pa.Table) -> pa.Table:
        group_rows, _ = DenseRows.from_arrow(
            start.width, table["features"].combine_chunks()
        )
        with np.errstate(over="ignore", invalid="ignore"):
            [fit] = train_together(InMemoryMatrix(group_rows), [(start, settings)])
        return to_table(
            [table[group_col][:1], *([value] for value in _fit_to_record(fit))]
        )

    return df.groupBy(group_col).applyInArrow(fit_group, schema)


def _fit_large_groups(
    df: DataFrame,
    n_groups: int,
    start: BlockModel,
    settings: FitSettings,
    wave_size: int,
) -> DataFrame:
    """Train groups in waves of `wave_size`. The `row_pos` column holds the group id, from 0 to `n_groups` - 1."""
    spark = df.sparkSession
    n_waves = math.ceil(n_groups / wave_size)
    tagged_df = df.selectExpr(
        "features", f"row_pos % {wave_size} AS tag", f"row_pos DIV {wave_size} AS wave"
    )
    if n_waves > 1:
        tagged_df = stage(tagged_df, "group-waves", "wave")
    schema = f"row_pos bigint, {MODEL_SCHEMA}"
    model_store = NumberedTableStore(
        spark, new_work_folder(spark, "group-models"), schema
    )
    for wave in range(n_waves):
        group_ids = range(n_groups)[wave * wave_size : (wave + 1) * wave_size]
        wave_df = tagged_df.where(f"wave = {wave}")
        if len(group_ids) > 1:
            wave_df = wave_df.sortWithinPartitions("tag")
        with cached_matrix(wave_df, start.width, audience=tagged_run) as matrix:
            fits = train_together(matrix, [(start, settings)] * len(group_ids))
        records = (
            (group_id, *_fit_to_record(fit))
            for group_id, fit in zip(group_ids, fits)
            if fit.totals.n_rows
        )
        model_store.write(wave, dataframe_from_rows(spark, schema, records))
    return model_store.read(*range(n_waves))


def fit_per_group(
    df: DataFrame,
    group_col: str,
    start: BlockModel,
    settings: FitSettings = DOUBLE_KMEANS_SETTINGS,
    max_task_cells: int = MAX_TASK_CELLS,
    max_wave_values: int = MAX_WAVE_VALUES,
) -> DataFrame:
    """Train a separate model from `start` on the complete rows of each non-null `group_col` value, however few.

    Returns one row per group with its model (`prototypes`, `col_clusters`) and fit metrics (`n_rows`,
    `cluster_sizes`, `squared_error`). `max_task_cells` and `max_wave_values` only affect how work is distributed.
    """
    keyed_df = df.where(F.col(group_col).isNotNull())
    complete_df = filter_complete_rows(keyed_df, start.width).selectExpr(
        f"`{group_col}`", *DenseRows.COLUMNS
    )
    large_groups_df = (
        keyed_df.groupBy(group_col)
        .count()
        .where(F.col("count") > max_task_cells // start.width)
        .select(group_col)
    )
    if large_groups_df.isEmpty():
        return _fit_small_groups(complete_df, group_col, start, settings)

    indexed_groups = with_positions(large_groups_df, group_col)
    group_ids_df = broadcast_if_small(indexed_groups.rows, 2 * indexed_groups.n_rows)
    wave_size = max(1, max_wave_values // start.centres.size)
    small_models_df = _fit_small_groups(
        complete_df.join(group_ids_df, group_col, "left_anti"),
        group_col,
        start,
        settings,
    )
    large_models_df = _fit_large_groups(
        complete_df.join(group_ids_df, group_col),
        indexed_groups.n_rows,
        start,
        settings,
        wave_size,
    )
    return small_models_df.unionByName(
        large_models_df.join(group_ids_df, "row_pos").drop("row_pos")
    )
