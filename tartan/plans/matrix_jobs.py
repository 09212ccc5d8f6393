"""A single job that co-clusters a stored matrix and reorders it so that its blocks are contiguous."""

from pyspark.sql import DataFrame

from tartan.functions.batches import TIE_TOLERANCE
from tartan.operators.matrix import infer_matrix_width
from tartan.operators.ordering import reorganize_with_slot_ids
from tartan.plans.scoring import read_reorganized
from tartan.sources.model_store import save_model
from tartan.storage import published, write_json
from tartan.training.coclustering import BlockFit
from tartan.training.search import select_best_fit, fit_random_starts
from tartan.training.settings import (
    DEFAULT_SEED,
    DEFAULT_SHAPE,
    TOPOLOGICAL_SETTINGS,
    FitSettings,
    map_size_to_shape,
)


def cocluster_matrix(
    df: DataFrame,
    output: str,
    map_size: tuple[int, int] = DEFAULT_SHAPE,
    settings: FitSettings = TOPOLOGICAL_SETTINGS,
    seed: int = DEFAULT_SEED,
    *,
    width: int | None = None,
    truncate: bool = False,
    n_starts: int = 1,
) -> tuple[DataFrame, BlockFit]:
    """Train on a matrix (row_id, features) from a random initialisation, and write it with both axes reordered.

    A map of size (a, b) has a row clusters and a * b column clusters. `settings`, such as `TOPOLOGICAL_SETTINGS` or
    `INVERSE_KERNEL_SETTINGS`, select the training method and iterations. Multiple starts share passes over the data,
    and the best fit is kept. If `width` is omitted, an extra scan infers the most common row width. Rows that do not
    match are excluded and counted.

    Writes `table` (truncated to integers only if `truncate` is set), `columns` (each column's cluster and new
    position), `model` and `report.json` to `output`. They replace the previous run's outputs together, and a failed run
    leaves those unchanged. Returns the table as loaded by `read_reorganized`, and the fit.
    """
    spark = df.sparkSession
    with published(spark, output) as staging_dir:
        width = width or infer_matrix_width(df)
        fit = select_best_fit(
            fit_random_starts(
                df, width, [map_size_to_shape(*map_size)] * n_starts, settings, seed
            )
        )
        reorganize_with_slot_ids(df, fit.model, TIE_TOLERANCE, truncate).write.parquet(
            f"{staging_dir}/table"
        )
        fit.model.columns(spark).coalesce(1).write.parquet(f"{staging_dir}/columns")
        save_model(spark, f"{staging_dir}/model", fit.model, fit.report())
        counts = {
            "width": width,
            "n_used": fit.totals.n_rows,
            "n_left_out": fit.n_left_out,
        }
        write_json(
            spark,
            f"{staging_dir}/report.json",
            {**counts, "squared_error": fit.totals.squared_error},
        )
    return read_reorganized(spark, output), fit
