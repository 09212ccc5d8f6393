"""Index a large map once, so that later tables are assigned in a single scan using short lists of candidate units."""

import logging

from pyspark.sql import DataFrame

from tartan.errors import InvalidModel, TooFewRows
from tartan.models import UnitMap
from tartan.operators.index_recall import compute_index_recall
from tartan.operators.matrix import infer_matrix_width
from tartan.sources.model_store import save_model
from tartan.training.indexing import fit_unit_index
from tartan.training.settings import DEFAULT_SEED

log = logging.getLogger(__name__)

# Each attempt's sample size, and the fraction of the allowed miss rate that its candidate lists are calibrated for.
ATTEMPTS = ((8192, 1.0), (32_768, 0.5), (131_072, 0.0))


def index_map(
    df: DataFrame,
    unit_map: UnitMap,
    index_folder: str,
    recall: float = 0.99,
    seed: int = DEFAULT_SEED,
    width: int | None = None,
) -> dict:
    """Save a nearest-unit index that is verified to reach `recall` on the complete rows, and return its metrics.

    The index is fitted on a bounded sample and validated against an exhaustive search over all rows. If recall is too
    low, it is refitted with a larger sample and longer candidate lists. If all `ATTEMPTS` miss the target, the job
    fails and any existing index is left unchanged. The metrics are `compute_index_recall` plus `n_left_out`, and are
    saved with the index. The map is rejected unless it matches `width`, which defaults to the most common row width.
    """
    unit_map.require_width(width or infer_matrix_width(df))
    for sample_size, miss_fraction in ATTEMPTS:
        index = fit_unit_index(
            df, unit_map, 1 - miss_fraction * (1 - recall), sample_size, seed
        )
        metrics = compute_index_recall(df, index).first().asDict()
        if not metrics["n_rows"]:
            raise TooFewRows(f"no row is {unit_map.width} finite numbers")
        log.info("index from up to %d rows: %s", sample_size, metrics)
        if metrics["recall"] >= recall:
            metrics["n_left_out"] = df.count() - metrics["n_rows"]
            save_model(df.sparkSession, index_folder, index, metrics)
            return metrics
    raise InvalidModel(
        f"an index reaches a recall of only {metrics['recall']}; ask for less, or use the map itself"
    )
