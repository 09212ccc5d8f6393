"""Fit an approximate nearest-neighbour index over a map's units from a bounded sample of the query rows."""

import logging
import math

import numpy as np
from pyspark.sql import DataFrame

from tartan.errors import InvalidSettings
from tartan.functions.batches import LARGE_FLOAT, DenseRows, rank_centres, sq_norms
from tartan.models import UnitIndex, UnitMap
from tartan.models.limits import MAX_MODEL_VALUES
from tartan.operators.matrix import filter_complete_rows
from tartan.operators.sampling import sample_by_lowest_key, sample_fraction
from tartan.training.seeding import init_kmeans_plus_plus
from tartan.training.settings import DEFAULT_SEED

log = logging.getLogger(__name__)

# A cell with fewer sampled rows than this cannot be pruned reliably, so it keeps all units as candidates.
MIN_CELL_ROWS = 16


def _min_relative_margins(rows: DenseRows, points: np.ndarray) -> np.ndarray:
    """Return each unit's minimum margin across `rows`: its relative excess distance over the row's nearest unit."""
    norms, scores = rows.screen(points)
    min_scores = scores.min(axis=1, keepdims=True)
    return np.nan_to_num(
        ((scores - min_scores) / np.abs(norms[:, None] + min_scores)).min(axis=0),
        posinf=LARGE_FLOAT,
    )


def build_index_from_sample(
    sample: np.ndarray, unit_map: UnitMap, recall: float, seed: int
) -> UnitIndex:
    """Partition `sample` into k-means cells and select each cell's candidate units.

    A unit is a candidate if it is nearest, or within a margin of the nearest, to any row in the cell. The margin is
    calibrated so that candidates from half of each cell's rows reach the target `recall` on the held-out half.
    The final candidate lists use both halves, so their recall is slightly higher.
    """
    all_units = np.arange(unit_map.n_units)
    n_cells = min(math.isqrt(unit_map.n_units), len(sample) // (2 * MIN_CELL_ROWS))
    if not n_cells:
        return UnitIndex(unit_map, unit_map.points[:1], [0.0], [all_units])
    cell_centres = init_kmeans_plus_plus(
        sample, n_cells, np.random.default_rng(seed % 2**64)
    ).centres
    rows = DenseRows(sample)
    margins = np.zeros((n_cells, unit_map.n_units))
    sq_radii = np.zeros(n_cells)
    required_margins = []
    with np.errstate(all="ignore"):
        [cell_ids] = rank_centres(rows, cell_centres)
        for cell in np.flatnonzero(np.bincount(cell_ids) >= MIN_CELL_ROWS):
            cell_rows = rows[cell_ids == cell]
            train_margins, holdout_rows = (
                _min_relative_margins(cell_rows[::2], unit_map.points),
                cell_rows[1::2],
            )
            required_margins.append(
                train_margins[rank_centres(holdout_rows, unit_map.points)[0]]
            )
            margins[cell] = np.minimum(
                train_margins, _min_relative_margins(holdout_rows, unit_map.points)
            )
            sq_radii[cell] = np.fmin(
                sq_norms(cell_rows.cells - cell_centres[cell]).max(), LARGE_FLOAT
            )
    max_margin = np.quantile(np.concatenate(required_margins), recall, method="higher")
    return UnitIndex(
        unit_map,
        cell_centres,
        sq_radii,
        [all_units[cell_margins <= max_margin] for cell_margins in margins],
    )


def fit_unit_index(
    df: DataFrame,
    unit_map: UnitMap,
    recall: float = 0.99,
    sample_size: int = 8192,
    seed: int = DEFAULT_SEED,
) -> UnitIndex:
    """Fit a nearest-unit index with roughly the target `recall` on data like `df`. It can be saved like any model.

    The sample collected to the driver is capped at `sample_size` complete rows and `MAX_MODEL_VALUES` values.
    """
    if not (0 < recall <= 1 and sample_size >= 1):
        raise InvalidSettings(
            "the recall must be above 0 and at most 1, and the sample must have a row or more"
        )
    max_rows = min(sample_size, MAX_MODEL_VALUES // unit_map.width)
    # Downsample by id first so that most rows skip the completeness check and the sort.
    complete_df = filter_complete_rows(
        sample_fraction(df, max_rows / max(df.count(), 1), seed), unit_map.width
    )
    sample_table = sample_by_lowest_key(
        complete_df.selectExpr("row_id", *DenseRows.COLUMNS), max_rows, seed
    ).toArrow()
    sample = (
        sample_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, unit_map.width)
    )
    index = build_index_from_sample(sample, unit_map, recall, seed)
    log.info(
        "%s; the median cell lists %d",
        index,
        np.median(list(map(len, index.candidates))),
    )
    return index
