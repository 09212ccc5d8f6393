"""Column standardisation, so that no variable dominates the clustering because of its scale."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tartan.errors import TooFewRows


def compute_column_moments(df: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's mean and population standard deviation, which is exactly 0 for a constant column.

    `df` must contain only complete rows. The first scan computes approximate means and ranges, and the second
    aggregates values shifted and scaled by them. This preserves precision for large, nearly equal values such as
    timestamps, and avoids overflow when squaring.
    """

    def aggregate_columns(columns: list[Column], *agg_funcs) -> np.ndarray:
        return np.array(
            df.agg(
                *(F.array(*map(agg_func, columns)) for agg_func in agg_funcs)
            ).first(),
            dtype=float,
        )

    columns = [F.col("features")[i] for i in range(width)]
    mins, maxs, approx_means = aggregate_columns(columns, F.min, F.max, F.avg)
    if np.isnan(mins).any():
        raise TooFewRows("there are no usable rows to measure")
    shifts = np.clip(np.nan_to_num(approx_means), mins, maxs)
    scales = np.where(maxs > mins, np.maximum(maxs - shifts, shifts - mins), 1.0)
    scaled_means, scaled_stddevs = aggregate_columns(
        _shift_and_scale(columns, shifts, scales), F.avg, F.stddev_pop
    )
    return shifts + scales * scaled_means, scales * scaled_stddevs


def _shift_and_scale(
    columns: list[Column], shifts: np.ndarray, scales: np.ndarray
) -> list[Column]:
    scalings = zip(columns, shifts.tolist(), scales.tolist())
    return [
        (column - shift) / scale if scale else F.lit(0.0)
        for column, shift, scale in scalings
    ]


def standardize_features(
    features: Column, means: np.ndarray, stddevs: np.ndarray
) -> Column:
    """Return (x - mean) / stddev for every feature, or 0 where the standard deviation is 0."""
    return F.array(
        *_shift_and_scale([features[i] for i in range(len(means))], means, stddevs)
    )
