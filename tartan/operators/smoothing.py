"""Grid smoothing with an exponential neighbourhood kernel."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tartan.functions.vectors import constant_array


def cross_join_temperatures(df: DataFrame, temperatures: Sequence[float]) -> DataFrame:
    """Cross join a model-sized table with every `temperature`, adding its zero-based index as `iteration`."""
    schedule = constant_array(list(temperatures), "double")
    return df.select("*", F.posexplode(schedule).alias("iteration", "temperature"))


def smooth_over_grid(
    grid_df: DataFrame,
    axes: Mapping[str, int],
    value_cols: Sequence[str],
    temperatures: Sequence[float],
    sign: int = -1,
) -> DataFrame:
    """For every temperature T and grid cell, sum `value_cols` over all cells, weighted by exp(sign * distance / T).

    `axes` maps each coordinate column to its length. Manhattan distance is additive over axes, so the
    kernel is separable and is applied one axis at a time rather than to all pairs of cells.

    The result has `iteration` (the temperature's index), `temperature`, the coordinates, the `value_cols`
    and `scale`. Multiply a value by `scale`, the cell's largest weight, to get the actual sum. Factoring it
    out keeps ratios of sums accurate even when the weights themselves overflow or underflow.
    """
    group_keys = ["iteration", "temperature", *axes]
    smoothed_df = cross_join_temperatures(
        grid_df.selectExpr(*axes, *value_cols, "0 AS gap"), temperatures
    )
    for axis, length in axes.items():
        smoothed_df = (
            smoothed_df.selectExpr(
                "*", f"explode(sequence(0, {length - 1:d})) AS target"
            )
            .selectExpr(
                f"* EXCEPT ({axis}, gap)",
                f"gap + {sign:d} * abs(target - {axis}) AS gap",
            )
            .withColumnRenamed("target", axis)
            .selectExpr(
                "*", f"max(gap) OVER (PARTITION BY {', '.join(group_keys)}) AS peak"
            )
            .groupBy(*group_keys)
            .agg(
                *(
                    F.expr(
                        f"sum({column} * exp((gap - peak) / temperature)) AS {column}"
                    )
                    for column in value_cols
                ),
                F.expr("max(gap) AS gap"),
            )
        )
    return smoothed_df.selectExpr(
        *group_keys, *value_cols, "exp(gap / temperature) AS scale"
    )
