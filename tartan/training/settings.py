"""Validated training settings."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from tartan.errors import InvalidSettings

WeightRule = Callable[[int, int, int], float]
"""A custom neighbourhood kernel that maps (grid distance, iteration, iteration count) to a non-negative weight."""

KERNELS = ("exponential", "inverse", "hard")
STEP_ORDERS = ("four_step", "columns_first")
DEFAULT_SEED = 42
DEFAULT_SHAPE = (10, 10)


def map_size_to_shape(n_map_rows: int, n_map_cols: int) -> tuple[int, int]:
    """Convert map dimensions to cluster counts: one row cluster per map row and one column cluster per unit."""
    return n_map_rows, n_map_rows * n_map_cols


@dataclass(frozen=True, kw_only=True)
class Schedule:
    """Stopping criteria and the annealing schedule of the neighbourhood temperature.

    Training stops after `iterations`, or after the first iteration whose convergence is at most `tolerance`.
    """

    iterations: int = 10
    t_max: float = 8.0
    t_min: float = 0.9
    tolerance: float | None = None

    def __post_init__(self):
        if self.iterations < 0:
            raise InvalidSettings(
                f"iterations must not be negative, but is {self.iterations}"
            )
        for name, temperature in (("t_max", self.t_max), ("t_min", self.t_min)):
            if not (math.isfinite(temperature) and temperature > 0):
                raise InvalidSettings(
                    f"{name} must be finite and positive, but is {temperature}"
                )
        if self.tolerance is not None and not self.tolerance >= 0:
            raise InvalidSettings(
                f"tolerance must not be negative, but is {self.tolerance}"
            )

    def temperature(self, iteration: int) -> float:
        """Return the temperature, decaying geometrically from `t_max` to `t_min` one step past the last iteration."""
        progress = iteration / self.iterations
        return self.t_max ** (1 - progress) * self.t_min**progress

    def temperatures(self) -> list[float]:
        """Return the temperature of every iteration."""
        return [self.temperature(iteration) for iteration in range(self.iterations)]


@dataclass(frozen=True, kw_only=True)
class FitSettings(Schedule):
    """A training schedule, plus the kernel and step order of a co-clustering iteration.

    `kernel` is the weight that a block gives to cells at grid distance d and temperature T:
    "exponential" is exp(-d/T), "inverse" is exp(+d/T), "hard" counts only the block's own cells,
    and a `WeightRule` is applied directly.

    `step_order` is "four_step" (assign rows, update, assign columns, update) or "columns_first"
    (assign rows, assign columns, reassign rows, update).
    """

    kernel: str | WeightRule = "exponential"
    step_order: str = "four_step"

    def __post_init__(self):
        super().__post_init__()
        if not callable(self.kernel) and self.kernel not in KERNELS:
            raise InvalidSettings(
                f"kernel must be one of {', '.join(KERNELS)}, but is {self.kernel!r}"
            )
        if self.step_order not in STEP_ORDERS:
            raise InvalidSettings(
                f"step_order must be one of {', '.join(STEP_ORDERS)}, but is {self.step_order!r}"
            )

    def to_dict(self) -> dict:
        """Return the settings as a serialisable dict, representing a custom kernel by its name."""
        return {
            **vars(self),
            "kernel": getattr(self.kernel, "__qualname__", None) or str(self.kernel),
        }


TOPOLOGICAL_SETTINGS = FitSettings()
"""Neighbourhood smoothing that decays with the temperature, so similar clusters end up adjacent on the grid."""

DOUBLE_KMEANS_SETTINGS = FitSettings(kernel="hard", step_order="columns_first")
"""Unsmoothed block means. The squared error never increases."""

INVERSE_KERNEL_SETTINGS = FitSettings(
    kernel="inverse", step_order="columns_first", t_max=1.0, t_min=0.9
)
"""Weights distant blocks most heavily. Fits poorly, and is provided to reproduce models trained with this kernel."""
