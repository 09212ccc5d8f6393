"""Prototype vectors arranged on a two-dimensional grid."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tartan.errors import InvalidModel, WidthMismatch
from tartan.frames import dataframe_from_columns
from tartan.models.limits import to_prototype_array


class UnitMap:
    """A map of units, each with an id, a grid position and a prototype vector (`point`).

    Units are sorted by id and indexed from 0 (`unit_no`), so ties in distance resolve to the unit with
    the lowest id.
    """

    def __init__(self, unit_ids, grid_rows, grid_cols, points):
        points = to_prototype_array(points)
        self.n_units, self.width = points.shape
        if (
            not self.n_units
            == len(unit_ids)
            == len(set(unit_ids))
            == len(set(zip(grid_rows, grid_cols)))
        ):
            raise InvalidModel("every unit needs its own id and its own grid place")
        order = np.argsort(unit_ids)
        self.unit_ids = np.array(unit_ids, dtype=np.int64)[order]
        self.grid_rows = np.array(grid_rows, dtype=np.int32)[order]
        self.grid_cols = np.array(grid_cols, dtype=np.int32)[order]
        self.points = points[order]
        if min(self.grid_rows.min(), self.grid_cols.min()) < 0:
            raise InvalidModel("grid places count from 0")

    @classmethod
    def on_grid(cls, points, n_grid_cols: int) -> "UnitMap":
        """Create a map with `points` in row-major order and sequential ids starting at 0."""
        unit_ids = np.arange(len(points))
        return cls(unit_ids, unit_ids // n_grid_cols, unit_ids % n_grid_cols, points)

    def __eq__(self, other) -> bool:
        return isinstance(other, UnitMap) and self.to_dict() == other.to_dict()

    def __repr__(self) -> str:
        return f"UnitMap({self.n_units} units, width {self.width})"

    def with_points(self, points) -> "UnitMap":
        """Return a copy of this map with its prototype vectors replaced by `points`."""
        return UnitMap(self.unit_ids, self.grid_rows, self.grid_cols, points)

    def part(self, unit_indices: np.ndarray) -> "UnitMap":
        """Return a map of only the units at `unit_indices`, preserving their ids and grid positions."""
        return UnitMap(
            *(
                values[unit_indices]
                for values in (
                    self.unit_ids,
                    self.grid_rows,
                    self.grid_cols,
                    self.points,
                )
            )
        )

    def require_width(self, width: int) -> "UnitMap":
        """Return this map, or raise `WidthMismatch` if its width differs from `width`."""
        if width != self.width:
            raise WidthMismatch(
                f"the map has {self.width} columns but the matrix has {width}"
            )
        return self

    def units(self, spark: SparkSession) -> DataFrame:
        """Return one row per unit: unit_no, unit_id, grid_row, grid_col, point."""
        schema = "unit_no int, unit_id bigint, grid_row int, grid_col int, point array<double>"
        return dataframe_from_columns(
            spark,
            schema,
            np.arange(self.n_units),
            self.unit_ids,
            self.grid_rows,
            self.grid_cols,
            list(self.points),
        )

    def to_dict(self) -> dict:
        """Return the constructor arguments as plain Python lists."""
        return {
            name: getattr(self, name).tolist()
            for name in ("unit_ids", "grid_rows", "grid_cols", "points")
        }
