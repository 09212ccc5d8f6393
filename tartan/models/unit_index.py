"""Approximate nearest-neighbour index for large maps that compares each row with only a few candidate units."""

from collections.abc import Sequence

import numpy as np

from tartan.errors import InvalidModel
from tartan.functions.batches import DenseRows, rank_centres, iter_row_slices, sq_norms
from tartan.models.limits import to_prototype_array
from tartan.models.unit_map import UnitMap


class UnitIndex:
    """Assigns a row to the nearest coarse centre in `cells`, then to the nearest unit among that cell's `candidates`.

    A row whose squared distance from its cell exceeds the cell's `reach` is outside the range the candidate lists
    were built for, and falls back to an exhaustive search. Identical rows are always assigned the same unit.
    """

    def __init__(
        self,
        unit_map: UnitMap | dict,
        cells,
        reach,
        candidates: Sequence[Sequence[int]],
    ):
        self.unit_map = UnitMap(**unit_map) if isinstance(unit_map, dict) else unit_map
        self.cells = to_prototype_array(cells)
        self.reach = np.array(reach, dtype=float)
        self.candidates = [
            np.unique(np.array(indices, dtype=np.int64)) for indices in candidates
        ]
        self.unit_map.require_width(self.cells.shape[1])
        has_valid_candidates = all(
            len(indices) and 0 <= indices[0] and indices[-1] < self.unit_map.n_units
            for indices in self.candidates
        )
        if not (
            has_valid_candidates
            and len(self.cells) == len(self.reach) == len(self.candidates)
        ):
            raise InvalidModel(
                "every cell needs a reach, and a list of one or more of the map's units"
            )

    def __repr__(self) -> str:
        return f"UnitIndex({len(self.cells)} cells over {self.unit_map})"

    def require_width(self, width: int) -> "UnitIndex":
        """Return this index, or raise `WidthMismatch` if its map's width differs from `width`."""
        self.unit_map.require_width(width)
        return self

    def search(self, rows: DenseRows) -> np.ndarray:
        """Return the index of each row's nearest candidate unit."""
        [cell_indices] = rank_centres(rows, self.cells)
        cell_indices[
            ~(
                sq_norms(rows.residuals(self.cells, cell_indices))
                <= self.reach[cell_indices]
            )
        ] = len(self.cells)
        rows_by_cell = np.split(
            np.argsort(cell_indices), np.cumsum(np.bincount(cell_indices))
        )
        nearest_units = np.empty(len(rows), dtype=np.int64)
        for row_indices, unit_indices in zip(
            rows_by_cell, [*self.candidates, np.arange(self.unit_map.n_units)]
        ):
            for row_slice in iter_row_slices(
                len(row_indices), self.unit_map.width, len(unit_indices)
            ):
                nearest_units[row_indices[row_slice]] = unit_indices[
                    rank_centres(
                        rows[row_indices[row_slice]], self.unit_map.points[unit_indices]
                    )[0]
                ]
        return nearest_units

    def to_dict(self) -> dict:
        """Return the constructor arguments as plain Python values."""
        cell_fields = {"cells": self.cells.tolist(), "reach": self.reach.tolist()}
        return {
            "unit_map": self.unit_map.to_dict(),
            **cell_fields,
            "candidates": [indices.tolist() for indices in self.candidates],
        }
