"""A map whose units are grouped into a small number of segments."""

import numpy as np

from tartan.errors import InvalidModel
from tartan.models.limits import to_prototype_array
from tartan.models.unit_map import UnitMap


class Segmentation:
    """Assigns unit index u of `unit_map` to segment `segment_nos[u]`. `means[s]` is the mean of segment s's rows.

    A segment's id is its lowest unit id. The map contains only non-empty units, so every new row gets a segment.
    """

    def __init__(self, unit_map: UnitMap | dict, segment_nos, means):
        self.unit_map = UnitMap(**unit_map) if isinstance(unit_map, dict) else unit_map
        self.segment_nos = np.array(segment_nos, dtype=np.int32)
        self.means = to_prototype_array(means)
        unique_segments, first_unit_indices = np.unique(
            self.segment_nos, return_index=True
        )
        shapes_match = (
            len(self.segment_nos) == self.unit_map.n_units
            and self.means.shape[1] == self.unit_map.width
        )
        if not (
            shapes_match and np.array_equal(unique_segments, np.arange(len(self.means)))
        ):
            raise InvalidModel(
                "every unit needs a segment, and every segment a unit and a mean of the map's width"
            )
        self.segment_ids = self.unit_map.unit_ids[first_unit_indices]

    def __repr__(self) -> str:
        return f"Segmentation({len(self.means)} segments of {self.unit_map})"

    def to_dict(self) -> dict:
        """Return the constructor arguments as plain Python values."""
        segment_fields = {
            "segment_nos": self.segment_nos.tolist(),
            "means": self.means.tolist(),
        }
        return {"unit_map": self.unit_map.to_dict(), **segment_fields}
