"""The two core model types (a grid of block prototypes and a map of prototype vectors) and models built on them."""

from tartan.models.block_model import BlockModel
from tartan.models.scaled_model import ScaledModel
from tartan.models.segmentation import Segmentation
from tartan.models.unit_index import UnitIndex
from tartan.models.unit_map import UnitMap

Model = BlockModel | ScaledModel | Segmentation | UnitIndex | UnitMap

__all__ = ["BlockModel", "Model", "ScaledModel", "Segmentation", "UnitIndex", "UnitMap"]
