"""Co-clustering model over standardised variables that scores rows on their original scale."""

from collections.abc import Sequence

import numpy as np

from tartan.errors import InvalidModel
from tartan.models.block_model import BlockModel


class ScaledModel:
    """Block model over the z-scores of `variables`, (x - means) / deviations. Constant variables have deviation 0."""

    def __init__(
        self, variables: Sequence[str], means, deviations, blocks: BlockModel | dict
    ):
        self.variables = list(variables)
        self.means = np.array(means, dtype=float)
        self.deviations = np.array(deviations, dtype=float)
        self.blocks = (
            BlockModel(**blocks) if isinstance(blocks, dict) else blocks
        ).require_width(len(self.variables))
        shapes_match = self.means.shape == self.deviations.shape == (self.blocks.width,)
        if not (
            shapes_match
            and np.isfinite([self.means, self.deviations]).all()
            and (self.deviations >= 0).all()
        ):
            raise InvalidModel(
                "every variable needs a finite mean and a finite deviation of 0 or more"
            )

    def __repr__(self) -> str:
        return f"ScaledModel({', '.join(self.variables)}; {self.blocks})"

    @property
    def centres(self) -> np.ndarray:
        """The centre of each row cluster, on the variables' original scale."""
        return self.means + self.deviations * self.blocks.centres

    def to_dict(self) -> dict:
        """Return the constructor arguments as plain Python values."""
        scaling = {
            "variables": self.variables,
            "means": self.means.tolist(),
            "deviations": self.deviations.tolist(),
        }
        return {**scaling, "blocks": self.blocks.to_dict()}
