"""Size limits that make it safe to send a model to every task and collect its statistics on the driver."""

import numpy as np

from tartan.errors import InvalidModel

MAX_MODEL_VALUES = 8_000_000
MAX_CLUSTERS_PER_AXIS = 10_000


def validate_model_size(n_clusters: int, width: int) -> None:
    """Raise `InvalidModel` unless an `n_clusters` x `width` prototype matrix is within the size limits."""
    if not 1 <= n_clusters <= MAX_CLUSTERS_PER_AXIS:
        raise InvalidModel(
            f"a model has 1 to {MAX_CLUSTERS_PER_AXIS} clusters per axis, not {n_clusters}"
        )
    if not 1 <= n_clusters * width <= MAX_MODEL_VALUES:
        raise InvalidModel(
            f"a model has 1 to {MAX_MODEL_VALUES} values, not {n_clusters} x {width}"
        )


def validate_block_model_size(
    n_row_clusters: int, n_col_clusters: int, width: int
) -> None:
    """Raise `InvalidModel` unless a block model's prototype and centre matrices are both within the size limits."""
    validate_model_size(n_row_clusters, width)
    validate_model_size(n_col_clusters, n_row_clusters)


def to_prototype_array(values) -> np.ndarray:
    """Convert `values` to a read-only 2D float64 array, validating that it is finite and within the size limits."""
    try:
        prototypes = np.array(values, dtype=np.float64)
    except (TypeError, ValueError) as error:
        raise InvalidModel(
            "prototypes must be lists of numbers of one length"
        ) from error
    if prototypes.ndim != 2 or not np.isfinite(prototypes).all():
        raise InvalidModel("prototypes must be a rectangle of finite numbers")
    validate_model_size(*prototypes.shape)
    prototypes.setflags(write=False)
    return prototypes
