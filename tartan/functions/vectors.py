"""Built-in expressions over feature vectors and model-sized lookup tables."""

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tartan.functions.numbers import is_finite

INFINITY = float("inf")


def all_finite(values: Column) -> Column:
    """Whether the array exists and holds no null, NaN or infinity.

    `array_contains` is compiled, unlike `exists`, and answers null when it meets a null element.
    """
    nan, high, low = (
        F.array_contains(values, bad) for bad in (float("nan"), INFINITY, -INFINITY)
    )
    return (nan | high | low).eqNullSafe(False)


def is_complete(features: Column, width: int) -> Column:
    """Whether the row is exactly `width` finite numbers."""
    return F.array_size(features).eqNullSafe(width) & all_finite(features)


def is_incomplete(features: Column, width: int) -> Column:
    """Whether the row has `width` cells, of which some but not all are missing (null or NaN) and none infinite."""
    infinite = (
        F.array_contains(features, INFINITY) | F.array_contains(features, -INFINITY)
    ).eqNullSafe(True)
    return (
        F.array_size(features).eqNullSafe(width)
        & ~all_finite(features)
        & ~infinite
        & F.exists(features, is_finite)
    )


def constant_array(values, element_type: str) -> Column:
    """A model-sized array as one literal, however long. Catalyst parses it once, while planning."""
    text = json.dumps(values.tolist() if isinstance(values, np.ndarray) else values)
    return F.from_json(F.lit(text), f"array<{element_type}>")


def lookup(values, element_type: str, index: str) -> Column:
    """`values[index]` for a model-sized list and the name of an integer column: a join without the join."""
    return F.get(constant_array(values, element_type), index)


def permute(features: Column, order) -> Column:
    """The elements of `features` at the positions listed in `order`."""
    positions = constant_array(order, "int")
    # Binding the row to a lambda variable stops Catalyst from recomputing it for every element.
    return F.transform(
        F.array(features),
        lambda row: F.transform(positions, lambda position: row[position]),
    )[0]


def sq_distance(left: Column, right: Column) -> Column:
    """Squared Euclidean distance. It is interpreted, so meant for model-sized tables."""
    squares = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
