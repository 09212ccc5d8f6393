"""Tests for column expressions on dirty input, with ANSI mode on and off."""

import pytest
from pyspark.sql import functions as F

from tartan.functions.distances import (
    centre_distances,
    group_moments,
    nearest_centre,
    nearest_two_centres,
)
from tartan.functions.numbers import parse_number, truncate_all
from tartan.functions.vectors import constant_array, is_complete, is_incomplete, permute
from tartan.session import session_settings
from tests.awkward_tables import (
    INF,
    NAN,
    INVALID_NUMBER_STRINGS,
    VALID_NUMBER_STRINGS,
    make_invalid_variants,
)
from tests.small import FITTED_MODEL, SQUARE_MAP, make_matrix_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield lambda column, rows: [
            row[0] for row in make_matrix_df(spark, rows).select(column).collect()
        ]


def test_truncation_saturates_and_preserves_nulls(evaluate):
    rows = [
        [1.9, -1.9, -0.4, None],
        [NAN, 3e10, -3e10, INF, -INF, None],
        [2147483647.5, -2147483648.5],
        [],
        None,
    ]
    int_min, int_max = -(2**31), 2**31 - 1
    expected = [
        [1, -1, 0, None],
        [0, int_max, int_min, int_max, int_min, None],
        [int_max, int_min],
        [],
        None,
    ]
    assert evaluate(truncate_all(F.col("features")), rows) == expected


def test_parse_number_accepts_only_decimal_numbers(evaluate):
    [parsed] = evaluate(
        F.transform(F.lit(VALID_NUMBER_STRINGS + INVALID_NUMBER_STRINGS), parse_number),
        [[]],
    )
    assert parsed == [
        *map(float, VALID_NUMBER_STRINGS),
        *(INF if text == "1e999" else None for text in INVALID_NUMBER_STRINGS),
    ]


def test_rows_are_classified_as_complete_incomplete_or_invalid(evaluate):
    rows = [[1.0, 2.0, 3.0, 4.0], *make_invalid_variants([1.0, 2.0, 3.0, 4.0])]
    assert evaluate(is_complete(F.col("features"), 4), rows) == [True, *[False] * 10]
    assert evaluate(nearest_centre(FITTED_MODEL.centres).isNotNull(), rows) == [
        True,
        *[False] * 10,
    ]
    assert evaluate(is_incomplete(F.col("features"), 4), rows) == [
        *[False] * 8,
        True,
        True,
        True,
    ]


def test_constant_array_preserves_full_precision(evaluate):
    doubles = [0.1, 1 / 3, 5e-324, -1.7976931348623157e308]
    longs = [2**63 - 1, -(2**53) - 1, None]
    assert evaluate(constant_array(doubles, "double"), [[]]) == [doubles]
    assert evaluate(constant_array(longs, "bigint"), [[]]) == [longs]


def test_permute(evaluate):
    assert evaluate(permute(F.col("features"), [2, 0, 1]), [[5.0, 6.0, 7.0]]) == [
        [7.0, 5.0, 6.0]
    ]


def test_distances_to_centres_on_square_grid(evaluate):
    rows = [[0.5, 0.0], None, [2.0, 3.0], [1.0, 1.0]]
    nearest_two = [(0, 0.25, 2, 2.25), None, (3, 1, 1, 5), (0, 2, 1, 2)]
    assert evaluate(nearest_two_centres(SQUARE_MAP.points), rows) == nearest_two
    assert evaluate(centre_distances(SQUARE_MAP.points)["sq_dists"], rows)[:2] == [
        [0.25, 4.25, 2.25, 6.25],
        None,
    ]
    assert evaluate(nearest_two_centres(SQUARE_MAP.points[:1]), rows)[:2] == [
        (0, 0.25, None, None),
        None,
    ]


def test_group_moments_are_numerically_stable_with_large_offset(evaluate):
    rows = [[0.1, 1e12, 0.1, 1e12 + 2]]
    assert evaluate(group_moments(FITTED_MODEL.col_clusters), rows) == [
        ([0.1, 1e12 + 1], [0.0, 2.0])
    ]
