"""Shared test helpers and small inputs whose expected results can be computed by hand."""

import re
from pathlib import Path

from pyspark.sql import DataFrame

from tartan.frames import dataframe_from_rows
from tartan.models import BlockModel, UnitMap

FOUR_ROWS = [
    [1.0, 9.0, 2.0, 8.0],
    [7.0, 3.0, 6.0, 4.0],
    [2.0, 8.0, 1.0, 9.0],
    [6.0, 4.0, 7.0, 5.0],
]
# The last column starts in the wrong cluster.
INITIAL_MODEL = BlockModel([[1, 9], [7, 3]], [0, 1, 0, 0])
FITTED_MODEL = BlockModel([[1.5, 8.5], [6.5, 4.0]], [0, 1, 0, 1])
SQUARE_MAP = UnitMap.on_grid([[0, 0], [0, 2], [2, 0], [2, 2]], 2)


def make_matrix_df(spark, features) -> DataFrame:
    """Create a DataFrame of feature vectors with zero-based row IDs."""
    return dataframe_from_rows(
        spark, "row_id bigint, features array<double>", enumerate(features)
    )


def read_part_file_lines(directory) -> list[str]:
    """Return the lines of all part files in a directory, in filename order."""
    return [
        line
        for path in sorted(Path(directory).glob("part-*"))
        for line in path.read_text().splitlines()
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the input column names of all shuffle exchanges in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\d+\) Exchange\nInput.*", plan)))
    )
