"""Tests that query outputs can be read back from the caller's output directory."""

import pytest
from tartan.plans.scoring import read_reorganized
from tartan.queries import assignment, ordering, training
from tartan.sources.model_store import load_with_details
from tests.comparison import assert_rows_equal


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def test_saved_reorganized_matrix_matches_returned_cell_positions(
    spark, awkward_dir, output
):
    cells_df = ordering.reorganize_matrix(spark, awkward_dir, output).select(
        "row_pos", "col_pos", "cell_value"
    )
    assert_rows_equal(
        cells_df,
        read_reorganized(spark, output)
        .selectExpr("row_pos", "posexplode(features)")
        .collect(),
    )


def test_saved_rows_contain_imputed_values(spark, awkward_dir, output):
    imputed_cells = assignment.fill_missing_cells(spark, awkward_dir, output).collect()
    features_by_id = dict(
        spark.read.parquet(output).select("row_id", "features").collect()
    )
    assert imputed_cells and all(
        features_by_id[cell.row_id][cell.col_index] == cell.fill_value
        for cell in imputed_cells
    )


def test_converged_model_is_saved_with_iteration_count(spark, awkward_dir, output):
    history_df = training.fit_until_converged(spark, awkward_dir, output=output)
    model, details = load_with_details(spark, output)
    assert model.width == 40 and details["iterations"] == history_df.count()
