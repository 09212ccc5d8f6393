"""Tests for ordinal regression parameter recovery and quality scoring of held-out documents."""

from pathlib import Path

import numpy as np
import pytest

from tartan.frames import dataframe_from_rows
from tartan.llm import queries
from tartan.llm.ordinal import SparseRows, fit_cumulative_link, penalised_loss
from tartan.llm.quality import QualityModel, train_quality_model
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

RATINGS_SCHEMA = "doc_id bigint, grade double"


def make_synthetic_ratings(n_rows: int) -> tuple[SparseRows, np.ndarray]:
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(n_rows, 3))
    levels = np.searchsorted(
        [-1.0, 0.5, 2.0], matrix @ [2.0, -1.0, 0.0] + rng.logistic(size=n_rows)
    )
    return (
        SparseRows(*np.indices(matrix.shape).reshape(2, -1), matrix.ravel(), n_rows),
        levels,
    )


def test_gradient_matches_finite_differences():
    loss_args = (*make_synthetic_ratings(50), 3, 0.3)
    params = np.linspace(-1, 1, 6)
    steps = 1e-6 * np.eye(6)
    loss_diffs = [
        penalised_loss(params + step, *loss_args)[0]
        - penalised_loss(params - step, *loss_args)[0]
        for step in steps
    ]
    assert penalised_loss(params, *loss_args)[1] == pytest.approx(
        np.array(loss_diffs) / 2e-6, rel=1e-5
    )


def test_fit_recovers_weights_and_thresholds():
    weights, thresholds = fit_cumulative_link(*make_synthetic_ratings(20_000), 3, 1e-6)
    assert weights == pytest.approx(
        [2, -1, 0], abs=0.06
    ) and thresholds == pytest.approx([-1, 0.5, 2], abs=0.06)


def test_model_rejects_junk_and_abuse_and_keeps_clean_held_out_documents(
    spark, sample_dir
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs = queries.read_table(spark, data_dir, "documents")
    ratings = queries.graded_labels(queries.read_table(spark, data_dir, "labels"))
    model = train_quality_model(docs, ratings.where("hash(doc_id) % 4 != 0"))
    held_out = (
        model.score(docs, queries.CLEAN)
        .join(ratings.where("hash(doc_id) % 4 = 0"), "doc_id")
        .toPandas()
    )
    grade_means = held_out.groupby("grade").mean()
    assert (
        grade_means.expected_grade.is_monotonic_increasing
        and (np.diff(model.thresholds) > 0).all()
    )
    assert (
        grade_means.kept[queries.JUNK] <= 0.05
        and grade_means.kept[queries.ABUSIVE] <= 0.2
    )
    assert grade_means.kept[queries.CLEAN] >= 0.98


def test_query_grades_every_document(spark, sample_dir):
    scores = queries.quality_grades(spark, sample_dir).collect()
    assert len(scores) == 200 and all(
        0 <= row.tail_probability <= row.expected_grade / 2 <= 1 for row in scores
    )


def test_query_keeps_documents_labelled_clean(spark, larger_dir):
    scores = queries.quality_grades(spark, larger_dir).collect()
    labels = {
        doc_id: values
        for doc_id, *values in read_table_rows(
            larger_dir, "labels", ("doc_id", "quality", "toxic")
        )
    }
    assert (
        np.mean(
            [
                row.kept == (labels[row.doc_id] == [1, 0])
                for row in scores
                if row.doc_id in labels
            ]
        )
        >= 0.95
    )


def test_model_handles_edge_cases_and_sampling_is_independent_of_partitioning(spark):
    # Synthetic texts: more occurrences of "spam" mean a lower grade.
    rated_rows = [
        (seed, generate_text(seed, 30) + " spam" * (seed % 3) ** 2 * 3)
        for seed in range(100, 400)
    ]
    grades = [(seed, 5 - 2 * (seed % 3)) for seed, _ in rated_rows]
    ratings = dataframe_from_rows(
        spark,
        RATINGS_SCHEMA,
        [*grades, *grades[:9], (None, 1), (8, None), (5, float("nan")), (999, 7)],
    )
    docs = documents(spark, rated_rows + make_edge_case_rows())
    model, repartitioned_model = (
        train_quality_model(df, ratings, max_rows=200)
        for df in (docs, docs.repartition(5))
    )
    assert model.grades.tolist() == [1, 3, 5] and np.array_equal(
        model.weights, repartitioned_model.weights
    )

    scores = model.score(docs, min_grade=3).collect()
    assert len(scores) == docs.count() and all(
        1 <= round(row.expected_grade, 9) <= 5 for row in scores
    )
    assert all(
        row.kept == (row.doc_id % 3 < 2)
        for row in scores
        if row.doc_id in range(100, 400)
    )
    assert not any(row.kept for row in scores if row.doc_id in (1, 2, 3))
    selected_df = model.select(docs, min_grade=3)
    assert selected_df.columns == docs.columns and selected_df.count() == sum(
        row.kept for row in scores
    )
    assert model.score(documents(spark, []), min_grade=3).collect() == []


@pytest.mark.parametrize(
    "ratings, expected",
    [([], (1, None, None, True)), ([(1, 2.0)], (1, 2.0, 0.0, False))],
)
def test_model_handles_zero_or_one_grade(spark, tmp_path, ratings, expected):
    docs = documents(spark, [(1, "text")])
    model = train_quality_model(
        docs, dataframe_from_rows(spark, RATINGS_SCHEMA, ratings)
    )
    assert [tuple(row) for row in model.score(docs, min_grade=3).collect()] == [
        expected
    ]
    model.save(spark, path := f"{tmp_path}/model.json")
    assert QualityModel.load(spark, path).score(docs, min_grade=3).collect() == [
        expected
    ]


def test_save_and_load_preserve_model_and_scores(spark, sample_dir, tmp_path):
    docs = queries.read_table(spark, sample_dir, "documents")
    model = train_quality_model(
        docs, queries.graded_labels(queries.read_table(spark, sample_dir, "labels"))
    )
    model.save(spark, path := f"{tmp_path}/model.json")
    loaded = QualityModel.load(spark, path)
    assert model.weights.any() and all(
        map(np.array_equal, vars(model).values(), vars(loaded).values())
    )
    assert (
        loaded.score(docs, queries.CLEAN).collect()
        == model.score(docs, queries.CLEAN).collect()
    )
