"""Tests that training queries match a brute-force reference run from the same initial state."""

from collections import Counter

import numpy as np
import pytest

from tartan.queries import file_jobs, sql, training
from tests import brute_force as brute
from tests.comparison import assert_rows_equal, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def parabola(distance, iteration, iterations):
    return max(0, 1 - (distance / (3.1 - 0.2 * iteration)) ** 2)


@pytest.mark.parametrize(
    "query, start, settings",
    [
        (training.fit_topological, "cold", {}),
        (training.fit_inverse_kernel, "cold", brute.INVERSE_KERNEL_SETTINGS),
        (training.fit_double_kmeans, "cold", brute.DOUBLE_KMEANS_SETTINGS),
        (
            training.fit_custom_kernel,
            "grid",
            {"kernel": parabola, "step_order": "columns_first"},
        ),
    ],
)
def test_fit_on_observations(spark, data_dir, query, start, settings):
    _, matrix = brute.load_observations(data_dir)
    final_state = brute.cocluster(matrix, brute.state(data_dir, start), **settings)
    assert_rows_equal(query(spark, data_dir), brute.blocks(matrix, *final_state))


def test_fit_on_wide_rows(spark, data_dir):
    _, matrix = brute.filter_complete_rows(
        brute.read_table(data_dir, "wide_rows"), 1000
    )
    final_state = brute.cocluster(matrix, brute.state(data_dir, "wide"))
    assert_rows_equal(
        training.fit_wide_matrix(spark, data_dir), brute.blocks(matrix, *final_state)
    )


def test_sparse_fit_matches_dense_fit(spark, data_dir):
    matrix = brute.load_usage_matrix(data_dir)
    final_state = brute.cocluster(
        matrix, brute.state(data_dir, "sparse"), **brute.DOUBLE_KMEANS_SETTINGS
    )
    assert_rows_equal(
        training.fit_sparse_cells(spark, data_dir), brute.blocks(matrix, *final_state)
    )


def test_fit_skips_missing_cells(spark, data_dir):
    rows = [
        cells
        for cells in map(brute.cells_of, brute.read_table(data_dir, "observations"))
        if len(cells) == 40
    ]
    matrix = np.array(
        [
            cells
            for cells in rows
            if np.isfinite(cells).any() and not np.isinf(cells).any()
        ]
    )
    assert np.isnan(matrix).any()
    final_state = brute.cocluster(
        matrix, brute.state(data_dir, "base"), **brute.DOUBLE_KMEANS_SETTINGS
    )
    assert_rows_equal(
        training.fit_with_missing_cells(spark, data_dir),
        brute.blocks(matrix, *final_state),
    )


def test_fit_stops_at_the_first_converged_iteration(spark, data_dir):
    _, matrix = brute.load_observations(data_dir)
    prev_state = brute.state(data_dir, "grid")
    expected = []
    for iteration, state in enumerate(
        brute.iter_training_states(
            matrix, prev_state, iterations=100, **brute.DOUBLE_KMEANS_SETTINGS
        )
    ):
        convergence = ((state[0] - prev_state[0]) ** 2).sum() / len(matrix)
        expected.append((iteration, convergence, brute.squared_error(matrix, *state)))
        prev_state = state
        if convergence <= 0.001:
            break
    history_df = training.fit_until_converged(spark, data_dir)
    assert_rows_equal(
        history_df.filter("duration_ms >= 0").drop("duration_ms"), expected
    )


def test_continued_training_restarts_temperature_schedule(spark, data_dir):
    _, matrix = brute.load_observations(data_dir)
    final_state = brute.cocluster(
        matrix,
        brute.cocluster(matrix, brute.state(data_dir, "cold"), iterations=3),
        iterations=3,
    )
    assert_rows_equal(
        training.continue_training(spark, data_dir), brute.blocks(matrix, *final_state)
    )


def test_resumed_run_matches_uninterrupted_run(spark, data_dir):
    _, matrix = brute.load_observations(data_dir)
    expected = [
        (iteration, *block, prototype, 1 if iteration < 4 else 2)
        for iteration, (prototypes, _) in enumerate(
            brute.iter_training_states(matrix, brute.state(data_dir, "base"))
        )
        for block, prototype in np.ndenumerate(prototypes)
    ]
    assert_rows_equal(training.resume_fit_after_stop(spark, data_dir), expected)


def test_each_source_is_trained_independently(spark, data_dir):
    rows, matrix = brute.load_observations(data_dir)
    expected = []
    for source_id in {row["source_id"] for row in rows} - {None}:
        source_matrix = matrix[[row["source_id"] == source_id for row in rows]]
        final_state = brute.cocluster(
            source_matrix,
            brute.state(data_dir, "rival"),
            **brute.DOUBLE_KMEANS_SETTINGS
        )
        sizes = np.bincount(
            brute.assign_row_clusters(source_matrix, *final_state), minlength=6
        ).tolist()
        expected.append(
            (
                source_id,
                len(source_matrix),
                final_state[1].tolist(),
                sizes,
                brute.squared_error(source_matrix, *final_state),
            )
        )
    assert_rows_equal(training.fit_per_source(spark, data_dir), expected)


def test_saved_model_scores_unseen_messages(spark, data_dir):
    initial_state = brute.state(data_dir, "base")
    prototypes, col_clusters = brute.cocluster(
        brute.load_observations(data_dir)[1],
        initial_state,
        **brute.DOUBLE_KMEANS_SETTINGS
    )
    messages, matrix = brute.load_messages(data_dir)
    distances = brute.distances(matrix, prototypes[:, col_clusters])
    expected = [
        (message["arrival_id"], message["row_id"], cluster, cluster_distances[cluster])
        for message, cluster, cluster_distances in zip(
            messages, brute.argmin_with_tolerance(distances), distances
        )
    ]
    assert_rows_equal(training.train_save_score_job(spark, data_dir), expected)


def test_valid_requests_run_with_their_own_settings(spark, awkward_dir):
    _, matrix = brute.load_observations(awkward_dir)
    expected = []
    for request in brute.read_table(awkward_dir, "fit_requests"):
        name = request.pop("request_name")
        model_name = request.pop("model_name")
        if name.startswith("bad"):
            expected.append((name, "rejected", None, None, None))
            continue
        settings = {key: value for key, value in request.items() if value is not None}
        final_state = brute.cocluster(
            matrix, brute.state(awkward_dir, model_name), **settings
        )
        n_nonempty_clusters = len(
            set(brute.assign_row_clusters(matrix, *final_state))
        ), len(set(final_state[1]))
        expected.append(
            (
                name,
                "done",
                brute.squared_error(matrix, *final_state),
                *n_nonempty_clusters,
            )
        )
    assert_rows_equal(training.run_fit_requests(spark, awkward_dir), expected)


def expected_coordinates(matrix, unit_ids, points) -> list[tuple]:
    sizes = Counter(
        brute.argmin_with_tolerance(brute.distances(matrix, points)).tolist()
    )
    return [
        (unit_ids[unit], column, value, sizes[unit])
        for (unit, column), value in np.ndenumerate(points)
    ]


def test_som_trains_on_labeled_lines_until_convergence(spark, data_dir):
    lines, matrix = brute.filter_complete_rows(
        run_sql(sql.LABELED_ROWS, data_dir).to_pylist(), 8
    )
    unit_ids, grid_positions, initial_points = brute.units(data_dir, "probe")
    points, iterations = brute.fit_som(
        matrix, grid_positions, initial_points, iterations=100, tolerance=0.001
    )
    units = brute.argmin_with_tolerance(brute.distances(matrix, points))
    expected = [
        (line["line_id"], str(line["cls"]), unit_ids[unit], iterations)
        for line, unit in zip(lines, units)
    ]
    assert_rows_equal(file_jobs.labeled_map_training_job(spark, data_dir), expected)


def expected_reordered_lines(lines, row_clusters, col_clusters) -> list[tuple]:
    column_order = sorted(
        range(len(col_clusters)), key=lambda column: (col_clusters[column], column)
    )
    sorted_rows = sorted(
        (cluster, line["line_id"], line["features"])
        for cluster, line in zip(row_clusters, lines)
    )
    return [
        (
            line_id,
            cluster,
            position,
            ",".join(str(int(features[column])) for column in column_order),
        )
        for position, (cluster, line_id, features) in enumerate(sorted_rows)
    ]


@pytest.mark.parametrize(
    "query, start, settings",
    [
        (file_jobs.csv_cocluster_job, "grid", brute.INVERSE_KERNEL_SETTINGS),
        (file_jobs.csv_topological_job, "cold", {}),
    ],
)
def test_csv_job_trains_and_reorders(spark, data_dir, query, start, settings):
    lines, matrix = brute.filter_complete_rows(
        run_sql(sql.CSV_ROWS, data_dir).to_pylist()
    )
    final_state = brute.cocluster(matrix, brute.state(data_dir, start), **settings)
    assert_rows_equal(
        query(spark, data_dir),
        expected_reordered_lines(
            lines, brute.assign_row_clusters(matrix, *final_state), final_state[1]
        ),
    )


def test_csv_job_with_random_init_has_low_within_block_error(spark, data_dir):
    lines, matrix = brute.filter_complete_rows(
        run_sql(sql.CSV_ROWS, data_dir).to_pylist()
    )
    result_df = file_jobs.csv_double_kmeans_job(spark, data_dir)
    rows_by_line_id = {row.line_id: row for row in result_df.collect()}
    [col_clusters] = {tuple(row.col_clusters) for row in rows_by_line_id.values()}
    row_clusters = np.array(
        [rows_by_line_id[line["line_id"]].row_cluster for line in lines]
    )
    assert_rows_equal(
        result_df.drop("col_clusters"),
        expected_reordered_lines(lines, row_clusters, col_clusters),
    )
    within_block_error = brute.within_block_squared_error(
        matrix, row_clusters[:, None] * 100 + np.array(col_clusters)
    )
    assert within_block_error <= 0.2 * matrix.var() * matrix.size
