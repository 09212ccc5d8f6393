"""End-to-end job tests that verify the contents of the output directories."""

import gzip
import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tartan.cli import main
from tartan.errors import StateConflict, TooFewRows, WidthMismatch
from tartan.frames import dataframe_from_rows
from tartan.functions.batches import rank_centres
from tartan.plans.csv_jobs import apply_model_to_csv, cocluster_csv
from tartan.plans.fit_requests import get_request_folder, run_requests
from tartan.plans.scoring import (
    read_reorganized,
    store_assignments,
    store_message_scores,
    store_unit_assignments,
    store_reorganized,
)
from tartan.plans.stored_sums import BatchBlockSums, IncrementalBlockSums
from tartan.queries.tables import SCHEMAS, read_table, load_catalog_model
from tartan.sources import keyed_table
from tartan.sources.feed import FEED_SCHEMA
from tartan.sources.keyed_table import KeyedTable, NumberedTableStore
from tartan.sources.model_store import load_map, load_model, save_model
from tartan.training.passes import SparkMatrix
from tartan.training.settings import FitSettings
from tests.comparison import assert_rows_equal
from tests.small import (
    FITTED_MODEL,
    FOUR_ROWS,
    INITIAL_MODEL,
    SQUARE_MAP,
    make_matrix_df,
    read_part_file_lines,
)

REORDERED_LINES = ["1,2,9,8", "2,1,8,9", "7,6,3,4", "6,7,4,5"]


@pytest.fixture
def csv_folder(tmp_path) -> Path:
    """Write the four sample rows and one intentionally malformed line across two CSV files."""
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("a,b,c,d,class\n1,9,2,8,0\n7,3,6,4,1\n")
    (input_dir / "b.csv").write_text("a,b,c,d,class\n2,8,1,9,0\n1,?,3,4,0\n6,4,7,5,1\n")
    return input_dir


def test_cocluster_and_apply_commands_write_reordered_csv(
    spark, run, csv_folder, tmp_path
):
    output_dir = tmp_path / "out"
    save_model(spark, f"{tmp_path}/start", INITIAL_MODEL)
    report = run(
        "cocluster",
        csv_folder,
        output_dir,
        "--width=4",
        "--method=double-kmeans",
        f"--start={tmp_path}/start",
    )
    assert (report["n_rows"], report["squared_error"]) == (4, 5.0)
    assert read_part_file_lines(output_dir / "matrix") == REORDERED_LINES
    assert load_model(spark, f"{output_dir}/model") == FITTED_MODEL
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/quarantine").drop("line_id"),
        [("b.csv", 3, "1,?,3,4,0", "bad_number")],
    )

    (output_dir / "notes.txt").write_text("not the job's")
    run(
        "apply",
        csv_folder / "a.csv",
        output_dir,
        "--width=4",
        f"--model={output_dir}/model",
        "--keep-decimals",
    )
    assert read_part_file_lines(output_dir / "matrix") == [
        "1.0,2.0,9.0,8.0",
        "7.0,6.0,3.0,4.0",
    ]
    assert (
        spark.read.parquet(f"{output_dir}/quarantine").isEmpty()
        and (output_dir / "notes.txt").exists()
    )


def test_validate_load_train_assign_and_watch_commands(
    spark, run, csv_folder, tmp_path
):
    report = run("validate", csv_folder, tmp_path, "--width=4")
    assert report == {
        "n_lines": 5,
        "n_blank": 0,
        "n_wrong_width": 0,
        "n_bad_number": 1,
        "n_valid": 4,
    }
    assert run("load", csv_folder, tmp_path, "--width=4") == {"n_rows": 4}
    options = (
        "--width=4",
        "--row-clusters=2",
        "--col-clusters=3",
        "--iterations=2",
        "--t-max=1",
        "--t-min=0.1",
    )
    assert run("train", tmp_path / "matrix", tmp_path, *options)["iterations"] == 2
    assert load_model(spark, f"{tmp_path}/model").prototypes.shape == (2, 3)
    model_options = "--width=4", f"--model={tmp_path}/model"
    assert run("assign", tmp_path / "matrix", tmp_path / "scores", *model_options) == {
        "n_rows": 4
    }
    assert run("watch", csv_folder, tmp_path / "watched", *model_options) == {
        "n_files": 2,
        "n_rows": 4,
    }
    assert run(
        "watch", csv_folder, tmp_path / "spread", *model_options, "--compressed"
    ) == {"n_files": 2, "n_rows": 4}


def test_load_and_reorganize_infer_width_from_data(spark, run, csv_folder, tmp_path):
    assert run("load", csv_folder, tmp_path) == {"n_rows": 4}
    save_model(spark, f"{tmp_path}/model", FITTED_MODEL)
    options = f"--model={tmp_path}/model", "--truncate"
    assert run("reorganize", tmp_path / "matrix", tmp_path / "out", *options) == {
        "n_rows": 4
    }
    reorganized_df = read_reorganized(spark, f"{tmp_path}/out")
    assert reorganized_df.schema["features"].metadata == {"column_order": [0, 2, 1, 3]}
    actual = [
        (row.row_pos, row.cluster_pos, ",".join(map(str, row.features)))
        for row in reorganized_df.collect()
    ]
    assert sorted(actual) == list(zip(range(4), [0, 1, 0, 1], REORDERED_LINES))


def test_far_weighted_training_uses_map_size_and_caches_input_once(
    spark, run, tmp_path, monkeypatch
):
    def get_cached_rdd_names() -> set[str]:
        return {
            rdd.name() for rdd in spark.sparkContext._jsc.getPersistentRDDs().values()
        }

    def spy_totals(matrix, centres, original=SparkMatrix.totals):
        cache_counts.append(
            sum("features" in name for name in get_cached_rdd_names() - cached_before)
        )
        return original(matrix, centres)

    cached_before = get_cached_rdd_names()
    cache_counts = []
    monkeypatch.setattr(SparkMatrix, "totals", spy_totals)
    (tmp_path / "in.csv").write_text(
        "a,b,class\n" + "".join(f"{i},1,0\n" for i in range(12))
    )
    for options, shape in (((), (10, 100)), (("--map-size", 2, 3), (2, 6))):
        run(
            "cocluster",
            tmp_path / "in.csv",
            tmp_path / "out",
            "--method=far-weighted",
            "--iterations=1",
            *options,
        )
        assert load_model(spark, f"{tmp_path}/out/model").prototypes.shape == shape
    assert set(cache_counts) == {1}


def test_gzip_input_trains_across_partitions_and_matches_uncompressed(
    spark, tmp_path, monkeypatch
):
    def spy_totals(matrix, centres, original=SparkMatrix.totals):
        max_partition_fractions.append(
            matrix._frame.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            / 6002
        )
        return original(matrix, centres)

    max_partition_fractions, results = [], []
    text = (
        "a,b,c,d,class\n"
        + "".join(f"{n % 9},{n % 7},{n % 5},{n % 11},0\n" for n in range(6000))
        + "made-up junk\n"
    )
    monkeypatch.setattr("tartan.training.passes.MIN_TASK_VALUES", 1000)
    for name, content in (
        ("a.csv", text.encode()),
        ("a.csv.gz", gzip.compress(text.encode())),
    ):
        (input_dir := tmp_path / f"in-{name}").mkdir()
        (input_dir / name).write_bytes(content)
        (input_dir / "b.csv").write_text("a,b,c,d,class\n1,9,2,8,0\n7,3,6,4,1\n")
        options = {
            "width": 4,
            "start": INITIAL_MODEL,
            "settings": FitSettings(iterations=1, t_max=0.5),
        }
        lines_df, fit = cocluster_csv(
            spark, str(input_dir), f"{input_dir}-out", **options
        )
        rejected = (
            spark.read.parquet(f"{input_dir}-out/quarantine")
            .select("line_id", "line_no")
            .collect()
        )
        results.append(
            (
                sorted(lines_df.collect()),
                fit.model,
                read_part_file_lines(f"{input_dir}-out/matrix"),
                rejected,
            )
        )
        monkeypatch.setattr(SparkMatrix, "totals", spy_totals)
    assert (
        results[0] == results[1]
        and rejected == [(6002, 6002)]
        and 0 < max(max_partition_fractions) < 0.5
    )


def test_reorganize_scores_each_row_once_and_writes_balanced_files(
    spark, tmp_path, monkeypatch
):
    def spy_rank_centres(rows, *args, **kwargs):
        n_scored.add(len(rows))
        return rank_centres(rows, *args, **kwargs)

    n_scored = spark.sparkContext.accumulator(0)
    monkeypatch.setattr("tartan.functions.distances.rank_centres", spy_rank_centres)
    df = make_matrix_df(spark, [FOUR_ROWS[i % 10 == 0] for i in range(9000)] + [None])
    stored_rows = (
        store_reorganized(df, 4, FITTED_MODEL, str(tmp_path))
        .withColumn("file", F.input_file_name())
        .collect()
    )
    assert n_scored.value == 9000
    ordered_ids = [
        row.row_id for row in sorted(stored_rows, key=lambda row: row.row_pos)
    ]
    assert ordered_ids == sorted(range(9000), key=lambda i: i % 10 == 0)
    assert all(
        2200 < n_rows < 3800
        for n_rows in Counter(row.file for row in stored_rows).values()
    )


def test_cli_reports_error_message_instead_of_raising(
    spark, csv_folder, tmp_path, capsys
):
    assert main(["cocluster", str(csv_folder), str(tmp_path / "out"), "--width=4"]) == 1
    assert (
        "10 clusters need as many usable rows, but there are 4"
        in capsys.readouterr().err
    )


def test_labelled_files_are_exported_as_json(spark, run, tmp_path):
    (tmp_path / "rows.txt").write_text("0.5;0 2.0\n2   3;1.9;\nmade-up junk\n")
    save_model(spark, f"{tmp_path}/square", SQUARE_MAP)
    run("export", tmp_path / "rows.txt", tmp_path / "out", f"--model={tmp_path}/square")
    assert sorted(read_part_file_lines(tmp_path / "out" / "assignments")) == [
        '{"attr0":0.5,"attr1":0.0,"cls":"2","clusterId":0}',
        '{"attr0":2.0,"attr1":3.0,"cls":"1","clusterId":3}',
    ]
    report = run(
        "train-map",
        tmp_path / "rows.txt",
        tmp_path / "out",
        "--width=2",
        "--grid",
        1,
        2,
    )
    assert (
        report["convergence"] <= 0.001
        and load_map(spark, f"{tmp_path}/out/map").n_units == 2
    )
    assert {
        json.loads(line)["clusterId"]
        for line in read_part_file_lines(tmp_path / "out" / "assignments")
    } == {0, 1}


def test_part_files_sorted_by_name_preserve_row_order(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "csv_lines")
    model = load_catalog_model(spark, awkward_dir, "base")
    result_df = apply_model_to_csv(spark, lines_df, str(tmp_path), model, width=40)
    assert len(list((tmp_path / "matrix").glob("part-*"))) > 1
    assert read_part_file_lines(tmp_path / "matrix") == [
        row.out_line for row in result_df.orderBy("row_pos").collect()
    ]
    assert (
        result_df.count() + spark.read.parquet(f"{tmp_path}/quarantine").count()
        == lines_df.filter("line_no > 1").count()
    )


def test_job_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "mine.txt").write_text("kept")
    with pytest.raises(StateConflict, match="not the output of an earlier run"):
        store_assignments(
            make_matrix_df(spark, FOUR_ROWS), 4, FITTED_MODEL, str(tmp_path)
        )
    assert (tmp_path / "table" / "mine.txt").read_text() == "kept"


def test_empty_input_directory_raises_too_few_rows(spark, tmp_path):
    (tmp_path / "in").mkdir()
    with pytest.raises(TooFewRows):
        cocluster_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out", width=4)


def test_jobs_raise_on_model_width_mismatch_before_writing(spark, csv_folder, tmp_path):
    df = make_matrix_df(spark, FOUR_ROWS)
    output_dir = f"{tmp_path}/out"
    save_model(spark, f"{tmp_path}/model", FITTED_MODEL)
    for job in (
        lambda: apply_model_to_csv(
            spark, str(csv_folder), output_dir, FITTED_MODEL, width=5
        ),
        lambda: cocluster_csv(
            spark, str(csv_folder), output_dir, width=5, start=FITTED_MODEL
        ),
        lambda: store_assignments(df, 5, FITTED_MODEL, output_dir),
        lambda: store_reorganized(df, 5, FITTED_MODEL, output_dir),
        lambda: store_unit_assignments(df, 4, SQUARE_MAP, output_dir),
        lambda: store_message_scores(df, 5, f"{tmp_path}/model", output_dir),
    ):
        with pytest.raises(WidthMismatch):
            job()
    assert not Path(output_dir).exists()


def test_fit_requests_save_models_and_report_rejection_reasons(spark, tmp_path):
    catalog_df = dataframe_from_rows(
        spark,
        SCHEMAS["block_models"],
        [("rough", [0, 1, 0, 0], [[1.0, 9.0], [7.0, 3.0]])],
    )
    request_rows = [
        ("../up", "rough", "hard", None, 2, None, None),
        ("typo", "rough", "hrad", None, 2, None, None),
    ]
    requests_df = dataframe_from_rows(spark, SCHEMAS["fit_requests"], request_rows)
    output_dir = tmp_path / "out"
    completed, rejected = sorted(
        run_requests(
            requests_df,
            catalog_df,
            make_matrix_df(spark, FOUR_ROWS),
            4,
            str(output_dir),
        ).collect()
    )
    assert (
        tuple(completed) == ("../up", "done", None, 5.0, 2, 2)
        and "'hrad'" in rejected.reason
    )
    assert (
        load_model(spark, get_request_folder(str(output_dir), "../up")) == FITTED_MODEL
    )
    assert json.loads((output_dir / "rejected.json").read_text()) == {
        "typo": rejected.reason
    }
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_reprocessing_batch_overwrites_its_sums(spark, tmp_path):
    block_sums = BatchBlockSums(spark, str(tmp_path), FITTED_MODEL)
    batch_id = F.expr("row_id DIV 2")
    block_sums.process(make_matrix_df(spark, [*FOUR_ROWS, FOUR_ROWS[0]]), batch_id)
    block_sums.process(
        make_matrix_df(spark, [[0.0, 9.0, 0.0, 9.0], None, None, None, [1.0]]).filter(
            batch_id != 1
        ),
        batch_id,
    )
    expected = [
        (0, 0, 2, 4, 3, 0.75),
        (0, 1, 2, 4, 35, 8.75),
        (1, 0, 1, 2, 13, 6.5),
        (1, 1, 1, 2, 9, 4.5),
    ]
    assert_rows_equal(
        BatchBlockSums(spark, str(tmp_path), FITTED_MODEL).merged(), expected
    )
    with pytest.raises(StateConflict):
        BatchBlockSums(spark, str(tmp_path), INITIAL_MODEL)


@pytest.fixture
def messages(spark):
    """Return a feed factory taking (arrival_id, row_id, withdrawn, features) tuples, timestamped by arrival_id."""

    def make_feed_df(*records):
        timestamps = [datetime(2025, 4, day) for day in range(1, 9)]
        rows = (
            (
                arrival_id,
                row_id,
                None,
                timestamps[arrival_id],
                timestamps[arrival_id],
                *rest,
            )
            for arrival_id, row_id, *rest in records
        )
        return dataframe_from_rows(spark, FEED_SCHEMA, rows)

    return make_feed_df


def test_report_counts_redelivered_messages_once(spark, tmp_path, messages):
    save_model(spark, f"{tmp_path}/model", FITTED_MODEL)
    feed_df = messages(
        *[
            (1, 0, False, FOUR_ROWS[0]),
            (2, 0, False, [1.0]),
            (3, 0, False, FOUR_ROWS[1]),
        ]
        * 2
    )
    assert (
        store_message_scores(feed_df, 4, f"{tmp_path}/model", str(tmp_path)).count()
        == 2
    )
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "n_used": 2,
        "n_left_out": 1,
    }


def test_sums_stay_exact_after_extreme_values_are_deleted_or_updated(
    spark, tmp_path, messages
):
    block_sums = IncrementalBlockSums(spark, str(tmp_path), FITTED_MODEL)
    extreme_rows = [
        [1e18, 3.0, 6.0, 4.0],
        [-1.7e308, 1.7e308, 5e-324, 0.0],
        [0.1, 1e18, 0.2, 0.3],
    ]
    block_sums.load(make_matrix_df(spark, [*FOUR_ROWS[:3], *extreme_rows]))
    block_sums.apply(
        messages((1, 3, False, FOUR_ROWS[3]), (2, 4, True, None), (3, 5, True, None))
    )
    expected = [
        (0, 0, 4, 6, 1.5),
        (0, 1, 4, 34, 8.5),
        (1, 0, 4, 26, 6.5),
        (1, 1, 4, 16, 4),
    ]
    assert sorted(map(tuple, block_sums.blocks().collect())) == expected


def test_incremental_updates_handle_replays_late_messages_and_write_failures(
    spark, tmp_path, monkeypatch, messages
):
    def fail_on_sums_write(store, number, df, original=NumberedTableStore.write):
        if "n_cells" in df.columns:
            raise OSError("this write is made to fail")
        original(store, number, df)

    block_sums = IncrementalBlockSums(spark, str(tmp_path), FITTED_MODEL)
    block_sums.load(make_matrix_df(spark, FOUR_ROWS))
    feed_df = messages(
        (3, 1, True, FOUR_ROWS[1]),
        (4, 3, False, [1.0]),
        (5, 9, False, [0.0, 9.0, 0.0, 9.0]),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(NumberedTableStore, "write", fail_on_sums_write)
        block_sums.apply(feed_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        block_sums.apply(feed_df)
    assert [
        block_sums.apply(feed_df),
        block_sums.apply(feed_df),
        block_sums.apply(messages((2, 1, False, FOUR_ROWS[1]))),
    ] == [1, 1, 1]
    assert_rows_equal(
        block_sums.blocks(),
        [(0, 0, 6, 6, 1), (0, 1, 6, 52, 52 / 6), (1, 0, 0, 0, 0), (1, 1, 0, 0, 0)],
    )

    assert block_sums.apply(messages((6, 9, False, FOUR_ROWS[1]))) == 2
    assert_rows_equal(
        block_sums.blocks(),
        [(0, 0, 4, 6, 1.5), (0, 1, 4, 34, 8.5), (1, 0, 2, 13, 6.5), (1, 1, 2, 7, 3.5)],
    )
    assert sorted(row.row_id for row in block_sums.matrix().collect()) == [0, 2, 3, 9]
    with pytest.raises(StateConflict):
        block_sums.load(make_matrix_df(spark, FOUR_ROWS))


@pytest.mark.parametrize(
    "min_file_rows", [1, keyed_table.MIN_FILE_ROWS], ids=["several files", "one file"]
)
def test_load_scans_input_twice_and_apply_scans_feed_once(
    spark, tmp_path, messages, monkeypatch, min_file_rows
):
    def with_read_counter(df):
        def count_rows(batches):
            for batch in batches:
                n_read.add(len(batch))
                yield batch

        n_read = spark.sparkContext.accumulator(0)
        return df.mapInArrow(count_rows, df.schema), n_read

    monkeypatch.setattr(keyed_table, "MIN_FILE_ROWS", min_file_rows)
    matrix_df, rows_read = with_read_counter(make_matrix_df(spark, FOUR_ROWS))
    feed_df, messages_read = with_read_counter(
        messages((1, 1, True, None), (2, 9, False, [1.0]), (3, 9, False, FOUR_ROWS[1]))
    )
    block_sums = IncrementalBlockSums(spark, str(tmp_path), FITTED_MODEL)
    block_sums.load(matrix_df)
    assert block_sums.apply(feed_df) == 1 and (
        rows_read.value,
        messages_read.value,
    ) == (2 * 4, 3)
    assert_rows_equal(block_sums.blocks(), block_sums.blocks(revision=0).collect())


@pytest.mark.parametrize(
    "rows, n_cells",
    [
        ([], 4),
        ([(1, None), (2, [])], 4),
        ([(0, FOUR_ROWS[0]), (1, FOUR_ROWS[1]), (1, FOUR_ROWS[1])], 12),
    ],
    ids=["empty", "broken", "repeated id"],
)
def test_load_accepts_edge_case_input_and_message_upserts_one_row(
    spark, tmp_path, messages, rows, n_cells
):
    block_sums = IncrementalBlockSums(spark, str(tmp_path), FITTED_MODEL)
    block_sums.load(
        spark.createDataFrame(rows, "row_id bigint, features array<double>")
    )
    assert block_sums.apply(messages()) == 0
    assert block_sums.apply(messages(*[(1, 1, False, FOUR_ROWS[2])] * 2)) == 1
    assert sum(block.n_cells for block in block_sums.blocks().collect()) == n_cells


@pytest.mark.parametrize(
    "ids",
    [
        [i**3 for i in range(-20, 20)],
        [None, None, 1, *[5] * 30, 9],
        [-(2**63), 0, 2**63 - 2, 2**63 - 1],
    ],
    ids=["uneven", "null and repeated", "extreme"],
)
def test_load_writes_all_rows_to_files_with_disjoint_id_ranges(
    spark, tmp_path, monkeypatch, ids
):
    monkeypatch.setattr(keyed_table, "MIN_FILE_ROWS", 1)
    rows = [(row_id, FOUR_ROWS[0]) for row_id in reversed(ids)]
    block_sums = IncrementalBlockSums(spark, str(tmp_path), FITTED_MODEL)
    block_sums.load(
        spark.createDataFrame(rows, "row_id bigint, features array<double>")
    )
    assert_rows_equal(
        block_sums.matrix().select("row_id"), [(row_id,) for row_id in ids]
    )
    file_stats_df = (
        block_sums.matrix()
        .groupBy("_metadata.file_name")
        .agg(F.min("row_id"), F.max("row_id"))
    )
    id_ranges = sorted(id_range for _, *id_range in file_stats_df.collect())
    assert len(id_ranges) > 1 and all(
        lower[1] < upper[0] for lower, upper in zip(id_ranges, id_ranges[1:])
    )
