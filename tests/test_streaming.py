"""Tests for streaming jobs with restarts, replayed batches, duplicates and late data. All messages are synthetic."""

import gzip
import os
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tartan.errors import StateConflict
from tartan.frames import dataframe_from_rows
from tartan.operators.assignment import score_rows
from tartan.session import session_settings
from tartan.sources.feed import FEED_SCHEMA, read_feed
from tartan.sources.keyed_table import NumberedTableStore
from tartan.streaming.aggregates import HourlyClusterStats, RunningPrototypes
from tartan.streaming.assignments import AssignmentLog, CurrentAssignments
from tartan.streaming.base import StreamJob
from tartan.streaming.csv_folder import CsvFolderCounts, watch_folder
from tartan.streaming.daily_refit import DailyRefit
from tartan.streaming.drift import DriftMonitor
from tests import brute_force as brute
from tests.comparison import assert_rows_equal
from tests.small import (
    FITTED_MODEL,
    FOUR_ROWS,
    INITIAL_MODEL,
    make_matrix_df,
    get_shuffled_columns,
)

A, B, C, D = FOUR_ROWS


def make_message(
    arrival_id, features, row_id=0, sent=datetime(2025, 4, 1, 9), day=1, withdrawn=False
) -> tuple:
    return (
        arrival_id,
        row_id,
        None,
        sent,
        datetime(2025, 4, day, 23, 59),
        withdrawn,
        features,
    )


def delete_last_commit(job: StreamJob) -> None:
    """Delete the last checkpoint commit to force a replay, simulating a crash between a batch's writes and commit."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdecimal()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes one feed file per batch and restarts the job to process them."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def deliver_batches(job: StreamJob, *batches: list[tuple]) -> None:
        for batch_id, batch in enumerate(batches, len(list(feed_dir.iterdir()))):
            pq.write_table(
                dataframe_from_rows(spark, FEED_SCHEMA, batch).toArrow(),
                feed_dir / f"{batch_id}.parquet",
            )
            os.utime(feed_dir / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
        job.catch_up(read_feed(spark, str(feed_dir), files_per_batch=1))

    return deliver_batches


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


def test_every_message_is_assigned_or_quarantined_exactly_once(spark, folder, deliver):
    job = AssignmentLog(spark, folder, FITTED_MODEL)
    deliver(job)
    assert job.assignments().collect() == []
    deliver(
        job,
        [
            make_message(1, A),
            make_message(1, A),
            make_message(2, [1.0]),
            make_message(3, B, withdrawn=True),
        ],
    )
    delete_last_commit(job)
    deliver(
        AssignmentLog(spark, folder, FITTED_MODEL),
        [make_message(4, D, row_id=7), make_message(1, A), make_message(2, [1.0])],
    )
    assert_rows_equal(job.assignments(), [(1, 0, 0, 1.0), (4, 7, 1, 1.5)])
    assert_rows_equal(job.quarantine(), [(2, 0, [1.0])])
    with pytest.raises(StateConflict):
        AssignmentLog(spark, folder, INITIAL_MODEL)


def test_prototypes_are_published_after_each_batch(spark, folder, deliver):
    job = RunningPrototypes(spark, folder, FITTED_MODEL, temperature=1.0)
    assert_rows_equal(job.prototypes(), [(*block, 0, 0) for block in np.ndindex(2, 2)])
    deliver(job, [make_message(1, A), make_message(2, B), make_message(9, None)])
    delete_last_commit(job)
    deliver(job, [make_message(3, C), make_message(4, D), make_message(1, A)])
    assert {row.n_cells for row in job.prototypes(batch_no=0).collect()} == {2}
    final_rows = sorted(job.prototypes().collect())
    assert {row.n_cells for row in final_rows} == {4}
    assert [row.prototype for row in final_rows] == pytest.approx(
        [4.040167, 6.094304, 5.170069, 5.195460], abs=1e-6
    )


def test_late_message_updates_its_event_time_window(spark, folder, deliver):
    job = HourlyClusterStats(spark, folder, FITTED_MODEL)
    old_event_time = datetime(2019, 3, 31, 2, 30)
    deliver(job, [make_message(1, A, sent=old_event_time), make_message(2, B)])
    delete_last_commit(job)
    deliver(
        job,
        [
            make_message(3, [0.5, 8.5, 1.5, 9.5], sent=old_event_time),
            make_message(2, B),
        ],
    )
    assert_rows_equal(
        job.hours(),
        [(date(2019, 3, 31), 2, 0, 2, 1.5, 2.0), (date(2025, 4, 1), 9, 1, 1, 1.5, 1.5)],
    )


def test_stale_messages_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, folder, deliver
):
    job = CurrentAssignments(spark, folder, FITTED_MODEL)
    stale_time = datetime(2025, 1, 1)
    job.load(make_matrix_df(spark, FOUR_ROWS))
    deliver(
        job,
        [
            make_message(5, B, row_id=0),
            make_message(6, B, row_id=1, withdrawn=True),
            make_message(7, [], row_id=2),
        ],
    )
    delete_last_commit(job)
    job.load(make_matrix_df(spark, []))
    stale_messages = [
        make_message(4, A, row_id=0),
        make_message(8, A, row_id=1, sent=stale_time),
        make_message(9, A, row_id=2, sent=stale_time),
    ]
    deliver(job, [*stale_messages, make_message(10, C, row_id=20)])
    assert_rows_equal(
        job.assignments(), [(0, 5, 1, 1.5), (3, None, 1, 1.5), (20, 10, 0, 1.0)]
    )


def test_each_csv_file_is_counted_exactly_once(spark, folder, tmp_path):
    input_dir = tmp_path / "drop"
    job = CsvFolderCounts(spark, folder, FITTED_MODEL)
    (input_dir / "later").mkdir(parents=True)
    (input_dir / "a.csv").write_text("1,1,1,1,1\n1,9,2,8,0\n\n7,3,6,4,1\n2,8,1,9,0\n")
    job.catch_up(watch_folder(spark, str(input_dir)))
    delete_last_commit(job)
    (input_dir / "later" / "a.csv").write_text("\n6,4,7,5,1\n")
    job.catch_up(watch_folder(spark, str(input_dir)))
    assert_rows_equal(
        job.counts().drop("file_path"),
        [("a.csv", 0, 2, 2.0), ("a.csv", 1, 1, 1.5), ("a.csv", 1, 1, 1.5)],
    )
    assert_rows_equal(job.quarantine().drop("file_path"), [("a.csv", 3, "", "blank")])


def test_large_csv_file_is_counted_per_split_without_shuffling_lines(
    spark, folder, tmp_path, monkeypatch
):
    def spy_write(store, number, df, original_write=NumberedTableStore.write):
        shuffled_columns.update(get_shuffled_columns(df))
        original_write(store, number, df)

    shuffled_columns = set()
    job = CsvFolderCounts(spark, folder, FITTED_MODEL)
    monkeypatch.setattr(NumberedTableStore, "write", spy_write)
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "a.csv").write_text("1,9,2,8,0\n" * 3000 + "made-up junk\n")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "4000",
    }
    with session_settings(spark, settings):
        job.catch_up(watch_folder(spark, f"{tmp_path}/drop"))
    assert "row_cluster" in shuffled_columns and not shuffled_columns & {
        "raw_text",
        "features",
    }
    assert_rows_equal(job.counts().drop("file_path"), [("a.csv", 0, 2999, 2999.0)])
    assert_rows_equal(
        job.quarantine().select("line_no", "reason"), [(3001, "wrong_width")]
    )


def test_compressed_csv_file_is_scored_across_multiple_partitions(
    spark, folder, tmp_path, monkeypatch
):
    def spy_score_rows(df, model):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return score_rows(df, model)

    partition_sizes = []
    job = CsvFolderCounts(spark, folder, FITTED_MODEL, compressed=True)
    monkeypatch.setattr("tartan.streaming.csv_folder.score_rows", spy_score_rows)
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "a.csv.gz").write_bytes(
        gzip.compress(b"1,9,2,8,0\n" * 6000 + b"made-up junk\n")
    )
    (tmp_path / "drop" / "b.csv").write_text("a,b,c,d,class\n6,4,7,5,1\n")
    job.catch_up(watch_folder(spark, f"{tmp_path}/drop"))
    assert 0 < max(partition_sizes) < 3000
    assert_rows_equal(
        job.counts().drop("file_path"),
        [("a.csv.gz", 0, 5999, 5999.0), ("b.csv", 1, 1, 1.5)],
    )
    assert_rows_equal(
        job.quarantine().select("line_no", "reason"), [(6001, "wrong_width")]
    )


def test_daily_refit_trains_once_on_all_rows_of_each_day(spark, folder, deliver):
    matrix = np.random.default_rng(0).normal(np.tile(FOUR_ROWS, (6, 1)))
    days = np.repeat([1, 2, 5], 8)
    messages = [
        make_message(i, row.tolist(), day=day)
        for i, (row, day) in enumerate(zip(matrix, days))
    ]

    def assert_trained_on(row_slice: slice, trained_days: list[int]) -> None:
        state = (INITIAL_MODEL.prototypes, INITIAL_MODEL.col_clusters)
        versions = job.versions()
        assert [day.day for day in versions] == trained_days
        for day, model in versions.items():
            state = brute.cocluster(
                matrix[row_slice][days[row_slice] == day.day],
                state,
                iterations=1,
                **brute.DOUBLE_KMEANS_SETTINGS,
            )
            assert (
                model.prototypes == pytest.approx(state[0])
                and (model.col_clusters == state[1]).all()
            )

    def get_first_model_mtime() -> int:
        return Path(folder, "versions", "2025-04-01", "model.json").stat().st_mtime_ns

    job = DailyRefit(spark, folder, INITIAL_MODEL)
    deliver(job, messages[1:5], messages[4:11])
    assert_trained_on(slice(1, 11), [1])
    original_mtime = get_first_model_mtime()
    delete_last_commit(job)
    deliver(job, messages[11:])
    job.finish()
    assert_trained_on(slice(1, None), [1, 2, 5])
    assert get_first_model_mtime() == original_mtime

    deliver(job, messages[:1], messages[:2])
    job.finish()
    assert_trained_on(slice(None), [1, 2, 5])


def make_noisy_batch(
    rng, batch_id: int, shift: float = 0.0, size: int = 40
) -> list[tuple]:
    rows = rng.normal(np.tile(FOUR_ROWS, (size // 4, 1)) + shift)
    return [
        make_message(1000 * batch_id + i, row.tolist()) for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize("seed", range(3))
def test_feed_without_drift_does_not_trigger_retraining(spark, folder, seed):
    job = DriftMonitor(spark, folder, FITTED_MODEL, min_rows=40)
    rng = np.random.default_rng(seed)
    for batch_id in range(6):
        outliers = [make_message(-batch_id, [1e6] * 4)] * (batch_id % 2)
        job.apply_batch(
            dataframe_from_rows(
                spark, FEED_SCHEMA, make_noisy_batch(rng, batch_id) + outliers
            ),
            batch_id,
        )
    assert [check.verdict for check in sorted(job.checks().collect())] == [
        "baseline"
    ] + ["steady"] * 5
    assert [path.name for path in Path(folder, "window").iterdir()] == ["0"]


def test_degraded_model_is_retrained_while_streaming(spark, folder, deliver):
    job = DriftMonitor(spark, folder, FITTED_MODEL, min_rows=40)
    rng = np.random.default_rng(0)
    assert job.checks().collect() == []
    first_batch = make_noisy_batch(rng, 0)
    deliver(
        job,
        first_batch,
        first_batch,
        make_noisy_batch(rng, 1, 2.0, size=20),
        make_noisy_batch(rng, 2, 2.0, size=20),
    )
    delete_last_commit(job)
    deliver(job, make_noisy_batch(rng, 3, 2.0), make_noisy_batch(rng, 4, 2.0))
    checks = sorted(job.checks().collect())
    assert [(check.n_rows, check.model_version, check.verdict) for check in checks] == [
        (40, 0, "baseline"),
        (0, 0, "waiting"),
        (20, 0, "waiting"),
        (20, 0, "retrained"),
        (40, 1, "baseline"),
        (40, 1, "steady"),
    ]
    assert max(check.mean_sq_dist for check in checks[4:]) < checks[3].mean_sq_dist / 2
    assert job.version(1).prototypes == pytest.approx(
        FITTED_MODEL.prototypes + 2, abs=0.5
    )
    assert_rows_equal(job.scores().groupBy("model_version").count(), [(0, 80), (1, 80)])
    with pytest.raises(StateConflict, match="settings"):
        DriftMonitor(spark, folder, FITTED_MODEL, min_rows=40, max_ratio=2.0)
