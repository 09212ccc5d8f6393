"""Tests for text sources, model persistence, keyed table upserts and shared storage."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tartan import storage
from tartan.errors import InvalidModel, InvalidSettings, StateConflict
from tartan.frames import dataframe_from_rows
from tartan.models import BlockModel
from tartan.operators.ordering import OrderedRows
from tartan.queries.tables import LINES_SCHEMA, read_table
from tartan.session import session_settings
from tartan.sources.delimited import parse_csv, parse_labeled
from tartan.sources.keyed_table import KeyedTable, get_latest_versions
from tartan.sources.lines import parsed_lines
from tartan.sources.model_store import (
    load_map,
    load_model,
    get_model_by_name,
    save_model,
)
from tartan.sources.sinks import write_assignment_json, write_ordered_csv
from tests.comparison import assert_rows_equal
from tests.small import (
    FITTED_MODEL,
    SQUARE_MAP,
    get_physical_plan,
    get_shuffled_columns,
    read_part_file_lines,
)


def read_all_lines(spark, path) -> list:
    with parsed_lines(spark, str(path), lambda df: df) as lines_df:
        return sorted(lines_df.collect())


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path):
    files = {
        "a b+c%.csv": ["x" * (i % 23) for i in range(400)],
        "b.csv": ["only"],
        "c.csv": [],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    files["d.csv.gz"] = ["1"] * 300
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b"1\n" * 300))

    unsplit_rows = read_all_lines(spark, tmp_path)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert read_all_lines(spark, tmp_path) == unsplit_rows
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert [row[1:] for row in unsplit_rows] == expected
    assert len({row.line_id for row in unsplit_rows}) == len(unsplit_rows)


def test_large_file_is_parsed_per_split_without_shuffle_or_staging(spark, tmp_path):
    lines = [
        "a,b,class",
        *(f"{i},0.5,1" if i % 999 else "made-up junk" for i in range(5000)),
    ]
    (tmp_path / "large.csv").write_text("\n".join(lines))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "5500",
    }
    paths_before = set(checkpoint_dir.rglob("*"))
    with session_settings(spark, settings):
        with parsed_lines(
            spark, str(tmp_path), lambda df: parse_csv(df, 2, has_header=False)
        ) as parsed_df:
            with_partition_df = parsed_df.withColumn("task", F.spark_partition_id())
            rows = with_partition_df.collect()
            assert not get_shuffled_columns(with_partition_df) & {
                "raw_text",
                "value",
                "features",
            }
    assert (
        set(checkpoint_dir.rglob("*")) == paths_before
        and np.bincount([row.task for row in rows]).max() < 600
    )
    lines_df = dataframe_from_rows(
        spark,
        LINES_SCHEMA,
        ((i, "large.csv", i, line) for i, line in enumerate(lines, 1)),
    )
    assert_rows_equal(
        parse_csv(lines_df, 2, has_header=False), [row[:-1] for row in rows]
    )


def collect_parse_results(spark, parser, lines) -> list[tuple]:
    lines_df = dataframe_from_rows(
        spark, LINES_SCHEMA, ((i, "f", i, line) for i, line in enumerate(lines, 1))
    )
    return [
        row.reason or (row.features, row.cls)
        for row in parser(lines_df).orderBy("line_id").collect()
    ]


def test_parse_csv_reports_first_matching_rejection_reason(spark):
    # Synthetic, deliberately malformed lines. The first is a header although it looks like data.
    lines = ["1,2,3", " -1.9 ,.4,2.7,,", " \t", "1,2", "1,2,3, ", "1,,3", "1,2,NaN"]
    reasons = ["blank", "wrong_width", "wrong_width", "bad_number", "bad_number"]
    assert collect_parse_results(spark, lambda df: parse_csv(df, 2), lines) == [
        ([-1.9, 0.4], 2),
        *reasons,
    ]
    unlabeled_results = collect_parse_results(
        spark, lambda df: parse_csv(df, 3, has_class=False), lines
    )
    assert unlabeled_results == [([-1.9, 0.4, 2.7], None), *reasons]


def test_parse_labeled_supports_regex_delimiters(spark):
    # Synthetic lines, some deliberately malformed.
    lines = ["0.5;0 2.0", "2   3;1.9;", ";1;2", "1\N{NO-BREAK SPACE}2 3", "7", ""]
    expected = [
        ([0.5, 0.0], 2),
        ([2.0, 3.0], 1),
        "bad_number",
        "bad_number",
        "wrong_width",
        "blank",
    ]
    assert collect_parse_results(spark, parse_labeled, lines) == expected
    actual = collect_parse_results(
        spark,
        lambda df: parse_labeled(df, r"\|", width=1),
        ["1 | -4e10||", "1||2", "1|2|3"],
    )
    assert actual == [([1.0], -(2**31)), "bad_number", "wrong_width"]


def test_saved_models_round_trip_exactly(spark, tmp_path):
    model = BlockModel(
        np.random.default_rng(0).normal(size=(3, 2)) * [1e-300, 1e300], [1, 0, 1]
    )
    save_model(spark, f"{tmp_path}/model", FITTED_MODEL)
    save_model(spark, f"{tmp_path}/model", model)
    save_model(spark, f"file:{tmp_path}/a map", SQUARE_MAP)
    assert (
        load_model(spark, f"{tmp_path}/model") == model
        and load_map(spark, f"{tmp_path}/a map") == SQUARE_MAP
    )


def test_loading_missing_or_wrong_type_model_raises(spark, tmp_path, awkward_dir):
    save_model(spark, f"{tmp_path}/map", SQUARE_MAP)
    with pytest.raises(InvalidModel, match="not a BlockModel"):
        load_model(spark, f"{tmp_path}/map")
    with pytest.raises(InvalidModel, match="no model is saved"):
        load_model(spark, f"{tmp_path}/nothing")
    with pytest.raises(InvalidModel, match="'retired'"):
        get_model_by_name(read_table(spark, awkward_dir, "block_models"), "retired")


KEYED_SCHEMA = "key int, version int, value string"


def test_keyed_table_keeps_latest_version_after_replay_compaction_and_crash(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, str(tmp_path), KEYED_SCHEMA, ["key"], ["version"], file_rows=2
    )
    assert table.read().collect() == [] and table.step is None
    table.load(
        dataframe_from_rows(
            spark, KEYED_SCHEMA, [(1, None, "first"), (2, None, "first")]
        )
    )
    steps = [
        (1, [(1, 5, "newer"), (3, 1, "added")]),
        (2, [(1, 4, "late")]),
        (2, [(1, 4, "late")]),
        (3, [(3, 2, None)]),
    ]
    for step, rows in [*steps, (4, [])]:
        table.upsert(step, dataframe_from_rows(spark, KEYED_SCHEMA, rows))
    monkeypatch.setattr(storage, "write_json", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.upsert(
            5,
            dataframe_from_rows(
                spark, KEYED_SCHEMA, [(key, 9, "never committed") for key in range(9)]
            ),
        )

    assert table.step == 4
    assert_rows_equal(table.read(), [(1, 5, "newer"), (2, None, "first"), (3, 2, None)])
    assert_rows_equal(
        table.look_up(dataframe_from_rows(spark, "key int", [(1,), (9,)])),
        [(1, 5, "newer")],
    )


def test_get_latest_versions_handles_nulls_and_duplicates_and_stays_partitioned_by_key(
    spark,
):
    rows = [
        ("old", None, 1),
        ("new", None, 2),
        ("first", 1, None),
        (None, 1, 0),
        *[("twice", 2, None)] * 2,
    ]
    latest_df = get_latest_versions(
        dataframe_from_rows(spark, "value string, key int, version int", rows),
        ["key"],
        ["version"],
    )
    assert_rows_equal(latest_df, [("new", None, 2), (None, 1, 0), ("twice", 2, None)])
    assert (
        get_physical_plan(latest_df.groupBy("key").agg(F.max("value"))).count(
            "Exchange"
        )
        == 1
    )


def versions(spark, keys: range, version: int):
    ids_df = spark.range(keys.start, keys.stop, keys.step)
    return ids_df.selectExpr(
        "int(id) AS key", f"{version} AS version", f"'step {version}' AS value"
    )


def test_lookup_and_upsert_prune_files_by_key(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEYED_SCHEMA, ["key"], ["version"], file_rows=3000
    )
    table.load(versions(spark, range(60_000), 0))
    initial_files = set(table.read().inputFiles())
    recent_keys = range(59_200, 60_200)
    matched_df = table.look_up(
        versions(spark, recent_keys, 0).union(versions(spark, range(1), 0))
    )
    assert (
        len(initial_files) == 20
        and len(matched_df.inputFiles()) == 2
        and matched_df.count() == 801
    )
    for step in (1, 2):
        table.upsert(step, versions(spark, recent_keys, step))
    current_df = table.read()
    assert len(
        initial_files - set(current_df.inputFiles())
    ) == 1 and not get_shuffled_columns(current_df)
    assert_rows_equal(current_df.groupBy("version").count(), [(0, 59_200), (2, 1000)])


def test_existing_dataframe_keeps_its_snapshot_across_merges_and_restarts(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"], ["version"])
    table.load(versions(spark, range(100), 0))
    table.upsert(1, versions(spark, range(0, 100, 10), 1))
    snapshot_df = table.read()
    reopened_table = KeyedTable(
        spark, str(tmp_path), KEYED_SCHEMA, ["key"], ["version"], retention_seconds=0
    )
    for step in (2, 3):
        reopened_table.upsert(step, versions(spark, range(100), step))
    for df in (snapshot_df, table.read(step=1)):
        assert_rows_equal(df.groupBy("version").count(), [(0, 90), (1, 10)])
    assert_rows_equal(table.read().groupBy("version").count(), [(3, 100)])
    assert [Path(path).as_uri() for path in table.unused_files()] == sorted(
        snapshot_df.inputFiles()
    )
    with pytest.raises(StateConflict, match="no snapshot of step 2"):
        table.read(step=2)


def test_appends_and_scattered_upserts_keep_file_count_low(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEYED_SCHEMA, ["key"], ["version"], retention_seconds=0
    )
    table.load(versions(spark, range(1000), 0))
    expected = dict.fromkeys(range(1000), 0)
    initial_files = set(tmp_path.rglob("*.parquet"))
    for step in range(1, 13):
        keys = (
            range(1000 + 10 * step, 1010 + 10 * step)
            if step < 7
            else range(step % 4, 1000, 100)
        )
        table.upsert(step, versions(spark, keys, step))
        expected |= dict.fromkeys(keys, step)
    assert (
        initial_files < (files := set(tmp_path.rglob("*.parquet"))) and len(files) <= 5
    )
    assert_rows_equal(table.read().drop("value"), expected.items())


def test_second_commit_of_same_snapshot_raises_conflict(spark, tmp_path):
    snapshots = storage.SnapshotLog(spark, str(tmp_path))
    snapshots.add(1, {"by": "first"})
    with pytest.raises(StateConflict):
        snapshots.add(1, {"by": "second"})
    assert snapshots.numbers() == [1] and snapshots.read(1) == {"by": "first"}


def test_write_can_be_retried_after_failure_between_commit_and_publish(spark, tmp_path):
    path = tmp_path / "a table"
    for n_rows in (3, 5):
        with pytest.raises(OSError), storage.published(
            spark, str(path)
        ) as staging_path:
            spark.range(9).write.parquet(staging_path)
            raise OSError("this run is made to fail")
        assert storage.write_table(spark.range(n_rows), str(path)).count() == n_rows
    [backup_dir] = (tmp_path / "_replaced.a table").iterdir()
    assert (
        set(tmp_path.iterdir()) == {path, backup_dir.parent}
        and spark.read.parquet(str(backup_dir)).count() == 3
    )
    assert (
        storage.write_table(
            spark.read.parquet(str(path)).filter("id > 0"), str(path)
        ).count()
        == 4
    )


@pytest.mark.parametrize(
    "export",
    [
        lambda df, path: write_ordered_csv(
            OrderedRows(df.selectExpr("string(cls) AS out_line"), 40), path
        ),
        lambda df, path: write_assignment_json(
            df.selectExpr("*", "array() AS features", "0 AS unit_id"), 0, path
        ),
    ],
    ids=["csv", "json"],
)
def test_failed_export_preserves_previous_output(spark, tmp_path, export, monkeypatch):
    def fail_on_publish(spark, source, target, original_rename=storage._rename):
        if source.getName().startswith("_draft"):
            raise OSError("this rename is made to fail")
        original_rename(spark, source, target)

    path = f"{tmp_path}/export"
    export(spark.range(40).selectExpr("id AS cls"), path)
    original_lines = read_part_file_lines(path)
    with pytest.raises(Exception, match="made to fail"):
        export(
            spark.range(40).selectExpr(
                "IF(id < 39, -id, raise_error('this task is made to fail')) AS cls"
            ),
            path,
        )
    monkeypatch.setattr(storage, "_rename", fail_on_publish)
    with pytest.raises(OSError):
        export(spark.range(40).selectExpr("-id AS cls"), path)
    assert len(original_lines) == 40 and read_part_file_lines(path) == original_lines


def test_work_folders_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert storage.new_work_folder(spark, "job").startswith(checkpoint_dir)
    assert storage.new_work_folder(spark, "job") != storage.new_work_folder(
        spark, "job"
    )
    assert all(
        checkpoint_dir in path
        for path in storage.stage(spark.range(3), "ids").inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InvalidSettings, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_creates_checkpoint_dir_when_unset():
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    folder = storage.get_shared_folder(session)
    assert (
        Path(folder).is_dir()
        and storage.get_shared_folder(session) == folder
        and dirs == [None, folder]
    )
