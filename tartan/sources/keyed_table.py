"""Plain Parquet tables that support incremental updates, committed in numbered steps."""

import math
import time
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tartan.errors import StateConflict
from tartan.frames import broadcast_if_small, cached, dataframe_from_rows
from tartan.storage import (
    OwnedFiles,
    SnapshotLog,
    list_folders_containing,
    list_names,
    generate_unique_name,
)

# Existing files are compacted with a batch only if they hold at most this many times its row count, which bounds
# write amplification.
MERGE_RATIO = 2
# A load is parallelised across all cores only if each task gets at least this many rows.
MIN_FILE_ROWS = 8192
# Minimum number of quantiles per file needed to partition rows into files of roughly equal size.
MIN_FILE_QUANTILES = 4


class NumberedTableStore:
    """A directory of numbered Parquet tables (parts). Rewriting a part overwrites it; incomplete parts are not listed."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def write(self, number: int, df: DataFrame) -> None:
        """Write `df` as part `number`."""
        writer = df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self._folder}/{number}")

    def numbers(self, up_to: int | None = None) -> list[int]:
        """Return the committed part numbers in ascending order."""
        numbers = (
            int(name)
            for name in list_folders_containing(self._spark, self._folder, "_SUCCESS")
            if name.isdecimal()
        )
        return sorted(number for number in numbers if up_to is None or number <= up_to)

    def latest(self, up_to: int | None = None) -> int | None:
        """Return the highest committed part number, or None if there is none."""
        return max(self.numbers(up_to), default=None)

    def read(self, *numbers: int) -> DataFrame:
        """Read the given parts into one DataFrame."""
        if not numbers:
            return dataframe_from_rows(self._spark, self._schema, [])
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._folder}/{number}" for number in numbers)
        )


def get_latest_versions(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `version` per key, nulls lowest. Hot keys are pre-aggregated before the shuffle."""
    latest = F.max_by(F.struct("*"), F.struct(*version)).alias("latest")
    # Selecting the key from the grouping columns preserves the output partitioning, so a later join avoids a shuffle.
    columns = (
        name if name in key else F.col("latest")[name].alias(name)
        for name in df.columns
    )
    return df.groupBy(*key).agg(latest).select(*columns)


def _find_range_id(rank: Column, boundaries: Sequence[int], offset: int = 0) -> Column:
    """Return `offset` plus the number of sorted `boundaries` below `rank`, by binary search. Null maps to the first range."""
    if not boundaries:
        return F.lit(offset)
    middle = len(boundaries) // 2
    upper_range_id = _find_range_id(rank, boundaries[middle + 1 :], offset + middle + 1)
    return F.when(rank > boundaries[middle], upper_range_id).otherwise(
        _find_range_id(rank, boundaries[:middle], offset)
    )


class _FileStats(NamedTuple):
    """Statistics for a Parquet file: its row count and its minimum (`low`) and maximum (`high`) key rank."""

    low: int
    high: int
    n_rows: int
    name: str | None = None


def _merge_file_stats(files: Sequence[_FileStats]) -> _FileStats:
    lows, highs, row_counts, _ = zip(*files)
    return _FileStats(min(lows), max(highs), sum(row_counts))


@dataclass(frozen=True)
class _Snapshot:
    """Table state after a step: `base` files with disjoint keys, plus `runs` of delta files, oldest first."""

    number: int
    step: int | None
    base: list[_FileStats]
    runs: list[list[_FileStats]]

    def files(self) -> list[_FileStats]:
        return [*self.base, *chain(*self.runs)]

    def base_around(
        self, key_range: _FileStats
    ) -> tuple[list[_FileStats], list[_FileStats], list[_FileStats]]:
        """Split the base files into those below, overlapping and above `key_range`, each in key order."""
        groups = [], [], []
        for file in sorted(self.base):
            groups[(file.high >= key_range.low) + (file.low > key_range.high)].append(
                file
            )
        return groups


class KeyedTable:
    """A table with one current row per key: the row with the highest `version`. Keys must not be null.

    Conflicts are resolved by version alone, so changes may be late, duplicated or out of order. A delete is stored
    as an ordinary row (a tombstone), which readers filter out and which prevents older versions from reappearing.

    Rows are stored in immutable Parquet files, range-partitioned by key. Each step writes new files, then commits a
    snapshot listing the current files and their key ranges. A batch therefore reads only files that may contain its
    keys, and a DataFrame stays pinned to the snapshot it was created from. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str],
        rank: str | None = None,
        file_rows: int = 2_000_000,
        retention_seconds: float = 86_400,
    ):
        """`rank` is an integer SQL expression that increases monotonically with the key (default: the first key column).

        Files hold up to about `file_rows` rows. Files written by this instance are deleted `retention_seconds` after
        a step supersedes them. Superseded files from earlier instances are left in place; see `unused_files`.
        """
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._key = list(key)
        self._version = list(version)
        self._rank = F.expr(f"bigint({rank or key[0]})")
        self._file_rows = file_rows
        self._retention_seconds = retention_seconds
        self._snapshots = SnapshotLog(spark, f"{folder}/snapshots")
        self._own = OwnedFiles(spark)
        self._replaced = deque()

    @property
    def step(self) -> int | None:
        """The last committed step number, if any."""
        return self._snapshot().step

    def load(
        self, df: DataFrame, n_rows: int | None = None, quantiles: Sequence[int] = ()
    ) -> None:
        """Write the initial load as step 0, replacing any existing rows. `df` must have one row per key.

        Passing `n_rows` avoids a scan, and passing evenly spaced `quantiles` of the rank avoids another. Both affect
        only file boundaries, never the table's contents.
        """
        snapshot = self._snapshot()
        n_rows = df.count() if n_rows is None else n_rows
        n_tasks = min(
            n_rows // MIN_FILE_ROWS, self._spark.sparkContext.defaultParallelism
        )
        self._commit(snapshot, 0, self._write(df, n_rows, n_tasks, quantiles), [])

    def upsert(self, step: int, changes_df: DataFrame) -> None:
        """Upsert `changes_df` (one row per key) as `step`, compacting it with existing files as `MERGE_RATIO` allows.

        The batch is compacted with the latest delta runs, keeping the run count logarithmic. Once large relative to
        the base files it overlaps, it is merged into the base along with small adjacent files. Columns outside the
        table schema are dropped, so a wider DataFrame that is already cached does not need to be cached again.
        """
        snapshot = self._snapshot()
        with cached(changes_df):
            changes_df = changes_df.select(*StructType.fromDDL(self._schema).names)
            batch_stats = _FileStats(
                *changes_df.agg(
                    F.min(self._rank), F.max(self._rank), F.count("*")
                ).first()
            )
            if not batch_stats.n_rows:
                return self._commit(snapshot, step, snapshot.base, snapshot.runs)
            merge_inputs, runs = [batch_stats], list(snapshot.runs)

            def is_within_merge_ratio(files: list[_FileStats]) -> bool:
                return (
                    sum(file.n_rows for file in files)
                    <= MERGE_RATIO * _merge_file_stats(merge_inputs).n_rows
                )

            while runs and is_within_merge_ratio(runs[-1]):
                merge_inputs += runs.pop()
            below, overlapping, above = snapshot.base_around(
                _merge_file_stats(merge_inputs)
            )
            if merge_into_base := is_within_merge_ratio(overlapping):
                merge_inputs += overlapping
                for files, adjacent_idx in ((below, -1), (above, 0)):
                    while (
                        files
                        and 2 * files[adjacent_idx].n_rows < self._file_rows
                        and is_within_merge_ratio([files[adjacent_idx]])
                    ):
                        merge_inputs.append(files.pop(adjacent_idx))
            merged_df = (
                self._latest(changes_df.unionByName(self._scan(merge_inputs[1:])))
                if merge_inputs[1:]
                else changes_df
            )
            new_files = self._write(merged_df, _merge_file_stats(merge_inputs).n_rows)
        self._commit(
            snapshot,
            step,
            *(
                (below + new_files + above, runs)
                if merge_into_base
                else (snapshot.base, [*runs, new_files])
            ),
        )

    def read(self, step: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of an earlier `step`. Only changed keys are deduplicated on read."""
        snapshot = self._snapshot(step)
        if not (delta_files := list(chain(*snapshot.runs))):
            return self._scan(snapshot.base)
        below, overlapping, above = snapshot.base_around(
            delta_stats := _merge_file_stats(delta_files)
        )
        changes_df = self._scan(delta_files)
        base_df = self._scan(overlapping)
        keys = broadcast_if_small(
            changes_df.select(*self._key), delta_stats.n_rows * len(self._key)
        )
        merged_df = self._latest(
            changes_df.unionByName(base_df.join(keys, self._key, "left_semi"))
        )
        return (
            self._scan(below + above)
            .unionByName(base_df.join(keys, self._key, "left_anti"))
            .unionByName(merged_df)
        )

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the distinct `keys`, skipping files whose key range contains none of them."""
        files = self._snapshot().files()
        bounds = np.array(
            [(file.low, file.high) for file in files], dtype=np.int64
        ).reshape(-1, 2)
        unique_bounds = np.unique(bounds)

        def get_interval_ids(ranks: pa.Array) -> pa.Array:
            """Map ranks to ordered IDs, one per file bound or gap between bounds. Only IDs are collected, never keys."""
            return pa.array(
                np.searchsorted(unique_bounds, ranks)
                + np.searchsorted(unique_bounds, ranks, "right")
            )

        counts = (
            keys.groupBy(
                F.arrow_udf(get_interval_ids, "bigint")(self._rank).alias("stretch")
            )
            .count()
            .toArrow()
        )
        requested_ids, (low_ids, high_ids) = np.sort(counts["stretch"]), map(
            get_interval_ids, bounds.T
        )
        file_mask = requested_ids.searchsorted(low_ids) < requested_ids.searchsorted(
            high_ids, "right"
        )
        candidates_df = self._scan(
            [file for file, is_needed in zip(files, file_mask) if is_needed]
        )
        keys = broadcast_if_small(
            keys.select(*self._key), int(np.sum(counts["count"])) * len(self._key)
        )
        return self._latest(candidates_df.join(keys, self._key, "left_semi"))

    def unused_files(self) -> list[str]:
        """List files not referenced by the current snapshot. They can be deleted once no reader or writer needs them."""
        folders = (
            f"{self._folder}/data/{name}"
            for name in list_names(self._spark, f"{self._folder}/data")
        )
        paths = {
            f"{folder}/{name}"
            for folder in folders
            for name in list_names(self._spark, folder)
        }
        return sorted(paths.difference(self._paths(self._snapshot().files())))

    def _snapshot(self, step: int | None = None) -> _Snapshot:
        for number in reversed(self._snapshots.numbers()):
            metadata = self._snapshots.read(number)
            if step in (None, metadata["step"]):
                base, *runs = (
                    [_FileStats(*file) for file in files]
                    for files in (metadata["base"], *metadata["runs"])
                )
                return _Snapshot(number, metadata["step"], base, runs)
        if step is not None:
            raise StateConflict(f"{self._folder} has no snapshot of step {step}")
        if "manifest.json" in list_names(self._spark, self._folder):
            raise StateConflict(
                f"{self._folder} holds a table of hash buckets; load its rows into a new folder"
            )
        return _Snapshot(0, None, [], [])

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_versions(df, self._key, self._version)

    def _paths(self, files: Sequence[_FileStats]) -> list[str]:
        return [f"{self._folder}/data/{file.name}" for file in files]

    def _scan(self, files: Sequence[_FileStats]) -> DataFrame:
        if not files:
            return dataframe_from_rows(self._spark, self._schema, [])
        return self._spark.read.schema(self._schema).parquet(*self._paths(files))

    def _in_ranges(
        self, df: DataFrame, n_files: int, quantiles: Sequence[int]
    ) -> DataFrame:
        """Range-partition `df` by key, one partition per file. With too few `quantiles`, Spark scans it for boundaries."""
        if len(quantiles) < MIN_FILE_QUANTILES * n_files:
            return df.repartitionByRange(n_files, *self._key)
        boundaries = [
            quantiles[len(quantiles) * i // n_files] for i in range(1, n_files)
        ]
        return df.repartitionById(n_files, _find_range_id(self._rank, boundaries))

    def _write(
        self,
        df: DataFrame,
        n_rows: int,
        n_tasks: int = 1,
        quantiles: Sequence[int] = (),
    ) -> list[_FileStats]:
        dir_name = generate_unique_name()
        n_files = max(1, n_tasks, math.ceil(n_rows / self._file_rows))
        path = f"{self._folder}/data/{dir_name}"
        self._in_ranges(df, n_files, quantiles).sortWithinPartitions(
            *self._key
        ).write.parquet(path)
        by_file = (
            self._spark.read.schema(self._schema)
            .parquet(path)
            .groupBy("_metadata.file_name")
        )
        stats_rows = by_file.agg(
            F.min(self._rank), F.max(self._rank), F.count("*")
        ).collect()
        files = sorted(
            _FileStats(*stats, f"{dir_name}/{file_name}")
            for file_name, *stats in stats_rows
        )
        self._own.add(self._paths(files))
        return files

    def _commit(
        self,
        parent_snapshot: _Snapshot,
        step: int,
        base: list[_FileStats],
        runs: list[list[_FileStats]],
    ) -> None:
        self._snapshots.add(
            parent_snapshot.number + 1, {"step": step, "base": base, "runs": runs}
        )
        self._own.add([self._snapshots.path(parent_snapshot.number + 1)])
        superseded_files = set(parent_snapshot.files()).difference(base, *runs)
        self._replaced.append(
            (
                time.monotonic(),
                [
                    self._snapshots.path(parent_snapshot.number),
                    *self._paths(superseded_files),
                ],
            )
        )
        while (
            self._replaced
            and time.monotonic() - self._replaced[0][0] >= self._retention_seconds
        ):
            self._own.remove(self._replaced.popleft()[1])
