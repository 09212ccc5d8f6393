"""Shared storage utilities: work folders, reliable checkpoints, output publishing and small JSON documents.

All paths go through the Hadoop FileSystem API, so local, HDFS and object store URIs are supported.
"""

import atexit
import json
import logging
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tartan.errors import InvalidSettings, StateConflict

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_MARKER = "_TARTAN"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise InvalidSettings(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tartan-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return `output` if given; otherwise log and return the path of a new work folder."""
    if output is None:
        output = new_work_folder(spark, label)
        log.info("no output folder was given; results go to %s", output)
    return output


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary work folder and delete it when the context exits."""
    folder = new_work_folder(spark, label)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, preserving its partitions and their order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def generate_unique_name() -> str:
    """Generate a unique file name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `StateConflict` unless `path` has no visible files or was written through `published`."""
    if not exists(spark, f"{path}/{OUTPUT_MARKER}") and list_names(spark, path):
        raise StateConflict(
            f"{path} holds files that are not the output of an earlier run"
        )


@contextmanager
def published(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the path of a sibling staging folder that replaces `path` only if the context exits successfully.

    Until then, any previous output stays intact and can even be read as input. It is then moved to the sibling folder
    `_replaced.NAME` and never deleted. Any other content at `path` raises `StateConflict` on entry.
    """
    require_replaceable(spark, path)
    fs, output_dir = _resolve_hadoop_path(spark, path)
    output_dir = fs.makeQualified(output_dir)
    run_id = generate_unique_name()
    staging_path = f"{output_dir.getParent()}/_draft.{output_dir.getName()}.{run_id}"
    _, staging_dir = _resolve_hadoop_path(spark, staging_path)
    _, backup_dir = _resolve_hadoop_path(
        spark, f"{output_dir.getParent()}/_replaced.{output_dir.getName()}/{run_id}"
    )
    try:
        yield staging_path
        fs.create(
            _resolve_hadoop_path(spark, f"{staging_path}/{OUTPUT_MARKER}")[1]
        ).close()
        require_replaceable(spark, path)
        if fs.exists(output_dir):
            fs.mkdirs(backup_dir.getParent())
            _rename(spark, output_dir, backup_dir)
        _rename(spark, staging_dir, output_dir)
    except BaseException:
        if fs.exists(backup_dir) and not fs.exists(output_dir):
            _rename(spark, backup_dir, output_dir)
        fs.delete(staging_dir, True)
        raise
    spark.catalog.refreshByPath(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` as Parquet, replacing any previous output, and return the written table."""
    with published(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write `df` with dynamic partition overwrite, replacing only the partitions it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def stage(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Materialize `df` as a Parquet table in the shared folder, for plans that read it several times."""
    path = new_work_folder(df.sparkSession, label)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, for programs that do not know Spark's default file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_folders_containing(
    spark: SparkSession, folder: str, file_name: str
) -> list[str]:
    """Return the names of the immediate subfolders of `folder` that contain `file_name`, using a single glob."""
    escaped = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, pattern = _resolve_hadoop_path(spark, f"{escaped}/*/{file_name}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    ]


def _rename(spark: SparkSession, source, target, overwrite: bool = False) -> None:
    """Rename a path. Unlike `FileSystem.rename`, raise on failure and never move a folder into an existing one."""
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    rename_option = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE if overwrite else rename_option.NONE
    file_context = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context.getFileContext(fs.getUri(), fs.getConf()).rename(
        source, target, options
    )


def write_json(
    spark: SparkSession, path: str, document: dict, overwrite: bool = True
) -> None:
    """Write a small JSON document to a hidden temp file, then rename it so readers never see a partial write."""
    fs, target = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()
    _rename(spark, temp_path, target, overwrite)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a document written by `write_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class SnapshotLog:
    """A commit log of immutable, numbered JSON snapshots. Adding a snapshot commits the data it references."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def path(self, number: int) -> str:
        """Return the path of the given snapshot."""
        return f"{self._folder}/{number}.json"

    def numbers(self) -> list[int]:
        """Return the existing snapshot numbers in ascending order."""
        stems = (
            name.removesuffix(".json") for name in list_names(self._spark, self._folder)
        )
        return sorted(int(stem) for stem in stems if stem.isdecimal())

    def read(self, number: int) -> dict:
        """Read the given snapshot."""
        return read_json(self._spark, self.path(number))

    def add(self, number: int, document: dict) -> None:
        """Commit a snapshot. If two writers use the same number, the second one fails."""
        if exists(self._spark, self.path(number)):
            raise StateConflict(
                f"another run has written {self.path(number)} meanwhile"
            )
        write_json(self._spark, self.path(number), document, overwrite=False)


class OwnedFiles:
    """Tracks the files and folders a job has written, so that it can only delete its own."""

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, set()

    def add(self, paths: Iterable[str]) -> None:
        """Register paths that the job has just created."""
        self._paths.update(paths)

    def remove(self, paths: Iterable[str]) -> None:
        """Delete the given paths, skipping any that the job did not create."""
        for path in self._paths.intersection(paths):
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)
