"""Helpers for the cluster's shared storage: file system operations, scratch directories and checkpoints."""

import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rotorwake.session import is_local

SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` contains the success marker of a completed Spark write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def is_small(
    spark: SparkSession, path: str, max_bytes: int, max_files: int = 64
) -> bool:
    """Return whether `path` has only a few files totalling at most `max_bytes`. Listing stops once a limit is exceeded."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    pending = [fs.getFileStatus(hadoop_path)]
    total_bytes = 0
    for _ in range(max_files):
        status = pending.pop()
        if status.isDirectory():
            entries = fs.listStatus(status.getPath())
            if len(entries) > max_files:
                return False
            pending.extend(entries)
        else:
            total_bytes += status.getLen()
        if not pending or total_bytes > max_bytes:
            return total_bytes <= max_bytes
    return False


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file exists at or under a path or glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)

    def contains_file(status) -> bool:
        return not status.isDirectory() or any(
            map(contains_file, fs.listStatus(status.getPath()))
        )

    return any(map(contains_file, fs.globStatus(hadoop_path) or []))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names directly under `directory`, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_folder_numbers(spark: SparkSession, directory: str, label: str) -> list[int]:
    """Return N for each `label=N` subdirectory of `directory`, in ascending order."""
    prefix = f"{label}="
    return sorted(
        int(name.removeprefix(prefix))
        for name in list_names(spark, directory)
        if name.startswith(prefix)
    )


def count_numbered_folders(spark: SparkSession, directory: str, label: str) -> int:
    """Count the subdirectories `label=0`, `label=1`, etc. by binary search instead of listing. Assumes no gaps."""

    def is_missing(number: int) -> bool:
        return not exists(spark, f"{directory}/{label}={number}")

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(upper_bound), True, key=is_missing)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to an absolute, percent-encoded URI that resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_uris(spark: SparkSession, pattern: str) -> list[str]:
    """Return the URI of each file or directory matching a path or glob, in `to_absolute_uri` format."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toUri().toASCIIString()
        for status in fs.globStatus(hadoop_path) or []
    ]


def validate_output_path(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Reject an output path that equals or contains an input path, since a rerun would overwrite the input."""
    output_prefix = f"{to_absolute_uri(spark, output_path).rstrip('/')}/"
    for path in input_paths:
        if f"{to_absolute_uri(spark, path)}/".startswith(output_prefix):
            raise ValueError(f"the output {output_path} overlaps the input {path}")


def hash_path(spark: SparkSession, path: str) -> str:
    """Return a deterministic hash of `path` that is safe to use as a path component."""
    return uuid.uuid5(uuid.NAMESPACE_URL, to_absolute_uri(spark, path)).hex


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by `spark.checkpoint.dir`.

    Only a local session without that setting falls back to a temporary folder, which ends with it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="rotorwake-")
        fs, hadoop_path = _resolve_hadoop_path(spark, shared_dir)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _create_unique_dir(spark: SparkSession, label: str) -> str:
    path = f"{get_shared_dir(spark).rstrip('/')}/rotorwake-{label}-{uuid.uuid4().hex}"
    ensure_directory(spark, path)
    return path


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    path = _create_unique_dir(spark, label)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it when the context exits."""
    path = _create_unique_dir(spark, label)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` with `materialise` and also return small aggregates computed in the same pass."""
    metrics = Observation()
    checkpointed = materialise(
        rows.observe(metrics, *(expr.alias(name) for name, expr in aggregates.items()))
    )
    return checkpointed, metrics.get
