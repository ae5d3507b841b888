"""Writers for flight logs, captures and store objects, which need file names that Spark's writers cannot set.

Tasks write the files in parallel. Writes are idempotent: a retried task rewrites the same files.
"""

import hashlib
import logging
import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.arrow_groups import rebatch_by_group
from rotorwake.functions.csv_text import to_csv_line
from rotorwake.functions.file_names import CSV_SUFFIX, LOG_PREFIX
from rotorwake.operators.skew import get_max_task_rows
from rotorwake.schemas import LOG_COLUMNS
from rotorwake.session import get_shuffle_partitions
from rotorwake.storage import (
    to_absolute_uri,
    materialise,
    materialise_with_metrics,
    temporary_folder,
)
from rotorwake.task_files import FolderOpener, TaskFolder, make_folder_opener

log = logging.getLogger(__name__)

_MAX_PUT_ATTEMPTS = 3
_WRITE_RESULT_SCHEMA = "name STRING, kept_bytes BIGINT, block BIGINT, size_bytes BIGINT"


@dataclass(frozen=True)
class _CsvWriter:
    """Executor-side CSV writer with two stages: write blocks of rows, then concatenate multi-block files."""

    opener: FolderOpener
    uri: str
    parts_uri: str
    header: bytes
    block_rows: int
    supersedes_logs: bool

    def _finish(self, folder: TaskFolder, file: dict, chunks: Iterable[bytes]) -> int:
        if file["kept_bytes"]:
            return folder.extend(file["name"], file["kept_bytes"], chunks)
        size = folder.write(file["name"], chain([self.header], chunks))
        if self.supersedes_logs:
            for name, info in folder.entries(
                posixpath.dirname(file["name"]), recursive=False
            ).items():
                if (
                    name != file["name"]
                    and info.base_name.startswith(LOG_PREFIX)
                    and name.endswith(CSV_SUFFIX)
                ):
                    folder.mark_superseded(name)
        return size

    def write_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Write files smaller than one block directly. Stage other blocks as part files, with a null `size_bytes`."""
        folder = self.opener(self.uri)
        get_parts_folder = cache(partial(self.opener, self.parts_uri))
        for batch, offsets in rebatch_by_group(batches, ["name", "block"]):
            bodies = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["line"]),
                pa.scalar(b"", batch["line"].type),
            )
            last_rows = batch.drop_columns("line").take(offsets[1:] - 1)
            sizes = []
            for last_row, body in zip(last_rows.to_pylist(), bodies):
                if last_row["row_no"] < self.block_rows:
                    sizes.append(self._finish(folder, last_row, [body.as_py()]))
                else:
                    get_parts_folder().write(
                        f"{last_row['name']}/{last_row['block']}", [body.as_py()]
                    )
                    sizes.append(None)
            yield last_rows.drop_columns("row_no").append_column(
                "size_bytes", pa.array(sizes, pa.int64())
            )

    def join_parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Concatenate part files 0 through `block` into each output file, copying one chunk at a time."""
        folder = self.opener(self.uri)
        parts_folder = self.opener(self.parts_uri)
        for batch in batches:
            sizes = []
            for file in batch.to_pylist():
                part_names = [
                    f"{file['name']}/{block}" for block in range(file["block"] + 1)
                ]
                sizes.append(
                    self._finish(
                        folder,
                        file,
                        chain.from_iterable(map(parts_folder.chunks, part_names)),
                    )
                )
            yield batch.append_column("size_bytes", pa.array(sizes, pa.int64()))


def write_csv_files(
    rows: DataFrame,
    columns: Sequence[str],
    folder: str,
    crlf: bool = False,
    supersedes_logs: bool = False,
) -> DataFrame:
    """Eagerly write each row's `columns` to the CSV file given by its `name`; return `name` and `size_bytes`.

    `row_no` must number each file's records consecutively from 1; a row numbered 0 only creates the file.
    If `kept_bytes` is positive, writing resumes at that byte offset in the existing file. Tasks serialise
    one block at a time regardless of file size, and the blocks are then concatenated by a streaming copy.
    """
    spark = rows.sparkSession
    line_end = "\r\n" if crlf else "\n"
    header = (",".join(columns) + line_end).encode()
    block_rows = get_max_task_rows(spark)
    line = F.when(
        F.col("row_no") > 0, F.concat(to_csv_line(columns), F.lit(line_end))
    ).otherwise("")
    lines = rows.select(
        "name",
        F.expr("kept_bytes" if "kept_bytes" in rows.columns else "0L AS kept_bytes"),
        F.expr(f"(row_no - 1) DIV {block_rows} AS block"),
        "row_no",
        line.cast("binary").alias("line"),
    )
    blocks = lines.repartition("name", "block").sortWithinPartitions("name", "row_no")
    with temporary_folder(spark, "parts") as parts_folder:
        uris = to_absolute_uri(spark, folder), to_absolute_uri(spark, parts_folder)
        writer = _CsvWriter(
            make_folder_opener(spark), *uris, header, block_rows, supersedes_logs
        )
        results, metrics = materialise_with_metrics(
            blocks.mapInArrow(writer.write_blocks, _WRITE_RESULT_SCHEMA),
            files=F.expr("count_if(block = 0)"),
            parts=F.expr("count_if(size_bytes IS NULL)"),
        )
        if metrics["parts"]:
            multipart_files = results.filter("size_bytes IS NULL").groupBy(
                "name", "kept_bytes"
            )
            last_parts = multipart_files.agg(F.max("block").alias("block")).repartition(
                get_shuffle_partitions(spark), "name"
            )
            results = results.union(
                materialise(
                    last_parts.mapInArrow(writer.join_parts, _WRITE_RESULT_SCHEMA)
                )
            )
    log.info("wrote %d CSV files to %s", metrics["files"], folder)
    return results.filter("size_bytes IS NOT NULL").select("name", "size_bytes")


def log_name() -> Column:
    """Build a run's relative log path. It includes `run_id` as runs starting in the same second share a `flight_id`."""
    return F.expr(f"concat('run_', run_id, '/', flight_id, '{CSV_SUFFIX}')")


def write_flight_logs(rows: DataFrame, folder: str, crlf: bool = True) -> DataFrame:
    """Write one CSV log per run to its `log_name` path using `write_csv_files`.

    Each log has exactly the 22 log columns: extra columns are dropped and missing ones are left empty. If
    a late poll changes a run's start time, its previous log is marked as superseded and then ignored.
    """
    missing_columns = {
        column: F.expr("string(NULL)")
        for column in LOG_COLUMNS
        if column not in rows.columns
    }
    log_rows = rows.withColumns(missing_columns | {"name": log_name()})
    return write_csv_files(log_rows, LOG_COLUMNS, folder, crlf, supersedes_logs=True)


def _size_and_checksum(chunks: Iterable[bytes]) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    for chunk in chunks:
        size += len(chunk)
        digest.update(chunk)
    return size, digest.hexdigest()


def _put_with_retries(
    store: TaskFolder, key: str, read_chunks: Callable[[], Iterable[bytes]]
) -> tuple[int | None, str | None, str | None]:
    """Upload and verify an object, skipping the upload if an identical one already exists.

    Returns (size, checksum, None) on success, or (None, None, last error) if every attempt fails.
    """
    for _ in range(_MAX_PUT_ATTEMPTS):
        try:
            expected = _size_and_checksum(read_chunks())
            if (
                not store.is_file(key)
                or _size_and_checksum(store.chunks(key)) != expected
            ):
                store.write(key, read_chunks())
                if _size_and_checksum(store.chunks(key)) != expected:
                    raise OSError("the stored object differs from the file")
            return *expected, None
        except (OSError, pa.ArrowException) as error:
            last_error = str(error)
    return None, None, last_error


def _put_objects(
    opener: FolderOpener, uri: str, column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    open_folder = cache(opener)

    def read_chunks(content: bytes | dict) -> Iterable[bytes]:
        if isinstance(content, bytes):
            return [content]
        return open_folder(content["root"]).chunks(
            content["name"], content["size_bytes"]
        )

    outcome_type = pa.struct(
        {"size_bytes": pa.int64(), "sha256": pa.string(), "error": pa.string()}
    )
    unreadable_outcome = (None, None, "it cannot be read")
    for batch in batches:
        outcomes = [
            (
                _put_with_retries(
                    open_folder(uri), key.as_py(), partial(read_chunks, content.as_py())
                )
                if content.is_valid
                else unreadable_outcome
            )
            for key, content in zip(batch["object_key"], batch[column])
        ]
        yield batch.drop_columns(column).append_column(
            "outcome", pa.array(outcomes, outcome_type)
        )


def put_objects(
    objects: DataFrame, store_path: str, content: str = "content"
) -> DataFrame:
    """Eagerly upload each row's `content` under its unique `object_key`. A failed upload does not stop the others.

    The content column is either binary or a struct of `root`, `name` and `size_bytes` identifying a file
    to copy in chunks. Returns the input rows without that column, adding the stored object's `size_bytes`
    and `sha256` on success or an `error` on failure.
    """
    spark = objects.sparkSession
    outcome = F.expr(
        "CAST(NULL AS STRUCT<size_bytes: BIGINT, sha256: STRING, error: STRING>)"
    )
    schema = objects.drop(content).withColumn("outcome", outcome).schema
    uploads = objects.mapInArrow(
        partial(
            _put_objects,
            make_folder_opener(spark),
            to_absolute_uri(spark, store_path),
            content,
        ),
        schema,
    )
    outcomes, metrics = materialise_with_metrics(
        uploads.select("*", "outcome.*").drop("outcome"), stored=F.count("sha256")
    )
    log.info("%d objects are in place at %s", metrics["stored"], store_path)
    return outcomes
