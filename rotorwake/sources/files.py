"""Read text files from a file system or from a *file table* (Parquet with one row per file).

A path ending in `.parquet` is a file table with `file_path`, `modified_at` and `body` columns. Any
other path is a file, a directory that is listed recursively, or a glob.

Spark's file sources skip empty files and names starting with `_` or `.`, and fail on unreadable
files. To get the same results from both input types, tasks list and read directories directly.
Files are shuffled by reference (`root` and `name`), never by content, and are read up to their listed size.
"""

from collections.abc import Iterator, Sequence
from functools import cache, partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rotorwake.operators.csv_records import (
    split_pages,
    chunks_to_pages,
    index_chunks,
    to_pages,
)
from rotorwake.operators.skew import MAX_NAMED_KEYS, join_lookup
from rotorwake.schemas import FILE_SCHEMA
from rotorwake.session import get_shuffle_partitions
from rotorwake.sources.tables import (
    may_underuse_cores,
    literal_table,
    read_table_tree,
    repartition_to_cores,
)
from rotorwake.storage import glob_uris, materialise
from rotorwake.task_files import FolderOpener, make_folder_opener

# Maximum size of a file split read by one task. Affects the query plan, never the results.
SPLIT_BYTES = 32 * 2**20
LISTING_SCHEMA = "file_path STRING, modified_at TIMESTAMP, size_bytes BIGINT, root STRING, name STRING"

_ROW_GROUP_BYTES = 128 * 2**20
_LARGE_BODY_BYTES = 2**19
_PORTION_BYTES = 32 * 2**20
_SPLIT_KEYS = ["root", "name", "start", "end"]


def is_file_table(path: str) -> bool:
    """Return whether `path` refers to a Parquet file table rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def with_sizes(files: DataFrame) -> DataFrame:
    """Add `size_bytes` to the rows of a file table. The size is null for unreadable files."""
    return files.withColumn("size_bytes", F.octet_length("body").cast("long"))


def _read_table_files(
    spark: SparkSession, path: str, wanted: Column | bool
) -> DataFrame:
    return with_sizes(read_table_tree(spark, path, FILE_SCHEMA).filter(F.lit(wanted)))


def _read_table_pages(
    spark: SparkSession, path: str, wanted: Column | bool
) -> DataFrame:
    files = _read_table_files(spark, path, wanted)
    if not may_underuse_cores(spark, path, _ROW_GROUP_BYTES):
        return to_pages(files)
    # In a table this small, a single large file can skew the workload.
    is_large = F.expr(f"(size_bytes > {_LARGE_BODY_BYTES}) IS TRUE")
    large_file_pages = repartition_to_cores(
        split_pages(to_pages(files.filter(is_large))), "file_path", "records_before"
    )
    return to_pages(
        repartition_to_cores(files.filter(~is_large), "file_path")
    ).unionByName(large_file_pages)


def _expand_folders(
    opener: FolderOpener, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass known files through and replace every other entry with its listing."""
    get_folder = cache(opener)
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        for entry in batch.filter(batch["size_bytes"].is_null()).to_pylist():
            folder, children = get_folder(entry["root"]), []
            for name, info in folder.entries(entry["name"], recursive).items():
                metadata = (
                    {"modified_at": info.mtime_ns // 1000, "size_bytes": info.size}
                    if info.is_file
                    else {}
                )
                children.append(
                    entry
                    | metadata
                    | {"name": name, "file_path": folder.spark_path(name)}
                )
            yield pa.RecordBatch.from_pylist(children, batch.schema)


def _resolve_paths(
    spark: SparkSession, paths: str | Sequence[str]
) -> tuple[list[str], dict[str, list[str]]]:
    """Return the file table paths and a mapping from each remaining path to the URIs it matches."""
    paths = [paths] if isinstance(paths, str) else paths
    matches = {
        path: glob_uris(spark, path) for path in paths if not is_file_table(path)
    }
    return [path for path in paths if path not in matches], matches


def _list_matched_files(
    spark: SparkSession, matches: dict[str, list[str]], wanted: Column | bool
) -> DataFrame:
    """Return a snapshot listing of the files at the matched URIs. Subdirectories are listed in parallel."""
    opener = make_folder_opener(spark)
    uris = sorted(set().union(*matches.values()))
    roots = literal_table(
        spark, [(None, None, None, uri, "") for uri in uris], LISTING_SCHEMA
    )
    top_level = repartition_to_cores(
        roots.mapInArrow(partial(_expand_folders, opener, False), LISTING_SCHEMA),
        "file_path",
    )
    entries = top_level.mapInArrow(
        partial(_expand_folders, opener, True), LISTING_SCHEMA
    )
    return materialise(entries.filter(F.isnotnull("size_bytes") & F.lit(wanted)))


def _read_contents(
    opener: FolderOpener, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each split into a `content` column. Output batch size is bounded regardless of input batch size."""
    get_folder = cache(opener)
    for batch in batches:
        start_row, contents, buffered_bytes = 0, [], 0
        for end_row, (root, *split) in enumerate(
            zip(*(batch[name].to_pylist() for name in (*_SPLIT_KEYS, "size_bytes"))), 1
        ):
            contents.append(get_folder(root).read_lines(*split))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _PORTION_BYTES or end_row == len(batch):
                yield batch[start_row:end_row].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                start_row = end_row
                contents = []
                buffered_bytes = 0


def _with_text(splits: DataFrame) -> DataFrame:
    """Read the lines between `start` and `end` into `body`. Unreadable files get a null `body` and `size_bytes`."""
    spark = splits.sparkSession
    with_content = splits.repartition(
        get_shuffle_partitions(spark), "file_path", "start"
    ).mapInArrow(
        partial(_read_contents, make_folder_opener(spark)),
        splits.schema.toNullable().add("content", "binary"),
    )
    text_columns = {
        "body": F.expr("string(content)"),
        "size_bytes": F.expr("if(content IS NULL, NULL, size_bytes)"),
    }
    return with_content.withColumns(text_columns).drop("content")


def list_files(
    spark: SparkSession, paths: str | Sequence[str], wanted: Column | bool = True
) -> DataFrame:
    """List the files whose `file_path` satisfies `wanted`, without reading their contents.

    The result follows `LISTING_SCHEMA`. File tables populate only `file_path` and `modified_at`.
    """
    table_paths, matches = _resolve_paths(spark, paths)
    columns = (
        "file_path",
        "modified_at",
        "bigint(NULL) AS size_bytes",
        "string(NULL) AS root",
        "string(NULL) AS name",
    )
    dfs = [
        _read_table_files(spark, path, wanted).selectExpr(*columns)
        for path in table_paths
    ]
    if matches:
        dfs.append(_list_matched_files(spark, matches, wanted))
    return reduce(
        DataFrame.unionByName, dfs or [literal_table(spark, [], LISTING_SCHEMA)]
    )


def probe_files(files: DataFrame) -> DataFrame:
    """Set `size_bytes` to null for listed files that cannot be opened. Rows from `with_sizes` pass through unchanged."""
    if "body" in files.columns:
        return files
    return materialise(
        _with_text(files.withColumns({"start": F.lit(0), "end": F.lit(0)})).select(
            *files.columns
        )
    )


def open_files(
    spark: SparkSession, path: str, wanted: Column | bool = True
) -> DataFrame:
    """Return the files whose `file_path` satisfies `wanted`, in `probe_files` format. File table rows include `body`."""
    if not is_file_table(path):
        return probe_files(list_files(spark, path, wanted))
    files = _read_table_files(spark, path, wanted)
    return (
        repartition_to_cores(files, "file_path")
        if may_underuse_cores(spark, path, _ROW_GROUP_BYTES)
        else files
    )


def content_column(files: DataFrame) -> Column:
    """Return the column `put_objects` needs to copy each file from `open_files`: its bytes or its location."""
    if "body" in files.columns:
        return F.col("body").cast("binary")
    return F.when(F.isnotnull("size_bytes"), F.struct("root", "name", "size_bytes"))


def files_to_pages(files: DataFrame, piece_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Convert a file listing or file table rows to pages, preserving any extra columns.

    To avoid shuffling text, the splits of a large file are read twice. The first pass only counts lines.
    """
    if "body" in files.columns:
        return to_pages(files)
    start_offsets = F.expr(
        f"explode(sequence(0L, greatest(size_bytes - 1, 0), {piece_bytes}L))"
    )
    splits = files.withColumn("start", start_offsets).withColumn(
        "end", F.col("start") + piece_bytes
    )
    is_large = F.col("size_bytes") > piece_bytes
    pages = to_pages(_with_text(splits.filter(~is_large)))
    if not files.filter(is_large).isEmpty():
        indexed_splits = index_chunks(_with_text(splits.filter(is_large))).fillna(
            {"size_bytes": 0}
        )
        pages = pages.unionByName(chunks_to_pages(_with_text(indexed_splits)))
    return pages.drop(*_SPLIT_KEYS)


def read_listed_pages(spark: SparkSession, path: str, listed: DataFrame) -> DataFrame:
    """Read the pages for a subset of `list_files(spark, path)`, preserving any extra columns."""
    if not is_file_table(path):
        return files_to_pages(listed)
    file_path = F.col("file_path")
    path_stats = Observation()
    lookup = listed.drop("modified_at", "size_bytes", "root", "name").observe(
        path_stats,
        F.count("*").alias("count"),
        F.min(file_path).alias("least"),
        F.max(file_path).alias("greatest"),
    )
    files = join_lookup(_read_table_files(spark, path, True), lookup, ["file_path"])
    # Push down an IN filter for a few paths, or a range filter for many, so the scan can skip unrelated row groups.
    if path_stats.get["count"] <= MAX_NAMED_KEYS:
        path_filter = file_path.isin(
            [row.file_path for row in listed.select(file_path).collect()]
        )
    else:
        path_filter = file_path.between(
            path_stats.get["least"], path_stats.get["greatest"]
        )
    return to_pages(files.filter(path_filter))


def read_pages(
    spark: SparkSession,
    paths: str | Sequence[str],
    wanted: Column | bool = True,
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the files whose `file_path` satisfies `wanted` as `operators.csv_records` pages with `size_bytes`."""
    table_paths, matches = _resolve_paths(spark, paths)
    if missing_paths := [path for path, uris in matches.items() if not uris]:
        raise FileNotFoundError(f"there is nothing at {', '.join(missing_paths)}")
    dfs = [_read_table_pages(spark, path, wanted) for path in table_paths]
    if matches:
        dfs.append(
            files_to_pages(_list_matched_files(spark, matches, wanted), piece_bytes)
        )
    return reduce(
        DataFrame.unionByName,
        dfs or [to_pages(with_sizes(literal_table(spark, [], FILE_SCHEMA)))],
    )
