"""Test incremental tables, scratch directories and reporting."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from rotorwake.jobs.reporting import log_rows
from rotorwake.sinks.incremental import AppendTable, KeyedTable
from rotorwake.storage import (
    count_numbered_folders,
    is_small,
    create_scratch_dir,
    get_shared_dir,
)
from rotorwake.task_files import TaskFolder, make_folder_opener
from tests.building import make_df, write_files
from tests.comparing import assert_same_rows, get_physical_plan

SCHEMA = "key STRING, value BIGINT"


def rows(spark, **values):
    return make_df(
        spark, [{"key": key, "value": value} for key, value in values.items()], SCHEMA
    )


def test_keyed_table_applies_upserts_and_deletes_across_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",), compact_every=2)
    assert table.read().isEmpty()
    table.upsert(rows(spark, a=1, b=1, c=1), 0)
    table.upsert(rows(spark, a=None, d=2), 1, removed=rows(spark, a=0, b=0))
    table.upsert(rows(spark), 2)
    table.upsert(rows(spark, b=4), 3, removed=rows(spark, c=0))
    assert_same_rows(table.read(before=2), [("a", None), ("c", 1), ("d", 2)])
    assert_same_rows(table.read(), [("a", None), ("b", 4), ("d", 2)])
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "snapshot=2",
        "batch=3",
    }


def test_snapshot_rewrites_only_changed_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ("key",), compact_every=1, part="left(key, 3)"
    )
    table.start_with(rows(spark, mon_a=1, tue_a=1, tue_b=1, wed_a=1))
    table.upsert(rows(spark, tue_a=2, thu_a=2), 1, removed=rows(spark, wed_a=0))
    assert_same_rows(
        table.read(), [("mon_a", 1), ("tue_a", 2), ("tue_b", 1), ("thu_a", 2)]
    )
    partition_dirs = {
        "/".join(Path(path).parts[-3:-1]) for path in table.read().inputFiles()
    }
    assert partition_dirs == {
        "snapshot=0/_part=mon",
        "snapshot=1/_part=tue",
        "snapshot=1/_part=thu",
    }


def test_keyed_table_pushes_filter_down_to_snapshot_without_returning_stale_rows(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",))
    table.start_with(rows(spark, a=9, b=9, c=1))
    table.upsert(rows(spark, a=1, d=9), table.next_batch_id())
    table.upsert(rows(spark, c=9, d=1), table.next_batch_id())
    filtered_df = table.read().filter("value > 5")
    assert "GreaterThan(value,5)" in get_physical_plan(filtered_df, "formatted")
    assert_same_rows(filtered_df, [("b", 9), ("c", 9)])


def test_partially_written_batch_is_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(rows(spark, a=1), 0)
    write_files(
        tmp_path, {"batch=1/part-0.parquet": "made-up remains of a failed write"}
    )
    assert_same_rows(table.read(), [("a", 1)])
    table.append(rows(spark, b=2), 1)
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = create_scratch_dir(spark, "test")
    second_dir = create_scratch_dir(spark, "test")
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_size_check_counts_nested_files(spark, tmp_path):
    folder = write_files(tmp_path, {"a": "123", "deep/er/b": "45"})
    assert (
        is_small(spark, folder, 5)
        and not is_small(spark, folder, 4)
        and not is_small(spark, folder, 5, max_files=2)
    )


def test_every_warning_is_logged(spark, caplog):
    log_rows(
        spark.range(150), F.format_string("problem %d", "id"), is_error=F.col("id") == 7
    )
    assert sorted(caplog.messages) == sorted(
        f"problem {number}" for number in range(150)
    )
    assert [
        record.message for record in caplog.records if record.levelname == "ERROR"
    ] == ["problem 7"]


def test_counts_numbered_folders_without_listing(spark, tmp_path):
    for number in range(10):
        assert count_numbered_folders(spark, str(tmp_path), "part") == number
        (tmp_path / f"part={number}").mkdir()


def test_tasks_inherit_session_s3_config(spark, monkeypatch):
    captured_options = []
    monkeypatch.setattr(
        "pyarrow.fs.S3FileSystem", lambda **options: captured_options.append(options)
    )
    # The endpoint and access key are dummy values.
    session = spark.newSession()
    session.conf.set("fs.s3a.endpoint", "store.invalid")
    session.conf.set("fs.s3a.access.key", "made-up")
    assert (
        make_folder_opener(session)("s3a://bucket/a%20b").spark_path("c")
        == "s3a://bucket/a b/c"
    )
    assert captured_options == [
        {"endpoint_override": "store.invalid", "access_key": "made-up"}
    ]


def test_only_permanent_errors_mark_file_unreadable(tmp_path):
    def raise_timeout(path):
        raise TimeoutError(path)

    folder = TaskFolder(tmp_path.as_uri())
    assert folder.read_lines("absent.csv", 0, 9, 9) is None
    folder._files = SimpleNamespace(open_input_file=raise_timeout)
    with pytest.raises(TimeoutError):
        folder.read_lines("slow.csv", 0, 9, 9)


@pytest.mark.parametrize("can_append", [True, False])
def test_file_append_is_idempotent(tmp_path, can_append):
    folder = TaskFolder(tmp_path.as_uri())
    if not can_append:
        folder._files = fs.SubTreeFileSystem("/", folder._files)
        folder._root = folder._root.lstrip("/")
    assert folder.write("log", [b"one\n"]) == 4
    assert [folder.extend("log", 4, [b"tw", b"o\n"]) for _ in range(2)] == [8, 8]
    assert (tmp_path / "log").read_bytes() == b"one\ntwo\n"
    with pytest.raises(OSError, match="shorter"):
        folder.extend("log", 9, [])
