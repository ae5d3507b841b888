"""Test that a folder and its file table give the same results. The files are synthetic and deliberately corrupted."""

import os

import pytest

from rotorwake.jobs import charts, logs, publishing
from rotorwake.schemas import FILE_SCHEMA
from rotorwake.streaming.logs import read_ingested_flights, start_log_ingest
from rotorwake.streaming.replay import replay_in_batches
from rotorwake.streaming.running import wait_for
from tests.building import BASE_EPOCH_S, epoch_to_datetime, save, write_files
from tests.comparing import assert_same_rows, collect_rows

LOG_CSV = (
    "ts_iso,elapsed_s,height_cm,speed_cms,angle_yaw_deg\n2024-11-03T06:00:00Z,0,1,2,3\n"
)
WINDOWS_CSV = "start_time,avg_height\n2024-11-03T06:00:00Z,1\n"

# Entries are ordered by modification time, oldest first.
FILE_CONTENTS = {
    "a/flight_1.csv": LOG_CSV,
    "b/flight_1.csv": "",
    "_old/flight_2.csv": f"\ufeff{LOG_CSV}{LOG_CSV}torn\r",
    ".trash/flight_3.csv": LOG_CSV.replace("\n", "\r\n"),
    "a/_cap.csv": "timestamp,height\n2024-11-03 06:00:01,4\n",
    "_site/part-0.csv": WINDOWS_CSV,
    "_site/part-1.csv": "",
    "marker only/_SUCCESS": "",
}


def ingest(spark, path, out):
    wait_for(start_log_ingest(spark, path, f"{out}/table", f"{out}/checkpoint"))
    return read_ingested_flights(spark, f"{out}/table")


JOBS = {
    "summary": lambda spark, path, out: logs.summarise_logs(spark, path),
    "inventory": lambda spark, path, out: logs.list_log_files(spark, path),
    "headers": lambda spark, path, out: logs.list_headers(spark, path),
    "harmonise": logs.harmonise_logs,
    "quarantine": logs.quarantine_logs,
    "upload": logs.upload_logs,
    "replay": publishing.replay_logs,
    "streamed replay": lambda spark, path, out: replay_in_batches(
        spark, path, f"{out}/topic", f"{out}/work"
    ),
    "ingest": ingest,
    "folder check": lambda spark, path, out: charts.check_folders(spark, path),
    "series": lambda spark, path, out: charts.chart_series(spark, [path]),
    "compaction": lambda spark, path, out: charts.compact_windows(spark, [path], out),
}


@pytest.mark.parametrize("job", JOBS)
def test_folder_and_file_table_produce_same_rows_and_warnings(
    spark, tmp_path, caplog, job
):
    folder = write_files(tmp_path / "files", FILE_CONTENTS)
    rows = []
    for offset_s, (name, body) in enumerate(FILE_CONTENTS.items()):
        os.utime(f"{folder}/{name}", (BASE_EPOCH_S, BASE_EPOCH_S + offset_s))
        rows.append(
            {
                "file_path": f"file:{folder}/{name}",
                "modified_at": epoch_to_datetime(BASE_EPOCH_S + offset_s),
                "body": body,
            }
        )
    save(rows, FILE_SCHEMA, tmp_path / "files.parquet" / "part-0.parquet")

    expected = collect_rows(
        JOBS[job](spark, f"{tmp_path}/files.parquet", f"{tmp_path}/from table")
    )
    expected_warnings = sorted(caplog.messages)
    caplog.clear()
    assert_same_rows(JOBS[job](spark, folder, f"{tmp_path}/from folder"), expected)
    assert expected and sorted(caplog.messages) == expected_warnings
