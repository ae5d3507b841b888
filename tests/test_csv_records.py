"""Test CSV parsing with Spark expressions against Python's CSV writer and number parser."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rotorwake.operators.csv_records import identity_bindings, to_pages, to_records
from rotorwake.operators.logs import harmonise, header_variants, validate
from rotorwake.operators.replay import replay_messages
from rotorwake.schemas import FILE_SCHEMA
from rotorwake.sources.files import read_pages
from tests.building import make_df, save
from tests.comparing import assert_same_rows, collect_rows

TEXT_STRATEGY = st.text("a ,\"\\'\té\U0001f681", max_size=6)
RECORD_STRATEGY = st.fixed_dictionaries(
    {
        "a": TEXT_STRATEGY,
        "b": TEXT_STRATEGY,
        "x": st.floats(allow_nan=False, allow_infinity=False),
    }
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(RECORD_STRATEGY, min_size=20, max_size=60),
    header=st.permutations(["a", "b", "x"]),
    dialect=st.sampled_from(["excel", "unix"]),
)
def test_csv_writer_output_round_trips(spark, records, header, dialect):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, dialect=dialect)
    writer.writeheader()
    writer.writerows(records)
    pages_df = to_pages(
        make_df(spark, [{"file_path": "f.csv", "body": buffer.getvalue()}], FILE_SCHEMA)
    )
    parsed_df = to_records(
        pages_df, identity_bindings(["a", "b"]), identity_bindings(["x"])
    ).select("record_no", "a", "b", "x")
    expected = [
        (record_no, record["a"] or None, record["b"] or None, record["x"])
        for record_no, record in enumerate(records, 1)
    ]
    assert sorted(collect_rows(parsed_df)) == expected


def test_large_file_in_table_is_split_across_partitions(spark, tmp_path):
    records = (
        f"2024-11-03T06:00:{n % 70:02d}Z,{n % 19_950},1,2,3\r\n" for n in range(20_000)
    )
    header = "ts_iso,elapsed_s,height_cm,speed_cms,angle_yaw_deg\n"
    bodies = {
        "flight_long.csv": header + "".join(records),
        "flight_blank.csv": header + "\n" * 600_000,
        "x.csv": None,
    }
    files = [{"file_path": path, "body": body} for path, body in bodies.items()]
    pages_df = read_pages(spark, save(files, FILE_SCHEMA, tmp_path / "files.parquet"))
    assert (
        pages_df.filter("size(lines) > 0")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    for operator in (harmonise, validate, header_variants, replay_messages):
        assert_same_rows(
            operator(pages_df),
            collect_rows(operator(to_pages(make_df(spark, files, FILE_SCHEMA)))),
        )
