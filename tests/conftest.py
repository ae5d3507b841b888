import os

import pytest

from rotorwake.operators.skew import TASK_ROWS_SETTING
from rotorwake.plans import data_folder
from rotorwake.schemas import (
    DEFAULT_LABELS,
    EVENT_FIELDS,
    FILE_SCHEMA,
    LABEL_SCHEMA,
    LOG_COLUMNS,
    MESSAGE_SCHEMA,
    POLL_SCHEMA,
    SAMPLE_SCHEMA,
    STOP_SCHEMA,
    WINDOW_COLUMNS,
)
from rotorwake.session import build_session
from tests import building


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with a half-hour offset and DST to expose time zone dependencies.

    Failed tasks are retried once to mimic a cluster.
    """
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def limit_task_rows(spark):
    """Yield a function that lowers the per-task row limit for one test, so small keys are treated as skewed."""
    yield lambda limit: spark.conf.set(TASK_ROWS_SETTING, limit)
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.fixture(
    params=[None, 280, 40], ids=["whole keys", "blocks by time", "blocks by count"]
)
def any_layout(request, limit_task_rows):
    """Run a test once per timeline partitioning strategy, using limits sized for the synthetic tables."""
    if request.param:
        limit_task_rows(request.param)


@pytest.fixture(scope="session")
def small_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def _write_tables(data_dir, rows_by_table):
    schemas = {
        data_folder.ARCHIVE: SAMPLE_SCHEMA,
        data_folder.POLLS: POLL_SCHEMA,
        data_folder.STOPS: STOP_SCHEMA,
        data_folder.MESSAGES: MESSAGE_SCHEMA,
        data_folder.LOG_FILES: FILE_SCHEMA,
        data_folder.WINDOW_FILES: "file_path STRING, body STRING",
        data_folder.LABELS: LABEL_SCHEMA,
    }
    for table, schema in schemas.items():
        building.save(
            rows_by_table.get(table, []), schema, data_dir / f"{table}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def data_with(spark, tmp_path):
    """Return a factory that writes a data directory with the given rows per table. Other tables are empty."""
    return lambda **rows_by_table: _write_tables(tmp_path / "tables", rows_by_table)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return _write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    """Write the standard tables with synthetic data that hits every threshold and crosses many block boundaries."""
    legacy_columns = [
        "ts_iso",
        "elapsed_s",
        "state",
        "height_cm",
        "speed_cms",
        "angle_yaw_deg",
    ]
    log_headers = [
        list(LOG_COLUMNS),
        legacy_columns,
        [*legacy_columns, "colors"],
        [*legacy_columns, "colors", "front_range"],
        [*legacy_columns, "rel_x", "front_range", "front_range_cm", "height"],
        list(EVENT_FIELDS),
    ]
    log_names = [
        f"flight_2024{timestamp}.csv"
        for timestamp in ("1103_010000", "0230_010000", "0101_250000", "1103_020000")
    ]
    log_names += [
        "flight_.csv",
        "Flight_1.csv",
        "capture_1.csv",
        "flight_1.csv.tmp",
        "notes.txt",
    ]
    window_columns = list(WINDOW_COLUMNS)
    window_headers = [
        window_columns,
        window_columns[:4],
        window_columns[:5],
        window_columns[1:],
    ]
    window_names = [
        "part-0.csv",
        "part-10.csv",
        "part-2.csv",
        "part-É.csv",
        "part-1.csv.bak",
        "_SUCCESS",
    ]
    tables = {
        data_folder.ARCHIVE: building.make_edge_case_samples(),
        data_folder.POLLS: building.make_edge_case_polls(),
        data_folder.STOPS: building.make_edge_case_stops(),
        data_folder.MESSAGES: building.make_edge_case_messages(),
        data_folder.LOG_FILES: building.make_malformed_files(log_names, log_headers),
        data_folder.WINDOW_FILES: building.make_malformed_files(
            window_names, window_headers
        ),
        data_folder.LABELS: [label._asdict() for label in DEFAULT_LABELS],
    }
    return _write_tables(tmp_path_factory.mktemp("awkward"), tables)
