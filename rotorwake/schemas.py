"""Column names, fixed schemas and device constants shared by all jobs."""

from typing import NamedTuple

# Flight log columns, in write order.
LOG_COLUMNS = (
    "ts_iso",
    "elapsed_s",
    "state",
    "battery_percent",
    "height_cm",
    "bottom_range_cm",
    "front_range_cm",
    "flow_vx_cms",
    "flow_vy_cms",
    "speed_cms",
    "angle_roll_deg",
    "angle_pitch_deg",
    "angle_yaw_deg",
    "rel_x",
    "rel_y",
    "rel_z",
    "accel_x",
    "accel_y",
    "accel_z",
    "color_front",
    "color_back",
    "temp_c",
)
COLOR_COLUMNS = ("color_front", "color_back")
STRING_COLUMNS = ("ts_iso", "state", *COLOR_COLUMNS)
NUMERIC_COLUMNS = tuple(name for name in LOG_COLUMNS if name not in STRING_COLUMNS)
SENSORS = tuple(name for name in NUMERIC_COLUMNS if name != "elapsed_s")
RANGE_SENSORS = ("height_cm", "bottom_range_cm", "front_range_cm")
POSITION_COLUMNS = ("rel_x", "rel_y", "rel_z")
ACCELERATION_COLUMNS = ("accel_x", "accel_y", "accel_z")

# A row is included in the flight summary only if all of these columns have a value.
SUMMARY_INPUTS = ("height_cm", "speed_cms", "angle_yaw_deg")

# Sentinel values the device reports for an out-of-range distance (too near, too far) or an unknown colour.
SENTINELS = (-100.0, 999.9)
UNKNOWN_COLOR = "Unknown"

# Flight states as reported by the device.
READY = "ModeFlight.Ready"
TAKING_OFF = "ModeFlight.TakeOff"
FLYING = "ModeFlight.Flight"
LANDING = "ModeFlight.Landing"
FLIGHT_STATES = (READY, TAKING_OFF, FLYING, LANDING)

# JSON event fields, in serialisation order.
EVENT_FIELDS = ("timestamp", "height", "pitch", "roll", "yaw", "battery")
MEASURES = EVENT_FIELDS[1:]

# The averaged measures, in the column order of a window file.
WINDOW_MEASURES = ("height", "battery", "pitch", "roll", "yaw")
AVERAGE_COLUMNS = tuple(f"avg_{measure}" for measure in WINDOW_MEASURES)
WINDOW_COLUMNS = ("start_time", "end_time", *AVERAGE_COLUMNS)
WINDOW_S = 10

LOG_SCHEMA = ", ".join(
    f"{name} {'STRING' if name in STRING_COLUMNS else 'DOUBLE'}" for name in LOG_COLUMNS
)
SAMPLE_SCHEMA = f"flight_id STRING, {LOG_SCHEMA}"
MEASURE_SCHEMA = ", ".join(f"{name} DOUBLE" for name in MEASURES)
WINDOW_SCHEMA = "start_time TIMESTAMP, end_time TIMESTAMP, " + ", ".join(
    f"{name} DOUBLE" for name in AVERAGE_COLUMNS
)
COUNTED_WINDOW_SCHEMA = f"{WINDOW_SCHEMA}, event_count BIGINT"
FILE_SCHEMA = "file_path STRING, modified_at TIMESTAMP, body STRING"
LABEL_SCHEMA = "metric STRING, axis_label STRING, chart_title STRING"
MESSAGE_SCHEMA = """
    partition_id BIGINT, msg_offset BIGINT, topic STRING, msg_key STRING, msg_value BINARY,
    record_time TIMESTAMP, timestamp_type INT
"""
POLL_SCHEMA = """
    poll_id BIGINT, run_id BIGINT, polled_at TIMESTAMP, utc_offset_min INT, monotonic_s DOUBLE,
    flight_state STRING, battery DOUBLE, height DOUBLE, bottom_range DOUBLE, front_range DOUBLE,
    flow_velocity_x DOUBLE, flow_velocity_y DOUBLE, flow_x DOUBLE, flow_y DOUBLE,
    angle_x DOUBLE, angle_y DOUBLE, angle_z DOUBLE, pos_x DOUBLE, pos_y DOUBLE, pos_z DOUBLE,
    accel_x DOUBLE, accel_y DOUBLE, accel_z DOUBLE, front_color STRING, back_color STRING,
    temperature DOUBLE
"""
STOP_SCHEMA = "stop_id BIGINT, run_id BIGINT, stopped_at TIMESTAMP, utc_offset_min INT, monotonic_s DOUBLE"


class MetricLabel(NamedTuple):
    """Axis label and chart title for a metric column in the window files."""

    metric: str
    axis_label: str
    chart_title: str


# Labels for the five default charts, used when no label table is provided.
DEFAULT_LABELS = (
    MetricLabel("avg_height", "Height (cm)", "Mean height per window"),
    MetricLabel("avg_battery", "Battery (%)", "Mean charge per window"),
    MetricLabel("avg_pitch", "Pitch (deg)", "Mean pitch per window"),
    MetricLabel("avg_roll", "Roll (deg)", "Mean roll per window"),
    MetricLabel("avg_yaw", "Yaw (deg)", "Mean yaw per window"),
)
