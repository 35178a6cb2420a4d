"""The flight-event data model: field names, types and event-type names."""

from __future__ import annotations

from pyspark.sql import types as T

# Event type names in ordinal order: a numeric type 0, 1, 2 in a message means SPEED, ENGINE, NAV.
EVENT_TYPES = ("SPEED", "ENGINE", "NAV")

# Integer-valued event fields (epoch-ms time, plane code, position in mm, velocity in mm/ms).
LONG_FIELDS = ("time", "planeCode", "nav_x", "nav_y", "nav_z", "v_x", "v_y", "v_z")

# Derived double fields carried by every event; the names are part of the event schema.
DOUBLE_FIELDS = (
    "nav_total_error",
    "nav_error_x",
    "nav_error_y",
    "nav_error_z",
    "nav_max_error_10sec",
    "nav_Mean_Error_5_samples",
    "nav_Error_disc",
)

# The fixed 17-field event schema, in its canonical column order.
EVENT_FIELDS = ("id", "type", *LONG_FIELDS, *DOUBLE_FIELDS)

EVENT_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("type", T.StringType())]
    + [T.StructField(f, T.LongType()) for f in LONG_FIELDS]
    + [T.StructField(f, T.DoubleType()) for f in DOUBLE_FIELDS]
)

# Fields a NAV event needs before it can be paired with its predecessor, in reporting order.
MOTION_FIELDS = ("planeCode", "time", "nav_x", "nav_y", "nav_z", "v_x", "v_y", "v_z")
POSITION_FIELDS = ("nav_x", "nav_y", "nav_z")
VELOCITY_FIELDS = ("v_x", "v_y", "v_z")
AXES = ("x", "y", "z")

# Message coordinates that identify one message of the event topic.
MESSAGE_KEY = ("topic", "kafka_partition", "kafka_offset")

# Feature names written by the handlers.
NEAREST_PLANE = "nearestPlane"
AVG_SPEED_10MIN = "avgSpeed10Min"
AVG_SPEED_HOUR = "avgSpeedHour"

FEATURE_WRITE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)
