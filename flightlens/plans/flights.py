"""Reports and live jobs on single planes' histories, over the captured event topic.

Batch jobs land the valid NAV messages first; live jobs read the capture as a stream of topic
records.  Each run writes into a new folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens import session
from flightlens.operators import calibration, history, ingest
from flightlens.operators import navigation as nav
from flightlens.plans.ingest import NAV_ERROR_BATCH_JOB_SQL, PARSED_WITH_ARRIVAL_SQL
from flightlens.schema import MESSAGE_KEY
from flightlens.sources import messages as msgs
from flightlens.sources import tables
from flightlens.streaming import io, jobs, planes

#: The time at which a restarted stream takes over from history: 2026-03-03 12:00 UTC.
CUT_OVER = 1_772_539_200_000


def landed_nav_messages(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The capture's valid NAV messages, parsed once into ``root``.  Copies are dropped after parsing,
    so message texts are never shuffled."""
    capture = msgs.from_capture(tables.flight_messages(spark, folder))
    valid = nav.valid_nav_events(ingest.parse_events(capture, keep=("arrival_ts",)))
    valid = valid.select(*MESSAGE_KEY, "arrival_ts", "id", *nav.MOTION_FIELDS)
    valid.dropDuplicates(list(MESSAGE_KEY)).write.parquet(f"{root}/nav_messages")
    return spark.read.parquet(f"{root}/nav_messages")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def plane_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The state the error stream keeps per plane, as it stood at the cut-over time."""
    root = session.new_job_dir(spark, "plane_state_as_of")
    return history.plane_states_as_of(landed_nav_messages(spark, folder, root), CUT_OVER)


def flight_legs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every plane's flight legs, cut where it falls silent for over ten minutes."""
    root = session.new_job_dir(spark, "flight_legs_job")
    return _written(history.flight_legs(landed_nav_messages(spark, folder, root)), f"{root}/legs")


def live_error_correction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Errors that a live job got wrong because messages came late, and the right ones."""
    root = session.new_job_dir(spark, "live_error_correction_job")
    valid = landed_nav_messages(spark, folder, root)
    return _written(history.live_error_corrections(valid), f"{root}/corrections")


def velocity_calibration_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each plane's velocities have to be corrected, and what navigation error then remains."""
    root = session.new_job_dir(spark, "velocity_calibration_job")
    valid = landed_nav_messages(spark, folder, root)
    return _written(calibration.velocity_calibration(valid), f"{root}/calibration")


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    """Valid NAV messages of the capture, read as a stream."""
    schema = tables.flight_messages(spark, folder).schema
    capture = io.table_stream(spark, folder, "flight_messages", schema)
    return nav.valid_nav_events(jobs.parsed_message_stream(capture))


def resume_from_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Go on from the planes' states at the cut-over time, without the old stream's checkpoint."""
    root = session.new_job_dir(spark, "resume_from_history_job")
    states = history.plane_states_as_of(landed_nav_messages(spark, folder, root), CUT_OVER)
    states = _written(states, f"{root}/states")
    later = _topic(spark, folder).where(F.col("time") > CUT_OVER)
    io.run(planes.start_errors_from_states(later, states, f"{root}/enriched", f"{root}/_checkpoints/errors"))
    return spark.read.parquet(f"{root}/enriched")


def nav_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes in which a plane's five-sample maximum error stays above one kilometre."""
    root = session.new_job_dir(spark, "nav_alert_job")
    io.run(planes.start_alerts(_topic(spark, folder), f"{root}/episodes", f"{root}/_checkpoints/alerts"))
    return planes.alert_episodes(spark, f"{root}/episodes").select(
        "planeCode", "episode", "start_time", "end_time", "n_events", "peak_error", "is_open"
    )


def live_plane_board_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where every plane is, how long it has been silent and how well it navigates."""
    root = session.new_job_dir(spark, "live_plane_board_job")
    io.run(planes.start_plane_board(_topic(spark, folder), f"{root}/board", f"{root}/_checkpoints/board"))
    return planes.plane_board(spark, f"{root}/board")


def stream_nav_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """NAV messages that cannot be paired, quarantined as they arrive."""
    root = session.new_job_dir(spark, "stream_nav_rejects")
    schema = tables.flight_messages(spark, folder).schema
    capture = io.table_stream(spark, folder, "flight_messages", schema)
    io.run(jobs.start_nav_rejects(capture, f"{root}/rejects", f"{root}/_checkpoints/rejects"))
    return spark.read.parquet(f"{root}/rejects")


# --- DuckDB statements of the same results. ---

_ORDER = "time, id NULLS FIRST, topic, kafka_partition, kafka_offset"

_VALID_SQL = f"""
SELECT * FROM ({PARSED_WITH_ARRIVAL_SQL})
WHERE type = 'NAV' AND planeCode IS NOT NULL AND time IS NOT NULL
  AND nav_x IS NOT NULL AND nav_y IS NOT NULL AND nav_z IS NOT NULL
  AND v_x IS NOT NULL AND v_y IS NOT NULL AND v_z IS NOT NULL
"""


def _total_sql(window: str) -> str:
    """The total error against the row before in a window."""
    axes = [
        f"CAST(nav_{a} - lag(nav_{a}) OVER {window} AS DOUBLE)"
        f" - CAST((time - lag(time) OVER {window}) * (v_{a} + lag(v_{a}) OVER {window}) AS DOUBLE) / 2"
        for a in "xyz"
    ]
    return "sqrt(" + " + ".join(f"pow({e}, 2)" for e in axes) + ")"


PLANE_STATE_AS_OF_SQL = f"""
WITH v AS (SELECT * FROM ({_VALID_SQL}) WHERE time <= {CUT_OVER}),
e AS (
  SELECT *, {_total_sql("w")} AS total,
    row_number() OVER (PARTITION BY planeCode
      ORDER BY time DESC, id DESC NULLS LAST, topic DESC, kafka_partition DESC, kafka_offset DESC) AS back
  FROM v WINDOW w AS (PARTITION BY planeCode ORDER BY {_ORDER})
)
SELECT planeCode, max(id) FILTER (WHERE back = 1) AS last_id, max(time) AS last_time,
  {", ".join(f"max({c}) FILTER (WHERE back = 1) AS {c}" for c in nav.MOTION_FIELDS[2:])},
  count(*) - 1 AS samples,
  coalesce(list(total ORDER BY back DESC) FILTER (WHERE back <= 5 AND total IS NOT NULL), []) AS last_five
FROM e GROUP BY planeCode
"""

FLIGHT_LEGS_SQL = f"""
WITH e AS (
  SELECT *, {_total_sql("w")} AS total,
    coalesce(time - lag(time) OVER w > 600000, true) AS begins,
    sqrt(pow(CAST(nav_x - lag(nav_x) OVER w AS DOUBLE), 2)
      + pow(CAST(nav_y - lag(nav_y) OVER w AS DOUBLE), 2)
      + pow(CAST(nav_z - lag(nav_z) OVER w AS DOUBLE), 2)) AS moved
  FROM ({_VALID_SQL}) WINDOW w AS (PARTITION BY planeCode ORDER BY {_ORDER})
),
n AS (
  SELECT *, CAST(sum(CAST(begins AS INT)) OVER (PARTITION BY planeCode ORDER BY {_ORDER}
    ROWS UNBOUNDED PRECEDING) AS BIGINT) AS leg
  FROM e
)
SELECT planeCode, leg, min(time) AS start_time, max(time) AS end_time, count(*) AS n_events,
  coalesce(sum(moved) FILTER (WHERE NOT begins), 0) AS path_length,
  avg(total) FILTER (WHERE NOT begins) AS mean_error, max(total) FILTER (WHERE NOT begins) AS max_error
FROM n GROUP BY planeCode, leg
"""

LIVE_ERROR_CORRECTION_SQL = f"""
WITH v AS (
  SELECT *, floor(epoch_us(arrival_ts) / 5000000.0) AS batch,
    (topic, kafka_partition, kafka_offset) AS message
  FROM ({_VALID_SQL})
),
e AS (
  SELECT *, lag(message) OVER live AS live_prev, lag(time) OVER live AS live_prev_time,
    {_total_sql("live")} AS live_total_error,
    lag(message) OVER w AS prev, lag(time) OVER w AS prev_time, {_total_sql("w")} AS total
  FROM v
  WINDOW live AS (PARTITION BY planeCode ORDER BY batch, {_ORDER}),
    w AS (PARTITION BY planeCode ORDER BY {_ORDER})
)
SELECT topic, kafka_partition, kafka_offset, id, planeCode, time, live_prev_time, live_total_error,
  prev_time, total AS nav_total_error
FROM e WHERE live_prev IS DISTINCT FROM prev
"""

RESUME_FROM_HISTORY_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, id, planeCode, time, nav_error_x, nav_error_y,
  nav_error_z, nav_total_error, nav_Mean_Error_5_samples
FROM ({NAV_ERROR_BATCH_JOB_SQL}) WHERE time > {CUT_OVER}
"""

NAV_ALERT_SQL = f"""
WITH a AS (
  SELECT *, coalesce(nav_Mean_Error_5_samples > 1000000, false) AS alarm,
    row_number() OVER (PARTITION BY planeCode ORDER BY {_ORDER}) AS place,
    count(*) OVER (PARTITION BY planeCode) AS places
  FROM ({NAV_ERROR_BATCH_JOB_SQL})
),
r AS (
  SELECT *, place - row_number() OVER (PARTITION BY planeCode ORDER BY place) AS run
  FROM a WHERE alarm
)
SELECT planeCode, row_number() OVER (PARTITION BY planeCode ORDER BY min(place)) AS episode,
  min(time) AS start_time, max(time) AS end_time, count(*) AS n_events,
  max(nav_total_error) AS peak_error, max(place) = max(places) AS is_open
FROM r GROUP BY planeCode, run
"""

LIVE_PLANE_BOARD_SQL = f"""
WITH e AS (
  SELECT e.*, nav_x, nav_y, nav_z,
    row_number() OVER (PARTITION BY e.planeCode ORDER BY e.time DESC, e.id DESC NULLS LAST,
      e.topic DESC, e.kafka_partition DESC, e.kafka_offset DESC) AS back,
    max(e.time) OVER (PARTITION BY e.planeCode) AS newest
  FROM ({NAV_ERROR_BATCH_JOB_SQL}) e
  JOIN ({_VALID_SQL}) v USING (topic, kafka_partition, kafka_offset)
)
SELECT planeCode, max(id) FILTER (WHERE back = 1) AS last_id, max(time) AS last_time,
  max(nav_x) FILTER (WHERE back = 1) AS nav_x, max(nav_y) FILTER (WHERE back = 1) AS nav_y,
  max(nav_z) FILTER (WHERE back = 1) AS nav_z,
  max(nav_total_error) FILTER (WHERE back = 1) AS nav_total_error,
  max(nav_Mean_Error_5_samples) FILTER (WHERE back = 1) AS nav_Mean_Error_5_samples,
  max(nav_total_error) FILTER (WHERE time > newest - 60000) AS max_error_60s,
  max(max(time)) OVER () - max(time) AS silent_ms
FROM e GROUP BY planeCode
"""

STREAM_NAV_REJECTS_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, id, planeCode, time,
  list_filter([{", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in nav.MOTION_FIELDS)}],
    lambda c: c IS NOT NULL) AS missing
FROM ({PARSED_WITH_ARRIVAL_SQL})
WHERE type = 'NAV' AND ({" OR ".join(f"{c} IS NULL" for c in nav.MOTION_FIELDS)})
"""


def _samples_sql(axis: str) -> str:
    return f"""SELECT planeCode, '{axis}' AS axis, CAST(dt AS DOUBLE) AS dt, u_{axis} AS u,
    move_{axis} - CAST(dt AS DOUBLE) * u_{axis} AS error
  FROM steps WHERE dt > 0 AND total <= {calibration.LARGEST_ERROR}"""


_STEPS_SQL = ", ".join(
    f"CAST(nav_{a} - lag(nav_{a}) OVER w AS DOUBLE) AS move_{a}, (v_{a} + lag(v_{a}) OVER w) / 2.0 AS u_{a}"
    for a in "xyz"
)

# Fitted to the errors: moves are so much larger that their sums would round the small differences away.
VELOCITY_CALIBRATION_SQL = f"""
WITH steps AS (
  SELECT planeCode, time - lag(time) OVER w AS dt, {_total_sql("w")} AS total, {_STEPS_SQL}
  FROM ({_VALID_SQL}) WINDOW w AS (PARTITION BY planeCode ORDER BY {_ORDER})
),
samples AS ({" UNION ALL ".join(_samples_sql(a) for a in "xyz")}),
means AS (
  SELECT *, sum(dt * dt * u) OVER g / sum(dt * dt) OVER g AS mean_u,
    sum(dt * error) OVER g / sum(dt * dt) OVER g AS shift
  FROM samples WINDOW g AS (PARTITION BY planeCode, axis)
),
fits AS (
  SELECT planeCode, axis, any_value(mean_u) AS mean_u, any_value(shift) AS shift,
    CASE WHEN count(*) >= 3 AND min(u) < max(u) THEN
      sum(dt * (u - mean_u) * (error - dt * shift)) / sum(pow(dt * (u - mean_u), 2)) END AS slope
  FROM means GROUP BY planeCode, axis
)
SELECT planeCode, axis, count(*) AS n_samples, 1 + any_value(slope) AS scale,
  any_value(f.shift - slope * f.mean_u) AS drift,
  sqrt(avg(pow(error, 2))) AS rms_before,
  sqrt(avg(pow(error - dt * (slope * (u - f.mean_u) + f.shift), 2))) AS rms_after
FROM samples JOIN fits f USING (planeCode, axis) GROUP BY planeCode, axis
"""
