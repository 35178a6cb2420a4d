"""Sliding-window reports over the landed event log: 60-second windows sliding by 5 seconds.

Rows and totals are those of the navigation-error reports (valid NAV events, repeats kept, a
plane's first event without a total).  Each report with an exact result has a DuckDB statement
of it beside it (``*_SQL``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens import session
from flightlens.operators import navigation as nav
from flightlens.operators import speed, summaries, windows
from flightlens.plans.navigation import NAVIGATION_ERRORS_SQL, VALID_NAV_SQL
from flightlens.sources import tables

STAMPED_COLUMNS = (
    "planeCode",
    "window_start",
    "window_end",
    "id",
    "time",
    "nav_total_error",
    "nav_Mean_Error_5_samples",
    "nav_max_error_10sec",
)


def _errors(spark: SparkSession, folder: str) -> DataFrame:
    return nav.navigation_errors(tables.flight_events(spark, folder))


def plane_window_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per plane and window: NAV event count and worst total error."""
    return windows.plane_window_max(_errors(spark, folder))


def preview_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten plane-windows by (planeCode, window_start): the console preview."""
    return summaries.preview(
        windows.plane_window_max(_errors(spark, folder)), ["planeCode", "window_start"], 10
    )


def sliding_window_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per plane and window: event count and event ids in time order."""
    return windows.sliding_window_events(_errors(spark, folder))


def _stamping_input(spark: SparkSession, folder: str) -> DataFrame:
    """Errors narrowed to what stamping needs, written once: stamping reads them twice."""
    errors = _errors(spark, folder).select("planeCode", "id", "time", "nav_total_error")
    return session.materialize(errors)


def sliding_window_max_error(spark: SparkSession, folder: str) -> DataFrame:
    """Every NAV event stamped with its plane's worst total error in each of its 12 windows."""
    return windows.sliding_window_max_error(_stamping_input(spark, folder)).select(
        "planeCode", "window_start", "window_end", "id", "time", "nav_total_error",
        "nav_max_error_10sec",
    )


def window_max_warmup(spark: SparkSession, folder: str) -> DataFrame:
    """Window-maximum stamping whose maximum stays null for windows ending in the warm-up.

    The origin is the earliest valid NAV time; windows ending less than 30 s after it keep a
    null maximum but are still emitted.
    """
    errors = _stamping_input(spark, folder)
    origin = windows.earliest_time(errors)
    stamped = windows.sliding_window_max_error(errors)
    return windows.suppress_warmup(stamped, origin if origin is not None else 0).select(
        "planeCode", "window_start", "window_end", "id", "time", "nav_total_error",
        "nav_max_error_10sec",
    )


def approx_distinct_planes_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per window: estimated number of distinct planes reporting NAV events, exact rows."""
    valid = nav.valid_nav_events(tables.flight_events(spark, folder))
    return windows.approx_distinct_planes_per_window(valid)


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per plane: approximate median, 90th and 99th percentile of the total error."""
    return windows.approx_error_quantiles(_errors(spark, folder))


def average_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Per event with a velocity: the plane's trailing 10-minute and one-hour mean speed."""
    return speed.average_speed(tables.flight_events(spark, folder)).select(
        "id", "planeCode", "time", "avgSpeed10Min", "avgSpeedHour"
    )


# --- DuckDB statements of the same results. ---

WINDOWED_ERRORS_SQL = f"""
SELECT e.*, (CAST(floor(e.time / 5000) AS BIGINT) - r.i) * 5000 AS window_start,
  (CAST(floor(e.time / 5000) AS BIGINT) - r.i) * 5000 + 60000 AS window_end
FROM ({NAVIGATION_ERRORS_SQL}) e CROSS JOIN range(12) r(i)
"""

PLANE_WINDOW_MAX_SQL = f"""
SELECT planeCode, window_start, window_end, count(*) AS n_events,
  max(nav_total_error) AS max_error
FROM ({WINDOWED_ERRORS_SQL}) GROUP BY planeCode, window_start, window_end
"""

PREVIEW_WINDOWS_SQL = f"""
SELECT * FROM ({PLANE_WINDOW_MAX_SQL}) ORDER BY planeCode, window_start LIMIT 10
"""

SLIDING_WINDOW_EVENTS_SQL = f"""
SELECT planeCode, window_start, window_end, count(*) AS n_events,
  list(id ORDER BY time, id) AS event_ids
FROM ({WINDOWED_ERRORS_SQL}) GROUP BY planeCode, window_start, window_end
"""

SLIDING_WINDOW_MAX_ERROR_SQL = f"""
SELECT planeCode, window_start, window_end, id, time, nav_total_error,
  max(nav_total_error) OVER (PARTITION BY planeCode, window_start) AS nav_max_error_10sec
FROM ({WINDOWED_ERRORS_SQL})
"""

WINDOW_MAX_WARMUP_SQL = f"""
SELECT planeCode, window_start, window_end, id, time, nav_total_error,
  CASE WHEN window_end - (SELECT min(time) FROM ({VALID_NAV_SQL})) >= 30000
       THEN nav_max_error_10sec END AS nav_max_error_10sec
FROM ({SLIDING_WINDOW_MAX_ERROR_SQL})
"""

AVERAGE_SPEED_SQL = """
WITH s AS (
  SELECT id, planeCode, time, sqrt(CAST(v_x * v_x + v_y * v_y + v_z * v_z AS DOUBLE)) AS speed
  FROM flight_events
  WHERE planeCode IS NOT NULL AND time IS NOT NULL AND v_x IS NOT NULL AND v_y IS NOT NULL
    AND v_z IS NOT NULL
)
SELECT id, planeCode, time,
  avg(speed) OVER (PARTITION BY planeCode ORDER BY time
                   RANGE BETWEEN 599999 PRECEDING AND CURRENT ROW) AS avgSpeed10Min,
  avg(speed) OVER (PARTITION BY planeCode ORDER BY time
                   RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW) AS avgSpeedHour
FROM s
"""

# Exact distinct planes per window, against which the approximate report is tested.
EXACT_DISTINCT_PLANES_PER_WINDOW_SQL = f"""
SELECT (CAST(floor(time / 5000) AS BIGINT) - r.i) * 5000 AS window_start,
  count(DISTINCT planeCode) AS n_planes, count(*) AS n_rows
FROM ({VALID_NAV_SQL}) v CROSS JOIN range(12) r(i) GROUP BY 1
"""
