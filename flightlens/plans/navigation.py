"""Reports on navigation errors of the landed event log (``flight_events``).

Valid NAV events are rows of type exactly 'NAV' with plane, time, position and velocity present;
repeated rows are kept.  Within a plane, events are ordered by time, then id.  Each report has a
DuckDB statement of the same result beside it (``*_SQL``), used to test the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens import session
from flightlens.operators import navigation as nav
from flightlens.operators import summaries
from flightlens.schema import EVENT_FIELDS
from flightlens.sources import tables


def _errors(spark: SparkSession, folder: str) -> DataFrame:
    return nav.navigation_errors(tables.flight_events(spark, folder))


def filter_nav_events(spark: SparkSession, folder: str) -> DataFrame:
    """All NAV rows of the event log with their 17 columns unchanged."""
    return nav.nav_events(tables.flight_events(spark, folder)).select(*EVENT_FIELDS)


def nav_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """NAV rows lacking plane, time, position or velocity, naming what is missing."""
    return nav.nav_rejects(tables.flight_events(spark, folder))


def previous_nav_event(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid NAV event with the same plane's preceding NAV event and the time step."""
    return _errors(spark, folder).select("id", "planeCode", "time", "prev_id", "prev_time", "dt")


def axis_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid NAV event, the signed navigation error on each axis."""
    return _errors(spark, folder).select(
        "id", "planeCode", "time", "nav_error_x", "nav_error_y", "nav_error_z"
    )


def total_error(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid NAV event, the Euclidean length of its axis errors."""
    return _errors(spark, folder).select("id", "planeCode", "time", "nav_total_error")


def rolling_max_error(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid NAV event, its errors and the worst total among the plane's last five."""
    return _errors(spark, folder).select(
        "id",
        "planeCode",
        "time",
        "nav_error_x",
        "nav_error_y",
        "nav_error_z",
        "nav_total_error",
        "nav_Mean_Error_5_samples",
    )


def error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count of each exact signed error per plane and axis."""
    return summaries.error_histogram(_errors(spark, folder))


def plane_error_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per plane: NAV events, errors, mean and worst total error."""
    return summaries.plane_error_stats(_errors(spark, folder))


def top_error_planes(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty planes with the largest single navigation error."""
    return summaries.top_error_planes(_errors(spark, folder), 20)


def plane_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per plane: last event, error samples, last five totals and per-axis histograms.

    The errors feed three aggregations, so they are written once and read back.
    """
    cols = ["planeCode", "time", "id", *nav.EVENT_TIEBREAK, "nav_error_x", "nav_error_y",
            "nav_error_z", "nav_total_error"]
    return summaries.plane_state(session.materialize(_errors(spark, folder).select(*cols)))


def plane_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Each plane's events as one time-ordered track."""
    return summaries.plane_tracks(tables.flight_events(spark, folder))


def plane_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per plane: reporting span and event counts by type."""
    return summaries.plane_activity(tables.flight_events(spark, folder))


def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids used by more than one row, with the number of distinct versions."""
    return summaries.duplicate_event_ids(tables.flight_events(spark, folder))


# --- DuckDB statements of the same results, over tables registered under their names. ---

VALID_NAV_SQL = """
SELECT * FROM flight_events
WHERE type = 'NAV' AND planeCode IS NOT NULL AND time IS NOT NULL
  AND nav_x IS NOT NULL AND nav_y IS NOT NULL AND nav_z IS NOT NULL
  AND v_x IS NOT NULL AND v_y IS NOT NULL AND v_z IS NOT NULL
"""

NAVIGATION_ERRORS_SQL = f"""
WITH v AS ({VALID_NAV_SQL}),
p AS (
  SELECT id, planeCode, time, nav_x, nav_y, nav_z, v_x, v_y, v_z,
    lag(id) OVER w AS prev_id,
    lag(time) OVER w AS prev_time,
    time - lag(time) OVER w AS dt,
    CAST(nav_x - lag(nav_x) OVER w AS DOUBLE)
      - CAST((time - lag(time) OVER w) * (v_x + lag(v_x) OVER w) AS DOUBLE) / 2 AS nav_error_x,
    CAST(nav_y - lag(nav_y) OVER w AS DOUBLE)
      - CAST((time - lag(time) OVER w) * (v_y + lag(v_y) OVER w) AS DOUBLE) / 2 AS nav_error_y,
    CAST(nav_z - lag(nav_z) OVER w AS DOUBLE)
      - CAST((time - lag(time) OVER w) * (v_z + lag(v_z) OVER w) AS DOUBLE) / 2 AS nav_error_z
  FROM v
  WINDOW w AS (PARTITION BY planeCode ORDER BY time, id, nav_x, nav_y, nav_z, v_x, v_y, v_z)
),
t AS (
  SELECT *, sqrt(nav_error_x * nav_error_x + nav_error_y * nav_error_y
                 + nav_error_z * nav_error_z) AS nav_total_error
  FROM p
)
SELECT *,
  max(nav_total_error) OVER (PARTITION BY planeCode
    ORDER BY time, id, nav_x, nav_y, nav_z, v_x, v_y, v_z
    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS nav_Mean_Error_5_samples
FROM t
"""

FILTER_NAV_EVENTS_SQL = "SELECT * FROM flight_events WHERE type = 'NAV'"

NAV_REJECTS_SQL = """
SELECT id, planeCode, time,
  list_filter([
    CASE WHEN planeCode IS NULL THEN 'planeCode' END, CASE WHEN time IS NULL THEN 'time' END,
    CASE WHEN nav_x IS NULL THEN 'nav_x' END, CASE WHEN nav_y IS NULL THEN 'nav_y' END,
    CASE WHEN nav_z IS NULL THEN 'nav_z' END, CASE WHEN v_x IS NULL THEN 'v_x' END,
    CASE WHEN v_y IS NULL THEN 'v_y' END, CASE WHEN v_z IS NULL THEN 'v_z' END], lambda x: x IS NOT NULL)
  AS missing
FROM flight_events
WHERE type = 'NAV' AND (planeCode IS NULL OR time IS NULL OR nav_x IS NULL OR nav_y IS NULL
  OR nav_z IS NULL OR v_x IS NULL OR v_y IS NULL OR v_z IS NULL)
"""

PREVIOUS_NAV_EVENT_SQL = (
    f"SELECT id, planeCode, time, prev_id, prev_time, dt FROM ({NAVIGATION_ERRORS_SQL})"
)

AXIS_ERRORS_SQL = (
    "SELECT id, planeCode, time, nav_error_x, nav_error_y, nav_error_z "
    f"FROM ({NAVIGATION_ERRORS_SQL})"
)

TOTAL_ERROR_SQL = f"SELECT id, planeCode, time, nav_total_error FROM ({NAVIGATION_ERRORS_SQL})"

ROLLING_MAX_ERROR_SQL = (
    "SELECT id, planeCode, time, nav_error_x, nav_error_y, nav_error_z, nav_total_error, "
    f"nav_Mean_Error_5_samples FROM ({NAVIGATION_ERRORS_SQL})"
)

ERROR_HISTOGRAM_SQL = f"""
WITH e AS ({NAVIGATION_ERRORS_SQL}),
a AS (
  SELECT planeCode, 'x' AS axis, nav_error_x AS error FROM e
  UNION ALL SELECT planeCode, 'y', nav_error_y FROM e
  UNION ALL SELECT planeCode, 'z', nav_error_z FROM e
)
SELECT planeCode, axis, error, count(*) AS n FROM a WHERE error IS NOT NULL
GROUP BY planeCode, axis, error
"""

PLANE_ERROR_STATS_SQL = f"""
SELECT planeCode, count(*) AS n_events, count(nav_total_error) AS n_errors,
  avg(nav_total_error) AS mean_error, max(nav_total_error) AS max_error
FROM ({NAVIGATION_ERRORS_SQL}) GROUP BY planeCode
"""

TOP_ERROR_PLANES_SQL = f"""
WITH e AS ({NAVIGATION_ERRORS_SQL}),
m AS (SELECT planeCode, max(nav_total_error) AS max_error FROM e
      WHERE nav_total_error IS NOT NULL GROUP BY planeCode),
a AS (SELECT m.planeCode, m.max_error, min(e.time) AS at_time FROM m
      JOIN e ON e.planeCode = m.planeCode AND e.nav_total_error = m.max_error
      GROUP BY m.planeCode, m.max_error)
SELECT CAST(row_number() OVER (ORDER BY max_error DESC, planeCode) AS INTEGER) AS rank,
  planeCode, max_error, at_time
FROM a ORDER BY max_error DESC, planeCode LIMIT 20
"""

PLANE_TRACKS_SQL = """
SELECT planeCode,
  list(struct_pack(time := time, id := id, type := type, nav_x := nav_x, nav_y := nav_y,
                   nav_z := nav_z, v_x := v_x, v_y := v_y, v_z := v_z)
       ORDER BY time, id, type NULLS FIRST, nav_x NULLS FIRST, nav_y NULLS FIRST,
                nav_z NULLS FIRST, v_x NULLS FIRST, v_y NULLS FIRST, v_z NULLS FIRST) AS events
FROM flight_events WHERE planeCode IS NOT NULL AND time IS NOT NULL
GROUP BY planeCode
"""

PLANE_ACTIVITY_SQL = """
SELECT planeCode, min(time) AS first_time, max(time) AS last_time, count(*) AS n_rows,
  count(*) FILTER (WHERE type = 'NAV') AS n_nav,
  count(*) FILTER (WHERE type = 'SPEED') AS n_speed,
  count(*) FILTER (WHERE type = 'ENGINE') AS n_engine,
  count(*) FILTER (WHERE type = 'NAV' AND time IS NOT NULL AND nav_x IS NOT NULL
    AND nav_y IS NOT NULL AND nav_z IS NOT NULL AND v_x IS NOT NULL AND v_y IS NOT NULL
    AND v_z IS NOT NULL) AS n_nav_valid
FROM flight_events WHERE planeCode IS NOT NULL GROUP BY planeCode
"""

DUPLICATE_EVENT_IDS_SQL = f"""
WITH v AS (
  SELECT id, count(*) AS c FROM flight_events WHERE id <> ''
  GROUP BY {", ".join(EVENT_FIELDS)}
)
SELECT id, sum(c)::BIGINT AS n_rows, count(*) AS n_versions FROM v GROUP BY id HAVING sum(c) >= 2
"""

PLANE_STATE_SQL = f"""
WITH e AS ({NAVIGATION_ERRORS_SQL}),
last AS (
  SELECT planeCode,
    arg_max(id, (time, id, nav_x, nav_y, nav_z, v_x, v_y, v_z)) AS last_id,
    max(time) AS last_time, count(*) - 1 AS samples
  FROM e GROUP BY planeCode
),
r AS (
  SELECT planeCode, time, id, nav_x, nav_y, nav_z, v_x, v_y, v_z, nav_total_error,
    row_number() OVER (PARTITION BY planeCode ORDER BY time DESC, id DESC, nav_x DESC,
      nav_y DESC, nav_z DESC, v_x DESC, v_y DESC, v_z DESC, nav_total_error) AS rn
  FROM e WHERE nav_total_error IS NOT NULL
),
five AS (
  SELECT planeCode, list(nav_total_error ORDER BY rn DESC) AS last_five FROM r
  WHERE rn <= 5 GROUP BY planeCode
),
h AS ({ERROR_HISTOGRAM_SQL}),
hist AS (
  SELECT planeCode,
    list(struct_pack(error := error, n := n) ORDER BY error) FILTER (WHERE axis = 'x') AS x_hist,
    list(struct_pack(error := error, n := n) ORDER BY error) FILTER (WHERE axis = 'y') AS y_hist,
    list(struct_pack(error := error, n := n) ORDER BY error) FILTER (WHERE axis = 'z') AS z_hist
  FROM h GROUP BY planeCode
)
SELECT last.planeCode, last_id, last_time, samples,
  coalesce(last_five, []::DOUBLE[]) AS last_five,
  coalesce(x_hist, []) AS x_hist, coalesce(y_hist, []) AS y_hist, coalesce(z_hist, []) AS z_hist
FROM last LEFT JOIN five USING (planeCode) LEFT JOIN hist USING (planeCode)
"""
