"""Jobs and reports over the captured event topic (``flight_messages``).

Each message is one distinct ``(topic, kafka_partition, kafka_offset)``; capture copies count
once.  Values are parsed with the strict event rules of ``flightlens.functions.parsing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens import session
from flightlens.operators import ingest
from flightlens.operators import navigation as nav
from flightlens.schema import DOUBLE_FIELDS, EVENT_FIELDS, EVENT_TYPES, LONG_FIELDS, MESSAGE_KEY
from flightlens.sources import messages as msgs
from flightlens.sources import tables

ENRICHED_COLUMNS = (
    *MESSAGE_KEY,
    "id",
    "planeCode",
    "time",
    "nav_error_x",
    "nav_error_y",
    "nav_error_z",
    "nav_total_error",
    "nav_Mean_Error_5_samples",
    "nav_Error_disc",
)

# Within a plane, parsed messages are ordered by time, id, then their coordinates.
MESSAGE_ORDER = ("id", *MESSAGE_KEY)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The captured topic as key and value text per message."""
    return msgs.read_capture(spark, folder).select(*msgs.MESSAGE_COLUMNS)


def parsed_capture(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The captured topic as typed events, one for each message, with the ``keep`` columns."""
    return ingest.parse_distinct_events(msgs.from_capture(tables.flight_messages(spark, folder)), keep)


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each message as a typed 17-field flight event, blank when unreadable."""
    return parsed_capture(spark, folder)


def blank_invalid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per message, whether its event came out blank."""
    return ingest.with_blank_flag(parsed_capture(spark, folder)).select(*MESSAGE_KEY, "blank")


def message_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages, blanks, events per type and NAV rejects."""
    return ingest.message_quality(parsed_capture(spark, folder))


def late_nav_messages(spark: SparkSession, folder: str) -> DataFrame:
    """NAV messages arriving after a later-timed event of the same plane."""
    events = parsed_capture(spark, folder, keep=("arrival_ts",))
    return ingest.late_nav_messages(events)


def enrich_messages(events: DataFrame) -> DataFrame:
    """Valid NAV events of parsed messages with errors and five-sample maxima."""
    valid = nav.valid_nav_events(events)
    return nav.with_navigation_errors(valid, order=MESSAGE_ORDER).select(*ENRICHED_COLUMNS)


def hourly_error_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per plane and UTC hour of its NAV messages: events, errors, mean and worst total error."""
    errors = enrich_messages(parsed_capture(spark, folder))
    hour_start = F.col("time") - F.pmod("time", F.lit(3_600_000))
    return errors.groupBy("planeCode", hour_start.alias("hour_start")).agg(
        F.count("*").alias("n_events"),
        F.count("nav_total_error").alias("n_errors"),
        F.avg("nav_total_error").alias("mean_error"),
        F.max("nav_total_error").alias("max_error"),
    )


def run_nav_error_batch_job(messages: DataFrame, output_dir: str) -> dict[str, str]:
    """Parse messages, quarantine NAV rejects, and write the enriched NAV event table.

    Writes ``<output_dir>/nav_events`` (parsed NAV events with their coordinates),
    ``<output_dir>/enriched`` (one row per valid NAV message) and ``<output_dir>/rejects`` (NAV
    events lacking plane, time, position or velocity, with their message coordinates and the
    names of the missing fields).  Returns the three paths.
    """
    parsed = ingest.parse_distinct_events(messages)
    paths = {
        "nav_events": f"{output_dir}/nav_events",
        "enriched": f"{output_dir}/enriched",
        "rejects": f"{output_dir}/rejects",
    }
    # Land the parsed NAV events once: parsing is the costly step and both outputs read them.
    nav.nav_events(parsed).write.parquet(paths["nav_events"])
    events = messages.sparkSession.read.parquet(paths["nav_events"])
    missing = F.filter(
        F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in nav.MOTION_FIELDS]),
        lambda m: m.isNotNull(),
    )
    rejects = (
        nav.nav_events(events)
        .where(F.size(missing) > 0)
        .select(*MESSAGE_KEY, "id", "planeCode", "time", missing.alias("missing"))
    )
    rejects.write.parquet(paths["rejects"])
    enrich_messages(events).write.parquet(paths["enriched"])
    return paths


def nav_error_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch job over the captured topic and return the written enriched table."""
    out = session.new_job_dir(spark, "nav_error_batch_job")
    capture = spark.read.parquet(f"{folder.rstrip('/')}/flight_messages.parquet")
    paths = run_nav_error_batch_job(msgs.from_capture(capture), out)
    return spark.read.parquet(paths["enriched"])


# --- DuckDB statements of the same results. ---


def _duckdb_field(name: str) -> tuple[str, str]:
    """(value expression, readable expression) for one field of the parsing rules."""
    t = f"json_type(o, '$.{name}')"
    s = f"json_extract_string(o, '$.{name}')"
    raw = f"CAST(json_extract(o, '$.{name}') AS VARCHAR)"
    if name == "id":
        value = f"CASE WHEN {t} IS NULL THEN '' WHEN {t} = 'VARCHAR' THEN {s} END"
        ok = f"({t} IS NULL OR {t} IN ('NULL', 'VARCHAR'))"
        return value, ok
    if name == "type":
        names = ", ".join(f"'{n}'" for n in EVENT_TYPES)
        ordinals = " ".join(f"WHEN '{i}' THEN '{n}'" for i, n in enumerate(EVENT_TYPES))
        value = (
            f"CASE WHEN {t} = 'VARCHAR' AND {s} IN ({names}) THEN {s} "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT') THEN CASE {s} {ordinals} END END"
        )
    elif name in LONG_FIELDS:
        value = (
            f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS BIGINT) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '-?[0-9]+') "
            f"THEN TRY_CAST({s} AS BIGINT) "
            f"WHEN {t} = 'DOUBLE' AND contains({raw}, '.') "
            f"THEN TRY_CAST(trunc(TRY_CAST({raw} AS DECIMAL(38, 8))) AS BIGINT) END"
        )
    else:
        value = f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({raw} AS DOUBLE) END"
    ok = f"({t} IS NULL OR {t} = 'NULL' OR ({value}) IS NOT NULL)"
    return value, ok


def _parse_events_sql() -> str:
    known = ", ".join(f"'{f}'" for f in EVENT_FIELDS)
    fields = {f: _duckdb_field(f) for f in EVENT_FIELDS}
    readable = " AND ".join(
        ["o IS NOT NULL", f"len(list_filter(json_keys(o), lambda k: k NOT IN ({known}))) = 0"]
        + [ok for _, ok in fields.values()]
    )
    blank_value = {name: ("''" if name == "id" else "NULL") for name in EVENT_FIELDS}
    cols = ",\n  ".join(
        f"CASE WHEN readable THEN {name} ELSE {blank_value[name]} END AS {name}"
        for name in EVENT_FIELDS
    )
    sql_type = {n: "VARCHAR" for n in ("id", "type")}
    sql_type.update({n: "BIGINT" for n in LONG_FIELDS})
    sql_type.update({n: "DOUBLE" for n in DOUBLE_FIELDS})
    values = ",\n    ".join(
        f"CAST(({v}) AS {sql_type[n]}) AS {n}" for n, (v, _) in fields.items()
    )
    return f"""
WITH m AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset)
    topic, kafka_partition, kafka_offset, arrival_ts, msg_value
  FROM flight_messages
),
j AS (
  SELECT *, CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
                 THEN CAST(msg_value AS JSON) END AS o
  FROM m
),
f AS (
  SELECT topic, kafka_partition, kafka_offset, arrival_ts,
    coalesce({readable}, false) AS readable,
    {values}
  FROM j
)
SELECT topic, kafka_partition, kafka_offset,
  {cols}
FROM f
"""


PARSE_EVENTS_SQL = _parse_events_sql()

PARSED_WITH_ARRIVAL_SQL = PARSE_EVENTS_SQL.replace(
    "SELECT topic, kafka_partition, kafka_offset,\n  CASE",
    "SELECT topic, kafka_partition, kafka_offset, arrival_ts,\n  CASE",
)

BLANK_SQL = (
    "(id = '' AND " + " AND ".join(f"{f} IS NULL" for f in EVENT_FIELDS if f != "id") + ")"
)

READ_MESSAGES_SQL = """
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset)
  topic, kafka_partition, kafka_offset, msg_key AS key, msg_value AS value
FROM flight_messages
"""

BLANK_INVALID_EVENTS_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, coalesce({BLANK_SQL}, false) AS blank
FROM ({PARSE_EVENTS_SQL})
"""

_REJECT_SQL = (
    "(planeCode IS NULL OR time IS NULL OR nav_x IS NULL OR nav_y IS NULL OR nav_z IS NULL "
    "OR v_x IS NULL OR v_y IS NULL OR v_z IS NULL)"
)

MESSAGE_QUALITY_REPORT_SQL = f"""
WITH p AS (SELECT *, coalesce({BLANK_SQL}, false) AS blank FROM ({PARSE_EVENTS_SQL}))
SELECT topic, kafka_partition, count(*) AS n_messages,
  count(*) FILTER (WHERE blank) AS n_blank,
  count(*) FILTER (WHERE NOT blank AND type = 'NAV') AS n_nav,
  count(*) FILTER (WHERE NOT blank AND type = 'SPEED') AS n_speed,
  count(*) FILTER (WHERE NOT blank AND type = 'ENGINE') AS n_engine,
  count(*) FILTER (WHERE NOT blank AND type IS NULL) AS n_untyped,
  count(*) FILTER (WHERE NOT blank AND type = 'NAV' AND {_REJECT_SQL}) AS n_nav_rejects
FROM p GROUP BY topic, kafka_partition
"""

LATE_NAV_MESSAGES_SQL = f"""
WITH p AS (
  SELECT * FROM ({PARSED_WITH_ARRIVAL_SQL})
  WHERE NOT coalesce({BLANK_SQL}, false) AND type = 'NAV' AND planeCode IS NOT NULL
    AND time IS NOT NULL
),
r AS (
  SELECT *, max(time) OVER (PARTITION BY planeCode
      ORDER BY arrival_ts, topic, kafka_partition, kafka_offset
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_time_before
  FROM p
)
SELECT topic, kafka_partition, kafka_offset, id, planeCode, time, max_time_before,
  max_time_before - time AS lag_ms
FROM r WHERE time < max_time_before
"""

NAV_ERROR_BATCH_JOB_SQL = f"""
WITH v AS (
  SELECT * FROM ({PARSE_EVENTS_SQL})
  WHERE type = 'NAV' AND NOT {_REJECT_SQL}
),
p AS (
  SELECT topic, kafka_partition, kafka_offset, id, planeCode, time, nav_Error_disc,
    CAST(nav_x - lag(nav_x) OVER w AS DOUBLE)
      - CAST((time - lag(time) OVER w) * (v_x + lag(v_x) OVER w) AS DOUBLE) / 2 AS nav_error_x,
    CAST(nav_y - lag(nav_y) OVER w AS DOUBLE)
      - CAST((time - lag(time) OVER w) * (v_y + lag(v_y) OVER w) AS DOUBLE) / 2 AS nav_error_y,
    CAST(nav_z - lag(nav_z) OVER w AS DOUBLE)
      - CAST((time - lag(time) OVER w) * (v_z + lag(v_z) OVER w) AS DOUBLE) / 2 AS nav_error_z
  FROM v
  WINDOW w AS (PARTITION BY planeCode
    ORDER BY time, id NULLS FIRST, topic, kafka_partition, kafka_offset)
),
t AS (
  SELECT *, sqrt(nav_error_x * nav_error_x + nav_error_y * nav_error_y
                 + nav_error_z * nav_error_z) AS nav_total_error
  FROM p
)
SELECT topic, kafka_partition, kafka_offset, id, planeCode, time,
  nav_error_x, nav_error_y, nav_error_z, nav_total_error,
  max(nav_total_error) OVER (PARTITION BY planeCode
    ORDER BY time, id NULLS FIRST, topic, kafka_partition, kafka_offset
    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS nav_Mean_Error_5_samples,
  nav_Error_disc
FROM t
"""

HOURLY_ERROR_PROFILE_SQL = f"""
SELECT planeCode, CAST(floor(time / 3600000.0) AS BIGINT) * 3600000 AS hour_start,
  count(*) AS n_events, count(nav_total_error) AS n_errors,
  avg(nav_total_error) AS mean_error, max(nav_total_error) AS max_error
FROM ({NAV_ERROR_BATCH_JOB_SQL}) GROUP BY ALL
"""
