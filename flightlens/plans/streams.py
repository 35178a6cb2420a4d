"""Streaming jobs run over the landed tables read as streams.

Each function reads a landed table with the file-stream source, runs the job's queries to
completion (``availableNow``), and returns the table the job keeps.  Run folders and checkpoints
live below the session's shared checkpoint folder; a new run starts in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens import session
from flightlens.operators import navigation as nav
from flightlens.plans.ingest import NAV_ERROR_BATCH_JOB_SQL
from flightlens.plans.navigation import PLANE_STATE_SQL
from flightlens.schema import EVENT_SCHEMA, FEATURE_WRITE_SCHEMA, MESSAGE_KEY
from flightlens.sources import tables
from flightlens.streaming import io, jobs, state

EVENT_TABLE = "flight_events"


def _capture_schema(spark: SparkSession, folder: str):
    return tables.flight_messages(spark, folder).schema


def _errors(spark: SparkSession, folder: str) -> tuple[str, str, DataFrame]:
    """Run the stateful error stream over the event log; return (run dir, checkpoint, schema)."""
    root = session.new_job_dir(spark, "stream_navigation_errors")
    stream = io.table_stream(spark, folder, EVENT_TABLE, EVENT_SCHEMA)
    valid = nav.valid_nav_events(stream)
    carry = ("id", "planeCode", "time")
    checkpoint = f"{root}/_checkpoints/errors"
    query = jobs.start_navigation_errors(valid, f"{root}/enriched", checkpoint, carry=carry)
    io.run(query)
    schema = state.navigation_errors_stream(valid, carry=carry).schema
    return root, checkpoint, schema


def stream_navigation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per-event errors and five-sample maxima from the event log read as a stream."""
    root, _, _ = _errors(spark, folder)
    return spark.read.parquet(f"{root}/enriched").select(
        "id", "planeCode", "time", "nav_error_x", "nav_error_y", "nav_error_z",
        "nav_total_error", "nav_Mean_Error_5_samples",
    )


def stream_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The kept state of every plane after the stream consumed the event log."""
    _, checkpoint, _ = _errors(spark, folder)
    return state.navigation_state_snapshot(spark, checkpoint)


def stream_error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Exact error counts kept current from the enriched stream."""
    root, _, schema = _errors(spark, folder)
    enriched = io.folder_stream(spark, f"{root}/enriched", schema)
    io.run(jobs.start_error_histogram(enriched, f"{root}/histogram", f"{root}/_checkpoints/histogram"))
    return io.read_changelog(spark, f"{root}/histogram", ["planeCode", "axis", "error"])


def stream_plane_window_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per-plane, per-window counts and worst totals kept current from the enriched stream."""
    root, _, schema = _errors(spark, folder)
    enriched = io.folder_stream(spark, f"{root}/enriched", schema)
    io.run(jobs.start_slot_summaries(enriched, f"{root}/slots", f"{root}/_checkpoints/slots"))
    return jobs.current_windows(spark, f"{root}/slots")


def stream_sliding_window_max(spark: SparkSession, folder: str) -> DataFrame:
    """Window-maximum stamping kept current from the enriched stream."""
    root, _, schema = _errors(spark, folder)
    enriched = io.folder_stream(spark, f"{root}/enriched", schema)
    io.run(jobs.start_slot_summaries(enriched, f"{root}/slots", f"{root}/_checkpoints/slots"))
    return jobs.current_window_events(spark, f"{root}/slots", spark.read.parquet(f"{root}/enriched")).select(
        "planeCode", "window_start", "window_end", "id", "time", "nav_total_error",
        "nav_max_error_10sec",
    )


def stream_average_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing mean speeds from the event log read as a stream."""
    root = session.new_job_dir(spark, "stream_average_speed")
    stream = io.table_stream(spark, folder, EVENT_TABLE, EVENT_SCHEMA)
    io.run(jobs.start_average_speed(stream, f"{root}/speeds", f"{root}/_checkpoints/speeds"))
    return spark.read.parquet(f"{root}/speeds").select(
        "id", "planeCode", "time", "avgSpeed10Min", "avgSpeedHour"
    )


def stream_feature_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The feature store after applying the writes read as a stream."""
    root = session.new_job_dir(spark, "stream_feature_upsert")
    schema = tables.feature_writes(spark, folder).schema
    writes = io.table_stream(spark, folder, "feature_writes", schema).select(*FEATURE_WRITE_SCHEMA.names)
    store = tables.feature_store(spark, folder)
    io.run(jobs.start_feature_upsert(spark, store, writes, f"{root}/store", f"{root}/_checkpoints/upsert"))
    return jobs.latest_store(spark, f"{root}/store")


def stream_message_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per-partition message quality counts from the captured topic read as a stream."""
    root = session.new_job_dir(spark, "stream_message_quality")
    capture = io.table_stream(spark, folder, "flight_messages", _capture_schema(spark, folder))
    io.run(jobs.start_message_quality(capture, f"{root}/quality", f"{root}/_checkpoints/quality"))
    return io.read_changelog(spark, f"{root}/quality", ["topic", "kafka_partition"])


def ingest_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events appended from the captured topic read as a stream; the written table."""
    root = session.new_job_dir(spark, "ingest_messages_job")
    capture = io.table_stream(spark, folder, "flight_messages", _capture_schema(spark, folder))
    io.run(jobs.start_ingest(capture, f"{root}/events", f"{root}/_checkpoints/ingest"))
    return spark.read.parquet(f"{root}/events")


def stream_nearest_plane(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest other plane per event id, searched batch by batch over the event stream."""
    root = session.new_job_dir(spark, "stream_nearest_plane")
    stream = io.table_stream(spark, folder, EVENT_TABLE, EVENT_SCHEMA)
    io.run(jobs.start_nearest_plane(stream, f"{root}/nearest", f"{root}/_checkpoints/nearest"))
    return jobs.read_nearest_plane(spark, f"{root}/nearest").select(
        "batch_id", "id", "nearestPlane", "distance"
    )


def run_nav_error_stream_job(spark: SparkSession, capture, root: str) -> jobs.NavErrorStreamJob:
    """Run the three queries of the continuous job once over what ``capture`` holds."""
    job = jobs.NavErrorStreamJob(spark, root)
    io.run(job.start_events(capture))
    nav_schema = spark.read.parquet(job.path("nav_events")).schema
    io.run(job.start_errors(nav_schema))
    enriched_schema = spark.read.parquet(job.path("enriched")).schema
    io.run(job.start_windows(enriched_schema))
    return job


def nav_error_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The continuous job over the captured topic: window rows with warm-up-gated maxima."""
    root = session.new_job_dir(spark, "nav_error_stream_job")
    capture = io.table_stream(spark, folder, "flight_messages", _capture_schema(spark, folder))
    job = run_nav_error_stream_job(spark, capture, root)
    return job.stamped().select(
        *MESSAGE_KEY, "id", "planeCode", "time", "window_start", "window_end",
        "nav_total_error", "nav_Mean_Error_5_samples", "nav_max_error_10sec",
    )


# --- DuckDB statements of the results a stream reaches once it has consumed its input. ---

STREAM_STATE_SNAPSHOT_SQL = (
    f"SELECT planeCode, last_id, last_time, samples, last_five FROM ({PLANE_STATE_SQL})"
)

NAV_ERROR_STREAM_JOB_SQL = f"""
WITH e AS ({NAV_ERROR_BATCH_JOB_SQL}),
w AS (
  SELECT e.*, (CAST(floor(e.time / 5000) AS BIGINT) - r.i) * 5000 AS window_start
  FROM e CROSS JOIN range(12) r(i)
)
SELECT topic, kafka_partition, kafka_offset, id, planeCode, time, window_start,
  window_start + 60000 AS window_end, nav_total_error, nav_Mean_Error_5_samples,
  CASE WHEN window_start + 60000 - (SELECT min(time) FROM e) >= 30000
       THEN max(nav_total_error) OVER (PARTITION BY planeCode, window_start) END
    AS nav_max_error_10sec
FROM w
"""
