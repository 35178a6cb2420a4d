"""Streaming jobs.  Each ``start_*`` function starts one streaming query and returns it.

Jobs that feed each other are chained through Parquet append sinks: the stateful error pass
runs once, and window and histogram aggregates read its output as a stream.  Every query has
its own checkpoint; restarting with the same checkpoint resumes offsets and state, and a fresh
start uses a new checkpoint folder (old ones are never removed).
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlens.operators import features, ingest, proximity, summaries, windows
from flightlens.operators import navigation as nav
from flightlens.operators.speed import HOUR_MS, TEN_MINUTES_MS, speed_events
from flightlens.schema import MESSAGE_KEY
from flightlens.sources import messages as msgs
from flightlens.streaming import io, state

log = logging.getLogger(__name__)

MESSAGE_ORDER = ("time", "id", *MESSAGE_KEY)


def start_navigation_errors(
    valid: DataFrame,
    path: str,
    checkpoint: str,
    carry: tuple[str, ...] = ("id", "planeCode", "time"),
    order: tuple[str, ...] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append errors and five-sample maxima of a stream of valid NAV events to ``path``."""
    kwargs = {"carry": carry}
    if order is not None:
        kwargs["order"] = order
    return io.start_append(state.navigation_errors_stream(valid, **kwargs), path, checkpoint, trigger)


def start_slot_summaries(
    enriched: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    on_batch=None,
    slide: int = windows.SLIDE_MS,
) -> StreamingQuery:
    """Keep per plane and 5-second slot the event count and worst total current (a changelog).

    State is one small row per plane and slot, not one per window or event: every event of a slot
    belongs to the same windows, so window results are derived from the current slots when read
    (``current_windows`` / ``current_window_events``).  Late rows update their slot, and so every
    window that holds it.
    """
    return io.start_changelog(
        windows.slot_summaries(enriched, slide), path, checkpoint, trigger, on_batch=on_batch
    )


def current_windows(spark: SparkSession, path: str) -> DataFrame:
    """Per plane and window: event count and worst total, from the current slot changelog."""
    return windows.windows_from_slots(io.read_changelog(spark, path, ["planeCode", "_slot"]))


def current_window_events(spark: SparkSession, path: str, enriched: DataFrame) -> DataFrame:
    """Every enriched event stamped with each of its windows' maximum, from the current slots."""
    return windows.stamped_events(enriched, io.read_changelog(spark, path, ["planeCode", "_slot"]))


def start_error_histogram(enriched: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep exact error counts per plane, axis and error current (update-mode changelog)."""
    counts = summaries.axis_error_rows(enriched).groupBy("planeCode", "axis", "error").agg(
        F.count(F.lit(1)).alias("n")
    )
    return io.start_changelog(counts, path, checkpoint, trigger)


def start_average_speed(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append trailing 10-minute and one-hour mean speeds of a stream of events."""
    rows = speed_events(events).drop("_speed")
    spans = {"avgSpeed10Min": TEN_MINUTES_MS, "avgSpeedHour": HOUR_MS}
    return io.start_append(state.average_speed_stream(rows, spans), path, checkpoint, trigger)


def start_feature_upsert(
    spark: SparkSession, store: DataFrame, writes: DataFrame, store_dir: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply a stream of feature writes to the store, which is kept as a base and a log of changes.

    Each micro-batch appends the latest write per id and feature to the log, and nothing else.  As
    the write with the largest ``seq`` wins wherever it stands, a batch that is written twice, or
    once in part and then in full, changes nothing.  ``store`` becomes the base on the first start.
    Read the store with ``latest_store``; ``compact_store`` keeps the log short.
    """
    if _bases(spark, store_dir) is None:
        _write_base(store.select(*features.STORE_COLUMNS), store_dir, through=-1)

    def apply(batch: DataFrame, batch_id: int) -> None:
        winners = features.upsert_features(batch.limit(0), batch)
        winners.write.parquet(io.attempt_path(f"{store_dir}/log", batch_id))

    writer = writes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or io.AVAILABLE_NOW)).start()


def latest_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The store with all changes applied."""
    base, log = _base_and_log(spark, store_dir)
    return features.upsert_features(base, log) if log is not None else base


def compact_store(spark: SparkSession, store_dir: str) -> None:
    """Write a new base that holds the log up to its last batch but one.

    The last batch may still be being written.  Readers take the newest base that is complete;
    older bases and the log stay where they are.
    """
    base, log = _base_and_log(spark, store_dir)
    through = None if log is None else log.agg(F.max("batch")).first()[0]
    if through is not None:
        applied = features.upsert_features(base, log.where(F.col("batch") < through))
        _write_base(applied, store_dir, through - 1)


def _base_and_log(spark: SparkSession, store_dir: str) -> tuple[DataFrame, DataFrame | None]:
    through, path = _bases(spark, store_dir).orderBy(F.desc("through"), "path").first()
    base = spark.read.parquet(f"{store_dir}/base/{path}")
    log = _read_if_written(spark, f"{store_dir}/log")
    return base, None if log is None else log.where(F.col("batch") > through)


def _bases(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """``through, path`` of the complete bases: the last log batch each holds, and its folder."""
    return _read_if_written(spark, f"{store_dir}/bases")


def _write_base(store: DataFrame, store_dir: str, through: int) -> None:
    """Write a base into a folder of its own, then list it, so that a broken write is never read."""
    path = uuid.uuid4().hex
    store.write.parquet(f"{store_dir}/base/{path}")
    listed = store.sparkSession.range(1).select(F.lit(through).cast("long").alias("through"), F.lit(path).alias("path"))
    listed.write.mode("append").parquet(f"{store_dir}/bases")


def _read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # no such folder, or no file in it yet
        return None


def parsed_message_stream(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """A stream of messages parsed into the event schema.

    Takes message rows as ``read_kafka`` gives them, or the rows of a landed capture.  A live topic
    delivers each message once.  A capture may have re-read some; every message coordinate seen
    is kept in state, so a copy is dropped at any later time and no message ever is.
    """
    if "msg_value" in messages.columns:
        messages = msgs.distinct_messages(msgs.from_capture(messages))
    return ingest.parse_events(messages, keep=keep)


def start_message_quality(
    capture: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Live per-partition counts of parsed, blanked and rejected messages."""
    parsed = parsed_message_stream(capture)
    return io.start_changelog(ingest.message_quality(parsed), path, checkpoint, trigger)


def start_ingest(
    capture: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Append every distinct message, parsed or blank, with its coordinates to the event table."""
    parsed = parsed_message_stream(capture)
    return io.start_append(parsed, path, checkpoint, trigger)


def start_nav_rejects(
    capture: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Append NAV messages that lack plane, time, position or velocity, and what they lack."""
    rejects = nav.nav_rejects(parsed_message_stream(capture), keep=MESSAGE_KEY)
    return io.start_append(rejects, path, checkpoint, trigger)


def start_nearest_plane(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Nearest other plane per event id, searched within each micro-batch.

    Read the result with ``read_nearest_plane``, which collapses replayed attempts.
    """

    def search(batch: DataFrame, batch_id: int) -> None:
        found = proximity.nearest_plane(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        found.write.parquet(io.attempt_path(path, batch_id))

    writer = events.writeStream.foreachBatch(search).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or io.AVAILABLE_NOW)).start()


def read_nearest_plane(spark: SparkSession, path: str) -> DataFrame:
    """Per micro-batch and event id, the nearest plane found (one row even after replays)."""
    found = spark.read.parquet(path).drop("batch", "attempt")
    return found.dropDuplicates(["batch_id", "id"])


class NavErrorStreamJob:
    """The continuous job: topic -> events -> per-plane errors -> windows, with snapshots.

    Three chained queries, each with its own checkpoint below ``root``:

    1. ``events``: distinct messages parsed into events; NAV events are appended to
       ``nav_events`` with a ``valid`` flag (rejects stay there, flagged, for inspection);
    2. ``errors``: valid NAV events through the per-plane state, appended to ``enriched``;
    3. ``windows``: 60-second windows sliding by 5 seconds over ``enriched``, kept current in
       ``windows``; after each batch the state of every plane is written to ``snapshots`` and the
       first ten slots that the batch changed are logged as a preview.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def start_events(self, capture: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        parsed = parsed_message_stream(capture)
        missing = F.lit(False)
        for c in nav.MOTION_FIELDS:
            missing = missing | F.col(c).isNull()
        navs = nav.nav_events(parsed).withColumn("valid", ~missing)
        return io.start_append(navs, self.path("nav_events"), self.path("_checkpoints/events"), trigger)

    def start_errors(self, nav_schema, trigger: dict | None = None) -> StreamingQuery:
        navs = io.folder_stream(self.spark, self.path("nav_events"), nav_schema)
        valid = navs.where(F.col("valid"))
        carry = (*MESSAGE_KEY, "id", "planeCode", "time", "nav_Error_disc")
        return start_navigation_errors(
            valid, self.path("enriched"), self.path("_checkpoints/errors"), carry=carry,
            order=MESSAGE_ORDER, trigger=trigger,
        )

    def snapshot(self) -> DataFrame:
        return state.navigation_state_snapshot(self.spark, self.path("_checkpoints/errors"))

    def start_windows(self, enriched_schema, trigger: dict | None = None) -> StreamingQuery:
        enriched = io.folder_stream(self.spark, self.path("enriched"), enriched_schema)
        def after_batch(batch: DataFrame, batch_id: int) -> None:
            self.snapshot().write.parquet(io.attempt_path(self.path("snapshots"), batch_id))
            for row in batch.orderBy("planeCode", "_slot").limit(10).collect():
                log.info("slot %s", row.asDict())

        return start_slot_summaries(
            enriched, self.path("windows"), self.path("_checkpoints/windows"),
            trigger=trigger, on_batch=after_batch,
        )

    def start_continuous(
        self, capture: DataFrame, trigger: dict | None = None
    ) -> list[StreamingQuery]:
        """Start the three queries side by side (default: a micro-batch every 5 seconds).

        Each downstream schema is taken from the upstream stream, so the queries can start
        before any file has landed.
        """
        trigger = trigger or {"processingTime": "5 seconds"}
        parsed = parsed_message_stream(capture)
        nav_schema = nav.nav_events(parsed).withColumn("valid", F.lit(True)).schema
        events = self.start_events(capture, trigger)
        navs = io.folder_stream(self.spark, self.path("nav_events"), nav_schema)
        carry = (*MESSAGE_KEY, "id", "planeCode", "time", "nav_Error_disc")
        enriched_schema = state.navigation_errors_stream(
            navs.where(F.col("valid")), carry=carry, order=MESSAGE_ORDER
        ).schema
        errors = self.start_errors(nav_schema, trigger)
        windows_query = self.start_windows(enriched_schema, trigger)
        return [events, errors, windows_query]

    def rejects(self) -> DataFrame:
        return self.spark.read.parquet(self.path("nav_events")).where(~F.col("valid"))

    def stamped(self, origin: int | None = None, warmup: int = windows.WARMUP_MS) -> DataFrame:
        """Current window rows with the maximum nulled during the warm-up after ``origin``.

        ``origin`` defaults to the earliest enriched event time.
        """
        enriched = self.spark.read.parquet(self.path("enriched"))
        if origin is None:
            origin = windows.earliest_time(enriched)
        rows = current_window_events(self.spark, self.path("windows"), enriched)
        return windows.suppress_warmup(rows, origin if origin is not None else 0, warmup)
