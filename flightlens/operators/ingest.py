"""From topic messages to typed flight events, and quality reports over the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens import session
from flightlens.functions import parsing
from flightlens.functions.parsing import is_blank
from flightlens.operators import chunking
from flightlens.operators.navigation import MOTION_FIELDS
from flightlens.schema import MESSAGE_KEY


def parse_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Message coordinates (plus ``keep`` columns) and the 17 event fields of each message."""
    return parsing.parse_events(messages, "value", keep=(*MESSAGE_KEY, *keep))


def parse_distinct_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``parse_events`` of a capture that may have read messages twice; copies count once.

    Copies go after parsing, so the small typed rows are shuffled and not the messages' texts.  Only
    a capture in fewer files than there are cores is dealt out first, or few cores would parse it.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if len(messages.inputFiles()) < cores:
        messages = messages.repartition(cores)
    return parse_events(messages, keep).dropDuplicates(list(MESSAGE_KEY))


def with_blank_flag(events: DataFrame) -> DataFrame:
    """Add ``blank``: the event has ``id = ''`` and all other fields null."""
    return events.withColumn("blank", is_blank())


def _motion_missing():
    missing = F.lit(False)
    for n in MOTION_FIELDS:
        missing = missing | F.col(n).isNull()
    return missing


def message_quality(events: DataFrame) -> DataFrame:
    """Per topic partition: messages, blanks, events by type, untyped events and NAV rejects."""
    blank = is_blank()

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    typed = ~blank
    return events.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        count_if(blank).alias("n_blank"),
        count_if(typed & (F.col("type") == "NAV")).alias("n_nav"),
        count_if(typed & (F.col("type") == "SPEED")).alias("n_speed"),
        count_if(typed & (F.col("type") == "ENGINE")).alias("n_engine"),
        count_if(typed & F.col("type").isNull()).alias("n_untyped"),
        count_if(typed & (F.col("type") == "NAV") & _motion_missing()).alias("n_nav_rejects"),
    )


ARRIVAL_ORDER = ("_arrival_us", *MESSAGE_KEY)


def late_nav_messages(
    events: DataFrame,
    rows_per_chunk: int = chunking.DEFAULT_ROWS_PER_CHUNK,
    materialize: bool = True,
) -> DataFrame:
    """NAV messages that arrive after a later-timed event of the same plane.

    ``events`` are parsed messages with ``arrival_ts``.  For each NAV event with plane and time,
    ``max_time_before`` is the largest time among the plane's NAV events that arrived earlier
    (arrival time, then topic, partition and offset).  Busy planes are split into arrival-time
    chunks; each chunk starts from one carry-in row holding the maximum of all earlier chunks.
    With ``materialize`` the parsed NAV rows are checkpointed to the shared folder first.
    """
    nav = events.where(
        ~is_blank()
        & (F.col("type") == "NAV")
        & F.col("planeCode").isNotNull()
        & F.col("time").isNotNull()
    ).select(
        *MESSAGE_KEY, "id", "planeCode", "time", F.unix_micros("arrival_ts").alias("_arrival_us")
    )
    if materialize:
        # Parsing is the costly step and the rows are read three times below.
        session.shared_root(nav.sparkSession)
        nav = nav.checkpoint(eager=True)
    chunked = chunking.with_time_chunks(
        nav, "planeCode", "_arrival_us", rows_per_chunk, slot=1000 * chunking.SLOT
    )
    rows = chunked.rows.drop("_cut").withColumn("_carry", F.lit(False))
    if chunked.split:
        chunk_max = rows.groupBy("planeCode", chunking.CHUNK).agg(F.max("time").alias("_max"))
        earlier = F.max("_max").over(
            Window.partitionBy("planeCode")
            .orderBy(chunking.CHUNK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = (
            chunk_max.withColumn("time", earlier)
            .where(F.col("time").isNotNull())
            .select("planeCode", chunking.CHUNK, "time", F.lit(True).alias("_carry"))
        )
        rows = rows.unionByName(carry, allowMissingColumns=True)
    w = (
        Window.partitionBy("planeCode", chunking.CHUNK)
        .orderBy(F.col("_carry").desc(), *[F.col(c) for c in ARRIVAL_ORDER])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("max_time_before", F.max("time").over(w))
        .where(~F.col("_carry") & (F.col("time") < F.col("max_time_before")))
        .select(
            *MESSAGE_KEY,
            "id",
            "planeCode",
            "time",
            "max_time_before",
            (F.col("max_time_before") - F.col("time")).alias("lag_ms"),
        )
    )
