"""What a plane's history says at one point in time, and where its flights begin and end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.operators import chunking
from flightlens.operators.navigation import LOOKBACK, ROLLING_SAMPLES, with_navigation_errors
from flightlens.schema import MESSAGE_KEY, MOTION_FIELDS, POSITION_FIELDS, VELOCITY_FIELDS
from flightlens.session import materialize

# Within a plane, messages are ordered by time, id (null first), then their coordinates.
MESSAGE_ORDER = ("id", *MESSAGE_KEY)
# A plane that reports nothing for longer than this has ended its flight leg.
SILENCE_MS = 600_000
# Length of a live micro-batch.
BATCH_MS = 5_000


def plane_states_as_of(
    valid: DataFrame, time: int, order: tuple[str, ...] = MESSAGE_ORDER
) -> DataFrame:
    """The state the error stream would keep per plane after all events up to ``time``.

    ``valid`` holds valid NAV events.  Per plane: ``last_id``, ``last_time``, position and velocity
    of its last event, ``samples`` (errors computed so far) and ``last_five`` (the latest totals,
    oldest first).  Every task first reduces a plane to its last few events, so little is moved
    however long the history is.
    """
    past = valid.where(F.col("time") <= time)
    counts = past.groupBy("planeCode").agg((F.count("*") - 1).alias("samples"))
    latest = Window.partitionBy("planeCode").orderBy(*[F.desc(c) for c in ("time", *order)])
    tail = (
        past.select(*dict.fromkeys((*MOTION_FIELDS, *order)))
        .withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") <= LOOKBACK + 1)
    )
    errors = with_navigation_errors(tail, order=order)
    motion = (*POSITION_FIELDS, *VELOCITY_FIELDS)
    samples = F.when(
        F.col("nav_total_error").isNotNull() & (F.col("_rank") <= ROLLING_SAMPLES),
        F.struct((-F.col("_rank")).alias("place"), F.col("nav_total_error").alias("total")),
    )
    states = errors.groupBy("planeCode").agg(
        F.min_by(F.struct("id", "time", *motion), "_rank").alias("last"),
        F.sort_array(F.collect_list(samples)).alias("totals"),
    )
    return states.join(counts, "planeCode").select(
        "planeCode",
        F.col("last.id").alias("last_id"),
        F.col("last.time").alias("last_time"),
        *[F.col(f"last.{c}").alias(c) for c in motion],
        "samples",
        F.col("totals.total").alias("last_five"),
    )


def flight_legs(
    valid: DataFrame,
    silence: int = SILENCE_MS,
    order: tuple[str, ...] = MESSAGE_ORDER,
    rows_per_chunk: int = chunking.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Cut each plane's history wherever it is silent for more than ``silence``, and sum up each leg.

    ``path_length`` adds up the straight lines between consecutive positions of the leg.
    ``mean_error`` and ``max_error`` leave out a leg's first event, whose error spans the silence.

    A busy plane's history lies in several chunks.  Each chunk numbers the legs that begin in it;
    the numbers of the chunks before are added, and a leg's sums are merged over its chunks, so no
    track is ever in one row or one task.
    """
    errors = with_navigation_errors(
        valid, order=order, rows_per_chunk=rows_per_chunk, previous=("time", *POSITION_FIELDS)
    )
    # The time step can be beyond 64 bits; it is then surely a silence.
    begins = F.col("prev_time").isNull() | (F.coalesce("dt", F.lit(silence + 1)) > silence)
    steps = [F.col(c).cast("double") - F.col(f"prev_{c}").cast("double") for c in POSITION_FIELDS]
    exact = [F.try_subtract(c, f"prev_{c}").cast("double") for c in POSITION_FIELDS]
    lengths = [F.coalesce(e, s) for e, s in zip(exact, steps, strict=True)]
    moved = F.sqrt(sum(x * x for x in lengths))
    lean = errors.select(
        "planeCode",
        "time",
        *order,
        begins.cast("long").alias("begins"),
        F.when(~begins, moved).alias("moved"),
        F.when(~begins, F.col("nav_total_error")).alias("total"),
    )
    chunked = chunking.with_time_chunks(materialize(lean), rows_per_chunk=rows_per_chunk)
    own = Window.partitionBy("planeCode", chunking.CHUNK).orderBy("time", *order)
    numbered = chunked.rows.withColumn(
        "leg", F.sum("begins").over(own.rowsBetween(Window.unboundedPreceding, 0))
    )
    if chunked.split:
        before = Window.partitionBy("planeCode").orderBy(chunking.CHUNK)
        begun = (
            chunked.rows.where("_cut")
            .groupBy("planeCode", chunking.CHUNK)
            .agg(F.sum("begins").alias("begun"))
            .withColumn("before", F.sum("begun").over(before) - F.col("begun"))
            .drop("begun")
        )
        numbered = numbered.join(begun, ["planeCode", chunking.CHUNK], "left").withColumn(
            "leg", F.col("leg") + F.coalesce("before", F.lit(0))
        )
    return numbered.groupBy("planeCode", "leg").agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count("*").alias("n_events"),
        F.coalesce(F.sum("moved"), F.lit(0.0)).alias("path_length"),
        F.avg("total").alias("mean_error"),
        F.max("total").alias("max_error"),
    )


def live_error_corrections(
    valid: DataFrame,
    batch_ms: int = BATCH_MS,
    order: tuple[str, ...] = MESSAGE_ORDER,
    rows_per_chunk: int = chunking.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Events whose live error is wrong because messages came late, with the right error.

    ``valid`` holds valid NAV messages with ``arrival_ts``.  A live job processes the batch of
    ``batch_ms`` that holds a message's arrival, in order of time within the batch; so a late
    message follows a younger one, and the message after it is compared with the late one.  A row is
    returned for each message whose predecessor in that order is another message than in order of
    time, or is missing in one of them.
    """
    batch = F.floor(F.unix_micros("arrival_ts") / (1000 * batch_ms)).cast("long")
    previous = ("time", *MESSAGE_KEY)
    kept = [c for c in dict.fromkeys((*MESSAGE_KEY, *order, *MOTION_FIELDS))]
    live = with_navigation_errors(
        valid.select(*kept, batch.alias("_batch")),
        order=order,
        rows_per_chunk=rows_per_chunk,
        batch="_batch",
        previous=previous,
    )
    message = F.struct(*[F.col(f"prev_{c}").alias(c) for c in MESSAGE_KEY])
    lean = live.select(
        *kept,
        message.alias("live_prev"),
        F.col("prev_time").alias("live_prev_time"),
        F.col("nav_total_error").alias("live_total_error"),
    )
    right = with_navigation_errors(
        materialize(lean), order=order, rows_per_chunk=rows_per_chunk, previous=previous
    )
    return right.where(message != F.col("live_prev")).select(
        *MESSAGE_KEY,
        "id",
        "planeCode",
        "time",
        "live_prev_time",
        "live_total_error",
        "prev_time",
        "nav_total_error",
    )
