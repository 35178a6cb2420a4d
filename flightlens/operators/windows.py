"""Sliding event-time windows over enriched NAV events.

Windows are ``[start, start + size)`` with ``start`` a multiple of ``slide`` (epoch ms), so an
event belongs to ``size / slide`` windows (12 for the default 60 s sliding by 5 s).  Window
membership follows event time, so replays give the same windows.

Rather than copying every event into each of its windows before a shuffle, events are first
aggregated per plane and *slot* (one slide interval).  Every event of a slot belongs to the same
windows, so window results are merges of slot results: the shuffle carries one partial row per
plane, slot and task, and only small slot summaries fan out to the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_MS = 60_000
SLIDE_MS = 5_000
WARMUP_MS = 30_000


def _windows_per_event(size: int, slide: int) -> int:
    if size <= 0 or slide <= 0 or size % slide:
        raise ValueError("the window size must be a positive multiple of the slide")
    return size // slide


def slot_of(time_col: str = "time", slide: int = SLIDE_MS) -> Column:
    """The slide interval holding a time: floor(time / slide)."""
    return F.floor(F.col(time_col) / F.lit(slide)).cast("long")


def window_starts_of_slot(slot: Column, size: int = WINDOW_MS, slide: int = SLIDE_MS) -> Column:
    """Starts of the windows that hold the slot, oldest first."""
    n = _windows_per_event(size, slide)
    return F.sequence((slot - (n - 1)) * slide, slot * slide, F.lit(slide).cast("long"))


def slot_summaries(errors: DataFrame, slide: int = SLIDE_MS) -> DataFrame:
    """Per plane and slot: event count and largest non-null total error."""
    return errors.groupBy("planeCode", slot_of("time", slide).alias("_slot")).agg(
        F.count(F.lit(1)).alias("_n"), F.max("nav_total_error").alias("_max")
    )


def plane_window_max(
    errors: DataFrame, size: int = WINDOW_MS, slide: int = SLIDE_MS
) -> DataFrame:
    """Per plane and window holding an event: event count and worst total error."""
    return windows_from_slots(slot_summaries(errors, slide), size, slide)


def windows_from_slots(
    slots: DataFrame, size: int = WINDOW_MS, slide: int = SLIDE_MS
) -> DataFrame:
    """Window counts and maxima merged from slot summaries ``(planeCode, _slot, _n, _max)``."""
    return (
        slots.select(
            "planeCode",
            F.explode(window_starts_of_slot(F.col("_slot"), size, slide)).alias("window_start"),
            "_n",
            "_max",
        )
        .groupBy("planeCode", "window_start")
        .agg(F.sum("_n").alias("n_events"), F.max("_max").alias("max_error"))
        .select(
            "planeCode",
            "window_start",
            (F.col("window_start") + size).alias("window_end"),
            "n_events",
            "max_error",
        )
    )


def sliding_window_max_error(
    errors: DataFrame, size: int = WINDOW_MS, slide: int = SLIDE_MS
) -> DataFrame:
    """Every event stamped with its plane's worst total error in each window it belongs to.

    The maximum is written on every event of the window, earlier ones included; it is not a
    trailing per-event maximum.
    """
    return stamped_events(errors, slot_summaries(errors, slide), size, slide)


def stamped_events(
    events: DataFrame, slots: DataFrame, size: int = WINDOW_MS, slide: int = SLIDE_MS
) -> DataFrame:
    """Events with each of their windows and its maximum, from slot summaries ``planeCode, _slot, _max``.

    A slot has one row with the maxima of all windows that hold it, so the join carries no more rows
    than there are slots and events; an event expands to a row per window only after it.
    """
    w = Window.partitionBy("planeCode").orderBy("_slot")
    n = _windows_per_event(size, slide)
    windows = [
        F.struct(
            ((F.col("_slot") - back) * slide).alias("window_start"),
            ((F.col("_slot") - back) * slide + size).alias("window_end"),
            F.max("_max").over(w.rangeBetween(-back, n - 1 - back)).alias("nav_max_error_10sec"),
        )
        for back in range(n)
    ]
    maxima = slots.select("planeCode", "_slot", F.array(*windows).alias("_windows"))
    replaced = {"window_start", "window_end", "nav_max_error_10sec"}
    columns = [c for c in events.columns if c not in replaced]
    return (
        events.select(*columns, slot_of("time", slide).alias("_slot"))
        .join(maxima, ["planeCode", "_slot"])
        .select(*columns, F.inline("_windows"))
    )


def suppress_warmup(
    windowed: DataFrame, origin: int, warmup: int = WARMUP_MS, column: str = "nav_max_error_10sec"
) -> DataFrame:
    """Null the window maximum while ``window_end - origin < warmup``; rows are kept."""
    keep = F.col("window_end") - F.lit(origin) >= F.lit(warmup)
    return windowed.withColumn(column, F.when(keep, F.col(column)))


def earliest_time(events: DataFrame) -> int | None:
    """The earliest event time (one aggregate value, used as the warm-up origin)."""
    return events.agg(F.min("time")).first()[0]


def sliding_window_events(
    errors: DataFrame, size: int = WINDOW_MS, slide: int = SLIDE_MS
) -> DataFrame:
    """Per plane and window: event count and event ids ordered by time, then id.

    Each slot's events are sorted once; a window's list is its slots' lists in slot order.
    """
    slots = errors.groupBy("planeCode", slot_of("time", slide).alias("_slot")).agg(
        F.sort_array(F.collect_list(F.struct("time", "id"))).alias("_events")
    )
    return (
        slots.select(
            "planeCode",
            F.explode(window_starts_of_slot(F.col("_slot"), size, slide)).alias("window_start"),
            F.struct("_slot", "_events").alias("_s"),
        )
        .groupBy("planeCode", "window_start")
        .agg(F.sort_array(F.collect_list("_s")).alias("_slots"))
        .select(
            "planeCode",
            "window_start",
            (F.col("window_start") + size).alias("window_end"),
            F.flatten(F.col("_slots._events")).alias("_events"),
        )
        .select(
            "planeCode",
            "window_start",
            "window_end",
            F.size("_events").cast("long").alias("n_events"),
            F.col("_events.id").alias("event_ids"),
        )
    )


def approx_distinct_planes_per_window(
    events: DataFrame, size: int = WINDOW_MS, slide: int = SLIDE_MS, lg_config_k: int = 14
) -> DataFrame:
    """Per window: estimated distinct planes (HyperLogLog) and exact row count.

    One mergeable sketch is built per slot; a window's sketch is the union of its slots'
    sketches, so the estimate never needs the planes of a window in one place.
    """
    slots = events.groupBy(slot_of("time", slide).alias("_slot")).agg(
        F.hll_sketch_agg("planeCode", lg_config_k).alias("_sketch"),
        F.count(F.lit(1)).alias("_n"),
    )
    return (
        slots.select(
            F.explode(window_starts_of_slot(F.col("_slot"), size, slide)).alias("window_start"),
            "_sketch",
            "_n",
        )
        .groupBy("window_start")
        .agg(F.hll_union_agg("_sketch").alias("_sketch"), F.sum("_n").alias("n_rows"))
        .select(
            "window_start",
            (F.col("window_start") + size).alias("window_end"),
            F.hll_sketch_estimate("_sketch").alias("n_planes"),
            "n_rows",
        )
    )


def approx_error_quantiles(errors: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per plane: exact error count and approximate median, 90th and 99th percentile.

    ``percentile_approx`` keeps a bounded-size summary per plane and task (rank error at most
    n / accuracy), merged after the shuffle.
    """
    q = F.percentile_approx("nav_total_error", [0.5, 0.9, 0.99], accuracy)
    return (
        errors.where(F.col("nav_total_error").isNotNull())
        .groupBy("planeCode")
        .agg(F.count(F.lit(1)).alias("n_errors"), q.alias("_q"))
        .select(
            "planeCode",
            "n_errors",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )
