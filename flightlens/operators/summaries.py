"""Per-plane summaries of events and navigation errors.

All of these are aggregations keyed by plane (or plane and axis).  Spark aggregates partially
before the shuffle, so a busy plane contributes one partial row per task rather than all of its
rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.operators.navigation import EVENT_TIEBREAK, ROLLING_SAMPLES
from flightlens.schema import AXES, EVENT_FIELDS, MOTION_FIELDS, POSITION_FIELDS, VELOCITY_FIELDS


def axis_error_rows(errors: DataFrame) -> DataFrame:
    """One row per event and axis with its signed error; first events contribute nothing."""
    stacked = errors.select(
        "planeCode",
        F.expr("stack(3, 'x', nav_error_x, 'y', nav_error_y, 'z', nav_error_z) AS (axis, error)"),
    )
    return stacked.where(F.col("error").isNotNull())


def error_histogram(errors: DataFrame) -> DataFrame:
    """All-time count of each exact signed error per plane and axis (no bins)."""
    return axis_error_rows(errors).groupBy("planeCode", "axis", "error").agg(
        F.count(F.lit(1)).alias("n")
    )


def plane_error_stats(errors: DataFrame) -> DataFrame:
    """Per plane: valid NAV events, errors computed, mean and worst total error."""
    return errors.groupBy("planeCode").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count("nav_total_error").alias("n_errors"),
        F.avg("nav_total_error").alias("mean_error"),
        F.max("nav_total_error").alias("max_error"),
    )


def top_error_planes(errors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` planes with the largest single total error, ranked 1..k.

    Ties on the error go to the lower plane code; ``at_time`` is the earliest time the plane
    reached its maximum.  The ranking is a top-k (partial per task, then merged), not a sort.
    """
    worst = (
        errors.where(F.col("nav_total_error").isNotNull())
        .groupBy("planeCode")
        .agg(
            F.min(
                F.struct((-F.col("nav_total_error")).alias("neg"), F.col("time").alias("time"))
            ).alias("_w")
        )
        .select("planeCode", (-F.col("_w.neg")).alias("max_error"), F.col("_w.time").alias("at_time"))
    )
    top = worst.orderBy(F.col("max_error").desc(), F.col("planeCode").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("max_error").desc(), F.col("planeCode")))
    return top.select(
        rank.cast("int").alias("rank"), "planeCode", "max_error", "at_time"
    )


def _histogram_arrays(errors: DataFrame) -> DataFrame:
    hist = error_histogram(errors)
    per_axis = hist.groupBy("planeCode").agg(
        *[
            F.array_sort(
                F.collect_list(
                    F.when(F.col("axis") == a, F.struct(F.col("error"), F.col("n")))
                )
            ).alias(f"{a}_hist")
            for a in AXES
        ]
    )
    return per_axis


def plane_state(
    errors: DataFrame, order: tuple[str, ...] = ("id", *EVENT_TIEBREAK)
) -> DataFrame:
    """The summary kept per plane: last event, error samples, last five totals, histograms."""
    order_cols = ["time", *order]
    last = errors.groupBy("planeCode").agg(
        F.max_by(F.struct("id", "time"), F.struct(*order_cols)).alias("_last"),
        (F.count(F.lit(1)) - 1).alias("samples"),
    )
    # Exact repeats tie on every ordering column; the later copy always has a zero error, so
    # ties are ordered by total, descending, to list the copies in their computed order.
    recent_w = Window.partitionBy("planeCode").orderBy(
        *[F.col(c).desc() for c in order_cols], F.col("nav_total_error").asc()
    )
    recent = (
        errors.where(F.col("nav_total_error").isNotNull())
        .withColumn("_rn", F.row_number().over(recent_w))
        .where(F.col("_rn") <= ROLLING_SAMPLES)
        .groupBy("planeCode")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("_rn"), F.col("nav_total_error"))), asc=False).alias("_recent"))
        .select("planeCode", F.col("_recent.nav_total_error").alias("last_five"))
    )
    empty_hist = F.array().cast("array<struct<error:double,n:bigint>>")
    return (
        last.join(recent, "planeCode", "left")
        .join(_histogram_arrays(errors), "planeCode", "left")
        .select(
            "planeCode",
            F.col("_last.id").alias("last_id"),
            F.col("_last.time").alias("last_time"),
            "samples",
            F.coalesce("last_five", F.array().cast("array<double>")).alias("last_five"),
            *[F.coalesce(f"{a}_hist", empty_hist).alias(f"{a}_hist") for a in AXES],
        )
    )


TRACK_FIELDS = ("time", "id", "type", *POSITION_FIELDS, *VELOCITY_FIELDS)


def plane_tracks(events: DataFrame, ascending: bool = True) -> DataFrame:
    """Each plane's events (with plane and time) gathered into one time-ordered array.

    A track holds all of a plane's events in one row by definition; other operators do not build
    on it.
    """
    rows = events.where(F.col("planeCode").isNotNull() & F.col("time").isNotNull())
    return rows.groupBy("planeCode").agg(
        F.sort_array(F.collect_list(F.struct(*TRACK_FIELDS)), asc=ascending).alias("events")
    )


def plane_activity(events: DataFrame) -> DataFrame:
    """Per plane: reporting span and event counts by type, plus NAV events usable for errors."""

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    nav = F.col("type") == "NAV"
    motion_present = F.lit(True)
    for n in MOTION_FIELDS:
        if n != "planeCode":
            motion_present = motion_present & F.col(n).isNotNull()
    return (
        events.where(F.col("planeCode").isNotNull())
        .groupBy("planeCode")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count(F.lit(1)).alias("n_rows"),
            count_if(nav).alias("n_nav"),
            count_if(F.col("type") == "SPEED").alias("n_speed"),
            count_if(F.col("type") == "ENGINE").alias("n_engine"),
            count_if(nav & motion_present).alias("n_nav_valid"),
        )
    )


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Ids (other than '') used by two or more rows: row count and number of distinct versions.

    Rows are first collapsed to distinct versions (nulls compare equal in grouping), then counted
    per id; both steps aggregate partially before their shuffle.
    """
    versions = (
        events.where(F.col("id") != "")
        .groupBy(*EVENT_FIELDS)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        versions.groupBy("id")
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )


def preview(df: DataFrame, order: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows by ``order``: a top-k, merged from per-task top-k lists."""
    return df.orderBy(*order).limit(n)
