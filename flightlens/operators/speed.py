"""Trailing mean speed per plane over ten minutes and over one hour.

Speed is the length of the velocity vector.  For an event at time t the mean covers the same
plane's events with time in (t - span, t], equal times included, for every event type that
carries a velocity.

A plane's timeline is cut into stretches of the longest span.  Each event is copied into its own
stretch and the next, where it can still count, so no task holds more than two stretches of a
plane, however busy it is, and every plane is treated alike.  Within a stretch a mean is the
difference of two running totals, so a row costs the same however much traffic its span holds.  The
totals are decimals, which lose nothing when they are subtracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.schema import VELOCITY_FIELDS

TEN_MINUTES_MS = 600_000
HOUR_MS = 3_600_000
# Speeds to 16 decimals, as fine as a double near 100.  A stretch whose speeds add up to 23 digits
# before the point has no mean.
EXACT_SPEED = "decimal(36,16)"


def speed_events(events: DataFrame) -> DataFrame:
    """Events with plane, time and all three velocities, with their speed."""
    present = F.col("planeCode").isNotNull() & F.col("time").isNotNull()
    for v in VELOCITY_FIELDS:
        present = present & F.col(v).isNotNull()
    speed = F.sqrt(sum(F.col(v).cast("double") * F.col(v).cast("double") for v in VELOCITY_FIELDS))
    return events.where(present).withColumn("_speed", speed)


def average_speed(events: DataFrame, spans: dict[str, int] | None = None) -> DataFrame:
    """Add one trailing mean-speed column per entry of ``spans`` (name -> span in ms)."""
    spans = spans or {"avgSpeed10Min": TEN_MINUTES_MS, "avgSpeedHour": HOUR_MS}
    stretch = F.floor(F.col("time") / max(spans.values())).cast("long")
    copies = speed_events(events).withColumn(
        "_stretch", F.explode(F.array(stretch, stretch + 1))
    ).withColumn("_own", F.col("_stretch") == stretch)
    copies = copies.withColumn("_exact", F.col("_speed").cast(EXACT_SPEED))
    w = Window.partitionBy("planeCode", "_stretch").orderBy("time")

    def mean(span: int) -> Column:
        until_now = w.rangeBetween(Window.unboundedPreceding, 0)
        before = w.rangeBetween(Window.unboundedPreceding, -span)
        total = F.try_sum("_exact").over(until_now) - F.coalesce(F.try_sum("_exact").over(before), F.lit(0))
        return total.cast("double") / (F.count("*").over(until_now) - F.count("*").over(before))

    means = {name: mean(span) for name, span in spans.items()}
    return copies.withColumns(means).where("_own").drop("_speed", "_exact", "_stretch", "_own")
