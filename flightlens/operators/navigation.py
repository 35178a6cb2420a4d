"""Navigation errors: compare each reported move with the move the velocities predict.

For consecutive NAV events p and e of one plane (ordered by time, then id), the error on axis a is

    (a_e - a_p) - (t_e - t_p) * (v_a,e + v_a,p) / 2

the reported displacement minus the trapezoid-rule displacement.  Differences and sums are exact
64-bit integers, so every error is an exact multiple of 0.5.  The total error is the Euclidean
length of the three axis errors; the five-sample maximum (kept under the field name
``nav_Mean_Error_5_samples``) is the largest total over the event and up to four before it.

All of this runs as window functions partitioned by ``(planeCode, chunk)``: busy planes are cut
into time chunks and each chunk receives the five rows that precede it, so a chunk's first rows
see the same predecessors as in one unsplit pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.operators import chunking
from flightlens.schema import AXES, MOTION_FIELDS, POSITION_FIELDS, VELOCITY_FIELDS

# Rows of history one event needs: its predecessor plus the four earlier totals of the
# five-sample maximum (each of which needs its own predecessor).
LOOKBACK = 5
ROLLING_SAMPLES = 5

# Tie-breakers after (time, id) that make the order of landed events deterministic.
EVENT_TIEBREAK = ("nav_x", "nav_y", "nav_z", "v_x", "v_y", "v_z")


def nav_events(events: DataFrame, event_type: str = "NAV") -> DataFrame:
    """Events of one type; null types fail the test, so blank events drop out."""
    return events.where(F.col("type") == F.lit(event_type))


def _all_present(names) -> Column:
    return reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])


def valid_nav_events(events: DataFrame) -> DataFrame:
    """NAV events that carry plane, time, position and velocity, so they can be paired."""
    return nav_events(events).where(_all_present(MOTION_FIELDS))


def nav_rejects(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """NAV events that cannot be paired, with the names of the missing fields in field order.

    ``keep`` columns come first.
    """
    missing = F.filter(
        F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in MOTION_FIELDS]),
        lambda m: m.isNotNull(),
    )
    return (
        nav_events(events)
        .where(~_all_present(MOTION_FIELDS))
        .select(*keep, "id", "planeCode", "time", missing.alias("missing"))
    )


def with_navigation_errors(
    valid: DataFrame,
    order: tuple[str, ...] = ("id", *EVENT_TIEBREAK),
    rows_per_chunk: int = chunking.DEFAULT_ROWS_PER_CHUNK,
    batch: str | None = None,
    previous: tuple[str, ...] = ("id", "time"),
) -> DataFrame:
    """Add predecessor, axis errors, total error and five-sample maximum to valid NAV events.

    ``valid`` holds valid NAV events (see ``valid_nav_events``); ``order`` lists the columns that
    order a plane's events after ``time``.  Added columns: ``dt``, ``prev_<column>`` for each of
    ``previous``, ``nav_error_x/y/z``, ``nav_total_error`` and ``nav_Mean_Error_5_samples``; derived
    values already present in the input are replaced.  A plane's first event gets nulls.

    ``batch`` may name a column with the number of the batch that an event arrived in.  Events are
    then ordered by batch first, as a stream processes them, and time steps can be negative.
    """
    first = ("time",) if batch is None else (batch, "time")
    rows, w = chunking.in_order(
        valid,
        "planeCode",
        (*first, *order),
        LOOKBACK,
        rows_per_chunk,
        slot=chunking.SLOT if batch is None else 1,
    )

    def prev(c: str) -> Column:
        return F.lag(c).over(w)

    def minus(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_subtract(a, b).cast("double"), a.cast("double") - b.cast("double"))

    dt = F.try_subtract("time", prev("time"))
    derived = {**{f"prev_{c}": prev(c) for c in previous}, "dt": dt}
    for axis, pos, vel in zip(AXES, POSITION_FIELDS, VELOCITY_FIELDS):
        # Whole numbers as long as they fit in 64 bits; beyond that the same in doubles.
        moved = minus(F.col(pos), prev(pos))
        exact = F.try_multiply(dt, F.try_add(vel, prev(vel))).cast("double")
        speeds = F.col(vel).cast("double") + prev(vel).cast("double")
        rounded = minus(F.col("time"), prev("time")) * speeds
        predicted = F.coalesce(exact, rounded) / F.lit(2.0)
        derived[f"nav_error_{axis}"] = moved - predicted
    rows = rows.withColumns(derived)
    total = F.sqrt(sum(F.col(f"nav_error_{a}") * F.col(f"nav_error_{a}") for a in AXES))
    rows = rows.withColumn("nav_total_error", total)
    rolling = F.max("nav_total_error").over(w.rowsBetween(1 - ROLLING_SAMPLES, 0))
    rows = rows.withColumn("nav_Mean_Error_5_samples", rolling)
    return rows.where(~F.col("_carry")).drop("_carry", chunking.CHUNK)


def navigation_errors(events: DataFrame, **kwargs) -> DataFrame:
    """Valid NAV events of an event table with their navigation errors."""
    return with_navigation_errors(valid_nav_events(events), **kwargs)
