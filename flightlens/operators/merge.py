"""Merge newly landed messages, late ones included, into the enriched NAV event table.

The enriched table keeps each valid NAV event's message coordinates, raw fields and derived
errors.  A late event changes the predecessor of the event after it and the five-sample frames
of the next ones, so a merge recomputes, per plane touched by the new messages, only the events
at or after the plane's earliest new time.  The five events before that point are read as
context, and everything earlier is kept as it is.  Messages are upserted by coordinates, so
merging the same messages again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.operators import navigation as nav
from flightlens.schema import MESSAGE_KEY, MOTION_FIELDS

MESSAGE_ORDER = ("id", *MESSAGE_KEY)
RAW_COLUMNS = (*MESSAGE_KEY, "id", *MOTION_FIELDS, "nav_Error_disc")
DERIVED_COLUMNS = (
    "nav_error_x",
    "nav_error_y",
    "nav_error_z",
    "nav_total_error",
    "nav_Mean_Error_5_samples",
)
TABLE_COLUMNS = (*RAW_COLUMNS, *DERIVED_COLUMNS)


def enrich(valid: DataFrame) -> DataFrame:
    """The enriched table of valid NAV events with message coordinates."""
    raw = valid.select(*RAW_COLUMNS).dropDuplicates(list(MESSAGE_KEY))
    return nav.with_navigation_errors(raw, order=MESSAGE_ORDER).select(*TABLE_COLUMNS)


def merge_enriched(table: DataFrame, valid: DataFrame) -> DataFrame:
    """The enriched table after merging new valid NAV events (with coordinates) into it."""
    new = valid.select(*RAW_COLUMNS)
    start = new.groupBy("planeCode").agg(F.min("time").alias("_from"))
    marked = table.join(start, "planeCode", "left")
    untouched = F.col("_from").isNull() | (F.col("time") < F.col("_from"))
    kept = marked.where(untouched).select(*TABLE_COLUMNS)

    order = [F.col("time").desc(), *[F.col(c).desc() for c in MESSAGE_ORDER]]
    before = marked.where(F.col("_from").isNotNull() & (F.col("time") < F.col("_from")))
    context = (
        before.withColumn("_rn", F.row_number().over(Window.partitionBy("planeCode").orderBy(*order)))
        .where(F.col("_rn") <= nav.LOOKBACK)
        .select(*RAW_COLUMNS, F.lit(True).alias("_context"))
    )
    affected = marked.where(~untouched).select(*RAW_COLUMNS)
    fresh = (
        affected.unionByName(new)
        .dropDuplicates(list(MESSAGE_KEY))
        .withColumn("_context", F.lit(False))
    )
    recomputed = nav.with_navigation_errors(
        context.unionByName(fresh), order=MESSAGE_ORDER
    ).where(~F.col("_context"))
    return kept.unionByName(recomputed.select(*TABLE_COLUMNS))
