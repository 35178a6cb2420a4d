"""Handler compositions over the landed event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens import session
from flightlens.operators import handlers
from flightlens.schema import AVG_SPEED_10MIN, AVG_SPEED_HOUR, NEAREST_PLANE
from flightlens.sources import tables

DEFAULT_CHAIN = (handlers.average_speed_handler, handlers.nearest_plane_handler)


def chained_handlers(spark: SparkSession, folder: str) -> DataFrame:
    """Speed and nearest-plane handlers in sequence; features accumulate on every event row."""
    events = tables.flight_events(spark, folder).select("id", "type", "time", "planeCode",
                                                      "nav_x", "nav_y", "nav_z", "v_x", "v_y", "v_z")
    out = handlers.chain(events, [make() for make in DEFAULT_CHAIN])
    return out.select(
        "id",
        "type",
        "planeCode",
        "time",
        F.col("features")[NEAREST_PLANE].cast("bigint").alias(NEAREST_PLANE),
        F.col("features")[AVG_SPEED_10MIN].cast("double").alias(AVG_SPEED_10MIN),
        F.col("features")[AVG_SPEED_HOUR].cast("double").alias(AVG_SPEED_HOUR),
    )


def fan_out_handlers(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered handler on the same events, each written to its own output table.

    Returns one row per handler with the number of rows it wrote.
    """
    events = tables.flight_events(spark, folder)
    registered = {
        "navigation_errors": handlers.navigation_error_handler(),
        "average_speed": handlers.average_speed_handler(),
        "nearest_plane": handlers.nearest_plane_handler(),
    }
    root = session.new_job_dir(spark, "fan_out_handlers")
    counts = []
    for name, out in handlers.fan_out(events, registered).items():
        path = f"{root}/{name}"
        out.write.parquet(path)
        counts.append(
            spark.read.parquet(path).groupBy().agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("handler"), "n_rows")
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
