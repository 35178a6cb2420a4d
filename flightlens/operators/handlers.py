"""Event handlers: functions from an event DataFrame to an event DataFrame.

Handlers can be chained, each feeding the next so that features accumulate on the events, or
fanned out, each receiving the same input and producing its own output.  Handlers never start a
sink; the caller decides where outputs go.  Features live in a ``features`` column of type
``MAP<STRING, STRING>``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.operators import navigation, proximity, speed
from flightlens.schema import AVG_SPEED_10MIN, AVG_SPEED_HOUR, NEAREST_PLANE

Handler = Callable[[DataFrame], DataFrame]


def empty_features() -> Column:
    return F.create_map().cast("map<string,string>")


def with_features(events: DataFrame) -> DataFrame:
    """Ensure a ``features`` map column exists."""
    if "features" in events.columns:
        return events
    return events.withColumn("features", empty_features())


def attach_feature(events: DataFrame, name: str, value: Column) -> DataFrame:
    """Set feature ``name`` to ``value`` (as text) on every event; a null value sets nothing."""
    events = with_features(events)
    update = F.create_map(F.lit(name), value.cast("string"))
    merged = F.map_zip_with(F.col("features"), update, lambda k, old, new: F.coalesce(new, old))
    return events.withColumn("features", F.map_filter(merged, lambda k, v: v.isNotNull()))


def chain(events: DataFrame, handlers: list[Handler]) -> DataFrame:
    """Feed each handler's output to the next."""
    return reduce(lambda df, handler: df.transform(handler), handlers, with_features(events))


def fan_out(events: DataFrame, handlers: Mapping[str, Handler]) -> dict[str, DataFrame]:
    """Give the same input to every handler; one output per handler name."""
    return {name: events.transform(handler) for name, handler in handlers.items()}


def nearest_plane_handler(tolerance: int = proximity.DEFAULT_TOLERANCE_MS) -> Handler:
    """Adds ``nearestPlane``: the closest other plane within ``tolerance`` ms of the event id."""

    def handle(events: DataFrame) -> DataFrame:
        nearest = proximity.nearest_plane(events, tolerance).select(
            "id", F.col("nearestPlane").alias("_nearest")
        )
        joined = events.join(nearest, "id", "left")
        return attach_feature(joined, NEAREST_PLANE, F.col("_nearest")).drop("_nearest")

    return handle


def average_speed_handler() -> Handler:
    """Adds ``avgSpeed10Min`` and ``avgSpeedHour`` to events that carry a velocity."""

    def handle(events: DataFrame) -> DataFrame:
        events = with_features(events)
        has_velocity = F.col("planeCode").isNotNull() & F.col("time").isNotNull()
        for v in ("v_x", "v_y", "v_z"):
            has_velocity = has_velocity & F.col(v).isNotNull()
        moving = speed.average_speed(events)
        still = events.where(~has_velocity)
        both = moving.unionByName(still, allowMissingColumns=True)
        both = attach_feature(both, AVG_SPEED_10MIN, F.col(AVG_SPEED_10MIN))
        both = attach_feature(both, AVG_SPEED_HOUR, F.col(AVG_SPEED_HOUR))
        return both.drop(AVG_SPEED_10MIN, AVG_SPEED_HOUR)

    return handle


def navigation_error_handler() -> Handler:
    """Keeps valid NAV events and computes their navigation errors and five-sample maxima."""

    def handle(events: DataFrame) -> DataFrame:
        return navigation.navigation_errors(events)

    return handle
