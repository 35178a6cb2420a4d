"""Load the landed Parquet tables of a folder by name.

Each table is stored as ``<folder>/<name>.parquet``.  Readers return lazy DataFrames, so filters
and column selections applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def flight_events(spark: SparkSession, folder: str) -> DataFrame:
    """Landed event log in the 17-field event schema."""
    return read_table(spark, folder, "flight_events")


def flight_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw capture of the event topic: coordinates, arrival time, key and JSON value."""
    return read_table(spark, folder, "flight_messages")


def feature_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_store")


def feature_writes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_writes")


def feature_map_batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_map_batches")


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lookup_requests")
