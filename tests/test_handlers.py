"""Chained and fanned-out handlers."""

from pyspark.sql import functions as F

from flightlens.operators import handlers


def test_attach_feature_prefers_new_value_and_skips_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("b", None)], "id string, v int")
    df = handlers.attach_feature(df, "f", F.lit("old"))
    df = handlers.attach_feature(df, "f", F.col("v"))
    got = {r.id: r.features for r in df.collect()}
    assert got == {"a": {"f": "1"}, "b": {"f": "old"}}
