"""Merging late messages into the enriched table equals enriching everything at once."""

from pyspark.sql import functions as F

from flightlens.operators import ingest, merge
from flightlens.operators import navigation as nav
from flightlens.sources import messages
from tests.helpers import data_dir, normalise


def _valid(spark, folder):
    parsed = ingest.parse_events(messages.read_capture(spark, folder), keep=("arrival_ts",))
    return nav.valid_nav_events(parsed)


def test_merge_in_arrival_halves_equals_one_pass(spark, tmp_path):
    valid = _valid(spark, data_dir("odd"))
    lo, hi = valid.agg(F.min("arrival_ts"), F.max("arrival_ts")).first()
    cut = lo + (hi - lo) / 2
    first, rest = valid.where(F.col("arrival_ts") < cut), valid.where(F.col("arrival_ts") >= cut)

    table = merge.enrich(first)
    table.write.parquet(str(tmp_path / "v0"))
    table = spark.read.parquet(str(tmp_path / "v0"))
    merged = merge.merge_enriched(table, rest)
    merged.write.parquet(str(tmp_path / "v1"))
    merged = spark.read.parquet(str(tmp_path / "v1"))
    again = merge.merge_enriched(merged, rest)

    want = normalise(merge.enrich(valid).collect())
    assert normalise(merged.collect()) == want
    assert normalise(again.collect()) == want


def test_merge_of_one_late_event(spark):
    cols = "topic string, kafka_partition int, kafka_offset long, id string, type string, " \
           "time long, planeCode long, nav_x long, nav_y long, nav_z long, v_x long, v_y long, " \
           "v_z long, nav_Error_disc double"

    def rows(data):
        return spark.createDataFrame(
            [("t", 0, o, f"m{o}", "NAV", t, 31, 9 * t, 4, o, 8, 0, o, None) for o, t in data], cols
        )

    first = rows([(10, 2_000), (20, 2_600), (40, 3_900), (50, 4_100)])
    late = rows([(30, 3_300)])
    merged = merge.merge_enriched(merge.enrich(first), late)
    want = merge.enrich(first.unionByName(late))
    assert normalise(merged.collect()) == normalise(want.collect())
