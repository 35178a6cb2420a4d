"""Feature-store merges, lookups and change lists."""

import pytest

from flightlens.operators import features
from flightlens.plans import features as plans
from tests.helpers import assert_same_rows, data_dir, normalise

CASES = [
    ("upsert_feature", plans.upsert_feature, plans.UPSERT_FEATURE_SQL),
    ("merge_feature_maps", plans.merge_feature_maps, plans.MERGE_FEATURE_MAPS_SQL),
    ("merge_feature_batches", plans.merge_feature_batches, plans.MERGE_FEATURE_BATCHES_SQL),
    ("lookup_features", plans.lookup_features, plans.LOOKUP_FEATURES_SQL),
    ("lookup_after_upsert", plans.lookup_after_upsert, plans.LOOKUP_AFTER_UPSERT_SQL),
    ("feature_store_wide", plans.feature_store_wide, plans.FEATURE_STORE_WIDE_SQL),
    ("feature_store_merge_job", plans.feature_store_merge_job, plans.FEATURE_STORE_MERGE_JOB_SQL),
    ("feature_upsert_changes", plans.feature_upsert_changes, plans.FEATURE_UPSERT_CHANGES_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), folder, sql)


STORE = "id string, feature string, value string, seq long"


def test_feature_writes_small_case(spark):
    """Later writes win, null writes are ignored, lookups of unknown ids give null."""
    writes = spark.createDataFrame(
        [
            ("a", "nearestPlane", "2", 1),
            ("a", "avgSpeedHour", "4.5", 2),
            ("b", "avgSpeed10Min", "7.0", 3),
            ("a", "nearestPlane", "3", 4),
            ("a", "avgSpeedHour", None, 5),
        ],
        STORE,
    )
    store = features.upsert_features(spark.createDataFrame([], STORE), writes)
    requests = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z"), (4, None)], "request_id long, id string")
    got = {r.request_id: r.features for r in features.lookup_features(requests, store).collect()}
    assert [tuple(f) for f in got[1]] == [("avgSpeedHour", "4.5"), ("nearestPlane", "3")]
    assert [tuple(f) for f in got[2]] == [("avgSpeed10Min", "7.0")]
    assert got[3] is None and got[4] is None


def test_upsert_is_idempotent_and_order_free(spark):
    folder = data_dir("odd")
    from flightlens.sources import tables

    store = tables.feature_store(spark, folder)
    writes = tables.feature_writes(spark, folder)
    once = features.upsert_features(store, writes)
    twice = features.upsert_features(once, writes)
    shuffled = features.upsert_features(store, writes.orderBy("value", "id").repartition(5))
    want = normalise(once.collect())
    assert normalise(twice.collect()) == want
    assert normalise(shuffled.collect()) == want


def test_set_features_replaces_values_and_keeps_other_rows(spark):
    store = spark.createDataFrame(
        [("a", "nearestPlane", "2", 10), ("a", "avgSpeedHour", "4.5", 11), ("b", "x", "1", 3)], STORE
    )
    updates = spark.createDataFrame([("a", "nearestPlane", "9"), ("c", "nearestPlane", "5")],
                                    "id string, feature string, value string")
    got = {(r.id, r.feature): (r.value, r.seq) for r in features.set_features(store, updates).collect()}
    assert got == {
        ("a", "nearestPlane"): ("9", 12),
        ("a", "avgSpeedHour"): ("4.5", 11),
        ("b", "x"): ("1", 3),
        ("c", "nearestPlane"): ("5", 12),
    }
