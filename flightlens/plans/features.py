"""Feature-store jobs and reports over ``feature_store``, ``feature_writes``,
``feature_map_batches`` and ``lookup_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens import session
from flightlens.operators import features
from flightlens.sources import tables


def upsert_feature(spark: SparkSession, folder: str) -> DataFrame:
    """The store after applying all single-feature writes (latest sequence wins)."""
    return features.upsert_features(
        tables.feature_store(spark, folder), tables.feature_writes(spark, folder)
    )


def merge_feature_maps(spark: SparkSession, folder: str) -> DataFrame:
    """The store after merging every feature map: incoming keys win, other keys stay."""
    return features.merge_feature_maps(
        tables.feature_store(spark, folder), tables.feature_map_batches(spark, folder)
    )


def merge_feature_batches(spark: SparkSession, folder: str) -> DataFrame:
    """An empty store after applying the feature-map collections in batch order."""
    return features.merge_feature_batches(tables.feature_map_batches(spark, folder))


def lookup_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each lookup request answered with the requested id's stored features."""
    return features.lookup_features(
        tables.lookup_requests(spark, folder), tables.feature_store(spark, folder)
    )


def lookup_after_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup requests answered against the store after all writes are applied."""
    store = features.upsert_features(
        tables.feature_store(spark, folder), tables.feature_writes(spark, folder)
    )
    return features.lookup_features(tables.lookup_requests(spark, folder), store)


def feature_store_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One typed serving row per id with nearestPlane, avgSpeed10Min and avgSpeedHour."""
    return features.wide_features(tables.feature_store(spark, folder))


def run_feature_upsert_job(store: DataFrame, writes: DataFrame, output_dir: str) -> dict[str, str]:
    """Write the upserted store and, beside it, the list of inserted and updated features."""
    paths = {"store": f"{output_dir}/store", "changes": f"{output_dir}/changes"}
    features.upsert_features(store, writes).write.parquet(paths["store"])
    features.feature_changes(store, writes).write.parquet(paths["changes"])
    return paths


def feature_store_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all incoming writes and return the newly written store table."""
    out = session.new_job_dir(spark, "feature_store_merge_job")
    paths = run_feature_upsert_job(
        tables.feature_store(spark, folder), tables.feature_writes(spark, folder), out
    )
    return spark.read.parquet(paths["store"])


def feature_upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all incoming writes and return the change list written beside the new store."""
    out = session.new_job_dir(spark, "feature_upsert_changes")
    paths = run_feature_upsert_job(
        tables.feature_store(spark, folder), tables.feature_writes(spark, folder), out
    )
    return spark.read.parquet(paths["changes"])


# --- DuckDB statements of the same results. ---

UPSERT_FEATURE_SQL = """
WITH c AS (
  SELECT id, feature, value, seq FROM feature_store
  UNION ALL SELECT id, feature, value, seq FROM feature_writes WHERE value IS NOT NULL
)
SELECT id, feature, arg_max(value, seq) AS value, max(seq) AS seq FROM c GROUP BY id, feature
"""

MERGE_FEATURE_MAPS_SQL = """
WITH e AS (
  SELECT batch_no, id, u.f.feature AS feature, u.f.value AS value
  FROM feature_map_batches, unnest(features) AS u(f)
),
c AS (
  SELECT id, feature, value, 0 AS r FROM feature_store
  UNION ALL SELECT id, feature, value, batch_no + 1 FROM e WHERE value IS NOT NULL
)
SELECT id, feature, arg_max(value, r) AS value FROM c GROUP BY id, feature
"""

MERGE_FEATURE_BATCHES_SQL = """
WITH e AS (
  SELECT batch_no, id, u.f.feature AS feature, u.f.value AS value
  FROM feature_map_batches, unnest(features) AS u(f)
)
SELECT id, feature, arg_max(value, batch_no) AS value, max(batch_no) AS batch_no
FROM e WHERE value IS NOT NULL GROUP BY id, feature
"""

_MAPS_SQL = """
SELECT id, list(struct_pack(feature := feature, value := value) ORDER BY feature, value)
  AS features
FROM ({store}) GROUP BY id
"""

LOOKUP_FEATURES_SQL = f"""
SELECT r.request_id, r.id, m.features
FROM lookup_requests r LEFT JOIN ({_MAPS_SQL.format(store="SELECT * FROM feature_store")}) m
  ON r.id = m.id
"""

LOOKUP_AFTER_UPSERT_SQL = f"""
SELECT r.request_id, r.id, m.features
FROM lookup_requests r LEFT JOIN ({_MAPS_SQL.format(store=UPSERT_FEATURE_SQL)}) m
  ON r.id = m.id
"""

FEATURE_STORE_WIDE_SQL = """
SELECT id,
  TRY_CAST(trim(max(value) FILTER (WHERE feature = 'nearestPlane')) AS BIGINT) AS nearestPlane,
  TRY_CAST(trim(max(value) FILTER (WHERE feature = 'avgSpeed10Min')) AS DOUBLE) AS avgSpeed10Min,
  TRY_CAST(trim(max(value) FILTER (WHERE feature = 'avgSpeedHour')) AS DOUBLE) AS avgSpeedHour
FROM feature_store WHERE feature IN ('nearestPlane', 'avgSpeed10Min', 'avgSpeedHour')
GROUP BY id
"""

FEATURE_STORE_MERGE_JOB_SQL = UPSERT_FEATURE_SQL

FEATURE_UPSERT_CHANGES_SQL = f"""
SELECT n.id, n.feature,
  CASE WHEN o.id IS NULL THEN 'insert' ELSE 'update' END AS action,
  o.value AS old_value, o.seq AS old_seq, n.value AS new_value, n.seq AS new_seq
FROM ({UPSERT_FEATURE_SQL}) n
LEFT JOIN feature_store o ON o.id = n.id AND o.feature = n.feature
WHERE o.id IS NULL OR o.seq <> n.seq OR o.value IS DISTINCT FROM n.value
"""
