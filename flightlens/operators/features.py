"""The per-event feature store as a table of ``(id, feature, value, seq)`` rows.

Each write carries a sequence number; for every ``(id, feature)`` the write with the largest
sequence wins.  Because the winner is a ``max_by`` over the sequence, merging is one grouped
aggregation: it is partial per task, independent of row order and idempotent, and an id
rewritten many times costs one partial row per task.  Null values are ignored and delete
nothing.  Ids and feature names match as exact text; values are kept as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.schema import AVG_SPEED_10MIN, AVG_SPEED_HOUR, NEAREST_PLANE

STORE_COLUMNS = ("id", "feature", "value", "seq")
KNOWN_FEATURES = (NEAREST_PLANE, AVG_SPEED_10MIN, AVG_SPEED_HOUR)


def _latest(candidates: DataFrame, rank: str) -> DataFrame:
    """Per (id, feature): the value and rank of the candidate with the largest rank."""
    return candidates.groupBy("id", "feature").agg(
        F.max_by("value", rank).alias("value"), F.max(rank).alias(rank)
    )


def upsert_features(store: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply single-feature writes ``(id, feature, value, seq)`` to the store."""
    candidates = store.select(*STORE_COLUMNS).unionByName(
        writes.where(F.col("value").isNotNull()).select(*STORE_COLUMNS)
    )
    return _latest(candidates, "seq").select(*STORE_COLUMNS)


def feature_changes(store: DataFrame, writes: DataFrame) -> DataFrame:
    """What an upsert of ``writes`` changes: inserted and updated features, old and new values.

    Old and new values come out of the same single aggregation as the upsert itself, so no join
    between the old and the new store is needed.
    """
    old = store.select(*STORE_COLUMNS, F.lit(True).alias("_old"))
    new = writes.where(F.col("value").isNotNull()).select(
        *STORE_COLUMNS, F.lit(False).alias("_old")
    )
    entry = F.struct(F.col("value"), F.col("seq"))
    merged = (
        old.unionByName(new)
        .groupBy("id", "feature")
        .agg(
            F.max(F.when(F.col("_old"), entry)).alias("_before"),
            F.max_by(entry, F.col("seq")).alias("_after"),
        )
    )
    changed = F.col("_before").isNull() | (F.col("_before.seq") != F.col("_after.seq"))
    return merged.where(changed).select(
        "id",
        "feature",
        F.when(F.col("_before").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("action"),
        F.col("_before.value").alias("old_value"),
        F.col("_before.seq").alias("old_seq"),
        F.col("_after.value").alias("new_value"),
        F.col("_after.seq").alias("new_seq"),
    )


def map_entries(maps: DataFrame) -> DataFrame:
    """Feature-map rows ``(batch_no, id, features)`` as ``(batch_no, id, feature, value)``.

    Entries with a null value are dropped; they set nothing.
    """
    return (
        maps.select("batch_no", "id", F.inline("features"))
        .where(F.col("value").isNotNull())
        .select("batch_no", "id", "feature", "value")
    )


def merge_feature_maps(store: DataFrame, maps: DataFrame) -> DataFrame:
    """Merge feature maps into the store: incoming keys win, other stored keys stay.

    Among maps, the one with the largest ``batch_no`` wins; any map beats the stored value.
    """
    stored = store.select("id", "feature", "value", F.lit(0).cast("long").alias("_rank"))
    incoming = map_entries(maps).select(
        "id", "feature", "value", (F.col("batch_no") + 1).cast("long").alias("_rank")
    )
    return _latest(stored.unionByName(incoming), "_rank").select("id", "feature", "value")


def merge_feature_batches(maps: DataFrame) -> DataFrame:
    """Apply an ordered list of feature-map collections (``batch_no``) to an empty store."""
    return _latest(map_entries(maps).select("id", "feature", "value", "batch_no"), "batch_no")


def feature_maps(store: DataFrame) -> DataFrame:
    """Per id: its features as an array of (feature, value), sorted by feature name."""
    return store.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("feature", "value"))).alias("features")
    )


def lookup_features(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Per request, all stored features of the requested id; null for unknown or null ids.

    The store is first reduced to the requested ids, so only their features are gathered.  Adaptive
    execution broadcasts the maps when they are small at run time and splits an id requested very
    often across tasks otherwise.
    """
    wanted = store.join(requests.select("id").distinct(), "id", "left_semi")
    return requests.join(feature_maps(wanted), "id", "left").select(
        "request_id", "id", "features"
    )


def wide_features(store: DataFrame) -> DataFrame:
    """One typed row per id with the three known features, read from their trimmed text."""
    known = store.where(F.col("feature").isin(*KNOWN_FEATURES))

    def pick(name: str):
        return F.max(F.when(F.col("feature") == name, F.trim(F.col("value"))))

    return known.groupBy("id").agg(
        pick(NEAREST_PLANE).try_cast("bigint").alias(NEAREST_PLANE),
        pick(AVG_SPEED_10MIN).try_cast("double").alias(AVG_SPEED_10MIN),
        pick(AVG_SPEED_HOUR).try_cast("double").alias(AVG_SPEED_HOUR),
    )


def next_seq(store: DataFrame) -> int:
    """One more than the largest sequence in the store (1 for an empty store)."""
    return (store.agg(F.max("seq")).first()[0] or 0) + 1


def set_features(store: DataFrame, updates: DataFrame, seq: int | None = None) -> DataFrame:
    """Set ``(id, feature, value)`` updates in the store, replacing stored values.

    The updates are written with sequence ``seq`` (default: one more than the largest stored
    sequence), so they win over every stored row and later writes still order after them.
    Returns the store with ``(id, feature, value, seq)``.
    """
    seq = next_seq(store) if seq is None else seq
    writes = updates.select("id", "feature", "value", F.lit(seq).cast("long").alias("seq"))
    return upsert_features(store, writes)
