"""Contiguous shards of near equal byte size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.storage import stored


def balanced_shards(documents: DataFrame, shards: int = 24, extra_bytes: int = 8) -> DataFrame:
    """Cut the documents, in order of doc_id, into ``shards`` runs of near equal size.

    A document's ``size`` is its text in UTF-8 bytes plus ``extra_bytes``; a null text has no bytes.
    Returns for each row ``doc_id, size, text_crc32`` (null for a null text), ``shard`` (from 0)
    and ``slot`` (its place in the shard, without gaps).  A document goes to the shard in which its
    middle byte falls, so a shard's size differs from an equal share by at most one document's
    size.  Rows without doc_id come first; rows that repeat a doc_id stay next to each other.
    An empty table has no shards.

    Only the totals of the range partitions are added up across the corpus; each partition then
    adds its own rows.
    """
    sizes = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + extra_bytes).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    order = ["doc_id", "size", "text_crc32"]
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(
        sizes.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "sizes"
    )
    # One row for each partition: a window over all of them stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    totals = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(running) - F.col("size") / 2
    placed = stored(
        ranged.join(F.broadcast(totals), "part").select(
            *order,
            F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(within) - 1).alias("row"),
        ),
        "placed",
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))  # at most ``shards`` rows
    return placed.join(F.broadcast(first), "shard").select(
        *order, "shard", (F.col("row") - F.col("first")).alias("slot")
    )
