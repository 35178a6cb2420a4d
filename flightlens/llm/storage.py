"""Intermediate tables of the corpus operators, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.session import new_job_dir

#: Bits of the filter that ``rows_that_may_match`` builds: 2**26 bits are at most 2**20 long words.
FILTER_BITS = 26
#: Spark's setting to delete a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was running, and a result
    that several branches use is computed once.  The shuffle files of the query are of no use once
    its table is written, so Spark is told to free them then, not when it next collects garbage.
    """
    spark = df.sparkSession
    path = f"{new_job_dir(spark, name)}/table"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def split_by_match(df: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``key`` may be in the one-column table ``keys``, and all other rows.

    The first part has every row that matches, and few others while ``keys`` is below some
    millions, so that a join after it shuffles little of a wide table.  The test is a bitmap of
    2**26 bits, so its broadcast is bounded whatever the size of ``keys``.  A null matches nothing.
    """

    def word_and_bit(column: Column) -> tuple[Column, Column]:
        place = F.pmod(F.xxhash64(column), F.lit(1 << FILTER_BITS))
        return F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")

    word, bit = word_and_bit(F.col(keys.columns[0]).cast("long"))
    bitmap = (
        keys.where(F.col(keys.columns[0]).isNotNull())
        .select(word.alias("_word"), bit.alias("_bit"))
        .groupBy("_word")
        .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    )
    word, bit = word_and_bit(F.col(key).cast("long"))
    marked = (
        df.withColumns({"_word": word, "_bit": bit})
        .join(F.broadcast(bitmap), "_word", "left")
        .withColumn(
            "_may", F.coalesce(F.expr("getbit(_bits, _bit) = 1"), F.lit(False)) & F.col(key).isNotNull()
        )
    )
    return marked.where("_may").select(*df.columns), marked.where("not _may").select(*df.columns)


def rows_that_may_match(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The first part of ``split_by_match``."""
    return split_by_match(df, key, keys)[0]


def rows_without(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in the one-column table ``keys``."""
    may, others = split_by_match(df, key, keys)
    found = keys.select(F.col(keys.columns[0]).alias("_found"))
    return may.join(found, F.col(key).cast("long") == F.col("_found"), "left_anti").unionByName(others)
