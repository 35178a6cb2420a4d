"""The corpus operators applied to whole landed tables; each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import (
    decontamination,
    html_extraction,
    licences,
    line_dedup,
    near_dedup,
    packing,
    personal_data,
    quality_rules,
    sharding,
    token_counts,
)
from flightlens.sources.tables import read_table


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    return decontamination.benchmark_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is good enough to train on."""
    judged = quality_rules.judged_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to, and which document of it stays."""
    return near_dedup.near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, percent=85
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    return packing.packed_documents(
        read_table(spark, folder, "documents"), _tokenizer_file("word_bpe_49k.json")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 contiguous shards of near equal byte size."""
    placed = sharding.balanced_shards(read_table(spark, folder, "documents"), shards=24)
    return placed.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many unigram tokens every document has."""
    return token_counts.token_counts(
        read_table(spark, folder, "documents"), _tokenizer_file("piece_bpe_32k.model")
    )


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    cleaned = line_dedup.without_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_removed")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extracted_pages(read_table(spark, folder, "pages"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where e-mail and IP addresses, card and phone numbers are in every document."""
    return personal_data.personal_data(read_table(spark, folder, "documents"))


#: The notices that are counted in every report on licences.
COUNTED_NOTICES = ("cc by", "general public license", "all rights reserved")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document, and how much they restrict its use.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover three common phrases;
    ``labels`` adds the licences that all notices and licence expressions name together.
    """
    found = licences.licence_notices(read_table(spark, folder, "documents")).withColumn(
        "counted", F.filter("notices", lambda n: n["phrase"].isin(*COUNTED_NOTICES))
    )
    own = F.array_distinct("counted.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("counted").cast("long").alias("n_base"),
        F.array_min("counted.word").alias("first_word"),
        F.array_max("counted.word").alias("last_word"),
        F.array_join(F.array_sort(own), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(own, "labels")), ",").alias("labels"),
        F.col("restriction").alias("score"),
        "expressions",
    )
