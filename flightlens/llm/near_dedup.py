"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import minhash
from flightlens.llm.similarity import shared_buckets, similar_components, similar_sets
from flightlens.llm.storage import rows_that_may_match, stored
from flightlens.llm.text_hashing import Texts, chunks

#: Bands of MinHash values a document is filed under, and the values in a band.  A pair of 0.85
#: shares a band with a probability of 0.999997, a pair of 0.8 with 0.9994, a pair of 0.3 (two
#: texts around one common passage) with 0.003.
BANDS = 40
ROWS = 8


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id, text`` (other columns are ignored) and returns for each row ``doc_id``,
    ``n_shingles`` (the size of its set), ``component_id`` (the smallest doc_id of its group) and
    ``kept`` (whether it is that document).  ``A-Z`` count as lower case; words are separated by
    ASCII white space.  A document of fewer than ``shingle_words`` words has one shingle, all its
    words.

    A text that is null or has no words is linked with nothing and kept.  Rows that repeat a
    doc_id each return a row.  A row without doc_id joins a group like any other, and is kept only
    if no row of its group has a doc_id.  An empty table gives an empty result.

    Equal sets are one node of the graph from the start, however many copies there are.
    """
    lean = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = stored(
        lean.mapInArrow(
            lambda batches: _prints(batches, shingle_words, bands, rows),
            "doc_id long, n_shingles long, print binary, bands array<long>",
        ),
        "fingerprints",
    )
    classes = stored(
        prints.where("print is not null")
        .groupBy("print")
        .agg(F.min("doc_id").alias("of"), F.first("bands").alias("bands"))
        .withColumn("node", F.coalesce("of", F.xxhash64("print"))),
        "classes",
    )
    buckets = shared_buckets(classes.select("node", "bands"))
    wanted = classes.join(buckets.select("node").distinct(), "node", "left_semi")
    wanted = stored(wanted.select("node", "print"), "candidates")
    sources = wanted.select("node")
    sets = stored(
        rows_that_may_match(lean, "doc_id", sources)
        .mapInArrow(
            lambda batches: _sets(batches, shingle_words), "doc_id long, print binary, elements array<long>"
        )
        .join(wanted.withColumnRenamed("node", "doc_id"), ["doc_id", "print"])
        .select(F.col("doc_id").alias("node"), "elements"),
        "sets",
    )
    components = similar_components(
        buckets,
        percent,
        confirmed=lambda pairs: similar_sets(pairs, sets, percent),
        sets_of=lambda nodes: sets.join(nodes, "node"),
    )
    groups = (
        classes.select("print", "node", "of")
        .join(components, "node", "left")
        .select("print", F.coalesce("component", "of").alias("component_id"))
    )
    return (
        prints.drop("bands")
        .join(groups, "print", "left")
        .withColumn(
            "component_id",
            F.when(F.col("print").isNull(), F.col("doc_id")).otherwise(F.col("component_id")),
        )
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _prints(
    batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            shingles, offsets = Texts(part["text"], lower=True).word_shingles(size)
            keys = minhash.band_keys(minhash.signatures(shingles, offsets, bands * rows), bands)
            counts, prints = [], []
            for low, high in zip(offsets[:-1], offsets[1:], strict=True):
                own = _distinct(shingles[low:high])
                counts.append(len(own))
                prints.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array(counts, pa.int64()),
                    pa.array(prints, pa.binary()),
                    pa.ListArray.from_arrays(
                        np.arange(len(keys) + 1, dtype=np.int32) * bands, keys.ravel()
                    ),
                ],
                ["doc_id", "n_shingles", "print", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            shingles, offsets = Texts(part["text"], lower=True).word_shingles(size)
            sets = [_distinct(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            lengths = np.append(0, np.cumsum([len(s) for s in sets]))
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(
                        lengths.astype(np.int32), np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
                    ),
                ],
                ["doc_id", "print", "elements"],
            )
