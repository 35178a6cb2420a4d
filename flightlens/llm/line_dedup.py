"""Fuzzy line deduplication over a whole corpus: one line stays of each group of similar lines."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import minhash
from flightlens.llm.similarity import shared_buckets, similar_components, with_contents
from flightlens.llm.storage import rows_that_may_match, split_by_match, stored
from flightlens.llm.text_hashing import SPACES, Texts, chunks, row_of

#: Characters in a shingle.  Eight keep unrelated prose of one language apart.
SHINGLE_CHARS = 8
#: Bands of MinHash values a line is filed under, and the values in a band: a pair of 0.8 shares a
#: band with a probability of 0.997, a pair of 0.9 with 0.99997.
BANDS = 8
ROWS = 3

_KEYS = [f"band_{n}" for n in range(BANDS)]
_NEWLINE = np.arange(256) == 0x0A
#: Places that shingles mark when two lines are compared at a glance.
MARKS = 8192
#: Bits that number the lines hashed together; ``chunks`` gives at most 1000.
_ROW_BITS = 10


def repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Lines that are similar to an earlier line of the corpus: ``doc_id, lines``.

    ``lines`` are the numbers (from 0) of a document's lines to remove.  Lines are similar when
    their sets of 8-character shingles have a Jaccard similarity of ``percent`` or more; groups are
    the connected components of that relation, and the line with the smallest doc_id and line
    number of each group stays.  ``A-Z`` count as lower case.  A line of fewer than 8 characters
    has one shingle, the whole line, so only its exact copies are similar.

    Empty lines and lines of ASCII white space alone separate paragraphs and are never repeated
    lines.  Rows without doc_id or text have none.  Rows that repeat a doc_id are taken as one
    document.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    lines = stored(
        texts.mapInArrow(
            _hashed_lines, "doc_id long, line int, node long, " + ", ".join(f"{b} long" for b in _KEYS)
        ),
        "lines",
    )
    # Equal lines are one node from the start.
    buckets = shared_buckets(lines.select("node", F.array(*_KEYS).alias("bands")))
    # One place of each line to compare is enough to read it.
    places = stored(
        lines.select("node", "doc_id", "line")
        .join(buckets.select("node").distinct(), "node", "left_semi")
        .groupBy("node")
        .agg(F.min(F.struct("doc_id", "line")).alias("at"))
        .select("at.*", F.xxhash64("at.doc_id", "at.line").alias("place")),
        "candidates",
    )
    # Nearly every document has such a line, so they are picked out before anything is shuffled.
    placed = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    placed = placed.withColumn("place", F.xxhash64("doc_id", "line"))
    contents = stored(
        rows_that_may_match(placed, "place", places.select("place"))
        .join(places, ["place", "doc_id", "line"], "left_semi")
        .select("content")
        .mapInArrow(_named_lines, "node long, content string"),
        "contents",
    )
    # Shingles take eight times the room of their line, so only lines are shuffled.
    components = similar_components(
        buckets,
        percent,
        confirmed=lambda pairs: with_contents(pairs, contents).mapInArrow(
            _similar_lines(percent), "a long, b long"
        ),
        sets_of=lambda nodes: rows_that_may_match(contents, "node", nodes.select("node")).join(nodes, "node"),
        elements_of=_line_sets,
        size=F.length("content"),
    )
    # Most lines are like no other, so few have to be looked up.
    linked, others = split_by_match(
        lines.select("node", "doc_id", "line"), "node", components.select("node")
    )
    linked = linked.join(components, "node", "left").withColumn("node", F.coalesce("component", "node"))
    named = linked.drop("component").unionByName(others).withColumnRenamed("node", "group")
    first = named.groupBy("group").agg(
        F.min(F.struct("doc_id", "line")).alias("kept"), F.count("*").alias("n")
    )
    return (
        named.join(first.where("n > 1"), "group")
        .where(F.struct("doc_id", "line") != F.col("kept"))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("lines"))
    )


def without_repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents with only the first line of each group of similar lines (``repeated_lines``).

    Returns every row with all its columns; ``text`` lacks the removed lines, and ``n_removed``
    says how many they are.  A text all of whose lines are repeats becomes empty; a null text stays
    null.
    """
    removed = stored(
        repeated_lines(documents, percent).select(
            F.col("doc_id").alias("_removed_from"), F.col("lines").alias("_removed")
        ),
        "removed",
    )
    kept = F.expr("array_join(filter(split(text, '\n'), (x, i) -> not array_contains(_removed, i)), '\n')")
    columns = [c for c in documents.columns if c != "n_removed"]
    # Only documents that may lose a line are shuffled.
    touched, others = split_by_match(
        documents.select(*columns), "doc_id", removed.select("_removed_from")
    )
    touched = (
        touched.join(removed, F.col("doc_id").cast("long") == F.col("_removed_from"), "left")
        .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept))
        .withColumn("n_removed", F.coalesce(F.size("_removed"), F.lit(0)).cast("long"))
        .drop("_removed_from", "_removed")
    )
    return touched.unionByName(others.withColumn("n_removed", F.lit(0).cast("long")))


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, row and number within the text of each line that is not blank."""
    starts, ends, offsets = texts.pieces(_NEWLINE)
    solid = np.append(0, np.cumsum(~SPACES[texts.data]))
    worded = solid[ends] > solid[starts]
    starts, ends, row = starts[worded], ends[worded], row_of(offsets)[worded]
    breaks = np.flatnonzero(texts.data == 0x0A)
    number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, texts.offsets[:-1])[row]
    return starts, ends, row, number


def _hashed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            texts = Texts(part["text"], lower=True)
            starts, ends, row, number = _lines(texts)
            shingles, offsets = texts.character_shingles(starts, ends, SHINGLE_CHARS)
            keys = minhash.band_keys(minhash.signatures(shingles, offsets, BANDS * ROWS), BANDS)
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].take(pa.array(row)),
                    pa.array(number.astype(np.int32)),
                    pa.array(texts.span_hashes(starts, ends).view(np.int64)),
                    *map(pa.array, keys.T),
                ],
                ["doc_id", "line", "node", *_KEYS],
            )


def _named_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines in lower case, with their nodes."""
    for batch in batches:
        for part in chunks(batch, "content"):
            texts = Texts(part["content"], lower=True)
            nodes = texts.span_hashes(texts.offsets[:-1], texts.offsets[1:]).view(np.int64)
            content = pa.StringArray.from_buffers(
                len(part), pa.py_buffer(texts.offsets.astype(np.int32)), pa.py_buffer(texts.data)
            )
            yield pa.RecordBatch.from_arrays([pa.array(nodes), content], ["node", "content"])


def _distinct_shingles(lines: pa.Array) -> np.ndarray:
    """The distinct character shingles of at most 1024 lines, sorted by line.

    The top 10 bits are the line's number, the others the first 54 bits of the shingle's hash.
    """
    texts = Texts(lines)
    shingles, offsets = texts.character_shingles(texts.offsets[:-1], texts.offsets[1:], SHINGLE_CHARS)
    shingles >>= np.uint64(_ROW_BITS)
    shingles |= row_of(offsets).astype(np.uint64) << np.uint64(64 - _ROW_BITS)
    shingles.sort()
    return shingles[np.diff(shingles, prepend=~shingles[:1]) != 0]


def _per_line(shingles: np.ndarray, lines: int) -> np.ndarray:
    """How many of ``_distinct_shingles`` each line has."""
    return np.bincount((shingles >> np.uint64(64 - _ROW_BITS)).astype(np.int64), minlength=lines)


def _line_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "content"):
            shingles = _distinct_shingles(part["content"])
            lengths = np.append(0, np.cumsum(_per_line(shingles, len(part)))).astype(np.int32)
            elements = pa.ListArray.from_arrays(lengths, (shingles << np.uint64(_ROW_BITS)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part["node"], part["component"], elements], ["node", "component", "elements"]
            )


def _marks(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``MARKS`` places the shingles of each line fall on, and how many shingles it has."""
    lines = lines.dictionary_encode()  # a line stands in many pairs
    texts = Texts(lines.dictionary)
    shingles, offsets = texts.character_shingles(texts.offsets[:-1], texts.offsets[1:], SHINGLE_CHARS)
    marks = np.zeros((len(lines.dictionary), MARKS), bool)
    marks[row_of(offsets), (shingles % np.uint64(MARKS)).astype(np.int64)] = True
    line = lines.indices.to_numpy()
    return marks[line], np.diff(offsets)[line]


def _may_be_similar(pairs: pa.RecordBatch, percent: int) -> np.ndarray:
    """Whether the lines of each pair can be similar enough; most that are not are told apart here.

    Each place that only one line has marked stands for a shingle, at least, that the other lacks.
    """
    (marks_a, n_a), (marks_b, n_b) = _marks(pairs["in_a"]), _marks(pairs["in_b"])
    apart = np.count_nonzero(marks_a != marks_b, axis=1)
    return apart * (100 + percent) <= (n_a + n_b) * (100 - percent)


def _similar_lines(percent: int) -> Callable:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "in_a"):
                part = part.filter(pa.array(_may_be_similar(part, percent)))
                a, b = _distinct_shingles(part["in_a"]), _distinct_shingles(part["in_b"])
                both = np.sort(np.concatenate([a, b]))
                shared = _per_line(both[1:][both[1:] == both[:-1]], len(part))
                united = _per_line(both, len(part)) - shared
                yield part.select(["a", "b"]).filter(pa.array(shared * 100 >= united * percent))

    return confirm
