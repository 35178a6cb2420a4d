"""Benchmark decontamination: find short test items inside documents of any length."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.storage import stored
from flightlens.llm.text_hashing import Texts, chunks

#: Item shingles searched for at a time.  A larger benchmark is searched in several blocks, so
#: what each task holds is bounded (about 20 bytes a shingle).
BLOCK_SHINGLES = 4_000_000

#: Words are runs of letters and digits, so punctuation and layout make no difference.
_BETWEEN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FILTER_BITS = 20


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    ``benchmark`` has ``item_id, text``.  An item is contained when ``percent`` or more of its
    distinct word shingles occur in the document; case (``A-Z``) and ASCII punctuation are
    ignored.  Returns ``doc_id, item_id, n_item_shingles, n_shared``.

    Items under ``shingle_words`` words, or without text, say nothing about a leak and match no
    document.  Null or empty documents match no item.  Repeated rows, of either table, each return
    their matches.
    """
    lean = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, n_item_shingles long, n_shared long"
    found = lean.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark, shingle_words, percent):
        found = found.unionByName(lean.mapInArrow(_pairs(block, shingle_words), schema))
    return found


def without_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """The documents that contain no benchmark item (see ``benchmark_matches``), unchanged."""
    for block in _blocks(benchmark, shingle_words, percent):
        documents = documents.mapInArrow(_clean_rows(block, shingle_words), documents.schema)
    return documents


@dataclass
class Items:
    """Some benchmark items, with the index that proposes them for a document.

    Items are partitioned by the size of their shingle sets.  Each partition files its items under
    as many of their smallest hashes (a MinHash sketch) as a contained item of that size can lack,
    and one more.  So a document that contains an item always has one of these hashes, however
    long it is, and few others do.
    """

    ids: np.ndarray
    offsets: np.ndarray
    shingles: np.ndarray
    percent: int

    def __post_init__(self) -> None:
        sizes = np.diff(self.offsets)
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for partition in np.unique(np.ceil(np.log2(sizes))):
            most = int(2**partition)
            sketch = most * (100 - self.percent) // 100 + 1
            for item in np.flatnonzero(np.ceil(np.log2(sizes)) == partition):
                smallest = self.of(item)[:sketch]
                keys.append(smallest)
                owners.append(np.full(len(smallest), item))
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def of(self, item: int) -> np.ndarray:
        """An item's distinct shingles in order."""
        return self.shingles[self.offsets[item] : self.offsets[item + 1]]

    def matches(self, texts: pa.Array, shingle_words: int) -> Iterator[tuple[int, int, int]]:
        """Row, item and number of shared shingles of each item contained in a text."""
        shingles, offsets = Texts(texts, lower=True).word_shingles(shingle_words, _BETWEEN_WORDS)
        place = np.flatnonzero(self.filter[shingles & np.uint64((1 << _FILTER_BITS) - 1)])
        first = np.searchsorted(self.keys, shingles[place], "left")
        last = np.searchsorted(self.keys, shingles[place], "right")
        place, first, last = (x[last > first] for x in (place, first, last))
        rows = np.searchsorted(offsets, place, "right") - 1
        for row in np.unique(rows):
            own = np.unique(shingles[offsets[row] : offsets[row + 1]])
            spans = zip(first[rows == row], last[rows == row], strict=True)
            for item in np.unique(np.concatenate([self.owners[a:b] for a, b in spans])):
                wanted = self.of(item)
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                shared = int((own[at] == wanted).sum())
                if shared * 100 >= len(wanted) * self.percent:
                    yield int(row), int(item), shared


def _blocks(benchmark: DataFrame, shingle_words: int, percent: int) -> Iterator:
    """The benchmark's items in blocks of bounded size, as broadcast variables."""
    lean = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    items = stored(
        lean.mapInArrow(
            lambda batches: _item_shingles(batches, shingle_words), "item_id long, shingles array<long>"
        ),
        "benchmark",
    )
    total = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = -(-total // BLOCK_SHINGLES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == block).toArrow()
        lists = rows["shingles"].combine_chunks()
        yield benchmark.sparkSession.sparkContext.broadcast(
            Items(
                rows["item_id"].combine_chunks(),
                lists.offsets.to_numpy().astype(np.int64),
                lists.values.to_numpy().view(np.uint64),
                percent,
            )
        )


def _item_shingles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            texts = Texts(part["text"], lower=True)
            words = np.diff(texts.pieces(_BETWEEN_WORDS)[2])
            shingles, offsets = texts.word_shingles(size, _BETWEEN_WORDS)
            rows = np.flatnonzero(words >= size)
            sets = [np.unique(shingles[offsets[i] : offsets[i + 1]]).view(np.int64) for i in rows]
            yield pa.RecordBatch.from_arrays(
                [part["item_id"].take(pa.array(rows)), pa.array(sets, pa.list_(pa.int64()))],
                ["item_id", "shingles"],
            )


def _pairs(block, shingle_words: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = block.value
        for batch in batches:
            for part in chunks(batch, "text"):
                found = np.array(list(items.matches(part["text"], shingle_words)), np.int64)
                row, item, shared = found.reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(row)),
                        items.ids.take(pa.array(item)),
                        pa.array(np.diff(items.offsets)[item]),
                        pa.array(shared),
                    ],
                    ["doc_id", "item_id", "n_item_shingles", "n_shared"],
                )

    return search


def _clean_rows(block, shingle_words: int) -> Callable:
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = block.value
        for batch in batches:
            for part in chunks(batch, "text"):
                keep = np.ones(len(part), bool)
                keep[[row for row, _, _ in items.matches(part["text"], shingle_words)]] = False
                yield part.filter(pa.array(keep))

    return clean
