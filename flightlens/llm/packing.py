"""Best-fit packing of tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.storage import stored
from flightlens.llm.tokens import word_tokenizer

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def packed_documents(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens, in few sequences.

    ``tokenizer`` is the path of a tokenizer file that ``tokens.WordTokenizer`` reads, on each executor.
    A document's tokens are its text's ids, then ``end_id``.  Longer documents are cut into pieces
    of ``capacity`` tokens and a rest; no other document is cut.  Returns a row for each piece:
    ``doc_id, piece`` (from 0), ``start`` (tokens of its document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers), ``sequence_id`` and
    ``offset`` (its place there; a sequence has no gaps).  A null text counts as empty and takes
    one token.  Repeated rows, and rows without doc_id, are packed like any other.

    Best fit in bulk: pieces and the gaps of open sequences are ordered by length, all pieces of a
    length are matched at once with the smallest gaps that hold them, the n-th piece takes the n-th
    gap, the gaps shrink, and so on down to the shortest pieces.  As lengths are whole numbers up
    to ``capacity``, the sweeps need the number of pieces of each length, never the pieces.  Each
    piece then finds its place by its length and its rank among pieces of that length, which comes
    from totals by task.  So no step sorts, or gathers, the documents.
    """
    lean = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = stored(lean.mapInArrow(_pieces(tokenizer, capacity, end_id), PIECES), "pieces")
    by_task = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        pieces.groupBy("length", "task")
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(by_task), F.lit(0)))
    )
    totals = stored(totals, "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in totals.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    plan = Plan(counts)
    ranked = pieces.join(totals.drop("n"), ["length", "task"]).withColumn(
        "rank", F.col("before") + F.col("place")
    )
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    fields = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return ranked.select(*columns, "rank").mapInArrow(
        plan.place, f"{fields}, sequence_id long, offset long"
    )


class Plan:
    """Where the pieces of each length go, as ranges of ranks and of sequences.

    A run is a range of sequences with the same gap.  Its size depends on the capacity, not on the
    number of pieces.
    """

    def __init__(self, counts: np.ndarray) -> None:
        capacity = len(counts) - 1
        runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by gap: first, n
        rows, opened = [], 0
        for length in range(capacity, 0, -1):
            rank, left, gap = 0, int(counts[length]), length
            while left:
                while gap <= capacity and not runs[gap]:
                    gap += 1
                if gap > capacity:  # none holds it: open as many sequences as the rest needs
                    new = -(-left // (capacity // length))
                    runs[capacity].append((opened, new))
                    opened, gap = opened + new, capacity
                first, n = runs[gap].pop()
                if n > left:
                    runs[gap].append((first + left, n - left))
                    n = left
                rows.append((length, rank, first, capacity - gap))
                runs[gap - length].append((first, n))
                rank, left = rank + n, left - n
                gap = gap - length if gap >= 2 * length else gap
        table = np.array(rows, np.int64).reshape(-1, 4)
        self.keys = (table[:, 0] << 48) + table[:, 1]
        order = np.argsort(self.keys)
        self.keys, self.rows, self.sequences = self.keys[order], table[order], opened

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``rank`` by the sequence and the offset of each piece."""
        for batch in batches:
            rank = batch["rank"].to_numpy()
            row = np.searchsorted(self.keys, (batch["length"].to_numpy() << 48) + rank, "right") - 1
            _, first_rank, first, offset = self.rows[row].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first + rank - first_rank), pa.array(offset)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )


def _pieces(path: str, capacity: int, end_id: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        task, end = TaskContext.get().partitionId(), end_id.to_bytes(4, "little")
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                ids = tokenizer.ids(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    length = len(own) // 4
                    rows.append((row, piece, start // 4, length, zlib.crc32(own), seen[length]))
                    seen[length] += 1
            row, piece, start, length, crc, place = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(row)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(crc),
                    pa.array(np.full(len(row), task, np.int32)),
                    pa.array(place),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"],
            )

    return cut
