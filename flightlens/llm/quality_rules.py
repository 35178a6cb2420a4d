"""Quality rules: text statistics, fixed limits and an isolation forest that spots odd documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.storage import stored
from flightlens.llm.text_hashing import SPACES, Texts, chunks, mix, row_of, window_hashes

#: Words in the windows that count as repeated.
WINDOW_WORDS = 8
#: Documents that the forest draws the rows of its trees from, at most.
FIT_ROWS = 20_000
#: Decimals of an anomaly score, so that all labelled rows have at most 10,001 different scores.
SCORE_DECIMALS = 4
#: Where the forest begins to tell shares apart: symbols, repeated words, capitals, marks, echoes
#: and repeated lines.  Each doubling is one step more.
STARTS = (0.02, 0.25, 0.08, 0.15, 0.08, 0.35)
#: The usual mean length of a word, and the factor that is one step away from it.
WORD_LENGTH, LENGTH_STEP = 5.1, 1.6

_BYTES = np.arange(256)
_SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
_UPPER = np.isin(_BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_MARKS = np.isin(_BYTES, list(b"!?;:\"'()[]{}/\\=_~^+@`"))

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper",
    "n_marks",
    "n_echoes",
    "n_lines",
)


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and counts over each whole text; a null text counts as empty.

    ``n_words`` runs without ASCII white space and their ``word_chars``; ``n_symbols`` of
    ``#*$%&|<>``; ``n_dup_lines`` lines with a word that equal an earlier line of the text;
    ``n_repeat_words`` words inside 8-word windows that occur more than once in the text;
    ``n_upper`` ASCII capitals; ``n_marks`` like ``!`` or ``=``; ``n_echoes``, words equal to the
    word before; and ``n_lines`` with a word.
    """
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    lean = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return lean.mapInArrow(_statistics, schema)


def judged_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text_statistics`` of each document with ``base_failed``, ``anomaly`` and ``kept``.

    ``base_failed``: under 20 words, or more than 30% repeated words.  Others are kept unless the
    isolation forest finds their statistics odd: ``anomaly`` is the usual score from mean path
    lengths (near 1 for odd rows), and the threshold is the one that tells the labelled rows apart
    best.  ``labels`` has ``doc_id, quality`` (1 good, 0 bad).

    The forest's trees draw their rows from at most ``FIT_ROWS`` documents, chosen by hash of
    doc_id; the threshold is chosen on all labelled rows, and every document is scored.
    Without labelled rows of both kinds, only ``base_failed`` rejects.  Each row of the input
    returns one row; one without doc_id is judged like any other.
    """
    counts = stored(text_statistics(documents), "statistics").withColumn(
        "base_failed",
        (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30),
    )
    sound = counts.where(~F.col("base_failed"))
    drawn = sound.orderBy(F.xxhash64("doc_id"), *COUNTS).limit(FIT_ROWS)
    forest = Forest.fitted(_features(drawn.toPandas()[list(COUNTS)].to_numpy(np.float64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.column_stack([batch[c].to_numpy() for c in COUNTS]).astype(np.float64)
            scores = np.round(forest.scores(_features(table)), SCORE_DECIMALS)
            yield batch.append_column("anomaly", pa.array(scores))

    fields = ", ".join(f"{name} {kind}" for name, kind in counts.dtypes)
    schema = f"{fields}, anomaly double"
    named = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("long").alias("quality")
    ).dropna()
    known = (
        sound.join(named, "doc_id")
        .select("quality", *counts.columns)
        .mapInArrow(score, f"quality long, {schema}")
        .groupBy("anomaly")
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
        .toPandas()
    )
    threshold = best_threshold(*(known[c].to_numpy() for c in ("anomaly", "good", "bad")))
    return counts.mapInArrow(score, schema).withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= threshold)
    )


def _features(counts: np.ndarray) -> np.ndarray:
    """Shares and the mean word length, which do not depend on a text's length, in steps.

    The steps keep a clean text with one address or one heading equal to other clean texts; as they
    double, a share far below the worst ones still stands apart from none.
    """
    words, chars, symbols, dup_lines, repeats, upper, marks, echoes, lines = counts.T
    words, chars, lines = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    shares = np.column_stack(
        (symbols / words, repeats / words, upper / chars, marks / words, echoes / words, dup_lines / lines)
    )
    levels = np.floor(np.log2(np.maximum(shares / STARTS, 0.5)) + 1)
    lengths = np.round(np.log(chars / words / WORD_LENGTH) / np.log(LENGTH_STEP))
    return np.column_stack((levels, lengths))


def best_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score above which rejecting gives the best mean of the two classes' accuracies.

    ``good`` and ``bad`` are the numbers of labelled rows with each of the (distinct) scores.
    """
    if not good.sum() or not bad.sum():
        return 1.0
    order = np.argsort(scores)
    ranked = scores[order]
    best = int(np.argmax(np.cumsum(good[order] / good.sum() - bad[order] / bad.sum())))
    return float((ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2)


@dataclass
class Forest:
    """Isolation trees as arrays: node k has the children 2k+1 and 2k+2."""

    features: np.ndarray
    cuts: np.ndarray
    lengths: np.ndarray
    usual: float

    @classmethod
    def fitted(cls, rows: np.ndarray, trees: int = 200, size: int = 256, seed: int = 7) -> Forest:
        """Each tree splits a random ``size`` of the rows at random cuts until they are alone."""
        rng = np.random.default_rng(seed)
        size = min(size, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        nodes = 2 ** (depth + 1) - 1
        features = np.full((trees, nodes), -1)
        cuts, lengths = np.zeros((trees, nodes)), np.zeros((trees, nodes))
        for tree in range(trees):
            todo = [(0, 0, rows[rng.choice(len(rows), size, replace=False)])] if size else []
            while todo:
                node, level, own = todo.pop()
                spread = np.flatnonzero(own.max(0) > own.min(0)) if len(own) > 1 else []
                if level == depth or not len(spread):
                    lengths[tree, node] = level + expected_length(len(own))
                    continue
                feature = rng.choice(spread)
                cut = rng.uniform(own[:, feature].min(), own[:, feature].max())
                features[tree, node], cuts[tree, node] = feature, cut
                left = own[:, feature] <= cut
                todo += [(2 * node + 1, level + 1, own[left]), (2 * node + 2, level + 1, own[~left])]
        return cls(features, cuts, lengths, max(expected_length(size), 1.0))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total, place = np.zeros(len(rows)), np.arange(len(rows))
        for features, cuts, lengths in zip(self.features, self.cuts, self.lengths, strict=True):
            node = np.zeros(len(rows), np.int64)
            while True:
                feature = features[node]
                inner = feature >= 0
                if not inner.any():
                    break
                right = rows[place, feature] > cuts[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += lengths[node]
        return 2.0 ** (-total / len(self.features) / self.usual)


def expected_length(n: int) -> float:
    """Mean depth of an unsuccessful search in a random binary tree of ``n`` rows."""
    return 2 * (np.log(n - 1) + 0.5772156649 - (n - 1) / n) if n > 2 else float(n == 2)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            texts = Texts(part["text"])
            data, rows = texts.data, len(part)
            starts, ends, offsets = texts.pieces(SPACES)
            words = texts.span_hashes(starts, ends)
            lines, repeated_lines = _lines(texts, rows)
            counts = {
                "n_words": np.diff(offsets),
                "word_chars": texts.totals(~SPACES[data] & ((data & 0xC0) != 0x80)),
                "n_symbols": texts.totals(_SYMBOLS[data]),
                "n_dup_lines": repeated_lines,
                "n_repeat_words": _repeated_words(words, offsets),
                "n_upper": texts.totals(_UPPER[data]),
                "n_marks": texts.totals(_MARKS[data]),
                "n_echoes": _echoes(words, offsets),
                "n_lines": lines,
            }
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)],
                ["doc_id", *COUNTS],
            )


def _lines(texts: Texts, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those that equal an earlier line of their text, by text."""
    starts, ends, offsets = texts.pieces(_BYTES == 0x0A)
    solid = np.append(0, np.cumsum(~SPACES[texts.data]))
    worded = solid[ends] > solid[starts]
    row = row_of(offsets)[worded]
    lines = texts.span_hashes(starts[worded], ends[worded])
    order = np.lexsort((lines, row))
    same = (row[order][1:] == row[order][:-1]) & (lines[order][1:] == lines[order][:-1])
    return np.bincount(row, minlength=rows), np.bincount(row[1:][same], minlength=rows)


def _echoes(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words equal to the word before, by text."""
    row = row_of(offsets)
    same = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    return np.bincount(row[1:][same], minlength=len(offsets) - 1)


def _repeated_words(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words inside windows that occur more than once in their text, by text."""
    windows, window_offsets = window_hashes(words, offsets, WINDOW_WORDS)
    row = row_of(window_offsets)
    own = mix(windows + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ranked = np.sort(own)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    covered = np.zeros(len(words) + WINDOW_WORDS + 1, np.int32)
    if len(twice):
        found = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own)
        first = found + (offsets[:-1] - window_offsets[:-1])[row[found]]
        covered[first] += 1
        covered[first + WINDOW_WORDS] -= 1
    running = np.append(0, np.cumsum(np.cumsum(covered) > 0))
    return running[offsets[1:]] - running[offsets[:-1]]
