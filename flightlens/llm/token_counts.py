"""Token counts of a unigram tokenizer, without building the tokens."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.tokens import WordCache

#: What a character outside the vocabulary costs below the lowest piece, as unigram models have it.
UNKNOWN_PENALTY = 10.0
BLANK = "▁"


class UnigramCounter:
    """Counts the pieces of the best segmentation of a text under a unigram vocabulary.

    ``pieces`` are (piece, score) pairs, in which ``▁`` stands for a blank.  An Aho-Corasick
    automaton lists the pieces that end at each character.  For each end the search keeps the best
    total score and the number of pieces that reach it; on equal scores the longest last piece
    wins, as in the usual implementations.  A character in no piece counts as its UTF-8 bytes.

    If no piece has a blank after another character, every best segmentation has a cut before each
    blank that follows a word, so each distinct word is segmented once.
    """

    def __init__(self, pieces: list[tuple[str, float]]) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self._by_word = not any(BLANK in piece.lstrip(BLANK) for piece, _ in pieces)
        self._words = WordCache(self._segmented)

    def count(self, text: str) -> int:
        """The number of pieces of a whole text; a blank is put before it, as before any word."""
        if not text:
            return 0
        if not self._by_word:
            return self._segmented(BLANK + text.replace(" ", BLANK))
        words, total, blanks = text.split(" "), 0, BLANK
        for word in words:
            if word:
                total += self._words[blanks + word]
                blanks = BLANK
            else:
                blanks += BLANK
        return total + (self._segmented(blanks[1:]) if len(blanks) > 1 else 0)

    def _segmented(self, text: str) -> int:
        n = len(text)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, piece in self._automaton.iter(text):
            ends[end].append(piece)
        best, count = [0.0] * (n + 1), [0] * (n + 1)
        for end in range(n):
            top, pieces, single = -np.inf, 0, False
            for length, score in sorted(ends[end], reverse=True):
                single |= length == 1
                total = best[end + 1 - length] + score
                if total > top:
                    top, pieces = total, count[end + 1 - length] + 1
            if not single and best[end] + self._unknown > top:
                top = best[end] + self._unknown
                pieces = count[end] + len(text[end].encode())
            best[end + 1], count[end + 1] = top, pieces
        return count[n]


def vocabulary(path: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a SentencePiece model file with their scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [
        (model.id_to_piece(i), model.get_score(i))
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]


def token_counts(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_tokens`` of every whole text under the vocabulary of the model file ``model``.

    Each executor reads the file.  A null or empty text has 0 tokens.  Each row returns a row.
    """
    lean = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return lean.mapInArrow(_counts(model), "doc_id long, n_tokens long")


def _counts(path: str) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(vocabulary(path))
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64())], ["doc_id", "n_tokens"]
            )

    return count
