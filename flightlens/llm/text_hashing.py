"""Hashes of words, word shingles and character shingles of whole Arrow batches of texts.

All texts of a batch are hashed together with array operations: a running polynomial over the
UTF-8 bytes gives the 64-bit hash of any span by one subtraction, so neither words nor shingles
become Python objects.  Hashes depend on the bytes only and are equal on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes hashed at a time; a longer text is hashed alone.
CHUNK_BYTES = 250_000
#: Texts hashed at a time, as what is kept for each text can take more room than a short text.
CHUNK_ROWS = 1_000

_MULTIPLIER = 0x9E3779B97F4A7C1B  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
#: Bytes of ASCII white space, which separate words.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (a bijection, so it adds no collisions)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the multiplier and of its inverse."""
    global _powers
    if len(_powers[0]) <= n:
        made = []
        for base in (_MULTIPLIER, _INVERSE):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if n > 2 * CHUNK_BYTES:
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers[0][: n + 1], _powers[1][: n + 1]


def chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``CHUNK_BYTES`` of text and at most ``CHUNK_ROWS`` rows each."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + CHUNK_BYTES, "right")))
        stop = min(stop, start + CHUNK_ROWS)
        yield batch.slice(start, stop - start)
        start = stop


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row of each element, from the rows' offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


class Texts:
    """The bytes of some texts, end to end, with their hashes.  Null texts are empty."""

    def __init__(self, column: pa.Array, lower: bool = False) -> None:
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.data = raw[at[0] : at[-1]]
        self.offsets = at - at[0]
        if lower:
            self.data = _LOWER[self.data]
        self._running: np.ndarray | None = None

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        powers, inverses = _powers_to(len(self.data))
        if self._running is None:
            self._running = np.zeros(len(self.data) + 1, np.uint64)
            terms = _BYTE_CODES[self.data]
            terms *= powers[:-1]
            np.cumsum(terms, out=self._running[1:])
        return mix((self._running[ends] - self._running[starts]) * inverses[starts])

    def pieces(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs without separator bytes, and the runs' offsets by text."""
        inside = ~separators[self.data]
        bound = np.zeros(len(self.data) + 1, bool)
        bound[self.offsets] = True
        before, after = np.append(False, inside), np.append(inside, False)
        starts = np.flatnonzero(after & (~before | bound))
        ends = np.flatnonzero(before & (~after | bound))
        return starts, ends, np.searchsorted(starts, self.offsets)

    def totals(self, marked: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        running = np.append(0, np.cumsum(marked))
        return running[self.offsets[1:]] - running[self.offsets[:-1]]

    def word_shingles(
        self, size: int, separators: np.ndarray = SPACES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each run of ``size`` words, and their offsets by text.

        A text of fewer words has one shingle, all its words; a text without words has none.
        """
        starts, ends, offsets = self.pieces(separators)
        return window_hashes(self.span_hashes(starts, ends), offsets, size)

    def character_shingles(
        self, starts: np.ndarray, ends: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each run of ``size`` characters within the spans, and offsets by span.

        A shorter span has one shingle, the whole span.
        """
        firsts = np.flatnonzero((self.data & 0xC0) != 0x80)
        codes = _BYTE_CODES[self.data[firsts]]
        if len(firsts) < len(self.data):
            widths = np.diff(np.append(firsts, len(self.data)))
            for k in range(1, widths.max(initial=0)):
                wide = np.flatnonzero(widths > k)
                codes[wide] = codes[wide] * np.uint64(_MULTIPLIER) + _BYTE_CODES[self.data[firsts[wide] + k]]
        low, high = np.searchsorted(firsts, starts), np.searchsorted(firsts, ends)
        offsets = np.append(0, np.cumsum(high - low))
        inside = np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], high - low)
        return window_hashes(codes[inside], offsets, size)


def window_hashes(
    values: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` values of a row; of the whole row where it is shorter."""
    lengths = np.diff(offsets)
    counts = np.where(lengths == 0, 0, np.maximum(lengths - size + 1, 1))
    out = np.append(0, np.cumsum(counts))
    first = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], counts)
    padded = np.append(values, np.zeros(size, np.uint64))
    running = np.full(len(values), size, np.uint64)
    for k in range(size):
        running *= np.uint64(_MULTIPLIER)
        running += padded[k : k + len(values)]
    total = running[first]
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        left, start = lengths[short], offsets[:-1][short]
        own = left.astype(np.uint64)
        for k in range(size):
            own *= np.uint64(_MULTIPLIER)
            own += np.where(left > k, padded[start + k], np.uint64(0))
        total[out[:-1][short]] = own
    return mix(total), out
