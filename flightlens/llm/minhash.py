"""One-permutation MinHash signatures with optimal densification, cut into band keys."""

from __future__ import annotations

from functools import cache

import numpy as np

from flightlens.llm.text_hashing import mix, row_of

_EMPTY = np.uint64(2**64 - 1)


@cache
def _donors(bins: int) -> np.ndarray:
    """For each bin its own random order of all bins, in which an empty bin looks for a value."""
    codes = mix(np.arange(1, bins * bins + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    return np.argsort(codes.reshape(bins, bins), axis=1)


def signatures(hashes: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """The smallest hash in each of ``bins`` ranges of the hash space, a row for each set.

    Each element is hashed once.  An empty bin takes the value of the first filled bin in its own
    random order, so that two sets agree in it as often as they are similar, however small they
    are.  Rows of empty sets hold no usable values.
    """
    rows = len(offsets) - 1
    values = np.full(rows * bins, _EMPTY)
    places = ((hashes >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    np.minimum.at(values, row_of(offsets) * bins + places.astype(np.int64), hashes)
    values = values.reshape(rows, bins)
    filled = values != _EMPTY
    row, place = np.nonzero(~filled & (np.diff(offsets) > 0)[:, None])
    out, donors = values.copy(), _donors(bins)
    for turn in range(bins):
        if not len(row):
            break
        donor = donors[place, turn]
        found = filled[row, donor]
        out[row[found], place[found]] = values[row[found], donor[found]]
        row, place = row[~found], place[~found]
    return out


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key for each band of a signature; the band's number is part of the key."""
    rows = values.shape[1] // bands
    keys = np.zeros((len(values), bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, k::rows][:, :bands])
    return keys.view(np.int64)
