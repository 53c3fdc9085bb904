"""Hashes of words and word n-grams of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256)
LOWER[65:91] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sequence(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


BYTE_VALUE = sequence(256, 1)[LOWER]
PLACE_VALUE = sequence(64, 2) | np.uint64(1)
#: Powers of an odd number and of its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C13


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


_up = _down = np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _up, _down
    if len(_up) < n:
        n += n // 4
        _up, _down = _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)
    return _up, _down


def narrow(keys: np.ndarray) -> bytes:
    """The low 48 bits of each key."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def wide(data: bytes) -> np.ndarray:
    """The keys that ``narrow`` packed."""
    keys = np.zeros((len(data) // 6, 8), np.uint8)
    keys[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return keys.view("<u8").ravel()


def text_blocks(texts: pa.Array, most: int = BLOCK_BYTES, rows: int = 1 << 62) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of at most ``rows`` consecutive texts; null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, first + rows)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, ends): a hash for each word ``[^\\x20\\x09-\\x0D]+``, A-Z lower-cased, and where each text's words end."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    letter = ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(letter & (first[:-1] | np.r_[True, ~letter[:-1]]))
    stops = np.flatnonzero(letter & (first[1:] | np.r_[~letter[1:], True])) + 1
    up, down = powers(len(data) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUE[data] * up[:len(data)])]
    return mix64((sums[stops] - sums[starts]) * down[starts] + np.uint64(1)), np.searchsorted(starts, offsets[1:])


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``n``-word shingles.

    A text of fewer words has its whole sequence as one shingle, a text without words none.
    """
    words, ends = word_hashes(data, offsets)
    begins = np.r_[0, ends[:-1]]
    padded = np.r_[words, np.zeros(n, np.uint64)]
    whole = sum((padded[k:k + len(words)] * PLACE_VALUE[k] for k in range(n)), np.zeros(len(words), np.uint64))
    whole = mix64(whole)
    out = []
    for a, b in zip(begins.tolist(), ends.tolist()):
        if b - a >= n:
            own = np.sort(whole[a:b - n + 1])
            out.append(own[np.r_[True, own[1:] != own[:-1]]])
        else:
            out.append(mix64(np.array([(words[a:b] * PLACE_VALUE[:b - a]).sum() + np.uint64(b - a)], np.uint64)[:b - a]))
    return out
