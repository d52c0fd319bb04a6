"""Vectorised word and shingle hashing of text batches, and small Arrow helpers.

Words are runs of letters, digits and non-ASCII characters of the lower-cased text (``WORDS``), or, where case
and punctuation matter, everything between white space (``TOKENS``). A text's words keep their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Characters of text that are hashed at once, which bounds the memory of a task.
SLICE_CHARS = 1_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_bytes = np.arange(256)
#: Bytes that belong to a word: ASCII letters and digits, and every byte of a non-ASCII character.
WORDS = (_bytes >= 128) | np.isin(_bytes, np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789"
                                                        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
#: Bytes that belong to a token between white space.
TOKENS = ~np.isin(_bytes, np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8))

_powers: list[np.ndarray] = []


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept for later batches."""
    if not _powers or len(_powers[0]) < size:
        size = max(size, SLICE_CHARS + SLICE_CHARS // 4)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[:] = tables
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def slices(texts: list[str | None], most: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts with at most ``most`` characters each; a longer text is a range of its own."""
    begin = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if size and size + n > most:
            yield begin, i
            begin, size = i, 0
        size += n
    if begin < len(texts):
        yield begin, len(texts)


def word_spans(texts: list[str | None], inside: np.ndarray = WORDS, lower: bool = True) -> tuple[np.ndarray, ...]:
    """The words of all texts: UTF-8 bytes, where words start and end in them, their hashes, and each text's offsets.

    ``lower`` lower-cases all letters; a null text has no words.
    """
    parts = [(t.lower() if lower else t).encode("utf-8", "replace") if t else b"" for t in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    bounds = np.concatenate(([0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)))
    edges = np.flatnonzero(np.diff(inside[data], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _power_tables(len(data))
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    return data, starts, ends, mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, bounds)


def word_hashes(texts: list[str | None], inside: np.ndarray = WORDS, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and ``len(texts) + 1`` offsets: text i has words offsets[i]:offsets[i+1]."""
    return word_spans(texts, inside, lower)[3:]


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside a text, and each text's offsets into them.

    A text with fewer words, but at least one, has a single shingle of all its words.
    """
    counts = np.diff(offsets)
    shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(shingles)))
    at = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], shingles)
    short = np.repeat(offsets[1:], shingles)
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        out *= np.uint64(_BASE)
        out += np.where(at + k < short, words[np.minimum(at + k, len(words) - 1)], np.uint64(0)) if len(at) else out
    return mix(out), bounds
