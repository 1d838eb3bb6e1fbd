"""Hashes of words and word shingles for whole Arrow batches, without a Python step per word.

A word's hash is its bytes as a polynomial modulo 2^64, read off prefix sums,
then mixed.  Words are the bytes between ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 18
IS_BREAK = np.zeros(256, bool)
IS_BREAK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (SplitMix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base % 2**64, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


COEFFICIENTS = mix(_powers(BASE, SHINGLE_WORDS + 1)[1:]) | np.uint64(1)
_TABLES = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; texts are cut into pieces, so the usual size is kept."""
    if n <= 2 * PIECE:
        if not _TABLES:
            _TABLES["usual"] = (_powers(BASE, 2 * PIECE), _powers(pow(BASE, -1, 2**64), 2 * PIECE))
        return _TABLES["usual"]
    return _powers(BASE, n), _powers(pow(BASE, -1, 2**64), n)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches' rows again, in slices of about ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes end to end, and where each begins and ends; null texts are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_hashes(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and byte length of every word, and each row's first word (with the total at the end).

    ``rows`` holds where each row begins in ``data`` and, last, the end; no word spans
    two rows.
    """
    begins = np.zeros(len(data) + 1, bool)
    begins[rows] = True
    hashes, lengths, starts, a = [], [], [], 0
    while a < len(data):
        b = min(a + PIECE, len(data))
        while b < len(data):  # end the piece where a word ends
            ends = np.flatnonzero(IS_BREAK[data[b : b + PIECE]] | begins[b : min(b + PIECE, len(data))])
            b = b + int(ends[0]) if len(ends) else min(b + PIECE, len(data))
            if len(ends):
                break
        piece = data[a:b]
        word = ~IS_BREAK[piece]
        first, last, edge = word.copy(), word.copy(), begins[a + 1 : b]
        first[1:] &= ~word[:-1] | edge
        last[:-1] &= ~word[1:] | edge
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        powers, inverses = _tables(b - a)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * powers[: b - a], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * inverses[s]))
        lengths.append(e - s)
        starts.append(s + a)
        a = b
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(rows), np.int64)
    return np.concatenate(hashes), np.concatenate(lengths), np.searchsorted(np.concatenate(starts), rows)


def shingle_hashes(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles and each row's first one; a row of one to four words is one shingle."""
    counts = np.diff(rows)
    n = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(firsts[-1]) + np.repeat(rows[:-1] - firsts[:-1], n)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    for j, c in enumerate(COEFFICIENTS):
        part = padded[at + j] * c
        part[firsts[short[counts[short] <= j]]] = 0
        total += part
    return mix(total), firsts
