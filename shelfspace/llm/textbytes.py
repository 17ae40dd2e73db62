"""Texts of an Arrow batch as one byte array, and words and shingles hashed from it without a Python loop over words.

A word's hash is a polynomial in its bytes modulo 2**64, read off running
sums over the whole array, so cost per byte doesn't depend on word counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes worked on at a time; one longer text forms a slice of its own.
SLICE_BYTES = 1 << 20
WHITE_SPACE = frozenset(b" \t\n\v\f\r")

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows with about SLICE_BYTES of text; a null text is empty."""
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "").cast(pa.large_string())
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, end, content[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and doubled as longer texts come."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    if len(known) <= 4 * SLICE_BYTES:
        _powers[base] = known
    return known[:n]


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x`` and on the seed."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_classes(separators: frozenset[int]) -> np.ndarray:
    """True for every byte that belongs to a word."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


def word_hashes(content: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, and where each text's words start among them."""
    n = len(content)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    values = _BYTE_VALUES.copy()
    values[65:91] = values[97:123]
    is_word = inside[content]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = is_word[:-1], is_word[1:]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(is_word & ~before), np.flatnonzero(is_word & ~after)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[content] * _power(_BASE, n), out=sums[1:])
    hashes = mixed((sums[ends + 1] - sums[starts]) * _power(_BASE_INVERSE, n)[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; for fewer words, one for the whole sequence; none for no words."""
    if len(words) < width:
        width = len(words)
        if not width:
            return words
    n = len(words) - width + 1
    out = words[:n]
    for k in range(1, width):
        out = mixed(out * np.uint64(3) + words[k:k + n])
    return out
