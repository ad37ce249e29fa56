"""Words of whole texts as NumPy arrays: positions and 64-bit codes, without a Python loop.

A word is a run of bytes other than space and 0x09-0x0D. Codes depend on the word alone, so
tasks on different machines agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, np.uint64)
_LOWER_BYTE_CODES = _BYTE_CODES.copy()
_LOWER_BYTE_CODES[65:91] = _BYTE_CODES[97:123]


class Words(NamedTuple):
    """Words of some rows: `row` counts from 0, `code` is the word's 64-bit code."""

    row: np.ndarray
    code: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    if len(known.get(base, ())) < n:
        out = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        out[0] = 1
        known[base] = np.multiply.accumulate(out)
    return known[base][:n]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) \
        if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of at most `limit` bytes, or of one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def _bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after it."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    return (np.flatnonzero(inside[1:] & (~inside[:-1] | edge)),
            np.flatnonzero(inside[:-1] & (~inside[1:] | edge)))


def _rows(offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Row of each of the sorted places `starts`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))


def _sums(data: np.ndarray, lower: bool) -> np.ndarray:
    """Running sums from which `_code` takes the code of any run of bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_BYTE_CODES if lower else _BYTE_CODES)[data] * _powers(_STEP, len(data)), out=sums[1:])
    return sums


def _code(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    code = (sums[ends] - sums[starts]) * _powers(_STEP_INVERSE, len(sums))[starts]
    return mix(code + (ends - starts).astype(np.uint64))


def _words(data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    starts, ends = _bounds(data, offsets)
    return Words(_rows(offsets, starts), _code(_sums(data, lower), starts, ends))


def words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Codes of all words of a text column, in order. With `lower`, A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    parts = []
    for first, last in row_chunks(offsets):
        own = offsets[first:last + 1]
        part = _words(data[own[0]:own[-1]], own - own[0], lower)
        parts.append(Words(part.row + first, part.code))
    if not parts:
        return Words(np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return Words(*(np.concatenate(x) for x in zip(*parts, strict=True)))


def grams(code: np.ndarray, n: int) -> np.ndarray:
    """Codes of every n consecutive words; entry i covers words i to i+n-1."""
    size = max(0, len(code) - n + 1)
    out = code[:size].copy()
    for k in range(1, n):
        out *= np.uint64(_STEP)
        out += code[k:k + size]
    return mix(out + np.uint64(n))


def within_row(row: np.ndarray, n: int) -> np.ndarray:
    """Whether the n words from each position belong to one row."""
    size = max(0, len(row) - n + 1)
    return row[:size] == row[n - 1:n - 1 + size]
