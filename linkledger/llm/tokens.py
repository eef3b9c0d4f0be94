"""Vectorised hashing of words and byte strings inside Python tasks.

A word is a run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``). Texts are handled as UTF-8 bytes in slices of whole
documents, so memory stays bounded by the longest document and no loop runs
per word. Hashes are 64-bit polynomials over random byte values; equal hashes
are taken as equal content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The same definition of white space for Spark's regular expressions.
SPACES = r"[\x20\x09-\x0D]+"

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_GRAM = np.uint64(0xD6E8FEB86659FD93)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that any part of them is usable."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and the place among them of each value."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    new = np.append(True, values[1:] != values[:-1])[:len(values)]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return values[new], place


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def text_column(column) -> pa.Array:
    """An Arrow text column as one array of binary values, nulls as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    return column.cast(pa.large_binary()).fill_null(b"")


def slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents holding about ``max_bytes`` bytes each."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last
        first = last


def joined(texts: pa.Array, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents ``first`` to ``last`` as one byte array with a line feed before
    the first and after each, and the positions where they start (one more
    position stands after the last)."""
    parts = texts[first:last].to_pylist()
    data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
    starts = np.cumsum([1] + [len(p) + 1 for p in parts])
    return data, starts


def word_hashes(data: np.ndarray, starts: np.ndarray,
                fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each document's first index into them
    (with the total number at the end). ``fold_case`` lower-cases A to Z."""
    edges = np.flatnonzero(np.diff(_IS_WORD[data].view(np.int8))) + 1
    begin, end = edges[0::2], edges[1::2]
    values = (_BYTE[_FOLD] if fold_case else _BYTE)[data]
    total = np.cumsum(values * _power("up", _BASE, len(data)), dtype=np.uint64)
    hashes = (total[end - 1] - total[begin - 1]) * _power("down", _BASE_INVERSE, len(data))[begin]
    return mix(hashes), np.searchsorted(begin, starts)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's runs of ``size`` words, in order and with
    repeats, and each document's first index into them. A document with fewer
    words gives its whole sequence as one; one without words gives none."""
    counts = np.diff(bounds)
    many = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    offsets = np.concatenate([[0], np.cumsum(many)])
    out = np.empty(offsets[-1], np.uint64)
    if len(words) >= size:
        runs = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            runs = runs * _GRAM + words[k:k + len(runs)]
        long = np.repeat(counts >= size, many)
        within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], many)
        out[long] = runs[(np.repeat(bounds[:-1], many) + within)[long]]
    for d in np.flatnonzero((counts > 0) & (counts < size)):
        h = np.uint64(counts[d])
        for w in words[bounds[d]:bounds[d + 1]]:
            h = np.multiply(h, _GRAM) + w
        out[offsets[d]] = h
    return mix(out), offsets
