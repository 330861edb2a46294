"""Words and windows of many texts at once, as NumPy arrays over Arrow buffers.

The operators of this package look at every word of every text.  Inside a Spark
task the texts arrive as Arrow batches; the functions here hash all words of a
slice of such a batch with a few array operations, so no text is ever cut into
Python strings.  Memory is bounded: texts are taken in slices of a few
megabytes, and a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BLOCK = 1 << 18

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: With ASCII punctuation and control characters as well, words are runs of letters and digits.
IS_BREAK = np.arange(256) < 128
IS_BREAK[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False

#: A-Z to a-z; every other byte, those of accented letters included, stays as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values: close inputs get unrelated outputs, equal ones equal outputs."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(_BASE_INVERSE, _BLOCK + 1)


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into slices of about ``SLICE_BYTES`` of text: rows, bytes, offsets.

    ``bytes[offsets[i]:offsets[i + 1]]`` is the text of row i; null counts as empty.
    """
    texts = batch.column(batch.schema.get_field_index(column))
    kind = pa.large_binary()
    texts = texts.cast(pa.large_string()).cast(kind).fill_null(b"") if len(texts) else pa.array([], kind)
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] and texts.buffers()[2].size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(first, last - first), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end; no word crosses from one text into the next."""
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(breaks[data], out=solid[1:-1])
    starts = solid[1:] & ~solid[:-1]
    ends = ~solid[1:] & solid[:-1]
    inner = offsets[1:-1]
    inner = inner[solid[inner] & solid[inner + 1]]
    starts[inner] = True
    ends[inner] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for spans in order of their start, none within another."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = int(starts[at])
        upto = max(at + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        end = int(ends[upto - 1])
        up, down = (_UP, _DOWN) if end - base <= _BLOCK else (_powers(_BASE, end - base + 1), _powers(_BASE_INVERSE, end - base + 1))
        sums = np.zeros(end - base + 1, np.uint64)
        np.cumsum(_CODES[data[base:end]] * up[:end - base], out=sums[1:])
        s, e = starts[at:upto] - base, ends[at:upto] - base
        out[at:upto] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        at = upto
    return out


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each lower-cased word, and ``first``: words ``first[i]:first[i + 1]`` are text i's."""
    starts, ends = word_bounds(data, offsets)
    return hash_spans(LOWER[data], starts, ends), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words in each text, and where each text's runs begin.

    A text with fewer words has one run, all its words; one without words has none.
    """
    counts = np.diff(first)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        runs = mix(runs * np.uint64(5) + padded[k:k + len(hashes)]) if k else hashes.copy()
    keep = np.zeros(len(hashes) + 1, np.int64)  # +1 where a run starts, -1 behind the last start
    full = counts >= width
    np.add.at(keep, first[:-1][full], 1)
    np.add.at(keep, first[1:][full] - width + 1, -1)
    chosen = np.cumsum(keep[:-1]) > 0
    for i in np.flatnonzero((counts > 0) & ~full):
        whole = hashes[first[i]:first[i + 1]]
        value = np.array([len(whole)], np.uint64)
        for h in whole:
            value = mix(value * np.uint64(7) + h)
        runs[first[i]] = value[0]
        chosen[first[i]] = True
    n = np.where(full, counts - width + 1, np.minimum(counts, 1))
    return runs[chosen], np.concatenate([[0], np.cumsum(n)])


def hash_function(data: np.ndarray):
    """A function ``(starts, ends)`` that hashes any substrings of ``data``, overlapping ones too."""
    n = len(data) + 1
    up, down = (_UP, _DOWN) if n <= _BLOCK else (_powers(_BASE, n), _powers(_BASE_INVERSE, n))
    sums = np.zeros(n, np.uint64)
    np.cumsum(_CODES[data] * up[:n - 1], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
