"""Vectorised reading of words from Arrow text columns.

A Python loop over the words of a corpus is the slow path.  Here the UTF-8
bytes of many texts are classified, cut into words and hashed with NumPy, so
the cost is a few array passes per byte.  Word classes are sets of bytes:
bytes of multi-byte characters always belong to words, which matches classes
such as "everything but ASCII white space".

Hashes have 64 bits; upper-case A-Z hashes like lower-case when asked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text that one step works on; bounds the memory of the 8-byte arrays.
STEP_BYTES = 1 << 18
# Bytes of text in one slice of a batch (one longer text makes a slice of its own).
SLICE_BYTES = 1 << 20

_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_BASE = 0x9E3779B97F4A7C15 | 3  # odd, so it has an inverse modulo 2**64


def byte_class(pattern_excluded: Iterable[int]) -> np.ndarray:
    """True for every byte but the excluded ones."""
    table = np.ones(256, dtype=bool)
    table[list(pattern_excluded)] = False
    return table


# Separated by ASCII white space.
SPACED = byte_class([0x20, *range(0x09, 0x0E)])
# ASCII letters and digits and all non-ASCII characters (A-Z counts as a-z).
PLAIN = byte_class([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


class Words(NamedTuple):
    """Words of a slice of texts, in reading order."""

    first: np.ndarray   # for each text, the index of its first word; one more entry closes the last
    start: np.ndarray   # byte offsets in data
    end: np.ndarray
    hash: np.ndarray    # uint64
    data: np.ndarray    # the bytes of all texts
    offsets: np.ndarray  # for each text, where its bytes begin; one more entry closes the last

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * _M1
    h = h ^ (h >> np.uint64(29))
    h = h * _M2
    return h ^ (h >> np.uint64(32))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {True: _byte_values(True), False: _byte_values(False)}
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below size."""
    if len(_powers.get("up", ())) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset at which each text begins (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of each byte span; spans are in order and do not overlap."""
    out = np.zeros(len(start), np.uint64)
    values = _VALUES[fold_case]
    at = 0
    while at < len(start):
        low = start[at]
        upto = max(at + 1, int(np.searchsorted(end, low + STEP_BYTES, side="right")))
        piece = data[low:end[upto - 1]]
        up, down = _power_tables(max(STEP_BYTES, len(piece)) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * up[:len(piece)], out=sums[1:])
        s, e = start[at:upto] - low, end[at:upto] - low
        out[at:upto] = (sums[e] - sums[s]) * down[s]
        at = upto
    return mix(out)


def read_words(texts: pa.Array, kind: np.ndarray = SPACED, fold_case: bool = True) -> Words:
    """Cut every text into words of the byte class ``kind`` and hash them."""
    data, offsets = text_bytes(texts)
    inside = kind[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    return Words(first, start, end, span_hashes(data, start, end, fold_case), data, offsets)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of ``size`` consecutive words within a text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words.hash[k:k + n]
    text = words.text_of_word()
    at = np.flatnonzero(text[:n] == text[size - 1:])
    return at, mix(total[at] + np.uint64(size))


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text, as (text index, hash) sorted by both.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    at, hashes = windows(words, size)
    text = words.text_of_word()[at]
    counts = words.counts()
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            total = np.zeros(len(short), np.uint64)
            for k in range(length):
                total = total * np.uint64(_BASE) + words.hash[words.first[short] + k]
            text = np.concatenate([text, short])
            hashes = np.concatenate([hashes, mix(total + np.uint64(length))])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds a megabyte of text at most, or one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto
