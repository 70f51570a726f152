"""Byte n-grams inside words, read for many distinct words at once."""

from __future__ import annotations

import numpy as np

WORD_END = 0x20  # closes every word; no word contains it


def word_grams(data: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every word, and its end, with the bytes before it in the word.

    Returns (word index, code): a code holds the byte in its lowest 8 bits and
    the up to ``size - 1`` bytes before it above; places before the word's
    beginning are 0.  A-Z count as a-z.
    """
    lengths = end - start + 1
    word = np.repeat(np.arange(len(start)), lengths)
    within = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = start[word] + within
    byte = np.where(within < lengths[word] - 1, data[np.minimum(at, max(len(data) - 1, 0))], WORD_END).astype(np.uint64)
    byte += np.where((byte >= 65) & (byte <= 90), np.uint64(32), np.uint64(0))
    code = byte.copy()
    for k in range(1, size):
        before = np.zeros_like(byte)
        before[k:] = byte[:-k]
        code |= np.where(within >= k, before, np.uint64(0)) << np.uint64(8 * k)
    return word, code
