"""Hashes of all words and word runs of many texts at once, in numpy arrays."""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Powers of an odd number weigh a word's bytes by position; beyond the table they repeat.
_WEIGHTS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15 | 1, np.uint64))
#: Letters, digits and all bytes of non-ASCII characters form words; the rest separates them.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One hash per lower-cased word of all texts in order, and each text's number of words."""
    encoded = [text.lower().encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    sizes = ends - starts
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    weighted = (data[inside].astype(np.uint64) + np.uint64(1)) * _WEIGHTS[within % len(_WEIGHTS)]
    return mixed(np.add.reduceat(weighted, np.cumsum(sizes) - sizes)), counts


def shingle_hashes(
    hashes: np.ndarray, counts: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``words`` words within one text, and their number per text."""
    sizes = np.maximum(counts - words + 1, 0)
    total = len(hashes) - words + 1
    if total <= 0:
        return np.empty(0, np.uint64), np.zeros_like(sizes)
    runs = np.zeros(total, np.uint64)
    for offset in range(words):
        runs = runs * _ODD + hashes[offset : offset + total]
    starts = np.repeat(np.cumsum(counts) - counts - (np.cumsum(sizes) - sizes), sizes)
    return mixed(runs[starts + np.arange(sizes.sum())]), sizes
