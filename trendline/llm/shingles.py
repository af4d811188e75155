"""Shingle sets of whole texts as sorted numbers, computed for many texts at a time."""

from __future__ import annotations

import numpy as np

from trendline.llm.common import WORD_BYTES

# Texts are hashed together in groups of about this many bytes.
GROUP_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; equal ones stay equal."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a number, modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out)


def _word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of non-space bytes, found in parts of bounded length."""
    starts, hashes, at = [], [], 0
    while at < len(text):
        stop = text.find(b" ", at + GROUP_BYTES)
        part = np.frombuffer(text, np.uint8)[at:stop if stop >= 0 else None]
        inside = np.concatenate([[False], part != 32, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        terms = (part.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(part))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        hashes.append(mixed((sums[end] - sums[start]) * powers(_BASE_INVERSE, len(part) + 1)[start]))
        starts.append(start + at)
        at += len(part)
    return (np.concatenate(starts), np.concatenate(hashes)) if starts else (np.zeros(0, int), np.zeros(0, np.uint64))


def _group_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    joined = b" ".join(texts).translate(WORD_BYTES)
    start, word = _word_hashes(joined)
    borders = np.cumsum([0] + [len(t) + 1 for t in texts])
    first = np.searchsorted(start, borders)
    run = np.zeros(len(word), np.uint64)
    for i in range(size):
        run[:max(0, len(word) - i)] += word[i:] * np.uint64(2 * i + 3)
    run = (mixed(run) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    out = []
    for a, b in zip(first, first[1:]):
        if b - a >= size:
            out.append(np.unique(run[a:b - size + 1]))
        else:  # fewer words, but not none, are one shingle
            short = sum((int(w) * (2 * i + 3) for i, w in enumerate(word[a:b])), 0) + int(b - a)
            out.append(np.array([short & 0x7FFFFFFF] if b > a else [], np.int32))
    return out


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``size`` lower-cased words."""
    out, group, length = [], [], 0
    for text in texts:
        group.append((text or "").encode("utf-8", "replace"))
        length += len(group[-1])
        if length >= GROUP_BYTES:
            out += _group_sets(group, size)
            group, length = [], 0
    return out + (_group_sets(group, size) if group else [])
