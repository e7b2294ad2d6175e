"""Hashes of words and word shingles, computed for many texts at once.

Words are runs of bytes other than space and the control characters 9 to 13;
A-Z count as a-z.  A word's 64-bit hash is a polynomial over its bytes, so one
pass of numpy over a whole Arrow buffer hashes every word in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
SLICE_BYTES = 1 << 19
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_blank = np.zeros(256, bool)
_blank[[32, 9, 10, 11, 12, 13]] = True
_letters = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(np.uint64)
_letters[65:91] = _letters[97:123]
_letters[_blank] = 0


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_up, _down = _powers(_ODD), _powers(pow(_ODD, -1, 1 << 64))
_step = pow(_ODD, BLOCK, 1 << 64)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit numbers; each seed gives another order."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + _ODD) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of whole texts of about ``limit`` bytes.

    Yields the first row's position with each run, so memory follows the
    longest single text rather than the size of the Arrow batch.
    """
    texts = texts.fill_null("")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    at = 0
    while at < len(texts):
        to = max(int(np.searchsorted(ends, ends[at] + limit, "right")) - 1, at + 1)
        yield at, texts.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column without nulls, and where each text starts."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if ends[0] == ends[-1]:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words; those of text i lie between bounds i and i + 1."""
    data, ends = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    blank = _blank[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    firsts = ends[:-1][ends[:-1] < len(data)]
    begins[firsts] = ~blank[firsts]
    starts = np.flatnonzero(begins)
    edges = np.append(starts, len(data))
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(int(np.searchsorted(edges, edges[i] + BLOCK, "right")) - 1, i + 1)
        piece = data[edges[i] : edges[j]]
        if len(piece) <= BLOCK:
            at = starts[i:j] - edges[i]
            out[i:j] = np.add.reduceat(_letters[piece] * _up[: len(piece)], at) * _down[at]
        else:
            total = 0
            for k, cut in enumerate(range(0, len(piece), BLOCK)):
                part = _letters[piece[cut : cut + BLOCK]]
                total += int((part * _up[: len(part)]).sum(dtype=np.uint64)) * pow(_step, k, 1 << 64)
            out[i] = total & _MASK
        i = j
    return mixed(out), np.searchsorted(starts, ends)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, by its first word."""
    n = max(len(words) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total += words[j : j + n] * _up[2 * j + 1]
    return mixed(total, size)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes.

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    words, bounds = word_hashes(texts)
    windows = window_hashes(words, size)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            found = np.sort(windows[a : b - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            yield window_hashes(words[a:b], b - a) if b > a else words[:0]
