"""Words of many texts as 64-bit hashes, computed on whole Arrow batches.

A word is a run of bytes other than ASCII white space (space, 9 to 13) of the
UTF-8 text; A to Z count as a to z. Hashes are polynomial sums over the bytes,
read off one running sum, so no Python code runs per word. Texts are handled in
slices of about a quarter of a megabyte to keep the work arrays small, as a worker
process keeps much of the memory it once used; a longer text is a slice of its
own. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SLICE_TEXTS = (1 << 20) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUE = mix(_LOWER.astype(np.uint64) + np.uint64(1))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, SLICE_BYTES + 1)
_INVERSES = _powers(_INVERSE, SLICE_BYTES + 1)


class Words(NamedTuple):
    """Words of ``len(bounds) - 1`` texts from ``first`` on; those of text ``k``
    are ``bounds[k]:bounds[k + 1]``. ``starts`` and ``ends`` are byte offsets
    into ``data``, in which text ``k`` is ``offsets[k]:offsets[k + 1]``."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text, bytes, offsets)`` of about ``size`` bytes each."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span of ``data``, the same wherever the span stands."""
    n = len(data)
    powers, inverses = _POWERS, _INVERSES
    if n >= len(powers):
        powers, inverses = _powers(_BASE, n + 1), _powers(_INVERSE, n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def words(texts: pa.Array) -> Iterator[Words]:
    """The words of ``texts``, slice by slice."""
    for first, data, offsets in text_slices(texts):
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~_WHITE[data]
        opens = inside[1:] & ~inside[:-1]
        closes = inside[:-1] & ~inside[1:]
        opens[offsets] |= inside[offsets + 1]
        closes[offsets] |= inside[offsets]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
        yield Words(first, np.searchsorted(starts, offsets), span_hashes(data, starts, ends),
                    starts, ends, data, offsets)


def shingles(found: Words, size: int) -> Iterator[np.ndarray]:
    """Per text, the hashes of its runs of ``size`` words in text order; a text
    of fewer words has its whole sequence as one, a text without words none."""
    h = found.hashes
    runs = np.zeros(max(len(h) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        runs += h[k:k + len(runs)] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    runs = mix(runs)
    for a, b in zip(found.bounds[:-1], found.bounds[1:]):
        if b - a >= size:
            yield runs[a:b - size + 1]
        elif b > a:
            yield mix(np.sum(h[a:b] * _POWERS[1:b - a + 1], keepdims=True) + np.uint64(b - a))
        else:
            yield h[:0]
