"""Word splitting and hashing of whole Arrow text columns with numpy.

A column's bytes are scanned once: separators come from a table over byte
values, so words never depend on a locale or a regular-expression engine, and
every word gets a 64-bit hash without creating a Python string. Texts are
handled in slices of bounded size, which bounds a task's memory whatever the
batch holds (a single longer text forms a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Space, tab, newline, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_PAD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _LOWER[data]


@dataclass
class Words:
    """The words of some texts, in order.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte positions in ``data`` (A-Z lower-cased), where text ``i``
    begins at ``offsets[i]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column without NULLs (they count as empty) and each text's offset in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a text column of about ``size`` bytes, each with its first row's number."""
    if not len(texts):
        return
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of non-separators within a text, and the number of runs before each text."""
    gap = np.empty(len(data) + 1, dtype=bool)
    gap[:-1] = separator[data]
    gap[-1] = True
    before = np.empty_like(gap)
    before[1:], before[0] = gap[:-1], True
    before[offsets] = True
    inside = ~gap[:-1]
    start = np.flatnonzero(inside & before[:-1])
    # A run ends before a separator or before the first byte of the next text.
    after = gap[1:].copy()
    after[offsets[(offsets > 0)] - 1] = True
    end = np.flatnonzero(inside & after) + 1
    return start, end, np.searchsorted(start, offsets)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    length = end - start
    out = mix((eight[start] & _MASKS[np.minimum(length, 8)]) + length.astype(np.uint64) * _PAD)
    left, at = np.flatnonzero(length > 8), 8
    while len(left):
        part = eight[start[left] + at] & _MASKS[np.minimum(length[left] - at, 8)]
        out[left] = mix(out[left] * np.uint64(3) + part)
        at += 8
        left = left[length[left] > at]
    return out


def words_of(texts: pa.Array, separator: np.ndarray = WHITE_SPACE, fold: bool = True) -> Words:
    """All words of a text column: the longest runs without a separator, A-Z lower-cased if ``fold``."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data] if fold else data
    start, end, first = spans(data, offsets, separator)
    return Words(data, offsets, start, end, first, hash_spans(data, start, end))


def shingles_of(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and the number of them before each text.

    A text with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    counts = np.diff(words.first)
    per_text = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(per_text)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], per_text)
    last = np.repeat(words.first[1:], per_text)
    padded = np.concatenate([words.hashes, np.full(n, _PAD)])
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(n):
        word = padded[at + k] if k == 0 else np.where(at + k < last, padded[at + k], _PAD)
        out = mix(out * np.uint64(5) + word)
    return out, first
