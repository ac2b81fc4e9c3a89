"""Words, lines and rolling hashes of whole Arrow text columns, as numpy arrays.

A word is a maximal run of bytes other than space and ASCII 9-13.  Texts are
UTF-8, where those bytes never occur inside another character, so all of this
works on bytes.  Columns are cut into small slices, never inside a text, which
bounds the memory of a task: arrays take some ten times as much as the text
(a single longer text is one slice).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Texts:
    """The bytes of several texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Spans:
    """Byte ranges in a slice, in order, each with the number of its text."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in order, in slices of about ``size`` bytes; nulls
    are empty texts."""
    if not len(column):
        return
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def _runs(inside: np.ndarray, offsets: np.ndarray) -> Spans:
    """Maximal runs of true bytes that do not cross from one text to the next."""
    head, tail = inside.copy(), inside.copy()
    head[1:] &= ~inside[:-1]
    tail[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    head[cuts] = inside[cuts]
    tail[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(head)
    return Spans(starts, np.flatnonzero(tail) + 1, np.searchsorted(offsets, starts, "right") - 1)


EMPTY = Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))


def word_bytes(texts: Texts) -> np.ndarray:
    """Which bytes belong to words."""
    return _WORD_BYTE[texts.data]


def words(texts: Texts) -> Spans:
    """Every word of the slice."""
    return _runs(word_bytes(texts), texts.offsets)


def lines(texts: Texts) -> Spans:
    """Every non-empty line of the slice, split at ``\\n`` only."""
    return _runs(texts.data != 10, texts.offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64."""
    if len(_POWERS["up"]) <= n:
        size = max(n, SLICE_BYTES) + 1
        inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
        for name, factor in (("up", _MULTIPLIER), ("down", inverse)):
            steps = np.full(size, factor)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


def span_hashes(texts: Texts, spans: Spans, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands;
    ``lower`` maps A-Z to a-z first."""
    up, down = _powers(len(texts.data))
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    before = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum(values[texts.data] * up[:len(texts.data)], out=before[1:])
    return mix((before[spans.ends] - before[spans.starts]) * down[spans.starts])


def counts(text: np.ndarray, n: int) -> np.ndarray:
    """How often each text number below ``n`` occurs."""
    return np.bincount(text, minlength=n).astype(np.int64)
