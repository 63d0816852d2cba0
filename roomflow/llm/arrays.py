"""Words and hashes of many texts at once, as numpy arrays inside a task.

Texts of an Arrow batch are laid end to end, a line feed apart, in chunks of
about ``CHUNK_BYTES``, so the memory of a task depends on its longest text
and not on the number of rows in a batch.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; different inputs give different outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


_power_tables: list[np.ndarray] = []


def _powers(size: int) -> list[np.ndarray]:
    """At least ``size`` powers of the multiplier and of its inverse modulo 2^64, kept for the worker's life."""
    if not _power_tables or len(_power_tables[0]) < size:
        _power_tables.clear()
        for base in (_MULTIPLIER, _INVERSE):
            factors = np.full(max(1 << 20, 1 << size.bit_length()), base, np.uint64)
            factors[0] = 1
            _power_tables.append(np.multiply.accumulate(factors))
    return _power_tables


def rolling(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gets the hash of any span of ``values``."""
    power, _ = _powers(len(values) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * power[:len(values)])])


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end); equal content gives equal hashes."""
    _, inverse = _powers(len(prefix))
    return mix((prefix[end] - prefix[start]) * inverse[start])


@dataclass
class Chunk:
    """Texts ``first`` to ``last`` of a batch: their bytes and where each text starts and ends."""

    first: int
    last: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @functools.cached_property
    def prefix(self) -> np.ndarray:
        return rolling(_BYTE_VALUES[self.data])

    @functools.cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte positions where words start and end."""
        space = np.concatenate([[True], _IS_SPACE[self.data], [True]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        return edges[::2], edges[1::2]

    def texts_of(self, positions: np.ndarray) -> np.ndarray:
        """Index, within the chunk, of the text that holds each byte position."""
        return np.searchsorted(self.start, positions, side="right") - 1


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Chunks of a string column; NULL counts as an empty text."""
    texts = texts.cast(pa.large_binary())
    lengths = np.array([0 if x is None else x for x in pc.binary_length(texts).to_pylist()],
                       np.int64)
    group = (np.cumsum(lengths) - lengths) // size
    edges = [*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), len(lengths)]
    for first, last in zip(edges, edges[1:]):
        own = texts.slice(first, last - first).to_pylist()
        data = np.frombuffer(b"\n".join([x or b"" for x in own]) + b"\n", np.uint8)
        end = np.cumsum(lengths[first:last] + 1) - 1
        yield Chunk(first, last, data, end - lengths[first:last], end)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any span [start, end)."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
