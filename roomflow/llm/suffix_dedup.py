"""Removal of byte strings that occur earlier in the corpus, by suffix arrays.

The text that can hold a repeat (see ``repeats``) lies in shards. A shard's
suffix array is refined by Larsson and Sadakane's doubling: suffixes are
ordered by their first 8, 16, 32, ... bytes, and only groups that are still
tied are sorted again. Kasai's scan then gives common prefixes of neighbours;
neighbours that share a full window repeat each other. A string that is
shared by more stretches than fit one shard is looked up in the sorted
windows of the shards before by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import Chunk, covered, span_hash, text_chunks
from .repeats import SHARD_BYTES, Units, joined_runs, keyed_documents, repeated_windows, run_bounds, shards

WINDOW_BYTES = 100
SEED_BYTES = 24


def _byte_units(chunk: Chunk) -> Units:
    at = np.arange(len(chunk.data))
    # The line feed that ends each text belongs to no text, so it gets a number of its own.
    text = np.repeat(np.arange(len(chunk.start)), np.diff(chunk.start, append=len(chunk.data)))
    text[chunk.end] = -1 - np.arange(len(chunk.end))
    return Units(text, at, at + 1, lambda a, b: span_hash(chunk.prefix, a, b), chunk.start)


def _packed(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the end."""
    out = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        out = (out[:-width] << np.uint64(8 * width)) | out[width:]
    return out[:len(data)]


def suffix_array(packed: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the eight bytes at each position."""
    n = len(packed)
    order = np.argsort(packed)
    new = np.diff(packed[order], prepend=~packed[order[:1]]) != 0
    # A suffix's rank is the place where its group of ties starts.
    rank = np.zeros(n + 1, np.int64)
    heads = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[order] = heads + 1
    compared = 8
    while len(tied := np.flatnonzero(~new | ~np.append(new[1:], True))):
        suffix = order[tied]
        # Of two suffixes that end within the compared bytes, the shorter comes first.
        follows = np.where(suffix + compared < n, n + rank[np.minimum(suffix + compared, n)], n - suffix)
        keys = (rank[suffix] << 32) | follows
        inner = np.argsort(keys)
        order[tied] = suffix = suffix[inner]
        keys = keys[inner]
        new[tied] = np.diff(keys, prepend=-1) != 0
        rank[suffix] = np.maximum.accumulate(np.where(new[tied], tied, 0)) + 1
        compared *= 2
    return order


def common_prefixes(packed: np.ndarray, before: np.ndarray, start: np.ndarray, count: np.ndarray,
                    depth: int) -> np.ndarray:
    """Length, up to ``depth``, that each suffix shares with its predecessor ``before`` in the suffix array.

    Kasai's scan: if a suffix shares h bytes with its predecessor, the next
    suffix of the text shares at least h - 1 with its own. ``start`` and
    ``count`` give the stretches to scan, all side by side; elsewhere
    ``before`` is -1 and so is the result.
    """
    common = np.full(len(packed), -1)
    order = np.argsort(-count, kind="stable")
    start, count = start[order], count[order]
    length = np.zeros(len(start), np.int64)
    carried = np.zeros(len(start), bool)
    for k in range(int(count.max(initial=0))):
        n = np.searchsorted(-count, -k, side="left")
        here, other = start[:n] + k, before[start[:n] + k]
        length = np.where(carried[:n], np.maximum(length[:n] - 1, 0), 0)
        open_ = np.flatnonzero(other >= 0)
        while len(open_):
            at = length[open_]
            differ = packed[here[open_] + at] ^ packed[other[open_] + at]
            same = np.full(len(open_), 8)
            for byte in range(8):
                same -= differ >= np.uint64(1 << 8 * byte)
            length[open_] += same
            open_ = open_[(same == 8) & (length[open_] < depth)]
        common[here] = np.where(other >= 0, np.minimum(length, depth), -1)
        # The bound needs the predecessor's own successor to be in the array too.
        carried = (other >= 0) & (before[np.minimum(other + 1, len(before) - 1)] > -2)
    return common


def _earlier_strings(window: int):
    """Comparison of stretches: windows whose bytes start earlier, in a smaller document or further up."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sorted windows of each shard so far that belong to the anchor that goes on.
        merged: list[np.ndarray] = []
        for shard, goes_on in shards(batches):
            doc, at = shard.column("doc").to_numpy(), shard.column("at").to_numpy()
            # Equal stretches are folded into the first; the later ones repeat it in full.
            first: dict[bytes, int] = {}
            same = np.array([first.setdefault(s, i) for i, s in enumerate(shard.column("stretch").to_pylist())])
            whole = np.flatnonzero((doc > doc[same]) | (at > at[same]))
            distinct = np.fromiter(first.values(), np.int64)
            data = np.frombuffer(b"\0".join(first) + b"\0" * (window + 8), np.uint8)
            length = np.fromiter(map(len, first), np.int64)
            start = np.cumsum(length + 1) - length - 1
            count = length - window + 1
            packed = _packed(data)
            owner = np.repeat(np.arange(len(distinct)), count)
            position = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(start, count)
            is_start = np.zeros(len(data), bool)
            is_start[position] = True
            order = suffix_array(packed)
            order = order[is_start[order]]
            before = np.where(is_start, -1, -2)
            before[order[1:]] = order[:-1]
            common = common_prefixes(packed, before, start, count, window)
            group = np.cumsum(common[order] < window) - 1
            owner_at = np.zeros(len(data), np.int64)
            owner_at[position] = owner
            row = distinct[owner_at[order]]
            place = order - start[owner_at[order]]
            # Rows are in the order of document and place, so the earliest of a group has the lowest row and place.
            rank = row << 32 | place
            heads = np.flatnonzero(np.diff(group, prepend=-1))
            earliest = np.minimum.reduceat(rank, heads)[group]
            origin, shift = earliest >> 32, earliest & 0xFFFFFFFF
            later = (doc[row] > doc[origin]) | (at[row] + place > at[origin] + shift)
            anchor = shard.column("anchor").to_numpy()
            if goes_on:
                mine = np.flatnonzero(anchor[row] == anchor[0])
                later[mine] |= _in_shards(merged, _windows(data, order[mine], window))
            else:
                merged.clear()
            if not goes_on or anchor[0] != anchor[-1]:
                merged.clear()
            last = heads[anchor[row[heads]] == anchor[-1]]
            merged.append(_windows(data, order[last], window))
            repeats = np.sort(rank[later])
            yield joined_runs(shard, repeats >> 32, repeats & 0xFFFFFFFF)
            yield pa.RecordBatch.from_arrays(
                [shard.column(c).take(pa.array(whole)) for c in ("key", "at", "past")], names=["key", "at", "past"])

    return compare


def _windows(data: np.ndarray, start: np.ndarray, window: int) -> np.ndarray:
    """Windows as fixed-size strings, which compare bytewise."""
    return np.lib.stride_tricks.sliding_window_view(data, window)[start].reshape(-1).view(f"S{window}")


def _in_shards(merged: list[np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Whether each window is among the sorted windows of any shard, by binary search."""
    found = np.zeros(len(windows), bool)
    for known in filter(len, merged):
        found |= known[np.minimum(np.searchsorted(known, windows), len(known) - 1)] == windows
    return found


def remove_repeated_strings(documents: DataFrame, window: int = WINDOW_BYTES,
                            seed: int = SEED_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and ``kept`` (the bytes that stay).

    A byte of the UTF-8 text goes if it lies in a string of ``window`` bytes
    that also starts earlier: in a document with a smaller doc_id, or further
    up in the same one, judged on the input. NULL counts as empty. Rows that
    are equal in id and text count as one document; a NULL doc_id counts as
    the smallest.
    """
    texts = keyed_documents(documents)
    runs = repeated_windows(texts, window, seed, _byte_units, _earlier_strings(window), within=True)

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, at, past = run_bounds(batch.column("runs"))
            for chunk in text_chunks(batch.column("text"), SHARD_BYTES):
                own = (row >= chunk.first) & (row < chunk.last)
                base = chunk.start[row[own] - chunk.first]
                gone = covered(base + at[own], base + past[own] + window - 1, len(chunk.data))
                sums = np.concatenate([[0], np.cumsum(gone)])
                # A line feed that is never removed ends each text, so no removed run spans two texts.
                begins = np.concatenate([[0], np.cumsum(gone & ~np.concatenate([[False], gone[:-1]]))])
                left = np.concatenate([[0], np.cumsum(~gone)])
                kept = chunk.data[~gone].tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(chunk.first, chunk.last - chunk.first),
                    pa.array(chunk.end - chunk.start), pa.array(sums[chunk.end] - sums[chunk.start]),
                    pa.array(begins[chunk.end] - begins[chunk.start]),
                    pa.array([kept[a:b] for a, b in zip(left[chunk.start].tolist(), left[chunk.end].tolist())],
                             pa.binary()),
                ], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = documents.select("doc_id", *[F.lit(0).cast("long").alias(c) for c in (
        "n_bytes", "n_removed", "n_spans")], F.lit(b"").alias("kept")).schema
    return texts.join(runs, "key", "left").mapInArrow(rest, schema)
