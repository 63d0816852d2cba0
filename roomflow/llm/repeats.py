"""Finding windows of text that occur earlier in a corpus.

A window is a fixed number of consecutive units (words or bytes) of one
document. Winnowing picks in every window the short gram with the lowest
hash, its anchor; equal windows have equal anchors. Only anchors that occur
more than once can belong to a repeated window. For those, the stretch of
text around the anchor that its windows span is sent to where the anchor's
other stretches are, and ``compare`` finds the windows that occur earlier.

Equal stretches of one chunk of documents are compared on the spot and only
the first of them is sent. The windows of an anchor with very many places are
sent one by one, each to a task of its own content. So neither a passage nor a
phrase that a large part of all documents share gathers in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .arrays import Chunk, text_chunks

SHARD_BYTES = 2 << 20
_LOW = np.uint64(0xFFFFFFFF)
# Anchors travel as 48 bits of their hash; the rare strangers that share one are told apart by their text.
_ANCHOR = np.uint64((1 << 48) - 1)


@dataclass
class Anchors:
    """Anchors of a chunk: gram hash, text, place, and first and last unit at which a window with it starts."""

    gram: np.ndarray
    text: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray


def winnow(grams: np.ndarray, text_of: np.ndarray, window: int, gram: int) -> Anchors:
    """The anchor of every window of ``window`` units; ``grams`` holds one hash per start of ``gram`` units."""
    starts = max(0, len(text_of) - window + 1)
    inside = np.flatnonzero(text_of[:starts] == text_of[window - 1:]) if starts else np.zeros(0, np.int64)
    lowest = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    width, size = window - gram + 1, 1
    while 2 * size <= width:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    if size < width:
        lowest = np.minimum(lowest[:-(width - size)], lowest[width - size:])
    at = (lowest[inside] & _LOW).astype(np.int64)
    begins = np.flatnonzero(np.diff(at, prepend=-1))
    ends = np.append(begins[1:], len(at)) - 1 if len(at) else begins
    return Anchors(grams[at[begins]] & _ANCHOR, text_of[at[begins]], at[begins], inside[begins], inside[ends])


@dataclass
class Units:
    """Units of a chunk: the text, start and end byte of each, the hashes of spans, and each text's first unit."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    span: Callable[[np.ndarray, np.ndarray], np.ndarray]
    first: np.ndarray


_STRETCH = "anchor bigint, key bigint, doc bigint, at bigint, past bigint, seed int, stretch binary"


def repeated_windows(documents: DataFrame, window: int, gram: int, units: Callable[[Chunk], Units],
                     compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                     within: bool, split_above: int | None = None) -> DataFrame:
    """Windows of ``keyed_documents`` that occur earlier, as rows (key, runs).

    ``runs`` lists [at, past) window starts, in units from the start of the
    text. A NULL doc_id comes before all others. ``compare`` gets stretches ordered by anchor, doc and place, with
    all stretches of an anchor in one task, and returns rows (key, at, past);
    ``seed`` is the anchor's unit within the stretch. Earlier means in a
    document with a smaller ``doc``, or, with ``within``, also earlier in the
    same document. Anchors with more than ``split_above`` places are split
    into their windows.
    """
    ship_package(documents.sparkSession)

    def anchored(batch: pa.RecordBatch) -> Iterator[tuple[Chunk, Units, Anchors]]:
        for chunk in text_chunks(batch.column("text"), SHARD_BYTES):
            own = units(chunk)
            n = max(0, len(own.text) - gram + 1)
            grams = own.span(np.arange(n), np.arange(n) + gram)
            yield chunk, own, winnow(grams, own.text, window, gram)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, found in anchored(batch):
                grams, n = np.unique(found.gram, return_counts=True)
                places = n
                if not within:
                    # Anchors of one document, which is never split over chunks, count once.
                    order = np.argsort(found.gram, kind="stable")
                    text = found.text[order]
                    ends = np.cumsum(n)
                    n = 1 + (text[ends - 1] != text[ends - n])
                yield pa.RecordBatch.from_pydict({"anchor": grams.view(np.int64), "n": n, "places": places})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for chunk, _, found in anchored(batch):
                # An anchor that a text repeats is sent once.
                order = np.lexsort((found.gram, found.text))
                gram, text = found.gram[order], found.text[order]
                new = (np.diff(text, prepend=-1) != 0) | (np.diff(gram, prepend=~gram[:1]) != 0)
                yield pa.RecordBatch.from_pydict({
                    "anchor": gram[new].view(np.int64), "key": keys[chunk.first + text[new]]})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, docs = batch.column("key").to_numpy(), batch.column("doc").to_numpy()
            for chunk, own, found in anchored(batch):
                shared, crowded = (np.unique(batch.column(c).slice(chunk.first, chunk.last - chunk.first)
                                             .flatten().to_numpy()) for c in ("shared", "crowded"))
                hit = np.flatnonzero(np.isin(found.gram.view(np.int64), shared))
                single = np.isin(found.gram[hit].view(np.int64), crowded)
                windows = np.where(single, found.last[hit] - found.first[hit] + 1, 1)
                hit, single = np.repeat(hit, windows), np.repeat(single, windows)
                first = found.first[hit] + np.arange(len(hit)) - np.repeat(np.cumsum(windows) - windows, windows)
                last = np.where(single, first, found.last[hit])
                text = found.text[hit]
                doc, at = docs[chunk.first + text], first - own.first[text]
                content = own.span(first, last + window)
                anchor = np.where(single, content & _ANCHOR, found.gram[hit]).view(np.int64)
                order = np.lexsort((at, doc, content))
                head = np.maximum.accumulate(np.where(
                    np.diff(content[order], prepend=~content[order[:1]]).astype(bool), np.arange(len(order)), 0))
                earliest = np.empty_like(order)
                earliest[order] = order[head]
                later = doc > doc[earliest]
                if within:
                    later |= (doc == doc[earliest]) & (at > at[earliest])
                # Windows decided here go on as runs without text, the others stretch by stretch.
                past = at + last - first + 1
                done, sent = np.flatnonzero(later), np.flatnonzero(~later)
                joins = (np.diff(done, prepend=-2) == 1) & (np.diff(text[done], prepend=-1) == 0)
                joins[1:] &= at[done][1:] == past[done][:-1]
                heads = np.flatnonzero(~joins)
                tails = np.append(heads[1:], len(done))[:len(heads)] - 1
                # Only whole strings are looked up by where they end; words show it themselves.
                until = past[sent] if within else np.zeros_like(sent)
                data = chunk.data.tobytes()
                spans = zip(own.start[first[sent]].tolist(), own.end[last[sent] + window - 1].tolist())
                rows = np.concatenate([done[heads], sent])
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor[rows]), pa.array(keys[chunk.first + text[rows]]),
                    pa.array(doc[rows]), pa.array(at[rows]),
                    pa.array(np.concatenate([past[done[tails]], until])),
                    pa.array((found.place[hit] - first)[rows].astype(np.int32)),
                    pa.array([None] * len(heads) + [data[a:b] for a, b in spans], pa.binary()),
                ], names=["anchor", "key", "doc", "at", "past", "seed", "stretch"])

    crowded = F.col("places") > split_above if split_above is not None else F.lit(False)
    shared = (documents.select("text").mapInArrow(count, "anchor bigint, n bigint, places bigint")
              .groupBy("anchor").agg(F.sum("n").alias("n"), F.sum("places").alias("places"))
              .where("n > 1").select("anchor", crowded.alias("is_crowded")))
    places = documents.select("key", "text").mapInArrow(place, "anchor bigint, key bigint")
    per_text = places.join(shared, "anchor").groupBy("key").agg(
        F.collect_set("anchor").alias("shared"),
        F.collect_set(F.when(F.col("is_crowded"), F.col("anchor"))).alias("crowded"))
    # The order of documents is worked out behind the join, so that this shuffle of all texts
    # has the same columns as the caller's join of texts with runs, and serves both.
    order = F.coalesce(F.col("doc_id"), F.lit(-2 ** 63)).cast("long").alias("doc")
    stretches = (documents.join(per_text, "key").select("key", "text", "shared", "crowded", order)
                 .mapInArrow(cut, _STRETCH))
    # Stretches that were decided on the spot only pass through, so any task will do.
    home = F.when(F.col("stretch").isNull(), F.col("key")).otherwise(F.col("anchor"))
    gathered = stretches.repartition(home).sortWithinPartitions("anchor", "doc", "at")

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def open_ones() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                done = pc.is_null(batch.column("stretch"))
                decided.append(batch.filter(done).select(["key", "at", "past"]))
                yield batch.filter(pc.invert(done))

        decided: list[pa.RecordBatch] = []
        for found in compare(open_ones()):
            yield from decided
            decided.clear()
            yield found
        yield from decided

    return (gathered.mapInArrow(decide, "key bigint, at bigint, past bigint")
            .groupBy("key").agg(F.collect_list(F.struct("at", "past")).alias("runs")))


def keyed_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, text, key) of every document.

    Rows that are equal in id and text share a key and count as one document.
    """
    return documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))


def joined_runs(shard: pa.RecordBatch, row: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Window starts (stretch, place in it), sorted by both, as rows (key, at, past) of consecutive ones."""
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
    length = np.diff(new, append=len(row))
    at = shard.column("at").to_numpy()[row[new]] + place[new]
    return pa.RecordBatch.from_pydict({"key": shard.column("key").to_numpy()[row[new]], "at": at, "past": at + length})


def run_bounds(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, at and past of every run in a column of run lists; NULL lists have none."""
    rows = np.repeat(np.arange(len(runs)), pc.fill_null(pc.list_value_length(runs), 0).to_numpy())
    flat = runs.flatten()
    return rows, flat.field("at").to_numpy(), flat.field("past").to_numpy()


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Stretches in pieces of about ``SHARD_BYTES``, and whether a piece goes on with the last anchor of the one before."""
    before = None
    held: list[pa.RecordBatch] = []

    def joined() -> tuple[pa.RecordBatch, bool]:
        nonlocal before
        shard = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        held.clear()
        anchor = shard.column("anchor")
        goes_on = anchor[0].as_py() == before
        before = anchor[len(anchor) - 1].as_py()
        return shard, goes_on

    size = 0
    for batch in batches:
        if not len(batch):
            continue
        lengths = pc.binary_length(batch.column("stretch")).to_numpy(zero_copy_only=False)
        ends = size + np.cumsum(lengths)
        edges = [*np.flatnonzero(np.diff(ends // SHARD_BYTES, prepend=0)).tolist(), len(batch)]
        start = 0
        for edge in edges:
            if edge > start:
                held.append(batch.slice(start, edge - start))
            if edge < len(batch) and held:
                yield joined()
            start = edge
        size = int(ends[-1] % SHARD_BYTES)
    if held:
        yield joined()
