"""Removal of word passages that an earlier document already holds: seed and extend.

Documents meet on winnowed anchors of ``SEED_WORDS`` words. Each shared
anchor is extended both ways, word by word, as far as windows that contain it
reach; a window matches if all its words do. Overlapping matches join into
maximal repeats, which are removed from the later document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import Chunk, covered, rolling, span_hash, text_chunks
from .repeats import SHARD_BYTES, Units, joined_runs, keyed_documents, repeated_windows, run_bounds, shards

WINDOW_WORDS = 13
SEED_WORDS = 4
# Seeds with more places than this are compared window by window, in many tasks.
CROWDED_PLACES = 10_000


def _word_units(chunk: Chunk) -> Units:
    start, end = chunk.words
    prefix = rolling(span_hash(chunk.prefix, start, end))
    return Units(chunk.texts_of(start), start, end, lambda a, b: span_hash(prefix, a, b),
                 np.searchsorted(start, chunk.start))


def _word_codes(chunk: Chunk) -> np.ndarray:
    """A number above 0 for every word of a chunk; equal words, and only those, have equal numbers."""
    start, end = chunk.words
    inside = covered(start, end, len(chunk.data))
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(chunk.data[inside].tobytes())])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1


def _earlier_passages(window: int, seed: int):
    """Comparison of stretches: windows whose words also start in a document with a smaller id.

    All stretches are extended from their seeds at once, a word at a time to
    either side. Stretches that agree so far are in one class, and each
    further word splits the classes. A window matches where both its left and
    its right extension are in one class.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Stretches of the last anchor so far that hold a window for the first time.
        known: pa.RecordBatch | None = None
        for shard, goes_on in shards(batches):
            before = len(known) if goes_on and known is not None else 0
            if before:
                shard = pa.Table.from_batches([known, shard]).combine_chunks().to_batches()[0]
            chunk = next(text_chunks(shard.column("stretch"), 1 << 62))
            codes = np.append(_word_codes(chunk), 0)
            edges = np.searchsorted(chunk.words[0], np.append(chunk.start, len(chunk.data)))
            low, high = edges[:-1], edges[1:]
            at_seed = low + shard.column("seed").to_numpy()
            doc, anchor = shard.column("doc").to_numpy(), shard.column("anchor").to_numpy()

            def extended(classes: np.ndarray, word: np.ndarray) -> np.ndarray:
                inside = (word >= low) & (word < high)
                code = np.where(inside, codes[np.where(inside, word, 0)], 0)
                return np.unique(classes * (len(codes) + 1) + code, return_inverse=True)[1]

            right, left = [np.zeros(len(shard), np.int64)], [np.zeros(len(shard), np.int64)]
            for step in range(window):
                right.append(extended(right[-1], at_seed + step))
            for step in range(1, window - seed + 1):
                left.append(extended(left[-1], at_seed - step))
            rows, places, first_seen = [], [], np.zeros(len(shard), bool)
            for step, before_seed in enumerate(left):
                start = at_seed - step
                whole = np.flatnonzero((start >= low) & (start + window <= high))
                _, which = np.unique(before_seed[whole] * len(shard) + right[window - step][whole], return_inverse=True)
                earliest = np.full(len(whole), np.iinfo(np.int64).max)
                np.minimum.at(earliest, which, doc[whole])
                later = whole[doc[whole] > earliest[which]]
                rows.append(later)
                places.append((start - low)[later])
                last = anchor[whole] == anchor[-1]
                first_seen[whole[last][np.unique(which[last], return_index=True)[1]]] = True
            known = shard.filter(pa.array(first_seen))
            row, place = np.concatenate(rows), np.concatenate(places)
            order = np.lexsort((place, row))
            order = order[row[order] >= before]
            yield joined_runs(shard, row[order], place[order])

    return compare


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS,
                             seed: int = SEED_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, n_repeats and ``kept_text``.

    A word goes if it lies in ``window`` consecutive words that also start in
    a document with a smaller doc_id, judged on the input. ``kept_text`` has
    the other words, a space apart; ``n_repeats`` counts the removed
    stretches. NULL and empty texts have no words. Rows with equal ids never
    remove each other's words; a NULL doc_id counts as the smallest.
    """
    texts = keyed_documents(documents)
    runs = repeated_windows(texts, window, seed, _word_units, _earlier_passages(window, seed),
                            within=False, split_above=CROWDED_PLACES)

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, at, past = run_bounds(batch.column("runs"))
            for chunk in text_chunks(batch.column("text"), SHARD_BYTES):
                start, end = chunk.words
                bounds = np.searchsorted(start, np.append(chunk.start, len(chunk.data)))
                own = (row >= chunk.first) & (row < chunk.last)
                base = bounds[row[own] - chunk.first]
                gone = covered(base + at[own], base + past[own] + window - 1, len(start))
                data, kept = chunk.data.tobytes(), []
                for a, b in zip(bounds, bounds[1:]):
                    stay = np.flatnonzero(~gone[a:b]) + a
                    kept.append(b" ".join([data[i:j] for i, j in zip(start[stay].tolist(), end[stay].tolist())]))
                total = np.concatenate([[0], np.cumsum(gone)])
                begins = gone & ~np.concatenate([[False], gone[:-1]])
                begins[bounds[:-1][bounds[:-1] < len(gone)]] |= gone[bounds[:-1][bounds[:-1] < len(gone)]]
                starts = np.concatenate([[0], np.cumsum(begins)])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(chunk.first, chunk.last - chunk.first),
                    pa.array(np.diff(bounds)), pa.array(total[bounds[1:]] - total[bounds[:-1]]),
                    pa.array(starts[bounds[1:]] - starts[bounds[:-1]]), pa.array(kept, pa.binary()).cast(pa.string()),
                ], names=["doc_id", "n_words", "n_removed", "n_repeats", "kept_text"])

    schema = documents.select("doc_id", *[F.lit(0).cast("long").alias(c) for c in
                                          ("n_words", "n_removed", "n_repeats")], F.lit("").alias("kept_text")).schema
    return texts.join(runs, "key", "left").mapInArrow(rest, schema)
