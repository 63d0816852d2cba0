"""Quality rules: text statistics and line labelling by a conditional random field.

A linear-chain conditional random field over the lines of a document labels
each line content or boilerplate; Viterbi decoding finds the best sequence.
A document is kept if it passes the base rules and enough of its words stand
in content lines. The field is fitted on a bounded sample of rated documents:
lines of poor documents serve as boilerplate, lines of good ones as content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .arrays import Chunk, covered, repeated, rolling, span_hash, text_chunks

SAMPLE_PER_CLASS = 600
SAMPLE_LINES = 32
MIN_CONTENT_SHARE = 0.5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARK = np.isin(np.arange(256), list(b"#*$%&|<>!?~^=+_@{}[]\\"))
_UPPER = np.isin(np.arange(256), list(range(65, 91)))
_LETTER = _UPPER | np.isin(np.arange(256), list(range(97, 123))) | (np.arange(256) >= 128)
_NOT_TAIL = (np.arange(256) & 0xC0) != 0x80


@dataclass
class Lines:
    """Lines of a chunk that hold a word: their text, number of words and features."""

    text: np.ndarray
    words: np.ndarray
    features: np.ndarray


def measure(chunk: Chunk) -> tuple[dict[str, np.ndarray], Lines]:
    """Statistics per text and features per line."""
    data, n_texts = chunk.data, len(chunk.start)
    word_start, word_end = chunk.words
    of_text = chunk.texts_of(word_start)
    total = lambda marks: np.concatenate([[0], np.cumsum(marks)])

    def per_text(marks: np.ndarray) -> np.ndarray:
        sums = total(marks)
        return sums[chunk.end] - sums[chunk.start]

    words = span_hash(chunk.prefix, word_start, word_end)
    first = np.arange(max(0, len(words) - 2))
    first = first[of_text[first] == of_text[first + 2]]
    grams = span_hash(rolling(words), first, first + 3)
    again = first[repeated(grams + of_text[first].astype(np.uint64))]
    repeats = covered(again, again + 3, len(words))

    breaks = np.flatnonzero(data == 10)
    line_start = np.concatenate([[0], breaks[:-1] + 1])
    sums = total(np.bincount(word_start, minlength=len(data)))
    n_words = sums[breaks] - sums[line_start]
    full = n_words > 0
    start, end, n_words = line_start[full], breaks[full], n_words[full]
    owner = chunk.texts_of(start)
    keys = span_hash(chunk.prefix, start, end) + owner.astype(np.uint64)
    _, earliest = np.unique(keys, return_index=True)
    copy = np.ones(len(keys), bool)
    copy[earliest] = False

    in_word = np.zeros(len(data) + 1, np.int64)
    in_word[word_start] += 1
    in_word[word_end] -= 1
    letters = np.cumsum(in_word[:-1]).astype(bool) & _NOT_TAIL[data]
    statistics = {
        "n_words": np.bincount(of_text, minlength=n_texts),
        "word_chars": per_text(letters),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": np.bincount(owner[copy], minlength=n_texts),
        "n_repeat_words": np.bincount(of_text[repeats], minlength=n_texts),
    }

    size = end - start
    at = np.searchsorted(word_start, start)
    share = lambda marks, by: (total(marks)[end] - total(marks)[start]) / by
    word_share = (total(repeats)[at + n_words] - total(repeats)[at]) / n_words
    features = np.stack([
        np.ones(len(start)), np.minimum(1, 5 * share(_MARK[data], size)), share(_UPPER[data], size),
        share(_LETTER[data], size), word_share, copy, np.log1p(n_words) / 5,
        np.minimum(2, size / n_words / 8),
    ], axis=1) if len(start) else np.zeros((0, N_FEATURES))
    return statistics, Lines(owner, n_words, features)


N_FEATURES = 8


@dataclass
class LineField:
    """Weights of the field: ``emit`` [feature, label] and ``step`` [label, next label]; label 1 is content."""

    emit: np.ndarray
    step: np.ndarray

    def content_lines(self, lines: Lines) -> np.ndarray:
        """Viterbi decoding of all texts of a chunk side by side, one line of each per step."""
        scores = lines.features @ self.emit
        start = np.flatnonzero(np.diff(lines.text, prepend=-1))
        count = np.diff(start, append=len(lines.text))
        order = np.argsort(-count, kind="stable")
        start, count = start[order], count[order]
        labels = np.zeros(len(scores), np.int8)
        if not len(start):
            return labels.astype(bool)
        back = np.zeros((len(scores), 2), np.int8)
        best = scores[start].copy()
        active = np.searchsorted(-count, -np.arange(1, count[0] + 1), side="right")
        for k in range(1, count[0]):
            n = active[k]
            paths = best[:n, :, None] + self.step
            back[start[:n] + k] = paths.argmax(1)
            best[:n] = paths.max(1) + scores[start[:n] + k]
        label = best.argmax(1)
        for k in range(count[0] - 1, -1, -1):
            n = active[k]
            labels[start[:n] + k] = label[:n]
            label[:n] = back[start[:n] + k, label[:n]]
        return labels.astype(bool)


def fit_line_field(sequences: list[tuple[np.ndarray, int]], rounds: int = 150,
                   rate: float = 0.1, ridge: float = 1e-3,
                   step_ridge: float = 0.3) -> LineField:
    """Maximum-likelihood field of (line features, label of all lines) by gradient steps.

    All lines of an example share its label, while real documents mix both
    kinds, so the weights between neighbouring lines are held back more.

    Without examples of both labels, every line is content.
    """
    if len({label for _, label in sequences}) < 2:
        return LineField(np.tile([0.0, 1.0], (N_FEATURES, 1)) * (np.arange(N_FEATURES) == 0)[:, None],
                         np.zeros((2, 2)))
    length = np.array([len(x) for x, _ in sequences])
    label = np.array([y for _, y in sequences])
    n, width = len(length), int(length.max())
    x = np.zeros((n, width, N_FEATURES))
    for i, (features, _) in enumerate(sequences):
        x[i, :len(features)] = features
    live = np.arange(width) < length[:, None]
    truth = np.zeros((n, width, 2))
    truth[np.arange(n), :, label] = 1
    truth *= live[..., None]
    moves = np.zeros((2, 2))
    np.add.at(moves, (label, label), length - 1)
    weights = [np.zeros((N_FEATURES, 2)), np.zeros((2, 2))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for t in range(1, rounds + 1):
        emit, step = weights
        scores = x @ emit
        forward, backward = np.zeros((n, width, 2)), np.zeros((n, width, 2))
        forward[:, 0] = scores[:, 0]
        for k in range(1, width):
            ahead = np.logaddexp.reduce(forward[:, k - 1, :, None] + step, axis=1) + scores[:, k]
            forward[:, k] = np.where(live[:, k, None], ahead, forward[:, k - 1])
        whole = np.logaddexp.reduce(forward[:, -1], axis=1)
        for k in range(width - 2, -1, -1):
            behind = np.logaddexp.reduce(step + (scores[:, k + 1] + backward[:, k + 1])[:, None], axis=2)
            backward[:, k] = np.where(live[:, k + 1, None], behind, 0)
        marginal = np.exp(forward + backward - whole[:, None, None]) * live[..., None]
        pair = np.exp(forward[:, :-1, :, None] + step
                      + (scores + backward)[:, 1:, None] - whole[:, None, None, None])
        expected = (pair * live[:, 1:, None, None]).sum((0, 1))
        slopes = [np.einsum("nwf,nwl->fl", x, truth - marginal) / length.sum() - ridge * emit,
                  (moves - expected) / length.sum() - step_ridge * step]
        for w, g, (m, v) in zip(weights, slopes, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w += rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return LineField(*weights)


def learn_line_field(documents: DataFrame, labels: DataFrame,
                     per_class: int = SAMPLE_PER_CLASS, max_lines: int = SAMPLE_LINES) -> LineField:
    """Fit the field on the ``per_class`` good and poor documents whose ids hash lowest.

    ``labels`` has doc_id and quality (1 good, 0 poor). A sampled document with
    more than ``max_lines`` lines enters the fit with so many consecutive ones,
    from a place that its id's hash draws. Only line features reach the driver.
    """
    ship_package(documents.sparkSession)
    rated = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    some = [rated.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
            for q in (0, 1)]
    sample = documents.select("doc_id", "text").join(some[0].union(some[1]), "doc_id").withColumn(
        "draw", F.pmod(F.xxhash64("doc_id", F.lit("lines")), F.lit(1 << 20)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality, draw = batch.column("quality").to_pylist(), batch.column("draw").to_pylist()
            for chunk in text_chunks(batch.column("text")):
                _, lines = measure(chunk)
                for i in range(len(chunk.start)):
                    own = lines.features[slice(*np.searchsorted(lines.text, [i, i + 1]))]
                    start = draw[chunk.first + i] % max(1, len(own) - max_lines + 1)
                    own = own[start:start + max_lines]
                    if len(own):
                        yield pa.RecordBatch.from_pydict({
                            "quality": [quality[chunk.first + i]], "features": [own.ravel().tolist()]})

    rows = (sample.mapInArrow(run, "quality bigint, features array<double>")
            .orderBy("quality", "features").collect())
    return fit_line_field([(np.array(r.features).reshape(-1, N_FEATURES), r.quality) for r in rows])


def judge_quality(documents: DataFrame, field: LineField,
                  min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """``documents`` plus the five statistics, ``content_share``, ``base_failed`` and ``kept``.

    Base rules fail a document with fewer than 50 words or with more than half
    of its words in repeated three-word windows. NULL and empty texts have no
    words and fail. Columns of ``documents`` with a result's name are replaced.
    """
    ship_package(documents.sparkSession)
    made = {**dict.fromkeys(STATISTICS, "bigint"), "content_share": "double",
            "base_failed": "boolean", "kept": "boolean"}
    kept = documents.drop(*made)
    schema = kept.withColumns({c: F.lit(None).cast(t) for c, t in made.items()}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                found, lines = measure(chunk)
                content = field.content_lines(lines)
                good = np.bincount(lines.text[content], lines.words[content], len(chunk.start))
                share = good / np.maximum(1, found["n_words"])
                failed = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
                results = [*(found[c].astype(np.int64) for c in STATISTICS), share, failed,
                           ~failed & (share >= min_content_share)]
                rows = batch.slice(chunk.first, chunk.last - chunk.first)
                yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, results)], names=schema.names)

    return kept.mapInArrow(run, schema)
