"""Toxicity of documents: a convolutional text classifier.

A word's embedding is the sum of the embeddings of its hashed features, the
word itself and its first bytes, so that inflected forms share what is known of
their stem. Filters over one, two and three words run over the whole text, and
the highest response of each one counts, wherever it stands. So a single
insult in a long text is found, and a long text is no more toxic than a short one.

The classifier learns from every labelled document. The first embedding
dimension starts as the log odds of a feature, counted over two fifths of them.
Two fifths train everything: they are dealt into lots, each lot takes gradient steps
from the common model, and what the lots change is averaged, several times. The
last fifth calibrates a threshold per language; at scoring time the words of
the text tell the language.
"""

from __future__ import annotations

import copy
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, ship_package
from ..sources.sinks import VersionedTable
from .arrays import Chunk, mix, span_hash, text_chunks

# Bytes of text that one task trains on.
LOT_BYTES = 8 << 20
BUCKETS, DIMENSIONS = 1 << 16, 8
# Lengths in bytes of the word beginnings that are features, besides the whole word.
STEMS = (4, 6, 8)
FEATURES = 1 + len(STEMS)
WIDTHS, FILTERS = (1, 2, 3), 4
# Places, at most, of the bitmap that spares texts without a label the way to the join.
MARKS = 1 << 26
# Lots are averaged after so many passes over their texts.
ROUNDS, EPOCHS, BATCH, RATE = 2, 4, 128, 0.02
# Changes of weights and outputs are summed and counted in whole steps, so that their order does not matter.
WEIGHT_STEP, OUTPUT_STEP = 2.0 ** -24, 2.0 ** -8
# Examples that a language needs for its own threshold to weigh as much as the common one.
SHRINKAGE = 5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Text of every word, and its hashed features, one column each; A-Z count as lower case."""
    lowered = Chunk(chunk.first, chunk.last, _LOWER[chunk.data], chunk.start, chunk.end)
    start, end = lowered.words
    ends = [end, *(np.minimum(end, start + n) for n in STEMS)]
    ids = [(mix(span_hash(lowered.prefix, start, e)) % np.uint64(BUCKETS)).astype(np.int32) + i * BUCKETS
           for i, e in enumerate(ends)]
    return chunk.texts_of(start), np.stack(ids, axis=1)


@dataclass
class ToxicityModel:
    """Embeddings, filters per width, the output layer, and language scores and thresholds."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float
    languages: np.ndarray
    thresholds: np.ndarray
    sharpness: float = 1.0

    def weights(self) -> np.ndarray:
        """All that training changes, as rows of ``DIMENSIONS`` numbers, embeddings first."""
        dense = np.concatenate([*(w.ravel() for w in self.filters), self.output, [self.bias]])
        return np.concatenate([self.embeddings, np.pad(dense, (0, -len(dense) % DIMENSIONS)).reshape(-1, DIMENSIONS)])

    def set_weights(self, rows: np.ndarray) -> None:
        self.embeddings = rows[:len(self.embeddings)].astype(np.float32)
        dense, at = rows[len(self.embeddings):].ravel(), 0
        for w in (*self.filters, self.output):
            w[...] = dense[at:at + w.size].reshape(w.shape)
            at += w.size
        self.bias = float(dense[at])

    def _responses(self, text: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word vectors, laid out with gaps of zeros between texts, and each word's place among them."""
        gap = max(WIDTHS) - 1
        place = np.arange(len(text)) + gap * text
        rows = np.zeros((place[-1] + gap + 1 if len(place) else gap, DIMENSIONS), np.float32)
        rows[place] = self.embeddings[ids[:, 0]]
        for column in range(1, FEATURES):
            rows[place] += self.embeddings[ids[:, column]]
        return rows, place

    def pooled(self, text: np.ndarray, ids: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Highest response of every filter per text (0 at least), the response of each word, and word vectors."""
        rows, place = self._responses(text, ids)
        found = []
        for weights, width in zip(self.filters, WIDTHS):
            found.append(sum(rows[place + j] @ weights[j] for j in range(width)))
        response = np.concatenate(found, axis=1)
        top = np.zeros((n_texts, response.shape[1]), np.float32)
        heads = np.flatnonzero(np.diff(text, prepend=-1))
        if len(heads):
            top[text[heads]] = np.maximum(0, np.maximum.reduceat(response, heads))
        return top, response, (rows, place)

    def logits(self, text: np.ndarray, ids: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Uncalibrated output and index of the likeliest language of each text."""
        top, _, _ = self.pooled(text, ids, n_texts)
        votes = np.zeros((n_texts, self.languages.shape[1]))
        heads = np.flatnonzero(np.diff(text, prepend=-1))
        if len(heads):
            votes[text[heads]] = np.add.reduceat(self.languages[ids[:, 0]], heads)
        return top @ self.output + self.bias, votes.argmax(axis=1)

    def scores(self, text: np.ndarray, ids: np.ndarray, n_texts: int) -> np.ndarray:
        """Toxicity from 0 to 1; 0.5 is the threshold of the text's language."""
        logit, language = self.logits(text, ids, n_texts)
        return 1 / (1 + np.exp(-np.clip(self.sharpness * (logit - self.thresholds[language]), -30, 30)))


@dataclass
class Examples:
    """Words of labelled texts: text and features of each word, and label of each text."""

    text: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array, toxic: np.ndarray) -> "Examples":
        found = [(chunk.first, *word_features(chunk)) for chunk in text_chunks(texts)]
        return cls(np.concatenate([first + text for first, text, _ in found]),
                   np.concatenate([ids for _, _, ids in found]), toxic)

    def of(self, texts: np.ndarray) -> "Examples":
        """The given texts, numbered anew."""
        number = np.full(len(self.toxic), -1)
        number[texts] = np.arange(len(texts))
        own = np.flatnonzero(number[self.text] >= 0)
        own = own[np.argsort(number[self.text[own]], kind="stable")]
        return Examples(number[self.text[own]], self.ids[own], self.toxic[texts])


def _count_features(learning: DataFrame, languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """In how many texts of each label every feature occurs, and in how many of each language every word."""
    cut = FEATURES * BUCKETS * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(cut + BUCKETS * len(languages), np.int64)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy().astype(np.int64)
            language = np.array([languages.index(x) for x in batch.column("lang").to_pylist()], np.int64)
            for chunk in text_chunks(batch.column("text")):
                text, ids = word_features(chunk)
                pairs = np.unique(np.repeat(text, FEATURES).astype(np.int64) * (FEATURES * BUCKETS) + ids.ravel())
                text, feature = np.divmod(pairs, FEATURES * BUCKETS)
                np.add.at(seen, feature * 2 + toxic[chunk.first + text], 1)
                word = feature < BUCKETS
                np.add.at(seen, cut + feature[word] * len(languages) + language[chunk.first + text[word]], 1)
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], names=["place", "n"])

    rows = learning.select("text", "toxic", "lang").mapInArrow(run, "place long, n long") \
        .groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(cut + BUCKETS * len(languages), np.int64)
    seen[rows.column("place").to_numpy()] = rows.column("n").to_numpy()
    return seen[:cut].reshape(-1, 2), seen[cut:].reshape(BUCKETS, -1)


def _start(counts: np.ndarray, per_label: np.ndarray, spoken: np.ndarray, per_language: np.ndarray) -> ToxicityModel:
    """A model whose first dimension holds log odds, and which reads languages from common words."""
    rng = np.random.default_rng(1)
    clean, toxic = np.maximum(1, per_label)
    prior = toxic / (clean + toxic)
    odds = np.log((counts[:, 1] + 3 * prior) / (counts[:, 0] + 3 * (1 - prior)) * clean / toxic)
    embeddings = rng.normal(0, 0.05, (FEATURES * BUCKETS, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = odds / FEATURES
    filters = [rng.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
    for weights in filters:
        weights[:, 0, 0] = 1 / len(weights)
    languages = np.log((spoken + 0.1) / (np.maximum(1, per_language) + 0.2))
    return ToxicityModel(embeddings, filters, np.full(len(WIDTHS) * FILTERS, 0.5, np.float32), -1.0,
                         languages.astype(np.float32), np.zeros(len(per_language)))


def _train(model: ToxicityModel, examples: Examples) -> None:
    """Gradient steps on batches of texts; through the maximum, only the winning words learn."""
    rng = np.random.default_rng(2)
    dense = [*model.filters, model.output]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in dense]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(examples.toxic))
        for batch in (examples.of(order[i:i + BATCH]) for i in range(0, len(order), BATCH)):
            step += 1
            n = len(batch.toxic)
            top, response, (rows, place) = model.pooled(batch.text, batch.ids, n)
            error = (1 / (1 + np.exp(-(top @ model.output + model.bias))) - batch.toxic) / n
            slopes = [np.zeros_like(w) for w in dense]
            slopes[-1] = top.T @ error
            winner = (response == top[batch.text]) & (response > 0)
            word, column = np.nonzero(winner)
            # Of equal responses, the first word of the text learns.
            _, first = np.unique(batch.text[word] * response.shape[1] + column, return_index=True)
            word, column = word[first], column[first]
            push = error[batch.text[word]] * model.output[column]
            for k, (weights, width) in enumerate(zip(model.filters, WIDTHS)):
                own = np.flatnonzero(column // FILTERS == k)
                at, which, by = place[word[own]], column[own] % FILTERS, push[own, None]
                number = np.full(len(rows), -1)
                number[place] = np.arange(len(place))
                for j in range(width):
                    np.add.at(slopes[k][j].T, which, rows[at + j] * by)
                    real = np.flatnonzero(number[at + j] >= 0)
                    change = (weights[j][:, which[real]].T * by[real] * RATE * n / 4).astype(np.float32)
                    for ids in batch.ids[number[at[real] + j]].T:
                        np.subtract.at(model.embeddings, ids, change)
            model.bias -= RATE * error.sum() * 10
            for w, g, (m, v) in zip(dense, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)


def _train_in_lots(model: ToxicityModel, learning: DataFrame, n_lots: int) -> None:
    """One round: every lot trains a copy of the model, and each weight moves by the mean of its changes."""
    shared = learning.sparkSession.sparkContext.broadcast(model)

    def run(lot: pa.Table) -> pa.Table:
        # Sorted, so that the steps do not depend on how rows are laid out.
        lot = lot.sort_by([("draw", "ascending"), ("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        own = copy.deepcopy(shared.value)
        before = own.weights()
        texts = pa.concat_arrays(lot.column("text").chunks)
        _train(own, Examples.read(texts, lot.column("toxic").to_numpy().astype(np.int64)))
        change = np.rint((own.weights() - before) / WEIGHT_STEP).astype(np.int64)
        rows = np.flatnonzero(change.any(axis=1))
        return pa.table([pa.array(rows), *map(pa.array, change[rows].T)], names=["place", *names])

    names = [f"by_{i}" for i in range(DIMENSIONS)]
    lots = learning.withColumn("lot", F.pmod(F.xxhash64("doc_id", F.lit("lot")), F.lit(n_lots)))
    moved = (lots.repartition(2 * n_lots, "lot").groupBy("lot")
             .applyInArrow(run, "place long, " + ", ".join(f"{c} long" for c in names))
             .groupBy("place").agg(*[(F.sum(c) / F.count("*")).alias(c) for c in names]).toArrow())
    weights = model.weights().astype(np.float64)
    weights[moved.column("place").to_numpy()] += np.stack([moved.column(c).to_numpy() for c in names], 1) * WEIGHT_STEP
    model.set_weights(weights)


def _threshold(logit: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> float:
    """An output that separates both classes with the fewest errors; ``n`` texts have each output and label.

    Of the range of such outputs it takes the lower third: clean examples
    abound, so their end of it is known better.
    """
    logit, place = np.unique(logit, return_inverse=True)
    clean, toxic = (np.bincount(place, n * (toxic == k), len(logit)) for k in (0, 1))
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([[0], np.cumsum(clean[::-1])])[::-1]
    edges = np.concatenate([logit[:1] - 1, logit, logit[-1:] + 1])
    best = np.flatnonzero(errors == errors.min())
    return float(2 * edges[best[0]] + edges[best[-1] + 1]) / 3


def _calibrate(model: ToxicityModel, aside: DataFrame) -> None:
    """Set the threshold of every language by the outputs of all texts that are set aside."""
    shared = aside.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                logit, guess = shared.value.logits(*word_features(chunk), len(chunk.start))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(guess.astype(np.int64)), pa.array(np.rint(logit / OUTPUT_STEP).astype(np.int64)),
                     batch.column("toxic").slice(chunk.first, chunk.last - chunk.first)], names=["guess", "steps", "toxic"])

    rows = aside.select("text", "toxic").mapInArrow(run, "guess long, steps long, toxic long") \
        .groupBy("guess", "steps", "toxic").count().toArrow()
    guess, steps, toxic, n = (column.to_numpy() for column in rows.columns)
    common = _threshold(steps * OUTPUT_STEP, toxic, n)
    model.thresholds[:] = common
    for k in range(len(model.thresholds)):
        own = guess == k
        few = min(np.bincount(toxic[own], n[own], 2))
        if few:
            weight = few / (few + SHRINKAGE)
            model.thresholds[k] = (weight * _threshold(steps[own] * OUTPUT_STEP, toxic[own], n[own])
                                   + (1 - weight) * common)


def _labelled(documents: DataFrame, rated: DataFrame) -> DataFrame:
    """``documents`` with their label; a bitmap of hashed ids first drops most texts without one."""
    rated = rated.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
    places = min(MARKS, max(64, 16 * rated.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(places))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    marks = (rated.select(word.alias("word"), F.expr("1L").alias("one"), bit.alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(one, bit))").alias("marks")))
    near = documents.withColumns({"word": word, "bit": bit}).join(F.broadcast(marks), "word")
    # Merged, since labels grow with the documents.
    return near.where("getbit(marks, bit) = 1").select(*documents.columns).join(rated.hint("merge"), "doc_id")


def learn_toxicity(documents: DataFrame, labels: DataFrame, lot_bytes: int = LOT_BYTES) -> ToxicityModel:
    """Fit on the whole texts of all labelled documents.

    ``labels`` has doc_id and toxic (0 or 1). ``lang`` only teaches which words
    tell a language. Tasks train on about ``lot_bytes`` of text each. Without
    examples of both labels, everything scores as the lone label does.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rated = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("long"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("words")), F.lit(1 << 30))
    # Written once, since every step of the fit reads the texts again.
    table = VersionedTable(spark, f"{ensure_checkpoint_dir(spark)}/labelled-{uuid.uuid4().hex}")
    texts = documents.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    table.replace(_labelled(texts, rated).withColumn("draw", draw))
    part = F.element_at(F.array(*map(F.lit, (0, 1, 0, 1, 2))), (F.col("draw") % 5 + 1).cast("int"))
    learning = table.read().withColumn("part", part)
    sizes = learning.groupBy("part", "toxic", "lang").agg(
        F.count("*").alias("n"), F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("bytes")).collect()
    languages = sorted({r.lang for r in sizes}) or [""]

    def of_part(k: int) -> tuple[DataFrame, list]:
        """Part ``k``, or everything where that part lacks a label."""
        own = [r for r in sizes if r.part == k]
        return (learning.where(F.col("part") == k), own) if len({r.toxic for r in own}) == 2 else (learning, sizes)

    if len({r.toxic for r in sizes}) < 2:
        model = _start(np.zeros((FEATURES * BUCKETS, 2)), np.zeros(2),
                       np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)))
        model.output[:] = 0
        model.thresholds[:] = -2 if sizes and sizes[0].toxic else 2
        model.bias = 0.0
        return model
    counted, own = of_part(0)
    counts, spoken = _count_features(counted, languages)
    model = _start(counts, np.array([sum(r.n for r in own if r.toxic == k) for k in (0, 1)]),
                   spoken, np.array([sum(r.n for r in own if r.lang == k) for k in languages]))
    n_lots = math.ceil(sum(r.bytes for r in sizes if r.part == 1) / lot_bytes)
    for _ in range(ROUNDS if n_lots else 0):
        _train_in_lots(model, learning.where("part = 1").select("doc_id", "text", "toxic", "draw"), n_lots)
    _calibrate(model, of_part(2)[0])
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` plus ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    Only the text decides. NULL, empty and blank texts score like any text
    without a telling word. Columns of these names are replaced.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("score", "predicted")
    schema = kept.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                score = shared.value.scores(*word_features(chunk), len(chunk.start)).astype(np.float64)
                rows = batch.slice(chunk.first, chunk.last - chunk.first)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=schema.names)

    return kept.mapInArrow(run, schema)
