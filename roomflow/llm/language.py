"""Language identification by interpolated Kneser-Ney character models.

One model per language gives every letter, and every gap between words, a
probability after the three characters before it. The n-grams of all
languages share sorted arrays of hashes, so one binary search per character
serves every language. A text gets the language whose model has the lowest
cross-entropy per character.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

ORDER = 4
DISCOUNT = 0.75
SAMPLE_PER_LANGUAGE = 2000
CHUNK_CHARS = 1 << 20
UNKNOWN = "und"


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text of each gram, grams): the code points of ``ORDER`` characters in one number.

    Letters are lower-cased and every run of other characters is one gap. A
    gram packs 16 bits per character with the latest one lowest, so the grams
    of lower order are its low bits. Letters beyond 16 bits are folded.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    keep = letter | np.concatenate([[False], letter[:-1]])
    ends = np.cumsum([len(t) + 1 for t in lowered])
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[keep]
    codes = np.where(letter, (codes % 0xFFFF) + 1, 0)[keep].astype(np.uint64)
    start = np.flatnonzero(np.diff(text, prepend=-1))
    place = np.arange(len(text)) - np.repeat(start, np.diff(start, append=len(text)))
    grams = codes.copy()
    for back in range(1, ORDER):
        earlier = np.concatenate([np.zeros(back, np.uint64), codes[:-back]])[:len(codes)]
        grams |= np.where(place >= back, earlier, np.uint64(0)) << np.uint64(16 * back)
    return text, grams


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key in sorted ``keys`` and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """Per order, the sorted grams with their probability under each language, and the weight of each history."""

    languages: list[str]
    grams: list[np.ndarray]
    chances: list[np.ndarray]
    histories: list[np.ndarray]
    backoffs: list[np.ndarray]
    sharpness: float = 1.0
    limits: np.ndarray | None = None

    def chance(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of each gram's last character, one column per language."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), 1e-5)
        if order < ORDER:
            grams = grams & np.uint64((1 << 16 * order) - 1)
        at, seen = _find(self.grams[order - 1], grams)
        out = self.chances[order - 1][at] if len(self.grams[order - 1]) else np.zeros((len(grams), len(self.languages)))
        if not seen.all():
            new = grams[~seen]
            lower = self.chance(new, order - 1)
            at, known = _find(self.histories[order - 1], new >> np.uint64(16))
            out[~seen] = np.where(known[:, None], self.backoffs[order - 1][at], 1) * lower
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and the number of characters."""
        text, grams = _grams(texts)
        start = np.searchsorted(text, np.arange(len(texts) + 1))
        count = np.diff(start)
        logs = np.log(self.chance(grams))
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(logs, axis=0)])
        return -(sums[start[1:]] - sums[start[:-1]]) / np.maximum(1, count)[:, None], count

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and acceptance of each text."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        entropy, count = self.entropies(texts)
        best = entropy.argmin(1)
        lowest = entropy.min(1)
        score = np.where(count > 0, 1 / np.exp(-self.sharpness * (entropy - lowest[:, None])).sum(1), 0)
        accepted = (count > 0) & (lowest <= self.limits[best])
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, count)], score, accepted


def _smoothed(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Models from each language's full-order (grams, counts)."""
    names = sorted(counts)
    models = LanguageModels(names, [], [], [], [])
    per_order: list[dict] = []
    own = counts
    for order in range(ORDER, 0, -1):
        per_order.insert(0, own)
        # A lower order counts in how many different contexts a gram occurs.
        mask = np.uint64((1 << 16 * (order - 1)) - 1)
        own = {name: np.unique(grams & mask, return_counts=True) for name, (grams, _) in own.items()}
    for order, own in enumerate(per_order, 1):
        grams = np.unique(np.concatenate([g for g, _ in own.values()]))
        histories = np.unique(grams >> np.uint64(16))
        lower = models.chance(grams, order - 1)
        chance = np.empty((len(grams), len(names)))
        backoff = np.ones((len(histories), len(names)))
        in_history = np.searchsorted(histories, grams >> np.uint64(16))
        for column, name in enumerate(names):
            count = np.zeros(len(grams))
            count[np.searchsorted(grams, own[name][0])] = own[name][1]
            total = np.bincount(in_history, count, len(histories))
            kinds = np.bincount(in_history, count > 0, len(histories))
            has = total > 0
            backoff[has, column] = DISCOUNT * kinds[has] / total[has]
            direct = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[in_history]
            chance[:, column] = direct + backoff[in_history, column] * lower[:, column]
        models.grams.append(grams)
        models.chances.append(chance)
        models.histories.append(histories)
        models.backoffs.append(backoff)
    return models


def _text_chunks(texts: list[str | None]) -> Iterator[list[str]]:
    out, size = [], 0
    for text in texts:
        out.append(text or "")
        size += len(out[-1])
        if size >= CHUNK_CHARS:
            yield out
            out, size = [], 0
    if out:
        yield out


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModels:
    """Models from the text and non-null lang of about ``per_language`` documents of each language, drawn by id.

    Of these, one in ten is set aside to calibrate: the score's sharpness is
    the one under which the true languages are likeliest, and a language
    accepts texts up to the cross-entropy that 99.5% of its own stay below.
    Gram counts are summed by Spark; only they and the set-aside texts'
    cross-entropies, both bounded by the sample, reach the driver.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    usable = labelled.where("lang is not null and doc_id is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    # A share of each language by the hash of ids, so that no task gathers candidates.
    drawn = functools.reduce(Column.__or__, [(F.col("lang") == name) & (share < per_language / n)
                                             for name, n in sizes.items()], F.lit(False))
    sample = usable.where(drawn & F.col("text").isNotNull()).withColumn(
        "aside", F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(10)) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist())
            texts = np.array(batch.column("text").to_pylist(), object)
            for lang in np.unique(langs).tolist():
                for some in _text_chunks(texts[langs == lang].tolist()):
                    grams, n = np.unique(_grams(some)[1], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(n), "gram": grams.view(np.int64), "n": n})

    rows = (sample.where("not aside").mapInArrow(count, "lang string, gram bigint, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    langs = rows.column("lang").to_numpy(zero_copy_only=False)
    grams = rows.column("gram").to_numpy().view(np.uint64)
    counts = {}
    for name in set(langs):
        own = langs == name
        order = np.argsort(grams[own])
        counts[name] = (grams[own][order], rows.column("n").to_numpy()[own][order])
    if not counts:
        return LanguageModels([], [], [], [], [])
    models = _smoothed(counts)

    shared = spark.sparkContext.broadcast(models)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            for some in _text_chunks(texts):
                entropy, n = shared.value.entropies(some)
                own, langs = langs[:len(some)], langs[len(some):]
                yield pa.RecordBatch.from_pydict({"lang": own, "n": n, "entropy": entropy.tolist()})

    found = [r for r in sample.where("aside").mapInArrow(test, "lang string, n bigint, entropy array<double>")
             .collect() if r.n and r.lang in models.languages]
    models.limits = np.full(len(models.languages), np.inf)
    if found:
        entropy = np.array([r.entropy for r in found])
        truth = np.array([models.languages.index(r.lang) for r in found])
        true = entropy[np.arange(len(truth)), truth]
        fit = [np.log(np.exp(-s * (entropy - true[:, None])).sum(1)).mean() for s in range(1, 65)]
        models.sharpness = float(np.argmin(fit) + 1)
        for k in set(truth.tolist()):
            models.limits[k] = np.quantile(true[truth == k], 0.995)
    return models


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """``documents`` plus ``lang_pred``, ``score`` and ``accepted``.

    Only the text decides. Texts without a letter, and NULL, are 'und' with
    score 0. ``accepted`` is false where even the best language fits badly.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(models)
    kept = documents.drop("lang_pred", "score", "accepted")
    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "accepted": F.lit(True)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for some in _text_chunks(batch.column("text").to_pylist()):
                rows = batch.slice(done, len(some))
                done += len(some)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *map(pa.array, shared.value.predict(some))], names=schema.names)

    return kept.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside from all learning: a fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))
