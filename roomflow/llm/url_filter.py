"""URL rules answered by a cascade of Bloom filters.

A rule allows or blocks a host with its subdomains, from a path on. Every key
under which a URL of the corpus could be listed (host suffix and path prefix)
forms the universe. The first filter encodes the listed keys, the next one
the unlisted keys of the universe that the first lets through, the next the
listed keys that the second lets through, and so on until nothing is let
through wrongly. For keys of that universe the cascade then answers exactly,
without a join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .arrays import mix


@dataclass(frozen=True)
class Rule:
    """``verdict`` ('allow' or 'block') for ``host``, its subdomains and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


class BloomFilter:
    """Bit set over keys given as two 64-bit hashes; filters with another ``salt`` err on other keys."""

    def __init__(self, hashes: np.ndarray, error: float, salt: int = 0):
        self.salt = np.uint64(salt)
        self.probes = max(1, round(-np.log2(error)))
        self.size = np.uint64(max(64, int(len(hashes) * self.probes / np.log(2)) + 1))
        bits = np.zeros(int(self.size), bool)
        for places in self._places(hashes):
            bits[places] = True
        self.bits = np.packbits(bits)

    def _places(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        first, step = mix(hashes[:, 0] + self.salt), mix(hashes[:, 1] + self.salt)
        for i in range(self.probes):
            yield ((first + np.uint64(i) * step) % self.size).astype(np.int64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for places in self._places(hashes):
            found &= (self.bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)
        return found


def in_cascade(levels: Sequence[BloomFilter], hashes: np.ndarray) -> np.ndarray:
    """Whether each key is listed: keys leave the cascade at the first filter that lacks them."""
    listed = np.zeros(len(hashes), bool)
    left = np.arange(len(hashes))
    for level, bloom in enumerate(levels):
        left = left[bloom.has(hashes[left])]
        listed[left] = level % 2 == 0
    return listed


def _key_hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key), F.xxhash64(F.lit("second"), key)]


def _as_hashes(first, second) -> np.ndarray:
    return np.stack([np.asarray(first, np.int64), np.asarray(second, np.int64)], 1).view(np.uint64)


def build_cascade(listed: np.ndarray, universe: DataFrame) -> list[BloomFilter]:
    """Filters that separate ``listed`` keys from all others of ``universe`` (key, a, b).

    The first filter's error is set so that about as many unlisted keys pass
    it as there are listed ones. So the driver, which holds the listed keys
    anyway, gets about as many again, however large the universe is.
    """
    n = universe.count()
    levels = [BloomFilter(listed, min(0.5, max(1, len(listed)) / max(2, n)))]
    first = levels[0]

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(first.has(_as_hashes(batch.column("a"), batch.column("b")))))

    through = universe.select("a", "b").mapInArrow(passing, "a bigint, b bigint").toArrow()
    passed = _as_hashes(through.column("a"), through.column("b"))
    known = set(map(tuple, listed.tolist()))
    wrong = np.array([h for h in passed.tolist() if tuple(h) not in known], np.uint64).reshape(-1, 2)
    inside, outside = listed, wrong
    while len(outside):
        levels.append(BloomFilter(outside, 0.5, salt=len(levels)))
        inside, outside = outside, inside[levels[-1].has(inside)]
    return levels


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both '' if it is NULL or lacks '://'."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)


def _candidates(host: Column, path: Column, host_labels: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """Every key under which a URL could be listed, longest first; rules have these label counts and path lengths."""
    labels = F.split(host, r"\.", -1)
    suffixes = F.filter(F.array(*[F.when(F.size(labels) >= n, F.array_join(F.slice(labels, -n, n), "."))
                                  for n in host_labels]), lambda s: s.isNotNull())
    prefixes = F.filter(F.array(*[F.when(F.char_length(path) >= n, F.substring(path, 1, n))
                                  for n in path_lengths]), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    by_length = F.transform(keys, lambda k: F.struct((-F.char_length(k)).alias("n"), k.alias("key")))
    return F.transform(F.array_sort(by_length), lambda x: x["key"])


def filter_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict`` for every row's ``url``.

    The rule with the longest text that fits decides; of two rules for one
    host and path the later counts. URLs that no rule lists get ``otherwise``,
    also those that are NULL or have no '://'. Columns of those names are
    replaced.
    """
    spark = pages.sparkSession
    ship_package(spark)
    kept = pages.drop("host", "path", "rule", "verdict")
    host, path = url_parts(F.col("url"))
    parted = kept.withColumns({"host": host, "path": path})
    if not rules:
        return parted.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    verdicts = {r.host + r.path: r.verdict for r in rules}
    lengths = sorted({len(r.path) for r in rules})
    host_labels = sorted({r.host.count(".") + 1 for r in rules})
    keyed = parted.withColumn("_keys", _candidates(F.col("host"), F.col("path"), host_labels, lengths))
    universe = keyed.select(F.explode("_keys").alias("key")).distinct().select(
        "key", *[h.alias(n) for h, n in zip(_key_hashes(F.col("key")), "ab")])
    names = spark.createDataFrame([(k,) for k in verdicts], "key string").select(
        *[h.alias(n) for h, n in zip(_key_hashes(F.col("key")), "ab")]).toArrow()
    levels = build_cascade(_as_hashes(names.column("a"), names.column("b")), universe)
    hashed = keyed.withColumns({"_a": F.transform("_keys", lambda k: _key_hashes(k)[0]),
                                "_b": F.transform("_keys", lambda k: _key_hashes(k)[1])})
    schema = parted.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")}).schema
    width = len(parted.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("_keys")
            row = np.repeat(np.arange(len(batch)), pc.list_value_length(keys).to_numpy())
            hit = np.flatnonzero(in_cascade(levels, _as_hashes(batch.column("_a").flatten(),
                                                               batch.column("_b").flatten())))
            found, longest = np.unique(row[hit], return_index=True)
            rule: list[str | None] = [None] * len(batch)
            for i, key in zip(found.tolist(), keys.flatten().take(pa.array(hit[longest])).to_pylist()):
                rule[i] = key
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:width], pa.array(rule, pa.string()),
                 pa.array([verdicts[r] if r else otherwise for r in rule], pa.string())], names=schema.names)

    return hashed.mapInArrow(run, schema)
