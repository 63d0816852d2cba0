"""Mix the sources of a corpus to target weights by repeating documents.

A source's target is its weighted share of all words, limited to
``max_repeats`` times its own words; what a limited source leaves is shared
among the others by weight. A document is then repeated floor(rate) times,
rate being target over source words, plus once more with a probability equal
to the fraction, decided by a hash of the document. Of ``DRAWS`` hash seeds
each source uses the one whose sample comes nearest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .words import word_count

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
DRAWS = 16


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _drawn(key: Column, seed: Column | int, fraction: Column) -> Column:
    """Whether the document's hash under ``seed`` falls into ``fraction`` of all hashes."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    uniform = F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(2 ** 53))
    return uniform < fraction


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from (source, source_size), one row per source.

    Weights repeat over the sources in code-point order, NULL last. With
    sources ordered by limit over weight, the common level of the unlimited
    ones is the largest of (words not yet given) / (weight not yet served).
    The window runs over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                            (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limited = (sizes.withColumn("weight", weighted)
               .withColumn("limit", F.col("source_size") * float(max_repeats)))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
    levelled = limited.withColumn("level", left / F.sum("weight").over(onwards))
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"))


def repeat_rates(documents: DataFrame, weights: Sequence[int] = WEIGHTS,
                 max_repeats: int = MAX_REPEATS) -> tuple[DataFrame, DataFrame]:
    """(documents' sizes, one row per source with its target, rate and hash seed).

    The sizes are checkpointed, so the texts are read once.
    """
    sized = checkpointed(documents.select(
        "doc_id", "source", _document_key().alias("key"), word_count(F.col("text")).alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, max_repeats)
    rates = targets.withColumn("rate", F.coalesce(
        F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0)))
    fraction = F.col("rate") - F.floor("rate")
    sums = [F.sum(F.when(_drawn(F.col("key"), k, fraction), F.col("size")).otherwise(0)).alias(f"_{k}")
            for k in range(DRAWS)]
    missed = [F.struct(F.abs(F.col(f"_{k}") - fraction * F.col("source_size")).alias("by"),
                       F.lit(k).alias("seed")) for k in range(DRAWS)]
    named = rates.withColumnRenamed("source", "_name")
    same = F.col("source").eqNullSafe(F.col("_name"))
    seeds = (sized.join(named, same).groupBy("_name", "source_size", "target", "rate").agg(*sums)
             .withColumn("seed", F.array_min(F.array(*missed))["seed"])
             .select(F.col("_name"), "source_size", "target", "rate", "seed"))
    return sized, checkpointed(seeds)


def _copies(key: Column) -> Column:
    whole = F.floor("rate")
    extra = _drawn(key, F.col("seed"), F.col("rate") - whole)
    return whole + extra.cast("long")


def mix_plan(documents: DataFrame, weights: Sequence[int] = WEIGHTS,
             max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken (words the mix takes).

    NULL text has size 0, NULL source is a source of its own; equal rows draw alike.
    """
    sized, sources = repeat_rates(documents, weights, max_repeats)
    return (sized.join(sources, F.col("source").eqNullSafe(F.col("_name")))
            .select("doc_id", "size", "source_size", "target",
                    (_copies(F.col("key")) * F.col("size")).alias("taken")))


def mix_sources(documents: DataFrame, weights: Sequence[int] = WEIGHTS,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents of the mix, each row repeated as often as the mix takes it."""
    _, sources = repeat_rates(documents, weights, max_repeats)
    named = sources.select(F.struct("*").alias("_mix"))
    joined = (documents.join(named, F.col("source").eqNullSafe(F.col("_mix._name")))
              .withColumn("_key", _document_key()))
    whole = F.floor("_mix.rate")
    copies = whole + _drawn(F.col("_key"), F.col("_mix.seed"), F.col("_mix.rate") - whole).cast("long")
    return (joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
            .select(*documents.columns))
