"""Exact global ranks without moving every row to one partition.

``rank()`` over an unpartitioned window sorts all rows in a single task.
Here rows are first counted per distinct value (a partial aggregate), the
distinct values are cut into a few value ranges by approximate quantiles,
each range takes a running sum of its own counts, and the ranges' totals (a
handful of numbers) give each range its offset. Rank = 1 + rows strictly
before the value, which equals SQL ``RANK()``.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed


def rank_by(df: DataFrame, value: str, out: str, descending: bool = False,
            ranges: int | None = None, values_per_range: int = 100_000) -> DataFrame:
    """``df`` plus ``out`` = 1 + number of rows with a strictly smaller value
    (strictly larger when ``descending``). Rows with a NULL value get NULL.

    ``ranges`` defaults to enough value ranges for about ``values_per_range``
    distinct values each (at least 8), so each range's running sum stays one
    modest task however many distinct values there are.
    """
    # The per-value counts are read three times, so they are checkpointed once.
    counts = checkpointed(df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("_v"))
                          .agg(F.count(F.lit(1)).alias("_n"))
                          .withColumn("_k", (-F.col("_v")) if descending else F.col("_v")))
    if ranges is None:
        ranges = max(8, counts.count() // values_per_range + 1)
    bounds = sorted(set(counts.approxQuantile("_k", [i / ranges for i in range(1, ranges)], 0.001)))
    # Finds each value's range by binary search.
    ranged = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="_d", outputCol="_r") if bounds else None
    bucketed = counts.withColumn("_d", F.col("_k").cast("double"))
    bucketed = ranged.transform(bucketed) if ranged else bucketed.withColumn("_r", F.lit(0.0))
    bucketed = bucketed.withColumn("_b", F.col("_r").cast("int")).drop("_d", "_r")
    totals = dict(bucketed.groupBy("_b").agg(F.sum("_n").alias("t")).collect())
    sizes = [totals.get(i, 0) for i in range(len(bounds) + 1)]
    offsets = df.sparkSession.createDataFrame(
        list(enumerate([0, *accumulate(sizes)][:-1])), "_b int, _offset long")
    within = F.coalesce(F.sum("_n").over(
        Window.partitionBy("_b").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0).cast("long"))
    ranks = bucketed.join(F.broadcast(offsets), "_b").select("_v", (1 + F.col("_offset") + within).alias(out))
    return df.join(ranks, df[value].eqNullSafe(ranks["_v"]), "left").drop("_v")


def rank_within(df: DataFrame, group: str, value: str, out: str, descending: bool = False) -> DataFrame:
    """``df`` plus ``out``, the rank of ``value`` among the rows of its group, as :func:`rank_by` gives it.

    Rows are counted per distinct value first, so a group's task grows with its
    distinct values and not with its rows.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    before = F.sum("_n").over(Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(group, value, (1 + F.coalesce(before, F.lit(0))).alias(out))
    return df.join(ranks, [group, value], "left")
