"""Hard negatives for contrastive training: near misses from other classes.

Scores are exact integer inner products. Anchors that point in like directions
form a cluster and share one list of candidates per block of rows, sorted once
by an upper bound: no angle between a member and a candidate is smaller than
the candidate's angle to the cluster's centre less the cluster's width. Each
member walks the list only until the bound proves that nothing better follows,
so results are exact however wide the clusters are.

All anchors meet all rows in blocks. A first walk finds each anchor's nearest
rows of its own label, its positives; a second one finds, per positive, the
best rows of other labels whose scores lie in a band below the positive's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed, ship_package

SCALE = 256
# Beyond this, products of long vectors no longer fit the order keys below.
MAX_COMPONENT = 1 << 18
BLOCK_ROWS, BLOCK_ANCHORS = 1 << 14, 1 << 12
# Anchors from which cluster centres are drawn; each cluster has about CLUSTER_ANCHORS members.
MOST_CLUSTERS, CLUSTER_ANCHORS = 256, 64
WALK_STEP = 1024
_NOTHING = np.iinfo(np.int64).min


def quantised(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(id, label, v) of usable rows; ``v`` holds floor(256 x) of every component as 32-bit integers.

    Rows with a NULL label, key or vector, or with a component that is NULL,
    not finite or beyond +-1,024 take no part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("v")
            sizes = pc.list_value_length(lists).to_numpy()
            flat = lists.flatten()
            values = np.floor(SCALE * pc.fill_null(flat.cast(pa.float64()), np.nan).to_numpy())
            bad = ~(np.abs(values) <= MAX_COMPONENT)
            owner = np.repeat(np.arange(len(batch)), sizes)
            good = np.bincount(owner[bad], minlength=len(batch)) == 0
            data = np.where(bad, 0, values).astype("<i4").tobytes()
            ends = 4 * np.cumsum(sizes)
            cut = [data[b - 4 * n:b] for b, n in zip(ends.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(cut, pa.binary())],
                names=["id", "label", "v"]).filter(pa.array(good))

    ship_package(vectors.sparkSession)
    usable = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                            F.col(vector).alias("v")).dropna()
    return usable.mapInArrow(run, "id long, label long, v binary")


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, in which their inner products are exact; short ones end in zeros."""
    return np.frombuffer(b"".join([v.ljust(4 * width, b"\0") for v in column.to_pylist()]),
                         "<i4").reshape(-1, width).astype(np.float64)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _angles(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_unit(rows) @ centre, -1, 1))


def _best_in_bands(anchors: np.ndarray, rows: np.ndarray, fits: Callable[[np.ndarray, np.ndarray], np.ndarray],
                   low: np.ndarray, high: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """The ``n`` best rows of each anchor and band [low, high] of scores: (anchor, band, row, score).

    ``rows`` are in order of their ids, which settles ties. ``fits(a, r)``
    says which rows may serve which anchors.
    """
    count = len(rows)
    centre = _unit(_unit(anchors).mean(axis=0, keepdims=True))[0]
    width = _angles(anchors, centre).max()
    reach = np.linalg.norm(rows, axis=1) * np.cos(np.maximum(0, _angles(rows, centre) - width - 1e-6))
    order = np.argsort(-reach, kind="stable")
    # Rounding must never make a bound too low.
    length = np.linalg.norm(anchors, axis=1)
    top = np.full((*low.shape, n), _NOTHING)
    active = np.arange(len(anchors))
    for start in range(0, count, WALK_STEP):
        # A key orders by score, then by the smaller id; the n-th best so far is what a row must beat.
        bound = length[active] * reach[order[start]]
        bound += np.abs(bound) * 1e-9 + 1
        worst = top[active].min(axis=2)
        better = (bound[:, None] >= low[active]) & (bound[:, None] >= worst // count)
        active = active[better.any(axis=1)]
        if not len(active):
            break
        some = order[start:start + WALK_STEP]
        score = (anchors[active] @ rows[some].T).astype(np.int64)
        keys = np.where(fits(active, some), score * count + (count - 1 - some), _NOTHING)
        for band in range(low.shape[1]):
            inside = (score >= low[active, band, None]) & (score <= high[active, band, None])
            both = np.concatenate([top[active, band], np.where(inside, keys, _NOTHING)], axis=1)
            top[active, band] = np.partition(both, -n, axis=1)[:, -n:]
    anchor, band, place = np.nonzero(top != _NOTHING)
    key = top[anchor, band, place]
    return anchor, band, count - 1 - key % count, key // count


def _walk(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, centres: np.ndarray,
          n: int, same_label: bool) -> DataFrame:
    """Per anchor and band the ``n`` best rows of each block: (anchor, band, row, score).

    ``anchors`` has (id, label, v, low, high), the last two with one entry per band.
    """
    row_blocks, anchor_blocks = -(-n_rows // BLOCK_ROWS), -(-n_anchors // BLOCK_ANCHORS)
    own = lambda name, n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)
    every = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = anchors.select("*", own("anchor_block", anchor_blocks), every("row_block", row_blocks))
    right = rows.select("*", own("row_block", row_blocks), every("anchor_block", anchor_blocks))

    def run(some: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(some) and len(block):
            block = block.sort_by("id")
            width = max(centres.shape[1], *(pc.max(pc.binary_length(t.column("v"))).as_py() // 4 for t in (some, block)))
            a, r = _matrix(some.column("v"), width), _matrix(block.column("v"), width)
            bands = [np.array(some.column(c).to_pylist(), np.int64).reshape(len(a), -1) for c in ("low", "high")]
            a_id, r_id, a_label, r_label = (t.column(c).to_numpy() for c in ("id", "label") for t in (some, block))
            wide = np.pad(centres, ((0, 0), (0, width - centres.shape[1])))
            cluster = (_unit(a) @ wide.T).argmax(axis=1)
            for k in np.unique(cluster):
                own = np.flatnonzero(cluster == k)

                def fits(i: np.ndarray, j: np.ndarray) -> np.ndarray:
                    same = a_label[own[i], None] == r_label[j]
                    return same & (a_id[own[i], None] != r_id[j]) if same_label else ~same

                anchor, band, row, score = _best_in_bands(a[own], r, fits, *(b[own] for b in bands), n)
                found.append((a_id[own[anchor]], band, r_id[row], score))
        columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor", "band", "row", "score"), columns)))

    key = ["anchor_block", "row_block"]
    # Both sides derive from one table; new names tell their columns apart.
    left, right = left.toDF(*left.columns), right.toDF(*right.columns)
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(
        run, "anchor long, band long, row long, score long")


def _first(rows: DataFrame, n: int, *group: str) -> DataFrame:
    """The ``n`` best rows of each group with their ``rank`` from 1; ties go to the smaller id."""
    order = Window.partitionBy(*group).orderBy(F.col("score").desc(), "row")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        band: tuple[int, int] = (30, 90), key: str = "vec_id", vector: str = "embedding",
                        label: str = "label") -> DataFrame:
    """For each anchor and positive, the best negatives: anchor_id, positive_id, rank, negative_id and both scores.

    ``is_anchor`` selects anchors by columns ``id`` and ``label``. An anchor's
    positives are its ``positives`` best other rows of the same label. A
    negative has another label and a score of ``band`` percent of the
    positive's. Higher scores come first, ties by smaller id. Rows that share
    an id are candidates of their own, but never positives of each other. See
    :func:`quantised` for rows that take no part. Without anchors, or rows of
    other labels, there is no result.
    """
    rows = checkpointed(quantised(vectors, key, vector, label))
    anchors = rows.where(is_anchor)
    n_rows, n_anchors = rows.count(), anchors.count()
    spread = anchors.orderBy(F.xxhash64("id"), "id").select("v").limit(
        min(MOST_CLUSTERS, 1 + n_anchors // CLUSTER_ANCHORS)).toArrow().column("v")
    width = max([len(v) // 4 for v in spread.to_pylist()], default=1)
    centres = _unit(_matrix(spread, width)) if len(spread) else np.zeros((1, width))
    sizes = max(1, n_rows), max(1, n_anchors), centres

    limits = [F.array(F.lit(v).cast("long")).alias(c) for c, v in (("low", -2 ** 60), ("high", 2 ** 60))]
    near = _first(_walk(rows, anchors.select("*", *limits), *sizes, positives, True), positives, "anchor")
    score = F.col("score")
    # The band's ends, rounded inwards: 30 p <= 100 n <= 90 p.
    ends = F.struct("rank", F.col("row").alias("positive_id"), score.alias("positive_score"),
                    (-F.floor(-score * band[0] / 100)).alias("low"), F.floor(score * band[1] / 100).alias("high"))
    known = checkpointed(near.groupBy("anchor").agg(F.sort_array(F.collect_list(ends)).alias("near")))
    # Anchors with fewer positives get bands that nothing fits.
    padded = F.concat("near", F.array_repeat(F.struct(
        F.lit(0).alias("rank"), F.lit(0).cast("long").alias("positive_id"), F.lit(0).cast("long").alias("positive_score"),
        F.lit(1).cast("long").alias("low"), F.lit(0).cast("long").alias("high")), F.lit(positives) - F.size("near")))
    banded = (anchors.join(known.select(F.col("anchor").alias("id"), padded.alias("near")), "id")
              .select("id", "label", "v", "near.low", "near.high"))
    found = _first(_walk(rows, banded, *sizes, negatives, False), negatives, "anchor", "band")
    positive = F.col("near")[F.col("band").cast("int")]
    return found.join(known, "anchor").select(
        F.col("anchor").alias("anchor_id"), positive["positive_id"].alias("positive_id"), "rank",
        F.col("row").alias("negative_id"), positive["positive_score"].alias("positive_score"),
        score.alias("negative_score"))
