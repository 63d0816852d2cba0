"""Hard negatives against a search over all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from roomflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, is_anchor, positives=5, negatives=10):
    usable = [(i, [math.floor(256 * x) for x in v], y) for i, v, y in rows
              if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, v, y in usable:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, w, z in usable)
        near = [(j, -s) for s, j, z in scored if z == y and j != i][:positives]
        for p, ps in near:
            fit = [(j, -s) for s, j, z in scored if z != y and 30 * ps <= -100 * s <= 90 * ps][:negatives]
            out |= {(i, p, k, j, ps, s) for k, (j, s) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("spread, blocks", [(0.05, (64, 4)), (1.0, (64, 4)), (0.3, (1 << 14, 1 << 12))])
def test_equal_to_a_search_over_all_pairs(spark, monkeypatch, spread, blocks):
    """Tight clusters, no clusters, and one or many blocks; with ties, copies and unusable rows."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", blocks[1])
    monkeypatch.setattr(hard_negatives, "WALK_STEP", 16)
    monkeypatch.setattr(hard_negatives, "CLUSTER_ANCHORS", 3)
    rng = random.Random(5)
    middles = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = [(i, [round((m + rng.gauss(0, spread)) * 16) / 16 for m in rng.choice(middles)], rng.randrange(3))
            for i in range(300)]
    rows += [(300 + i, rows[20][1], i % 2) for i in range(40)]
    rows += [(400, None, 1), (401, [1.0, None], 1), (402, [math.nan] * 8, 0), (403, [math.inf] * 8, 0),
             (404, rows[0][1], None), (405, [0.0] * 8, 0), (410, [0.0] * 8, 1), (420, [-x for x in rows[0][1]], 9)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({"id": F.lit("x"), "v": F.lit(1)})
    found = hard_negatives.mine_hard_negatives(frame, F.col("id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert {tuple(r) for r in found.collect()} == brute_force(rows, lambda i: i % 10 == 0)


def test_few_rows(spark):
    for rows in ([], [(0, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 2)], [(5, [1.0], 1)]):
        frame = spark.createDataFrame(rows, SCHEMA)
        assert hard_negatives.mine_hard_negatives(frame, F.col("id") % 10 == 0).count() == 0
