"""The manifest against a recursive reference and for odd tables."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from roomflow.llm import merkle

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def proofs(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Top digest of a tree, and the digests beside each leaf's way to it."""
    beside: list[list[str]] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    beside[i] += [nodes[j] for j in run if j != k]
        under = [[i for k in run for i in under[k]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], beside


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "a": 1}, {"a": 300, "B": 16, "": 2, None: 1, "é": 33},
                                   {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_manifest_equals_reference(spark, sizes):
    rows, number = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            number += 1
            # Order of ids differs from the order of rows.
            rows.append((number * 7919 % 10007, source, None if number % 3 else "en", number, f"Text É{number}"))
    documents = spark.createDataFrame(rows, COLUMNS).withColumns({"leaf": F.lit(1), "way": F.lit("x")})
    presented = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    by_source = sorted(sizes, key=lambda s: b"" if s is None else b"=" + s.encode())
    tops, want = [], {}
    for source in by_source:
        own = sorted(r for r in rows if r[1] == source)
        top, beside = proofs([leaf(r) for r in own])
        tops.append(top)
        want.update({r[0]: (leaf(r), top, b) for r, b in zip(own, beside)})
    root, above = proofs(tops)
    for source, more in zip(by_source, above):
        for r in rows:
            if r[1] == source:
                want[r[0]][2].extend(more)
    found = {r.doc_id: r for r in merkle.check_documents(documents, presented).collect()}
    assert len(found) == len(rows)
    for i, r in found.items():
        own, top, beside = want[i]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (own, top, root, digest(*beside))
        assert r.verified == (i % 2 == 1) == (r.folded_root == root)


def test_repeated_and_empty_rows(spark):
    rows = [(1, None, None, None, None), (1, None, None, None, None), (None, "a", None, None, ""), (None, "a", None, None, None)]
    found = merkle.check_documents(spark.createDataFrame(rows, COLUMNS), F.col("text")).collect()
    assert len(found) == 4 and all(r.verified for r in found)
    assert merkle.check_documents(spark.createDataFrame([], COLUMNS), F.col("text")).count() == 0


def test_some_leaves_can_be_proved_alone(spark):
    rows = spark.createDataFrame([(i, f"s{i % 3}", None, None, f"text {i}") for i in range(1000)], COLUMNS)
    manifest = merkle.build_manifest(rows.select("doc_id", "source", merkle.leaf_digest().alias("leaf")))
    some = merkle.prove(manifest, manifest.leaves.where("doc_id in (5, 700)"))
    assert {r.doc_id: r.up for r in some.select("doc_id", merkle.folded(F.col("leaf"), F.col("proof")).alias("up")).collect()} \
        == {5: manifest.root, 700: manifest.root}
