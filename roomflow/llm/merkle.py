"""A tamper-evident manifest of a dataset: a Merkle tree over its documents.

Every document is a leaf. The leaves of a source, in order of doc_id, are
hashed together 16 at a time until one digest stands for the source; the
digests of all sources are hashed together in the same way up to the root.

The tree is stored by content: a record names a node's digest and those of
its children. A leaf's place in its source and the source's place among all
sources, written as hexadecimal digits, are the way from the root to it. A
descent follows these digits for many leaves at once, one level of the tree
per step, and collects the children that it does not enter. Those digests
prove, without any other document, that a text belongs to the manifest.

Tables of nodes shrink 16-fold with each level, and leaves are numbered within
sorted ranges, so no source's leaves gather in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Children per node; one hexadecimal digit chooses among them.
FANOUT, DIGITS = 16, "0123456789ABCDEF"


def leaf_digest(columns=LEAF_COLUMNS) -> Column:
    """Digest of a row's values: '-' for NULL, else byte count, ':' and the value as text."""
    def field(c: Column | str) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` plus ``place``, from 0 in ``order`` within each group, and ``total``, the group's size.

    Rows are sorted in ranges, so a large group spreads over many tasks; only
    the number of its rows in each range is brought together.
    """
    sorted_rows = checkpointed(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}))
    ranges = sorted_rows.groupBy(group, "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    own = Window.partitionBy(group)
    before = F.sum("_n").over(own.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select(group, "_range", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(own).alias("total"))
    return (sorted_rows.join(ranges, [group, "_range"])
            .select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("place"), "total"))


def _way() -> Column:
    """A node's place as digits: as many as its tree has levels above the leaves."""
    levels = F.when(F.col("total") > 1, F.length(F.hex(F.col("total") - 1))).otherwise(0)
    return F.lpad(F.hex("place"), levels, "0")


def _hashed_up(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Top digest per ``tree`` of rows (tree, place, total, digest), and the records of the nodes above them."""
    tops, records = [], []
    while True:
        tops.append(nodes.where("total = 1").select("tree", "digest"))
        open_nodes = nodes.where("total > 1")
        if open_nodes.isEmpty():
            return reduce(DataFrame.union, tops), records
        run = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"])
        level = checkpointed(
            open_nodes.groupBy("tree", F.shiftright("place", 4).alias("place"))
            .agg(run.alias("children"), F.ceil(F.any_value("total") / FANOUT).alias("total"))
            .withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
        records.append(level.select("digest", "children"))
        nodes = level.drop("children")


@dataclass
class Manifest:
    """``leaves`` (the given columns, leaf, subroot and way), ``records`` (digest, children) and the ``root``.

    The root of an empty dataset is None.
    """

    leaves: DataFrame
    records: DataFrame
    root: str | None


def build_manifest(leaves: DataFrame) -> Manifest:
    """The tree over rows with ``doc_id``, ``source`` and ``leaf``; other columns stay with their leaf.

    Leaves with equal or missing ids are ordered by their digests, missing ids
    first. Documents without a source form a source of their own, the first.
    """
    # A missing source sorts before every other, and equals itself in joins.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    placed = checkpointed(numbered(leaves.withColumn("tree", tree), "tree", "doc_id", "leaf"))
    subroots, records = _hashed_up(placed.select("tree", "place", "total", F.col("leaf").alias("digest")))
    sources = checkpointed(numbered(subroots.withColumn("all", F.lit(0)), "all", "tree"))
    root, above = _hashed_up(sources.select(F.lit("").alias("tree"), "place", "total", "digest"))
    top = root.first()
    to_source = sources.select("tree", F.col("digest").alias("subroot"), _way().alias("to_source"))
    ways = placed.join(to_source, "tree").withColumn("way", F.concat("to_source", _way()))
    none = leaves.limit(0).select(F.col("leaf").alias("digest"), F.array("leaf").alias("children"))
    return Manifest(ways.select(*leaves.columns, "subroot", "way"), reduce(DataFrame.union, records + above, none),
                    top and top.digest)


def _others(children: Column, index: Column) -> Column:
    """Digests beside child ``index`` (from 1), as text to its left and to its right."""
    return F.struct(F.array_join(F.slice(children, F.lit(1), index - 1), "").alias("left"),
                    F.array_join(F.slice(children, index + 1, F.lit(FANOUT)), "").alias("right"))


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests``, rows of the manifest's leaves, plus ``proof``: the digests beside the way, from leaf to root.

    Leaves under one node descend together; only the last step widens from
    nodes to leaves. A lone leaf is the root and has an empty proof.
    """
    spark = requests.sparkSession
    step = "struct<left: string, right: string>"
    parent = F.substr("way", F.lit(1), F.length("way") - 1)
    held = requests.where("way != ''").groupBy(parent.alias("node")).agg(
        F.collect_list(F.struct(*requests.columns)).alias("held"))
    held = checkpointed(held)
    depth = held.agg(F.max(F.length("node"))).first()[0]
    # The children that lead from each node to a requested leaf, other than leaves themselves.
    inner = held.select(F.explode(F.transform(F.sequence(F.lit(0), F.length("node")),
                                              lambda n: F.substr("node", F.lit(1), n))).alias("inner")).distinct()
    last = F.length("inner") - 1
    branches = checkpointed(inner.where("inner != ''").groupBy(F.substr("inner", F.lit(1), last).alias("node"))
                            .agg(F.collect_list(F.right("inner", F.lit(1))).alias("digits")))
    records = manifest.records.dropDuplicates(["digest"])
    nodes = spark.createDataFrame([("", manifest.root, [])], f"node string, digest string, beside array<{step}>")
    entered = []
    for _ in range(0 if depth is None else depth + 1):
        opened = checkpointed(nodes.join(records, "digest").select("node", "beside", "children"))
        entered.append(opened)
        at = F.instr(F.lit(DIGITS), F.col("digit"))
        nodes = opened.join(branches, "node").withColumn("digit", F.explode("digits")).select(
            F.concat("node", "digit").alias("node"), F.element_at("children", at).alias("digest"),
            F.concat("beside", F.array(_others(F.col("children"), at))).alias("beside"))
    lone = requests.where("way = ''").withColumn("proof", F.array().cast(f"array<{step}>"))
    if not entered:
        return lone
    reached = held.join(reduce(DataFrame.union, entered), "node").select(
        "beside", "children", F.explode("held").alias("_leaf"))
    index = F.instr(F.lit(DIGITS), F.right(F.col("_leaf.way"), F.lit(1)))
    whole = F.reverse(F.concat("beside", F.array(_others(F.col("children"), index))))
    return reached.select("_leaf.*", whole.alias("proof")).union(lone)


def proof_digest(proof: Column) -> Column:
    """One digest over all digests of a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda x: F.concat(x["left"], x["right"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, x: F.sha2(F.concat(x["left"], node, x["right"]), 256))


def check_documents(documents: DataFrame, presented: Column) -> DataFrame:
    """Whether each document, with ``presented`` as its text, is the one that the manifest of ``documents`` holds.

    Returns doc_id, leaf, subroot, root, proof_sha256, folded_root and
    verified. Any column may be NULL; columns that make no part of a leaf play
    no role. Repeated rows are leaves of their own. An empty table has no rows.
    """
    own = documents.select("doc_id", "source", leaf_digest().alias("leaf"),
                           leaf_digest((*LEAF_COLUMNS[:-1], presented)).alias("now"))
    manifest = build_manifest(own)
    root = F.lit(manifest.root).cast("string")
    return prove(manifest, manifest.leaves).select(
        "doc_id", "leaf", "subroot", root.alias("root"), proof_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.col("now"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
