"""Near-duplicate documents: MinHash bands, odd sketches and confirmation on full sets.

Documents are sets of word shingles. ``BANDS`` bands of ``ROWS`` MinHash
values each bring likely pairs together: two sets with a similarity of 0.8
share no band with a probability of 7e-6. The MinHash values are also folded
into an odd sketch, a bitmap in which each value flips one bit; the bits in
which two sketches differ estimate how many values differ, so that most
chance pairs are discarded without their texts. What remains is confirmed on
the full shingle sets.

No group is expanded into all its pairs. Equal sets are one node. Each node
of a band bucket is first compared with the bucket's two hubs only, its lowest
and its highest node; buckets of one group mostly have the same hubs. Nodes
that this leaves outside their bucket's main component are then compared with
the rest of the bucket, in blocks of bounded size inside tasks, which return
only links that join components.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed, ensure_checkpoint_dir, ship_package
from ..sources.sinks import VersionedTable
from .arrays import Chunk, mix, rolling, span_hash, text_chunks

BANDS, ROWS = 30, 5
SKETCH_BITS = 512


def _differing_bits(similarity: float) -> float:
    """Bits in which two sketches are expected to differ."""
    return SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * BANDS * ROWS * (1 - similarity)))


# Estimates have a standard error of about 0.04 at 0.8; pairs this far below are no links.
MOST_BITS = _differing_bits(0.6)
# Where no text confirms what sketches say, pages that only share a long banner must stay apart.
MOST_BITS_OF_COPIES = _differing_bits(0.78)
# A task compares two blocks of about so many nodes, or shingles, at a time.
BLOCK_NODES, BLOCK_SHINGLES = 2048, 1 << 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every distinct shingle, ordered by text.

    Words are compared with A-Z lower-cased. A text with fewer than ``size``
    words has all of them as its one shingle.
    """
    lowered = Chunk(chunk.first, chunk.last, _LOWER[chunk.data], chunk.start, chunk.end)
    start, end = lowered.words
    prefix = rolling(span_hash(lowered.prefix, start, end))
    bounds = np.searchsorted(start, np.append(chunk.start, len(chunk.data)))
    n_words = np.diff(bounds)
    first = np.arange(len(start))
    text = np.repeat(np.arange(len(n_words)), n_words)
    full = first + size <= bounds[1:][text]
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    text = np.concatenate([text[full], short])
    hashes = np.concatenate([span_hash(prefix, first[full], first[full] + size),
                             span_hash(prefix, bounds[short], bounds[short + 1])])
    order = np.argsort(hashes)
    order = order[np.argsort(text[order].astype(np.min_scalar_type(len(n_words))), kind="stable")]
    text, hashes = text[order], hashes[order]
    new = (np.diff(text, prepend=-1) != 0) | (np.diff(hashes, prepend=~hashes[:1]) != 0)
    return text[new], hashes[new]


def _sketched(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, key, node (fingerprint of the set), n_shingles, bands and sketch of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                text, hashes = shingle_sets(chunk, size)
                n = np.bincount(text, minlength=len(chunk.start))
                has = np.flatnonzero(n)
                heads = np.cumsum(n)[has] - n[has]
                samples = np.zeros((len(n), BANDS * ROWS), np.uint64)
                node = np.zeros(len(n), np.uint64)
                if len(has):
                    for i, seed in enumerate(_SEEDS):
                        samples[has, i] = np.minimum.reduceat((hashes * seed) >> np.uint64(24), heads)
                    node[has] = np.add.reduceat(mix(hashes), heads)
                bands = np.zeros((len(n), BANDS), np.uint64)
                for row in range(ROWS):
                    bands = mix(bands + samples[:, row::ROWS])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                place = (mix(samples ^ _SEEDS) % np.uint64(SKETCH_BITS)).astype(np.int64)
                flips = np.bincount((np.arange(len(n))[:, None] * SKETCH_BITS + place).ravel(),
                                    minlength=len(n) * SKETCH_BITS)
                sketch = np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(len(n), -1)
                rows = batch.slice(chunk.first, chunk.last - chunk.first)
                as_lists = lambda x: pa.ListArray.from_arrays(
                    np.arange(len(n) + 1, dtype=np.int32) * x.shape[1], pa.array(x.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("key"), pa.array(node.view(np.int64)), pa.array(n),
                     as_lists(bands), as_lists(sketch)],
                    names=["doc_id", "key", "node", "n_shingles", "bands", "sketch"])

    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return keyed.mapInArrow(run, f"doc_id {id_type}, key bigint, node bigint, n_shingles bigint, "
                                 "bands array<bigint>, sketch array<bigint>")


def _with_sets(nodes: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """node, sketch and full shingle set of every node, from the text that its ``key`` names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                text, hashes = shingle_sets(chunk, size)
                edges = np.searchsorted(text, np.arange(len(chunk.start) + 1)).astype(np.int32)
                rows = batch.slice(chunk.first, chunk.last - chunk.first)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("node"), rows.column("sketch"),
                     pa.ListArray.from_arrays(edges, pa.array(hashes.view(np.int64)))],
                    names=["node", "sketch", "shingles"])

    texts = documents.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    return (texts.join(nodes, "key").select("node", "sketch", "text")
            .mapInArrow(run, "node bigint, sketch array<bigint>, shingles array<bigint>")
            .dropDuplicates(["node"]))


def _side(sets: DataFrame, name: str, column: str) -> DataFrame:
    return sets.select(F.col("node").alias(name), F.col(column).alias(f"{column}_{name}"))


def _alike(pairs: DataFrame, sets: DataFrame, most_bits: float) -> DataFrame:
    """Pairs (a, b) whose odd sketches differ in at most ``most_bits`` bits."""
    differ = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, x: total + x)
    return (pairs.join(_side(sets, "a", "sketch"), "a").join(_side(sets, "b", "sketch"), "b")
            .where(differ <= most_bits).select("a", "b"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share ``percent`` of their union; odd sketches rule out most others first."""
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return (_alike(pairs, sets, MOST_BITS)
            .join(_side(sets, "a", "shingles"), "a").join(_side(sets, "b", "shingles"), "b")
            .where(100 * common >= percent * union).select("a", "b"))


def _joining_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Compare the outer nodes of a block with its other nodes; return links that join components."""
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        node, root, outer = (block.column(c).to_numpy() for c in ("node", "root", "outer"))
        root = root.copy()
        lists = block.column("shingles").combine_chunks()
        sizes = pc.list_value_length(lists).to_numpy()
        heads = np.cumsum(sizes) - sizes
        values, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        sketch = block.column("sketch").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        marked = np.zeros(len(values), bool)
        links = []
        for i in np.flatnonzero(outer):
            likely = ~outer & (root != root[i])
            likely &= np.bitwise_count(sketch ^ sketch[i]).sum(axis=1) <= MOST_BITS
            if not likely.any():
                continue
            own = codes[heads[i]:heads[i] + sizes[i]]
            marked[own] = True
            common = np.add.reduceat(marked[codes], heads, dtype=np.int64)
            marked[own] = False
            linked = np.flatnonzero(likely & (100 * common >= percent * (sizes + sizes[i] - common)))
            joined, first = np.unique(root[linked], return_index=True)
            links += [(node[i], node[k]) for k in linked[first]]
            root[np.isin(root, joined)] = root[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return run


def _links_of_outer_nodes(rooted: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components within buckets, from rows (bucket, node, root).

    Nodes outside the bucket's largest component are its outer nodes. Blocks of
    them meet blocks of all the bucket's nodes, so what is sent grows with
    the bucket as long as few nodes are outer ones.
    """
    sized = rooted.join(sets.select("node", F.size("shingles").alias("n")), "node")
    parts = sized.groupBy("bucket", "root").agg(F.count("*").alias("nodes"), F.sum("n").alias("n"))

    def blocks(nodes, shingles):
        return F.ceil(F.greatest(nodes / BLOCK_NODES, shingles / BLOCK_SHINGLES)).cast("int")

    main = F.max(F.struct("nodes", "root", "n"))
    plan = (parts.groupBy("bucket").agg(main.alias("main"), F.sum("nodes").alias("nodes"), F.sum("n").alias("n"))
            .select("bucket", F.col("main.root").alias("main"), blocks(F.col("nodes"), F.col("n")).alias("n_all"),
                    blocks(F.col("nodes") - F.col("main.nodes"), F.col("n") - F.col("main.n")).alias("n_outer")))
    dealt = rooted.join(plan, "bucket").withColumn("draw", F.xxhash64("node"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod("draw", n).cast("int")
    outer = dealt.where("root != main").select(
        "bucket", "node", "root", F.lit(True).alias("outer"), own("n_outer").alias("i"), every("n_all").alias("j"))
    others = dealt.select(
        "bucket", "node", "root", F.lit(False).alias("outer"), every("n_outer").alias("i"), own("n_all").alias("j"))
    return (outer.union(others).join(sets, "node").groupBy("bucket", "i", "j")
            .applyInArrow(_joining_links(percent), "a bigint, b bigint"))


def _with_hubs(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) of every node with the hubs ``low`` and ``high`` of its buckets."""
    return (buckets.select(F.col("node").alias("x"), F.explode(F.array("low", "high")).alias("y")).where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node of ``links`` (a, b); the nodes of one component share a root.

    Each round every node joins its lowest neighbour, or stays if it is lower
    itself, then moves on to where that one went; the links between the
    joined nodes remain. Odd rounds rank nodes by id, which folds groups
    around a hub at once, even rounds by a hash, under which long chains
    shrink by a constant factor.

    Each round's links are written as a table in the shared checkpoint folder.
    A checkpoint would keep the planner's size estimate, whose number of digits
    the joins of a round triple, until planning takes minutes and much memory.
    """
    def lowest(column: str, step: int):
        rank = F.xxhash64(F.lit(step), column) if step % 2 == 0 else F.col(column)
        return F.struct(rank.alias("rank"), F.col(column).alias("to"))

    spark = links.sparkSession
    remaining = VersionedTable(spark, f"{ensure_checkpoint_dir(spark)}/links-{uuid.uuid4().hex}")
    remaining.replace(links.select("a", "b").union(links.select("b", "a")).distinct())
    links = remaining.read()
    roots = links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    step = 0
    while not links.isEmpty():
        step += 1
        first = (links.groupBy("a").agg(F.min(lowest("b", step)).alias("next"))
                 .select("a", F.least("next", lowest("a", step))["to"].alias("to")))
        second = first.select(F.col("a").alias("to"), F.col("to").alias("then"))
        joins = checkpointed(first.join(second, "to").select("a", F.col("then").alias("to")))
        # Written every round, so that plans stay short however many rounds there are.
        roots = checkpointed(roots.join(joins.withColumnRenamed("a", "root"), "root", "left")
                             .select("node", F.coalesce("to", "root").alias("root")))
        ends = joins.select(F.col("a").alias("b"), F.col("to").alias("other"))
        remaining.replace(links.join(joins, "a").join(ends, "b").where("to != other")
                          .select(F.col("to").alias("a"), F.col("other").alias("b")).distinct())
        links = remaining.read()
    return roots


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept, and its ``key``.

    Documents are linked if their sets of ``size``-word shingles share at
    least ``percent`` percent of their union. component_id is the smallest
    doc_id that links lead to; that document is kept. Documents without words
    are linked with nothing. Rows with equal ids count as one document; a
    NULL doc_id is never the smallest unless all are NULL.
    """
    ship_package(documents.sparkSession)
    sketched = checkpointed(_sketched(documents, size))
    nodes = (sketched.where("n_shingles > 0").groupBy("node")
             .agg(F.min("key").alias("key"), F.any_value("bands").alias("bands"),
                  F.any_value("sketch").alias("sketch")))
    in_band = nodes.select("node", F.explode("bands").alias("bucket"))
    hubs = (in_band.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"))
            .where("n > 1"))
    buckets = checkpointed(in_band.join(hubs, "bucket"))
    met = nodes.join(buckets.select("node").distinct(), "node").select("node", "key", "sketch")
    sets = checkpointed(_with_sets(met, documents, size))

    links = checkpointed(_linked(_with_hubs(buckets), sets, percent))
    roots = connected_components(links)
    # Up to three nodes, the hubs have met all others.
    rooted = (buckets.where("n > 3").select("bucket", "node").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    split = rooted.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y")
    apart = checkpointed(rooted.join(split.select("bucket"), "bucket"))
    found = checkpointed(_links_of_outer_nodes(apart, sets, percent))
    if not found.isEmpty():
        roots = connected_components(links.union(found))

    rooted = (sketched.select("doc_id", "key", "node", "n_shingles").join(roots, "node", "left")
              .withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node"))))
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    own = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return (rooted.join(smallest, "root", "left").withColumn("component_id", own)
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "key"))


def drop_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each group of near duplicates; of rows equal in id and text, one stays."""
    kept = near_duplicates(documents, size, percent).where("kept").select(F.col("key").alias("_key")).distinct()
    keyed = documents.withColumn("_key", F.xxhash64("doc_id", "text"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*documents.columns)


def one_copy_per_page(documents: DataFrame, size: int = 5) -> DataFrame:
    """``key`` of the documents that are left when copies and edited copies of a page count once.

    Copies have an estimated similarity of 0.8, by their sketches alone. Each
    document is compared with the lowest and the highest one of each of its
    buckets and left out if it copies a lower one, so a large group may keep a
    few copies. Documents without words are left out.
    """
    ship_package(documents.sparkSession)
    nodes = checkpointed(_sketched(documents, size).where("n_shingles > 0").groupBy("node")
                         .agg(F.min("key").alias("key"), F.any_value("bands").alias("bands"),
                              F.any_value("sketch").alias("sketch")))
    in_band = nodes.select("node", F.explode("bands").alias("bucket"))
    hubs = (in_band.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"))
            .where("n > 1"))
    copies = _alike(_with_hubs(in_band.join(hubs, "bucket")), nodes, MOST_BITS_OF_COPIES)
    return nodes.join(copies.select(F.col("b").alias("node")), "node", "left_anti").select("key")
