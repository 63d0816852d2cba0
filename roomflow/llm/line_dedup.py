"""Removal of boilerplate lines that spread over many sites.

How many distinct sites a line appears on is estimated by HyperLogLog
sketches per line hash, which partial aggregation builds where the rows lie
and then merges. Lines whose estimate is near the threshold are counted
exactly. Copies and edited copies of a page count as one page on one site, so
that a page copied to many sites keeps its lines and its copies stay alike.
Lines on at least ``min_sites`` sites are boilerplate and are cut
out of every document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .near_dedup import one_copy_per_page
from .words import WHITE_SPACE

MIN_SITES = 10
SKETCH_BITS = 12
# Relative standard error of a sketch with 2^12 registers.
SKETCH_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)


def _line_key(line):
    return F.xxhash64(F.trim(line, F.lit(WHITE_SPACE)))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of the lines that appear on at least ``min_sites`` sites, from rows (line, site)."""
    spread = (lines.groupBy("line").agg(F.count("*").alias("n"), F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"))
              .where(F.col("n") >= min_sites).select("line", F.hll_sketch_estimate("sketch").alias("sites")))
    margin = max(1.0, 5 * SKETCH_ERROR * min_sites)
    clear = spread.where(F.col("sites") > min_sites + margin).select("line")
    near = spread.where(F.abs(F.col("sites") - min_sites) <= margin).select("line")
    # A line's rows collapse to one per site before they are joined.
    exact = (lines.select("line", "site").distinct().join(near, "line")
             .groupBy("line").agg(F.count("*").alias("n"))
             .where(F.col("n") >= min_sites).select("line"))
    return clear.union(exact)


def strip_boilerplate(documents: DataFrame, min_sites: int = MIN_SITES, site: str = "source") -> DataFrame:
    """``documents`` with boilerplate lines cut out of ``text``, plus ``n_lines`` and ``n_cut``.

    Lines are compared without surrounding white space; blank lines are never
    boilerplate. NULL text stays NULL with 0 lines, and a NULL site counts as
    one site. A document of nothing but boilerplate is left with an empty text.
    No row is dropped. Columns already named ``n_lines`` and ``n_cut`` are replaced.
    """
    keyed = documents.withColumn("_key", F.xxhash64("doc_id", "text"))
    lines = (keyed.select("_key", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                          F.explode(F.split("text", "\n", -1)).alias("text"))
             .where(F.length(F.trim("text", F.lit(WHITE_SPACE))) > 0)
             .select("_key", "site", _line_key(F.col("text")).alias("line")))
    pages = one_copy_per_page(documents).withColumnRenamed("key", "_key")
    counted = checkpointed(lines.join(pages, "_key", "left_semi").select("line", "site"))
    known = boilerplate_lines(counted, min_sites)
    found = lines.join(known, "line").groupBy("_key").agg(F.collect_set("line").alias("_known"))
    parts = F.split("text", "\n", -1)
    cut = F.filter("_lines", lambda x: ~F.array_contains("_known", _line_key(x)))
    touched = F.col("_known").isNotNull()
    rest = F.array_join(cut, "\n")
    columns = [F.when(touched, rest).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c)
               for c in documents.columns if c not in ("n_lines", "n_cut")]
    return (keyed.join(found, "_key", "left").withColumn("_lines", parts)
            .select(*columns, F.coalesce(F.size("_lines"), F.lit(0)).alias("n_lines"),
                    F.when(touched, F.size("_lines") - F.size(cut)).otherwise(0).alias("n_cut")))
