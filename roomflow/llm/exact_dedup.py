"""Exact de-duplication of documents as a stateful stream.

Texts are equal when they are identical without white space. A stream over
the document files keeps, per digest of that text, the copy to keep (most
code points, then smallest doc_id), where its content lies (file and row) and
the number of copies. The state lives on disk (RocksDB), never expires and is
saved with the stream's checkpoint, so files that land later are compared
with everything seen before. Once a file seen before has changed or is gone,
the groups are built anew. Texts that share a digest are compared in full.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import VersionedTable
from ..streaming.upsert import read_latest, start_upsert_stream, use_rocksdb_state
from .words import without_white_space

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType())])
# A stream forgets files this much older than the newest one and then skips any that old.
MAX_FILE_AGE = "36500d"


def _digested(documents: DataFrame) -> DataFrame:
    """doc_id, code points, digest, content and locator of every document."""
    content = without_white_space(F.col("text"))
    return (documents.select(
        "doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("length"), content.alias("content"),
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias("locator"))
        .withColumn("digest", F.sha2("content", 256)))


def _groups(digested: DataFrame) -> DataFrame:
    """digest, best copy and number of copies of every text."""
    best = F.min(F.struct((-F.col("length")).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"),
                          "doc_id", "locator")).alias("best")
    return digested.groupBy("digest").agg(best, F.count("*").alias("group_size"))


def _seen_files(spark: SparkSession, root: str) -> VersionedTable:
    """Files (path, length, modificationTime) of the groups under ``root``, and the ``state`` folder they are in."""
    return VersionedTable(spark, f"{root}/files")


def _state_for(spark: SparkSession, landing: str, root: str, file_pattern: str | None) -> str:
    """Folder of the state to go on with: a new one if a file seen before has changed or is gone."""
    reader = spark.read.format("binaryFile")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    files = reader.load(landing).select("path", "length", "modificationTime")
    seen, state = _seen_files(spark, root), None
    if seen.exists():
        before = seen.read()
        if before.join(files, files.columns, "left_anti").isEmpty():
            first = before.first()
            state = first and first.state
    state = state or uuid.uuid4().hex
    seen.replace(files.withColumn("state", F.lit(state)))
    return f"{root}/{state}"


def keep_one_per_text(spark: SparkSession, landing: str, root: str,
                      file_pattern: str | None = None) -> None:
    """Process the document files that landed since the last run; the groups are kept under ``root``."""
    use_rocksdb_state(spark)
    state = _state_for(spark, landing, root, file_pattern)
    reader = spark.readStream.schema(DOCUMENT_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    start_upsert_stream(_groups(_digested(reader.parquet(landing))), state, f"{state}/checkpoint").awaitTermination()


def mark_copies(documents: DataFrame, root: str) -> DataFrame:
    """Every document with the copy that stands for it, from the groups under ``root``.

    ``documents`` is a scan of the streamed files. Returns doc_id, keep_id,
    group_size, kept and text_sha256. NULL text counts as empty, so all texts
    without characters are copies of each other; a NULL doc_id is kept only if
    every equally long copy has none. Rows with equal ids are told apart by their place in the
    files. Should two texts share a digest but differ, or a document be in no
    group, the job fails.
    """
    rows = _digested(documents)
    spark = documents.sparkSession
    groups = read_latest(spark, f"{root}/{_seen_files(spark, root).read().first().state}", ["digest"],
                         _groups(rows).schema)
    # Equal texts collapse before the shuffle, so each text is sent once however many copies it has.
    clashes = (rows.select("digest", "content").distinct().groupBy("digest")
               .agg(F.count("*").alias("texts")).where("texts > 1"))
    confirmed = F.when(F.col("texts").isNull(), F.col("digest")).otherwise(
        F.raise_error(F.lit("two texts share one digest")))
    missing = F.raise_error(F.lit("a document is in no group: its file was not streamed"))
    return (rows.drop("content").join(groups, "digest", "left").join(clashes, "digest", "left")
            .withColumns({c: F.coalesce(c, missing) for c in ("best", "group_size")})
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                    (F.col("locator") == F.col("best.locator")).alias("kept"), confirmed.alias("text_sha256")))
