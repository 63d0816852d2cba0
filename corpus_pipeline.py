"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage gets the documents that the one before it kept and, but for the
last, returns documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomflow.llm import bpe, line_dedup, mixing, near_dedup, quality
from roomflow.llm.jobs import tokenizer_ranks
from roomflow.plans.streams import stream_root
from roomflow.sources.sinks import VersionedTable
from roomflow.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    field = quality.learn_line_field(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return quality.judge_quality(docs, field).where("kept").select(*docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that many sites share."""
    return line_dedup.strip_boilerplate(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source and token ids (little-endian unsigned 32-bit integers) of every document."""
    return bpe.encode_documents(docs, tokenizer_ranks()).select("doc_id", "source", "tokens")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_boilerplate),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written and read again."""
    root = stream_root(spark, "corpus", table_path(sf_dir, "documents"))
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        table = VersionedTable(spark, f"{root}/stage_{number}")
        table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs
