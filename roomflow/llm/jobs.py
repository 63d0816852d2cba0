"""The text operators with production parameters, each a function of (spark, data_dir).

``data_dir`` holds the Parquet tables ``documents``, ``labels`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.streams import stream_root
from ..sources.tables import landing, table_path
from . import bpe, exact_dedup, language, line_dedup, mixing, near_dedup, quality, substring_dedup, suffix_dedup, toxicity, url_filter

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_ranks(folder: str | None = None) -> bytes:
    """Rank file of the tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def strip_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that stand on ten or more sites."""
    return line_dedup.strip_boilerplate(_table(spark, data_dir, "documents"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    field = quality.learn_line_field(documents, _table(spark, data_dir, "labels"))
    return quality.judge_quality(documents, field).drop("text")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    ranks = tokenizer_ranks()
    encoded = bpe.encode_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    decoded = bpe.decode_documents(encoded.drop("text"), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    aside = language.held_out(F.col("doc_id"))
    models = language.learn_languages(documents.where(~aside))
    return language.identify_languages(documents.select("doc_id", "text", aside.alias("held_out")),
                                       models).drop("text")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_filter.filter_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of sources takes from every document."""
    return mixing.mix_plan(_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages of 13 words that an earlier one holds are gone."""
    rest = substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once strings of 100 bytes that occur earlier are gone."""
    rest = suffix_dedup.remove_repeated_strings(_table(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of every document, by sets of two-word shingles."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), size=2).drop("key")


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labels = _table(spark, data_dir, "labels")
    aside = language.held_out(F.col("doc_id")).alias("held_out")
    model = toxicity.learn_toxicity(documents.where(~aside), labels.where(~aside))
    return toxicity.score_toxicity(documents.select("doc_id", "text", aside), model).drop("text")


def mark_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy to keep; files that landed since the last run are streamed in first."""
    folder, pattern = landing(spark, data_dir, "documents")
    root = stream_root(spark, "exact_copies", table_path(data_dir, "documents"))
    # Listed first, so that files landing during the stream are left to the next run.
    documents = _table(spark, data_dir, "documents")
    exact_dedup.keep_one_per_text(spark, folder, root, pattern)
    return exact_dedup.mark_copies(documents, root)
