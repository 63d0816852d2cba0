"""Tokens, languages, quality, URL rules and mixing."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from roomflow.llm import bpe, jobs, language, mixing, quality, url_filter


def test_tokens_equal_the_library_and_decode(documents):
    ranks = jobs.tokenizer_ranks()
    pairs = bpe.BytePairs(ranks)
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    for r in bpe.decode_documents(bpe.encode_documents(documents, ranks), ranks).collect():
        assert bytes(r.tokens) == np.array(known.encode_ordinary(r.text or ""), "<u4").tobytes()
        assert bytes(r.decoded) == (r.text or "").encode()
    for text in ("I'm you'll 's 's's \n's  't   x\n\n y", "日本語テキスト" * 60, "  a  ", "\0 \0", "<|endoftext|>"):
        assert pairs.encode([text]) == [np.array(known.encode_ordinary(text), "<u4").tobytes()]


def test_large_batches_are_encoded_in_parts():
    texts = [None, "", *["x" * 300_000] * 9, None, "y" * 5_000_000, "z"]
    parts = list(bpe._parts(pa.RecordBatch.from_pydict({"text": texts}), "text"))
    assert [t for part in parts for t in part.column("text").to_pylist()] == texts
    assert all(sum(len(t or "") for t in part.column("text").to_pylist()[1:]) <= bpe.PART_BYTES for part in parts)
    assert list(bpe._parts(pa.RecordBatch.from_pydict({"text": pa.array([], pa.string())}), "text")) == []


def test_held_out_languages(spark, mid_dir):
    found = jobs.identify_document_languages(spark, mid_dir)
    truth = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).select("doc_id", "lang")
    right = found.join(truth, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95


def test_texts_without_letters_and_without_examples(documents):
    nothing = language.learn_languages(documents.limit(0))
    assert {r.lang_pred for r in language.identify_languages(documents, nothing).collect()} == {"und"}
    models = language.learn_languages(documents)
    found = {r.doc_id: r for r in language.identify_languages(documents, models).collect()}
    assert [found[i].lang_pred for i in (6, 7, 8, 9)] == ["und", "und", "und", "en"]


def test_languages_of_texts_without_letters(spark):
    lone = spark.createDataFrame([(1, "123", "en"), (2, None, "de")], "doc_id long, text string, lang string")
    models = language.learn_languages(lone)
    assert {r.lang_pred for r in language.identify_languages(lone, models).collect()} == {"und"}


def test_quality_verdicts_follow_the_ratings(spark, mid_dir):
    rated = jobs.judge_documents(spark, mid_dir).join(
        spark.read.parquet(os.path.join(mid_dir, "labels.parquet")), "doc_id").where("not base_failed")
    shares = {r.quality: r.share for r in rated.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.98 and shares.get(0, 0) < 0.1


def test_statistics_without_examples(documents):
    field = quality.fit_line_field([])
    found = {r.doc_id: r for r in quality.judge_quality(documents, field).collect()}
    assert found[0].kept and found[0].n_words == 300
    assert found[11].n_repeat_words == 180 and found[11].base_failed
    assert found[13].n_dup_lines == 29 and found[8].n_words == 0 and not found[8].kept


def test_url_rules(spark):
    urls = {"https://A.Example.org/es/1?x=/": ("block", "example.org/es/"), "http://x.org/en/1": ("allow", "org/"),
            "http://example.org/en/12": ("block", "example.org/en/1"), "http://b.example.org/en/2": ("allow", "org/"),
            "http://shop.com/fr/": ("allow", "com/fr/"),
            "http://shop.com/de/": ("block", "com/de/"), "http://shop.com": ("allow", None), "com/de/": ("allow", None),
            "http://dotcom/de/": ("allow", None), "http://" + "a." * 8000 + "com/de/": ("block", "com/de/"), "": ("allow", None), None: ("allow", None)}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = url_filter.filter_urls(pages, jobs.URL_RULES).orderBy("page_id").collect()
    assert [(r.verdict, r.rule) for r in found] == list(urls.values())


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(5000).select(F.col("id").cast("string").alias("key"), F.xxhash64("id").alias("a"),
                                    F.xxhash64("id", "id").alias("b"))
    rows = np.array([(r.a, r.b) for r in keys.orderBy(F.col("key").cast("long")).collect()], np.int64).view(np.uint64)
    levels = url_filter.build_cascade(rows[:700], keys)
    assert (url_filter.in_cascade(levels, rows) == (np.arange(5000) < 700)).all()


@pytest.mark.parametrize("sizes, want", [
    ({"a": 100, "b": 100, "c": 100}, {"a": 187.5, "b": 75.0, "c": 37.5}),
    ({"a": 10, "b": 100, "c": 100, None: 0}, {"a": 30.0, "b": 120.0, "c": 60.0, None: 0.0})])
def test_targets(spark, sizes, want):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    assert {r.source: pytest.approx(r.target) for r in mixing.source_targets(rows).collect()} == want


def test_mix_takes_what_it_plans(documents):
    plan = mixing.mix_plan(documents)
    again = mixing.mix_plan(documents)
    assert sorted(map(str, plan.collect())) == sorted(map(str, again.collect()))
    assert plan.where("taken > 3 * size").count() == 0
    mixed = mixing.mix_sources(documents)
    assert mixed.columns == documents.columns
    words = sum(len((r.text or "").split()) for r in mixed.collect())
    assert words == plan.agg(F.sum("taken")).first()[0]
