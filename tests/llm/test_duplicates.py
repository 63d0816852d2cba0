"""Duplicate operators against brute force over small documents."""

from __future__ import annotations

import os
import re
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roomflow.llm import exact_dedup, line_dedup, near_dedup, substring_dedup, suffix_dedup

from texts import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_by_id(documents) -> dict:
    """Text per id; a missing id counts as the smallest."""
    return {-1 if r.doc_id is None else r.doc_id: r.text or "" for r in documents.select("doc_id", "text").collect()}


def test_passages_equal_brute_force(documents):
    words = {i: WORD.findall(t) for i, t in texts_by_id(documents).items()}
    first: dict = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][j:j + 13]), i)
    for r in substring_dedup.remove_repeated_passages(documents).collect():
        i = -1 if r.doc_id is None else r.doc_id
        gone = set()
        for j in range(len(words[i]) - 12):
            if first[tuple(words[i][j:j + 13])] < i:
                gone.update(range(j, j + 13))
        left = " ".join(w for k, w in enumerate(words[i]) if k not in gone)
        assert (r.n_words, r.n_removed, r.kept_text) == (len(words[i]), len(gone), left)


def test_crowded_seeds_give_the_same_passages(documents, monkeypatch):
    want = sorted(map(str, substring_dedup.remove_repeated_passages(documents).collect()))
    monkeypatch.setattr(substring_dedup, "CROWDED_PLACES", 1)
    assert sorted(map(str, substring_dedup.remove_repeated_passages(documents).collect())) == want


def test_texts_are_shuffled_once(spark, documents, tmp_path):
    documents.select("doc_id", "text").write.parquet(str(tmp_path / "documents"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rest = substring_dedup.remove_repeated_passages(spark.read.parquet(str(tmp_path / "documents")))
        assert "ReusedExchange [doc_id" in rest._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_strings_equal_brute_force(documents):
    data = {i: t.encode() for i, t in texts_by_id(documents).items()}
    want, seen = {}, set()
    for i in sorted(data):
        gone = bytearray(len(data[i]))
        for j in range(len(data[i]) - 99):
            window = data[i][j:j + 100]
            if window in seen:
                gone[j:j + 100] = b"\1" * 100
            seen.add(window)
        want[i] = (len(gone), sum(gone), len(re.findall(b"\1+", gone)),
                   bytes(b for b, g in zip(data[i], gone) if not g))
    for r in suffix_dedup.remove_repeated_strings(documents).collect():
        i = -1 if r.doc_id is None else r.doc_id
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[i]


@pytest.mark.parametrize("compare", [suffix_dedup._earlier_strings(100), substring_dedup._earlier_passages(13, 4)])
def test_shards_give_the_same_repeats(monkeypatch, compare):
    """One anchor's stretches, compared in one shard and in many."""
    core = " ".join(prose(9, 40))
    stretches = [f"{' '.join(prose(i, 5))} {core[:len(core) - 3 * i]} {' '.join(prose(50 + i, 5))}".encode() for i in range(30)]
    batch = pa.RecordBatch.from_pydict({
        "anchor": [1] * 30, "key": list(range(30)), "doc": list(range(30)), "at": [0] * 30, "past": [1] * 30,
        "seed": [15] * 30, "stretch": stretches})

    def repeats(size: int) -> set:
        monkeypatch.setattr("roomflow.llm.repeats.SHARD_BYTES", size)
        return {(k, place) for found in compare(iter([batch])) for k, a, b in
                zip(*(found.column(c).to_pylist() for c in ("key", "at", "past"))) for place in range(a, b)}

    assert repeats(1 << 20) == repeats(700) and len(repeats(700)) > 29


def test_near_duplicates_equal_brute_force(documents):
    texts = texts_by_id(documents)
    sets = {}
    for i, t in texts.items():
        words = WORD.findall(t.lower())
        sets[i] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[b] = min(least[b], least[a])
    for r in near_dedup.near_duplicates(documents, size=2).collect():
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), least[r.doc_id])
            assert r.kept == (least[r.doc_id] == r.doc_id)


def test_components_of_a_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = near_dedup.connected_components(chain)
    assert roots.count() == 201 and roots.select("root").distinct().count() == 1
    # The planner's size estimate gains a few digits a round; it must not multiply them.
    assert roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 500


@pytest.mark.parametrize("block", [2048, 4])
def test_outer_nodes_of_a_bucket_are_linked(spark, monkeypatch, block):
    """Sets that only resemble their next neighbours form one group, in one block and in many."""
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", block)
    rows = [(i, [0] * 8, list(range(i, i + 40))) for i in range(20)] + [(99, [0] * 8, list(range(900, 940)))]
    sets = spark.createDataFrame(rows, "node long, sketch array<long>, shingles array<long>")
    apart = sets.select(F.lit(7).cast("long").alias("bucket"), "node", F.col("node").alias("root"))
    links = near_dedup._links_of_outer_nodes(apart, sets, 80)
    assert all(abs(a - b) <= 4 for a, b in links.collect())
    roots = near_dedup.connected_components(links)
    assert roots.count() == 20 and roots.select("root").distinct().count() == 1


def test_exact_copies_across_two_runs(spark, documents, tmp_path):
    landing, root = str(tmp_path / "documents"), str(tmp_path / "state")
    plain = documents.select("doc_id", "text", "lang", "source", F.lit(0).cast("long").alias("n_chars"))
    for part in (plain.where("doc_id < 2"), plain.where("doc_id >= 2 or doc_id is null")):
        part.write.mode("append").parquet(landing)
        exact_dedup.keep_one_per_text(spark, landing, root)
    found = {r.doc_id: r for r in exact_dedup.mark_copies(spark.read.parquet(landing), root).collect()}
    assert len(found) == 17
    assert {i for i in found if found[i].keep_id == 3} == {0, 1, 3}
    assert found[0].group_size == 3 and found[3].kept and not found[0].kept
    assert {i for i in found if found[i].keep_id == 7} == {6, 7, 8}


def test_exact_copies_after_a_file_was_replaced_and_an_old_one_landed(spark, tmp_path):
    folder, root = tmp_path / "documents", str(tmp_path / "state")
    folder.mkdir()

    def land(name: str, texts: dict, age_days: int) -> None:
        columns = {"doc_id": list(texts), "text": list(texts.values())}
        pq.write_table(pa.table(columns), folder / name)
        then = time.time() - age_days * 86400
        os.utime(folder / name, (then, then))

    def marked() -> dict:
        exact_dedup.keep_one_per_text(spark, str(folder), root)
        documents = spark.read.parquet(str(folder))
        return {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.mark_copies(documents, root).collect()}

    land("a.parquet", {1: "one", 2: "one"}, 1)
    assert marked() == {1: (1, 2), 2: (1, 2)}
    land("b.parquet", {3: "one", 4: "four"}, 30)
    assert marked() == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}
    land("a.parquet", {1: "new", 2: "four"}, 0)
    assert marked() == {1: (1, 1), 2: (2, 2), 3: (3, 1), 4: (2, 2)}
    land("c.parquet", {5: "not streamed"}, 0)
    with pytest.raises(Exception, match="in no group"):
        exact_dedup.mark_copies(spark.read.parquet(str(folder)), root).collect()


def test_boilerplate_lines_go_from_every_page(spark):
    rows = [(i, f"Menu\n{'own words ' * 5}{i}\nshared by two {i % 20}\n", f"s{i}") for i in range(12)]
    rows += [(20, "Menu", "s1"), (21, None, "s2"), (22, "", None), (23, "Menu\nab", "s3")]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in line_dedup.strip_boilerplate(pages, min_sites=12).collect()}
    assert len(found) == 16
    assert all(found[i].text == rows[i][1].removeprefix("Menu\n") and found[i].n_cut == 1 for i in range(12))
    assert found[20].text == "" and found[21].text is None and found[22].text == "" and found[23].text == "ab"
    assert all(r.n_cut == 0 for r in line_dedup.strip_boilerplate(pages, min_sites=13).collect())


@pytest.mark.parametrize("own_words", [10, 15, 30])
def test_a_banner_on_short_pages_goes(spark, own_words):
    """Pages that share a long banner are no copies of each other."""
    banner = " ".join(prose(7, 45))
    texts = [" ".join(prose(400 + i, own_words)) for i in range(20)]
    pages = spark.createDataFrame([(i, f"{banner}\n{t}", f"s{i}", "x") for i, t in enumerate(texts)],
                                  "doc_id long, text string, source string, n_cut string")
    cut = line_dedup.strip_boilerplate(pages)
    assert cut.columns == ["doc_id", "text", "source", "n_lines", "n_cut"]
    assert {r.doc_id: r.text for r in cut.collect()} == dict(enumerate(texts))


def test_exact_copies_of_an_empty_table(spark, tmp_path):
    landing, root = str(tmp_path / "documents"), str(tmp_path / "state")
    spark.createDataFrame([], exact_dedup.DOCUMENT_SCHEMA).write.parquet(landing)
    exact_dedup.keep_one_per_text(spark, landing, root)
    marked = exact_dedup.mark_copies(spark.read.schema(exact_dedup.DOCUMENT_SCHEMA).parquet(landing), root)
    assert marked.count() == 0


def test_near_duplicate_rows_keep_one(spark):
    """Rows equal in id and text are one document."""
    text = " ".join(prose(8, 60))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text + " end"), (None, None)], "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in near_dedup.drop_near_duplicates(rows).collect()) == [0, 1]


def test_edited_copies_on_many_sites_stay_near_duplicates(spark):
    """Lines of a page copied to many sites stay, while a menu of several lines goes from all pages."""
    menu = ["Home", "News from the city", "About us"]
    page = [" ".join(prose(100 + i, 12)) for i in range(20)]
    texts = ["\n".join(page)] * 12
    for i in range(12):
        edited = [line if k != i else " ".join(prose(200 + i, 12)) for k, line in enumerate(page)]
        texts.append("\n".join([*menu, f"site {i}", *edited]))
    texts += ["\n".join([*menu, " ".join(prose(300 + i, 60))]) for i in range(12)]
    pages = spark.createDataFrame([(i, t, f"s{i % 12}") for i, t in enumerate(texts)],
                                  "doc_id long, text string, source string")
    cut = line_dedup.strip_boilerplate(pages, min_sites=10)
    left = {r.doc_id: r.text for r in cut.collect()}
    assert all(left[i] == texts[i].removeprefix("\n".join(menu) + "\n") for i in left)
    groups = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(cut).collect()}
    assert {groups[i] for i in range(24)} == {0} and all(groups[i] == i for i in range(24, 36))


def test_empty_tables(documents):
    none = documents.limit(0)
    for run in (substring_dedup.remove_repeated_passages, suffix_dedup.remove_repeated_strings,
                near_dedup.near_duplicates, line_dedup.strip_boilerplate):
        assert run(none).count() == 0
