"""Decontamination, classifiers, rules and mixing on small made-up tables."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EXTRA, documents, odd_rows, prose
from tickspark.llm import decontaminate
from tickspark.llm.decontaminate import benchmark_matches, without_benchmark
from tickspark.llm.language import identify_language
from tickspark.llm.mixing import mix_sources, repetition_rates
from tickspark.llm.quality import score_quality, without_low_quality
from tickspark.llm.rules import judge_documents
from tickspark.llm.urls import judge_urls

ITEMS = [("q1", prose(500, 25)), ("q2", prose(501, 4)), ("q3", None), ("q4", ""), ("q1", prose(500, 25)), ("q5", prose(502, 12))]


def brute_matches(text, window=10):
    """Hit words and items of a text, window by window."""
    words, hit, items = (text or "").lower().split(), set(), set()
    for item, passage in ITEMS:
        asked = (passage or "").split()
        size = min(window, len(asked))
        for k in range(len(asked) - size + 1 if asked else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == asked[k:k + size]:
                    items.add(item)
                    hit.update(range(at, at + size))
    return len(hit), items


@pytest.mark.parametrize("block_words", [1_000_000, 20])
def test_benchmark_passages(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    item = ITEMS[0][1].split()
    rows = [(1, f"{prose(1, 20)} {' '.join(item[5:20]).upper()} {prose(2, 20)}"), (2, " ".join(item[:9])), (3, ITEMS[1][1]),
            (4, f"{ITEMS[5][1]} {ITEMS[5][1]} {ITEMS[0][1]}"), (5, prose(3, 200))]
    docs, items = documents(spark, rows + odd_rows()[1:]), spark.createDataFrame(ITEMS, "item_id string, text string")
    found = {row.doc_id: row for row in benchmark_matches(docs, items).collect()}
    for doc_id, text in rows:
        assert (found[doc_id].n_hit, {match.item_id for match in found[doc_id].matches}) == brute_matches(text)
    assert found[901].n_words == found[902].n_words == 0
    assert {row.doc_id for row in without_benchmark(docs, items).collect()} == {2, 5, *range(901, 907)}


def test_rows_without_an_id_are_judged_by_their_text(spark):
    held, clean = f"{prose(1, 20)} {ITEMS[0][1]}", prose(3, 50)
    docs = documents(spark, [(None, held), (None, clean), (None, None), (1, held), (1, clean), (2, clean)])
    left = without_benchmark(docs, spark.createDataFrame(ITEMS, "item_id string, text string")).collect()
    assert sorted((row.doc_id or 0, row.text or "") for row in left) == [(0, ""), (0, clean), (2, clean)]


def test_known_words_without_a_passage(spark):
    """Words of the benchmark in another order match nothing."""
    shuffled = " ".join(sorted(ITEMS[0][1].split()))
    found = benchmark_matches(documents(spark, [(1, shuffled)]), spark.createDataFrame(ITEMS[:1], "item_id string, text string"))
    assert found.first().n_hit == 0


def test_quality_learns_to_tell_prose_from_junk(spark):
    rng = random.Random(4)
    junk = lambda: " ".join(rng.choices(["$$", "##", "a", "CLICK", "!!!", "9"], k=60))
    rows = [(k, prose(k, 70) + "." if k % 2 else junk()) for k in range(400)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)] + [(301, None)], "doc_id bigint, label int")
    docs = documents(spark, rows + odd_rows())
    scores = {row.doc_id: row.score for row in score_quality(docs, labels).collect()}
    assert all(0 <= score <= 1 for score in scores.values()) and scores[901] == scores[902]
    assert sum((scores[k] >= 0.5) == bool(k % 2) for k in range(300, 400)) >= 97
    kept = {row.doc_id for row in without_low_quality(docs, labels).collect()}
    assert len(kept & set(range(1, 400, 2))) >= 190 and len(kept & set(range(0, 400, 2))) <= 5


def test_quality_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    assert {row.score for row in score_quality(documents(spark, odd_rows()), labels).collect()} == {0.5}


def test_language_of_held_out_texts(spark):
    letters = {"xa": "aeioubdg", "xb": "uyöåkstr", "xc": "абвгдежз"}
    rng = random.Random(5)
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(20))
    rows = [(k, text(lang), None, lang) for k, lang in enumerate(list(letters) * 60)]
    found = {row.doc_id: row for row in identify_language(
        documents(spark, rows + [(901, None), (902, ""), (903, "12 !?")]), documents(spark, rows[:120])).collect()}
    assert sum(found[row[0]].lang_pred == row[3] for row in rows[120:]) >= 58
    assert {(found[k].lang_pred, found[k].score) for k in (901, 902, 903)} == {("und", 0.0)}
    assert identify_language(documents(spark, rows[:3]), documents(spark, [])).first().lang_pred == "und"


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow")],
                                  "host string, path string, verdict string")
    urls = {"http://a.com/x/1": "block", "https://B.A.com/x/?q": "allow", "http://c.a.com/x/": "block", "http://a.com/y": "allow",
            "http://aa.com/x/1": "allow", "a.com/x/1": "allow", "": "allow", None: "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = judge_urls(pages, rules).collect()
    assert {row.url: row.verdict for row in found} == urls
    assert {row.url: row.rule for row in found}["http://aa.com/x/1"] == "com/"
    assert judge_urls(pages, rules.limit(0)).where("rule is null and verdict = 'allow'").count() == len(urls)


def test_common_lines_count_documents_not_rows(spark):
    footer = prose(600, 60)
    rows = [(k, f"{prose(k, 55)}\n{footer}\n{footer}", "a") for k in range(4)] + [(10, f"{prose(10, 90)}\n{footer}", "b")] * 5
    found = {row.doc_id: row for row in judge_documents(
        documents(spark, rows + odd_rows()), most_documents=3, least_left=0.5, most_repeated=1).collect()}
    assert all(found[k].n_common_words == 120 and not found[k].kept for k in range(4))
    assert found[10].n_common_words == 0 and found[10].kept
    assert all(found[k].removed_lines == [1, 2] and found[k].text == rows[k][1].split("\n")[0] for k in range(4))
    assert found[10].removed_lines == [] and found[10].text == rows[-1][1] and found[901].text is None
    assert found[901].base_failed and found[905].n_words == 30_000


def test_copies_follow_the_rates(spark):
    rows = [(k, prose(k, 10), "large" if k % 10 else "small") for k in range(4000)]
    docs = documents(spark, rows + odd_rows()[1:4])
    rates = {row.source: row.rate for row in repetition_rates(docs, {"large": 1, "small": 1}).collect()}
    mixed = mix_sources(docs, {"large": 1, "small": 1})
    for source, size in (("large", 3600), ("small", 400)):
        want = rates[source] * size
        assert abs(mixed.where(F.col("source") == source).count() - want) < 5 * math.sqrt(want)
    assert mixed.select(*EXTRA).first().row == "ROW"
    assert mixed.groupBy("doc_id", "text").agg(F.max("copy") == F.count("*")).where("not (max(copy) = count(1))").count() == 0
    assert sorted(map(tuple, mixed.select("doc_id", "copy").collect())) == sorted(
        map(tuple, mix_sources(docs.repartition(3), {"large": 1, "small": 1}).select("doc_id", "copy").collect()))


@pytest.mark.parametrize("job", [judge_documents, mix_sources])
def test_empty_table(spark, job):
    assert job(documents(spark, [])).count() == 0


def test_benchmark_removal_keeps_columns_of_any_name(spark):
    passage = " ".join(f"word{k}" for k in range(12))
    docs = spark.createDataFrame([(1, f"so {passage} on", 5, "a", 7), (2, "nothing of it", 6, "b", 8), (None, passage, 7, "c", 9)],
                                 "doc_id bigint, text string, of_affected int, affected_text string, `a.b` int")
    kept = without_benchmark(docs, spark.createDataFrame([("x", passage)], "item_id string, text string"))
    assert kept.columns == docs.columns
    assert [tuple(row) for row in kept.collect()] == [(2, "nothing of it", 6, "b", 8)]
