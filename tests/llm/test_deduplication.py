"""Near duplicates, repeated lines and repeated passages against brute-force versions."""

import random

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import drop_repeated_lines
from tests.llm.texts import EXTRA, documents, odd_rows, prose
from tickspark.llm import passages
from tickspark.llm.line_dedup import within_edits, without_repeated_lines
from tickspark.llm.near_duplicates import near_duplicates, without_near_duplicates
from tickspark.llm.passages import paragraphs, repeated_passages
from tickspark.llm.words import SPACED, split_words
from pyspark.sql import functions as F


def edited(text, count, seed):
    words, rng = text.split(), random.Random(seed)
    for at in rng.sample(range(len(words)), count):
        words[at] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def shingle_set(text, size):
    words = (text or "").lower().split()
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def groups_of(rows, size, percent):
    """The smallest id each row reaches over links between all pairs."""
    sets = [shingle_set(row[1], size) for row in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if one == group[a] else one for one in group]
    lowest = {}
    for row, one in zip(rows, group):
        if row[0] is not None:
            lowest[one] = min(lowest.get(one, row[0]), row[0])
    return [lowest.get(one) for one in group]


def test_groups_equal_brute_force(spark):
    base = prose(10, 150)
    # A cloud around one text: some copies link with it, some are just too far.
    rows = [(k, edited(base, k % 12, k)) for k in range(60)] + [(100 + k, prose(k + 50, 60)) for k in range(20)] + odd_rows()
    found = near_duplicates(documents(spark, rows), shingle_words=3, percent=85).collect()
    want = groups_of(rows, 3, 85)
    assert sorted(((r.doc_id or -1, r.component_id or -1, r.n_shingles) for r in found)) == sorted(
        (row[0] or -1, group or -1, len(shingle_set(row[1], 3))) for row, group in zip(rows, want))


def test_one_document_of_each_group_stays(spark):
    base = prose(11, 200)
    rows = [(5, base), (3, base), (4, edited(base, 1, 1)), (9, prose(12, 200))] + odd_rows()
    kept = without_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id or -1 for row in kept) == [-1, 3, 9, 901, 902, 903, 904, 905, 906]
    assert all(row.of_text == "OF_TEXT" for row in kept)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_banded_edit_distance(spark, edits):
    rng = random.Random(edits)
    pairs = [("".join(rng.choices("abé", k=rng.randrange(9))), "".join(rng.choices("abé", k=rng.randrange(9)))) for _ in range(300)]
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", within_edits(F.col("a"), F.col("b"), edits).alias("near"))
    assert all(row.near == (edit_distance(row.a, row.b) <= edits) for row in rows.collect())


def test_repeated_lines_go(spark):
    line = "subscribe to our weekly letter for more"
    variants = [line, line.upper(), "  " + line, line.replace("weekly", "weakly"), line[2:], line + "!?", "x" + line[:-1] + "y"]
    rows = [(k, f"{prose(k, 30)}\n{variant}\n{prose(k + 99, 30)}") for k, variant in enumerate(variants)]
    other = (50, f"{prose(50, 30)}\nsubscribe to our daily paper for more\nshort")
    found = {row.doc_id: row for row in without_repeated_lines(documents(spark, rows + [other] + odd_rows())).collect()}
    assert found[0].removed_lines == [] and found[0].text == rows[0][1]
    for doc_id, text in rows[1:]:
        assert found[doc_id].removed_lines == [1] and found[doc_id].text.split("\n") == text.split("\n")[::2]
    assert found[50].text == other[1] and found[50].of_doc == "OF_DOC"
    assert found[901].text is None and found[902].text == ""


def test_lines_go_whatever_their_share(spark):
    lines = [prose(k, 12) for k in range(6)]
    docs = documents(spark, [(1, "\n".join(lines[:5])), (2, "\n".join(lines[:5])), (3, "\n".join(lines[1:])), (4, ""), (5, None)])
    found = {row.doc_id: row for row in without_repeated_lines(docs).collect()}
    assert found[1].text == "\n".join(lines[:5]) and found[2].text == "" and found[3].text == lines[5]
    assert found[2].removed_lines == [0, 1, 2, 3, 4] and found[3].removed_lines == [0, 1, 2, 3]
    # Only a text that lost all its lines leaves the corpus.
    assert {row.doc_id for row in drop_repeated_lines(spark, docs, "").collect()} == {1, 3, 4, 5}


def test_repeated_lines_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    base = [prose(k + 2000, 5) for k in range(10)] + ["Read on", "menu", "buy now", " "]

    def varied(line):
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice(["", "q", line[at].upper() + "z"]) + line[at + 1:] or "x"
        return line

    rows = [(k, "\n".join(varied(rng.choice(base)) for _ in range(6))) for k in range(30)]
    lines = [(doc_id, at, line.strip().lower()) for doc_id, text in rows for at, line in enumerate(text.split("\n")) if line.strip()]
    kind = list(range(len(lines)))
    for b, (_, _, right) in enumerate(lines):
        for a, (_, _, left) in enumerate(lines[:b]):
            if kind[a] != kind[b] and (left == right or min(len(left), len(right)) >= 20 and edit_distance(left, right) <= 2):
                low, high = sorted((kind[a], kind[b]))
                kind = [low if one == high else one for one in kind]
    expected = {doc_id: [] for doc_id, _ in rows}
    for place, (doc_id, at, _) in enumerate(lines):
        if kind[place] != place:
            expected[doc_id].append(at)
    assert {row.doc_id: row.removed_lines for row in without_repeated_lines(documents(spark, rows)).collect()} == expected


def test_shared_passages_are_found(spark):
    passage = prose(70, 60)
    rows = [(k, f"{prose(k + 200, 40 + k)} {edited(passage, k % 2, k)} {prose(k + 300, 50)}") for k in range(6)]
    clean = [(20 + k, prose(k + 400, 150)) for k in range(10)]
    found = repeated_passages(documents(spark, rows + clean + odd_rows())).collect()
    assert {row.doc_id for row in found} == {1, 2, 3, 4, 5}
    for row in found:
        start = 40 + row.doc_id
        assert row.kept_doc_id < row.doc_id and start - 6 <= row.start_word and row.start_word + row.n_words <= start + 66


def test_passages_go_from_end_to_end(spark):
    passages = [prose(800 + k, 60) for k in range(20)]
    rows = [(k, f"{prose(k + 1000, 70)} {text} {prose(k + 1100, 70)}") for k, text in enumerate(passages)]
    again = [(100 + k, f"{prose(k + 1200, 50)} {text} {prose(k + 1300, 50)}") for k, text in enumerate(passages)]
    found = {row.doc_id: row for row in repeated_passages(documents(spark, rows + again)).collect()}
    assert found.keys() == {doc_id for doc_id, _ in again}
    for doc_id, row in found.items():
        # The words next to a passage may agree by chance.
        assert row.kept_doc_id == doc_id - 100 and 48 <= row.start_word <= 50 and 110 <= row.start_word + row.n_words <= 112


def test_copies_of_short_texts_are_found(spark):
    texts = [prose(2000 + size, size) for size in range(1, 50)]
    rows = [(k + 100 * copy, text) for copy in (0, 1) for k, text in enumerate(texts)]
    found = sorted(tuple(row) for row in repeated_passages(documents(spark, rows)).collect())
    assert found == [(k + 100, 0, k + 1, k) for k in range(49)]


def test_passages_with_a_changed_word_are_found(spark):
    passages = [prose(3000 + k, 60).split() for k in range(100)]
    rows = [(k, f"{prose(k + 4000, 70)} {' '.join(words)} {prose(k + 4100, 70)}") for k, words in enumerate(passages)]
    rows += [(1000 + k, " ".join([prose(k + 4200, 50), *words[:30], "changed", *words[31:], prose(k + 4300, 50)])) for k, words in enumerate(passages)]
    found = {row.doc_id for row in repeated_passages(documents(spark, rows)).collect()}
    assert found <= set(range(1000, 1100)) and len(found) >= 95


def test_crowds_of_edited_copies_are_not_compared_pair_by_pair(spark, monkeypatch):
    text, pairs, link = prose(5000, 90), [], passages.linked_groups

    def counting(buckets, describe, may_link, confirm, *more):
        def counted(candidates, about):
            pairs.append(candidates.count())
            return confirm(candidates, about)
        return link(buckets, describe, may_link, counted, *more)

    monkeypatch.setattr(passages, "linked_groups", counting)
    rows = [(k, edited(text, 3, k)) for k in range(1000)]
    found = repeated_passages(documents(spark, rows)).collect()
    assert len({row.doc_id for row in found}) > 950
    assert sum(pairs) < 60 * len(rows)


def test_dealing_crowds_grows_with_the_texts(spark, monkeypatch):
    made, link = [], passages.linked_groups

    def counting(buckets, describe, may_link, confirm, narrow):
        def counted(crowded):
            dealt, known = narrow(crowded)
            made.append(dealt.count())
            return dealt, known
        return link(buckets, describe, may_link, confirm, counted)

    monkeypatch.setattr(passages, "linked_groups", counting)
    for copies in (30, 150):
        rows = [(1000 * kind + k, edited(prose(6000 + kind, 90), 3, k)) for kind in range(5) for k in range(copies)]
        assert len({row.doc_id for row in repeated_passages(documents(spark, rows)).collect()}) > 4 * copies
    small, large = made
    assert 0 < large < 8 * small


def test_like_passages_share_a_stretch():
    rng, alike = np.random.default_rng(1), 0
    for _ in range(3000):
        a = rng.integers(0, 1 << 24, 90).astype(np.uint32)
        b = a.copy()
        # Both begin with the same run; one word is changed, added or missing, and the match ends somewhere on either side.
        at = 30 + rng.integers(5, 31)
        b = [np.concatenate([a[:at], [7], a[at + 1:]]), np.concatenate([a[:at], [7], a[at:-1]]),
             np.concatenate([a[:at], a[at + 1:], [7]])][rng.integers(3)].astype(np.uint32)
        b[:rng.integers(0, 31)] = 8
        b[rng.integers(56, 91):] = 9
        places = [{"before": 30, "n_words": 30, "words": passages._packed(one)} for one in (a, b)]
        batch = pa.RecordBatch.from_pydict({"a": [1], "b": [2], "place_a": places[:1], "place_b": places[1:]})
        if passages._jaccard(a[30:60], b[30:60]) >= 0.65 and next(passages._alike(0.8)(iter([batch]))).num_rows:
            alike += 1
            rows, keys = passages.stretches(places)
            assert set(keys[rows == 0]) & set(keys[rows == 1])
    assert alike > 500


def test_overlapping_paragraphs_keep_their_keys():
    for seed in range(20):
        found = paragraphs(split_words(pa.array([prose(seed, 400)], pa.large_string()), SPACED))
        assert all(found[name].null_count == 0 for name in found)


@pytest.mark.parametrize("job", [near_duplicates, without_near_duplicates, without_repeated_lines, repeated_passages])
def test_empty_table(spark, job):
    assert job(documents(spark, [])).count() == 0


def test_extra_columns_are_kept(spark):
    docs = documents(spark, [(1, prose(1, 60))])
    for job in (without_near_duplicates, without_repeated_lines):
        assert [job(docs).first()[name] for name in EXTRA] == [name.upper() for name in EXTRA]
