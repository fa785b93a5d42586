"""Packing and token alignment against plain per-document versions."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import documents, odd_rows, prose
from tickspark.llm import packing
from tickspark.llm.alignment import align_tokenizers, link_scores
from tickspark.llm.packing import near_equal_parts, pack_documents
from tickspark.llm.tokens import BYTE_LEVEL, PIECES, byte_tokenizer, piece_tokenizer, vocabulary_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
#: Made up for the tests: special strings, line ends, other scripts, half a word's bytes, the space sign of one tokenizer.
TEXTS = ["<|endoftext|> is text here", "a  b\n\n c\t", "naïve 漢字 😀 1234", "</s><unk>", "a ▁ sign", " ", "\n", "it's IT'S",
         "x" * 3000]


def test_both_libraries_give_the_same_ids():
    for plain in (False, True):
        tokenizer = byte_tokenizer(vocabulary_path(None, BYTE_LEVEL), plain)
        assert tokenizer.fast is not None
        for text in [*TEXTS, " " * 20_000 + "x"]:
            assert tokenizer.encode(text) == tokenizer.exact.encode(text, add_special_tokens=False).ids


def plain_alignment(text):
    """Links and groups of one text, token by token."""
    one, two = byte_tokenizer(vocabulary_path(None, BYTE_LEVEL), True), piece_tokenizer(vocabulary_path(None, PIECES))
    sides, whole = [], (" " + (text or "")).encode()
    for tokenizer, ids in ((one, one.encode(" " + (text or ""))), (two, two.encode_all([text or ""])[0])):
        spans, at = [], 0
        for number in ids:
            spans.append((number, at, at + len(tokenizer.token_bytes[number])))
            at = spans[-1][2]
        if not text or b"".join(tokenizer.token_bytes[number] for number in ids) != whole:
            return [], [], [], []
        sides.append(spans)
    links = [(a, b) for a, start, end in sides[0] for b, first, last in sides[1] if start < last and first < end]
    shared = sorted({end for _, _, end in sides[0]} & {end for _, _, end in sides[1]})
    groups = [[[str(number) for number, _, end in side if low < end <= high] for side in sides]
              for low, high in zip([0, *shared], shared)]
    return sides[0], sides[1], links, groups


def test_alignment_equals_a_plain_version(spark):
    rows = [(k, text) for k, text in enumerate([*TEXTS[:-1], *(prose(k, 40) for k in range(6)), prose(1, 40)])]
    docs = documents(spark, rows + [row for row in odd_rows() if row[0] != 905]).repartition(3)
    aligned, runs = align_tokenizers(docs)
    found = aligned.join(link_scores(runs), ["block", "at"], "left").select("doc_id", "n_a", "n_b", "n_links", "n_groups", "groups", "n_best", "count_sum").collect()
    texts = [(row.doc_id, row.text) for row in docs.collect()]
    plain = {text: plain_alignment(text) for _, text in texts}
    counts = Counter(link for _, text in texts for link in plain[text][2])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = []
    for doc_id, text in texts:
        a, b, links, groups = plain[text]
        expected.append((doc_id, len(a), len(b), len(links), len(groups),
                         ";".join("|".join(",".join(side) for side in group) for group in groups),
                         sum(counts[link] == highest[link[1]] for link in links) or None, sum(counts[link] for link in links) or None))
    order = lambda row: tuple(str(value) for value in row)
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)


def test_alignment_of_no_documents(spark):
    aligned, runs = align_tokenizers(documents(spark, []))
    assert aligned.count() == link_scores(runs).count() == 0


def test_parts_are_nearly_equal():
    random = np.random.default_rng(1)
    assert sorted(np.bincount(near_equal_parts(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]
    for parts in (1, 2, 7, 100):
        sizes = random.integers(1, 500, 800)
        sums = np.bincount(near_equal_parts(sizes, parts), sizes, minlength=parts)
        assert sums.sum() == sizes.sum() and np.ptp(sums) < 60
    assert len(near_equal_parts(np.array([], np.int64), 3)) == 0


@pytest.mark.parametrize("window, group", [(1024, 1024), (16, 4), (1, 4)])
def test_packing_loses_no_token(spark, monkeypatch, window, group):
    monkeypatch.setattr(packing, "GROUP", group)
    texts = {k: text for k, text in enumerate([*TEXTS, None, "", *(prose(k, 5 * k) for k in range(40))])}
    docs = documents(spark, list(texts.items())).repartition(3)
    pieces = pack_documents(docs, window=window).collect()
    encode = byte_tokenizer(vocabulary_path(None, BYTE_LEVEL)).encode
    for doc_id, text in texts.items():
        parts = sorted((row for row in pieces if row.doc_id == doc_id), key=lambda row: row.start)
        ids = np.concatenate([np.frombuffer(row.ids, "<u4") for row in parts]).tolist()
        assert ids == [*encode(text or ""), 0] and {row.doc_tokens for row in parts} == {len(ids)}
        assert [row.start for row in parts] == np.cumsum([0, *(row.length for row in parts)])[:-1].tolist()
    for sequence in {row.sequence_id for row in pieces}:
        parts = sorted((row for row in pieces if row.sequence_id == sequence), key=lambda row: row.offset)
        assert [row.offset for row in parts] == np.cumsum([0, *(row.length for row in parts)])[:-1].tolist()
        assert sum(row.length for row in parts) <= window


def test_packing_pads_little(spark):
    docs = documents(spark, [(k, prose(k, 37 * k % 900)) for k in range(2000)]).coalesce(1)
    sums = pack_documents(docs).groupBy("sequence_id").sum("length").collect()
    assert sum(row[1] for row in sums) > 0.985 * 1024 * len(sums)


def test_packing_no_documents(spark):
    assert pack_documents(documents(spark, [])).count() == 0
