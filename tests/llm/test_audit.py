"""Text counts and the audit of filters against plain versions."""

import random
import re
from itertools import permutations

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.texts import documents, odd_rows, prose
from tickspark.llm.audit import audit_filters, count_texts, failed_filters

BLANK = r"[^\x20\x09-\x0D]+"


def test_counts_equal_a_plain_version():
    drawn, parts = random.Random(1), ["a", "b", " ", "\n", "\x1c", "\x85", "é", "漢", "A", "#", "aaaaaaaa", "aaaaaaaab" * 9, "Z"]
    texts = ["", *("".join(drawn.choices(parts, k=drawn.randint(0, 30))) for _ in range(3000)), ""]
    found = zip(*(values.tolist() for values in count_texts(pa.array(texts, pa.large_string()))))
    for text, counts in zip(texts, found, strict=True):
        words = re.findall(BLANK, text)
        assert counts == (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text)))


def plain_fails(doc_id, text, rows):
    words = re.findall(BLANK, text)
    smaller = [other for other, same in rows if same == text and other is not None and (doc_id is None or other < doc_id)]
    return "".join(letter for letter, fails in zip("ABCDE", [
        len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        bool(re.search("[#$%&*|]", text)), bool(smaller)]) if fails)


def test_audit_equals_a_plain_version(spark):
    varied = lambda seed, length: " ".join(f"w{(seed * 7919 + k) % 5000}" for k in range(length))
    rows = [(1, varied(1, 120)), (2, varied(1, 120)), (3, varied(2, 130) + " #"), (4, varied(3, 99)), (5, prose(4, 300)),
            (6, varied(5, 200).upper()), (7, varied(5, 200).upper()), (8, varied(6, 150)), (0, varied(6, 150))] + odd_rows()
    rows = [(row[0], row[1]) for row in rows]
    docs = documents(spark, rows).withColumn("part", F.when(F.col("doc_id") % 2 == 0, "even").otherwise(""))
    failed = failed_filters(docs).withColumn("good", F.col("doc_id") % 3 == 0).withColumn("toxic", F.col("doc_id") == 2)
    found = {(row.part, row.filter_order, row.step): row for row in audit_filters(failed).collect()}
    texts = [(doc_id, text or "") for doc_id, text in rows]
    judged = [("even" if doc_id is not None and doc_id % 2 == 0 else "", doc_id, plain_fails(doc_id, text, texts)) for doc_id, text in texts]
    assert len(found) == 2 * 120 * 5
    removed_by = {}
    for part in ("", "even"):
        here = [(doc_id, fails) for of, doc_id, fails in judged if of == part]
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                before = set(order[:step - 1])
                left = [(doc_id, fails) for doc_id, fails in here if not before & set(fails)]
                gone = [doc_id for doc_id, fails in left if letter in fails]
                row = found[part, order, step]
                assert (row.kept, row.removed) == (len(left) - len(gone), len(gone))
                assert row.redundant == sum(letter in fails for _, fails in here) - len(gone)
                assert row.unique_fails == sum(fails == letter for _, fails in here)
                assert row.good_lost == sum(doc_id is not None and doc_id % 3 == 0 for doc_id in gone)
                assert row.toxic_lost == gone.count(2)
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(gone)
    assert all(row.shapley == removed_by[part, order[step - 1]] for (part, order, step), row in found.items())


def test_audit_of_no_documents(spark):
    empty = documents(spark, []).withColumn("part", F.lit(""))
    assert audit_filters(failed_filters(empty).withColumn("good", F.lit(True)).withColumn("toxic", F.lit(True))).count() == 0
