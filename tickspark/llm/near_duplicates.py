"""Near-duplicate documents: circulant MinHash, banding, and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.llm.linking import differing_bits, linked_groups
from tickspark.llm.minhash import band_keys, signature
from tickspark.llm.rules import BLANKS
from tickspark.llm.storage import saved
from tickspark.llm.words import SPACED, mix, shingles, slices, split_words

#: At a similarity of 0.85, a pair shares no band about 3 times in a million; at 0.8, 6 times in ten thousand.
BANDS = 40
ROWS = 8
#: 64-bit words of the sketch that bounds how far two sets differ.
SKETCH_WORDS = 16


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    runs, bounds = shingles(split_words(texts, SPACED), size)
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield np.unique(runs[start:end])


def parity_sketch(found: np.ndarray) -> np.ndarray:
    """One bit per hash bucket: whether it holds an odd number of the set's shingles.

    Each shingle that only one of two sets has changes one bit, so sets differ
    in at least as many shingles as their sketches do in bits.
    """
    odd = np.bincount((found & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signer(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                counts, sets, keys, sketches = [], [], [], []
                for found in _sets(texts, size):
                    counts.append(len(found))
                    # Equal sets have equal sums; two sums of 64 bits tell all others apart.
                    sets.append(found.sum(dtype=np.uint64).tobytes() + mix(found).sum(dtype=np.uint64).tobytes())
                    keys.append(band_keys(signature(found, BANDS * ROWS), ROWS) if len(found) else [])
                    sketches.append(parity_sketch(found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), batch.column(2).slice(row, len(texts)),
                     pa.array(counts, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                     pa.array(sketches, pa.list_(pa.int64()))],
                    ["doc_id", "text_hash", "n_shingles", "set", "keys", "sketch"])
    return run


def _similar(size: int, percent: int) -> Callable:
    """Keep the pairs whose texts' sets share ``percent`` of their union at least."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(len(batch), bool)
            lefts = (one for _, texts in slices(batch.column(2)) for one in _sets(texts, size))
            rights = (one for _, texts in slices(batch.column(3)) for one in _sets(texts, size))
            for row, (left, right) in enumerate(zip(lefts, rights)):
                both = len(np.intersect1d(left, right, assume_unique=True))
                linked[row] = 100 * both >= percent * (len(left) + len(right) - both)
            yield batch.select([0, 1]).filter(pa.array(linked))
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id bigint, text) whose word shingles overlap.

    Two documents are linked if the sets of their shingles share at least
    ``percent`` per cent of their union; a text of fewer words has all its words
    as one shingle. Words are separated by ASCII blanks and compared without
    regard to ASCII case. Returns one row per row of ``docs``: doc_id,
    n_shingles, component_id (the smallest id reachable over links), text_hash,
    group_id (one number per group, null without shingles) and kept, true for
    the document that names its component.

    Texts that are null, empty or blank have no shingles and link with nothing.
    Rows without an id are grouped too, and kept only if no row of their group
    has one. Rows that repeat an id are judged one by one, by their own texts.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash"))
    signed = saved(docs.mapInArrow(_signer(shingle_words), (
        "doc_id bigint, text_hash bigint, n_shingles bigint, set binary, keys array<bigint>, sketch array<bigint>")), "signatures")
    # Equal sets count as one item from here on; any of their texts stands for all.
    sets = saved(signed.where("n_shingles > 0").groupBy("set").agg(
        F.min("doc_id").alias("first_doc"), F.first(F.struct("doc_id", "text_hash")).alias("text"),
        F.first(F.struct(F.col("n_shingles").alias("size"), "sketch")).alias("about"), F.first("keys").alias("keys")).withColumn("id", F.xxhash64("set")), "sets")
    buckets = sets.select(F.explode("keys").alias("key"), "id")

    def may_link(a: Column, b: Column) -> Column:
        # Sets of sizes a and b at the least similarity differ in (a + b) (100 - percent) / (100 + percent) shingles.
        return differing_bits(a.sketch, b.sketch, SKETCH_WORDS) * (100 + percent) <= (a.size + b.size) * (100 - percent)

    def confirm(pairs: DataFrame, _: DataFrame) -> DataFrame:
        needed = (pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(sets, "id")
                  .select("id", F.col("text.doc_id").alias("of_doc"), F.col("text.text_hash").alias("of_text")))
        texts = saved(docs.join(needed, (F.col("text_hash") == F.col("of_text")) & F.col("doc_id").eqNullSafe(F.col("of_doc")))
                      .select("id", "text").dropDuplicates(["id"]), "texts")
        return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                .select("a", "b", "text_a", "text_b").mapInArrow(_similar(shingle_words, percent), "a bigint, b bigint"))

    groups = linked_groups(buckets, lambda ids: sets.join(ids, "id").select("id", "about"), may_link, confirm)
    placed = saved(sets.select("set", "id", "first_doc").join(groups, "id", "left")
                   .select("set", "first_doc", F.coalesce("component", "id").alias("group_id")), "placed")
    firsts = placed.groupBy("group_id").agg(F.min("first_doc").alias("component_id"))
    named = placed.join(firsts, "group_id").select("set", "group_id", "component_id")
    return (signed.select("doc_id", "n_shingles", "text_hash", "set").join(named, "set", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"), "text_hash", "group_id")
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest doc_id.

    Rows without words all stay. All columns are kept.
    """
    found = near_duplicates(docs, shingle_words, percent).select(
        F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"), "group_id")
    chosen = found.where("group_id is not null").groupBy("group_id").agg(
        F.min_by(F.struct("of_doc", "of_text"), F.struct(F.col("of_doc").isNull(), "of_doc", "of_text")).alias("row"))
    # The whole row travels as one column, so its column names clash with none of these.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
                       F.coalesce(F.translate("text", BLANKS, "") != "", F.lit(False)).alias("worded"))
    chosen = chosen.select("row.of_doc", "row.of_text")
    one = (rows.where("worded").join(chosen, (F.col("text_hash") == F.col("of_text")) & F.col("doc_id").eqNullSafe(F.col("of_doc")))
           .dropDuplicates(["of_doc", "of_text"]))
    return one.select("row.*").unionByName(rows.where("not worded").select("row.*"))
