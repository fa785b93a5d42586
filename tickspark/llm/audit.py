"""Count words, capitals, characters and symbols of texts, and audit how filters on them interact.

Texts are counted by a finite-state transducer over their UTF-8 bytes: a table
gives, for each state (between words, or inside one) and byte, what the byte
begins, ends or counts as. As the state only tells whether the byte before
belongs to a word, one table look-up per byte runs over a whole Arrow column.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.llm.storage import saved
from tickspark.llm.words import SPACED, buffers, mix, slices

BEGINS, ENDS, CHARACTER, CAPITAL, SYMBOL = 1, 2, 4, 8, 16
SYMBOLS = b"#$%&*|"
#: Words up to this many bytes are compared eight bytes at a time, all at once.
SHORT = 64

TEXT_COUNTS = "n_words bigint, n_distinct bigint, n_capitals bigint, n_chars bigint, n_symbols bigint"


def _transducer() -> np.ndarray:
    """What a byte gives out, by 256 * state + byte; state 1 is inside a word."""
    table = np.zeros((2, 256), np.uint8)
    table[0, SPACED] |= BEGINS
    table[1, ~SPACED] |= ENDS
    # All bytes but the later ones of a character, 10xxxxxx.
    table[:, (np.arange(256) & 0xC0) != 0x80] |= CHARACTER
    table[:, ord("A"):ord("Z") + 1] |= CAPITAL
    table[:, list(SYMBOLS)] |= SYMBOL
    return table.ravel()


TRANSDUCER = _transducer()


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, of_text: np.ndarray, texts: int) -> np.ndarray:
    """How many different words each text has.

    All words enter one open hash table at once. A word that finds its place
    taken is compared with the holder byte by byte; if they differ, or belong to
    different texts, it goes on to the next place.
    """
    lengths = ends - starts
    eights = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)

    def eight(words: np.ndarray, at: int) -> np.ndarray:
        """Eight bytes of each word from ``at`` on as a number, zeros after its end."""
        left = np.minimum(lengths[words] - at, 8).astype(np.uint64)
        return eights[starts[words] + at].view(np.uint64)[:, 0] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left))

    def equal(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        same = (of_text[one] == of_text[other]) & (lengths[one] == lengths[other]) & (hashes[one] == hashes[other])
        for at in range(0, SHORT, 8):
            rows = np.flatnonzero(same & (lengths[one] > at) & (one != other))
            same[rows] = eight(one[rows], at) == eight(other[rows], at)
        for row in np.flatnonzero(same & (lengths[one] > SHORT) & (one != other)):
            a, b, length = starts[one[row]], starts[other[row]], lengths[one[row]]
            same[row] = np.array_equal(data[a:a + length], data[b:b + length])
        return same

    hashes = mix(of_text.astype(np.uint64) << np.uint64(32) | lengths.astype(np.uint64))
    for at in range(0, SHORT, 8):
        longer = np.flatnonzero(lengths > at)
        hashes[longer] = mix(hashes[longer] + eight(longer, at))
    for word in np.flatnonzero(lengths > SHORT):
        hashes[word] += np.uint64(zlib.crc32(data[starts[word]:ends[word]]))

    size = 1 << int(2 * len(starts) + 1).bit_length()
    table = np.full(size, -1, np.int64)
    place = (hashes & np.uint64(size - 1)).astype(np.int64)
    waiting, counts = np.arange(len(starts)), np.zeros(texts, np.int64)
    while len(waiting):
        free = waiting[table[place[waiting]] < 0]
        table[place[free]] = free
        holder = table[place[waiting]]
        counts += np.bincount(of_text[waiting[waiting == holder]], minlength=texts)
        waiting = waiting[~equal(waiting, holder)]
        place[waiting] = (place[waiting] + 1) & (size - 1)
    return counts


def count_texts(texts: pa.Array) -> list[np.ndarray]:
    """Per text of a ``large_string`` column without nulls: words, different words, capitals, characters, symbols."""
    data, offsets = buffers(texts)
    inside = SPACED[data]
    state = np.zeros(len(data), np.int64)
    state[1:] = inside[:-1]
    # Each text begins between words, whatever the text before it ends with.
    begins = offsets[:-1][offsets[:-1] < len(data)]
    state[begins] = 0
    out = TRANSDUCER[state * 256 + data]
    starts = np.flatnonzero(out & BEGINS)
    # A word ends at a blank or with its text.
    closed = np.zeros(len(data) + 1, bool)
    closed[:-1] = (out & ENDS) > 0
    last = offsets[1:][(np.diff(offsets) > 0)]
    closed[last] |= inside[last - 1]
    ends = np.flatnonzero(closed)
    of_text = np.searchsorted(offsets, starts, side="right") - 1

    def per_text(kind: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(out & kind), offsets))

    later_bytes = np.concatenate([[0], np.cumsum((out & CHARACTER) == 0)])[offsets]
    return [np.bincount(of_text, minlength=len(texts)), distinct_words(data, starts, ends, of_text, len(texts)),
            per_text(CAPITAL), np.diff(offsets) - np.diff(later_bytes), per_text(SYMBOL)]


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its length in words, different words, capitals A-Z, characters and symbols.

    Words are runs of anything but blanks and differ by case. A null text is
    an empty one. Adds n_words, n_distinct, n_capitals, n_chars and n_symbols,
    which ``docs`` should not have.
    """
    others = [name for name in docs.columns if name != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(0)):
                counts = [pa.array(values, pa.int64()) for values in count_texts(texts)]
                kept = [batch.column(k + 1).slice(row, len(texts)) for k in range(len(others))]
                yield pa.RecordBatch.from_arrays(kept + counts, others + [field.split()[0] for field in TEXT_COUNTS.split(", ")])

    kept = docs.select(*others).schema
    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in kept]
    return docs.select("text", *others).mapInArrow(count, ", ".join([*fields, TEXT_COUNTS]))


def failed_filters(docs: DataFrame, least_words: int = 100, least_distinct: float = 0.8,
                   most_capitals: float = 0.1) -> DataFrame:
    """The filters that each document (doc_id, text, part) fails, as a string of their letters in order.

    A: fewer than ``least_words`` words. B: fewer different words than
    ``least_distinct`` of all. C: more capitals than ``most_capitals`` of its
    characters. D: any symbol. E: the same text as a document with a smaller id.
    Returns doc_id, part and fails. Null ids count as the greatest, and rows
    that are equal in id and text don't fail E because of each other.
    """
    # Written once, since two steps need it: texts are then read and counted once.
    counted = saved(with_text_counts(docs.select(
        "doc_id", "part", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))), "text-counts")
    smallest = counted.groupBy("digest").agg(F.min("doc_id").alias("smallest"))
    # The join is on digest and id together, so it meets no more rows of a text than are first of it.
    first = counted.join(smallest.select(F.col("digest").alias("of_digest"), "smallest"),
                         (F.col("digest") == F.col("of_digest")) & F.col("doc_id").eqNullSafe(F.col("smallest")), "left")
    # Shares are compared in hundredths, as whole numbers.
    hundredths = lambda share: F.lit(round(share * 100))
    failures = {"A": F.col("n_words") < least_words,
                "B": F.col("n_distinct") * 100 < F.col("n_words") * hundredths(least_distinct),
                "C": F.col("n_capitals") * 100 > F.col("n_chars") * hundredths(most_capitals),
                "D": F.col("n_symbols") > 0, "E": F.col("of_digest").isNull()}
    letters = [F.when(fails, letter).otherwise("") for letter, fails in failures.items()]
    return first.select("doc_id", "part", F.concat(*letters).alias("fails"))


def audit_filters(failed: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """What each filter removes, for every order in which the filters can be applied.

    ``failed`` has a row per document: part, fails (letters of the filters that
    it fails), and whether it is known to be good or toxic. Returns a row per
    part, filter_order and step (from 1): documents kept after the step, removed
    by it, redundant (its filter fails them, but an earlier one removed them),
    unique_fails (only its filter fails them), good_lost and toxic_lost (good
    or toxic ones among the removed), and shapley: what its filter removes,
    summed over all orders. A part has at most 2 ** len(letters) kinds of
    documents, so only these are compared with the orders.
    """
    kinds = failed.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    steps = (kinds.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters))))))
    letter = F.expr("substring(filter_order, step, 1)")
    left = F.expr("translate(substring(filter_order, 1, step - 1), fails, '') = substring(filter_order, 1, step - 1)")
    fails = F.contains("fails", letter)
    total = lambda rows, of="n": F.sum(F.when(rows, F.col(of)).otherwise(0))
    found = steps.groupBy("part", "filter_order", "step").agg(
        total(left & ~fails).alias("kept"), total(left & fails).alias("removed"), total(~left & fails).alias("redundant"),
        total(F.col("fails") == letter).alias("unique_fails"),
        total(left & fails, "good").alias("good_lost"), total(left & fails, "toxic").alias("toxic_lost"))
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
