"""Find benchmark passages in training texts with sorted suffixes of the texts.

The texts are cut into shards of whole documents. Each shard sorts its word
suffixes (a suffix array, kept to the depth of one window), and every suffix
of every benchmark item is found in it by binary search. Neighbouring finds
join into the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.llm.words import ALPHANUMERIC, slices, split_words

#: Words of benchmark items that a task holds at once (about 100 MB); more items go in further blocks.
BLOCK_WORDS = 1_000_000

MATCH = "array<struct<item_id: string, doc_word: bigint, item_word: bigint, n_words: bigint>>"


class _Items:
    """Benchmark items as word numbers, with the windows to search for."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        found = [split_words(part, ALPHANUMERIC) for _, part in slices(pa.array(texts, pa.string()))]
        self.ids = ids
        self.vocabulary = np.unique(np.concatenate([w.hashes for w in found]))
        numbers = np.searchsorted(self.vocabulary, np.concatenate([w.hashes for w in found])).astype(np.uint32) + 1
        counts = np.concatenate([np.diff(w.bounds) for w in found])
        self.window = window
        starts = np.cumsum(counts) - counts
        windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
        self.item = np.repeat(np.arange(len(ids)), windows)
        self.word = np.arange(len(self.item)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.length = np.minimum(counts, window)[self.item]
        at = (starts[self.item] + self.word)[:, None] + np.arange(window)
        inside = np.arange(window) < self.length[:, None]
        rows = np.where(inside, numbers[np.minimum(at, max(len(numbers) - 1, 0))], 0) if len(numbers) else at[:0]
        self.low = _sortable(rows)
        self.high = _sortable(np.where(inside, rows, 0xFFFFFFFF))
        self.shortest = int(self.length.min(initial=window))
        # One bit of a word's hash tells most words that are in no item at once.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.vocabulary & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers from 1; 0 for a word of no item."""
        out = np.zeros(len(hashes), np.uint32)
        likely = np.flatnonzero(self.maybe[(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
        at = np.searchsorted(self.vocabulary, hashes[likely])
        known = self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == hashes[likely]
        out[likely[known]] = at[known] + 1
        return out


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings that sort in the same order."""
    rows = np.ascontiguousarray(rows.astype(">u4"))
    return rows.view(f"S{4 * rows.shape[1]}")[:, 0]


def _shard_matches(hashes: np.ndarray, bounds: np.ndarray, items: _Items) -> np.ndarray:
    """Longest matches in one shard: rows of (text, item, word in text, word in item, words)."""
    numbers = items.numbers(hashes)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Only a suffix that begins with enough words of the benchmark can match.
    known = np.concatenate([[0], np.cumsum(numbers > 0)])
    last = len(numbers) - items.shortest
    starts = np.arange(max(last + 1, 0))
    starts = starts[(known[starts + items.shortest] - known[starts] == items.shortest)
                    & (text[starts] == text[starts + items.shortest - 1])]
    if not len(starts):
        return np.zeros((0, 5), np.int64)
    at = starts[:, None] + np.arange(items.window)
    inside = at < bounds[text[starts] + 1][:, None]
    suffixes = _sortable(np.where(inside, numbers[np.minimum(at, len(numbers) - 1)], 0))
    order = np.argsort(suffixes, kind="stable")
    suffixes, starts = suffixes[order], starts[order]
    low = np.searchsorted(suffixes, items.low, side="left")
    count = np.searchsorted(suffixes, items.high, side="right") - low
    if not count.any():
        return np.zeros((0, 5), np.int64)
    window = np.repeat(np.arange(len(low)), count)
    place = starts[np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + low[window]]
    item, word, length = items.item[window], items.word[window], items.length[window]
    order = np.lexsort((place, place - word, item))
    item, word, length, place = item[order], word[order], length[order], place[order]
    fresh = np.ones(len(place), bool)
    fresh[1:] = ((item[1:] != item[:-1]) | (place[1:] != place[:-1] + 1)
                 | (word[1:] != word[:-1] + 1) | (text[place[1:]] != text[place[:-1]]))
    first = np.flatnonzero(fresh)
    final = np.append(first[1:], len(place)) - 1
    return np.column_stack([text[place[first]], item[first], place[first] - bounds[text[place[first]]],
                            word[first], place[final] - place[first] + length[final]])


def _search(items: Broadcast) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = items.value
        for batch in batches:
            counts, matches = [], [[] for _ in range(len(batch))]
            for row, texts in slices(batch.column(1)):
                words = split_words(texts, ALPHANUMERIC)
                counts.append(np.diff(words.bounds))
                for text, item, place, word, length in _shard_matches(words.hashes, words.bounds, held).tolist():
                    matches[row + text].append({"item_id": held.ids[item], "doc_word": place,
                                                "item_word": word, "n_words": length})
            kind = pa.list_(pa.struct([("item_id", pa.string()), ("doc_word", pa.int64()),
                                       ("item_word", pa.int64()), ("n_words", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(matches, kind)],
                names=["id", "n_words", "matches"])
    return run


def _blocks(benchmark: DataFrame, window: int) -> Iterator[_Items]:
    """The items in blocks of at most BLOCK_WORDS words, or one longer item."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        size += text.count(" ") + 1
        ids.append(item or "")
        texts.append(text)
        if size >= BLOCK_WORDS:
            yield _Items(ids, texts, window)
            ids, texts, size = [], [], 0
    if ids:
        yield _Items(ids, texts, window)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Verbatim matches of ``benchmark`` items (item_id, text) in ``docs`` (doc_id, text).

    Returns one row per row of ``docs``: doc_id, n_words, n_hit (words inside
    any match) and matches, each with the item, the first word in the text and
    in the item (from 0) and the number of words. A match holds at least
    ``window`` words, or a whole item of fewer. Words are runs of letters,
    digits and non-ASCII characters, compared without regard to ASCII case.

    A null or empty text has no words and no matches, and a null or empty item
    matches nothing; repeated rows are judged one by one, repeated items
    count as one id. Other columns are ignored. The texts are never shuffled
    while the benchmark fits one block; each further block is one more pass.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("id"), "text")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, matches {MATCH}"
    parts = [rows.mapInArrow(_search(spark.sparkContext.broadcast(items)), schema)
             for items in _blocks(benchmark, window) if len(items.vocabulary)]
    if not parts:
        parts = [rows.mapInArrow(_search(spark.sparkContext.broadcast(_Items(["-"], ["-a"], window))), schema)
                 .withColumn("matches", F.expr(f"cast(array() as {MATCH})"))]
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        found = found.groupBy("id").agg(F.first("n_words").alias("n_words"),
                                        F.flatten(F.collect_list("matches")).alias("matches"))
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(
        m.doc_word.alias("start"), (m.doc_word + m.n_words).alias("end"))))
    nothing = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("hit"))
    hit = F.aggregate(spans, nothing, lambda so_far, span: F.struct(
        F.greatest(so_far.end, span.end).alias("end"),
        (so_far.hit + F.greatest(F.lit(0), span.end - F.greatest(so_far.end, span.start))).alias("hit")),
        lambda so_far: so_far.hit)
    return found.select("id.doc_id", "n_words", hit.alias("n_hit"), "matches")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``benchmark``.

    A document id that occurs in several rows goes if any of them holds one;
    rows without an id are judged by their own text. All columns are kept.
    """
    own_text = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    named = docs.select(F.struct("doc_id", own_text.alias("text_hash")).alias("doc_id"), "text")
    affected = (benchmark_matches(named, benchmark, window).where("n_hit > 0")
                .select(F.col("doc_id.doc_id").alias("of_affected"), F.col("doc_id.text_hash").alias("affected_text")).distinct())
    # Taken from their table, these names may also occur in ``docs``.
    return docs.join(affected, F.col("doc_id").eqNullSafe(affected["of_affected"])
                     & own_text.eqNullSafe(affected["affected_text"]), "left_anti")
