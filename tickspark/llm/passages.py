"""Find and remove passages that repeat across documents.

Repeated passages start anywhere in a line, so paragraphs are not taken from
line breaks: each begins at the word run with the lowest hash of its
surroundings, which is the same place wherever the passage stands. Paragraphs
that begin with the same run and share a MinHash value are compared together
with the words around them, and each match is followed to where it ends.
Where very many share both, only those that also have a longer stretch in
common are compared: like passages differ in one place at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.llm.linking import CROWDED, linked_groups, with_columns_of
from tickspark.llm.storage import discard, saved
from tickspark.llm.words import FACTOR, INVERSE, SPACED, Words, mix, powers, shingles, slices, split_words

SHINGLE_WORDS = 5
#: Words of a paragraph, and word runs among which one starts: every passage of 50 words holds a whole paragraph.
PARAGRAPH_WORDS = 30
PARAGRAPH_RUNS = PARAGRAPH_WORDS - SHINGLE_WORDS + 1
SPACING = 20
#: Texts of fewer runs may hold no whole paragraph, and are one themselves.
SURE_RUNS = PARAGRAPH_RUNS + SPACING - 1
#: One changed word in its middle leaves a paragraph a similarity of 0.68.
CANDIDATE_SIMILARITY = 0.65
#: One MinHash value each.
BANDS = 3
#: From this similarity on, a match holds 30 equal words, or 44 with a word more or less, or 49 with one changed.
SURE_SIMILARITY = 0.8
#: Stretches around a paragraph, counted from its first word, of which a match holds one at least: 27 words without
#: a gap, or 35 with a gap of five. After the gap, words may stand one place further on.
STRETCHES = [((-left, max(27 - left, 5)), (0, 0)) for left in range(0, 25, 4)] + [
    ((-left, gap), (gap + 5 + shift, end + shift)) for left, end in ((0, 35), (10, 25)) for gap in range(5, end - 5, 5) for shift in (0, 1)]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _described(found: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Of each row of runs, as a set: a hash, a parity sketch and the band keys, the hashes joined with ``first``."""
    found = np.sort(found, axis=1)
    once = np.ones(found.shape, bool)
    once[:, 1:] = found[:, 1:] != found[:, :-1]
    out = {"id": mix(np.where(once, mix(found), np.uint64(0)).sum(axis=1, dtype=np.uint64) + first),
           "sketch": np.bitwise_xor.reduce(np.where(once, np.uint64(1) << (found & np.uint64(63)), np.uint64(0)), axis=1)}
    for band in range(BANDS):
        other = np.uint64(0x9E3779B97F4A7C15 * (band + 1) & 0xFFFFFFFFFFFFFFFF)
        out[f"key{band}"] = mix(mix(mix(found + other).min(axis=1) + other) + first)
    return out


def paragraphs(words: Words) -> dict[str, pa.Array]:
    """Each paragraph's text, first word and number of words, and of its runs a hash, a parity sketch and the band keys.

    Keys hold the run that a paragraph begins with, so those that overlap in a text don't meet.
    """
    runs, bounds = shingles(words, SHINGLE_WORDS)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.zeros(0, np.int64)
    if len(runs) >= max(PARAGRAPH_RUNS, SPACING):
        # A run starts a paragraph if it is the lowest of some stretch of SPACING runs around it.
        edge = np.zeros(SPACING - 1, np.uint64)
        highest = ~_lowest(~np.concatenate([edge, _lowest(runs, SPACING), edge]), SPACING)
        chosen = highest == runs
        chosen[1:] &= runs[1:] != runs[:-1]
        starts = np.flatnonzero(chosen[:len(runs) - PARAGRAPH_RUNS + 1])
        starts = starts[text[starts] == text[starts + PARAGRAPH_RUNS - 1]]
    parts = _described(runs[starts[:, None] + np.arange(PARAGRAPH_RUNS)], runs[starts])
    short = np.flatnonzero((counts > 0) & (counts < SURE_RUNS))
    # Rows of fewer runs are filled up with their last one, which a set holds once.
    whole = _described(runs[bounds[:-1][short][:, None] + np.minimum(np.arange(SURE_RUNS), counts[short][:, None] - 1)],
                       np.zeros(len(short), np.uint64))
    lengths = np.concatenate([np.full(len(starts), PARAGRAPH_WORDS), np.diff(words.bounds)[short]])
    out = {"text": pa.array(np.concatenate([text[starts], short])),
           "start": pa.array(np.concatenate([starts - bounds[:-1][text[starts]], np.zeros(len(short), np.int64)]), pa.int32()),
           "n_words": pa.array(lengths, pa.int32())}
    return out | {name: pa.array(np.concatenate([parts[name], whole[name]]).view(np.int64)) for name in parts}


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch.column(1)):
            found = paragraphs(split_words(texts, SPACED))
            docs = batch.column(0).slice(row, len(texts)).take(found.pop("text"))
            yield pa.RecordBatch.from_pydict({"doc": docs} | found)


def _packed(words: np.ndarray) -> bytes:
    """The lower three bytes of each word's hash: enough to tell words apart, and most of what is shuffled."""
    return words.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()


def _unpacked(held: bytes) -> np.ndarray:
    words = np.zeros((len(held) // 3, 4), np.uint8)
    words[:, :3] = np.frombuffer(held, np.uint8).reshape(-1, 3)
    return words.view("<u4").ravel()


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted paragraphs, as hashes, with up to a paragraph's length on either side."""
    for batch in batches:
        for row, texts in slices(batch.column(0)):
            words, out = split_words(texts, SPACED), []
            for at, wanted in enumerate(batch.column(1).slice(row, len(texts)).to_pylist()):
                own = words.hashes[words.bounds[at]:words.bounds[at + 1]]
                for one in wanted:
                    before = min(one["start"], PARAGRAPH_WORDS)
                    end = one["start"] + one["n_words"] + PARAGRAPH_WORDS
                    out.append((one["id"], {"before": before, "n_words": one["n_words"],
                                            "words": _packed(own[one["start"] - before:end])}))
            yield pa.RecordBatch.from_arrays([pa.array([name for name, _ in out], pa.int64()), pa.array(
                [place for _, place in out], pa.struct([("before", pa.int32()), ("n_words", pa.int32()), ("words", pa.binary())]))], ["id", "place"])


def stretches(places: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the ``STRETCHES`` around each paragraph: rows of ``places``, and a key for each."""
    words = np.zeros((len(places), 3 * PARAGRAPH_WORDS), np.uint64)
    begin, end = np.zeros((2, len(places), 1), np.int64)
    for row, place in enumerate(places):
        held = _unpacked(place["words"])[:place["before"] + 2 * PARAGRAPH_WORDS]
        begin[row] = PARAGRAPH_WORDS - place["before"]
        end[row] = begin[row] + len(held)
        words[row, begin[row, 0]:end[row, 0]] = held
    sums = np.zeros((len(places), words.shape[1] + 1), np.uint64)
    np.cumsum(mix(words + np.uint64(1)) * powers(FACTOR, words.shape[1]), axis=1, out=sums[:, 1:])
    back = powers(INVERSE, words.shape[1] + 1)

    def part(first: int, last: int) -> np.ndarray:
        first, last = first + PARAGRAPH_WORDS, last + PARAGRAPH_WORDS
        return mix((sums[:, last] - sums[:, first]) * back[first])

    keys = np.stack([mix(part(*left) + np.uint64(1000 * (left[0] + PARAGRAPH_WORDS) + left[1])) + part(*right) for left, right in STRETCHES], axis=1)
    first, last = (np.array([pick(left + right) for left, right in STRETCHES]) + PARAGRAPH_WORDS for pick in (min, max))
    keys = np.sort(np.where((first >= begin) & (last <= end), mix(keys), np.uint64(0)), axis=1)
    once = keys != 0
    once[:, 1:] &= keys[:, 1:] != keys[:, :-1]
    return np.nonzero(once)[0], keys[once].view(np.int64)


def _narrower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, keys = stretches(batch.column(2).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows))],
                                         ["key", "id", "component"])


def _runs(words: np.ndarray) -> list[bytes]:
    """Runs of SHINGLE_WORDS words, or all words if there are fewer."""
    held, size = words.tobytes(), 4 * SHINGLE_WORDS
    return [held[at:at + size] for at in range(0, max(len(held) - size, 0) + 1, 4)]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts have in common from their beginning."""
    size = min(len(a), len(b))
    other = a[:size] != b[:size]
    return int(other.argmax()) if other.any() else size


def _match(a: np.ndarray, at_a: int, size_a: int, b: np.ndarray, at_b: int, size_b: int) -> tuple[int, int, int, int]:
    """Where the match around two paragraphs begins and ends in either text."""
    own, other = a[at_a:at_a + size_a], b[at_b:at_b + size_b]
    first_a = first_b = 0
    last_a, last_b = size_a, size_b
    if size_a != size_b or (own != other).any():
        runs_a, places = _runs(own), {run: at for at, run in enumerate(_runs(other))}
        common = [at for at, run in enumerate(runs_a) if run in places]
        if not common:
            return at_a, at_a + size_a, at_b, at_b + size_b
        back = {run: at for at, run in reversed(list(enumerate(_runs(other))))}
        first_a, first_b = common[0], back[runs_a[common[0]]]
        last_a = min(common[-1] + SHINGLE_WORDS, size_a)
        last_b = min(places[runs_a[common[-1]]] + SHINGLE_WORDS, size_b)
    reach = PARAGRAPH_WORDS + max(size_a, size_b)
    left_a, left_b = at_a + first_a, at_b + first_b
    left = _agreeing(a[max(left_a - reach, 0):left_a][::-1], b[max(left_b - reach, 0):left_b][::-1])
    right = _agreeing(a[at_a + last_a:at_a + last_a + reach], b[at_b + last_b:at_b + last_b + reach])
    return left_a - left, at_a + last_a + right, left_b - left, at_b + last_b + right


def _jaccard(a: np.ndarray, b: np.ndarray) -> float:
    a, b = set(_runs(a)), set(_runs(b))
    both = len(a & b)
    return both / (len(a) + len(b) - both)


def _alike(similarity: float) -> callable:
    """Keep pairs of paragraphs that are alike themselves, or as parts of a longer match."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                a, b = _unpacked(one["words"]), _unpacked(two["words"])
                at_a, at_b, size_a, size_b = one["before"], two["before"], one["n_words"], two["n_words"]
                alike = _jaccard(a[at_a:at_a + size_a], b[at_b:at_b + size_b]) >= similarity
                if not alike:
                    from_a, to_a, from_b, to_b = _match(a, at_a, size_a, b, at_b, size_b)
                    alike = (min(to_a - from_a, to_b - from_b) >= PARAGRAPH_WORDS
                             and _jaccard(a[from_a:to_a], b[from_b:to_b]) >= similarity)
                keep.append(alike)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each match with a kept paragraph to its ends; matches that touch or overlap are one passage."""
    for batch in batches:
        for row, texts in slices(batch.column(1)):
            words, out = split_words(texts, SPACED), []
            ids = batch.column(0).slice(row, len(texts)).to_pylist()
            for at, doc_id in enumerate(ids):
                own, spans = (words.hashes[words.bounds[at]:words.bounds[at + 1]] & np.uint64(0xFFFFFF)).astype(np.uint32), []
                for one in batch.column(2).slice(row + at, 1).to_pylist()[0]:
                    kept = one["place"]
                    start, end, _, _ = _match(own, one["start"], one["n_words"], _unpacked(kept["words"]),
                                              kept["before"], kept["n_words"])
                    spans.append((start, end, one["kept_doc_id"]))
                joined = []
                for start, end, kept in sorted(spans):
                    if joined and start <= joined[-1][1]:
                        first, last, earlier = joined.pop()
                        start, end, kept = first, max(last, end), min(earlier, kept)
                    joined.append((start, end, kept))
                out += [(doc_id, start, end - start, kept) for start, end, kept in joined]
            yield pa.RecordBatch.from_arrays(
                [pa.array([one[k] for one in out], kind) for k, kind in enumerate((pa.int64(), pa.int32(), pa.int32(), pa.int64()))],
                ["doc_id", "start_word", "n_words", "kept_doc_id"])


def repeated_passages(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Passages of ``docs`` (doc_id bigint, text) that an earlier document also has.

    Passages of 30 words or more are alike if their five-word shingles have a
    Jaccard ``similarity`` at least, and belong together if a chain of like
    passages connects them; so are whole texts of fewer words. The document
    with the smallest id keeps its own. Returns one row per passage to remove:
    doc_id, start_word (from 0), n_words and kept_doc_id, the earliest keeper;
    matches that overlap form one passage. Every exact repeat of 50 words or
    more, and every exact copy of a shorter text, is found from end to end.

    Words are separated by ASCII blanks and compared without regard to ASCII
    case. Null and blank texts have no passages. Rows without an id, and
    repeats inside one document id, are left alone; other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash"))
    doc = F.struct("doc_id", "text_hash").alias("doc")
    keys = [f"key{band}" for band in range(BANDS)]
    filed = docs.select(doc, "text").mapInArrow(_filed, (
        "doc struct<doc_id: bigint, text_hash: bigint>, start int, n_words int, id bigint, sketch bigint, "
        + ", ".join(f"{key} bigint" for key in keys)))
    # Copies of a paragraph count as one item from here on, so one that stands everywhere is filed once.
    distinct = saved(filed.groupBy("id").agg(
        F.count("*").alias("n"), F.first("n_words").alias("n_words"), F.first("sketch").alias("sketch"),
        *[F.first(key).alias(key) for key in keys],
        F.min(F.struct("doc.doc_id", "doc.text_hash", "start")).alias("first"), F.max("doc.doc_id").alias("last_doc")), "distinct-paragraphs")
    buckets = distinct.select("id", F.explode(F.array_distinct(F.array(*keys))).alias("key"))

    def surroundings(places: DataFrame) -> DataFrame:
        """The words at and around ``places`` (id, first, n_words)."""
        wanted = (places.groupBy(F.col("first.doc_id").alias("of_doc"), F.col("first.text_hash").alias("of_text"))
                  .agg(F.collect_list(F.struct("id", "first.start", "n_words")).alias("wanted")))
        texts = (docs.join(wanted, (F.col("doc_id") == F.col("of_doc")) & (F.col("text_hash") == F.col("of_text")))
                 .select("text", "wanted"))
        found = texts.mapInArrow(_surroundings, "id bigint, place struct<before: int, n_words: int, words: binary>")
        return saved(found.dropDuplicates(["id"]), "surroundings")

    def describe(ids: DataFrame) -> DataFrame:
        return distinct.join(ids, "id").select("id", F.struct("sketch", "n_words").alias("about"))

    def may_link(a: Column, b: Column) -> Column:
        # Each run that only one of two paragraphs has changes one bit.
        runs = sum(F.greatest(one.n_words - (SHINGLE_WORDS - 1), F.lit(1)) for one in (a, b))
        least = min(similarity, CANDIDATE_SIMILARITY)
        return F.bit_count(a.sketch.bitwiseXOR(b.sketch)) * (1 + least) <= runs * (1 - least) + 1e-9

    compared = []

    def confirm(pairs: DataFrame, around: DataFrame) -> DataFrame:
        if "place" not in around.columns:
            ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
            around = surroundings(distinct.join(ids, "id").select("id", "first", "n_words"))
            compared.append(around)
        return (pairs.join(around.toDF("a", "place_a"), "a").join(around.toDF("b", "place_b"), "b")
                .select("a", "b", "place_a", "place_b").mapInArrow(_alike(similarity), "a bigint, b bigint"))

    def narrow(crowded: DataFrame) -> tuple[DataFrame, DataFrame]:
        ids = crowded.select("id", "component").distinct()
        around = surroundings(distinct.join(ids, "id").select("id", "first", "n_words"))
        compared.append(around)
        # Short texts are whole paragraphs that may begin anywhere in each other; they stay together.
        whole = (F.col("place.before") == 0) & (F.length("place.words") == 3 * F.col("place.n_words"))
        parts = around.where(F.col("place.n_words") == PARAGRAPH_WORDS).join(ids, "id").select("id", "component", "place")
        together = crowded.where(F.col("size") > CROWDED).join(around.where(whole).select("id"), "id")
        return (parts.mapInArrow(_narrower, "key bigint, id bigint, component bigint")
                .unionByName(together.select("key", "id", "component")), around)

    groups = linked_groups(buckets, describe, may_link, confirm, narrow if similarity >= SURE_SIMILARITY else None)
    alike = saved(distinct.select("id", "n", "n_words", "first", "last_doc").join(groups, "id", "left")
                  .where("component is not null or first.doc_id < last_doc")
                  .select("id", "n", "n_words", "first", "last_doc", F.coalesce("component", "id").alias("kind")), "paragraph-kinds")
    discard(distinct, *compared)
    kinds = saved(alike.groupBy("kind").agg(F.min(F.struct("first", "n_words")).alias("kept"), F.max("last_doc").alias("last"))
                  .where("kept.first.doc_id < last").select(F.col("kind").alias("id"), "kept.first", "kept.n_words"), "repeated-kinds")
    repeated = saved(alike.join(kinds.select(F.col("id").alias("kind"), F.col("first.doc_id").alias("kept_doc_id")), "kind")
                     .select("id", "n", "kind", "kept_doc_id"), "repeated-paragraphs")
    # Cutting the texts a second time takes less than keeping the keys of all paragraphs until here.
    places = saved(filed.select("doc.doc_id", "doc.text_hash", "start", "n_words", "id"), "places")
    again = saved(with_columns_of(places, repeated, "id", "n").where("doc_id > kept_doc_id").drop("id"), "repeats")
    discard(places, repeated, alike)
    around = surroundings(kinds)
    kept = saved(around.withColumnRenamed("id", "kind").join(again.groupBy("kind").agg(F.count("*").alias("n")), "kind"), "kept-places")
    discard(around, kinds)
    again = with_columns_of(again, kept, "kind", "n")
    matches = (again.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"))
               .agg(F.collect_list(F.struct("start", "n_words", "kept_doc_id", "place")).alias("matches")))
    return (docs.join(matches, (F.col("doc_id") == F.col("of_doc")) & (F.col("text_hash") == F.col("of_text")))
            .select("doc_id", "text", "matches")
            .mapInArrow(_passages, "doc_id bigint, start_word int, n_words int, kept_doc_id bigint").distinct())
