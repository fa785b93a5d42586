"""Align the tokens of two tokenizers, and score how usual each link between them is.

Two tokens are linked where their bytes overlap. How often a pair of ids is
linked in the whole corpus is counted outside memory:

1. Each block of texts is tokenized once. Its links become (pair, document,
   times) records, sorted by the second tokenizer's id and cut by that id into
   PARTS compressed runs.
2. The runs' totals per pair are merged by Spark's sort-based shuffle. A part is
   in order of the second id, so the highest count of each id is known with it.
3. Each run meets the counts of its part, and gives back what its pairs
   contribute to each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.llm.storage import saved
from tickspark.llm.tokens import BYTE_LEVEL, PIECES, byte_tokenizer, piece_tokenizer, vocabulary_path
from tickspark.llm.words import slices

PARTS = 64
#: Compressed bytes of runs that one task compares with the counts of their part.
TASK_BYTES = 32 << 20

_ALIGNED = pa.schema([
    ("block", pa.int64()), ("at", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups", pa.string()), ("part", pa.int32()), ("n_pairs", pa.int64()), ("run", pa.binary())])


def packed_run(ids_a: np.ndarray, ids_b: np.ndarray, docs: np.ndarray, times: np.ndarray) -> tuple[int, bytes]:
    """Compress records sorted by pair: the number of pairs, and per pair its ids and records, per record document and times."""
    first = np.flatnonzero(np.r_[True, (ids_a[1:] != ids_a[:-1]) | (ids_b[1:] != ids_b[:-1])])
    counts = np.diff(np.r_[first, len(docs)])
    held = np.concatenate([ids_a[first], ids_b[first], counts, docs, times]).astype("<u4")
    return len(first), zstandard.compress(held.tobytes(), 1)


def unpacked_run(n_pairs: int, run: bytes) -> list[np.ndarray]:
    """ids_a, ids_b and number of records per pair; document and times per record."""
    held = np.frombuffer(zstandard.decompress(run), "<u4").astype(np.int64)
    records = (len(held) - 3 * n_pairs) // 2
    return np.split(held, np.cumsum([n_pairs, n_pairs, n_pairs, records]))


class _Aligner:
    def __init__(self, folder: str | None, name_a: str, name_b: str) -> None:
        self.a = byte_tokenizer(vocabulary_path(folder, name_a), plain=True)
        self.b = piece_tokenizer(vocabulary_path(folder, name_b))
        self.sizes_a, self.sizes_b = (np.array([len(token) for token in side.token_bytes]) for side in (self.a, self.b))
        # Each id as text, followed by what comes after it: a comma, or the end of its side of the group.
        most = max(len(self.sizes_a), len(self.sizes_b))
        self.text = [f"{number}{end}" for end in ",|;" for number in range(most)]
        self.most = most

    def tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each text; none where the joined bytes of either side aren't the text with a space before it."""
        ids_a, ids_b = [], self.b.encode_all(texts)
        for row, text in enumerate(texts):
            whole = (" " + text).encode()
            one = self.a.encode(" " + text) if text else []
            if (b"".join(map(self.a.token_bytes.__getitem__, one)) != whole
                    or b"".join(map(self.b.token_bytes.__getitem__, ids_b[row])) != whole):
                one, ids_b[row] = [], []
            ids_a.append(one)
        return ids_a, ids_b

    def align(self, texts: list[str], block: int) -> pa.RecordBatch:
        """A row per text, and a row per run of the block's links."""
        lists_a, lists_b = self.tokens(texts)
        n_a, n_b = (np.array([len(ids) for ids in lists]) for lists in (lists_a, lists_b))
        ids_a, ids_b = (np.concatenate([np.array(ids, np.int64) for ids in lists]) for lists in (lists_a, lists_b))
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        # Both sides of a text have the same bytes, so ends can be compared over the whole block.
        marks = np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 1, np.uint8)
        marks[ends_a] |= 1
        marks[ends_b] |= 2
        ends = np.flatnonzero(marks)
        kinds = marks[ends]
        # Between two neighbouring ends, exactly one token of each side overlaps.
        link_a = ids_a[np.cumsum(kinds & 1, dtype=np.int64) - (kinds & 1)]
        link_b = ids_b[np.cumsum(kinds >> 1, dtype=np.int64) - (kinds >> 1)]
        text_ends = np.r_[0, ends_a][np.cumsum(n_a)]
        link_bounds = np.r_[0, np.searchsorted(ends, text_ends, side="right")]
        both = np.r_[0, np.cumsum(kinds == 3)]
        n_groups, n_links = np.diff(both[link_bounds]), np.diff(link_bounds)

        rows = {"block": [block] * len(texts), "at": range(len(texts)), "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                "n_links": n_links, "groups": self._groups(ids_a, ids_b, marks[ends_a] == 3, marks[ends_b] == 3, n_a + n_b)}
        documents = pa.table({name: pa.array(values, _ALIGNED.field(name).type) for name, values in rows.items()})
        link_doc = np.repeat(np.arange(len(texts)), n_links)
        runs = pa.Table.from_pylist(
            [{"block": block, "part": part, "n_pairs": n_pairs, "run": run}
             for part, (n_pairs, run) in self._runs(link_a, link_b, link_doc, len(texts))],
            pa.schema([_ALIGNED.field(name) for name in ("block", "part", "n_pairs", "run")]))
        return pa.concat_tables([documents, runs], promote_options="default").select(_ALIGNED.names).cast(_ALIGNED)

    def _groups(self, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        groups = int(last_a.sum())
        before_a, before_b = (np.r_[0, np.cumsum(np.bincount(group, minlength=groups))] for group in (group_a, group_b))
        codes = np.empty(len(ids_a) + len(ids_b), np.int64)
        codes[np.arange(len(ids_a)) + before_b[group_a]] = ids_a + self.most * last_a
        codes[np.arange(len(ids_b)) + before_a[group_b + 1]] = ids_b + 2 * self.most * last_b
        bounds = np.r_[0, np.cumsum(sizes)].tolist()
        return ["".join(map(self.text.__getitem__, codes[start:end].tolist()))[:-1] for start, end in zip(bounds, bounds[1:])]

    def _runs(self, link_a: np.ndarray, link_b: np.ndarray, link_doc: np.ndarray, texts: int) -> Iterator:
        wide = len(self.sizes_b) // PARTS + 1
        key = (((link_b % PARTS) * wide + link_b // PARTS) * len(self.sizes_a) + link_a) * texts + link_doc
        key.sort()
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
        times = np.diff(np.r_[first, len(key)])
        pair, doc = np.divmod(key[first], texts)
        side_b, ids_a = np.divmod(pair, len(self.sizes_a))
        part, over = np.divmod(side_b, wide)
        ids_b = over * PARTS + part
        bounds = np.searchsorted(part, np.arange(PARTS + 1))
        for number, (start, end) in enumerate(zip(bounds, bounds[1:])):
            if start < end:
                yield number, packed_run(*(values[start:end] for values in (ids_a, ids_b, doc, times)))


def align_tokenizers(docs: DataFrame, tokenizer_dir: str | None = None, tokenizer_a: str = BYTE_LEVEL,
                     tokenizer_b: str = PIECES, groups: str = "groups") -> tuple[DataFrame, DataFrame]:
    """Tokenize each text of ``docs`` (doc_id, text) twice and align the tokens: (alignments, runs of links).

    Both tokenizers read the text with a space before it; the second adds that
    itself. Where tokens of both sides end at the same byte, a group ends.
    Alignments have a row per document: doc_id, block and at (which name the row),
    n_a and n_b (tokens), n_groups, n_links and groups, written like
    ``a1,a2|b1;a3|b2,b3``. These take three times the space of the text; where
    less will do, such as a digest, give ``groups`` as an SQL expression of them,
    and only its value is stored. ``link_scores`` takes the runs.

    A text that is null or empty, or that a tokenizer doesn't give back byte by
    byte, has no tokens. Repeated rows and null ids are aligned like any others,
    other columns are ignored, and an empty table gives empty results.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _Aligner(tokenizer_dir, tokenizer_a, tokenizer_b), TaskContext.get().partitionId() << 33
        for batch in batches:
            ids = batch.column(0)
            for row, texts in slices(batch.column(1)):
                found = aligner.align(texts.to_pylist(), block)
                runs = found.num_rows - len(texts)
                column = pa.concat_arrays([ids.slice(row, len(texts)), pa.nulls(runs, ids.type)])
                yield from found.add_column(0, "doc_id", column).combine_chunks().to_batches()
                block += 1

    table = saved(docs.mapInArrow(align, (
        f"doc_id {doc_id}, block bigint, at bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
        "part int, n_pairs bigint, run binary")).withColumn("groups", F.expr(groups)), "alignments")
    return (table.where("part is null").drop("part", "n_pairs", "run"),
            table.where("part is not null").select("block", "part", "n_pairs", "run"))


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the runs of a batch hold each pair."""
    for batch in batches:
        for n_pairs, run in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids_a, ids_b, records, _, times = unpacked_run(n_pairs, run.as_py())
            totals = np.add.reduceat(times, np.cumsum(records) - records)
            yield pa.RecordBatch.from_arrays([pa.array(values) for values in (ids_b, ids_a, totals)], ["id_b", "id_a", "n"])


def pair_counts(runs: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: id_b, id_a, n, and whether no other pair of its id_b is linked more often."""
    counts = (runs.select("n_pairs", "run").mapInArrow(_totals, "id_b bigint, id_a bigint, n bigint")
              .groupBy("id_b", "id_a").agg(F.sum("n").alias("n")))
    # After counting, an id has at most one row per id of the other side.
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("id_b")))


def _contributions(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """What the pairs of each run add to the scores of its documents."""
    id_b, id_a, n, best = (counts.column(name).to_numpy() for name in ("id_b", "id_a", "n", "best"))
    keys = id_b << 32 | id_a
    order = np.argsort(keys)
    keys, n, best = keys[order], n[order], best[order].astype(np.int64)
    found = []
    for row in range(runs.num_rows):
        block, n_pairs, run = (runs.column(name)[row].as_py() for name in ("block", "n_pairs", "run"))
        ids_a, ids_b, records, docs, times = unpacked_run(n_pairs, run)
        at = np.repeat(np.searchsorted(keys, ids_b << 32 | ids_a), records)
        sums, bests = np.zeros((2, int(docs.max()) + 1), np.int64)
        np.add.at(sums, docs, times * n[at])
        np.add.at(bests, docs, times * best[at])
        present = np.flatnonzero(sums)
        found.append(pa.table({"block": np.full(len(present), block), "at": present,
                               "n_best": bests[present], "count_sum": sums[present]}))
    return pa.concat_tables(found) if found else pa.table({
        name: pa.array([], pa.int64()) for name in ("block", "at", "n_best", "count_sum")})


def link_scores(runs: DataFrame) -> DataFrame:
    """Score the links of each document by how often their pair of ids is linked in the corpus.

    Returns block and at (as in the alignments), n_best (links that no other
    pair of the same id_b outnumbers) and count_sum (the counts of all links,
    added up). Documents without links are left out.
    """
    sizes = runs.groupBy("part").agg(F.sum(F.length("run")).alias("size")).collect()
    # A part is spread over more tasks the more of the corpus it holds; each of them gets its counts.
    tasks = F.create_map(*[F.lit(value) for row in sizes for value in (row.part, -(-row["size"] // TASK_BYTES))]) if sizes else F.lit(None)
    spread = lambda part: F.coalesce(F.element_at(tasks, part), F.lit(1)).cast("int") if sizes else F.lit(1)
    part = F.pmod("id_b", F.lit(PARTS)).cast("int")
    counts = (pair_counts(runs).withColumn("part", part)
              .withColumn("task", F.explode(F.sequence(F.lit(0), spread(F.col("part")) - 1))))
    dealt = runs.withColumn("task", F.pmod(F.hash("block"), spread(F.col("part"))))
    found = dealt.groupBy("part", "task").cogroup(counts.groupBy("part", "task")).applyInArrow(
        _contributions, "block bigint, at bigint, n_best bigint, count_sum bigint")
    return found.groupBy("block", "at").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
