"""A text-quality score: kernel ridge regression over statistics of the text.

Random Fourier features approximate a Gaussian kernel. Their normal equations
are summed by partition and solved once; isotonic regression then turns the
ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.llm.storage import saved
from tickspark.llm.training import bounded_sample
from tickspark.llm.words import SPACED, buffers, shingles, slices, split_words

#: Labelled rows that the fit uses at most; their statistics take about 25 MB.
TRAINING_ROWS = 200_000
FEATURES = 256
PARTS = 16

_BYTES = np.arange(256)
_CLASSES = {
    "lower": (_BYTES >= 0x61) & (_BYTES <= 0x7A), "upper": (_BYTES >= 0x41) & (_BYTES <= 0x5A),
    "digit": (_BYTES >= 0x30) & (_BYTES <= 0x39), "wide": _BYTES >= 0x80, "line": _BYTES == 0x0A,
    "symbol": np.isin(_BYTES, list(b"#*$%&|<>{}[]@^~=_\\+")), "stop": np.isin(_BYTES, list(b".?")),
    "shout": _BYTES == 0x21, "comma": np.isin(_BYTES, list(b",;:")),
}
N_STATISTICS = len(_CLASSES) + 7


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Shares of character classes, and length and repetition of words, for each text of a slice."""
    words = split_words(texts, SPACED)
    data, offsets = buffers(texts)
    size = np.maximum(np.diff(offsets), 1)
    shares = []
    for members in _CLASSES.values():
        seen = np.concatenate([[0], np.cumsum(members[data])])
        shares.append(np.diff(seen[offsets]) / size)
    counts = np.diff(words.bounds)
    some = np.maximum(counts, 1)
    lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    squares = np.concatenate([[0], np.cumsum((words.ends - words.starts) ** 2)])
    mean = np.diff(lengths[words.bounds]) / some
    runs, bounds = shingles(words, 3)
    again = words.hashes[1:] == words.hashes[:-1]
    again = np.concatenate([[0, 0], np.cumsum(again)])[: len(words.hashes) + 1]
    unique = [len(np.unique(words.hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    unique_runs = [len(np.unique(runs[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]
    return np.column_stack([
        *shares, np.log1p(counts), np.minimum(mean, 50), np.sqrt(np.maximum(np.diff(squares[words.bounds]) / some - mean ** 2, 0)).clip(max=50),
        np.array(unique) / some / np.maximum(1, some) ** -0.15, np.array(unique_runs) / np.maximum(np.diff(bounds), 1),
        np.diff(again[words.bounds]) / some, (counts == 0)]).astype(np.float64)


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each whole text; a null text counts as an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                values = text_statistics(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(list(values), pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, stats array<double>")


class QualityModel(NamedTuple):
    """Scaling, random directions and phases, ridge weights, and the calibration's steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a constant."""
        scaled = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.directions + self.phases)
        return np.column_stack([waves, np.ones(len(stats))])

    def probability(self, stats: np.ndarray) -> np.ndarray:
        if not len(self.scores):
            return np.full(len(stats), self.chances[0])
        return np.interp(self.raw(stats), self.scores, self.chances)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to the labels, as points: scores and means of the steps."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []
    for score, label in zip(scores[order], labels[order]):
        blocks.append([label, 1, score, score])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            label_sum, count, _, high = blocks.pop()
            blocks[-1][0] += label_sum
            blocks[-1][1] += count
            blocks[-1][3] = high
    # One imagined row of either label per block keeps small blocks from certainty.
    means = np.array([(total + 0.5) / (count + 1) for total, count, _, _ in blocks])
    means = np.maximum.accumulate(means)
    return (np.array([edge for block in blocks for edge in block[2:]]), np.repeat(means, 2))


def fit_quality(labelled: DataFrame, seed: int = 0, ridge: float = 1e-3, most_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on ``labelled`` (doc_id, stats, label 0 or 1), using about ``most_rows`` rows at most.

    A fifth of the rows calibrates, the rest fits the ridge weights. Rows with
    a null label are not used. With labels of one kind only, or none, every
    text gets that label's share, or one half.
    """
    rows = bounded_sample(labelled.where("label is not null"), "doc_id", most_rows)
    rows = saved(rows.select("stats", F.col("label").cast("double").alias("label"),
                             (F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(5)) == 0).alias("calibrates"))
                 .repartition(PARTS), "quality-rows")
    size, positive = rows.agg(F.count("*"), F.sum("label")).first()
    moments = [F.avg(F.col("stats")[k]).alias(f"m{k}") for k in range(N_STATISTICS)]
    moments += [F.stddev_pop(F.col("stats")[k]).alias(f"s{k}") for k in range(N_STATISTICS)]
    if not size or positive in (0, size):
        return QualityModel(*[np.zeros(0)] * 6, np.array([positive / size if size else 0.5]))
    found = np.array(rows.agg(*moments).first(), dtype=np.float64)
    rng = np.random.default_rng(seed)
    blank = QualityModel(found[:N_STATISTICS], np.maximum(found[N_STATISTICS:], 1e-3),
                         rng.normal(0, 1 / np.sqrt(N_STATISTICS), (N_STATISTICS, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.zeros(0), np.zeros(0))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                values = blank.features(np.array(batch.column(0).to_pylist()))
                gram += values.T @ np.column_stack([values, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([gram.tobytes()], pa.binary())], ["gram"])

    # PARTS partial sums at most, each of half a megabyte, come together here.
    partial = rows.where("not calibrates").select("stats", "label").coalesce(PARTS).mapInArrow(sums, "gram binary").collect()
    gram = sum(np.frombuffer(row.gram).reshape(FEATURES + 1, FEATURES + 2) for row in partial)
    weights = np.linalg.solve(gram[:, :-1] + ridge * size / FEATURES * np.eye(FEATURES + 1), gram[:, -1])
    model = blank._replace(weights=weights)
    held = rows.where("calibrates").select("stats", "label").toArrow()
    if not len(held):
        return model._replace(scores=np.array([0.0, 1.0]), chances=np.array([0.0, 1.0]))
    scores, chances = isotonic(model.raw(np.array(held.column(0).to_pylist())), held.column(1).to_numpy())
    return model._replace(scores=scores, chances=chances)


def _scorer(model: QualityModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = np.array(batch.column(1).to_pylist()).reshape(len(batch), N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.probability(stats), pa.float64())],
                                             ["doc_id", "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) for quality: doc_id and score, from 0 to 1.

    ``labels`` (doc_id, label 0 or 1) are the rows to learn from; an id with
    several labels counts with each. Only statistics of the whole text enter a
    score. Null and empty texts are scored alike, repeated rows get equal
    scores, and other columns are ignored.
    """
    stats = saved(document_statistics(docs), "text-statistics")
    model = fit_quality(stats.join(labels.select("doc_id", "label"), "doc_id"), most_rows=most_rows)
    return stats.mapInArrow(_scorer(model), f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")


def without_low_quality(docs: DataFrame, labels: DataFrame, least_score: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least_score``, with all columns.

    Learns as ``score_quality`` does. The texts are scored where they are read,
    and never shuffled.
    """
    model = fit_quality(document_statistics(docs).join(labels.select("doc_id", "label"), "doc_id"))

    def score(texts: pa.Array) -> pa.Array:
        parts = [model.probability(text_statistics(part)) for _, part in slices(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.where(F.arrow_udf(score, "double")("text") >= least_score)
