"""Language identification by character n-grams.

A sparse multinomial logistic regression over TF-IDF weights, trained by the
follow-the-regularised-leader rule with L1 and L2 penalties; one temperature
then calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.llm.training import bounded_sample
from tickspark.llm.words import slices

#: Training texts for the regression at most, and characters of them in one batch of a task.
TRAINING_TEXTS = 6_000
SLICE_BYTES = 1 << 20
BUCKETS = 1 << 15
UNKNOWN = "und"


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of all 1-, 2- and 3-grams as three rows, bounds by text, and letters by text.

    Texts are lower-cased and framed by two spaces; what is not a letter counts as a space.
    """
    blank, none = pa.scalar("  ", pa.large_string()), pa.scalar("", pa.large_string())
    framed = pc.binary_join_element_wise(blank, pc.utf8_lower(texts), blank, none)
    sizes = pc.utf8_length(framed).to_numpy(zero_copy_only=False)
    joined = "".join(framed.to_pylist())
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    letters = (codes >= 97) & (codes <= 122)
    for code in np.unique(codes[codes > 127]).tolist():
        if chr(code).isalpha():
            letters |= codes == code
    codes[~letters] = 32
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    seen = np.concatenate([[0], np.cumsum(letters)])
    pairs, triples = codes.copy(), codes.copy()
    pairs[:-1] = pairs[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples[:-2] = pairs[:-2] * np.uint32(0x9E3779B1) + codes[2:]
    rows = [((value + np.uint32(order)) * np.uint32(0x85EBCA77)) >> np.uint32(17)
            for order, value in enumerate((codes, pairs, triples))]
    return np.stack(rows).astype(np.int32), bounds, np.diff(seen[bounds])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket, the texts of this partition that have it; the texts themselves count at -1."""
    counts, texts_seen = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for _, texts in slices(batch.column(0), SLICE_BYTES):
            grams, bounds, _ = _grams(texts)
            for start, end in zip(bounds[:-1], bounds[1:]):
                present = np.zeros(BUCKETS, bool)
                present[grams[:, start:end]] = True
                counts += present
            texts_seen += len(texts)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1), pa.int64()), pa.array(np.append(counts[used], texts_seen), pa.int64())],
                                     ["bucket", "texts"])


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets and their percentage of each text's n-grams."""
    for batch in batches:
        for row, texts in slices(batch.column(1), SLICE_BYTES):
            grams, bounds, _ = _grams(texts)
            found = [np.unique(grams[:, start:end], return_counts=True) for start, end in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(texts)), pa.array([used for used, _ in found], pa.list_(pa.int32())),
                 pa.array([(100 * count / count.sum()).astype(np.float32) for _, count in found], pa.list_(pa.float32()))],
                ["lang", "buckets", "percent"])


class LanguageModel(NamedTuple):
    """Languages, their weights by bucket (times inverse document frequency), biases, and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _softmax(values: np.ndarray) -> np.ndarray:
    shifted = np.exp(values - values.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def _fit_ftrl(rows: list, targets: np.ndarray, n_classes: int, passes: int, alpha: float = 1.0, beta: float = 1.0,
              l1: float = 1e-4, l2: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal with per-coordinate rates and elastic-net penalties: weights by bucket, and biases."""
    z = np.zeros((BUCKETS + 1, n_classes))
    n = np.zeros((BUCKETS + 1, n_classes))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for (buckets, values), target in zip(rows, targets):
            at = np.append(buckets, BUCKETS)
            x = np.append(values, 1.0)[:, None]
            held = weights(at)
            error = _softmax((x * held).sum(axis=0))
            error[target] -= 1
            gradient = x * error
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha * held
            n[at] += gradient ** 2
    full = weights(slice(None))
    return full[:-1], full[-1]


def fit_language(labelled: DataFrame, most_texts: int = TRAINING_TEXTS, passes: int = 3) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang).

    Document frequencies come from all rows; the regression and, with a fifth
    of them, the temperature from ``most_texts`` of them at most. Rows without
    text or language are not used. Without any usable row the model knows no
    language.
    """
    labelled = labelled.where("text is not null and lang is not null")
    counted = (labelled.select("text").mapInArrow(_document_frequencies, "bucket bigint, texts bigint")
               .groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow())
    bucket, texts = counted.column(0).to_numpy(), counted.column(1).to_numpy()
    total = int(texts[bucket == -1].sum())
    if not total:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    frequency = np.zeros(BUCKETS)
    frequency[bucket[bucket >= 0]] = texts[bucket >= 0]
    rarity = np.log((1 + total) / (1 + frequency)) + 1
    sample = bounded_sample(labelled, "doc_id", most_texts).select("lang", "text")
    table = sample.mapInArrow(_sparse_rows, "lang string, buckets array<int>, percent array<float>").toArrow()
    names = np.array(table.column(0).to_pylist())
    languages, targets = np.unique(names, return_inverse=True)
    rows = [(buckets, percent * rarity[buckets])
            for buckets, percent in zip(table.column(1).to_numpy(), table.column(2).to_numpy())]
    order = np.random.default_rng(0).permutation(len(rows))
    checks = order[: len(order) // 5]
    learns = order[len(order) // 5:]
    weights, bias = _fit_ftrl([rows[k] for k in learns], targets[learns], len(languages), passes)
    temperature = 1.0
    if len(checks):
        logits = np.array([values @ weights[buckets] + bias for buckets, values in (rows[k] for k in checks)])
        grid = np.geomspace(0.5, 20, 40)
        loss = [-np.log(np.maximum(_softmax(logits / t)[np.arange(len(checks)), targets[checks]], 1e-12)).mean() for t in grid]
        temperature = float(grid[int(np.argmin(loss))])
    return LanguageModel(languages.tolist(), weights * rarity[:, None], bias, temperature)


def _predictor(model: LanguageModel) -> Callable:
    weights = np.ascontiguousarray(model.weights.T, dtype=np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1), SLICE_BYTES):
                grams, bounds, letters = _grams(texts)
                totals = [np.add.reduceat(held[grams].sum(axis=0, dtype=np.float64), bounds[:-1]) for held in weights]
                known = letters > 0 if totals else np.zeros(len(texts), bool)
                names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if totals:
                    logits = np.column_stack(totals) * (100 / (3 * np.diff(bounds)))[:, None] + model.bias
                    chances = _softmax(logits / model.temperature)
                    best = chances.argmax(axis=1)
                    names[known] = np.array(model.languages, object)[best[known]]
                    scores[known] = chances[np.arange(len(texts)), best][known]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"])
    return run


def identify_language(docs: DataFrame, labelled: DataFrame, most_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Predict the language of each row of ``docs`` (doc_id, text) from its whole text.

    Learns from ``labelled`` (doc_id, text, lang). Returns doc_id, lang_pred and
    score, the calibrated probability. A null text or one without letters is
    ``und`` with score 0, as is every text if nothing could be learnt; repeated
    rows get equal results, and other columns are ignored.
    """
    model = fit_language(labelled, most_texts)
    return docs.select("doc_id", "text").mapInArrow(
        _predictor(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
