"""Rules on a document's own text, and on lines that many documents of its host share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space and the ASCII control characters that separate words.
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def split_words(text: Column) -> Column:
    """The runs of non-blank characters."""
    return F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), "")


def without_lines(text: Column, gone: Column) -> Column:
    """The text without the lines at the positions ``gone`` (from 0); as it was if there are none."""
    left = _let(F.split(text, "\n"), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda at: F.get(lines, at)))
    return F.when(F.size(gone) > 0, F.array_join(left, "\n")).otherwise(text)


def _covered(starts: Column, size: int) -> Column:
    """How many places the runs of ``size`` from the sorted ``starts`` cover together."""
    gaps = F.transform(starts, lambda start, k: F.least(F.lit(size), F.coalesce(F.get(starts, k + 1) - start, F.lit(size))))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def repeated_words(words: Column, size: int = 3) -> Column:
    """Words inside any run of ``size`` words that the array holds at least twice."""
    def run_hash(at: Column) -> Column:
        return F.xxhash64(*[F.get(words, at + step) for step in range(size)])

    def places(hashes: Column) -> Column:
        # Equal runs are neighbours once sorted, so no group of runs is compared pair by pair.
        ordered = F.array_sort(F.transform(hashes, lambda value, at: F.struct(value.alias("run"), at.alias("at"))))
        again = _let(ordered, lambda runs: F.filter(runs, lambda one, k: (
            F.coalesce(F.get(runs, k - 1).run == one.run, F.lit(False))
            | F.coalesce(F.get(runs, k + 1).run == one.run, F.lit(False)))))
        return F.sort_array(F.transform(again, lambda one: one.at))

    runs = F.transform(F.sequence(F.lit(0), F.size(words) - size), run_hash)
    counted = _let(runs, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        _let(places(hashes), lambda starts: _covered(starts, size))))
    return F.when(F.size(words) < size, 0).otherwise(counted)


def text_counts(text: Column) -> Column:
    """A struct of counts over one text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = F.coalesce(text, F.lit(""))
    has_word = lambda line: F.translate(line, BLANKS, "") != ""
    lines = F.filter(F.split(text, "\n"), has_word)
    longs = lambda name, value: value.cast("bigint").alias(name)
    return _let(split_words(text), lambda words: F.struct(
        longs("n_words", F.size(words)),
        longs("word_chars", F.length(F.translate(text, BLANKS, ""))),
        longs("n_symbols", F.length(text) - F.length(F.translate(text, SYMBOLS, ""))),
        longs("n_dup_lines", _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))),
        longs("n_repeat_words", repeated_words(words))))


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with a word: document, text hash, position, hash of host and normalised line, words."""
    lines = docs.where("text is not null").select(
        "doc_id", "host", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    normal = F.translate(F.lower(F.trim(F.translate("line", BLANKS, " " * len(BLANKS)))), "123456789", "000000000")
    return (lines.select("doc_id", "text_hash", "at", F.xxhash64("host", normal).alias("line_hash"),
                         F.size(split_words(F.col("line"))).alias("words")).where("words > 0"))


def judge_documents(docs: DataFrame, host: str = "source", most_documents: int = 100, least_left: float = 0.5,
                    least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Judge each row of ``docs`` (doc_id, text and a ``host`` column) by its words and lines, and clean its text.

    A document fails the base rules if it has fewer than ``least_words`` words,
    or if more than ``most_repeated`` of them stand in repeated three-word runs.
    From the others, the lines that more than ``most_documents`` documents of
    their host have are removed, and a document is rejected if less than
    ``least_left`` of its words are left. Lines are compared in lower case,
    without outer blanks and with all digits alike.

    Returns doc_id, text (without such lines), removed_lines (their positions,
    from 0), the counts of ``text_counts`` over the whole text, n_common_words
    (words in the removed lines), base_failed and kept. A null text has no
    words. Rows without a host form one host; repeated rows get equal results
    and count as one document; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text", F.col(host).alias("host"))
    lines = _lines(docs)
    common = (lines.groupBy("line_hash").agg(F.count_distinct(F.coalesce("doc_id", "text_hash")).alias("documents"))
              .where(F.col("documents") > most_documents).select("line_hash"))
    removed = (lines.join(common, "line_hash").select("doc_id", "text_hash", "at", "words").distinct()
               .groupBy(F.col("doc_id").alias("id"), "text_hash")
               .agg(F.sum("words").alias("n_common_words"), F.sort_array(F.collect_list("at")).alias("gone")))
    counted = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"), text_counts(F.col("text")).alias("counts"))
    joined = counted.join(removed, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")), "left")
    base_failed = ((F.col("n_words") < least_words)
                   | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    left = F.col("n_words") - F.col("n_common_words")
    return (joined.withColumn("removed_lines", F.coalesce("gone", F.expr("cast(array() as array<int>)")))
            .select("doc_id", without_lines(F.col("text"), F.col("removed_lines")).alias("text"), "removed_lines",
                    "counts.*", F.coalesce("n_common_words", F.lit(0)).alias("n_common_words"))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= least_left * F.col("n_words"))))
