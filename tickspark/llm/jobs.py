"""Corpus jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

Tables: documents (doc_id, text, lang, source), labels (doc_id, quality),
benchmark (item_id, text) and pages (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm.alignment import align_tokenizers, link_scores
from tickspark.llm.audit import audit_filters, failed_filters
from tickspark.llm.decontaminate import benchmark_matches
from tickspark.llm.language import identify_language
from tickspark.llm.line_dedup import without_repeated_lines
from tickspark.llm.mixing import mix_sources
from tickspark.llm.near_duplicates import near_duplicates
from tickspark.llm.packing import pack_documents
from tickspark.llm.passages import repeated_passages
from tickspark.llm.quality import score_quality
from tickspark.llm.rules import judge_documents
from tickspark.llm.storage import read_table
from tickspark.llm.training import held_out
from tickspark.llm.urls import judge_urls
from tickspark.llm.warc import read_archives, write_archives
from tickspark.session import new_work_path, ship_package

#: Pages of over 16 KB are archived in several records.
SEGMENT_BYTES = 16 << 10

#: Which sections of which sites to take: host, path prefix, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder; Python tasks over it can import this package."""
    ship_package(spark)
    return read_table(spark, tables_dir, name)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files, equal pages as revisits, and list the records as read back."""
    pages = _table(spark, tables_dir, "pages")
    # File and row make the record's name differ even where a page id repeats.
    name = F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                       "_metadata.file_name", "_metadata.row_index")
    path = new_work_path(spark, "warc")
    write_archives(pages.select(name.alias("record_id"), F.col("url").alias("target_uri"),
                                F.encode("html", "UTF-8").alias("payload"), F.col("page_id").alias("rank")), path,
                   segment_bytes=SEGMENT_BYTES)
    number = lambda column: F.expr(f"try_cast(split({column}, ':')[2] as bigint)")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "intact")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands verbatim in benchmark items, and in which."""
    found = benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda match: match.item_id)))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "matches")


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has, up to two edits."""
    return without_repeated_lines(_table(spark, tables_dir, "documents"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learnt from the labelled documents that are not held out."""
    labels = _table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_quality(_table(spark, tables_dir, "documents"), labels.select("doc_id", F.col("quality").alias("label")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents by groups that share 85 % of their three-word shingles."""
    found = near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's verdict by the rules for its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict", "url")


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share with an earlier one, to be removed."""
    return repeated_passages(_table(spark, tables_dir, "documents"))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learnt from the documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    found = identify_language(docs, docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with its sources evened out, in random order."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the lines common at its source, and its verdict by rules on both."""
    found = judge_documents(_table(spark, tables_dir, "documents"))
    return found.select(*[name for name in found.columns if name not in ("text", "removed_lines")], "text", "removed_lines")


def audit_text_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, for every order in which they can be applied."""
    docs = _table(spark, tables_dir, "documents")
    known = _table(spark, tables_dir, "labels").where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    failed = failed_filters(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part")))
    return audit_filters(failed.join(known, F.col("doc_id") == F.col("labelled"), "left"))


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its links are in the corpus."""
    aligned, runs = align_tokenizers(_table(spark, tables_dir, "documents"),
                                     groups="if(groups = '', '', sha2(groups, 256))")
    return aligned.join(link_scores(runs), ["block", "at"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), F.col("groups").alias("groups_sha256"))


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 1,024 tokens; the ids of each piece are given by their checksum."""
    return pack_documents(_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
