"""Judge URLs by rules for hosts with their subdomains and for path prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What becomes of a URL that no rule fits.
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; capital ASCII letters in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Give each row of ``pages`` (page_id, url) the verdict of the longest rule that fits.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host
    and all subdomains, where the URL's path starts with the rule's path. Of
    rules of equal length the one with the longer host decides, then block
    before allow. Returns page_id, url, host, path, rule (host and path
    together, or null) and verdict.

    Each URL is expanded into its host suffixes and path prefixes, but only into
    those with as many labels and characters as some rule has. They meet the
    rules on the first half of 32 bits of a digest, and the full digests then
    confirm the match. A null URL, or one without ``://``, has an empty host and
    path and fits no rule; repeated rows are judged one by one, other columns
    are left out, and without rules every URL gets the default verdict.
    """
    rules = rules.where("host is not null and path is not null").select(
        F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("letters"))
    rules = rules.withColumn("rule_digest", _digest(F.col("rule_host"), F.col("rule_path")))
    # Distinct shapes are few however many rules there are: both numbers are bounded by a URL's length.
    shapes = [(row.labels, row.letters) for row in rules.select("labels", "letters").distinct().collect()]

    rows = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                        F.monotonically_increasing_id().alias("row"))
    split = F.split("host", r"\.")
    expressions = [
        F.when((F.size(split) >= labels) & (F.length("path") >= letters) & (F.col("host") != ""),
               _digest(F.substring_index("host", ".", -labels), F.substring("path", 1, letters)))
        for labels, letters in sorted(shapes)]
    expanded = rows.select("*", F.explode_outer(F.array_compact(F.array(*expressions)) if expressions
                                                else F.expr("cast(array() as array<string>)")).alias("digest"))
    short = lambda digest: F.substring(digest, 1, 8)
    matched = expanded.join(rules, (short(F.col("digest")) == short(F.col("rule_digest")))
                            & (F.col("digest") == F.col("rule_digest")), "left")
    best = F.max(F.when(F.col("rule_digest").isNotNull(), F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
        (F.col("rule_verdict") == "block").alias("blocks"), "rule_host", "rule_path", "rule_verdict")))
    judged = matched.groupBy("row", "page_id", "url", "host", "path").agg(best.alias("best"))
    return judged.select("page_id", "url", "host", "path",
                         F.concat("best.rule_host", "best.rule_path").alias("rule"),
                         F.coalesce("best.rule_verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
