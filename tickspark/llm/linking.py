"""Group similar items: candidates from shared keys, a test of each pair, then connected components.

No bucket is compared pair by pair while one comparison with a chosen member
can do. Each item first meets one pivot of each bucket it is in. What these
links don't connect, and only that, is then compared across the components
that still meet in a bucket, so no link between two components is lost. Small
sketches rule out most of these pairs inside the join, before they become rows.
Crowded buckets can be dealt into narrower ones first, whose members again
meet a pivot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.llm.storage import discard, saved

#: Unsettled buckets of more members are dealt into narrower ones where the caller can do so. That is most members
#: at any size of the input, so what it takes grows as they do.
DEALT = 8
#: Buckets of more members than this are then no longer compared themselves.
CROWDED = 64


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): id and component, its smallest id.

    Every round points each item at the smallest neighbour that it or its
    neighbours know, so the rounds grow with the logarithm of the longest
    chain. Ids without a link are not listed.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy(F.col("a").alias("centre")).agg(F.min(F.least("a", "b")).alias("low"))
        # Larger neighbours go to the smallest neighbour of their centre ...
        far = (edges.select(F.col("a").alias("item"), F.col("b").alias("centre")).join(low, "centre")
               .select(F.col("item").alias("a"), F.col("low").alias("b")).distinct())
        # ... and so do smaller ones, with the centre itself.
        least = far.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("low"))
        near = (far.select(F.col("a").alias("centre"), F.col("b").alias("item")).join(least, "centre")
                .select(F.explode(F.array(F.struct(F.col("item").alias("a"), F.col("low").alias("b")),
                                          F.struct(F.col("centre").alias("a"), F.col("low").alias("b")))).alias("edge"))
                .select("edge.*").where("a != b").distinct())
        edges = saved(near, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select(F.col("b").alias("id")).distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                roots.select("id", F.col("id").alias("component")))
        before = state


def linked_groups(buckets: DataFrame, describe: Callable[[DataFrame], DataFrame],
                  may_link: Callable[[Column, Column], Column], confirm: Callable[[DataFrame, DataFrame], DataFrame],
                  narrow: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None) -> DataFrame:
    """Components of the items whose pairs share a key and pass ``confirm``: id and component.

    ``buckets`` has rows (key, id) of bigints that are not null, none of them
    twice; ids are hashes, spread evenly. ``describe`` takes ids and returns one row (id, about) for
    each. ``may_link`` tells from two such descriptions whether a pair can be
    linked; it may err only towards yes. ``confirm`` takes pairs (a, b) with
    a < b, and the descriptions, and returns those that are linked. Items without a link are not listed.

    ``narrow``, if given, takes the members (key, id, component, size) of buckets with a size over ``DEALT``.
    It returns rows (key, id, component) for narrower buckets, of which linked items of a bucket with over
    ``CROWDED`` members still share one, and the descriptions with which ``confirm`` gets their pairs.
    """
    # Seen through the key, another member is the lowest in each bucket; so the members of a
    # large group soon meet many of their kind.
    seen = F.col("id").bitwiseXOR(F.col("key"))
    shared = (buckets.groupBy("key").agg(F.min(seen).alias("low"), F.max(seen).alias("high"))
              .where("low < high").select("key", F.col("low").bitwiseXOR(F.col("key")).alias("pivot")))
    members = saved(buckets.join(shared, "key"), "bucket-members")
    tried = saved(members.where("id != pivot").select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
                  .distinct(), "pairs")
    about = saved(describe(members.select("id").distinct()), "descriptions")
    likely = (tried.join(about.toDF("a", "about_a"), "a").join(about.toDF("b", "about_b"), "b")
              .where(may_link(F.col("about_a"), F.col("about_b"))).select("a", "b"))
    links = saved(confirm(saved(likely, "likely-pairs"), about), "confirmed")
    groups = saved(components(links), "groups")

    def unsettled(members: DataFrame) -> DataFrame:
        """The members of buckets in which components still meet, with that of the pivot as main."""
        placed = saved(members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")), "placed")
        mixed = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"),
                                           F.max(F.when(F.col("id") == F.col("pivot"), F.col("component"))).alias("main"))
                 .where("low < high").select("key", "main", "size"))
        return saved(placed.join(mixed, "key").join(about, "id").select("key", "id", "pivot", "component", "main", "size", "about"), "unsettled")

    open_members = unsettled(members)
    crowded = open_members.where(F.col("size") > DEALT).select("key", "id", "component", "size")
    if narrow and crowded.limit(1).count():
        dealt, known = narrow(crowded)
        narrower = saved(dealt, "narrower-buckets")
        met = (narrower.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           F.min(F.struct(seen.alias("seen"), "id", "component")).alias("first"))
               .where("low < high").select("key", F.col("first.id").alias("pivot"), F.col("first.component").alias("main")))
        closer = saved(narrower.join(met, "key"), "bucket-members")
        discard(narrower)
        pairs = saved(closer.where("component != main").select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
                      .distinct(), "likely-pairs")
        tried = tried.unionByName(pairs)
        links = links.unionByName(saved(confirm(pairs, known), "confirmed"))
        groups = saved(components(links), "groups")
        open_members = unsettled(closer.select("key", "id", "pivot").unionByName(
            open_members.where(F.col("size") <= CROWDED).select("key", "id", "pivot")))

    # Members of other components than the pivot's are compared with all.
    left = open_members.where("component != main").select("key", F.col("id").alias("x"), F.col("component").alias("of_x"),
                                                          F.col("about").alias("about_x"))
    rest = (left.join(open_members, "key").where(
        (F.col("of_x") != F.col("component")) & ((F.col("component") == F.col("main")) | (F.col("x") < F.col("id")))
        & may_link(F.col("about_x"), F.col("about")))
        .select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct().join(tried, ["a", "b"], "left_anti"))
    more = saved(confirm(saved(rest, "likely-pairs"), about), "confirmed")
    return saved(components(links.unionByName(more)), "groups") if more.limit(1).count() else groups


def with_columns_of(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per key and, in ``count``, how many of ``rows`` have it.

    Keys that hold over a thousandth of these rows, of which there are fewer than
    a thousand, are broadcast: their rows stay where they are. So no task
    gets more than a thousandth of the rows for one key.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * 1000 > total
    hot, rest = table.where(frequent).drop(count), table.where(~frequent).drop(count)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(others.join(rest, key))


def differing_bits(left: Column, right: Column, words: int) -> Column:
    """Bits in which two arrays of ``words`` bigints differ."""
    counts = [F.bit_count(F.get(left, word).bitwiseXOR(F.get(right, word))) for word in range(words)]
    return sum(counts[1:], counts[0])
