"""Remove lines that repeat, exactly or up to a few edits, across a corpus.

Two lines within ``edits`` edits share at least one of ``edits + 1`` equal
pieces of the shorter one, near the same place. So each line is filed under
hashes of its own pieces and of the substrings where pieces of lines up to
``edits`` characters shorter could stand; only lines that meet under a hash
are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.llm.linking import linked_groups, with_columns_of
from tickspark.llm.rules import BLANKS, _let, without_lines
from tickspark.llm.storage import saved


def normal_line(line: Column) -> Column:
    """A line as it is compared: lower case, without outer blanks."""
    return F.lower(F.btrim(line, F.lit(BLANKS)))


def segment_hashes(line: Column, chars: Column, edits: int) -> Column:
    """Hashes under which a line of ``chars`` characters meets all lines within ``edits`` edits."""
    pieces = edits + 1
    hashes = []
    for shorter in range(edits + 1):
        length = chars - shorter
        larger = length % pieces
        small = ((length - larger) / pieces).cast("int")
        for piece in range(pieces):
            # The last pieces take the characters that don't divide evenly.
            start = small * piece + F.greatest(F.lit(0), larger - (pieces - piece)) + 1
            size = small + (larger >= pieces - piece).cast("int")
            # With ``piece`` edits at most before it and the rest after it, a piece can only have moved so far.
            for shift in range(max(-piece, shorter - (edits - piece)), min(piece, shorter + (edits - piece)) + 1):
                hashes.append(F.xxhash64(F.lit(piece), length, F.substring(line, start + shift, size)))
    return F.array(*hashes)


def character_parity(line: Column) -> Column:
    """For hashes of a line's characters, and of its pairs of neighbours: a bit for each that occurs an odd number of times.

    An edit changes two bits of the first number at most, and four of the second.
    """
    flag = lambda *key: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(*key), F.lit(64)).cast("int"))
    none = F.lit(0).cast("bigint")
    parity = lambda flags: F.aggregate(flags, none, lambda bits, one: bits.bitwiseXOR(one))
    return _let(F.split(line, ""), lambda letters: F.struct(
        parity(F.transform(letters, lambda one: flag(one))).alias("single"),
        parity(F.transform(letters, lambda one, at: flag(one, F.get(letters, at + 1)))).alias("pairs")))


def _without_common_ends(left: Column, right: Column) -> Column:
    """A struct (a, b): what is left of two texts without the characters that both begin or end with."""
    steps = F.array(*[F.lit(1 << power) for power in range(19, -1, -1)])

    def middle(texts: Column) -> Column:
        most = F.least(F.length(texts.a), F.length(texts.b))
        # Each step, half as long as the one before, is taken if the texts agree over it.
        before = F.aggregate(steps, F.lit(0), lambda done, step: F.when(
            (done + step <= most) & (F.substring(texts.a, done + 1, step) == F.substring(texts.b, done + 1, step)),
            done + step).otherwise(done))

        def cut(begin: Column) -> Column:
            tail = lambda text, done, step: F.substring(text, F.length(text) - done - step + 1, step)
            after = F.aggregate(steps, F.lit(0), lambda done, step: F.when(
                (begin + done + step <= most) & (tail(texts.a, done, step) == tail(texts.b, done, step)),
                done + step).otherwise(done))
            part = lambda text, end: F.substring(text, begin + 1, F.length(text) - begin - end)
            return _let(after, lambda end: F.struct(part(texts.a, end).alias("a"), part(texts.b, end).alias("b")))
        return _let(before, cut)

    return _let(F.struct(left.alias("a"), right.alias("b")), middle)


def within_edits(left: Column, right: Column, edits: int) -> Column:
    """Whether two texts are at most ``edits`` edits apart.

    One bit per diagonal of the edit matrix near its middle tells which
    prefixes are reachable, in one number per count of edits; each character
    of ``right`` then updates all diagonals at once. Characters that both texts
    begin or end with don't change the distance and are left out.
    """
    width = 2 * edits + 1
    everything = (1 << width) - 1

    def compare(texts: Column) -> Column:
        a, b = texts.a, texts.b

        def step(reached: Column, at: Column) -> Column:
            equal = F.lit(0)
            for diagonal in range(width):
                place = at + diagonal - edits
                equal = equal + F.when(F.get(a, place) == F.get(b, at), 1 << diagonal).otherwise(0)
            def advance(equal: Column) -> Column:
                states = []
                for used in range(edits + 1):
                    state = F.get(reached, used).bitwiseAND(equal)
                    if used:
                        before = F.get(reached, used - 1)
                        state = state.bitwiseOR(before).bitwiseOR(F.shiftright(before, 1))
                        state = state.bitwiseOR(F.shiftleft(states[-1], 1)).bitwiseAND(F.lit(everything))
                    states.append(state)
                return F.array(*states)
            return _let(equal, advance)

        # Before the first character, each skipped character of ``left`` costs an edit.
        start = F.array(*[F.lit(sum(1 << (edits + skipped) for skipped in range(used + 1))) for used in range(edits + 1)])
        final = F.when(F.size(b) == 0, start).otherwise(
            F.aggregate(F.sequence(F.lit(0), F.greatest(F.size(b) - 1, F.lit(0))), start, step))
        last = F.get(F.array(*[F.lit(1 << diagonal) for diagonal in range(width)]), F.size(a) - F.size(b) + edits)
        return _let(final, lambda states: F.get(states, edits).bitwiseAND(last) != 0)

    characters = lambda text: F.filter(F.split(text, ""), lambda one: one != "")
    return F.when(F.abs(F.length(left) - F.length(right)) > edits, False).when(left == right, True).otherwise(
        _let(_without_common_ends(left, right), lambda rest: _let(
            F.struct(characters(rest.a).alias("a"), characters(rest.b).alias("b")), compare)))


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that are not blank: document, text hash, position, normal form, its length and its hash."""
    split = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
    lines = split.select("doc_id", "text_hash", F.posexplode("lines").alias("at", "raw"))
    return (lines.select("doc_id", "text_hash", "at", F.explode(F.array(normal_line(F.col("raw")))).alias("line"))
            .withColumn("chars", F.length("line")).where("chars > 0").withColumn("id", F.xxhash64("line")))


def repeated_lines(docs: DataFrame, edits: int = 2, least_chars: int = 20) -> DataFrame:
    """Occurrences of lines after the first of their kind: doc_id, text_hash, at (from 0) and chars.

    Lines are of a kind if a chain of lines connects them, each within ``edits``
    edits of the next. The first is that in the smallest doc_id, then the
    highest up. Lines of fewer than ``least_chars`` characters are of a kind only
    if they are equal, as a few edits would turn them into other words.
    """
    every_line = _lines(docs)
    lines = every_line.where(F.col("chars") >= least_chars)
    # Copies of a line share one set of keys, so a line that stands everywhere is filed once.
    distinct = lines.select("id", segment_hashes(F.col("line"), F.col("chars"), edits).alias("keys")).groupBy("id").agg(F.first("keys").alias("keys"))
    buckets = distinct.select("id", F.explode(F.array_distinct("keys")).alias("key"))

    def describe(ids: DataFrame) -> DataFrame:
        found = lines.groupBy("id").agg(F.first("line").alias("line")).join(ids, "id")
        return found.select("id", F.struct("line", F.length("line").alias("chars"), character_parity(F.col("line")).alias("odd")).alias("about"))

    def may_link(a: Column, b: Column) -> Column:
        apart = lambda kind: F.bit_count(a.odd[kind].bitwiseXOR(b.odd[kind]))
        return (F.abs(a.chars - b.chars) <= edits) & (apart("single") <= 2 * edits) & (apart("pairs") <= 4 * edits)

    def confirm(pairs: DataFrame, about: DataFrame) -> DataFrame:
        texts = about.select("id", "about.line")
        return (pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
                .where(within_edits(F.col("line_a"), F.col("line_b"), edits)).select("a", "b"))

    groups = linked_groups(buckets, describe, may_link, confirm)
    places = saved(every_line.select("id", "chars", F.struct("doc_id", "at", "text_hash").alias("place")), "line-places")
    alike = saved(places.groupBy("id").agg(F.count("*").alias("n"), F.min("place").alias("first")).join(groups, "id", "left")
                  .select("id", "n", "first", F.coalesce("component", "id").alias("kind")), "line-kinds")
    kinds = (alike.groupBy("kind").agg(F.sum("n").alias("lines"), F.min("first").alias("kept")).where("lines > 1").select("kind", "kept"))
    again = with_columns_of(places, saved(alike.join(kinds, "kind").select("id", "n", "kept"), "repeated-lines"), "id", "n")
    return again.where(~F.col("place").eqNullSafe(F.col("kept"))).select("place.doc_id", "place.text_hash", "place.at", "chars")


def without_repeated_lines(docs: DataFrame, edits: int = 2, least_chars: int = 20) -> DataFrame:
    """``docs`` (doc_id, text, ...) with repeated lines taken out of the texts.

    Adds removed_lines, the positions (from 0) of lines that went; a column of
    that name is replaced. A text whose lines all repeat, such as a copy of
    another document, becomes empty; its row stays. Null and empty texts stay
    as they are. Repeated rows stay alike, and an empty table stays empty.
    """
    gone = (repeated_lines(docs, edits, least_chars).distinct().groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"))
            .agg(F.sort_array(F.collect_list("at")).alias("gone")))
    # The whole row travels as one column, so its column names clash with none of these.
    columns = [name for name in docs.columns if name != "removed_lines"]
    rows = docs.select(F.struct(*columns).alias("row"))
    joined = rows.join(gone, F.col("row.doc_id").eqNullSafe(F.col("of_doc")) & (F.xxhash64("row.text") == F.col("of_text")), "left")
    text = without_lines(F.col("row.text"), F.col("removed")).alias("text")
    return joined.select("row", F.coalesce("gone", F.expr("cast(array() as array<int>)")).alias("removed")).select(
        *[text if name == "text" else F.col(f"row.`{name}`") for name in columns], F.col("removed").alias("removed_lines"))
