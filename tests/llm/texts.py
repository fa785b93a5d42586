"""Made-up documents for the tests of corpus cleaning."""

import random

WORDS = [a + b for a in "ba ke li mo nu ra si to ve za".split() for b in "dal fer gin lop mur pas rik sot tun vex".split()]
#: Columns whose names are also used inside the library.
EXTRA = ["id", "key", "row", "text_hash", "of_doc", "of_text", "place", "copies", "about", "component", "host", "score"]
SCHEMA = "doc_id bigint, text string, source string, lang string, " + ", ".join(f"{name} string" for name in EXTRA)


def prose(seed, length):
    return " ".join(random.Random(seed).choices(WORDS, k=length))


def documents(spark, rows):
    """A table of (doc_id, text, source, lang) rows; shorter rows are filled up with nulls."""
    filled = [(*row, *[None] * (4 - len(row)), *[name.upper() for name in EXTRA]) for row in rows]
    return spark.createDataFrame(filled, SCHEMA)


def odd_rows():
    """Nulls, empty and blank texts, one very long text, and a repeated row."""
    return [(None, prose(1, 80), "a"), (901, None, "a"), (902, "", None), (903, " \n\t ", "b"), (904, "oneword", "b"),
            (905, prose(2, 30_000), None), (906, prose(3, 90), "a"), (906, prose(3, 90), "a")]
