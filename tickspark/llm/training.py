"""What the trained classifiers share: bounded samples of labelled rows, and probabilities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_PARTS = 4
TEST_PART = 2


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id; a null id is not used in training either."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % TEST_PARTS == TEST_PART, F.lit(True))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows, or about ``most`` of them (never more than 1.1 times that), chosen by a hash of ``key``."""
    count = rows.count()
    if count <= most:
        return rows
    part = int(most / count * (1 << 30))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < part).limit(most + most // 10)
