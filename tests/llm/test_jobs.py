"""Corpus jobs over stored tables against plain versions."""

import base64
import hashlib
from collections import defaultdict

from tickspark.llm import jobs
from tickspark.llm.storage import read_table


def test_every_page_is_archived(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pages = {row.page_id: (row.html or "").encode() for row in read_table(spark, folder, "pages").select("page_id", "html").collect()}
    holders = defaultdict(list)
    for page_id, payload in pages.items():
        holders[payload].append(page_id)
    found = jobs.archive_pages(spark, folder).collect()
    assert len(found) == len(pages)
    for row in found:
        payload = pages[row.page_id]
        stored = max(holders[payload])
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if stored == row.page_id else ("revisit", stored))


def test_every_document_is_packed(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pieces = jobs.pack_corpus(spark, folder)
    whole = pieces.groupBy("doc_id", "doc_tokens").sum("length").where("doc_tokens = `sum(length)`").count()
    assert whole == read_table(spark, folder, "documents").count()
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
