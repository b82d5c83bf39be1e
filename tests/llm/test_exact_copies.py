"""Groups of equal texts against plain Python, also where digests collide."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shardfit.llm import exact_copies


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    found = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        found.append((doc_id, text, keep, len(ids), doc_id == keep))
    return sorted(found, key=str)


def result(docs, digest=None):
    marked = exact_copies.mark_copies(docs, digest)
    found = marked.select("doc.doc_id", "doc.text", "keep_id", "group_size", "kept").collect()
    return sorted(map(tuple, found), key=str)


@pytest.mark.parametrize("colliding", [False, True])
def test_equal_to_comparing_all_texts(odd_docs, odd_rows, colliding):
    assert result(odd_docs, F.length("text").cast("string") if colliding else None) == brute_force([row[:2] for row in odd_rows])


def test_hot_and_small_groups(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "HOT_SHARE", 0.1)
    rows = [(i, "a" if i % 3 == 0 else f"text {i // 4}") for i in range(300)] + [(1000, "A"), (1001, "a "), (1002, "á")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert result(docs) == brute_force(rows)


def test_no_rows(no_docs):
    assert result(no_docs) == []


def test_stored_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    found = exact_copies.copies_of_documents(spark, sf0001).collect()
    expected = {doc_id: (keep, size, kept, text) for doc_id, text, keep, size, kept in brute_force([tuple(d) for d in docs])}
    assert len(found) == len(docs)
    for row in found:
        keep, size, kept, text = expected[row.doc_id]
        assert (row.keep_id, row.group_size, row.kept) == (keep, size, kept)
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
