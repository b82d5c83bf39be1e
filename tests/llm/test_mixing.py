"""Mixing: targets against water-filling in plain Python, and what is taken against the targets."""

from __future__ import annotations

import random
from collections import defaultdict

from shardfit.llm.mixing import mixture, repeating_weights


def targets(sizes, weights, budget, stop):
    """Shares by weight, none above ``stop`` times its size; the excess goes to the others."""
    total, full = budget * sum(sizes.values()), set()
    while True:
        left = total - sum(stop * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        share = {s: stop * sizes[s] if s in full else left * weights[s] / weight for s in sizes}
        over = {s for s in sizes if share[s] > stop * sizes[s]}
        if not over:
            return share
        full |= over


def test_taken_words_meet_the_targets(spark):
    draw = random.Random(3)
    rows = []
    for source, count in {"b": 900, "a": 60, "ü": 300, "Z": 250, None: 500}.items():
        rows += [(len(rows) + i, "w " * draw.randint(0, 60), source) for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    weights = {r.source: r.weight for r in repeating_weights(docs).collect()}
    assert weights == {"Z": 5, "a": 2, "b": 1, "ü": 5, None: 2}
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    want = targets(sizes, weights, 1.5, 2)
    found = mixture(docs, repeating_weights(docs)).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 2 for r in found)
    taken = defaultdict(int)
    for r in found:
        assert abs(r.target - want[r.doc.source]) < 1e-6 * r.target and r.source_size == sizes[r.doc.source]
        taken[r.doc.source] += r.copies * r.mix_size
    assert all(abs(taken[s] - want[s]) <= 60 for s in sizes)
    again = mixture(docs.repartition(7), repeating_weights(docs)).collect()
    assert {r.doc.doc_id: r.copies for r in again} == {r.doc.doc_id: r.copies for r in found}


def test_odd_rows(odd_docs, odd_rows, no_docs):
    rows = mixture(odd_docs, repeating_weights(odd_docs)).collect()
    assert sorted((r.doc.doc_id for r in rows), key=str) == sorted((r[0] for r in odd_rows), key=str)
    assert {r.mix_size for r in rows if not (r.doc.text or "").strip()} == {0}
    copies = {r.copies for r in rows if r.doc.doc_id == 1}
    assert len(copies) == 1
    assert mixture(no_docs, repeating_weights(no_docs)).count() == 0
