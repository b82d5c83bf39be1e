"""Near-duplicate groups against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np

from shardfit.llm import near_duplicates
from shardfit.llm.components import connected_components
from shardfit.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from shardfit.llm.storage import Workspace
from tests.llm.conftest import prose


def brute_force(rows, width, percent):
    """Set size and smallest reachable id per row."""
    sets = []
    for _, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        whole = [tuple(words)] if words else []
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or set(whole))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    ids = [[r[0] for r, g in zip(rows, group) if g == own and r[0] is not None] for own in group]
    return [(r[0], len(s), min(i) if i else None) for r, s, i in zip(rows, sets, ids)]


def variants(seed, words, copies, changed):
    """Made-up copies of one text with some words replaced."""
    draw, base = random.Random(seed), prose(seed, words).split(" ")
    for _ in range(copies):
        yield " ".join(f"new{draw.random():.9f}" if draw.random() < changed else w for w in base)


def as_pairs(df):
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in df.collect()), key=str)


def test_groups_equal_all_pairs(spark, monkeypatch):
    texts = [t for seed in range(14) for t in variants(seed, 60 + 40 * seed, 7, 0.005 * (1 + seed % 6))]
    rows = list(zip(random.Random(5).sample(range(1000), len(texts)), texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert as_pairs(near_duplicate_groups(docs, 3, 85)) == sorted(brute_force(rows, 3, 85), key=str)


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 10)
    rows = list(enumerate(variants(3, 90, 45, 0.03)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert as_pairs(near_duplicate_groups(docs)) == sorted(brute_force(rows, 5, 80), key=str)


def test_pages_on_one_template(spark, monkeypatch):
    """Pages that share half of their text are told apart by their minhashes, and the few real copies among them are all found."""
    pages = []
    for seed in range(300):
        own = prose(1000 + seed, 60).replace("\n", " ")
        pages.append(f"{prose(7, 120)} {own}")
    pages += [f"{page} end" for page in pages[:30]]
    rows = list(enumerate(pages))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_force(rows, 5, 80)
    assert [r[2] for r in expected] == [*range(300), *range(30)]
    assert as_pairs(near_duplicate_groups(docs)) == sorted(expected, key=str)

    # Even if all pages share a key, few full sets are compared.
    compared = []
    linked = near_duplicates.linked
    monkeypatch.setattr(near_duplicates, "linked", lambda sets, percent: compared.append(len(sets)) or linked(sets, percent))
    sets = [near_duplicates.shingle_set(page.encode(), 5) for page in pages]
    everything = np.arange(len(sets))
    assert near_duplicates.linked_groups(sets, [everything, everything], 80).tolist() == [*range(300), *range(30)]
    assert sum(compared) < 100


def test_bands_follow_the_similarity():
    for percent in (70, 80, 85, 95):
        agree, bands = (percent / 100) ** near_duplicates.ROWS, near_duplicates.bands_for(percent)
        assert 1 - (1 - (1 - agree) ** bands) ** 2 <= 1 / near_duplicates.MISSED
        assert 1 - (1 - (1 - agree) ** (bands - 1)) ** 2 > 0.9 / near_duplicates.MISSED


def test_odd_rows(odd_docs, odd_rows, no_docs):
    rows = [(r[0], r[1]) for r in odd_rows]
    assert as_pairs(near_duplicate_groups(odd_docs)) == sorted(brute_force(rows, 5, 80), key=str)
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect())
    # Rows 12 and 13 copy row 0; the rest differ, and texts without words are no copies.
    assert ids == [i for i in range(21) if i not in (12, 13)]
    assert near_duplicate_groups(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, *chain, (7, 7), (200, 199)], "a long, b long")
    found = {r.node: r.root for r in connected_components(Workspace(spark), links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}, 200: 199}


def test_equal_sets_have_equal_bands():
    shingles = near_duplicates.shingle_set(b"a b c d e f", 3)
    assert (near_duplicates.band_hashes(shingles, 12) == near_duplicates.band_hashes(shingles[::-1], 12)).all()
    assert len(shingles) == 4
