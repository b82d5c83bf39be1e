"""Quality rules: base counts against plain Python, distances against NumPy."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shardfit.llm.divergence import judge_divergence, shannon_distance
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ENGLISH = "the cat of our house was on that chair and it is not for you to be with them at noon as this was from her"


def base_counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if again[w] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated)


def test_base_counts(spark, odd_docs, odd_rows, no_docs):
    # Deliberately repetitive text, made up for the test.
    extra = [(50, "a b c a b c x a b\n#1 $2\n\n#1 $2\n \n"), (51, "same same same same"), (52, "a b \x1c c\x0bd")]
    docs = odd_docs.unionByName(spark.createDataFrame(extra, "doc_id long, text string"), allowMissingColumns=True)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = judge_divergence(docs).select("doc.doc_id", "doc.text", *columns, "base_failed", "kept").collect()
    assert len(rows) == len(odd_rows) + len(extra)
    for row in rows:
        counts = base_counts(row.text)
        assert tuple(row[c] for c in columns) == counts, row.doc_id
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row.kept and row.base_failed)
    assert judge_divergence(no_docs).count() == 0


def test_text_unlike_its_language_is_rejected(spark):
    usual = [(i, " ".join(f"{w} {p}" for w, p in zip(ENGLISH.split() * 6, prose(i, 150).split())), "en") for i in range(60)]
    # Made-up noise: digits and signs, and text without any common word.
    odd = [(100, " ".join(f"{i * 7919 % 10007}={i}#" for i in range(200)), "en"), (101, " ".join(f"zq{i}x" for i in range(300)), "en")]
    kept = {r.doc.doc_id for r in judge_divergence(spark.createDataFrame(usual + odd, "doc_id long, text string, lang string")).where("kept").collect()}
    assert kept == set(range(60))


def test_clean_documents_of_a_small_language_stay(spark):
    german = "der Hund und die Katze von dem Haus zu den Kindern mit das ist nicht ein auf als auch eine im des sich für"
    texts = [(ENGLISH, "en", 60), (german, "de", 4), (german, None, 1)]
    rows = [(" ".join(f"{w} {p}" for w, p in zip(common.split() * 6, prose(i, 150).split())), lang) for common, lang, n in texts for i in range(n)]
    # Made-up noise in a language without any document that passes the base rules.
    rows.append(("1=2# " * 60, "xx"))
    judged = judge_divergence(spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string"))
    found = {r.doc.doc_id: r for r in judged.collect()}
    assert [i for i, r in found.items() if not r.kept] == [65]
    assert found[65].character_distance is None and found[64].word_distance == 0


def test_distance_equals_numpy(spark):
    p, q = np.array([0.5, 0.5, 0.0, 0.0]), np.array([0.25, 0.25, 0.5, 0.0])
    middle = (p + q) / 2

    def divergence(x):
        return sum(a * np.log2(a / m) for a, m in zip(x, middle) if a)

    want = ((divergence(p) + divergence(q)) / 2) ** 0.5
    table = spark.createDataFrame([(p.tolist(), q.tolist())], "p array<double>, q array<double>")
    near, same, none = table.select(shannon_distance("p", "q"), shannon_distance("p", "p"), F.lit(1)).first()
    assert abs(near - want) < 1e-12 and same == 0 and none == 1
