"""Made-up documents with the oddities that tables bring: nulls, empty and long texts, copies and clashing columns."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, `size` long, node string, key string, place int"


def prose(seed: int, words: int) -> str:
    """Made-up text of distinct-looking words with common ones between, in lines of about twelve words."""
    draw = random.Random(seed)
    made = [draw.choice(["the", "of", "and", "to"]) if i % 3 == 0 else "".join(draw.choice("aeioulnrst") for _ in range(7)) for i in range(words)]
    return "\n".join(" ".join(made[i : i + 12]) for i in range(0, words, 12))


@pytest.fixture(scope="session")
def odd_rows():
    texts = [prose(i, 60 + 10 * i) for i in range(12)]
    texts += [texts[0], texts[0].upper(), None, "", " \n\t ", "word", "été ß! ÀÉ, 'tis 3.5%", prose(99, 9000), "x" * 5000]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, None, i, "n", None, 1) for i, t in enumerate(texts)]
    # A row that repeats in full, and rows without an id.
    return [*rows, rows[1], (None, texts[2], None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
