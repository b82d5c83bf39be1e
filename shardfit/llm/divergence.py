"""Quality rules: how far a document's characters and common words stray from those of its language."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.llm.storage import Workspace
from shardfit.session import ship_package

# The most common function words of English, French, Spanish and German.
COMMON_WORDS = """
the of and to in is that it for was on are with as at by be this or from not have
de la le les et des en un une du que qui dans pour sur par au avec pas plus est ce
el los las del y se con su lo una no es por para al como
der die und den von zu das mit sich des auf für im dem nicht ein eine als auch ist
""".split()
# Characters are counted as white space, lower case, upper case, other letters, digits, punctuation of prose, and the rest.
CHARACTER_CLASSES = 7
PROSE_PUNCTUATION = ".,;:!?'\"()-"
SYMBOLS = b"#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Distances over these reject a document; common words are compared in longer ones only, where their shares are steady.
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.3
MIN_WORDS_FOR_WORD_DISTANCE = 100

_FACTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, characters array<double>, common array<double>"


@cache
def _classes() -> np.ndarray:
    """Class of every code point up to U+FFFF; those above are the last class."""
    table = np.full(0x10000, 6, np.uint8)
    for code in range(0x10000):
        kind = unicodedata.category(chr(code))
        if kind[0] == "L":
            table[code] = {"Ll": 1, "Lu": 2}.get(kind, 3)
        elif kind == "Nd":
            table[code] = 4
    table[[ord(c) for c in PROSE_PUNCTUATION]] = 5
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


@cache
def _common_forms() -> dict[bytes, int]:
    """Place in the histogram of each common word as it stands in prose: in either case, with closing punctuation."""
    words = list(dict.fromkeys(COMMON_WORDS))
    return {(form + mark).encode(): i for i, w in enumerate(words) for form in (w, w.capitalize(), w.upper()) for mark in ("", *".,;:!?")}


def repeated_words(ids: np.ndarray) -> int:
    """Words that lie in a window of three words found at least twice; ``ids`` numbers equal words alike."""
    if len(ids) < 4:
        return 0
    size = int(ids.max()) + 1
    pairs = np.unique(ids[:-1] * size + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * size + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    inside = np.zeros(len(ids), bool)
    for shift in range(3):
        inside[shift : len(ids) - 2 + shift] |= again
    return int(inside.sum())


def describe(text: bytes | None) -> tuple:
    """Counts of the base rules and both histograms (as shares) of one text."""
    text = text or b""
    words = text.split()
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    lines = [line for line in text.split(b"\n") if line.strip()]
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    characters = np.bincount(_classes()[np.minimum(codes, 0xFFFF)], minlength=CHARACTER_CLASSES)
    forms, others = _common_forms(), len(set(COMMON_WORDS))
    places = np.array([forms.get(w, others) for w in numbers], np.int64)
    common = np.bincount(places, np.bincount(ids), minlength=others + 1) if words else np.zeros(others + 1)
    return (
        len(words),
        len(codes) - int(characters[0]),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(ids),
        characters / max(1, len(codes)),
        common / max(1, len(words)),
    )


def _describe_all(texts: pa.Array) -> pa.Array:
    facts = [describe(t.as_py()) for t in texts]
    columns = list(zip(*facts)) if facts else [()] * 7
    arrays = [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(list(c), pa.list_(pa.float64())) for c in columns[5:]]
    return pa.StructArray.from_arrays(arrays, [part.split()[0] for part in _FACTS.split(", ")])


def shannon_distance(p: str, q: str) -> Column:
    """Jensen-Shannon distance (0 to 1) between two arrays of shares; null if ``q`` is null."""
    part = "IF({x} > 0, {x} * log2(2 * {x} / (x + y)), 0D)"
    terms = f"zip_with({p}, {q}, (x, y) -> {part.format(x='x')} + {part.format(x='y')})"
    return F.expr(f"IF({q} IS NULL, NULL, sqrt(greatest(0D, aggregate({terms}, 0D, (sum, x) -> sum + x) / 2)))")


def judge_divergence(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Judge every document (``doc_id``, ``text``, ``lang``) by base rules and by its distance from its language.

    The references are mean histograms of all documents in a language that pass
    the base rules: shares of character classes, and shares of common words.

    Returns ``doc`` (the columns in ``keep``, or all), the counts of the base
    rules, ``base_failed``, ``character_distance``, ``word_distance`` and
    ``kept``. A null text has no words and so fails the base rules. Documents
    without a language are a language of their own. Every language has its own
    reference, however few its documents, since the usual text of another says
    nothing about them; both distances are null where no document of the language
    passes the base rules. Repeated rows are judged alike; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark)
    describe_texts = F.arrow_udf(_describe_all, _FACTS)
    doc = F.struct(*(keep or ["*"])).alias("doc")
    facts = docs.select(doc, F.col("lang").alias("tongue"), describe_texts(F.col("text").cast("binary")).alias("facts")).select("doc", "tongue", "facts.*")
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    facts = work.save(facts.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeated))

    widths = {"characters": CHARACTER_CLASSES, "common": len(set(COMMON_WORDS)) + 1}
    sums = [F.sum(F.get(name, F.lit(i))).alias(f"{name}_{i}") for name, width in widths.items() for i in range(width)]
    sums = facts.where("NOT base_failed").groupBy("tongue").agg(F.count("*").alias("n"), *sums)
    means = [F.array(*[F.col(f"{name}_{i}") / F.col("n") for i in range(width)]).alias(f"usual_{name}") for name, width in widths.items()]
    own = work.save(sums.select(F.col("tongue").alias("known"), *means))
    judged = facts.join(own, F.expr("tongue <=> known"), "left")
    judged = judged.withColumns(
        {
            "character_distance": shannon_distance("characters", "usual_characters"),
            "word_distance": shannon_distance("common", "usual_common"),
        }
    )
    strays = (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (
        (F.col("n_words") >= MIN_WORDS_FOR_WORD_DISTANCE) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    )
    counts = [part.split()[0] for part in _FACTS.split(", ")[:5]]
    return judged.select("doc", *counts, "base_failed", (~F.col("base_failed") & ~strays).alias("kept"), "character_distance", "word_distance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every document by base rules and distance from its language's usual text."""
    judged = judge_divergence(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
    return judged.select("doc.doc_id", *judged.columns[1:])
