"""Secrets in texts: fixed patterns, and random-looking strings told from ordinary words by character Markov models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.llm.marks import free_of_marks, pieces, spans
from shardfit.llm.storage import Workspace

# Kind, pattern, group that holds the secret, and what a match must pass.
PATTERNS = [
    (
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "$2",
        "length(value) >= 6",
    ),
    ("access", "AKIA[A-Z0-9]+", "$0", "length(hit) >= 20"),
    ("hex", "[0-9a-f]+", "$0", "length(hit) >= 24"),
]
# Strings that the models judge: long runs of the characters that keys are written in.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SYMBOLS = len(ALPHABET) + 1
# Natural logarithm of how much likelier a string must be as a random one.
MIN_LOG_RATIO = 12.0
SMOOTHING = 0.5
# Labelled strings: so many random ones, and the longer words of about so many documents.
RANDOM_SAMPLES = 20_000
SAMPLE_DOCUMENTS = 4000


def _pairs(value: str) -> str:
    """Number of each pair of neighbouring characters: the first one's place in the alphabet, then the second's."""
    place = f"instr('{ALPHABET}', letters[{{i}}])"
    pairs = f"transform(sequence(1, size(letters) - 1), i -> {place.format(i='i - 1')} * {SYMBOLS} + {place.format(i='i')})"
    # Looking up a letter in a string would read the string up to it, so it is split once.
    return f"transform(array(split({value}, '')), letters -> {pairs})[0]"


def labelled_strings(docs: DataFrame) -> DataFrame:
    """``value`` and ``is_random``: digests written in the usual alphabets of keys, and words of sampled documents.

    Documents are drawn by a hash of their content, at a rate that gives about
    SAMPLE_DOCUMENTS of them at any size of the corpus.
    """
    digest = F.sha2(F.concat(F.lit("sample "), F.col("id").cast("string")), 256)
    forms = F.array(digest, F.base64(F.unhex(digest)), F.upper(F.conv(F.substring(digest, 1, 15), 16, 36)), F.translate(F.base64(F.unhex(digest)), "+/=", ""))
    random = docs.sparkSession.range(RANDOM_SAMPLES).select(F.get(forms, (F.col("id") % 4).cast("int")).alias("value"), F.lit(True).alias("is_random"))
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    words = drawn.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_-]{6,}"), F.lit(0))).alias("value"))
    return random.unionByName(words.withColumn("is_random", F.lit(False)))


def train_markov(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of every step from one character to the next.

    Both models give the chance of a character after another, from counts with
    additive smoothing. The table has SYMBOLS * SYMBOLS entries at any input size.
    """
    pairs = labelled.where("length(value) > 1").select("is_random", F.explode(F.expr(_pairs("value"))).alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary"))
    every = labelled.sparkSession.range(SYMBOLS * SYMBOLS).select(F.col("id").cast("int").alias("pair"))
    table = every.join(counts, "pair", "left").na.fill(0).withColumn("before", F.expr(f"pair DIV {SYMBOLS}"))
    totals = table.groupBy("before").agg(F.sum("random").alias("all_random"), F.sum("ordinary").alias("all_ordinary"))

    def chance(count: str, total: str) -> Column:
        return F.log((F.col(count) + SMOOTHING) / (F.col(total) + SMOOTHING * SYMBOLS))

    ratio = chance("random", "all_random") - chance("ordinary", "all_ordinary")
    return [row[1] for row in table.join(totals, "before").select("pair", ratio).orderBy("pair").collect()]


def find_secrets(docs: DataFrame, ratios: list[float], min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """All secrets in every text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``secrets``, an array of structs by start and kind:
    ``start`` and ``end`` (code points from 0, end exclusive), ``kind``, ``value``
    and ``rank`` (the kind's place in order). Kinds are those of PATTERNS, and ``random``: strings that the
    Markov models of ``ratios`` take for random and that no pattern covers. Such a
    string holds a letter and a digit. Null and empty texts have no secrets,
    repeated rows give repeated results, other columns are ignored.
    """
    found = docs.select("doc_id", free_of_marks("text").alias("text"))
    kinds = [*PATTERNS, ("random", CANDIDATE, "$0", "value RLIKE '[A-Za-z]' AND value RLIKE '[0-9]'")]
    found = found.select("doc_id", *[pieces("text", pattern, value).alias(kind) for kind, pattern, value, _ in kinds])
    found = found.select("doc_id", *[spans(kind, kind, rank, keep).alias(kind) for rank, (kind, _, _, keep) in enumerate(kinds)])
    found = found.withColumn("base", F.concat(*[F.col(kind) for kind, *_ in PATTERNS]))
    table = f"cast(split('{','.join(f'{x:.4f}' for x in ratios)}', ',') AS array<double>)"
    score = f"aggregate({_pairs('x.value')}, 0D, (sum, pair) -> sum + {table}[pair])"
    free = "NOT exists(base, b -> b.start < x.end AND x.start < b.end)"
    added = F.expr(f"filter(random, x -> {free} AND {score} >= {min_log_ratio})")
    return found.select("doc_id", F.array_sort(F.concat("base", added)).alias("secrets"))


def written_spans(secrets: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ratios = train_markov(Workspace(spark).save(labelled_strings(docs)))
    found = find_secrets(docs, ratios)
    found = found.withColumn("base", F.expr("filter(secrets, x -> x.kind != 'random')"))
    counts = [F.expr(f"CAST(size(filter(secrets, x -> x.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(written_spans("base"), 256).alias("base_sha256"), written_spans("secrets").alias("spans"))
