"""Delimited numeric text: one training row per line, features then the label.

Lines are split on runs of white space after the outer white space is removed.
Every token must be a complete decimal number (exponents in either case); the
last token is the label. Parsing is pure column expressions (regex tokenising,
``cast``), so it runs inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.session import ship_package
from shardfit.sources.tables import dataset_specs, read_table, small

# A complete decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Spellings of non-finite values that parse as numbers but cannot train.
NON_FINITE = r"^[+-]?(?i)(nan|inf|infinity)$"
TOKEN = r"[^ \t\r]+"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines by line_id; a re-delivered line keeps its earliest arrival time."""
    lines = read_table(spark, folder, "sample_lines", ["line_id", "file_path", "line_no", "line", "received_at"])
    return lines.groupBy("line_id").agg(
        F.first("file_path").alias("file_path"),
        F.first("line_no").alias("line_no"),
        F.first("line").alias("line"),
        F.min("received_at").alias("received_at"),
    )


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files below ``path``: ``file_path`` (from there on), ``dataset`` and ``line``.

    A folder ``dataset=<name>``, as :func:`write_labeled_text` makes them, names the dataset;
    in other trees the second part of the path does.
    """
    ship_package(spark)
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    plain = lambda name: F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    inside = F.regexp_replace(plain(F.col("_metadata.file_path")), f"^.*?\\Q{root.rstrip('/')}\\E/", "")
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(inside.alias("file_path"), F.col("value").alias("line"))
    named = F.regexp_extract("file_path", "(?:^|/)dataset=([^/]+)/", 1)
    return lines.withColumn("dataset", F.when(named != "", plain(named)).otherwise(F.get(F.split("file_path", "/"), F.lit(1))))


def tokenize(lines: DataFrame) -> DataFrame:
    """Add ``tokens`` and ``n_tokens``, and ``dataset`` (second path segment) unless it's there; drop lines without tokens."""
    if "dataset" not in lines.columns:
        lines = lines.withColumn("dataset", F.split(F.col("file_path"), "/").getItem(1))
    lines = lines.withColumn("tokens", F.regexp_extract_all(F.col("line"), F.lit(TOKEN), 0))
    return lines.withColumn("n_tokens", F.size("tokens").cast("int")).where(F.col("n_tokens") > 0)


def parse_problem() -> F.Column:
    """First reason a tokenised line (joined to its dataset spec) cannot train, or null."""
    tokens = F.col("tokens")
    bad = F.exists(tokens, lambda t: ~t.rlike(DECIMAL) & ~t.rlike(NON_FINITE))
    numbers = F.transform(tokens, lambda t: t.try_cast("double"))
    non_finite = F.exists(numbers, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    label = F.element_at(numbers, -1)
    return (
        F.when(bad, F.lit("bad_token"))
        .when(non_finite, F.lit("non_finite"))
        .when(F.col("n_features").isNull() | ((F.col("n_tokens") - 1) != F.col("n_features")), F.lit("wrong_width"))
        .when((F.col("task") == "binary") & ~label.isin(0.0, 1.0), F.lit("bad_label"))
    )


def check_lines(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Lines that aren't blank, with their tokens, their dataset's settings and ``problem``, null if they can train."""
    return tokenize(lines).join(small(specs), "dataset", "left").withColumn("problem", parse_problem())


def numbers() -> tuple[F.Column, F.Column]:
    """Features and label of a checked line."""
    values = F.transform("tokens", lambda t: t.try_cast("double"))
    return F.slice(values, 1, F.col("n_tokens") - 1).alias("features"), F.element_at(values, -1).alias("label")


def checked_lines(spark: SparkSession, folder: str) -> DataFrame:
    return check_lines(read_lines(spark, folder), dataset_specs(spark, folder))


def labeled_text_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines as typed rows, with the dataset's ``task``."""
    ok = checked_lines(spark, folder).where(F.col("problem").isNull())
    return ok.select("line_id", "dataset", "file_path", "line_no", *numbers(), "received_at", "task")


def load_labeled_text(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines as typed rows: line_id, dataset, file_path, line_no, features, label, received_at."""
    return labeled_text_rows(spark, folder).drop("task")


def reject_labeled_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank lines that cannot become rows, with the first failing reason."""
    bad = checked_lines(spark, folder).where(F.col("problem").isNotNull())
    return bad.select("line_id", "file_path", "line_no", "n_tokens", F.col("problem").alias("reason"))


def labeled_lines(df: DataFrame) -> DataFrame:
    """Format (features, label) rows as text: decimal numbers joined by single spaces.

    Doubles are written with Java's shortest round-trip spelling, so reading a line
    back gives the stored values bit for bit.
    """
    values = F.concat(F.col("features"), F.array(F.col("label")))
    return df.withColumn("line", F.array_join(F.transform(values, lambda v: v.cast("string")), " "))


def write_labeled_text(lines: DataFrame, path: str) -> None:
    """Write ``line`` grouped into one text folder per ``dataset`` under ``path``, where :func:`read_folder` finds them."""
    lines.select("dataset", "line").write.mode("errorifexists").partitionBy("dataset").text(path)


# Result SQL (DuckDB) for the text loader: tokens, checks in order, and the typed rows.
CHECKED_LINES_SQL = r"""
WITH lines AS (
  SELECT line_id, any_value(file_path) AS file_path, any_value(line_no) AS line_no, any_value(line) AS line,
         min(received_at) AS received_at
  FROM sample_lines GROUP BY line_id
),
tok AS (
  SELECT *, split_part(file_path, '/', 2) AS dataset, regexp_extract_all(line, '[^ \t\r]+') AS tokens FROM lines
),
chk AS (
  SELECT t.*, len(t.tokens) AS n_tokens, s.task, s.n_features,
    list_transform(t.tokens, lambda x: TRY_CAST(x AS DOUBLE)) AS numbers,
    CASE
      WHEN list_bool_or(list_transform(t.tokens, lambda x:
             NOT regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             AND NOT regexp_full_match(lower(x), '[+-]?(nan|inf|infinity)'))) THEN 'bad_token'
      WHEN list_bool_or(list_transform(t.tokens, lambda x: isnan(TRY_CAST(x AS DOUBLE)) OR isinf(TRY_CAST(x AS DOUBLE))))
        THEN 'non_finite'
      WHEN s.n_features IS NULL OR len(t.tokens) - 1 <> s.n_features THEN 'wrong_width'
      WHEN s.task = 'binary' AND TRY_CAST(t.tokens[-1] AS DOUBLE) NOT IN (0, 1) THEN 'bad_label'
    END AS problem
  FROM tok t LEFT JOIN dataset_specs s USING (dataset)
  WHERE len(t.tokens) > 0
)
"""

LOAD_LABELED_TEXT_SQL = CHECKED_LINES_SQL + """
SELECT line_id, dataset, file_path, line_no, numbers[1:n_tokens - 1] AS features, numbers[n_tokens] AS label, received_at
FROM chk WHERE problem IS NULL
"""

REJECT_LABELED_TEXT_SQL = CHECKED_LINES_SQL + """
SELECT line_id, file_path, line_no, CAST(n_tokens AS INTEGER) AS n_tokens, problem AS reason FROM chk
WHERE problem IS NOT NULL
"""
