"""Jobs over arriving observations: the current table, quarantine, shards and data reports.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.functions.columns import normalize_key, shard_of
from shardfit.session import is_written, list_folders, pin, release
from shardfit.sources import observations as obs_src

SHARDS = 8


def _keep_version(table: DataFrame, folder: str) -> DataFrame:
    """Store ``table`` as the next ``version=`` of ``folder``, unless the newest one has the same rows; returns what is stored.

    Versions whose write never finished don't count, and none is ever replaced.
    """
    spark, folder = table.sparkSession, folder.rstrip("/")
    names = [d for d in list_folders(spark, folder) if d.startswith("version=")]
    done = [d for d in names if is_written(spark, f"{folder}/{d}")]
    if done:
        newest = spark.read.schema(table.schema).parquet(f"{folder}/{done[-1]}")
        hashes = F.xxhash64("obs_id", "ingest_time", "reason").cast("decimal(20,0)")
        if newest.agg(F.count("*"), F.sum(hashes)).first() == table.agg(F.count("*"), F.sum(hashes)).first():
            return newest
    number = int(names[-1].split("=")[1]) + 1 if names else 1
    target = f"{folder}/version={number:06d}"
    table.write.mode("errorifexists").parquet(target)
    return spark.read.schema(table.schema).parquet(target)


def ingest_observations_upsert(
    spark: SparkSession, folder: str, output: str | None = None, quarantine_output: str | None = None
) -> DataFrame:
    """The current validated observation table keyed by obs_id (latest version wins).

    With ``output`` the current version of every obs_id is kept there in numbered
    versions of the table (``version=000001``, ...); ``reason`` says which rows are
    invalid. The newest version is merged with the arriving rows. With
    ``quarantine_output`` the invalid current rows are kept apart in the same way.
    Merging rows that are already in writes nothing.
    """
    if not output and not quarantine_output:
        return obs_src.upsert_current(spark, folder)
    existing = None
    if output:
        done = [d for d in list_folders(spark, output) if d.startswith("version=") and is_written(spark, f"{output.rstrip('/')}/{d}")]
        existing = spark.read.parquet(f"{output.rstrip('/')}/{done[-1]}") if done else None
    merged = pin(obs_src.merge_current(spark, folder, existing))
    current = _keep_version(merged, output) if output else merged
    if quarantine_output:
        _keep_version(merged.where(F.col("reason").isNotNull()), quarantine_output)
    if output:
        release(merged)
    return current.where(F.col("reason").isNull()).drop("reason")


def quarantine_invalid_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct observation version failing validation, with its first failing reason."""
    return obs_src.quarantine(spark, folder)


def assign_shards(spark: SparkSession, folder: str, m: int = SHARDS) -> DataFrame:
    """Logical shard per current valid observation: obs_id modulo m, non-negative.

    The shard is a column computed from the row alone, never Spark's partitioning,
    so it does not change with partitioning, row order or other rows.
    """
    rows = obs_src.current_valid(spark, folder)
    return rows.select("obs_id", "dataset", shard_of("obs_id", m).alias("shard"))


def dataset_shape(spark: SparkSession, folder: str, m: int = SHARDS) -> DataFrame:
    """Per dataset: current rows with features, width range and non-empty shards."""
    cur = obs_src.current(obs_src.read_observations(spark, folder, ["obs_id", "dataset", "ingest_time", "features"]))
    rows = cur.where(F.col("features").isNotNull())
    return rows.groupBy("dataset").agg(
        F.count("*").alias("n_rows"),
        F.min(F.size("features")).cast("int").alias("min_width"),
        F.max(F.size("features")).cast("int").alias("max_width"),
        F.count_distinct(shard_of("obs_id", m)).cast("int").alias("n_shards"),
    )


def feature_moments_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and feature (label as feature -1): count, mean, population std, min, max."""
    rows = obs_src.current_valid(spark, folder)
    values = rows.select("dataset", F.posexplode(F.concat(F.array("label"), F.col("features"))).alias("pos", "x"))
    return values.groupBy("dataset", (F.col("pos") - 1).cast("int").alias("feature")).agg(
        F.count("*").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )


def observations_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: repeats, corrections, late arrivals and invalid current rows."""
    return obs_src.quality_report(spark, folder)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and delay bucket: versions and their largest delay in seconds."""
    return obs_src.late_arrivals(spark, folder)


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per binary dataset: label counts over all rows and over its most frequent source key.

    Counts per (dataset, key) are aggregated first (partial aggregation, so a hot
    key costs nothing); the top key (ties: smallest key) is then found with two
    more aggregations, so no task has to hold all keys of a dataset.
    """
    rows = obs_src.current_valid(spark, folder, ["obs_id", "dataset", "source_key", "features", "label"], ["binary"])
    per_key = rows.groupBy("dataset", normalize_key("source_key").alias("key")).agg(
        F.count("*").alias("n_rows"), F.sum(F.col("label").cast("long")).alias("n_positive")
    )
    overall = per_key.groupBy("dataset").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_positive").alias("n_positive")
    ).withColumn("scope", F.lit("all"))
    keyed = per_key.where(F.col("key").isNotNull())
    most = keyed.groupBy("dataset").agg(F.max("n_rows").alias("best"))
    tied = keyed.join(F.broadcast(most), "dataset").where(F.col("n_rows") == F.col("best"))
    top = tied.groupBy("dataset").agg(
        F.min_by(F.struct("n_rows", "n_positive"), F.col("key")).alias("t")
    ).select("dataset", "t.n_rows", "t.n_positive", F.lit("top_source").alias("scope"))
    both = overall.unionByName(top)
    return both.select(
        "dataset",
        "scope",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_positive").cast("long").alias("n_positive"),
        (F.col("n_positive") / F.col("n_rows")).alias("positive_share"),
    )


def approx_feature_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per dataset and feature: approximate 1st, 50th and 99th percentiles.

    ``percentile_approx`` keeps a bounded sketch per group (rank error 1/accuracy
    of n), merged across tasks, so no group is sorted or gathered in one place.
    """
    rows = obs_src.current_valid(spark, folder)
    values = rows.select("dataset", F.posexplode("features").alias("feature", "x"))
    q = F.percentile_approx("x", [0.01, 0.5, 0.99], accuracy)
    return (
        values.groupBy("dataset", F.col("feature").cast("int").alias("feature"))
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("dataset", "feature", "n", F.col("q")[0].alias("q01"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q99"))
    )


def approx_distinct_sources(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per dataset: current rows with a source key and the approximate number of distinct keys."""
    cur = obs_src.current(obs_src.read_observations(spark, folder, ["obs_id", "dataset", "ingest_time", "source_key"]))
    keyed = cur.select("dataset", normalize_key("source_key").alias("key")).where(F.col("key").isNotNull())
    return keyed.groupBy("dataset").agg(
        F.count("*").alias("n_rows"), F.approx_count_distinct("key", rsd).alias("n_sources")
    )


# Result SQL (DuckDB) for some of the jobs above.
ASSIGN_SHARDS_SQL = obs_src.CURRENT_VALID_SQL + """
SELECT obs_id, dataset, CAST(((obs_id % 8) + 8) % 8 AS INTEGER) AS shard FROM cv
"""

DATASET_SHAPE_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingest_time DESC) AS rn FROM observations
  ) WHERE rn = 1
)
SELECT dataset, count(*) AS n_rows, CAST(min(len(features)) AS INTEGER) AS min_width,
       CAST(max(len(features)) AS INTEGER) AS max_width,
       CAST(count(DISTINCT ((obs_id % 8) + 8) % 8) AS INTEGER) AS n_shards
FROM cur WHERE features IS NOT NULL GROUP BY dataset
"""

FEATURE_MOMENTS_SQL = obs_src.CURRENT_VALID_SQL + """,
vals AS (
  SELECT dataset, unnest(generate_series(-1, len(features) - 1)) AS feature,
         unnest(list_prepend(label, features)) AS x
  FROM cv
)
SELECT dataset, CAST(feature AS INTEGER) AS feature, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS std,
       min(x) AS min, max(x) AS max
FROM vals GROUP BY 1, 2
"""

LABEL_BALANCE_SQL = obs_src.CURRENT_VALID_SQL + """,
b AS (SELECT dataset, upper(trim(source_key, ' \t')) AS key, label FROM cv WHERE task = 'binary'),
per_key AS (SELECT dataset, key, count(*) AS n, sum(CAST(label AS BIGINT)) AS pos FROM b GROUP BY 1, 2),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY n DESC, key ASC) AS rk
    FROM per_key WHERE key IS NOT NULL
  ) WHERE rk = 1
)
SELECT dataset, 'all' AS scope, sum(n) AS n_rows, sum(pos) AS n_positive, sum(pos) / sum(n) AS positive_share
FROM per_key GROUP BY dataset
UNION ALL
SELECT dataset, 'top_source', n, pos, pos / n FROM top
"""

QUALITY_REPORT_SQL = """
WITH v AS (
  SELECT obs_id, ingest_time, count(*) AS copies, any_value(dataset) AS dataset, any_value(event_time) AS event_time
  FROM observations GROUP BY obs_id, ingest_time
),
vc AS (
  SELECT dataset, sum(copies) AS n_rows, count(DISTINCT obs_id) AS n_ids, sum(copies) - count(*) AS n_copies,
         sum(CASE WHEN event_time IS NOT NULL AND epoch_us(ingest_time) - epoch_us(event_time) > 3600000000
             THEN 1 ELSE 0 END) AS n_late
  FROM v GROUP BY dataset
),
per_id AS (SELECT obs_id, count(*) AS n_versions FROM v GROUP BY obs_id),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingest_time DESC) AS rn FROM observations
  ) WHERE rn = 1
),
chk AS (
  SELECT c.obs_id, c.dataset, c.source_key,
    NOT (s.dataset IS NOT NULL AND c.features IS NOT NULL AND len(c.features) = s.n_features
      AND coalesce(list_bool_and(list_transform(c.features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))), true)
      AND c.label IS NOT NULL AND NOT isnan(c.label) AND NOT isinf(c.label)
      AND (s.task <> 'binary' OR c.label IN (0, 1))) AS invalid
  FROM cur c LEFT JOIN dataset_specs s USING (dataset)
),
ic AS (
  SELECT chk.dataset, sum(CASE WHEN n_versions > 1 THEN 1 ELSE 0 END) AS n_corrected,
         sum(CASE WHEN invalid THEN 1 ELSE 0 END) AS n_invalid,
         sum(CASE WHEN source_key IS NULL THEN 1 ELSE 0 END) AS n_null_source
  FROM chk JOIN per_id USING (obs_id) GROUP BY chk.dataset
)
SELECT vc.dataset, n_rows, n_ids, n_copies, coalesce(n_corrected, 0) AS n_corrected, n_late,
       coalesce(n_invalid, 0) AS n_invalid, coalesce(n_null_source, 0) AS n_null_source
FROM vc LEFT JOIN ic USING (dataset)
"""
