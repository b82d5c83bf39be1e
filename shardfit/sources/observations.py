"""Arriving observations: versions, the current table and validation.

Observations arrive more than once: exact copies are re-sent, and a correction
arrives later under the same ``obs_id`` with a later ``ingest_time``. The current
table keeps, per ``obs_id``, the version with the latest ingest time, and training
uses only current versions that pass validation against the dataset catalog.

Every function here is one shuffle at most: the current version is picked by a
``groupBy(obs_id)`` with ``max_by``, whose partial aggregation drops copies before
the shuffle. Catalog tables are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.functions.columns import normalize_key, observation_problem
from shardfit.sources.tables import dataset_specs, read_table, small

VERSION_KEY = ["obs_id", "ingest_time"]


def read_observations(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    cols = columns or ["obs_id", "dataset", "source_key", "event_time", "ingest_time", "features", "label"]
    return read_table(spark, folder, "observations", cols)


def versions(obs: DataFrame) -> DataFrame:
    """Distinct (obs_id, ingest_time) versions; exact copies count once."""
    return obs.dropDuplicates(VERSION_KEY)


def current(obs: DataFrame) -> DataFrame:
    """Per obs_id the version with the latest ingest_time (copies are identical)."""
    rest = [c for c in obs.columns if c != "obs_id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col("ingest_time"))
    return obs.groupBy("obs_id").agg(latest.alias("v")).select("obs_id", *[F.col(f"v.{c}").alias(c) for c in rest])


def with_problem(obs: DataFrame, specs: DataFrame) -> DataFrame:
    """Attach the catalog columns and ``problem``, the first failing check or null."""
    catalog = small(specs.select("dataset", "task", "n_features"))
    return obs.join(catalog, "dataset", "left").withColumn("problem", observation_problem())


def valid(obs: DataFrame, specs: DataFrame) -> DataFrame:
    """Rows that pass validation, with the catalog columns ``task`` and ``n_features``."""
    return with_problem(obs, specs).where(F.col("problem").isNull()).drop("problem")


def current_valid(
    spark: SparkSession, folder: str, columns: list[str] | None = None, tasks: list[str] | None = None
) -> DataFrame:
    """Current valid observations of the folder, optionally of some task kinds only.

    Validation runs after the current version is chosen, so an obs_id whose latest
    version is invalid has no row even if an older version was valid.
    """
    cols = columns or ["obs_id", "dataset", "features", "label"]
    for needed in ("obs_id", "dataset", "features", "label", "ingest_time"):
        if needed not in cols:
            cols = cols + [needed]
    specs = dataset_specs(spark, folder)
    rows = valid(current(read_observations(spark, folder, cols)), specs)
    if tasks:
        rows = rows.where(F.col("task").isin(*tasks))
    return rows


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct version that fails validation, with the first failing reason."""
    obs = read_observations(spark, folder, ["obs_id", "ingest_time", "dataset", "features", "label"])
    checked = with_problem(versions(obs), dataset_specs(spark, folder))
    return checked.where(F.col("problem").isNotNull()).select(
        "obs_id", "ingest_time", "dataset", F.col("problem").alias("reason")
    )


CURRENT_COLUMNS = ["obs_id", "dataset", "source_key", "event_time", "ingest_time", "features", "label"]


def merge_current(spark: SparkSession, folder: str, existing: DataFrame | None = None) -> DataFrame:
    """The current version of every obs_id, and in ``reason`` why it is invalid (null if it is not).

    ``existing`` is an earlier result of this function. A later ingest_time
    replaces the stored version, and ties are exact copies, so merging the same
    input twice changes nothing. Invalid versions stay in the table: without them
    an older copy that is sent again would pass for the current one.
    """
    arriving = read_observations(spark, folder, CURRENT_COLUMNS).withColumn("source_key", normalize_key("source_key"))
    merged = arriving if existing is None else existing.select(*CURRENT_COLUMNS).unionByName(arriving)
    checked = with_problem(current(merged), dataset_specs(spark, folder))
    return checked.select(*CURRENT_COLUMNS, F.col("problem").alias("reason"))


def upsert_current(spark: SparkSession, folder: str, existing: DataFrame | None = None) -> DataFrame:
    """The valid rows of :func:`merge_current`; an obs_id whose current version is invalid has none."""
    return merge_current(spark, folder, existing).where(F.col("reason").isNull()).drop("reason")


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and delay bucket, how many versions arrived how long after measurement."""
    obs = read_observations(spark, folder, ["obs_id", "ingest_time", "dataset", "event_time"])
    v = versions(obs).where(F.col("event_time").isNotNull())
    delay = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    minute, hour, day = 60_000_000, 3_600_000_000, 86_400_000_000
    bucket = (
        F.when(delay < minute, "under_1m").when(delay < hour, "1m_1h").when(delay < day, "1h_1d").otherwise("over_1d")
    )
    return (
        v.withColumn("delay_us", delay)
        .withColumn("bucket", bucket)
        .groupBy("dataset", "bucket")
        .agg(F.count("*").alias("n_versions"), (F.max("delay_us") / F.lit(1e6)).alias("max_delay_s"))
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: rows, ids, copies, corrections, late versions, invalid and keyless current rows.

    ``n_copies`` is rows minus distinct whole rows; because rows equal in
    (obs_id, ingest_time) are copies, distinct whole rows equal distinct versions,
    so one shuffle on the version key serves every count.
    """
    obs = read_observations(
        spark, folder, ["obs_id", "ingest_time", "dataset", "event_time", "source_key", "features", "label"]
    )
    per_version = obs.groupBy("obs_id", "ingest_time").agg(
        F.count("*").alias("copies"),
        F.first("dataset").alias("dataset"),
        F.first("event_time").alias("event_time"),
    )
    hour = 3_600_000_000
    late = F.col("event_time").isNotNull() & (
        (F.unix_micros("ingest_time") - F.unix_micros("event_time")) > F.lit(hour)
    )
    version_counts = per_version.groupBy("dataset").agg(
        F.sum("copies").alias("n_rows"),
        F.count_distinct("obs_id").alias("n_ids"),
        (F.sum("copies") - F.count("*")).alias("n_copies"),
        F.sum(late.cast("long")).alias("n_late"),
    )
    per_id = per_version.groupBy("obs_id").agg(F.count("*").alias("n_versions"))
    latest = with_problem(current(obs.drop("event_time")), dataset_specs(spark, folder))
    id_counts = (
        latest.join(per_id, "obs_id")
        .groupBy("dataset")
        .agg(
            F.sum((F.col("n_versions") > 1).cast("long")).alias("n_corrected"),
            F.sum(F.col("problem").isNotNull().cast("long")).alias("n_invalid"),
            F.sum(F.col("source_key").isNull().cast("long")).alias("n_null_source"),
        )
    )
    return version_counts.join(id_counts, "dataset", "left").select(
        "dataset",
        "n_rows",
        "n_ids",
        "n_copies",
        F.coalesce("n_corrected", F.lit(0)).cast("long").alias("n_corrected"),
        "n_late",
        F.coalesce("n_invalid", F.lit(0)).cast("long").alias("n_invalid"),
        F.coalesce("n_null_source", F.lit(0)).cast("long").alias("n_null_source"),
    )


# Result SQL (DuckDB): current valid observations as a WITH-clause prefix,
# defining ``cur`` (latest version per obs_id) and ``cv`` (valid current rows with
# the dataset's task and n_features).
CURRENT_VALID_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingest_time DESC) AS rn FROM observations
  ) WHERE rn = 1
),
cv AS (
  SELECT c.*, s.task, s.n_features
  FROM cur c JOIN dataset_specs s USING (dataset)
  WHERE c.features IS NOT NULL AND len(c.features) = s.n_features
    AND list_bool_and(list_transform(c.features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
    AND c.label IS NOT NULL AND NOT isnan(c.label) AND NOT isinf(c.label)
    AND (s.task <> 'binary' OR c.label IN (0, 1))
)
"""

QUARANTINE_SQL = """
WITH v AS (
  SELECT obs_id, ingest_time, any_value(dataset) AS dataset, any_value(features) AS features,
         any_value(label) AS label
  FROM observations GROUP BY obs_id, ingest_time
),
r AS (
  SELECT v.obs_id, v.ingest_time, v.dataset,
    CASE
      WHEN s.dataset IS NULL THEN 'unknown_dataset'
      WHEN v.features IS NULL THEN 'null_features'
      WHEN len(v.features) <> s.n_features THEN 'wrong_width'
      WHEN list_bool_or(list_transform(v.features, lambda x: x IS NULL)) THEN 'null_value'
      WHEN list_bool_or(list_transform(v.features, lambda x: isnan(x) OR isinf(x))) THEN 'non_finite'
      WHEN v.label IS NULL THEN 'null_label'
      WHEN isnan(v.label) OR isinf(v.label) OR (s.task = 'binary' AND v.label NOT IN (0, 1)) THEN 'bad_label'
    END AS reason
  FROM v LEFT JOIN dataset_specs s USING (dataset)
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

UPSERT_SQL = CURRENT_VALID_SQL + """
SELECT obs_id, dataset, upper(trim(source_key, ' \t')) AS source_key, event_time, ingest_time, features, label
FROM cv
"""

LATE_ARRIVAL_SQL = """
WITH v AS (
  SELECT obs_id, ingest_time, any_value(dataset) AS dataset, any_value(event_time) AS event_time
  FROM observations GROUP BY obs_id, ingest_time
),
d AS (
  SELECT dataset, epoch_us(ingest_time) - epoch_us(event_time) AS us FROM v WHERE event_time IS NOT NULL
)
SELECT dataset,
  CASE WHEN us < 60000000 THEN 'under_1m' WHEN us < 3600000000 THEN '1m_1h'
       WHEN us < 86400000000 THEN '1h_1d' ELSE 'over_1d' END AS bucket,
  count(*) AS n_versions, max(us) / 1e6 AS max_delay_s
FROM d GROUP BY 1, 2
"""
