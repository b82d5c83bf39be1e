"""Weekly retraining replayed from sums by week, without a scan of the history for each week."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardfit.functions.columns import dot
from shardfit.functions.linalg import ridge_solve
from shardfit.operators.moments import collect_blocks, moments
from shardfit.plans.common import ETA, SHARDS
from shardfit.session import reuse
from shardfit.sources import observations as obs_src
from shardfit.sources.tables import dataset_specs, small


def weekly_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The last version of each obs_id in each week it arrived in, with the week of its next one and whether it is the first.

    A version that is replaced in the same week was never known when a week began. Invalid ones stay here, as they
    end the time of those before them; ``usable`` tells them apart.
    """
    obs = obs_src.read_observations(spark, folder, ["obs_id", "ingest_time", "dataset", "features", "label"])
    # Weeks start on Monday at midnight UTC; 1970-01-05 was the first Monday.
    week = F.floor((F.unix_micros("ingest_time") - 4 * 86_400_000_000) / (7 * 86_400_000_000)).cast("int")
    latest = F.max_by(F.struct("dataset", "features", "label"), F.col("ingest_time"))
    last = obs.groupBy("obs_id", week.alias("week")).agg(latest.alias("v")).select("obs_id", "week", "v.*")
    specs = dataset_specs(spark, folder)
    last = obs_src.with_problem(last, specs)
    order = Window.partitionBy("obs_id").orderBy("week")
    last = last.withColumn("replaced", F.lead("week").over(order)).withColumn("is_new", F.lag("week").over(order).isNull())
    usable = F.col("problem").isNull() & (F.col("task") == "regression")
    return last.where(usable).select("dataset", "week", "replaced", "is_new", "features", "label")


def walk_forward_backtest(spark: SparkSession, folder: str, penalty: float = ETA * SHARDS) -> DataFrame:
    """Per regression dataset and week: ridge on what was known when the week began, tested on the week's newcomers.

    A version joins the sums in the week after it arrived and leaves them in the week
    after its replacement. Added up over the weeks, they are the sums over all rows
    known at each week's start, so one pass trains all weeks' models. A second one tests them.
    """
    versions = reuse(weekly_versions(spark, folder))
    joins = F.struct((F.col("week") + 1).alias("at"), F.lit(1.0).alias("sign"))
    leaves = F.struct((F.col("replaced") + 1).alias("at"), F.lit(-1.0).alias("sign"))
    changes = F.explode(F.when(F.col("replaced").isNull(), F.array(joins)).otherwise(F.array(joins, leaves))).alias("change")
    changes = versions.select("dataset", "features", "label", changes).select("dataset", "change.at", "change.sign", "features", "label")
    blocks = collect_blocks(moments(changes, ["dataset", "at"], weight="sign"), ["dataset", "at"])
    last = versions.agg(F.max("week")).first()[0]
    by_dataset = defaultdict(dict)
    for (dataset, week), block in blocks.items():
        by_dataset[dataset][week] = block
    models = []
    for dataset, weeks in by_dataset.items():
        n, gram, xtb = 0, 0.0, 0.0
        for week in range(min(weeks), last + 1):
            if week in weeks:
                n, gram, xtb = n + weeks[week].n, gram + weeks[week].gram, xtb + weeks[week].xtb
            if n > 0:
                models.append((dataset, week, n, ridge_solve(gram, np.asarray(xtb), penalty).tolist()))
    models = small(spark.createDataFrame(models, "dataset string, week int, n_train long, theta array<double>"))
    residual = F.col("label") - dot("features", "theta")
    tested = versions.where("is_new").join(models, ["dataset", "week"]).groupBy("dataset", "week", "n_train")
    tested = tested.agg(F.count("*").alias("n_test"), F.sum(residual * residual).alias("test_sse"))
    start = F.date_add(F.lit("1970-01-05").cast("date"), F.col("week") * 7).alias("week_start")
    return tested.select("dataset", start, "n_train", "n_test", "test_sse")
