"""Naming the digit on images, with one model per digit trained from a folder of IDX files."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.functions.columns import dot, sigmoid
from shardfit.functions.losses import one_against_rest
from shardfit.models.logistic import LogisticRun, fit_loss, run_lockstep
from shardfit.plans.images import COMPONENTS, centre_and_scale, centred_rows, component_bases, project
from shardfit.session import pin, release, reuse
from shardfit.sources import idx
from shardfit.sources.tables import small

CLASSES = 10
PENALTY = 0.4


def rejected_files(files: DataFrame, status: DataFrame) -> DataFrame:
    """Files of batches that can't be used, with what is wrong with the batch."""
    bad = small(status.where("status != 'ok'").select("batch", F.col("status").alias("reason")))
    return files.drop("content").join(bad, "batch").select("path", "batch", "kind", "reason")


def classify_image_folder(spark: SparkSession, path: str, output: str | None = None, k: int = COMPONENTS) -> DataFrame:
    """Train ten one-against-rest models per image size on four fifths of the images below ``path``, and name the digit on the rest.

    Images are reduced to ``k`` scaled components. All models of all sizes
    are trained together, so a Newton step costs one scan. Every fifth image of a
    file is held out and gets a row: its label, the digit whose model gives the highest value (the lower one of
    equals), and that model's probability. Sizes with fewer than ``k`` images are left out.

    ``output`` is a new folder for the tables ``models`` and ``rejected`` (malformed or unpaired files with a reason).
    """
    files = idx.folder_files(spark, path)
    status = reuse(idx.status_of(files))
    if output:
        rejected_files(files, status).write.mode("errorifexists").parquet(f"{output}/rejected")
    good = status.where("status = 'ok'")
    enough = good.groupBy("height", "width").agg(F.sum("images").alias("n")).where(F.col("n") >= k).drop("n")
    images = centred_rows(idx.pair(files, good.join(enough, ["height", "width"])))
    rows = centre_and_scale(reuse(project(images, component_bases(images, k))))
    size = F.concat_ws("x", "height", "width").alias("dataset")
    rows = pin(rows.select(size, "batch", "image_index", F.col("values").alias("features"), F.col("label").cast("double").alias("label")))
    held = F.col("image_index") % 5 == 0
    widths = dict(rows.groupBy("dataset").agg(F.max(F.size("features"))).collect())
    trainers = {(name, c): fit_loss(name, p, PENALTY, one_against_rest(c)) for name, p in widths.items() for c in range(CLASSES)}
    fits = run_lockstep(rows.where(~held), trainers, key_col="image_index")
    for fit in fits.values():
        if not isinstance(fit, LogisticRun):
            raise fit
    models = [(name, [fits[name, c].y[0].tolist() for c in range(CLASSES)]) for name in widths]
    models = small(spark.createDataFrame(models, "dataset string, models array<array<double>>"))
    if output:
        table = models.select(F.col("dataset").alias("image_size"), F.posexplode("models").alias("class", "weights"))
        table.write.mode("errorifexists").parquet(f"{output}/models")
    scored = rows.where(held).join(models, "dataset").withColumn("values", F.transform("models", lambda w: dot("features", w)))
    best = F.array_max("values")
    scored = scored.select(
        "batch", "image_index", F.col("label").cast("int").alias("label"),
        (F.array_position("values", best) - 1).cast("int").alias("predicted"), sigmoid(best).alias("probability"),
    )
    scored = reuse(scored)
    release(rows)
    return scored
