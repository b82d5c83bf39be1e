"""Sharded ridge and logistic model training on Spark DataFrames.

The package fits one model per logical shard of a labelled table and drives the
shard models to agreement with consensus Newton updates, and offers gradient
descent baselines, scoring, convergence traces and data preparation from numeric
text, IDX image files and stored observations.

Layout:
    sources    reading and validating inputs (observations, text, IDX files)
    functions  column expressions and small dense linear algebra helpers
    operators  DataFrame-in, DataFrame-out building blocks (moments, gradients, scoring)
    models     trainers: consensus ridge and logistic, gradient descent
    plans      complete jobs over a folder of tables, one function per job
    streaming  Structured Streaming jobs over arriving observations
"""

__all__ = ["sources", "functions", "operators", "models", "plans", "streaming"]
