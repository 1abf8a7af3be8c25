"""Parallelism for CPU-heavy stages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over at least ``min_partitions`` partitions (default: the
    cluster's default parallelism).

    A small table stored as one file scans into a single partition; per-row work
    such as exploding text or fitting a model would then run in one task.  Large
    tables already have enough partitions and are returned unchanged."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    # A plan that already shuffles has its partitions set by the shuffle; asking
    # such a plan for its partition count would run its shuffle stages early.
    if "Exchange" in df._jdf.queryExecution().executedPlan().toString():
        return df
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
