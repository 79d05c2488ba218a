"""Partition-count helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a DataFrame that has fewer partitions than the cluster has cores.

    A Parquet scan is split by row groups, so a small table with one large
    row group lands in one task however many cores there are.  Large inputs
    already have many splits and pass through without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
