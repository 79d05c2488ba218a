"""Helpers shared by the corpus operators: stored intermediate tables and table reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigistar.session import scratch


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame under the shared checkpoint folder and read it back.

    Later steps start from these files, so a lost executor costs a re-read
    and never a recomputation of the whole lineage.
    """
    path = scratch(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def neutral_names(docs: DataFrame) -> DataFrame:
    """The documents with every column but doc_id and text under a name that operators don't use themselves."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"_column_{i}" for i, c in enumerate(docs.columns)])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
