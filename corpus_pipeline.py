"""Prepare a training corpus from raw documents.

Five stages run in order, each on everything the one before kept.  A stage's result is
written to the shared checkpoint folder and read back, so that a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar.llm.common import read_table, stored
from vigistar.llm.decontamination import decontaminate
from vigistar.llm.line_dedup import dedup_lines
from vigistar.llm.mixing import mix
from vigistar.llm.simhash import MAX_BITS, SHINGLE_WORDS, group_near_copies
from vigistar.llm.toxicity import score_toxicity

MAX_TOXICITY = 0.5


def _measured(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Changed texts with their new lengths, and the columns that the documents had."""
    return texts.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is rather not toxic.

    Documents without text stay, and so do all where the labels don't show both kinds.
    """
    return (score_toxicity(docs, read_table(spark, tables_dir, "labels"))
            .filter(F.col("toxicity") < MAX_TOXICITY).select(docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each repeated line only in the first document that has it."""
    return _measured(dedup_lines(docs), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id.

    Rows that share this doc_id all stay, and so do rows without doc_id.
    """
    groups = group_near_copies(docs, SHINGLE_WORDS, MAX_BITS)
    copies = (groups.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("first"))
              .filter("not first").select("doc_id"))
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; what is mostly such passages goes as a whole."""
    return _measured(decontaminate(docs, read_table(spark, tables_dir, "benchmark")), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the mix, with the number of copies to train on.

    Rows that share a doc_id, or have none, are taken equally often: as often as the one taken most.
    """
    taken = mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    docs = docs.drop("copies")
    return (docs.join(taken.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(taken["doc_id"]))
            .select(*[docs[c] for c in docs.columns], "copies"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
