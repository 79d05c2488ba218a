"""Exact duplicates by a tree merge of sorted digest runs.

Every scan partition makes one run per digest range: its distinct digests in
order, each with the identifier that stays and the number of copies.  Runs are
then merged in rounds.  In a round, run r joins run r // fan_in of the same
range, so the number of runs falls by that factor until one run per range is
left.  Copies collapse at every level, hence a digest sends at most one entry
per run, however many copies it has, and no merge sees more than one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar.llm.common import read_table, shuffle_partitions, stored

FAN_IN = 8


def document_digests(docs: DataFrame) -> DataFrame:
    """doc_id, run (scan partition), digest and length of each text; null counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.spark_partition_id().alias("run"),
                       F.unhex(F.sha2(text, 256)).alias("digest"),
                       F.octet_length(text).cast("long").alias("n_bytes"))


def _merge(runs: DataFrame, keep: str, ranges: int) -> DataFrame:
    """Merge runs that now carry the same number: entries of one digest become one."""
    best = F.max if keep == "largest" else F.min
    return (runs.repartition(ranges, "range", "run")
            .sortWithinPartitions("range", "run", "digest", "n_bytes")
            .groupBy("range", "run", "digest", "n_bytes")
            .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))


def merge_runs(digests: DataFrame, keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """One entry per distinct text: digest, n_bytes, keep_id and group_size.

    Texts are the same when both SHA-256 and byte length agree, which every
    level checks again because both are part of the merge key.
    """
    ranges = shuffle_partitions(digests.sparkSession)
    best = F.max if keep == "largest" else F.min
    # The first two bytes of a digest are uniform, so equal slices of them are equal ranges.
    head = F.conv(F.hex(F.substring("digest", 1, 2)), 16, 10).cast("int")
    runs = (digests.withColumn("range", F.floor(head * ranges / 65536).cast("int"))
            .groupBy("range", "run", "digest", "n_bytes")
            .agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    left = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        runs = _merge(runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")), keep, ranges)
        left = -(-left // fan_in)
    return runs.select("digest", "n_bytes", "keep_id", "group_size")


def mark_copies(docs: DataFrame, keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """Every row with the document that stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  Null and empty
    texts are equal.  Rows without doc_id never stay while a copy has one; a
    group without any has keep_id null and kept false.  Rows that repeat a
    doc_id and its text are copies of each other and are all marked kept.
    """
    digests = stored(document_digests(docs), "digests")
    entries = merge_runs(digests, keep, fan_in)
    return (digests.join(entries, ["digest", "n_bytes"])
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents; of equal texts the largest doc_id stays."""
    return mark_copies(read_table(spark, tables_dir, "documents"), keep="largest")
