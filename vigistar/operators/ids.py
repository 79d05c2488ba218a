"""Gap-free numbering without a single-task window.

A global ``row_number`` runs in one task and ``monotonically_increasing_id``
leaves gaps.  Here rows are cut into ordered buckets, each bucket's size is
counted, a running sum over the (small) bucket table gives each bucket's
offset, and rows are numbered within their bucket.  Buckets are bounded, so
no task holds more than one bucket's rows per window group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigistar.operators.joins import join_bounded

# Hash buckets used to number members of a dimension.
KEY_BUCKETS = 4096
# Lines per bucket when numbering by a position column.
POSITION_BUCKET = 1 << 20


def number_rows(df: DataFrame, bucket: Sequence[Column], order: Sequence[str], start: int | Column,
                name: str, max_buckets: int = 10_000_000,
                known_buckets: int | None = None) -> DataFrame:
    """Number rows start, start+1, ... ordered by (bucket..., order...).

    ``bucket`` expressions must be a coarse prefix of the ordering; the
    resulting ids depend only on the data, never on partitioning.
    """
    bnames = [f"_b{i}" for i in range(len(bucket))]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(bucket, bnames)])
    sizes = tagged.groupBy(*bnames).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*bnames, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*bnames).orderBy(*order)
    numbered = tagged.withColumn("_rn", F.row_number().over(within))
    start_col = start if isinstance(start, Column) else F.lit(start)
    joined = join_bounded(numbered, offsets, bnames, "inner", max_rows=max_buckets,
                          known_rows=known_buckets)
    return joined.withColumn(name, (start_col + F.col("_off") + F.col("_rn") - 1).cast("long")) \
        .drop(*bnames, "_off", "_rn")


def assign_surrogate_keys(members: DataFrame, key_columns: Sequence[str], start: int,
                          name: str) -> DataFrame:
    """Give distinct members consecutive keys from ``start``.

    Members are numbered by (hash bucket of the natural key, natural key), so
    the keys do not depend on how the input was partitioned.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_columns]), F.lit(KEY_BUCKETS))
    return number_rows(members, [bucket], list(key_columns), start, name,
                       max_buckets=KEY_BUCKETS, known_buckets=KEY_BUCKETS)


def assign_positional_ids(df: DataFrame, group_col: str, position_col: str, start: int | Column,
                          name: str) -> DataFrame:
    """Ids in (group, position) order, such as (file, line), continuing from ``start``."""
    bucket = [F.col(group_col), F.floor(F.col(position_col) / F.lit(POSITION_BUCKET))]
    return number_rows(df, bucket, [group_col, position_col], start, name)
