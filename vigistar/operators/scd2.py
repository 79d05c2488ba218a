"""Type 2 history rebuilt from members and their effective dates.

Parquet has no UPDATE, so a merge recomputes every version of the affected
natural keys and the caller writes a new snapshot.  Versions are ordered by
effective date, never by arrival, so any load order yields the same history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rebuild_versions(members: DataFrame, natural_key: Sequence[str], effective: str,
                     tie_break: Sequence[str], first_start, open_end) -> DataFrame:
    """Number each key's versions by effective date and derive their validity.

    Adds ``versao`` (1, 2, ...), ``data_inicio`` (the effective date, with the
    first version opened at ``first_start``), ``data_fim`` (the day before
    the next version, else ``open_end``) and ``flg_atual`` (last version
    only).  Window groups hold one natural key's versions, which stay few
    however skewed the facts are.
    """
    w = Window.partitionBy(*natural_key).orderBy(F.col(effective), *[F.col(c) for c in tie_break])
    nxt = F.lead(F.col(effective)).over(w)
    version = F.row_number().over(w)
    return (members
            .withColumn("versao", version.cast("int"))
            .withColumn("_next", nxt)
            .withColumn("data_inicio",
                        F.when(F.col("versao") == 1, F.lit(first_start)).otherwise(F.col(effective)))
            .withColumn("data_fim", F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(open_end)))
            .withColumn("flg_atual", F.col("_next").isNull())
            .drop("_next"))
