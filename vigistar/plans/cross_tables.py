"""Wide cross-tables with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar import model
from vigistar.operators.aggregates import pivot_counts
from vigistar.plans.report_sources import StarSource
from vigistar.plans.reports import star_source

#: Columns of the outcome matrix and the outcomes that they count; any other outcome counts as OTHER.
OUTCOMES = {"cura": model.RECOVERED, "obito_covid": model.COVID_DEATH, "obito_outras_causas": "ÓBITO POR OUTRAS CAUSAS",
            "ignorado": "IGNORADO", "em_acompanhamento": "EM ACOMPANHAMENTO", "nao_informado": model.UNKNOWN}
OTHER = "outros"


def outcome_matrix_of(src: StarSource) -> DataFrame:
    """Notifications by outcome for every municipality, every health region, and in all.

    A municipality that changed its region has a row in each.
    """
    outcome = F.lit(OTHER)
    for column, value in OUTCOMES.items():
        outcome = F.when(F.col("evolucao") == value, column).otherwise(outcome)
    cells = [*OUTCOMES, OTHER]
    counts = (src.frame(["regional_saude", "municipio", "evolucao"])
              .groupBy(F.struct("regional_saude", "municipio").alias("place"), outcome.alias("outcome"))
              .agg(F.count(F.lit(1)).alias("n")))
    wide = pivot_counts(counts, "place", "outcome", "n", cells).select("place.*", *cells)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in cells]
    levels = [("municipio", wide), ("regional", wide.groupBy("regional_saude").agg(*sums)), ("total", wide.agg(*sums))]
    rows = None
    for level, found in levels:
        place = [F.col(c) if c in found.columns else F.lit(None).cast("string").alias(c)
                 for c in ("regional_saude", "municipio")]
        part = found.select(F.lit(level).alias("level"), *place, *cells, sum(map(F.col, cells[1:]), F.col(cells[0])).alias("total"))
        rows = part if rows is None else rows.union(part)
    return rows


def outcome_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome matrix of the published warehouse."""
    return outcome_matrix_of(star_source(spark, tables_dir))
