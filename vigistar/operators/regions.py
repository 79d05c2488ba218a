"""Dated assignment of municipalities to health regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigistar import model
from vigistar.operators.joins import join_bounded

# Rule tables above this many rows are joined without a broadcast.
MAX_BROADCAST_RULES = 100_000


def rules_by_municipality(rules: DataFrame) -> DataFrame:
    """One row per municipality with its assignments sorted by start date."""
    return rules.groupBy(F.col("municipio").alias("_rule_municipio")).agg(
        F.array_sort(F.collect_list(F.struct("valido_de", "regional_saude"))).alias("_rules"))


def assign_region(df: DataFrame, rules: DataFrame, municipality: str, day: Column,
                  default_region: str = model.OTHER_REGION,
                  default_start=model.FIRST_VALID_DAY, n_rules: int | None = None) -> DataFrame:
    """Add ``regional_saude`` and ``data_inicio`` by the dated rules.

    Among the municipality's assignments the one with the latest start not
    after ``day`` wins; a day before them all takes the earliest, and an
    unknown day (null) the latest.  Municipalities without assignments get
    ``default_region`` from ``default_start``.  The per-municipality rule
    arrays are tiny and broadcast when the rule table is bounded.
    """
    packed = rules_by_municipality(rules)
    n_rules = rules.count() if n_rules is None else n_rules
    joined = join_bounded(
        df.withColumn("_rule_day", day).withColumn("_rule_municipio", F.col(municipality)),
        packed, ["_rule_municipio"], "left",
        max_rows=MAX_BROADCAST_RULES, known_rows=n_rules,
    )
    arr = F.col("_rules")
    started = F.filter(arr, lambda r: r["valido_de"] <= F.col("_rule_day"))
    chosen = (
        F.when(arr.isNull(), F.lit(None))
        .when(F.size(arr) == 1, F.try_element_at(arr, F.lit(1)))
        .when(F.col("_rule_day").isNull(), F.try_element_at(arr, F.lit(-1)))
        .otherwise(F.coalesce(F.try_element_at(started, F.lit(-1)), F.try_element_at(arr, F.lit(1))))
    )
    return (joined
            .withColumn("_rule", chosen)
            .withColumn("regional_saude",
                        F.coalesce(F.col("_rule.regional_saude"), F.lit(default_region)))
            .withColumn("data_inicio",
                        F.coalesce(F.col("_rule.valido_de"), F.lit(default_start)))
            .drop("_rule", "_rules", "_rule_day", "_rule_municipio"))
