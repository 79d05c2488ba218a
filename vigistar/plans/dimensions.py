"""Dimension builds: calendar, versioned location and the four profile dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar import model
from vigistar.functions.dates import date_key
from vigistar.functions.text import natural_key
from vigistar.operators.ids import assign_surrogate_keys
from vigistar.operators.members import max_key, new_members
from vigistar.operators.scd2 import rebuild_versions

LOCATION_MEMBER = ("municipio", "bairro", "regional_saude")


def build_dim_date(spark: SparkSession, start=model.CALENDAR_START,
                   end=model.CALENDAR_END) -> DataFrame:
    """One row per day from start to end, both included, plus the unknown day."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("data"))
    d = F.col("data")
    calendar = days.select(
        date_key(d).alias("sk_tempo"), d,
        F.year(d).alias("ano"), F.month(d).alias("mes"),
        F.upper(F.date_format(d, "MMMM")).alias("mes_nome"),
        F.dayofmonth(d).alias("dia"),
        (F.dayofweek(d) - 1).alias("dia_semana"),
        F.upper(F.date_format(d, "EEEE")).alias("dia_semana_nome"),
        F.quarter(d).alias("trimestre"),
        F.when(F.month(d) <= 6, 1).otherwise(2).alias("semestre"),
        F.date_format(d, "yyyy-MM").alias("ano_mes"),
    )
    unknown = spark.createDataFrame(
        [(model.UNKNOWN_KEY, model.UNKNOWN_DAY, 1900, 1, model.UNKNOWN, 1, 1, model.UNKNOWN,
          1, 1, "1900-01")], model.DATE_SCHEMA)
    typed = calendar.select(*[F.col(f.name).cast(f.dataType) for f in model.DATE_SCHEMA])
    return typed.unionByName(unknown)


def unknown_location(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(model.UNKNOWN_KEY, model.UNKNOWN, model.UNKNOWN, model.UNKNOWN, model.STATE,
          model.UNKNOWN_NK, model.UNKNOWN_DAY, model.OPEN_END_DAY, 1, True, model.UNKNOWN_DAY)],
        model.STORED_LOCATION_SCHEMA)


def location_members(with_region: DataFrame) -> DataFrame:
    """Distinct (municipio, bairro, regional_saude) with the latest assignment that led to the region."""
    return with_region.groupBy(
        F.col("Municipio").alias("municipio"), F.col("Bairro").alias("bairro"), "regional_saude",
    ).agg(F.max("data_inicio").alias("valido_de"))


def build_dim_location(with_region: DataFrame, stored: DataFrame | None,
                       stored_max: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Location dimension with type 2 history on the health region.

    New (municipio, bairro, regional_saude) members get keys after the stored
    maximum; stored members keep theirs.  Versions are numbered by the start
    of the assignment that their rows matched, the latest one when a
    municipality returned to an earlier region, so the history is the same
    whatever the order in which rows arrive.
    Returns (full dimension, new members).
    """
    observed = location_members(with_region)
    fresh = new_members(observed, stored, LOCATION_MEMBER, "sk_localidade")
    start = (max_key(stored, "sk_localidade") if stored_max is None else stored_max) + 1
    added = assign_surrogate_keys(fresh, LOCATION_MEMBER, start, "sk_localidade")
    columns = ["sk_localidade", *LOCATION_MEMBER, "valido_de"]
    members = added.select(columns)
    if stored is not None:
        kept = stored.filter(F.col("sk_localidade") != F.lit(model.UNKNOWN_KEY)).select(columns)
        seen = observed.withColumn("sk_localidade", F.lit(None).cast("long")).select(columns)
        members = kept.unionByName(members).unionByName(seen).groupBy(*LOCATION_MEMBER).agg(
            F.max("sk_localidade").alias("sk_localidade"), F.max("valido_de").alias("valido_de"))
    versioned = rebuild_versions(members, ["municipio", "bairro"], "valido_de", ["regional_saude"],
                                 model.FIRST_VALID_DAY, model.OPEN_END_DAY)
    full = versioned.select(
        "sk_localidade", "municipio", "bairro", "regional_saude",
        F.lit(model.STATE).alias("estado"),
        natural_key(["municipio", "bairro"]).alias("nk_localidade"),
        "data_inicio", "data_fim", "versao", "flg_atual", "valido_de",
    ).unionByName(unknown_location(with_region.sparkSession))
    return full, added
