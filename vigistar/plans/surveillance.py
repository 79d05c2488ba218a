"""Surveillance products over the star: alerts, standardised deaths, a nowcast and a flat table."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigistar import model
from vigistar.functions.dates import in_calendar, parse_date
from vigistar.plans.analytics import key_to_day
from vigistar.plans.cleanse import cleanse_feed, feed_path
from vigistar.plans.report_sources import StarSource
from vigistar.plans.reports import star_source
from vigistar.session import claim_folder, scratch
from vigistar.sources import store
from vigistar.sources.feed import read_feed

MIN_ALERT_CASES = 5
#: Last day with registrations in the published feed.
LAST_REGISTRATION = dt.date(2023, 3, 31)
#: Days within which practically every notification is registered.
MAX_DELAY = 60


def outbreak_alerts_of(src: StarSource) -> DataFrame:
    """Days on which a municipality's confirmed cases lie over three deviations above its recent mean.

    The baseline is the seven days from nine to three days before; days
    without cases count zero.  The comparison uses whole numbers, so a day
    exactly on the threshold is never an alert.
    """
    rows = src.frame(["municipio"], fact_columns=["fk_tempo_notificacao", "qtd_confirmados"])
    daily = rows.filter((F.col("qtd_confirmados") == 1) & in_calendar(F.col("fk_tempo_notificacao"))
                        & (F.col("municipio") != F.lit(model.UNKNOWN))) \
        .groupBy("municipio", key_to_day(F.col("fk_tempo_notificacao")).alias("day")) \
        .agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("municipio").orderBy(F.unix_date("day")).rangeBetween(-9, -3)
    total = F.coalesce(F.sum("n").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("n") * F.col("n")).over(before), F.lit(0))
    base = daily.select("*", total.alias("s"), squares.alias("q"))
    # n - s/7 > 3 * sqrt((q - s*s/7) / 6), multiplied out.
    above = (7 * F.col("n") > F.col("s")) & (
        2 * (7 * F.col("n") - F.col("s")) * (7 * F.col("n") - F.col("s"))
        > 147 * F.col("q") - 21 * F.col("s") * F.col("s"))
    return base.filter((F.col("n") >= MIN_ALERT_CASES) & above).select(
        "municipio", "day", "n", (F.col("s") / 7.0).alias("baseline_mean"),
        F.sqrt((7 * F.col("q") - F.col("s") * F.col("s")) / 42.0).alias("baseline_sd"))


def standardised_deaths_of(src: StarSource) -> DataFrame:
    """Deaths among each municipality's confirmed cases beside those expected from the cases' ages."""
    rows = src.frame(["municipio", "faixa_etaria"], fact_columns=["qtd_confirmados", "qtd_obitos"])
    cells = rows.filter("qtd_confirmados = 1").groupBy("municipio", "faixa_etaria").agg(
        F.count(F.lit(1)).alias("cases"), F.sum("qtd_obitos").alias("deaths"))
    band = Window.partitionBy("faixa_etaria")
    expected = F.col("cases") * F.sum("deaths").over(band) / F.sum("cases").over(band)
    return cells.select("*", expected.alias("expected")).groupBy("municipio").agg(
        F.sum("cases").alias("confirmed"), F.sum("deaths").alias("deaths"),
        F.sum("expected").alias("expected_deaths"),
    ).withColumn("ratio", F.try_divide("deaths", "expected_deaths"))


def nowcast_of(cleansed: DataFrame, as_of: dt.date = LAST_REGISTRATION) -> DataFrame:
    """Notifications of the last 60 days, scaled up by the share that is registered so late.

    For every delay the share of notifications that arrive exactly then, among
    those arrived by then, is taken from all days old enough to show it.
    """
    dates = cleansed.select(parse_date(F.col("DataNotificacao")).alias("day"),
                            parse_date(F.col("DataCadastro")).alias("registered"))
    delays = dates.filter(F.col("registered") <= F.lit(as_of)) \
        .withColumn("delay", F.datediff("registered", "day")).filter(F.col("delay").between(0, MAX_DELAY)) \
        .groupBy("day", "delay").agg(F.count(F.lit(1)).alias("n"))
    spark = cleansed.sparkSession
    path = scratch(spark, "registration-delays")
    store.write_table(delays, path)
    delays = spark.read.schema(delays.schema).parquet(path)

    first = F.greatest("delay", F.lit(1))
    last = F.least(F.datediff(F.lit(as_of), "day"), F.lit(MAX_DELAY))
    late = delays.filter(first <= last).select("delay", "n", F.explode(F.sequence(first, last)).alias("k")) \
        .groupBy("k").agg((F.sum(F.when(F.col("delay") == F.col("k"), F.col("n")).otherwise(0))
                           / F.sum("n")).alias("share"))
    recent = spark.range(MAX_DELAY).select(F.col("id").cast("int").alias("age"),
                                           F.date_sub(F.lit(as_of), F.col("id").cast("int")).alias("day"))
    to_come = recent.select("day", F.explode(F.sequence(F.col("age") + 1, F.lit(MAX_DELAY))).alias("k"))
    complete = to_come.join(late, "k", "left").groupBy("day").agg(
        F.product(1 - F.coalesce("share", F.lit(0.0))).alias("completeness"))
    registered = delays.groupBy("day").agg(F.sum("n").alias("n"))
    return complete.join(registered, "day", "left").select(
        "day", F.coalesce("n", F.lit(0)).cast("long").alias("n_registered"), "completeness",
        F.try_divide(F.coalesce("n", F.lit(0)), F.col("completeness")).alias("n_expected"))


def flat_table_of(src: StarSource) -> DataFrame:
    """Every notification with its dates, place, attributes and measures in one row."""
    patient, clinical = model.PATIENT.columns, model.CLINICAL.columns
    text = ["municipio", "bairro", "regional_saude", *model.OUTCOME.columns, *patient[:5], *clinical,
            *patient[5:], *model.EXAM.columns]
    keys = [fk for _, _, fk in model.DATE_ROLES]
    measures = [f for f in model.FACT_SCHEMA.fieldNames() if f == "idade_anos" or f.startswith("qtd_")]
    rows = src.frame(text, fact_columns=["id_notificacao", *keys, *measures])
    return rows.select("id_notificacao",
                       *[key_to_day(F.col(k)).alias(k.replace("fk_tempo_", "data_")) for k in keys],
                       *text, *measures)


def outbreak_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities and days with unusually many confirmed cases."""
    return outbreak_alerts_of(star_source(spark, tables_dir))


def standardised_deaths_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed and age-expected COVID deaths for each municipality."""
    return standardised_deaths_of(star_source(spark, tables_dir))


def nowcast_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected final notifications of the most recent days."""
    return nowcast_of(cleanse_feed(read_feed(spark, feed_path(tables_dir), ["DataNotificacao", "DataCadastro"])))


def flat_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat table, written once beside the load that it shows."""
    src = star_source(spark, tables_dir)
    table = flat_table_of(src)
    path = store.load_dir(src.snapshot.root, src.snapshot.load_id, "flat_notifications")
    reader = spark.read.schema(table.schema)
    try:
        return reader.parquet(path)
    except AnalysisException:
        written = scratch(spark, "flat")
        store.write_table(table, written)
        claim_folder(spark, written, path)
    return reader.parquet(path)
