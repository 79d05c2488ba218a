"""Surveillance analyses over the star.

Every analysis aggregates the fact first (partial aggregation collapses hot
municipalities before the shuffle) and applies windows only to aggregated
rows, whose groups are bounded by the calendar or the member count, never
by the number of notifications.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigistar import model
from vigistar.functions.dates import in_calendar, key_month_label, parse_date
from vigistar.functions.numbers import band_order, percentage, percentage_or_null
from vigistar.operators.joins import CALENDAR_BROADCAST_ROWS, join_bounded
from vigistar.plans.load import STAGE_TABLE
from vigistar.plans.report_sources import StarSource
from vigistar.plans.reports import star_source
from vigistar.plans.warehouse import star_snapshot

# Accuracy of approximate percentiles: rank error at most 1/accuracy of n.
PERCENTILE_ACCURACY = 10_000
LATE_DAYS = 30
TOP_NEIGHBOURHOODS = 3


def key_to_day(key: Column) -> Column:
    """Date of a yyyyMMdd key built from a real date; null for -1."""
    return F.when(key != F.lit(model.UNKNOWN_KEY),
                  F.make_date((key / 10000).cast("int"), ((key / 100) % 100).cast("int"),
                              (key % 100).cast("int")))


def _fatality(df: DataFrame) -> DataFrame:
    return df.withColumn("fatality_pct", percentage(F.col("deaths"), F.col("confirmed")))


def municipality_scorecard_of(src: StarSource) -> DataFrame:
    """Headline indicators for every municipality, versions together."""
    rows = src.frame(["municipio"], fact_columns=["qtd_confirmados", "qtd_obitos", "qtd_curados"])
    return _fatality(rows.groupBy("municipio").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("qtd_confirmados").cast("long").alias("confirmed"),
        F.sum("qtd_obitos").cast("long").alias("deaths"),
        F.sum("qtd_curados").cast("long").alias("recovered"),
    ))


def monthly_by_region_of(src: StarSource) -> DataFrame:
    """Notifications, confirmed cases and COVID deaths per region and month."""
    rows = src.frame(["regional_saude", "month"], fact_columns=["qtd_confirmados", "qtd_obitos"])
    return rows.filter(F.col("month").isNotNull()).groupBy("regional_saude", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("qtd_confirmados").cast("long").alias("confirmed"),
        F.sum("qtd_obitos").cast("long").alias("deaths"),
    )


def monthly_by_date_role_of(src: StarSource) -> DataFrame:
    """Monthly counts through each of the five date roles, in one pass over the fact.

    Each fact row is expanded into its five (role, key) pairs within the scan
    stage, keys outside the calendar dropped, counted per (role, key) before
    the shuffle, then labelled by month through the calendar.
    """
    fact = src.fact()
    pairs = ", ".join(f"'{role}', {fk}" for role, _, fk in model.DATE_ROLES)
    roles = fact.select(F.expr(f"stack({len(model.DATE_ROLES)}, {pairs}) AS (role, key)"))
    per_day = roles.filter(in_calendar(F.col("key"))).groupBy("role", "key").agg(
        F.count(F.lit(1)).alias("n"))
    calendar = src.calendar().select(F.col("sk_tempo").alias("key"), F.col("ano_mes").alias("month"))
    labelled = join_bounded(per_day, calendar, ["key"], "inner",
                            max_rows=CALENDAR_BROADCAST_ROWS,
                            known_rows=(src.snapshot.row_counts or {}).get(model.DIM_DATE_TABLE))
    return labelled.groupBy("role", "month").agg(F.sum("n").cast("long").alias("n"))


def fatality_by_age_sex_of(src: StarSource) -> DataFrame:
    """Confirmed cases, COVID deaths and fatality per age band and sex."""
    rows = src.frame(["faixa_etaria", "sexo"], fact_columns=["qtd_confirmados", "qtd_obitos"])
    agg = rows.groupBy(F.col("faixa_etaria").alias("age_band"), "sexo").agg(
        F.sum("qtd_confirmados").cast("long").alias("confirmed"),
        F.sum("qtd_obitos").cast("long").alias("deaths"))
    return _fatality(agg.select("age_band", "sexo", band_order(F.col("age_band")).alias("band_order"),
                                "confirmed", "deaths"))


def comorbidity_fatality_of(src: StarSource) -> DataFrame:
    """Fatality among confirmed cases with and without each comorbidity (twelve rows)."""
    cols = [w for _, _, _, w in model.COMORBIDITIES]
    rows = src.frame(cols, fact_columns=["qtd_confirmados", "qtd_obitos"]).filter(
        F.col("qtd_confirmados") == 1)
    death = F.col("qtd_obitos") == 1
    aggs = []
    for i, w in enumerate(cols):
        yes = F.col(w) == F.lit(model.YES)
        aggs += [F.count_if(yes).alias(f"c{i}_t"), F.count_if(yes & death).alias(f"d{i}_t"),
                 F.count_if(~yes).alias(f"c{i}_f"), F.count_if(~yes & death).alias(f"d{i}_f")]
    wide = rows.agg(*aggs)
    entries = []
    for i, (label, _, _, _) in enumerate(model.COMORBIDITIES):
        for flag, suffix in (("true", "t"), ("false", "f")):
            entries.append(f"'{label}', {flag}, c{i}_{suffix}, d{i}_{suffix}")
    long = wide.select(F.expr(
        f"stack({len(entries)}, {', '.join(entries)}) AS (comorbidity, present, confirmed, deaths)"))
    return _fatality(long.select("comorbidity", "present", F.col("confirmed").cast("long"),
                                 F.col("deaths").cast("long")))


def symptom_prevalence_confirmed_of(src: StarSource) -> DataFrame:
    """Share of confirmed cases reporting each symptom, with unknown answers counted."""
    rows = src.frame(list(model.SYMPTOMS), fact_columns=["qtd_confirmados"]).filter(
        F.col("qtd_confirmados") == 1)
    aggs = [F.count(F.lit(1)).alias("confirmed")]
    for i, s in enumerate(model.SYMPTOMS):
        aggs += [F.count_if(F.col(s) == F.lit(model.YES)).alias(f"y{i}"),
                 F.count_if(F.col(s) == F.lit(model.UNKNOWN)).alias(f"u{i}")]
    wide = rows.agg(*aggs)
    entries = ", ".join(f"'{s}', y{i}, u{i}" for i, s in enumerate(model.SYMPTOMS))
    long = wide.select("confirmed", F.expr(
        f"stack({len(model.SYMPTOMS)}, {entries}) AS (symptom, n_yes, n_unknown)"))
    return long.select("symptom", F.col("confirmed").cast("long"), F.col("n_yes").cast("long"),
                       F.col("n_unknown").cast("long"),
                       percentage(F.col("n_yes"), F.col("confirmed")).alias("pct"))


def test_positivity_monthly_of(src: StarSource) -> DataFrame:
    """RT-PCR positivity per notification month."""
    rows = src.frame(["resultado_rt_pcr", "month"]).filter(
        F.col("month").isNotNull() & F.col("resultado_rt_pcr").isin("POSITIVO", "NEGATIVO"))
    agg = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("tested"),
        F.count_if(F.col("resultado_rt_pcr") == F.lit("POSITIVO")).cast("long").alias("positive"))
    return agg.withColumn("positivity_pct", percentage(F.col("positive"), F.col("tested")))


def open_cases_by_municipality_of(src: StarSource) -> DataFrame:
    """Open notifications per municipality and the oldest open notification date."""
    rows = src.frame(["municipio", "status_notificacao"], fact_columns=["fk_tempo_notificacao"])
    is_open = F.col("status_notificacao") == F.lit(model.OPEN_STATUS)
    key = F.col("fk_tempo_notificacao")
    agg = rows.groupBy("municipio").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(is_open).cast("long").alias("n_open"),
        F.min(F.when(is_open & (key != F.lit(model.UNKNOWN_KEY)), key)).alias("_oldest"))
    return agg.select("municipio", "n_total", "n_open", key_to_day(F.col("_oldest")).alias("oldest_open"))


def _confirmed_by_region_day(src: StarSource) -> DataFrame:
    rows = src.frame(["regional_saude"], fact_columns=["qtd_confirmados", "fk_tempo_notificacao"])
    key = F.col("fk_tempo_notificacao")
    return rows.filter((F.col("qtd_confirmados") == 1) & in_calendar(key)).groupBy(
        "regional_saude", F.col("fk_tempo_notificacao").alias("key")).agg(F.count(F.lit(1)).alias("n"))


def rolling_7day_confirmed_of(src: StarSource) -> DataFrame:
    """Daily confirmed cases per region and their trailing seven-day average.

    Each region's day series runs from its first to its last day with a
    case, empty days included; a window over at most the calendar's days
    averages the last seven.
    """
    per_day = _confirmed_by_region_day(src).withColumn("day", key_to_day(F.col("key")))
    spans = per_day.groupBy("regional_saude").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = spans.select("regional_saude", F.explode(
        F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("day"))
    filled = days.join(per_day.select("regional_saude", "day", "n"), ["regional_saude", "day"], "left") \
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    week = Window.partitionBy("regional_saude").orderBy("day").rowsBetween(-6, 0)
    return filled.select("regional_saude", "day", "n",
                         (F.sum("n").over(week) / F.lit(7.0)).alias("avg_7d"))


def _confirmed_by_region_month(src: StarSource) -> DataFrame:
    per_day = _confirmed_by_region_day(src)
    return per_day.groupBy("regional_saude", key_month_label(F.col("key")).alias("month")).agg(
        F.sum("n").cast("long").alias("confirmed"))


def weekly_confirmed_by_region_of(src: StarSource) -> DataFrame:
    """Confirmed cases per health region and ISO week ('YYYY-Www', week-based year)."""
    per_day = _confirmed_by_region_day(src).withColumn("_day", key_to_day(F.col("key")))
    week = F.format_string("%04d-W%02d", F.expr("extract(YEAROFWEEK FROM _day)"), F.weekofyear("_day"))
    return per_day.groupBy("regional_saude", week.alias("week")).agg(
        F.sum("n").cast("long").alias("confirmed"))


def cumulative_confirmed_by_region_of(src: StarSource) -> DataFrame:
    """Monthly and running confirmed cases per region."""
    monthly = _confirmed_by_region_month(src)
    upto = Window.partitionBy("regional_saude").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative", F.sum("confirmed").over(upto).cast("long"))


def monthly_growth_by_region_of(src: StarSource) -> DataFrame:
    """Month-over-month change of confirmed cases per region.

    The previous value is the immediately preceding calendar month (0 when it
    has no cases), found by joining on that month rather than by taking the
    previous row.
    """
    monthly = _confirmed_by_region_month(src)
    prev_label = F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), -1),
                               "yyyy-MM")
    previous = monthly.select("regional_saude", F.col("month").alias("_prev_month"),
                              F.col("confirmed").alias("previous"))
    joined = monthly.withColumn("_prev_month", prev_label).join(
        previous, ["regional_saude", "_prev_month"], "left")
    prev = F.coalesce(F.col("previous"), F.lit(0)).cast("long")
    return joined.select("regional_saude", "month", "confirmed", prev.alias("previous"),
                         percentage_or_null(F.col("confirmed") - prev, prev).alias("growth_pct"))


def top_neighbourhoods_of(src: StarSource, k: int = TOP_NEIGHBOURHOODS) -> DataFrame:
    """The k neighbourhoods with most confirmed cases in each municipality.

    Counting happens before ranking, so each window group holds one
    municipality's neighbourhoods, not its notifications.
    """
    rows = src.frame(["municipio", "bairro"], fact_columns=["qtd_confirmados"]).filter(
        (F.col("qtd_confirmados") == 1) & (F.col("municipio") != F.lit(model.UNKNOWN))
        & (F.col("bairro") != F.lit(model.UNKNOWN)))
    counts = rows.groupBy("municipio", "bairro").agg(F.count(F.lit(1)).alias("n"))
    rank = Window.partitionBy("municipio").orderBy(F.desc("n"), F.asc("bairro"))
    return counts.withColumn("_r", F.row_number().over(rank)).filter(F.col("_r") <= k).drop("_r")


def closure_time_by_month_of(src: StarSource) -> DataFrame:
    """Days from notification to closure per notification month."""
    fact = src.fact().select("fk_tempo_notificacao", "fk_tempo_encerramento")
    notif, closed = F.col("fk_tempo_notificacao"), F.col("fk_tempo_encerramento")
    rows = fact.filter(in_calendar(notif) & (closed != F.lit(model.UNKNOWN_KEY)) & (closed >= notif))
    days = F.datediff(key_to_day(closed), key_to_day(notif))
    return rows.groupBy(key_month_label(notif).alias("month")).agg(
        F.count(F.lit(1)).alias("n_closed"),
        F.avg(days).alias("mean_days"),
        F.max(days).cast("int").alias("max_days"))


def age_quantiles_by_outcome_of(src: StarSource) -> DataFrame:
    """Approximate age quartiles per outcome (rank error within n / accuracy)."""
    rows = src.frame(["evolucao"], fact_columns=["idade_anos"]).filter(F.col("idade_anos") >= 0)
    agg = rows.groupBy("evolucao").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("idade_anos", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY).alias("_q"))
    return agg.select("evolucao", "n", *[F.col("_q")[i].cast("int").alias(n)
                                         for i, n in enumerate(("p25", "p50", "p75"))])


# ----------------------------------------------------------------------------
# Analyses over the cleansed feed (the load's staged table)


def cleansed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleansed feed with each row's region, as staged by the full load."""
    return star_snapshot(spark, tables_dir).read(spark, STAGE_TABLE)


def approx_distinct_neighbourhoods_of(cleansed: DataFrame) -> DataFrame:
    """Rows and distinct neighbourhoods per municipality.

    Every (municipality, neighbourhood) pair is counted before the shuffle, so
    the exact number costs little more than a sketch, whose error can
    exceed any bound in one of many small municipalities.
    """
    pairs = cleansed.groupBy(F.col("Municipio").alias("municipio"), "Bairro").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("municipio").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).cast("double").alias("n_bairros_est"))


def _lag_rows(cleansed: DataFrame) -> DataFrame:
    notif = parse_date(F.col("DataNotificacao"))
    reg = parse_date(F.col("DataCadastro"))
    return cleansed.select("regional_saude", reg.alias("_reg"),
                           F.datediff(reg, notif).alias("lag")).filter(F.col("lag").isNotNull())


def registration_lag_quantiles_of(cleansed: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of the registration delay per region."""
    agg = _lag_rows(cleansed).groupBy("regional_saude").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag", [0.5, 0.9], PERCENTILE_ACCURACY).alias("_q"))
    return agg.select("regional_saude", "n", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"))


def late_registrations_of(cleansed: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Rows registered more than ``late_days`` after notification, per registration month."""
    rows = _lag_rows(cleansed)
    return rows.groupBy(F.date_format("_reg", "yyyy-MM").alias("reg_month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag") > late_days).cast("long").alias("n_late"),
        F.count_if(F.col("lag") < 0).cast("long").alias("n_negative"),
        F.max("lag").cast("int").alias("max_lag"))


# ----------------------------------------------------------------------------
# Jobs: (spark, tables_dir) -> DataFrame


def municipality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline indicators for every municipality."""
    return municipality_scorecard_of(star_source(spark, tables_dir))


def monthly_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications, confirmed and deaths per health region and month."""
    return monthly_by_region_of(star_source(spark, tables_dir))


def monthly_by_date_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts through each date role."""
    return monthly_by_date_role_of(star_source(spark, tables_dir))


def fatality_by_age_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case fatality per age band and sex."""
    return fatality_by_age_sex_of(star_source(spark, tables_dir))


def comorbidity_fatality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case fatality with and without each comorbidity."""
    return comorbidity_fatality_of(star_source(spark, tables_dir))


def symptom_prevalence_confirmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of confirmed cases with each symptom."""
    return symptom_prevalence_confirmed_of(star_source(spark, tables_dir))


def test_positivity_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RT-PCR positivity per month."""
    return test_positivity_monthly_of(star_source(spark, tables_dir))


def open_cases_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open-case backlog per municipality."""
    return open_cases_by_municipality_of(star_source(spark, tables_dir))


def rolling_7day_confirmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily confirmed cases with a trailing seven-day average per region."""
    return rolling_7day_confirmed_of(star_source(spark, tables_dir))


def weekly_confirmed_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed cases per health region and ISO epidemiological week."""
    return weekly_confirmed_by_region_of(star_source(spark, tables_dir))


def cumulative_confirmed_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and cumulative confirmed cases per region."""
    return cumulative_confirmed_by_region_of(star_source(spark, tables_dir))


def monthly_growth_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month growth of confirmed cases per region."""
    return monthly_growth_by_region_of(star_source(spark, tables_dir))


def top_neighbourhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three neighbourhoods by confirmed cases in each municipality."""
    return top_neighbourhoods_of(star_source(spark, tables_dir))


def closure_time_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closure delay per notification month."""
    return closure_time_by_month_of(star_source(spark, tables_dir))


def age_quantiles_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate age quartiles per outcome."""
    return age_quantiles_by_outcome_of(star_source(spark, tables_dir))


def approx_distinct_neighbourhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct neighbourhoods per municipality."""
    return approx_distinct_neighbourhoods_of(cleansed_rows(spark, tables_dir))


def registration_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate registration-delay percentiles per region."""
    return registration_lag_quantiles_of(cleansed_rows(spark, tables_dir))


def late_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late registrations per registration month."""
    return late_registrations_of(cleansed_rows(spark, tables_dir))
