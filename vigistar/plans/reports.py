"""The report page: headline indicators and reports 1-10.

Each report is one function over a report source (raw feed or star) and an
optional municipality.  Jobs named ``<report>_raw`` and ``<report>_star``
run it over a folder of input tables, unfiltered; the ``_serra`` headline
jobs apply the filter used to compare both paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigistar.functions.numbers import band_order, percentage
from vigistar.functions.text import cleanse_value
from vigistar.operators.aggregates import (conditional_counts, crosstab_long, exclude_unknown,
                                           filter_cohort, group_rate, share_of_total, top_groups)
from vigistar.plans.cleanse import feed_path
from vigistar.plans.report_page import DERIVED_CELLS, TOP_MUNICIPALITIES, report_page
from vigistar.plans.report_sources import MISSING_FIELDS, RawSource, StarSource, normalize_filter
from vigistar.plans.warehouse import star_snapshot

# Municipality of the path comparison: the feed's largest.
COMPARE_MUNICIPALITY = "SERRA"


def kpi_summary(src, municipality: str | None = None) -> DataFrame:
    """Notifications, confirmed cases, COVID deaths, recoveries and case fatality."""
    rows = src.frame(["is_confirmed", "is_covid_death", "is_recovered"], municipality)
    counts = conditional_counts(rows, {
        "total": F.lit(True), "confirmed": F.col("is_confirmed"),
        "deaths": F.col("is_covid_death"), "recovered": F.col("is_recovered")})
    return counts.withColumn("fatality_pct", percentage(F.col("deaths"), F.col("confirmed")))


def dataset_shape_rows(src, municipality: str | None = None) -> DataFrame:
    """Report 1: number of rows."""
    return src.frame([], municipality).agg(F.count(F.lit(1)).alias("n_rows"))


def missing_value_profile(src, municipality: str | None = None) -> DataFrame:
    """Report 2: rows lacking each of four dates or the outcome.

    On the raw feed a value is missing when it is exactly the raw sentinel;
    on the star a date is missing when its key is -1 (missing or unparseable)
    and the outcome when it is the sentinel.
    """
    fields = [f for f, _ in MISSING_FIELDS]
    rows = src.frame([f"missing:{f}" for f in fields] + ["evolucao"], municipality)
    wide = rows.agg(
        *[F.count_if(F.col(f"missing:{f}")).cast("long").alias(f) for f in fields],
        F.count_if(F.col("evolucao") == F.lit(src.sentinel)).cast("long").alias("Evolucao"),
    )
    return wide.unpivot([], [*fields, "Evolucao"], "field", "n_missing")


def monthly_notifications(src, municipality: str | None = None) -> DataFrame:
    """Report 3: notifications per month, ascending; rows without a month left out."""
    rows = src.frame(["month"], municipality).filter(F.col("month").isNotNull())
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("n")).orderBy("month")


def death_pyramid(src, municipality: str | None = None) -> DataFrame:
    """Report 4: COVID deaths by age band and sex (M and F), males negated.

    The filter accepts any casing of M and F, while the columns count the
    exact values, so on the raw feed a lower-case sex passes but lands in
    neither column.
    """
    rows = filter_cohort(
        src.frame(["is_covid_death", "sexo", "faixa_etaria"], municipality)
        .withColumn("_sex", F.upper(F.col("sexo"))),
        {"is_covid_death": [True], "_sex": ["M", "F"]})
    counts = rows.groupBy(F.col("faixa_etaria").alias("age_band")).agg(
        F.count_if(F.col("sexo") == F.lit("M")).cast("long").alias("male"),
        F.count_if(F.col("sexo") == F.lit("F")).cast("long").alias("female"),
    )
    return (counts.select("age_band", band_order(F.col("age_band")).alias("band_order"),
                          "male", "female", (-F.col("male")).alias("male_signed"))
            .orderBy("band_order", "age_band"))


def comorbidity_prevalence(src, municipality: str | None = None) -> DataFrame:
    """Report 5: rows answering yes to each of six comorbidities, ascending.

    Counts over all rows, not rates; an empty selection gives six zeros.
    """
    labels = src.comorbidity_labels
    rows = src.frame([w for _, w in labels], municipality)
    wide = rows.agg(*[F.count_if(src.is_yes(F.col(w))).cast("long").alias(label)
                      for label, w in labels])
    long = wide.unpivot([], [label for label, _ in labels], "comorbidity", "n")
    return long.orderBy("n", "comorbidity")


def top_municipality_outcomes(src, municipality: str | None = None,
                              k: int = TOP_MUNICIPALITIES) -> DataFrame:
    """Report 6: outcome counts for the k municipalities with most rows (long form).

    With a municipality filter the table covers that municipality alone.
    Ranking counts all rows; ties are broken by name.
    """
    rows = src.frame(["municipio", "evolucao"], municipality)
    counts = crosstab_long(exclude_unknown(rows, "municipio", src.sentinel), "municipio", "evolucao")
    return top_groups(counts, "municipio", k) if normalize_filter(municipality) is None else counts


def race_by_sex(src, municipality: str | None = None) -> DataFrame:
    """Report 7: race/colour by sex over all rows (long form)."""
    return crosstab_long(src.frame(["raca_cor", "sexo"], municipality), "raca_cor", "sexo")


def rapid_test_results(src, municipality: str | None = None) -> DataFrame:
    """Report 8: rapid-test type by result; unknown types left out, unknown results kept."""
    rows = src.frame(["tipo_teste_rapido", "resultado_teste_rapido"], municipality)
    known = exclude_unknown(rows, "tipo_teste_rapido", src.sentinel)
    return crosstab_long(known, "tipo_teste_rapido", "resultado_teste_rapido")


def hospitalization_rate(src, municipality: str | None = None) -> DataFrame:
    """Report 9: share hospitalised per age band.

    Only the sentinel leaves the denominator: any other answer, and the
    unknown age band, stay.
    """
    rows = exclude_unknown(src.frame(["faixa_etaria", "ficou_internado"], municipality),
                           "ficou_internado", src.sentinel).withColumnRenamed("faixa_etaria", "age_band")
    per_band = group_rate(rows, ["age_band"], src.is_yes(F.col("ficou_internado")),
                          hits="hospitalized", total="total", pct="pct")
    return (per_band.select("age_band", band_order(F.col("age_band")).alias("band_order"),
                            F.col("hospitalized").cast("long"), "total", "pct")
            .orderBy("band_order", "age_band"))


def health_worker_share(src, municipality: str | None = None) -> DataFrame:
    """Report 10: distribution of the health-worker answer, unknowns included."""
    counts = src.frame(["profissional_saude"], municipality).groupBy(
        F.col("profissional_saude").alias("answer")).agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts, "n", "pct").orderBy(F.desc("n"), "answer")


# ----------------------------------------------------------------------------
# Sources over a folder of input tables


def raw_source(spark: SparkSession, tables_dir: str) -> RawSource:
    """The raw feed as delivered, every column text."""
    return RawSource(spark.read.parquet(feed_path(tables_dir)))


def star_source(spark: SparkSession, tables_dir: str) -> StarSource:
    """The published warehouse built from the folder's feed."""
    return StarSource(spark, star_snapshot(spark, tables_dir))


# ----------------------------------------------------------------------------
# Jobs: (spark, tables_dir) -> DataFrame


def kpi_summary_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline indicators on the raw feed, no filter."""
    return kpi_summary(raw_source(spark, tables_dir))


def kpi_summary_serra_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline indicators on the raw feed for SERRA (exact, untrimmed match)."""
    return kpi_summary(raw_source(spark, tables_dir), COMPARE_MUNICIPALITY)


def kpi_summary_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline indicators on the star, no filter."""
    return kpi_summary(star_source(spark, tables_dir))


def kpi_summary_serra_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline indicators on the star for SERRA (cleansed values, all versions)."""
    return kpi_summary(star_source(spark, tables_dir), COMPARE_MUNICIPALITY)


def dataset_shape_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1 on the raw feed: rows and delivered columns."""
    src = raw_source(spark, tables_dir)
    return dataset_shape_rows(src).withColumn("n_columns", F.lit(src.n_columns()).cast("int"))


def dataset_shape_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1 on the star: fact rows."""
    return dataset_shape_rows(star_source(spark, tables_dir))


def missing_value_profile_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2 on the raw feed, no filter."""
    return missing_value_profile(raw_source(spark, tables_dir))


def missing_value_profile_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2 on the star, no filter."""
    return missing_value_profile(star_source(spark, tables_dir))


def monthly_notifications_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3 on the raw feed, no filter."""
    return monthly_notifications(raw_source(spark, tables_dir))


def monthly_notifications_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3 on the star, no filter."""
    return monthly_notifications(star_source(spark, tables_dir))


def death_pyramid_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 4 on the raw feed, no filter."""
    return death_pyramid(raw_source(spark, tables_dir))


def death_pyramid_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 4 on the star, no filter."""
    return death_pyramid(star_source(spark, tables_dir))


def comorbidity_prevalence_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 5 on the raw feed, no filter."""
    return comorbidity_prevalence(raw_source(spark, tables_dir))


def comorbidity_prevalence_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 5 on the star, no filter."""
    return comorbidity_prevalence(star_source(spark, tables_dir))


def top_municipality_outcomes_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 6 on the raw feed, no filter."""
    return top_municipality_outcomes(raw_source(spark, tables_dir))


def top_municipality_outcomes_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 6 on the star, no filter."""
    return top_municipality_outcomes(star_source(spark, tables_dir))


def race_by_sex_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 7 on the raw feed, no filter."""
    return race_by_sex(raw_source(spark, tables_dir))


def race_by_sex_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 7 on the star, no filter."""
    return race_by_sex(star_source(spark, tables_dir))


def rapid_test_results_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 8 on the raw feed, no filter."""
    return rapid_test_results(raw_source(spark, tables_dir))


def rapid_test_results_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 8 on the star, no filter."""
    return rapid_test_results(star_source(spark, tables_dir))


def hospitalization_rate_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 9 on the raw feed, no filter."""
    return hospitalization_rate(raw_source(spark, tables_dir))


def hospitalization_rate_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 9 on the star, no filter."""
    return hospitalization_rate(star_source(spark, tables_dir))


def health_worker_share_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 10 on the raw feed, no filter."""
    return health_worker_share(raw_source(spark, tables_dir))


def health_worker_share_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 10 on the star, no filter."""
    return health_worker_share(star_source(spark, tables_dir))


# ----------------------------------------------------------------------------
# The whole page as one long table, and the comparison of both paths


def compare_pages(raw_page: DataFrame, star_page: DataFrame) -> DataFrame:
    """Cells whose counts differ between the raw page and the star page.

    Raw labels are cleansed like warehouse values so that, for example,
    'Cura' and ' CURA' on the raw path meet 'CURA' on the star; their counts
    are added.  Derived cells are left out: the counts behind them are compared.
    """
    counted = ~F.col("row_label").isin(*DERIVED_CELLS) & ~F.col("column_label").isin(*DERIVED_CELLS)

    def label(c: str):
        return F.when(F.col(c) == F.lit(""), F.lit("")).otherwise(cleanse_value(F.col(c))).alias(c)

    raw_cells = raw_page.filter(counted).groupBy("report", label("row_label"), label("column_label")).agg(
        F.sum("value").alias("raw_value"))
    # Stored values are cleansed already; upper case brings the page's own labels, such as 'total', in line.
    star_cells = star_page.filter(counted).select(
        "report", F.upper("row_label").alias("row_label"), F.upper("column_label").alias("column_label"),
        F.col("value").alias("star_value"))
    joined = raw_cells.join(star_cells, ["report", "row_label", "column_label"], "full_outer")
    diff = joined.filter(~F.col("raw_value").eqNullSafe(F.col("star_value")))
    return diff.select(
        "report", F.concat_ws(" | ", "row_label", "column_label").alias("cell"),
        F.col("raw_value").cast("long").alias("raw_n"), F.col("star_value").cast("long").alias("star_n"),
        (F.coalesce("star_value", F.lit(0.0)) - F.coalesce("raw_value", F.lit(0.0))).cast("long")
        .alias("diff"))


def star_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report page on the star, unfiltered, as one long table."""
    return report_page(star_source(spark, tables_dir))


def raw_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report page on the raw feed, unfiltered, as one long table."""
    return report_page(raw_source(spark, tables_dir))


def compare_report_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report cell that differs between the raw and star paths for SERRA."""
    return compare_pages(report_page(raw_source(spark, tables_dir), COMPARE_MUNICIPALITY),
                         report_page(star_source(spark, tables_dir), COMPARE_MUNICIPALITY))
