"""The whole report page as one long table, from a source or from counts that loads store.

Every figure of the page follows from counts of rows in a few breakdowns.  Loads count their rows once for each
municipality and store these counts beside the fact.  A municipality's page then adds up what the
loads stored, and never reads the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigistar.functions.numbers import percentage
from vigistar.plans.report_sources import MISSING_FIELDS, StarSource, normalize_filter

TOP_MUNICIPALITIES = 5
#: Ways in which the page breaks its rows down, each with its columns.
BREAKDOWNS = {
    "all": [],
    "month": ["month"],
    "age": ["faixa_etaria"],
    "place": ["municipio", "evolucao"],
    "race": ["raca_cor", "sexo"],
    "test": ["tipo_teste_rapido", "resultado_teste_rapido"],
    "worker": ["profissional_saude"],
}
#: Cells that follow from others, or that only the raw page has.
DERIVED_CELLS = ("fatality_pct", "n_columns", "pct", "male_signed")


def _breakdown_ids() -> dict[str, int]:
    """The grouping id of each breakdown: a bit for every column that it adds up over."""
    keys = [k for columns in BREAKDOWNS.values() for k in columns]
    return {name: sum(1 << i for i, k in enumerate(reversed(keys)) if k not in columns)
            for name, columns in BREAKDOWNS.items()}


def _breakdown_counts(src, municipality: str | None, within: Sequence[str] = ()) -> DataFrame:
    """All counts of the page for every breakdown (column ``part``), from one scan.

    With ``within`` = ["town"], every breakdown is made for each municipality.
    """
    missing = [f"missing:{f}" for f, _ in MISSING_FIELDS]
    diseases = [w for _, w in src.comorbidity_labels]
    keys = [k for columns in BREAKDOWNS.values() for k in columns]
    rows = src.frame(["is_confirmed", "is_covid_death", "is_recovered", "ficou_internado", *missing, *diseases, *keys],
                     municipality)
    if within:
        rows = rows.withColumn("town", F.col("municipio"))
    sex = F.col("sexo")
    stay = F.col("ficou_internado")
    counters = {
        "confirmed": F.col("is_confirmed"), "deaths": F.col("is_covid_death"), "recovered": F.col("is_recovered"),
        **{f: F.col(f"missing:{f}") for f, _ in MISSING_FIELDS},
        "Evolucao": F.col("evolucao") == F.lit(src.sentinel),
        **{f"has_{w}": src.is_yes(F.col(w)) for w in diseases},
        "deaths_by_sex": F.col("is_covid_death") & F.upper(sex).isin("M", "F"),
        "male": F.col("is_covid_death") & (sex == F.lit("M")),
        "female": F.col("is_covid_death") & (sex == F.lit("F")),
        "stay_known": stay != F.lit(src.sentinel),
        "hospitalized": (stay != F.lit(src.sentinel)) & src.is_yes(stay),
    }
    # Columns that every set has don't change the grouping ids if they come first.
    return rows.groupingSets([[F.col(k) for k in (*within, *columns)] for columns in BREAKDOWNS.values()], *within, *keys).agg(
        F.grouping_id().alias("part"), F.count(F.lit(1)).alias("n"),
        *[F.count_if(hit).alias(f"n_{name}") for name, hit in counters.items()])


def _page_counts(src, municipality: str | None) -> DataFrame:
    """The counts of one page, with the totals of an empty one."""
    counts = _breakdown_counts(src, municipality)
    # Grouping sets of no rows give no totals, yet the page always shows them.
    totals = counts.sparkSession.range(1).select(F.lit(_breakdown_ids()["all"]).cast("long").alias("part"))
    numbers = [c for c in counts.columns if c == "n" or c.startswith("n_")]
    return counts.join(totals, "part", "full_outer").na.fill(0, numbers)


def _page_cells(src, top: Column | None, page: Sequence[str] = ("part",)) -> list[Column]:
    """Every cell that a row of the page's counts may fill; its value is null where it does not."""
    ids = _breakdown_ids()

    def cell(report: str, part: str, value: Column, row: Column | str = "", column: Column | str = "",
             only: Column | None = None) -> Column:
        here = F.col("part") == F.lit(ids[part])
        label = [(x if isinstance(x, Column) else F.lit(x)).cast("string") for x in (row, column)]
        return F.struct(F.lit(report).alias("report"), label[0].alias("row_label"), label[1].alias("column_label"),
                        F.when(here if only is None else here & only, value.cast("double")).alias("value"))

    n, age = F.col("n"), F.col("faixa_etaria")
    died, stayed = F.col("n_deaths_by_sex") > 0, F.col("n_stay_known") > 0
    place = F.col("municipio") != F.lit(src.sentinel)
    share = percentage(n, F.sum("n").over(Window.partitionBy(*page)))
    cells = [
        cell("kpi_summary", "all", n, "total"),
        *[cell("kpi_summary", "all", F.col(f"n_{c}"), c) for c in ("confirmed", "deaths", "recovered")],
        cell("kpi_summary", "all", percentage(F.col("n_deaths"), F.col("n_confirmed")), "fatality_pct"),
        cell("dataset_shape", "all", n),
        *[cell("missing_value_profile", "all", F.col(f"n_{f}"), f)
          for f in (*[f for f, _ in MISSING_FIELDS], "Evolucao")],
        cell("monthly_notifications", "month", n, F.col("month"), only=F.col("month").isNotNull()),
        cell("death_pyramid", "age", F.col("n_male"), age, "male", died),
        cell("death_pyramid", "age", F.col("n_female"), age, "female", died),
        cell("death_pyramid", "age", -F.col("n_male"), age, "male_signed", died),
        *[cell("comorbidity_prevalence", "all", F.col(f"n_has_{w}"), w) for _, w in src.comorbidity_labels],
        cell("top_municipality_outcomes", "place", n, F.col("municipio"), F.col("evolucao"),
             place if top is None else place & top),
        cell("race_by_sex", "race", n, F.col("raca_cor"), F.col("sexo")),
        cell("rapid_test_results", "test", n, F.col("tipo_teste_rapido"), F.col("resultado_teste_rapido"),
             F.col("tipo_teste_rapido") != F.lit(src.sentinel)),
        cell("hospitalization_rate", "age", F.col("n_hospitalized"), age, "hospitalized", stayed),
        cell("hospitalization_rate", "age", F.col("n_stay_known"), age, "total", stayed),
        cell("hospitalization_rate", "age", percentage(F.col("n_hospitalized"), F.col("n_stay_known")), age, "pct",
             stayed),
        cell("health_worker_share", "worker", n, F.col("profissional_saude")),
        cell("health_worker_share", "worker", share, F.col("profissional_saude"), "pct"),
    ]
    if src.kind == "raw":
        cells.append(cell("dataset_shape", "all", F.lit(src.n_columns()), "n_columns"))
    return cells


def report_page(src, municipality: str | None = None) -> DataFrame:
    """Headline indicators and reports 1-10 as (report, row_label, column_label, value).

    The source is scanned once: rows are counted by all breakdowns at a time,
    and everything else works on these counts.
    """
    counts = _page_counts(src, municipality)
    top = None
    if normalize_filter(municipality) is None:
        by_size = Window.partitionBy("part").orderBy(
            F.col("municipio") == F.lit(src.sentinel), F.desc("_place_n"), "municipio")
        counts = counts.withColumn("_place_n", F.sum("n").over(Window.partitionBy("part", "municipio"))) \
            .withColumn("_place", F.dense_rank().over(by_size))
        top = F.col("_place") <= TOP_MUNICIPALITIES
    return counts.select(F.array(*_page_cells(src, top)).alias("cells")) \
        .select(F.inline("cells")).filter(F.col("value").isNotNull())


def town_counts(src: StarSource) -> DataFrame:
    """The page's counts for every municipality (column ``town``), from one scan."""
    return _breakdown_counts(src, None, ["town"])


def town_pages(counts: DataFrame) -> DataFrame:
    """The page of every municipality, from the ``town_counts`` of one or more loads."""
    keys = ["town", "part", *[k for columns in BREAKDOWNS.values() for k in columns]]
    total = counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts.columns if c not in keys])
    return (total.select("town", F.array(*_page_cells(StarSource, None, ["town", "part"])).alias("cells"))
            .select(F.col("town").alias("municipio"), F.inline("cells")).filter(F.col("value").isNotNull()))
