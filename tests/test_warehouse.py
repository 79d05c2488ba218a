import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigistar import model
from vigistar.plans import reports
from vigistar.plans.audit import integrity_of
from vigistar.plans.cleanse import cleanse_feed
from vigistar.plans.load import load_warehouse
from vigistar.plans.report_sources import RawSource, StarSource
from vigistar.sources import store

# A small made-up feed exercising dirty text, dates outside the calendar and the region change.
EIGHT_ROWS = [
    ("2020-06-01", "SERRA", "CENTRO", "Confirmados", "Cura", "F", "30 a 39 anos", "Não", "Não"),
    ("2020-06-15", " serra ", "Centro", "Confirmados", "Óbito pelo COVID-19", "M", "70 a 79 anos", "Sim", "Sim"),
    ("2020-12-31", "ANCHIETA", "CENTRO", "Confirmados", "Cura", "F", "5 a 9 anos", "Não", "Não"),
    ("2021-01-01", "ANCHIETA", "CENTRO", "Suspeito", "Óbito pelo COVID-19", "F", "70 a 79 anos", "Sim", "Sim"),
    (None, "ANCHIETA", "CENTRO", "Descartados", None, "I", None, None, None),
    ("2019-12-31", "LINHARES", "CENTRO", "Confirmados", "Óbito por outras causas", "M", "70 a 79 anos",
     "Ignorado", "sim"),
    ("2021-02-30", None, None, "Suspeito", "Cura", "M", "30 a 39 anos", "Não Informado", None),
    ("2021-01-20", "VITÓRIA", "CENTRO", "Confirmados", "Óbito pelo COVID-19", "I", "30 a 39 anos", "Sim", "Não"),
]
SHOWN = ("DataNotificacao", "Municipio", "Bairro", "Classificacao", "Evolucao", "Sexo", "FaixaEtaria",
         "FicouInternado", "ComorbidadeCardio")


def _feed(spark, rows=EIGHT_ROWS, start=1):
    full = []
    for i, r in enumerate(rows):
        values = dict(zip(SHOWN, r))
        full.append((start + i, *[values.get(c) for c in model.FEED_COLUMNS]))
    schema = "row_no long, " + ", ".join(f"`{c}` string" for c in model.FEED_COLUMNS)
    return spark.createDataFrame(full, schema)


def _rules(spark):
    return spark.createDataFrame([
        ("SERRA", "METROPOLITANA", dt.date(2020, 1, 1), None),
        ("VITORIA", "METROPOLITANA", dt.date(2020, 1, 1), None),
        ("LINHARES", "NORTE", dt.date(2020, 1, 1), None),
        ("ANCHIETA", "SUL", dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
        ("ANCHIETA", "METROPOLITANA", dt.date(2021, 1, 1), None),
    ], model.REGION_RULE_SCHEMA)


@pytest.fixture(scope="module")
def loaded(spark):
    import tempfile
    root = tempfile.mkdtemp(prefix="vigistar-eight-")
    result = load_warehouse(spark, root, cleanse_feed(_feed(spark)), _rules(spark))
    return root, result


def test_reconciliation_passes(loaded):
    _, result = loaded
    assert result.published
    assert [(m, s, t) for m, s, t, _, _ in result.reconciliation] == [
        ("rows", 8, 8), ("confirmed", 5, 5), ("covid_deaths", 3, 3), ("other_deaths", 1, 1),
        ("recovered", 3, 3)]


def test_headline_indicators(spark, loaded):
    star = StarSource(spark, loaded[1].snapshot)
    raw = RawSource(_feed(spark).drop("row_no"))
    assert tuple(reports.kpi_summary(star).first()) == (8, 5, 3, 3, 60.0)
    assert reports.kpi_summary(star, "serra").first()["total"] == 2
    assert reports.kpi_summary(raw, " serra").first()["total"] == 1
    assert tuple(reports.kpi_summary(star, "NOWHERE").first()) == (0, 0, 0, 0, 0.0)
    assert [r["n"] for r in reports.comorbidity_prevalence(star, "NOWHERE").collect()] == [0] * 6


def test_reports_on_the_star(spark, loaded):
    star = StarSource(spark, loaded[1].snapshot)
    raw = RawSource(_feed(spark).drop("row_no"))
    assert [tuple(r) for r in reports.monthly_notifications(star).collect()] == [
        ("2020-06", 2), ("2020-12", 1), ("2021-01", 2)]
    assert [tuple(r) for r in reports.monthly_notifications(raw).collect()] == [
        ("2019-12", 1), ("2020-06", 2), ("2020-12", 1), ("2021-01", 2), ("2021-02", 1)]
    assert [tuple(r) for r in reports.death_pyramid(star).collect()] == [("70 A 79 ANOS", 70, 1, 1, -1)]
    comorb = {r["comorbidity"]: r["n"] for r in reports.comorbidity_prevalence(star).collect()}
    assert comorb["Cardio"] == 3 and sum(comorb.values()) == 3
    hosp = [(r["band_order"], r["hospitalized"], r["total"]) for r in reports.hospitalization_rate(star).collect()]
    assert hosp == [(5, 0, 1), (30, 1, 2), (70, 2, 3)]


def test_location_dimension(spark, loaded):
    dim = loaded[1].snapshot.read(spark, model.LOCATION.table)
    assert dim.count() == 7
    anchieta = dim.filter(F.col("municipio") == "ANCHIETA").orderBy("versao").collect()
    assert [(r["regional_saude"], r["versao"], r["flg_atual"]) for r in anchieta] == [
        ("SUL", 1, False), ("METROPOLITANA", 2, True)]
    others = dim.filter(F.col("regional_saude") == model.OTHER_REGION).count()
    assert others == 2


def test_integrity_and_second_load_keeps_keys(spark, loaded):
    root, result = loaded
    audit = {r["table_name"]: r for r in integrity_of(spark, result.snapshot).collect()}
    assert all(r["duplicate_keys"] == 0 and r["orphan_refs"] == 0 and r["version_faults"] == 0
               for r in audit.values())
    assert audit[model.FACT_TABLE]["n_rows"] == 8
    before = {t: sorted(result.snapshot.read(spark, t).collect()) for t in
              (model.LOCATION.table, *[d.table for d in model.PROFILE_DIMENSIONS])}
    again = load_warehouse(spark, root, cleanse_feed(_feed(spark)), _rules(spark))
    assert again.published
    for t, rows in before.items():
        assert sorted(again.snapshot.read(spark, t).collect()) == rows
    assert again.snapshot.read(spark, model.FACT_TABLE).count() == 8


def test_path_comparison_lists_the_cells_that_differ(spark, loaded):
    star = StarSource(spark, loaded[1].snapshot)
    raw = RawSource(_feed(spark).drop("row_no"))
    diffs = {(r["report"], r["cell"]): (r["raw_n"], r["star_n"])
             for r in reports.compare_pages(reports.report_page(raw, "SERRA"),
                                            reports.report_page(star, "SERRA")).collect()}
    # Only ' serra ' separates the paths here: the raw path misses it.
    assert diffs[("dataset_shape", " | ")] == (1, 2)
    assert diffs[("kpi_summary", "TOTAL | ")] == (1, 2)
    assert ("kpi_summary", "CONFIRMED | ") in diffs
    same = reports.compare_pages(reports.report_page(star), reports.report_page(star)).count()
    assert same == 0


def test_parameterised_sql_binds_values(spark, loaded):
    from vigistar.plans.warehouse_sql import MUNICIPALITY_KPIS_SQL, query_warehouse

    row = query_warehouse(spark, loaded[1].snapshot, MUNICIPALITY_KPIS_SQL, {"municipio": " serra "}).first()
    assert (row["municipio"], row["total"], row["confirmed"], row["deaths"]) == ("SERRA", 2, 2, 1)
    assert row["fatality_pct"] == 50.0
    tricky = query_warehouse(spark, loaded[1].snapshot, MUNICIPALITY_KPIS_SQL, {"municipio": "x' OR '1'='1"})
    assert tricky.count() == 0


def test_expected_total_blocks_a_short_feed(spark, loaded):
    root, _ = loaded
    published = store.current(spark, root).load_id
    short = load_warehouse(spark, root, cleanse_feed(_feed(spark)), _rules(spark), expected_rows=9)
    assert not short.published
    assert short.reconciliation[-1] == ("expected_rows", 9, 8, -1, False)
    assert store.current(spark, root).load_id == published
