"""The report page agrees with the single reports and scans its source once."""

import pytest

from vigistar.plans import reports


@pytest.fixture(scope="module", params=["raw", "star"])
def source(request, spark, data_dir):
    make = reports.raw_source if request.param == "raw" else reports.star_source
    return make(spark, str(data_dir / "sf0.001"))


def _cells(df, row, *columns, named=True):
    return {(str(r[row]), c if named else ""): r[c] for r in df.collect() for c in columns}


@pytest.mark.parametrize("town", [None, "SERRA", "NOWHERE"])
def test_page_has_the_figures_of_every_report(source, town):
    page = {}
    for r in reports.report_page(source, town).collect():
        page.setdefault(r["report"], {})[r["row_label"], r["column_label"]] = r["value"]

    kpis = reports.kpi_summary(source, town).first().asDict()
    assert page["kpi_summary"] == pytest.approx({(k, ""): v for k, v in kpis.items()})
    assert page["dataset_shape"]["", ""] == kpis["total"]
    names = dict(source.comorbidity_labels)
    expected = {
        "missing_value_profile": _cells(reports.missing_value_profile(source, town), "field", "n_missing", named=False),
        "monthly_notifications": _cells(reports.monthly_notifications(source, town), "month", "n", named=False),
        "death_pyramid": _cells(reports.death_pyramid(source, town), "age_band", "male", "female", "male_signed"),
        "comorbidity_prevalence": {(names[r["comorbidity"]], ""): r["n"]
                                   for r in reports.comorbidity_prevalence(source, town).collect()},
        "hospitalization_rate": _cells(reports.hospitalization_rate(source, town), "age_band",
                                       "hospitalized", "total", "pct"),
        "health_worker_share": {(r["answer"], c): r[v] for r in reports.health_worker_share(source, town).collect()
                                for c, v in (("", "n"), ("pct", "pct"))},
        **{name: {(r[0], r[1]): r["n"] for r in getattr(reports, name)(source, town).collect()}
           for name in ("top_municipality_outcomes", "race_by_sex", "rapid_test_results")},
    }
    for name, cells in expected.items():
        assert page.get(name, {}) == pytest.approx(cells), name


def test_page_scans_its_source_once(source):
    plan = reports.report_page(source)._jdf.queryExecution().optimizedPlan().toString()
    table = "DataNotificacao" if source.kind == "raw" else "id_notificacao"
    assert sum(table in line and "Relation" in line for line in plan.splitlines()) == 1
