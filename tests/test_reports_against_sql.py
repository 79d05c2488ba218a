"""Each report job against its reference SQL, run by DuckDB on the same tables."""

import math

import duckdb
import pytest

from vigistar.plans import report_sql, reports

CASES = [
    ("kpi_summary_raw", report_sql.KPI_SUMMARY_RAW_SQL),
    ("kpi_summary_serra_raw", report_sql.KPI_SUMMARY_SERRA_RAW_SQL),
    ("kpi_summary_star", report_sql.KPI_SUMMARY_STAR_SQL),
    ("kpi_summary_serra_star", report_sql.KPI_SUMMARY_SERRA_STAR_SQL),
    ("dataset_shape_raw", report_sql.DATASET_SHAPE_RAW_SQL),
    ("dataset_shape_star", report_sql.DATASET_SHAPE_STAR_SQL),
    ("missing_value_profile_raw", report_sql.MISSING_VALUE_PROFILE_RAW_SQL),
    ("missing_value_profile_star", report_sql.MISSING_VALUE_PROFILE_STAR_SQL),
    ("monthly_notifications_raw", report_sql.MONTHLY_NOTIFICATIONS_RAW_SQL),
    ("monthly_notifications_star", report_sql.MONTHLY_NOTIFICATIONS_STAR_SQL),
    ("death_pyramid_raw", report_sql.DEATH_PYRAMID_RAW_SQL),
    ("death_pyramid_star", report_sql.DEATH_PYRAMID_STAR_SQL),
    ("comorbidity_prevalence_raw", report_sql.COMORBIDITY_PREVALENCE_RAW_SQL),
    ("comorbidity_prevalence_star", report_sql.COMORBIDITY_PREVALENCE_STAR_SQL),
    ("top_municipality_outcomes_raw", report_sql.TOP_MUNICIPALITY_OUTCOMES_RAW_SQL),
    ("top_municipality_outcomes_star", report_sql.TOP_MUNICIPALITY_OUTCOMES_STAR_SQL),
    ("race_by_sex_raw", report_sql.RACE_BY_SEX_RAW_SQL),
    ("race_by_sex_star", report_sql.RACE_BY_SEX_STAR_SQL),
    ("rapid_test_results_raw", report_sql.RAPID_TEST_RESULTS_RAW_SQL),
    ("rapid_test_results_star", report_sql.RAPID_TEST_RESULTS_STAR_SQL),
    ("hospitalization_rate_raw", report_sql.HOSPITALIZATION_RATE_RAW_SQL),
    ("hospitalization_rate_star", report_sql.HOSPITALIZATION_RATE_STAR_SQL),
    ("health_worker_share_raw", report_sql.HEALTH_WORKER_SHARE_RAW_SQL),
    ("health_worker_share_star", report_sql.HEALTH_WORKER_SHARE_STAR_SQL),
]


def _norm(rows):
    def cell(v):
        return round(v, 9) if isinstance(v, float) and not math.isnan(v) else v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = str(data_dir / request.param)
    con = duckdb.connect()
    for t in ("notificacoes", "regionais"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, tables, name, sql):
    folder, con = tables
    job = getattr(reports, name)(spark, folder)
    expected = con.sql(sql)
    assert job.columns == expected.columns
    assert _norm(job.collect()) == _norm(expected.fetchall())
