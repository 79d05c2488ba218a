"""Analyses, audits and load results against their reference SQL (DuckDB)."""

import math

import duckdb
import pytest

from vigistar.plans import analytics, analytics_sql, audit, warehouse

CASES = [
    (analytics.municipality_scorecard, analytics_sql.MUNICIPALITY_SCORECARD_SQL),
    (analytics.monthly_by_region, analytics_sql.MONTHLY_BY_REGION_SQL),
    (analytics.monthly_by_date_role, analytics_sql.MONTHLY_BY_DATE_ROLE_SQL),
    (analytics.fatality_by_age_sex, analytics_sql.FATALITY_BY_AGE_SEX_SQL),
    (analytics.comorbidity_fatality, analytics_sql.COMORBIDITY_FATALITY_SQL),
    (analytics.symptom_prevalence_confirmed, analytics_sql.SYMPTOM_PREVALENCE_CONFIRMED_SQL),
    (analytics.test_positivity_monthly, analytics_sql.TEST_POSITIVITY_MONTHLY_SQL),
    (analytics.open_cases_by_municipality, analytics_sql.OPEN_CASES_BY_MUNICIPALITY_SQL),
    (analytics.cumulative_confirmed_by_region, analytics_sql.CUMULATIVE_CONFIRMED_BY_REGION_SQL),
    (analytics.weekly_confirmed_by_region, analytics_sql.WEEKLY_CONFIRMED_BY_REGION_SQL),
    (analytics.monthly_growth_by_region, analytics_sql.MONTHLY_GROWTH_BY_REGION_SQL),
    (analytics.rolling_7day_confirmed, analytics_sql.ROLLING_7DAY_CONFIRMED_SQL),
    (analytics.closure_time_by_month, analytics_sql.CLOSURE_TIME_BY_MONTH_SQL),
    (analytics.late_registrations, analytics_sql.LATE_REGISTRATIONS_SQL),
    (audit.unmapped_municipalities, analytics_sql.UNMAPPED_MUNICIPALITIES_SQL),
    (audit.date_quality_profile, analytics_sql.DATE_QUALITY_PROFILE_SQL),
    (audit.feed_quality_profile, analytics_sql.FEED_QUALITY_PROFILE_SQL),
    (audit.repeated_feed_rows, analytics_sql.REPEATED_FEED_ROWS_SQL),
    (audit.warehouse_integrity_audit, analytics_sql.WAREHOUSE_INTEGRITY_AUDIT_SQL),
    (audit.compare_kpi_paths, analytics_sql.COMPARE_KPI_PATHS_SQL),
    (audit.natural_key_collisions, analytics_sql.NATURAL_KEY_COLLISIONS_SQL),
    (warehouse.fact_control_totals, analytics_sql.FACT_CONTROL_TOTALS_SQL),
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


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analysis_matches_sql(spark, tables, job, sql):
    folder, con = tables
    got = job(spark, folder)
    expected = con.sql(sql)
    assert got.columns == expected.columns
    assert _norm(got.collect()) == _norm(expected.fetchall())


def _within_rank(values, reported, q, slack=0.01):
    """True when ``reported`` occupies a rank within slack * n of q * n in sorted ``values``."""
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return bool(ranks) and any(abs(r - q * n) <= slack * n + 1 for r in ranks)


def test_approximate_distinct_neighbourhoods(spark, tables):
    folder, con = tables
    from vigistar.plans.report_sql import clean
    est = {r["municipio"]: r for r in analytics.approx_distinct_neighbourhoods(spark, folder).collect()}
    exact = dict(con.sql(f"SELECT {clean('Municipio')}, count(DISTINCT {clean('Bairro')}) FROM notificacoes "
                         "GROUP BY 1").fetchall())
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m]["n_bairros_est"] - n) <= 0.05 * n


def test_age_quartiles_hold_their_rank_bound(spark, tables):
    folder, con = tables
    from vigistar.plans.report_sql import clean
    age = clean("IdadeNaDataNotificacao")
    years = f"TRY_CAST(nullif(regexp_extract(lower({age}), '(\\d+)\\s*ano', 1), '') AS INTEGER)"
    rule = (f"coalesce({years}, CASE WHEN contains(lower({age}), 'mes') OR contains(lower({age}), 'dia') "
            "THEN 0 END, -1)")
    rows = con.sql(f"SELECT {clean('Evolucao')}, {rule} FROM notificacoes").fetchall()
    groups = {}
    for evo, a in rows:
        if a >= 0:
            groups.setdefault(evo, []).append(a)
    got = {r["evolucao"]: r for r in analytics.age_quantiles_by_outcome(spark, folder).collect()}
    assert set(got) == set(groups)
    for evo, ages in groups.items():
        r = got[evo]
        assert r["n"] == len(ages)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _within_rank(ages, r[col], q)


def test_registration_lag_percentiles_hold_their_rank_bound(spark, tables):
    folder, con = tables
    sql = f"WITH {analytics_sql._TAGGED} SELECT regional_saude, d_reg - d_notif FROM tagged " \
          "WHERE d_reg IS NOT NULL AND d_notif IS NOT NULL"
    groups = {}
    for region, lag in con.sql(sql).fetchall():
        groups.setdefault(region, []).append(lag)
    got = {r["regional_saude"]: r for r in analytics.registration_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for region, lags in groups.items():
        assert got[region]["n"] == len(lags)
        assert _within_rank(lags, got[region]["p50"], 0.5)
        assert _within_rank(lags, got[region]["p90"], 0.9)
