"""Physical plans stay JVM-side and avoid all-pairs joins and single-task windows."""

import re

import pytest

from vigistar.plans import analytics, reports

JOBS = [getattr(reports, n) for n in dir(reports) if n.endswith(("_raw", "_star"))] + [
    analytics.municipality_scorecard, analytics.monthly_by_region, analytics.monthly_by_date_role,
    analytics.fatality_by_age_sex, analytics.rolling_7day_confirmed, analytics.top_neighbourhoods,
    analytics.cumulative_confirmed_by_region, analytics.monthly_growth_by_region,
    analytics.closure_time_by_month, analytics.age_quantiles_by_outcome,
]
# Aggregated rows only: the share of each answer in the distribution report.
GLOBAL_WINDOW_OK = {"health_worker_share_raw", "health_worker_share_star"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_is_jvm_side_and_partitioned(spark, data_dir, job):
    plan = _plan(job(spark, str(data_dir / "sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if job.__name__ not in GLOBAL_WINDOW_OK:
        for line in plan.splitlines():
            if re.search(r"\bWindow \[", line):
                assert not re.search(r"\], \[\], \[", line), line


def test_fact_scan_reads_only_needed_columns(spark, data_dir):
    df = reports.kpi_summary_serra_star(spark, str(data_dir / "sf0.001"))
    plan = _plan(df)
    fact_scan = [l for l in plan.splitlines() if "fk_localidade" in l and "FileScan" in l]
    assert fact_scan and all("idade_anos" not in l and "fk_paciente" not in l for l in fact_scan)
    assert "EqualTo(municipio,SERRA)" in plan
