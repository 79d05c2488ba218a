"""The learned risk of death is calibrated and better than the age band's share of deaths."""

import math
from collections import Counter

import pytest

from vigistar.plans.death_risk import (RISK_FACTORS, death_risk_model, fit_death_risk, known_outcomes,
                                       score_death_risk)
from vigistar.plans.reports import star_source


def _loss(pairs):
    total = 0.0
    for died, risk in pairs:
        risk = min(max(risk, 1e-6), 1 - 1e-6)
        total -= math.log(risk if died else 1 - risk)
    return total / len(pairs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_risk_is_calibrated(spark, data_dir, folder):
    tables = str(data_dir / folder)
    cases = {r["id_notificacao"]: r for r in known_outcomes(star_source(spark, tables)).collect()}
    rows = death_risk_model(spark, tables).collect()
    assert sorted(r["id_notificacao"] for r in rows) == sorted(cases)
    deaths = sum(r["died"] for r in rows)
    assert sum(r["risk"] for r in rows) == pytest.approx(deaths, rel=0.02)
    size, died = Counter(), Counter()
    for case in cases.values():
        size[case["faixa_etaria"]] += 1
        died[case["faixa_etaria"]] += case["died"]
    plain = [(c["died"], died[c["faixa_etaria"]] / size[c["faixa_etaria"]]) for c in cases.values()]
    assert _loss([(r["died"], r["risk"]) for r in rows]) <= 1.02 * _loss(plain) + 0.0001
    by_profile = {}
    for r in rows:
        by_profile.setdefault(tuple(cases[r["id_notificacao"]][c] for c in RISK_FACTORS), set()).add(r["risk"])
    assert all(len(risks) == 1 for risks in by_profile.values())


@pytest.mark.parametrize("died", [0, 1])
def test_one_outcome_alone(spark, died):
    cases = spark.createDataFrame([(k, died, *[("SIM", "NÃO")[k % 2]] * len(RISK_FACTORS)) for k in range(6)],
                                  ["id_notificacao", "died", *RISK_FACTORS])
    scored = score_death_risk(fit_death_risk(cases), cases).collect()
    assert [r["risk"] for r in scored] == pytest.approx([died] * 6, abs=0.001)
