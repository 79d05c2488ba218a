"""Alerts, standardised deaths and the nowcast against plain loops over the flat table."""

import datetime as dt
import statistics
from collections import Counter

import pytest

from vigistar import model
from vigistar.plans import surveillance
from vigistar.plans.cleanse import cleansed_feed


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def flat(spark, tables):
    return surveillance.flat_notifications(spark, tables).collect()


def test_flat_table_shows_every_row_of_the_feed(spark, tables, flat):
    feed = cleansed_feed(spark, tables).select("row_no", "Municipio", "Evolucao", "MoradorDeRua", "Febre").collect()
    assert sorted(map(tuple, feed)) == sorted(
        (r["id_notificacao"], r["municipio"], r["evolucao"], r["morador_de_rua"], r["febre"]) for r in flat)


def test_outbreak_alerts(spark, tables, flat):
    cases = Counter((r["municipio"], r["data_notificacao"]) for r in flat
                    if r["qtd_confirmados"] and r["data_notificacao"] and r["municipio"] != model.UNKNOWN
                    and model.CALENDAR_START <= r["data_notificacao"] <= model.CALENDAR_END)
    expected = {}
    for (town, day), n in cases.items():
        base = [cases.get((town, day - dt.timedelta(days=d)), 0) for d in range(3, 10)]
        mean, sd = statistics.mean(base), statistics.stdev(base)
        if n >= 5 and n > mean + 3 * sd + 1e-9:
            expected[town, day] = (n, pytest.approx(mean), pytest.approx(sd))
    got = {(r["municipio"], r["day"]): tuple(r)[2:] for r in surveillance.outbreak_alerts(spark, tables).collect()}
    assert got and got == expected


def test_standardised_deaths(spark, tables, flat):
    confirmed = [r for r in flat if r["qtd_confirmados"]]
    cases = Counter(r["faixa_etaria"] for r in confirmed)
    deaths = Counter(r["faixa_etaria"] for r in confirmed if r["qtd_obitos"])
    expected = Counter()
    for r in confirmed:
        expected[r["municipio"]] += deaths[r["faixa_etaria"]] / cases[r["faixa_etaria"]]
    rows = surveillance.standardised_deaths_by_municipality(spark, tables).collect()
    assert {r["municipio"]: r["expected_deaths"] for r in rows} == pytest.approx(dict(expected))
    assert sum(r["expected_deaths"] for r in rows) == pytest.approx(sum(r["deaths"] for r in rows))


def test_nowcast(spark, tables, flat):
    as_of = surveillance.LAST_REGISTRATION
    delays = [(r["data_notificacao"], (r["data_cadastro"] - r["data_notificacao"]).days) for r in flat
              if r["data_notificacao"] and r["data_cadastro"] and r["data_cadastro"] <= as_of]
    delays = [(day, lag) for day, lag in delays if 0 <= lag <= 60]
    share = {}
    for k in range(1, 61):
        seen = [lag for day, lag in delays if lag <= k and (as_of - day).days >= k]
        share[k] = seen.count(k) / len(seen) if seen else 0
    got = {r["day"]: r for r in surveillance.nowcast_notifications(spark, tables).collect()}
    assert len(got) == 60
    for age in range(60):
        row = got[as_of - dt.timedelta(days=age)]
        complete = 1.0
        for k in range(age + 1, 61):
            complete *= 1 - share[k]
        assert row["n_registered"] == sum(day == row["day"] for day, _ in delays)
        assert row["completeness"] == pytest.approx(complete)
        assert row["n_expected"] == pytest.approx(row["n_registered"] / complete)
