"""Phases of weekly counts against trying every division."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from vigistar import model
from vigistar.plans.phases import divide, epidemic_phases_by_region, line_fits
from vigistar.plans.surveillance import flat_notifications


def _deviation(y):
    line = np.polyval(np.polyfit(range(len(y)), y, 1), range(len(y))) if len(y) > 1 else y
    return float(((y - line) ** 2).sum())


def _divisions(n, shortest):
    if n == 0:
        yield []
    for last in range(shortest, n + 1):
        for rest in _divisions(n - last, shortest):
            yield [*rest, (n - last, n)]


@pytest.mark.parametrize("seed", range(12))
def test_division_is_the_best_of_all(seed):
    rng = np.random.default_rng(seed)
    y = np.cumsum(rng.normal(0, 1.5, 4 + seed)) + 3
    deviations, slopes = line_fits(y)
    found = divide(deviations, 3)
    cost = {tuple(d): sum(_deviation(y[a:b]) + 2 for a, b in d) for d in _divisions(len(y), 3)}
    assert cost[tuple(found)] == pytest.approx(min(cost.values()))
    assert slopes[0, len(y)] == pytest.approx(np.polyfit(range(len(y)), y, 1)[0])


def test_short_series_are_one_phase():
    for n in (1, 2, 3):
        assert divide(line_fits(np.arange(n) * 1.0)[0]) == [(0, n)]


def test_phases_cover_all_weeks(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    cases = Counter()
    for r in flat_notifications(spark, tables).filter("qtd_confirmados = 1").collect():
        day = r.data_notificacao
        if day and model.CALENDAR_START <= day <= model.CALENDAR_END:
            cases[r.regional_saude, day - dt.timedelta(days=day.weekday())] += 1
    weeks = [w for _, w in cases]
    rows = epidemic_phases_by_region(spark, tables).collect()
    for region in {r for r, _ in cases}:
        own = sorted((r for r in rows if r.regional_saude == region), key=lambda r: r.phase_start)
        assert own[0].phase_start == min(weeks) and own[-1].phase_end == max(weeks) + dt.timedelta(days=6)
        assert all(a.phase_end + dt.timedelta(days=1) == b.phase_start for a, b in zip(own, own[1:]))
        for r in own:
            n = [cases[region, r.phase_start + dt.timedelta(weeks=k)] for k in range(((r.phase_end - r.phase_start).days + 1) // 7)]
            assert len(n) >= 4 and r.confirmed == sum(n)
            assert r.weekly_growth == pytest.approx(np.polyfit(range(len(n)), np.log1p(n), 1)[0])
