"""Phases of steady growth or decline in weekly case counts."""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigistar.functions.dates import in_calendar
from vigistar.plans.analytics import key_to_day
from vigistar.plans.report_sources import StarSource
from vigistar.plans.reports import star_source

# Functions for the executors travel with their code, so the package needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Weeks of the shortest phase.
SHORTEST = 4
#: By how much one more phase must lower the sum of squared deviations.
PENALTY = 2.0


def line_fits(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared deviations from the least-squares line, and its slope, for y[i:j] at [i, j]."""
    x = np.arange(len(y), dtype=float)
    sums = [np.r_[0.0, np.cumsum(v)] for v in (np.ones(len(y)), x, y, x * x, x * y, y * y)]
    n, sx, sy, sxx, sxy, syy = (s[None, :] - s[:, None] for s in sums)
    count = np.maximum(n, 1)
    xx, xy, yy = sxx - sx * sx / count, sxy - sx * sy / count, syy - sy * sy / count
    slope = np.where(n > 1, xy / np.where(n > 1, xx, 1), 0.0)
    return np.maximum(yy - slope * xy, 0.0), slope


def divide(deviations: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[tuple[int, int]]:
    """The division into phases with the smallest sum of deviations and penalties, as starts and ends."""
    n = len(deviations) - 1
    if n < shortest:
        return [(0, n)]
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    for end in range(shortest, n + 1):
        totals = best[:end - shortest + 1] + deviations[:end - shortest + 1, end] + penalty
        start[end] = int(totals.argmin())
        best[end] = totals[start[end]]
    phases, end = [], n
    while end:
        phases.append((int(start[end]), end))
        end = int(start[end])
    return phases[::-1]


def _phases(weeks: pd.DataFrame) -> pd.DataFrame:
    """Phases of one region; its rows are weeks with cases, and also hold the first and last week of all regions."""
    first, last = weeks["first"].iloc[0], weeks["last"].iloc[0]
    n = np.zeros((last - first).days // 7 + 1, np.int64)
    n[[(week - first).days // 7 for week in weeks["week"]]] = weeks["n"]
    deviations, slopes = line_fits(np.log1p(n))
    return pd.DataFrame([(weeks["regional_saude"].iloc[0], first + dt.timedelta(weeks=a), first + dt.timedelta(days=7 * b - 1),
                          int(n[a:b].sum()), float(slopes[a, b])) for a, b in divide(deviations)],
                        columns=["regional_saude", "phase_start", "phase_end", "confirmed", "weekly_growth"])


def epidemic_phases_of(src: StarSource) -> DataFrame:
    """Each health region's weeks, divided into phases with their own growth rate.

    A phase is a straight line through the logarithms of the weekly confirmed cases.  A task gets
    one region's weekly counts, of which the calendar has a few hundred at most.
    """
    rows = src.frame(["regional_saude"], fact_columns=["fk_tempo_notificacao", "qtd_confirmados"])
    day = F.col("fk_tempo_notificacao")
    weeks = (rows.filter((F.col("qtd_confirmados") == 1) & in_calendar(day))
             .groupBy("regional_saude", F.trunc(key_to_day(day), "week").alias("week")).agg(F.count(F.lit(1)).alias("n")))
    everything = Window.partitionBy()
    return (weeks.select("*", F.min("week").over(everything).alias("first"), F.max("week").over(everything).alias("last"))
            .groupBy("regional_saude").applyInPandas(
                _phases, "regional_saude string, phase_start date, phase_end date, confirmed long, weekly_growth double"))


def epidemic_phases_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phases of growth and decline in each health region of the published warehouse."""
    return epidemic_phases_of(star_source(spark, tables_dir))
