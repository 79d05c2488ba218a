"""Notifications that probably concern the same person.

Two notifications can only be linked if municipality and sex agree, the birth dates that follow from their ages are
close, and so are their notification days.  How much an agreement in other attributes says is
learned from all such pairs: they are a mixture of pairs of one person and pairs of two, and expectation
maximisation finds the share of each and how often each agrees in every attribute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar import model
from vigistar.functions.dates import parse_date
from vigistar.plans.cleanse import cleanse_feed, feed_path
from vigistar.session import scratch
from vigistar.sources import store
from vigistar.sources.feed import read_feed

#: Attributes whose agreement is weighed.
COMPARED = ("Bairro", "RacaCor", "Escolaridade", "Gestante", "ProfissionalSaude")
#: Days that may lie between two birth dates, and between two notifications.
BIRTH_DAYS, NOTIFIED_DAYS = 2, 60
FULL_AGE = r"^(\d{1,3}) ANOS, (\d{1,3}) MESES, (\d{1,3}) DIAS$"
ROUNDS = 100


@dataclass
class Mixture:
    """Share of pairs of one person, and how often the attributes of either kind of pair agree."""

    share: float
    same: list[float]
    different: list[float]

    def probability(self, agrees: Sequence[int]) -> float:
        """That a pair with these agreements is of one person."""
        same = self.share * prod(p if a else 1 - p for p, a in zip(self.same, agrees))
        different = (1 - self.share) * prod(p if a else 1 - p for p, a in zip(self.different, agrees))
        return same / (same + different) if same else 0.0


def fit_mixture(pairs: Mapping[tuple[int, ...], int], rounds: int = ROUNDS) -> Mixture:
    """Learn from the number of pairs for each combination of agreements; there are 32 at most for five attributes."""
    n_attributes = len(next(iter(pairs), COMPARED))
    found = Mixture(0.1, [0.9] * n_attributes, [0.3] * n_attributes)
    total = sum(pairs.values())
    for _ in range(rounds if total else 0):
        same = {a: n * found.probability(a) for a, n in pairs.items()}
        different = {a: n - same[a] for a, n in pairs.items()}

        def agreement(weights: dict, before: list[float]) -> list[float]:
            weight = sum(weights.values())
            return [sum(w for a, w in weights.items() if a[k]) / weight for k in range(n_attributes)] if weight else before

        found = Mixture(sum(same.values()) / total, agreement(same, found.same), agreement(different, found.different))
    return found


def comparable_pairs(cleansed: DataFrame) -> DataFrame:
    """row_a < row_b, and an array of 0 and 1 that says in which attributes the two agree.

    Rows meet only in cells of municipality, sex, a few days of birth and two months of notification, so a large
    municipality is spread over many tasks.
    """
    years, months, days = (F.regexp_extract("IdadeNaDataNotificacao", FULL_AGE, k).try_cast("int") for k in (1, 2, 3))
    known = (F.col("Municipio") != model.UNKNOWN) & (F.col("Sexo") != model.UNKNOWN)
    people = (cleansed.filter(known & F.col("IdadeNaDataNotificacao").rlike(FULL_AGE))
              .select("row_no", "Municipio", "Sexo", *COMPARED, F.unix_date(parse_date(F.col("DataNotificacao"))).alias("day"),
                      F.floor(years * 365.25 + months * 30.4375 + days).cast("int").alias("age"))
              .filter("day is not null").withColumn("born", F.col("day") - F.col("age")))
    born_cell = F.floor(F.col("born") / (BIRTH_DAYS + 1))
    day_cell = F.floor(F.col("day") / (NOTIFIED_DAYS + 1))
    place = ["Municipio", "Sexo"]
    older = people.select("*", born_cell.alias("born_cell"), day_cell.alias("day_cell"))
    # The other one was born in the same cell or the next, and notified at most one cell apart.
    younger = (people.select("*", F.explode(F.array(born_cell, born_cell - 1)).alias("born_cell"), day_cell.alias("own_cell"))
               .select("*", F.explode(F.array(*[F.col("own_cell") + k for k in (-1, 0, 1)])).alias("day_cell")))
    a, b = older.alias("a"), younger.alias("b")
    apart = F.col("b.born") - F.col("a.born")
    near = (apart.between(0, BIRTH_DAYS) & (F.abs(F.col("b.day") - F.col("a.day")) <= NOTIFIED_DAYS)
            & ((apart > 0) | (F.col("a.row_no") < F.col("b.row_no"))))
    cells = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (*place, "born_cell", "day_cell")]
    agrees = F.array(*[(F.col(f"a.{c}") == F.col(f"b.{c}")).cast("int") for c in COMPARED])
    return a.join(b, [*cells, near]).select(F.least("a.row_no", "b.row_no").alias("row_a"),
                                            F.greatest("a.row_no", "b.row_no").alias("row_b"), agrees.alias("agrees"))


def probable_repeats_of(cleansed: DataFrame, at_least: float = 0.5) -> DataFrame:
    """Pairs of rows that are of the same person with at least the given probability."""
    spark = cleansed.sparkSession
    path = scratch(spark, "comparable-pairs")
    store.write_table(comparable_pairs(cleansed), path)
    pairs = spark.read.parquet(path)
    counts = {tuple(r["agrees"]): r["count"] for r in pairs.groupBy("agrees").count().collect()}
    mixture = fit_mixture(counts)
    likely = {a: p for a in counts if (p := mixture.probability(a)) >= at_least}
    probability = F.lit(None).cast("double")
    for agrees, p in likely.items():
        probability = F.when(F.col("agrees") == F.array(*map(F.lit, agrees)), p).otherwise(probability)
    return pairs.select("row_a", "row_b", probability.alias("probability")).filter("probability is not null")


def probable_repeat_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of notifications in the feed that probably concern the same person."""
    columns = ["DataNotificacao", "IdadeNaDataNotificacao", "Municipio", "Sexo", *COMPARED]
    return probable_repeats_of(cleanse_feed(read_feed(spark, feed_path(tables_dir), columns)))
