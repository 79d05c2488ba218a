"""Suggested corrections and linked notifications against plain Python over the same rows."""

import datetime as dt
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from vigistar import model
from vigistar.plans.corrections import misread_dates, misspelt_municipalities, shortened, similar_names
from vigistar.plans.cleanse import cleansed_feed
from vigistar.plans.cross_tables import outcome_matrix
from vigistar.plans.linkage import COMPARED, fit_mixture, probable_repeats_of, probable_repeat_notifications
from vigistar.plans.surveillance import flat_notifications


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(data_dir, request):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def feed(spark, tables):
    columns = ["row_no", "IdadeNaDataNotificacao", "Municipio", "Sexo", *COMPARED, *[c for _, c, _ in model.DATE_ROLES]]
    rows = cleansed_feed(spark, tables).select(columns)
    return rows, rows.collect()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def nearest(names, listed):
    found = set()
    for name in names:
        best = min((edits(name, s) for s in listed), default=99)
        found |= {(name, s, best) for s in listed if edits(name, s) == best <= 2}
    return found


def test_misspelt_municipalities(spark, tables, feed):
    listed = {r[0] for r in spark.read.parquet(f"{tables}/regionais.parquet").select("municipio").collect()}
    counts = Counter(r.Municipio for r in feed[1])
    names = set(counts) - listed - {model.UNKNOWN}
    got = {tuple(r) for r in misspelt_municipalities(spark, tables).collect()}
    assert got == {(*found, counts[found[0]]) for found in nearest(names, listed)}
    assert "VITÓRIA" not in names or ("VITÓRIA", "VITORIA", 1, counts["VITÓRIA"]) in got


def test_similar_names_of_odd_texts(spark):
    names = ["", "A", "AB", "ABCD", "SERRA ", "SRERA", "ÇÃO", "CAO", "x" * 3000, "SERA", "SERRAS E", "🙂ERRA"]
    listed = ["SERRA", "CAO", "SERRAS", "B"]
    rows = similar_names(spark.createDataFrame([(n,) for n in names], "name string"),
                         spark.createDataFrame([(n,) for n in listed], "suggestion string"), "name")
    assert {tuple(r) for r in rows.collect()} == nearest(names, listed)
    assert similar_names(rows.select("name"), rows.select("suggestion").limit(0), "name").count() == 0
    rests = spark.range(1).select(shortened(F.lit("abc"))).first()[0]
    assert sorted(rests) == ["a", "ab", "abc", "ac", "b", "bc", "c"]


def _date(year, month, day):
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def test_misread_dates(spark, tables, feed):
    expected = set()
    for _, column, _ in model.DATE_ROLES:
        found = [(r.row_no, r[column], *map(int, r[column].split("/"))) for r in feed[1]
                 if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", r[column])]
        both = [(n, text, _date(y, a, b), _date(y, b, a)) for n, text, a, b, y in found if 1678 <= y <= 2261]
        if sum(m is None and d is not None for *_, m, d in both) > sum(d is None and m is not None for *_, m, d in both):
            expected |= {(n, column, text, m, d) for n, text, m, d in both if m and d and m != d}
    assert {tuple(r) for r in misread_dates(spark, tables).collect()} == expected


def test_outcome_matrix(spark, tables):
    expected = defaultdict(Counter)
    names = {"CURA": 0, "ÓBITO PELO COVID-19": 1, "ÓBITO POR OUTRAS CAUSAS": 2, "IGNORADO": 3, "EM ACOMPANHAMENTO": 4,
             "NÃO INFORMADO": 5}
    for r in flat_notifications(spark, tables).select("regional_saude", "municipio", "evolucao").collect():
        for key in (("municipio", r[0], r[1]), ("regional", r[0], None), ("total", None, None)):
            expected[key][names.get(r.evolucao, 6)] += 1
    got = {tuple(r)[:3]: tuple(r)[3:] for r in outcome_matrix(spark, tables).collect()}
    assert got == {k: (*[c[i] for i in range(7)], c.total()) for k, c in expected.items()}


def _people(rows):
    for r in rows:
        age = re.fullmatch(r"(\d{1,3}) ANOS, (\d{1,3}) MESES, (\d{1,3}) DIAS", r.IdadeNaDataNotificacao)
        if age and model.UNKNOWN not in (r.Municipio, r.Sexo) and r.day:
            y, m, d = map(int, age.groups())
            yield r, r.day - dt.timedelta(days=int(365.25 * y + 30.4375 * m + d))


def test_linked_notifications(spark, tables, feed):
    from vigistar.functions.dates import parse_date
    groups, counts, pairs = defaultdict(list), Counter(), {}
    for r, born in _people(feed[0].withColumn("day", parse_date(F.col("DataNotificacao"))).collect()):
        groups[r.Municipio, r.Sexo].append((r, born))
    for group in groups.values():
        for (a, born_a), (b, born_b) in combinations(group, 2):
            if abs((born_a - born_b).days) <= 2 and abs((a.day - b.day).days) <= 60:
                agrees = tuple(int(a[c] == b[c]) for c in COMPARED)
                counts[agrees] += 1
                pairs[min(a.row_no, b.row_no), max(a.row_no, b.row_no)] = agrees
    mixture = fit_mixture(counts)
    expected = {p: mixture.probability(a) for p, a in pairs.items() if mixture.probability(a) >= 0.5}
    got = {(r.row_a, r.row_b): r.probability for r in probable_repeat_notifications(spark, tables).collect()}
    assert got and got == pytest.approx(expected)


def test_planted_repeats_are_found(spark):
    """Made-up people: fifty are notified again after a month, with one attribute changed for some."""
    rows = []
    for k in range(400):
        attributes = [f"B{k % 37}", f"R{k % 3}", f"E{k % 7}", f"G{k % 2}", f"P{k % 5}"]
        rows.append((k, "2021-03-01", f"{20 + k % 40} ANOS, 2 MESES, {k % 3} DIAS", "SERRA", "F", *attributes))
        if k < 50:
            if k % 5 == 0:
                attributes[2] = "E?"
            rows.append((1000 + k, "2021-03-31", f"{20 + k % 40} ANOS, 3 MESES, {k % 3} DIAS", "SERRA", "F", *attributes))
    columns = ["DataNotificacao", "IdadeNaDataNotificacao", "Municipio", "Sexo", *COMPARED]
    people = spark.createDataFrame(rows, "row_no long, " + ", ".join(f"{c} string" for c in columns))
    found = {(r.row_a, r.row_b) for r in probable_repeats_of(people).collect()}
    assert sum((k, 1000 + k) in found for k in range(50)) >= 45
    assert probable_repeats_of(people.limit(0)).count() == 0 and probable_repeats_of(people.limit(1)).count() == 0


def test_a_class_without_weight_keeps_its_probabilities():
    mixture = fit_mixture({(1, 1): 10}, rounds=2000)
    assert mixture.same == [1.0, 1.0] and 0 <= mixture.share <= 1
