import datetime as dt

from pyspark.sql import functions as F

from vigistar import model
from vigistar.functions.ages import age_years
from vigistar.functions.dates import text_date_key
from vigistar.functions.numbers import band_order, percentage
from vigistar.functions.text import cleanse, cleanse_value, fill_missing_value

U = model.UNKNOWN


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_cleansing_cases(spark):
    values = [None, "  ", "NA", "Não Informado", " serra ", " NA ", "Vitória", "-", "\tCura\xa0",
              "　x ", "#N/A", "nan", "NAN"]
    expected = [U, U, U, U, "SERRA", "NA", "VITÓRIA", "-", "CURA", "X", U, U, "NAN"]
    assert _one(spark, values, cleanse_value) == expected
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in cleanse(df).collect()] == expected


def test_cleansing_is_idempotent_except_for_padded_tokens(spark):
    values = [None, " a ", "NA", "Não Informado", "x|y", "é\t", "  N/A", " null "]
    once = spark.createDataFrame([(v,) for v in values], "v string").select(cleanse_value(F.col("v")).alias("v"))
    twice = once.select(cleanse_value(F.col("v")).alias("v"))
    first, second = [r[0] for r in once.collect()], [r[0] for r in twice.collect()]
    assert first[:6] == second[:6]
    # Tokens match before trimming, so a padded token survives one pass as
    # text that a second pass reads as missing.
    assert first[6:] == ["N/A", "NULL"] and second[6:] == [U, U]


def test_raw_filling_keeps_text(spark):
    values = [None, "", "NULL", " NA ", "Serra ", "não informado"]
    assert _one(spark, values, fill_missing_value) == [
        model.RAW_UNKNOWN, model.RAW_UNKNOWN, model.RAW_UNKNOWN, " NA ", "Serra ", "não informado"]


def test_date_keys(spark):
    values = ["2021-03-04", "2021-3-4", "2021-03-04 10:30:00", "2021-03-04T10:30:00", "03/04/2021",
              "25/03/2021", "2021/3/4", "20210304", "2019-12-31", "2021-02-30", "0202-01-01",
              "SEM DATA", U, "00/00/0000", "2021-03-04 10:30"]
    assert _one(spark, values, text_date_key) == [
        20210304, 20210304, 20210304, 20210304, 20210304, 20210325, 20210304, 20210304, 20191231,
        -1, -1, -1, -1, -1, -1]


def test_age_years(spark):
    values = ["34 anos, 2 meses, 5 dias", "1ano", "0 anos, 3 meses", "7 meses", "12 dias", "1.5 anos",
              "45", "1 mês", "ano, 3 meses", U, "101 ANOS"]
    assert _one(spark, values, age_years) == [34, 1, 0, 0, 0, 5, -1, -1, 0, -1, 101]


def test_band_order(spark):
    assert _one(spark, ["5 a 9 anos", "10 a 19 anos", "90 anos ou mais", U], band_order) == [5, 10, 90, 999]


def test_percentage(spark):
    df = spark.createDataFrame([(3, 5), (2, 1), (1, 0), (0, 0)], "n int, d int")
    got = [r[0] for r in df.select(percentage(F.col("n"), F.col("d"))).collect()]
    assert got == [60.0, 200.0, 0.0, 0.0]


def test_calendar(spark):
    from vigistar.plans.dimensions import build_dim_date

    cal = build_dim_date(spark)
    assert cal.count() == 2557 + 1
    first = cal.filter(F.col("data") == F.lit(dt.date(2020, 1, 5))).first()
    assert tuple(first) == (20200105, dt.date(2020, 1, 5), 2020, 1, "JANUARY", 5, 0, "SUNDAY", 1, 1, "2020-01")
    july = cal.filter(F.col("sk_tempo") == 20210701).first()
    assert (july["trimestre"], july["semestre"]) == (3, 2)
    assert cal.filter(F.col("sk_tempo") == -1).count() == 1
