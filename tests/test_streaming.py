import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from vigistar import model
from vigistar.plans.cleanse import cleanse_feed
from vigistar.plans.load import load_warehouse
from vigistar.sources import store
from vigistar.streaming.deliveries import (committed_results, daily_counts_with_watermark,
                                           monthly_counts_of,
                                           new_location_members_of, run_indicator_stream,
                                           run_load_stream, running_kpis_of)

HEADER = ";".join(model.FEED_COLUMNS)


def _line(**values):
    return ";".join(values.get(c, "") for c in model.FEED_COLUMNS)


_ARRIVALS = iter(range(1_700_000_000, 1_800_000_000, 60))


def _land(spark, folder, name, lines):
    """Write one made-up delivery file's lines as a landed Parquet file.

    Each landed file gets a later modification time, the order in which a
    file stream picks files up.
    """
    rows = [(name, i, t.encode("latin-1")) for i, t in enumerate(lines, start=1)]
    tmp = os.path.join(tempfile.mkdtemp(), "lines")
    spark.createDataFrame(rows, model.DELIVERY_LINE_SCHEMA).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = os.path.join(folder, f"entregas_{name}.parquet")
    os.rename(os.path.join(tmp, part), target)
    t = next(_ARRIVALS)
    os.utime(target, (t, t))


def _rules(spark):
    return spark.createDataFrame([("SERRA", "METROPOLITANA", dt.date(2020, 1, 1), None)],
                                 model.REGION_RULE_SCHEMA)


def _empty_location(spark):
    return spark.createDataFrame([], model.LOCATION_SCHEMA)


def test_indicators_survive_restarts_without_doubling(spark):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(spark, landing, "f1", [HEADER,
                                 _line(DataNotificacao="2023-04-01", Classificacao="Confirmados", Municipio="SERRA"),
                                 _line(DataNotificacao="2023-04-02", Evolucao="Cura", Municipio="Serra "),
                                 "cut;short"])
    run_indicator_stream(spark, landing, out, _rules(spark))
    run_indicator_stream(spark, landing, out, _rules(spark))
    kpis = running_kpis_of(spark, out).first()
    assert (kpis["total"], kpis["confirmed"], kpis["recovered"]) == (2, 1, 1)
    _land(spark, landing, "f2", [HEADER,
                                 _line(DataNotificacao="2020-05-01", Evolucao="Óbito pelo COVID-19",
                                       Classificacao="CONFIRMADOS"),
                                 _line(DataNotificacao="sem data")])
    run_indicator_stream(spark, landing, out, _rules(spark))
    kpis = running_kpis_of(spark, out).first()
    assert tuple(kpis) == (4, 2, 1, 1, 50.0)
    months = {r["month"]: r["n"] for r in monthly_counts_of(spark, out).collect()}
    assert months == {"2023-04": 2, "2020-05": 1}
    members = {(r["municipio"], r["bairro"], r["regional_saude"]): r["n_records"]
               for r in new_location_members_of(spark, out, _empty_location(spark)).collect()}
    assert members[("SERRA", model.UNKNOWN, "METROPOLITANA")] == 2


def test_watermark_drops_records_that_arrive_too_late(spark):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(spark, landing, "a", [HEADER] + [_line(DataNotificacao="2023-05-01")] * 3)
    _land(spark, landing, "b", [HEADER] + [_line(DataNotificacao="2023-07-01")] * 2)
    _land(spark, landing, "c", [HEADER, _line(DataNotificacao="2023-08-15")])
    _land(spark, landing, "d", [HEADER, _line(DataNotificacao="2023-05-01"), "bad;line"])
    counts = daily_counts_with_watermark(spark, landing, out, "10 days", files_per_trigger=1)
    # One file per micro-batch: the May record of the last file is behind the
    # watermark set by July and August, so it is dropped; August is still open.
    assert {r["day"]: r["n"] for r in counts.collect()} == {
        dt.date(2023, 5, 1): 3, dt.date(2023, 7, 1): 2, dt.date(2023, 8, 15): 1}


def test_mistyped_year_and_other_column_order_change_no_other_day(spark):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(spark, landing, "a", [HEADER, _line(DataNotificacao="2203-05-01"), _line(DataNotificacao="2023-05-01")])
    turned = model.FEED_COLUMNS[::-1]
    _land(spark, landing, "b", [";".join(turned), ";".join(
        "2023-05-02" if c == "DataNotificacao" else "" for c in turned)])
    counts = daily_counts_with_watermark(spark, landing, out, "10 days", files_per_trigger=1)
    assert {r["day"]: r["n"] for r in counts.collect()} == {dt.date(2023, 5, 1): 1, dt.date(2023, 5, 2): 1}


def test_stream_load_appends_each_file_once(spark):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    root = f"{out}/warehouse"
    main = spark.createDataFrame(
        [(1, *[{"Municipio": "SERRA", "Classificacao": "Confirmados"}.get(c) for c in model.FEED_COLUMNS])],
        "row_no long, " + ", ".join(f"`{c}` string" for c in model.FEED_COLUMNS))
    assert load_warehouse(spark, root, cleanse_feed(main), _rules(spark)).published
    _land(spark, landing, "f1", [HEADER, _line(Municipio="SERRA", Bairro="NOVO"), "", "x;y"])
    run_load_stream(spark, landing, root, out, _rules(spark))
    _land(spark, landing, "f2", [HEADER, _line(Municipio="VIANA"), _line(Municipio="VIANA")])
    run_load_stream(spark, landing, root, out, _rules(spark))
    run_load_stream(spark, landing, root, out, _rules(spark))
    parts = committed_results(spark, out, "files", "arquivo string")
    files = {r["arquivo"]: tuple(r)[1:] for r in parts.collect()}
    assert files == {"f1": (4, 1, 1, 1), "f2": (3, 2, 0, 2)}
    fact = store.current(spark, root).read(spark, model.FACT_TABLE)
    assert sorted(r[0] for r in fact.select("id_notificacao").collect()) == [1, 2, 3, 4]
    loc = store.current(spark, root).read(spark, model.LOCATION.table)
    assert loc.filter(F.col("bairro") == "NOVO").count() == 1


def test_uncommitted_or_repeated_attempts_are_not_double_counted(spark):
    from vigistar.streaming.deliveries import BatchOutputs

    out = tempfile.mkdtemp()
    first = BatchOutputs(out, 0)
    first.write(spark.createDataFrame([("2023-04", 5)], "month string, n bigint"), "monthly")
    # The first attempt stopped before committing; the replay writes and commits again.
    replay = BatchOutputs(out, 0)
    replay.write(spark.createDataFrame([("2023-04", 5)], "month string, n bigint"), "monthly")
    replay.commit(spark)
    other = BatchOutputs(out, 1)
    other.write(spark.createDataFrame([("2023-05", 2)], "month string, n bigint"), "monthly")
    other.commit(spark)
    got = {r["month"]: r["n"] for r in monthly_counts_of(spark, out).collect()}
    assert got == {"2023-04": 5, "2023-05": 2}


def _rewrite(spark, folder, names, target):
    """Put the lines of some landed files into one new file, as compacting a table does."""
    files = [os.path.join(folder, f"entregas_{n}.parquet") for n in names]
    rows = spark.read.parquet(*files).collect()
    tmp = os.path.join(tempfile.mkdtemp(), "lines")
    spark.createDataFrame(rows, model.DELIVERY_LINE_SCHEMA).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    for file in files:
        os.rename(file, os.path.join(tempfile.mkdtemp(), "old.parquet"))
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"entregas_{target}.parquet"))


def test_rewritten_files_are_not_counted_again(spark):
    landing, out, load_out, root = (tempfile.mkdtemp() for _ in range(4))
    record = _line(DataNotificacao="2023-04-01", Classificacao="Confirmados", Municipio="SERRA")
    _land(spark, landing, "f1", [HEADER, *[record] * 9])
    _land(spark, landing, "f2", [HEADER, record, record])
    feed = cleanse_feed(spark.createDataFrame([(1, *[None] * len(model.FEED_COLUMNS))], "row_no long, " + ", ".join(
        f"{c} string" for c in model.FEED_COLUMNS)))
    load_warehouse(spark, root, feed, _rules(spark))

    def counts():
        run_indicator_stream(spark, landing, out, _rules(spark))
        run_load_stream(spark, landing, root, load_out, _rules(spark))
        return running_kpis_of(spark, out).first()["total"], store.current(spark, root).read(spark, model.FACT_TABLE).count()

    assert counts() == (11, 12)
    _rewrite(spark, landing, ["f1", "f2"], "both")
    assert counts() == (11, 12)
    _land(spark, landing, "f3", [HEADER, record])
    _rewrite(spark, landing, ["both", "f3"], "all")
    assert counts() == (12, 13)
