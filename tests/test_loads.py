import datetime as dt
import os
import tempfile
import threading

from pyspark.sql import functions as F

from vigistar import model
from vigistar.plans.cleanse import cleanse_feed
from vigistar.plans.load import  load_warehouse
from vigistar.plans.warehouse import load_warehouse_job
from vigistar.sources.feed import read_feed, read_feed_csv

SCHEMA = "row_no long, " + ", ".join(f"`{c}` string" for c in model.FEED_COLUMNS)


def _rows(n, start=1):
    towns = ["SERRA", "ANCHIETA", " anchieta", "VIANA", None]
    days = ["2020-12-31", "2021-01-01", "2021-02-30", None, "03/04/2021"]
    out = []
    for i in range(start, start + n):
        values = {"Municipio": towns[i % 5], "Bairro": f"B{i % 3}", "DataNotificacao": days[i % 5],
                  "Classificacao": "Confirmados" if i % 2 else "Descartados", "Sexo": "MF"[i % 2]}
        out.append((i, *[values.get(c) for c in model.FEED_COLUMNS]))
    return out


def _rules(spark):
    return spark.createDataFrame([
        ("SERRA", "METROPOLITANA", dt.date(2020, 1, 1), None),
        ("ANCHIETA", "SUL", dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
        ("ANCHIETA", "METROPOLITANA", dt.date(2021, 1, 1), None),
    ], model.REGION_RULE_SCHEMA)


def _content(spark, snap, table, cols):
    return sorted(tuple(r) for r in snap.read(spark, table).select(*cols).collect())


def test_latin1_csv_round_trip(spark):
    rows = _rows(9)
    rows[0] = (1, *["Vitória; \"centro\"" if c == "Bairro" else ("  " if c == "Sexo" else None)
                    for c in model.FEED_COLUMNS])
    df = spark.createDataFrame(rows, SCHEMA)
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "feed")
    df.drop("row_no").coalesce(1).write.option("header", True).option("sep", ";") \
        .option("encoding", "ISO-8859-1").option("quote", '"').option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    back = read_feed_csv(spark, path)
    assert back.orderBy("row_no").collect() == df.orderBy("row_no").collect()


def test_parquet_rows_are_numbered_in_file_order(spark, data_dir):
    feed = read_feed(spark, str(data_dir / "sf0.001" / "notificacoes.parquet"))
    ids = [r[0] for r in feed.select("row_no").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    first = feed.filter(F.col("row_no") == 1).first()
    raw_first = spark.read.parquet(str(data_dir / "sf0.001" / "notificacoes.parquet")).first()
    assert all(first[c] == raw_first[c] for c in model.FEED_COLUMNS)


def test_created_warehouse_is_empty_then_loads(spark):
    from vigistar.plans.load import create_warehouse

    root = tempfile.mkdtemp()
    snap = create_warehouse(spark, root)
    assert snap.read(spark, model.FACT_TABLE).count() == 0
    assert all(snap.read(spark, d.table).count() == 1 for d in model.PROFILE_DIMENSIONS)
    assert snap.read(spark, model.DIM_DATE_TABLE).count() == 2558
    assert create_warehouse(spark, root).load_id == snap.load_id
    feed = spark.createDataFrame(_rows(10), SCHEMA)
    result = load_warehouse(spark, root, cleanse_feed(feed), _rules(spark))
    assert result.published and result.snapshot.read(spark, model.FACT_TABLE).count() == 10
    keys = [r[0] for r in result.snapshot.read(spark, model.PATIENT.table).select(model.PATIENT.key).collect()]
    assert min(keys) == -1 and sorted(keys)[1] == 0


def test_rows_of_several_files_are_numbered_in_file_order(spark):
    feed = spark.createDataFrame(_rows(250), SCHEMA)
    folder = os.path.join(tempfile.mkdtemp(), "feed")
    feed.repartitionByRange(3, "row_no").sortWithinPartitions("row_no").write.parquet(folder)
    # Each file holds a consecutive range of the original order.
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 3
    numbered = read_feed(spark, folder, columns=("Municipio", "Bairro", "DataNotificacao"))
    got = sorted((r["row_no"], r["Municipio"], r["Bairro"], r["DataNotificacao"]) for r in numbered.collect())
    expected = sorted((r[0], r["Municipio"], r["Bairro"], r["DataNotificacao"])
                      for r in feed.select("row_no", "Municipio", "Bairro", "DataNotificacao").collect())
    assert got == expected


def test_csv_rows_keep_file_order_across_many_splits(spark):
    rows = _rows(400)
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(tempfile.mkdtemp(), "feed")
    df.orderBy("row_no").drop("row_no").coalesce(1).write.option("header", True).option("sep", ";") \
        .option("encoding", "ISO-8859-1").option("quote", '"').option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        back = read_feed_csv(spark, path, columns=("Municipio", "Bairro", "DataNotificacao"))
        assert back.rdd.getNumPartitions() > 1
        got = [tuple(r) for r in back.orderBy("row_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = [(r["row_no"], r["Municipio"], r["Bairro"], r["DataNotificacao"])
                for r in df.orderBy("row_no").collect()]
    assert got == expected
