import datetime as dt

from pyspark.sql import functions as F

from vigistar import model
from vigistar.operators.ids import assign_positional_ids, assign_surrogate_keys
from vigistar.operators.regions import assign_region
from vigistar.plans.dimensions import build_dim_location


def _rules(spark):
    return spark.createDataFrame([
        ("SERRA", "METROPOLITANA", dt.date(2020, 1, 1), None),
        ("ANCHIETA", "SUL", dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
        ("ANCHIETA", "METROPOLITANA", dt.date(2021, 1, 1), None),
    ], model.REGION_RULE_SCHEMA)


def test_positional_ids_are_gap_free_in_order(spark):
    rows = [(f"f{i % 3}", i) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "arquivo string, linha long")
    for parts in (1, 7):
        got = assign_positional_ids(df.repartition(parts), "arquivo", "linha", 11, "id") \
            .orderBy("arquivo", "linha").collect()
        assert [r["id"] for r in got] == list(range(11, 311))


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    members = spark.createDataFrame([(f"m{i}", f"b{i % 7}") for i in range(500)], "a string, b string")
    keyed = [sorted(assign_surrogate_keys(members.repartition(p), ["a", "b"], 0, "k").collect())
             for p in (1, 5, 16)]
    assert keyed[0] == keyed[1] == keyed[2]
    keys = sorted(r["k"] for r in keyed[0])
    assert keys == list(range(500))


def test_dated_region_assignment(spark):
    df = spark.createDataFrame([
        ("ANCHIETA", dt.date(2020, 12, 31)), ("ANCHIETA", dt.date(2021, 1, 1)), ("ANCHIETA", None),
        ("ANCHIETA", dt.date(2019, 5, 1)), ("SERRA", None), ("VITÓRIA", dt.date(2021, 1, 1)),
    ], "Municipio string, d date")
    got = assign_region(df, _rules(spark), "Municipio", F.col("d")).select(
        "regional_saude", "data_inicio").collect()
    assert [tuple(r) for r in got] == [
        ("SUL", dt.date(2020, 1, 1)), ("METROPOLITANA", dt.date(2021, 1, 1)),
        ("METROPOLITANA", dt.date(2021, 1, 1)), ("SUL", dt.date(2020, 1, 1)),
        ("METROPOLITANA", dt.date(2020, 1, 1)), (model.OTHER_REGION, dt.date(2020, 1, 1))]


def _tagged(spark, rows):
    return spark.createDataFrame(rows, "Municipio string, Bairro string, regional_saude string, data_inicio date")


SOUTH = ("ANCHIETA", "CENTRO", "SUL", dt.date(2020, 1, 1))
METRO = ("ANCHIETA", "CENTRO", "METROPOLITANA", dt.date(2021, 1, 1))
SOUTH_AGAIN = ("ANCHIETA", "CENTRO", "SUL", dt.date(2022, 1, 1))


def _history(spark, batches):
    dim = None
    for b in batches:
        dim, _ = build_dim_location(b, dim)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    keys = [r["sk_localidade"] for r in dim.collect()]
    assert len(keys) == len(set(keys))
    rows = dim.filter(F.col("sk_localidade") != -1).orderBy("versao").select(
        "regional_saude", "data_inicio", "data_fim", "versao", "flg_atual").collect()
    return [tuple(r) for r in rows]


def test_location_history_is_the_same_in_every_arrival_order(spark):
    old, new = _tagged(spark, [SOUTH]), _tagged(spark, [METRO])
    expected = [("SUL", dt.date(2020, 1, 1), dt.date(2020, 12, 31), 1, False),
                ("METROPOLITANA", dt.date(2021, 1, 1), dt.date(9999, 12, 31), 2, True)]
    for batches in ([old, new], [new, old], [old.unionByName(new)]):
        assert _history(spark, batches) == expected


def test_return_to_an_earlier_region_makes_it_current_again(spark):
    first, metro, again = (_tagged(spark, [r]) for r in (SOUTH, METRO, SOUTH_AGAIN))
    expected = [("METROPOLITANA", dt.date(2020, 1, 1), dt.date(2021, 12, 31), 1, False),
                ("SUL", dt.date(2022, 1, 1), dt.date(9999, 12, 31), 2, True)]
    for batches in ([metro, again], [first, metro, again], [again, metro, first]):
        assert _history(spark, batches) == expected


def test_stored_location_keys_survive_a_late_older_region(spark):
    first, _ = build_dim_location(_tagged(spark, [METRO]), None)
    first = spark.createDataFrame(first.collect(), first.schema)
    key = first.filter(F.col("regional_saude") == "METROPOLITANA").first()["sk_localidade"]
    second, added = build_dim_location(_tagged(spark, [SOUTH]), first)
    row = second.filter(F.col("regional_saude") == "METROPOLITANA").first()
    assert row["sk_localidade"] == key and row["versao"] == 2 and row["data_inicio"] == dt.date(2021, 1, 1)
    assert added.count() == 1


def test_crosstab_and_cohort(spark):
    from vigistar.operators.aggregates import crosstab_wide, exclude_unknown, filter_cohort

    df = spark.createDataFrame([("A", "M"), ("A", "F"), ("B", "M"), ("B", "M"), ("U", "m")], "r string, s string")
    wide = {r["r"]: (r["F"], r["M"]) for r in crosstab_wide(df, "r", "s", ["F", "M"]).collect()}
    assert wide == {"A": (1, 1), "B": (0, 2), "U": (0, 0)}
    assert filter_cohort(df, {"s": ["M", "F"], "r": ["A"]}).count() == 2
    assert exclude_unknown(df, "r", "U").count() == 4


def test_pivot_unpivot_and_fill(spark):
    from vigistar.functions.text import fill_missing
    from vigistar.operators.aggregates import pivot_counts, unpivot_counts

    long = spark.createDataFrame([("a", "x", 2), ("a", "y", 3), ("b", "x", 1)], "r string, c string, n long")
    wide = {r["r"]: (r["x"], r["y"], r["z"]) for r in pivot_counts(long, "r", "c", "n", ["x", "y", "z"]).collect()}
    assert wide == {"a": (2, 3, 0), "b": (1, 0, 0)}
    one = spark.createDataFrame([(4, 5)], "p long, q long")
    assert sorted(tuple(r) for r in unpivot_counts(one, {"p": "P", "q": "Q"}, "label", "n").collect()) == [
        ("P", 4), ("Q", 5)]
    raw = spark.createDataFrame([(None, " x "), ("NA", "n/a")], "a string, b string")
    assert [tuple(r) for r in fill_missing(raw).collect()] == [
        ("Não Informado", " x "), ("Não Informado", "Não Informado")]


def test_broadcast_only_below_the_bound(spark):
    from vigistar.operators.joins import join_bounded

    left = spark.range(1000).withColumnRenamed("id", "k")
    right = spark.range(50).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = join_bounded(left, right, ["k"], "inner", max_rows=100)
        large = join_bounded(left, right, ["k"], "inner", max_rows=10)
        small_plan = small._jdf.queryExecution().executedPlan().toString()
        large_plan = large._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in small_plan
    assert "BroadcastHashJoin" not in large_plan and "SortMergeJoin" in large_plan
    assert small.count() == large.count() == 50


def test_wide_rows_are_not_broadcast(spark):
    from vigistar.operators.joins import join_bounded

    left = spark.range(1000).withColumnRenamed("id", "k")
    wide = spark.range(50).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 10_000).alias("text"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [join_bounded(left, wide, ["k"], known_rows=rows, max_bytes=size)._jdf.queryExecution()
                 .executedPlan().toString() for rows, size in ((None, 100_000), (None, 1_000_000), (50, 1_000))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert ["BroadcastHashJoin" in plan for plan in plans] == [False, True, False]


def test_neighbourhoods_are_counted_right_in_every_small_town(spark):
    from vigistar.plans.analytics import approx_distinct_neighbourhoods_of

    towns = spark.range(60_000).select(F.concat(F.lit("T"), F.col("id") % 2000).alias("Municipio"),
                                       F.concat(F.lit("B"), F.floor(F.col("id") / 2000) % 15).alias("Bairro"))
    assert {tuple(r)[1:] for r in approx_distinct_neighbourhoods_of(towns).collect()} == {(30, 15.0)}


def test_hot_member_is_collapsed_before_the_shuffle(spark):
    from vigistar.operators.members import distinct_members

    # A third of the rows share one (municipality, neighbourhood) pair.
    rows = [("SERRA", "CENTRO")] * 300 + [(f"M{i % 17}", f"B{i}") for i in range(600)]
    df = spark.createDataFrame(rows, "Municipio string, Bairro string").repartition(6)
    members = distinct_members(df, [("Municipio", "municipio"), ("Bairro", "bairro")])
    plan = members._jdf.queryExecution().executedPlan().toString()
    agg_lines = [l for l in plan.splitlines() if "HashAggregate" in l]
    assert len(agg_lines) >= 2
    assert plan.index("Exchange") > plan.index(agg_lines[0]) and plan.rindex("HashAggregate") > plan.index("Exchange")
    assert members.count() == 601


def test_members_of_a_large_dimension_are_looked_up_without_their_texts(spark):
    from vigistar.operators.members import lookup_keys

    spec = model.OUTCOME
    members = [(i, f"c{i}", "x" * i, "k", "s", f"n{i}") for i in range(50)]
    dimension = spark.createDataFrame([*members, (-1, *[model.UNKNOWN] * 4, "N/A")], spec.schema())
    rows = spark.createDataFrame([(r, f"c{r}", "x" * r, "k", "s") for r in range(60)] + [(60, "c1", None, "k", "s")],
                                 ["row", *spec.feed_columns])
    found = lookup_keys(rows, dimension, spec, 500_000, known_rows=1_000_000)
    assert {r["row"]: r[spec.fact_key] for r in found.collect()} == {r: r if r < 50 else None for r in range(61)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan
    # Members that share a hash, here because they are equal, are matched by their texts.
    doubled = dimension.unionByName(spark.createDataFrame([(99, *members[3][1:])], spec.schema()))
    again = lookup_keys(rows, doubled, spec, 500_000, known_rows=1_000_000)
    assert sorted(r[spec.fact_key] for r in again.filter("row = 3").collect()) == [3, 99]
