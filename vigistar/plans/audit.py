"""Audits of the feed and the warehouse.

Profiles turn many columns into rows with ``stack`` inside the scan stage
and aggregate before any shuffle, so one pass serves every column and only
distinct (column, value) pairs cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar import model
from vigistar.functions.dates import in_calendar, text_date_key
from vigistar.functions.text import cleanse_value, natural_key
from vigistar.operators.joins import join_bounded
from vigistar.operators.members import current_version
from vigistar.operators.regions import MAX_BROADCAST_RULES
from vigistar.plans.analytics import cleansed_rows
from vigistar.plans.cleanse import feed_path, region_rules
from vigistar.plans.reports import (COMPARE_MUNICIPALITY, kpi_summary, raw_source,
                                    star_source)
from vigistar.plans.warehouse import star_snapshot
from vigistar.sources import store

DATE_COLUMNS = ("DataNotificacao", "DataCadastro", "DataDiagnostico", "DataColeta_RT_PCR",
                "DataEncerramento", "DataObito")


def _stack(columns, value_exprs) -> str:
    """SQL stack() of one (column_name, values...) row per column."""
    parts = ", ".join(f"'{c}', " + ", ".join(e.format(c=f"`{c}`") for e in value_exprs)
                      for c in columns)
    return f"stack({len(columns)}, {parts})"


def date_quality_of(cleansed: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """Per date column: missing, unparseable, outside the calendar and valid values."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        key = text_date_key(v)
        missing = v == F.lit(model.UNKNOWN)
        bad = ~missing & (key == F.lit(model.UNKNOWN_KEY))
        outside = (key != F.lit(model.UNKNOWN_KEY)) & ~in_calendar(key)
        valid = (key != F.lit(model.UNKNOWN_KEY)) & in_calendar(key)
        aggs += [F.count_if(missing).alias(f"m{i}"), F.count_if(bad).alias(f"u{i}"),
                 F.count_if(outside).alias(f"o{i}"), F.count_if(valid).alias(f"v{i}")]
    wide = cleansed.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    entries = ", ".join(f"'{c}', m{i}, u{i}, o{i}, v{i}" for i, c in enumerate(columns))
    long = wide.select("n_rows", F.expr(
        f"stack({len(columns)}, {entries}) AS (column_name, n_missing, n_unparseable, n_outside, n_valid)"))
    return long.select("column_name", "n_rows",
                       *[F.col(c).cast("long") for c in ("n_missing", "n_unparseable", "n_outside", "n_valid")])


def feed_quality_of(raw: DataFrame, columns=model.FEED_COLUMNS) -> DataFrame:
    """Per feed column: nulls, sentinel and changed values, distinct raw and cleansed values.

    Each row is expanded into one (column, raw value) pair per column and
    counted per distinct pair before the shuffle.  Cleansing depends on the
    value alone, so it runs once per distinct value, after the counting.
    """
    entries = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = raw.select(F.expr(f"stack({len(columns)}, {entries}) AS (column_name, raw)"))
    per_value = long.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("clean", cleanse_value(F.col("raw")))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("raw").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("clean") == F.lit(model.UNKNOWN), F.col("n"))), F.lit(0))
        .cast("long").alias("n_missing"),
        F.coalesce(F.sum(F.when(F.col("raw").isNotNull() & (F.col("raw") != F.col("clean")), F.col("n"))),
                   F.lit(0)).cast("long").alias("n_changed"),
        F.count("raw").cast("long").alias("n_distinct_raw"),
        F.countDistinct("clean").cast("long").alias("n_distinct_clean"),
    )


def repeated_rows_of(raw: DataFrame, columns=model.FEED_COLUMNS) -> DataFrame:
    """Exact repeated feed rows per cleansed municipality (nulls equal to nulls).

    Grouping by every column collapses copies on the map side; a row copied
    many times never gathers more than one row per partition before the shuffle.
    """
    distinct_rows = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_town = distinct_rows.groupBy(cleanse_value(F.col("Municipio")).alias("municipio")).agg(
        F.sum("_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_town.withColumn("n_extra", F.col("n_rows") - F.col("n_distinct"))


def unmapped_municipalities_of(cleansed: DataFrame, rules: DataFrame) -> DataFrame:
    """Cleansed municipality values that no region assignment covers, with row counts."""
    counts = cleansed.groupBy(F.col("Municipio").alias("municipio")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    covered = rules.select("municipio").distinct()
    return join_bounded(counts, covered, ["municipio"], "left_anti", max_rows=MAX_BROADCAST_RULES)


def natural_key_collisions_of(cleansed: DataFrame) -> DataFrame:
    """Natural-key strings that two or more distinct attribute tuples produce."""
    dims = [("localidade", model.LOCATION.feed_columns)] + [
        (d.label, d.feed_columns) for d in model.PROFILE_DIMENSIONS]
    out = None
    for label, cols in dims:
        tuples = cleansed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
        per_key = tuples.groupBy(natural_key(cols).alias("nk")).agg(
            F.count(F.lit(1)).alias("n_tuples"), F.sum("_rows").cast("long").alias("n_rows"))
        found = per_key.filter(F.col("n_tuples") >= 2).select(
            F.lit(label).alias("dimension"), "nk", "n_tuples", "n_rows")
        out = found if out is None else out.unionByName(found)
    return out


def integrity_of(spark: SparkSession, snap: store.Snapshot) -> DataFrame:
    """Unique keys, resolvable foreign keys and consistent location versions.

    One row per table: rows, key values used more than once, fact rows with a
    key absent from its dimension, and location natural keys without exactly
    one current version or whose validity ranges overlap or leave a gap.
    """
    def read(t):
        return snap.read(spark, t)

    first_key = {model.DIM_DATE_TABLE: "sk_tempo", model.LOCATION.table: "sk_localidade",
                 **{d.table: d.key for d in model.PROFILE_DIMENSIONS},
                 model.FACT_TABLE: "id_notificacao"}
    results = []
    for table, key in first_key.items():
        df = read(table)
        dup = df.groupBy(key).count().filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("d"))
        stats = df.agg(F.count(F.lit(1)).alias("n")).crossJoin(dup)
        results.append(stats.select(F.lit(table).alias("table_name"), F.col("n").alias("n_rows"),
                                    F.col("d").cast("long").alias("duplicate_keys")))
    fact = read(model.FACT_TABLE)
    joined = fact
    flags = []
    for spec in (model.LOCATION, *model.PROFILE_DIMENSIONS):
        keys = read(spec.table).select(F.col(spec.key).alias(spec.fact_key),
                                       F.lit(True).alias(f"_ok_{spec.label}"))
        joined = join_bounded(joined, keys, [spec.fact_key], "left", max_rows=1_000_000,
                              known_rows=(snap.row_counts or {}).get(spec.table))
        flags.append(F.col(f"_ok_{spec.label}").isNull())
    any_orphan = flags[0]
    for f in flags[1:]:
        any_orphan = any_orphan | f
    orphans = joined.agg(F.count_if(any_orphan).cast("long").alias("orphan_refs"))
    faults = _version_faults(read(model.LOCATION.table))
    base = results[0]
    for r in results[1:]:
        base = base.unionByName(r)
    return (base.crossJoin(orphans).crossJoin(faults)
            .select("table_name", "n_rows", "duplicate_keys",
                    F.when(F.col("table_name") == model.FACT_TABLE, F.col("orphan_refs"))
                    .otherwise(F.lit(0)).cast("long").alias("orphan_refs"),
                    F.when(F.col("table_name") == model.LOCATION.table, F.col("version_faults"))
                    .otherwise(F.lit(0)).cast("long").alias("version_faults")))


def _version_faults(location: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    w = Window.partitionBy("nk_localidade").orderBy("data_inicio", "versao")
    ordered = location.withColumn("_prev_end", F.lag("data_fim").over(w))
    bad_link = F.col("_prev_end").isNotNull() & (F.date_add("_prev_end", 1) != F.col("data_inicio"))
    links = ordered.groupBy("nk_localidade").agg(F.count_if(bad_link).alias("_bad"))
    current = current_version(location).groupBy("nk_localidade").agg(F.count(F.lit(1)).alias("_current"))
    per_key = links.join(current, "nk_localidade", "left").fillna(0, subset=["_current"])
    return per_key.agg(F.count_if((F.col("_current") != 1) | (F.col("_bad") > 0))
                       .cast("long").alias("version_faults"))


def compare_kpi_paths_of(raw_src, star_src, municipality: str = COMPARE_MUNICIPALITY) -> DataFrame:
    """Headline counts of both paths side by side, unfiltered and for one municipality."""
    metrics = ("total", "confirmed", "deaths", "recovered")
    frames = []
    for scope, m in (("all", None), (municipality, municipality)):
        r = kpi_summary(raw_src, m).select(*[F.col(x).alias(f"r_{x}") for x in metrics])
        s = kpi_summary(star_src, m).select(*[F.col(x).alias(f"s_{x}") for x in metrics])
        entries = ", ".join(f"'{x}', r_{x}, s_{x}" for x in metrics)
        frames.append(r.crossJoin(s).select(
            F.lit(scope).alias("scope"),
            F.expr(f"stack({len(metrics)}, {entries}) AS (metric, raw_n, star_n)")))
    both = frames[0].unionByName(frames[1])
    return both.select("scope", "metric", F.col("raw_n").cast("long"), F.col("star_n").cast("long"),
                       (F.col("star_n") - F.col("raw_n")).cast("long").alias("diff"))


# ----------------------------------------------------------------------------
# Jobs: (spark, tables_dir) -> DataFrame


def date_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, unparseable, out-of-calendar and valid values of each feed date."""
    return date_quality_of(cleansed_rows(spark, tables_dir))


def feed_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cleansing does to each feed column."""
    return feed_quality_of(spark.read.parquet(feed_path(tables_dir)))


def repeated_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows in the raw feed per municipality."""
    return repeated_rows_of(spark.read.parquet(feed_path(tables_dir)))


def unmapped_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality values outside every region assignment."""
    return unmapped_municipalities_of(cleansed_rows(spark, tables_dir), region_rules(spark, tables_dir))


def natural_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipe-joined natural keys shared by distinct attribute tuples."""
    return natural_key_collisions_of(cleansed_rows(spark, tables_dir))


def warehouse_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invariants of the published warehouse."""
    return integrity_of(spark, star_snapshot(spark, tables_dir))


def compare_kpi_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts of the raw and star paths, unfiltered and for SERRA."""
    return compare_kpi_paths_of(raw_source(spark, tables_dir), star_source(spark, tables_dir))
