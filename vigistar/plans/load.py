"""Warehouse loads: full load, incremental batches and deliveries.

Every load follows the same steps against the latest published snapshot:
build the calendar if absent, append new members to each dimension (stored
keys never change), rebuild the location history, build the batch's fact
rows, write everything into a new load directory, read the fact back for
control totals, reconcile against the source, and publish only when every
total matches.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigistar import model
from vigistar.operators.ids import assign_positional_ids
from vigistar.operators.members import append_profile_members
from vigistar.plans.cleanse import cleanse_feed, with_region
from vigistar.plans.dimensions import build_dim_date, build_dim_location
from vigistar.plans.fact import build_fact
from vigistar.plans.report_page import town_counts
from vigistar.plans.report_sources import StarSource
from vigistar.sources import store
from vigistar.sources.feed import read_feed_csv

RECONCILIATION_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("source_n", T.LongType()),
    T.StructField("target_n", T.LongType()),
    T.StructField("diff", T.LongType()),
    T.StructField("ok", T.BooleanType()),
])

# The cleansed batch with region and ids, as staged by its load.
STAGE_TABLE = "_staged"
# Counts of the fact's rows from which every municipality's report page follows.
PAGE_TABLE = "_page_counts"
# A batch's records before they are numbered.
RECORD_TABLE = "_records"
# Loads that others overtake are repeated this often before they give up.
MAX_ATTEMPTS = 10


def source_totals(cleansed: DataFrame) -> dict:
    """Control totals of a cleansed batch in one pass."""
    row = cleansed.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(src) == F.lit(value)).alias(metric)
          for (metric, _), (_, src, value) in zip(model.CONTROL_METRICS[1:], model.MEASURES)],
    ).first()
    return {k: int(row[k]) for k, _ in model.CONTROL_METRICS}


def fact_totals(fact: DataFrame) -> dict:
    """Row count, measure sums and id range of stored fact rows."""
    row = fact.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.coalesce(F.sum(m), F.lit(0)).alias(metric) for metric, m in model.CONTROL_METRICS[1:]],
        F.min("id_notificacao").alias("first_id"), F.max("id_notificacao").alias("last_id"),
    ).first()
    out = {k: int(row[k]) for k, _ in model.CONTROL_METRICS}
    out["first_id"] = row["first_id"]
    out["last_id"] = row["last_id"]
    return out


def reconcile(source: dict, target: dict, expected_rows: int | None = None) -> list[tuple]:
    """One (metric, source_n, target_n, diff, ok) row per control metric.

    With ``expected_rows`` (the row count the feed's producer announced), an
    ``expected_rows`` metric compares it with the rows actually read.
    """
    rows = [(k, source[k], target[k], target[k] - source[k], target[k] == source[k])
            for k, _ in model.CONTROL_METRICS]
    if expected_rows is not None:
        rows.append(("expected_rows", int(expected_rows), source["rows"],
                     source["rows"] - int(expected_rows), source["rows"] == int(expected_rows)))
    return rows


@dataclass
class LoadResult:
    load_id: str
    published: bool
    reconciliation: list
    snapshot: store.Snapshot | None
    n_rows: int = 0
    first_id: int | None = None
    last_id: int | None = None
    new_members: dict = field(default_factory=dict)

    def reconciliation_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.reconciliation, RECONCILIATION_SCHEMA)


def _step(on_step: Callable[[str], None] | None, name: str) -> None:
    if on_step is not None:
        on_step(name)


def _dimension_stats(df: DataFrame, key: str, previous_max: int) -> tuple[int, int, int]:
    """(rows, max key, members above the previous maximum) in one pass."""
    row = df.agg(F.count(F.lit(1)), F.max(key),
                 F.count_if(F.col(key) > F.lit(previous_max))).first()
    return int(row[0]), int(row[1]), int(row[2])


def load_batch(spark: SparkSession, root: str, cleansed: DataFrame, rules: DataFrame, *,
               replace_fact: bool, id_column: str | None = None,
               position: tuple[str, str] | None = None, kind: str = "load", tag: str = "",
               on_step: Callable[[str], None] | None = None,
               expected_rows: int | None = None, staged_at: str | None = None) -> LoadResult:
    """Load one cleansed batch into the warehouse at ``root``.

    Ids come from ``id_column`` (such as the feed's row number) or, with
    ``position=(group, pos)``, continue after the stored maximum in that
    order.  With ``replace_fact`` the published fact holds only this batch;
    otherwise the batch is appended as a new segment.  Independent
    dimension writes are submitted concurrently so their jobs share the
    cluster instead of queueing.  ``staged_at`` names the folder of a batch that
    is already stored with its regions and ids.  Raises ``store.Superseded``,
    with nothing published, when another load was published in the meantime.
    """
    snap = store.current(spark, root)
    load_id = store.new_load_id()
    tables: dict[str, list[str]] = {}
    stored_max = dict(snap.max_keys) if snap is not None else {}

    def out(table: str) -> str:
        return store.load_dir(root, load_id, table)

    def stored(table: str, schema: T.StructType | None = None) -> DataFrame | None:
        return snap.read(spark, table, schema) if snap is not None and snap.has(table) else None

    # Stage the cleansed batch once, with its region and ids: every dimension,
    # the fact and the source totals read this table, column-pruned, instead
    # of re-cleansing the feed, and a lost executor re-reads it from storage.
    if id_column is None and position is None:
        raise ValueError("give id_column or position")
    if staged_at is None:
        staged_at = out(STAGE_TABLE)
        rows = with_region(cleansed, rules)
        if id_column is None:
            start = 1
            if snap is not None and not replace_fact:
                start = stored_max.get(model.FACT_TABLE, 0) + 1
            # Numbering reads its input several times: let it read stored records.
            store.write_table(rows, out(RECORD_TABLE))
            rows = spark.read.parquet(out(RECORD_TABLE))
            rows = assign_positional_ids(rows, position[0], position[1], start, "_id")
            id_column = "_id"
        store.write_table(rows, staged_at)
        staged = spark.read.parquet(staged_at)
    else:
        staged = cleansed
    tables[STAGE_TABLE] = [staged_at]
    _step(on_step, STAGE_TABLE)

    def calendar_task():
        if snap is not None and snap.has(model.DIM_DATE_TABLE):
            return model.DIM_DATE_TABLE, snap.tables[model.DIM_DATE_TABLE], None
        store.write_table(build_dim_date(spark), out(model.DIM_DATE_TABLE))
        return model.DIM_DATE_TABLE, [out(model.DIM_DATE_TABLE)], None

    def profile_task(spec: model.DimensionSpec):
        previous = stored_max.get(spec.table, model.UNKNOWN_KEY)
        full, _ = append_profile_members(spark, spec, staged, stored(spec.table), previous)
        store.write_table(full, out(spec.table))
        written = spark.read.parquet(out(spec.table))
        return spec.table, [out(spec.table)], (written, *_dimension_stats(written, spec.key, previous))

    def location_task():
        previous = stored_max.get(model.LOCATION.table, model.UNKNOWN_KEY)
        full, _ = build_dim_location(
            staged, stored(model.LOCATION.table, model.STORED_LOCATION_SCHEMA), previous)
        store.write_table(full, out(model.LOCATION.table))
        written = spark.read.parquet(out(model.LOCATION.table))
        return (model.LOCATION.table, [out(model.LOCATION.table)],
                (written, *_dimension_stats(written, "sk_localidade", previous)))

    tasks = [calendar_task, location_task, *[partial(profile_task, s) for s in model.PROFILE_DIMENSIONS]]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        results = list(pool.map(lambda t: t(), tasks))
    new_counts: dict[str, int] = {}
    written_dims = {}
    max_keys: dict[str, int] = {}
    row_counts: dict[str, int] = {}
    for table, paths, stats in results:
        tables[table] = paths
        if stats is not None:
            df, n, top, fresh = stats
            written_dims[table] = (df, n)
            max_keys[table] = top
            row_counts[table] = n
            new_counts[table] = fresh
        _step(on_step, table)

    location, n_location = written_dims[model.LOCATION.table]
    profiles = {spec: written_dims[spec.table] for spec in model.PROFILE_DIMENSIONS}
    fact = build_fact(staged, id_column, location, n_location, profiles)
    segment = out(model.FACT_TABLE)
    store.write_table(fact.sortWithinPartitions(model.LOCATION.fact_key), segment)
    previous = [] if (replace_fact or snap is None) else snap.tables.get(model.FACT_TABLE, [])
    tables[model.FACT_TABLE] = [*previous, segment]
    _step(on_step, model.FACT_TABLE)

    # A warehouse without page counts gets those of all its rows.
    pages = [] if (replace_fact or snap is None) else snap.tables.get(PAGE_TABLE, [])
    uncounted = [segment] if pages or not previous else tables[model.FACT_TABLE]
    batch = store.Snapshot(root, load_id, kind, tag, {**tables, model.FACT_TABLE: uncounted}, row_counts=row_counts)
    tables[PAGE_TABLE] = [*pages, out(PAGE_TABLE)]

    with ThreadPoolExecutor(max_workers=3) as pool:
        target_f = pool.submit(fact_totals, spark.read.parquet(segment))
        source_f = pool.submit(source_totals, staged)
        pages_f = pool.submit(store.write_table, town_counts(StarSource(spark, batch)), out(PAGE_TABLE))
        target, source, _ = target_f.result(), source_f.result(), pages_f.result()
    rec = reconcile(source, target, expected_rows)
    _step(on_step, "reconciled")

    published = all(r[4] for r in rec)
    last_id = target["last_id"]
    if replace_fact or snap is None:
        max_keys[model.FACT_TABLE] = int(last_id or 0)
    else:
        max_keys[model.FACT_TABLE] = max(int(last_id or 0), stored_max.get(model.FACT_TABLE, 0))
    row_counts[model.FACT_TABLE] = target["rows"] + (
        0 if (replace_fact or snap is None) else (snap.row_counts or {}).get(model.FACT_TABLE, 0))
    new_snap = (store.publish(spark, root, load_id, kind, tag, tables, max_keys, rec, row_counts,
                              base=snap)
                if published else None)
    if published:
        _step(on_step, "published")
    return LoadResult(load_id, published, rec, new_snap, n_rows=target["rows"],
                      first_id=target["first_id"], last_id=target["last_id"],
                      new_members=new_counts)


def create_warehouse(spark: SparkSession, root: str) -> store.Snapshot:
    """Publish an empty warehouse (calendar, unknown members, empty fact) when none exists."""
    from vigistar.operators.members import unknown_profile_member
    from vigistar.plans.dimensions import unknown_location

    snap = store.current(spark, root)
    if snap is not None:
        return snap
    load_id = store.new_load_id()
    tables = {}
    frames = {model.DIM_DATE_TABLE: build_dim_date(spark), model.LOCATION.table: unknown_location(spark),
              **{d.table: unknown_profile_member(spark, d) for d in model.PROFILE_DIMENSIONS},
              model.FACT_TABLE: store.empty_table(spark, model.FACT_TABLE)}
    for table, df in frames.items():
        path = store.load_dir(root, load_id, table)
        store.write_table(df, path)
        tables[table] = [path]
    max_keys = {t: model.UNKNOWN_KEY for t in frames if t not in (model.DIM_DATE_TABLE, model.FACT_TABLE)}
    max_keys[model.FACT_TABLE] = 0
    counts = {t: 1 for t in max_keys if t != model.FACT_TABLE}
    counts[model.FACT_TABLE] = 0
    counts[model.DIM_DATE_TABLE] = (model.CALENDAR_END - model.CALENDAR_START).days + 2
    return store.publish(spark, root, load_id, "create", "", tables, max_keys, [], counts)


def repeat_superseded(load: Callable[[], LoadResult]) -> LoadResult:
    """Run a load again, from the then latest snapshot, as long as others overtake it."""
    for _ in range(MAX_ATTEMPTS - 1):
        try:
            return load()
        except store.Superseded:
            continue
    return load()


def load_warehouse(spark: SparkSession, root: str, cleansed: DataFrame, rules: DataFrame,
                   on_step: Callable[[str], None] | None = None,
                   expected_rows: int | None = None, tag: str = "") -> LoadResult:
    """Full load: keep stored members, replace the fact, ids = feed row numbers.

    ``expected_rows``, when given, must equal the rows read, or the load is
    not published.
    """
    return repeat_superseded(lambda: load_batch(
        spark, root, cleansed, rules, replace_fact=True, id_column="row_no", kind="full", tag=tag,
        on_step=on_step, expected_rows=expected_rows))


def load_csv_feed(spark: SparkSession, root: str, path: str, rules: DataFrame) -> LoadResult:
    """Full load of a feed delivered as ';'-separated Latin-1 text with a header."""
    return load_warehouse(spark, root, cleanse_feed(read_feed_csv(spark, path)), rules)


def load_delivery(spark: SparkSession, root: str, records: DataFrame, rules: DataFrame,
                  tag: str, on_step: Callable[[str], None] | None = None) -> LoadResult:
    """Append a cleansed delivery, ids continuing in (file, line) order.

    A delivery whose tag was already published is not loaded again; its
    stored reconciliation is returned instead.  Deliveries may be loaded at
    the same time: one that another overtakes is repeated after it.
    """
    return repeat_superseded(lambda: _load_delivery_once(spark, root, records, rules, tag, on_step))


def _load_delivery_once(spark: SparkSession, root: str, records: DataFrame, rules: DataFrame, tag: str,
                        on_step: Callable[[str], None] | None) -> LoadResult:
    done = store.published_tags(spark, root, "delivery")
    if done is not None:
        hit = done.filter(F.col("tag") == F.lit(tag)).limit(1).first()
        if hit is not None:
            snap = store.snapshot_of(spark, root, hit["load_id"])
            return LoadResult(hit["load_id"], True, snap.reconciliation, snap)
    return load_batch(spark, root, records, rules, replace_fact=False,
                      position=("arquivo", "linha"), kind="delivery", tag=tag, on_step=on_step)
