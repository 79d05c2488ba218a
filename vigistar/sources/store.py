"""Warehouse storage with all-or-nothing publishing.

Layout under a warehouse root::

    <root>/loads/<load_id>/<table>/     Parquet files written by one load
    <root>/_manifest/version=<n>/       one row for each published load

A load writes every table it changes into its own directory.  Readers only
see loads listed in the manifest, and a load is listed in one step after its
reconciliation passed, so a stopped or failed load is never visible and a
published warehouse is never partial.  A load that started from version n can
only become version n + 1.  Of loads that overlap one gets that number; the
others are refused and start again from what it published.  The fact table is
a list of segments: an incremental load adds one segment instead of
rewriting the stored facts.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigistar import model
from vigistar.session import claim_folder

MANIFEST_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("tables", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("max_keys", T.MapType(T.StringType(), T.LongType())),
    T.StructField("row_counts", T.MapType(T.StringType(), T.LongType())),
    T.StructField("reconciliation", T.ArrayType(T.StructType([
        T.StructField("metric", T.StringType()),
        T.StructField("source_n", T.LongType()),
        T.StructField("target_n", T.LongType()),
        T.StructField("diff", T.LongType()),
        T.StructField("ok", T.BooleanType()),
    ]))),
])

STORED_MANIFEST_SCHEMA = T.StructType([*MANIFEST_SCHEMA, T.StructField("version", T.LongType())])

TABLE_SCHEMAS = {
    model.DIM_DATE_TABLE: model.DATE_SCHEMA,
    model.LOCATION.table: model.LOCATION_SCHEMA,
    model.FACT_TABLE: model.FACT_SCHEMA,
    **{d.table: d.schema() for d in model.PROFILE_DIMENSIONS},
}


class Superseded(RuntimeError):
    """Another load was published after this one had read the warehouse."""


def new_load_id() -> str:
    """Sortable, unique load identifier."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def load_dir(root: str, load_id: str, table: str) -> str:
    return f"{root.rstrip('/')}/loads/{load_id}/{table}"


def manifest_dir(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


@dataclass(frozen=True)
class Snapshot:
    """A published warehouse: the files of each table as of one load."""

    root: str
    load_id: str
    kind: str
    tag: str
    tables: dict
    max_keys: dict = None
    reconciliation: list = None
    row_counts: dict = None
    version: int = 0

    def read(self, spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or TABLE_SCHEMAS.get(table)
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(*self.tables[table])

    def has(self, table: str) -> bool:
        return table in self.tables


def _snapshot(root: str, row) -> Snapshot:
    return Snapshot(root, row["load_id"], row["kind"], row["tag"],
                    {k: list(v) for k, v in row["tables"].items()},
                    dict(row["max_keys"] or {}),
                    [tuple(r) for r in (row["reconciliation"] or [])],
                    dict(row["row_counts"] or {}), row["version"])


def _read_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(STORED_MANIFEST_SCHEMA).parquet(manifest_dir(root))
    except AnalysisException:
        return None


def current(spark: SparkSession, root: str) -> Snapshot | None:
    """The latest published snapshot, or None when nothing was published."""
    manifest = _read_manifest(spark, root)
    if manifest is None:
        return None
    row = manifest.orderBy(F.desc("version")).limit(1).first()
    if row is None:
        return None
    return _snapshot(root, row)


def snapshot_of(spark: SparkSession, root: str, load_id: str) -> Snapshot:
    """A published snapshot by load id."""
    manifest = _read_manifest(spark, root)
    row = manifest.filter(F.col("load_id") == F.lit(load_id)).first()
    if row is None:
        raise KeyError(f"load {load_id} is not published")
    return _snapshot(root, row)


def history(spark: SparkSession, root: str) -> list:
    """(load_id, kind, tag) of every published load, oldest first (one row per load)."""
    manifest = _read_manifest(spark, root)
    if manifest is None:
        return []
    return [(r["load_id"], r["kind"], r["tag"])
            for r in manifest.orderBy("version").select("load_id", "kind", "tag").collect()]


def published_tags(spark: SparkSession, root: str, kind: str) -> DataFrame | None:
    """Tags of published loads of one kind (used to make replays idempotent)."""
    manifest = _read_manifest(spark, root)
    if manifest is None:
        return None
    return manifest.filter(F.col("kind") == kind).select("tag", "load_id")


def publish(spark: SparkSession, root: str, load_id: str, kind: str, tag: str,
            tables: dict, max_keys: dict, reconciliation: list,
            row_counts: dict | None = None, base: Snapshot | None = None) -> Snapshot:
    """Make a written load visible to readers in one step.

    ``base`` is the snapshot that the load started from.  When it is no longer
    the latest, nothing is published and ``Superseded`` is raised.
    """
    version = (0 if base is None else base.version) + 1
    pending = load_dir(root, load_id, "_entry")
    row = (load_id, kind, tag, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
           {k: list(v) for k, v in tables.items()}, dict(max_keys), dict(row_counts or {}),
           list(reconciliation))
    spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.parquet(pending)
    if not claim_folder(spark, pending, f"{manifest_dir(root)}/version={version}"):
        raise Superseded(f"version {version} of {root} was published by another load")
    return Snapshot(root, load_id, kind, tag, dict(tables), dict(max_keys), list(reconciliation),
                    dict(row_counts or {}), version)


def fork(spark: SparkSession, source: Snapshot, root: str) -> Snapshot:
    """Start the warehouse at ``root`` from a published snapshot, by reference.

    Published files are never rewritten, so the new warehouse lists the
    same table files instead of copying them; its own later loads write only
    under ``root``.
    """
    existing = current(spark, root)
    if existing is not None:
        return existing
    return publish(spark, root, new_load_id(), "fork", source.load_id, source.tables,
                   source.max_keys or {}, source.reconciliation or [], source.row_counts or {})


def write_table(df: DataFrame, path: str) -> None:
    """Write a table into a new load folder; an existing path is an error, never replaced."""
    df.write.mode("errorifexists").parquet(path)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """An empty DataFrame with a warehouse table's schema."""
    return spark.createDataFrame([], TABLE_SCHEMAS[table])
