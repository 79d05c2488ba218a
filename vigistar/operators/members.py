"""Dimension members: distinct attribute tuples, new-member detection, keys and lookups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar import model
from vigistar.functions.text import natural_key
from vigistar.operators.ids import assign_surrogate_keys
from vigistar.operators.joins import fits_broadcast, join_bounded


def distinct_members(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per distinct tuple of the source columns, renamed to member columns.

    Planned as a partial aggregate before the shuffle, so a hot tuple is
    collapsed on the map side.
    """
    return df.select(*[F.col(s).alias(t) for s, t in mapping]).distinct()


def new_members(candidates: DataFrame, dimension: DataFrame | None, columns: Sequence[str],
                key: str) -> DataFrame:
    """Candidates whose attribute tuple is not yet stored (left anti join).

    The seeded unknown member is left out of the comparison, so an observed
    all-unknown tuple still becomes an ordinary member.
    """
    if dimension is None:
        return candidates
    stored = dimension.filter(F.col(key) != F.lit(model.UNKNOWN_KEY)).select(*columns)
    return candidates.join(stored, list(columns), "left_anti")


def max_key(dimension: DataFrame | None, key: str) -> int:
    """Highest stored key; the unknown member's -1 when nothing else is stored."""
    if dimension is None:
        return model.UNKNOWN_KEY
    value = dimension.agg(F.max(key)).first()[0]
    return model.UNKNOWN_KEY if value is None else int(value)


def unknown_profile_member(spark: SparkSession, spec: model.DimensionSpec) -> DataFrame:
    """The key -1 row of a profile dimension: every attribute unknown, natural key 'N/A'."""
    row = (model.UNKNOWN_KEY, *[model.UNKNOWN] * len(spec.columns), model.UNKNOWN_NK)
    return spark.createDataFrame([row], spec.schema())


def seed_unknown(dimension: DataFrame, seed: DataFrame, key: str) -> DataFrame:
    """Add the unknown member unless a row with its key is present."""
    return dimension.unionByName(seed.join(dimension.select(key), key, "left_anti"))


def append_profile_members(spark: SparkSession, spec: model.DimensionSpec, cleansed: DataFrame,
                           stored: DataFrame | None,
                           stored_max: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Build a profile dimension over a cleansed feed, keeping stored keys.

    Returns (full dimension, new members only).  New members get keys after
    the stored maximum (read from the table unless ``stored_max`` is given),
    numbered by natural key.
    """
    observed = distinct_members(cleansed, spec.attributes)
    fresh = new_members(observed, stored, spec.columns, spec.key)
    start = (max_key(stored, spec.key) if stored_max is None else stored_max) + 1
    keyed = assign_surrogate_keys(fresh, spec.columns, start, spec.key)
    added = keyed.select(spec.key, *spec.columns,
                         natural_key(spec.columns).alias(spec.natural_key))
    base = stored if stored is not None else spark.createDataFrame([], spec.schema())
    full = seed_unknown(base.unionByName(added), unknown_profile_member(spark, spec), spec.key)
    return full, added


def read_key_map(dimension: DataFrame, spec: model.DimensionSpec) -> DataFrame:
    """Stored (attribute values -> key) pairs of a dimension, under the feed's column names.

    The seeded unknown member is left out, so an observed all-unknown tuple
    resolves to its own ordinary member.
    """
    return dimension.filter(F.col(spec.key) != F.lit(model.UNKNOWN_KEY)).select(
        F.col(spec.key).alias(spec.fact_key), *[F.col(w).alias(f) for f, w in spec.attributes])


def current_version(dimension: DataFrame, flag: str = "flg_atual") -> DataFrame:
    """The current row of each natural key of a versioned dimension."""
    return dimension.filter(F.col(flag))


def lookup_keys(df: DataFrame, dimension: DataFrame, spec: model.DimensionSpec,
                max_broadcast_rows: int, known_rows: int | None = None) -> DataFrame:
    """Resolve each row's member key by joining on the attribute columns.

    The lookup is keyed on the attribute values, not on the pipe-joined
    natural key, so values containing '|' never collide.  A dimension too
    large to be broadcast with its texts is looked up by hashes of them.  A
    row without a member keeps a null key, which audits report as an orphan.
    """
    lookup = read_key_map(dimension, spec)
    columns = list(spec.feed_columns)
    if known_rows is not None and not fits_broadcast(lookup, known_rows, max_broadcast_rows):
        found = _lookup_by_fingerprint(df, lookup, columns, spec.fact_key, known_rows)
        if found is not None:
            return found
    return join_bounded(df, lookup, columns, "left", max_rows=max_broadcast_rows, known_rows=known_rows)


def _fingerprints(columns: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row's values, null when a value is null."""
    whole = reduce(and_, [F.col(c).isNotNull() for c in columns])
    return [F.when(whole, F.xxhash64(*columns)).alias("_fingerprint"),
            F.when(whole, F.xxhash64(F.lit(1), *reversed(columns))).alias("_second")]


def _lookup_by_fingerprint(df: DataFrame, lookup: DataFrame, columns: Sequence[str], fact_key: str,
                           known_rows: int) -> DataFrame | None:
    """Resolve keys through hashes of the attributes; None when two members share a hash.

    Three numbers stand for a member's texts, so millions of members fit a
    broadcast, and rows need not be shuffled with all their texts.
    """
    members = lookup.select(*_fingerprints(columns), F.col(fact_key).alias("_key")).filter(
        F.col("_fingerprint").isNotNull())
    n, different = members.agg(F.count(F.lit(1)), F.count_distinct("_fingerprint")).first()
    if n != different:
        return None
    joined = join_bounded(df.select("*", *_fingerprints(columns)),
                          members.withColumnRenamed("_second", "_member_second"), ["_fingerprint"], "left",
                          max_rows=known_rows, known_rows=known_rows)
    return joined.withColumn(fact_key, F.when(F.col("_second") == F.col("_member_second"), F.col("_key"))).drop(
        "_fingerprint", "_second", "_member_second", "_key")
