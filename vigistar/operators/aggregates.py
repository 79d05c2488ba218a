"""Aggregations and reshaping used by the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigistar.functions.numbers import percentage


def exclude_unknown(df: DataFrame, column: str, sentinel: str, unknown_key: int | None = None) -> DataFrame:
    """Drop rows whose value is the text sentinel (or, for a key column, the unknown key)."""
    if unknown_key is not None:
        return df.filter(F.col(column) != F.lit(unknown_key))
    return df.filter(F.col(column) != F.lit(sentinel))


def filter_cohort(df: DataFrame, conditions: Mapping[str, Sequence]) -> DataFrame:
    """Keep rows whose columns hold one of the listed values (all conditions ANDed)."""
    out = df
    for column, values in conditions.items():
        vals = list(values)
        out = out.filter(F.col(column) == F.lit(vals[0]) if len(vals) == 1 else F.col(column).isin(vals))
    return out


def conditional_counts(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row counting the rows that match each predicate, in a single pass."""
    return df.agg(*[F.count_if(p).cast("long").alias(name) for name, p in predicates.items()])


def sum_measures(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Global sums (output name -> column); a sum over no rows is 0."""
    return df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n)
                    for n, c in measures.items()])


def unpivot_counts(wide: DataFrame, columns: Mapping[str, str], label: str,
                   value: str) -> DataFrame:
    """Turn one row of counters (column -> label) into (label, value) rows."""
    renamed = wide.select(*[F.col(c).alias(lbl) for c, lbl in columns.items()])
    return renamed.unpivot([], list(columns.values()), label, value)


def group_rate(df: DataFrame, keys: Sequence[str], hit: Column, hits: str = "hits",
               total: str = "total", pct: str = "pct") -> DataFrame:
    """Per group: matching rows, all rows and matching / all * 100."""
    return (df.groupBy(*keys)
            .agg(F.count_if(hit).cast("long").alias(hits), F.count(F.lit(1)).alias(total))
            .withColumn(pct, percentage(F.col(hits), F.col(total))))


def crosstab_long(df: DataFrame, row: str, column: str, name: str = "n") -> DataFrame:
    """Counts per (row, column) pair present; absent pairs are the zero cells."""
    return df.groupBy(row, column).agg(F.count(F.lit(1)).alias(name))


def crosstab_wide(df: DataFrame, row: str, column: str, values: Sequence[str] | None = None) -> DataFrame:
    """Count matrix: one row per ``row`` value, one zero-filled column per ``column`` value."""
    wide = df.groupBy(row).pivot(column, list(values) if values is not None else None).count()
    return wide.na.fill(0, subset=[c for c in wide.columns if c != row])


def pivot_counts(long: DataFrame, row: str, column: str, value: str,
                 values: Sequence[str] | None = None) -> DataFrame:
    """Spread long counts into a matrix; missing cells and requested columns are 0.

    Passing ``values`` fixes the output columns and spares Spark the extra
    job it runs to discover them.
    """
    wide = long.groupBy(row).pivot(column, list(values) if values is not None else None) \
        .agg(F.sum(value))
    cells = [c for c in wide.columns if c != row]
    return wide.na.fill(0, subset=cells)


def share_of_total(counts: DataFrame, count: str = "n", pct: str = "pct") -> DataFrame:
    """Each row's percentage of the column total, over already aggregated rows."""
    return counts.withColumn(pct, percentage(F.col(count), F.sum(count).over(Window.partitionBy())))


def top_groups(counts: DataFrame, key: str, k: int, count: str = "n") -> DataFrame:
    """The rows of a counted table that belong to its k largest keys, ties broken by the key.

    Ranking the counts instead of the rows behind them saves a second scan.
    """
    rest = [c for c in counts.columns if c != key]
    groups = counts.groupBy(key).agg(F.sum(count).alias("_total"), F.collect_list(F.struct(*rest)).alias("_rows"))
    return groups.orderBy(F.desc("_total"), F.asc(key)).limit(k).select(key, F.inline("_rows"))
