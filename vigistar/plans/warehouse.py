"""Warehouse jobs over a folder of input tables.

The warehouse built from a folder's feed and region rules is kept under the
session's checkpoint directory and reused by every report until the inputs
change.  A changed feed is loaded into the same warehouse, so members keep
their keys.  Each job takes (spark, tables_dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigistar import model
from vigistar.operators.aggregates import sum_measures
from vigistar.plans.cleanse import cleansed_feed, feed_path, region_rules, rules_path
from vigistar.plans.load import LoadResult, load_warehouse
from vigistar.session import input_stamp, workspace
from vigistar.sources import store


def warehouse_root(spark: SparkSession, tables_dir: str) -> str:
    """Warehouse folder for the feed and rules of ``tables_dir``."""
    return workspace(spark, "warehouse", [feed_path(tables_dir), rules_path(tables_dir)])


def _stamp(spark: SparkSession, tables_dir: str) -> str:
    return input_stamp(spark, [feed_path(tables_dir), rules_path(tables_dir)])


def _load(spark: SparkSession, tables_dir: str) -> LoadResult:
    return load_warehouse(spark, warehouse_root(spark, tables_dir), cleansed_feed(spark, tables_dir),
                          region_rules(spark, tables_dir), tag=_stamp(spark, tables_dir))


def star_snapshot(spark: SparkSession, tables_dir: str) -> store.Snapshot:
    """The published warehouse of ``tables_dir``, loaded first when absent or older than the feed."""
    snap = store.current(spark, warehouse_root(spark, tables_dir))
    if snap is None or snap.tag != _stamp(spark, tables_dir):
        result = _load(spark, tables_dir)
        if not result.published:
            raise RuntimeError(f"warehouse load failed reconciliation: {result.reconciliation}")
        snap = result.snapshot
    return snap


def load_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a full load of the feed into its warehouse and return the reconciliation.

    Members stored by earlier loads keep their keys; the fact is replaced;
    the new load is published only when every control total matches.
    """
    return _load(spark, tables_dir).reconciliation_frame(spark)


def _table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return star_snapshot(spark, tables_dir).read(spark, table)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension: one row per day of the calendar plus the unknown day."""
    return _table(spark, tables_dir, model.DIM_DATE_TABLE)


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location dimension with region history (type 2)."""
    return _table(spark, tables_dir, model.LOCATION.table)


def dim_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demographic profile dimension."""
    return _table(spark, tables_dir, model.PATIENT.table)


def dim_exam(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test profile dimension."""
    return _table(spark, tables_dir, model.EXAM.table)


def dim_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification and outcome dimension."""
    return _table(spark, tables_dir, model.OUTCOME.table)


def dim_clinical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Junk dimension of the sixteen clinical flags."""
    return _table(spark, tables_dir, model.CLINICAL.table)


def fact_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table: one row per feed row."""
    return _table(spark, tables_dir, model.FACT_TABLE)


def fact_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and outcome-measure sums read back from the stored fact."""
    fact = fact_notifications(spark, tables_dir)
    return sum_measures(fact, {"n_rows": "qtd_notificacao", "confirmed": "qtd_confirmados",
                               "covid_deaths": "qtd_obitos", "other_deaths": "qtd_obitos_outros",
                               "recovered": "qtd_curados"})
