"""The cleansed feed: every value filled, stripped and upper-cased, rows numbered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar import model
from vigistar.functions.dates import parse_date
from vigistar.functions.text import cleanse
from vigistar.operators.regions import assign_region
from vigistar.sources.feed import read_feed, read_region_rules, table_path


def cleanse_feed(feed: DataFrame) -> DataFrame:
    """Cleanse every feed column; other columns (row number, file, line) pass through."""
    return cleanse(feed, [c for c in model.FEED_COLUMNS if c in feed.columns])


def notification_day(cleansed: DataFrame) -> Column:
    """Parsed notification date of a cleansed row (null when it does not parse)."""
    return parse_date(F.col("DataNotificacao"))


def with_region(cleansed: DataFrame, rules: DataFrame, n_rules: int | None = None) -> DataFrame:
    """Add each row's health region and the start of that assignment."""
    return assign_region(cleansed, rules, "Municipio", notification_day(cleansed),
                         n_rules=n_rules)


def feed_path(tables_dir: str) -> str:
    return table_path(tables_dir, "notificacoes")


def rules_path(tables_dir: str) -> str:
    return table_path(tables_dir, "regionais")


def delivery_path(tables_dir: str) -> str:
    return table_path(tables_dir, "entregas")


def cleansed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feed rows in file order, numbered 1..N, with every value cleansed."""
    return cleanse_feed(read_feed(spark, feed_path(tables_dir)))


def region_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_region_rules(spark, rules_path(tables_dir))
