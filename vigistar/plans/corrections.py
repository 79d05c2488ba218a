"""Suggested corrections of the feed: misspelt municipalities, and dates read with day and month swapped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigistar import model
from vigistar.functions.dates import parse_date
from vigistar.operators.joins import join_bounded
from vigistar.plans.audit import unmapped_municipalities
from vigistar.plans.cleanse import cleanse_feed, feed_path, region_rules
from vigistar.sources.feed import read_feed

#: Characters to insert, delete or replace in a misspelt name, at most.
MAX_EDITS = 2
DAY_AND_MONTH = r"^\d{1,2}/\d{1,2}/\d{4}$"


def shortened(name: Column, edits: int = MAX_EDITS) -> Column:
    """The name and everything that is left of it after deleting up to ``edits`` characters."""
    found = F.array(name)
    for _ in range(edits):
        found = F.array_distinct(F.flatten(F.transform(found, lambda s: F.concat(F.array(s), F.transform(
            F.filter(F.sequence(F.lit(0), F.char_length(s)), lambda i: i > 0),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.char_length(s))))))))
    return found


def similar_names(names: DataFrame, listed: DataFrame, name: str, edits: int = MAX_EDITS) -> DataFrame:
    """The rows of ``names``, each with the nearest entries of ``listed`` and their distance.

    ``listed`` has one column, suggestion.  Names that are at most ``edits`` apart have a common
    remainder after at most as many deletions each.  They are joined by it, so no name is compared with all others.
    """
    shortest, longest = listed.agg(F.min(F.char_length("suggestion")), F.max(F.char_length("suggestion"))).first()
    if shortest is None:
        return names.limit(0).select("*", F.lit("").alias("suggestion"), F.lit(0).alias("distance"))
    possible = names.filter(F.char_length(name).between(shortest - edits, longest + edits))
    left = possible.select("*", F.explode(shortened(F.col(name), edits)).alias("rest"))
    right = listed.select("suggestion", F.explode(shortened(F.col("suggestion"), edits)).alias("rest"))
    pairs = join_bounded(left, right, ["rest"]).drop("rest").distinct()
    near = pairs.withColumn("distance", F.levenshtein(name, "suggestion")).filter(F.col("distance") <= edits)
    nearest = F.min("distance").over(Window.partitionBy(name))
    return near.withColumn("nearest", nearest).filter("distance = nearest").drop("nearest")


def misspelt_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed municipalities that unmapped names of the feed probably mean."""
    unmapped = unmapped_municipalities(spark, tables_dir).filter(F.col("municipio") != model.UNKNOWN)
    listed = region_rules(spark, tables_dir).select(F.col("municipio").alias("suggestion")).distinct()
    return similar_names(unmapped, listed, "municipio").select("municipio", "suggestion", "distance", "n_rows")


def misread_dates_of(cleansed: DataFrame) -> DataFrame:
    """Dates that are read month first though their column is written day first.

    A date such as 25/12/2021 shows how its column is written; 03/04/2021 doesn't, and is read
    as 4 March.
    """
    columns = [source for _, source, _ in model.DATE_ROLES]
    values = (cleansed.select("row_no", *columns).unpivot("row_no", columns, "column_name", "value")
              .filter(F.col("value").rlike(DAY_AND_MONTH))
              .select("*", parse_date(F.col("value"), ("M/d/yyyy",)).alias("loaded_date"),
                      parse_date(F.col("value"), ("d/M/yyyy",)).alias("likely_date")))
    day_first = (values.groupBy("column_name").agg(
        F.count_if(F.col("loaded_date").isNull() & F.col("likely_date").isNotNull()).alias("day"),
        F.count_if(F.col("loaded_date").isNotNull() & F.col("likely_date").isNull()).alias("month"))
        .filter("day > month").select("column_name"))
    unclear = values.filter("loaded_date <> likely_date")
    return join_bounded(unclear, day_first, ["column_name"], known_rows=len(columns)).select(
        "row_no", "column_name", "value", "loaded_date", "likely_date")


def misread_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates of the feed that the load probably reads with day and month swapped."""
    columns = [source for _, source, _ in model.DATE_ROLES]
    return misread_dates_of(cleanse_feed(read_feed(spark, feed_path(tables_dir), columns)))
