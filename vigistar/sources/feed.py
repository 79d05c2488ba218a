"""Reading the notification feed and the region rules.

The feed is a table of text columns named by the delivered header.  Jobs that
need a row identifier derive it from the delivery order: for Parquet input the
order is the file order plus each row's position inside its file
(``_metadata.row_index``), so numbering needs no global sort and no single
task sees all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigistar import model
from vigistar.operators.joins import join_bounded
from vigistar.operators.partitioning import spread
from vigistar.sources.quoted_text import quoted_records

# Upper bound on the number of input files whose row offsets are broadcast.
MAX_BROADCAST_FILES = 2_000_000


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table stored as ``<dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail when a required column is absent from the header."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"feed lacks required columns: {missing}")


def read_feed(spark: SparkSession, path: str,
              columns: Sequence[str] = model.FEED_COLUMNS) -> DataFrame:
    """Read a Parquet feed, select its columns by header name and number its rows.

    Returns ``row_no`` (1..N in file order, files ordered by path) and the
    requested columns as strings.  A missing column is an error.
    """
    raw = spark.read.parquet(path)
    require_columns(raw, columns)
    scanned = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
        *[F.col(c).cast("string").alias(c) for c in columns],
    )
    numbered = _number_by_file(spark.read.parquet(path), scanned, "_file", "_pos",
                               len(raw.inputFiles()))
    # Cleansing is CPU-bound: give every core a share even when the table has
    # fewer row groups than the cluster has cores.
    return spread(numbered)


def read_feed_csv(spark: SparkSession, path: str,
                  columns: Sequence[str] = model.FEED_COLUMNS,
                  encoding: str = "ISO-8859-1", sep: str = ";") -> DataFrame:
    """Read the feed as delivered: ';'-separated Latin-1 text with a header.

    Every column is text and bound by header name.  Row numbers follow the
    file order, files ordered by path.  A file is read by many tasks, also
    where quoted fields hold line breaks.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
    header = spark.read.options(**options, header=True, encoding=encoding, inferSchema=False).csv(path)
    require_columns(header, columns)
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in header.columns)
    fields = quoted_records(spark, path, encoding).select("row_no", F.from_csv("record", schema, options).alias("fields"))
    return fields.select("row_no", *[F.col("fields").getField(c).alias(c) for c in columns])


def _number_by_file(source: DataFrame, scanned: DataFrame, file_col: str, pos_col: str,
                    n_files: int) -> DataFrame:
    """Add row_no = rows of earlier files + position in file + 1."""
    columns = [c for c in scanned.columns if c not in (file_col, pos_col)]
    if n_files == 1:
        return scanned.select((F.col(pos_col) + 1).alias("row_no"), *columns)
    # One row per file: the offset table grows with the file count, not the rows.
    counts = source.select(F.col("_metadata.file_path").alias(file_col)).groupBy(file_col).count()
    ordered = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(file_col,
                            F.coalesce(F.sum("count").over(ordered), F.lit(0)).alias("_offset"))
    joined = join_bounded(scanned, offsets, [file_col], "inner",
                          max_rows=MAX_BROADCAST_FILES, known_rows=n_files)
    return joined.select((F.col("_offset") + F.col(pos_col) + 1).alias("row_no"), *columns)


def read_region_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read the municipality-to-region assignments with their validity dates."""
    rules = spark.read.parquet(path)
    require_columns(rules, [f.name for f in model.REGION_RULE_SCHEMA.fields])
    return rules.select(
        F.col("municipio").cast("string"), F.col("regional_saude").cast("string"),
        F.col("valido_de").cast("date"), F.col("valido_ate").cast("date"),
    ).dropDuplicates(["municipio", "valido_de"])


def read_delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delivery file lines (arquivo, linha, conteudo) stored as a Parquet table."""
    lines = spark.read.parquet(path)
    require_columns(lines, [f.name for f in model.DELIVERY_LINE_SCHEMA.fields])
    return lines.select(F.col("arquivo").cast("string"), F.col("linha").cast("long"),
                        F.col("conteudo").cast("binary"))
