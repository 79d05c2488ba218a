"""Joins whose broadcast side is size-checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default row bound under which a lookup side is broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Bytes of values up to which a lookup side is broadcast.  A stage joins six
# lookups at most, so all of them together stay below 400 MB.
MAX_BROADCAST_BYTES = 64 << 20
# What a text takes where only the number of rows is known.
TEXT_BYTES = 32


def estimated_row_bytes(schema: T.StructType) -> int:
    """Bytes of a row by its column types."""
    return sum(TEXT_BYTES if isinstance(f.dataType, (T.StringType, T.BinaryType)) else 8 for f in schema)


def measure(df: DataFrame) -> tuple[int, int]:
    """Rows, and bytes of all their values written as text."""
    sizes = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns]
    n, size = df.agg(F.count(F.lit(1)), F.sum(sum(sizes, F.lit(0)).cast("long"))).first()
    return n, size or 0


def fits_broadcast(df: DataFrame, n: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``n`` rows of this schema stay within the bounds of a broadcast."""
    return n <= max_rows and n * estimated_row_bytes(df.schema) <= MAX_BROADCAST_BYTES


def join_bounded(left: DataFrame, right: DataFrame, on: Sequence[str] | str, how: str = "inner",
                 max_rows: int = DEFAULT_BROADCAST_ROWS, known_rows: int | None = None,
                 max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join, broadcasting ``right`` only when it has few rows and few bytes.

    ``known_rows`` is a bound the caller already holds (a file count, a
    stored table's size), from which bytes are estimated; otherwise the right
    side is measured.  Above either bound the join is left to the planner (sort-merge, or a broadcast chosen
    by adaptive execution from runtime sizes), so a lookup that grows with the
    data never lands whole on every executor.
    """
    n, size = measure(right) if known_rows is None else (known_rows, known_rows * estimated_row_bytes(right.schema))
    side = F.broadcast(right) if n <= max_rows and size <= max_bytes else right
    return left.join(side, on, how)


# The calendar holds one row per day of a fixed span, so it is always small.
CALENDAR_BROADCAST_ROWS = 200_000


def join_date_role(fact: DataFrame, calendar: DataFrame, role_key: str, label: str,
                   attribute: str = "ano_mes", known_rows: int | None = None, how: str = "inner") -> DataFrame:
    """Join the role-playing calendar through one date key, adding one attribute.

    Rows whose key is -1 or outside the calendar are dropped, as a report
    through that date role must do; a left join keeps them without attribute.
    """
    days = calendar.filter(F.col("sk_tempo") != F.lit(-1)).select(
        F.col("sk_tempo").alias(role_key), F.col(attribute).alias(label))
    return join_bounded(fact, days, [role_key], how, max_rows=CALENDAR_BROADCAST_ROWS,
                        known_rows=known_rows)
