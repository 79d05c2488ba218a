"""Text cleansing expressions.

Both feed paths replace missing values on entry.  The warehouse path also
strips surrounding white space and upper-cases; the raw path keeps the text
as delivered.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigistar import model

# Every character a Unicode-aware strip removes: ASCII white space, the
# separator controls 0x1C-0x1F, next line, no-break space and the Unicode
# space separators.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (a set trim, no regex)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_missing(c: Column, tokens: Iterable[str] = model.MISSING_TOKENS) -> Column:
    """True when the value is null or exactly one of the missing tokens."""
    return c.isNull() | c.isin(list(tokens))


def fill_missing_value(c: Column, sentinel: str = model.RAW_UNKNOWN) -> Column:
    """Raw filling: a missing value becomes the sentinel, anything else is kept."""
    return F.when(is_missing(c), F.lit(sentinel)).otherwise(c)


def cleanse_value(c: Column, sentinel: str = model.UNKNOWN) -> Column:
    """Warehouse cleansing: fill, strip Unicode white space, upper-case, blank to sentinel."""
    stripped = F.upper(strip_space(c))
    return (
        F.when(is_missing(c), F.lit(sentinel))
        .when(stripped == F.lit(""), F.lit(sentinel))
        .otherwise(stripped)
    )


def fill_missing(df: DataFrame, columns: Iterable[str] | None = None,
                 sentinel: str = model.RAW_UNKNOWN) -> DataFrame:
    """Apply raw filling to the given columns (all by default), keeping column order."""
    targets = set(columns if columns is not None else df.columns)
    return df.select(*[
        fill_missing_value(F.col(c), sentinel).alias(c) if c in targets else F.col(c)
        for c in df.columns
    ])


def cleanse(df: DataFrame, columns: Iterable[str] | None = None,
            sentinel: str = model.UNKNOWN) -> DataFrame:
    """Cleanse the given columns (all by default), keeping column order.

    The stripped, upper-cased text is computed in a first projection and
    tested in a second, so each value is transformed once rather than once
    per branch of the CASE expression.
    """
    targets = [c for c in df.columns if c in set(columns if columns is not None else df.columns)]
    index = {c: i for i, c in enumerate(targets)}
    first = df.select(
        *[F.col(c) for c in df.columns if c not in index],
        *[F.upper(strip_space(F.col(c))).alias(f"_s{i}") for c, i in index.items()],
        *[is_missing(F.col(c)).alias(f"_m{i}") for c, i in index.items()],
    )
    out = []
    for c in df.columns:
        if c in index:
            i = index[c]
            s = F.col(f"_s{i}")
            out.append(F.when(F.col(f"_m{i}") | (s == F.lit("")), F.lit(sentinel)).otherwise(s).alias(c))
        else:
            out.append(F.col(c))
    return first.select(*out)


def natural_key(columns: Iterable[str], sep: str = "|") -> Column:
    """Pipe-joined natural key; build it after cleansing so no part is null."""
    return F.concat_ws(sep, *[F.col(c) for c in columns])
