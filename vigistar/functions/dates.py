"""Date parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigistar import model


# The first pattern's common form, read by Spark's own string-to-date cast.
ISO_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _pattern_guard(c: Column, pattern: str) -> Column:
    """A cheap necessary condition for ``pattern`` to read the whole value.

    Every literal of the pattern (separators, quoted letters) must occur in
    the value, and a pattern of letters only has a fixed width.  Skipping a
    pattern that cannot match spares a failed parse, which costs an
    exception on the JVM.
    """
    literals = set()
    quoted = False
    for ch in pattern:
        if ch == "'":
            quoted = not quoted
        elif quoted or not ch.isalpha():
            literals.add(ch)
    if not literals:
        return F.length(c) == F.lit(len(pattern))
    guard = F.lit(True)
    for ch in sorted(literals):
        guard = guard & c.contains(ch)
    return guard


def parse_date(c: Column, patterns=model.DATE_PATTERNS,
               min_year: int = model.MIN_YEAR, max_year: int = model.MAX_YEAR) -> Column:
    """First pattern that reads the whole text as a real date; null otherwise.

    Each pattern goes through ``try_to_date``, so an impossible day such as
    2021-02-30 yields null instead of failing the job under ANSI mode.  Years
    outside [min_year, max_year] are rejected.  Plain ISO days take the
    string-to-date cast; other values try only the patterns whose literals
    they contain, and values not starting with a digit (the sentinel, free
    text) try none.
    """
    first = F.substring(c, 1, 1)
    digit = (first >= F.lit("0")) & (first <= F.lit("9"))
    tries = [F.when(_pattern_guard(c, p), F.try_to_date(c, p)) for p in patterns]
    chain = F.when(digit, F.coalesce(*tries))
    if patterns and patterns[0] == "yyyy-M-d":
        chain = F.coalesce(F.when(c.rlike(ISO_DAY), c.try_cast("date")), chain)
    year = F.year(chain)
    return F.when((year >= min_year) & (year <= max_year), chain)


def date_key(d: Column) -> Column:
    """yyyyMMdd integer key of a date, or -1 when the date is null."""
    key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
    return F.coalesce(key, F.lit(model.UNKNOWN_KEY))


def text_date_key(c: Column) -> Column:
    """yyyyMMdd key of a date written as text, -1 when it does not parse."""
    return date_key(parse_date(c))


def in_calendar(key: Column, start=model.CALENDAR_START, end=model.CALENDAR_END) -> Column:
    """True for date keys inside the calendar's range."""
    lo = start.year * 10000 + start.month * 100 + start.day
    hi = end.year * 10000 + end.month * 100 + end.day
    return (key >= F.lit(lo)) & (key <= F.lit(hi))


def key_month_label(key: Column) -> Column:
    """'yyyy-MM' label straight from a yyyyMMdd key, without a calendar lookup."""
    return F.format_string("%04d-%02d", (key / 10000).cast("int"), ((key / 100) % 100).cast("int"))
