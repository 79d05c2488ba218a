"""Age parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigistar import model

# Number of whole years: the first digits followed by optional space and "ano".
YEARS_PATTERN = r"(?U)(\d+)\s*ano"


def age_years(c: Column) -> Column:
    """Whole years in an age text such as '34 anos, 2 meses, 5 dias'.

    Texts without a year part but with months or days ('7 meses', '12 dias')
    are 0; anything else is -1.
    """
    low = F.lower(c)
    years = F.regexp_extract(low, YEARS_PATTERN, 1)
    as_int = F.when(years != F.lit(""), years.try_cast("int"))
    under_one = low.contains("mes") | low.contains("dia")
    return F.coalesce(
        as_int,
        F.when(under_one, F.lit(0)),
        F.lit(model.UNKNOWN_KEY),
    ).cast("int")
