"""The fact table: one row per feed row with date keys, member keys, age and measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigistar import model
from vigistar.functions.ages import age_years
from vigistar.functions.dates import text_date_key
from vigistar.operators.joins import join_bounded
from vigistar.operators.members import lookup_keys

# Dimensions up to this many rows are broadcast to the fact lookup; larger
# ones are joined by shuffle, with adaptive execution splitting skewed keys.
LOOKUP_BROADCAST_ROWS = 500_000


def measure_columns():
    """qtd_notificacao = 1 and the four 0/1 outcome indicators."""
    cols = [F.lit(1).alias("qtd_notificacao")]
    cols += [(F.col(src) == F.lit(value)).cast("int").alias(name)
             for name, src, value in model.MEASURES]
    return cols


def build_fact(rows: DataFrame, id_column: str, location: DataFrame, n_location: int,
               profiles: dict) -> DataFrame:
    """Resolve member keys and derive the fact columns.

    ``rows`` holds cleansed feed columns, ``regional_saude`` and the id
    column; ``profiles`` maps each profile spec to (dimension, row count).
    Date keys are computed from the text, not looked up, so a valid date
    outside the calendar keeps its key.
    """
    # Lookups that shuffle carry numbers instead of the texts they come from.
    keys = dict.fromkeys(["Municipio", "Bairro", "regional_saude",
                          *[c for spec in model.PROFILE_DIMENSIONS for c in spec.feed_columns]])
    rows = rows.select(
        F.col(id_column).cast("long").alias("id_notificacao"),
        *[text_date_key(F.col(src)).alias(fk) for _, src, fk in model.DATE_ROLES],
        age_years(F.col("IdadeNaDataNotificacao")).alias("idade_anos"),
        *measure_columns(), *keys)
    loc = location.filter(F.col("sk_localidade") != F.lit(model.UNKNOWN_KEY)).select(
        F.col("sk_localidade").alias(model.LOCATION.fact_key),
        F.col("municipio").alias("Municipio"), F.col("bairro").alias("Bairro"),
        "regional_saude")
    df = join_bounded(rows, loc, ["Municipio", "Bairro", "regional_saude"], "left",
                      max_rows=LOOKUP_BROADCAST_ROWS, known_rows=n_location)
    for spec in model.PROFILE_DIMENSIONS:
        dim, n = profiles[spec]
        df = lookup_keys(df, dim, spec, LOOKUP_BROADCAST_ROWS, known_rows=n)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in model.FACT_SCHEMA])
