"""Report sources: the same named columns from the raw feed or from the star.

Every report is written once against a source.  A source hands out a
DataFrame holding only the columns a report asks for, under common names,
together with its own sentinel and municipality filter:

* the raw source reads the feed as delivered, replaces missing values with
  the raw sentinel and keeps case and surrounding white space;
* the star source reads the published fact and joins only the dimensions
  that supply the requested columns, each behind a recorded row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar import model
from vigistar.functions.text import fill_missing_value
from vigistar.operators.joins import join_bounded, join_date_role
from vigistar.sources import store

# Dimensions up to this many rows are broadcast to the fact in reports.
REPORT_BROADCAST_ROWS = 1_000_000

# Raw feed column behind each common column name.
RAW_COLUMNS = {
    "municipio": "Municipio", "bairro": "Bairro", "evolucao": "Evolucao",
    "classificacao": "Classificacao", "status_notificacao": "StatusNotificacao",
    "sexo": "Sexo", "faixa_etaria": "FaixaEtaria", "raca_cor": "RacaCor",
    "profissional_saude": "ProfissionalSaude", "tipo_teste_rapido": "TipoTesteRapido",
    "resultado_teste_rapido": "ResultadoTesteRapido", "resultado_rt_pcr": "ResultadoRT_PCR",
    "ficou_internado": "FicouInternado",
    **{w: f for f, w in model.CLINICAL.attributes},
}

# Star dimension supplying each common column.
STAR_COLUMNS = {
    **{c: model.LOCATION for c in ("municipio", "bairro", "regional_saude")},
    **{c: model.OUTCOME for c in model.OUTCOME.columns},
    **{c: model.PATIENT for c in model.PATIENT.columns},
    **{c: model.EXAM for c in model.EXAM.columns},
    **{c: model.CLINICAL for c in model.CLINICAL.columns},
}

# The missing-value report's fields: feed column and fact date key.
MISSING_FIELDS = (
    ("DataCadastro", "fk_tempo_cadastro"),
    ("DataDiagnostico", "fk_tempo_diagnostico"),
    ("DataEncerramento", "fk_tempo_encerramento"),
    ("DataObito", "fk_tempo_obito"),
)


def normalize_filter(municipality: str | None) -> str | None:
    """The filter argument stripped and upper-cased; blank means no filter."""
    if municipality is None:
        return None
    value = municipality.strip().upper()
    return value or None


class RawSource:
    """Reports over the feed as delivered (case and white space kept)."""

    sentinel = model.RAW_UNKNOWN
    comorbidity_labels = tuple((raw, w) for _, raw, _, w in model.COMORBIDITIES)
    kind = "raw"

    def __init__(self, feed: DataFrame):
        self.feed = feed

    def n_columns(self) -> int:
        return len(self.feed.columns)

    def _expr(self, name: str) -> Column:
        raw = self.feed
        if name in RAW_COLUMNS:
            return fill_missing_value(raw[RAW_COLUMNS[name]])
        if name == "is_confirmed":
            return F.upper(fill_missing_value(raw["Classificacao"])) == F.lit(model.CONFIRMED)
        if name == "is_covid_death":
            return F.upper(fill_missing_value(raw["Evolucao"])) == F.lit(model.COVID_DEATH)
        if name == "is_recovered":
            return F.upper(fill_missing_value(raw["Evolucao"])) == F.lit(model.RECOVERED)
        if name == "month":
            d = fill_missing_value(raw["DataNotificacao"])
            return F.when(d != F.lit(self.sentinel), F.substring(d, 1, 7))
        if name.startswith("missing:"):
            field = name.split(":", 1)[1]
            return fill_missing_value(raw[field]) == F.lit(self.sentinel)
        raise KeyError(name)

    def frame(self, columns: Sequence[str], municipality: str | None = None) -> DataFrame:
        df = self.feed
        m = normalize_filter(municipality)
        if m is not None:
            df = df.filter(F.upper(fill_missing_value(F.col("Municipio"))) == F.lit(m))
        return df.select(*[self._expr(c).alias(c) for c in columns])

    def is_yes(self, c: Column) -> Column:
        return F.upper(c) == F.lit(model.YES)


class StarSource:
    """Reports over a published warehouse snapshot."""

    sentinel = model.UNKNOWN
    comorbidity_labels = tuple((label, w) for label, _, _, w in model.COMORBIDITIES)
    kind = "star"

    def __init__(self, spark: SparkSession, snapshot: store.Snapshot):
        self.spark = spark
        self.snapshot = snapshot

    def fact(self) -> DataFrame:
        return self.snapshot.read(self.spark, model.FACT_TABLE)

    def _size(self, table: str) -> int | None:
        return (self.snapshot.row_counts or {}).get(table)

    def _dimension(self, spec: model.DimensionSpec, columns: Sequence[str]) -> DataFrame:
        dim = self.snapshot.read(self.spark, spec.table)
        return dim.select(F.col(spec.key).alias(spec.fact_key), *columns)

    def calendar(self) -> DataFrame:
        return self.snapshot.read(self.spark, model.DIM_DATE_TABLE)

    def frame(self, columns: Sequence[str], municipality: str | None = None,
              fact_columns: Sequence[str] = ()) -> DataFrame:
        """The named columns; ``month`` is null for dates that are missing or outside the calendar."""
        m = normalize_filter(municipality)
        wanted = list(columns)
        needs: dict[model.DimensionSpec, list[str]] = {}
        for c in wanted:
            if c in STAR_COLUMNS:
                needs.setdefault(STAR_COLUMNS[c], []).append(c)
        if m is not None:
            needs.setdefault(model.LOCATION, [])
            if "municipio" not in needs[model.LOCATION]:
                needs[model.LOCATION].append("municipio")
        df = self.fact()
        if "month" in wanted:
            df = join_date_role(df, self.calendar(), "fk_tempo_notificacao", "month",
                                known_rows=self._size(model.DIM_DATE_TABLE), how="left")
        for spec, cols in needs.items():
            dim = self._dimension(spec, cols)
            if spec is model.LOCATION and m is not None:
                dim = dim.filter(F.col("municipio") == F.lit(m))
            df = join_bounded(df, dim, [spec.fact_key], "inner",
                              max_rows=REPORT_BROADCAST_ROWS, known_rows=self._size(spec.table))
        exprs = []
        for c in wanted:
            if c in STAR_COLUMNS:
                exprs.append(F.col(c))
            elif c == "is_confirmed":
                exprs.append((F.col("qtd_confirmados") == 1).alias(c))
            elif c == "is_covid_death":
                exprs.append((F.col("qtd_obitos") == 1).alias(c))
            elif c == "is_recovered":
                exprs.append((F.col("qtd_curados") == 1).alias(c))
            elif c == "month":
                exprs.append(F.col("month"))
            elif c.startswith("missing:"):
                field = c.split(":", 1)[1]
                if field == "Evolucao":
                    raise KeyError("ask for evolucao instead")
                fk = dict(MISSING_FIELDS)[field]
                exprs.append((F.col(fk) == F.lit(model.UNKNOWN_KEY)).alias(c))
            else:
                raise KeyError(c)
        exprs += [F.col(c) for c in fact_columns]
        return df.select(*exprs)

    def is_yes(self, c: Column) -> Column:
        return c == F.lit(model.YES)
