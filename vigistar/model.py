"""Data model of the notification warehouse.

Everything specific to the case-notification feed lives here: column names,
sentinels, measure rules, dimension specifications and table schemas.  The
operators elsewhere in the package take these as arguments, so they work on
any feed of the same shape.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Text that stands for a missing value in the warehouse ("not reported").
UNKNOWN = "NÃO INFORMADO"
# Text that stands for a missing value on the raw-feed path (original casing).
RAW_UNKNOWN = "Não Informado"
# Natural key of every seeded unknown member; no pipe-joined key equals it.
UNKNOWN_NK = "N/A"
UNKNOWN_KEY = -1

# Tokens read as missing, matched exactly (case-sensitive, before trimming):
# the empty string and the default missing-value markers of CSV readers.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Feed columns, in the delivered header order.
FEED_COLUMNS = (
    "DataNotificacao", "DataCadastro", "DataDiagnostico", "DataColeta_RT_PCR",
    "DataEncerramento", "DataObito", "Classificacao", "Evolucao",
    "CriterioConfirmacao", "StatusNotificacao", "Municipio", "Bairro",
    "FaixaEtaria", "IdadeNaDataNotificacao", "Sexo", "RacaCor", "Escolaridade",
    "Gestante", "Febre", "DificuldadeRespiratoria", "Tosse", "Coriza",
    "DorGarganta", "Diarreia", "Cefaleia", "ComorbidadePulmao",
    "ComorbidadeCardio", "ComorbidadeRenal", "ComorbidadeDiabetes",
    "ComorbidadeTabagismo", "ComorbidadeObesidade", "FicouInternado",
    "ViagemBrasil", "ViagemInternacional", "ProfissionalSaude",
    "PossuiDeficiencia", "MoradorDeRua", "ResultadoRT_PCR",
    "ResultadoTesteRapido", "ResultadoSorologia", "ResultadoSorologia_IGG",
    "TipoTesteRapido",
)

FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_COLUMNS])

# The five date roles: feed column -> fact foreign key (role name in reports).
DATE_ROLES = (
    ("notificacao", "DataNotificacao", "fk_tempo_notificacao"),
    ("cadastro", "DataCadastro", "fk_tempo_cadastro"),
    ("diagnostico", "DataDiagnostico", "fk_tempo_diagnostico"),
    ("encerramento", "DataEncerramento", "fk_tempo_encerramento"),
    ("obito", "DataObito", "fk_tempo_obito"),
)

# Date patterns tried in order; the first that reads the whole value wins.
DATE_PATTERNS = (
    "yyyy-M-d",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyyMMdd",
)
# Years accepted as real dates (the range of nanosecond timestamps).
MIN_YEAR, MAX_YEAR = 1678, 2261

# Calendar of the date dimension, both ends included.
CALENDAR_START = _dt.date(2020, 1, 1)
CALENDAR_END = _dt.date(2026, 12, 31)

# Measure values tested on cleansed text.
CONFIRMED = "CONFIRMADOS"
COVID_DEATH = "ÓBITO PELO COVID-19"
OTHER_DEATH = "ÓBITO POR OUTRAS CAUSAS"
RECOVERED = "CURA"
YES = "SIM"
OPEN_STATUS = "EM ABERTO"

# Health region of a municipality that no assignment covers.
OTHER_REGION = "OUTRAS REGIONAIS"
STATE = "ES"
# Start of the first version of every location, and the open end of a version.
FIRST_VALID_DAY = _dt.date(2020, 1, 1)
OPEN_END_DAY = _dt.date(9999, 12, 31)
UNKNOWN_DAY = _dt.date(1900, 1, 1)

# Fact measures: column -> (feed column, cleansed value that sets it to 1).
MEASURES = (
    ("qtd_confirmados", "Classificacao", CONFIRMED),
    ("qtd_obitos", "Evolucao", COVID_DEATH),
    ("qtd_obitos_outros", "Evolucao", OTHER_DEATH),
    ("qtd_curados", "Evolucao", RECOVERED),
)

# Reconciliation metrics: name -> fact measure summed on the target side
# (None counts rows).
CONTROL_METRICS = (
    ("rows", None),
    ("confirmed", "qtd_confirmados"),
    ("covid_deaths", "qtd_obitos"),
    ("other_deaths", "qtd_obitos_outros"),
    ("recovered", "qtd_curados"),
)

# Comorbidity labels of the reports and their feed / warehouse columns.
COMORBIDITIES = (
    ("Pulmão", "Pulmao", "ComorbidadePulmao", "comorbidade_pulmao"),
    ("Cardio", "Cardio", "ComorbidadeCardio", "comorbidade_cardio"),
    ("Renal", "Renal", "ComorbidadeRenal", "comorbidade_renal"),
    ("Diabetes", "Diabetes", "ComorbidadeDiabetes", "comorbidade_diabetes"),
    ("Tabagismo", "Tabagismo", "ComorbidadeTabagismo", "comorbidade_tabagismo"),
    ("Obesidade", "Obesidade", "ComorbidadeObesidade", "comorbidade_obesidade"),
)

SYMPTOMS = (
    "febre", "dificuldade_respiratoria", "tosse", "coriza", "dor_garganta",
    "diarreia", "cefaleia",
)


@dataclass(frozen=True)
class DimensionSpec:
    """An insert-only dimension: distinct combinations of feed attributes."""

    table: str
    key: str
    natural_key: str
    # (feed column, warehouse column) in natural-key order
    attributes: tuple[tuple[str, str], ...]
    fact_key: str
    # short name used by audits
    label: str = field(default="")

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(w for _, w in self.attributes)

    @property
    def feed_columns(self) -> tuple[str, ...]:
        return tuple(f for f, _ in self.attributes)

    def schema(self) -> T.StructType:
        fields = [T.StructField(self.key, T.LongType())]
        fields += [T.StructField(c, T.StringType()) for c in self.columns]
        fields.append(T.StructField(self.natural_key, T.StringType()))
        return T.StructType(fields)


def _snake(name: str) -> str:
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i and not name[i - 1].isupper() and name[i - 1] != "_":
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


PATIENT = DimensionSpec(
    table="dim_paciente", key="sk_paciente", natural_key="nk_paciente",
    attributes=(
        ("FaixaEtaria", "faixa_etaria"), ("Sexo", "sexo"), ("RacaCor", "raca_cor"),
        ("Escolaridade", "escolaridade"), ("Gestante", "gestante"),
        ("ProfissionalSaude", "profissional_saude"),
        ("PossuiDeficiencia", "possui_deficiencia"), ("MoradorDeRua", "morador_de_rua"),
    ),
    fact_key="fk_paciente", label="paciente",
)

EXAM = DimensionSpec(
    table="dim_exame", key="sk_exame", natural_key="nk_exame",
    attributes=(
        ("ResultadoRT_PCR", "resultado_rt_pcr"),
        ("ResultadoTesteRapido", "resultado_teste_rapido"),
        ("ResultadoSorologia", "resultado_sorologia"),
        ("ResultadoSorologia_IGG", "resultado_sorologia_igg"),
        ("TipoTesteRapido", "tipo_teste_rapido"),
    ),
    fact_key="fk_exame", label="exame",
)

OUTCOME = DimensionSpec(
    table="dim_classificacao_evolucao", key="sk_classificacao_evolucao",
    natural_key="nk_classificacao_evolucao",
    attributes=(
        ("Classificacao", "classificacao"), ("Evolucao", "evolucao"),
        ("CriterioConfirmacao", "criterio_confirmacao"),
        ("StatusNotificacao", "status_notificacao"),
    ),
    fact_key="fk_classificacao_evolucao", label="classificacao_evolucao",
)

_CLINICAL_FEED = (
    "Febre", "DificuldadeRespiratoria", "Tosse", "Coriza", "DorGarganta",
    "Diarreia", "Cefaleia", "ComorbidadePulmao", "ComorbidadeCardio",
    "ComorbidadeRenal", "ComorbidadeDiabetes", "ComorbidadeTabagismo",
    "ComorbidadeObesidade", "FicouInternado", "ViagemBrasil", "ViagemInternacional",
)

CLINICAL = DimensionSpec(
    table="dim_clinico", key="sk_clinico", natural_key="nk_clinico",
    attributes=tuple((c, _snake(c)) for c in _CLINICAL_FEED),
    fact_key="fk_clinico", label="clinico",
)

PROFILE_DIMENSIONS = (PATIENT, EXAM, OUTCOME, CLINICAL)

# Location: the natural key is the pair, the tracked attribute the region.
LOCATION = DimensionSpec(
    table="dim_localidade", key="sk_localidade", natural_key="nk_localidade",
    attributes=(("Municipio", "municipio"), ("Bairro", "bairro")),
    fact_key="fk_localidade", label="localidade",
)
LOCATION_TRACKED = "regional_saude"

LOCATION_SCHEMA = T.StructType([
    T.StructField("sk_localidade", T.LongType()),
    T.StructField("municipio", T.StringType()),
    T.StructField("bairro", T.StringType()),
    T.StructField("regional_saude", T.StringType()),
    T.StructField("estado", T.StringType()),
    T.StructField("nk_localidade", T.StringType()),
    T.StructField("data_inicio", T.DateType()),
    T.StructField("data_fim", T.DateType()),
    T.StructField("versao", T.IntegerType()),
    T.StructField("flg_atual", T.BooleanType()),
])

# As stored: with the start of the region's assignment, which the first version of a pair doesn't show.
STORED_LOCATION_SCHEMA = T.StructType([*LOCATION_SCHEMA, T.StructField("valido_de", T.DateType())])

DATE_SCHEMA = T.StructType([
    T.StructField("sk_tempo", T.IntegerType()),
    T.StructField("data", T.DateType()),
    T.StructField("ano", T.IntegerType()),
    T.StructField("mes", T.IntegerType()),
    T.StructField("mes_nome", T.StringType()),
    T.StructField("dia", T.IntegerType()),
    T.StructField("dia_semana", T.IntegerType()),
    T.StructField("dia_semana_nome", T.StringType()),
    T.StructField("trimestre", T.IntegerType()),
    T.StructField("semestre", T.IntegerType()),
    T.StructField("ano_mes", T.StringType()),
])

FACT_SCHEMA = T.StructType(
    [T.StructField("id_notificacao", T.LongType())]
    + [T.StructField(fk, T.IntegerType()) for _, _, fk in DATE_ROLES]
    + [T.StructField(d.fact_key, T.LongType()) for d in (LOCATION, *PROFILE_DIMENSIONS)]
    + [T.StructField(c, T.IntegerType()) for c in (
        "idade_anos", "qtd_notificacao", "qtd_confirmados", "qtd_obitos",
        "qtd_obitos_outros", "qtd_curados")]
)

DIM_DATE_TABLE = "dim_tempo"
FACT_TABLE = "fato_notificacoes"
WAREHOUSE_TABLES = (
    DIM_DATE_TABLE, LOCATION.table, PATIENT.table, EXAM.table, OUTCOME.table,
    CLINICAL.table, FACT_TABLE,
)

REGION_RULE_SCHEMA = T.StructType([
    T.StructField("municipio", T.StringType()),
    T.StructField("regional_saude", T.StringType()),
    T.StructField("valido_de", T.DateType()),
    T.StructField("valido_ate", T.DateType()),
])

# Delivery files: one row per physical line.
DELIVERY_LINE_SCHEMA = T.StructType([
    T.StructField("arquivo", T.StringType(), False),
    T.StructField("linha", T.LongType(), False),
    T.StructField("conteudo", T.BinaryType(), False),
])

# Rows per batch of a batched load.
BATCH_ROWS = 500_000
