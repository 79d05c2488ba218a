"""Reference SQL for the reports, written independently of the Spark code.

Each constant states in plain SQL (DuckDB dialect, over the input tables
registered as views under their names) what one report returns.  Tests run
the Spark job and the SQL on the same tables and compare the results.  The
star reports are stated over cleansed feed values, not over the warehouse,
so the SQL also checks the load: keys must resolve to the right members.
"""

from __future__ import annotations

from vigistar import model
from vigistar.functions.text import WHITE_SPACE


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_quote(t) for t in model.MISSING_TOKENS)
_SPACE = WHITE_SPACE


def raw(c: str) -> str:
    """Raw filling of a feed column."""
    return f"(CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN {_quote(model.RAW_UNKNOWN)} ELSE {c} END)"


def clean(c: str) -> str:
    """Warehouse cleansing of a feed column."""
    return (f"(CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN {_quote(model.UNKNOWN)} "
            f"ELSE coalesce(nullif(upper(trim({c}, {_quote(_SPACE)})), ''), {_quote(model.UNKNOWN)}) END)")


_STRPTIME = ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y/%m/%d", "%m/%d/%Y",
             "%d/%m/%Y", "%Y%m%d")


def parsed_date(c: str) -> str:
    """Date of a cleansed value under the ordered pattern list, null when none reads it."""
    v = clean(c)
    tries = ", ".join(f"try_strptime({v}, {_quote(f)})" for f in _STRPTIME)
    d = f"CAST(coalesce({tries}) AS DATE)"
    return f"(CASE WHEN year({d}) BETWEEN {model.MIN_YEAR} AND {model.MAX_YEAR} THEN {d} END)"


def band_order(c: str) -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_extract({c}, '(\\d+)', 1), '') AS INTEGER), 999)"


def pct(n: str, d: str) -> str:
    return f"(CASE WHEN {d} = 0 THEN 0.0 ELSE CAST({n} AS DOUBLE) / {d} * 100 END)"


def _kpi(where: str, text) -> str:
    return f"""
SELECT CAST(total AS BIGINT) AS total, CAST(confirmed AS BIGINT) AS confirmed,
       CAST(deaths AS BIGINT) AS deaths, CAST(recovered AS BIGINT) AS recovered,
       {pct('deaths', 'confirmed')} AS fatality_pct
FROM (SELECT count(*) AS total,
             count_if(upper({text('Classificacao')}) = {_quote(model.CONFIRMED)}) AS confirmed,
             count_if(upper({text('Evolucao')}) = {_quote(model.COVID_DEATH)}) AS deaths,
             count_if(upper({text('Evolucao')}) = {_quote(model.RECOVERED)}) AS recovered
      FROM notificacoes {where}) t
"""


KPI_SUMMARY_RAW_SQL = _kpi("", raw)
KPI_SUMMARY_SERRA_RAW_SQL = _kpi(f"WHERE upper({raw('Municipio')}) = 'SERRA'", raw)
KPI_SUMMARY_STAR_SQL = _kpi("", clean)
KPI_SUMMARY_SERRA_STAR_SQL = _kpi(f"WHERE {clean('Municipio')} = 'SERRA'", clean)

DATASET_SHAPE_RAW_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (DESCRIBE notificacoes)) AS INTEGER) AS n_columns
FROM notificacoes
"""

DATASET_SHAPE_STAR_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows FROM notificacoes"

_FIELDS = ("DataCadastro", "DataDiagnostico", "DataEncerramento", "DataObito")

MISSING_VALUE_PROFILE_RAW_SQL = " UNION ALL ".join(
    f"SELECT {_quote(f)} AS field, CAST(count_if({raw(f)} = {_quote(model.RAW_UNKNOWN)}) AS BIGINT) AS n_missing FROM notificacoes"
    for f in (*_FIELDS, "Evolucao"))

MISSING_VALUE_PROFILE_STAR_SQL = " UNION ALL ".join(
    [f"SELECT {_quote(f)} AS field, CAST(count_if({parsed_date(f)} IS NULL) AS BIGINT) AS n_missing FROM notificacoes"
     for f in _FIELDS]
    + [f"SELECT 'Evolucao' AS field, CAST(count_if({clean('Evolucao')} = {_quote(model.UNKNOWN)}) AS BIGINT) AS n_missing FROM notificacoes"])

MONTHLY_NOTIFICATIONS_RAW_SQL = f"""
SELECT substr({raw('DataNotificacao')}, 1, 7) AS month, CAST(count(*) AS BIGINT) AS n
FROM notificacoes WHERE {raw('DataNotificacao')} <> {_quote(model.RAW_UNKNOWN)}
GROUP BY 1 ORDER BY 1
"""

MONTHLY_NOTIFICATIONS_STAR_SQL = f"""
SELECT strftime(d, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n
FROM (SELECT {parsed_date('DataNotificacao')} AS d FROM notificacoes) t
WHERE d BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
GROUP BY 1 ORDER BY 1
"""


def _pyramid(text, death: str) -> str:
    return f"""
SELECT age_band, {band_order('age_band')} AS band_order,
       CAST(count_if(sexo = 'M') AS BIGINT) AS male, CAST(count_if(sexo = 'F') AS BIGINT) AS female,
       -CAST(count_if(sexo = 'M') AS BIGINT) AS male_signed
FROM (SELECT {text('FaixaEtaria')} AS age_band, {text('Sexo')} AS sexo, {text('Evolucao')} AS ev
      FROM notificacoes) t
WHERE upper(ev) = {_quote(death)} AND upper(sexo) IN ('M', 'F')
GROUP BY age_band ORDER BY band_order, age_band
"""


DEATH_PYRAMID_RAW_SQL = _pyramid(raw, model.COVID_DEATH)
DEATH_PYRAMID_STAR_SQL = _pyramid(clean, model.COVID_DEATH)


def _comorbidity(text, labels) -> str:
    parts = [f"SELECT {_quote(label)} AS comorbidity, "
             f"CAST(count_if(upper({text(col)}) = 'SIM') AS BIGINT) AS n FROM notificacoes"
             for label, col in labels]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") t ORDER BY n, comorbidity"


COMORBIDITY_PREVALENCE_RAW_SQL = _comorbidity(raw, [(r, f) for _, r, f, _ in model.COMORBIDITIES])
COMORBIDITY_PREVALENCE_STAR_SQL = _comorbidity(clean, [(s, f) for s, _, f, _ in model.COMORBIDITIES])


def _top_outcomes(text, sentinel: str) -> str:
    return f"""
WITH rows AS (SELECT {text('Municipio')} AS municipio, {text('Evolucao')} AS evolucao FROM notificacoes),
top AS (SELECT municipio FROM rows WHERE municipio <> {_quote(sentinel)}
        GROUP BY municipio ORDER BY count(*) DESC, municipio LIMIT 5)
SELECT municipio, evolucao, CAST(count(*) AS BIGINT) AS n
FROM rows WHERE municipio IN (SELECT municipio FROM top)
GROUP BY municipio, evolucao
"""


TOP_MUNICIPALITY_OUTCOMES_RAW_SQL = _top_outcomes(raw, model.RAW_UNKNOWN)
TOP_MUNICIPALITY_OUTCOMES_STAR_SQL = _top_outcomes(clean, model.UNKNOWN)


def _crosstab(text, a: str, b: str, na: str, nb: str, where: str = "") -> str:
    return f"""
SELECT {text(a)} AS {na}, {text(b)} AS {nb}, CAST(count(*) AS BIGINT) AS n
FROM notificacoes {where} GROUP BY 1, 2
"""


RACE_BY_SEX_RAW_SQL = _crosstab(raw, "RacaCor", "Sexo", "raca_cor", "sexo")
RACE_BY_SEX_STAR_SQL = _crosstab(clean, "RacaCor", "Sexo", "raca_cor", "sexo")
RAPID_TEST_RESULTS_RAW_SQL = _crosstab(
    raw, "TipoTesteRapido", "ResultadoTesteRapido", "tipo_teste_rapido", "resultado_teste_rapido",
    f"WHERE {raw('TipoTesteRapido')} <> {_quote(model.RAW_UNKNOWN)}")
RAPID_TEST_RESULTS_STAR_SQL = _crosstab(
    clean, "TipoTesteRapido", "ResultadoTesteRapido", "tipo_teste_rapido", "resultado_teste_rapido",
    f"WHERE {clean('TipoTesteRapido')} <> {_quote(model.UNKNOWN)}")


def _hospitalization(text, sentinel: str) -> str:
    return f"""
SELECT age_band, {band_order('age_band')} AS band_order,
       CAST(count_if(upper(h) = 'SIM') AS BIGINT) AS hospitalized, CAST(count(*) AS BIGINT) AS total,
       {pct("count_if(upper(h) = 'SIM')", 'count(*)')} AS pct
FROM (SELECT {text('FaixaEtaria')} AS age_band, {text('FicouInternado')} AS h FROM notificacoes) t
WHERE h <> {_quote(sentinel)}
GROUP BY age_band ORDER BY band_order, age_band
"""


HOSPITALIZATION_RATE_RAW_SQL = _hospitalization(raw, model.RAW_UNKNOWN)
HOSPITALIZATION_RATE_STAR_SQL = _hospitalization(clean, model.UNKNOWN)


def _health_worker(text) -> str:
    return f"""
SELECT answer, CAST(n AS BIGINT) AS n, CAST(n AS DOUBLE) / sum(n) OVER () * 100 AS pct
FROM (SELECT {text('ProfissionalSaude')} AS answer, count(*) AS n FROM notificacoes GROUP BY 1) t
ORDER BY n DESC, answer
"""


HEALTH_WORKER_SHARE_RAW_SQL = _health_worker(raw)
HEALTH_WORKER_SHARE_STAR_SQL = _health_worker(clean)
