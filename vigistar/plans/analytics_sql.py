"""Reference SQL for the analyses, audits and load results (DuckDB dialect).

Stated over the input tables registered as views under their names, from
cleansed feed values; the region of a row follows the dated assignment rule
through correlated subqueries on the rule table.
"""

from __future__ import annotations

from vigistar import model
from vigistar.plans.report_sql import _quote, band_order, clean, parsed_date, pct, raw

U = _quote(model.UNKNOWN)
_CAL = "BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'"

# Cleansed rows with parsed dates and the dated region of each row.
_TAGGED = f"""
feed AS (
  SELECT {clean('Municipio')} AS municipio, {clean('Bairro')} AS bairro,
         {clean('Classificacao')} AS classificacao, {clean('Evolucao')} AS evolucao,
         {clean('StatusNotificacao')} AS status, {clean('ResultadoRT_PCR')} AS rt_pcr,
         {parsed_date('DataNotificacao')} AS d_notif, {parsed_date('DataCadastro')} AS d_reg,
         {parsed_date('DataEncerramento')} AS d_close
  FROM notificacoes),
tagged AS (
  SELECT f.*, coalesce(
    (SELECT r.regional_saude FROM regionais r WHERE r.municipio = f.municipio AND f.d_notif IS NOT NULL
       AND r.valido_de <= f.d_notif ORDER BY r.valido_de DESC LIMIT 1),
    (SELECT r.regional_saude FROM regionais r WHERE r.municipio = f.municipio AND f.d_notif IS NOT NULL
       ORDER BY r.valido_de ASC LIMIT 1),
    (SELECT r.regional_saude FROM regionais r WHERE r.municipio = f.municipio AND f.d_notif IS NULL
       ORDER BY r.valido_de DESC LIMIT 1),
    {_quote(model.OTHER_REGION)}) AS regional_saude
  FROM feed f)
"""

MUNICIPALITY_SCORECARD_SQL = f"""
SELECT municipio, CAST(count(*) AS BIGINT) AS total, CAST(count_if(c) AS BIGINT) AS confirmed,
       CAST(count_if(dd) AS BIGINT) AS deaths, CAST(count_if(rc) AS BIGINT) AS recovered,
       {pct('count_if(dd)', 'count_if(c)')} AS fatality_pct
FROM (SELECT {clean('Municipio')} AS municipio, {clean('Classificacao')} = 'CONFIRMADOS' AS c,
             {clean('Evolucao')} = {_quote(model.COVID_DEATH)} AS dd, {clean('Evolucao')} = 'CURA' AS rc
      FROM notificacoes) t
GROUP BY municipio
"""

MONTHLY_BY_REGION_SQL = f"""
WITH {_TAGGED}
SELECT regional_saude, strftime(d_notif, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n,
       CAST(count_if(classificacao = 'CONFIRMADOS') AS BIGINT) AS confirmed,
       CAST(count_if(evolucao = {_quote(model.COVID_DEATH)}) AS BIGINT) AS deaths
FROM tagged WHERE d_notif {_CAL}
GROUP BY 1, 2
"""

MONTHLY_BY_DATE_ROLE_SQL = " UNION ALL ".join(
    f"SELECT '{role}' AS role, strftime(d, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n "
    f"FROM (SELECT {parsed_date(col)} AS d FROM notificacoes) t WHERE d {_CAL} GROUP BY 2"
    for role, col, _ in model.DATE_ROLES)

FATALITY_BY_AGE_SEX_SQL = f"""
SELECT age_band, sexo, {band_order('age_band')} AS band_order,
       CAST(count_if(c) AS BIGINT) AS confirmed, CAST(count_if(dd) AS BIGINT) AS deaths,
       {pct('count_if(dd)', 'count_if(c)')} AS fatality_pct
FROM (SELECT {clean('FaixaEtaria')} AS age_band, {clean('Sexo')} AS sexo,
             {clean('Classificacao')} = 'CONFIRMADOS' AS c,
             {clean('Evolucao')} = {_quote(model.COVID_DEATH)} AS dd FROM notificacoes) t
GROUP BY age_band, sexo
"""

COMORBIDITY_FATALITY_SQL = " UNION ALL ".join(
    f"SELECT {_quote(label)} AS comorbidity, {flag} AS present, CAST(count(*) AS BIGINT) AS confirmed, "
    f"CAST(count_if(dd) AS BIGINT) AS deaths, {pct('count_if(dd)', 'count(*)')} AS fatality_pct "
    f"FROM (SELECT {clean(col)} AS v, {clean('Evolucao')} = {_quote(model.COVID_DEATH)} AS dd "
    f"FROM notificacoes WHERE {clean('Classificacao')} = 'CONFIRMADOS') t "
    f"WHERE (v = 'SIM') = {flag}"
    for label, _, col, _ in model.COMORBIDITIES for flag in ("true", "false"))

_YES = "count_if(v = 'SIM')"

SYMPTOM_PREVALENCE_CONFIRMED_SQL = " UNION ALL ".join(
    f"SELECT '{w}' AS symptom, CAST(count(*) AS BIGINT) AS confirmed, "
    f"CAST(count_if(v = 'SIM') AS BIGINT) AS n_yes, CAST(count_if(v = {U}) AS BIGINT) AS n_unknown, "
    f"{pct(_YES, 'count(*)')} AS pct "
    f"FROM (SELECT {clean(f)} AS v FROM notificacoes WHERE {clean('Classificacao')} = 'CONFIRMADOS') t"
    for f, w in model.CLINICAL.attributes if w in model.SYMPTOMS)

TEST_POSITIVITY_MONTHLY_SQL = f"""
SELECT strftime(d, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS tested,
       CAST(count_if(r = 'POSITIVO') AS BIGINT) AS positive,
       {pct("count_if(r = 'POSITIVO')", 'count(*)')} AS positivity_pct
FROM (SELECT {clean('ResultadoRT_PCR')} AS r, {parsed_date('DataNotificacao')} AS d FROM notificacoes) t
WHERE r IN ('POSITIVO', 'NEGATIVO') AND d {_CAL}
GROUP BY 1
"""

OPEN_CASES_BY_MUNICIPALITY_SQL = f"""
SELECT municipio, CAST(count(*) AS BIGINT) AS n_total, CAST(count_if(o) AS BIGINT) AS n_open,
       min(CASE WHEN o THEN d END) AS oldest_open
FROM (SELECT {clean('Municipio')} AS municipio, {clean('StatusNotificacao')} = 'EM ABERTO' AS o,
             {parsed_date('DataNotificacao')} AS d FROM notificacoes) t
GROUP BY municipio
"""

_CONFIRMED_MONTHLY = f"""
WITH {_TAGGED},
monthly AS (SELECT regional_saude, strftime(d_notif, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS confirmed
            FROM tagged WHERE classificacao = 'CONFIRMADOS' AND d_notif {_CAL} GROUP BY 1, 2)
"""

WEEKLY_CONFIRMED_BY_REGION_SQL = f"""
WITH {_TAGGED}
SELECT regional_saude, strftime(d_notif, '%G-W%V') AS week, CAST(count(*) AS BIGINT) AS confirmed
FROM tagged WHERE classificacao = 'CONFIRMADOS' AND d_notif {_CAL}
GROUP BY 1, 2
"""

CUMULATIVE_CONFIRMED_BY_REGION_SQL = _CONFIRMED_MONTHLY + """
SELECT regional_saude, month, confirmed,
       CAST(sum(confirmed) OVER (PARTITION BY regional_saude ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM monthly
"""

MONTHLY_GROWTH_BY_REGION_SQL = _CONFIRMED_MONTHLY + """
SELECT m.regional_saude, m.month, m.confirmed, CAST(coalesce(p.confirmed, 0) AS BIGINT) AS previous,
       CASE WHEN coalesce(p.confirmed, 0) = 0 THEN NULL
            ELSE CAST(m.confirmed - p.confirmed AS DOUBLE) / p.confirmed * 100 END AS growth_pct
FROM monthly m LEFT JOIN monthly p ON p.regional_saude = m.regional_saude
 AND p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

ROLLING_7DAY_CONFIRMED_SQL = f"""
WITH {_TAGGED},
daily AS (SELECT regional_saude, d_notif AS day, count(*) AS n FROM tagged
          WHERE classificacao = 'CONFIRMADOS' AND d_notif {_CAL} GROUP BY 1, 2),
days AS (SELECT regional_saude, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
         FROM daily GROUP BY 1),
filled AS (SELECT d.regional_saude, d.day, CAST(coalesce(x.n, 0) AS BIGINT) AS n
           FROM days d LEFT JOIN daily x ON x.regional_saude = d.regional_saude AND x.day = d.day)
SELECT regional_saude, day, n,
       sum(n) OVER (PARTITION BY regional_saude ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM filled
"""

CLOSURE_TIME_BY_MONTH_SQL = f"""
SELECT strftime(dn, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n_closed,
       avg(dc - dn) AS mean_days, CAST(max(dc - dn) AS INTEGER) AS max_days
FROM (SELECT {parsed_date('DataNotificacao')} AS dn, {parsed_date('DataEncerramento')} AS dc FROM notificacoes) t
WHERE dn {_CAL} AND dc IS NOT NULL AND dc >= dn
GROUP BY 1
"""

LATE_REGISTRATIONS_SQL = f"""
SELECT strftime(dr, '%Y-%m') AS reg_month, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count_if(dr - dn > 30) AS BIGINT) AS n_late, CAST(count_if(dr - dn < 0) AS BIGINT) AS n_negative,
       CAST(max(dr - dn) AS INTEGER) AS max_lag
FROM (SELECT {parsed_date('DataNotificacao')} AS dn, {parsed_date('DataCadastro')} AS dr FROM notificacoes) t
WHERE dn IS NOT NULL AND dr IS NOT NULL
GROUP BY 1
"""

UNMAPPED_MUNICIPALITIES_SQL = f"""
SELECT municipio, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT {clean('Municipio')} AS municipio FROM notificacoes) t
WHERE municipio NOT IN (SELECT municipio FROM regionais)
GROUP BY municipio
"""

_DATES = ("DataNotificacao", "DataCadastro", "DataDiagnostico", "DataColeta_RT_PCR", "DataEncerramento",
          "DataObito")

DATE_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(v = {U}) AS BIGINT) AS n_missing, "
    f"CAST(count_if(v <> {U} AND d IS NULL) AS BIGINT) AS n_unparseable, "
    f"CAST(count_if(d IS NOT NULL AND NOT (d {_CAL})) AS BIGINT) AS n_outside, "
    f"CAST(count_if(d {_CAL}) AS BIGINT) AS n_valid "
    f"FROM (SELECT {clean(c)} AS v, {parsed_date(c)} AS d FROM notificacoes) t"
    for c in _DATES)

FEED_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(r IS NULL) AS BIGINT) AS n_null, "
    f"CAST(count_if(v = {U}) AS BIGINT) AS n_missing, CAST(count_if(r IS NOT NULL AND r <> v) AS BIGINT) AS n_changed, "
    f"CAST(count(DISTINCT r) AS BIGINT) AS n_distinct_raw, CAST(count(DISTINCT v) AS BIGINT) AS n_distinct_clean "
    f"FROM (SELECT \"{c}\" AS r, {clean(chr(34) + c + chr(34))} AS v FROM notificacoes) t"
    for c in model.FEED_COLUMNS)

_ALL = ", ".join(f'"{c}"' for c in model.FEED_COLUMNS)

REPEATED_FEED_ROWS_SQL = f"""
SELECT municipio, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_extra
FROM (SELECT {clean('Municipio')} AS municipio, count(*) AS copies FROM notificacoes GROUP BY {_ALL}) t
GROUP BY municipio
"""

_TOTALS = f"""
SELECT count(*) AS n_rows,
       count_if({clean('Classificacao')} = 'CONFIRMADOS') AS confirmed,
       count_if({clean('Evolucao')} = {_quote(model.COVID_DEATH)}) AS covid_deaths,
       count_if({clean('Evolucao')} = {_quote(model.OTHER_DEATH)}) AS other_deaths,
       count_if({clean('Evolucao')} = 'CURA') AS recovered
FROM notificacoes
"""

FACT_CONTROL_TOTALS_SQL = f"""
SELECT CAST(n_rows AS BIGINT) AS n_rows, CAST(confirmed AS BIGINT) AS confirmed,
       CAST(covid_deaths AS BIGINT) AS covid_deaths, CAST(other_deaths AS BIGINT) AS other_deaths,
       CAST(recovered AS BIGINT) AS recovered
FROM ({_TOTALS}) t
"""

LOAD_WAREHOUSE_SQL = f"""
WITH t AS ({_TOTALS})
SELECT metric, CAST(n AS BIGINT) AS source_n, CAST(n AS BIGINT) AS target_n, CAST(0 AS BIGINT) AS diff,
       true AS ok
FROM (SELECT 'rows' AS metric, n_rows AS n FROM t UNION ALL SELECT 'confirmed', confirmed FROM t
      UNION ALL SELECT 'covid_deaths', covid_deaths FROM t UNION ALL SELECT 'other_deaths', other_deaths FROM t
      UNION ALL SELECT 'recovered', recovered FROM t) m
"""


def _members(cols) -> str:
    return f"(SELECT count(*) + 1 FROM (SELECT DISTINCT {', '.join(clean(c) for c in cols)} FROM notificacoes) x)"


_TABLE_COUNTS = (
    [("dim_tempo", "2558"),
     ("dim_localidade", f"(SELECT count(*) + 1 FROM (SELECT DISTINCT municipio, bairro, regional_saude FROM tagged) x)")]
    + [(d.table, _members(d.feed_columns)) for d in model.PROFILE_DIMENSIONS]
    + [("fato_notificacoes", "(SELECT count(*) FROM notificacoes)")])

RERUN_AFTER_STOP_SQL = f"WITH {_TAGGED} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({n} AS BIGINT) AS n_rows" for t, n in _TABLE_COUNTS)

WAREHOUSE_INTEGRITY_AUDIT_SQL = f"WITH {_TAGGED} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({n} AS BIGINT) AS n_rows, CAST(0 AS BIGINT) AS duplicate_keys, "
    f"CAST(0 AS BIGINT) AS orphan_refs, CAST(0 AS BIGINT) AS version_faults" for t, n in _TABLE_COUNTS)


def _kpi_pairs(where_raw: str, where_star: str, scope: str) -> str:
    r = (f"SELECT count(*) AS total, count_if(upper({raw('Classificacao')}) = 'CONFIRMADOS') AS confirmed, "
         f"count_if(upper({raw('Evolucao')}) = {_quote(model.COVID_DEATH)}) AS deaths, "
         f"count_if(upper({raw('Evolucao')}) = 'CURA') AS recovered FROM notificacoes {where_raw}")
    s = (f"SELECT count(*) AS total, count_if({clean('Classificacao')} = 'CONFIRMADOS') AS confirmed, "
         f"count_if({clean('Evolucao')} = {_quote(model.COVID_DEATH)}) AS deaths, "
         f"count_if({clean('Evolucao')} = 'CURA') AS recovered FROM notificacoes {where_star}")
    parts = []
    for m in ("total", "confirmed", "deaths", "recovered"):
        parts.append(f"SELECT '{scope}' AS scope, '{m}' AS metric, CAST(r.{m} AS BIGINT) AS raw_n, "
                     f"CAST(s.{m} AS BIGINT) AS star_n, CAST(s.{m} - r.{m} AS BIGINT) AS diff "
                     f"FROM ({r}) r, ({s}) s")
    return " UNION ALL ".join(parts)


COMPARE_KPI_PATHS_SQL = (_kpi_pairs("", "", "all") + " UNION ALL "
                         + _kpi_pairs(f"WHERE upper({raw('Municipio')}) = 'SERRA'",
                                      f"WHERE {clean('Municipio')} = 'SERRA'", "SERRA"))


def _collisions(label: str, cols) -> str:
    c = ", ".join(clean(x) for x in cols)
    names = ", ".join(f"a{i}" for i in range(len(cols)))
    aliased = ", ".join(f"{clean(x)} AS a{i}" for i, x in enumerate(cols))
    return (f"SELECT '{label}' AS dimension, nk, CAST(count(*) AS BIGINT) AS n_tuples, CAST(sum(n) AS BIGINT) AS n_rows "
            f"FROM (SELECT concat_ws('|', {names}) AS nk, count(*) AS n "
            f"FROM (SELECT {aliased} FROM notificacoes) t GROUP BY {names}) g GROUP BY nk HAVING count(*) >= 2")


NATURAL_KEY_COLLISIONS_SQL = " UNION ALL ".join(
    [_collisions("localidade", model.LOCATION.feed_columns)]
    + [_collisions(d.label, d.feed_columns) for d in model.PROFILE_DIMENSIONS])
