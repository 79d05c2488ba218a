"""Parameterised SQL over the published star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigistar import model
from vigistar.plans.warehouse import star_snapshot
from vigistar.sources import store

# Headline indicators of one municipality, the filter bound as a parameter.
MUNICIPALITY_KPIS_SQL = """
SELECT l.municipio,
       count(*) AS total,
       sum(f.qtd_confirmados) AS confirmed,
       sum(f.qtd_obitos) AS deaths,
       sum(f.qtd_curados) AS recovered,
       coalesce(try_divide(sum(f.qtd_obitos), sum(f.qtd_confirmados)) * 100, 0.0) AS fatality_pct
FROM fato_notificacoes f
JOIN dim_localidade l ON f.fk_localidade = l.sk_localidade
WHERE l.municipio = upper(trim(:municipio))
GROUP BY l.municipio
"""


def register_views(spark: SparkSession, snap: store.Snapshot) -> None:
    """Expose every published table as a temporary view under its table name."""
    for table in model.WAREHOUSE_TABLES:
        snap.read(spark, table).createOrReplaceTempView(table)


def query_warehouse(spark: SparkSession, snap: store.Snapshot, sql: str,
                    params: dict | None = None) -> DataFrame:
    """Run SQL with named parameters (``:name``) bound, never spliced into the text."""
    register_views(spark, snap)
    return spark.sql(sql, args=params or {})


def warehouse_sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline indicators for SERRA through parameterised SQL on the star."""
    return query_warehouse(spark, star_snapshot(spark, tables_dir), MUNICIPALITY_KPIS_SQL,
                           {"municipio": "serra"})
