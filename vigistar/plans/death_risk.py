"""Risk of dying of COVID for confirmed cases, learned from age band, sex and comorbidities."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar import model
from vigistar.plans.report_sources import StarSource
from vigistar.plans.reports import star_source
from vigistar.session import claim_folder, scratch
from vigistar.sources import store

RISK_FACTORS = ["faixa_etaria", "sexo", *[column for *_, column in model.COMORBIDITIES]]


def known_outcomes(src: StarSource) -> DataFrame:
    """id_notificacao, died and the risk factors of confirmed cases that died of COVID or recovered."""
    rows = src.frame(RISK_FACTORS, fact_columns=["id_notificacao", "qtd_confirmados", "qtd_obitos", "qtd_curados"])
    return rows.filter("qtd_confirmados = 1 and (qtd_obitos = 1 or qtd_curados = 1)").select(
        "id_notificacao", F.col("qtd_obitos").cast("int").alias("died"), *RISK_FACTORS)


def fit_death_risk(cases: DataFrame) -> PipelineModel:
    """A logistic model with one weight for each value of each risk factor.

    Cases that agree in all factors and the outcome are counted first, so the
    training table has as many rows as there are profiles, however many cases.
    """
    profiles = cases.groupBy("died", *RISK_FACTORS).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    indexed, encoded = ([f"{c}_{kind}" for c in RISK_FACTORS] for kind in ("index", "vector"))
    return Pipeline(stages=[
        StringIndexer(inputCols=RISK_FACTORS, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(labelCol="died", weightCol="weight", maxIter=500, tol=1e-9),
    ]).fit(profiles)


def score_death_risk(risk_model: PipelineModel, cases: DataFrame) -> DataFrame:
    """The cases with the probability of death; values unseen in training have no weight."""
    scored = risk_model.transform(cases).withColumn("risk", vector_to_array("probability")[1])
    return scored.select(*cases.columns, "risk")


def stored_death_risk(spark: SparkSession, snapshot: store.Snapshot, cases: DataFrame) -> PipelineModel:
    """The model of a published load, learned from ``cases`` and stored beside it when it is first asked for."""
    path = store.load_dir(snapshot.root, snapshot.load_id, "death_risk_model")
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException:
        written = scratch(spark, "death-risk")
        fit_death_risk(cases).save(written)
        claim_folder(spark, written, path)
    return PipelineModel.load(path)


def death_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every confirmed case with known outcome, whether the patient died, and the learned risk."""
    src = star_source(spark, tables_dir)
    cases = known_outcomes(src)
    if cases.isEmpty():
        return cases.select("id_notificacao", "died", F.lit(None).cast("double").alias("risk"))
    return score_death_risk(stored_death_risk(spark, src.snapshot, cases), cases).select("id_notificacao", "died", "risk")
