"""Jobs that look at capacity, limits and what is to come."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from txlens.operators import failures, limits, load
from txlens.plans.common import table, transactions, users
from txlens.session import new_run_path


def concurrent_load(spark: SparkSession, source: str) -> DataFrame:
    return load.concurrent_load(transactions(spark, source))


def forecast_hourly_load(spark: SparkSession, source: str, as_of: str | dt.datetime = "2024-12-01 00:00:00", days: int = 30) -> DataFrame:
    return load.forecast_hourly_load(transactions(spark, source), as_of, days)


def daily_limit_breaches(spark: SparkSession, source: str, since: str | dt.date | None = None, until: str | dt.date | None = None) -> DataFrame:
    return limits.daily_limit_breaches(transactions(spark, source), users(spark, source), table(spark, source, "configuracion_sistema"), since, until)


def predict_failures(spark: SparkSession, source: str, as_of: str | dt.datetime = "2024-12-01 00:00:00", model: str | None = None) -> DataFrame:
    """Score the transactions from ``as_of`` on with the model stored in the folder
    ``model``; by default one is first learnt from those before and stored."""
    tx, known = transactions(spark, source), users(spark, source)
    if model is None:
        model = new_run_path(spark, "modelo_fallos")
        failures.fit_failures(tx, known, as_of).save(model)
    return failures.score_failures(PipelineModel.load(model), tx, known, as_of)
