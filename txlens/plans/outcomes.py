"""Jobs that show what became of transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from txlens.operators import outcomes
from txlens.plans.common import table, transactions, users


def backtest_auto_validation(spark: SparkSession, source: str) -> DataFrame:
    return outcomes.backtest_auto_validation(transactions(spark, source), users(spark, source), table(spark, source, "validaciones"))


def component_impact(spark: SparkSession, source: str) -> DataFrame:
    return outcomes.component_impact(table(spark, source, "logs_sistema"), transactions(spark, source))


def failure_recovery(spark: SparkSession, source: str, hours: int = 24) -> DataFrame:
    return outcomes.failure_recovery(transactions(spark, source), hours)


def measure_change_effect(spark: SparkSession, source: str, change_at: str | dt.datetime = "2024-10-01 00:00:00", days: int = 30) -> DataFrame:
    return outcomes.measure_change_effect(transactions(spark, source), change_at, days)


def latency_attribution(spark: SparkSession, source: str) -> DataFrame:
    return outcomes.latency_attribution(transactions(spark, source))


def state_flow(spark: SparkSession, source: str) -> DataFrame:
    return outcomes.state_flow(transactions(spark, source), table(spark, source, "cambios_transaccion"))
