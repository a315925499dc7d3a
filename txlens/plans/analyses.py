"""Jobs for the standard analyses, views and rollups (one per report)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txlens.operators import analyses as A
from txlens.operators import rollups as R
from txlens.plans.common import transactions as _tx
from txlens.plans.common import users as _users


def overview(spark: SparkSession, source: str) -> DataFrame:
    return A.overview(_tx(spark, source))


def users_by_tier(spark: SparkSession, source: str) -> DataFrame:
    return A.users_by_tier(_users(spark, source))


def top_active_users(spark: SparkSession, source: str) -> DataFrame:
    return A.top_active_users(_users(spark, source))


def latency_by_hour(spark: SparkSession, source: str) -> DataFrame:
    return A.latency_by_hour(_tx(spark, source))


def slow_transactions(spark: SparkSession, source: str) -> DataFrame:
    return A.slow_transactions(_tx(spark, source))


def peak_vs_normal(spark: SparkSession, source: str) -> DataFrame:
    return A.peak_vs_normal(_tx(spark, source))


def by_operation(spark: SparkSession, source: str) -> DataFrame:
    return A.by_operation(_tx(spark, source))


def swap_pairs(spark: SparkSession, source: str) -> DataFrame:
    return A.swap_pairs(_tx(spark, source))


def by_asset(spark: SparkSession, source: str) -> DataFrame:
    return A.by_asset(_tx(spark, source))


def compare_assets(spark: SparkSession, source: str) -> DataFrame:
    return A.compare_assets(_tx(spark, source))


def by_payment_method(spark: SparkSession, source: str) -> DataFrame:
    return A.by_payment_method(_tx(spark, source))


def payment_failures(spark: SparkSession, source: str) -> DataFrame:
    return A.payment_failures(_tx(spark, source))


def failure_reasons(spark: SparkSession, source: str) -> DataFrame:
    return A.failure_reasons(_tx(spark, source))


def errors_by_weekday(spark: SparkSession, source: str) -> DataFrame:
    return A.errors_by_weekday(_tx(spark, source))


def riskiest_segments(spark: SparkSession, source: str) -> DataFrame:
    return A.riskiest_segments(_tx(spark, source))


def manual_review_share(spark: SparkSession, source: str) -> DataFrame:
    return A.manual_review_share(_tx(spark, source))


def fraud_summary(spark: SparkSession, source: str) -> DataFrame:
    return A.fraud_summary(_tx(spark, source))


def repeat_fraud_users(spark: SparkSession, source: str) -> DataFrame:
    return A.repeat_fraud_users(_tx(spark, source), _users(spark, source))


def by_country(spark: SparkSession, source: str) -> DataFrame:
    return A.by_country(_users(spark, source), _tx(spark, source))


def weekly_trend(spark: SparkSession, source: str) -> DataFrame:
    return A.weekly_trend(_tx(spark, source))


def monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    return A.monthly_trend(_tx(spark, source))


def worst_hours(spark: SparkSession, source: str) -> DataFrame:
    return A.worst_hours(_tx(spark, source))


def high_error_days(spark: SparkSession, source: str) -> DataFrame:
    return A.high_error_days(_tx(spark, source))


def capacity_by_hour(spark: SparkSession, source: str) -> DataFrame:
    return A.capacity_by_hour(_tx(spark, source))


def automation_candidates(spark: SparkSession, source: str) -> DataFrame:
    return A.automation_candidates(_tx(spark, source))


def low_risk_savings(spark: SparkSession, source: str) -> DataFrame:
    return A.low_risk_savings(_tx(spark, source))


def trailing_kpis(spark: SparkSession, source: str) -> DataFrame:
    return A.trailing_kpis(_tx(spark, source))


def month_over_month(spark: SparkSession, source: str) -> DataFrame:
    return A.month_over_month(_tx(spark, source))


def user_summary(spark: SparkSession, source: str) -> DataFrame:
    return A.user_summary(_users(spark, source), _tx(spark, source))


def last_hour_metrics(spark: SparkSession, source: str) -> DataFrame:
    return A.last_hour_metrics(_tx(spark, source))


def top_assets(spark: SparkSession, source: str) -> DataFrame:
    return A.top_assets(_tx(spark, source))


def daily_trend(spark: SparkSession, source: str) -> DataFrame:
    return R.daily_trend(_tx(spark, source))


def daily_latency_band(spark: SparkSession, source: str) -> DataFrame:
    return R.daily_latency_band(_tx(spark, source))


def daily_from_hourly(spark: SparkSession, source: str) -> DataFrame:
    return R.daily_from_hourly(_tx(spark, source))


def executive_kpis(spark: SparkSession, source: str) -> DataFrame:
    return R.executive_kpis(_tx(spark, source), _users(spark, source))


def user_retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    return A.user_retention_cohorts(_tx(spark, source), _users(spark, source))


def settlement_lag(spark: SparkSession, source: str) -> DataFrame:
    return A.settlement_lag(_tx(spark, source))
