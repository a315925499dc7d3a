"""Jobs for the bottleneck, distribution, rule and projection reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txlens.operators import bottlenecks as B
from txlens.operators import distributions as D
from txlens.operators import projections as P
from txlens.operators import rules as RL
from txlens.plans.common import transactions as _tx
from txlens.plans.common import users as _users
from txlens.session import new_run_path
from txlens.sources.files import export_csv, write_parquet


def _exported(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    """Compute a report once, export it as one CSV with a header, and return it."""
    path = new_run_path(spark, name)
    write_parquet(report.coalesce(1), f"{path}/datos")
    report = spark.read.schema(report.schema).parquet(f"{path}/datos")
    export_csv(report, f"{path}/csv", skip_empty=False)
    return report


# ------------------------------------------------------------- bottlenecks

def period_profile(spark: SparkSession, source: str) -> DataFrame:
    return B.period_profile(_tx(spark, source))


def peak_hour_cost(spark: SparkSession, source: str) -> DataFrame:
    return B.peak_hour_cost(_tx(spark, source))


def manual_review_profile(spark: SparkSession, source: str) -> DataFrame:
    return B.manual_review_profile(_tx(spark, source))


def manual_review_cost(spark: SparkSession, source: str) -> DataFrame:
    return B.manual_review_cost(_tx(spark, source))


def payment_method_profile(spark: SparkSession, source: str) -> DataFrame:
    return B.payment_method_profile(_tx(spark, source))


def payment_method_cost(spark: SparkSession, source: str) -> DataFrame:
    return B.payment_method_cost(_tx(spark, source))


def slow_profile(spark: SparkSession, source: str) -> DataFrame:
    return B.slow_profile(_tx(spark, source))


def slow_breakdown(spark: SparkSession, source: str) -> DataFrame:
    return B.slow_breakdown(_tx(spark, source))


def slow_tail_cost(spark: SparkSession, source: str) -> DataFrame:
    return B.slow_tail_cost(_tx(spark, source))


def saturation_score(spark: SparkSession, source: str) -> DataFrame:
    return B.saturation_score(_tx(spark, source))


def critical_hours(spark: SparkSession, source: str) -> DataFrame:
    return B.critical_hours(_tx(spark, source))


def bottleneck_report(spark: SparkSession, source: str) -> DataFrame:
    """The four-row report, also exported as one CSV with a header."""
    return _exported(spark, B.bottleneck_report(_tx(spark, source)), "bottleneck_report")


def bottleneck_report_extended(spark: SparkSession, source: str) -> DataFrame:
    return B.bottleneck_report_extended(_tx(spark, source))


# ----------------------------------------------------------- distributions

def activity_heatmap(spark: SparkSession, source: str) -> DataFrame:
    return D.activity_heatmap(_tx(spark, source))


def latency_histogram(spark: SparkSession, source: str) -> DataFrame:
    return D.latency_histogram(_tx(spark, source))


def latency_histogram_by_asset(spark: SparkSession, source: str) -> DataFrame:
    return D.latency_histogram_by_asset(_tx(spark, source))


def latency_shift_histogram(spark: SparkSession, source: str) -> DataFrame:
    return D.latency_shift_histogram(_tx(spark, source))


def latency_box_stats(spark: SparkSession, source: str) -> DataFrame:
    return D.latency_box_stats(_tx(spark, source))


def latency_ecdf(spark: SparkSession, source: str) -> DataFrame:
    return D.latency_ecdf(_tx(spark, source))


def asset_health(spark: SparkSession, source: str) -> DataFrame:
    return D.asset_health(_tx(spark, source))


def top_failure_reasons(spark: SparkSession, source: str) -> DataFrame:
    return D.top_failure_reasons(_tx(spark, source))


def hourly_dashboard(spark: SparkSession, source: str) -> DataFrame:
    return D.hourly_dashboard(_tx(spark, source))


def category_counts(spark: SparkSession, source: str) -> DataFrame:
    return D.category_counts(_users(spark, source), _tx(spark, source))


def describe_latency(spark: SparkSession, source: str) -> DataFrame:
    return D.describe_latency(_tx(spark, source))


def approx_hourly_latency_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return D.approx_hourly_latency_quantiles(_tx(spark, source))


def approx_daily_active_users(spark: SparkSession, source: str) -> DataFrame:
    return D.approx_daily_active_users(_tx(spark, source))


# ------------------------------------------------------------------ rules

def auto_validate(spark: SparkSession, source: str) -> DataFrame:
    return RL.auto_validate(_tx(spark, source), _users(spark, source))


def validation_stats(spark: SparkSession, source: str) -> DataFrame:
    return RL.validation_stats(RL.auto_validate(_tx(spark, source), _users(spark, source)))


def assign_priority(spark: SparkSession, source: str) -> DataFrame:
    return RL.assign_priority(_tx(spark, source), _users(spark, source))


def priority_workload(spark: SparkSession, source: str) -> DataFrame:
    return RL.priority_workload(_tx(spark, source), _users(spark, source))


# ------------------------------------------------------------ projections

def automation_impact(spark: SparkSession, source: str) -> DataFrame:
    """Before/after comparison, also exported as CSV with a header."""
    return _exported(spark, P.automation_impact(_tx(spark, source), _users(spark, source)), "automation_impact")


def latency_error_projection(spark: SparkSession, source: str) -> DataFrame:
    return P.latency_error_projection(_tx(spark, source))


def kpi_projection(spark: SparkSession, source: str) -> DataFrame:
    return P.kpi_projection(_tx(spark, source), _users(spark, source))
