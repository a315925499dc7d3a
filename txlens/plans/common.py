"""Readers shared by the jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from txlens.session import apply_recommended_conf
from txlens.sources.tables import read_table


def source_key(source: str) -> str:
    """A short name for the folder ``source``, for tables that are kept per source."""
    return hashlib.sha1(source.encode()).hexdigest()[:16]


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    apply_recommended_conf(spark)
    return read_table(spark, source, name)


def transactions(spark: SparkSession, source: str) -> DataFrame:
    return table(spark, source, "transacciones")


def users(spark: SparkSession, source: str) -> DataFrame:
    return table(spark, source, "usuarios")
