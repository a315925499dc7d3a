"""Streaming jobs: run each stream over a source folder until everything
available is processed, then return the table it keeps current.

Checkpoints and output tables live under the shared checkpoint folder,
keyed by the source, so running a job again resumes from its checkpoint
instead of counting rows twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txlens.plans.common import source_key, table
from txlens.session import apply_recommended_conf, work_path
from txlens.streaming import metrics as M
from txlens.streaming.user_stats import run_user_stats


def _root(spark: SparkSession, name: str, source: str) -> str:
    return work_path(spark, "streams", name, source_key(source))


def _current_metrics(spark: SparkSession, source: str, name: str, metrics: Callable[[DataFrame], DataFrame], reach_back: int) -> DataFrame:
    apply_recommended_conf(spark)
    M.use_rocksdb_state(spark)
    root = _root(spark, name, source)
    tx = M.stream_table(spark, source, "transacciones")
    M.keep_current(tx, metrics, f"{root}/piezas", f"{root}/metricas", f"{root}/avance", reach_back).awaitTermination()
    return spark.read.parquet(f"{root}/metricas").drop("fecha")


def stream_hourly_metrics(spark: SparkSession, source: str) -> DataFrame:
    return _current_metrics(spark, source, "metricas_horarias", M.hourly_window_metrics, 0)


def stream_last_hour(spark: SparkSession, source: str) -> DataFrame:
    return _current_metrics(spark, source, "ultima_hora", M.sliding_hour_metrics, 1)


def stream_user_stats(spark: SparkSession, source: str) -> DataFrame:
    apply_recommended_conf(spark)
    root = _root(spark, "estadisticas_usuarios", source)
    changes = M.stream_table(spark, source, "cambios_transaccion")
    run_user_stats(changes, table(spark, source, "usuarios"), table(spark, source, "transacciones"),
                   f"{root}/cambios", f"{root}/tabla", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/tabla")
