"""Hourly metrics brought up to date with captured transaction changes.

Only hours in which a changed transaction started can differ, so only their
transactions are counted anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.functions.measures import hour_of
from txlens.operators.changes import apply_transaction_updates
from txlens.operators.rollups import hourly_metrics
from txlens.sources.tables import one_per_transaction

TS = "timestamp_inicio"
HOUR = ["fecha", "hora"]
#: Compared figures: their name in the report and in the hourly table.
REPORTED = {"exitosas": "num_transacciones_exitosas", "fallidas": "num_transacciones_fallidas",
            "tasa_error": "tasa_error", "tiempo_promedio": "tiempo_promedio_procesamiento"}


def _with_hour(tx: DataFrame) -> DataFrame:
    return tx.withColumn("fecha", F.to_date(TS)).withColumn("hora", hour_of(TS))


def touched_hours(tx: DataFrame, updates: DataFrame) -> DataFrame:
    """The hours (fecha, hora) in which transactions with ``updates`` started."""
    ids = updates.select("transaction_id").distinct()
    return _with_hour(tx.select("transaction_id", TS)).join(ids, "transaction_id", "left_semi").select(*HOUR).distinct()


def restated_hours(tx: DataFrame, updates: DataFrame, hours: DataFrame) -> DataFrame:
    """:func:`hourly_metrics` of ``hours`` after all ``updates``.  Hours are
    calendar hours, so their list is small."""
    columns = ["transaction_id", *[c for c in tx.columns if c not in ("transaction_id", *HOUR)]]
    rows = _with_hour(tx).join(F.broadcast(hours), HOUR, "left_semi").select(*columns)
    new = apply_transaction_updates(rows, updates).select("transaction_id", "estado", "tiempo_procesamiento")
    kept = one_per_transaction(rows, TS, "user_id", "monto_usd", "comision_usd", "requiere_validacion_manual", "flagged_fraude", "tipo_operacion")
    return hourly_metrics(kept.join(new, "transaction_id"))


def compared_dates(stored: DataFrame, restated: DataFrame) -> DataFrame:
    """All hours of the dates that ``restated`` touches, with the columns of
    ``stored``: restated where they are, else as stored.  ``antes`` holds the
    stored row and ``cambia`` tells whether any column differs."""
    values = [c for c in stored.columns if c not in HOUR]
    before = stored.join(F.broadcast(restated.select("fecha").distinct()), "fecha", "left_semi").select(*HOUR, F.struct(*values).alias("antes"))
    after = restated.select(*HOUR, F.struct(*values).alias("despues"))
    both = before.join(after, HOUR, "full").withColumn("despues", F.coalesce("despues", "antes"))
    return both.select(*HOUR, "despues.*", "antes", (~F.col("antes").eqNullSafe(F.col("despues"))).alias("cambia"))


def restatement_report(compared: DataFrame) -> DataFrame:
    """The hours that changed, with their figures before and after."""
    pairs = [c for name, column in REPORTED.items() for c in (F.col(f"antes.{column}").alias(f"{name}_antes"), F.col(column).alias(f"{name}_despues"))]
    return compared.where("cambia").select(*HOUR, "num_transacciones", *pairs)
