"""Row enrichment: columns derived per transaction, one output row per
input row (copies kept).  All of them are projections, so they fuse into the
scan's whole-stage codegen and never shuffle, except the user-tier join."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.functions.measures import hour_of, is_done, period_of
from txlens.operators.analyses import amount_band_left, amount_band_right
from txlens.operators.joins import skew_safe_join

TS = "timestamp_inicio"


def with_time_features(tx: DataFrame) -> DataFrame:
    """Date, hour, weekday (Monday = 0), month and peak-period label of the
    start time; timestamps carry no zone and are not converted."""
    return tx.select(
        "transaction_id", TS,
        F.to_date(TS).alias("fecha"),
        hour_of(TS).alias("hora"),
        F.weekday(TS).alias("dia_semana"),
        F.month(TS).alias("mes"),
        period_of(hour_of(TS)).alias("periodo"))


def with_amount_band(tx: DataFrame) -> DataFrame:
    """Both amount bandings: left-closed (``banda_izq``) and right-closed
    over (0, 50000] (``banda_der``, NULL outside)."""
    return tx.select("transaction_id", "monto_usd",
                     amount_band_left().alias("banda_izq"),
                     amount_band_right().alias("banda_der"))


def with_user_tier(tx: DataFrame, users: DataFrame, done_only: bool = False) -> DataFrame:
    """Transactions of known users with the user's verification tier and
    the start hour; optionally finished rows only."""
    rows = tx.select("transaction_id", "user_id", TS, "estado")
    if done_only:
        rows = rows.where(is_done())
    j = skew_safe_join(rows, users.select("user_id", "nivel_verificacion"), "user_id", "inner", counted=tx)
    return j.select("transaction_id", "user_id", "nivel_verificacion", hour_of(TS).alias("hora"))


def with_pricing(tx: DataFrame, fee_rate: str | float | Decimal = "0.005") -> DataFrame:
    """Quantity = amount / unit price (8 decimals, NULL for a zero price),
    fee = amount x rate (2 decimals), total = amount + fee; exact decimal
    arithmetic, ties rounded away from zero."""
    rate = F.lit(Decimal(str(fee_rate)))
    qty = F.round(F.try_divide(F.col("monto_usd"), F.col("precio_unitario_usd")), 8)
    fee = F.round(F.col("monto_usd") * rate, 2)
    return tx.select(
        "transaction_id",
        qty.cast("decimal(20,8)").alias("cantidad"),
        fee.cast("decimal(10,2)").alias("comision"),
        (F.col("monto_usd") + fee).cast("decimal(15,2)").alias("total"))


def with_risk_flags(tx: DataFrame, manual_over: float = 5000, fraud_over: float = 75) -> DataFrame:
    """Manual review when the amount exceeds ``manual_over``; fraud flag
    when the score exceeds ``fraud_over`` (NULL score, NULL flag)."""
    return tx.select("transaction_id",
                     (F.col("monto_usd") > manual_over).alias("manual"),
                     (F.col("score_fraude") > fraud_over).alias("flagged"))
