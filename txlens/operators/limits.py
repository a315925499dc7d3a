"""Users above the daily limit of their verification tier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.measures import OK, money
from txlens.sources.tables import one_per_transaction

TS = "timestamp_inicio"
#: Setting that holds a tier's limit in USD.
SETTING = "limite_diario_%s_usd"


def tier_limits(settings: DataFrame) -> DataFrame:
    """The limit of each tier (``nivel_verificacion``, ``limite_usd``); settings
    that are not numbers give none."""
    before, after = SETTING.split("%s")
    tier = F.regexp_extract("clave", f"^{before}(.*){after}$", 1)
    limit = F.expr("try_cast(trim(valor) as decimal(15,2))")
    return settings.select(tier.alias("nivel_verificacion"), limit.alias("limite_usd")).where("nivel_verificacion <> '' and limite_usd is not null")


def daily_limit_breaches(tx: DataFrame, users: DataFrame, settings: DataFrame,
                         since: str | dt.date | None = None, until: str | dt.date | None = None) -> DataFrame:
    """Per user and date, a successful volume above the user's limit, and the
    first transaction that took the day's running total above it.

    Amounts are first summed per user and minute.  Only days above their limit go
    on, and each of their minutes starts from the sum of those before it, so a
    heavy user's day is counted out by many tasks at once.
    """
    where = F.col("estado") == OK
    if since is not None:
        where = where & (F.col(TS) >= F.to_date(F.lit(str(since))).cast("timestamp_ntz"))
    if until is not None:
        where = where & (F.col(TS) < F.date_add(F.to_date(F.lit(str(until))), 1).cast("timestamp_ntz"))
    minute = (F.hour(TS) * 60 + F.minute(TS)).alias("minuto")
    rows = one_per_transaction(tx, "user_id", TS, "monto_usd", where=where).select(
        "user_id", F.to_date(TS).alias("fecha"), minute, TS, "transaction_id", "monto_usd")
    minutes = rows.groupBy("user_id", "fecha", "minuto").agg(money(F.sum("monto_usd")).alias("monto"), F.count(F.lit(1)).alias("n"))

    days = minutes.groupBy("user_id", "fecha").agg(money(F.sum("monto")).alias("total_usd"), F.sum("n").alias("num_transacciones"))
    # One limit a tier: a few rows.
    tiers = users.select("user_id", "nivel_verificacion").join(F.broadcast(tier_limits(settings)), "nivel_verificacion")
    above = days.join(tiers, "user_id").where("total_usd > limite_usd")

    before = F.sum("monto").over(Window.partitionBy("user_id", "fecha").orderBy("minuto")) - F.col("monto")
    left = minutes.join(above.select("user_id", "fecha", "limite_usd"), ["user_id", "fecha"]).select(
        "user_id", "fecha", "minuto", (F.col("limite_usd") - before).alias("resto"))
    total = F.sum("monto_usd").over(Window.partitionBy("user_id", "fecha", "minuto").orderBy(TS, "transaction_id"))
    crossing = (rows.join(left, ["user_id", "fecha", "minuto"]).withColumn("suma", total).where("suma > resto")
                .groupBy("user_id", "fecha").agg(F.min(F.struct(TS, "transaction_id"))["transaction_id"].alias("transaccion_cruce")))
    return above.join(crossing, ["user_id", "fecha"]).select(
        "user_id", "fecha", "nivel_verificacion", "limite_usd", "total_usd", money(F.col("total_usd") - F.col("limite_usd")).alias("exceso_usd"),
        "num_transacciones", "transaccion_cruce")
