"""The nightly refresh: incoming batch, captured changes, tables and reports in one run."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.functions.measures import count_where, is_fail, is_ok, money
from txlens.operators import analyses, bottlenecks
from txlens.operators import changes as CH
from txlens.operators.rollups import hourly_metrics
from txlens.plans.common import source_key, table, transactions, users
from txlens.plans.maintenance import BATCH_AS_OF
from txlens.schemas import TRANSACTION_COLUMNS
from txlens.session import work_path
from txlens.sources.copies import next_copy
from txlens.sources.files import export_csv, write_parquet
from txlens.sources.loaders import classify_transactions
from txlens.sources.tables import conform, mark_unique, read_clean_transactions

AMBIGUOUS = "filas_distintas"
HOURLY_REPORTS = (analyses.worst_hours, analyses.high_error_days, analyses.capacity_by_hour)


def new_transactions(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of a classified ``batch`` whose id isn't ``stored``.  An id that passes
    the rules with rows that differ is rejected whole, as none can be preferred."""
    fresh = batch.join(stored.select("transaction_id"), "transaction_id", "left_anti")
    unclear = fresh.where("regla is null").groupBy("transaction_id").count().where("count > 1").select("transaction_id", F.lit(AMBIGUOUS).alias("_regla"))
    return fresh.join(unclear, "transaction_id", "left").withColumn("regla", F.coalesce("regla", "_regla")).select(*batch.columns)


def resent_differences(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids that the batch sends again with other values, and the columns that differ."""
    columns = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"]
    both = batch.select("transaction_id", F.struct(*columns).alias("new")).join(stored.select("transaction_id", F.struct(*columns).alias("old")), "transaction_id")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in columns]))
    return (both.select("transaction_id", F.explode(differing).alias("columna")).groupBy("transaction_id")
            .agg(F.array_sort(F.collect_set("columna")).alias("columnas")))


def nightly_refresh(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Load the incoming batch beside the stored transactions, apply the captured
    changes to both, renew the users, the hourly table and the reports, and return
    control totals per date.

    Everything is written beside the tables of the run before and counts from when
    the totals are written, last of all: :func:`txlens.sources.copies.read_copy` reads
    from ``root`` the tables ``transacciones``, ``usuarios``, ``metricas_operativas``,
    ``cuarentena`` (rejected rows with the rule they break) and ``reenvios`` (ids sent
    again with other values) of the last complete run.
    """
    root = root or work_path(spark, "nightly", source_key(source))
    path, number = next_copy(spark, root)
    people, updates = users(spark, source), table(spark, source, "cambios_transaccion")
    batch = conform(table(spark, source, "transacciones_lote"), "transacciones_lote", BATCH_AS_OF)

    sent = {"guardadas": classify_transactions(transactions(spark, source), people), "lote": classify_transactions(batch, people)}
    sent = {name: df.persist(StorageLevel.DISK_ONLY) for name, df in sent.items()}
    try:
        stored = sent["guardadas"].where("regla is null").drop("regla")
        new = new_transactions(sent["lote"], stored)
        rejected = sent["guardadas"].where("regla is not null").unionByName(new.where("regla is not null"))
        write_parquet(rejected, f"{path}/cuarentena")
        write_parquet(resent_differences(sent["lote"], stored), f"{path}/reenvios")
        new = new.where("regla is null").drop("regla")
        write_parquet(new.groupBy(F.to_date("timestamp_inicio").alias("fecha")).agg(F.count(F.lit(1)).alias("nuevas")), f"{path}/nuevas")

        before = mark_unique(stored.unionByName(new))
        changed = CH.apply_transaction_updates(before, updates)
        rest = [c for c in TRANSACTION_COLUMNS if c == "transaction_id" or c not in changed.columns]
        after = before.select(*rest).join(changed, "transaction_id").select(*TRANSACTION_COLUMNS, F.to_date("timestamp_inicio").alias("fecha"))
        write_parquet(after, f"{path}/transacciones", ["fecha"], large=True)
        stats = CH.update_user_stats(people, before, updates)
        renewed = people.drop(*[c for c in stats.columns if c != "user_id"]).join(stats, "user_id").select(*people.columns)
        write_parquet(renewed, f"{path}/usuarios")
    finally:
        for df in sent.values():
            df.unpersist()

    tx = read_clean_transactions(spark, f"{path}/transacciones")
    write_parquet(hourly_metrics(tx), f"{path}/metricas_operativas", ["fecha"])
    hours = spark.read.parquet(f"{path}/metricas_operativas")
    export_csv(bottlenecks.bottleneck_report(tx), f"{path}/informes/bottleneck_report", skip_empty=False)
    for report in HOURLY_REPORTS:
        export_csv(report(hours), f"{path}/informes/{report.__name__}", skip_empty=False)

    totals = tx.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("num_transacciones"), count_where(is_ok()).alias("exitosas"), count_where(is_fail()).alias("fallidas"),
        money(F.sum("monto_usd")).alias("volumen_total_usd"), F.avg("tiempo_procesamiento").alias("tiempo_promedio_seg"))
    totals = totals.join(spark.read.schema("fecha date, nuevas long").parquet(f"{path}/nuevas"), "fecha", "left").fillna(0, "nuevas")
    columns = ["fecha", "num_transacciones", "nuevas", "exitosas", "fallidas", "volumen_total_usd", "tiempo_promedio_seg"]
    write_parquet(totals.select(*columns, F.lit(number).alias("copia")).coalesce(1), f"{path}/informe")
    return spark.read.parquet(f"{path}/informe").select(*columns)
