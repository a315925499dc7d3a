"""Jobs that write tables: loaders, rollup table, snapshots, change
processing, retention and deletes, plus the enrichment and audit jobs.

Written tables go under the shared folder named by ``spark.checkpoint.dir``.
Snapshots that must never be written in place get a fresh path per run;
tables that a re-run must replace (loaders, the metrics table) get a path
derived from the source, and are overwritten whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.operators import changes as CH
from txlens.operators import enrich as EN
from txlens.operators import quality as Q
from txlens.operators.rollups import hourly_metrics as hourly_rollup
from txlens.plans.common import source_key, table
from txlens.plans.common import transactions as _tx
from txlens.plans.common import users as _users
from txlens.schemas import TRANSACTION_COLUMNS
from txlens.session import apply_recommended_conf, new_run_path, work_path
from txlens.sources import loaders as L
from txlens.sources.copies import next_copy
from txlens.sources.files import write_parquet
from txlens.sources.tables import conform as conform_rows
from txlens.sources.tables import one_per_transaction, table_path


def _all_tables(spark: SparkSession, source: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    return {n: table(spark, source, n) for n in names}


# ---------------------------------------------------------------- loaders

#: Tables that snapshots hold.
SNAPSHOTS = ("usuarios", "transacciones", "metricas_operativas")

# Insert time given to the incoming batch's omitted stamp columns.
BATCH_AS_OF = "2025-01-01 00:00:00"


def conform(spark: SparkSession, source: str) -> DataFrame:
    """The incoming transaction batch, read as its files store it, shaped
    into the transactions table's columns, types and defaults."""
    apply_recommended_conf(spark)
    raw = spark.read.parquet(table_path(source, "transacciones_lote"))
    return conform_rows(raw, "transacciones_lote", BATCH_AS_OF)


def ingest_transactions(spark: SparkSession, source: str) -> DataFrame:
    key = source_key(source)
    return L.ingest_transactions(_tx(spark, source), _users(spark, source),
                                 work_path(spark, "tables", key, "transacciones"),
                                 work_path(spark, "quarantine", key, "transacciones"))


def load_users(spark: SparkSession, source: str) -> DataFrame:
    key = source_key(source)
    return L.load_users(_users(spark, source),
                        work_path(spark, "tables", key, "usuarios"),
                        work_path(spark, "quarantine", key, "usuarios"),
                        work_path(spark, "reports", key, "usuarios_duplicados"))


def hourly_metrics(spark: SparkSession, source: str) -> DataFrame:
    """The hourly metrics table, written partitioned by fecha (overwrite)."""
    path = work_path(spark, "tables", source_key(source), "metricas_operativas")
    write_parquet(hourly_rollup(_tx(spark, source)), path, ["fecha"])
    out = spark.read.parquet(path)
    first = ["fecha", "hora"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def snapshot_tables(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Full copies of users, transactions (partitioned by date) and the hourly
    rollup, replacing the previous copies; one row per copy with its row count
    as written.

    They are written beside the previous copies under ``root``, which
    :func:`txlens.sources.copies.read_copy` reads until the new ones are whole."""
    root = root or work_path(spark, "snapshots", source_key(source))
    path, number = next_copy(spark, root)
    tx = _tx(spark, source)
    write_parquet(_users(spark, source), f"{path}/usuarios")
    write_parquet(tx.withColumn("fecha", F.to_date("timestamp_inicio")), f"{path}/transacciones", ["fecha"], large=True)
    write_parquet(hourly_rollup(tx), f"{path}/metricas_operativas", ["fecha"])
    parts = [spark.read.parquet(f"{path}/{name}").agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas") for name in SNAPSHOTS]
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    write_parquet(report.withColumn("copia", F.lit(number)), f"{path}/informe")
    return spark.read.parquet(f"{path}/informe").drop("copia")


# ------------------------------------------------------------ change jobs

def _previous(spark: SparkSession, run: str | None, first: DataFrame) -> tuple[DataFrame, int | None]:
    """The snapshot of an earlier run and the last change that it holds."""
    if run is None:
        return first, None
    return (spark.read.schema(first.schema).parquet(f"{run}/snapshot"),
            spark.read.parquet(f"{run}/progreso").first()["ultimo_cambio_id"])


def _write_run(snapshot: DataFrame, updates: DataFrame, through: int | None, run: str) -> DataFrame:
    """Write a snapshot and the last change that it holds; read it back."""
    write_parquet(snapshot, f"{run}/snapshot")
    last = F.greatest(F.max("cambio_id"), F.lit(through).cast("long"))
    write_parquet(updates.agg(last.alias("ultimo_cambio_id")), f"{run}/progreso")
    return snapshot.sparkSession.read.schema(snapshot.schema).parquet(f"{run}/snapshot")


def apply_transaction_updates(spark: SparkSession, source: str, previous: str | None = None,
                              run: str | None = None) -> DataFrame:
    """Merge captured changes into a new snapshot of all transaction columns,
    with the last applied cambio_id beside it.

    ``run`` is the new snapshot's folder (a fresh one by default); with
    ``previous``, the folder of an earlier run, only changes after its last
    are applied, on top of its snapshot."""
    updates = table(spark, source, "cambios_transaccion")
    tx, through = _previous(spark, previous, _tx(spark, source))
    merged = CH.apply_transaction_updates(tx, updates, applied_through=through)
    rest = [c for c in TRANSACTION_COLUMNS if c not in merged.columns]
    full = one_per_transaction(tx, *rest).join(merged, "transaction_id").select(*TRANSACTION_COLUMNS)
    run = run or new_run_path(spark, "transacciones_actualizadas")
    return _write_run(full, updates, through, run).select(*merged.columns)


def update_user_stats(spark: SparkSession, source: str, previous: str | None = None,
                      previous_transactions: str | None = None, run: str | None = None) -> DataFrame:
    """New users snapshot (all columns, updated counters) in the folder ``run``.

    To count only later changes, ``previous`` names an earlier run of this job
    and ``previous_transactions`` the run of :func:`apply_transaction_updates`
    over the same changes, whose states the later ones start from."""
    if (previous is None) != (previous_transactions is None):
        raise ValueError("previous and previous_transactions go together")
    updates = table(spark, source, "cambios_transaccion")
    users, through = _previous(spark, previous, _users(spark, source))
    tx, tx_through = _previous(spark, previous_transactions, _tx(spark, source))
    if through != tx_through:
        raise ValueError(f"the users hold changes through {through}, the transactions through {tx_through}")
    stats = CH.update_user_stats(users, tx, updates, applied_through=through)
    full = users.drop(*[c for c in stats.columns if c != "user_id"]).join(stats, "user_id", "inner")
    run = run or new_run_path(spark, "usuarios_actualizados")
    return _write_run(full.select(*users.columns), updates, through, run).select(*stats.columns)


def ingest_transaction_batch(spark: SparkSession, source: str) -> DataFrame:
    merged = CH.ingest_transaction_batch(_tx(spark, source), conform(spark, source))
    out = new_run_path(spark, "transacciones_con_lote")
    write_parquet(merged, out)
    return spark.read.parquet(out).select(*TRANSACTION_COLUMNS, "origen")


def apply_retention(spark: SparkSession, source: str) -> DataFrame:
    """Retained rows written to a new path partitioned by date."""
    kept = CH.apply_retention(_tx(spark, source))
    out = new_run_path(spark, "transacciones_retenidas")
    write_parquet(kept.withColumn("fecha", F.to_date("timestamp_inicio")), out, ["fecha"],
                  large=True)
    return spark.read.parquet(out).select(*TRANSACTION_COLUMNS)


def cascade_delete_users(spark: SparkSession, source: str, run: str | None = None) -> DataFrame:
    """Deletion report for closed accounts; the blocking log keys are
    written to the folder ``run`` (a fresh one by default), and the reduced
    snapshots only when nothing blocks."""
    t = _all_tables(spark, source, ("usuarios", "transacciones", "validaciones", "logs_sistema"))
    doomed = t["usuarios"].where(F.col("estado_cuenta") == "cerrada").select("user_id")
    out = run or new_run_path(spark, "borrado_usuarios")

    def store(ids: DataFrame) -> DataFrame:
        write_parquet(ids, f"{out}/transacciones_borradas")
        return spark.read.schema(ids.schema).parquet(f"{out}/transacciones_borradas")

    parts = CH.cascade_delete(t["usuarios"], t["transacciones"], t["validaciones"], t["logs_sistema"], doomed, store)
    write_parquet(parts["logs_sistema"].select("log_id", "user_id", "transaction_id"), f"{out}/bloqueos")
    report = CH.cascade_delete_report(parts)
    write_parquet(report, f"{out}/reporte")
    report = spark.read.parquet(f"{out}/reporte")
    if not report.where(F.col("bloqueado")).isEmpty():
        return report
    for name in ("usuarios", "transacciones", "validaciones"):
        key = {"usuarios": "user_id", "transacciones": "transaction_id",
               "validaciones": "validacion_id"}[name]
        remaining = t[name].join(parts[name].select(key).distinct(), key, "left_anti")
        write_parquet(remaining, f"{out}/{name}")
    return report


# ------------------------------------------------------------- enrichment

def with_time_features(spark: SparkSession, source: str) -> DataFrame:
    return EN.with_time_features(_tx(spark, source))


def with_amount_band(spark: SparkSession, source: str) -> DataFrame:
    return EN.with_amount_band(_tx(spark, source))


def with_user_tier(spark: SparkSession, source: str) -> DataFrame:
    return EN.with_user_tier(_tx(spark, source), _users(spark, source))


def with_pricing(spark: SparkSession, source: str) -> DataFrame:
    return EN.with_pricing(_tx(spark, source))


def with_risk_flags(spark: SparkSession, source: str) -> DataFrame:
    return EN.with_risk_flags(_tx(spark, source))


# ------------------------------------------------------------------ audits

def check_constraints(spark: SparkSession, source: str) -> DataFrame:
    return Q.check_constraints(_all_tables(spark, source, (
        "usuarios", "transacciones", "validaciones", "logs_sistema", "configuracion_sistema")))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    return Q.check_unique(_all_tables(spark, source, (
        "usuarios", "transacciones", "validaciones", "logs_sistema", "cambios_transaccion")))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    return Q.check_foreign_keys(_all_tables(spark, source, (
        "usuarios", "transacciones", "validaciones", "logs_sistema")))


def check_invariants(spark: SparkSession, source: str) -> DataFrame:
    return Q.check_invariants(_tx(spark, source))


def check_country_share(spark: SparkSession, source: str) -> DataFrame:
    return Q.check_share(_users(spark, source), "pais", "Argentina", 0.4, 0.7)
