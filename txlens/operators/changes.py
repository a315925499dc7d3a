"""Change processing: set-based jobs that return a new snapshot.

Captured changes are full new values of a transaction's mutable columns,
ordered by ``cambio_id``.  Instead of row triggers, each job joins the
changes to the current rows and replays them per transaction with window
functions partitioned by ``transaction_id`` (a handful of rows per
partition), then writes a new snapshot; nothing is updated in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.measures import OK, exact_round_ratio, instant
from txlens.operators.joins import skew_safe_join
from txlens.schemas import TRANSACTION_COLUMNS
from txlens.sources.tables import one_per_transaction

MUTABLE = ("estado", "timestamp_completado", "motivo_fallo", "confirmaciones_blockchain")


def distinct_changes(updates: DataFrame, applied_through: int | None = None) -> DataFrame:
    """Each ``cambio_id`` once (repeated rows are copies), optionally only
    those after an already-applied ``cambio_id``."""
    u = updates.select("cambio_id", "transaction_id", *MUTABLE)
    if applied_through is not None:
        u = u.where(F.col("cambio_id") > applied_through)
    return u.distinct()


def _replayed(base: DataFrame, updates: DataFrame, applied_through: int | None,
              base_cols: list[str]) -> DataFrame:
    """Changes of known transactions with the value each column had just
    before the change (the stored row before the first change)."""
    ch = distinct_changes(updates, applied_through)
    # One row per transaction on the left; changes of unknown ids drop out.
    j = ch.join(base.select("transaction_id", *base_cols), "transaction_id", "inner")
    w = Window.partitionBy("transaction_id").orderBy("cambio_id")
    first = F.row_number().over(w) == 1
    return (j.withColumn("prev_completado",
                         F.when(first, F.col("_stored_completado"))
                         .otherwise(F.lag("timestamp_completado").over(w)))
            .withColumn("prev_estado",
                        F.when(first, F.col("_stored_estado"))
                        .otherwise(F.lag("estado").over(w))))


def apply_transaction_updates(tx: DataFrame, updates: DataFrame,
                              as_of: str | dt.datetime = "2025-01-01 00:00:00",
                              applied_through: int | None = None) -> DataFrame:
    """Merge captured changes into the transactions, one row per transaction.

    The last change (by ``cambio_id``) sets the four mutable columns, NULLs
    included.  When a change moves ``timestamp_completado`` from NULL to a
    value, the latency becomes completion - start in seconds, rounded half
    away from zero; the latest such change wins.  Changed rows get
    ``updated_at = as_of``.
    """
    base = one_per_transaction(tx, "timestamp_inicio", "tiempo_procesamiento", "updated_at",
                               *MUTABLE)
    stored = base.select("transaction_id", "timestamp_inicio",
                         F.col("timestamp_completado").alias("_stored_completado"),
                         F.col("estado").alias("_stored_estado"))
    r = _replayed(stored, updates, applied_through,
                  ["timestamp_inicio", "_stored_completado", "_stored_estado"])
    completes = F.col("prev_completado").isNull() & F.col("timestamp_completado").isNotNull()
    micros = F.timestamp_diff("MICROSECOND", F.col("timestamp_inicio"), F.col("timestamp_completado"))
    new_lat = exact_round_ratio(micros, F.lit(1_000_000), 0).cast("int")
    last = r.groupBy("transaction_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in MUTABLE]), F.col("cambio_id")).alias("v"),
        F.max_by(F.when(completes, new_lat), F.when(completes, F.col("cambio_id"))).alias("lat"),
        F.max(F.when(completes, 1)).alias("completed"))
    j = base.join(last, "transaction_id", "left")
    changed = F.col("v").isNotNull()
    return j.select(
        "transaction_id",
        *[F.when(changed, F.col(f"v.{c}")).otherwise(F.col(c)).alias(c) for c in MUTABLE],
        F.when(F.col("completed") == 1, F.col("lat"))
        .otherwise(F.col("tiempo_procesamiento")).alias("tiempo_procesamiento"),
        F.when(changed, instant(as_of)).otherwise(F.col("updated_at")).alias("updated_at"))


def success_steps(tx: DataFrame, updates: DataFrame, applied_through: int | None = None) -> DataFrame:
    """Every change that moves a transaction into exactly 'exitosa' from any
    other state, with the owner, amount and completion time."""
    base = one_per_transaction(tx, "user_id", "monto_usd", "estado").select(
        "transaction_id", "user_id", "monto_usd", F.col("estado").alias("_stored_estado"),
        F.lit(None).cast("timestamp_ntz").alias("_stored_completado"))
    r = _replayed(base, updates, applied_through, ["user_id", "monto_usd", "_stored_estado",
                                         "_stored_completado"])
    step = (F.col("estado") == OK) & ~F.coalesce(F.col("prev_estado") == OK, F.lit(False))
    return r.where(step).select("transaction_id", "cambio_id", "user_id", "monto_usd",
                                "timestamp_completado")


def user_stat_deltas(steps: DataFrame) -> DataFrame:
    """Per user: number of success steps, their amounts and the completion
    time of the latest step by ``cambio_id`` (partial aggregation first, so
    a dominant account does not skew the shuffle)."""
    return steps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("pasos"),
        F.sum("monto_usd").alias("monto"),
        F.max_by("timestamp_completado", "cambio_id").alias("ultima"))


def merge_user_stats(users: DataFrame, deltas: DataFrame,
                     as_of: str | dt.datetime | None = None) -> DataFrame:
    """Users with their stored counters plus the deltas; users without
    deltas keep their stored values."""
    j = users.select("user_id", "total_transacciones", "volumen_total_usd",
                     "fecha_ultima_transaccion", "updated_at").join(deltas, "user_id", "left")
    has = F.col("pasos").isNotNull()
    cols = [
        "user_id",
        F.when(has, F.coalesce("total_transacciones", F.lit(0)) + F.col("pasos"))
        .otherwise(F.col("total_transacciones")).cast("int").alias("total_transacciones"),
        F.when(has, F.coalesce("volumen_total_usd", F.lit(0)) + F.col("monto"))
        .otherwise(F.col("volumen_total_usd")).cast("decimal(15,2)").alias("volumen_total_usd"),
        F.when(has, F.col("ultima")).otherwise(F.col("fecha_ultima_transaccion"))
        .alias("fecha_ultima_transaccion"),
    ]
    if as_of is not None:
        cols.append(F.when(has, instant(as_of)).otherwise(F.col("updated_at")).alias("updated_at"))
    return j.select(*cols)


def update_user_stats(users: DataFrame, tx: DataFrame, updates: DataFrame,
                      as_of: str | dt.datetime = "2025-01-01 00:00:00",
                      applied_through: int | None = None) -> DataFrame:
    """Users' stored count, volume and last-transaction time after the
    captured steps into success; one row per user.  With ``applied_through``,
    ``users`` and ``tx`` hold the state after that change, and only later
    changes count."""
    return merge_user_stats(users, user_stat_deltas(success_steps(tx, updates, applied_through)), as_of)


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: str = "transaction_id",
                     columns: list[str] | None = None) -> DataFrame:
    """Append the incoming rows whose key is new; existing rows win.

    The target keeps one row per key (its copies are identical).  Among
    incoming rows sharing a new key one is kept, chosen deterministically
    (the smallest row by value), so a re-run gives the same table.
    Re-running with the result as ``target`` adds nothing.
    """
    cols = columns or [c for c in target.columns]
    existing = target.select(*cols).distinct().withColumn("origen", F.lit("existente"))
    others = [c for c in cols if c != key]
    fresh = (incoming.select(*cols)
             .join(target.select(key), key, "left_anti")
             .groupBy(key).agg(F.min(F.struct(*others)).alias("r"))
             .select(key, *[F.col(f"r.{c}").alias(c) for c in others])
             .select(*cols)
             .withColumn("origen", F.lit("lote")))
    return existing.unionByName(fresh)


def ingest_transaction_batch(tx: DataFrame, batch: DataFrame) -> DataFrame:
    """The transactions plus the batch rows of transaction ids not yet
    present, with ``origen`` 'existente' or 'lote'."""
    return insert_if_absent(tx, batch, "transaction_id", TRANSACTION_COLUMNS)


def apply_retention(tx: DataFrame, as_of: str | dt.datetime = "2025-08-01 00:00:00",
                    keep: str = "1 year") -> DataFrame:
    """Rows whose start is not before ``as_of - keep`` (copies kept)."""
    bound = F.expr(f"timestamp_ntz'{as_of}' - INTERVAL {keep}")
    out = tx.where(F.col("timestamp_inicio") >= bound)
    if "fecha" in tx.columns:
        out = out.where(F.col("fecha") >= F.to_date(bound))
    return out


def cascade_delete(users: DataFrame, tx: DataFrame, validations: DataFrame, logs: DataFrame, doomed: DataFrame,
                   store: Callable[[DataFrame], DataFrame] = lambda df: df) -> dict[str, DataFrame]:
    """Rows covered by deleting the users in ``doomed`` (a ``user_id``
    column): the users, their transactions (copies count), those
    transactions' validations, and the log rows that block the delete
    because logs do not cascade.  Returns one DataFrame per part.

    ``store`` may write the ids of the users' transactions, which the other parts
    build on, and read them back, so that they are looked up once."""
    ids = doomed.select("user_id").distinct()
    del_users = users.join(ids, "user_id", "left_semi")
    del_tx = store(skew_safe_join(tx.select("transaction_id", "user_id"), ids, "user_id", "left_semi").select("transaction_id"))
    del_tx_ids = del_tx.select("transaction_id").distinct()
    del_val = validations.join(del_tx_ids, "transaction_id", "left_semi")
    by_user = logs.join(ids, "user_id", "left_semi")
    by_tx = logs.join(del_tx_ids, "transaction_id", "left_semi")
    blocking = by_user.unionByName(by_tx).dropDuplicates(["log_id"])
    return {"usuarios": del_users, "transacciones": del_tx, "validaciones": del_val,
            "logs_sistema": blocking}


def cascade_delete_report(parts: dict[str, DataFrame]) -> DataFrame:
    """One row per table with the covered (or, for logs, blocking) row
    count; ``bloqueado`` on every row when any log row blocks."""
    counts = None
    for name in ("usuarios", "transacciones", "validaciones", "logs_sistema"):
        c = parts[name].agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(name).alias("tabla"), "filas")
        counts = c if counts is None else counts.unionByName(c)
    blocked = F.max(F.when(F.col("tabla") == "logs_sistema", F.col("filas"))).over(Window.partitionBy()) > 0
    return counts.select("tabla", "filas", blocked.alias("bloqueado")).orderBy("tabla")


def cascade_delete_users(users: DataFrame, tx: DataFrame, validations: DataFrame,
                         logs: DataFrame, estado_cuenta: str = "cerrada") -> DataFrame:
    """Deletion report for users whose account state is ``estado_cuenta``."""
    doomed = users.where(F.col("estado_cuenta") == estado_cuenta).select("user_id")
    return cascade_delete_report(cascade_delete(users, tx, validations, logs, doomed))
