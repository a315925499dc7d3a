"""Validated loaders: typed read, rule checks, quarantine, partitioned write.

A loader splits its input into accepted rows and quarantined rows, each
quarantined row carrying the first rule it breaks.  Accepted transactions are
written partitioned by ``fecha`` so that date-bounded reports prune whole
partitions.  Writes overwrite the previous table whole, so a re-run after a
failed or stopped run leaves one complete copy.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.functions.measures import STATES
from txlens.operators.joins import skew_safe_join
from txlens.schemas import TRANSACTION_COLUMNS, USER_COLUMNS
from txlens.sources.files import write_parquet
from txlens.sources.tables import read_clean_transactions

TIERS = ("basico", "intermedio", "completo")
ACCOUNT_STATES = ("activa", "suspendida", "cerrada")


def _first_rule(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def classify_transactions(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct transaction rows with ``regla``: the first broken rule, or
    NULL for an accepted row.  Exact re-deliveries collapse to one row."""
    rows = tx.select(*TRANSACTION_COLUMNS).distinct()
    known = users.select("user_id").distinct().withColumn("_conocido", F.lit(True))
    j = skew_safe_join(rows, known, "user_id", "left", counted=tx)
    rule = _first_rule([
        ("estado_invalido", ~F.col("estado").isin(*STATES) | F.col("estado").isNull()),
        ("monto_negativo", F.col("monto_usd") < 0),
        ("score_fuera_de_rango", (F.col("score_fraude") < 0) | (F.col("score_fraude") > 100)),
        ("usuario_inexistente", F.col("_conocido").isNull()),
    ])
    return j.select(*TRANSACTION_COLUMNS, rule.alias("regla"))


def ingest_transactions(tx: DataFrame, users: DataFrame, table_path: str,
                        quarantine_path: str) -> DataFrame:
    """Write accepted transactions (29 columns plus ``fecha``) partitioned
    by ``fecha`` to ``table_path`` and rejected rows with their rule to
    ``quarantine_path``; both overwrite.  Returns the accepted rows as
    written."""
    classified = classify_transactions(tx, users).persist(StorageLevel.DISK_ONLY)
    try:
        accepted = (classified.where(F.col("regla").isNull()).drop("regla")
                    .withColumn("fecha", F.to_date("timestamp_inicio")))
        write_parquet(accepted, table_path, ["fecha"], large=True)
        write_parquet(classified.where(F.col("regla").isNotNull()), quarantine_path)
    finally:
        classified.unpersist()
    return read_clean_transactions(tx.sparkSession, table_path).select(*TRANSACTION_COLUMNS, "fecha")


def classify_users(users: DataFrame) -> DataFrame:
    """User rows with the first broken field rule in ``regla`` (NULL when
    accepted).  Lengths are in characters."""
    rule = _first_rule([
        ("nivel_invalido", ~F.col("nivel_verificacion").isin(*TIERS) | F.col("nivel_verificacion").isNull()),
        ("estado_cuenta_invalido", ~F.col("estado_cuenta").isin(*ACCOUNT_STATES) | F.col("estado_cuenta").isNull()),
        ("username_largo", F.char_length("username") > 50),
        ("email_largo", F.char_length("email") > 100),
    ])
    return users.select(*USER_COLUMNS, rule.alias("regla"))


def duplicate_values(users: DataFrame, columns: tuple[str, ...] = ("email", "username")) -> DataFrame:
    """Values shared exactly by more than one user, per column."""
    out = None
    for c in columns:
        d = (users.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("valor"))
             .agg(F.count(F.lit(1)).alias("filas")).where(F.col("filas") > 1)
             .select(F.lit(c).alias("columna"), "valor", "filas"))
        out = d if out is None else out.unionByName(d)
    return out


def load_users(users: DataFrame, table_path: str, quarantine_path: str,
               duplicates_path: str) -> DataFrame:
    """Write accepted users to ``table_path``, rejected rows with their rule
    to ``quarantine_path`` and the report of exact duplicate emails and
    usernames among all users to ``duplicates_path`` (all overwrite).
    Returns the accepted users as written."""
    classified = classify_users(users).persist(StorageLevel.DISK_ONLY)
    try:
        accepted = classified.where(F.col("regla").isNull()).drop("regla")
        write_parquet(accepted, table_path)
        write_parquet(classified.where(F.col("regla").isNotNull()), quarantine_path)
        write_parquet(duplicate_values(classified), duplicates_path)
    finally:
        classified.unpersist()
    return users.sparkSession.read.parquet(table_path).select(*USER_COLUMNS)
