"""Rule-based decisions over whole tables.

Automatic validation and priority assignment are ordered ``CASE`` chains over
columns, evaluated by Spark for every row at once.  Fact rows are joined to
users with :func:`skew_safe_join` where the output is per transaction; the
workload report aggregates per (user, amount class) before it joins users,
so it never moves fact rows by user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.measures import hour_of, is_done, round_half_away
from txlens.operators.joins import skew_safe_join
from txlens.sources.tables import one_per_transaction

AMT = "monto_usd"

SAFE_TIERS = ("intermedio", "completo")
SAFE_METHODS = ("transferencia", "wallet_crypto")
AUTO_SECONDS = 5
MANUAL_SECONDS = 300

# Review cost in seconds per priority class.
PRIORITY_COSTS = (("alta_prioridad", 30), ("normal", 45), ("baja_prioridad", 60))


def _member(c: Column, values: tuple[str, ...]) -> Column:
    """Membership where a NULL value is not a member."""
    return F.coalesce(c.isin(*values), F.lit(False))


def decide(tier: Column, amount: Column, score: Column, method: Column,
           max_amount: float = 10000, max_score: float = 30,
           tiers: tuple[str, ...] = SAFE_TIERS,
           methods: tuple[str, ...] = SAFE_METHODS) -> Column:
    """Struct (resultado, regla, tiempo, motivo) of the first failing rule:
    0 tier, 1 amount, 2 fraud score (a NULL score passes), 3 method."""
    r0 = ~_member(tier, tiers)
    r1 = F.coalesce(amount > max_amount, F.lit(False))
    r2 = F.coalesce(score > max_score, F.lit(False))
    r3 = ~_member(method, methods)
    rule = (F.when(r0, 0).when(r1, 1).when(r2, 2).when(r3, 3)).cast("int")

    def broken(column: str, value: Column, limit: str) -> Column:
        return F.concat(F.lit(f"{column}="), F.coalesce(value.cast("string"), F.lit("NULL")), F.lit(f" {limit}"))

    reason = (F.when(r0, broken("nivel_verificacion", tier, f"no en {', '.join(tiers)}"))
              .when(r1, broken(AMT, amount, f"> {max_amount}"))
              .when(r2, broken("score_fraude", score, f"> {max_score}"))
              .when(r3, broken("metodo_pago", method, f"no en {', '.join(methods)}"))
              .otherwise(F.lit("cumple todas las reglas")))
    return F.struct(
        F.when(rule.isNull(), "aprobada").otherwise("revision_manual").alias("resultado"),
        rule.alias("regla"),
        F.when(rule.isNull(), AUTO_SECONDS).otherwise(MANUAL_SECONDS).cast("int").alias("tiempo"),
        reason.alias("motivo"))


def decided(tx: DataFrame, users: DataFrame, max_amount: float = 10000,
            max_score: float = 30, tiers: tuple[str, ...] = SAFE_TIERS,
            methods: tuple[str, ...] = SAFE_METHODS) -> DataFrame:
    """Each finished transaction of a known user that requires manual review,
    with its amount and the :func:`decide` struct ``d``."""
    rows = one_per_transaction(tx, "user_id", AMT, "score_fraude", "metodo_pago",
                               where=is_done() & (F.col("requiere_validacion_manual") == F.lit(True)))
    j = skew_safe_join(rows, users.select("user_id", "nivel_verificacion"), "user_id", "inner", counted=tx)
    d = decide(F.col("nivel_verificacion"), F.col(AMT), F.col("score_fraude"),
               F.col("metodo_pago"), max_amount, max_score, tiers, methods)
    return j.select("transaction_id", AMT, d.alias("d"))


def auto_validate(tx: DataFrame, users: DataFrame, max_amount: float = 10000,
                  max_score: float = 30, tiers: tuple[str, ...] = SAFE_TIERS,
                  methods: tuple[str, ...] = SAFE_METHODS) -> DataFrame:
    """Decision for each finished transaction that requires manual review,
    of a known user: approved automatically or sent to review."""
    return decided(tx, users, max_amount, max_score, tiers, methods).select(
        "transaction_id", "d.resultado", "d.regla", "d.tiempo", "d.motivo")


def validation_stats(decisions: DataFrame, saved_per_approval: int = MANUAL_SECONDS - AUTO_SECONDS) -> DataFrame:
    """Totals and time saved over a set of validation decisions."""
    n = F.count(F.lit(1))
    ok = F.count(F.when(F.col("resultado") == "aprobada", 1))
    rev = F.count(F.when(F.col("resultado") == "revision_manual", 1))
    g = decisions.agg(n.alias("procesadas"), ok.alias("aprobadas"), rev.alias("revision_manual"))
    has = F.col("procesadas") > 0
    secs = (F.col("aprobadas") * saved_per_approval).cast("bigint")
    return g.select(
        "procesadas", "aprobadas",
        F.when(has, F.col("aprobadas") * 100.0 / F.col("procesadas")).otherwise(0.0).alias("pct_aprobadas"),
        "revision_manual",
        F.when(has, F.col("revision_manual") * 100.0 / F.col("procesadas")).otherwise(0.0).alias("pct_revision"),
        secs.alias("segundos_ahorrados"),
        (secs / 3600.0).alias("horas_ahorradas"),
        F.when(F.col("aprobadas") > 0, F.lit(float(saved_per_approval))).alias("ahorro_por_aprobacion"),
        F.when(has, F.col("aprobadas") / F.col("procesadas")).otherwise(0.0).alias("tasa_automatizacion"),
    )


def priority(amount: Column, tier: Column) -> Column:
    """'alta_prioridad' over 5000 or for 'completo' users; 'baja_prioridad'
    under 100 for 'basico' users; otherwise 'normal'."""
    return (F.when((amount > 5000) | F.coalesce(tier == "completo", F.lit(False)), "alta_prioridad")
            .when((amount < 100) & F.coalesce(tier == "basico", F.lit(False)), "baja_prioridad")
            .otherwise("normal"))


def assign_priority(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Processing priority of each transaction of a known user."""
    rows = one_per_transaction(tx, "user_id", AMT)
    j = skew_safe_join(rows, users.select("user_id", "nivel_verificacion"), "user_id", "inner", counted=tx)
    return j.select("transaction_id", priority(F.col(AMT), F.col("nivel_verificacion")).alias("prioridad"))


def priority_workload(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Review workload of finished peak-hour transactions per priority
    class (always three rows), in seconds and minutes.

    The priority depends only on the user's tier and on which side of 100
    and 5000 the amount falls, so rows are first counted per (user, amount
    class); the join with users then sees at most three rows per user.
    """
    rows = one_per_transaction(
        tx, "user_id", AMT,
        where=is_done() & hour_of("timestamp_inicio").between(18, 23))
    amount_class = (F.when(F.col(AMT) > 5000, 2).when(F.col(AMT) < 100, 0).otherwise(1))
    per_user = rows.groupBy("user_id", amount_class.alias("clase")).agg(F.count(F.lit(1)).alias("n"))
    j = per_user.join(users.select("user_id", "nivel_verificacion"), "user_id", "inner")
    tier = F.col("nivel_verificacion")
    prio = (F.when((F.col("clase") == 2) | F.coalesce(tier == "completo", F.lit(False)), "alta_prioridad")
            .when((F.col("clase") == 0) & F.coalesce(tier == "basico", F.lit(False)), "baja_prioridad")
            .otherwise("normal"))
    per_class = j.groupBy(prio.alias("prioridad")).agg(F.sum("n").alias("n"))
    spark = tx.sparkSession
    classes = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("prioridad"), F.lit(c).alias("costo")) for p, c in PRIORITY_COSTS
    ])).alias("c")).select("c.prioridad", "c.costo")
    out = (classes.join(per_class, "prioridad", "left")
           .select("prioridad", F.coalesce("n", F.lit(0)).cast("bigint").alias("num_transacciones"),
                   "costo"))
    secs = (F.col("num_transacciones") * F.col("costo")).cast("bigint")
    total = F.sum(secs).over(Window.partitionBy())
    return out.select("prioridad", "num_transacciones", secs.alias("segundos"),
                      total.cast("bigint").alias("total_segundos"),
                      (total / 60.0).alias("total_minutos")).orderBy("prioridad")
