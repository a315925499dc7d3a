"""Data-quality audits that return violation counts.

Write-time constraints of a relational schema become read-time audits: each
table is scanned once with one aggregate of conditional counts, which is
then unpivoted to one row per rule.  Foreign keys are checked on per-key
counts (child keys are aggregated first), so a dominant key costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.functions.measures import STATES, count_where
from txlens.sources.tables import one_per_transaction

# NOT NULL columns per table.
NOT_NULL = {
    "usuarios": ("user_id", "username", "email", "fecha_registro", "pais",
                 "nivel_verificacion", "estado_cuenta"),
    "transacciones": ("transaction_id", "user_id", "tipo_operacion", "cripto", "cantidad_cripto",
                      "precio_unitario_usd", "monto_usd", "monto_total_usd", "timestamp_inicio",
                      "estado", "metodo_pago"),
    "validaciones": ("validacion_id", "transaction_id", "tipo_validacion", "resultado"),
    "logs_sistema": ("log_id", "nivel", "componente", "mensaje"),
    "configuracion_sistema": ("clave", "valor"),
}

# Allowed values per (table, column); matching is exact.
ENUMS = {
    ("transacciones", "tipo_operacion"): ("compra", "venta", "swap", "transferencia", "retiro"),
    ("transacciones", "estado"): STATES,
    ("validaciones", "tipo_validacion"): ("automatica", "manual", "antifraude", "compliance"),
    ("validaciones", "resultado"): ("aprobada", "rechazada", "pendiente"),
    ("logs_sistema", "nivel"): ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"),
    ("usuarios", "nivel_verificacion"): ("basico", "intermedio", "completo"),
    ("usuarios", "estado_cuenta"): ("activa", "suspendida", "cerrada"),
}

# Maximum length in characters per (table, column).
LENGTHS = {
    ("usuarios", "username"): 50,
    ("usuarios", "email"): 100,
    ("usuarios", "pais"): 50,
    ("transacciones", "cripto"): 10,
    ("transacciones", "metodo_pago"): 50,
}

# Numeric ranges per (table, column), inclusive.
RANGES = {("transacciones", "score_fraude"): (0, 100)}

# Columns that must hold valid JSON text when not NULL.
JSON_COLUMNS = {("logs_sistema", "detalles_json")}


def _is_json(text: Column) -> Column:
    """Whether the text is exactly one JSON value; objects may repeat a key.

    A text that closes its surroundings early can be one value inside an object
    or inside a list, but not in both."""
    inside = F.from_json(F.concat(F.lit('{"k":'), text, F.lit("}")), "k string, broken string",
                         {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"})
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return inside["broken"].isNull() & F.coalesce(listed, F.lit(False))


def _rules_for(table: str) -> list[tuple[str, Column]]:
    rules: list[tuple[str, Column]] = []
    for c in NOT_NULL.get(table, ()):
        rules.append((f"not_null:{c}", F.col(c).isNull()))
    for (t, c), allowed in ENUMS.items():
        if t == table:
            rules.append((f"enum:{c}", F.col(c).isNotNull() & ~F.col(c).isin(*allowed)))
    for (t, c), n in LENGTHS.items():
        if t == table:
            rules.append((f"length:{c}", F.char_length(c) > n))
    for (t, c), (lo, hi) in RANGES.items():
        if t == table:
            rules.append((f"range:{c}", (F.col(c) < lo) | (F.col(c) > hi)))
    for t, c in JSON_COLUMNS:
        if t == table:
            rules.append((f"json:{c}", F.col(c).isNotNull() & ~_is_json(F.col(c))))
    return rules


def _melt_counts(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    one = df.agg(*[count_where(cond).alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
    arr = F.array(*[F.struct(F.lit(name).alias("regla"), F.col(f"r{i}").alias("violaciones"))
                    for i, (name, _) in enumerate(rules)])
    return one.select(F.explode(arr).alias("x")).select(
        F.lit(table).alias("tabla"), "x.regla", F.col("x.violaciones").cast("bigint").alias("violaciones"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of NOT NULL, allowed-value, length, range and JSON rules
    per (table, rule), rows as read; rules without violations included."""
    out = None
    for table in ("usuarios", "transacciones", "validaciones", "logs_sistema",
                  "configuracion_sistema"):
        if table not in tables:
            continue
        part = _melt_counts(tables[table], table, _rules_for(table))
        out = part if out is None else out.unionByName(part)
    return out.orderBy("tabla", "regla")


# Columns whose values must be unique, per table.
UNIQUE = (
    ("usuarios", "user_id"), ("usuarios", "username"), ("usuarios", "email"),
    ("transacciones", "transaction_id"), ("validaciones", "validacion_id"),
    ("logs_sistema", "log_id"), ("cambios_transaccion", "cambio_id"),
)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Values that occur in more than one row, per uniqueness rule, with
    the number of rows holding them (NULL is never a duplicate)."""
    out = None
    for table, c in UNIQUE:
        if table not in tables:
            continue
        d = (tables[table].where(F.col(c).isNotNull())
             .groupBy(F.col(c).cast("string").alias("valor")).agg(F.count(F.lit(1)).alias("filas"))
             .where(F.col("filas") > 1)
             .select(F.lit(table).alias("tabla"), F.lit(c).alias("columna"), "valor", "filas"))
        out = d if out is None else out.unionByName(d)
    return out.orderBy("tabla", "columna", "valor")


# (rule name, child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("transacciones.user_id", "transacciones", "user_id", "usuarios", "user_id"),
    ("validaciones.transaction_id", "validaciones", "transaction_id", "transacciones", "transaction_id"),
    ("logs_sistema.transaction_id", "logs_sistema", "transaction_id", "transacciones", "transaction_id"),
    ("logs_sistema.user_id", "logs_sistema", "user_id", "usuarios", "user_id"),
)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows (copies count) whose non-NULL key has no parent row, and
    the number of such distinct keys, per foreign key.  Child keys are
    counted per key before the anti join."""
    out = None
    for rule, child, ccol, parent, pcol in FOREIGN_KEYS:
        keys = (tables[child].where(F.col(ccol).isNotNull())
                .groupBy(F.col(ccol).alias("_k")).agg(F.count(F.lit(1)).alias("_n")))
        parents = tables[parent].select(F.col(pcol).alias("_k"))
        orphans = keys.join(parents, "_k", "left_anti")
        r = orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("filas_huerfanas"),
                        F.count(F.lit(1)).alias("claves_distintas"))
        r = r.select(F.lit(rule).alias("regla"), "filas_huerfanas", "claves_distintas")
        out = r if out is None else out.unionByName(r)
    return out.orderBy("regla")


def check_invariants(tx: DataFrame) -> DataFrame:
    """Transactions (each once) breaking the value invariants; a NULL in a
    compared column skips that check."""
    rows = one_per_transaction(tx, "monto_usd", "tiempo_procesamiento", "timestamp_inicio",
                               "timestamp_completado", "monto_total_usd", "comision_usd")
    total_bad = (F.col("comision_usd").isNotNull()
                 & (F.col("monto_total_usd") != F.col("monto_usd") + F.col("comision_usd")))
    return rows.agg(
        count_where(F.col("monto_usd") < 0).alias("monto_negativo"),
        count_where(F.col("tiempo_procesamiento") < 0).alias("latencia_negativa"),
        count_where(F.col("timestamp_completado") < F.col("timestamp_inicio")).alias("completado_antes_de_inicio"),
        count_where(total_bad).alias("total_incoherente"))


def check_share(df: DataFrame, column: str = "pais", value: str = "Argentina",
                low: float = 0.4, high: float = 0.7) -> DataFrame:
    """Share of rows whose ``column`` equals ``value`` exactly, and whether
    it lies within [low, high]."""
    g = df.agg(count_where(F.col(column) == value).alias("coincidencias"),
               F.count(F.lit(1)).alias("total"))
    share = F.try_divide(F.col("coincidencias").cast("double"), F.col("total").cast("double"))
    return g.select(F.lit(value).alias("valor"), "coincidencias", "total",
                    share.alias("proporcion"),
                    F.coalesce(share.between(low, high), F.lit(False)).alias("ok"))
