"""Declared schemas of the exchange's tables.

Tables are always read with these schemas, never inferred.  Column names and
category values stay in the source system's Spanish: they are the data
contract.  Timestamps carry no zone (``TIMESTAMP_NTZ``) and money is decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


USERS = T.StructType([
    T.StructField("user_id", _L),
    T.StructField("username", _S),
    T.StructField("email", _S),
    T.StructField("fecha_registro", _TS),
    T.StructField("pais", _S),
    T.StructField("ciudad", _S),
    T.StructField("nivel_verificacion", _S),
    T.StructField("fecha_ultima_verificacion", _TS),
    T.StructField("estado_cuenta", _S),
    T.StructField("total_transacciones", _I),
    T.StructField("volumen_total_usd", _dec(15, 2)),
    T.StructField("fecha_ultima_transaccion", _TS),
    T.StructField("created_at", _TS),
    T.StructField("updated_at", _TS),
])

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", _L),
    T.StructField("user_id", _L),
    T.StructField("tipo_operacion", _S),
    T.StructField("cripto", _S),
    T.StructField("cripto_destino", _S),
    T.StructField("cantidad_cripto", _dec(20, 8)),
    T.StructField("precio_unitario_usd", _dec(15, 2)),
    T.StructField("monto_usd", _dec(15, 2)),
    T.StructField("comision_usd", _dec(10, 2)),
    T.StructField("monto_total_usd", _dec(15, 2)),
    T.StructField("timestamp_inicio", _TS),
    T.StructField("timestamp_completado", _TS),
    T.StructField("tiempo_procesamiento", _I),
    T.StructField("estado", _S),
    T.StructField("motivo_fallo", _S),
    T.StructField("requiere_validacion_manual", _B),
    T.StructField("fecha_validacion_manual", _TS),
    T.StructField("metodo_pago", _S),
    T.StructField("referencia_externa", _S),
    T.StructField("network", _S),
    T.StructField("hash_blockchain", _S),
    T.StructField("confirmaciones_blockchain", _I),
    T.StructField("score_fraude", _dec(5, 2)),
    T.StructField("flagged_fraude", _B),
    T.StructField("ip_address", _S),
    T.StructField("user_agent", _S),
    T.StructField("dispositivo", _S),
    T.StructField("created_at", _TS),
    T.StructField("updated_at", _TS),
])

CHANGES = T.StructType([
    T.StructField("cambio_id", _L),
    T.StructField("transaction_id", _L),
    T.StructField("estado", _S),
    T.StructField("timestamp_completado", _TS),
    T.StructField("motivo_fallo", _S),
    T.StructField("confirmaciones_blockchain", _I),
    T.StructField("registrado_en", _TS),
])

VALIDATIONS = T.StructType([
    T.StructField("validacion_id", _L),
    T.StructField("transaction_id", _L),
    T.StructField("tipo_validacion", _S),
    T.StructField("resultado", _S),
    T.StructField("motivo", _S),
    T.StructField("validado_por", _S),
    T.StructField("timestamp_validacion", _TS),
    T.StructField("tiempo_validacion", _I),
    T.StructField("reglas_aplicadas", T.ArrayType(_S)),
    T.StructField("score_confianza", _dec(5, 2)),
    T.StructField("created_at", _TS),
])

LOGS = T.StructType([
    T.StructField("log_id", _L),
    T.StructField("timestamp", _TS),
    T.StructField("nivel", _S),
    T.StructField("componente", _S),
    T.StructField("mensaje", _S),
    T.StructField("transaction_id", _L),
    T.StructField("user_id", _L),
    T.StructField("detalles_json", _S),
    T.StructField("stack_trace", _S),
    T.StructField("created_at", _TS),
])

SETTINGS = T.StructType([
    T.StructField("clave", _S),
    T.StructField("valor", _S),
    T.StructField("descripcion", _S),
    T.StructField("updated_at", _TS),
])

# Table name -> declared schema.  The incoming batch shares the fact table's.
TABLES: dict[str, T.StructType] = {
    "usuarios": USERS,
    "transacciones": TRANSACTIONS,
    "transacciones_lote": TRANSACTIONS,
    "cambios_transaccion": CHANGES,
    "validaciones": VALIDATIONS,
    "logs_sistema": LOGS,
    "configuracion_sistema": SETTINGS,
}

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]
USER_COLUMNS = [f.name for f in USERS.fields]


# Marker for a column whose default is the insert time.
NOW = object()

# Column defaults of each table, applied when an insert omits the column:
# the insert time for creation and update stamps, the initial state, zero
# counters and fees, and unset flags.
TABLE_DEFAULTS: dict[str, dict[str, object]] = {
    "usuarios": {
        "fecha_registro": NOW, "estado_cuenta": "activa", "total_transacciones": 0,
        "volumen_total_usd": "0.00", "created_at": NOW, "updated_at": NOW,
    },
    "transacciones": {
        "comision_usd": "0.00", "timestamp_inicio": NOW, "estado": "pendiente",
        "requiere_validacion_manual": False, "confirmaciones_blockchain": 0,
        "flagged_fraude": False, "created_at": NOW, "updated_at": NOW,
    },
    "validaciones": {"timestamp_validacion": NOW, "created_at": NOW},
    "logs_sistema": {"timestamp": NOW, "created_at": NOW},
    "configuracion_sistema": {"updated_at": NOW},
}
TABLE_DEFAULTS["transacciones_lote"] = TABLE_DEFAULTS["transacciones"]
