"""Small hand-built tables for tests: every column gets a default, and a
test states only the columns it is about.  All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from txlens.schemas import CHANGES, TRANSACTIONS, USERS

_TX_DEFAULTS = {
    "user_id": 1, "tipo_operacion": "compra", "cripto": "BTC", "cripto_destino": None,
    "cantidad_cripto": Decimal("0.1"), "precio_unitario_usd": Decimal("50000.00"),
    "monto_usd": Decimal("5000.00"), "comision_usd": Decimal("25.00"),
    "monto_total_usd": Decimal("5025.00"), "timestamp_inicio": dt.datetime(2024, 7, 1, 10, 0, 0),
    "timestamp_completado": None, "tiempo_procesamiento": 60, "estado": "exitosa",
    "motivo_fallo": None, "requiere_validacion_manual": False, "fecha_validacion_manual": None,
    "metodo_pago": "transferencia", "referencia_externa": None, "network": None,
    "hash_blockchain": None, "confirmaciones_blockchain": 0, "score_fraude": Decimal("10.00"),
    "flagged_fraude": False, "ip_address": None, "user_agent": None, "dispositivo": None,
    "created_at": None, "updated_at": None,
}

_USER_DEFAULTS = {
    "username": None, "email": None, "fecha_registro": dt.datetime(2024, 1, 1),
    "pais": "Argentina", "ciudad": None, "nivel_verificacion": "intermedio",
    "fecha_ultima_verificacion": None, "estado_cuenta": "activa", "total_transacciones": 0,
    "volumen_total_usd": Decimal("0.00"), "fecha_ultima_transaccion": None,
    "created_at": None, "updated_at": None,
}


def _dec(v):
    if isinstance(v, (int, float, str)) and not isinstance(v, bool):
        return Decimal(str(v))
    return v


def tx(spark, rows: list[dict]):
    out = []
    for i, r in enumerate(rows):
        d = dict(_TX_DEFAULTS, transaction_id=i + 1)
        d.update(r)
        for k in ("cantidad_cripto", "precio_unitario_usd", "monto_usd", "comision_usd",
                  "monto_total_usd", "score_fraude"):
            d[k] = _dec(d[k])
        out.append(tuple(d[f.name] for f in TRANSACTIONS.fields))
    return spark.createDataFrame(out, TRANSACTIONS)


def users(spark, rows: list[dict]):
    out = []
    for r in rows:
        d = dict(_USER_DEFAULTS)
        d.update(r)
        d["username"] = d["username"] or f"user{d['user_id']}"
        d["email"] = d["email"] or f"user{d['user_id']}@example.com"
        d["volumen_total_usd"] = _dec(d["volumen_total_usd"])
        out.append(tuple(d[f.name] for f in USERS.fields))
    return spark.createDataFrame(out, USERS)


def changes(spark, rows: list[dict]):
    out = []
    for r in rows:
        d = {"timestamp_completado": None, "motivo_fallo": None, "confirmaciones_blockchain": 0,
             "registrado_en": None}
        d.update(r)
        out.append(tuple(d[f.name] for f in CHANGES.fields))
    return spark.createDataFrame(out, CHANGES)


def at(h: int, m: int = 0, s: int = 0, day: int = 1, month: int = 7) -> dt.datetime:
    return dt.datetime(2024, month, day, h, m, s)
