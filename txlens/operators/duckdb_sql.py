"""Each report restated as one DuckDB SQL query over the raw tables.

These statements are an independent second implementation used to check
the Spark operators: the tests run both over the same Parquet tables (each
table registered as a view under its own name) and compare the results.
They are plain set-based SQL with none of the Spark plan's structure.

Shared pieces:

* ``TX`` keeps each transaction once (copies are identical rows).
* ``_mean2(x, scale)`` is the exact mean of an integer (scale 0) or decimal
  column rounded to 2 places half away from zero, by integer arithmetic.
* ``_ratio2(a, b)`` is ``a / b`` for integers, rounded the same way.
* ``_r(x, d)`` rounds a double half away from zero with a 1e-6 tolerance
  for binary representation error.
"""

from __future__ import annotations

TX = "(SELECT DISTINCT * FROM transacciones)"
OK = "estado = 'exitosa'"
FAIL = "estado = 'fallida'"
DONE = "estado IN ('exitosa', 'fallida')"
PERIOD = "CASE WHEN hour(timestamp_inicio) BETWEEN 18 AND 23 THEN 'Hora Pico' ELSE 'Hora Normal' END"


def _ratio2(num: str, den: str, digits: int = 2) -> str:
    u = f"(CAST(({num}) AS HUGEINT) * {10 ** digits})"
    d = f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {d} > 0 THEN sign({u}) * ((2 * abs({u}) + {d}) // (2 * {d}))"
            f" / {float(10 ** digits)} END)")


def _mean2(x: str, scale: int = 0) -> str:
    k = max(2, scale)
    u = f"CAST(sum({x}) * {10 ** k} AS HUGEINT)"
    d = f"(count({x}) * {10 ** (k - 2)})"
    return f"(CASE WHEN count({x}) > 0 THEN sign({u}) * ((2 * abs({u}) + {d}) // (2 * {d})) / 100.0 END)"


def _r(x: str, digits: int = 2) -> str:
    s = float(10 ** digits)
    return f"(sign({x}) * floor(abs({x}) * {s} + 0.5 + 1e-6) / {s})"


def _okvol(amount: str = "monto_usd") -> str:
    return f"CAST(coalesce(sum({amount}) FILTER (WHERE {OK}), 0) AS DECIMAL(25,2))"


def _err() -> str:
    return f"(100.0 * count(*) FILTER (WHERE {FAIL}) / count(*))"


def _p(x: str, q: float, where: str | None = None) -> str:
    f = f" FILTER (WHERE {where})" if where else ""
    return _r(f"quantile_cont({x}, {q}){f}")


LAT = "tiempo_procesamiento"

OVERVIEW = f"""
SELECT count(*) AS total_transacciones, count(DISTINCT user_id) AS usuarios_unicos,
  count(*) FILTER (WHERE {OK}) AS exitosas, count(*) FILTER (WHERE {FAIL}) AS fallidas,
  {_ratio2(f"count(*) FILTER (WHERE {FAIL}) * 100", "count(*)")} AS tasa_error_pct,
  CASE WHEN count(*) > 0 THEN {_okvol()} END AS volumen_exitoso_usd,
  {_mean2(f"CASE WHEN {OK} THEN monto_usd END", 2)} AS ticket_promedio_usd,
  {_mean2(f"CASE WHEN {OK} THEN {LAT} END")} AS tiempo_promedio_seg
FROM {TX} WHERE timestamp_inicio >= TIMESTAMP '2024-07-01 00:00:00'
"""

USERS_BY_TIER = f"""
SELECT nivel_verificacion, num_usuarios, {_r("100.0 * num_usuarios / sum(num_usuarios) OVER ()")} AS porcentaje,
  activos, transacciones_promedio, volumen_promedio_usd
FROM (SELECT nivel_verificacion, count(*) AS num_usuarios,
        count(*) FILTER (WHERE estado_cuenta = 'activa') AS activos,
        {_mean2("total_transacciones")} AS transacciones_promedio,
        {_mean2("volumen_total_usd", 2)} AS volumen_promedio_usd
      FROM usuarios GROUP BY nivel_verificacion)
"""

TOP_ACTIVE_USERS = """
SELECT user_id, username, pais, nivel_verificacion, total_transacciones,
  CAST(round(volumen_total_usd, 2) AS DECIMAL(15,2)) AS volumen_total_usd, fecha_ultima_transaccion
FROM usuarios WHERE estado_cuenta = 'activa' AND total_transacciones IS NOT NULL
ORDER BY total_transacciones DESC, user_id LIMIT 10
"""

LATENCY_BY_HOUR = f"""
SELECT CAST(hour(timestamp_inicio) AS INTEGER) AS hora, count(*) AS num_transacciones,
  {_mean2(LAT)} AS tiempo_promedio, {_p(LAT, 0.5)} AS tiempo_mediano, {_p(LAT, 0.95)} AS tiempo_p95,
  max({LAT}) AS tiempo_maximo, {_err()} AS tasa_error_pct
FROM {TX} WHERE {DONE} GROUP BY 1
"""

SLOW_TRANSACTIONS = f"""
SELECT transaction_id, user_id, tipo_operacion, cripto, monto_usd, {LAT}, timestamp_inicio, estado,
  motivo_fallo, requiere_validacion_manual
FROM {TX} WHERE {LAT} > 300 ORDER BY {LAT} DESC, transaction_id LIMIT 100
"""

PEAK_VS_NORMAL = f"""
SELECT {PERIOD} AS periodo, count(*) AS num_transacciones, {_mean2(LAT)} AS tiempo_promedio,
  {_p(LAT, 0.95)} AS tiempo_p95, {_err()} AS tasa_error_pct
FROM {TX} WHERE {DONE} GROUP BY 1
"""

BY_OPERATION = f"""
SELECT tipo_operacion, n AS num_transacciones, {_r("100.0 * n / sum(n) OVER ()")} AS porcentaje,
  volumen_usd, ticket_promedio, tiempo_promedio, tasa_error_pct
FROM (SELECT tipo_operacion, count(*) AS n, {_okvol()} AS volumen_usd,
        {_mean2(f"CASE WHEN {OK} THEN monto_usd END", 2)} AS ticket_promedio,
        {_mean2(f"CASE WHEN {OK} THEN {LAT} END")} AS tiempo_promedio, {_err()} AS tasa_error_pct
      FROM {TX} GROUP BY tipo_operacion)
"""

SWAP_PAIRS = f"""
SELECT cripto, cripto_destino, count(*) AS num_swaps, {_mean2("monto_usd", 2)} AS monto_promedio,
  {_mean2(LAT)} AS tiempo_promedio, {_err()} AS tasa_error_pct
FROM {TX} WHERE tipo_operacion = 'swap' GROUP BY cripto, cripto_destino
ORDER BY num_swaps DESC, cripto NULLS LAST, cripto_destino NULLS LAST LIMIT 20
"""

BY_ASSET = f"""
SELECT cripto, count(*) AS num_transacciones, {_okvol()} AS volumen_usd,
  {_mean2(f"CASE WHEN {OK} THEN monto_usd END", 2)} AS ticket_promedio,
  {_mean2(f"CASE WHEN {OK} THEN {LAT} END")} AS tiempo_promedio,
  {_p(LAT, 0.95, OK)} AS tiempo_p95, {_err()} AS tasa_error_pct
FROM {TX} GROUP BY cripto
"""

COMPARE_ASSETS = f"""
SELECT cripto, count(*) AS num_transacciones, {_mean2(LAT)} AS tiempo_promedio,
  count(*) FILTER (WHERE {LAT} > 120) AS lentas, {_err()} AS tasa_error_pct
FROM {TX} WHERE cripto IN ('BTC', 'ETH') AND {DONE} GROUP BY cripto
"""

BY_PAYMENT_METHOD = f"""
SELECT metodo_pago, count(*) AS num_transacciones, {_mean2(LAT)} AS tiempo_promedio,
  {_p(LAT, 0.95)} AS tiempo_p95, {_err()} AS tasa_error_pct, {_okvol()} AS volumen_usd
FROM {TX} GROUP BY metodo_pago
"""

PAYMENT_FAILURES = f"""
SELECT metodo_pago, motivo_fallo, count(*) AS num_fallos FROM {TX} WHERE {FAIL}
GROUP BY metodo_pago, motivo_fallo
ORDER BY num_fallos DESC, metodo_pago NULLS LAST, motivo_fallo NULLS LAST LIMIT 20
"""

FAILURE_REASONS = f"""
SELECT motivo_fallo, n AS num_fallos, {_r("100.0 * n / sum(n) OVER ()")} AS porcentaje, monto_promedio_usd
FROM (SELECT motivo_fallo, count(*) AS n, {_mean2("monto_usd", 2)} AS monto_promedio_usd
      FROM {TX} WHERE {FAIL} GROUP BY motivo_fallo)
"""

ERRORS_BY_WEEKDAY = f"""
SELECT rpad(dayname(min(timestamp_inicio)), 9, ' ') AS dia_semana,
  CAST(dayofweek(timestamp_inicio) AS INTEGER) AS dia_numero, count(*) AS total_transacciones,
  count(*) FILTER (WHERE {FAIL}) AS transacciones_fallidas,
  {_ratio2(f"count(*) FILTER (WHERE {FAIL}) * 100", "count(*)")} AS tasa_error_pct
FROM {TX} GROUP BY 2
"""

RISKIEST_SEGMENTS = f"""
SELECT tipo_operacion, cripto, metodo_pago, periodo, total, fallos,
  {_ratio2("fallos * 100", "total")} AS tasa_error_pct
FROM (SELECT tipo_operacion, cripto, metodo_pago, {PERIOD} AS periodo, count(*) AS total,
        count(*) FILTER (WHERE {FAIL}) AS fallos
      FROM {TX} GROUP BY ALL HAVING count(*) >= 100)
ORDER BY tasa_error_pct DESC, tipo_operacion NULLS LAST, cripto NULLS LAST, metodo_pago NULLS LAST,
  periodo NULLS LAST LIMIT 20
"""

MANUAL_REVIEW_SHARE = f"""
SELECT count(*) FILTER (WHERE requiere_validacion_manual) AS num_validacion_manual,
  {_ratio2("count(*) FILTER (WHERE requiere_validacion_manual) * 100", "count(*)")} AS porcentaje_del_total,
  {_mean2("CASE WHEN requiere_validacion_manual THEN monto_usd END", 2)} AS monto_promedio,
  {_mean2(f"CASE WHEN requiere_validacion_manual THEN {LAT} END")} AS tiempo_promedio
FROM {TX}
"""

FRAUD_SUMMARY = f"""
SELECT count(*) AS num_flagged, count(*) FILTER (WHERE {FAIL}) AS fallidas,
  count(*) FILTER (WHERE {OK}) AS exitosas, {_mean2("score_fraude", 2)} AS score_promedio,
  {_mean2("monto_usd", 2)} AS monto_promedio, count(DISTINCT user_id) AS usuarios_unicos
FROM {TX} WHERE flagged_fraude
"""

REPEAT_FRAUD_USERS = f"""
SELECT f.user_id, u.username, u.pais, u.nivel_verificacion, f.num_flagged, f.score_promedio, f.monto_total_usd
FROM (SELECT user_id, count(*) AS num_flagged, {_mean2("score_fraude", 2)} AS score_promedio,
        CAST(sum(monto_usd) AS DECIMAL(25,2)) AS monto_total_usd
      FROM {TX} WHERE flagged_fraude GROUP BY user_id HAVING count(*) >= 3) f
JOIN usuarios u ON u.user_id = f.user_id
"""

BY_COUNTRY = f"""
SELECT u.pais, count(DISTINCT u.user_id) AS num_usuarios, count(t.transaction_id) AS num_transacciones,
  CAST(coalesce(sum(t.monto_usd) FILTER (WHERE t.estado = 'exitosa'), 0) AS DECIMAL(25,2)) AS volumen_total_usd,
  {_mean2(f"CASE WHEN t.estado = 'exitosa' THEN t.{LAT} END")} AS tiempo_promedio_seg,
  CASE WHEN count(t.transaction_id) > 0
       THEN 100.0 * count(*) FILTER (WHERE t.estado = 'fallida') / count(t.transaction_id) END AS tasa_error_pct
FROM usuarios u LEFT JOIN {TX} t ON t.user_id = u.user_id
WHERE u.estado_cuenta = 'activa' GROUP BY u.pais
"""

WEEKLY_TREND = f"""
SELECT CAST(date_trunc('week', timestamp_inicio) AS DATE) AS semana, count(*) AS num_transacciones,
  count(DISTINCT user_id) AS usuarios_activos, {_okvol()} AS volumen_usd,
  {_mean2(f"CASE WHEN {OK} THEN {LAT} END")} AS tiempo_promedio_seg, {_err()} AS tasa_error_pct
FROM {TX} GROUP BY 1
"""

MONTHLY_TREND = f"""
SELECT strftime(timestamp_inicio, '%Y-%m') AS mes, count(*) AS num_transacciones,
  count(DISTINCT user_id) AS usuarios_activos, {_okvol()} AS volumen_usd,
  {_mean2(f"CASE WHEN {OK} THEN {LAT} END")} AS tiempo_promedio_seg
FROM {TX} GROUP BY 1
"""

CELLS = f"""(SELECT CAST(timestamp_inicio AS DATE) AS fecha, CAST(hour(timestamp_inicio) AS INTEGER) AS hora,
    count(*) AS num_transacciones, {_mean2(LAT)} AS tiempo_promedio, {_p(LAT, 0.95)} AS tiempo_p95,
    {_ratio2(f"count(*) FILTER (WHERE {FAIL}) * 100", "count(*)")} AS tasa_error,
    CAST(sum(monto_usd) AS DECIMAL(25,2)) AS volumen_usd
  FROM {TX} GROUP BY 1, 2)"""

WORST_HOURS = f"""
SELECT fecha, hora, num_transacciones, tiempo_promedio AS tiempo_promedio_seg, tiempo_p95 AS tiempo_p95_seg,
  tasa_error AS tasa_error_pct
FROM {CELLS} c WHERE tiempo_promedio > 1.5 * (SELECT avg(tiempo_promedio) FROM {CELLS} c2)
ORDER BY tiempo_promedio DESC, fecha, hora LIMIT 50
"""

HIGH_ERROR_DAYS = f"""
SELECT fecha, sum(num_transacciones) AS transacciones_totales, {_r("avg(tiempo_promedio)")} AS tiempo_promedio_seg,
  {_r("avg(tasa_error)")} AS tasa_error_promedio_pct, max(tasa_error) AS tasa_error_maxima_pct
FROM {CELLS} GROUP BY fecha HAVING avg(tasa_error) > 10
"""

CAPACITY_BY_HOUR = f"""
SELECT hora, {_r("avg(num_transacciones)", 0)} AS txn_promedio, max(num_transacciones) AS txn_pico,
  {_r("avg(tiempo_promedio)")} AS tiempo_promedio_seg, {_r("avg(tasa_error)")} AS tasa_error_pct,
  CASE WHEN max(num_transacciones) > 2 * avg(num_transacciones) THEN 'Cuello de Botella'
       WHEN avg(tiempo_promedio) > 90 THEN 'Lento'
       WHEN avg(tasa_error) > 10 THEN 'Alta Tasa Error' ELSE 'Normal' END AS estado_operativo
FROM {CELLS} GROUP BY hora
"""

BAND_LEFT = ("CASE WHEN monto_usd < 100 THEN 'Bajo (<$100)' WHEN monto_usd < 1000 THEN 'Medio ($100-$1000)' "
             "WHEN monto_usd < 5000 THEN 'Alto ($1000-$5000)' WHEN monto_usd IS NOT NULL THEN 'Muy Alto (>$5000)' END")
BAND_RIGHT = ("CASE WHEN monto_usd > 0 AND monto_usd <= 100 THEN 'Bajo (<$100)' "
              "WHEN monto_usd > 100 AND monto_usd <= 1000 THEN 'Medio ($100-$1K)' "
              "WHEN monto_usd > 1000 AND monto_usd <= 5000 THEN 'Alto ($1K-$5K)' "
              "WHEN monto_usd > 5000 AND monto_usd <= 50000 THEN 'Muy Alto (>$5K)' END")

AUTOMATION_CANDIDATES = f"""
SELECT tipo_operacion, cripto, {BAND_LEFT} AS rango_monto, count(*) AS num_transacciones,
  {_mean2(LAT)} AS tiempo_actual_promedio_seg, {_p(LAT, 0.5)} AS tiempo_mediano_seg,
  count(*) FILTER (WHERE requiere_validacion_manual) AS requieren_validacion
FROM {TX} WHERE {OK} GROUP BY 1, 2, 3 HAVING count(*) >= 100
"""

LOW_RISK_SAVINGS = f"""
SELECT 'Transacciones < $1000 sin fraude' AS categoria, count(*) AS num_transacciones,
  {_mean2(LAT)} AS tiempo_actual_seg, {_r(f"avg({LAT}) * 0.4")} AS tiempo_estimado_automatizado_seg,
  {_r(f"avg({LAT}) - avg({LAT}) * 0.4")} AS ahorro_tiempo_seg
FROM {TX} WHERE {OK} AND monto_usd < 1000 AND flagged_fraude = false
"""

TRAILING_KPIS = f"""
SELECT count(*) AS total_transacciones, count(DISTINCT user_id) AS usuarios_activos,
  CASE WHEN count(*) > 0 THEN {_okvol()} END AS volumen_total_usd,
  {_mean2(f"CASE WHEN {OK} THEN monto_usd END", 2)} AS ticket_promedio_usd,
  {_mean2(f"CASE WHEN {OK} THEN {LAT} END")} AS tiempo_promedio_seg,
  {_p(LAT, 0.95, OK)} AS tiempo_p95_seg, 100.0 * count(*) FILTER (WHERE {FAIL}) / nullif(count(*), 0) AS tasa_error_pct,
  CAST(coalesce(sum(comision_usd) FILTER (WHERE {OK}), 0) AS DECIMAL(20,2)) AS comisiones_totales_usd
FROM {TX} WHERE timestamp_inicio >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY
"""

MONTH_OVER_MONTH = f"""
SELECT 'Mes Actual' AS periodo, cur_n AS transacciones, cur_lat AS tiempo_promedio,
  CASE WHEN prev_n <> 0 THEN {_r("(cur_n - prev_n) * 100.0 / prev_n")} END AS cambio_transacciones_pct,
  CASE WHEN prev_lat <> 0 THEN {_r("(cur_lat - prev_lat) * 100.0 / prev_lat")} END AS cambio_tiempo_pct
FROM (SELECT count(*) FILTER (WHERE timestamp_inicio >= TIMESTAMP '2024-12-01') AS cur_n,
        count(*) FILTER (WHERE timestamp_inicio < TIMESTAMP '2024-12-01') AS prev_n,
        {_mean2(f"CASE WHEN timestamp_inicio >= TIMESTAMP '2024-12-01' AND {OK} THEN {LAT} END")} AS cur_lat,
        {_mean2(f"CASE WHEN timestamp_inicio < TIMESTAMP '2024-12-01' AND {OK} THEN {LAT} END")} AS prev_lat
      FROM {TX} WHERE timestamp_inicio >= TIMESTAMP '2024-11-01')
"""

USER_SUMMARY = f"""
SELECT u.user_id, u.username, u.email, u.pais, u.nivel_verificacion, u.estado_cuenta, u.fecha_registro,
  count(t.transaction_id) AS total_transacciones,
  count(*) FILTER (WHERE t.estado = 'exitosa') AS transacciones_exitosas,
  count(*) FILTER (WHERE t.estado = 'fallida') AS transacciones_fallidas,
  CAST(coalesce(sum(t.monto_usd) FILTER (WHERE t.estado = 'exitosa'), 0) AS DECIMAL(25,2)) AS volumen_total_usd,
  avg(t.{LAT}) FILTER (WHERE t.estado = 'exitosa') AS tiempo_promedio_procesamiento,
  max(t.timestamp_inicio) AS ultima_transaccion
FROM usuarios u LEFT JOIN {TX} t ON t.user_id = u.user_id
GROUP BY ALL
"""

LAST_HOUR_METRICS = f"""
SELECT count(*) AS total_transacciones, count(*) FILTER (WHERE {OK}) AS exitosas,
  count(*) FILTER (WHERE {FAIL}) AS fallidas, avg({LAT}) FILTER (WHERE {OK}) AS tiempo_promedio,
  CASE WHEN count(*) > 0 THEN {_okvol()} END AS volumen_usd, count(DISTINCT user_id) AS usuarios_activos
FROM {TX} WHERE timestamp_inicio >= TIMESTAMP '2024-12-31 22:00:00' - INTERVAL 1 HOUR
"""

TOP_ASSETS = f"""
SELECT cripto, count(*) AS num_transacciones, {_okvol()} AS volumen_total_usd,
  avg({LAT}) FILTER (WHERE {OK}) AS tiempo_promedio_seg, {_err()} AS tasa_error_pct
FROM {TX} WHERE timestamp_inicio >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY GROUP BY cripto
"""

HOURLY_METRICS = f"""
SELECT CAST(timestamp_inicio AS DATE) AS fecha, CAST(hour(timestamp_inicio) AS INTEGER) AS hora,
  count(*) AS num_transacciones, count(DISTINCT user_id) AS num_usuarios_activos,
  {_mean2(LAT)} AS tiempo_promedio_procesamiento, {_p(LAT, 0.5)} AS tiempo_mediano_procesamiento,
  {_p(LAT, 0.95)} AS tiempo_p95_procesamiento, max({LAT}) AS tiempo_max_procesamiento,
  CAST(sum(monto_usd) AS DECIMAL(25,2)) AS volumen_total_usd, {_mean2("monto_usd", 2)} AS volumen_promedio_usd,
  CAST(sum(comision_usd) AS DECIMAL(20,2)) AS comisiones_totales_usd,
  count(*) FILTER (WHERE {OK}) AS num_transacciones_exitosas,
  count(*) FILTER (WHERE {FAIL}) AS num_transacciones_fallidas,
  count(*) FILTER (WHERE requiere_validacion_manual) AS num_validacion_manual,
  count(*) FILTER (WHERE flagged_fraude) AS num_flagged_fraude,
  {_ratio2(f"count(*) FILTER (WHERE {FAIL}) * 100", "count(*)")} AS tasa_error,
  {_ratio2("count(*) FILTER (WHERE requiere_validacion_manual) * 100", "count(*)")} AS tasa_validacion_manual,
  {_ratio2("count(*) FILTER (WHERE flagged_fraude) * 100", "count(*)")} AS tasa_fraude,
  count(*) FILTER (WHERE tipo_operacion = 'compra') AS num_compras,
  count(*) FILTER (WHERE tipo_operacion = 'venta') AS num_ventas,
  count(*) FILTER (WHERE tipo_operacion = 'swap') AS num_swaps,
  count(*) FILTER (WHERE tipo_operacion = 'retiro') AS num_retiros,
  count(*) FILTER (WHERE tipo_operacion = 'transferencia') AS num_transferencias
FROM {TX} GROUP BY 1, 2
"""

DAILY_TREND = f"""
SELECT CAST(timestamp_inicio AS DATE) AS fecha, count(*) AS num_transacciones,
  count(DISTINCT user_id) AS usuarios_activos, {_okvol()} AS volumen_usd, avg({LAT}) AS tiempo_promedio,
  {_err()} AS tasa_error_pct, {_err()} > 10 AS critico
FROM {TX} GROUP BY 1
"""

DAILY_LATENCY_BAND = f"""
SELECT fecha, tiempo_promedio, avg(tiempo_promedio) OVER () AS media,
  avg(tiempo_promedio) OVER () - stddev_samp(tiempo_promedio) OVER () AS banda_inferior,
  avg(tiempo_promedio) OVER () + stddev_samp(tiempo_promedio) OVER () AS banda_superior
FROM (SELECT CAST(timestamp_inicio AS DATE) AS fecha, avg({LAT}) AS tiempo_promedio FROM {TX} GROUP BY 1)
WHERE tiempo_promedio IS NOT NULL
"""

DAILY_FROM_HOURLY = f"""
SELECT fecha, sum(num_transacciones) AS num_transacciones, avg(tiempo_promedio) AS tiempo_promedio,
  avg(tasa_error) AS tasa_error, CAST(sum(volumen_usd) AS DECIMAL(25,2)) AS volumen_usd,
  0.773 * avg(avg(tiempo_promedio)) OVER () AS objetivo
FROM {CELLS} GROUP BY fecha
"""

EXECUTIVE_KPIS = f"""
SELECT count(*) AS total_transacciones, count(DISTINCT user_id) AS usuarios_activos,
  CASE WHEN count(*) > 0 THEN {_okvol()} END AS volumen_usd,
  avg(monto_usd) FILTER (WHERE {OK}) AS ticket_promedio,
  avg({LAT}) FILTER (WHERE {DONE}) AS tiempo_promedio,
  100.0 * count(*) FILTER (WHERE {FAIL}) / nullif(count(*), 0) AS tasa_error_pct,
  CASE WHEN count(*) > 0 THEN CAST(coalesce(sum(comision_usd) FILTER (WHERE {OK}), 0) AS DECIMAL(20,2)) END
    AS comisiones_usd
FROM {TX} WHERE user_id IN (SELECT user_id FROM usuarios)
"""

PERIOD_PROFILE = f"""
SELECT {PERIOD} AS periodo, {_mean2(LAT)} AS tiempo_promedio, {_p(LAT, 0.5)} AS tiempo_mediano,
  {_p(LAT, 0.95)} AS tiempo_p95, count(*) AS num_transacciones,
  {_ratio2(f"count(*) FILTER (WHERE {FAIL}) * 100", "count(*)")} AS tasa_error
FROM {TX} WHERE {DONE} GROUP BY 1
"""

_PERIOD_MEANS = f"""(SELECT
    count(*) FILTER (WHERE {PERIOD} = 'Hora Pico') AS pn,
    count(*) FILTER (WHERE {PERIOD} = 'Hora Normal') AS nn,
    {_mean2(f"CASE WHEN {PERIOD} = 'Hora Pico' THEN {LAT} END")} AS pm,
    {_mean2(f"CASE WHEN {PERIOD} = 'Hora Normal' THEN {LAT} END")} AS nm,
    {_ratio2(f"count(*) FILTER (WHERE {PERIOD} = 'Hora Pico' AND {FAIL}) * 100", f"count(*) FILTER (WHERE {PERIOD} = 'Hora Pico')")} AS pe,
    {_ratio2(f"count(*) FILTER (WHERE {PERIOD} = 'Hora Normal' AND {FAIL}) * 100", f"count(*) FILTER (WHERE {PERIOD} = 'Hora Normal')")} AS ne
  FROM {TX} WHERE {DONE})"""

PEAK_HOUR_COST = f"""
SELECT (pm / nullif(nm, 0) - 1) * 100 AS incremento_tiempo_pct, ne AS tasa_error_normal, pe AS tasa_error_pico,
  pn AS transacciones_pico, 100.0 * pn / nullif(pn + nn, 0) AS porcentaje_pico,
  (pm - nm) * pn / 3600.0 AS horas_perdidas
FROM {_PERIOD_MEANS}
"""

MANUAL_REVIEW_PROFILE = f"""
SELECT requiere_validacion_manual, n AS num_transacciones, tiempo_promedio, monto_promedio,
  {_r("100.0 * n / sum(n) OVER ()")} AS pct_total,
  CASE WHEN requiere_validacion_manual THEN 'Con Validación' ELSE 'Sin Validación' END AS etiqueta
FROM (SELECT requiere_validacion_manual, count(*) AS n, {_mean2(LAT)} AS tiempo_promedio,
        {_mean2("monto_usd", 2)} AS monto_promedio
      FROM {TX} WHERE requiere_validacion_manual IS NOT NULL GROUP BY 1)
"""

_MANUAL = f"""(SELECT count(*) FILTER (WHERE requiere_validacion_manual) AS mn,
    {_mean2(f"CASE WHEN requiere_validacion_manual THEN {LAT} END")}
      - {_mean2(f"CASE WHEN NOT requiere_validacion_manual THEN {LAT} END")} AS extra
  FROM {TX})"""

MANUAL_REVIEW_COST = f"""
SELECT mn AS transacciones_manuales, extra AS segundos_extra, extra * mn / 3600.0 AS horas_perdidas FROM {_MANUAL}
"""

PAYMENT_METHOD_PROFILE = f"""
SELECT metodo_pago, count(*) AS num_transacciones, {_mean2(LAT)} AS tiempo_promedio,
  {_ratio2(f"count(*) FILTER (WHERE {FAIL}) * 100", "count(*)")} AS tasa_error,
  CAST(sum(monto_usd) AS DECIMAL(25,2)) AS volumen_usd
FROM {TX} WHERE {DONE} GROUP BY metodo_pago
"""

_METHODS = f"""(SELECT metodo_pago, count(*) AS n, {_mean2(LAT)} AS media FROM {TX} WHERE {DONE}
  GROUP BY metodo_pago HAVING count({LAT}) > 0)"""

_METHOD_COST = f"""(SELECT s.metodo_pago AS metodo_lento, f.metodo_pago AS metodo_rapido,
    s.media - f.media AS diferencia_seg, s.n AS transacciones_afectadas,
    (s.media - f.media) * s.n / 3600.0 AS horas_perdidas
  FROM (SELECT * FROM {_METHODS} ORDER BY media DESC, metodo_pago LIMIT 1) s,
       (SELECT * FROM {_METHODS} ORDER BY media, metodo_pago LIMIT 1) f)"""

PAYMENT_METHOD_COST = f"SELECT * FROM {_METHOD_COST}"

SLOW_PROFILE = f"""
SELECT {PERIOD} AS periodo, requiere_validacion_manual, count(*) AS num_transacciones,
  {_mean2(LAT)} AS tiempo_promedio, {_mean2("monto_usd", 2)} AS monto_promedio
FROM {TX} WHERE {LAT} > 300 AND requiere_validacion_manual IS NOT NULL GROUP BY 1, 2
"""

SLOW_BREAKDOWN = f"""
SELECT 'tipo_operacion' AS dimension, tipo_operacion AS valor, count(*) AS num_lentas
FROM {TX} WHERE {LAT} > 300 AND tipo_operacion IS NOT NULL GROUP BY tipo_operacion
UNION ALL
SELECT * FROM (SELECT 'cripto' AS dimension, cripto AS valor, count(*) AS num_lentas
  FROM {TX} WHERE {LAT} > 300 AND cripto IS NOT NULL GROUP BY cripto ORDER BY num_lentas DESC, valor LIMIT 5)
"""

_TAIL = f"""(SELECT count(*) FILTER (WHERE {LAT} > 300) AS sn, count(*) AS total,
    sum({LAT}) FILTER (WHERE {LAT} > 300) AS ss, avg({LAT}) AS m,
    count(*) FILTER (WHERE {LAT} > 300 AND {PERIOD} = 'Hora Pico') AS sp,
    count(*) FILTER (WHERE {LAT} > 300 AND {PERIOD} = 'Hora Normal') AS snorm
  FROM {TX})"""

SLOW_TAIL_COST = f"""
SELECT sn AS transacciones_lentas, CASE WHEN sn > 0 THEN 100.0 * sn / total END AS porcentaje,
  CASE WHEN sn > 0 THEN ss / sn END AS tiempo_promedio_lentas,
  CASE WHEN sn > 0 THEN CASE WHEN sp > snorm THEN 'Hora Pico' ELSE 'Hora Normal' END END AS periodo_frecuente,
  CASE WHEN sn > 0 THEN (ss - m * sn) / 3600.0 END AS horas_perdidas
FROM {_TAIL}
"""

_SAT = f"""(SELECT hora, {_r("avg(num_transacciones)")} AS txn_promedio, max(num_transacciones) AS txn_maximo,
    {_r("stddev_samp(num_transacciones)")} AS txn_desviacion, {_r("avg(tiempo_promedio)")} AS tiempo_promedio,
    {_r("avg(tasa_error)")} AS tasa_error
  FROM {CELLS} GROUP BY hora)"""

SATURATION_SCORE = f"""
SELECT hora, txn_promedio, txn_maximo, txn_desviacion, tiempo_promedio, tasa_error,
  (txn_desviacion / nullif(txn_promedio, 0)) * (tiempo_promedio / nullif(avg(tiempo_promedio) OVER (), 0))
    * (tasa_error / nullif(avg(tasa_error) OVER (), 0)) AS score_saturacion
FROM {_SAT}
"""

_CRITICAL = f"""(SELECT s.hora, s.score_saturacion, coalesce(c.n, 0) AS num_transacciones
  FROM (SELECT * FROM ({SATURATION_SCORE}) WHERE score_saturacion IS NOT NULL
        ORDER BY score_saturacion DESC, hora LIMIT 6) s
  LEFT JOIN (SELECT CAST(hour(timestamp_inicio) AS INTEGER) AS hora, count(*) AS n FROM {TX} GROUP BY 1) c
    ON c.hora = s.hora)"""

CRITICAL_HOURS = f"SELECT * FROM {_CRITICAL}"


def _report(method_name: str, hours) -> str:
    return f"""
SELECT 'Hora Pico (18-23h)' AS nombre, pn AS transacciones_afectadas,
  {hours("(pm - nm) * pn / 3600.0")} AS tiempo_desperdiciado_horas, 25 AS impacto_estimado
FROM {_PERIOD_MEANS}
UNION ALL
SELECT 'Validaciones Manuales', mn, {hours("extra * mn / 3600.0")}, 30 FROM {_MANUAL}
UNION ALL
SELECT {method_name}, transacciones_afectadas, {hours("horas_perdidas")}, 15 FROM {_METHOD_COST}
UNION ALL
SELECT 'Transacciones >5min', sn, {hours("CASE WHEN sn > 0 THEN (ss - m * sn) / 3600.0 END")}, 20
FROM {_TAIL}
"""


BOTTLENECK_REPORT = _report("'Método de Pago: ' || metodo_lento", lambda x: x)

BOTTLENECK_REPORT_EXTENDED = (_report("'Método de Pago Lento'", lambda x: _r(f"({x})", 1))
                              + f"""UNION ALL
SELECT 'Saturación Horaria', coalesce(sum(num_transacciones), 0), 0.0, 10 FROM {_CRITICAL}
""")

ACTIVITY_HEATMAP = f"""
SELECT CAST(d AS INTEGER) AS dia_semana, CAST(h AS INTEGER) AS hora, coalesce(c.n, 0) AS num_transacciones
FROM range(7) t1(d) CROSS JOIN range(24) t2(h)
LEFT JOIN (SELECT isodow(timestamp_inicio) - 1 AS dd, hour(timestamp_inicio) AS hh, count(*) AS n
           FROM {TX} GROUP BY 1, 2) c ON c.dd = d AND c.hh = h
"""


def _hist(values: str, series: str, bins: int) -> str:
    return f"""
WITH v AS ({values}),
r AS (SELECT s, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY s),
c AS (SELECT v.s, least(greatest(CAST(floor((v.x - r.lo) * {bins} / (r.hi - r.lo)) AS INTEGER), 0), {bins - 1}) AS bin,
             count(*) AS n FROM v JOIN r ON v.s = r.s GROUP BY 1, 2)
SELECT r.s AS {series}, CAST(b.bin AS INTEGER) AS bin, r.lo + b.bin * (r.hi - r.lo) / {bins} AS desde,
  r.lo + (b.bin + 1) * (r.hi - r.lo) / {bins} AS hasta, coalesce(c.n, 0) AS frecuencia
FROM r CROSS JOIN range({bins}) b(bin) LEFT JOIN c ON c.s = r.s AND c.bin = b.bin
"""


LATENCY_HISTOGRAM = f"""
SELECT h.bin, h.desde, h.hasta, h.frecuencia, st.media, st.mediana
FROM ({_hist(f"SELECT 0 AS s, CAST({LAT} AS DOUBLE) AS x FROM {TX} WHERE {OK} AND {LAT} IS NOT NULL", "s", 50)}) h,
     (SELECT avg({LAT}) AS media, quantile_cont({LAT}, 0.5) AS mediana FROM {TX} WHERE {OK} AND {LAT} IS NOT NULL) st
"""

LATENCY_HISTOGRAM_BY_ASSET = _hist(
    f"SELECT cripto AS s, CAST({LAT} AS DOUBLE) AS x FROM {TX} "
    f"WHERE {OK} AND {LAT} IS NOT NULL AND cripto IN ('BTC', 'ETH')", "cripto", 30)

LATENCY_SHIFT_HISTOGRAM = _hist(
    f"SELECT 'antes' AS s, CAST({LAT} AS DOUBLE) AS x FROM {TX} WHERE {DONE} AND {LAT} IS NOT NULL "
    f"UNION ALL SELECT 'despues', {LAT} * (1 - 0.227) FROM {TX} WHERE {DONE} AND {LAT} IS NOT NULL",
    "serie", 40)

LATENCY_BOX_STATS = f"""
WITH v AS (SELECT {PERIOD} AS periodo, {LAT} AS x FROM {TX} WHERE {OK} AND {LAT} IS NOT NULL),
q AS (SELECT periodo, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS mediana,
        quantile_cont(x, 0.75) AS q3 FROM v GROUP BY periodo)
SELECT q.periodo, q.q1, q.mediana, q.q3,
  min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS bigote_inferior,
  max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS bigote_superior,
  count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS valores_atipicos
FROM v JOIN q ON v.periodo = q.periodo GROUP BY q.periodo, q.q1, q.mediana, q.q3
"""

LATENCY_ECDF = f"""
SELECT {LAT}, frecuencia, 100.0 * sum(frecuencia) OVER (ORDER BY {LAT}) / sum(frecuencia) OVER () AS pct_acumulado,
  (SELECT quantile_cont({LAT}, 0.95) FROM {TX} WHERE {OK}) AS p95
FROM (SELECT {LAT}, count(*) AS frecuencia FROM {TX} WHERE {OK} AND {LAT} IS NOT NULL GROUP BY 1)
"""

ASSET_HEALTH = f"""
SELECT cripto, exitosas, volumen_usd, tiempo_promedio, tasa_error_pct,
  CASE WHEN tasa_error_pct < 5 THEN 'baja' WHEN tasa_error_pct < 10 THEN 'media' ELSE 'alta' END AS severidad
FROM (SELECT cripto, count(*) FILTER (WHERE {OK}) AS exitosas,
        CAST(sum(monto_usd) FILTER (WHERE {OK}) AS DECIMAL(25,2)) AS volumen_usd,
        avg({LAT}) FILTER (WHERE {OK}) AS tiempo_promedio, {_err()} AS tasa_error_pct
      FROM {TX} GROUP BY cripto) WHERE exitosas > 0
"""

TOP_FAILURE_REASONS = f"""
SELECT motivo_fallo, num_fallos, 100.0 * num_fallos / sum(num_fallos) OVER () AS porcentaje
FROM (SELECT motivo_fallo, count(*) AS num_fallos FROM {TX} WHERE {FAIL} AND motivo_fallo IS NOT NULL
      GROUP BY 1 ORDER BY num_fallos DESC, motivo_fallo LIMIT 8)
"""

HOURLY_DASHBOARD = f"""
SELECT CAST(hour(timestamp_inicio) AS INTEGER) AS hora, avg({LAT}) FILTER (WHERE {DONE}) AS tiempo_promedio,
  count(*) FILTER (WHERE {DONE}) AS num_transacciones, {_err()} AS tasa_error_pct
FROM {TX} GROUP BY 1 HAVING count(*) FILTER (WHERE {DONE}) > 0
"""

CATEGORY_COUNTS = f"""
SELECT 'usuarios' AS tabla, 'pais' AS columna, pais AS valor, count(*) AS frecuencia FROM usuarios WHERE pais IS NOT NULL GROUP BY 3
UNION ALL SELECT 'usuarios', 'nivel_verificacion', nivel_verificacion, count(*) FROM usuarios WHERE nivel_verificacion IS NOT NULL GROUP BY 3
UNION ALL SELECT 'usuarios', 'estado_cuenta', estado_cuenta, count(*) FROM usuarios WHERE estado_cuenta IS NOT NULL GROUP BY 3
UNION ALL SELECT 'transacciones', 'tipo_operacion', tipo_operacion, count(*) FROM {TX} WHERE tipo_operacion IS NOT NULL GROUP BY 3
UNION ALL SELECT 'transacciones', 'estado', estado, count(*) FROM {TX} WHERE estado IS NOT NULL GROUP BY 3
UNION ALL SELECT 'transacciones', 'cripto', cripto, count(*) FROM {TX} WHERE cripto IS NOT NULL GROUP BY 3
"""

DESCRIBE_LATENCY = f"""
SELECT count({LAT}) AS n, avg({LAT}) AS media, stddev_samp({LAT}) AS desviacion, min({LAT}) AS minimo,
  quantile_cont({LAT}, 0.25) AS p25, quantile_cont({LAT}, 0.5) AS p50, quantile_cont({LAT}, 0.75) AS p75,
  quantile_cont({LAT}, 0.99) AS p99, max({LAT}) AS maximo
FROM {TX} WHERE {LAT} IS NOT NULL
"""

_DECISIONS = f"""(SELECT t.transaction_id, t.monto_usd, t.score_fraude, t.metodo_pago, u.nivel_verificacion,
    CASE WHEN coalesce(u.nivel_verificacion IN ('intermedio', 'completo'), false) = false THEN 0
         WHEN t.monto_usd > 10000 THEN 1
         WHEN coalesce(t.score_fraude > 30, false) THEN 2
         WHEN coalesce(t.metodo_pago IN ('transferencia', 'wallet_crypto'), false) = false THEN 3 END AS regla
  FROM {TX} t JOIN usuarios u ON u.user_id = t.user_id
  WHERE t.estado IN ('exitosa', 'fallida') AND t.requiere_validacion_manual = true)"""

AUTO_VALIDATE = f"""
SELECT transaction_id, CASE WHEN regla IS NULL THEN 'aprobada' ELSE 'revision_manual' END AS resultado,
  CAST(regla AS INTEGER) AS regla, CAST(CASE WHEN regla IS NULL THEN 5 ELSE 300 END AS INTEGER) AS tiempo,
  CASE regla WHEN 0 THEN 'nivel_verificacion=' || coalesce(nivel_verificacion, 'NULL') || ' no en intermedio, completo'
             WHEN 1 THEN 'monto_usd=' || monto_usd || ' > 10000'
             WHEN 2 THEN 'score_fraude=' || score_fraude || ' > 30'
             WHEN 3 THEN 'metodo_pago=' || coalesce(metodo_pago, 'NULL') || ' no en transferencia, wallet_crypto'
             ELSE 'cumple todas las reglas' END AS motivo
FROM {_DECISIONS}
"""

_STATS = f"""(SELECT count(*) AS procesadas, count(*) FILTER (WHERE regla IS NULL) AS aprobadas,
    count(*) FILTER (WHERE regla IS NOT NULL) AS revision_manual FROM {_DECISIONS})"""

VALIDATION_STATS = f"""
SELECT procesadas, aprobadas, CASE WHEN procesadas > 0 THEN 100.0 * aprobadas / procesadas ELSE 0.0 END AS pct_aprobadas,
  revision_manual, CASE WHEN procesadas > 0 THEN 100.0 * revision_manual / procesadas ELSE 0.0 END AS pct_revision,
  aprobadas * 295 AS segundos_ahorrados, aprobadas * 295 / 3600.0 AS horas_ahorradas,
  CASE WHEN aprobadas > 0 THEN 295.0 END AS ahorro_por_aprobacion,
  CASE WHEN procesadas > 0 THEN aprobadas / procesadas ELSE 0.0 END AS tasa_automatizacion
FROM {_STATS}
"""

_PRIORITY = ("CASE WHEN t.monto_usd > 5000 OR u.nivel_verificacion = 'completo' THEN 'alta_prioridad' "
             "WHEN t.monto_usd < 100 AND u.nivel_verificacion = 'basico' THEN 'baja_prioridad' ELSE 'normal' END")

ASSIGN_PRIORITY = f"""
SELECT t.transaction_id, {_PRIORITY} AS prioridad FROM {TX} t JOIN usuarios u ON u.user_id = t.user_id
"""

PRIORITY_WORKLOAD = f"""
WITH p AS (SELECT {_PRIORITY} AS prioridad, count(*) AS n FROM {TX} t JOIN usuarios u ON u.user_id = t.user_id
           WHERE t.estado IN ('exitosa', 'fallida') AND hour(t.timestamp_inicio) BETWEEN 18 AND 23 GROUP BY 1),
c AS (SELECT * FROM (VALUES ('alta_prioridad', 30), ('normal', 45), ('baja_prioridad', 60)) v(prioridad, costo))
SELECT c.prioridad, coalesce(p.n, 0) AS num_transacciones, coalesce(p.n, 0) * c.costo AS segundos,
  sum(coalesce(p.n, 0) * c.costo) OVER () AS total_segundos, sum(coalesce(p.n, 0) * c.costo) OVER () / 60.0 AS total_minutos
FROM c LEFT JOIN p ON p.prioridad = c.prioridad
"""

AUTOMATION_IMPACT = f"""
WITH pop AS (SELECT avg({LAT}) AS lat, sum({LAT}) AS lat_sum FROM {TX}
             WHERE {DONE} AND user_id IN (SELECT user_id FROM usuarios)),
s AS (SELECT procesadas, CASE WHEN procesadas > 0 THEN aprobadas / procesadas ELSE 0.0 END AS a FROM {_STATS}),
k AS (SELECT lat, lat_sum / 3600.0 AS hrs, a, CASE WHEN procesadas > 0 THEN 0.15 + 0.20 * a ELSE 0.22 END AS r
      FROM pop, s)
SELECT 'tiempo_promedio_seg' AS metrica, lat AS antes, lat * (1 - r) AS despues, lat * (1 - r) - lat AS mejora FROM k
UNION ALL SELECT 'tiempo_total_horas', hrs, hrs * (1 - r), hrs * (1 - r) - hrs FROM k
UNION ALL SELECT 'tasa_automatizacion_pct', 0.0, a * 100, a * 100 FROM k
UNION ALL SELECT 'reduccion_tiempo_pct', NULL, r * 100, r * 100 FROM k
"""

LATENCY_ERROR_PROJECTION = f"""
SELECT lat AS tiempo_antes, lat * (1 - 0.227) AS tiempo_despues, err AS error_antes, err * (1 - 0.467) AS error_despues,
  (lat - lat * (1 - 0.227)) * n / 3600.0 AS horas_ahorradas, 1.0 / (1.0 - 0.227) - 1.0 AS ganancia_capacidad
FROM (SELECT avg({LAT}) FILTER (WHERE {DONE}) AS lat, 100.0 * count(*) FILTER (WHERE {FAIL}) / nullif(count(*), 0) AS err,
        count(*) AS n FROM {TX})
"""

KPI_PROJECTION = f"""
WITH k AS ({EXECUTIVE_KPIS}),
f AS (SELECT * FROM (VALUES ('total_transacciones', 1.12, 1.0), ('usuarios_activos', 1.0, 1.0),
        ('volumen_usd', 1.10, 1.0), ('ticket_promedio', 1.0, 1.0), ('tiempo_promedio', 0.773, -1.0),
        ('tasa_error_pct', 0.533, -1.0), ('comisiones_usd', 1.10, 1.0)) v(kpi, factor, signo)),
b AS (SELECT 'total_transacciones' AS kpi, CAST(total_transacciones AS DOUBLE) AS antes FROM k
      UNION ALL SELECT 'usuarios_activos', CAST(usuarios_activos AS DOUBLE) FROM k
      UNION ALL SELECT 'volumen_usd', CAST(volumen_usd AS DOUBLE) FROM k
      UNION ALL SELECT 'ticket_promedio', ticket_promedio FROM k
      UNION ALL SELECT 'tiempo_promedio', tiempo_promedio FROM k
      UNION ALL SELECT 'tasa_error_pct', tasa_error_pct FROM k
      UNION ALL SELECT 'comisiones_usd', CAST(comisiones_usd AS DOUBLE) FROM k)
SELECT b.kpi, b.antes, b.antes * f.factor AS despues,
  CASE WHEN b.antes <> 0 THEN (b.antes * f.factor - b.antes) / b.antes * 100.0 * f.signo END AS mejora_pct
FROM b JOIN f ON f.kpi = b.kpi
"""


def _nn(table: str, cols: list[str]) -> list[str]:
    return [f"SELECT '{table}' AS tabla, 'not_null:{c}' AS regla, count(*) FILTER (WHERE {c} IS NULL) AS violaciones FROM {table}"
            for c in cols]


def _enum(table: str, c: str, values: list[str]) -> str:
    vals = ", ".join(f"'{v}'" for v in values)
    return (f"SELECT '{table}', 'enum:{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})) "
            f"FROM {table}")


def _len(table: str, c: str, n: int) -> str:
    return f"SELECT '{table}', 'length:{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {table}"


CHECK_CONSTRAINTS = "\nUNION ALL ".join(
    _nn("usuarios", ["user_id", "username", "email", "fecha_registro", "pais", "nivel_verificacion", "estado_cuenta"])
    + _nn("transacciones", ["transaction_id", "user_id", "tipo_operacion", "cripto", "cantidad_cripto",
                            "precio_unitario_usd", "monto_usd", "monto_total_usd", "timestamp_inicio", "estado",
                            "metodo_pago"])
    + _nn("validaciones", ["validacion_id", "transaction_id", "tipo_validacion", "resultado"])
    + _nn("logs_sistema", ["log_id", "nivel", "componente", "mensaje"])
    + _nn("configuracion_sistema", ["clave", "valor"])
    + [_enum("transacciones", "tipo_operacion", ["compra", "venta", "swap", "transferencia", "retiro"]),
       _enum("transacciones", "estado", ["pendiente", "procesando", "exitosa", "fallida", "cancelada"]),
       _enum("validaciones", "tipo_validacion", ["automatica", "manual", "antifraude", "compliance"]),
       _enum("validaciones", "resultado", ["aprobada", "rechazada", "pendiente"]),
       _enum("logs_sistema", "nivel", ["DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"]),
       _enum("usuarios", "nivel_verificacion", ["basico", "intermedio", "completo"]),
       _enum("usuarios", "estado_cuenta", ["activa", "suspendida", "cerrada"]),
       _len("usuarios", "username", 50), _len("usuarios", "email", 100), _len("usuarios", "pais", 50),
       _len("transacciones", "cripto", 10), _len("transacciones", "metodo_pago", 50),
       "SELECT 'transacciones', 'range:score_fraude', count(*) FILTER (WHERE score_fraude < 0 OR score_fraude > 100) FROM transacciones",
       "SELECT 'logs_sistema', 'json:detalles_json', count(*) FILTER (WHERE detalles_json IS NOT NULL AND NOT json_valid(detalles_json)) FROM logs_sistema"])


def _dups(table: str, c: str) -> str:
    return (f"SELECT '{table}' AS tabla, '{c}' AS columna, CAST({c} AS VARCHAR) AS valor, count(*) AS filas "
            f"FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1")


CHECK_UNIQUE = "\nUNION ALL ".join([
    _dups("usuarios", "user_id"), _dups("usuarios", "username"), _dups("usuarios", "email"),
    _dups("transacciones", "transaction_id"), _dups("validaciones", "validacion_id"),
    _dups("logs_sistema", "log_id"), _dups("cambios_transaccion", "cambio_id")])


def _fk(rule: str, child: str, c: str, parent: str, p: str) -> str:
    return (f"SELECT '{rule}' AS regla, count(*) AS filas_huerfanas, count(DISTINCT {c}) AS claves_distintas "
            f"FROM {child} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {p} FROM {parent} WHERE {p} IS NOT NULL)")


CHECK_FOREIGN_KEYS = "\nUNION ALL ".join([
    _fk("transacciones.user_id", "transacciones", "user_id", "usuarios", "user_id"),
    _fk("validaciones.transaction_id", "validaciones", "transaction_id", "transacciones", "transaction_id"),
    _fk("logs_sistema.transaction_id", "logs_sistema", "transaction_id", "transacciones", "transaction_id"),
    _fk("logs_sistema.user_id", "logs_sistema", "user_id", "usuarios", "user_id")])

CHECK_INVARIANTS = f"""
SELECT count(*) FILTER (WHERE monto_usd < 0) AS monto_negativo,
  count(*) FILTER (WHERE {LAT} < 0) AS latencia_negativa,
  count(*) FILTER (WHERE timestamp_completado < timestamp_inicio) AS completado_antes_de_inicio,
  count(*) FILTER (WHERE comision_usd IS NOT NULL AND monto_total_usd <> monto_usd + comision_usd) AS total_incoherente
FROM {TX}
"""

CHECK_COUNTRY_SHARE = """
SELECT 'Argentina' AS valor, count(*) FILTER (WHERE pais = 'Argentina') AS coincidencias, count(*) AS total,
  count(*) FILTER (WHERE pais = 'Argentina') / nullif(count(*), 0) AS proporcion,
  coalesce(count(*) FILTER (WHERE pais = 'Argentina') / nullif(count(*), 0) BETWEEN 0.4 AND 0.7, false) AS ok
FROM usuarios
"""

WITH_TIME_FEATURES = f"""
SELECT transaction_id, timestamp_inicio, CAST(timestamp_inicio AS DATE) AS fecha,
  CAST(hour(timestamp_inicio) AS INTEGER) AS hora, CAST(isodow(timestamp_inicio) - 1 AS INTEGER) AS dia_semana,
  CAST(month(timestamp_inicio) AS INTEGER) AS mes, {PERIOD} AS periodo
FROM transacciones
"""

WITH_AMOUNT_BAND = f"SELECT transaction_id, monto_usd, {BAND_LEFT} AS banda_izq, {BAND_RIGHT} AS banda_der FROM transacciones"

WITH_USER_TIER = """
SELECT t.transaction_id, t.user_id, u.nivel_verificacion, CAST(hour(t.timestamp_inicio) AS INTEGER) AS hora
FROM transacciones t JOIN usuarios u ON u.user_id = t.user_id
"""

WITH_PRICING = """
SELECT transaction_id,
  CAST(CASE WHEN precio_unitario_usd <> 0
       THEN round(CAST(monto_usd AS DECIMAL(38,18)) / CAST(precio_unitario_usd AS DECIMAL(38,18)), 8) END
       AS DECIMAL(20,8)) AS cantidad,
  CAST(round(monto_usd * 0.005, 2) AS DECIMAL(10,2)) AS comision,
  CAST(monto_usd + round(monto_usd * 0.005, 2) AS DECIMAL(15,2)) AS total
FROM transacciones
"""

WITH_RISK_FLAGS = "SELECT transaction_id, monto_usd > 5000 AS manual, score_fraude > 75 AS flagged FROM transacciones"

APPLY_RETENTION = "SELECT * FROM transacciones WHERE timestamp_inicio >= TIMESTAMP '2025-08-01 00:00:00' - INTERVAL 1 YEAR"

_CHANGES = f"""(SELECT c.*, t.timestamp_inicio, t.user_id, t.monto_usd,
    CASE WHEN row_number() OVER w = 1 THEN t.timestamp_completado ELSE lag(c.timestamp_completado) OVER w END AS prev_completado,
    CASE WHEN row_number() OVER w = 1 THEN t.estado ELSE lag(c.estado) OVER w END AS prev_estado
  FROM (SELECT DISTINCT cambio_id, transaction_id, estado, timestamp_completado, motivo_fallo, confirmaciones_blockchain
        FROM cambios_transaccion) c
  JOIN {TX} t ON t.transaction_id = c.transaction_id
  WINDOW w AS (PARTITION BY c.transaction_id ORDER BY c.cambio_id))"""

_MICROS = "date_diff('microsecond', timestamp_inicio, timestamp_completado)"

APPLY_TRANSACTION_UPDATES = f"""
WITH ch AS {_CHANGES},
last AS (SELECT transaction_id, arg_max_null(estado, cambio_id) AS estado,
           arg_max_null(timestamp_completado, cambio_id) AS timestamp_completado,
           arg_max_null(motivo_fallo, cambio_id) AS motivo_fallo,
           arg_max_null(confirmaciones_blockchain, cambio_id) AS confirmaciones_blockchain,
           arg_max(CAST({_ratio2(_MICROS, "1000000", 0)} AS INTEGER), cambio_id)
             FILTER (WHERE prev_completado IS NULL AND timestamp_completado IS NOT NULL) AS lat
         FROM ch GROUP BY transaction_id)
SELECT t.transaction_id,
  CASE WHEN l.transaction_id IS NOT NULL THEN l.estado ELSE t.estado END AS estado,
  CASE WHEN l.transaction_id IS NOT NULL THEN l.timestamp_completado ELSE t.timestamp_completado END AS timestamp_completado,
  CASE WHEN l.transaction_id IS NOT NULL THEN l.motivo_fallo ELSE t.motivo_fallo END AS motivo_fallo,
  CASE WHEN l.transaction_id IS NOT NULL THEN l.confirmaciones_blockchain ELSE t.confirmaciones_blockchain END
    AS confirmaciones_blockchain,
  coalesce(l.lat, t.{LAT}) AS {LAT},
  CASE WHEN l.transaction_id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE t.updated_at END AS updated_at
FROM {TX} t LEFT JOIN last l ON l.transaction_id = t.transaction_id
"""

_USER_STEPS = f"""(SELECT user_id, count(*) AS pasos, sum(monto_usd) AS monto,
    arg_max_null(timestamp_completado, cambio_id) AS ultima
  FROM {_CHANGES} WHERE estado = 'exitosa' AND coalesce(prev_estado = 'exitosa', false) = false GROUP BY user_id)"""

UPDATE_USER_STATS = f"""
SELECT u.user_id,
  CAST(CASE WHEN s.user_id IS NOT NULL THEN coalesce(u.total_transacciones, 0) + s.pasos ELSE u.total_transacciones END AS INTEGER)
    AS total_transacciones,
  CAST(CASE WHEN s.user_id IS NOT NULL THEN coalesce(u.volumen_total_usd, 0) + s.monto ELSE u.volumen_total_usd END
    AS DECIMAL(15,2)) AS volumen_total_usd,
  CASE WHEN s.user_id IS NOT NULL THEN s.ultima ELSE u.fecha_ultima_transaccion END AS fecha_ultima_transaccion,
  CASE WHEN s.user_id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE u.updated_at END AS updated_at
FROM usuarios u LEFT JOIN {_USER_STEPS} s ON s.user_id = u.user_id
"""

STREAM_USER_STATS = f"""
SELECT user_id, total_transacciones, volumen_total_usd, fecha_ultima_transaccion FROM ({UPDATE_USER_STATS})
"""

INGEST_TRANSACTIONS = f"""
SELECT *, CAST(timestamp_inicio AS DATE) AS fecha FROM {TX}
WHERE estado IN ('pendiente', 'procesando', 'exitosa', 'fallida', 'cancelada')
  AND NOT coalesce(monto_usd < 0, false)
  AND NOT coalesce(score_fraude < 0 OR score_fraude > 100, false)
  AND user_id IN (SELECT user_id FROM usuarios)
"""

LOAD_USERS = """
SELECT * FROM usuarios
WHERE nivel_verificacion IN ('basico', 'intermedio', 'completo') AND estado_cuenta IN ('activa', 'suspendida', 'cerrada')
  AND NOT coalesce(length(username) > 50, false) AND NOT coalesce(length(email) > 100, false)
"""

SNAPSHOT_TABLES = f"""
SELECT 'usuarios' AS tabla, count(*) AS filas FROM usuarios
UNION ALL SELECT 'transacciones', count(*) FROM transacciones
UNION ALL SELECT 'metricas_operativas', count(*) FROM (SELECT DISTINCT CAST(timestamp_inicio AS DATE), hour(timestamp_inicio) FROM transacciones)
"""

CASCADE_DELETE_USERS = """
WITH du AS (SELECT user_id FROM usuarios WHERE estado_cuenta = 'cerrada'),
dt AS (SELECT DISTINCT transaction_id FROM transacciones WHERE user_id IN (SELECT user_id FROM du)),
c AS (SELECT 'usuarios' AS tabla, count(*) AS filas FROM usuarios WHERE user_id IN (SELECT user_id FROM du)
      UNION ALL SELECT 'transacciones', count(*) FROM transacciones WHERE user_id IN (SELECT user_id FROM du)
      UNION ALL SELECT 'validaciones', count(*) FROM validaciones WHERE transaction_id IN (SELECT transaction_id FROM dt)
      UNION ALL SELECT 'logs_sistema', count(DISTINCT log_id) FROM logs_sistema
        WHERE user_id IN (SELECT user_id FROM du) OR transaction_id IN (SELECT transaction_id FROM dt))
SELECT tabla, filas, max(CASE WHEN tabla = 'logs_sistema' THEN filas END) OVER () > 0 AS bloqueado FROM c
"""

STREAM_HOURLY_METRICS = f"""
SELECT date_trunc('hour', timestamp_inicio) AS ventana_inicio, count(*) AS num_transacciones,
  count(DISTINCT user_id) AS num_usuarios_activos, {_mean2(LAT)} AS tiempo_promedio_procesamiento,
  {_p(LAT, 0.95)} AS tiempo_p95_procesamiento, max({LAT}) AS tiempo_max_procesamiento,
  CAST(sum(monto_usd) AS DECIMAL(25,2)) AS volumen_total_usd,
  count(*) FILTER (WHERE {OK}) AS num_transacciones_exitosas, count(*) FILTER (WHERE {FAIL}) AS num_transacciones_fallidas,
  {_ratio2(f"count(*) FILTER (WHERE {FAIL}) * 100", "count(*)")} AS tasa_error
FROM {TX} WHERE timestamp_inicio IS NOT NULL GROUP BY 1
"""

STREAM_LAST_HOUR = f"""
WITH w AS (SELECT t.*, time_bucket(INTERVAL 5 MINUTE, timestamp_inicio) - k * INTERVAL 5 MINUTE AS ventana_inicio
           FROM {TX} t, range(12) r(k) WHERE timestamp_inicio IS NOT NULL)
SELECT ventana_inicio, ventana_inicio + INTERVAL 1 HOUR AS ventana_fin, count(*) AS total_transacciones,
  count(*) FILTER (WHERE {OK}) AS exitosas, count(*) FILTER (WHERE {FAIL}) AS fallidas,
  avg({LAT}) FILTER (WHERE {OK}) AS tiempo_promedio, {_okvol()} AS volumen_usd,
  count(DISTINCT user_id) AS usuarios_activos
FROM w GROUP BY 1
"""

_RESTATED = f"""SELECT t.* REPLACE (u.estado AS estado, u.{LAT} AS {LAT})
  FROM {TX} t JOIN ({APPLY_TRANSACTION_UPDATES}) u ON u.transaction_id = t.transaction_id"""

RESTATE_HOURLY_METRICS = f"""
WITH a AS ({HOURLY_METRICS}), d AS ({HOURLY_METRICS.replace(f"FROM {TX}", f"FROM ({_RESTATED})")})
SELECT a.fecha, a.hora, a.num_transacciones,
  a.num_transacciones_exitosas AS exitosas_antes, d.num_transacciones_exitosas AS exitosas_despues,
  a.num_transacciones_fallidas AS fallidas_antes, d.num_transacciones_fallidas AS fallidas_despues,
  a.tasa_error AS tasa_error_antes, d.tasa_error AS tasa_error_despues,
  a.tiempo_promedio_procesamiento AS tiempo_promedio_antes, d.tiempo_promedio_procesamiento AS tiempo_promedio_despues
FROM a JOIN d ON a.fecha = d.fecha AND a.hora = d.hora WHERE a IS DISTINCT FROM d
"""

CONCURRENT_LOAD = f"""
WITH t AS (SELECT timestamp_inicio AS a, timestamp_completado AS b FROM {TX} WHERE timestamp_completado > timestamp_inicio),
h AS (SELECT h, sum(epoch_us(least(b, h + INTERVAL 1 HOUR)) - epoch_us(greatest(a, h))) / 3.6e9 AS promedio
      FROM (SELECT a, b, unnest(range(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS h FROM t) GROUP BY h),
l AS (SELECT x, sum(sum(s)) OVER (ORDER BY x) AS n FROM (SELECT a AS x, 1 AS s FROM t UNION ALL SELECT b, -1 FROM t) GROUP BY x),
c AS (SELECT h, x, n FROM h JOIN l ON date_trunc('hour', x) = h UNION ALL SELECT h, h, n FROM h ASOF JOIN l ON h >= x)
SELECT h AS hora_inicio, CAST(max(n) AS BIGINT) AS pico, arg_min(x, (-n, x)) AS instante_pico, any_value(promedio) AS promedio
FROM c JOIN h USING (h) GROUP BY h
"""

DAILY_LIMIT_BREACHES = f"""
WITH l AS (SELECT regexp_extract(clave, '^limite_diario_(.*)_usd$', 1) AS nivel_verificacion, TRY_CAST(trim(valor) AS DECIMAL(15,2)) AS limite_usd
           FROM configuracion_sistema),
r AS (SELECT t.user_id, CAST(timestamp_inicio AS DATE) AS fecha, nivel_verificacion, limite_usd, monto_usd, transaction_id,
        sum(monto_usd) OVER (PARTITION BY t.user_id, CAST(timestamp_inicio AS DATE) ORDER BY timestamp_inicio, transaction_id) AS suma,
        row_number() OVER (PARTITION BY t.user_id, CAST(timestamp_inicio AS DATE) ORDER BY timestamp_inicio, transaction_id) AS k
      FROM {TX} t JOIN usuarios u ON u.user_id = t.user_id JOIN l USING (nivel_verificacion) WHERE {OK} AND limite_usd IS NOT NULL)
SELECT user_id, fecha, nivel_verificacion, limite_usd, CAST(sum(monto_usd) AS DECIMAL(25,2)) AS total_usd,
  CAST(sum(monto_usd) - limite_usd AS DECIMAL(25,2)) AS exceso_usd, count(*) AS num_transacciones,
  arg_min(transaction_id, k) FILTER (WHERE suma > limite_usd) AS transaccion_cruce
FROM r GROUP BY user_id, fecha, nivel_verificacion, limite_usd HAVING sum(monto_usd) > limite_usd
"""

BACKTEST_AUTO_VALIDATION = f"""
WITH v AS (SELECT transaction_id, arg_max_null(resultado, validacion_id) AS resultado, arg_max_null(tiempo_validacion, validacion_id) AS tiempo
           FROM validaciones WHERE tipo_validacion = 'manual' GROUP BY transaction_id),
r AS (SELECT coalesce('regla_' || regla, 'aprobada') AS decision, CASE WHEN v.transaction_id IS NULL THEN 'sin_validacion' ELSE v.resultado END AS resultado_registrado,
        monto_usd, coalesce(v.tiempo, 0) AS tiempo FROM {_DECISIONS} d LEFT JOIN v ON v.transaction_id = d.transaction_id)
SELECT decision, resultado_registrado, count(*) AS num_transacciones, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY decision) AS pct_decision,
  CAST(sum(monto_usd) AS DECIMAL(25,2)) AS monto_usd, CAST(sum(tiempo) AS BIGINT) AS segundos_revision
FROM r GROUP BY decision, resultado_registrado
"""

COMPONENT_IMPACT = f"""
SELECT componente, con_error, count(*) AS num_transacciones, count(*) FILTER (WHERE {FAIL}) AS fallidas, {_err()} AS tasa_error_pct, avg({LAT}) AS tiempo_promedio_seg
FROM (SELECT componente, transaction_id, bool_or(upper(nivel) IN ('ERROR', 'CRITICAL')) AS con_error FROM logs_sistema GROUP BY 1, 2) l
JOIN {TX} t ON t.transaction_id = l.transaction_id GROUP BY componente, con_error
"""

FAILURE_RECOVERY = f"""
WITH s AS (SELECT DISTINCT user_id, tipo_operacion, cripto, timestamp_inicio FROM {TX} WHERE {OK}),
r AS (SELECT f.motivo_fallo, f.monto_usd, CASE WHEN s.timestamp_inicio <= f.timestamp_inicio + INTERVAL 24 HOUR
        THEN date_diff('microsecond', f.timestamp_inicio, s.timestamp_inicio) / 1e6 END AS espera
      FROM (SELECT * FROM {TX} WHERE {FAIL}) f ASOF LEFT JOIN s
        ON s.user_id = f.user_id AND s.tipo_operacion = f.tipo_operacion AND s.cripto = f.cripto AND f.timestamp_inicio < s.timestamp_inicio)
SELECT motivo_fallo, count(*) AS num_fallidas, count(espera) AS num_recuperadas, 100.0 * count(espera) / count(*) AS tasa_recuperacion_pct,
  CAST(sum(monto_usd) AS DECIMAL(25,2)) AS monto_fallido_usd, CAST(coalesce(sum(monto_usd) FILTER (WHERE espera IS NULL), 0) AS DECIMAL(25,2)) AS monto_perdido_usd,
  avg(espera) AS espera_promedio_seg
FROM r GROUP BY motivo_fallo
"""

NIGHTLY_REFRESH = f"""
WITH s AS (SELECT * EXCLUDE (fecha), false AS nueva FROM ({INGEST_TRANSACTIONS})),
n AS (SELECT * EXCLUDE (fecha), true AS nueva FROM ({INGEST_TRANSACTIONS.replace("transacciones", "transacciones_lote")})
      WHERE transaction_id NOT IN (SELECT transaction_id FROM s) QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1),
base AS (SELECT * FROM s UNION ALL SELECT * FROM n)
SELECT CAST(b.timestamp_inicio AS DATE) AS fecha, count(*) AS num_transacciones, count(*) FILTER (WHERE b.nueva) AS nuevas,
  count(*) FILTER (WHERE u.{OK}) AS exitosas, count(*) FILTER (WHERE u.{FAIL}) AS fallidas,
  CAST(sum(b.monto_usd) AS DECIMAL(25,2)) AS volumen_total_usd, avg(u.{LAT}) AS tiempo_promedio_seg
FROM base b JOIN ({APPLY_TRANSACTION_UPDATES.replace(TX, "base")}) u ON u.transaction_id = b.transaction_id GROUP BY 1
"""

MEASURE_CHANGE_EFFECT = f"""
WITH t AS (SELECT *, timestamp_inicio >= TIMESTAMP '2024-10-01' AS d FROM {TX}
           WHERE {DONE} AND timestamp_inicio >= TIMESTAMP '2024-09-01' AND timestamp_inicio < TIMESTAMP '2024-10-31'),
x AS (SELECT 'tiempo_promedio_seg' AS metrica, {LAT} AS x, * FROM t WHERE {LAT} IS NOT NULL
      UNION ALL SELECT 'tasa_error_pct', CASE WHEN {FAIL} THEN 100 ELSE 0 END, * FROM t),
s AS (SELECT metrica, count(*) FILTER (WHERE NOT d) AS nb, count(*) FILTER (WHERE d) AS na, avg(x) FILTER (WHERE NOT d) AS mb, avg(x) FILTER (WHERE d) AS ma,
        var_samp(x) FILTER (WHERE NOT d) AS vb, var_samp(x) FILTER (WHERE d) AS va
      FROM x GROUP BY metrica, hour(timestamp_inicio), metodo_pago, requiere_validacion_manual),
w AS (SELECT *, na / sum(na) OVER (PARTITION BY metrica) AS w FROM s WHERE na >= 2 AND nb >= 2),
e AS (SELECT metrica, sum(w * (ma - mb)) AS efecto, sqrt(sum(w * w * (vb / nb + va / na))) AS error_estandar, sum(na) AS n FROM w GROUP BY metrica),
m AS (SELECT metrica, avg(x) FILTER (WHERE NOT d) AS antes, avg(x) FILTER (WHERE d) AS despues, count(*) FILTER (WHERE d) AS n FROM x GROUP BY metrica)
SELECT metrica, antes, despues, efecto, error_estandar, 100.0 * coalesce(e.n, 0) / nullif(m.n, 0) AS cobertura_pct FROM m LEFT JOIN e USING (metrica)
"""

# Query name -> SQL.  Queries whose result is approximate by design, whose
# choice among rows is left open, or whose output is a list of written files
# have no entry.
# The incoming batch as inserted rows: every declared column is present, so
# conforming it changes types only, never values.
CONFORM_BATCH = "SELECT * FROM transacciones_lote"


SETTLEMENT_LAG = f"""
SELECT metodo_pago, network, num_transacciones, con_validacion_manual, validadas,
  {_ratio2("wait_sum", "validadas * 1000000")} AS espera_validacion_promedio_seg,
  wait_max / 1e6 AS espera_validacion_max_seg,
  completadas,
  {_ratio2("done_sum", "completadas * 1000000")} AS tiempo_completado_promedio_seg,
  done_max / 1e6 AS tiempo_completado_max_seg
FROM (SELECT metodo_pago, network, count(*) AS num_transacciones,
        count(*) FILTER (WHERE requiere_validacion_manual) AS con_validacion_manual,
        count(w) AS validadas, sum(w) AS wait_sum, max(w) AS wait_max,
        count(d) AS completadas, sum(d) AS done_sum, max(d) AS done_max
      FROM (SELECT *, date_diff('microsecond', timestamp_inicio, fecha_validacion_manual) AS w,
                   date_diff('microsecond', timestamp_inicio, timestamp_completado) AS d
            FROM {TX})
      GROUP BY metodo_pago, network)
ORDER BY metodo_pago NULLS FIRST, network NULLS FIRST
"""

USER_RETENTION_COHORTS = f"""
WITH u AS (SELECT user_id, CAST(date_trunc('month', min(fecha_registro)) AS DATE) AS cohorte
           FROM usuarios WHERE fecha_registro IS NOT NULL GROUP BY user_id),
     s AS (SELECT cohorte, count(*) AS usuarios_cohorte FROM u GROUP BY cohorte),
     a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', timestamp_inicio) AS DATE) AS mes_actividad
           FROM transacciones WHERE timestamp_inicio IS NOT NULL AND user_id IS NOT NULL)
SELECT u.cohorte, s.usuarios_cohorte, a.mes_actividad,
  CAST((year(a.mes_actividad) * 12 + month(a.mes_actividad))
       - (year(u.cohorte) * 12 + month(u.cohorte)) AS INTEGER) AS meses_desde_registro,
  count(*) AS usuarios_activos,
  {_ratio2("100 * count(*)", "s.usuarios_cohorte")} AS retencion_pct
FROM a JOIN u USING (user_id) JOIN s USING (cohorte)
GROUP BY u.cohorte, s.usuarios_cohorte, a.mes_actividad
ORDER BY cohorte, mes_actividad
"""

STATE_FLOW = """
WITH t AS (SELECT DISTINCT transaction_id, estado, coalesce(timestamp_completado, timestamp_inicio) AS desde, monto_usd FROM transacciones),
events AS (
  SELECT transaction_id, -1 AS nth, estado, desde FROM t
  UNION ALL
  SELECT DISTINCT transaction_id, cambio_id, estado, registrado_en FROM cambios_transaccion SEMI JOIN t USING (transaction_id)),
states AS (
  SELECT * FROM events
  QUALIFY nth = -1 OR estado IS DISTINCT FROM lag(estado) OVER (PARTITION BY transaction_id ORDER BY nth)),
steps AS (
  SELECT transaction_id, nth, estado AS estado_nuevo,
         lag(estado) OVER w AS estado_anterior, date_diff('microsecond', lag(desde) OVER w, desde) / 1e6 AS segundos
  FROM states WINDOW w AS (PARTITION BY transaction_id ORDER BY nth)),
amounts AS (
  SELECT estado_anterior, estado_nuevo, count(*) AS num_transacciones, sum(monto_usd) AS monto_usd
  FROM (SELECT DISTINCT transaction_id, estado_anterior, estado_nuevo FROM steps WHERE nth >= 0) JOIN t USING (transaction_id)
  GROUP BY ALL)
SELECT s.estado_anterior, s.estado_nuevo, count(*) AS num_pasos, any_value(a.num_transacciones) AS num_transacciones,
       any_value(a.monto_usd)::DECIMAL(25,2) AS monto_usd,
       quantile_cont(segundos, 0.5) AS mediana_seg, quantile_cont(segundos, 0.95) AS p95_seg
FROM steps s JOIN amounts a ON s.estado_anterior IS NOT DISTINCT FROM a.estado_anterior AND s.estado_nuevo IS NOT DISTINCT FROM a.estado_nuevo
WHERE nth >= 0
GROUP BY s.estado_anterior, s.estado_nuevo
"""

BY_QUERY: dict[str, str] = {
    "restate_hourly_metrics": RESTATE_HOURLY_METRICS, "concurrent_load": CONCURRENT_LOAD,
    "daily_limit_breaches": DAILY_LIMIT_BREACHES, "backtest_auto_validation": BACKTEST_AUTO_VALIDATION,
    "measure_change_effect": MEASURE_CHANGE_EFFECT, "nightly_refresh": NIGHTLY_REFRESH, "component_impact": COMPONENT_IMPACT, "failure_recovery": FAILURE_RECOVERY,
    "settlement_lag": SETTLEMENT_LAG, "state_flow": STATE_FLOW,
    "user_retention_cohorts": USER_RETENTION_COHORTS,
    "overview": OVERVIEW, "users_by_tier": USERS_BY_TIER, "top_active_users": TOP_ACTIVE_USERS,
    "latency_by_hour": LATENCY_BY_HOUR, "slow_transactions": SLOW_TRANSACTIONS,
    "peak_vs_normal": PEAK_VS_NORMAL, "by_operation": BY_OPERATION, "swap_pairs": SWAP_PAIRS,
    "by_asset": BY_ASSET, "compare_assets": COMPARE_ASSETS, "by_payment_method": BY_PAYMENT_METHOD,
    "payment_failures": PAYMENT_FAILURES, "failure_reasons": FAILURE_REASONS,
    "errors_by_weekday": ERRORS_BY_WEEKDAY, "riskiest_segments": RISKIEST_SEGMENTS,
    "manual_review_share": MANUAL_REVIEW_SHARE, "fraud_summary": FRAUD_SUMMARY,
    "repeat_fraud_users": REPEAT_FRAUD_USERS, "by_country": BY_COUNTRY, "weekly_trend": WEEKLY_TREND,
    "monthly_trend": MONTHLY_TREND, "worst_hours": WORST_HOURS, "high_error_days": HIGH_ERROR_DAYS,
    "capacity_by_hour": CAPACITY_BY_HOUR, "automation_candidates": AUTOMATION_CANDIDATES,
    "low_risk_savings": LOW_RISK_SAVINGS, "trailing_kpis": TRAILING_KPIS, "month_over_month": MONTH_OVER_MONTH,
    "user_summary": USER_SUMMARY, "last_hour_metrics": LAST_HOUR_METRICS, "top_assets": TOP_ASSETS,
    "hourly_metrics": HOURLY_METRICS, "daily_trend": DAILY_TREND, "daily_latency_band": DAILY_LATENCY_BAND,
    "daily_from_hourly": DAILY_FROM_HOURLY, "executive_kpis": EXECUTIVE_KPIS, "period_profile": PERIOD_PROFILE,
    "peak_hour_cost": PEAK_HOUR_COST, "manual_review_profile": MANUAL_REVIEW_PROFILE,
    "manual_review_cost": MANUAL_REVIEW_COST, "payment_method_profile": PAYMENT_METHOD_PROFILE,
    "payment_method_cost": PAYMENT_METHOD_COST, "slow_profile": SLOW_PROFILE, "slow_breakdown": SLOW_BREAKDOWN,
    "slow_tail_cost": SLOW_TAIL_COST, "saturation_score": SATURATION_SCORE, "critical_hours": CRITICAL_HOURS,
    "bottleneck_report": BOTTLENECK_REPORT, "bottleneck_report_extended": BOTTLENECK_REPORT_EXTENDED,
    "activity_heatmap": ACTIVITY_HEATMAP, "latency_histogram": LATENCY_HISTOGRAM,
    "latency_histogram_by_asset": LATENCY_HISTOGRAM_BY_ASSET, "latency_shift_histogram": LATENCY_SHIFT_HISTOGRAM,
    "latency_box_stats": LATENCY_BOX_STATS, "latency_ecdf": LATENCY_ECDF, "asset_health": ASSET_HEALTH,
    "top_failure_reasons": TOP_FAILURE_REASONS, "hourly_dashboard": HOURLY_DASHBOARD,
    "category_counts": CATEGORY_COUNTS, "describe_latency": DESCRIBE_LATENCY, "auto_validate": AUTO_VALIDATE,
    "validation_stats": VALIDATION_STATS, "assign_priority": ASSIGN_PRIORITY,
    "priority_workload": PRIORITY_WORKLOAD, "automation_impact": AUTOMATION_IMPACT,
    "latency_error_projection": LATENCY_ERROR_PROJECTION, "kpi_projection": KPI_PROJECTION,
    "check_constraints": CHECK_CONSTRAINTS, "check_unique": CHECK_UNIQUE,
    "check_foreign_keys": CHECK_FOREIGN_KEYS, "check_invariants": CHECK_INVARIANTS,
    "check_country_share": CHECK_COUNTRY_SHARE, "with_time_features": WITH_TIME_FEATURES,
    "with_amount_band": WITH_AMOUNT_BAND, "with_user_tier": WITH_USER_TIER, "with_pricing": WITH_PRICING,
    "with_risk_flags": WITH_RISK_FLAGS, "apply_retention": APPLY_RETENTION,
    "apply_transaction_updates": APPLY_TRANSACTION_UPDATES, "update_user_stats": UPDATE_USER_STATS,
    "stream_user_stats": STREAM_USER_STATS, "ingest_transactions": INGEST_TRANSACTIONS,
    "load_users": LOAD_USERS, "snapshot_tables": SNAPSHOT_TABLES,
    "cascade_delete_users": CASCADE_DELETE_USERS, "stream_hourly_metrics": STREAM_HOURLY_METRICS,
    "stream_last_hour": STREAM_LAST_HOUR, "conform": CONFORM_BATCH,
}
