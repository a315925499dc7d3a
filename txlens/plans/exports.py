"""Composite jobs: the standard analysis exports and the executive
dashboard datasets.

Each dataset is its own distributed job; a few are submitted at a time
from driver threads and each result is written where it belongs.  Results are small
aggregates, so every CSV is written by one task.  The returned manifest
lists what was written.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.operators import analyses as A
from txlens.operators import bottlenecks as B
from txlens.operators import distributions as D
from txlens.operators import projections as P
from txlens.operators import rollups as R
from txlens.plans.common import transactions as _tx
from txlens.plans.common import users as _users
from txlens.session import new_run_path
from txlens.sources.files import export_csv, export_name
from txlens.sources.tables import mark_unique

MANIFEST = T.StructType([
    T.StructField("nombre", T.StringType()),
    T.StructField("archivo", T.StringType()),
    T.StructField("exportado", T.BooleanType()),
])

# Analyses over the transactions table; each file is named after its own.
STANDARD_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {f.__name__: f for f in (
    A.overview, A.latency_by_hour, A.slow_transactions, A.by_asset,
    A.failure_reasons, A.by_payment_method, A.weekly_trend, A.monthly_trend,
)}


#: Columns that the exported reports read.
REPORTED = ("transaction_id", "user_id", "tipo_operacion", "cripto", "metodo_pago", "monto_usd", "comision_usd", "timestamp_inicio",
            "tiempo_procesamiento", "estado", "motivo_fallo", "requiere_validacion_manual")


def _once(spark: SparkSession, source: str) -> DataFrame:
    """The transactions without copies, written once for all reports of a job."""
    tx, path = _tx(spark, source).select(*REPORTED), new_run_path(spark, "transacciones_unicas")
    tx.distinct().write.parquet(path)
    return mark_unique(spark.read.schema(tx.schema).parquet(path))


# Reports exported at the same time.  Each is a small job whose last stages
# use few tasks, so submitting several at once keeps the cluster busy.
CONCURRENT_EXPORTS = 4


def _export_all(spark: SparkSession, root: str, datasets: dict[str, DataFrame],
                prefix: str) -> DataFrame:
    paths = {title: f"{root}/{export_name(title, prefix)}" for title in datasets}
    with ThreadPoolExecutor(max_workers=min(CONCURRENT_EXPORTS, max(len(datasets), 1))) as pool:
        written = {title: pool.submit(export_csv, df, paths[title])
                   for title, df in datasets.items()}
        rows = [(title, paths[title], written[title].result()) for title in datasets]
    return spark.createDataFrame(rows, MANIFEST)


def analysis_exports(spark: SparkSession, source: str) -> DataFrame:
    """Run the standard analyses and export each non-empty result as its
    own CSV file named after the analysis; returns the manifest."""
    tx = _once(spark, source)
    root = new_run_path(spark, "exportes")
    return _export_all(spark, root, {name: f(tx) for name, f in STANDARD_ANALYSES.items()}, "analisis_")


def executive_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Every dataset behind the executive dashboard (KPIs, projections,
    daily series, period and method profiles), exported as CSV files."""
    tx = _once(spark, source)
    users = _users(spark, source)
    datasets = {
        "kpis": R.executive_kpis(tx, users),
        "proyeccion kpis": P.kpi_projection(tx, users),
        "proyeccion latencia error": P.latency_error_projection(tx),
        "serie diaria": R.daily_from_hourly(tx),
        "tendencia diaria": R.daily_trend(tx),
        "perfil periodos": B.period_profile(tx),
        "perfil metodos": B.payment_method_profile(tx),
        "perfil validacion manual": B.manual_review_profile(tx),
        "panel horario": D.hourly_dashboard(tx),
        "reporte cuellos botella": B.bottleneck_report(tx),
    }
    return _export_all(spark, new_run_path(spark, "dashboard"), datasets, "dashboard_")


# ---------------------------------------------------------------- databases

# Table names the relational export writes, by dataset.
DATABASE_TABLES = {"usuarios": "usuarios", "transacciones": "transacciones",
                   "metricas_operativas": "metricas_operativas"}


def export_to_database(spark: SparkSession, source: str, url: str,
                       properties: dict[str, str] | None = None, batch: int = 1000,
                       connections: int | None = None) -> DataFrame:
    """Append users, transactions and the hourly metrics rollup to a
    relational database through Spark's JDBC sink.

    Every task inserts its own partition in batches of ``batch`` rows;
    ``connections`` caps how many tasks write at once so that a large
    cluster does not open thousands of connections to one database.
    Returns one row per table with the number of rows appended.
    """
    from txlens.sources.jdbc import write_jdbc
    datasets = {"usuarios": _users(spark, source), "transacciones": _tx(spark, source),
                "metricas_operativas": R.hourly_metrics(_tx(spark, source))}
    counts = []
    for name, df in datasets.items():
        df = df.persist()  # counted and written from one computation
        try:
            n = df.count()
            write_jdbc(df, url, DATABASE_TABLES[name], batch=batch,
                       properties=properties, num_partitions=connections)
        finally:
            df.unpersist()
        counts.append((DATABASE_TABLES[name], n))
    return spark.createDataFrame(counts, "tabla string, filas long")


def import_from_database(spark: SparkSession, url: str, table_or_query: str,
                         partition_column: str, properties: dict[str, str] | None = None,
                         num_partitions: int = 64, schema: str | None = None) -> DataFrame:
    """Read a database table, or a SELECT, into a typed frame split across
    ``num_partitions`` tasks by ranges of the numeric ``partition_column``.

    The column's bounds are read first with one small MIN/MAX query so that
    the ranges cover every row; rows outside the bounds would still be read
    by the first and last range.
    """
    from txlens.sources.jdbc import read_jdbc
    inner = table_or_query.strip()
    base = f"({inner}) AS b" if inner.lower().startswith("select") else inner
    bounds = read_jdbc(spark, url,
                       f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {base}",
                       properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return read_jdbc(spark, url, table_or_query, properties=properties, schema=schema)
    return read_jdbc(spark, url, table_or_query, partition_column, int(bounds["lo"]),
                     int(bounds["hi"]) + 1, num_partitions, properties, schema)
