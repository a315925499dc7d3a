"""Live metrics with Structured Streaming.

Transactions may arrive in any order and months late, and none may be dropped, so
no watermark is used.  A transaction's id is remembered in the state store and
counts once.  What each micro-batch adds is summed into *pieces*: per slot of
five minutes, the transactions and amounts by outcome and latency, and the users.
Pieces add up, so the metrics of a date follow from its pieces alone.  They are
kept by date and micro-batch, and each micro-batch rewrites only the dates that its
transactions belong to.

A micro-batch that is repeated after a failure replaces its own pieces and dates,
so nothing counts twice.  Each adds a small file to its dates: choose a trigger
interval of minutes, not seconds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txlens.functions.measures import FAIL, OK, exact_round_ratio, is_done, money, round_half_away
from txlens.schemas import TABLES
from txlens.sources.files import replace_dates

LAT = "tiempo_procesamiento"
AMT = "monto_usd"
TS = "timestamp_inicio"
SLOT_MINUTES = 5
PIECES = ("franja timestamp_ntz, estado string, tiempo_procesamiento int, user_id long, n long, monto decimal(25,2), lote long, fecha date")
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, not the JVM heap)
    unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_table(spark: SparkSession, source: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of ``<source>/<table>.parquet`` with the declared
    schema.  A folder streams its files as they appear; a single file is
    streamed from its parent folder, filtered to that file name."""
    path = f"{source.rstrip('/')}/{table}.parquet"
    r = spark.readStream.schema(TABLES[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        return r.option("pathGlobFilter", f"{table}.parquet").parquet(source)
    return r.parquet(path)


def pieces(tx: DataFrame) -> DataFrame:
    """Sums per slot of transactions by outcome and latency, and rows without a
    count for the slot's users."""
    slot = F.window(TS, f"{SLOT_MINUTES} minutes")["start"].alias("franja")
    outcome = F.when(is_done(), F.col("estado"))
    none = F.lit(None)
    both = F.array(
        F.struct(outcome.alias("estado"), F.col(LAT).alias(LAT), none.cast("long").alias("user_id"), F.lit(1).cast("long").alias("n"), money(F.col(AMT)).alias("monto")),
        F.struct(none.cast("string").alias("estado"), none.cast("int").alias(LAT), F.col("user_id"), F.lit(0).cast("long").alias("n"), money(F.lit(0)).alias("monto")))
    return (tx.where(F.col(TS).isNotNull()).select(slot, F.explode(both).alias("p")).select("franja", "p.*")
            .groupBy("franja", "estado", LAT, "user_id").agg(F.sum("n").alias("n"), money(F.sum("monto")).alias("monto")))


def hourly_window_metrics(p: DataFrame) -> DataFrame:
    """Per clock hour, over all states: counts, users, mean, p95 and highest
    latency, amount and error rate, from the :func:`pieces` of its slots."""
    n = F.sum("n")
    timed = F.when(F.col(LAT).isNotNull(), F.col("n"))
    failed = F.coalesce(F.sum(F.when(F.col("estado") == FAIL, F.col("n"))), F.lit(0))
    return p.groupBy(F.window("franja", "1 hour")["start"].alias("ventana_inicio")).agg(
        n.alias("num_transacciones"),
        F.countDistinct("user_id").alias("num_usuarios_activos"),
        exact_round_ratio(F.sum(F.col(LAT) * timed), F.sum(timed)).alias("tiempo_promedio_procesamiento"),
        round_half_away(F.percentile(LAT, 0.95, F.greatest("n", F.lit(0))), 2).alias("tiempo_p95_procesamiento"),
        F.max(LAT).alias("tiempo_max_procesamiento"),
        money(F.sum("monto")).alias("volumen_total_usd"),
        F.coalesce(F.sum(F.when(F.col("estado") == OK, F.col("n"))), F.lit(0)).alias("num_transacciones_exitosas"),
        failed.alias("num_transacciones_fallidas"),
        exact_round_ratio(failed * 100, n).alias("tasa_error"))


def sliding_hour_metrics(p: DataFrame) -> DataFrame:
    """Per window of one hour that starts with a slot: counts, successful latency
    and volume, and users, from the :func:`pieces` of its slots."""
    slots = 60 // SLOT_MINUTES
    starts = F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), lambda i: F.timestamp_add("MINUTE", -SLOT_MINUTES * i, F.col("franja")))
    ok = F.col("estado") == OK
    # Latencies no longer matter one by one, so the slots are small before they are repeated.
    by_slot = p.groupBy("franja", "estado", "user_id").agg(
        F.sum("n").alias("n"), F.sum("monto").alias("monto"), F.sum(F.col(LAT) * F.col("n")).alias("segundos"), F.sum(F.when(F.col(LAT).isNotNull(), F.col("n"))).alias("medidas"))
    g = by_slot.select("*", F.explode(starts).alias("ventana_inicio")).groupBy("ventana_inicio").agg(
        F.sum("n").alias("total_transacciones"),
        F.coalesce(F.sum(F.when(ok, F.col("n"))), F.lit(0)).alias("exitosas"),
        F.coalesce(F.sum(F.when(F.col("estado") == FAIL, F.col("n"))), F.lit(0)).alias("fallidas"),
        (F.sum(F.when(ok, F.col("segundos"))) / F.sum(F.when(ok, F.col("medidas")))).alias("tiempo_promedio"),
        money(F.coalesce(F.sum(F.when(ok, F.col("monto"))), F.lit(0))).alias("volumen_usd"),
        F.countDistinct("user_id").alias("usuarios_activos"))
    return g.select("ventana_inicio", F.timestamp_add("HOUR", F.lit(1), F.col("ventana_inicio")).alias("ventana_fin"), *g.columns[1:])


def keep_current(tx_stream: DataFrame, metrics: Callable[[DataFrame], DataFrame], store: str, table_path: str, checkpoint: str,
                 reach_back: int = 0, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that keeps ``metrics`` of :func:`pieces` current in the table
    at ``table_path``, partitioned by the date (``fecha``) of ``ventana_inicio``.

    ``store`` is the folder of the pieces.  With ``reach_back`` 1, windows may start
    on the day before the transactions they hold."""
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (pieces(batch).withColumn("lote", F.lit(batch_id).cast("long")).withColumn("fecha", F.to_date("franja"))
         .repartition("fecha").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("fecha", "lote").parquet(store))
        kept = spark.read.schema(PIECES).parquet(store)
        # Calendar dates: a short list, and it prunes the pieces that are read.
        touched = [r.fecha for r in kept.where(F.col("lote") == batch_id).select("fecha").distinct().collect()]
        if touched:
            days = spark.createDataFrame([(d,) for d in touched], "fecha date")
            shown, read = ([r.fecha for r in days.select(F.explode(F.sequence(F.date_sub("fecha", reach_back), F.date_add("fecha", ahead))).alias("fecha")).distinct().collect()]
                           for ahead in (0, reach_back))
            new = metrics(kept.where(F.col("fecha").isin(read))).withColumn("fecha", F.to_date("ventana_inicio"))
            replace_dates(new.where(F.col("fecha").isin(shown)), table_path)

    once = tx_stream.select("transaction_id", "user_id", TS, "estado", LAT, AMT).dropDuplicates(["transaction_id"])
    w = once.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()
