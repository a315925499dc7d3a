"""User counters kept current from the stream of captured transaction changes.

Changes may arrive in any order, but a transaction's changes take effect in
``cambio_id`` order, so a late change can alter how later ones count.  The
stream therefore keeps the changes themselves as its state: every
micro-batch appends its distinct change rows to a change store under the
shared checkpoint folder (one folder per batch id, overwritten on replay, so
a replayed batch adds nothing twice), and the users' counters are then
recomputed with the batch operator over the stored changes.  Repeated
``cambio_id`` rows collapse in that operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txlens.operators.changes import update_user_stats
from txlens.schemas import CHANGES


def run_user_stats(changes_stream: DataFrame, users: DataFrame, tx: DataFrame,
                   store_path: str, table_path: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; ``table_path`` holds (user_id, total_transacciones,
    volumen_total_usd, fecha_ultima_transaccion) after every micro-batch."""
    cols = [f.name for f in CHANGES.fields]

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select(*cols).distinct().write.mode("overwrite").parquet(f"{store_path}/lote={batch_id}")
        stored = spark.read.schema(CHANGES).parquet(store_path)
        stats = update_user_stats(users, tx, stored).select(
            "user_id", "total_transacciones", "volumen_total_usd", "fecha_ultima_transaccion")
        stats.write.mode("overwrite").parquet(table_path)

    w = changes_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()
