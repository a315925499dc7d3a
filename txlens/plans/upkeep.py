"""The stored hourly metrics table, kept up to date with captured changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txlens.operators import restatement as R
from txlens.operators.changes import distinct_changes
from txlens.operators.rollups import hourly_metrics
from txlens.plans.common import table
from txlens.session import new_run_path
from txlens.sources.files import is_written, replace_dates, write_parquet


def restate_hourly_metrics(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Apply the captured changes that the hourly table in the folder ``store``
    (a fresh one by default) doesn't hold yet, and report the hours that changed.

    The folder holds the table (``horas``) and, per run, the changes it took in,
    the new content of the dates that they touch, and a mark once that content is
    in the table.  Each is written whole before the next, so a run that fails is
    finished by the next one, with the same result.  Without new changes, the
    last run's report is returned again.  Changes may come in any order and in
    any number of runs: the table ends the same.
    """
    tx, updates = table(spark, source, "transacciones"), distinct_changes(table(spark, source, "cambios_transaccion"))
    store = store or new_run_path(spark, "horas_al_dia")
    hours, taken = f"{store}/horas", f"{store}/cambios"
    if not is_written(spark, hours):
        write_parquet(hourly_metrics(tx), hours, ["fecha"])

    run = 0
    while is_written(spark, f"{store}/hecho/{run}"):
        run += 1
    while True:
        if not is_written(spark, f"{taken}/corrida={run}"):
            new = updates
            if run:
                known = spark.read.schema(updates.schema).parquet(*[f"{taken}/corrida={i}" for i in range(run)])
                new = updates.join(known.select("cambio_id"), "cambio_id", "left_anti")
                if new.isEmpty():
                    break
            write_parquet(new.select(*updates.columns), f"{taken}/corrida={run}")
        content = f"{store}/fechas/{run}"
        if not is_written(spark, content):
            now, all_taken = (spark.read.schema(updates.schema).parquet(*[f"{taken}/corrida={i}" for i in runs]) for runs in ([run], range(run + 1)))
            write_parquet(R.compared_dates(spark.read.parquet(hours), R.restated_hours(tx, all_taken, R.touched_hours(tx, now))), content)
        compared = spark.read.parquet(content)
        replace_dates(compared.drop("antes", "cambia"), hours)
        write_parquet(compared.where("cambia").select(*R.HOUR), f"{store}/hecho/{run}")
        run += 1
    return R.restatement_report(spark.read.parquet(f"{store}/fechas/{run - 1}"))
