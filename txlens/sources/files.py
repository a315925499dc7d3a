"""File sinks: CSV exports and full-table snapshots.

Writers go through Spark's file commit protocol: output becomes visible only
when the job commits, and ``overwrite`` replaces a previous copy whole.  A
re-run after a failed or stopped run therefore leaves exactly one complete
copy.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_name(title: str, prefix: str = "analisis_") -> str:
    """File name for an analysis title: lower case, accents dropped, words
    joined by underscores, with a prefix."""
    plain = unicodedata.normalize("NFKD", title).encode("ascii", "ignore").decode()
    return prefix + re.sub(r"[^a-z0-9]+", "_", plain.lower()).strip("_")


def export_csv(df: DataFrame, path: str, skip_empty: bool = True) -> bool:
    """Write ``df`` as CSV with a header to ``path`` (overwriting).

    Returns False without writing when ``skip_empty`` and ``df`` has no rows.
    Results are small report tables; the file is written by a single task so
    that each report is one CSV file.
    """
    df = df.persist()  # a small result: computed once for the check and the write
    try:
        if skip_empty and df.isEmpty():
            return False
        (df.coalesce(1).write.mode("overwrite").option("header", True)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
        return True
    finally:
        df.unpersist()


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite", large: bool = False) -> None:
    """Write a table as Parquet, optionally partitioned.

    Small tables, such as rollups, have their rows are hashed on
    the partition columns, giving one file per partition value.  With
    ``large``, fact-sized tables are rebalanced by the partition columns:
    adaptive execution splits large dates over as many tasks as their size
    needs and joins small ones, whatever the number of shuffle partitions.
    """
    if partition_by:
        if large:
            df = df.hint("rebalance", *partition_by)
        else:
            # An explicit count keeps adaptive execution from folding a small
            # table into one task that would write every partition serially.
            df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def with_date_partition(df: DataFrame, ts: str = "timestamp_inicio", name: str = "fecha") -> DataFrame:
    """Add the date partition column derived from a timestamp."""
    return df.withColumn(name, F.to_date(ts))


def replace_dates(df: DataFrame, path: str, date: str = "fecha") -> None:
    """Replace in the table at ``path``, partitioned by ``date``, the dates that
    ``df`` holds, and leave the files of all others alone.  ``df`` must hold the
    whole content of its dates and must not be read from the table, so that a
    failed run can be repeated."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(parts, date).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date).parquet(path))


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)
