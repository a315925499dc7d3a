"""Relational databases through Spark's JDBC source and sink.

Reads are split across tasks by a numeric column and its bounds; writes
append in batches, each task committing its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int = 8,
              properties: dict[str, str] | None = None, schema: str | None = None) -> DataFrame:
    """Read a table, or a query when ``table_or_query`` starts with SELECT,
    split into ``num_partitions`` ranges of ``partition_column``."""
    r = spark.read.format("jdbc").option("url", url)
    text = table_or_query.strip()
    if text.lower().startswith("select"):
        r = r.option("dbtable", f"({text}) AS q")
    else:
        r = r.option("dbtable", text)
    if partition_column is not None:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
             .option("upperBound", upper).option("numPartitions", num_partitions))
    if schema is not None:
        r = r.option("customSchema", schema)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r.load()


def write_jdbc(df: DataFrame, url: str, table: str, batch: int = 1000,
               properties: dict[str, str] | None = None, num_partitions: int | None = None) -> None:
    """Append ``df`` to ``table`` in INSERT batches of ``batch`` rows; at
    most ``num_partitions`` concurrent connections when given."""
    w = (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
         .option("batchsize", batch))
    if num_partitions is not None:
        w = w.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()
