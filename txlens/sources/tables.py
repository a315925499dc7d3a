"""Typed scans of the exchange's tables.

A *source* is a directory that holds one dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Every read uses the
declared schema from :mod:`txlens.schemas`; nothing is inferred.  Column
selection and filters written after the read reach the Parquet scan through
Catalyst (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.functions.measures import instant
from txlens.schemas import NOW, TABLE_DEFAULTS, TABLES


# Column-metadata flag saying that a frame holds each key once (set on the key
# column, it survives projections, filters and joins).
UNIQUE_FLAG = "txlens.unique"


def mark_unique(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Declare that ``df`` holds each ``key`` once, e.g. the de-duplicated
    table written by the transaction loader, so reports skip their
    de-duplication shuffle."""
    return df.withMetadata(key, {**df.schema[key].metadata, UNIQUE_FLAG: True})


def is_unique(df: DataFrame, key: str = "transaction_id") -> bool:
    return bool(df.schema[key].metadata.get(UNIQUE_FLAG, False)) if key in df.columns else False


def table_path(source: str, table: str) -> str:
    return os.path.join(source, f"{table}.parquet")


def read_table(spark: SparkSession, source: str, table: str,
               fmt: str = "parquet") -> DataFrame:
    """Read one table of ``source`` with its declared schema."""
    schema = TABLES[table]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(source, table))
    if fmt == "csv":
        return reader.option("header", True).csv(os.path.join(source, f"{table}.csv"))
    raise ValueError(f"unsupported format: {fmt}")


def read_clean_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read the loader's clean transactions table (partitioned by ``fecha``,
    each transaction once) with its declared schema, marked unique."""
    schema = T.StructType([*TABLES["transacciones"].fields, T.StructField("fecha", T.DateType())])
    return mark_unique(spark.read.schema(schema).parquet(path))


def conform(df: DataFrame, table: str, as_of: str | dt.datetime) -> DataFrame:
    """Shape ``df`` as rows to insert into ``table``: the declared columns
    in their order and types, each column the frame omits filled with the
    table's default (``NOW()`` defaults become ``as_of``).  A NULL that the
    frame carries stays NULL, as an explicit NULL does on insert; a column
    with no default that the frame omits is NULL.  Extra columns are
    dropped.  One projection: it fuses into the scan's codegen stage."""
    now = instant(as_of)
    defaults = TABLE_DEFAULTS.get(table, {})
    cols = []
    for field in TABLES[table].fields:
        if field.name in df.columns:
            value = F.col(field.name)
        elif field.name in defaults:
            d = defaults[field.name]
            value = now if d is NOW else F.lit(d)
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def scan_table(spark: SparkSession, source: str, table: str,
               since: str | dt.datetime | None = None,
               columns: list[str] | None = None,
               ts_column: str = "timestamp_inicio") -> DataFrame:
    """Typed scan with an optional inclusive lower bound on the start time
    and an optional column list.

    When the table is stored partitioned by ``fecha`` the bound is also
    written on ``fecha`` so that whole partitions are pruned; Catalyst does not
    derive a partition filter from a timestamp predicate by itself.
    """
    df = read_table(spark, source, table)
    if since is not None:
        bound = instant(since)
        df = df.where(F.col(ts_column) >= bound)
        if "fecha" in df.columns:
            df = df.where(F.col("fecha") >= F.to_date(bound))
    if columns is not None:
        df = df.select(*columns)
    return df


def one_per_transaction(tx: DataFrame, *columns: str, where=None,
                        key: str = "transaction_id") -> DataFrame:
    """The rows of ``tx`` that pass ``where``, projected to ``columns``, with
    each transaction once.

    The fact table may hold exact re-deliveries of a row, and rows equal in
    ``transaction_id`` are copies.  Filtering and projecting first and then
    taking ``distinct`` lets the filter reach the scan, keeps only the needed
    columns in the shuffle and removes copies map-side (hash aggregate with
    partial merge) before the exchange.  The key is always kept so that two
    different transactions with equal values are never merged.  A frame
    marked with :func:`mark_unique` (the loader's clean table) skips the
    shuffle altogether.
    """
    unique = is_unique(tx, key)
    if where is not None:
        tx = tx.where(where)
    cols = [key] + [c for c in columns if c != key]
    rows = tx.select(*cols)
    return rows if unique else rows.distinct()
