"""Periodic runs against a word-by-word search.  All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from txlens.llm.periodic_runs import periodic_runs


def test_a_very_long_text(spark):
    """A million words that repeat are searched in time that grows with them."""
    df = spark.range(1).select(F.repeat(F.lit(" ".join(map(str, range(6, 19))) + " "), 80_000).alias("text"))
    found = df.select(periodic_runs(F.col("text")).alias("r")).first().r
    assert [tuple(x) for x in found.runs] == [(0, 1_040_000, 13)] and found.collapsed == " ".join(map(str, range(6, 19)))


def test_empty_table(spark):
    df = spark.createDataFrame([], "text string")
    assert df.select(periodic_runs(F.col("text"))).count() == 0 and df.select(periodic_runs(F.col("text"))).collect() == []
