"""Rounding and shared measures."""

from __future__ import annotations

from pyspark.sql import functions as F

from txlens.functions.measures import exact_mean_rounded, exact_round_ratio, round_half_away


def test_round_half_away_on_binary_ties(spark):
    df = spark.createDataFrame([(94.865,), (1.005,), (-0.125,), (2.675,), (0.0,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got == [94.87, 1.01, -0.13, 2.68, 0.0, None]


def test_exact_mean_rounds_ties_away_from_zero(spark):
    # 9 / 8 = 1.125 is a tie at two decimals; -9 / 8 rounds to -1.13.
    df = spark.createDataFrame([(g, v) for g, vals in (("a", [1] * 7 + [2]), ("b", [-1] * 7 + [-2]))
                                for v in vals] + [("c", None)], "g string, v int")
    got = {r[0]: r[1] for r in df.groupBy("g").agg(exact_mean_rounded("v")).collect()}
    assert got == {"a": 1.13, "b": -1.13, "c": None}


def test_exact_mean_of_decimals(spark):
    df = spark.createDataFrame([("0.01",), ("0.02",)], "v string").select(F.col("v").cast("decimal(15,2)").alias("v"))
    assert df.agg(exact_mean_rounded("v", 2, 2)).first()[0] == 0.02


def test_exact_ratio_with_large_counts(spark):
    # 1 / 8 = 0.125 -> 0.13; scaled to counts far beyond double's exact range.
    df = spark.createDataFrame([(10 ** 15, 8 * 10 ** 15), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(exact_round_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [0.13, None]
