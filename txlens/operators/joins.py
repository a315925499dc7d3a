"""Joins of fact rows to a keyed dimension that stay balanced under skew.

A single account can hold a large share of all transactions.  A plain
shuffle join on ``user_id`` sends all of that account's rows to one task.
:func:`skew_safe_join` finds the heaviest keys in one pass over the key column
alone (a bounded list), spreads their fact rows over SALTS parts and repeats
their few dimension rows for each part, so one join serves all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT = 32
SALTS = 64


def hot_keys(fact: DataFrame, key: str, max_hot: int = DEFAULT_MAX_HOT) -> DataFrame:
    """The ``max_hot`` most frequent non-NULL keys of ``fact`` (at most
    ``max_hot`` rows: safe to broadcast)."""
    return (fact.where(F.col(key).isNotNull())
            .groupBy(key).count()
            .orderBy(F.desc("count"), key)
            .limit(max_hot)
            .select(key))


def skew_safe_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   max_hot: int = DEFAULT_MAX_HOT, counted: DataFrame | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` for a ``dim`` unique on ``key``, without a
    task that holds all rows of a heavy key.

    ``how`` is one of ``inner``, ``left``, ``left_semi`` and ``left_anti``.
    ``counted`` is where heavy keys are looked for: the table that ``fact`` was
    made from, if counting ``fact`` itself would repeat costly steps.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    hot = F.broadcast(hot_keys(fact if counted is None else counted, key, max_hot).withColumn("_hot", F.lit(True)))
    spread = F.pmod(F.xxhash64(*[c for c in fact.columns if c != key]), F.lit(SALTS)).cast("int")
    salted = fact.join(hot, key, "left").withColumn("_salt", F.when(F.col("_hot"), spread).otherwise(0)).drop("_hot")
    parts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    repeated = dim.join(hot, key, "left").withColumn("_salt", F.explode(parts)).drop("_hot")
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")
