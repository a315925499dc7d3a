"""Probability that a transaction fails, from what is known at its start.

Failure rates differ most between peak and normal hours and between large and
small amounts.  The model is a logistic regression that is free to fit those four
segments, while all other traits only shift a segment's rate as far as the data
support it: their weights are drawn to zero as if each had been seen to matter
little, and the more transactions there are, the less that counts.

Every trait has few values, so past transactions are first counted by their
traits.  Training then passes over those counts again and again, and over the
transactions once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.functions.measures import FAIL, PEAK, hour_of, instant, is_done, period_of
from txlens.operators.joins import skew_safe_join
from txlens.sources.tables import one_per_transaction

TS = "timestamp_inicio"
LARGE_USD = 5000
#: Columns that the traits are made of; none changes after the start.
INPUTS = ("user_id", TS, "tipo_operacion", "cripto", "metodo_pago", "monto_usd", "score_fraude")
TEXT_TRAITS = ("hora", "operacion", "activo", "metodo", "nivel", "monto", "score")
SEGMENT_TRAITS = ("pico", "grande", "pico_y_grande")
#: How free the segments' rates are: their traits count this much, others 1.
SEGMENT_WEIGHT = 10.0
#: Other traits are expected to change the odds of failure by about this share.
EXPECTED_EFFECT = 0.1
#: Width of the feature vector; the traits have some hundred values.
FEATURES = 4096


def _flag(condition: Column) -> Column:
    return F.when(condition, SEGMENT_WEIGHT).otherwise(0.0)


def traits(tx: DataFrame, users: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``tx`` and each transaction's traits.  Unknown users
    have a tier of their own."""
    rows = skew_safe_join(tx.select(*dict.fromkeys([*keep, *INPUTS])), users.select("user_id", "nivel_verificacion"), "user_id", "left", counted=tx)
    peak, large = period_of(hour_of(TS)) == PEAK, F.col("monto_usd") > LARGE_USD
    # Amounts by powers of two; scores by tenths of their range.
    size = F.floor(F.log2(F.greatest(F.col("monto_usd").cast("double"), F.lit(1.0))))
    text = {"hora": hour_of(TS), "operacion": F.col("tipo_operacion"), "activo": F.col("cripto"), "metodo": F.col("metodo_pago"),
            "nivel": F.col("nivel_verificacion"), "monto": size, "score": F.floor(F.col("score_fraude") / 10)}
    return rows.select(*keep, *[F.coalesce(text[name].cast("string"), F.lit("?")).alias(name) for name in TEXT_TRAITS],
                       _flag(peak).alias("pico"), _flag(large).alias("grande"), _flag(peak & large).alias("pico_y_grande"))


def fit_failures(tx: DataFrame, users: DataFrame, as_of: str | dt.datetime) -> PipelineModel:
    """A model learnt from all transactions that start before ``as_of`` and have
    succeeded or failed.  At least one of each is needed."""
    past = one_per_transaction(tx, "estado", *INPUTS, where=(F.col(TS) < instant(as_of)) & is_done())
    seen = traits(past, users, "estado").groupBy((F.col("estado") == FAIL).cast("double").alias("fallo"), *TEXT_TRAITS, *SEGMENT_TRAITS).agg(
        F.count(F.lit(1)).cast("double").alias("n"))
    seen = seen.persist()
    try:
        total, failed = seen.agg(F.sum("n"), F.sum(F.col("n") * F.col("fallo"))).first()
        if not failed or failed == total:
            raise ValueError(f"no model can be learnt from {int(total or 0)} transactions of which {int(failed or 0)} failed")
        hasher = FeatureHasher(inputCols=[*TEXT_TRAITS, *SEGMENT_TRAITS], outputCol="traits", numFeatures=FEATURES)
        model = LogisticRegression(featuresCol="traits", labelCol="fallo", weightCol="n", standardization=False, regParam=1 / (total * EXPECTED_EFFECT ** 2))
        return Pipeline(stages=[hasher, model]).fit(seen)
    finally:
        seen.unpersist()


def score_failures(model: PipelineModel, tx: DataFrame, users: DataFrame, since: str | dt.datetime) -> DataFrame:
    """The probability of failure of each transaction that starts at or after
    ``since``, beside what became of it (null if it is neither)."""
    later = one_per_transaction(tx, "estado", *INPUTS, where=F.col(TS) >= instant(since))
    scored = model.transform(traits(later, users, "transaction_id", "estado"))
    return scored.select("transaction_id", vector_to_array("probability")[1].alias("prob_fallo"),
                         F.when(is_done(), F.col("estado") == FAIL).alias("fallo"))
