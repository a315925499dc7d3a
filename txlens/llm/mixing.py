"""Mix sources to target weights, with a cap on how often a text repeats.

Every source has a weight and shares the total volume by it, up to a number of
epochs over its own words.  What capped sources can't take is shared by the
others, again by weight, which is the level at which water poured over capped
basins comes to rest.  A target above a source's size means whole repetitions
of its documents plus a seeded part of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlens.llm.words import documents, stored, word_count

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
#: Parts that a source is drawn in; only the last part drawn cuts documents.
PARTS = 1024


def plan(sized: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """One row for each source of ``sized`` (source, size, part): its size, its
    target, and how it is met: ``whole`` repetitions of every document, one
    more of those in parts under ``cut``, and ``share`` of the words of those
    in part ``cut``.

    Sources take the weights in turn, by code point, null last.
    """
    cells = sized.groupBy("source", "part").agg(F.sum("size").alias("size"))
    cells = stored(cells, "parts")
    all_rows = Window.orderBy(F.lit(1))  # a row for each source only
    weight = F.element_at(F.lit(list(weights)), F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights))) + 1)
    sources = cells.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    sources = sources.withColumn("cap", max_epochs * F.col("source_size"))
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    every = all_rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    level = rest / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    # While sources are capped the level rises; after that it falls.
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(every))
    sources = sources.withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
    sources = sources.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    sources = sources.withColumn("more", F.col("target") - F.col("whole") * F.col("source_size"))

    drawn = F.sum("size").over(Window.partitionBy("source").orderBy("part"))
    parts = cells.withColumn("drawn", drawn).withColumnRenamed("source", "of")
    last = sources.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("drawn") > F.col("more")), "left")
    return last.groupBy("source", "source_size", "target", "whole").agg(
        F.min(F.struct("part", F.try_divide(F.col("more") - F.col("drawn") + F.col("size"), F.col("size")).alias("share"))).alias("cut")
    ).select("source", "source_size", "target", "whole", F.coalesce("cut.part", F.lit(PARTS)).alias("cut"), F.coalesce("cut.share", F.lit(0.0)).alias("share"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 1) -> DataFrame:
    """``docs`` as a struct ``row``, with ``size`` (words), ``source_size``,
    ``target`` (of its source) and ``taken``: the words that the mix takes of
    it, repeats counted.

    Null texts have no words; null sources are one source.  The draw follows
    the key and ``seed``, so reruns agree and rows with equal keys are drawn
    together.  No row is taken more than ``max_epochs`` times.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    part = F.pmod(F.xxhash64(F.col("row")[key], F.lit(seed)), F.lit(PARTS))
    rows = rows.select("row", word_count(F.col("row")[text]).alias("size"), part.alias("part"), F.col("row")[source].alias("of"))
    planned = stored(plan(rows.select(F.col("of").alias("source"), "size", "part"), weights, max_epochs), "mix")
    more = F.when(F.col("part") < F.col("cut"), F.col("size")).when(F.col("part") == F.col("cut"), F.round(F.col("share") * F.col("size"))).otherwise(0)
    return rows.join(planned, F.col("of").eqNullSafe(planned["source"])).select(
        "row", "size", "source_size", "target", (F.col("whole") * F.col("size") + more).cast("long").alias("taken"))


def repeat_to_mix(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it; a
    part of a repetition is the text's first words.  Columns unchanged."""
    mixed = mix(docs, text=text, **options)
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0)
    left = F.col("taken") - whole * F.col("size")
    # Cut before the white space that follows a word, so spacing is kept.
    words = F.split(F.col("row")[text], r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    start = F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")
    texts = F.concat(F.array_repeat(F.col("row")[text], whole.cast("int")), F.when(left > 0, F.array(start)).otherwise(F.array().cast("array<string>")))
    return mixed.select("row", F.explode(texts).alias("mixed")).select(*[F.col("mixed").alias(x) if x == text else F.col("row")[x].alias(x) for x in docs.columns])


def mix_report(spark: SparkSession, source: str) -> DataFrame:
    """How much of each document the standard mix takes."""
    return mix(documents(spark, source)).select("row.doc_id", "size", "source_size", "target", "taken")
