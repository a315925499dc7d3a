"""Score texts by a language model that is nothing but count tables.

Stupid backoff: a word after ORDER - 1 others scores the log of the count of
all of them together over that of the others alone.  Each word that the text
has too few words before it for costs a factor BACKOFF.  As the texts scored
are those counted, every n-gram has a count above 0.  In a text's sum most
counts of shorter n-grams cancel out, which leaves one weight for each n-gram
and one join with the counts.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.llm.words import STEP_BYTES, documents, split_words, steps, stored

BACKOFF = 0.4
#: Words of the longest n-grams, two or more.
ORDER = 3
#: N-grams are counted in so many passes by hash, to bound the disk they take.
PASSES = 4
#: Of the polynomials that words are hashed by: an odd base, and a number for each byte.
BASE = 0x9E3779B97F4A7C15
OF_BYTE = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)


def word_hashes(words: pa.LargeStringArray) -> np.ndarray:
    """A hash of each word, none of them empty: a polynomial of numbers drawn
    for its bytes.  The powers run on from word to word, which is divided out."""
    found = [np.zeros(0, np.uint64)]
    for part in steps(words, STEP_BYTES // 8):
        ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        own = np.frombuffer(part.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        starts = ends[:-1] - ends[0]
        powers, inverse = (np.cumprod(np.full(len(own), x, np.uint64)) for x in (BASE, pow(BASE, -1, 2**64)))
        mixed = np.add.reduceat(OF_BYTE[own] * powers, starts) * inverse[starts]
        found.append((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93))
    return np.concatenate(found)


def _grams_of(texts: pa.Array, order: int, turn: int):
    """The n-grams of up to ``order`` words that pass ``turn`` counts, of all
    texts at once: the number of their text, their hashes and their weights;
    A-Z lower-cased."""
    words, counts = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(words)
    ends = np.cumsum(counts)
    text, left = np.repeat(np.arange(len(counts)), counts), np.repeat(ends, counts) - np.arange(len(hashes))
    mers, found = np.zeros(len(hashes), np.uint64), []
    for i in range(min(len(hashes), order)):
        mers = (mers[: len(hashes) - i] ^ hashes[i:]) * np.uint64(0x9E3779B97F4A7C15)
        mers ^= mers >> np.uint64(29)
        share = np.full(len(mers), (i == order - 1) - (i == order - 2), np.int32)
        # The first words score by the n-gram of them all, and no word follows the last.
        short = (counts > 0) & (np.minimum(counts, order - 1) - 1 == i)
        share[(ends - counts)[short]] += 1
        share[ends[short] - 1 - i] += i == order - 2
        now = np.flatnonzero((left[: len(mers)] > i) & ((mers >> np.uint64(32)) * np.uint64(PASSES) >> np.uint64(32) == turn))
        found.append((text[now], mers[now], share[now]))
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, kind) for kind in (np.int64, np.uint64, np.int32)]


def grams(text: Column, order: int, turn: int) -> Column:
    """Each text's distinct n-grams of up to ``order`` words that pass ``turn``
    counts, as hashes, with the times they occur and the weight of their log
    count in the text's score."""
    @F.arrow_udf("array<struct<gram: long, times: int, weight: int>>")
    def count(texts: pa.Array) -> pa.Array:
        columns, sizes = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32))], [[0]]
        for step in steps(texts):
            text, gram, weight = _grams_of(step, order, turn)
            bits = len(step).bit_length()
            by_text = np.argsort(text.astype(np.uint64) << np.uint64(64 - bits) | gram >> np.uint64(bits))
            text, gram, weight = text[by_text], gram[by_text], weight[by_text]
            starts = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (gram[1:] != gram[:-1]))[: len(text)])
            sizes.append(np.bincount(text[starts], minlength=len(step)))
            if len(starts):
                columns.append((gram[starts].view(np.int64), np.diff(starts, append=len(text)).astype(np.int32), np.add.reduceat(weight, starts, dtype=np.int32)))
        values = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*columns)], ["gram", "times", "weight"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), values)

    return count(text)


def gram_counts(texts: DataFrame, order: int, turn: int) -> DataFrame:
    """(gram, count) of the n-grams that pass ``turn`` counts and that occur
    more than once in the only column of ``texts``.  Neighbouring texts are
    counted together first, so common n-grams make few rows."""
    def count(batches):
        for batch in batches:
            for step in steps(batch.column(0)):
                gram, times = np.unique(_grams_of(step, order, turn)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(times)], ["gram", "times"])

    # Most n-grams are rare: adding them up before they are shuffled would be in vain.
    counted = texts.mapInArrow(count, "gram long, times long").repartition("gram")
    return counted.groupBy("gram").agg(F.sum("times").alias("count")).where("count > 1")


def _word_count(text: Column) -> Column:
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(split_words(step)[1] for step in steps(texts))]))

    return count(text)


def log_scores(docs: DataFrame, key: str = "doc_id", text: str = "text", backoff: float = BACKOFF, order: int = ORDER) -> DataFrame:
    """(key, n_words, score): the mean log score of the words of each document,
    under counts of all n-grams of up to ``order`` words.  The first words
    score as if backed off to.  Null, empty and blank texts have 0 words and a
    null score; rows with equal keys are scored as one document."""
    if order < 2:
        raise ValueError("order must be 2 or more")
    sized = docs.select(F.col(key).alias("id"), _word_count(F.col(text)).alias("n")).withColumn("short", F.least("n", F.lit(order - 1)))
    sized = stored(sized.groupBy("id").agg(
        F.sum("n").alias("n_words"), F.count_if(F.col("n") > 0).alias("texts"), F.sum(F.col("short") * (2 * order - 1 - F.col("short")) / 2).alias("steps")), "sizes")
    total = sized.agg(F.sum("n_words")).first()[0] or 1
    parts = []
    for turn in range(PASSES):
        counts = stored(gram_counts(docs.select(text), order, turn), "counts")  # the log of 1 adds nothing
        own = docs.select(F.col(key).alias("id"), F.explode(grams(F.col(text), order, turn)).alias("g")).select("id", "g.*")
        parts.append(stored(own.where("weight <> 0").join(counts, "gram").groupBy("id").agg(F.sum(F.col("weight") * F.log("count")).alias("sum")), "sums"))
    sums = reduce(DataFrame.union, parts).groupBy("id").agg(F.sum("sum").alias("sum"))
    found = docs.select(F.col(key).alias("id")).join(sized, "id", "left").join(sums, "id", "left")
    score = F.coalesce("sum", F.lit(0.0)) + F.col("steps") * math.log(backoff) - F.col("texts") * math.log(total)
    return found.select(F.col("id").alias(key), F.coalesce("n_words", F.lit(0)).alias("n_words"), F.when(F.col("n_words") > 0, score / F.col("n_words")).alias("score"))


def language_model_report(spark: SparkSession, source: str) -> DataFrame:
    """How predictable each document is, given all documents."""
    return log_scores(documents(spark, source))
