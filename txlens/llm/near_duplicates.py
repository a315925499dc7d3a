"""Near-duplicate documents by MinHash signatures and an inverted join.

Each text becomes its set of word shingles, and the set a signature of minimum
hashes.  Texts with equal sets form one class at once.  The signature's
coordinates are posted as (coordinate, value) pairs; two classes that agree in
at least ``MATCHES`` coordinates must share one outside the ``MATCHES - 1``
most frequent postings of either, so those frequent ones are skipped.
Of two classes that share a posting, the sizes of their sets and some parity
bits tell most of those that are not similar enough.  Candidates that agree in
enough coordinates are confirmed on their full sets.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlens.llm.groups import linked
from txlens.llm.words import documents, split_words, steps, stored

COORDINATES = 24
#: Pairs of similarity 0.8 agree in fewer coordinates with probability 1e-7.
MATCHES = 8
#: Longs of the parity bits that tell sets apart without their texts.
PARITIES = 8
FACTORS = np.random.default_rng(7).integers(1, 2**63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int):
    """For each text, the sorted hashes of its distinct shingles of ``size``
    words, with A-Z lower-cased.  A text of fewer words has one shingle, all
    of it; one without words has none."""
    for step in steps(texts):
        words, counts = split_words(pc.ascii_lower(step))
        coded = words.dictionary_encode()
        of_word = np.array([xxhash.xxh3_64_intdigest(x) for x in pc.cast(coded.dictionary, pa.large_binary()).to_pylist()], np.uint64)
        ends = np.cumsum(counts)
        hashes = np.append(of_word[coded.indices.to_numpy(zero_copy_only=False)], np.zeros(size, np.uint64))
        end = np.repeat(ends, counts)
        at = np.arange(len(end))
        shingle = np.full(len(end), size, np.uint64)
        for i in range(size):
            mixed = (shingle ^ hashes[at + i]) * np.uint64(0x9E3779B97F4A7C15)
            shingle = np.where(at + i < end, mixed ^ (mixed >> np.uint64(32)), shingle)
        for stop, count in zip(ends, counts):
            yield np.unique(shingle[stop - count : stop - count + min(count, max(1, count - size + 1))])


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 65_536):
        least = np.minimum(least, (shingles[i : i + 65_536, None] * FACTORS).min(axis=0))
    return (least >> np.uint64(32)) | (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32))


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of some hundred bits."""
    odd = np.bincount((shingles >> np.uint64(40)) % np.uint64(64 * PARITIES), minlength=64 * PARITIES) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def signed(text: Column, size: int) -> Column:
    """A struct for each text: n_shingles, a digest of the set, the
    signature as one number for each coordinate and value, and parity bits."""
    @F.arrow_udf("n_shingles long, digest binary, signature array<long>, parity array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        sets = [(len(x), xxhash.xxh3_128_digest(x.tobytes()), _signature(x), _parity(x)) if len(x) else (0, None, None, None) for x in shingle_sets(texts, size)]
        n, digest, signature, parity = zip(*sets) if sets else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array([None if x is None else x.astype(np.int64) for x in signature], pa.list_(pa.int64())), pa.array(parity, pa.list_(pa.int64()))],
            ["n_shingles", "digest", "signature", "parity"])

    return sign(text)


def similar(a: Column, b: Column, size: int, percent: int) -> Column:
    """Whether the texts share ``percent`` of their joint shingles or more."""
    @F.arrow_udf("boolean")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        common = ((len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in zip(shingle_sets(a, size), shingle_sets(b, size)))
        return pa.array([100 * both >= percent * (total - both) for both, total in common], pa.bool_())

    return compare(a, b)


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sets with the traits ``a`` and ``b`` can share ``percent`` of
    their joint shingles.  Each bit that differs stands for one shingle or more
    that only one of them has, so no similar pair is lost."""
    n, other = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = reduce(Column.__add__, [F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITIES)])
    return (100 * F.least(n, other) >= percent * F.greatest(n, other)) & ((100 + percent) * apart <= (100 - percent) * (n + other))


def _confirm(pairs: DataFrame, classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    def side(df: DataFrame, key: str) -> DataFrame:
        return df.select(*[F.col(x).alias(key if x == "id" else f"{x}_{key}") for x in df.columns])

    close = pairs.join(side(classes, "a"), "a").join(side(classes, "b"), "b").where(F.size(F.array_intersect("signature_a", "signature_b")) >= MATCHES).select("a", "b")
    close = stored(close, "candidates")
    needed = close.select(F.col("a").alias("id")).union(close.select("b")).distinct()
    texts = stored(texts.join(needed, "id", "left_semi"), "texts")
    both = close.join(side(texts, "a"), "a").join(side(texts, "b"), "b")
    return both.where(similar(F.col("text_a"), F.col("text_b"), size, percent)).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept) for each row of ``docs``.

    Rows are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` or more; component_id is the smallest key that
    links lead to, and the row with that key is kept.  Texts that are null,
    empty or blank are linked with nothing and kept, and so are rows without a
    key, whose component_id is null.  Rows with the same key share a verdict.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    marked = docs.select("id", signed(F.col("text"), size).alias("s")).select("id", "s.*")
    marked = stored(marked, "signatures")
    classes = stored(marked.where("id is not null and n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"), F.first("parity").alias("parity")), "classes")

    posted = classes.select("id", F.struct("n", "parity").alias("traits"), F.explode("signature").alias("bucket"))
    often = posted.groupBy("bucket").agg(F.count("*").alias("often")).where("often > 1")
    own = Window.partitionBy("id")
    postings = posted.join(often, "bucket").select(
        "id", "bucket", "traits", F.sum("often").over(own).alias("weight"),
        F.row_number().over(own.orderBy(F.desc("often"), "bucket")).alias("place")).where(F.col("place") >= MATCHES).drop("place")
    groups = linked(postings, partial(_confirm, classes=classes.select("id", "signature"), texts=docs, size=size, percent=percent), partial(may_be_similar, percent=percent))

    groups = classes.select("digest", "id").join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    found = marked.drop("signature", "parity").join(groups, "digest", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    others = near_duplicates(docs, key, text).where("not kept").select(key).distinct()
    return docs.join(others, key, "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(documents(spark, source), size=2)
