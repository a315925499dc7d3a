"""Exact top-k inner products through an index of distances to pivots.

A coordinate added to each vector makes all of them equally long, so that the
largest inner product is the smallest distance.  Vectors are keyed by their
nearest pivot and their distance to it, sorted, and cut into pages, each an
annulus around its pivot.  Queries first search the pages that they would lie
in; the k-th score so far bounds how far from each pivot a better vector can
lie, by the triangle inequality, and only pages within those bounds are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlens.llm.words import stored

PIVOTS = 32
#: Pivots are chosen from so many vectors; this affects speed, not results.
PIVOT_SAMPLE = 4096
PAGE_ROWS = 1024
PAGE = "page long, pivot int, near double, far double, ids binary, vectors binary"


def usable(vector: Column) -> Column:
    """Neither null nor with a component that is null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; missing components are 0."""
    counts = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < counts[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _distances(vectors: np.ndarray, added: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    full = np.c_[vectors, added]
    return np.sqrt(np.maximum(0, (full**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * full @ pivots.T))


def _paged(rows: DataFrame, pivots: np.ndarray, longest: float) -> DataFrame:
    """Rows (id, vector) sorted by pivot and distance, as pages."""
    width = pivots.shape[1] - 1

    @F.arrow_udf("pivot int, distance double")
    def place(vectors: pa.Array) -> pa.Array:
        own = _matrix(vectors, width)
        away = _distances(own, np.sqrt(np.maximum(0, longest - (own**2).sum(1))), pivots)
        nearest = away.argmin(1) if len(own) else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(own)), nearest])], ["pivot", "distance"])

    def cut(batches):
        page = TaskContext.get().partitionId() << 32
        for batch in batches:
            pivot, distance, ids = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("pivot", "distance", "id"))
            vectors = _matrix(batch.column("vector"), width)
            starts = np.flatnonzero(np.r_[True, pivot[1:] != pivot[:-1]]) if len(pivot) else []
            for start, end in zip(starts, [*starts[1:], len(pivot)]):
                for i in range(start, end, PAGE_ROWS):
                    own = slice(i, min(i + PAGE_ROWS, end))
                    order = np.argsort(ids[own])
                    yield pa.RecordBatch.from_pylist([{"page": page, "pivot": int(pivot[i]), "near": distance[own][0], "far": distance[own][-1], "ids": ids[own][order].tobytes(), "vectors": vectors[own][order].tobytes()}], schema)
                    page += 1

    schema = pa.schema([("page", pa.int64()), ("pivot", pa.int32()), ("near", pa.float64()), ("far", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())])
    placed = rows.select("id", "vector", place("vector").alias("at")).select("id", "vector", "at.*")
    return placed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id").mapInArrow(cut, PAGE)


def _search(pairs: DataFrame, k: int, width: int) -> DataFrame:
    """The k best of each page for each query of the block it is paired with."""
    def score(batches):
        for batch in batches:
            for row in batch.to_pylist():
                asked, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                scores = np.frombuffer(row["query_vectors"]).reshape(-1, width) @ np.frombuffer(row["vectors"]).reshape(-1, width).T
                scores[asked[:, None] == ids] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # ids ascend, so ties go to the smaller
                found = np.take_along_axis(scores, best, 1)
                real = np.isfinite(found)
                yield pa.record_batch([pa.array(np.repeat(asked, real.sum(1))), pa.array(ids[best][real]), pa.array(found[real].astype(np.int64))], ["query_id", "id", "score"])

    found = pairs.select("query_ids", "query_vectors", "ids", "vectors").mapInArrow(score, "query_id long, id long, score long")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, id, score): for each row of ``vectors`` (id long, vector
    array<double> of whole numbers) that ``is_query`` selects, the k other rows
    of highest inner product, ties to the smaller id; all, if there are fewer.

    Rows without an id take no part; of rows with equal ids the smallest vector
    counts; shorter vectors are filled up with 0.
    """
    rows = stored(vectors.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, longest = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max(norm), F.lit(0.0))).first()
    width = max(width, 1)
    sample = rows.orderBy(F.xxhash64("id")).limit(PIVOT_SAMPLE).collect()
    pivots = np.zeros((1, width + 1))
    if sample:
        own = _matrix(pa.array([x["vector"] for x in sample], pa.list_(pa.float64())), width)
        own = np.c_[own, np.sqrt(np.maximum(0, longest - (own**2).sum(1)))]
        away, chosen = np.full(len(own), np.inf), [0]
        for _ in range(min(PIVOTS, len(own)) - 1):  # each the farthest from those before
            away = np.minimum(away, ((own - own[chosen[-1]]) ** 2).sum(1))
            chosen.append(int(away.argmax()))
        pivots = own[chosen]
    pages = stored(_paged(rows, pivots, longest), "pages")
    asked = _paged(rows.where(is_query), pivots, longest)
    blocks = stored(asked.select(F.col("page").alias("block"), "pivot", "near", "far", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")), "queries")

    around = blocks.withColumnRenamed("near", "low").withColumnRenamed("far", "high").join(pages, "pivot").where("near <= high and far >= low")
    tried = _search(around, k, width).where(F.col("rank") == k).select(F.col("query_id").alias("id"), "score")

    @F.arrow_udf("low array<double>, high array<double>")
    def within(vectors: pa.Array, scores: pa.Array) -> pa.Array:
        own = _matrix(vectors, width)
        away = _distances(own, np.zeros(len(own)), pivots)
        kth = scores.to_numpy(zero_copy_only=False).astype(np.float64)  # NaN where fewer than k were found
        reach = np.sqrt(np.maximum(0, (own**2).sum(1) + longest - 2 * kth)) * (1 + 1e-9) + 1e-6
        reach = np.where(np.isnan(kth), np.inf, reach)[:, None]
        return pa.StructArray.from_arrays([pa.array(list(away - reach), pa.list_(pa.float64())), pa.array(list(away + reach), pa.list_(pa.float64()))], ["low", "high"])

    @F.arrow_udf("array<long>")
    def unpacked(ids: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(x, np.int64) for x in ids.to_pylist()], pa.list_(pa.int64()))

    member = blocks.select("block", F.explode(unpacked("query_ids")).alias("id"))
    limits = member.join(rows, "id").join(tried, "id", "left").select("block", within("vector", "score").alias("w"))
    limits = limits.select("block", F.posexplode(F.arrays_zip("w.low", "w.high")).alias("pivot", "w")).groupBy("block", "pivot").agg(F.min("w.low").alias("low"), F.max("w.high").alias("high"))
    limits = stored(limits, "limits")
    reached = pages.join(limits, "pivot").where("near <= high and far >= low").join(blocks.select("block", "query_ids", "query_vectors"), "block")
    return _search(reached, k, width).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, source: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` embeddings of highest inner product for each embedding whose id
    is divisible by ``every``, over components in whole 256ths."""
    vectors = spark.read.parquet(f"{source}/embeddings.parquet").where(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    found = top_k(vectors.select(F.col("vec_id").alias("id"), whole.alias("vector")), F.col("id") % every == 0, k)
    return found.withColumnRenamed("id", "vec_id")
