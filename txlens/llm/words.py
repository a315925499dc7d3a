"""Words, texts and intermediate tables shared by the corpus operators.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.session import new_run_path

WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text that one vectorised step handles; bounds a task's memory.
STEP_BYTES = 8_000_000
#: Settings under which intermediate tables are written: shuffled files go as
#: soon as that is done, and no task hands Python more than a step at a time.
WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(STEP_BYTES),
}
#: Paths of the tables to delete at the end of the innermost ``passing`` block.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet")


@contextmanager
def passing(spark: SparkSession):
    """Delete the intermediate tables written inside this block at its end,
    but for those stored with ``keep``."""
    paths: list[str] = []
    outer = _passing.set(paths)
    try:
        yield
    finally:
        _passing.reset(outer)
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it
    back: computed once, its lineage ends there, and it outlives executors.
    What was shuffled for it is deleted as soon as it is written."""
    path, conf = new_run_path(df.sparkSession, "llm", name), df.sparkSession.conf
    if not keep and _passing.get() is not None:
        _passing.get().append(path)
    before = {key: conf.get(key) for key in WRITE_CONF}
    try:
        for key, value in WRITE_CONF.items():
            conf.set(key, value)
        df.write.parquet(path, compression="zstd")
    finally:
        for key, value in before.items():
            conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def steps(texts: pa.Array, step_bytes: int = STEP_BYTES):
    """Cut an Arrow column of texts into runs of about ``step_bytes``."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + step_bytes, side="right")))
        yield texts.slice(start, end - start)
        start = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the number of words of each text."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, owner = parts.flatten(), pc.list_parent_indices(parts)
    full = pc.greater(pc.binary_length(words), 0)
    owner = owner.filter(full).to_numpy(zero_copy_only=False)
    return words.filter(full), np.bincount(owner, minlength=len(texts)).astype(np.int64)
