"""Quality rules for documents, led by how much a text repeats itself.

A suffix array over the words of each text gives, for every position, the
longest passage that starts there and also elsewhere in the same text.  Those
passages are the maximal repeats; the union of their spans says how much of
the text is repetition, and the longest says how large a single repeat is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.llm.words import documents, split_words, steps

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")
MIN_WORDS = 10
REPEAT_WORDS = 5
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"


def longest_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For every word position, the length of the longest passage that starts
    there and starts at another position of the same text as well.

    ``words`` holds word numbers, ``text`` the number of each word's text, in
    ascending order.  Suffixes are ordered by prefix doubling; in each round
    only those that still tie are sorted again, so ordinary texts take few
    rounds.  The order of every round is kept, and neighbours in the final
    order are compared by those rounds, longest stride first.
    """
    n = len(words)
    repeats = np.zeros(n, np.int64)
    if n < 2:
        return repeats
    rank, active, stride, rounds = np.zeros(n, np.int64), np.arange(n), 1, []
    second = text.astype(np.int64) * (int(words.max()) + 1) + words
    while len(active):
        order = np.lexsort((second, rank[active])) if rounds else np.argsort(second, kind="stable")
        active, second = active[order], second[order]
        old = rank[active]
        place = np.arange(len(active))
        new_old = np.r_[True, old[1:] != old[:-1]]
        new = new_old | np.r_[True, second[1:] != second[:-1]]
        first_old = np.maximum.accumulate(np.where(new_old, place, 0))
        first = np.maximum.accumulate(np.where(new, place, 0))
        rank[active] = old + first - first_old
        rounds.append(np.append(rank, -1).astype(np.int32))
        tied = ~(new & np.r_[new[1:], True])
        active = active[tied]
        later = np.minimum(active + stride, n - 1)
        inside = (active + stride < n) & (text[later] == text[active])
        second = np.where(inside, rank[later] + 1, 0)
        stride *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    same = rounds[0][a] == rounds[0][b]
    a, b = a[same], b[same]
    common = np.zeros(len(a), np.int64)
    for level in range(len(rounds) - 1, -1, -1):
        alike = rounds[level][a + common] == rounds[level][b + common]
        common[alike] += 1 << level
    repeats[a] = common
    repeats[b] = np.maximum(repeats[b], common)
    return repeats


def _per_text(values: np.ndarray, counts: np.ndarray, combine: np.ufunc) -> np.ndarray:
    """Combine each text's run of ``values``; 0 for texts without any."""
    out = np.zeros(len(counts), np.int64)
    if len(values):
        starts = np.cumsum(counts) - counts
        out[counts > 0] = combine.reduceat(values, starts[counts > 0], dtype=np.int64)
    return out


def _measure(texts: pa.Array, repeat_words: int) -> list[np.ndarray]:
    texts = pc.fill_null(texts, "")
    words, counts = split_words(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    repeats = longest_repeats(words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64), owner)
    starts = np.flatnonzero(repeats >= repeat_words)
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + repeats[starts], minlength=len(words) + 1)
    covered = np.cumsum(edges)[:-1] > 0

    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(pc.cast(texts, pa.binary()).to_pylist()), np.uint8)
    symbol, letter = np.zeros(256, np.uint8), np.ones(256, np.uint8)
    symbol[list(SYMBOLS)] = 1
    letter[list(SPACES)] = 0
    letter[0x80:0xC0] = 0  # bytes that continue a code point
    lines = [[x for x in text.split("\n") if x.strip(SPACES.decode())] for text in texts.to_pylist()]
    return [counts, _per_text(letter[data], sizes, np.add), _per_text(symbol[data], sizes, np.add),
            np.array([len(x) - len(set(x)) for x in lines], np.int64),
            _per_text(covered, counts, np.add), _per_text(repeats, counts, np.maximum)]


def text_measures(text: Column, repeat_words: int = REPEAT_WORDS) -> Column:
    """A struct of MEASURES, all long, for each text; null counts as empty.

    ``n_repeat_words`` counts the words inside passages of ``repeat_words`` or
    more words that occur twice or more, first occurrence included;
    ``longest_repeat`` is the longest such passage, however short.
    """
    @F.arrow_udf(", ".join(f"{x} long" for x in MEASURES))
    def measured(texts: pa.Array) -> pa.Array:
        found = [_measure(x, repeat_words) for x in steps(texts)]
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * len(MEASURES)
        return pa.StructArray.from_arrays([pa.array(x) for x in columns], MEASURES)

    return measured(text)


def base_failed(m: Column) -> Column:
    """Too few words, or over a fifth of them inside repeated passages."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def accepted(m: Column, longest_share: float = 0.15, longest_words: int = 20) -> Column:
    """The verdict: the base rules hold, and no single repeated passage of
    ``longest_words`` or more takes over ``longest_share`` of the words."""
    too_long = (m["longest_repeat"] >= longest_words) & (m["longest_repeat"] > longest_share * m["n_words"])
    return ~base_failed(m) & ~too_long


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, columns unchanged.

    Rows with null, empty or very short texts fail; equal rows share their
    verdict; an empty table stays empty."""
    return docs.where(accepted(text_measures(docs[text])))


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Measures and verdict of every document."""
    measured = documents(spark, source).select("doc_id", text_measures(F.col("text")).alias("m"))
    m = measured["m"]
    return measured.select("doc_id", *[m[x].alias(x) for x in MEASURES], base_failed(m).alias("base_failed"), accepted(m).alias("kept"))
