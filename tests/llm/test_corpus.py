"""Mixing, packing, scans, scores and search."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from txlens.llm import language_model, nearest, packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


def test_packed_sequences_hold_their_tokens(spark):
    texts = ["one two three", None, "four " * 1500]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), TOKENIZER).collect()
    sequences, tokenizer = defaultdict(bytes), Tokenizer.from_file(f"{TOKENIZER}.json")
    for row in sorted(rows, key=lambda x: x.offset):
        assert len(sequences[row.sequence_id]) == 4 * row.offset and len(row.ids) == 4 * row.length
        sequences[row.sequence_id] += row.ids
    want = [x for text in texts for x in tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END]]
    assert Counter(np.frombuffer(b"".join(sequences.values()), "<u4").tolist()) == Counter(want)


def test_tokens_of_texts_in_any_script():
    draw, encode, tokenizer = random.Random(3), packing._encoder(TOKENIZER), Tokenizer.from_file(f"{TOKENIZER}.json")
    for letters in (" \n\t ab'sZ9.<|>", " \n ab's9é\x85\x1cß", " \n ab's9éİ中🙂’"):
        for _ in range(300):
            text = "".join(draw.choice(letters) for _ in range(draw.randrange(60)))
            assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_best_fit_uses_each_slot_once():
    counts = {7: 5, 5: 9, 3: 4, 2: 11, 1: 6}
    used = Counter()
    for length, rank, pieces, first, each, offset in packing.best_fit(counts, 10):
        for nth in range(pieces):
            start = offset + nth % each * length
            used.update((first + nth // each, x) for x in range(start, start + length))
        counts[length] -= pieces
    assert not any(counts.values()) and max(used.values()) == 1 and max(x for _, x in used) < 10


def test_each_gram_is_counted_in_one_pass(spark):
    text = spark.createDataFrame([("a b a b c " * 3 + "d e f g",)], "text string")
    passes = [text.select(F.inline(language_model.grams(F.col("text"), 3, turn))).collect() for turn in range(language_model.PASSES)]
    found = [x.gram for own in passes for x in own]
    assert len(set(found)) == len(found) == 7 + 8 + 9 and sum(x.times for own in passes for x in own) == 19 + 18 + 17
    assert max(map(len, passes)) < len(found)


def test_grams_of_neighbouring_texts_are_counted_together(spark):
    texts = spark.createDataFrame([("a b c",)] * 50 + [("d e",), (None,), ("",)], "text string").coalesce(1)
    found = [x for turn in range(language_model.PASSES) for x in language_model.gram_counts(texts, 3, turn).collect()]
    assert len({x.gram for x in found}) == 6 and {x["count"] for x in found} == {50}
    own = pa.array(["a", "b", "ab", "ba", "a", "é", "x" * 3000, "x" * 3001], pa.large_string())
    hashes = language_model.word_hashes(own).tolist()
    assert len(set(hashes)) == 7 and hashes[0] == hashes[4] and hashes[2:5] == language_model.word_hashes(own[2:5]).tolist()


def test_nearest(spark):
    draw = np.random.default_rng(1)
    vectors = {i: draw.integers(-9, 9, 6).astype(float).tolist() for i in range(300)} | {i: [1.0] * 6 for i in range(300, 400)} | {400: [], 401: [5.0]}
    df = spark.createDataFrame([*vectors.items(), (7, vectors[7]), (None, [1.0])], "id long, vector array<double>")
    ids, full = np.array(list(vectors)), np.array([x + [0.0] * (6 - len(x)) for x in vectors.values()])
    want = set()
    for q in range(0, 402, 50):
        scores = full @ full[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:4]
        want |= {(q, n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(x) for x in nearest.top_k(df, F.col("id") % 50 == 0, 4).collect()} == want
    assert nearest.top_k(df.limit(0), F.lit(True), 4).count() == 0
    odd = spark.createDataFrame([(None,), ([1.0, None],), ([float("nan")],), ([float("inf")],), ([],), ([1.0],)], "v array<double>")
    assert [x[0] for x in odd.select(nearest.usable(F.col("v"))).collect()] == [False] * 4 + [True] * 2
