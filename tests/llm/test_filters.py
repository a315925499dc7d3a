"""Quality rules, repeated lines, near duplicates and shared passages."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from txlens.llm import groups, quality
from txlens.llm.words import stored


def test_longest_repeats():
    for seed in range(60):
        draw = random.Random(seed)
        text = sorted(draw.randrange(3) for _ in range(25))
        word = [draw.randrange(3) for _ in text]
        ends = [max(j for j, t in enumerate(text) if t == text[i]) + 1 for i in range(25)]
        want = [max([n for j in range(25) if j != i and text[j] == text[i] for n in range(1, min(ends[i] - i, ends[i] - j) + 1) if word[i : i + n] == word[j : j + n]], default=0) for i in range(25)]
        assert quality.longest_repeats(np.array(word), np.array(text)).tolist() == want


def test_components(spark):
    draw = random.Random(5)
    links = [(draw.randrange(60), draw.randrange(60)) for _ in range(35)] + [(i, i + 1) for i in range(100, 130)]
    own = {x: x for pair in links for x in pair if pair[0] != pair[1]}
    for _ in links:
        for a, b in links:
            if a != b:
                own[a] = own[b] = min(own[a], own[b])
    found = groups.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(own) and dict(map(tuple, found)) == own


def test_alike_rows_are_compared_once_each(spark):
    compared = []

    def confirm(pairs):
        compared.extend(pairs.collect())
        return pairs

    postings = spark.createDataFrame([(i, bucket, 1) for i in range(20) for bucket in range(6)], "id long, bucket long, weight long")
    assert {tuple(x) for x in groups.linked(postings, confirm).collect()} == {(i, 0) for i in range(20)}
    assert len(compared) == 19


def test_tables_made_to_compare_rows_are_deleted(spark):
    made = []

    def confirm(pairs):
        made.append(stored(pairs, "candidates"))
        return made[-1]

    postings = spark.createDataFrame([(i, i // 4, 1) for i in range(20)], "id long, bucket long, weight long")
    assert groups.linked(postings, confirm).count() == 20
    assert made and not any(os.path.exists(x.removeprefix("file://")) for x in made[0].inputFiles())


def test_rows_that_cannot_be_linked_are_not_compared(spark):
    compared = []

    def confirm(pairs):
        compared.extend(pairs.collect())
        return pairs

    postings = spark.createDataFrame([(i, 0, 1, i % 4) for i in range(40)], "id long, bucket long, weight long, traits long")
    found = groups.linked(postings, confirm, lambda a, b: F.col(a) == F.col(b)).collect()
    assert {tuple(x) for x in found} == {(i, i % 4) for i in range(40)}
    assert compared and all(a % 4 == b % 4 for a, b in compared)
