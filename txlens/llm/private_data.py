"""Personal data in texts: fixed patterns, and a model for looser spellings.

The patterns find e-mail and IP addresses, card and phone numbers.  A
semi-Markov conditional random field then scores whole candidate spans of up
to MAX_WORDS words near digits and at-signs, and dynamic programming picks the
boundaries and kinds of all spans of a stretch together.  It learns from
what the patterns find in a bounded sample, also respelled in ways that they
miss ("ann [at] example [dot] com"), and only ever adds spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.llm.spans import SPANS, ordered, summary
from txlens.llm.words import documents

KINDS = ("email", "ip", "card", "phone")
#: Kinds of the spans that the model adds.
LIKELY = tuple(f"likely_{kind}" for kind in KINDS)
MAX_WORDS = 5
#: Documents that the model learns from, and the longest text among them.
SAMPLE_DOCS, SAMPLE_CHARS = 400, 20_000
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SIGN = re.compile(r"[0-9@]|[\[(]at[\])]")


def luhn(digits: str) -> bool:
    doubled = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """What the patterns find, leftmost first and without overlap in a kind."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:  # from each at-sign outwards, as few texts have one
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if domain and start < at:
            found.append(("email", start, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(x := part.lstrip("0")) < 4 and int(x or 0) < 256 for part in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 12 <= len(x := digits(m[0])) <= 19 and luhn(x)]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return found


def features(span: str, words: int) -> np.ndarray:
    """What the model sees of a whole candidate span."""
    n, plain = len(digits(span)), re.sub(r"[0-9\x20().+-]", "", span)
    at = "@" in span or re.search(r"[\[(]at[\])]", span) is not None
    return np.array([
        1, words == 1, words > 3, n == 0, 0 < n < 7, 7 <= n <= 15, 12 <= n <= 19, not plain, at,
        at and re.search(r"[.\])]\s?[a-z]{2,}$", span) is not None, at and re.search(r"^[\w.%+-]+\s?[@\[(]", span) is not None, at and n < 7 and words % 2 == 1,
        12 <= n <= 19 and not plain and luhn(digits(span)), span[:1] in "+(" and 7 <= n <= 15 and not plain, span.count(".") == 3 and not plain,
        re.fullmatch(r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}", span) is not None], float)


def stretches(text: str) -> list[list[tuple[int, int]]]:
    """Runs of words around digits and at-signs, as spans of their words: all
    words that a candidate span with such a sign can reach."""
    if not SIGN.search(text):
        return []
    words = [m.span() for m in WORD.finditer(text)]
    near = sorted({j for i, (a, b) in enumerate(words) if SIGN.search(text, a, b) for j in range(max(0, i - MAX_WORDS + 1), min(len(words), i + MAX_WORDS))})
    cuts = [0, *(i for i in range(1, len(near)) if near[i] != near[i - 1] + 1), len(near)]
    return [[words[j] for j in near[a:b]] for a, b in zip(cuts, cuts[1:])]


def candidates(text: str, words: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
    """(first word, end word, start, end, features), punctuation cut off, by first word."""
    for i in range(len(words)):
        for j in range(i + 1, min(len(words), i + MAX_WORDS) + 1):
            start, end = words[i][0], words[j - 1][1]
            span = text[start:end]
            if SIGN.search(span):
                head, tail = re.match(r"[^\w+(\[]*", span).end(), re.search(r"[^\w)\]]*\Z", span).start()
                if head < tail:
                    yield i, j, start + head, start + tail, features(span[head:tail], j - i)


def fit(texts: list[str], rounds: int = 30, rate: float = 0.5) -> np.ndarray:
    """Weights (kind, feature) of most likelihood, by gradient ascent."""
    examples = []
    for text in texts:
        for spelled in {text, respelled(text)}:
            gold = {(a, b): kind for kind, a, b in (base_spans(text) if spelled == text else respelled_spans(text))}
            for words in stretches(spelled):
                found = list(candidates(spelled, words))
                if found:
                    kind = [KINDS.index(gold[x[2], x[3]]) if (x[2], x[3]) in gold else -1 for x in found]
                    examples.append((len(words), found, np.array([x[4] for x in found]), np.array(kind)))
    weights = np.zeros((len(KINDS), len(features("", 1))))
    for _ in range(rounds if any((x[3] >= 0).any() for x in examples) else 0):
        gradient = -0.001 * weights
        for n, found, seen, kind in examples:
            scores = seen @ weights.T
            ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
            ahead[0] = behind[n] = 0
            total = np.logaddexp.reduce(scores, axis=1)
            by_end, by_start = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
            for x, s in zip(found, total):
                by_end[x[1]].append((x[0], s))
                by_start[x[0]].append((x[1], s))
            for i in range(1, n + 1):
                ahead[i] = np.logaddexp.reduce([ahead[i - 1], *(ahead[a] + s for a, s in by_end[i])])
                behind[n - i] = np.logaddexp.reduce([behind[n - i + 1], *(behind[b] + s for b, s in by_start[n - i])])
            outer = np.array([ahead[x[0]] + behind[x[1]] for x in found]) - ahead[n]
            gradient += ((kind[:, None] == np.arange(len(KINDS))) - np.exp(scores + outer[:, None])).T @ seen / len(examples)
        weights += rate * 10 * gradient
    return weights


def respelled(text: str) -> str:
    """The text with its e-mail and phone spans spelled as the patterns miss them."""
    return _respell(text)[0]


def respelled_spans(text: str) -> list[tuple[str, int, int]]:
    return _respell(text)[1]


def _respell(text: str) -> tuple[str, list[tuple[str, int, int]]]:
    out, spans, done = "", [], 0
    for kind, start, end in sorted(base_spans(text), key=lambda x: x[1]):
        if start < done:
            continue
        span = text[start:end]
        if kind == "email":
            name, host = span.split("@")
            span = f"{name} [at] {' [dot] '.join(host.rsplit('.', 1))}"
        elif kind == "phone":
            span = re.sub(r"^\+[0-9]+\x20", "", span)
        out += text[done:start]
        spans.append((kind, len(out), len(out) + len(span)))
        out, done = out + span, end
    return out + text[done:], spans


def best_spans(text: str, weights: np.ndarray) -> list[tuple[str, int, int]]:
    """The spans of the best-scoring division of each stretch of the text."""
    chosen = []
    for words in stretches(text):
        # Candidates come by first word: what ends before it is settled, so none need be kept.
        best, back = [0.0] + [-np.inf] * len(words), [None] * (len(words) + 1)
        settled = 0

        def settle(until: int) -> None:
            nonlocal settled
            while settled < until:
                settled += 1
                if best[settled] <= best[settled - 1]:
                    best[settled], back[settled] = best[settled - 1], None

        for first, end, *place, seen in candidates(text, words):
            settle(first)
            scores = weights @ seen
            if best[first] + scores.max() > best[end]:
                best[end], back[end] = best[first] + scores.max(), (f"likely_{KINDS[scores.argmax()]}", *place, first)
        settle(len(words))
        i = len(words)
        while i:
            if back[i]:
                chosen.append(back[i][:3])
            i = back[i][3] if back[i] else i - 1
    return chosen


def apart(spans: list[tuple[str, int, int]], others: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The ``spans`` that touch none of the ``others``."""
    others = sorted(others, key=lambda x: x[1])
    starts, ends = [x[1] for x in others], [0, *accumulate((x[2] for x in others), max)]
    return [x for x in spans if ends[bisect_left(starts, x[2])] <= x[1]]


def private_spans(text: Column, weights: np.ndarray) -> Column:
    """All spans of each text: those of the patterns, and those of the model
    that touch none of them.  Null and empty texts have none."""
    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            text = text.as_py() or ""
            base = base_spans(text)
            more = apart(best_spans(text, weights), base) if weights.any() else []
            found.append(ordered(base + more, (*KINDS, *LIKELY)))
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return find(text)


def learn(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Fit the model on a sample of ``docs``, at most SAMPLE_DOCS of them."""
    rows = docs.where(F.col(text).rlike(r"[0-9@]") & (F.length(text) <= SAMPLE_CHARS)).select(text).limit(SAMPLE_DOCS).collect()
    return fit([x[0] for x in rows])


def private_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in every document; counts and digest are those of the
    patterns alone."""
    docs = documents(spark, source)
    return docs.select("doc_id", private_spans(F.col("text"), learn(docs)).alias("found")).select("doc_id", *summary(F.col("found"), KINDS))
