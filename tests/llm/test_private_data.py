"""Personal data patterns against the plain expressions.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import numpy as np

from txlens.llm.private_data import KINDS, LIKELY, apart, base_spans, best_spans, fit, luhn

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind: str, span: str) -> bool:
    n = re.sub("[^0-9]", "", span)
    return {"email": True, "ip": all(int(x) <= 255 for x in span.split(".")) if kind == "ip" else None,
            "card": 12 <= len(n) <= 19 and luhn(n), "phone": 9 <= len(n) <= 15}[kind]


def test_patterns_equal_the_plain_expressions():
    draw, parts = random.Random(1), ["@", ".", "-", " ", "+", "a", "é", "x.y@b.c", "10.0.0.1", "256", "4111 1111 1111 1111", "4111111111111111", "0", "77", "+1 (269) 555-3296", "(", "\n", "٣"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(14)))
        want = {(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if holds(kind, m[0])}
        assert set(base_spans(text)) == want, text


def test_very_long_numbers_and_texts():
    assert base_spans("0" * 5000 + "1.1.1.1") == [("ip", 0, 5007)] and base_spans("9" * 5000 + ".1.1.1") == []
    weights = np.zeros((len(KINDS), len(fit([]).T)))
    weights[:, 0] = 1
    text, start = "12 " * 20_000, time.monotonic()
    found = best_spans(text, weights)
    assert len(found) == 20_000 and {x[0] for x in found} <= set(LIKELY) and time.monotonic() - start < 60


def test_spans_apart():
    draw = random.Random(2)
    for _ in range(500):
        spans, others = ([("x", a, a + draw.randint(1, 9)) for a in (draw.randrange(60) for _ in range(draw.randrange(6)))] for _ in "ab")
        assert apart(spans, others) == [x for x in spans if all(x[2] <= a or b <= x[1] for _, a, b in others)]
