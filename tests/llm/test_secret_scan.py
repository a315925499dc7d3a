"""Secret patterns against the plain expressions.  All texts and credentials are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from txlens.llm.secret_scan import BASE, find_secrets

PATTERNS = {"assign": r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}


def holds(m: re.Match, kind: str) -> bool:
    return {"assign": lambda: len(m[2]) >= 8, "access": lambda: len(m[0]) >= 16, "hex": lambda: len(m[0]) >= 32}[kind]()


def test_patterns_equal_the_plain_expressions():
    draw = random.Random(1)
    parts = ["password", "PassWd", "ſecret", "toKen", "token", "API_key", "apikey", '"', "'", " ", ":", "=", "\n", "abcdefgh", "deadbeef" * 3, "deadbeef" * 4, "AKIA", "ABCDEFGH", "1234", "é", "."]
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(14)))
        want = {(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if holds(m, kind)}
        assert {x for x in find_secrets(text) if x[0] in BASE} == want, text


def test_long_logins_and_keys():
    login = f"https://{'u' * 300}:{'p' * 5000}@host"
    assert find_secrets(login) == [("url_login", 5, len(login) - 4)]
    key = f"-----BEGIN {'VERY ' * 9}PRIVATE KEY-----\nabc=\n-----END {'VERY ' * 9}PRIVATE KEY-----"
    assert find_secrets(key) == [("private_key", 0, len(key))]
    start = time.monotonic()
    for text in ("://" + "z" * 3_000_000, "://z:" * 500_000, "-----BEGIN " * 200_000, "-----BEGIN " + "PRIVATE " * 300_000):
        assert find_secrets(text) == []
    assert time.monotonic() - start < 20
