"""Spans found in texts: (kind, start, end), in code points, end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: long, end: long>>"


def listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def summary(spans: Column, base: tuple[str, ...]) -> list[Column]:
    """The number of spans of each base kind, a digest of the base spans, and
    all spans as text."""
    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda x: x["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(listed(of(*base)), 256)
    return [*counts, digest.alias("base_sha256"), listed(spans).alias("spans")]


def ordered(found: list[tuple[str, int, int]], kinds: tuple[str, ...]) -> list[dict]:
    """By start, then in the order of ``kinds``, as rows of SPANS."""
    found = sorted(found, key=lambda x: (x[1], kinds.index(x[0])))
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in found]
