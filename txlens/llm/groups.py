"""Groups of similar rows from shared buckets, without comparing all pairs.

Rows that may be alike share at least one bucket.  Each row is first compared
with a single other one.  Then every member of a bucket is compared with three
of them, unless they are in one group already.  One is the most central: edited copies
of a text differ more from each other than from that text.  Two are drawn by a
hash for each bucket, so heavily edited copies meet others that they resemble.
Large groups of near copies join up this way at a cost that grows with their
size, not its square.  What is
left are members that ended up in different groups: they are compared with the
rest of their bucket, so no link between two groups is missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.llm.words import passing, stored


def components(links: DataFrame) -> DataFrame:
    """Connected groups of the links (a long, b long): (id, component), where
    component is the smallest id reachable.  Ids without a link to another id
    don't appear; an empty table gives an empty one.

    Each round links all larger neighbours of an id, then all smaller ones, to
    the smallest id around it, until every group is a star around its smallest
    id.  The number of rounds grows with the logarithm of a group's size.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges, before = stored(smaller.union(least).distinct(), "links"), now


def linked(postings: DataFrame, confirm: Callable[[DataFrame], DataFrame], alike: Callable[[str, str], Column] | None = None) -> DataFrame:
    """Groups of linked ids: (id, component) as ``components`` gives them.

    ``postings`` has (id long, bucket long, weight long), each pair of id and
    bucket once, and ``traits`` of the id if there is ``alike``; of the members of a bucket, that of most weight
    is the first to be compared with the others.
    ``confirm`` takes pairs (a, b) and returns those that are really linked.
    ``alike`` takes the names of two columns of traits and gives a condition
    that all linked ids meet; other pairs are dropped before they take space.
    """
    if alike is None:
        postings, alike = postings.withColumn("traits", F.lit(0)), lambda a, b: F.lit(True)
    postings = stored(postings, "postings")
    own, drawn = F.struct("id", "traits"), F.xxhash64("id", "bucket")
    chosen = postings.groupBy("bucket").agg(
        F.max("weight").alias("most"), F.max(F.struct("weight", "id", "traits")).alias("partner"),
        F.min(F.struct(drawn, own.alias("own")))["own"].alias("low"), F.max(F.struct(drawn, own.alias("own")))["own"].alias("high")
    ).where("low.id <> high.id").withColumn("partner", F.struct("partner.id", "partner.traits"))
    met = postings.join(chosen, "bucket")

    def with_group(df: DataFrame, groups: DataFrame, key: str, name: str) -> DataFrame:
        of = groups.select(F.col("id").alias(key), F.col("component").alias(name))
        return df.join(of, key, "left").withColumn(name, F.coalesce(name, key))

    def grouped(pairs: DataFrame, groups: DataFrame | None = None) -> DataFrame:
        with passing(postings.sparkSession):
            links = stored(confirm(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), "linked", keep=True)
        if groups is None:
            return stored(components(links), "groups")
        if links.isEmpty():
            return groups
        return stored(components(links.union(groups.select("id", "component"))), "groups")

    near = met.where("id <> partner.id").where(alike("traits", "partner.traits"))
    groups = grouped(near.groupBy(F.col("id").alias("a")).agg(F.max(F.struct("most", "partner.id"))["id"].alias("b")))
    others = met.select("id", "traits", F.explode(F.array("partner", "low", "high")).alias("other")).where("id <> other.id").where(alike("traits", "other.traits"))
    others = others.select(F.col("id").alias("a"), F.col("other.id").alias("b")).distinct()
    groups = grouped(with_group(with_group(others, groups, "a", "own_a"), groups, "b", "own_b").where("own_a <> own_b"), groups)

    members = met.select("bucket", "id", "traits", F.col("partner.id").alias("partner"))
    members = stored(with_group(with_group(members, groups, "partner", "home"), groups, "id", "own"), "members")
    apart = members.where("own <> home").select("bucket", F.col("id").alias("a"), F.col("own").alias("own_a"), F.col("traits").alias("traits_a"))
    rest = members.where("id <> partner").select("bucket", F.col("id").alias("b"), F.col("own").alias("own_b"), "home", F.col("traits").alias("traits_b"))
    # A pair of two members that are both apart from the partner comes up from either side.
    pairs = apart.join(rest, "bucket").where("own_a <> own_b and (own_b = home or a > b)").where(alike("traits_a", "traits_b"))
    return grouped(pairs, groups)
