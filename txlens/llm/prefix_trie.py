"""The prefixes that conversations share, as a tree.

A node is a distinct sequence of first turns; its members are the conversations
that start with it.  Serving or training on all of them needs its last turn only
once, so the tree shows what sharing saves.

Each turn gets a digest of the conversation up to it.  A count-min sketch of the
digests, small enough to send to every task, tells most prefixes of a single
conversation apart: an estimate of one is never too low, so it is a proof.  Such
tails become nodes where they lie, and only prefixes that may be shared are
shuffled and counted exactly.

Sums over a node's subtree need no walk through the tree.  A node is named after
its smallest member, and on the way down a conversation, once it names a node, it
names all further ones.  Each conversation thus adds what lies below the first
node that it names, and a subtree's sum is a sum over the node's members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.llm.words import stored
from txlens.operators.joins import skew_safe_join

#: Counters in each of the sketch's two rows: twice the prefixes, within these
#: bounds.  Beyond the upper one (4 MB of bits a row) more prefixes are counted exactly.
MIN_COUNTERS, MAX_COUNTERS = 1 << 16, 1 << 25


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: its ``depth`` from 1, the digest of the conversation up
    to it (``prefix``, two numbers of 64 bits) and up to the turn before
    (``above``), the conversation's ``length`` in turns, and the bytes of text
    ``below``: from this turn on."""
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = rows.select("conv_id", "turn", "role", "text", F.row_number().over(order).alias("depth"))
    # Turns differ in depth, so the exclusive or of their hashes identifies the sequence.
    hashed = placed.select("conv_id", "depth", F.octet_length("text").cast("long").alias("size"),
                           *[F.xxhash64(F.lit(seed), "depth", "role", "text").alias(name) for seed, name in ((1, "a"), (2, "b"))])
    order = Window.partitionBy("conv_id").orderBy("depth")
    so_far, whole = (order.rowsBetween(Window.unboundedPreceding, end) for end in (0, Window.unboundedFollowing))
    digests = {name: F.bit_xor(name).over(so_far) for name in "ab"}
    return hashed.select(
        "conv_id", "depth", F.struct(*[x.alias(n) for n, x in digests.items()]).alias("prefix"),
        F.struct(*[x.bitwiseXOR(F.col(n)).alias(n) for n, x in digests.items()]).alias("above"),
        F.count("depth").over(whole).alias("length"),
        (F.sum("size").over(whole) - F.sum("size").over(so_far) + F.col("size")).alias("below"))


def _cell(prefix: str, row: str, counters: int) -> Column:
    return F.pmod(F.col(f"{prefix}.{row}"), F.lit(counters))


def sketch(rows: DataFrame, counters: int) -> dict[str, DataFrame]:
    """The counters of two or more, as bits in words of 64, by sketch row.  Each
    row is at most ``counters`` / 64 words."""
    out = {}
    for row in "ab":
        crowded = rows.groupBy(_cell("prefix", row, counters).alias("cell")).count().where("count > 1")
        bit = F.expr("shiftleft(1L, cast(cell % 64 as int))")
        out[row] = crowded.groupBy(F.expr("cell div 64").alias(f"word_{row}")).agg(F.bit_or(bit).alias(f"bits_{row}"))
    return out


def _mark(rows: DataFrame, words: dict[str, DataFrame], column: str, name: str, counters: int) -> DataFrame:
    """Add ``name``: whether the sketch counts ``column`` twice or more."""
    shared = F.lit(True)
    kept = rows.columns
    for row, table in words.items():
        cell = _cell(column, row, counters)
        rows = rows.join(F.broadcast(table), F.expr(f"pmod({column}.{row}, {counters}L) div 64") == F.col(f"word_{row}"), "left")
        shared = shared & (F.coalesce(F.getbit(f"bits_{row}", F.pmod(cell, F.lit(64)).cast("int")), F.lit(0)) == 1)
    return rows.select(*kept, shared.alias(name))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, counters: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree over ``turns`` (conv_id, turn, role, text), and where
    conversations end.

    Nodes: ``conv_id`` (smallest member) and ``depth`` identify a node; ``prefix``
    is its digest, ``parent_conv_id`` its parent's conv_id (null for the root,
    the empty sequence at depth 0), ``n_convs`` its members, ``n_children``,
    ``n_leaves`` the childless nodes of its subtree (itself included), and
    ``saved_bytes`` the bytes of text in its subtree that members repeat: each
    node's last text, once for each member but the first.

    Ends: the ``prefix`` of the node where ``conv_id`` ends, for nodes that the
    sketch doesn't prove single.  A node with one member and no children is that
    member's end.

    ``conversations`` may name further ones (conv_id) that have no turns; they are
    members of the root.  Turns are ordered by ``turn``, null first, ties by role
    and text; a repeated row is a turn of its own.  Null roles and texts are
    empty, rows without conv_id take no part, other columns are ignored, and
    without any conversation there is no node.  A text may be of any length, as
    only its hash and size are kept.
    """
    rows = stored(prefixes(turns), "prefixes")
    if counters is None:
        counters = min(MAX_COUNTERS, max(MIN_COUNTERS, 1 << (2 * rows.count()).bit_length()))
    words = sketch(rows, counters)
    marked = _mark(_mark(rows, words, "prefix", "shared", counters), words, "above", "shared_above", counters)
    marked = stored(marked.withColumn("shared_above", F.col("shared_above") | (F.col("depth") == 1)), "screened_prefixes")

    # The root holds every conversation, so it is counted with the shared prefixes.
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    top = marked.where("depth = 1").select("conv_id", F.lit(0).alias("depth"), root.alias("prefix"), F.lit(None).cast(rows.schema["above"].dataType).alias("above"), "length", "below")
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(top, "conv_id", "left_anti")
        top = top.unionByName(silent.select("conv_id", F.lit(0).alias("depth"), root.alias("prefix"), F.lit(0).cast("long").alias("length"), F.lit(0).cast("long").alias("below")), allowMissingColumns=True)
    maybe = marked.where("shared").select(*top.columns).unionByName(top)
    tails = marked.where("not shared")

    # Where each conversation starts to name nodes, and whether its end is a leaf.
    named = maybe.groupBy("prefix").agg(F.min_by(F.struct("conv_id", "depth", "below"), "conv_id").alias("first"), F.max("length").alias("longest"))
    heads = tails.where("shared_above").select("conv_id", "depth", "below", F.lit(True).alias("leaf"))
    owners = (named.select("first.*", (F.col("longest") == F.col("first.depth")).alias("leaf")).unionByName(heads)
              .groupBy("conv_id").agg(F.min(F.struct("depth", "below")).alias("own"), F.max("leaf").alias("leaf")))

    member = maybe.join(owners, "conv_id", "left")
    own = F.col("own.depth")
    names_child = (own <= F.col("depth") + 1) & (F.col("depth") < F.col("length"))
    repeated = F.when(own <= F.col("depth"), 0).otherwise(F.col("below") - F.coalesce("own.below", F.lit(0)))
    counted = member.groupBy("prefix").agg(
        F.min_by(F.struct("conv_id", "depth", "above", "own"), "conv_id").alias("first"), F.count(F.lit(1)).alias("n_convs"),
        F.count_if(names_child).alias("n_children"), F.count_if("leaf").alias("n_leaves"), F.sum(repeated).cast("long").alias("saved_bytes"))
    counted = counted.select("first.conv_id", "first.depth", "prefix", "first.above", (F.col("first.own.depth") == F.col("first.depth")).alias("heads"), "n_convs", "n_children", "n_leaves", "saved_bytes")
    single = tails.select("conv_id", "depth", "prefix", "above", F.col("shared_above").alias("heads"), F.lit(1).cast("long").alias("n_convs"),
                          F.when(F.col("depth") < F.col("length"), 1).otherwise(0).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_bytes"))

    # Below the first node that a conversation names, it names the parent too.
    nodes = counted.unionByName(single)
    parents = named.select(F.col("prefix").alias("above"), F.col("first.conv_id").alias("parent_conv_id"))
    first = skew_safe_join(nodes.where("heads and depth > 0"), parents, "above", "left")
    rest = nodes.where("not heads or depth = 0").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    columns = ["conv_id", "depth", "prefix", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    return first.select(*columns).unionByName(rest.select(*columns)), maybe.where("depth = length").select("prefix", "conv_id")
