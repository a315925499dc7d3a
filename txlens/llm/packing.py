"""Pack tokenised documents into fixed-length training sequences.

Best fit is planned over counts of lengths, not over documents: there are at
most as many lengths as a sequence has tokens, so the plan is small whatever
the corpus holds.  The plan gives each length a list of runs of slots, and the
pieces take those slots by their rank within their length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections import defaultdict
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from txlens.llm.words import documents, stored

SEQUENCE_TOKENS = 1024
END = 2
TOKENIZER = "byte_bpe_50k"
#: Rows of one length are ranked in so many parts, so no length fills a task.
PARTS = 256
KNOWN_CHUNKS = 400_000
#: How the vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOSE_SPACE = re.compile(r" (?!\S)")
CHUNK = re.compile(r"(?<!^)(?= \S)")


@cache
def _encoder(name: str):
    """A function from a text to its token ids, as uint32 bytes.

    ``name`` is the path of a byte-level BPE vocabulary without its suffix:
    .json as a tokenizer, .tiktoken as ranks.  Texts take the faster ranks where
    both sides agree on the kinds of letters.  Others are encoded in chunks: a
    space that precedes a visible character is never joined to what stands
    before it, so a text is the sum of its chunks cut there, and chunks seen
    before needn't be encoded again.
    """
    tokenizer, known = Tokenizer.from_file(f"{name}.json"), {}
    with open(f"{name}.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def plain(text: str) -> bool:
        return (text.isascii() or max(text) < "\u0250") and "<|" not in text

    def learn(chunk: str) -> bytes:
        if chunk not in known:
            if len(known) > KNOWN_CHUNKS:
                known.clear()
            ids = fast.encode_ordinary(chunk) if plain(chunk) else tokenizer.encode(chunk, add_special_tokens=False).ids
            known[chunk] = array("I", ids).tobytes()
        return known[chunk]

    def encode(text: str) -> bytes:
        if plain(text):
            return array("I", fast.encode_ordinary(text)).tobytes()
        chunks = (" " + text).replace(" ", "\0 ").split("\0")[1:] if "\0" not in text and not LOOSE_SPACE.search(text) else CHUNK.split(" " + text)
        chunks[0] = chunks[0][1:]
        try:
            return b"".join(map(known.__getitem__, chunks))
        except KeyError:
            return b"".join(map(learn, chunks))

    return encode


def pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenised pieces of at most ``length`` tokens: (row, key, piece, start,
    length, ids), with ids as little-endian 32-bit numbers and ``row`` unique
    to each piece.  A document is its text's tokens and an end token; null and
    empty texts have the end token alone.  Only longer documents are cut, into
    full pieces behind a first one that may be shorter."""
    schema = pa.schema([("row", pa.int64()), (key, pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches):
        encode, row = _encoder(tokenizer), TaskContext.get().partitionId() << 36
        for batch in batches:
            for i in range(0, len(batch), 500):
                found = []
                for doc, words in zip(*(x.to_pylist() for x in batch.slice(i, 500).columns)):
                    ids = encode(words or "") + END.to_bytes(4, "little")
                    total = len(ids) // 4
                    first = (total - 1) % length + 1
                    for piece, end in enumerate(range(first, total + 1, length)):
                        start = max(0, end - length)
                        found.append((row, doc, piece, start, end - start, ids[4 * start : 4 * end]))
                        row += 1
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*found), schema.types)], schema=schema)

    docs = docs.select(F.col(key).cast("long").alias(key), F.col(text).cast("string").alias("text"))
    return docs.mapInArrow(cut, f"row long, `{key}` long, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs of slots (length, first rank, pieces, first sequence, pieces to a
    sequence, offset) that put ``counts[length]`` pieces of each length into
    sequences of ``size``.  Longest first, each goes where the least room is
    left that still holds it; equal sequences are filled as one run."""
    room, runs, sequences = defaultdict(list), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = min((x for x in room if x >= length), default=None)
            if free is None:
                free, first, many = size, sequences, -(-left // (size // length))
                sequences += many
            else:
                first, many = room[free].pop()
                if not room[free]:
                    del room[free]
            fit = free // length
            full = min(many, left // fit)
            for start, count, each in ((first, full, fit), (first + full, int(full < many and left > full * fit), left - full * fit)):
                if count:
                    runs.append((length, rank, count * each, start, each, size - free))
                    rank, left = rank + count * each, left - count * each
                    if free > each * length:
                        room[free - each * length].append((start, count))
                    many, first = many - count, start + count
            if many:
                room[free].append((first, many))
    return runs


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (row, length, ...) with the sequence_id and offset of each.
    ``pieces`` should be a stored table, as it is read twice."""
    own = pieces.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(PARTS)))
    counts = stored(own.groupBy("length", "part").agg(F.count("*").alias("pieces")), "lengths")
    totals = {x["length"]: x["pieces"] for x in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}  # a row for each length
    slots = defaultdict(list)
    for length, *run in best_fit(totals, size):
        slots[length].append(tuple(run))
    run = "struct<rank: long, pieces: long, sequence: long, each: long, offset: long>"
    slots = pieces.sparkSession.createDataFrame(list(slots.items()), f"length long, runs array<{run}>")
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part")) - F.col("pieces")
    offsets = counts.select("length", "part", before.alias("before")).join(F.broadcast(slots), "length")  # at most PARTS rows for each length

    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    ranked = own.withColumn("rank", rank).join(offsets, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    own_run = F.filter("runs", lambda x: (x["rank"] <= F.col("rank")) & (F.col("rank") < x["rank"] + x["pieces"]))[0]
    ranked = ranked.withColumn("run", own_run).withColumn("nth", F.col("rank") - F.col("run.rank"))
    return ranked.select(*pieces.columns, F.expr("run.sequence + nth div run.each").alias("sequence_id"), F.expr("run.offset + nth % run.each * length").alias("offset"))


@F.arrow_udf(LongType())
def checksum(ids: pa.Array) -> pa.Array:
    return pa.array([zlib.crc32(x) for x in ids.to_pylist()], pa.int64())


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The packed sequences of ``docs``, piece by piece: (doc_id, piece, start,
    length, ids, ids_crc32, sequence_id, offset).  A sequence is the ``ids`` of
    its pieces, little-endian 32-bit numbers, joined in order of ``offset``."""
    cut = stored(pieces(docs, tokenizer), "pieces")
    return pack(cut.withColumn("ids_crc32", checksum("ids"))).drop("row")


def packing_report(spark: SparkSession, source: str) -> DataFrame:
    """Where the pieces of all documents go, with a checksum of their tokens, by
    the tokenizer in the TOKENIZER_DIR folder."""
    return pack_documents(documents(spark, source), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)).drop("ids")
