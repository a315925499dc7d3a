"""Find secrets in every version of every text, scanning each content once.

Versions are addressed by the SHA-256 of their content.  A ledger table keeps
one row for each content and rule version that was scanned, with what was
found; a run scans only pairs that the ledger lacks, and findings are joined
back to every path whose versions hold that content.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.llm.spans import SPANS, ordered, summary
from txlens.llm.words import documents
from txlens.session import new_run_path

#: Name a new version whenever a rule changes: its texts are then scanned anew.
RULES = "2"
BASE = ("assign", "access", "hex")
KINDS = (*BASE, "private_key", "url_login")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?")
URL_LOGIN = re.compile(r"://[^\s:/@]++:[^\s:/@]++@")


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    found = []
    lower = text.lower()
    if any(x in lower for x in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "-----BEGIN" in text:
        found += [("private_key", *m.span()) for m in PRIVATE_KEY.finditer(text)]
    if "://" in text:
        found += [("url_login", *m.span()) for m in URL_LOGIN.finditer(text)]
    return found


def _scanned(text: Column) -> Column:
    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([ordered(find_secrets(x.as_py()), KINDS) for x in texts], kind)

    return scan(text)


def _addressed(versions: DataFrame, path: str, text: str) -> DataFrame:
    content = F.coalesce(F.col(text), F.lit(""))
    return versions.select(F.col(path).alias("path"), F.sha2(content, 256).alias("blob"), content.alias("text"))


def scan_new(versions: DataFrame, ledger: str, path: str = "path", text: str = "text", rules: str = RULES) -> None:
    """Scan the contents in ``versions`` that the ledger table at the path
    ``ledger`` lacks for these rules, and append them to it.  Null texts count
    as empty; a first run finds no table and makes it."""
    spark = versions.sparkSession
    blobs = _addressed(versions, path, text).select("blob", "text")
    if _exists(spark, ledger):
        seen = spark.read.parquet(ledger).where(F.col("rules") == rules).select("blob")
        blobs = blobs.join(seen, "blob", "left_anti")
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    blobs.select("blob", F.lit(rules).alias("rules"), _scanned(F.col("text")).alias("spans")).write.mode("append").parquet(ledger)


def findings(versions: DataFrame, ledger: str, path: str = "path", text: str = "text", rules: str = RULES) -> DataFrame:
    """(path, blob, spans) for each row of ``versions``, repeated rows included;
    spans is empty where nothing was found and null where nothing was scanned."""
    known = versions.sparkSession.read.parquet(ledger).where(F.col("rules") == rules).dropDuplicates(["blob"])
    return _addressed(versions, path, text).select("path", "blob").join(known.select("blob", "spans"), "blob", "left").select("path", "blob", "spans")


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Secrets in every document, from a ledger that starts empty."""
    docs, ledger = documents(spark, source), new_run_path(spark, "llm", "ledger")
    scan_new(docs, ledger, "doc_id")
    found = findings(docs, ledger, "doc_id")
    return found.select(F.col("path").alias("doc_id"), *summary(F.col("spans"), BASE))
