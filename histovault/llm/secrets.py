"""Secret scan that weighs each credential by how many owners and repositories hold it.

A value that turns up with many owners is an example that people copy; one that a single owner
holds looks live.  Values leave the scanning tasks only as hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histovault.llm.tables import read_table, settled
from histovault.llm.words import text_slices

KINDS = ("assign", "access", "hex", "bare")
ASSIGNED = re.compile(r"""(?a)(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Random-looking words outside the patterns above: long, with a digit and many different characters.
BARE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
DIGIT = re.compile(r"[0-9]")
BARE_VARIETY = 12

SCANNED = "doc_id long, owner string, repository string, n_assign long, n_access long, n_hex long, base_sha256 string, found array<struct<start:int,kind:int,end:int,value:long>>"


def find_credentials(text: str) -> list[tuple[int, int, int, str]]:
    """Credentials in a text as (start, kind, end, value), sorted."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    if DIGIT.search(text):
        taken = sorted((start, end) for start, _, end, _ in found)
        at = 0
        for m in BARE.finditer(text):
            while at < len(taken) and taken[at][1] <= m.start():
                at += 1
            free = at == len(taken) or taken[at][0] >= m.end()
            if free and len(set(m[0])) >= BARE_VARIETY and DIGIT.search(m[0]) and re.search("[A-Za-z]", m[0]):
                found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            rows: list[tuple] = []
            for text in part.column("text").to_pylist():
                found = find_credentials(text or "")
                base = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in found if kind < 3)
                kinds = [kind for _, kind, _, _ in found]
                spans = [{"start": s, "kind": k, "end": e, "value": int.from_bytes(blake2b(v.encode(), digest_size=8).digest(), "big", signed=True)} for s, k, e, v in found]
                rows.append((*(kinds.count(k) for k in range(3)), sha256(base.encode()).hexdigest(), spans))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.int64())])))
            made = [pa.array(x, t) for x, t in zip(zip(*rows), types)]
            names = ["doc_id", "owner", "repository", "n_assign", "n_access", "n_hex", "base_sha256", "found"]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names[:3]), *made], names)


def scan_secrets(docs: DataFrame, owner: Column, repository: Column, example_owners: int = 3) -> DataFrame:
    """Credentials of every document, with those of one owner told from widely copied examples.

    One row per row of ``docs`` (``doc_id``, ``text``): counts and a digest of the pattern matches,
    ``credentials`` (start, kind, end, n_owners, n_repositories, live), and ``spans``: all pattern
    matches, and random-looking bare words that fewer than ``example_owners`` owners have.
    Null or empty texts have no credentials; a null owner or repository counts as one of its own.
    """
    known = [F.coalesce(c.cast("string"), F.lit("")).alias(name) for c, name in ((owner, "owner"), (repository, "repository"))]
    scanned = docs.select(F.col("doc_id").cast("long"), "text", *known).mapInArrow(_scan, SCANNED)
    scanned = settled(scanned.withColumn("row", F.monotonically_increasing_id()))
    single = scanned.filter(F.size("found") > 0).select("row", "owner", "repository", F.inline("found"))
    held = single.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    usage = held.groupBy("value").agg(F.countDistinct("owner").alias("n_owners"), F.countDistinct("repository").alias("n_repositories"))
    credential = F.struct("start", "kind", "end", "n_owners", "n_repositories", (F.col("n_owners") < example_owners).alias("live"))
    judged = single.join(usage, "value").groupBy("row").agg(F.array_sort(F.collect_list(credential)).alias("credentials"))
    joined = scanned.drop("found").join(judged, "row", "left").withColumn("credentials", F.coalesce("credentials", F.array().cast(judged.schema["credentials"].dataType)))
    names = F.array(*map(F.lit, KINDS))
    shown = F.filter("credentials", lambda c: (c["kind"] < 3) | c["live"])
    spans = F.array_join(F.transform(shown, lambda c: F.concat_ws(":", F.get(names, c["kind"]), c["start"], c["end"])), ",")
    return joined.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", spans.alias("spans"), F.size(F.filter("credentials", lambda c: c["live"])).cast("long").alias("n_live"), "credentials")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents; a source owns one repository per language."""
    docs = read_table(spark, folder, "documents")
    return scan_secrets(docs, docs["source"], F.concat_ws("/", docs["source"], docs["lang"]))
