"""Importance resampling: draw the documents that look most like a target corpus.

Features are runs of words, hashed to buckets.  A bucket gains by how much more frequent it is in the
target than in the documents; a document weighs what its features gain.  Adding random Gumbel noise to
the weights and keeping the highest draws documents without replacement, in proportion to exp(weight).

Weights are exact integers, summed in bits: a document's bucket counts become planes of one bit per
bucket, and so do the gains, in two's complement.  Two planes share as many buckets as their AND has
bits, and each of those is worth the planes' powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histovault.llm.tables import read_table, settled
from histovault.llm.words import ALPHANUMERIC, Words, hash_words, mixed, text_slices

#: Documents whose planes are held at a time.
BLOCK_DOCUMENTS = 1024


@dataclass(frozen=True)
class Resampling:
    """Runs of up to ``longest_run`` words are features.  ``percent`` of the documents with at least
    ``min_words`` words are drawn; ``seed`` sets the noise."""

    longest_run: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024


@dataclass
class Features:
    """Buckets of all features of a run of documents, and the document of each."""

    buckets: np.ndarray
    documents: np.ndarray
    n_words: np.ndarray


def _run_buckets(words: Words, length: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every run of ``length`` words, and the position of its first word.

    Each distinct run's bytes are hashed once.
    """
    places = np.arange(len(words.hashes) - length + 1)
    document = np.searchsorted(words.first, np.arange(len(words.hashes)), "right")
    places = places[document[places] == document[places + length - 1]]
    runs = words.hashes[places]
    for k in range(1, length):
        runs = mixed(runs) + words.hashes[places + k]
    _, example, which = np.unique(runs, return_index=True, return_inverse=True)
    hashed = np.empty(len(example), np.int64)
    for i, at in enumerate(places[example].tolist()):
        run = b" ".join(words.data[words.starts[k] : words.ends[k]].tobytes().lower() for k in range(at, at + length))
        hashed[i] = zlib.crc32(run) % buckets
    return hashed[which], places


def document_features(texts: pa.Array, plan: Resampling) -> Features:
    """Features of whole texts.  Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z."""
    words = hash_words(texts, ALPHANUMERIC)
    found = [_run_buckets(words, n, plan.buckets) for n in range(1, plan.longest_run + 1) if len(words.hashes) >= n]
    buckets, places = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Features(buckets, np.searchsorted(words.first, places, "right") - 1, np.diff(words.first))


def bucket_counts(docs: DataFrame, plan: Resampling) -> np.ndarray:
    """How many features of all texts fall into each bucket.  Every task adds up its own texts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(plan.buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                counts += np.bincount(document_features(part.column("text"), plan).buckets, minlength=plan.buckets)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(seen, pa.int64()), "features": pa.array(counts[seen], pa.int64())})

    counts = np.zeros(plan.buckets, np.int64)
    totals = docs.select("text").mapInArrow(run, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    for row in totals.collect():  # one row per bucket
        counts[row["bucket"]] = row["features"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's frequencies, rounded down, with one added to every count."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def _planes(rows: np.ndarray, buckets: np.ndarray, n_rows: int, n_buckets: int) -> np.ndarray:
    """One bit per bucket for each row, as 64-bit words; each (row, bucket) comes once."""
    width = -(-n_buckets // 64) * 8
    octets = np.bincount(rows * width + buckets // 8, weights=1 << (buckets % 8), minlength=n_rows * width)
    return octets.astype(np.uint8).reshape(n_rows, width).view(np.uint64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Two's complement planes of the gains, each with what a bit in it is worth."""
    top = max(int(gains.max()), ~int(gains.min())).bit_length()
    worth = [1 << k for k in range(top)] + [-(1 << top)]
    set_bits = (np.flatnonzero(gains >> k & 1) for k in range(top + 1))
    return [(w, _planes(np.zeros_like(b), b, 1, len(gains))[0]) for w, b in zip(worth, set_bits)]


def summed_gains(features: Features, planes: list[tuple[int, np.ndarray]], n_buckets: int) -> np.ndarray:
    """The sum of the gains of each document's features."""
    n = len(features.n_words)
    weights = np.zeros(n, np.int64)
    pairs, counts = np.unique(features.documents * n_buckets + features.buckets, return_counts=True)
    documents, buckets = np.divmod(pairs, n_buckets)
    for low in range(0, n, BLOCK_DOCUMENTS):
        block = slice(*np.searchsorted(documents, (low, low + BLOCK_DOCUMENTS)))
        k = 0
        while (has := np.flatnonzero(counts[block] >> k)).size:
            has = has[(counts[block][has] >> k & 1).astype(bool)]
            rows, which = np.unique(documents[block][has], return_inverse=True)
            bits = _planes(which, buckets[block][has], len(rows), n_buckets)
            for worth, plane in planes:
                weights[rows] += np.bitwise_count(bits & plane).sum(axis=1, dtype=np.int64) * (worth << k)
            k += 1
    return weights


def document_weights(docs: DataFrame, gains: np.ndarray, plan: Resampling) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = gain_planes(gains)
        for batch in batches:
            for part in text_slices(batch, "text"):
                features = document_features(part.column("text"), plan)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "n_words": pa.array(features.n_words, pa.int64()),
                    "n_features": pa.array(np.bincount(features.documents, minlength=part.num_rows), pa.int64()),
                    "weight": pa.array(summed_gains(features, planes, plan.buckets), pa.int64()),
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel-distributed number that depends on seed and id alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, plan: Resampling | None = None) -> DataFrame:
    """Draw documents like those of ``target``: (doc_id, n_features, weight, score, rank).

    All documents come back; ``rank`` counts the drawn ones from 1 by falling score, then rising ``doc_id``
    (null last), and is null for the rest.  A null text has no words.  Repeated rows are drawn
    separately.  Ranks are counted in ranges of the order, so that no task needs all documents.
    """
    plan = plan or Resampling()
    gains = bucket_gains(bucket_counts(docs, plan), bucket_counts(target, plan))
    weights = document_weights(docs, gains, plan)
    scored = weights.select("doc_id", "n_features", "weight", (F.col("weight") + gumbel_noise(F.col("doc_id"), plan.seed)).alias("score"), (F.col("n_words") >= plan.min_words).alias("eligible"))
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")]
    ranged = settled(scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    everywhere = Window.partitionBy(F.lit(0))
    earlier = everywhere.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("range").agg(F.count("*").alias("rows"), F.count_if("eligible").alias("fit"))
    ranges = ranges.select("range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), (F.sum("fit").over(everywhere) * plan.percent).alias("hundredfold"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranged.join(F.broadcast(ranges), "range").select("doc_id", "n_features", "weight", "score", F.when(100 * place <= F.col("hundredfold"), place).alias("rank"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
