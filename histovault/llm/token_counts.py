"""Token counts of documents, with a lasting cache of counts by content.

Equal contents have equal counts, so each is encoded once: contents are known by their digest, counts by
that and the tokenizer's version.  What the cache lacks is encoded and added to it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histovault.llm.tables import read_table, settled, shared_folder, small
from histovault.llm.words import text_slices

MODEL = "piece_bpe_32k.model"
#: Documents with more tokens don't fit the context they are meant for.
TOKEN_LIMIT = 4096
#: Session setting that names a lasting cache folder.
CACHE_SETTING = "spark.histovault.tokenCounts"

COUNTS = "content binary, n_tokens long"


def model_file(path: str | None = None) -> bytes:
    """The tokenizer model in ``path``; by default the 32k piece model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def normalised(text: Column) -> Column:
    """The text as the tokenizer tells it apart: null is empty, and its mark for a space is a space."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("▁"), F.lit(" "))


@lru_cache(maxsize=1)
def _encoder(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def encode_counts(contents: DataFrame, model: bytes) -> DataFrame:
    """Count the tokens of every ``text``: (content, n_tokens).  Texts are encoded whole, without begin and end marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for part in text_slices(batch, "text"):
                counts = [len(ids) for ids in encoder.encode(part.column("text").to_pylist(), num_threads=1)]
                yield pa.RecordBatch.from_pydict({"content": part.column("content"), "n_tokens": pa.array(counts, pa.int64())})

    return contents.select("content", "text").mapInArrow(run, COUNTS)


def fill_cache(texts: DataFrame, cache: str, model: bytes) -> DataFrame:
    """Counts of all ``texts`` (content, text) at least, from the cache folder, which gets what it lacked.

    ``content`` is a digest of the text.  The folder holds one partition per tokenizer version.  Only digests
    are compared with the cache; only texts that it lacks are shuffled, after copies within a task are
    dropped.  Runs that fill one cache at the same time may store a count twice, which does no harm.
    """
    spark = texts.sparkSession
    folder = f"{cache.rstrip('/')}/tokenizer={sha256(model).hexdigest()[:16]}"
    spark.createDataFrame([], COUNTS).write.mode("append").parquet(folder)  # the folder exists from here on
    known = spark.read.schema(COUNTS).parquet(folder)
    missing = settled(texts.select("content").distinct().join(known, "content", "left_anti"))
    distinct = texts.join(small(missing), "content", "left_semi").dropDuplicates(["content"])
    encode_counts(distinct, model).write.mode("append").parquet(folder)
    return spark.read.schema(COUNTS).parquet(folder).dropDuplicates(["content"])


def count_tokens(docs: DataFrame, cache: str, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Size of every document: (doc_id, n_bytes, n_tokens, over_limit), one row per row of ``docs``.

    A null text is empty and has no tokens.  ``n_bytes`` is the UTF-8 length of the text as it is.
    """
    keyed = docs.select("doc_id", "text", F.unhex(F.sha2(normalised(docs["text"]), 256)).alias("content"))
    counts = fill_cache(keyed.select("content", normalised(F.col("text")).alias("text")), cache, model)
    sizes = keyed.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "content")
    return sizes.join(counts, "content").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents.

    The session setting ``spark.histovault.tokenCounts`` names a cache that lasts; without it each run
    fills a new one in the shared folder.
    """
    cache = spark.conf.get(CACHE_SETTING, None) or f"{shared_folder(spark)}/token-counts-{os.urandom(8).hex()}"
    return count_tokens(read_table(spark, folder, "documents"), cache, model_file())
