"""Token sequences in a keyed random order, as shards of fixed-stride records.

Texts become token ids, cut into sequences of equal length.  A Feistel network, walked until it lands
inside the range, maps the sequences' numbers one to one onto slots: no table of the order is needed.
The key repeats it for sequences that are numbered alike.  A shard holds a range of slots, one record each, so that a reader finds
any slot by its offset and resumes where it stopped.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histovault.llm.tables import read_table, shared_folder
from histovault.llm.words import mixed, text_slices

#: How the rank files' vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER_SPACE = re.compile(r" (?:\s|\Z)")
CACHED_WORDS = 300_000
FEISTEL_ROUNDS = 4
SEQUENCE_TOKENS = 512
SHARD_RECORDS = 16_384
#: Record files are written in so many rounds, each of which shuffles its own shards only.
WRITE_ROUNDS = 4
#: What a record says about its ids, and how many characters each takes.
ORIGIN = {"doc_id": 20, "piece": 10, "n_tokens": 5}


class WordTokens(dict):
    """Token ids (as bytes) of words with the space before them; remembers frequent words."""

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids = self.encode_whole(" " + word)
        return ids

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u2").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text, two bytes each.

        The pattern always splits before a space that a word follows, so words can be encoded one by
        one; texts with other spaces are encoded whole.
        """
        if OTHER_SPACE.search(text):
            return self.encode_whole(text)
        first, *rest = text.split(" ")
        return self.encode_whole(first) + b"".join(map(self.__getitem__, rest))


def load_encoding(path: str) -> tiktoken.Encoding:
    """Encoding from a rank file: a base64 token and its id per line."""
    return encoding_of(read_ranks(path))


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding_of(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _sequences(ranks: dict[bytes, int], length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = WordTokens(encoding_of(ranks)), np.array([len(ranks)], dtype="<u2").tobytes()
        for batch in batches:
            for part in text_slices(batch, "text"):
                encoded = [tokens.encode(text or "") + end for text in part.column("text").to_pylist()]
                counts = np.array([len(e) // 2 for e in encoded])
                pieces = -(-counts // length)
                which = np.repeat(np.arange(len(counts)), pieces)
                number = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                cut = [encoded[i][2 * length * k : 2 * length * (k + 1)] for i, k in zip(which.tolist(), number.tolist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(which)), pa.array(number, pa.int32()), pa.array(cut, pa.binary())], ["doc_id", "piece", "tokens"])

    return run


def token_sequences(docs: DataFrame, ranks: dict[bytes, int], length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences (doc_id, piece, tokens) of up to ``length`` ids, two little-endian bytes each.

    Every text ends with the id after the vocabulary's last, so a null or empty text is one sequence
    of one id.  The vocabulary must have fewer than 65,536 ids.
    """
    if len(ranks) > 65_535:
        raise ValueError(f"{len(ranks)} token ids don't fit two bytes")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sequences(ranks, length), "doc_id long, piece int, tokens binary")


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 to ``size`` - 1 takes each number."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mixed(np.arange(FEISTEL_ROUNDS, dtype=np.uint64) + np.uint64(key % (1 << 64)))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for round_key in keys:
            left, right = right, left ^ (mixed(right + round_key) & mask)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def in_training_order(sequences: DataFrame, key: int, shard_records: int = SHARD_RECORDS) -> DataFrame:
    """Replace ``at`` by ``slot`` and ``shard``, one partition per shard, sorted by slot.

    ``at`` is the ``monotonically_increasing_id`` that each row had when ``sequences`` was stored.
    """
    counts = sequences.groupBy(F.shiftright("at", 33).alias("part")).count().collect()  # one row a partition
    rows = np.zeros(max((r["part"] for r in counts), default=0) + 1, dtype=np.int64)
    rows[[r["part"] for r in counts]] = [r["count"] for r in counts]
    before, size = np.cumsum(rows) - rows, int(rows.sum())

    @F.pandas_udf("long")
    def slot(at: pd.Series) -> pd.Series:
        part, row = np.divmod(at.to_numpy(), 1 << 33)
        return pd.Series(permuted(before[part] + row, size, key))

    # Spark works out a function again for each filter on its result, unless it's called nondeterministic.
    placed = sequences.withColumn("slot", slot.asNondeterministic()("at")).drop("at").withColumn("shard", F.floor(F.col("slot") / shard_records).cast("int"))
    return placed.repartitionById(max(1, -(-size // shard_records)), "shard").sortWithinPartitions("shard", "slot")


def write_records(ordered: DataFrame, folder: str, length: int = SEQUENCE_TOKENS, rounds: int = 1) -> None:
    """Write each shard as a file of records: ``length`` ids, filled up with zeros, what they are, and a line break.

    The columns of ORIGIN follow the ids as text of fixed width, a null as spaces.  The record of a slot
    starts at ``(slot - first slot of the shard) * record_bytes(length)``.  Each of the ``rounds`` works out
    ``ordered`` for its share of the shards.
    """
    ordered = ordered.withColumn("n_tokens", (F.octet_length("tokens") / 2).cast("int"))
    origin = [F.lpad(F.coalesce(F.col(c).cast("string"), F.lit("")), width, " ") for c, width in ORIGIN.items()]
    record = F.concat(F.rpad("tokens", 2 * length, F.lit(b"\0")).cast("string"), *origin)
    records = ordered.select("shard", record.alias("record"))
    for part in range(rounds):
        share = records.where(F.col("shard") % rounds == part) if rounds > 1 else records
        share.write.mode("append" if part else "errorifexists").partitionBy("shard").text(folder)


def record_bytes(length: int = SEQUENCE_TOKENS) -> int:
    return 2 * length + sum(ORIGIN.values()) + 1


def read_records(spark: SparkSession, folder: str, length: int = SEQUENCE_TOKENS, shard_records: int = SHARD_RECORDS) -> DataFrame:
    """All records in ``folder``: (shard, slot, doc_id, piece, n_tokens, tokens)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(folder)
    files = files.where("length > 0").select(F.regexp_extract("path", r"shard=(\d+)/[^/]*$", 1).cast("int").alias("shard"), "length", "content")
    stride = record_bytes(length)

    def records(content: Column) -> Column:
        def record(at: Column) -> Column:
            ends = np.cumsum([2 * length, *ORIGIN.values()]).tolist()
            texts = (F.trim(F.substring(content, at * stride + end + 1, width).cast("string")) for end, width in zip(ends, ORIGIN.values()))
            doc_id, piece, n_tokens = (F.nullif(text, F.lit("")) for text in texts)
            tokens = F.substring(content, at * stride + 1, 2 * n_tokens.cast("int"))
            slot = F.col("shard").cast("long") * shard_records + at
            return F.struct(slot.alias("slot"), doc_id.cast("long").alias("doc_id"), piece.cast("int").alias("piece"), n_tokens.cast("int").alias("n_tokens"), tokens.alias("tokens"))

        return F.transform(F.sequence(F.lit(0), (F.col("length") / stride).cast("int") - 1), record)

    # As the element of an array, a file's content is copied once rather than for every record.
    return files.select("shard", F.inline(F.transform(F.array("content"), records)[0]))


def ordered_documents(docs: DataFrame, ranks_path: str, key: int = 20_240_601, folder: str | None = None) -> DataFrame:
    """Write all documents' token sequences in training order as record files, and read them back.

    The files go to ``folder``/records, by default in a new folder beside other stored results.  Rows are
    (shard, slot, doc_id, piece, n_tokens, tokens), as the files hold them.
    """
    spark = docs.sparkSession
    folder = folder or f"{shared_folder(spark)}/training-order-{os.urandom(8).hex()}"
    sequences = token_sequences(docs, read_ranks(ranks_path))
    sequences.withColumn("at", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/sequences")
    # A round's shuffle files go when it ends, so that the disk never holds all sequences three times.
    writing = spark.newSession()
    writing.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)
    write_records(in_training_order(writing.read.parquet(f"{folder}/sequences"), key), f"{folder}/records", rounds=WRITE_ROUNDS)
    return read_records(spark, f"{folder}/records")


def document_training_order(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """All documents as shuffled token sequences; TOKENIZER_DIR names the vocabularies' folder."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return ordered_documents(read_table(spark, folder, "documents"), path)
