"""Benchmark decontamination with a distributed positional inverted index.

The index is cut by documents into segments.  A segment lists, for every term, the positions where
it occurs; documents follow each other with a gap, so that no phrase reaches across.  A phrase is
looked up from its rarest term: that term's positions, moved back by its offset, are intersected
with the moved lists of the other terms.  Benchmark texts come in blocks that meet every segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histovault.llm.tables import read_table, settled
from histovault.llm.words import ALPHANUMERIC, hash_words, text_slices

VOCABULARY_BITS = 22  # the filter of benchmark terms takes 512 KB, whatever the benchmark's size
BLOCK_ITEMS = 5_000


def _term_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - VOCABULARY_BITS)).astype(np.int64)


def _mark_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the vocabulary filter that these texts' terms set, with the bits set in each."""
    bits = np.zeros(1 << VOCABULARY_BITS, dtype=bool)
    for batch in batches:
        bits[_term_bits(hash_words(batch.column("text"), ALPHANUMERIC).hashes)] = True
    packed = np.packbits(bits)
    at = np.flatnonzero(packed)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(packed[at], pa.int32())], ["at", "bits"])


def vocabulary(texts: DataFrame) -> np.ndarray:
    """Filter of fixed size that holds every term of ``texts``; a few other terms pass as well."""
    marked = texts.select("text").mapInArrow(_mark_terms, "at int, bits int").groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    packed = np.zeros((1 << VOCABULARY_BITS) // 8, dtype=np.uint8)
    packed[marked["at"]] = marked["bits"]
    return packed


INDEX = "doc_ids array<long>, first array<int>, n_words array<int>, terms binary, list_ends binary, positions binary"


def _index(kept: np.ndarray, gap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(kept).astype(bool)
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = hash_words(part.column("text"), ALPHANUMERIC)
                lengths = np.diff(words.first)
                first = words.first[:-1] + gap * np.arange(len(lengths))
                positions = np.arange(len(words.hashes)) + gap * np.repeat(np.arange(len(lengths)), lengths)
                listed = np.flatnonzero(wanted[_term_bits(words.hashes)])
                order = listed[np.argsort(words.hashes[listed], kind="stable")]
                terms = words.hashes[order]
                ends = np.append(np.flatnonzero(terms[1:] != terms[:-1]) + 1, len(terms)) if len(terms) else np.zeros(0, np.int64)
                lists = [pa.array([x.astype(np.int32)], pa.list_(pa.int32())) for x in (first, lengths)]
                binaries = [pa.array([x.tobytes()], pa.binary()) for x in (terms[ends - 1], ends.astype(np.int32), positions[order].astype(np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array([part.column("doc_id")], pa.list_(pa.int64())), *lists, *binaries], ["doc_ids", "first", "n_words", "terms", "list_ends", "positions"])

    return run


def positional_index(docs: DataFrame, terms: np.ndarray | None = None, gap: int = 64) -> DataFrame:
    """Index segments of the texts of ``docs`` (``doc_id``, ``text``), about 4 MB of text each.

    ``terms`` (see ``vocabulary``) limits the stored lists to terms that will be asked for.
    """
    kept = np.full((1 << VOCABULARY_BITS) // 8, 255, dtype=np.uint8) if terms is None else terms
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_index(kept, gap), INDEX)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """All runs of ``length`` terms, one per row; a shorter text is one run."""
    return np.lib.stride_tricks.sliding_window_view(hashes, min(length, len(hashes))) if len(hashes) else np.zeros((0, length), np.uint64)


def find_phrases(phrases: np.ndarray, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of phrases (rows of equally many terms): phrase numbers and start positions.

    With ``slop``, each term may stand that many places from where the phrase has it.
    """
    if not len(terms) or not len(phrases):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
    present = np.flatnonzero((terms[at] == phrases).all(1))
    at = at[present]
    begins = np.append(0, ends[:-1])
    lengths = (ends - begins)[at]
    which, starts = [], []
    for number, lists, offset in zip(present, at, lengths.argmin(1)):
        found = positions[begins[lists[offset]] : ends[lists[offset]]].astype(np.int64) - offset
        for other in np.argsort((ends - begins)[lists]):
            if other == offset or not len(found):
                continue
            listed = positions[begins[lists[other]] : ends[lists[other]]]
            near = np.searchsorted(listed, found + other - slop)
            found = found[(near < len(listed)) & (listed[np.minimum(near, len(listed) - 1)] <= found + other + slop)]
        which.append(np.full(len(found), number))
        starts.append(found)
    return (np.concatenate(which), np.concatenate(starts)) if which else (np.zeros(0, np.int64), np.zeros(0, np.int64))


FOUND = "segment long, place int, items array<long>, spans array<struct<start:int,end:int>>"


def _search(length: int, slop: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(first: np.ndarray, index: tuple, block_ids: np.ndarray, words) -> list[tuple]:
        hits = []
        sizes = np.diff(words.first)
        for size in np.unique(np.minimum(sizes[sizes > 0], length)):  # shorter texts are phrases of their own size
            chosen = np.flatnonzero(sizes >= size if size == length else sizes == size)
            phrases = [windows(words.hashes[words.first[i] : words.first[i + 1]], length) for i in chosen]
            owner = np.repeat(chosen, [len(p) for p in phrases])
            which, starts = find_phrases(np.concatenate(phrases), *index, slop)
            hits.append((owner[which], starts, np.full(len(starts), size + slop)))
        if not hits:
            return []
        owner, starts, spans = (np.concatenate(x) for x in zip(*hits))
        places = np.searchsorted(first, starts, "right") - 1
        rows = []
        for place in np.unique(places):
            mine = places == place
            begin = np.sort(starts[mine] - first[place])
            stop = begin + spans[mine][np.argsort(starts[mine], kind="stable")]
            covered = np.maximum.accumulate(stop)
            new = np.append(True, begin[1:] > covered[:-1])
            last = np.append(np.flatnonzero(new)[1:] - 1, len(begin) - 1)
            rows.append((int(place), np.unique(block_ids[owner[mine]]).tolist(), [{"start": int(a), "end": int(b)} for a, b in zip(begin[new], covered[last])]))
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                binary = [np.frombuffer(row[c].as_py(), t) for c, t in (("terms", np.uint64), ("list_ends", np.int32), ("positions", np.int32))]
                words = hash_words(row["texts"].values, ALPHANUMERIC)
                found = search(row["first"].values.to_numpy(), tuple(binary), row["item_ids"].values.to_numpy(), words)
                if found:
                    places, items, spans = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["segment"].as_py()] * len(found), pa.int64()), pa.array(places, pa.int32()), pa.array(items, pa.list_(pa.int64())), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                        ["segment", "place", "items", "spans"],
                    )

    return run


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, length: int = 13, slop: int = 0) -> DataFrame:
    """Which words of each document lie in a passage of ``length`` words that a benchmark text has.

    Words are runs of ASCII letters, digits and non-ASCII characters, in any case.  A benchmark text
    of fewer words counts as one passage; one without words has none.  With ``slop`` words may stand
    so many places off.  One row per row of ``docs`` (``doc_id``, ``text``): n_words, n_hit, items
    (ids of the benchmark texts found, sorted).  Null texts have no words.
    """
    items = benchmark.filter(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select(F.col("item_id").cast("long"), "text")
    blocks = max(1, ceil(items.count() / BLOCK_ITEMS))
    asked = items.groupBy(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("item_id", "text")).alias("rows"))
    asked = asked.select("block", F.col("rows")["item_id"].alias("item_ids"), F.col("rows")["text"].alias("texts"))
    index = settled(positional_index(docs, vocabulary(items), gap=length + slop + 1).withColumn("segment", F.monotonically_increasing_id()))

    cells = index.drop("doc_ids", "n_words").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("block", F.col("block").cast("long"))
    found = cells.join(asked, "block").mapInArrow(_search(length, slop), FOUND)
    # Blocks may find overlapping passages: count each word once.
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("to"))
    count = F.aggregate(spans, start, lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["to"], s["start"]))).alias("n"), F.greatest(a["to"], s["end"]).alias("to")), lambda a: a["n"])
    hits = found.groupBy("segment", "place").agg(count.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))

    every = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("place", "doc"))
    joined = every.join(hits, ["segment", "place"], "left")
    n_words = F.col("doc")["n_words"].cast("long")
    return joined.select(F.col("doc")["doc_ids"].alias("doc_id"), n_words.alias("n_words"), F.least(n_words, F.coalesce("n_hit", F.lit(0)).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<bigint>")).alias("items"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Contamination of every document: benchmark passages make up a twentieth of its words or more."""
    found = find_benchmark_text(docs, benchmark)
    ids = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), "items",
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
