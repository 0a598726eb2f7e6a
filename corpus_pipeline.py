"""Corpus pipeline: from raw documents to shards of clean, distinct, mixed texts.

Each stage takes what the one before kept and reads the tables it needs besides.  Stages match
documents by ``doc_id`` and those without one by their text, so rows that agree in that are judged alike.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histovault.llm.decontamination import contaminated_documents
from histovault.llm.mixing import mixed_documents
from histovault.llm.near_duplicates import near_duplicate_groups
from histovault.llm.sharding import SHARDS, deal_to_shards, document_keys
from histovault.llm.tables import read_table, settled, shared_folder, small
from histovault.llm.toxicity import toxic_documents

#: Where the mix puts a document; sharding follows it.
TURN = "turn"
#: What the last stage adds to each document.
PLACE = ["size", "text_crc32", "shard", "slot"]


def _identity() -> Column:
    """What tells documents apart: their id, or a hash of the text where there is none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def _identified(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _identity())


def _matching(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` whose identity is (``left_semi``) or isn't (``left_anti``) among the stored ids ``found``."""
    return docs.join(small(found), _identity() == found["found_id"], how)


def _ids(found: DataFrame) -> DataFrame:
    return settled(found.select(F.col("doc_id").alias("found_id")).distinct())


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    toxic = toxic_documents(_identified(docs), read_table(spark, folder, "labels")).filter("predicted = 1")
    return _matching(docs, _ids(toxic), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    Of rows that repeat a document one stays; those without words are no copies of each other and all stay.
    """
    groups = settled(near_duplicate_groups(_identified(docs)))
    left = _matching(docs, _ids(groups.filter(~F.col("kept"))), "left_anti")
    repeated = _ids(groups.filter("kept and n_shingles > 0").groupBy("doc_id").count().filter("count > 1"))
    once = _matching(left, repeated, "left_semi").groupBy(_identity().alias("found_id")).agg(F.first(F.struct(*docs.columns)).alias("row")).select("row.*")
    return _matching(left, repeated, "left_anti").union(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a notable part of benchmark text."""
    contaminated = contaminated_documents(_identified(docs), read_table(spark, folder, "benchmark")).filter("contaminated")
    return _matching(docs, _ids(contaminated), "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their ``turn``, stored in that order, in which the sources keep their target weights.

    A column of that name which the documents have already is replaced.
    """
    docs = docs.drop(TURN)
    turns = settled(mixed_documents(_identified(docs)).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.min("turn").alias("mixed_turn")))
    mixed = docs.join(small(turns), _identity() == turns["mixed_id"])
    return mixed.orderBy(turns["mixed_turn"], turns["mixed_id"]).select(*(docs[c] for c in docs.columns), turns["mixed_turn"].alias(TURN))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and slot, in that order; shards are equal in bytes, and each keeps the order of the mix.

    Documents without a ``turn`` are mixed first.  Only keys go through dealing.  Documents find their place
    again by a hash of id and text; of rows that repeat both, the first takes the first place and so on, as any
    of them fits any.  The columns of PLACE are added; the documents' own of these names are replaced.
    """
    if TURN not in docs.columns:
        docs = mix_to_weights(spark, docs, folder)
    row = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    copy = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    keys = document_keys(docs.withColumn("_row", row), TURN, "_row").withColumn("_copy", copy)
    places = deal_to_shards(keys, SHARDS, F.col("size"), F.col("text_hash"), F.col(TURN)).select("_row", "_copy", *PLACE)
    placed = docs.drop(*PLACE).withColumn("_row", row).withColumn("_copy", copy).join(places, ["_row", "_copy"]).drop("_row", "_copy")
    return placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is stored and read again."""
    out = f"{shared_folder(spark)}/corpus-{os.urandom(8).hex()}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}-{name}")
        docs = spark.read.parquet(f"{out}/{number}-{name}")
    return docs
