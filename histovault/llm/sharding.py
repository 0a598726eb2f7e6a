"""Even shards of indivisible groups by Karmarkar-Karp differencing.

Groups of rows that belong together (here: equal texts) are dealt to shards so that the shards'
sizes come out nearly equal.  Differencing starts with one partial partition per group and
repeatedly combines the two whose loads spread most, the fullest shard of one with the emptiest of
the other.  It runs in two levels: Spark tasks difference one bucket of groups each, which leaves
one partial partition (a load per shard) per bucket; those are then differenced against each other
and against the heaviest groups, which no bucket could even out.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histovault.llm.tables import read_table, settled

#: Groups in a bucket, and how many buckets there may be: each sends one load per shard to the driver.
BUCKET_GROUPS = 10_000
MIN_BUCKETS, MAX_BUCKETS = 64, 8_192
#: Groups above one part in so many of the total size are differenced one by one at the end.
HEAVY_PARTS = 20_000
#: A group above a shard's fair share is cut into pieces of one part in so many of the share.
SHARE_PIECES = 8

SHARDS = 40

Load = tuple[int, int]  # size, node of the tree of merged sets


def difference(partitions: Iterable[list[int]], shards: int) -> Iterator[tuple[int, int, int]]:
    """Combine partial partitions into one; yields (partition, place, shard) for each given load.

    A partial partition lists at most ``shards`` loads; missing ones are zero.
    """
    merged: list[tuple[int, int]] = []  # children of each merged node
    leaves: list[tuple[int, int]] = []

    def leaf(which: int, place: int) -> int:
        leaves.append((which, place))
        return -len(leaves)  # leaves are negative, merged nodes are positive, 0 is an empty set

    def joined(a: Load, b: Load) -> Load:
        if not a[1] or not b[1]:
            return a[0] + b[0], a[1] or b[1]
        merged.append((a[1], b[1]))
        return a[0] + b[0], len(merged)

    def spread(loads: list[Load]) -> int:
        return loads[0][0] - (loads[-1][0] if len(loads) == shards else 0)

    order = count()
    heap = []
    for which, sizes in enumerate(partitions):
        if loads := sorted(((size, leaf(which, place)) for place, size in enumerate(sizes)), reverse=True):
            heap.append((-spread(loads), next(order), loads))
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        both = max(0, len(a) + len(b) - shards)  # so many sets of each meet one of the other
        loads = a[: len(a) - both] + b[: len(b) - both] + [joined(x, y) for x, y in zip(a[len(a) - both :], reversed(b[len(b) - both :]))]
        loads.sort(reverse=True)
        heapq.heappush(heap, (-spread(loads), next(order), loads))
    for shard, (_, node) in enumerate(heap[0][2] if heap else []):
        open_nodes = [node]
        while open_nodes:
            node = open_nodes.pop()
            if node > 0:
                open_nodes += merged[node - 1]
            elif node < 0:
                yield *leaves[-node - 1], shard


def _difference_bucket(shards: int, heavy: int):
    """Parts of a bucket: 0 to ``shards`` - 1 for groups up to ``heavy``, one more for each above."""

    def run(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values(["size", "group", "piece"], ascending=False, ignore_index=True)
        first = int((groups["size"] > heavy).sum())
        part = np.arange(shards, shards + len(groups), dtype="int32")
        for which, _, shard in difference(([size] for size in groups["size"].tolist()[first:]), shards):
            part[first + which] = shard
        return groups.assign(part=part)[["bucket", "group", "piece", "part", "size"]]

    return run


def deal_to_shards(rows: DataFrame, shards: int, size: Column, group: Column, order: Column) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row so that the shards' total sizes are nearly equal.

    Rows with equal ``group`` (a long; null is a group as well) share a shard, unless the group
    alone exceeds a shard's fair share: no even split can hold such a group, so it is cut into
    pieces.  Many groups above half a share can leave the shards uneven.  ``size`` is a
    positive long.  ``slot`` counts from 0 without gaps within a shard, in the order of ``order``;
    ties may fall either way.  All rows are kept, repeated ones too.  No rows give no rows.

    ``rows`` is stored once, so it should hold keys and sizes rather than texts.
    """
    spark = rows.sparkSession
    columns = rows.columns
    keyed = settled(rows.select(F.struct(*(rows[c] for c in columns)).alias("row"), size.alias("size"), F.coalesce(group, F.lit(0)).alias("group"), order.alias("order"), F.monotonically_increasing_id().alias("at")))

    per_group = keyed.groupBy("group").agg(F.sum("size").alias("size"))
    totals = per_group.agg(F.sum("size"), F.count("*")).first()
    total, n_groups = totals[0] or 0, totals[1]
    share = total / shards
    buckets = min(MAX_BUCKETS, max(MIN_BUCKETS, n_groups // BUCKET_GROUPS))
    # Each of these exceeds a share, so there are fewer than shards.
    large = {r["group"]: round(r["size"] / share * SHARE_PIECES) for r in per_group.filter(F.col("size") > share).collect()}
    pieces = F.create_map(*(F.lit(x) for kv in large.items() for x in kv)) if large else F.create_map().cast("map<bigint,int>")
    keyed = keyed.withColumn("piece", F.pmod("at", F.coalesce(F.try_element_at(pieces, F.col("group")), F.lit(1))).cast("int"))
    keyed = keyed.withColumn("bucket", F.pmod(F.xxhash64("group", "piece"), F.lit(buckets)).cast("int"))

    groups = keyed.groupBy("bucket", "group", "piece").agg(F.sum("size").alias("size"))
    dealt = settled(groups.groupBy("bucket").applyInPandas(_difference_bucket(shards, total // HEAVY_PARTS), "bucket int, group long, piece int, part int, size long"))
    parts = dealt.groupBy("bucket", "part").agg(F.sum("size").alias("size")).collect()  # at most MAX_BUCKETS * shards + HEAVY_PARTS
    places = _combine_buckets(spark, parts, shards)

    keyed = keyed.join(dealt.select("bucket", "group", "piece", "part"), ["bucket", "group", "piece"]).join(F.broadcast(places), ["bucket", "part"])
    # Slots are counted in ranges of the order, so that no task needs all rows of a shard.
    ranged = settled(keyed.select("row", "shard", "order", "at").repartitionByRange("order", "at").withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("shard", "range").agg(F.count("*").alias("rows")).withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    within = Window.partitionBy("shard", "range").orderBy("order", "at")
    numbered = ranged.join(ranges, ["shard", "range"]).withColumn("slot", F.col("before") + F.row_number().over(within) - 1)
    return numbered.select(*(F.col("row")[c].alias(c) for c in columns), "shard", "slot")


def _combine_buckets(spark: SparkSession, parts: list, shards: int) -> DataFrame:
    """Shard of each part."""
    partitions: dict[tuple[int, int], list] = {}
    for p in sorted(parts, key=lambda p: (p["bucket"], p["part"])):
        partitions.setdefault((p["bucket"], max(p["part"], shards - 1)), []).append(p)
    listed = list(partitions.values())
    places = [(listed[which][place]["bucket"], listed[which][place]["part"], shard) for which, place, shard in difference(([p["size"] for p in b] for b in listed), shards)]
    return spark.createDataFrame(places, "bucket int, part int, shard int")


def document_keys(docs: DataFrame, *others: str) -> DataFrame:
    """What sharding needs of the documents: (doc_id, size, text_crc32, text_hash), and ``others``.

    A document's size is its text's UTF-8 length plus 16 bytes for its record; a null text counts as
    empty.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"), *others)


def sharded_keys(keys: DataFrame, shards: int, order: Column) -> DataFrame:
    """Shard of every document, given its keys; slots follow ``order``.

    ``law`` names what the shards keep equal, ``grown_shard`` is null under this law.
    """
    dealt = deal_to_shards(keys, shards, F.col("size"), F.col("text_hash"), order)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard of every document, nearly equal in bytes; equal texts stay together up to a shard's fair share."""
    return sharded_keys(document_keys(docs), shards, F.col("doc_id"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return sharded_documents(read_table(spark, folder, "documents"))
