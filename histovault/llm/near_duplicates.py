"""Near-duplicate documents from bottom-k sketches of one hash function.

A document's set holds the hashes of its word shingles; its sketch retains the smallest ones.
Texts with equal sets form one node.  Nodes meet in the inverted lists of their retained values; the
sketch of their union estimates their similarity, and what passes is confirmed on the full sets.

Values that many nodes retain (a common passage, a large group of near copies) make no pairs:

* A node whose retained values are mostly rare is found through those alone, since two similar nodes
  differ in few values.
* The other nodes meet in blocks, list by list.  One matrix product counts the shingles that any two
  nodes of two blocks share, and only a spanning forest of the links leaves the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histovault.llm.components import connected_components
from histovault.llm.tables import read_table, settled, small
from histovault.llm.words import SPACED, hash_words, mixed, text_slices

RETAINED = 48
#: Nodes that may retain a value before its list counts as common.
LIST_NODES = 50
#: Rare values under which a node is listed; common ones under which it is where rare ones are few.
RARE_KEYS, COMMON_KEYS = 16, 8
#: Shingles and nodes in a block, about; two blocks are compared by a table of nodes times nodes.
BLOCK_SHINGLES, BLOCK_NODES = 300_000, 2_000
#: A sketch this far below the threshold (in similarity) rules a pair out: five standard deviations.
SKETCH_MARGIN = 0.28


@dataclass(frozen=True)
class Similarity:
    """Linked are documents that share ``percent`` per cent of their ``words``-word shingles."""

    words: int = 5
    percent: int = 80


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words = hash_words(texts, SPACED)
    hashes = np.append(words.hashes, np.zeros(length, np.uint64))
    rolled = np.zeros(len(words.hashes), dtype=np.uint64)
    for i in range(length):
        rolled = mixed(rolled + hashes[i : i + len(rolled)]) * np.uint64(0x9E3779B97F4A7C15)
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - first >= length:
            shingles = np.sort(rolled[first : end - length + 1])
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
        elif end > first:
            short = np.full(1, end - first, dtype=np.uint64)
            for word in words.hashes[first:end]:
                short = mixed(short + word)
            yield short
        else:
            yield np.zeros(0, np.uint64)


def _node(shingles: np.ndarray) -> int:
    return int(mixed(np.array([np.sum(mixed(shingles + np.uint64(1))) + np.uint64(len(shingles))]))[0].astype(np.int64))


def _signed(hashes: np.ndarray) -> np.ndarray:
    """Hashes as signed numbers in the same order."""
    return (hashes ^ np.uint64(1 << 63)).astype(np.int64)


def _sketch(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = [(_node(s) if len(s) else None, len(s), _signed(s[:RETAINED])) for s in shingle_sets(part.column("text"), length)]
                nodes, sizes, retained = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(retained, pa.list_(pa.int64()))], ["doc_id", "node", "n_shingles", "retained"])

    return run


def _full_sets(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = [s for s in shingle_sets(part.column("text"), length) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array([_node(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    return run


def _pairs_in_lists(keys: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of nodes in a common list whose sizes allow the similarity."""
    lists = keys.groupBy("value").agg(F.collect_list(F.struct("node", "n_shingles")).alias("members")).filter(F.size("members") > 1)

    def fits(a: Column, b: Column) -> Column:
        return (a["node"] < b["node"]) & (100 * F.least(a["n_shingles"], b["n_shingles"]) >= percent * F.greatest(a["n_shingles"], b["n_shingles"]))

    pairs = F.flatten(F.transform("members", lambda a: F.transform(F.filter("members", lambda b: fits(a, b)), lambda b: F.struct(a["node"].alias("a"), b["node"].alias("b")))))
    return lists.select(F.inline(pairs)).distinct()


def _sketches_allow(percent: int) -> Column:
    """Whether the union's sketch leaves the similarity possible."""
    union = F.slice(F.array_sort(F.array_union("a_retained", "b_retained")), 1, RETAINED)
    shared = F.size(F.array_intersect(union, F.array_intersect("a_retained", "b_retained")))
    return shared >= (percent / 100 - SKETCH_MARGIN) * F.size(union)


def _confirm(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("a_shingles"), batch.column("b_shingles")):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                at = np.searchsorted(a, b)
                shared = int((a[np.minimum(at, len(a) - 1)] == b).sum())
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    values = [np.concatenate(x) for x in (left, right)]
    both = np.intersect1d(*values)
    cells = []
    for sets, value in zip((left, right), values):
        row, column = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.searchsorted(both, value)
        known = column < len(both)
        known[known] = both[column[known]] == value[known]
        order = np.argsort(column[known], kind="stable")
        cells.append((row[known][order], column[known][order], len(sets)))
    for at in range(0, len(both), 4096):
        matrices = []
        for row, column, n in cells:
            a, b = np.searchsorted(column, (at, at + 4096))
            matrix = np.zeros((n, 4096), dtype=np.float32)
            matrix[row[a:b], column[a:b] - at] = 1
            matrices.append(matrix)
        shared += matrices[0] @ matrices[1].T
    return shared


def spanning_edges(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges from one node of each connected component to its others; ``linked`` is symmetric."""
    edges, left = [], np.ones(len(linked), dtype=bool)
    for root in range(len(linked)):
        if left[root]:
            left[root] = False
            reached = [root]
            while len(reached):
                reached = np.flatnonzero(linked[reached].any(0) & left)
                left[reached] = False
                edges += [(root, int(x)) for x in reached]
    return edges


def _link_blocks(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        """Members of two blocks (or of one) with their full sets."""
        sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"]]
        sizes = np.array([len(s) for s in sets])
        first, second = (np.flatnonzero(cell["block"] == cell[b]) for b in ("left", "right"))
        shared = shared_shingles([sets[i] for i in first], [sets[i] for i in second])
        close = 100 * shared >= percent * (sizes[first][:, None] + sizes[second][None, :] - shared)
        linked = np.zeros((len(sets), len(sets)), dtype=bool)
        linked[np.ix_(first, second)] = close
        linked |= linked.T
        nodes = cell["node"].to_numpy()
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in spanning_edges(linked)], columns=["a", "b"], dtype="int64")

    return run


def _blockwise_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between ``members`` (value, node, n_shingles) of each list, as spanning forests."""
    blocks = members.groupBy("value").agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_NODES)).cast("int").alias("blocks"), F.count("*").alias("n")).filter(F.col("n") > 1)
    placed = members.join(blocks, "value").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = placed.select("value", "node", "block", other.alias("other"))
    cells = placed.select("value", "node", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    return cells.join(sets, "node").groupBy("value", "left", "right").applyInPandas(_link_blocks(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Group of near copies of every document: (doc_id, n_shingles, component_id, kept).

    Linked are documents whose shingle sets are similar enough; a group holds all that links reach,
    and ``component_id`` is its smallest ``doc_id``.  Words are separated by ASCII white space, A-Z
    count as a-z.  Null, empty and blank texts have no shingles and stand alone.  One row per row of
    ``docs`` (``doc_id``, ``text``); of repeated rows each has ``kept`` like the first.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    percent = similarity.percent
    rows = settled(docs.mapInArrow(_sketch(similarity.words), "doc_id long, node long, n_shingles long, retained array<long>"))
    nodes = settled(rows.filter(F.col("node").isNotNull()).groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("retained").alias("retained")))

    listed = nodes.select("node", "n_shingles", F.posexplode("retained").alias("rank", "value"))
    common = settled(listed.groupBy("value").count().filter(F.col("count") > LIST_NODES).select("value", F.lit(True).alias("common")))
    marked = listed.join(small(common), "value", "left")
    keyed = marked.groupBy("node", "n_shingles").agg(F.array_sort(F.collect_list(F.when(F.col("common").isNull(), F.struct("rank", "value")))).alias("rare"), F.count("*").alias("n"))
    keyed = settled(keyed.select("node", "n_shingles", F.slice("rare", 1, RARE_KEYS)["value"].alias("rare"), (2 * F.size("rare") < F.col("n")).alias("in_common")))

    pairs = _pairs_in_lists(keyed.select("node", "n_shingles", F.explode("rare").alias("value")), percent)
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("retained").alias(f"{side}_retained")), side)
    pairs = settled(pairs.filter(_sketches_allow(percent)).select("a", "b"))
    crowded = nodes.join(keyed.filter("in_common").select("node"), "node", "left_semi")
    members = crowded.select("node", "n_shingles", F.explode(F.slice("retained", 1, COMMON_KEYS)).alias("value"))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(members.select("node")).distinct()
    wanted = settled(nodes.join(wanted, "node", "left_semi").select(F.col("doc_id").alias("wanted")).distinct())
    texts = docs.join(small(wanted), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    sets = settled(texts.select("text").mapInArrow(_full_sets(similarity.words), "node long, shingles binary").dropDuplicates(["node"]))

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_shingles")), side)
    links = pairs.mapInArrow(_confirm(percent), "a long, b long").union(_blockwise_links(members, sets, percent))
    groups = connected_components(links)

    named = rows.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = named.filter(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("component_id"))
    out = named.join(smallest, "group", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share 85 % of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), Similarity(words=3, percent=85))
