"""Exact top-k inner-product search over an impact-ordered index, score at a time.

Vectors hold integers.  An index block keeps a posting (component, candidate, value) for every value but
zero, in segments of descending quantised impact.  A search adds one segment after another to the scores
of a whole set of queries.  What the segments still to come can add is bounded by the norm of their
postings, which the index stores.  A candidate stays only while this bound lets it reach the k-th best
score, and a query with few candidates left reads no further.  Those few are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histovault.llm.tables import read_table

INDEX_ROWS, QUERY_ROWS = 4_096, 2_048
#: Values of up to so many bits more share a segment.
IMPACT_BITS = 2
#: Tasks that a search is spread over, at most.
SEARCH_TASKS = 10_000


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, every component a finite number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def packed(vectors: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
    """Vectors (id, vector) in blocks of about ``rows``: (name, name_ids, name_vectors)."""
    blocks = max(1, ceil(vectors.count() / rows))
    return vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(name)).agg(F.collect_list(F.struct("id", "vector")).alias("rows")).select(
        name, F.col("rows")["id"].alias(f"{name}_ids"), F.col("rows")["vector"].alias(f"{name}_vectors")), blocks


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A list array as rows of ``width``; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


@dataclass
class Postings:
    """All postings of a block by descending impact; ``ends`` says where each segment ends.

    ``rests`` holds, for each segment, the norm of what later ones hold of every candidate.
    """

    ends: np.ndarray
    components: np.ndarray
    candidates: np.ndarray
    values: np.ndarray
    rests: np.ndarray


def post(vectors: np.ndarray) -> Postings:
    """Index the rows of ``vectors``."""
    candidates, components = np.nonzero(vectors)
    values = vectors[candidates, components]
    impact = -(-np.frexp(np.abs(values.astype(float)))[1] // IMPACT_BITS)
    order = np.argsort(-impact, kind="stable")
    ends = np.append(np.flatnonzero(np.diff(impact[order])) + 1, len(order))
    components, candidates, values = components[order], candidates[order], values[order]
    squares = [np.bincount(c, v.astype(float) ** 2, len(vectors)) for c, v in zip(np.split(candidates, ends[:-1]), np.split(values, ends[:-1]))]
    rests = np.sqrt(np.cumsum([np.zeros(len(vectors)), *squares[:0:-1]], axis=0)[::-1])
    return Postings(ends, components.astype(np.int32), candidates.astype(np.int32), values, rests)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, index: Postings, k: int) -> tuple[list[tuple[int, int, int]], int]:
    """The k best candidates of each query as (query id, candidate's id, score), and how many segments were read."""
    found: list[tuple[int, int, int]] = []
    asked, columns = np.arange(len(queries)), np.arange(len(ids))
    norms, lengths = (np.sqrt((x.astype(float) ** 2).sum(1)) for x in (queries, vectors))
    scores = np.where(query_ids[:, None] == ids[None, :], -np.inf, 0.0)
    start = 0
    for segment, end in enumerate(index.ends.tolist()):
        added = np.zeros(vectors.shape)
        added[index.candidates[start:end], index.components[start:end]] = index.values[start:end]
        scores += queries[asked].astype(float) @ added[columns].T
        start = end
        slack = norms[asked, None] * (index.rests[segment][columns] * (1 + 1e-9) + lengths[columns] * 1e-12)  # the second part covers rounding
        kth = np.partition(scores - slack, len(columns) - k, axis=1)[:, len(columns) - k] if len(columns) > k else np.full(len(asked), -np.inf)
        possible = (scores + slack >= kth[:, None]) & np.isfinite(scores)
        proven = (possible.sum(1) <= 2 * k) | (end == index.ends[-1])
        for row in np.flatnonzero(proven).tolist():
            query, at = asked[row], columns[possible[row]]
            exact = vectors[at] @ queries[query]
            best = np.lexsort((ids[at], -exact))[:k]
            found += zip([int(query_ids[query])] * len(best), ids[at[best]].tolist(), exact[best].tolist())
        if proven.all():
            return found, segment + 1
        kept = possible[~proven].any(0)
        asked, columns, scores = asked[~proven], columns[kept], scores[~proven][:, kept]
    return found, len(index.ends)


INDEX = "part int, part_ids array<long>, part_vectors array<array<long>>, ends array<long>, components array<int>, candidates array<int>, values array<long>, rests array<double>"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1)
            vectors = block.column("part_vectors")[0].values
            made = post(_matrix(vectors, int(np.diff(vectors.offsets.to_numpy()).max())))
            columns = [pa.array([x.ravel()]) for x in (made.ends, made.components, made.candidates, made.values, made.rests)]
            yield pa.RecordBatch.from_arrays([*block.columns, *columns], [*block.schema.names, "ends", "components", "candidates", "values", "rests"])


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                query_ids, queries, ids, vectors = (batch.column(c)[i].values for c in ("query_ids", "query_vectors", "part_ids", "part_vectors"))
                width = int(max(np.diff(v.offsets.to_numpy()).max() for v in (queries, vectors)))
                ends, components, candidates, values, rests = (batch.column(c)[i].values.to_numpy() for c in ("ends", "components", "candidates", "values", "rests"))
                index = Postings(ends, components, candidates, values, rests.reshape(len(ends), -1))
                found, _ = search_block(query_ids.to_numpy(), _matrix(queries, width), ids.to_numpy(), _matrix(vectors, width), index, k)
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` highest inner products: (query_id, rank, vec_id, score).

    Both tables have a long ``id`` and an integer array ``vector`` without nulls.  Candidates with
    the query's own id don't count; ties go to the smaller id.  Vectors of unequal length are
    compared over the shorter one's components.  All candidates are searched; a query without
    any has no rows.  Rows without an id take no part.  Of queries that share an id only the one with
    the smallest vector is asked; a candidate that is there several times counts as often.
    """
    candidates = candidates.filter("id IS NOT NULL")
    queries = queries.filter("id IS NOT NULL").groupBy("id").agg(F.min("vector").alias("vector"))
    parts, n_parts = packed(candidates, INDEX_ROWS, "part")
    asked, n_asked = packed(queries, QUERY_ROWS, "query")
    index = parts.mapInArrow(_index, INDEX)
    # Every set of queries meets every index block, each pair in a place of its own.
    tasks = min(n_parts * n_asked, SEARCH_TASKS)
    sides = [
        side.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).repartition(tasks, "part", "query")
        for side, other, n in ((index, "query", n_asked), (asked, "part", n_parts))
    ]
    found = sides[0].join(sides[1], ["part", "query"]).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 5, scale: int = 256, every: int = 50) -> DataFrame:
    """The ``k`` best matches of every ``every``-th embedding among all others.

    Components become ``floor(scale * x)``; vectors with null or non-finite components take no part.
    """
    table = read_table(spark, folder, "embeddings").filter(usable(F.col("embedding")))
    vectors = table.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    return top_k(vectors, vectors.filter(F.col("id") % every == 0), k)
