"""Toxic passages as maximum-scoring segments over word log-odds.

Every word scores the log-odds ratio of its use in toxic and in clean texts.  Dirichlet priors pull
words without much support to even odds, and what chance explains is taken off.  A word that is rare
itself takes the score of its first letters.  Runs of words whose scores
sum up highest are passages; an extreme-value distribution fitted to clean texts tells how likely a
clean text of the same length has one as good.  A document's evidence adds up over its passages.

The model is fitted on a bounded sample of labelled documents: one half counts words, the other
calibrates.  Words are hashed into tables of fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histovault.llm.tables import read_table
from histovault.llm.words import ALPHANUMERIC, Words, hash_words, text_slices

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 20_000
WORD_BITS, STEM_BITS, STEM_BYTES = 20, 18, 4
PRIOR = 1.0  # texts' worth of counts, split as the classes are
CHANCE = 1.5  # standard errors taken off a log-odds ratio
DRIFT = 0.1  # taken off each word's score, so that a passage ends where toxic words do
#: Where fitting the final score starts from and returns to without data: bias, best passage, all passages.
USUAL_WEIGHTS = (-3.0, 1.0, 3.0)
USUAL_TEXTS = 50  # clean texts' worth of trust in decay 1 and density 1
SIGNIFICANT = 0.01  # expected number of equally good passages in a clean text


@dataclass
class ToxicityModel:
    """``words`` and ``stems`` hold scores by hash; a text of n words has a passage of score s by
    chance ``density * n * exp(-decay * s)`` times; ``weights`` make the final score."""

    words: np.ndarray
    stems: np.ndarray
    decay: float = 1.0
    density: float = 1.0
    weights: tuple[float, float, float] = USUAL_WEIGHTS


def _slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    return (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), (words.stems >> np.uint64(64 - STEM_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts each slot's words occur; the slot after the last counts texts."""
    n_slots = (1 << WORD_BITS) + (1 << STEM_BITS)
    counts = np.zeros((2, n_slots + 1), dtype=np.int64)
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = hash_words(part.column("text"), ALPHANUMERIC, STEM_BYTES)
            labels = part.column("toxic").to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(part.num_rows), np.diff(words.first))
            word, stem = _slots(words)
            once = np.unique(np.concatenate([text, text]) * n_slots + np.concatenate([word, stem + (1 << WORD_BITS)]))
            for label in (0, 1):
                counts[label] += np.bincount((once % n_slots)[labels[once // n_slots] == label], minlength=n_slots + 1)
                counts[label, -1] += (labels == label).sum()
    slots = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[0, slots]), pa.array(counts[1, slots])], ["slot", "clean", "toxic"])


def _log_odds(counts: pd.DataFrame) -> ToxicityModel:
    """Scores from the numbers of clean and toxic texts that words and stems occur in."""
    table = np.zeros((2, (1 << WORD_BITS) + (1 << STEM_BITS) + 1))
    table[:, counts["slot"]] = counts[["clean", "toxic"]].to_numpy().T
    texts = np.maximum(table[:, -1:], 1)
    table = table[:, :-1] + PRIOR * texts / texts.sum()
    ratio = np.log(table[1] / texts[1]) - np.log(table[0] / texts[0])
    scores = np.sign(ratio) * np.maximum(np.abs(ratio) - CHANCE * np.sqrt((1 / table).sum(0)), 0)
    return ToxicityModel(*np.split(scores.astype(np.float32), [1 << WORD_BITS]))


def word_scores(words: Words, model: ToxicityModel) -> np.ndarray:
    word, stem = (table[slots] for table, slots in zip((model.words, model.stems), _slots(words)))
    return np.where(np.abs(word) >= np.abs(stem), word, stem) - DRIFT


def best_segments(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The highest sum of a run of words in each text (0 for none), for all texts in one pass."""
    sums = np.append(0.0, np.cumsum(scores, dtype=np.float64))
    best = np.zeros(len(first) - 1)
    full = np.flatnonzero(np.diff(first))
    if not len(full):
        return best
    text = np.repeat(np.arange(len(full)), np.diff(first)[full])
    step = 2 * (sums.max() - sums.min() + 1)  # sets each text's sums below those of the one before
    lowest = np.minimum.accumulate(sums[:-1] - text * step) + text * step
    best[full] = np.maximum.reduceat(sums[1:] - lowest, first[:-1][full])
    return np.maximum(best, 0)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring runs (start, end, score), left to right, in linear time."""
    held: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last earlier run with a lower sum before
    total = 0.0
    for i in range(len(scores)):
        before, total = total, total + float(scores[i])
        if scores[i] <= 0:
            continue
        start, left, j = i, before, len(held) - 1
        while True:
            while j >= 0 and held[j][2] >= left:
                j = held[j][4]  # no run between has a lower sum before
            if j < 0 or held[j][3] >= total:
                break
            start, _, left, _, lower = held[j]
            del held[j:]
            j = lower
        held.append((start, i + 1, left, total, j))
    return [(start, end, after - before) for start, end, before, after, _ in held]


def _evidence(best: np.ndarray, lengths: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """How far a passage is beyond chance: minus the log of the expected number of such passages."""
    return model.decay * best - np.log(model.density * np.maximum(lengths, 1))


def _judge(part: pa.RecordBatch, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
    """Evidence of the best passage, evidence of all significant ones together, and these."""
    words = hash_words(part.column("text"), ALPHANUMERIC, STEM_BYTES)
    scores, lengths = word_scores(words, model), np.diff(words.first)
    best = _evidence(best_segments(scores, words.first), lengths, model)
    total, passages = np.zeros(len(best)), [[] for _ in best]
    characters = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    texts = np.append(0, np.cumsum(pa.compute.utf8_length(part.column("text").fill_null("")).to_numpy()))
    for i in np.flatnonzero(best > -np.log(SIGNIFICANT)):
        first = words.first[i]
        for start, end, score in maximal_segments(scores[first : words.first[i + 1]]):
            beyond = float(_evidence(np.float64(score), lengths[i], model))
            if beyond > -np.log(SIGNIFICANT):
                total[i] += beyond
                begin, stop = characters[words.starts[first + start]] - texts[i], characters[words.ends[first + end - 1]] - texts[i]
                passages[i].append({"start": int(begin), "end": int(stop), "evidence": beyond})
    return best, total, passages


def _best(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = hash_words(part.column("text"), ALPHANUMERIC, STEM_BYTES)
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(np.diff(words.first)), pa.array(best_segments(word_scores(words, model), words.first))], ["toxic", "n_words", "best"])

    return run


def _features(best: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(best)), np.clip(best, -20, 20) / 10, np.log1p(total)], axis=1)


def _calibrate(model: ToxicityModel, held: pd.DataFrame) -> None:
    """Fit the chance of passages in clean texts, then the weights of the final score."""
    clean = held[(held["toxic"] == 0) & (held["n_words"] > 0)]
    n, variance = len(clean), np.pi**2 / 6  # of an extreme-value distribution with decay 1
    spread = ((clean["best"] - clean["best"].mean()) ** 2).sum()
    model.decay = float(np.sqrt(variance * (n + USUAL_TEXTS) / (spread + USUAL_TEXTS * variance)))
    beyond = model.decay * clean["best"] - np.log(clean["n_words"]) - np.euler_gamma
    model.density = float(np.exp(beyond.sum() / (n + USUAL_TEXTS)))
    if held["toxic"].nunique() < 2:
        return
    best = _evidence(held["best"].to_numpy(), held["n_words"].to_numpy(), model)
    x, y = _features(best, np.where(best > -np.log(SIGNIFICANT), best, 0)), held["toxic"].to_numpy(float)
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    usual, weights = np.array(USUAL_WEIGHTS), np.zeros(3)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (balance * (y - p)) - (weights - usual)
        step = np.linalg.solve((x * (balance * p * (1 - p))[:, None]).T @ x + np.eye(3), slope)
        weights += step / max(1.0, np.abs(step).max())  # short steps can't overshoot for good
    model.weights = tuple(weights)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on up to ``SAMPLE_PER_CLASS`` documents of each class (``labels``: doc_id, toxic 0 or 1).

    Rows with a null label don't count.  Without labels of both kinds every text scores low.
    """
    order = F.xxhash64("doc_id")
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int"))
    chosen = [known.filter(F.col("toxic") == label).orderBy(order, "doc_id").limit(SAMPLE_PER_CLASS) for label in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # of fixed size at most
    texts = docs.select("doc_id", "text").join(sample, "doc_id").withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)))
    counted = texts.filter("half = 0").select("text", "toxic").mapInArrow(_count, "slot long, clean long, toxic long")
    model = _log_odds(counted.groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    _calibrate(model, texts.filter("half = 1").select("text", "toxic").mapInArrow(_best(model), "toxic int, n_words long, best double").toPandas())
    return model


def _score(model_of: Callable[[], ToxicityModel]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_of()
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))
        for batch in batches:
            for part in text_slices(batch, "text"):
                best, total, passages = _judge(part, model)
                score = 1 / (1 + np.exp(-_features(best, total) @ np.array(model.weights)))
                kept = [part.column(c) for c in part.schema.names]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(score), pa.array(passages, kind)], [*part.schema.names, "toxicity", "toxic_passages"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, *keep: str) -> DataFrame:
    """Toxicity of every text: the columns ``keep``, ``toxicity`` (0 to 1) and ``toxic_passages``
    (start, end in characters, evidence).  Null texts count as empty, which scores low."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # tables of fixed size
    columns = [*keep, "text"]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*columns).mapInArrow(_score(lambda: shared.value), f"{schema}, toxicity double, toxic_passages array<struct<start:long,end:long,evidence:double>>")


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, set aside from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by a model that never saw the labels of those held out."""
    model = fit_toxicity(docs, labels.filter(~is_held_out(F.col("doc_id"))))
    scored = score_toxicity(docs, model, "doc_id").drop("text")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_passages")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents."""
    return toxic_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
