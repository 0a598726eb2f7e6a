"""Importance resampling against a plain computation, on texts made up for the tests."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from histovault.llm.resampling import Features, Resampling, gain_planes, resample, summed_gains

DOCS = "doc_id long, text string, weight string, rank string"


def plain_features(text, longest):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_resample(texts, target, plan):
    def buckets(text):
        return Counter(zlib.crc32(f.encode()) % plan.buckets for f in plain_features(text, plan.longest_run)[1])

    s, t = (sum((buckets(x) for x in group), Counter()) for group in (texts, target))
    all_s, all_t = sum(s.values()) + plan.buckets, sum(t.values()) + plan.buckets
    rows, fit = {}, []
    for i, text in enumerate(texts):
        weight = sum(n * math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b, n in buckets(text).items())
        h = int(sha256(f"{plan.seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        n_words, features = plain_features(text, plan.longest_run)
        rows[i] = [i, len(features), weight, score, None]
        if n_words >= plan.min_words:
            fit.append(i)
    fit.sort(key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(fit[: plan.percent * len(fit) // 100], 1):
        rows[i][4] = rank
    return [tuple(r) for r in rows.values()]


@pytest.mark.parametrize("plan", [Resampling(), Resampling(longest_run=3, buckets=77, min_words=2, percent=35, seed=5)])
def test_resampling_matches_a_plain_computation(spark, plan):
    rng = np.random.default_rng(4)
    texts = [None, "", " .,", "Word", "WORD word Ünï ünï", "word " * 200_000 + "rare", "ΣΑΣ İx x\x00y 5½"]
    texts += [" ".join(f"W{x}" for x in rng.zipf(1.3, rng.integers(1, 90)) % 5000) for _ in range(400)]
    texts += texts[8:20]
    target = [None, "w1 w2 w3 target words", " ".join(f"w{x}" for x in rng.integers(0, 40, 300))]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS).repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = resample(docs, goal, plan).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == plain_resample(texts, target, plan)


def test_empty_tables_and_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b c", "x", "y"), (None, "a b c", "x", "y"), (1, None, "x", "y")], DOCS)
    assert resample(docs.limit(0), docs).count() == 0
    found = resample(docs, docs.limit(0), Resampling(min_words=1, percent=100)).collect()
    assert sorted((r["doc_id"] or 0, r["rank"] or 0) for r in found) == [(0, 1), (0, 2), (1, 0)]


def test_planes_sum_exactly():
    rng = np.random.default_rng(5)
    for size in (1, 64, 100):
        gains = rng.integers(-(10**12), 10**12, size) >> int(rng.integers(0, 40))
        documents, buckets = np.sort(rng.integers(0, 3000, 50_000)), rng.integers(0, size, 50_000)
        found = summed_gains(Features(buckets, documents, np.zeros(3000)), gain_planes(gains), size)
        assert (found == [gains[buckets[documents == d]].sum() for d in range(3000)]).all()
