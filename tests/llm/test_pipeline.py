"""Stages of the corpus pipeline: which documents stay, and where they go.  Texts are made up."""

from collections import Counter

import numpy as np

from corpus_pipeline import drop_contaminated, drop_near_duplicates, mix_to_weights, shard

DOCS = "doc_id long, text string, source string, slot string"


def test_shards_hold_whole_documents_in_mixed_order(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(i, f"text {i} " * int(n), ["web", "books", None][i % 3], "x") for i, n in enumerate(rng.integers(1, 60, 900))]
    rows += [rows[5], rows[5], (None, "no id", "web", "x"), (None, "no id either", "web", "x"), (7000, None, "web", "x"), (7001, "", "web", "x")]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    shard(spark, docs, "").write.parquet(str(tmp_path / "out"))
    found = spark.read.parquet(str(tmp_path / "out")).collect()
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in found) == Counter(r[:3] for r in rows)
    shards = {}
    for r in found:
        shards.setdefault(r["shard"], []).append(r)
    sizes = [sum(len((r["text"] or "").encode()) + 16 for r in s) for s in shards.values()]
    assert len(shards) == 40 and max(sizes) < 1.2 * min(sizes)
    for s in shards.values():
        assert sorted(r["slot"] for r in s) == list(range(len(s)))
    assert shard(spark, docs.limit(0), "").count() == 0


def test_documents_without_an_id_are_judged_one_by_one(spark, tmp_path):
    item = "the benchmark asks how many apples are left once seven of the twelve were eaten"
    clean = "a plain note about the weather on the coast in the first days of spring"
    rows = [(None, item, 1), (None, clean, 2), (None, clean, 2), (4, clean + " again", 3), (4, clean + " again", 3), (None, None, 4), (None, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found_id int")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(r["found_id"] for r in kept.collect()) == [2, 2, 3, 3, 4, 4]
    distinct = drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert len(distinct) == 4 and sorted(r["found_id"] for r in distinct)[::3] == [1, 4]


def test_mixing_takes_documents_with_its_own_column_names(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", "web", i, "x") for i in range(9)], "doc_id long, text string, source string, mixed_turn int, mixed_id string")
    mixed = mix_to_weights(spark, docs, str(tmp_path))
    assert mixed.columns == [*docs.columns, "turn"] and sorted(r["mixed_turn"] for r in mixed.collect()) == list(range(9))


def test_shards_follow_the_order_of_the_mix(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", "web", (i * 37) % 400) for i in range(400)], "doc_id long, text string, source string, turn long")
    shards = {}
    for r in sorted(shard(spark, docs, str(tmp_path)).collect(), key=lambda r: r["slot"]):
        shards.setdefault(r["shard"], []).append(r["turn"])
    assert len(shards) == 40 and all(turns == sorted(turns) for turns in shards.values())
