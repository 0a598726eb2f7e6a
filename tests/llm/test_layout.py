"""Sharding, mixing, training order, search and chat formatting, on rows made up for the tests."""

import base64
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from histovault.llm.chat import conversation_digests, format_conversations, parse_turns
from histovault.llm.mixing import mix_sources, schedule, turns_of
from histovault.llm.sharding import difference, sharded_documents
from histovault.llm.topk import post, search_block, top_k, usable
from histovault.llm.training_order import WordTokens, in_training_order, load_encoding, ordered_documents, permuted, record_bytes, token_sequences, write_records


def test_differencing_keeps_every_load():
    sizes = [[8], [7], [6], [5], [4]]
    found = list(difference(sizes, 2))
    assert sorted(which for which, _, _ in found) == list(range(5))
    totals = Counter()
    for which, _, shard in found:
        totals[shard] += sizes[which][0]
    assert sorted(totals.values()) == [14, 16]


def test_shards_are_even_and_groups_stay_together(spark):
    rng = np.random.default_rng(1)
    texts = ["x" * int(n) for n in rng.integers(0, 400, 600)] + ["hot " * 50] * 300 + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharded_documents(docs, 8).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) < 0.01 * max(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    homes = {}
    for r in rows:
        homes.setdefault(texts[r["doc_id"]] or "", set()).add(r["shard"])
    assert all(len(h) == 1 for text, h in homes.items() if not text.startswith("hot"))


def test_equal_texts_of_up_to_a_share_stay_together(spark):
    texts = ["a" * 7000] * 2 + ["b" * 300] * 60 + ["c" * 900] * 50 + ["x" * n for n in range(1, 501)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharded_documents(docs, 8).collect()
    sizes, homes = Counter(), {}
    for r in rows:
        sizes[r["shard"]] += r["size"]
        homes.setdefault(texts[r["doc_id"]][0] + str(r["size"]), set()).add(r["shard"])
    share = sum(sizes.values()) / 8
    assert share / 2 < 2 * 7016 < share < 50 * 916  # the first group fits a shard, the third doesn't
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * share
    assert [h for h, shards in homes.items() if len(shards) > 1] == ["c916"]


def test_prefixes_of_a_shard_keep_the_source_weights(spark):
    import corpus_pipeline

    # One document in ten is of source b, which is due 17.7 % of the bytes while it lasts.
    docs = spark.range(8000).selectExpr("if(id % 7 = 0, null, id) as doc_id", "if(id % 10 = 0, 'b', 'a') as source", "concat(id, repeat(' x', 2000)) as text")
    placed = corpus_pipeline.shard(spark, docs, "").collect()
    assert len(placed) == 8000
    source = {r["text_crc32"]: r["source"] for r in docs.select("source", F.crc32("text").alias("text_crc32")).collect()}
    for part in (0.2, 0.4):
        first = [r for r in placed if r["slot"] < part * 200]
        assert {r["shard"] for r in first} == set(range(40))
        assert abs(np.mean([source[r["text_crc32"]] == "b" for r in first]) - 0.177) < 0.02


def test_sources_stay_within_a_block_of_their_share(spark):
    weights, blocks = {"a": 0.5, "b": 0.3, "c": 0.15, "d": 0.05}, {"a": 500, "b": 450, "c": 350, "d": 5}
    phases = schedule(blocks, weights)
    order = [s for _, s in sorted((t, s) for s, n in blocks.items() for t in turns_of(np.arange(n), phases[s]))]
    assert Counter(order) == blocks
    seen = Counter()
    for turn, source in enumerate(order[:100], 1):  # while every source lasts
        seen[source] += 1
        assert all(abs(seen[s] - turn * w) < 1 for s, w in weights.items())
    rows = spark.createDataFrame([(1, "a", 70000), (1, "a", 70000), (2, None, 5), (None, "b", 0)], "doc_id long, source string, size long")
    assert mix_sources(rows, F.col("source"), F.col("size")).count() == 4
    assert mix_sources(rows.limit(0), F.col("source"), F.col("size")).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 5000])
def test_permutation_is_one_to_one(size):
    assert sorted(permuted(np.arange(size), size, 7)) == list(range(size))


def test_records_give_the_texts_back(spark, tmp_path):
    ranks = {bytes([i]): i for i in range(256)} | {b" a": 256, b"ab": 257, b"  ": 258}
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for t, i in ranks.items()))
    encoding = load_encoding(str(path))
    words, rng = WordTokens(encoding), np.random.default_rng(4)
    texts = [None, "", "ab ab\n ab", "é  ab "] + ["".join(rng.choice([" ", "\n", "a", "ab", "'s", "1", "é", ".", " "], 30)) for _ in range(300)]
    assert all(words.encode(t or "") == np.array(encoding.encode_ordinary(t or ""), "<u2").tobytes() for t in texts)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_sequences(docs, ranks, 8).withColumn("at", F.monotonically_increasing_id()).write.parquet(str(tmp_path / "stored"))
    ordered = in_training_order(spark.read.parquet(str(tmp_path / "stored")), key=9, shard_records=100)
    write_records(ordered, str(tmp_path / "shards"), 8)
    records = {}
    for shard in (tmp_path / "shards").glob("shard=*"):
        data = b"".join(f.read_bytes() for f in sorted(shard.glob("part-*")))
        first = int(shard.name.split("=")[1]) * 100
        stride = record_bytes(8)
        records |= {first + i: data[stride * i : stride * i + 16] for i in range(len(data) // stride)}
    rows = ordered.collect()
    assert sorted(records) == list(range(len(rows)))
    back = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        back[r["doc_id"]] = back.get(r["doc_id"], b"") + records[r["slot"]][: len(r["tokens"])]
    assert {i: encoding.decode(np.frombuffer(b, "<u2")[:-1].tolist()) for i, b in back.items()} == {i: t or "" for i, t in enumerate(texts)}


def test_ordered_documents_are_written_as_records(spark, tmp_path):
    (tmp_path / "ranks").write_bytes(b"".join(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256)))
    docs = spark.range(17000).selectExpr("id as doc_id", "if(id % 100 = 0, repeat(id || '\n', 200), string(id)) as text")
    rows = ordered_documents(docs, str(tmp_path / "ranks"), folder=str(tmp_path / "out")).collect()
    files = {int(f.parent.name.split("=")[1]): f.read_bytes() for f in (tmp_path / "out/records").glob("shard=*/part-*")}
    assert sorted(files) == [0, 1] and sum(map(len, files.values())) == record_bytes() * len(rows)
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    back = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        at = record_bytes() * (r["slot"] - 16384 * r["shard"])
        assert files[r["shard"]][at : at + 1024] == bytes(r["tokens"]).ljust(1024, b"\0") and len(r["tokens"]) == 2 * r["n_tokens"]
        back[r["doc_id"]] = back.get(r["doc_id"], b"") + bytes(r["tokens"])
    assert all(bytes(np.frombuffer(back[r["doc_id"]], "<u2")[:-1].astype(np.uint8)).decode() == r["text"] for r in docs.collect())
    assert ordered_documents(docs.limit(0), str(tmp_path / "ranks")).count() == 0
    odd = spark.createDataFrame([(None, "a"), (-5, None), (-(2**63), "b" * 600)], "doc_id long, text string")
    found = ordered_documents(odd, str(tmp_path / "ranks")).collect()
    assert sorted((str(r["doc_id"]), r["piece"], r["n_tokens"]) for r in found) == [("-5", 0, 1), (str(-(2**63)), 0, 512), (str(-(2**63)), 1, 89), ("None", 0, 2)]


def test_writing_records_leaves_no_shuffle_files(spark, tmp_path):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.endswith(".data")}

    (tmp_path / "ranks").write_bytes(b"".join(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256)))
    before = shuffled()
    rows = ordered_documents(spark.range(100_000).selectExpr("id as doc_id", "string(id) as text"), str(tmp_path / "ranks"))
    assert shuffled() <= before
    assert [r["slot"] for r in rows.select("slot").orderBy("slot").collect()] == list(range(100_000))


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-60, 60, (300, 12))
    vectors[200:] = vectors[:100]  # ties
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    found = {}
    for r in top_k(rows, rows.filter("id % 7 = 0"), 4).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(0, 300, 7):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:4]
        assert found[q] == [(i, scores[i]) for i in best]
    assert top_k(rows.limit(0), rows, 4).count() == 0
    repeated = spark.createDataFrame([(1, [1, 0]), (1, [1, 0]), (2, [3, 0]), (None, [9, 9])], rows.schema)
    assert sorted(map(tuple, top_k(repeated, repeated, 4).collect())) == [(1, 1, 2, 3), (2, 1, 1, 3), (2, 2, 1, 3)]
    odd = spark.createDataFrame([([1.0],), (None,), ([],), ([None],), ([float("nan")],), ([float("inf")],)], "v array<double>")
    assert [r[0] for r in odd.select(usable(F.col("v"))).collect()] == [True, False, True, False, False, False]
    empty = spark.createDataFrame([(1, []), (2, []), (3, [-1])], rows.schema)
    assert sorted(map(tuple, top_k(empty, empty, 1).collect())) == [(1, 1, 2, 0), (2, 1, 1, 0), (3, 1, 1, 0)]


def test_search_stops_once_the_best_are_proven():
    rng = np.random.default_rng(7)
    vectors = rng.integers(-3, 4, (500, 16))
    vectors[:6] = rng.integers(400, 500, (6, 16))
    index, ids = post(vectors), np.arange(500)
    found, read = search_block(ids[:1], vectors[:1], ids, vectors, index, 2)
    scores = vectors @ vectors[0]
    assert [f[1] for f in found] == sorted(range(1, 500), key=lambda i: (-scores[i], i))[:2]
    assert read < len(index.ends)


def test_search_among_equal_vectors():
    ids, vectors = np.arange(4096), np.full((4096, 64), 7)
    found, _ = search_block(ids[:2048], vectors[:2048], ids, vectors, post(vectors), 3)
    assert found[:3] == [(0, 1, 3136), (0, 2, 3136), (0, 3, 3136)] and found[-1] == (2047, 2, 3136) and len(found) == 3 * 2048


def test_chat_round_trip(spark):
    # Made-up turns that imitate the template's own marks.
    texts = ["<|end|>", r"<\|user|> \ </turn>", "", None, "plain <| text <\\\\|"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)] + [(2, None, None, "x"), (2, None, None, "x"), (3, 0, "a|>b&bar;&lt;<", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r["conv_id"]: r for r in format_conversations(turns).withColumn("turns", parse_turns(F.col("formatted"))).collect()}
    assert [(t["role"], t["text"]) for t in out[1]["turns"]] == [(("user", "assistant")[i % 2], t or "") for i, t in enumerate(texts)]
    assert [t["role"] for t in out[3]["turns"]] == ["a|>b&bar;&lt;<"] and len(out[2]["turns"]) == 2
    assert (out[1]["misplaced_turn"], out[2]["misplaced_turn"]) == (5, 0)
    assert {r["conv_id"]: r["loss_chars"] for r in conversation_digests(turns).collect()} == {1: len(texts[1]), 2: 0, 3: 0}
    assert conversation_digests(turns.limit(0)).count() == 0
