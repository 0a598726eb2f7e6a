"""Document operators against brute-force versions, on small texts made up for the tests."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from histovault.llm.components import connected_components
from histovault.llm.decontamination import contaminated_documents, find_benchmark_text
from histovault.llm.near_duplicates import Similarity, near_duplicate_groups
from histovault.llm.pii import N_FEATURES, Field, build_graph, find_personal_data, label_words, scan_personal_data
from histovault.llm.secrets import find_credentials, scan_secrets
from histovault.llm.toxicity import maximal_segments, toxic_documents

DOCS = "doc_id long, text string, source string, lang string, n_chars long, owner string, value string"


def documents(spark, texts, source="s"):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, source, None, 0, "x", "y") for i, t in enumerate(texts)], DOCS)


def sentence(rng, n):
    return " ".join(f"w{x}" for x in rng.integers(0, 400, n))


def brute_groups(texts, words, percent):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = sentence(rng, 120).split()
    texts = [None, "", " \n", "One two", "one TWO", "one"]
    for _ in range(150):  # more near copies than a list of rare values holds
        copy = list(base)
        for at in rng.integers(0, len(base), rng.integers(0, 6)):
            copy[at] = f"edit{rng.integers(10**6)}"
        texts.append(" ".join(copy))
    shared = sentence(rng, 30)
    texts += [f"{shared} {sentence(rng, 60)}" for _ in range(80)]
    texts += [texts[10], texts[-1]]
    found = near_duplicate_groups(documents(spark, texts), Similarity(3, 85)).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in found] == brute_groups(texts, 3, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    assert near_duplicate_groups(documents(spark, texts).limit(0)).count() == 0


def test_texts_that_extend_another_are_linked_at_the_threshold(spark):
    texts = []
    for pair in range(1200):
        words = [f"w{pair}x{i}" for i in range(64 + 4 * (pair % 9) + 4)]  # 64 to 96 shingles, and a quarter more
        texts += [" ".join(words), " ".join(words + [f"more{pair}x{i}" for i in range((len(words) - 4) // 4)])]
    found = near_duplicate_groups(documents(spark, texts), Similarity(5, 80)).collect()
    assert [r["doc_id"] for r in found if r["component_id"] != r["doc_id"] // 2 * 2] == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(Counter(r["component"] for r in found).values()) == [30, 61]


def test_benchmark_text_matches_a_scan(spark):
    rng = np.random.default_rng(2)
    items = [sentence(rng, 30), sentence(rng, 13), "Only three words", None, "?!"]
    copied = items[0].split()
    texts = [None, "", "only THREE, words!", " ".join(copied[3:20]), f"{sentence(rng, 50)} {items[1]} {items[1]}", " ".join(copied[:12]), sentence(rng, 4000) + " " + items[1]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contaminated_documents(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found] == [
        (0, 0, [], False), (0, 0, [], False), (3, 3, [2], True), (17, 17, [0], True), (76, 26, [1], True), (12, 0, [], False), (4013, 13, [1], False),
    ]
    assert contaminated_documents(documents(spark, texts), benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_proximity_allows_an_inserted_word(spark):
    benchmark = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    docs = documents(spark, ["alpha beta new gamma delta"])
    assert find_benchmark_text(docs, benchmark).first()["items"] == []
    assert find_benchmark_text(docs, benchmark, slop=1).first()["items"] == [1]


def test_credentials_and_their_owners(spark):
    # All credentials are made up for the test.
    example, own, bare = "AKIA" + "EXAMPLEKEY12", "password = s3cretvalue9", "Zx81kQ02mLp4Rt6Yw9Bn"
    rows = [(i, f"see {example}", f"owner{i}", "en", 0, "", "") for i in range(3)]
    rows += [(3, f"é {own} {bare}", "owner3", "en", 0, "", ""), (4, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r["doc_id"]: r for r in scan_secrets(docs, docs["source"], docs["lang"]).collect()}
    assert [found[i]["n_live"] for i in range(5)] == [0, 0, 0, 2, 0]
    assert found[0]["spans"] == "access:4:20" and found[3]["spans"] == "assign:2:25,bare:26:46" and found[4]["spans"] == ""
    assert find_credentials("toKen=short ſecret=longenough1") == []


def test_personal_data_and_a_repeated_number(spark):
    # All personal data is made up for the test.
    assert find_personal_data("a.b@x.org 300.1.1.1 10.0.0.1, 4111 1111 1111 1111x +1 (202) 555-0101") == [(0, 0, 9), (1, 20, 28), (2, 30, 49), (3, 51, 68)]
    texts = [f"call +1 (202) 555-{n:04} or mail u{n}@x.org" + f", I repeat +1 (202) 555-{n:04}" * (n % 3 == 0) for n in range(300)] + ["room 12 has 7 seats"] * 20 + [None, "", "call +1 (202) 555-9999 now, again 555-9999 please"]
    last = scan_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert last[-1]["n_phone"] == 1 and last[-1]["spans"] == "phone:5:22,phone:34:42"
    assert [r["spans"] for r in last[300:322]] == [""] * 22


def test_field_reads_texts_without_a_pattern_match(spark):
    # All personal data is made up for the test.
    texts = [f"call +1 (202) 555-{n:04} or mail u{n}@x.org" for n in range(300)] + ["room 12 has 7 seats"] * 20 + ["call (202) 555-9999 now"]
    last = scan_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert (last[-1]["n_phone"], last[-1]["spans"]) == (0, "phone:5:19") and last[-2]["spans"] == ""


def test_a_long_text_of_numbers_takes_little_memory():
    text = "mail a@b.org " + "4711 " * 100_000
    field = Field(np.zeros((N_FEATURES, 5)), np.eye(5), np.eye(5))
    graph = build_graph([text], [find_personal_data(text)])
    tracemalloc.start()
    found = label_words(graph, field)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 100_001 and most < 1000 * len(found)


def test_many_short_near_copies_are_linked(spark):
    texts = [f"posted by admin on the old board at noon x{n}" for n in range(20_000)]
    found = near_duplicate_groups(documents(spark, texts), Similarity(3, 60))
    assert found.filter("component_id != 0").count() == 0


def test_a_million_words_are_cut_in_linear_time():
    scores = np.concatenate([np.tile([1.0, -2.0], 250_000), np.tile([2.0, -1.0], 250_000)])
    found = maximal_segments(scores)
    assert len(found) == 250_001 and found[-1] == (500_000, 999_999, 250_001)


def test_maximal_segments():
    assert maximal_segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(3)
    texts = [sentence(rng, 60) for _ in range(400)] + [None, ""]
    toxic = [int(i % 4 == 0) for i in range(400)] + [None, None]
    for i in range(0, 400, 4):  # made-up insults
        words = texts[i].split()
        words[20:40:2] = rng.choice(["vilething", "vileperson", "grubbish", "sludgehead"], 10)
        texts[i] = " ".join(words)
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    found = toxic_documents(documents(spark, texts), labels).orderBy("doc_id").collect()
    held = [(r["predicted"], toxic[r["doc_id"]]) for r in found if r["held_out"] and toxic[r["doc_id"]] is not None]
    assert np.mean([a == b for a, b in held]) > 0.95
    assert found[-1]["predicted"] == found[-2]["predicted"] == 0
    passage = found[0]["toxic_passages"][0]
    assert texts[0][passage["start"] : passage["end"]].split()[0] in ("vilething", "vileperson", "grubbish", "sludgehead")
    assert toxic_documents(documents(spark, texts), labels.limit(0)).filter("predicted = 1").count() == 0


@pytest.mark.parametrize("name", ["drop_toxic", "drop_near_duplicates", "drop_contaminated", "mix_to_weights", "shard"])
def test_stages_take_odd_and_empty_tables(spark, data_dir, name):
    import corpus_pipeline

    odd = documents(spark, [None, "", "same text here", "same text here", "x " * 3000])
    odd = odd.union(odd.limit(1)).withColumn("toxicity", odd["n_chars"])
    stage = getattr(corpus_pipeline, name)
    out = stage(spark, odd, f"{data_dir}/odd")
    assert out.count() == (5 if name == "drop_near_duplicates" else 6)
    assert name == "shard" or out.columns == odd.columns + ["turn"] * (name == "mix_to_weights")
    assert stage(spark, odd.limit(0), f"{data_dir}/odd").count() == 0
