"""Token counts against the tokenizer's own, on texts made up for the tests."""

import os

from sentencepiece import SentencePieceProcessor

from histovault.llm import token_counts
from histovault.llm.token_counts import count_tokens, fill_cache, model_file

DOCS = "doc_id long, text string, content string, n_tokens string"
TEXTS = [None, "", " ", "A b", "A▁b", "a b ", "Ünïcode ｆｕｌｌ width", "<s> begin </s> <unk>", "\x00\r\n", "A b", "x" * 40_000, "many words " * 3000]


def own_counts(texts):
    encoder = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL))
    return [len(encoder.encode(t or "")) for t in texts]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def test_counts_equal_the_tokenizers(spark, tmp_path):
    found = count_tokens(documents(spark, TEXTS), str(tmp_path), model_file()).orderBy("doc_id").collect()
    counts = own_counts(TEXTS)
    assert [tuple(r) for r in found] == [(i, len((t or "").encode()), n, n > 4096) for i, (t, n) in enumerate(zip(TEXTS, counts))]
    assert count_tokens(documents(spark, TEXTS).limit(0), str(tmp_path / "none"), model_file()).count() == 0


def test_only_new_contents_are_encoded(spark, tmp_path, monkeypatch):
    encoded, encode = [], token_counts.encode_counts

    def watched(contents, model):
        encoded.append(sorted(r["text"] for r in contents.select("text").collect()))
        return encode(contents, model)

    monkeypatch.setattr(token_counts, "encode_counts", watched)
    model = model_file()
    first, second = ["one", "two", "one", None], ["two", "three", "three", "one"]
    for texts in (first, second, second):
        found = count_tokens(documents(spark, texts), str(tmp_path), model).orderBy("doc_id").collect()
        assert [r["n_tokens"] for r in found] == own_counts(texts)
    assert encoded == [["", "one", "two"], ["three"], []]
    monkeypatch.setattr(token_counts, "encode_counts", lambda contents, model: contents.selectExpr("content", "7L n_tokens"))
    other = count_tokens(documents(spark, ["one"]), str(tmp_path), model + b"another version").collect()
    assert other[0]["n_tokens"] == 7
    texts = spark.createDataFrame([(b"1", "a"), (b"1", "a")], "content binary, text string")
    assert fill_cache(texts, str(tmp_path / "twice"), model).count() == 1
