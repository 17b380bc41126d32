import os

from inboxlens.llm import token_counts
from inboxlens.llm.token_counts import count_tokens, stored_counts, tokenizer_digest
from inboxlens.sources.storage import new_run_path

TEXTS = [
    "a  b   c", " leading", "trailing  ", "\n\n x\n  y\r\n", "don't 12,5   　x \x1c y", "<|endoftext|> <|endoftext|>x", "é́ 漢字 🙂 ",
    "word " * 30_000, "", None, "the same", "the same",
]


def test_counts_are_those_of_whole_texts(spark, tokenizers):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string").selectExpr("*", "'x' as content", "0 as n_tokens")
    whole = {
        name: (lambda text, t=Tokenizer.from_file(os.path.join(tokenizers, name)): len(t.encode(text, add_special_tokens=False).ids))
        for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
    }
    whole["piece_bpe_32k.model"] = lambda text: len(SentencePieceProcessor(model_file=os.path.join(tokenizers, "piece_bpe_32k.model")).encode(text))
    cache = new_run_path(spark, "test-token-cache")  # one table for all tokenizers
    for name, count in whole.items():
        rows = count_tokens(docs, os.path.join(tokenizers, name), cache).collect()
        assert sorted(rows) == [(i, len((t or "").encode()), count(t or "")) for i, t in enumerate(TEXTS)]


def test_only_contents_that_the_cache_lacks_are_encoded(spark, tokenizers, monkeypatch):
    path, cache = os.path.join(tokenizers, "byte_bpe_50k.json"), new_run_path(spark, "test-token-cache")
    large = 2**60 + 1
    docs = spark.createDataFrame([(large, "one two"), (None, "one two"), (None, "three"), (None, "three"), (1, "four")], "doc_id long, text string")
    first = sorted(count_tokens(docs, path, cache).collect(), key=str)
    assert {r.doc_id for r in first} == {large, None, 1} and len(first) == 5
    known = stored_counts(spark, cache, tokenizer_digest(path))
    assert known.count() == 3

    def fail(*_):
        raise AssertionError("encodes although all is known")

    monkeypatch.setattr(token_counts, "_encoder", fail)
    assert sorted(count_tokens(docs, path, cache).collect(), key=str) == first
    assert count_tokens(docs.limit(0), path, cache).count() == 0
