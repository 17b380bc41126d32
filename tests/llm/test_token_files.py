import os
import zlib
from types import SimpleNamespace

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from inboxlens.llm import simple8b
from inboxlens.llm.token_files import WordEncoder, read_token_files, write_token_files
from inboxlens.sources.storage import new_run_path


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1))))
def test_packing_is_reversible(values):
    packed = simple8b.encode(np.array(values, np.uint64))
    assert simple8b.decode(packed).tolist() == values


def test_files_hold_what_the_tokenizer_gives(spark, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    texts = {3: None, 1: "", 2: "Hello, World's  end\nÀ é ǅ", 9: "word " * 70_000, 5: "<|endoftext|> ́x\t y", 4: "aaa" * 400}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "0 as start", "0 as ids")
    files = write_token_files(docs, new_run_path(spark, "test-tokens"), path, 2)
    rows = sorted(read_token_files(spark, files).collect())
    start = 0
    for row, doc_id in zip(rows, sorted(texts), strict=True):
        ids = Tokenizer.from_file(path).encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start) == (doc_id, start)
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_rows_without_id_come_first_and_empty_tables_work(spark, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "b"), (None, "a"), (1, "b")], "doc_id long, text string")
    files = write_token_files(docs, new_run_path(spark, "test-tokens"), path, 2)
    assert sorted((r.start, r.doc_id) for r in read_token_files(spark, files).collect()) == [(0, None), (2, 1), (4, 1)]
    none = write_token_files(docs.limit(0), new_run_path(spark, "test-tokens"), path, 2)
    assert read_token_files(spark, none).count() == 0


def test_every_letter_before_a_full_stop_or_comma(tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    words = [f"a{letter}{mark}" for letter in map(chr, range(0x110000)) if letter.isalpha() for mark in ".,"]
    whole = Tokenizer.from_file(path).encode_batch(words, add_special_tokens=False)
    differ = [word for word, ids, found in zip(words, WordEncoder(path).encode(words), whole, strict=True) if ids.tolist() != found.ids]
    assert differ == []


def test_letters_are_encoded_apart_from_the_marks_behind_them(tokenizers):
    encoder, whole = WordEncoder(os.path.join(tokenizers, "word_bpe_49k.json")), []
    library = encoder.tokenizer

    def encode_batch_fast(words, **options):
        whole.extend(words)
        return library.encode_batch_fast(words, **options)

    encoder.tokenizer = SimpleNamespace(normalizer=library.normalizer, model=library.model, encode_batch_fast=encode_batch_fast)
    texts = ["Ende!) ENDE?! (ende) ende", "été&&& İ., <|endoftext|>!", "word's ende!)", ""]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert sorted(whole) == sorted(["", "!)", "?!", "(ende)", "&&&", "İ.,", "<|endoftext|>!", "word's"])
