"""Ids near the end of the 64-bit range, as hashes give them, beside rows without an id."""

import os

from inboxlens.llm.decontaminate import find_contamination
from inboxlens.llm.ngram_join import ngram_jaccard_join
from inboxlens.llm.surrogates import pseudonymize_documents
from inboxlens.llm.token_files import read_token_files, write_token_files
from inboxlens.sources.storage import new_run_path

LARGE = 2**60 + 1
TEXT = "which of these seven rivers flows north past the old mill before it meets the sea"


def test_large_ids_stay_as_they_are(spark, tokenizers):
    docs = spark.createDataFrame([(LARGE, TEXT, LARGE), (None, TEXT, None), (LARGE + 2, TEXT, 5)], "doc_id long, text string, other long").coalesce(1)
    ids = {LARGE, None, LARGE + 2}
    assert {r.doc_id: r.component_id for r in ngram_jaccard_join(docs).collect()} == {LARGE: LARGE, LARGE + 2: LARGE, None: None}
    items = spark.createDataFrame([(LARGE + 4, TEXT), (None, "another item that no text holds at all")], "item_id long, text string")
    found = find_contamination(docs, items).collect()
    assert {r.doc_id for r in found} == ids and {r.item_id for r in found} == {LARGE + 4}
    safe = pseudonymize_documents(docs, "made-up key of the test").collect()
    assert {r.doc_id for r in safe} == ids and {r.other for r in safe} == {LARGE, None, 5}
    files = write_token_files(docs, new_run_path(spark, "test-ids"), os.path.join(tokenizers, "word_bpe_49k.json"), 2)
    assert {r.doc_id for r in read_token_files(spark, files).collect()} == ids
