import os
from collections import Counter

import numpy as np
import pytest

from inboxlens.llm.segmentation import Vocabulary, decode_samples, encode_samples, sample_segmentations


@pytest.fixture(scope="module")
def vocabulary(tokenizers):
    return Vocabulary(os.path.join(tokenizers, "piece_bpe_32k.model"))


def test_samples_follow_their_probabilities_without_replacement(vocabulary):
    n = 20_000
    chance, first, pairs, found = {}, Counter(), Counter(), {}
    for k, _, ids, log_chance, inclusion in sample_segmentations(["the cat"] * n, np.arange(n).astype(np.uint64) * np.uint64(977), 3, vocabulary):
        found.setdefault(k, []).append((tuple(ids.tolist()), inclusion))
        chance[tuple(ids.tolist())] = np.exp(log_chance)
    for samples in found.values():
        assert len({ids for ids, _ in samples}) == 3
        first[samples[0][0]] += 1
        pairs[samples[0][0], samples[1][0]] += 1
    for ids, count in first.items():
        assert count / n == pytest.approx(chance[ids], abs=0.015)
    for (a, b), count in pairs.items():
        assert count / n == pytest.approx(chance[a] * chance[b] / (1 - chance[a]), abs=0.015)
    weights = [sum(chance[ids] / inclusion for ids, inclusion in samples) for samples in found.values()]
    assert np.mean(weights) == pytest.approx(1, abs=0.03)  # inclusion scores make sums unbiased


def test_decoding_gives_back_every_text(spark, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    texts = ["", None, " ", "  a  b ", "a\n\tb\r\n", "🎉é́ x", "日本語", "x" * 5000, "word " * 20_000, "\x00"]
    docs = spark.createDataFrame([(k if k else None, t) for k, t in enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 as seed")
    samples = encode_samples(docs, path, 3)
    rows = decode_samples(samples, path).collect()
    assert all(r.text == (texts[r.doc_id or 0] or "") for r in rows)
    assert {r.doc_id or 0 for r in rows} == set(range(len(texts)))
    again = {(r.doc_id, r["sample"], tuple(r.ids)) for r in encode_samples(docs.repartition(5), path, 3).collect()}
    assert again == {(r.doc_id, r["sample"], tuple(r.ids)) for r in samples.collect()}
    assert encode_samples(docs.limit(0), path).count() == 0
