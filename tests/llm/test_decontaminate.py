import random

import numpy as np

from inboxlens.llm.decontaminate import GAP, MATCH, MISMATCH, best_alignments, find_contamination, score_bounds


def table_score(a, b):
    """Smith-Waterman, cell by cell."""
    rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            rows[i][j] = max(0, rows[i - 1][j - 1] + (MATCH if x == y else MISMATCH), rows[i - 1][j] + GAP, rows[i][j - 1] + GAP)
    return max(map(max, rows))


def test_alignment_scores():
    draw = np.random.default_rng(0)
    pairs = [(draw.integers(0, 5, draw.integers(1, 12)), draw.integers(0, 5, draw.integers(1, 30))) for _ in range(200)]
    items, passages = ([np.asarray(p[k], np.uint64) for p in pairs] for k in (0, 1))
    assert best_alignments(items, passages)[0].tolist() == [table_score(a.tolist(), b.tolist()) for a, b in pairs]
    assert all(score_bounds([a], b)[0] >= table_score(a.tolist(), b.tolist()) for a, b in pairs)


def test_finds_edited_copies_and_nothing_else(spark):
    draw = random.Random(1)
    text = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    items = {k: text(40) for k in range(5)}
    edited = [draw.choice("xyz") if k % 5 == 4 else w for k, w in enumerate(items[1])]
    docs = [(k, " ".join(text(300))) for k in range(40)]
    docs += [(100, " ".join(text(500) + items[0] + text(9))), (101, ", ".join(text(50) + edited).upper()), (102, None), (103, "")]
    docs += [(200 + k, " ".join(text(20) + items[2])) for k in range(30)] + [(100, docs[40][1])]
    bench = [(k, " ".join(words)) for k, words in items.items()] + [(7, None), (8, ""), (0, " ".join(items[0]))]
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "1 as score")
    bench = spark.createDataFrame(bench, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contamination(docs, bench).collect()}
    assert found == {(100, 0), (101, 1)} | {(200 + k, 2) for k in range(30)}
    assert find_contamination(docs, bench, items_at_once=2).count() == len(found)
    assert find_contamination(docs.limit(0), bench).count() == find_contamination(docs, bench.limit(0)).count() == 0


def test_finds_widespread_edited_copies_beside_one_exact_copy(spark):
    draw = random.Random(2)
    text = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    items = [text(30), text(30)]
    edited = [words[:15] + ["changed"] + words[16:] for words in items]
    docs = [(0, " ".join(text(50) + items[0])), (1, " ".join(items[1]))]
    docs += [(2 + k, " ".join(text(20) + edited[0] + text(5) + edited[1])) for k in range(50)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contamination(docs, bench).collect()}
    assert found == {(0, 0), (1, 1)} | {(2 + k, item) for k in range(50) for item in (0, 1)}
