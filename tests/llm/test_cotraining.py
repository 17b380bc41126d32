import random

from inboxlens.llm.cotraining import score_documents


def test_scores_on_documents_without_labels(spark):
    draw = random.Random(0)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 8)))
    rows, labels = [], []
    for k in range(600):
        junk, toxic = draw.random() < 0.3, draw.random() < 0.3
        words = [word() + ("###" if junk else "") for _ in range(draw.randint(20, 80))] + ["moron", "scum"] * toxic
        draw.shuffle(words)
        rows.append((k, " ".join(words), "en", f"s{k % 3}", junk, toxic))
        if k < 400:
            labels.append((k, int(not junk), int(toxic)))
    rows += [(1000, None, None, None, True, False), (1001, "", "", "", True, False), (None, "a b c", "en", "s1", True, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, junk boolean, quality boolean")
    labels = spark.createDataFrame(labels + [(5, None, 7)], "doc_id long, quality int, toxic int")
    scored = {r.doc_id: r for r in score_documents(docs, labels).collect()}
    assert len(scored) == len(rows)
    right = [scored[k].kept == (not junk and not toxic) for k, _, _, _, junk, toxic in rows[400:600]]
    assert sum(right) >= 0.95 * len(right)


def test_without_labels_everything_is_kept(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s"), (1, "a", "en", "s")], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.kept for r in score_documents(docs, labels).collect()] == [True, True]
    assert score_documents(docs.limit(0), labels).count() == 0
