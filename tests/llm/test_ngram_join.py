import random

from inboxlens.llm.ngram_join import ngram_jaccard_join


def expected(rows):
    """Components and set sizes by comparing every pair of shingle sets."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = {doc: doc for doc, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, (a, _) in enumerate(rows):
            for j, (b, _) in enumerate(rows[:i]):
                linked = sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
                if linked and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    return {(doc, len(s), component[doc]) for (doc, _), s in zip(rows, sets)}


def edited_copies(seed=3):
    """Made-up texts: edits of a few originals, a passage that many share, and odd rows."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(500)]
    passage = draw.choices(words, k=30)
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "one two three", "é ü x", "🙂 ok"]
    for _ in range(6):
        original = draw.choices(words, k=draw.randint(8, 120))
        for _ in range(9):
            copy = [draw.choice(words) if draw.random() < draw.choice([0, 0.02, 0.06]) else w for w in original]
            texts.append(" ".join(copy))
        texts.append(" ".join(draw.choices(words, k=60) + passage))
    texts.append(" ".join(draw.choices(words, k=20_000)))
    ids = draw.sample(range(-50, 1000), len(texts))
    return list(zip(ids, texts))


def test_equals_comparing_all_pairs(spark):
    rows = edited_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "2 as token", "3 as set_id")
    found = {tuple(r) for r in ngram_jaccard_join(docs).collect()}
    assert found == expected(rows)


def test_edits_on_both_sides_of_the_threshold(spark):
    # Made-up texts: edits of one original that lie just above or below the similarity, with and without it.
    draw = random.Random(8)
    original = draw.choices([f"w{k}" for k in range(300)], k=100)
    texts = []
    for k in range(120):
        copy = list(original)
        for place in draw.sample(range(100), draw.randint(1, 4)):
            copy[place] = draw.choice(["x", "y", f"z{k}"])
        texts.append(" ".join(copy[: draw.choice([100, 97, 85])]))
    for rows in (list(enumerate(texts)), list(enumerate([*texts, " ".join(original)]))):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        assert {tuple(r) for r in ngram_jaccard_join(docs).collect()} == expected(rows)


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (2, "A b  c")], "doc_id long, text string")
    found = sorted((tuple(r) for r in ngram_jaccard_join(docs).collect()), key=str)
    assert found == [(2, 1, 2), (4, 1, 2), (4, 1, 2), (None, 1, None)]


def test_empty_table(spark):
    assert ngram_jaccard_join(spark.createDataFrame([], "doc_id long, text string")).count() == 0
