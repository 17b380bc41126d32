import random
import re
from collections import Counter

from inboxlens.llm.collocations import mine_collocations


def by_definition(rows, least, longest, top, percent):
    """All phrases counted one by one."""
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                for at in range(len(words) - size + 1):
                    f[lang, tuple(words[at : at + size])] += 1
    candidates = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    covered = Counter()
    for (lang, words), a in candidates.items():
        for size in range(2, len(words)):
            for at in range(len(words) - size + 1):
                key = lang, words[at : at + size]
                covered[key] = max(covered[key], a)
    found = []
    for (lang, words), a in candidates.items():
        if 100 * covered[lang, words] >= percent * a:
            continue
        score, _, left, right = min(
            (2000000 * a // (f[lang, words[:k]] + f[lang, words[k:]]), k, f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))
        )
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranks, rows = Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.append((lang, ranks[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return rows


def mined(spark, rows, **settings):
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "0 as phrase", "1 as words").repartition(3)
    return sorted(map(tuple, mine_collocations(docs, **settings).collect()))


def test_phrases_equal_those_counted_one_by_one(spark):
    made_up = random.Random(5)
    words = ["New", "new", "york", "städte", "Ä", "ä", "of", "the", "\x1c", "a", "a", "x\x0by", "…"]
    rows = [(made_up.choice([" ", ". ", "\t"]).join(made_up.choices(words, k=made_up.randint(0, 60))), made_up.choice(["en", "de", None])) for _ in range(60)]
    rows += [("one two three four five. " * 40, "en"), ("a a a a a a " * 30, "und"), (None, "en"), ("", "de"), (" .,! \n", "fr")] + [("kept, the same row", "en")] * 9
    for settings in ({"least": 6, "longest": 4, "top": 50, "percent": 80}, {"least": 2, "longest": 3, "top": 7, "percent": 100}):
        for share in (0.0, 0.4):  # a sample that proposes nothing, and one that misses some
            assert mined(spark, rows, share=share, **settings) == by_definition(rows, **settings)


def test_an_empty_table_has_no_phrases(spark):
    assert mined(spark, []) == []
