import os
import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from inboxlens.llm.alignment import Aligner, align_tokens, byte_letters, overlaps, shared_groups, with_link_counts

TEXTS = [
    "In eaenat the ouat, onenti\nthheingble", " a  b ", "tab\t x\n  y\r\n ", "é́ 漢字 🙂👍🏽", "<|endoftext|><s> <0x41>", "has ▁ a mark", "a b 　 c ",
    "", None, "don't 12345,6", "   ", "x" * 3000, "In eaenat the ouat",
]


def test_groups_end_at_every_common_end():
    @given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
    def check(a, b):
        a, b = sorted({*a, 61}), sorted({*b, 61})
        ends = sorted({*a} & {*b})
        groups = [*shared_groups(a, b)]
        assert [(a[i - 1], b[k - 1]) for _, i, _, k in groups] == [(end, end) for end in ends]
        assert [g[::2] for g in groups] == [(0, 0), *(g[1::2] for g in groups[:-1])]
        spans = lambda x: [*zip([0, *x], x)]
        expected = {(i, k) for i, (s, e) in enumerate(spans(a)) for k, (t, f) in enumerate(spans(b)) if s < f and t < e}
        found = [pair for group in groups for pair in overlaps(a, b, group)]
        assert len(found) == len(expected) and {*found} == expected

    check()


def whole(aligner, text):
    """Groups and linked pairs of a text encoded as a whole, byte by byte."""
    if not text:
        return [], []
    letters = byte_letters()
    names = {i: bytes(letters[c] for c in t) for t, i in aligner.a.get_vocab(with_added_tokens=False).items() if {*t} <= letters.keys()}
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    owners = []
    for ids, spell in ((a, names), (b, aligner.b_bytes)):
        owners.append([at for at, i in enumerate(ids) for _ in spell[i]])
        if b"".join(spell[i] for i in ids) != (" " + text).encode():
            return [], []
    groups, i, k = [], 0, 0
    for at, (x, y) in enumerate(zip(*owners)):
        if at + 1 == len(owners[0]) or (owners[0][at + 1] != x and owners[1][at + 1] != y):
            groups.append((a[i : x + 1], b[k : y + 1]))
            i, k = x + 1, y + 1
    return groups, [(a[x], b[y]) for x, y in sorted({*zip(*owners)})]


def test_alignments_equal_those_of_whole_texts(spark, tokenizers):
    files = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligner, made_up = Aligner(*files), random.Random(3)
    texts = TEXTS + ["".join(made_up.choices("ab e\n\t '’.▁é1", k=40)) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (None, "the end"), (None, "the end")], "doc_id long, text string").selectExpr("*", "0 as links").repartition(3)
    expected = [(i, *whole(aligner, text)) for i, text in [*enumerate(texts), (None, "the end"), (None, "the end")]]
    held = Counter(pair for _, _, links in expected for pair in {*links})
    best = defaultdict(int)
    for (a, _), count in held.items():
        best[a] = max(best[a], count)
    for common in (1_000_000, 20, 0):  # all pairs looked up, some, none
        rows = with_link_counts(align_tokens(docs, *files), common).collect()
        assert sorted(map(str, (tuple(r[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum")) for r in rows))) == sorted(
            str((
                i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups),
                ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups),
                len(links), sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links),
            ))
            for i, groups, links in expected
        )


def test_an_empty_table_gives_no_rows(spark, tokenizers):
    files = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert with_link_counts(align_tokens(docs, *files)).collect() == []
