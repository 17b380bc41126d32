"""Phrases that belong together, mined from a whole corpus in a few passes.

A sample of the documents proposes phrases.  A pass over all documents then counts them and
their negative border exactly: the phrases that the sample missed although both parts of one
word less were in it.  Frequent phrases of the border are misses of the sample.  If there are any,
a further pass counts every phrase around them that was not counted yet.  That closes the
search: the parts of a frequent phrase are frequent too, so one that is still missing has a miss
of the sample among its parts.

The border is never listed.  A task counts a phrase where it occurs if both its parts are in a
filter of fixed size; the phrases that the filter lets through by chance are counted as well,
everywhere, and so are right too.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from inboxlens.llm.shingles import mix
from inboxlens.sources.storage import materialize, new_run_path

# A byte that UTF-8 never uses stands for all ends of pieces.
END = b"\xff"
ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)
# Text bytes whose phrases a task counts together.
SLICE = 3_000_000
# Counts that a task hands to Spark at once.
SENT_ROWS = 1 << 16
FILTER_BYTES = 1 << 24
BLOCK_BYTES = 1 << 13
OCCURRENCES = "lang string, phrase string, words int, occurrences long"


def split_words(text: bytes) -> list[bytes]:
    """Words in order, A-Z lower-cased, with ``END`` between pieces."""
    return text.lower().translate(ENDS).replace(END, b" \xff ").split()


def _hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def _places(lang: str, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two bits of the filter for each hashed phrase of a language."""
    own = mix(phrases, xxh3_64_intdigest(lang) | 1)
    return own % np.uint64(FILTER_BYTES * 8), (own >> np.uint64(32)) * np.uint64(0x9E3779B1) % np.uint64(FILTER_BYTES * 8)


def _inside(bits: np.ndarray, lang: str, phrases: np.ndarray) -> np.ndarray:
    held = [bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1 for at in _places(lang, phrases)]
    return (held[0] & held[1]).astype(bool)


def _around(lang: str, texts: list[bytes], known: np.ndarray, missed: np.ndarray, longest: int) -> Iterator[tuple[list, int, np.ndarray]]:
    """Like ``_counted``, for the phrases that hold a ``missed`` part and lack a ``known`` one."""
    words = split_words(END.join([*texts, b""]))
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    hashes = _hashes([*numbers])
    single, within = hashes[ids], ids != numbers[END]
    run, near = single, _inside(missed, lang, hashes)[ids]
    for length in range(2, longest + 1):
        # At each place: does the phrase lie within a piece, and does it hold a missed part?
        within = within[:-1] & within[1:]
        near = near[:-1] | near[1:]
        starts = np.flatnonzero(within & near)
        starts = starts[~(_inside(known, lang, run[starts]) & _inside(known, lang, run[starts + 1]))]
        often = Counter(b" ".join(words[i : i + length]) for i in starts.tolist())
        yield [*often], length, np.fromiter(often.values(), np.int64, len(often))
        if length < longest:
            run = mix(run[:-1] + single[length - 1 :], length)
            near |= _inside(missed, lang, run)


def _counted(lang: str, texts: list[bytes], known: np.ndarray, longest: int) -> Iterator[tuple[list, int, np.ndarray]]:
    """All words of some texts of one language and the phrases whose both parts are ``known``, with counts."""
    words = split_words(END.join([*texts, b""]))
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    names = [*numbers]
    hashes, is_word = _hashes(names), ids != numbers[END]
    found = np.bincount(ids, minlength=len(names))
    found[numbers[END]] = 0
    yield [""], 0, np.array([found.sum()])
    some = np.flatnonzero(found)
    yield [names[i] for i in some], 1, found[some]
    # For the phrase at each place: its number among the distinct ones, and whether it is a part to build on.
    own, hashed, usable = ids, hashes, _inside(known, lang, hashes)[ids] & is_word
    for length in range(2, longest + 1):
        starts = np.flatnonzero(usable[:-1] & usable[1:])
        if not len(starts):
            return
        pairs = own[starts] * len(names) + ids[starts + length - 1]
        _, first, back, often = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
        first = starts[first]
        yield [b" ".join(words[i : i + length]) for i in first.tolist()], length, often
        if length == longest:
            return
        hashed = mix(hashed[own[first]] + hashes[ids[first + length - 1]], length)
        own, usable = np.full(len(ids) - length + 1, -1), np.zeros(len(ids) - length + 1, bool)
        own[starts], usable[starts] = back, _inside(known, lang, hashed)[back]


def _counter(count_some, filters: list, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = [np.frombuffer(zlib.decompress(held.value), np.uint8) for held in filters]
        waiting, size = defaultdict(list), 0

        def count() -> Iterator[pa.RecordBatch]:
            for lang, texts in waiting.items():
                for phrases, length, often in count_some(lang, texts, *bits, longest):
                    columns = [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string())]
                    columns += [pa.array(np.full(len(phrases), length, np.int32)), pa.array(often.astype(np.int64))]
                    found = pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "occurrences"])
                    yield from (found.slice(at, SENT_ROWS) for at in range(0, len(found), SENT_ROWS))

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                waiting[lang].append(text.as_py())
                size += len(waiting[lang][-1])
                if size >= SLICE:
                    yield from count()
                    waiting, size = defaultdict(list), 0
        yield from count()

    return run


def count_phrases(texts: DataFrame, longest: int, count_some, *filters: np.ndarray) -> DataFrame:
    """Sums over ``texts(lang, text)`` of what ``count_some`` finds; the empty phrase counts the words of a language."""
    sent = [texts.sparkSession.sparkContext.broadcast(zlib.compress(bits.tobytes(), 1)) for bits in filters]
    # Tasks have merged what repeats, so rows are dealt out before Spark groups them, not after.
    found = texts.mapInArrow(_counter(count_some, sent, longest), OCCURRENCES).repartition("lang", "phrase")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("occurrences").alias("occurrences"))


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = defaultdict(list)
        for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").cast(pa.binary()).to_pylist()):
            words = phrase.split(b" ")
            alike[lang, len(words)].append(words)
        for (lang, length), phrases in alike.items():
            first, *others = map(_hashes, zip(*phrases))
            run = reduce(lambda held, at: mix(held + others[at - 2], at), range(2, length + 1), first)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(_places(lang, run)).astype(np.int64))], ["place"])


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BYTES`` that has all ``phrases(lang, phrase)``, and some others by chance.

    Its blocks are filled by tasks; the driver gets ``FILTER_BYTES`` at most.
    """

    def block(group: pa.Table) -> pa.Table:
        own = np.zeros(BLOCK_BYTES * 8, np.uint8)
        own[group.column("place").to_numpy() % len(own)] = 1
        return pa.table({"block": [group.column("block")[0].as_py()], "bits": [np.packbits(own, bitorder="little").tobytes()]})

    places = phrases.select("lang", "phrase").mapInArrow(_bits, "place long").distinct()
    blocks = places.withColumn("block", F.floor(F.col("place") / (BLOCK_BYTES * 8))).groupBy("block").applyInArrow(block, "block long, bits binary")
    bits = np.zeros(FILTER_BYTES, np.uint8)
    for row in blocks.collect():
        bits[row.block * BLOCK_BYTES : (row.block + 1) * BLOCK_BYTES] = np.frombuffer(row.bits, np.uint8)
    return bits


def proposed_phrases(sample: DataFrame, least: int, longest: int, folder: str) -> DataFrame:
    """The words and phrases of up to ``longest`` words that occur ``least`` times in ``sample``, one length a pass."""
    often = None
    for length in range(1, longest + 1):
        known = np.zeros(FILTER_BYTES, np.uint8) if often is None else phrase_filter(often)
        counts = count_phrases(sample, length, _counted, known).where((F.col("occurrences") >= least) & (F.col("words") > 0))
        often = materialize(counts.select("lang", "phrase"), f"{folder}/{length}")
    return often


def frequent_phrases(texts: DataFrame, least: int, longest: int, folder: str, proposed: DataFrame) -> DataFrame:
    """Exact counts of all phrases of ``texts(lang, text)`` that occur ``least`` times or more.

    They don't depend on what is ``proposed``, only the time does.  Returns ``lang, phrase, words,
    occurrences``, and for each language its number of words beside the empty phrase.
    """
    often, known = (F.col("occurrences") >= least) | (F.col("words") == 0), phrase_filter(proposed)
    found = materialize(count_phrases(texts, longest, _counted, known).where(often), f"{folder}/proposed")
    missed = found.where(F.col("words").between(1, longest - 1)).join(proposed, ["lang", "phrase"], "left_anti")
    missed = phrase_filter(missed)
    if not missed.any():
        return found
    return found.union(materialize(count_phrases(texts, longest, _around, known, missed).where(often), f"{folder}/missed"))


def _parts(words: Column, longest: int) -> Column:
    """Both parts of each cut of a phrase: after how many words, whether it is the first part, and the part."""
    part = lambda at, start, size: F.concat_ws(" ", F.slice(words, start, size))
    cuts = F.sequence(F.lit(1), F.size(words) - 1)
    both = lambda at: F.array(
        F.struct(at.alias("cut"), F.lit(True).alias("first"), part(at, F.lit(1), at).alias("part")),
        F.struct(at.alias("cut"), F.lit(False).alias("first"), part(at, at + 1, F.size(words) - at).alias("part")),
    )
    return F.flatten(F.transform(cuts, both))


def scored_phrases(counts: DataFrame, longest: int) -> DataFrame:
    """Each phrase of two words or more with its weakest cut: ``lang, phrase, words, a, l, r, score``."""
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("occurrences").alias("a"))
    parts = phrases.select("*", F.inline(_parts(F.split("phrase", " "), longest)))
    of = counts.where("words > 0").select("lang", F.col("phrase").alias("part"), "occurrences")
    side = lambda cut, first: F.max(F.when((F.col("cut") == cut) & (F.col("first") == first), F.col("occurrences")))
    cuts = range(1, longest)
    wide = parts.join(of, ["lang", "part"]).groupBy("lang", "phrase", "words", "a").agg(*(side(k, first).alias(f"{'rl'[first]}{k}") for k in cuts for first in (True, False)))
    # Products may exceed 64 bits.
    score = lambda k: F.expr(f"cast(a as decimal(20, 0)) * 2000000 div (cast(l{k} as decimal(20, 0)) + r{k})")
    scores = F.array(*(F.when(F.col(f"l{k}").isNotNull(), F.struct(score(k).alias("score"), F.lit(k).alias("cut"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))) for k in cuts))
    weakest = F.array_min(F.filter(scores, F.isnotnull))
    return wide.withColumn("weakest", weakest).select("lang", "phrase", "words", "a", "weakest.l", "weakest.r", "weakest.score")


def independent_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drops phrases of which ``percent`` or more of the occurrences lie in one longer phrase."""
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size(words) - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda start: F.concat_ws(" ", F.slice(words, start, size))),
    ))
    longer = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return phrases.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * percent)).drop("longer")


def mine_collocations(
    docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, percent: int = 80, share: float = 0.2
) -> DataFrame:
    """The ``top`` phrases of each language of ``docs(text, lang)`` whose words belong together.

    Phrases are runs of 2 to ``longest`` words within a piece of text; pieces end at ``.,;:!?``
    and line ends, words at blanks and tabs; A-Z count as lower case.  Counted are all
    occurrences, overlapping ones and those in repeated rows included.

    A phrase with ``a`` >= ``least`` occurrences is cut in two where that gives the lowest
    score ``floor(2000000 a / (l + r))``, ties at the first cut; ``l`` and ``r`` are the parts'
    occurrences.  Phrases that occur to ``percent`` or more within one longer phrase are left out.
    Returns ``lang, rank, phrase, a, l, r, n, score``, with ``n`` words in the language.

    A null text counts as empty, a null language as ``und``; other columns are ignored, and an
    empty table gives an empty result.  ``share`` of the rows proposes phrases; it changes the
    time that a run takes, never its result.
    """
    folder = new_run_path(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).where(F.length("text") > 0)
    # Half of what is to be expected in the sample, so that it misses few frequent phrases.
    sample = proposed_phrases(texts.sample(share, seed=11), max(1, int(least * share / 2)), longest - 1, f"{folder}/sample")
    counts = frequent_phrases(texts, least, longest, f"{folder}/counts", sample)
    phrases = independent_phrases(materialize(scored_phrases(counts, longest), f"{folder}/scores"), percent)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part of a language, then the best of these.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    ranked = lambda rows, *by: rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *by).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    best = ranked(ranked(phrases.withColumn("part", part), "part"))
    totals = counts.where("words = 0").select("lang", F.col("occurrences").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
