"""Finds test items in training documents, also where a copy was edited or paraphrased.

One pass over the texts cuts out the passages that share word n-grams with any test item.
Each is paired with all items that it shares an n-gram with, however common that is.  An upper
bound from the shared words drops pairs that cannot score enough, and a Smith-Waterman
alignment scores the others word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from inboxlens.llm.shingles import ngram_hashes

WORD = re.compile(r"\w+")
MATCH, MISMATCH, GAP = 2, -1, -1
# Table cells computed at once when many passages are aligned together.
CELLS = 2_000_000


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation."""
    return " ".join(WORD.findall(text.lower())).encode("utf-8", "replace").split() if text else []


def best_alignments(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of word sequences, pair by pair, and where each best one ends.

    All pairs advance together, one item word at a time; within a row of the table the gap
    chain is a running maximum.
    """
    width, height = max(map(len, passages)), max(map(len, items))
    right, left = np.zeros((len(items), width), np.uint64), np.zeros((len(items), height), np.uint64)
    inside, alive = np.zeros(right.shape, bool), np.zeros(left.shape, bool)
    for k, (item, passage) in enumerate(zip(items, passages)):
        left[k, : len(item)], right[k, : len(passage)] = item, passage
        alive[k, : len(item)], inside[k, : len(passage)] = True, True
    slope = (-GAP * np.arange(width)).astype(np.int32)
    row = np.zeros((len(items), width + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for k in range(height):
        step = np.where((right == left[:, k, None]) & inside, MATCH, MISMATCH)
        new = np.maximum(np.maximum(row[:, :-1] + step, row[:, 1:] + GAP), 0)
        new = np.maximum.accumulate(new + slope, axis=1) - slope
        new *= inside & alive[:, k, None]
        top = new.max(1)
        end = np.where(top > best, new.argmax(1), end)
        best = np.maximum(best, top)
        row[:, 1:] = new
    return best, end


def score_bounds(items: list[np.ndarray], passage: np.ndarray) -> np.ndarray:
    """Upper bounds of the Smith-Waterman scores of items with one passage.

    A passage word inside an alignment costs a point unless the item has it too, and an item
    word matches once at most.
    """
    own, place = np.unique(passage, return_inverse=True)
    words, row = np.concatenate(items), np.repeat(np.arange(len(items)), [len(item) for item in items])
    at = np.minimum(np.searchsorted(own, words), len(own) - 1)
    shared = own[at] == words
    row, at = row[shared], at[shared]
    held = np.zeros((len(items), len(own)), bool)
    held[row, at] = True
    sums = np.zeros((len(items), len(passage) + 1), np.int32)
    np.cumsum(np.where(held[:, place], np.int32(MATCH), np.int32(max(MISMATCH, GAP))), axis=1, out=sums[:, 1:])
    best = (sums - np.minimum.accumulate(sums, axis=1)).max(1)
    return np.minimum(best, MATCH * np.bincount(row, minlength=len(items)))


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _index(texts: list[str], size: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The words of each item, all their n-grams in order, and which items have each of them."""
    words = [plain_words(text) for text in texts]
    grams = [np.unique(ngram_hashes(w, size)) for w in words]
    every, owners = np.concatenate(grams), np.repeat(np.arange(len(texts)), [len(g) for g in grams])
    order = np.argsort(every, kind="stable")
    known, starts = np.unique(every[order], return_index=True)
    return [_codes(w) for w in words], known, np.append(starts, len(every)), owners[order]


def _pairs(text: str | None, index, size: int, reach: int, min_score: float) -> Iterator[tuple[int, np.ndarray, int]]:
    """The stretches of a text around test n-grams, each with every item that it may hold."""
    items, known, starts, owners = index
    words = plain_words(text)
    grams = ngram_hashes(words, size)
    places = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    hits = np.flatnonzero(known[places] == grams)
    if not len(hits):
        return
    for part in np.split(hits, np.flatnonzero(np.diff(hits) > reach) + 1):
        start = max(0, int(part[0]) - reach)
        passage = _codes(words[start : part[-1] + size + reach])
        near = np.unique(np.concatenate([owners[starts[k] : starts[k + 1]] for k in np.unique(places[part])]))
        step = max(1, CELLS // len(passage))
        for some in (near[k : k + step] for k in range(0, len(near), step)):
            own = [items[k] for k in some]
            enough = score_bounds(own, passage) >= min_score * MATCH * np.array([len(item) for item in own])
            yield from ((start, passage, int(k)) for k in some[enough])


def _aligned(pairs: list[tuple], items: list[np.ndarray], ids: list[str | None]) -> pd.DataFrame:
    pairs = sorted(pairs, key=lambda pair: len(pair[2]))
    at, rows = 0, []
    while at < len(pairs):
        stop = at + 1
        while stop < len(pairs) and (stop + 1 - at) * len(pairs[stop][2]) <= CELLS:
            stop += 1
        some = pairs[at:stop]
        best, end = best_alignments([items[k] for *_, k in some], [passage for _, _, passage, _ in some])
        rows += [
            (doc_id, ids[k], score / (MATCH * len(items[k])), start + last)
            for (doc_id, start, _, k), score, last in zip(some, best.tolist(), end.tolist())
        ]
        at = stop
    return pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "last_word"])


def _search(shared, size: int, reach: int, min_score: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, index = shared.value
        pairs, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for start, passage, item in _pairs(text, index, size, reach, min_score):
                    pairs.append((doc_id, start, passage, item))
                    held += len(passage)
                    if held >= CELLS:
                        yield _aligned(pairs, index[0], ids)
                        pairs, held = [], 0
        yield _aligned(pairs, index[0], ids)

    return run


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, gram_words: int = 3,
    items_at_once: int = 100_000,
) -> DataFrame:
    """Pairs of documents and test items they contain, exactly or in an edited form.

    Uses ``doc_id, text`` of ``docs`` and ``item_id, text`` of ``benchmark``.  Returns ``doc_id,
    item_id, score, last_word``: the best alignment's share of a perfect copy's score, of at
    least ``min_score``, and the word of the document at which it ends.

    Every document that shares a run of ``gram_words`` words with an item is held against it,
    however many others share that run, so widespread items are found too, exact or edited.
    Null and blank texts match nothing; an item shorter than such a run is looked up as a
    whole.  Repeated rows of either table give one result per pair of
    ids; rows without ``doc_id`` are reported together under null.  An empty table on either
    side gives an empty result.

    The test set is taken in blocks of about ``items_at_once`` items, so what every task gets
    is bounded whatever its size; each block is one pass over the documents.
    """
    spark = docs.sparkSession
    # Ids travel as text: pandas would round large ones beside a null.
    texts = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    schema = "doc_id string, item_id string, score double, last_word long"
    found = spark.createDataFrame([], schema)
    blocks = -(-items.count() // items_at_once)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        own = [(row.item_id, row.text) for row in own if plain_words(row.text)]
        if own:
            ids, index = [None if item_id is None else str(item_id) for item_id, _ in own], _index([text for _, text in own], gram_words)
            reach = max(map(len, index[0]))
            search = _search(spark.sparkContext.broadcast((ids, index)), gram_words, reach, min_score)
            found = found.union(texts.mapInPandas(search, schema))
    best = F.max_by(F.struct("score", "last_word"), F.struct("score", "last_word")).alias("best")
    return (
        found.where(F.col("score") >= min_score).groupBy("doc_id", "item_id").agg(best)
        .select(F.col("doc_id").cast("long"), F.col("item_id").cast("long"), "best.score", "best.last_word")
    )
