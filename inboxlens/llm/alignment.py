"""Which tokens of two tokenizers cover the same text.

Two token sequences over one text share some of their cuts.  ``shared_groups`` finds them by
divide and conquer: a common end near the middle splits both sequences, and each half is
treated alike until a part has no common end inside.  Such a part is a group: the least run of
tokens that both tokenizers spell completely.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.stretches import Remembered, cut, is_byte_level, slices
from inboxlens.sources.storage import materialize, new_run_path

BLANK = "▁"
SUMS = ["n_links", "n_best", "count_sum"]
ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<long>, times array<int>"


def shared_groups(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int, int, int]]:
    """Groups ``(first a, end a, first b, end b)`` in order, for two ascending lists with one last end.

    The cut is the first common end from the middle token of ``a`` on, or else the last one
    before it; each end is looked up in ``b`` by bisection.
    """
    groups, waiting = [], [(0, len(a_ends), 0, len(b_ends))] if a_ends else []
    while waiting:
        a, a_to, b, b_to = group = waiting.pop()
        if a_to - a > 1 and b_to - b > 1:
            middle = (a + a_to - 1) // 2
            for at in chain(range(middle, a_to - 1), range(middle - 1, a - 1, -1)):
                to = bisect_left(b_ends, a_ends[at], b, b_to)
                if b_ends[to] == a_ends[at]:
                    waiting += (at + 1, a_to, to + 1, b_to), (a, at + 1, b, to + 1)
                    break
            else:
                groups.append(group)
        else:
            groups.append(group)
    return groups


def overlaps(a_ends: list[int], b_ends: list[int], group: tuple[int, int, int, int]) -> Iterator[tuple[int, int]]:
    """All pairs of tokens in a group that have text in common."""
    a, a_to, b, b_to = group
    while a < a_to and b < b_to:
        yield a, b
        a_end, b_end = a_ends[a], b_ends[b]
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes, in ascending order, for
    the characters from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + at): byte for at, byte in enumerate(hidden)}


class Aligned(NamedTuple):
    """The alignment of a text or a part of it; ``links`` holds a pair of ids in each 64-bit number."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


class Aligner:
    """Aligns a byte-level tokenizer (a) with a piece tokenizer (b) that adds a blank in front."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a, self.b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self.a.encode_special_tokens = True  # their names inside a text are plain text
        self.a.no_truncation()
        self.a.no_padding()
        letters = byte_letters()
        self.a_bytes = {at: bytes(map(letters.__getitem__, entry)) for entry, at in self.a.get_vocab(with_added_tokens=False).items() if letters.keys() >= {*entry}}
        pieces = [self.b.id_to_piece(at) for at in range(len(self.b))]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(at) else p.replace(BLANK, " ").encode() for at, p in enumerate(pieces)]
        self.known = Remembered(self._encoded) if is_byte_level(self.a) and not any(BLANK in p.lstrip(BLANK) for p in pieces) else None

    def _encoded(self, texts: list[str]) -> Iterator[Aligned | None]:
        """Aligns texts that begin with a blank; None where a tokenizer doesn't give the text back."""
        a_ids = (found.ids for found in self.a.encode_batch_fast(texts, add_special_tokens=False))
        b_ids = self.b.encode([text[1:] for text in texts], num_threads=1)
        alone = [self.b.piece_to_id(BLANK)]  # an empty text gets no blank in front
        for text, a, b in zip(texts, a_ids, b_ids):
            yield self._aligned(text.encode(), a, b or alone)

    def _aligned(self, text: bytes, a: list[int], b: list[int]) -> Aligned | None:
        a_parts, b_parts = [*map(self.a_bytes.get, a)], [*map(self.b_bytes.__getitem__, b)]
        if None in a_parts or b"".join(a_parts) != text or b"".join(b_parts) != text:
            return None
        a_ends, b_ends = [*accumulate(map(len, a_parts))], [*accumulate(map(len, b_parts))]
        groups, shown, links = shared_groups(a_ends, b_ends), [], array("q")
        for group in groups:
            i, j, k, m = group
            if j - i == m - k == 1:
                shown.append(f"{a[i]}|{b[k]}")
                links.append(a[i] << 32 | b[k])
            else:
                shown.append(f"{','.join(map(str, a[i:j]))}|{','.join(map(str, b[k:m]))}")
                links.extend([a[x] << 32 | b[y] for x, y in overlaps(a_ends, b_ends, group)])
        return Aligned(len(a), len(b), len(groups), ";".join(shown), links.tobytes())

    def align(self, texts: list[str]) -> Iterator[Aligned]:
        """Aligns whole texts with a blank in front; empty ones and those not given back have no tokens."""
        none = Aligned(0, 0, 0, "", b"")
        if self.known is None:
            yield from (found if text and found else none for text, found in zip(texts, self._encoded([" " + text for text in texts])))
            return
        split = [cut(" " + text) for text in texts]
        self.known.learn({*chain.from_iterable(split)})
        for text, stretches in zip(texts, split):
            parts = [*map(self.known.__getitem__, stretches)]
            if not text:
                yield none
            elif None in parts:
                yield next(self._encoded([" " + text])) or none
            else:
                n_a, n_b, n_groups, groups, links = zip(*parts)
                yield Aligned(sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links))


def _aligner(byte_file: str, piece_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_file, piece_file)
        for part, texts in slices(batches):
            found, links, times, ends = [], [], [], [0]
            for aligned in aligner.align(texts):
                own, often = np.unique(np.frombuffer(aligned.links, np.int64), return_counts=True)
                found.append(aligned[:4])
                links.append(own)
                times.append(often.astype(np.int32))
                ends.append(ends[-1] + len(own))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x))) for x in (links, times)]
            counts = [pa.array(x, kind) for x, kind in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
            names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links", "times"]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts, *lists], names)

    return run


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Aligns the tokens of every text of ``docs(doc_id, text)`` under two tokenizers.

    Returns per row ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of both in order), and ``links`` with ``times``: the
    distinct pairs of ids with text in common, ``a`` in the upper 32 bits, and how often each
    occurs.

    Both see a blank in front of the text.  Texts that are null or empty, or that a tokenizer
    doesn't give back byte for byte, have no tokens.  Texts are cut into stretches where both
    tokenizers cut; equal stretches are aligned once per task.  Rows are treated one by one, so
    repeated rows and null ids stay as they are; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_aligner(byte_file, piece_file), f"doc_id {kind}, {ALIGNED}")


def _looked_up(table):
    """Sums over the links that ``table`` has; the others are handed on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, is_best = table.value
        for batch in batches:
            links, times = batch.column("links"), batch.column("times").flatten().to_numpy().astype(np.int64)
            lengths = links.value_lengths().to_numpy()
            flat, ends = links.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)])
            at = np.minimum(np.searchsorted(keys, flat), max(len(keys) - 1, 0))
            held = keys[at] == flat if len(keys) else np.zeros(len(flat), bool)
            part = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
            known = (part(np.where(held, times * values[at], 0)) if len(keys) else np.zeros(len(batch), np.int64) for values in (is_best, docs))
            rest = pa.array(np.concatenate([[0], np.cumsum(part(~held))]), pa.int32())
            lists = [pa.ListArray.from_arrays(rest, pa.array(x[~held])) for x in (flat, times)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, (part(times), *known)), *lists], ["row", *SUMS, "links", "times"])

    return run


def with_link_counts(aligned: DataFrame, common_links: int = 1_000_000) -> DataFrame:
    """Adds to rows of ``align_tokens`` how established their links are in the whole corpus.

    A pair's count is the number of rows that hold it linked.  Adds ``n_links``, ``count_sum``
    (the counts of all links added up) and ``n_best`` (links whose count is the highest of their
    ``a`` id, ties included); ``links`` and ``times`` are left out.

    The most common pairs, ``common_links`` at most, are looked up in a table that every task
    holds; they make up nearly all links.  The rest is joined to its counts.
    """
    spark, folder = aligned.sparkSession, new_run_path(aligned.sparkSession, "alignments")
    rows = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), f"{folder}/rows")
    counts = rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("docs"))
    counts = materialize(counts, f"{folder}/counts")
    # One row for each id of the vocabulary at most.
    best = counts.groupBy(F.shiftright("link", 32).alias("a")).agg(F.max("docs").alias("best"))
    counts = counts.withColumn("a", F.shiftright("link", 32)).join(F.broadcast(best), "a")
    counts = counts.select("link", "docs", (F.col("docs") == F.col("best")).cast("long").alias("is_best"))

    left, least = common_links, None
    for size in counts.groupBy(F.floor(F.log2("docs")).alias("power")).count().orderBy(F.desc("power")).collect():  # 64 rows at most
        left -= size["count"]
        if left < 0:
            break
        least = size.power
    common = counts.where(F.floor(F.log2("docs")) >= F.lit(least)).toPandas().sort_values("link")
    table = spark.sparkContext.broadcast([common[c].to_numpy(np.int64) for c in ("link", "docs", "is_best")])

    schema = "row long, n_links long, n_best long, count_sum long, links array<long>, times array<long>"
    sums = materialize(rows.select("row", "links", "times").mapInArrow(_looked_up(table), schema), f"{folder}/sums")
    rest = sums.select("row", F.explode(F.arrays_zip("links", "times")).alias("rare")).select("row", F.col("rare.links").alias("link"), F.col("rare.times").alias("times"))
    found = rest.join(counts, "link").select("row", F.lit(0), F.col("times") * F.col("is_best"), F.col("times") * F.col("docs"))
    sums = sums.select("row", *SUMS).union(found).groupBy("row").agg(*(F.sum(name).alias(name) for name in SUMS))
    return rows.drop("links", "times").join(sums, "row").drop("row")
