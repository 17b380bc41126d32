"""Samples distinct segmentations of texts into SentencePiece pieces, and decodes them.

A text's segmentations are the paths through a lattice of pieces.  Their perturbed
log-probabilities, each with Gumbel noise, are searched best first without listing them: the
first path is a plain sample, and what is left is split into regions of paths that leave it
at a given piece.  A region's mass gives the law of its best perturbed score, so the search
always opens the region that holds the next best path.  The first k paths are a sample
without replacement.

Pieces never cross a blank, so lattices are built once for each distinct word of a batch,
for all words together.  A piece's probability falls with its rank in the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.shingles import mix

BLANK = "▁"
# Characters whose lattices are held at once.
CHARACTERS = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """The pieces of a SentencePiece model with byte fallback, and their log-probabilities."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces = [model.id_to_piece(k) for k in range(len(model))]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        special = {k for k in range(len(model)) if model.is_control(k) or model.is_unknown(k) or model.is_byte(k)}
        usable = [k for k in range(len(model)) if k not in special and BLANK not in self.pieces[k][1:]]
        mass = np.log((1 / np.arange(1, len(usable) + 1)).sum())
        self.by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        rank = {k: -np.log(r + 1) - mass for r, k in enumerate(usable)}
        self.rare = float(min(rank.values())) - 1  # for each byte of a character without a piece
        longest = max(len(self.pieces[k]) for k in usable)
        starts: list[set[str]] = [{self.pieces[k][:n] for k in usable if len(self.pieces[k]) >= n} for n in range(1, longest + 1)]
        for n in range(1, longest + 1):
            own = {self.pieces[k]: k for k in usable if len(self.pieces[k]) == n}
            texts = sorted(starts[n - 1])
            hashes = running_hashes(texts, n)
            order = np.argsort(hashes)
            ids = np.array([own.get(t, -1) for t in texts], np.int32)[order]
            scores = np.array([rank[own[t]] if t in own else 0.0 for t in texts])[order]
            self.by_length.append((hashes[order], ids, scores))

    def decode(self, ids) -> str:
        """The text that the pieces spell."""
        parts, raw = [], bytearray()
        first_byte = int(self.byte_ids[0])
        for k in ids:
            if first_byte <= k < first_byte + 256:
                raw.append(k - first_byte)
                continue
            if raw:
                parts.append(raw.decode("utf-8", "replace"))
                raw.clear()
            parts.append(self.pieces[k])
        return ("".join(parts) + raw.decode("utf-8", "replace")).replace(BLANK, " ")[1:]


def running_hashes(texts: list[str], length: int) -> np.ndarray:
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).reshape(len(texts), length).astype(np.uint64)
    value = np.zeros(len(texts), np.uint64)
    for k in range(length):
        value = value * _BASE + codes[:, k]
    return value


class Lattice:
    """All pieces of some words: edges by start, the longest first, and how likely each is."""

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        text = "".join(words)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        self.starts = ends - lengths
        left = np.repeat(ends, lengths) - np.arange(len(codes))  # characters up to the word's end
        found, value, at = [], np.zeros(len(codes), np.uint64), np.arange(len(codes))
        for n, (hashes, ids, scores) in enumerate(vocabulary.by_length, 1):
            alive = left[at] >= n
            at, value = at[alive], value[alive]
            value = value * _BASE + codes[at + n - 1]
            place = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
            alive = hashes[place] == value
            at, value, place = at[alive], value[alive], place[alive]
            whole = ids[place] >= 0
            found.append((at[whole], np.full(int(whole.sum()), n), ids[place[whole]], scores[place[whole]]))
        known = np.zeros(len(codes), bool)
        known[found[0][0]] = True
        bare = np.flatnonzero(~known)  # spelled by bytes; if by several, the id holds the character
        width = 1 + (codes[bare] > 0x7F) + (codes[bare] > 0x7FF) + (codes[bare] > 0xFFFF)
        own = np.where(width == 1, vocabulary.byte_ids[codes[bare] & 0xFF], -codes[bare].astype(np.int32) - 1)
        found.append((bare, np.ones(len(bare), np.int64), own, vocabulary.rare * width))
        # Longer pieces first: they are mostly the likelier ones, and a walk tries them in order.
        start, size, ids, score = (np.concatenate(column) for column in zip(*reversed(found)))
        order = np.argsort(start, kind="stable")
        start, self.size, self.ids, score = start[order], size[order], ids[order], score[order]
        self.first = np.searchsorted(start, np.arange(len(codes) + 1))
        self.single = np.repeat(np.diff(self.first) == 1, np.diff(self.first))

        # Log-mass of all paths from a character to its word's end, nearest to the end first.
        far = left[start]
        order = np.argsort(far.astype(np.uint16) if len(far) and far.max() < 1 << 16 else far, kind="stable")
        far, node, score = far[order], start[order], score[order]
        follow = node + self.size[order]
        mass = np.zeros(len(codes) + 1)
        bounds = np.append(np.flatnonzero(np.diff(node, prepend=-1)), len(node))
        steps = np.flatnonzero(np.diff(far[bounds[:-1]], prepend=0, append=-1))
        for a, b in zip(steps[:-1], steps[1:]):
            low, high = bounds[a], bounds[b]
            # Where a piece ends its word, ``left`` counts down to it and nothing is to be added.
            inner = follow[low:high]
            score[low:high] += np.where(self.size[order[low:high]] == far[low:high], 0.0, mass[inner])
            mass[node[bounds[a:b]]] = np.logaddexp.reduceat(score[low:high], bounds[a:b] - low)
        self.chance = np.empty(len(node))
        self.chance[order] = np.exp(score - mass[node])
        self.over = np.zeros(len(codes) + 1, bool)
        self.over[self.starts] = True  # arriving at a word's start means the one before is done
        self.over[-1] = True


def _uniform(seed: np.ndarray) -> np.ndarray:
    """Reproducible numbers in (0, 1) from 64-bit seeds."""
    return ((mix(seed) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def _walk(lattice: Lattice, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Samples a path from each node to the end of its word: edges, and how many per node."""
    active, at, seed = np.arange(len(nodes)), nodes.copy(), seeds.copy()
    steps, counts = [], np.zeros(len(nodes), np.int64)
    while len(active):
        seed = mix(seed, 11)
        edge, u = lattice.first[at], _uniform(seed)
        far = np.flatnonzero(u >= lattice.chance[edge])
        stop = lattice.first[at + 1] - 1
        while len(far):
            u[far] -= lattice.chance[edge[far]]
            far = far[edge[far] < stop[far]]  # rounding may leave a little above the last one
            edge[far] += 1
            far = far[u[far] >= lattice.chance[edge[far]]]
        steps.append((active, edge))
        counts[active] += 1
        at = at + lattice.size[edge]
        more = ~lattice.over[at]
        active, at, seed = active[more], at[more], seed[more]
    path = np.empty(int(counts.sum()), np.int64)
    offset = np.cumsum(counts) - counts
    for k, (who, edge) in enumerate(steps):
        path[offset[who] + k] = edge
    return path, counts


def _regions(lattice: Lattice, path: np.ndarray, words: np.ndarray, score: float, seed: np.uint64, start: int, barred: tuple) -> dict:
    """The regions left by ``path`` from step ``start`` on, with the best perturbed score of each.

    Maxima of Gumbel noise over a region follow a Gumbel law at its log-mass; they are drawn
    under the condition that none exceeds the path's own score.
    """
    length = 256
    while True:
        head = path[: start + length]
        chance = lattice.chance[head]
        logs = np.log(chance)
        before = np.cumsum(logs) - logs
        # Regions further on hold less than double precision can add to those so far.
        if len(head) == len(path) or before[-1] < before[start] - 45:
            break
        length *= 4
    others = np.maximum(1 - chance[start:], 0)
    if barred:
        others[0] = max(others[0] - lattice.chance[list(barred)].sum(), 0)
    others[lattice.single[head[start:]]] = 0
    others[others < 1e-15] = 0
    with np.errstate(divide="ignore", over="ignore"):
        mass = before[start:] + np.log(others)
        noise = -np.log(_uniform(seed + np.arange(start, len(head)).astype(np.uint64)))
        best = -np.logaddexp(-score, np.log(noise) - mass)
    return {"path": path, "words": words, "start": start, "barred": barred, "best": best}


def sample_segmentations(texts: list[str], seeds: np.ndarray, count: int, vocabulary: Vocabulary) -> Iterator[tuple]:
    """For each text up to ``count`` distinct paths: text, rank, ids, log-probability, inclusion.

    The inclusion score is the probability that the path's perturbed score exceeds the best
    one that was left out; 1 / inclusion weights a sample to stand for all segmentations.
    """
    split = [(" " + text).replace(" ", " " + BLANK).split(" ")[1:] for text in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    distinct = {word: k for k, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    codes = np.fromiter(map(distinct.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
    lattice = Lattice(list(distinct), vocabulary)
    nodes = lattice.starts[codes]
    begin = np.cumsum(sizes) - sizes
    number = np.arange(len(codes)) - np.repeat(begin, sizes)
    word_seeds = mix(np.repeat(seeds, sizes) + number.astype(np.uint64), 3)
    path, lengths = _walk(lattice, nodes, word_seeds)
    cuts = np.concatenate([[0], np.cumsum(lengths)])
    queue, results = [], []
    for k in range(len(texts)):
        first, last = begin[k], begin[k] + sizes[k]
        own = path[cuts[first] : cuts[last]]
        score = -np.log(-np.log(_uniform(seeds[k : k + 1] + np.uint64(1))[0]))
        results.append([(own, score)])
        queue.append([_regions(lattice, own, lengths[first:last], score, mix(seeds[k : k + 1], 5)[0], 0, ())])

    for rank in range(1, count):
        chosen = []
        for k, regions in enumerate(queue):
            best = max(range(len(regions)), key=lambda r: regions[r]["best"].max())
            region = regions[best]
            step = int(region["best"].argmax())
            if len(results[k]) == rank and region["best"][step] > -np.inf:
                chosen.append((k, region, step))
        # The new paths leave the old ones at one edge; all their further words are drawn together.
        heads, nodes_left, seeds_left, parts = [], [], [], []
        for k, region, step in chosen:
            at = region["start"] + step
            old = region["path"]
            barred = (int(old[at]), *(region["barred"] if step == 0 else ()))
            node = int(np.searchsorted(lattice.first, old[at], "right")) - 1
            options = np.setdiff1d(np.arange(lattice.first[node], lattice.first[node + 1]), barred)
            weights = np.cumsum(lattice.chance[options])
            seed = mix(seeds[k : k + 1] + np.uint64(rank), 7)
            edge = options[min(int(np.searchsorted(weights, _uniform(seed)[0] * weights[-1], "right")), len(options) - 1)]
            word = int(np.searchsorted(np.cumsum(region["words"]), at, "right"))
            follow = node + lattice.size[edge]
            tail = nodes[begin[k] + word + 1 : begin[k] + sizes[k]]
            inner = [] if lattice.over[follow] else [follow]
            heads.append((at, edge, barred, word, len(inner)))
            nodes_left.append(np.concatenate([np.array(inner, np.int64), tail]))
            seeds_left.append(mix(seed[0] + np.arange(len(inner) + len(tail)).astype(np.uint64), 9))
            parts.append(len(inner) + len(tail))
        if not chosen:
            break
        drawn, drawn_lengths = _walk(lattice, np.concatenate(nodes_left), np.concatenate(seeds_left))
        drawn_cuts = np.concatenate([[0], np.cumsum(drawn_lengths)])
        place = 0
        for (k, region, step), (at, edge, barred, word, inner), size in zip(chosen, heads, parts):
            own_lengths = drawn_lengths[place : place + size]
            new = np.concatenate([region["path"][:at], [edge], drawn[drawn_cuts[place] : drawn_cuts[place + size]]])
            place += size
            done = int(region["words"][:word].sum())
            words = np.concatenate([region["words"][:word], [at - done + 1 + int(own_lengths[:inner].sum())], own_lengths[inner:]])
            score = float(region["best"][step])
            region["best"][step] = -np.inf
            results[k].append((new, score))
            queue[k].append(_regions(lattice, new, words, score, mix(seeds[k : k + 1] + np.uint64(rank), 13)[0], at, barred))

    for k, found in enumerate(results):
        left_out = max(region["best"].max() for region in queue[k])
        for rank, (own, _) in enumerate(found):
            log_chance = float(np.log(lattice.chance[own]).sum())
            inclusion = 1.0 if left_out == -np.inf else float(-np.expm1(-np.exp(min(log_chance - left_out, 700.0))))
            yield k, rank, _spelled(lattice.ids[own], vocabulary), log_chance, inclusion


def _spelled(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Replaces characters without a piece by the ids of their bytes."""
    bare = np.flatnonzero(ids < 0)
    if not len(bare):
        return ids
    spelled = [vocabulary.byte_ids[list(chr(-int(ids[k]) - 1).encode("utf-8", "surrogatepass"))] for k in bare]
    sizes = np.ones(len(ids), np.int64)
    sizes[bare] = [len(s) for s in spelled]
    out = np.repeat(ids, sizes)
    out[np.repeat(ids < 0, sizes)] = np.concatenate(spelled)
    return out


SCHEMA = "doc_id long, sample int, ids array<int>, log_probability double, inclusion double"


def _encoder(model_file: str, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = None
        for batch in batches:
            vocabulary = vocabulary or Vocabulary(model_file)
            keys, sizes = batch.column("doc_id"), pc.utf8_length(batch.column("text")).to_numpy()
            seeds = batch.column("seed").to_numpy().view(np.uint64)
            at = 0
            while at < len(sizes):
                stop = at + max(1, int(np.searchsorted(np.cumsum(sizes[at:]), CHARACTERS, "right")))
                texts = batch.column("text").slice(at, stop - at).to_pylist()
                found = list(sample_segmentations(texts, seeds[at:stop], count, vocabulary))
                rows, ranks, ids, chances, inclusions = zip(*found)
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.take(pa.array(np.array(rows) + at)), pa.array(ranks, pa.int32()),
                        pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32)),
                        pa.array(chances), pa.array(inclusions),
                    ],
                    names=["doc_id", "sample", "ids", "log_probability", "inclusion"],
                )
                at = stop

    return run


def encode_samples(docs: DataFrame, model_file: str, count: int = 2, seed: int = 0) -> DataFrame:
    """Samples ``count`` distinct segmentations of every text of ``docs(doc_id, text)``.

    Returns a row per sample: ``doc_id, sample`` (0, 1, ...), ``ids, log_probability,
    inclusion``.  A text with fewer segmentations gets all it has; a null or empty text has
    one, a lone blank marker.  Decoding gives
    back the exact text, except that a blank marker within a text becomes a blank.  The draw depends on ``seed`` and ``doc_id`` alone (on the text
    where that is null), so a repeated task or row gives the same samples.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    key = F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.xxhash64("text")))
    return rows.withColumn("seed", key).mapInArrow(_encoder(model_file, count), SCHEMA)


def decode_samples(samples: DataFrame, model_file: str) -> DataFrame:
    """Replaces ``ids`` by the ``text`` they spell; other columns stay. Null ids give null."""
    names = [c for c in samples.columns if c not in ("ids", "text")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = None
        for batch in batches:
            vocabulary = vocabulary or Vocabulary(model_file)
            yield batch[names].assign(text=[None if ids is None else vocabulary.decode(ids.tolist()) for ids in batch["ids"]])

    schema = samples.select(*names, F.lit("").alias("text")).schema
    return samples.select(*names, "ids").mapInPandas(run, schema)
