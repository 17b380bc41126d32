"""Token ids of documents in compact binary files, and back.

A file holds the id streams of documents in ascending ``doc_id`` order, cut into blocks of
``BLOCK`` ids that are packed by ``simple8b``.  An index at the end gives each block's first
word and each document's id and length, so a reader can decode any block on its own.

    magic | words of block 0, 1, ... | first word of each block and the end | doc ids |
    doc id present (bytes) | ids per document | number of blocks, of documents | magic
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm import simple8b
from inboxlens.llm.alignment import byte_letters
from inboxlens.llm.files import new_file, open_input, open_output

MAGIC = b"TOKIDS08"
BLOCK = 1 << 16
# Words remembered by a task before it starts anew, and characters encoded at once.
WORDS_KEPT = 1_000_000
CHARACTERS = 2_000_000


class WordEncoder:
    """Encodes texts by a tokenizer of separate words, each distinct word once."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {}
        # Whether the tokenizer's model gets letters, and the marks behind them, as two runs of bytes.
        split = self.tokenizer.pre_tokenizer
        self.by_runs = split is not None and [run for run, _ in split.pre_tokenize_str("é.,")] == ["Ã©", ".,"]
        self.letters = {byte: letter for letter, byte in byte_letters().items() if byte != ord(" ")}

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size > CHARACTERS:
                yield from self._encoded(held)
                held, size = [], 0
        if held:
            yield from self._encoded(held)

    def _encoded(self, texts: list[str]) -> Iterator[np.ndarray]:
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(distinct) > WORDS_KEPT:
            self.known = {}
        self._learn([word for word in distinct if word not in self.known])
        ids = [self.known[word] for word in distinct]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        ids, starts = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(lengths) - lengths
        places = words.indices.to_numpy()
        ends = np.append(0, np.cumsum(lengths[places]))
        # Each word's ids lie together; its place among them is that in the texts, shifted.
        found = ids[np.repeat(starts[places] - ends[:-1], lengths[places]) + np.arange(ends[-1])]
        bounds = ends[split.offsets.to_numpy()].tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield found[start:end]

    def _learn(self, words: list[str]) -> None:
        """Adds the ids of new words.

        Letters with marks behind them ("end.)") are two runs to the tokenizer.  The runs of letters
        are normalized together, and each distinct result goes to its model once.
        """
        stems = {word: word.rstrip(punctuation) for word in words} if self.by_runs else {}
        stems = {word: stem for word, stem in stems.items() if stem.isalpha()}
        new = [stem for stem in set(stems.values()) if stem not in self.known]
        normal = " ".join(new)
        if self.tokenizer.normalizer is not None:
            normal = self.tokenizer.normalizer.normalize_str(normal)
        # Some letters, like İ, end in a mark once they are normalized; their words are encoded whole.
        forms = {stem: form for stem, form in zip(new, normal.split(" ")) if form.isalpha()}
        stems = {word: stem for word, stem in stems.items() if stem in forms or stem in self.known}
        distinct = [*set(forms.values())]
        spelled = " ".join(distinct).encode().decode("latin-1").translate(self.letters).split(" ")
        model = self.tokenizer.model
        ids = {form: array("I", [token.id for token in model.tokenize(run)]).tobytes() for form, run in zip(distinct, spelled)}
        self.known.update((stem, ids[form]) for stem, form in forms.items())

        marks = {word[len(stem) :] for word, stem in stems.items()}
        whole = [word for word in {*marks, *(word for word in words if word not in stems)} if word not in self.known]
        for word, found in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()
        for word, stem in stems.items():
            self.known[word] = self.known[stem] + self.known[word[len(stem) :]]


def _writer(folder: str, tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, name, out = None, None, None
        starts, doc_ids, lengths, pending, waiting = [0], [], [], [], 0

        def write(ids: np.ndarray) -> None:
            words = simple8b.encode(ids)
            out.write(words.astype("<u8").tobytes())
            starts.append(starts[-1] + len(words))

        for batch in batches:
            if encoder is None and len(batch):
                encoder, name = WordEncoder(tokenizer_file), new_file(folder, ".tok")
                out = open_output(name)
                out.write(MAGIC)
            for doc_id, own in zip(batch["doc_id"], encoder.encode(batch["text"]) if len(batch) else ()):
                ids = np.append(own, np.uint32(end_id))
                doc_ids.append(doc_id)
                lengths.append(len(ids))
                pending.append(ids)
                waiting += len(ids)
                if waiting >= BLOCK:
                    ids = np.concatenate(pending)
                    full = len(ids) // BLOCK * BLOCK
                    for at in range(0, full, BLOCK):
                        write(ids[at : at + BLOCK])
                    pending, waiting = [ids[full:]], len(ids) - full
        if out is None:
            return
        if waiting:
            write(np.concatenate(pending))
        present = ~pd.isna(pd.Series(doc_ids, dtype="object")).to_numpy()
        keys = np.array([int(d) if p else 0 for d, p in zip(doc_ids, present)], "<i8")
        for part in (np.array(starts, "<i8"), keys, present.astype("u1"), np.array(lengths, "<i8")):
            out.write(part.tobytes())
        out.write(np.array([len(starts) - 1, len(keys)], "<i8").tobytes() + MAGIC)
        out.close()
        first = int(keys[present][0]) if present.any() else None
        yield pd.DataFrame({"path": [name], "first": pd.array([first], "Int64"), "ids": [int(sum(lengths))]})

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> list[tuple[str, int]]:
    """Encodes every text and writes the ids under ``folder``, one file per range of ``doc_id``.

    Uses ``doc_id`` and ``text`` of ``docs``.  Each document ends with ``end_id``; a null text
    counts as empty.  Rows without ``doc_id`` come first, rows with the same one are kept in
    the order of their texts.  The tokenizer must drop blanks and keep letters apart
    from punctuation, so that words can be encoded one by one.  Returns the files in order, each with the number of ids in the files before
    it: one small row per file reaches the driver, and an empty table gives no files.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    written = (
        rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .select(F.col("doc_id").cast("string").alias("doc_id"), "text")  # pandas would round large ids beside a null
        .mapInPandas(_writer(folder, tokenizer_file, end_id), "path string, first long, ids long").collect()
    )
    files, before = [], 0
    for row in sorted(written, key=lambda r: (r.first is not None, r.first or 0)):
        files.append((row.path, before))
        before += row.ids
    return files


def _reader(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, start in zip(batch["path"], batch["start"]):
            with open_input(path) as file:
                size = file.size()
                file.seek(size - 24)
                tail = file.read(24)
                blocks, docs = np.frombuffer(tail[:16], "<i8").tolist()
                if tail[16:] != MAGIC:
                    raise ValueError(f"not a complete token file: {path}")
                file.seek(size - 24 - 8 * (blocks + 1) - 17 * docs)
                starts = np.frombuffer(file.read(8 * (blocks + 1)), "<i8")
                keys = np.frombuffer(file.read(8 * docs), "<i8")
                present = np.frombuffer(file.read(docs), "u1").astype(bool)
                lengths = np.frombuffer(file.read(8 * docs), "<i8")
                file.seek(len(MAGIC))
                held, block, rows = np.empty(0, "<u4"), 0, []
                for key, known, length in zip(keys.tolist(), present.tolist(), lengths.tolist()):
                    parts = [held]
                    have = len(held)
                    while have < length:
                        words = np.frombuffer(file.read(8 * int(starts[block + 1] - starts[block])), "<u8")
                        parts.append(simple8b.decode(words).astype("<u4"))
                        have, block = have + len(parts[-1]), block + 1
                    held = np.concatenate(parts) if len(parts) > 1 else held
                    rows.append((key if known else None, start, held[:length].tobytes()))
                    held, start = held[length:], start + length
                    if len(rows) == 1000:
                        yield _frame(rows)
                        rows = []
                yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    doc_ids, starts, ids = zip(*rows) if rows else ((), (), ())
    return pd.DataFrame({"doc_id": pd.array(doc_ids, "Int64"), "start": pd.array(starts, "Int64"), "ids": pd.Series(ids, dtype="object")})


def read_token_files(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """Reads files that ``write_token_files`` returned, one task a file.

    Returns per document ``doc_id``, ``start`` (ids of all documents before it) and ``ids``:
    its ids with the end id, as little-endian unsigned 32-bit integers.
    """
    schema = "path string, start long"
    listed = spark.createDataFrame(spark.sparkContext.parallelize(files, max(1, len(files))), schema)
    return listed.mapInPandas(_reader, "doc_id long, start long, ids binary")
