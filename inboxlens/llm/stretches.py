"""Texts cut before blanks, where subword tokenizers always cut too.

No token of a byte-level tokenizer, and none of a piece vocabulary without inner blanks, reaches
from a visible character into the blank behind it.  Texts can therefore be encoded stretch by
stretch, and a task encodes each distinct stretch once however often it occurs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

# Characters held at once, and stretches remembered by a task before it starts anew.
CHARACTERS = 2_000_000
STRETCHES_KEPT = 1_000_000

cut = re.compile(r"(?<=\S)(?= )").split


def is_byte_level(tokenizer) -> bool:
    """Whether a tokenizer of the ``tokenizers`` library works on bytes of unchanged text."""
    settings = json.loads(tokenizer.to_str())
    split = settings.get("pre_tokenizer") or {}
    return settings.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of Arrow batches with about ``CHARACTERS`` characters each, beside their texts (null: empty)."""
    for batch in batches:
        texts, start, size = [], 0, 0
        for at, value in enumerate(batch.column(text)):
            texts.append(value.as_py() or "")
            size += len(texts[-1])
            if size >= CHARACTERS:
                yield batch.slice(start, len(texts)), texts
                texts, start, size = [], at + 1, 0
        if texts:
            yield batch.slice(start, len(texts)), texts


class Remembered(dict):
    """Values of stretches, worked out together for all new ones of a slice."""

    def __init__(self, work_out: Callable[[list[str]], Iterable]):
        super().__init__()
        self.work_out = work_out

    def learn(self, stretches: set[str]) -> None:
        if len(self) + len(stretches) > STRETCHES_KEPT:
            self.clear()
        new = [s for s in stretches if s not in self]
        self.update(zip(new, self.work_out(new)))
