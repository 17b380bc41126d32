"""Word-aligned integer coding: as many values per 64-bit word as fit one width.

The top 4 bits of a word select how many values it holds and how wide they are; the other
60 bits hold the values, the first one lowest.  A value of more than 60 bits follows an
escape word as it is.
"""

from __future__ import annotations

import numpy as np

# Values per word and bits per value, by selector.
PACKINGS = ((1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4), (20, 3), (30, 2), (60, 1))
ESCAPE = 15


def encode(values: np.ndarray) -> np.ndarray:
    """Packs unsigned integers into 64-bit words."""
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    selector = np.full(n, ESCAPE, np.uint8)
    short = values.astype(np.uint32) if n and values.max() < 1 << 32 else values  # faster to compare
    for code, (count, width) in enumerate(PACKINGS):
        if count > n:
            break
        wide = np.zeros(n + 1, np.int32)
        np.cumsum(short >= (1 << width) if width < 32 or short is values else np.zeros(n, bool), out=wide[1:])
        fits = wide[count:] == wide[: n + 1 - count]
        if not fits.any():
            break  # larger groups of narrower values fit nowhere either
        selector[: len(fits)][fits] = code
    steps = np.ones(16, np.int64)
    steps[: len(PACKINGS)] = [count for count, _ in PACKINGS]
    jump, starts, at = steps[selector].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += jump[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    escaped = chosen == ESCAPE
    place = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    words[place] = chosen.astype(np.uint64) << np.uint64(60)
    words[place[escaped] + 1] = values[starts[escaped]]
    for code, (count, width) in enumerate(PACKINGS):
        mine = chosen == code
        first, packed = starts[mine], np.zeros(int(mine.sum()), np.uint64)
        for k in range(count if len(first) else 0):
            packed |= values[first + k] << np.uint64(k * width)
        words[place[mine]] |= packed
    return words


def decode(words: np.ndarray) -> np.ndarray:
    """The values that ``encode`` packed."""
    words = np.ascontiguousarray(words, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    marks = np.flatnonzero(selector == ESCAPE)
    # A raw value may look like an escape itself, so escapes are taken in order.
    last = -1
    for at in marks.tolist():
        if at > last:
            raw[at + 1] = True
            last = at + 1
    counts = np.zeros(16, np.int64)
    counts[: len(PACKINGS)] = [count for count, _ in PACKINGS]
    held = np.where(raw, 1, counts[selector])
    ends = np.cumsum(held)
    values = np.empty(int(ends[-1]) if len(ends) else 0, np.uint64)
    values[(ends - held)[raw]] = words[raw]
    for code, (count, width) in enumerate(PACKINGS):
        mine = (selector == code) & ~raw
        first, packed = (ends - held)[mine], words[mine]
        for k in range(count if len(first) else 0):
            values[first + k] = (packed >> np.uint64(k * width)) & np.uint64(2**width - 1)
    return values
