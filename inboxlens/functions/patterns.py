"""Regular expressions and character sets shared by the text operators.

Spark evaluates regular expressions with ``java.util.regex``, whose ``\\w`` and ``\\s``
are ASCII-only.  The classes below spell out the Unicode-aware meaning the features are
defined with (Python ``str`` semantics), using Unicode general categories.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

# Unicode white space, as ``str.isspace`` defines it, in code-point order.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
NOT_SPACE = r"[^\t-\r\x1c-\x1f\x85\p{Z}]"
WORDCHAR = r"[\p{L}\p{N}_]"
WORD = WORDCHAR + "+"
LETTER = r"\p{L}"
UPPER = r"\p{Lu}"

# A link: a scheme or "www." in any letter case, then everything up to white space.
URL = r"(?i)(?:https?://|www\.)" + NOT_SPACE + "+"

# An address in printable-ASCII text (after non-printable characters are blanked).
EMAIL_ASCII = r"\b[A-Za-z0-9_.+-]+@[A-Za-z0-9_-]+\.[A-Za-z0-9_.-]+\b"

# The same address shape over raw Unicode text, with an explicit Unicode word boundary.
_W = WORDCHAR
_BOUNDARY = f"(?:(?<={_W})(?!{_W})|(?<!{_W})(?={_W}))"
EMAIL_UNICODE = (
    _BOUNDARY + r"[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_-]+\.[\p{L}\p{N}_.-]+" + _BOUNDARY
)

# An angle-bracket span, as counted by the structural features.
TAG = r"<[^>]+>"

# Markup removed before visible text is extracted: comments, scripts and styles ...
HIDDEN = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
# ... and any remaining tag: '<' then a letter, '/', '!' or '?', through the next '>'.
MARKUP = r"<[A-Za-z/!?][^>]*>"

NONPRINT = r"[^\x20-\x7E]"
NON_ASCII = r"[^\x00-\x7F]"

# Subject prefixes that mark a reply or a forward.
REPLY_PREFIXES = ("re:", "fw:", "fwd:")


@lru_cache(maxsize=1)
def extra_digit_ranges() -> tuple[tuple[int, int], ...]:
    """Code-point ranges that ``str.isdigit`` accepts beyond decimal digits (``\\p{Nd}``).

    These are superscripts, circled and parenthesized digits and similar characters whose
    numeric type is "digit".  The list is derived from the Unicode database rather than
    written out.
    """
    points = [
        c
        for c in range(sys.maxunicode + 1)
        if chr(c).isdigit() and unicodedata.category(chr(c)) != "Nd"
    ]
    ranges: list[tuple[int, int]] = []
    for c in points:
        if ranges and ranges[-1][1] == c - 1:
            ranges[-1] = (ranges[-1][0], c)
        else:
            ranges.append((c, c))
    return tuple(ranges)


def _class_ranges(ranges) -> str:
    return "".join(
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges
    )


@lru_cache(maxsize=1)
def digit_class() -> str:
    """A Java/RE2 character class matching exactly what ``str.isdigit`` accepts."""
    return r"[\p{Nd}" + _class_ranges(extra_digit_ranges()) + "]"
