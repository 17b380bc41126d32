"""Text-cleaning column functions.

``clean_text`` turns the raw subject-and-body text of an e-mail into single-spaced,
lower-case ASCII words in which links and addresses are replaced by placeholder tokens.
Each step is also exposed on its own.  Everything runs as native Catalyst expressions
except HTML-entity decoding and Unicode compatibility decomposition (NFKD), which Spark
has no built-in for; those two run together in one Arrow-batched pandas UDF that is
handed only the rows that need it (others receive null and pass through natively).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inboxlens.functions import patterns as P

URL_TOKEN = " urltoken "
EMAIL_TOKEN = " emailtoken "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_empty(c) -> Column:
    """Null text becomes the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def combine_subject_body(subject, body, sep: str = " . ") -> Column:
    """``subject + sep + body`` with nulls as ''; ' . ' is the cleaning form."""
    return F.concat(fill_empty(subject), F.lit(sep), fill_empty(body))


def up_to_last(c, ch: str) -> Column:
    """The prefix of ``c`` through its last ``ch`` ('' when ``ch`` does not occur)."""
    c = _col(c)
    return F.substring(c, F.lit(1), F.length(c) - F.length(F.substring_index(c, ch, -1)))


def after_last(c, ch: str) -> Column:
    """The part of ``c`` after its last ``ch`` (all of it when ``ch`` does not occur)."""
    return F.substring_index(_col(c), ch, -1)


def has_markup(c) -> Column:
    """True when the text contains both '<' and '>', the condition for HTML stripping."""
    c = _col(c)
    return (F.instr(c, "<") > 0) & (F.instr(c, ">") > 0)


def remove_markup(c) -> Column:
    """Deletes comments, scripts and styles and replaces every other tag by a space.

    Every match ends with '>', so the patterns run only on the text through the last
    '>' and the tail is appended unchanged; this keeps a long tail of unmatched '<'
    from making the scan quadratic.
    """
    c = _col(c)
    head = up_to_last(c, ">")
    head = F.regexp_replace(F.regexp_replace(head, P.HIDDEN, ""), P.MARKUP, " ")
    return F.concat(head, after_last(c, ">"))


def _make_decode_nfkd_udf():
    # Built inside a function so that the UDF is shipped by value and Python workers
    # need only the standard library and pandas.
    @F.pandas_udf(T.StringType())
    def decode_nfkd(text, unescape):
        import html
        import unicodedata

        def one(s, u):
            if s is None:
                return None
            if u:
                s = html.unescape(s)
            return unicodedata.normalize("NFKD", s)

        return text.combine(unescape, one)

    return decode_nfkd


_UDFS: dict = {}


def decode_nfkd_udf():
    """The pandas UDF ``(text, unescape) -> NFKD(unescape ? html.unescape(text) : text)``."""
    if "decode_nfkd" not in _UDFS:
        _UDFS["decode_nfkd"] = _make_decode_nfkd_udf()
    return _UDFS["decode_nfkd"]


def unescape_udf():
    """The pandas UDF ``text -> html.unescape(text)``."""
    if "unescape" not in _UDFS:
        _UDFS["unescape"] = _make_unescape_udf()
    return _UDFS["unescape"]


def decode_then_nfkd(c, unescape: Column) -> Column:
    """Decodes HTML entities where ``unescape`` holds, then applies NFKD.

    Rows that are plain ASCII and need no decoding skip Python entirely.
    """
    c = _col(c)
    needs = (unescape & (F.instr(c, "&") > 0)) | c.rlike(P.NON_ASCII)
    udf_in = F.when(needs, c)
    return F.coalesce(decode_nfkd_udf()(udf_in, unescape & (F.instr(c, "&") > 0)), c)


def strip_html(c) -> Column:
    """Visible text of a markup-bearing text; text without both '<' and '>' is unchanged.

    Comments, scripts and styles are deleted, other tags become a space, then named and
    numeric entities are decoded once.  NFKD is not applied here.
    """
    c = _col(c)
    guarded = has_markup(c)
    stripped = remove_markup(c)
    needs = guarded & (F.instr(stripped, "&") > 0)
    decoded = unescape_udf()(F.when(needs, stripped))
    return F.when(guarded, F.coalesce(decoded, stripped)).otherwise(c)


def _make_unescape_udf():
    @F.pandas_udf(T.StringType())
    def unescape(text):
        import html

        return text.map(lambda s: None if s is None else html.unescape(s))

    return unescape


def unicode_nfkd(c) -> Column:
    """NFKD, then every character outside printable ASCII becomes a space."""
    c = _col(c)
    return blank_nonprintable(decode_then_nfkd(c, F.lit(False)))


def blank_nonprintable(c) -> Column:
    return F.regexp_replace(_col(c), P.NONPRINT, " ")


def mask_urls(c) -> Column:
    """Each link becomes ' urltoken '."""
    return F.regexp_replace(_col(c), P.URL, URL_TOKEN)


def count_urls(c) -> Column:
    return F.regexp_count(_col(c), F.lit(P.URL))


def mask_emails_ascii(c) -> Column:
    """Each address in printable-ASCII text becomes ' emailtoken '."""
    c = _col(c)
    return F.when(F.instr(c, "@") > 0, F.regexp_replace(c, P.EMAIL_ASCII, EMAIL_TOKEN)).otherwise(c)


def mask_emails(c) -> Column:
    """Each address in (Unicode) text becomes ' emailtoken '."""
    c = _col(c)
    return F.when(F.instr(c, "@") > 0, F.regexp_replace(c, P.EMAIL_UNICODE, EMAIL_TOKEN)).otherwise(c)


def count_emails(c) -> Column:
    c = _col(c)
    return F.when(F.instr(c, "@") > 0, F.regexp_count(c, F.lit(P.EMAIL_UNICODE))).otherwise(F.lit(0))


def blank_punctuation(c) -> Column:
    """Anything but a-z, 0-9 and white space becomes a space (input is printable ASCII)."""
    return F.regexp_replace(_col(c), r"[^a-z0-9\s]", " ")


def collapse_whitespace(c) -> Column:
    """White-space runs become one space; both ends are trimmed (input is ASCII)."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def clean_text(raw) -> Column:
    """The full cleaning chain over a raw text column, in order:

    1. when both '<' and '>' occur: remove markup, then decode entities once;
    2. NFKD;  3. blank non-printable ASCII;  4. mask links;  5. mask addresses;
    6. lower-case;  7. blank punctuation;  8. collapse white space and trim.
    """
    raw = _col(raw)
    guarded = has_markup(raw)
    t = F.when(guarded, remove_markup(raw)).otherwise(raw)
    t = decode_then_nfkd(t, guarded)
    t = blank_nonprintable(t)
    t = mask_urls(t)
    t = mask_emails_ascii(t)
    t = F.lower(t)
    t = blank_punctuation(t)
    return collapse_whitespace(t)


def strip_unicode_whitespace(c) -> Column:
    """Removes leading and trailing Unicode white space (``str.strip``)."""
    return F.trim(_col(c), F.lit(P.WHITESPACE_CHARS))


def lstrip_unicode_whitespace(c) -> Column:
    return F.ltrim(_col(c), F.lit(P.WHITESPACE_CHARS))
