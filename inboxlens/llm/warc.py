"""Web archives: one gzip member per record, written by tasks and read in splits.

A reader's task gets a byte range of an archive.  It looks for the gzip magic, accepts a
place only if a WARC record header can be decoded there, and owns the records that start
inside its range; it reads on past the end to finish the last one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.files import new_file, open_input, open_output

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
PAGE_ID = re.compile(r"<urn:page:(-?\d+)>")
RECORD_HEAD = re.compile(rb"WARC/\d+\.\d+\r\n(?:[^\r\n]+\r\n)*?(?i:content-length)[ \t]*:[ \t]*\d+[ \t]*\r\n")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def with_record_types(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Adds ``digest``, ``payload_bytes`` and ``refers_to`` to ``page_id, url, html``.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the largest
    ``page_id`` is the response; the others refer to it.  Only digests and ids are shuffled
    to find it.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    payload = F.encode("html", "UTF-8")
    rows = rows.withColumn("payload_bytes", F.octet_length("html").cast("long")).withColumn("digest", F.sha1(payload))
    groups = (
        rows.where(F.col("payload_bytes") >= min_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    return rows.join(groups, "digest", "left").withColumn("refers_to", F.expr("nullif(response, page_id)")).drop("response")


def _record(row) -> bytes:
    digest = base64.b32encode(bytes.fromhex(row.digest)).decode()
    revisit = not pd.isna(row.refers_to)
    block = HTTP_HEAD + (b"" if revisit else row.html.encode("utf-8", "replace"))
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        *([] if pd.isna(row.page_id) else [f"WARC-Record-ID: <urn:page:{int(row.page_id)}>"]),
        *([f"WARC-Target-URI: {' '.join(row.url.split())}"] if row.url else []),
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {row.payload_bytes}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{int(row.refers_to)}>",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _writer(folder: str, level: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out, size = None, None, 0
        for batch in batches:
            for row in batch.astype({"page_id": "Int64", "refers_to": "Int64"}).itertuples(index=False):
                if out is None:
                    name = new_file(folder, ".warc.gz")
                    out = open_output(name)
                packer = zlib.compressobj(level, wbits=31)
                member = packer.compress(_record(row)) + packer.flush()
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [name], "size": [size]})

    return run


def write_warc(pages: DataFrame, folder: str, min_bytes: int = 1000, level: int = 6) -> list[tuple[str, int]]:
    """Writes a WARC record for every row of ``pages(page_id, url, html)``, one archive a task.

    A null ``html`` is an empty payload.  Repeated payloads become revisit records without
    a body (see ``with_record_types``).  A row without ``page_id`` gets a record without an id,
    a null ``url`` one without a target.  Repeated rows share an id and are all written as
    the same type.  Returns the archives and their sizes; an empty table gives none.
    """
    rows = with_record_types(pages, min_bytes).select("page_id", "url", "html", "payload_bytes", "digest", "refers_to")
    found = rows.mapInPandas(_writer(folder, level), "path string, size long").collect()
    return [(row.path, row.size) for row in found]


class _Window:
    """Bytes of an open file from a growing position on, read in pieces."""

    def __init__(self, file, at: int):
        self.file, self.at, self.data = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        piece = self.file.read(READ_BYTES)
        self.data += piece
        return bool(piece)

    def drop(self, count: int) -> None:
        self.data, self.at = self.data[count:], self.at + count


def _starts_record(window: _Window, offset: int) -> bool:
    """Whether a gzip member that opens with the header of a WARC record starts at ``offset``."""
    unpacker, head = zlib.decompressobj(31), b""
    while b"\r\n\r\n" not in head and b"WARC/".startswith(head[:5]) and not unpacker.eof:
        if offset >= len(window.data) and not window.more():
            return False
        try:
            head += unpacker.decompress(window.data[offset : offset + 512])
        except zlib.error:
            return False
        offset += 512
    return RECORD_HEAD.match(head) is not None


def _member(window: _Window) -> bytes:
    """Decodes the member at the window's start and moves the window past it."""
    unpacker, parts = zlib.decompressobj(31), []
    while True:
        if not window.data and not window.more():
            raise EOFError("the archive ends inside a record")
        parts.append(unpacker.decompress(window.data))
        window.drop(len(window.data) - len(unpacker.unused_data))
        if unpacker.eof:
            return b"".join(parts)


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """The records whose gzip members start in ``[start, end)``."""
    window = _Window(file, start)
    while window.at < end:
        found = window.data.find(MAGIC)
        if found < 0:
            window.drop(max(0, len(window.data) - 2))  # the magic may lie across two pieces
            if not window.more():
                return
        elif window.at + found >= end:
            return
        elif _starts_record(window, found):
            window.drop(found)
            yield _member(window)
        else:
            window.drop(found + 1)


def _hex_digest(value: str | None) -> str | None:
    """A payload digest as written in a header; base-32 SHA-1 becomes hexadecimal, others stay as they are."""
    name, _, digits = (value or "").partition(":")
    if name.lower() == "sha1" and re.fullmatch("[A-Z2-7]{32}", digits):
        return base64.b32decode(digits).hex()
    return value


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in lines}
    page = lambda name: int(m[1]) if (m := PAGE_ID.fullmatch(fields.get(name, ""))) else None
    kind, payload = fields["warc-type"], block[: int(fields["content-length"])]
    if kind == "revisit":  # only the headers tell of a payload that is stored elsewhere
        length, digest, payload = fields.get("x-payload-length"), _hex_digest(fields.get("warc-payload-digest")), None
        length = None if length is None else int(length)
    else:
        if fields.get("content-type", "").startswith("application/http"):
            payload = payload.partition(b"\r\n\r\n")[2]
        length, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return page("warc-record-id"), fields.get("warc-target-uri"), kind, page("warc-refers-to"), length, digest, payload


COLUMNS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _reader(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in COLUMNS.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})

    for batch in batches:
        for path, start, end in zip(batch["path"], batch["start"], batch["end"]):
            with open_input(path) as file:
                rows, held = [], 0
                for record in records_in_range(file, int(start), int(end)):
                    rows.append(_parsed(record))
                    held += len(record)
                    if held > 16 * READ_BYTES:
                        yield frame(rows)
                        rows, held = [], 0
                yield frame(rows)


def read_warc(spark: SparkSession, archives: list[tuple[str, int]], split_bytes: int = 64 << 20) -> DataFrame:
    """Reads archives, given with their sizes, in splits of about ``split_bytes``.

    Returns a row per record: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (both of the full payload) and ``payload`` (null for
    revisits).  Size and digest are taken from the payload as read, and for revisits from the
    record's headers, or null without these.  Ids of other writers are null.  Every record is read once, wherever the splits fall.
    """
    splits = [
        (path, start, min(start + split_bytes, size)) for path, size in archives for start in range(0, size, split_bytes)
    ]
    ranges = spark.createDataFrame(
        spark.sparkContext.parallelize(splits, max(1, len(splits))), "path string, start long, end long"
    )
    return ranges.mapInPandas(_reader, COLUMNS)
