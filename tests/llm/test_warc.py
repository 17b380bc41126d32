import gzip
import hashlib

from inboxlens.llm.files import new_file, open_output
from inboxlens.llm.warc import MAGIC, read_warc, write_warc
from inboxlens.sources.storage import new_run_path

LONG = "<p>same page</p>" * 100
PAGES = [
    (1, "http://a.example/", LONG), (2, None, LONG), (3, "http://b.example/x y", LONG), (4, "u", "short"), (5, "u", "short"),
    (6, "u", None), (7, "u", ""), (8, "u", "é\r\n\r\n" * 50_000), (9, "u", "WARC/1.1 " + MAGIC.decode("latin-1") * 500), (None, "u", "no id"),
]


def test_every_record_is_read_once_wherever_splits_fall(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as refers_to")
    archives = write_warc(pages.coalesce(2), new_run_path(spark, "test-warc"))
    for split in (1 << 26, 700, 61):
        rows = {r.page_id: r for r in read_warc(spark, archives, split).collect()}
        assert len(rows) == len(PAGES)
        for page_id, _, html in PAGES:
            payload, row = (html or "").encode(), rows[page_id]
            assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
            revisit = page_id in (1, 2)
            assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
            assert row.payload == (None if revisit else payload)


def test_gzip_members_inside_a_record_are_no_records(spark):
    # Made-up payloads: gzip members, stored as they are, whose content is no record or only begins like one.
    inner = gzip.compress(b"not a record") + gzip.compress(b"WARC/1.1 is a format.\r\n\r\n")
    data = b"".join(
        gzip.compress(f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {k * len(inner)}\r\n\r\n".encode() + k * inner + b"\r\n\r\n", 0)
        for k in range(1, 9)
    )
    assert data.count(MAGIC) == 8 + 2 * sum(range(1, 9))
    path = new_file(new_run_path(spark, "test-warc"), ".warc.gz")
    with open_output(path) as out:
        out.write(data)
    for split in (97, 1000):
        assert sorted(r.payload for r in read_warc(spark, [(path, len(data))], split).collect()) == [k * inner for k in range(1, 9)]


def test_payloads_are_measured_and_other_writers_records_accepted(spark):
    # Made-up records: a response whose headers do not fit its shortened payload, and others without such headers.
    http = "HTTP/1.1 200 OK\r\n\r\nshort"
    records = [
        ("response", f"Content-Type: application/http\r\nX-Payload-Length: 999\r\nWARC-Payload-Digest: sha1:{'A' * 32}\r\n", http),
        ("warcinfo", "WARC-Record-ID: <urn:uuid:0b1e>\r\n", "software: x"),
        ("revisit", "", ""),
    ]
    path = new_file(new_run_path(spark, "test-warc"), ".warc.gz")
    data = b"".join(
        gzip.compress(f"WARC/1.1\r\nWARC-Type: {kind}\r\n{more}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode())
        for kind, more, block in records
    )
    with open_output(path) as out:
        out.write(data)
    rows = {r.record_type: (r.page_id, r.payload_bytes, r.payload_digest) for r in read_warc(spark, [(path, len(data))]).collect()}
    digest = lambda payload: hashlib.sha1(payload).hexdigest()
    assert rows == {
        "response": (None, 5, digest(b"short")), "warcinfo": (None, 11, digest(b"software: x")), "revisit": (None, None, None),
    }


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_warc(spark, write_warc(pages, new_run_path(spark, "test-warc"))).count() == 0
