"""Pseudonymized copies of the corpus."""

import hashlib
import hmac

from inboxlens.functions import text as TX
from inboxlens.operators.senders import sender_address
from inboxlens.plans.publishing import pseudonymize_mail, pseudonymized_corpus

SECRET = "made up for this test " * 4


def _key(address):
    return None if address is None else hmac.new(SECRET.encode(), address.encode(), hashlib.sha256).hexdigest()


def test_keys_are_hmacs_of_addresses_and_texts_are_masked(spark, odd):
    mail = spark.read.parquet(f"{odd}/mail_corpus.parquet")
    copy = pseudonymized_corpus(spark, odd, SECRET)
    assert copy.columns == ["email_id", "sender_key", "receiver_key", "segment", "subject", "body", "label", "urls"]
    want = mail.select("email_id", sender_address("sender").alias("s"), sender_address("receiver").alias("r"), "label", "urls").collect()
    got = copy.select("email_id", "sender_key", "receiver_key", "label", "urls").collect()
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert order(got) == order((r.email_id, _key(r.s), _key(r.r), r.label, r.urls) for r in want)
    for column in ("subject", "body"):
        assert copy.where(TX.count_emails(column) > 0).count() == 0
        assert copy.where(f"{column} is null").count() == mail.where(f"{column} is null").count()


def test_one_person_has_one_key_and_the_secret_stays_out_of_the_plan(spark):
    # Made-up mail between two invented people.
    rows = [(1, '"Ann" <ANN@a.example>', "bob@b.example"), (2, "bob@B.example ", "ann@a.example"), (3, None, "")]
    mail = spark.createDataFrame(rows, "email_id long, sender string, receiver string").selectExpr(
        "*", "'write to ann@a.example' as subject", "string(null) as body", "1 as label", "0 as urls"
    )
    domains = spark.createDataFrame([("A.example.", "isp")], "domain string, segment string")
    copy = pseudonymize_mail(mail, domains, "hunter-two")
    one, two, three = copy.orderBy("email_id").collect()
    assert (one.sender_key, one.receiver_key) == (two.receiver_key, two.sender_key) and one.sender_key != one.receiver_key
    assert three.sender_key is None and (one.segment, two.segment) == ("isp", "unknown") and "ann" not in one.subject
    plan = copy._jdf.queryExecution().toString()
    pads = [bytes(b ^ pad for b in b"hunter-two") for pad in (0x36, 0x5C)]
    assert not any(form in plan.lower() for pad in (b"hunter-two", *pads) for form in (pad.hex(), pad.decode("latin-1").lower()))
