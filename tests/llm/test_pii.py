"""Personal data against a plain-Python reading of the same rules."""

import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.llm import pii

# All numbers, accounts and addresses below are made up for the tests.
TEXTS = [
    None, "", "no data here", "a@b.c%x@d.e and me.you+z@mail-1.example.com.",
    "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4 12.3.4", "card 4111 1111 1111 1111, 4111-1111-1111-1112",
    "+1 (974) 555-3436 call +44.20.7946.0958 +12 34", "é日 4111111111111111\n+49 30 1234567 x@y.zz",
    "iban GB82 WEST 1234 5698 7654 32 bank", "iban GB82 WEST 1234 5698 7654 33", "ssn 123-45-6789",
    "ref 123-45-6789", "x" * 200000 + "@", "1" * 100000, "a@b.co " * 300, "+1 234 567 8901@x.com",
]


def _luhn(d):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0


def base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, p, ok in rules for m in re.finditer(p, text) if ok(m[0])]


def check(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in pii.personal_data_report(df).collect():
        spans = base_spans(texts[row.doc_id] or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (row, listed)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
        assert row.spans.startswith(listed)


def test_base_spans_of_odd_texts(spark):
    # the plain expressions take quadratic time on the two longest runs, so shorter ones here
    check(spark, [t and t[:3000] for t in TEXTS])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="0123456789.@+- ()a%é\n", max_size=60), min_size=60, max_size=60))
def test_base_spans_of_random_texts(spark, texts):
    check(spark, texts)


def test_checksums_and_context_decide_further_kinds(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    spans = {r.doc_id: r.spans for r in pii.personal_data_report(df).collect()}
    assert "iban:5:32" in spans[8] and "iban" not in spans[9]
    assert spans[10] == "us_ssn:4:15" and spans[11] == ""


def test_hidden_text_keeps_everything_else(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    out = {r.doc_id: r.t for r in df.select("doc_id", pii.hide_spans(F.col("text")).alias("t")).collect()}
    assert out[0] is None and out[1] == "" and out[2] == TEXTS[2]
    assert out[6] == "<PHONE> call <PHONE> +12 34"
    assert out[7] == "é日 <CARD>\n<PHONE> <EMAIL>"
    assert out[14] == "<EMAIL> " * 300
    assert out[15] == "<PHONE>"
    assert all(not base_spans(t[:3000]) for t in out.values() if t and "999" not in t)


def test_context_on_neighbouring_lines_counts_when_hiding(spark):
    # made-up numbers
    texts = ["SSN:\n123-45-6789\nend", "ssn\n\n123-45-6789", "123-45-6789\n(social security)", "ref\n123-45-6789"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = {r.doc_id: r.text for r in pii.redact(df).collect()}
    assert out == {0: "SSN:\n<US_SSN>\nend", 1: "ssn\n\n<US_SSN>", 2: "<US_SSN>\n(social security)", 3: texts[3]}
