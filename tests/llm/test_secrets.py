"""Every credential here is made up for the tests."""

import hashlib
import re
import zlib

from ledgerlens.llm.secrets import DIGITS, secret_report

BASE = {
    "assign": (r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A, lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 16),
}


def plain(text):
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (p, flags, good)) in enumerate(BASE.items()) for m in re.finditer(p, text or "", flags) if good(m)]
    return [s for *_, s in sorted(found)]


def expected(text):
    spans = plain(text)
    return (*[sum(s.startswith(k + ":") for s in spans) for k in BASE], hashlib.sha256(",".join(spans).encode()).hexdigest())


def token(body="Ab3" * 10, wrong=0):
    value, check = zlib.crc32(body.encode()) + wrong, ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = DIGITS[digit] + check
    return f"ghp_{body}{check}"


def test_same_base_spans_as_plain_patterns(spark, data_root):
    odd = [None, "", "é token=abcdefghijklmnop", "token=secret=abcdefghijklm", "token: secret: abcdefghijklmnop", "PassWD\"  :  'aaaaaaaaaaaa", "toKen=abcdefghijklmnop",
           "AKIAAKIA" + "B" * 20, "akia" + "B" * 20, "AKIA123", "0" * 15, "0" * 16, "ü" + "deadbeef" * 9 + "G", "apikey=" + "deadbeef" * 4, "api_key = x", "token=" * 40 + "a" * 12]
    docs = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string").unionByName(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").selectExpr("doc_id + 1000 as doc_id", "text"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = secret_report(docs.withColumn("spans", docs.doc_id)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == expected(texts[r.doc_id]), texts[r.doc_id][:200]


def test_runs_do_not_cross_texts_and_rows_repeat(spark):
    docs = spark.createDataFrame([(1, "a" * 10), (1, "a" * 10), (None, "b" * 20), (2, "c" * 40)], "doc_id long, text string").coalesce(1)
    assert [(r.doc_id, r.spans) for r in secret_report(docs).collect()] == [(1, ""), (1, ""), (None, "hex:0:20"), (2, "hex:0:40")]
    assert secret_report(docs.limit(0)).collect() == []


def test_checksums_decide(spark):
    docs = spark.createDataFrame([(1, f"x {token()}"), (2, f"x {token(wrong=1)}"), (3, "é -----BEGIN RSA PRIVATE KEY-----")], "doc_id long, text string")
    assert {r.doc_id: r.spans for r in secret_report(docs).collect()} == {1: "checked:2:42", 2: "", 3: "key_block:2:33"}
