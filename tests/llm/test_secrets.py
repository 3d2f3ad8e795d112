"""Secret scans against Python's regular expressions. All keys are made up."""

from __future__ import annotations

import hashlib
import re
import time

from pyspark.sql import functions as F

from epispark.llm import secrets
from epispark.llm.secrets import secret_report

RULES = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
ID, KEY = "AKIA" + "Q" * 16, "abcdefghij0123456789ABCDEFGHIJ/+klmnopqr"
TEXTS = [
    None, "", "nothing here", "password=abcdef", "PassWord : 'abc' token=token=abcdefgh", 'secret:"token":abcdef',
    f"é😀 {ID} and {ID}X, AKIAshort AKIA{'A' * 15}", "0" * 23 + " " + "0" * 24 + " x" + "ab12" * 20, f"api_key = {'f' * 40}",
    "password=abcde password=abcdef", f"{ID} {'.' * 200} {KEY}", f"{ID} {'.' * 700} {KEY}", KEY, "user=somebody", f"user=somebody {KEY} https://db.example.com/x",
    "token=abcdef " * 300,
]


def test_equals_a_search_in_python(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "hi", "x")], "doc_id long, text string, spans string")
    rows = secret_report(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = "hi" if r.doc_id is None else TEXTS[r.doc_id] or ""
        base = sorted((m.start(), k, name, m.end()) for k, (name, (p, ok)) in enumerate(RULES.items()) for m in re.finditer(p, text) if ok(m))
        spans = [f"{name}:{a}:{b}" for a, _, name, b in base]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(x[1] == k for x in base) for k in range(3)]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(r.spans.split(",")) or not spans
    found = {r.doc_id: r.spans for r in rows}
    assert "secret:" in found[10] and "secret:" not in found[11] + found[12] and found[13] == ""
    assert [x.split(":")[0] for x in found[14].split(",")] == ["user", "secret", "endpoint"]
    assert secret_report(docs.limit(0)).count() == 0


def test_added_spans_stand_where_a_search_in_python_finds_them(spark):
    # The first occurrence of the key has a letter before it and is no match.
    text = f"user=somebody A{KEY} or é {KEY} at https://db.example.com/x and login: other"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    patterns = [("user", secrets.USER.replace("((?i)", "(?i:")), ("secret", secrets.SECRET), ("endpoint", secrets.ADDRESS)]
    spans = sorted((m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, p) in enumerate(patterns) for m in re.finditer(p, text))
    assert secret_report(docs).first().spans == ",".join(s[2] for s in spans) and len(spans) == 4


def test_a_very_long_text_takes_time_in_proportion(spark):
    part = "password=abcdef01 and then some more words "
    docs = spark.createDataFrame([(1, part)], "doc_id long, text string").withColumn("text", F.repeat("text", F.lit(120_000)))
    began = time.monotonic()
    found = secret_report(docs).first()
    assert found.n_assign == 120_000 and found.spans.endswith(f"assign:{119_999 * len(part)}:{119_999 * len(part) + 17}")
    assert time.monotonic() - began < 60
