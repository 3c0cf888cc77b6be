"""Secrets found through keywords against plain regular expressions.

All passwords, keys and tokens in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from pyspark.sql import functions as F

from gridcase.llm import secret_scan as ss

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)
PARTS = ["token", "Token", "TOKEN=", "secret", "api_key", "apikey:", "passwd", "password", "=", ":", " ", "  ", '"',
         "'", "\n", "é", "漢", "😀", "ſecret", "abcdefgh", "abcdefg", "AKIA", "AKIA0123456789AB", "akia0123456789ab",
         "0123456789abcdef", "0123456789abcdef" * 2, "ABCDEF", "g", "-", ".", "tok"]


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The plain kinds by their definition."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[1], ss.PLAIN_KINDS.index(s[0])))


def crc_token(prefix: str, body: str) -> str:
    number, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits = chr(ss.BASE62[digit]) + digits
    return prefix + body + digits


def wallet_key(seed: int) -> str:
    data = bytes.fromhex("0488ade4") + random.Random(seed).randbytes(74)
    data += hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
    number, digits = int.from_bytes(data, "big"), ""
    while number:
        number, digit = divmod(number, 58)
        digits = chr(ss.BASE58[digit]) + digits
    return digits


def test_plain_kinds_equal_regular_expressions():
    automaton, some = ss.keyword_automaton(), random.Random(1)
    texts = ["".join(some.choices(PARTS, k=some.randrange(40))) for _ in range(4_000)]
    found = [[s for s in ss.secret_spans(t.encode(), automaton) if s[0] in ss.PLAIN_KINDS] for t in texts]
    assert found == [plain_spans(t) for t in texts]
    assert {s[0] for spans in found for s in spans} == set(ss.PLAIN_KINDS)


def test_checksum_decides_on_tokens():
    automaton = ss.keyword_automaton()
    good = crc_token("ghp_", "0123456789abcdefghijABCDEFGHIJ")
    wrong = good[:-1] + ("a" if good[-1] != "a" else "b")
    assert ss.secret_spans(f"é {good}.".encode(), automaton) == [("github", 2, 2 + len(good))]
    assert ss.secret_spans(wrong.encode(), automaton) == []
    assert ss.secret_spans(f"{good}x".encode(), automaton) == []
    package = crc_token("npm_", "x" * 30)
    assert [s[0] for s in ss.secret_spans(f"token={package}".encode(), automaton)] == ["assign", "npm"]
    key = wallet_key(1)
    assert key.startswith("xprv") and [s[0] for s in ss.secret_spans(key.encode(), automaton)] == ["wallet"]
    assert ss.secret_spans((key[:50] + ("2" if key[50] != "2" else "3") + key[51:]).encode(), automaton) == []


def test_report_of_odd_rows(spark):
    long = "word " * 300_000 + "password: 'hunter2-hunter2'"
    rows = [(1, "token=abcdefgh"), (1, "token=abcdefgh"), (None, "a" * 32), (2, None), (3, ""), (4, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("secrets", F.lit("another column"))
    found = sorted(ss.secret_report(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    nothing = hashlib.sha256(b"").hexdigest()
    assert [(r.doc_id, r.n_assign, r.n_access, r.n_hex, r.spans) for r in found] == [
        (1, 1, 0, 0, "assign:0:14"), (1, 1, 0, 0, "assign:0:14"), (2, 0, 0, 0, ""), (3, 0, 0, 0, ""),
        (4, 1, 0, 0, f"assign:1500000:{len(long) - 1}"), (None, 0, 0, 1, "hex:0:32")]
    assert [r.base_sha256 == nothing for r in found] == [False, False, True, True, False, False]
    assert found[0].base_sha256 == hashlib.sha256(b"assign:0:14").hexdigest()
    assert ss.secret_report(docs.limit(0)).count() == 0
