"""Runs of repeated words against a search of all starts and periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from gridcase.llm import repeated_runs as rr


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every run by its definition."""
    found, size = {}, len(words)
    for period in range(1, size // 2 + 1):
        start = 0
        while start + period < size:
            end = start + period
            while end < size and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def texts(count: int, longest: int) -> list[list[bytes]]:
    """Random texts of few words, with periodic stretches in many of them."""
    some, out = random.Random(7), []
    for _ in range(count):
        words = some.choices([b"a", b"b", b"c", b"A"][:some.randrange(1, 5)], k=some.randrange(longest))
        if some.random() < 0.5:
            part = some.choices([b"a", b"b", b"c"], k=some.randrange(1, 9))
            words[some.randrange(len(words) + 1):0] = part * some.randrange(2, 7)
        out.append(words)
    return out


def test_runs_equal_the_plain_search():
    for least in (2, 3, 7, 12):
        some = texts(700, 40)
        assert rr.runs_of_texts(some, least) == [plain_runs(t, least) for t in some]


def test_long_text_of_one_word():
    assert rr.find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    words = np.arange(50_000) % 9_000
    assert rr.find_runs(words) == [(0, 50_000, 9_000)]


def test_only_the_first_period_stays():
    words = b"x a b a b a b a b a b a b y".split()
    assert rr.without_repeats(words, [(1, 12, 2)]) == b"x a b y"


def test_report_of_odd_rows(spark):
    loop = "x\n" + "la  le\t" * 8 + "end"
    rows = [(1, loop), (1, loop), (None, loop), (2, None), (3, ""), (4, "a b c"), (5, "La la " * 3 + "la " * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("another column"))
    found = sorted(rr.repeat_report(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    looped = (1, 1, 16, 2, 8000, sha("1,16,2\n"), sha("x la le end"))
    none = (0, None, None, None, None, sha(""))
    assert [tuple(r) for r in found] == [
        (1, *looped), (1, *looped), (2, *none, sha("")), (3, *none, sha("")), (4, *none, sha("a b c")),
        (5, 1, 5, 21, 1, 21000, sha("5,21,1\n"), sha("La la La la La la")), (None, *looped)]
    assert rr.repeat_report(docs.limit(0)).count() == 0
