"""Benchmark passages against a plain search, on small made-up rows."""

from __future__ import annotations

import random
import re

from gridcase.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORD.findall(lowered)


def plain(docs, items, window=10):
    found = {}
    for doc, text in docs:
        w = words(text)
        hit, names = set(), set()
        for name, item in items:
            v = words(item)
            n = min(window, len(v))
            parts = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if v else set()
            for i in range(len(w) - n + 1 if parts else 0):
                if tuple(w[i:i + n]) in parts:
                    hit.update(range(i, i + n))
                    names.add(str(name))
        found[doc] = (len(w), len(hit), sorted(names))
    return found


def rows():
    rng = random.Random(5)
    vocabulary = ["the", "of", "Été", "x1", "lamp", "river", "a", "stone"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(25)) for i in range(6)] + [(6, "lamp, RIVER stone"), (7, ""), (8, None)]
    docs = [(i, text(rng.randrange(60))) for i in range(80)]
    docs += [(100, "Zebra " + items[0][1].upper() + "! quagga"), (101, None), (102, ""),
             (103, ("lamp river. " * 4000) + items[2][1]), (104, items[1][1]), (105, items[1][1]),
             (106, "lamp river stone"), (107, "lamp-river-stone")]
    return docs, items


def test_hits_equal_a_plain_search(spark, monkeypatch):
    docs, items = rows()
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = plain(docs, items)
    for block in (decontamination.BLOCK_BYTES, 100):  # one block, then several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        got = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), r["items"])
               for r in decontamination.benchmark_passages(frame, bench).collect()}
        assert got == want
        clean = decontamination.without_contaminated(frame, bench)
        assert clean.columns == frame.columns
        assert {r.doc_id for r in clean.collect()} == {d for d, (_, n, _) in want.items() if not n}


def test_only_passages_are_cut_out(spark, monkeypatch):
    item = [" ".join(f"{name}{i}" for i in range(12)) for name in "abc"]
    items = [(0, item[0]), (1, item[1]), (2, "stone"), (3, "old river"), (4, item[0][3:] + " " + item[2])]
    plain = "An old river. A stone, \u00c9t\u00e9!\n" * 500
    docs = [(1, f"{plain}{item[0].upper()}. {plain}({item[1]}) end"), (2, plain), (3, item[1] + "!"),
            (4, None), (5, ""), (6, f"Start, {item[0]} {item[2]}; end")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (decontamination.BLOCK_BYTES, 20):  # one block, then several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        got = decontamination.without_passages(frame, bench)
        assert got.columns == frame.columns
        left = {r.doc_id: r.text for r in got.collect()}
        assert left == {1: f"{plain}. {plain}() end", 2: plain, 4: None, 5: "", 6: "Start, ; end"}
    none = bench.limit(0)
    assert decontamination.without_passages(frame, none).count() == len(docs)


def test_empty_tables(spark):
    docs, items = rows()
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert not any(r.spans for r in decontamination.benchmark_passages(frame, none).collect())
    assert decontamination.benchmark_passages(frame.limit(0), none).count() == 0
