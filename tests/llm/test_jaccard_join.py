"""Near-duplicate groups against a comparison of all pairs of small made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gridcase.llm import jaccard_join
from gridcase.llm.components import connected_components


def shingles(text):
    w = (text or "").lower().split(" ") if text else []
    w = [x for x in w if x]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain(rows):
    sets = [(k, shingles(t)) for k, t in rows]
    group = {k: k for k, _ in sets}
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {k: (len(s), group[k]) for k, s in sets}


def rows():
    rng = random.Random(7)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz") + str(rng.randrange(9))
    out, line = [], " ".join(word() for _ in range(12))
    for family in range(12):
        base = [word() for _ in range(rng.choice((3, 6, 30, 80)))]
        for copy in range(rng.choice((1, 2, 9))):
            text = list(base)
            for _ in range(rng.choice((0, 0, 1, 2, 4))):
                text[rng.randrange(len(text))] = word()
            base = text if family % 3 == 0 else base  # chains of edits in some families
            out.append((line + " " if family % 2 else "") + " ".join(text))
    out += [None, "", " ", "One two", "one TWO", "one two three", " ".join(word() for _ in range(9000))]
    rng.shuffle(out)
    return list(enumerate(out, 10))


@pytest.mark.parametrize("size", [jaccard_join.GROUP_SHINGLES, 150])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", size)  # one group, then blocks of groups
    monkeypatch.setattr(jaccard_join, "CHUNK_SHINGLES", size)
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows()], "doc_id long, text string, node int")
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.similar_documents(docs.repartition(3)).collect()}
    assert got == plain(rows())


def test_an_empty_table(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 199)]
    random.Random(1).shuffle(edges)
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 199: 199, 200: 199}


def test_search_holds_few_copies_of_its_shingles():
    import tracemalloc
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 1 << 62, 400).astype(np.uint64)) for _ in range(1000)]
    sets[1] = sets[0][:390]
    every = np.ones(len(sets), bool)
    tracemalloc.start()
    links = jaccard_join.similar_nodes(sets, every, every, 75)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links == [(0, 1)]
    assert most < 7 * sum(s.nbytes for s in sets)
