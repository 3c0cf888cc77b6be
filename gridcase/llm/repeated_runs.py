"""Passages that repeat themselves: maximal runs of words with a period, and texts without the repeats.

A run is a stretch of consecutive words that equals itself shifted by its smallest period, holds the
period at least twice, and is extended by no neighbouring word.

Positions are joined into classes by decreasing length of the prefix that their suffixes share, as
Kruskal's algorithm joins a tree.  Each class keeps its positions in order.  When two positions become
neighbours in a class at a common prefix no shorter than their distance, the text between them
repeats, and every run is met in this way at its first word.  Only words of texts in which some
sequence of words occurs twice, long enough for the shortest run, are sorted at all.
"""

from __future__ import annotations

from bisect import bisect, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcase.llm.words import sequence_hashes, text_buffer

LEAST_WORDS = 12
CHUNK_WORDS = 1 << 18


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in their order, by sorting prefixes of doubling length."""
    order = np.argsort(words, kind="stable")
    fresh = np.concatenate([[True], words[order][1:] != words[order][:-1]])
    first = np.maximum.accumulate(np.where(fresh, np.arange(words.size), 0))
    rank = np.zeros(words.size + 1, np.int64)  # one more than the place of a prefix's first suffix
    rank[order] = first + 1
    length = 1
    while True:
        # Only places that share their prefix with another one are sorted further.
        alone = fresh & np.concatenate([fresh[1:], [True]])
        places = np.flatnonzero(~alone)
        if not places.size:
            return order
        at = order[places]
        own, after = rank[at], rank[np.minimum(at + length, words.size)]
        sorting = np.lexsort((after, own))
        at, own, after = at[sorting], own[sorting], after[sorting]
        order[places] = at
        fresh[places[1:]] = (own[1:] != own[:-1]) | (after[1:] != after[:-1])
        first = np.maximum.accumulate(np.where(fresh, np.arange(words.size), 0))
        rank[at] = first[places] + 1
        length *= 2


def shared_prefixes(words: list[int], order: list[int]) -> list[int]:
    """For each suffix in ``order``, how many first words it shares with the one before it."""
    size = len(words)
    before = [-1] * size
    for earlier, later in zip(order, order[1:]):
        before[later] = earlier
    shared, length = [0] * size, 0
    for i, j in enumerate(before):
        if j < 0:
            length = 0
            continue
        end = size - max(i, j)
        while length < end and words[i + length] == words[j + length]:
            length += 1
        shared[i] = length
        length = max(0, length - 1)
    return [shared[i] for i in order]


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``least`` words, by start, then period.

    ``words`` are numbers; equal words have equal ones.
    """
    if words.size < max(2, least):
        return []
    order = suffix_order(words)
    words, order = words.tolist(), order.tolist()
    shared = np.array(shared_prefixes(words, order))
    edges = np.flatnonzero(shared >= max(1, (least + 1) // 2))  # a run's prefix is no shorter than half of it
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent = list(range(len(words)))
    members: dict[int, list[int]] = {}
    runs = []

    def root(place: int) -> int:
        while parent[place] != place:
            parent[place] = place = parent[parent[place]]
        return place

    def seed(i: int, j: int, length: int) -> None:
        if j - i <= length and length + j - i >= least and (i == 0 or words[i - 1] != words[j - 1]):
            runs.append((i, length + j - i, j - i))

    for edge, length in zip(edges.tolist(), shared[edges].tolist()):
        large, small = root(edge - 1), root(edge)
        into, moved = (members.pop(r, None) or [order[r]] for r in (large, small))
        if len(into) < len(moved):
            large, small, into, moved = small, large, moved, into
        parent[small] = large
        members[large] = into
        joined = set(moved)
        for position in moved:
            insort(into, position)
        for position in moved:
            place = bisect(into, position)
            if place > 1 and into[place - 2] not in joined:
                seed(into[place - 2], position, length)
            if place < len(into) and into[place] not in joined:
                seed(position, into[place], length)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _numbered(words: list[bytes], first: int) -> np.ndarray:
    """A number from ``first`` on for each distinct word."""
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words), first)}
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def _repeats(words: np.ndarray, length: int) -> np.ndarray:
    """Positions at which a sequence of ``length`` words starts that occurs elsewhere too."""
    hashes = sequence_hashes(words.astype(np.uint64), length)
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    return np.union1d(order[1:][same], order[:-1][same])


def runs_of_texts(texts: list[list[bytes]], least: int = LEAST_WORDS) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words.

    The texts' words are numbered apart, so that texts can be searched together: no sequence of
    words occurs in two of them or across their border.
    """
    found = [[] for _ in texts]
    sizes = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(sizes) - sizes
    if not sizes.sum():
        return found
    words = np.concatenate([_numbered(t, start) for t, start in zip(texts, first.tolist())])
    repeated = _repeats(words, max(1, (least + 1) // 2))
    chosen = np.unique(np.searchsorted(first + sizes, repeated, "right"))
    if chosen.size:
        starts = np.cumsum(sizes[chosen]) - sizes[chosen]
        together = np.concatenate([words[first[i]:first[i] + sizes[i]] for i in chosen])
        for start, length, period in find_runs(together, least):
            text = np.searchsorted(starts, start, "right") - 1
            found[chosen[text]].append((start - int(starts[text]), length, period))
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by a blank, of each run only the first period."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    start, length, period = np.array(runs).T
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def find_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``runs`` and ``collapsed``.

    ``runs`` is an array of ``start`` (word number from 0), ``length`` and ``period`` in words, by start,
    then period; ``collapsed`` is the text without repeats, its words joined by one blank.  Words lie
    between ASCII white space and are equal if all their bytes are.  A null or empty text has no runs and
    collapses to an empty one.  Repeated rows and rows without a key are all kept; other columns are
    ignored.  A text is searched as a whole, in memory in proportion to its length.
    """
    spans = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def rows(keys: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = runs_of_texts(texts, least)
        return pa.RecordBatch.from_arrays([
            keys, pa.array([[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs], spans),
            pa.array([without_repeats(*pair).decode() for pair in zip(texts, runs)], pa.string())],
            ["key", "runs", "collapsed"])

    def search(batches):
        for batch in batches:
            texts, held, begin = [], 0, 0
            for i, value in enumerate(batch.column(1)):
                texts.append(bytes(text_buffer(value)).split())
                held += len(texts[-1])
                if held >= CHUNK_WORDS or i + 1 == batch.num_rows:
                    yield rows(batch.column(0)[begin:i + 1], texts)
                    texts, held, begin = [], 0, i + 1

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(search, f"key {source.schema['key'].dataType.simpleString()}, "
                                     "runs array<struct<start long, length long, period long>>, collapsed string"
                             ).withColumnRenamed("key", key)


def repeat_report(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its longest run, and digests of all runs and of the collapsed text.

    Of runs of equal length the first counts, of these the one with the smallest period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    found = find_repeats(docs).withColumn("longest", longest)
    length, period = -F.col("longest.col1"), F.col("longest.period")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
