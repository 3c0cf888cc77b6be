"""Benchmark passages in training documents, found with an FM-index per shard.

A shard is one Arrow record batch of documents.  Only words that the benchmark uses
can be part of a match, so the shard's text is written over the benchmark's own
vocabulary: a run of known words stays, everything between two runs is one separator,
and runs shorter than the shortest window go.  That text is indexed (suffix order,
Burrows-Wheeler transform, wavelet matrix) and all benchmark windows are searched
backwards through it at once.  Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.llm.words import text_buffer

WINDOW = 10
SAMPLE = 8  # every eighth suffix position is stored
BLOCK_BYTES = 32 << 20  # benchmark text that one pass carries to the tasks

# Bytes that belong to words (0-9, a-z, all non-ASCII) stay, A-Z is lowered, others separate.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32
                 for b in range(256))

_SPAN_LIST = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
SPANS = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def split_words(text: bytes | memoryview) -> list[bytes]:
    return bytes(text).translate(_LETTERS).split()


class ShardIndex:
    """FM-index over symbols; 0 separates runs, and no match crosses a separator."""

    def __init__(self, symbols: np.ndarray):
        self.size = symbols.size
        order = self._suffix_order(symbols)
        self.last = symbols[order - 1]
        counts = np.bincount(symbols, minlength=1)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        stored = (order % SAMPLE == 0) | (self.last == 0)
        self.position = np.where(stored, order, -1)
        self.levels = []
        level = self.last
        for bit in reversed(range(int(symbols.max(initial=1)).bit_length())):
            ones = (level >> bit) & 1
            rank = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            self.levels.append((bit, rank, self.size - int(rank[-1])))
            level = np.concatenate([level[ones == 0], level[ones == 1]])

    @staticmethod
    def _suffix_order(symbols: np.ndarray) -> np.ndarray:
        """Order of all suffixes; every separator is a symbol of its own, so runs end there."""
        apart = np.flatnonzero(symbols == 0)
        rank = symbols.astype(np.int64) + apart.size
        rank[apart] = np.arange(apart.size)
        step = 1
        while True:
            ahead = np.zeros_like(rank)
            ahead[:-step] = rank[step:] + 1
            key = rank * (int(rank.max(initial=0)) + 2) + ahead
            order = np.argsort(key)
            new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank[order] = new
            step *= 2
            if new[-1] == rank.size - 1 or step >= rank.size:
                return order

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each row of the transform."""
        first, at = np.zeros_like(row), row
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            first = np.where(up, zeros + ones[first], first - ones[first])
            at = np.where(up, zeros + ones[at], at - ones[at])
        return at - first

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of equally long phrases: (phrase number, text position)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        known = phrases.max(axis=1, initial=0) < self.before.size - 1
        alive = np.flatnonzero(known)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column]
            low[alive] = self.before[symbol] + self.rank(symbol, low[alive])
            high[alive] = self.before[symbol] + self.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        count = high[alive] - low[alive]
        phrase = np.repeat(alive, count)
        ends = np.cumsum(count)
        row = np.arange(phrase.size) + np.repeat(low[alive] - (ends - count), count)
        return phrase, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        out, todo, steps = np.zeros_like(row), np.arange(row.size), 0
        while todo.size:
            at = self.position[row]
            done = at >= 0
            out[todo[done]] = at[done] + steps
            todo, row = todo[~done], row[~done]
            symbol = self.last[row]
            row = self.before[symbol] + self.rank(symbol, row)
            steps += 1
        return out


class Phrases:
    """Benchmark windows over a vocabulary, grouped by length, with the items that hold them."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.words: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[int]] = {}
        self.names: list[str | None] = []
        for name, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in split_words(text)]
            width = min(window, len(ids))
            self.names.append(name)
            for i in range(len(ids) - width + 1 if ids else 0):
                found.setdefault(tuple(ids[i:i + width]), set()).add(len(self.names) - 1)
        by_length: dict[int, list] = {}
        for phrase, owners in found.items():
            by_length.setdefault(len(phrase), []).append((phrase, sorted(owners)))
        self.groups = [(np.array([p for p, _ in group], np.int64), [o for _, o in group])
                       for group in by_length.values()]
        self.shortest = min(by_length, default=0)


def _known_runs(texts, phrases: Phrases):
    """Word counts, and the runs of known words as symbols with their document and word number."""
    counts, symbols, documents, numbers = [], [np.zeros(1, np.int64)], [[-1]], [[0]]
    for row, text in enumerate(texts):
        words = split_words(text_buffer(text))
        counts.append(len(words))
        if len(words) < phrases.shortest or not phrases.shortest:
            continue
        ids = np.fromiter(map(phrases.words.get, words, repeat(0)), np.int64, len(words))
        known = np.concatenate([[0], ids > 0, [0]])
        edges = np.flatnonzero(np.diff(known))
        start, end = edges[::2], edges[1::2]
        long = end - start >= phrases.shortest
        start, length = start[long], end[long] - start[long] + 1  # with a separator behind each
        if not start.size:
            continue
        shift = np.cumsum(length) - length
        number = np.arange(length.sum()) + np.repeat(start - shift, length)
        run = np.append(ids, 0)[number]
        run[shift + length - 1] = 0
        symbols.append(run)
        numbers.append(number)
        documents.append(np.full(run.size, row))
    return counts, np.concatenate(symbols), np.concatenate(documents), np.concatenate(numbers)


def _merged(start: np.ndarray, end: np.ndarray) -> list[dict]:
    """Union of spans as disjoint spans in order."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    first = np.concatenate([[True], start[1:] > end[:-1]])
    last = np.append(np.flatnonzero(first)[1:] - 1, start.size - 1)
    return [{"start": int(s), "end": int(e)} for s, e in zip(start[first], end[last])]


def _search_shard(texts, phrases: Phrases):
    counts, symbols, documents, numbers = _known_runs(texts, phrases)
    spans: list[list] = [[] for _ in counts]
    items: list[list] = [[] for _ in counts]
    if symbols.size > 1:
        index = ShardIndex(symbols)
        hits = []
        for group, owners in phrases.groups:
            phrase, position = index.find(group)
            row, start = documents[position], numbers[position]
            hits.append(np.stack([row, start, start + group.shape[1]]))
            for r, p in set(zip(row.tolist(), phrase.tolist())):
                items[r].extend(owners[p])
        row, start, end = np.concatenate(hits, axis=1)
        order = np.argsort(row, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(row[order])) + 1):
            if part.size:
                spans[row[part[0]]] = _merged(start[part], end[part])
    names = [sorted({phrases.names[i] for i in found} - {None}) for found in items]
    return counts, spans, names


def _item_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list]:
    """The benchmark in blocks of bounded size, streamed partition by partition."""
    block, size = [], 0
    rows = benchmark.select(F.col(item).cast("string"), F.col(text).cast("binary")).distinct()
    for name, value in rows.toLocalIterator():
        block.append((name, bytes(value or b"")))
        size += len(block[-1][1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def _broadcasts(docs: DataFrame, benchmark: DataFrame, item: str, text: str, window: int) -> list:
    context = docs.sparkSession.sparkContext
    return [context.broadcast(Phrases(block, window))
            for block in _item_blocks(benchmark, item, text)]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id",
                       text: str = "text", item: str = "item_id", item_text: str = "text",
                       window: int = WINDOW) -> DataFrame:
    """Find every benchmark window in every document.

    Returns ``key``, ``n_words``, ``spans`` (disjoint word ranges covered by windows, end
    exclusive) and ``items`` (ids, as strings, of the benchmark items whose windows occur).
    An item shorter than the window is one window; an item without words matches nothing.
    A null or empty text has no words.  Repeated rows are kept, repeated items count once,
    and an item without an id marks words but is not listed.  The benchmark is the stated
    query set: it is carried to the tasks in blocks of at most ``BLOCK_BYTES`` and one item,
    and each block is searched in all documents.
    """
    found = docs.select(
        F.col(key).alias("key"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:long,end:long>>").alias("spans"),
        F.array().cast("array<string>").alias("items"), F.col(text).alias("text"))
    result = f"key {found.schema['key'].dataType.simpleString()}, {SPANS}"
    blocks = _broadcasts(docs, benchmark, item, item_text, window)
    for number, phrases in enumerate(blocks, 1):
        more = number < len(blocks)  # the text goes on to the next block's pass

        def search(batches, phrases=phrases, more=more):
            for batch in batches:
                counts, spans, items = _search_shard(batch.column(4), phrases.value)
                spans = [_merged(*np.array([[s["start"], s["end"]] for s in old + new]).T)
                         if old else new for old, new in zip(batch.column(2).to_pylist(), spans)]
                items = [sorted({*old, *new})
                         for old, new in zip(batch.column(3).to_pylist(), items)]
                columns = [batch.column(0), pa.array(counts, pa.int64()),
                           pa.array(spans, _SPAN_LIST), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(
                    columns + [batch.column(4)] * more,
                    ["key", "n_words", "spans", "items"] + ["text"] * more)

        found = found.mapInArrow(search, result + ", text string" * more)
    return found.withColumnRenamed("key", key)


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and from which items."""
    found = benchmark_passages(spark.read.parquet(f"{base}/documents.parquet"),
                               spark.read.parquet(f"{base}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans", "items")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, *, text: str = "text",
                         item: str = "item_id", item_text: str = "text",
                         window: int = WINDOW) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""
    place = docs.columns.index(text)
    for phrases in _broadcasts(docs, benchmark, item, item_text, window):

        def keep(batches, phrases=phrases):
            for batch in batches:
                _, spans, _ = _search_shard(batch.column(place), phrases.value)
                yield batch.filter(pa.array([not found for found in spans], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def _without_spans(text: bytes, spans: list[dict]) -> bytes:
    """The text without the words of the spans; what stands between words stays."""
    letters = np.frombuffer(text.translate(_LETTERS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[0], letters, [0]])))
    start, end = edges[::2], edges[1::2]
    parts, at = [], 0
    for span in spans:
        parts.append(text[at:start[span["start"]]])
        at = end[span["end"] - 1]
    return b"".join([*parts, text[at:]])


def without_passages(docs: DataFrame, benchmark: DataFrame, *, text: str = "text",
                     item: str = "item_id", item_text: str = "text",
                     window: int = WINDOW) -> DataFrame:
    """The documents with all their columns, and benchmark passages cut out of their texts.

    A document of which no word is left goes.  Items shorter than the window are not cut out, as
    a few words also occur in texts that do not quote the benchmark.
    """
    place, name = docs.columns.index(text), "_".join([*docs.columns, "spans"])
    found = docs.withColumn(name, F.array().cast("array<struct<start:long,end:long>>"))
    schema = found.schema
    blocks = [docs.sparkSession.sparkContext.broadcast(Phrases(
        [(i, t) for i, t in block if len(split_words(t)) >= window], window))
        for block in _item_blocks(benchmark, item, item_text)]
    for phrases in blocks:

        def search(batches, phrases=phrases):
            for batch in batches:
                _, spans, _ = _search_shard(batch.column(place), phrases.value)
                spans = [_merged(*np.array([[s["start"], s["end"]] for s in old + new]).T)
                         if old else new for old, new in zip(batch.column(-1).to_pylist(), spans)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, _SPAN_LIST)],
                                                 batch.schema.names)

        found = found.mapInArrow(search, schema)

    def cut(batches):
        for batch in batches:
            *columns, spans = batch.columns
            hit = pc.greater(pc.list_value_length(spans), 0)
            texts = [_without_spans(bytes(text_buffer(t)), s) for t, s in zip(
                columns[place].filter(hit), spans.filter(hit).to_pylist())]
            left = pa.array([bool(split_words(t)) for t in texts], pa.bool_())
            columns[place] = pc.replace_with_mask(
                columns[place], hit, pa.array([t.decode() for t in texts], columns[place].type))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1]).filter(
                pc.replace_with_mask(pa.array([True] * len(batch), pa.bool_()), hit, left))

    return found.mapInArrow(cut, docs.schema)
