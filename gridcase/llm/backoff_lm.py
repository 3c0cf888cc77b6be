"""Log-probability of documents under a smoothed model of words and word pairs.

A word's probability is that after the word before it, mixed with its probability anywhere; what was
never seen after a word falls back to the latter.  A text starts after an end, and its end counts
as a word.  Longer sequences than pairs are not used.

The model grows with the corpus and is never whole in one place.  Documents are dealt into
blocks.  Each block asks for the counts of the words and word pairs that occur in it, the counts
are summed by key over all blocks, and every block gets back just the counts that its own documents
need.  A frequent word costs one entry per block, not one per occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.llm.words import mix, text_buffer, word_hashes
from gridcase.session import scratch_folder

BLOCK_BYTES = 16 << 20  # text whose part of the automaton one task holds
TRUST = 5.0             # observations that the root counts for in every state
END = np.uint64(0x5DEECE66D1234567)

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


class _Block:
    """Tokens of a block of texts with their distinct words and word pairs."""

    def __init__(self, texts, bits: int):
        words = [np.append(word_hashes(text_buffer(t)), END) for t in texts]
        self.sizes = np.array([w.size for w in words])
        tokens = np.concatenate(words)
        before = np.append(END, tokens[:-1])  # a text begins in the state of an end
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.state = np.append(np.searchsorted(self.words, END), self.word[:-1])
        # A pair is sent as 32 bits within its part; two pairs in a part share them once in 2**32.
        pairs = mix(before * _STEP + tokens) >> _U(32 - bits)
        self.pairs, self.pair = np.unique(pairs, return_inverse=True)
        self.bits = bits

    def parts(self):
        """(order, part, first, last) of the slices of sorted keys that go to each part."""
        for order, keys, width in ((1, self.words, 64), (2, self.pairs, 32 + self.bits)):
            part = (keys >> _U(width - self.bits)).astype(np.int64)
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            for a, b in zip(starts, np.append(starts[1:], keys.size)):
                yield order, int(part[a]), a, b


def _requests(bits: int):
    def ask(group: pa.Table) -> pa.Table:
        block = _Block(group.column("text"), bits)
        learn = np.repeat(group.column("training").to_numpy(), block.sizes)
        counts = {1: np.bincount(block.word, learn), 2: np.bincount(block.pair, learn)}
        keys = {1: block.words, 2: block.pairs.astype(np.uint32)}
        rows = [(order, part, keys[order][a:b].tobytes(), counts[order][a:b].astype(np.uint32).tobytes())
                for order, part, a, b in block.parts()]
        name = group.column("block")[0].as_py()
        return pa.table([pa.array([name] * len(rows), pa.int64()), *map(pa.array, zip(*rows))],
                        names=["block", "order", "part", "keys", "counts"]).cast(_REQUEST)
    return ask


_REQUEST = pa.schema([("block", pa.int64()), ("order", pa.int32()), ("part", pa.int64()),
                      ("keys", pa.binary()), ("counts", pa.binary())])


def _answer(group: pa.Table) -> pa.Table:
    """Sum the counts of each key over all blocks, and return every block its keys' totals."""
    kind = np.uint64 if group.column("order")[0].as_py() == 1 else np.uint32
    keys = [np.frombuffer(x.as_buffer(), kind) for x in group.column("keys")]
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in group.column("counts")])
    _, key = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(key, counts).astype(np.int64)
    cuts = np.cumsum([k.size for k in keys])[:-1]
    rest = [0] * (len(keys) - 1)  # what holds for the whole part stands in its first row
    return pa.table({
        "block": group.column("block"), "order": group.column("order"), "part": group.column("part"),
        "totals": pa.array([t.tobytes() for t in np.split(total[key], cuts)], pa.binary()),
        "tokens": pa.array([int(total.sum()), *rest], pa.int64()),
        "kinds": pa.array([int((total > 0).sum()), *rest], pa.int64()),
        "once": pa.array([int((total == 1).sum()), *rest], pa.int64())})


def _scores(bits: int, tokens: int, kinds: int, once: int):
    """Score the documents of a block with the counts that it has been sent."""
    spare = min(0.9, max(once, 1) / max(kinds, 1))  # taken off every count for unknown words

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return _EMPTY
        block = _Block(docs.column("text"), bits)
        order, part = answers.column("order").to_numpy(), answers.column("part").to_numpy()
        found = {1: [], 2: []}
        for row in np.lexsort((part, order)):
            found[int(order[row])].append(np.frombuffer(answers.column("totals")[int(row)].as_buffer(), np.int64))
        word, pair = np.concatenate(found[1]), np.concatenate(found[2])
        root = np.where(word > 0, word - spare, spare * max(kinds, 1)) / max(tokens, 1)
        root = np.minimum(root, 1.0)
        seen, state = word[block.word], word[block.state]
        chance = (pair[block.pair] + TRUST * root[block.word]) / (state + TRUST)
        starts = np.cumsum(block.sizes) - block.sizes
        plain = np.add.reduceat(np.log10(seen + 1.0), starts) - block.sizes * np.log10(tokens + kinds + 1.0)
        return pa.table([
            docs.column("key"), docs.column("held_out"), pa.array(block.sizes.astype(np.int64)),
            pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)),
            pa.array(np.full(len(starts), tokens, np.int64)), pa.array(plain),
            pa.array(np.add.reduceat(np.log10(chance), starts))], names=_NAMES)
    return score


_NAMES = ["key", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
_EMPTY = pa.table({n: pa.array([], pa.int64()) for n in _NAMES})


def score_documents(docs: DataFrame, held_out: Column, *, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Score every document with a model of those for which ``held_out`` is not true.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those that occur
    in training), ``train_tokens``, ``base_score`` (single words with one added to each count) and
    ``score``, both as log10 probabilities of the whole text.  Words are separated by ASCII white
    space and A-Z counts as a-z.  A null or empty text is an end alone.  All unknown words are one
    event, as in the base.  Repeated rows are kept and count repeatedly.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    bits = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length())
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                         F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"))
    folder = scratch_folder(spark, "word-counts")
    (source.select("text", "block", (~F.col("held_out")).alias("training")).groupBy("block")
     .applyInArrow(_requests(bits), "block long, order int, part long, keys binary, counts binary")
     .groupBy("order", "part")
     .applyInArrow(_answer, "block long, order int, part long, totals binary, tokens long, kinds long, once long")
     .write.parquet(folder))
    answers = spark.read.parquet(folder)
    tokens, kinds, once = answers.where("order = 1").agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "kinds", "once")]).first()
    kind = source.schema["key"].dataType.simpleString()
    return (source.groupBy("block").cogroup(answers.select("block", "order", "part", "totals").groupBy("block"))
            .applyInArrow(_scores(bits, tokens, kinds, once),
                          f"key {kind}, held_out boolean, n_tokens long, n_known long, "
                          "train_tokens long, base_score double, score double")
            .withColumnRenamed("key", key))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents, holding out one in seven by the checksum of its id."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return score_documents(docs, checksum % 7 == 2)
