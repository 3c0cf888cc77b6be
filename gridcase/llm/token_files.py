"""Token ids of documents in compressed files, written in document order and read back.

A file row is one block of whole documents: their keys and id counts, and their ids coded by
:mod:`gridcase.llm.mixing_coder`.  Every block is coded on its own and checksummed, so a lost
task rewrites only its own part and a reader can start at any block.  Spark's Parquet writer
carries the rows, which makes the files work on any storage and commits them as a whole.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcase.llm import mixing_coder
from gridcase.llm.words import text_buffer
from gridcase.session import scratch_folder

BLOCK_IDS = 1 << 21
KEPT_WORDS = 900_000  # words whose ids a task remembers
END = 1
PART = re.compile(rb"[A-Za-z]+|[^A-Za-z]+")


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words and their parts.

    The tokenizer never joins text across white space, so the ids of a text are those of its
    words in order.  If it also separates letters from other characters, new ASCII words are
    encoded by these parts, most of which are known from other words.  Apostrophes may belong to
    the letters after them, and added tokens are found before words are split, so words with
    either stay whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        if self.tokenizer.get_vocab_size() > mixing_coder.VOCABULARY:
            raise ValueError("the vocabulary is too large for the file format")
        self.known: dict[bytes, bytes] = {}
        self.known_parts: dict[bytes, bytes] = {}
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.whole = re.compile(b"|".join([b"'", *(re.escape(t.content.encode()) for t in added)]), re.IGNORECASE)
        self.separates = self._separates()
        self.folds = bool(self.tokenizer.normalizer) and self.tokenizer.normalizer.normalize_str("AZ") == "az"

    def _separates(self) -> bool:
        """Whether letters and other characters of a word are encoded apart."""
        if not self.tokenizer.pre_tokenizer:
            return False
        word = b"ab,cd7ef"
        starts = {span[0] for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(word.decode())}
        return {2, 3, 5, 6} <= starts and b"".join(map(self._part_ids, PART.findall(word))) == self._ids([word])[0]

    def _part_ids(self, part: bytes) -> bytes:
        """Lower-case ASCII letters need no normalizing or splitting, so the model takes them directly."""
        if not part.islower():
            return self._ids([part])[0]
        ids = [token.id for token in self.tokenizer.model.tokenize(part.decode())]
        return struct.pack(f"<{len(ids)}H", *ids)

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        coded = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}H", *ids) for ids in (c.ids for c in coded)]

    def _learn(self, words: set[bytes]) -> None:
        """Add the ids of new words to those known."""
        apart = {}
        if self.separates:
            for word in words:
                if word.isascii() and not self.whole.search(word):
                    apart[word] = PART.findall(word.lower() if self.folds else word)
        if len(self.known_parts) > KEPT_WORDS:
            self.known_parts.clear()
        for part in {part for parts in apart.values() for part in parts if part not in self.known_parts}:
            self.known_parts[part] = self._part_ids(part)
        part = self.known_parts.__getitem__
        self.known.update((word, b"".join(map(part, parts))) for word, parts in apart.items())
        whole = [word for word in words if word not in apart]
        self.known.update(zip(whole, self._ids(whole)))

    def encode(self, text: bytes | memoryview) -> bytes:
        """The ids as little-endian unsigned 16-bit numbers."""
        words = bytes(text).split()
        ids = list(map(self.known.get, words))
        if None in ids:
            if len(self.known) > KEPT_WORDS:
                self.known.clear()
            self._learn({word for word in words if word not in self.known})
            ids = map(self.known.__getitem__, words)
        return b"".join(ids)


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python process, which later tasks use again with the words it knows."""
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, *, key: str = "doc_id",
                      text: str = "text", end: int = END) -> None:
    """Write the token ids of every document to ``path``, in ascending order of ``key``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file whose pre-tokenizer splits at white
    space.  ``end`` follows the ids of each document; a null or empty text is that id alone.
    Rows that repeat a key are all written; null keys come first.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    stop = np.array([end], "<u2").tobytes()

    def blocks(batches):
        encoder = word_encoder(definition.value)
        part, before = TaskContext.get().partitionId(), 0
        keys, sizes, parts, held = [], [], [], 0

        def block():
            ids = np.frombuffer(b"".join(parts), "<u2")
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "before": pa.array([before], pa.int64()),
                "n_ids": pa.array([ids.size], pa.int64()), "keys": pa.array([keys], key_list),
                "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "ids": pa.array([mixing_coder.encode(ids)], pa.binary())})

        for batch in batches:
            key_list = pa.list_(batch.schema.field(0).type)
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text_buffer(value)) + stop
                keys.append(name)
                sizes.append(len(ids) // 2)
                parts.append(ids)
                held += sizes[-1]
                if held >= BLOCK_IDS:
                    yield block()
                    before += held
                    keys, sizes, parts, held = [], [], [], 0
        if keys:
            yield block()

    (source.repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(blocks, f"part int, before long, n_ids long, "
                         f"keys array<{source.schema['key'].dataType.simpleString()}>, "
                         f"sizes array<long>, ids binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document of the files: ``key``, ``start`` (ids of all documents before it) and
    ``ids`` (little-endian unsigned 32-bit numbers)."""
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("total"))  # one row per written part
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def documents(batches):
        for batch in batches:
            for start, keys, sizes, block in zip(*(c.to_pylist() for c in batch.columns)):
                ids = mixing_coder.decode(block).astype("<u4")
                ends = np.cumsum(sizes)
                bounds = pa.array(np.concatenate([[0], 4 * ends]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, batch.schema.field(1).type.value_type),
                     pa.array(start + ends - sizes, pa.int64()),
                     pa.Array.from_buffers(pa.binary(), len(keys),
                                           [None, bounds.buffers()[1], pa.py_buffer(ids)])],
                    ["key", "start", "ids"])

    return (blocks.join(parts, "part")
            .select((F.col("base") + F.col("before")).alias("start"), "keys", "sizes", "ids")
            .mapInArrow(documents, f"key {kind}, start long, ids binary")
            .withColumnRenamed("key", key))


def token_file_report(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return place, size and checksum
    of each document's ids."""
    path = scratch_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{base}/documents.parquet"), path,
                      tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
