"""Spelling variants: rare words grouped under the frequent word that they miss by one character.

All words of the corpus are counted.  For each word its neighbours, words that differ by one
character, are found without comparing words: the edits of a word are generated and probed in Bloom
filters of the vocabulary, one filter for each word length.  Only edits that the filters know are
shuffled, to a join with the vocabulary itself that removes the filters' mistakes.

A filter consists of blocks of 64 bits, so that a probe reads one number.  The filters that are sent to
all tasks at once hold no more than ``FILTER_WORDS`` words; a larger vocabulary is dealt by hash over
as many rounds as it needs, and each edit is probed in the round that its hash names.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcase.llm.words import mix
from gridcase.session import scratch_folder

LEAST_LENGTH = 6
LEAST_COUNT = 5
DOMINANCE = 5              # how much more frequent a word's form must be
FILTER_WORDS = 1 << 24     # words in the filters of one round: 32 MB
WORDS_PER_BLOCK = 4
HELD_WORDS = 1 << 20       # distinct words that a task counts before it passes them on
PAIRS = 1 << 17            # places in words that are changed at a time

# Latin-1 letters as small ones, only A-Z changed; all other characters as blanks.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
_U = np.uint64
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))
_BASE = 0xD6E8FEB86659FD93
_INVERSE = _U(pow(_BASE, -1, 1 << 64))


def letter_runs(text: str) -> list[bytes]:
    """The words of a text: longest runs of A-Z, a-z and the characters from U+00C0 to U+00FF, in Latin-1."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, text: str = "text", *, length: int = LEAST_LENGTH,
                count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of all words with at least ``length`` characters and ``count`` occurrences."""
    def counted(batches):
        def rows():
            words = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= length]
            counts.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in words], pa.string()),
                                               "n": pa.array([n for _, n in words], pa.int64())})

        counts = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(letter_runs(value.as_py() or ""))
                if len(counts) > HELD_WORDS:
                    yield rows()
        yield rows()

    words = docs.select(F.col(text).cast("string")).mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= count)


class Spelling:
    """Words of one length as a matrix of characters, with the hashes of their edits."""

    def __init__(self, words: list[bytes]):
        self.chars = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
        length = self.chars.shape[1]
        steps = np.full(length, _BASE, np.uint64)
        steps[0] = 1
        self.powers = np.multiply.accumulate(steps)
        sums = np.zeros((len(words), length + 1), np.uint64)
        np.cumsum(_CODES[self.chars] * self.powers, axis=1, out=sums[:, 1:])
        self.sums, self.raw = sums, sums[:, -1]

    def deleted(self) -> np.ndarray:
        """Hashes of the words without each of their characters, a row for every word."""
        return mix(self.sums[:, :-1] + (self.raw[:, None] - self.sums[:, 1:]) * _INVERSE)

    def replaced(self, row: np.ndarray, place: np.ndarray, letter: int) -> np.ndarray:
        """Hashes of the words in ``row`` with ``letter`` at ``place``."""
        return mix(self.raw[row] + (_CODES[letter] - _CODES[self.chars[row, place]]) * self.powers[place])


def _block_and_mask(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """A word's block in a filter, and the bits that are set for it there."""
    mask = np.zeros(hashes.size, np.uint64)
    for shift in (0, 6, 12, 18):
        mask |= _U(1) << ((hashes >> _U(shift)) & _U(63))
    return ((hashes >> _U(24)) % _U(blocks)).astype(np.int64), mask


def _by_length(words: pa.Array):
    """``(length, words in Latin-1)`` for each length, in chunks of a bounded number of characters."""
    groups: dict[int, list[bytes]] = {}
    for word in words.to_pylist():
        word = word.encode("latin-1")
        group = groups.setdefault(len(word), [])
        group.append(word)
        if len(group) * len(word) >= PAIRS:
            yield len(word), groups.pop(len(word))
    yield from groups.items()


def word_filters(words: DataFrame, sizes: dict[int, int], turn: int, turns: int) -> dict[int, np.ndarray]:
    """The Bloom filter of each word length, of the words whose hash names this turn.

    ``sizes`` is the number of words of each length.  The blocks are filled by an aggregation, and no
    task sees a whole filter.
    """
    blocks = {length: max(1, size // (WORDS_PER_BLOCK * turns)) for length, size in sizes.items()}

    def masks(batches):
        for batch in batches:
            for length, group in _by_length(batch.column(0)):
                hashes = mix(Spelling(group).raw)
                block, mask = _block_and_mask(hashes[hashes % _U(turns) == turn], blocks[length])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(block.size, length, np.int32)), pa.array(block),
                                                  pa.array(mask.view(np.int64))], ["length", "block", "mask"])

    filled = words.select("word").mapInArrow(masks, "length int, block long, mask long").groupBy(
        "length", "block").agg(F.bit_or("mask").alias("mask")).toArrow()
    filters = {length: np.zeros(size, np.uint64) for length, size in blocks.items()}
    lengths, block, mask = (filled[name].to_numpy() for name in ("length", "block", "mask"))
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if order.size else []:
        filters[int(lengths[rows[0]])][block[rows]] = mask[rows].view(np.uint64)
    return filters


def _likely_edits(words: DataFrame, filters, letters: bytes, turn: int, turns: int) -> DataFrame:
    """``word``, ``n`` and ``near``, an edit that the filters know.

    Edits are deletions and replacements by a smaller letter: what a word lacks or has larger, its
    neighbour has more or smaller, so every two neighbours meet once.
    """
    def known(hashes: np.ndarray, length: int) -> np.ndarray:
        table = filters.value.get(length)
        if table is None:
            return np.zeros(hashes.size, bool)
        block, mask = _block_and_mask(hashes, table.size)
        return (table[block] & mask == mask) & (hashes % _U(turns) == turn)

    def edits(group: list[bytes]):
        spelling, length = Spelling(group), len(group[0])
        for at in np.flatnonzero(known(spelling.deleted().ravel(), length - 1)).tolist():
            row, place = divmod(at, length)
            yield group[row], group[row][:place] + group[row][place + 1:]
        row, place = (index.ravel() for index in np.indices(spelling.chars.shape))
        for letter in letters:
            larger = np.flatnonzero(spelling.chars.ravel() > letter)
            for part in np.split(larger, range(PAIRS, larger.size, PAIRS)):
                for at in part[known(spelling.replaced(row[part], place[part], letter), length)].tolist():
                    word, i = group[row[at]], place[at]
                    yield word, word[:i] + bytes([letter]) + word[i + 1:]

    def search(batches):
        for batch in batches:
            counts = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for _, group in _by_length(batch.column(0)):
                pairs = {(word.decode("latin-1"), near.decode("latin-1")) for word, near in edits(group)}
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array([w for w, _ in pairs], pa.string()),
                    "n": pa.array([counts[w] for w, _ in pairs], pa.int64()),
                    "near": pa.array([near for _, near in pairs], pa.string())})

    return words.select("word", "n").mapInArrow(search, "word string, n long, near string")


def near_words(words: DataFrame, *, filter_words: int = FILTER_WORDS) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` of all words that differ by one character, each pair once.

    ``words`` holds distinct words and their counts.
    """
    spark = words.sparkSession
    sizes = {r["length"]: r["size"] for r in words.groupBy(F.length("word").alias("length")).agg(
        F.count("*").alias("size")).collect()}
    # One number for each character that occurs in a word; there are at most 90.
    letters = bytes(sorted(ord(r[0]) for r in words.select(F.explode(F.array_distinct(F.split("word", "")))).where(
        "col != ''").distinct().collect()))
    turns = max(1, -(-sum(sizes.values()) // filter_words))
    found = None
    for turn in range(turns):
        filters = spark.sparkContext.broadcast(word_filters(words, sizes, turn, turns))
        likely = _likely_edits(words, filters, letters, turn, turns)
        found = likely if found is None else found.union(likely)
    vocabulary = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.join(vocabulary, "near").select("word", "n", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of ``form`` that starts at each word.

    ``forms`` has no cycles and no null forms.  Every round doubles the length of the chains that are
    followed, and is stored in the shared checkpoint folder.
    """
    spark, folder, step = forms.sparkSession, scratch_folder(forms.sparkSession, "word-forms"), 0
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{folder}/0")
    roots = spark.read.parquet(f"{folder}/0")
    while roots.where("moved").limit(1).count():
        step += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).write.parquet(f"{folder}/{step}")
        roots = spark.read.parquet(f"{folder}/{step}")
    return roots.select("word", "root")


def group_spellings(docs: DataFrame, *, text: str = "text", filter_words: int = FILTER_WORDS) -> DataFrame:
    """One row per word of the texts: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``n`` counts the word in all texts and ``n_near`` the words that differ from it by one character.
    ``form`` is the most frequent of these (of equally frequent ones the first in code point order) if
    it is at least ``DOMINANCE`` times as frequent as the word, else null; ``form_n`` is its count.
    ``root`` is where following the forms ends: the word itself if it has none.  Null and empty texts
    have no words.  Repeated rows count repeatedly, and other columns are ignored.
    """
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "spellings")
    count_words(docs, text).write.parquet(f"{folder}/words")
    words = spark.read.schema("word string, n long").parquet(f"{folder}/words")
    near = near_words(words, filter_words=filter_words).select(F.explode(F.expr(
        "array(named_struct('word', word, 'n', n, 'other', named_struct('less', -near_n, 'word', near)), "
        "named_struct('word', near, 'n', near_n, 'other', named_struct('less', -n, 'word', word)))")).alias("pair")
    ).groupBy("pair.word", "pair.n").agg(F.count("*").alias("n_near"), F.min("pair.other").alias("best"))
    form_n = -F.col("best.less")
    fits = form_n >= DOMINANCE * F.col("n")
    near.select("word", "n_near", F.when(fits, F.col("best.word")).alias("form"), F.when(fits, form_n).alias("form_n")
                ).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    roots = last_forms(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        "form_n")
