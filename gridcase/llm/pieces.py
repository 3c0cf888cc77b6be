"""SentencePiece ids of texts by a Viterbi search that numpy runs over many words at once.

New words are grouped by length, and all words of a group advance together: hashes of their
substrings are looked up among the sorted hashes of the pieces, and every end position stores a
backpointer to the best piece that ends there.  In a model of merges, a piece may only follow
another if the merges, taken in order of rank, leave a border between the two.  Exactly one path
keeps to that, and it is what merging gives, so the ids are those of the SentencePiece library.
Characters without a piece become byte pieces, so that decoding returns every text exactly.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from gridcase.llm.words import mix, text_buffer

KEPT_WORDS = 100_000   # words whose ids a task remembers, and as many older ones; some 200 bytes each
GROUP_CHARS = 1 << 17  # characters that advance together
DECODED_ROWS = 500     # texts that are decoded and returned together
COLUMNS = 4096         # end positions for which candidate pieces are held at a time
BORDERS = 20           # bits of the table that remembers which pieces may follow each other
SPACE = "▁"
LITERAL = "\ud800"     # stands for a SPACE sign in the text itself; no text can hold it

_U = np.uint64
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = re.compile(" +[^ ]*")


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class PieceModel:
    """Pieces of a SentencePiece model of merges, with encoding and decoding.

    Picklable: built once from the model file, then sent to the tasks.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        source = SentencePieceProcessor(model_proto=model)
        every = range(source.get_piece_size())
        self.output, self.byte_ids, pieces = [b""] * len(every), [0] * 256, {}
        for i in every:
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.output[i] = bytes([int(piece[3:5], 16)])
                self.byte_ids[int(piece[3:5], 16)] = i
            elif source.is_unknown(i):
                self.output[i] = " ⁇ ".encode()
            elif not source.is_control(i):
                self.output[i] = piece.replace(SPACE, " ").encode()
                pieces[piece] = i
        self.longest = max(map(len, pieces))
        self._order_merges(pieces, len(every), source.get_score)
        usable = [(p, i) for p, i in pieces.items() if len(p) == 1 or self.left[i] >= 0]
        keys = np.array([self._spans(self._codes([p]), len(p))[0, 0] for p, _ in usable])
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.zeros(8, np.uint64))
        self.ids = np.append(np.array([i for _, i in usable], np.int32)[order], [-1] * 8)
        bucket = (keys[order] >> _U(46)).astype(np.int64)
        self.first = np.searchsorted(bucket, np.arange(1 << 18))
        self.depth = int(np.bincount(bucket).max())
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.border_keys = np.full(1 << BORDERS, -1)
        self.border_open = np.zeros(1 << BORDERS, bool)

    def _order_merges(self, pieces: dict[str, int], count: int, score) -> None:
        """Rank of every merge, the two halves it joins, and all pairs that could merge."""
        self.count = count
        self.rank = np.full(count, -1)
        self.left, self.right = np.full(count, -1), np.full(count, -1)
        merged = sorted((p for p in pieces if len(p) > 1), key=lambda p: -score(pieces[p]))
        ranks = {p: r for r, p in enumerate(merged)}
        pairs = [(pieces[p[:k]] * count + pieces[p[k:]], ranks[p], pieces[p])
                 for p in merged for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces]
        table = np.array(sorted(pairs)).reshape(-1, 3)
        self.pair_keys, self.pair_ranks = table[:, 0].copy(), table[:, 1].copy()
        # The halves of a piece are shorter than it, so lengths are settled in ascending order.
        by_length: dict[int, list] = {}
        for key, rank, piece in pairs:
            by_length.setdefault(len(merged[rank]), []).append((key, rank, piece))
        for p, r in ranks.items():
            self.rank[pieces[p]] = r
        for size in sorted(by_length):
            key, rank, piece = np.array(by_length[size]).T
            a, b = key // count, key % count
            good = (self.rank[a] < rank) & (self.rank[b] < rank) & self._apart(a, b, rank)
            self.left[piece[good]], self.right[piece[good]] = a[good], b[good]

    def _apart(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Whether merges ranked below ``limit`` leave a border between pieces ``a`` and ``b``.

        The merges next to the border are undone, latest first.  The border is lost if at any
        moment the two fragments beside it could merge before the merge undone last; among equal
        ranks the leftmost merge comes first.
        """
        good = np.ones(a.size, bool)
        row, a, b, limit = np.arange(a.size), a.copy(), b.copy(), limit.copy()
        while row.size:
            key = a * self.count + b
            at = np.minimum(np.searchsorted(self.pair_keys, key), self.pair_keys.size - 1)
            lost = (self.pair_keys[at] == key) & (self.pair_ranks[at] < limit)
            good[row[lost]] = False
            on = ~lost & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            row, a, b = row[on], a[on], b[on]
            from_left = self.rank[a] > self.rank[b]
            limit = np.where(from_left, self.rank[a], self.rank[b] + 1)
            a, b = np.where(from_left, self.right[a], a), np.where(from_left, b, self.left[b])
        return good

    def _may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether ``b`` may follow ``a``; -1 is a character without a piece, or the start."""
        key = a.astype(np.int64) * self.count + b
        slot = mix(key.astype(np.uint64)).astype(np.int64) & ((1 << BORDERS) - 1)
        free = (a < 0) | (b < 0)
        good = self.border_open[slot] | free
        new = np.flatnonzero((self.border_keys[slot] != key) & ~free)
        if new.size:
            good[new] = self._apart(key[new] // self.count, key[new] % self.count,
                                    np.full(new.size, self.count))
            self.border_keys[slot[new]], self.border_open[slot[new]] = key[new], good[new]
        return good

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        text = "".join(words).encode("utf-32-le", "surrogatepass")
        return np.frombuffer(text, "<u4").reshape(len(words), -1)

    @staticmethod
    def _spans(codes: np.ndarray, length: int) -> np.ndarray:
        """Hashes of all substrings of one length, row by row."""
        total = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + _U(1)) * _powers(_BASE, codes.shape[1]),
                  axis=1, out=total[:, 1:])
        return PieceModel._cut(total, length)

    @staticmethod
    def _cut(total: np.ndarray, length: int) -> np.ndarray:
        count = total.shape[1] - length
        return mix((total[:, length:] - total[:, :count]) * _powers(_INVERSE, count) + _U(length))

    def _candidates(self, codes: np.ndarray) -> np.ndarray:
        """Ids of the pieces by word, end position and length less one; -1 where there is none."""
        out = np.full((*codes.shape, self.longest), -1, np.int32)
        total = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + _U(1)) * _powers(_BASE, codes.shape[1]),
                  axis=1, out=total[:, 1:])
        for length in range(1, min(self.longest, codes.shape[1]) + 1):
            spans = self._cut(total, length)
            at = self.first[(spans >> _U(46)).astype(np.int64)]
            ids = np.full(spans.shape, -1, np.int32)
            for step in range(self.depth):
                hit = self.keys[at + step] == spans
                ids[hit] = self.ids[at + step][hit]
            out[:, length - 1:, length - 1] = ids
        return out

    def _viterbi(self, words: list[str]) -> list[bytes]:
        """The pieces of equally long words."""
        codes = self._codes(words)
        count, size = codes.shape
        back = np.ones((count, size + 1), np.int32)
        piece = np.full((count, size + 1), -1, np.int32)
        for first in range(0, size, COLUMNS):
            begin = max(0, first - self.longest + 1)
            found = self._candidates(codes[:, begin:first + COLUMNS])
            for end in range(first + 1, min(size, first + COLUMNS) + 1):
                options = found[:, end - 1 - begin]
                word, length = np.nonzero(options >= 0)
                ids = options[word, length]
                good = self._may_follow(piece[word, end - 1 - length], ids)
                word, length = word[good], length[good]
                back[word, end], piece[word, end] = length + 1, ids[good]
        return self._traced(words, back, piece)

    def _traced(self, words: list[str], back: np.ndarray, piece: np.ndarray) -> list[bytes]:
        """Ids along the backpointers, as little-endian 32-bit numbers."""
        row, end = np.arange(len(words)), np.full(len(words), back.shape[1] - 1)
        rows, ids, bare = [], [], set()
        while row.size:
            found = piece[row, end]
            if found.min() < 0:
                bare.update(row[found < 0].tolist())
            rows.append(row)
            ids.append(found)
            end = end - back[row, end]
            row, end = row[end > 0], end[end > 0]
        rows, ids = np.concatenate(rows[::-1]), np.concatenate(ids[::-1])
        flat = ids[np.argsort(rows, kind="stable")].astype("<i4").tobytes()
        ends = (4 * np.cumsum(np.bincount(rows, minlength=len(words)))).tolist()
        out = [flat[a:b] for a, b in zip([0, *ends], ends)]
        for i in bare:  # characters without a piece
            out[i] = self._with_bytes(words[i], out[i])
        return out

    def _with_bytes(self, word: str, coded: bytes) -> bytes:
        ids, at = [], 0
        for i in np.frombuffer(coded, "<i4").tolist():
            if i < 0:
                sign = word[at].replace(LITERAL, SPACE)
                ids.extend(self.byte_ids[b] for b in sign.encode())
                at += 1
            else:
                ids.append(i)
                at += len(self.output[i].decode())
        return np.array(ids, "<i4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Find the ids of new words; those met before the last clearing are taken over."""
        groups: dict[int, list[str]] = {}
        for word in words:
            if (ids := self.older.get(word)) is not None:
                self.known[word] = ids
            else:
                groups.setdefault(len(word), []).append(word)
        for size, group in groups.items():
            width = max(1, GROUP_CHARS // (size + 1))
            for i in range(0, len(group), width):
                part = group[i:i + width]
                self.known.update(zip(part, self._viterbi(
                    [SPACE + w.replace(SPACE, LITERAL).replace(" ", SPACE) for w in part])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers.

        A word begins with its leading spaces, and the first word of a text gets one more; the
        key under which a word is remembered leaves out the first space.
        """
        split = [[w[1:] for w in _SPACES.findall(" " + t)] if "  " in t or t[:1] == " "
                 or t[-1:] == " " else t.split(" ") if t else [] for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > KEPT_WORDS:
            self.older, self.known = self.known, {}
            new = set().union(*split)
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        return _decoded(self.output, ids)


def _decoded(output: list[bytes], ids: np.ndarray) -> str:
    return b"".join(map(output.__getitem__, ids.tolist())).removeprefix(b" ").decode(errors="replace")


def _groups(texts, limit: int = 1 << 20):
    """Consecutive texts of about ``limit`` bytes together, or one longer text."""
    group, size = [], 0
    for text in texts:
        group.append(str(text_buffer(text), "utf-8"))
        size += len(group[-1])
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def _model(path: str | None) -> PieceModel:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return PieceModel(file.read())


def encode_pieces(docs: DataFrame, model: str | None = None, *, text: str = "text",
                  output: str = "pieces") -> DataFrame:
    """Replace the text column by the array ``output`` of its piece ids; other columns stay.

    ``model`` is a SentencePiece model file with identity normalisation and byte pieces.  A null
    or empty text has no pieces.  If another column is called ``output``, it gives way.
    """
    source = docs.sparkSession.sparkContext.broadcast(_model(model))
    rest = docs.drop(text, output)
    slim = docs.select(*rest.columns, docs[text].alias("text"))
    schema = StructType(rest.schema.fields[:]).add(output, ArrayType(IntegerType()))

    def encode(batches):
        pieces = source.value
        for batch in batches:
            done = 0
            for group in _groups(batch.column(batch.num_columns - 1)):
                ids = pieces.encode(group)
                bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
                values = np.frombuffer(b"".join(ids), "<i4")
                part = batch.slice(done, len(group))
                done += len(group)
                yield pa.RecordBatch.from_arrays(
                    part.columns[:-1] + [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                                                  pa.array(values, pa.int32()))],
                    schema.names)

    return slim.mapInArrow(encode, schema)


def decode_pieces(coded: DataFrame, model: str | None = None, *, pieces: str = "pieces",
                  output: str = "text") -> DataFrame:
    """Add the column ``output`` with the text of the piece ids; a null array is an empty text."""
    source = coded.sparkSession.sparkContext.broadcast(_model(model).output)  # the rest of the model only encodes
    kept = coded.drop(output)
    place = kept.columns.index(pieces)
    schema = StructType(kept.schema.fields[:]).add(output, StringType())

    def decode(batches):
        table = source.value
        for whole in batches:
            for first in range(0, whole.num_rows, DECODED_ROWS):
                batch = whole.slice(first, DECODED_ROWS)
                texts = [_decoded(table, ids.values.to_numpy()) if ids.is_valid else ""
                         for ids in batch.column(place)]
                yield pa.RecordBatch.from_arrays(batch.columns + [pa.array(texts, pa.string())],
                                                 schema.names)

    return kept.mapInArrow(decode, schema)


def piece_report(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, their number, and the text decoded from them."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, model), model)
    return decoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                          "text")
