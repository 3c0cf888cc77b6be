"""Exact join of documents whose word shingles overlap, and the groups that the links form.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.

1. Documents with equal sets are one node.  Each node offers about half of its shingles, common
   ones last, so that two similar nodes share at least a quarter of the smaller set there.  A node
   that shares fewer with all others together has no link and drops out.
   Among those left, shingles are ordered by the number of nodes that have them, and nodes are
   neighbours where the first quarters of their sets share a shingle.  The components of that rough
   graph hold all links, and passages that many texts quote seldom connect it.
2. Components are packed into groups of bounded size; a component that is larger is cut into
   blocks, and every pair of blocks is a group.
3. Each group is searched with inverted lists: for every node, the occurrences of the other
   nodes on its short lists are counted, and nodes with enough of them are looked up on the long
   lists by binary search (DivideSkip).  Nodes that are already connected are not compared again,
   so a large group of near copies does not cost all of its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.llm.components import connected_components
from gridcase.llm.words import mix, shingle_set, text_buffer, word_hashes
from gridcase.session import scratch_folder

SHINGLE = 5
PERCENT = 75
GROUP_SHINGLES = 2_000_000  # shingles that one search task indexes at a time
CHUNK_SHINGLES = 2_000_000  # shingles that a scanning task gathers before it passes them on
MAP_BITS = 1 << 26          # size of the map that marks keys before a join
OFTEN = 1 << 30             # stands for the number of nodes that have a common shingle
COMMON = 3_000              # a shingle in more than one of so many documents is common

_U = np.uint64


def _set_id(shingles: np.ndarray) -> int:
    """Hash of a whole set."""
    return int(mix(np.atleast_1d(mix(shingles).sum(dtype=np.uint64) + _U(shingles.size)))[0].astype(np.int64))


def _shingles(text, length: int) -> np.ndarray:
    return shingle_set(word_hashes(text_buffer(text)), length)


def _documents(length: int):
    """Size and identity of each text's set, and how often shingles recur among texts of one task."""
    def scan(batches):
        held, size = [], 0
        for batch in batches:
            sets = [_shingles(text, length) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.size for s in sets], pa.int64()),
                 pa.array([_set_id(s) for s in sets], pa.int64()),
                 pa.nulls(len(sets), pa.int64()), pa.nulls(len(sets), pa.int64())], names)
            kind = batch.schema.field(0).type
            held.extend(sets)
            size += sum(s.size for s in sets)
            if size >= CHUNK_SHINGLES:
                yield recurring(held, kind)
                held, size = [], 0
        if size:
            yield recurring(held, kind)

    def recurring(sets, kind):
        shingles, times = _recurring(sets)
        none = pa.nulls(shingles.size, pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.nulls(shingles.size, kind), none, none, pa.array(shingles), pa.array(times)], names)

    names = ["key", "n_shingles", "node", "shingle", "times"]
    return scan


def _chunks(batches, length: int):
    """Shingle sets of many texts at a time."""
    held, size = [], 0
    for batch in batches:
        for text in batch.column(0):
            shingles = _shingles(text, length)
            if shingles.size:
                held.append(shingles)
                size += shingles.size
            if size >= CHUNK_SHINGLES:
                yield held
                held, size = [], 0
    if held:
        yield held


def _recurring(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that more than one set has, and in how many they are."""
    shingles, times = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[times > 1].astype(np.int64), times[times > 1].astype(np.int64)


def _common(recurring: DataFrame, count: int) -> np.ndarray:
    """Shingles of more than one in ``COMMON`` of ``count`` documents, as far as single tasks notice.

    There are at most ``COMMON`` times as many as an average document has shingles, whatever the
    size of the table.  They only decide which shingles count as rare, never a link.
    """
    found = (recurring.groupBy("shingle").agg(F.sum("times").alias("n"))
             .where(F.col("n") > max(4, count / COMMON)).select("shingle").toArrow())
    return np.sort(found.column(0).to_numpy().astype(np.uint64))


def _is_common(known: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    if not known.size:
        return np.zeros(shingles.size, bool)
    return known[np.minimum(np.searchsorted(known, shingles), known.size - 1)] == shingles


def _least_shared(sizes: Column, percent: int) -> Column:
    """Shingles that half a node shares with that of any similar node, which may be smaller."""
    return F.greatest(F.lit(1), F.floor(F.ceil(sizes * percent / 100) / 4))


def _packed(part: np.ndarray, *columns: np.ndarray):
    """One row for each part, with its entries of all columns as bytes."""
    order = np.argsort(part, kind="stable")
    part, columns = part[order], [c[order] for c in columns]
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:part.size])
    for low, high in zip(starts, np.append(starts[1:], part.size)):
        yield [part[low], *(c[low:high].tobytes() for c in columns)]


def _unpacked(batches, *kinds) -> list[np.ndarray]:
    """The columns of ``_packed`` rows, joined."""
    held = [[np.zeros(0, kind)] for kind in kinds]
    for batch in batches:
        for column, values, kind in zip(held, batch.columns[1:], kinds):
            column.extend(np.frombuffer(x.as_buffer(), kind) for x in values)
    return [np.concatenate(column) for column in held]


def _part(values: np.ndarray, parts: int) -> np.ndarray:
    return (values.astype(np.uint64) % _U(parts)).astype(np.int64)


def _meeting(tokens: np.ndarray, nodes: np.ndarray, parts: int):
    """Send each shingle with its smallest node to the shingle's part, and the links found so far."""
    token, node, (a, b, n) = _smallest(tokens, nodes)
    order = np.argsort(node, kind="stable")  # equal nodes side by side compress well
    token, node = token[order], node[order]
    none = np.zeros(0, np.int64).tobytes()
    for part, *columns in _packed(_part(token, parts), token, node):
        yield _row(MEETING, part, *columns, none, none, none)
    for part, *columns in _packed(_part(a, parts), a, b, n):
        yield _row(MEETING, part, none, none, *columns)


def _row(schema: str, part: int, *columns: bytes) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), *(pa.array([c], pa.binary()) for c in columns)], names)


MEETING = "part int, tokens binary, nodes binary, a binary, b binary, n binary"
COUNTED = "part int, nodes binary, shared binary"
LISTED = "part int, tokens binary, nodes binary, spare binary, often binary"


def _met(batches) -> np.ndarray:
    """(a, b, n): node ``a`` shares ``n`` shingles whose smallest node is ``b``, maybe ``a`` itself."""
    tokens, nodes, a, b, n = _unpacked(batches, np.uint64, *[np.int64] * 4)
    return np.concatenate([np.stack([a, b, n]), _smallest(tokens, nodes)[2]], axis=1)


def _summed(nodes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node once, with the sum of its counts."""
    node, at = np.unique(nodes, return_inverse=True)
    return node, np.bincount(at, counts, node.size).astype(np.int64)


def _shared_counts(texts: DataFrame, length: int, percent: int, known: np.ndarray) -> DataFrame:
    """For each ``node``, how many shingles of its rarer half other nodes have in theirs.

    Two similar nodes share at least a quarter of the smaller set there.  ``shared`` may be too
    large, not too small.
    """
    spark = texts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    common = spark.sparkContext.broadcast(known)

    def offer(batches):
        for sets in _chunks(batches, length):
            tokens, nodes = [], []
            for shingles in sets:
                half = shingles.size - -(-percent * shingles.size // 100) + max(1, shingles.size // 4)
                often = _is_common(common.value, shingles)
                tokens.append(np.concatenate([shingles[~often], shingles[often]])[:half])
                nodes.append(np.full(half, _set_id(shingles)))
            yield from _meeting(np.concatenate(tokens), np.concatenate(nodes), parts)

    def meet(batches):
        """A part's counts, sent to the nodes' parts; a node has at most one for each part."""
        a, _, n = _met(batches)
        node, shared = _summed(a, n)
        for row in _packed(_part(node, parts), node, shared.astype(np.int32)):
            yield _row(COUNTED, *row)

    def add(batches):
        node, shared = _summed(*_unpacked(batches, np.int64, np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(shared)], ["node", "shared"])

    return (texts.mapInArrow(offer, MEETING).repartition(parts, "part")
            .mapInArrow(meet, COUNTED).repartition(parts, "part")
            .mapInArrow(add, "node long, shared long"))


def _candidate_links(texts: DataFrame, length: int, percent: int, known: np.ndarray) -> DataFrame:
    """Links ``a``, ``b`` whose components hold all similar nodes.

    Shingles are ordered by the number of nodes that have them, common ones last.  In that order the
    first quarter of a node and that of any similar node have a shingle in common.  A passage that
    many texts quote comes after the words of their own, so it seldom links them.
    """
    spark = texts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    common = spark.sparkContext.broadcast(known)

    def listed(batches):
        """Rare shingles go to the shingle's part; common ones in the first quarter to the node's."""
        for sets in _chunks(batches, length):
            rare, quoted = [], []
            for shingles in sets:
                node = _set_id(shingles)
                often = _is_common(common.value, shingles)
                spare = shingles.size - -(-percent * shingles.size // 100) + 1 - int((~often).sum())
                rare.append((shingles[~often], node, spare))
                if spare > 0:
                    quoted.append((shingles[often][:spare], node, spare))
            for entries, often in ((rare, 0), (quoted, OFTEN)):
                if entries:
                    sizes = [e[0].size for e in entries]
                    token = np.concatenate([e[0] for e in entries])
                    node = np.repeat(np.array([e[1] for e in entries], np.int64), sizes)
                    spare = np.repeat(np.array([e[2] for e in entries], np.int32), sizes)
                    for row in _packed(_part(node if often else token, parts), token, node, spare,
                                       np.full(token.size, often, np.int32)):
                        yield _row(LISTED, *row)

    def counted(batches):
        """Shingles that several nodes have go to the node's part with their number of nodes."""
        token, node, spare, often = _unpacked(batches, np.uint64, np.int64, np.int32, np.int32)
        rare = np.flatnonzero(often == 0)
        _, at, times = np.unique(token[rare], return_inverse=True, return_counts=True)
        often = often.copy()
        often[rare] = times[at]
        keep = np.flatnonzero(often > 1)
        keep = keep[np.argsort(node[keep], kind="stable")]
        for row in _packed(_part(node[keep], parts), token[keep], node[keep], spare[keep], often[keep]):
            yield _row(LISTED, *row)

    def first(batches):
        """The first quarter of each node without the shingles that it alone has."""
        token, node, spare, often = _unpacked(batches, np.uint64, np.int64, np.int32, np.int32)
        order = np.lexsort((token, often, node))
        token, node, spare = token[order], node[order], spare[order]
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1])[:node.size])
        sizes = np.diff(np.append(starts, node.size))
        taken = np.arange(node.size) - np.repeat(starts, sizes) < np.repeat(sizes, sizes) + np.minimum(spare, 0)
        yield from _meeting(token[taken], node[taken], parts)

    def meet(batches):
        a, b, _ = _met(batches)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (texts.mapInArrow(listed, LISTED).repartition(parts, "part")
            .mapInArrow(counted, LISTED).repartition(parts, "part")
            .mapInArrow(first, MEETING).repartition(parts, "part").mapInArrow(meet, "a long, b long"))


def _perhaps_in(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose ``key`` may be among ``keys``, so that few others are shuffled by a join.

    The keys' hashes are marked in a map of ``MAP_BITS`` bits, whatever their number.
    """
    place = F.pmod(F.xxhash64("key"), F.lit(MAP_BITS)) + 1
    bits = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    placed = rows.withColumn("bucket", F.bitmap_bucket_number(place)).withColumn("bit", F.bitmap_bit_position(place))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.expr("shiftleft(1, cast(bit % 8 as int))")) != 0
    return placed.join(F.broadcast(bits), "bucket").where(marked).select(rows.columns)


def _smallest(tokens: np.ndarray, nodes: np.ndarray):
    """Each token with its smallest node, and (a, b, n): nodes share n tokens whose smallest is b."""
    order = np.lexsort((nodes, tokens))
    tokens, nodes = tokens[order], nodes[order]
    first = np.append(True, tokens[1:] != tokens[:-1])[:tokens.size]
    group = np.cumsum(first) - 1
    shared = (np.bincount(group) > 1)[group] if tokens.size else first
    pairs = np.stack([nodes[shared], nodes[first][group[shared]]])
    order = np.lexsort(pairs)
    pairs = pairs[:, order]
    new = np.flatnonzero(np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))[:pairs.shape[1]])
    count = np.diff(np.append(new, pairs.shape[1]))
    return tokens[first], nodes[first], np.stack([*pairs[:, new], count]).astype(np.int64)


def similar_nodes(sets: list[np.ndarray], asks: np.ndarray, held: np.ndarray, percent: int):
    """Links between sets that ask and sets that are held, enough to connect all that are similar.

    ``asks`` and ``held`` are masks over ``sets``.
    """
    sizes = np.array([s.size for s in sets])
    owner = np.repeat(np.flatnonzero(held).astype(np.int32), sizes[held])
    token = np.concatenate([sets[i] for i in np.flatnonzero(held)] or [np.zeros(0, np.uint64)])
    order = np.argsort(token, kind="stable")  # owners ascend already
    token, owner = token[order], owner[order]
    del order
    starts = np.flatnonzero(np.append(True, token[1:] != token[:-1])[:token.size])
    names, ends = token[starts], np.append(starts[1:], token.size)
    del token
    place = np.repeat(np.arange(names.size) * len(sets), ends - starts)  # ascending
    place += owner
    label, links = np.arange(len(sets)), []
    for x in np.flatnonzero(asks):
        need = -(-percent * sizes[x] // 100)  # a similar set shares so many shingles at least
        at = np.searchsorted(names, sets[x])
        at = at[(at < names.size) & (names[np.minimum(at, names.size - 1)] == sets[x])] \
            if names.size else at[:0]
        if at.size < max(need, 1):
            continue
        at = at[np.argsort(ends[at] - starts[at], kind="stable")]
        longest = int(ends[at[-1]] - starts[at[-1]])
        skipped = min(need - 1, int(need / (0.0085 * math.log2(longest + 1) + 1)))
        short, long = at[:at.size - skipped], at[at.size - skipped:]
        count = np.bincount(np.concatenate([owner[starts[i]:ends[i]] for i in short]),
                            minlength=len(sets))
        found = np.flatnonzero((count >= need - skipped) & (label != label[x]))
        if not found.size:
            continue
        key = long * len(sets) + found[:, None]
        probe = np.minimum(np.searchsorted(place, key), place.size - 1)
        shared = count[found] + (place[probe] == key).sum(axis=1)
        alike = 100 * shared >= percent * (sizes[x] + sizes[found] - shared)
        for y in found[alike]:
            if label[y] != label[x]:
                links.append((x, y))
                label[label == label[y]] = label[x]
    return links


def _search(percent: int):
    def search(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
        block, low, high = (group.column(c).to_numpy() for c in ("block", "low", "high"))
        links = similar_nodes(sets, block == low, block == high, percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes[a], "b": nodes[b]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    return search


def similar_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                      shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    A text with fewer words than a shingle is one shingle as a whole.  A null text or one without
    words has none and links with nothing, so its component is its own key.  Repeated rows stay and
    link.  Words are compared as 64-bit hashes.  A null key is never the smallest, and a text that
    occurs under null keys only is not compared.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "similar")
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    source.mapInArrow(_documents(shingle), f"key {kind}, n_shingles long, node long, shingle long, times long"
                      ).write.parquet(f"{folder}/scanned")
    scanned = spark.read.parquet(f"{folder}/scanned")
    nodes = scanned.where("node is not null").select("key", "n_shingles", "node")
    recurring = scanned.where("shingle is not null").select("shingle", "times")

    # One document stands for each node.
    each = nodes.where("n_shingles > 0").groupBy("node").agg(F.min("key").alias("key"), F.first("n_shingles").alias("n"))
    shared = _shared_counts(source.select("text"), shingle, percent, _common(recurring, each.count()))
    each.join(shared, "node").where(F.col("shared") >= _least_shared(F.col("n"), percent)).drop("shared").write.parquet(
        f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    _perhaps_in(source, near).join(near, "key").write.parquet(f"{folder}/left")
    left = spark.read.parquet(f"{folder}/left")

    def recur(batches):
        for sets in _chunks(batches, shingle):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _recurring(sets)], ["shingle", "times"])

    known = _common(left.select("text").mapInArrow(recur, "shingle long, times long"), near.count())
    rough = connected_components(_candidate_links(left.select("text"), shingle, percent, known))
    chosen = near.join(rough, "node")
    chosen.write.parquet(f"{folder}/chosen")
    chosen = spark.read.parquet(f"{folder}/chosen")
    sizes = chosen.groupBy("component").agg(F.sum("n").alias("total"))
    small = sizes.where(F.col("total") <= GROUP_SHINGLES).agg(F.sum("total")).first()[0] or 0
    blocks = F.ceil(F.col("total") / GROUP_SHINGLES)
    packed = F.when(blocks > 1, F.col("component")).otherwise(
        F.pmod(F.xxhash64("component"), F.lit(1 + small // GROUP_SHINGLES)))
    placed = chosen.join(sizes, "component").select(
        "key", "node", blocks.alias("blocks"), packed.alias("pack"),
        F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"))

    def shingled(batches):
        for batch in batches:
            sets = [_shingles(x, shingle) for x in batch.column(0)]
            own = [_set_id(s) == node for s, node in zip(sets, batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([s.tobytes() for s in sets], pa.binary())],
                ["node", "blocks", "pack", "block", "shingles"]).filter(pa.array(own, pa.bool_()))

    groups = left.select("node", "text").join(placed, "node").select("text", "node", "blocks", "pack", "block").mapInArrow(
        shingled, "node long, blocks long, pack long, block int, shingles binary")
    groups = groups.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
    links = (groups.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .drop("other").groupBy("blocks", "pack", "low", "high")
             .applyInArrow(_search(percent), "a long, b long"))
    linked = connected_components(links)

    named = nodes.join(linked, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = named.where("n_shingles > 0").groupBy("group").agg(F.min("key").alias("least"))
    return named.join(least, "group", "left").select(
        F.col("key").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return similar_documents(spark.read.parquet(f"{base}/documents.parquet"))
