"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Shingles are counted over all distinct sets, and each set is ordered from its
rarest shingle to its most frequent one.  Similar sets must agree near the
front of that order, so only a front part is indexed: rare shingles one by
one, frequent ones in pairs, which a common passage alone seldom brings
together.  The part is long enough that every similar pair shares a key.
Documents that share one, directly or over others, meet in one task (or a few,
if they are many), where their whole sets are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.blocks import group_runs, in_blocks, local_roots
from offerlens.llm.components import connected_components
from offerlens.llm.tables import stored, table
from offerlens.llm.words import HASHED_BYTES, mixed, runs_of, split_words, text_chunks

BLOCK = 512
SHARD_SHINGLES = 4 << 20
RARE = 8  # sets that hold a shingle which is indexed alone
PAIRED = 8  # frequent shingles of an indexed part that are paired with one another, about
_NO_ID = -(1 << 63)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct ``size``-word shingles, A-Z lower-cased.

    A text with fewer words has its whole sequence as the only one; a text
    without words has none.
    """
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    runs = runs_of(hashes, size)
    sets = []
    for at, to in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if to - at >= size:
            sets.append(np.unique(runs[at:to - size + 1]))
        else:
            sets.append(runs_of(hashes[at:to], to - at) if to > at else hashes[:0])
    return sets


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit id that equal sets share."""
    total = shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mixed(np.array([total ^ np.bitwise_xor.reduce(mixed(shingles))]))[0].astype(np.int64))


def most_missing(size: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles of a set of ``size`` a similar set can lack."""
    return size - -(-size * percent // 100)


def index_keys(owner: np.ndarray, token: np.ndarray, count: np.ndarray, size: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys, and the set of each, of which any two similar sets share one.

    ``token`` has the shingles of set ``owner`` that ``count`` > 1 sets hold;
    ``size`` is the number of all shingles of each set.  The others are the
    rarest, and come first in the order.

    Frequent shingles are dealt to groups and paired within them.  A similar
    set that shares no pair lacks all but one of each group, so the first of a
    group does not count towards the length of the indexed part, which ends
    when more shingles count than a similar set can lack.  The number of groups
    follows from the size of the smaller set, as a power of two; a set that may
    be the larger one of a pair has keys for each such power.
    """
    missing = most_missing(size, percent)
    alone = size - np.bincount(owner, minlength=len(size))
    some = (alone <= missing)[owner]
    order = np.flatnonzero(some)[np.lexsort((token[some], count[some], owner[some]))]
    owner, token, count = owner[order], token[order], count[order]
    new = (np.diff(owner, prepend=-1) != 0) | (np.diff(token, prepend=~token[:1]) != 0)
    owner, token, rare = owner[new], token[new], count[new] <= RARE
    high = np.frexp(size.astype(float))[1] - 1
    low = np.frexp((size - missing).astype(float))[1] - 1
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for level in range(int(low[owner].min()), int(high[owner].max()) + 1) if len(owner) else ():
        here = (low[owner] <= level) & (level <= high[owner])
        own, tok, single = owner[here], token[here], rare[here]
        if not len(own):
            continue
        groups = max(1, (100 - percent) * (1 << level) // (100 * PAIRED))
        if percent * (1 << level) < 100 * (groups + 1):  # too small to spare one of each group
            single = np.ones(len(own), bool)
        group = np.where(single, -1, (mixed(tok) % np.uint64(groups)).astype(np.int64))
        by_group = np.lexsort((np.arange(len(own)), group, own))
        first = np.zeros(len(own), bool)
        first[by_group] = (np.diff(own[by_group], prepend=-1) != 0) | (np.diff(group[by_group], prepend=-2) != 0)
        counts = single | ~first
        total = np.cumsum(counts) - counts
        begins = np.flatnonzero(np.diff(own, prepend=-1))
        before = total - np.repeat(total[begins], np.diff(begins, append=len(own))) + alone[own]
        part = before <= missing[own]
        salt = np.uint64(level + 1)
        keys.append(mixed(tok[part & single] + salt))
        owners.append(own[part & single])
        paired = by_group[(part & ~single)[by_group]]
        own, tok, group = own[paired], tok[paired], group[paired]
        for apart in range(1, len(own)):
            both = (own[apart:] == own[:-apart]) & (group[apart:] == group[:-apart])
            if not both.any():
                break
            a, b = tok[:-apart][both], tok[apart:][both]
            keys.append(mixed(mixed(a + salt) + b))
            owners.append(own[apart:][both])
    return np.concatenate(keys), np.concatenate(owners)


def _dealt(part: np.ndarray, node: np.ndarray, size: np.ndarray, owner: np.ndarray,
           *columns: np.ndarray) -> Iterator[tuple]:
    """Shingles by ``part``: the part, its sets with their sizes and numbers of shingles, and the columns, as bytes."""
    order = np.argsort(part, kind="stable")
    part, owner = part[order], owner[order]
    columns = [c[order] for c in columns]
    begins = np.flatnonzero(np.diff(part, prepend=-1))
    for at, to in zip(begins.tolist(), [*begins[1:].tolist(), len(part)]):
        heads = np.flatnonzero(np.diff(owner[at:to], prepend=-1))
        sets = owner[at:to][heads]
        held = np.diff(heads, append=to - at).astype(np.int32)
        yield (int(part[at]), node[sets].tobytes(), size[sets].astype(np.int32).tobytes(), held.tobytes(),
               *(c[at:to].tobytes() for c in columns))


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def candidate_links(docs: DataFrame, size: int, percent: int, n_shingles: int) -> DataFrame:
    """Edges (a, b) between set ids that connect all sets sharing a key.

    ``n_shingles`` is about the number of shingles in all sets.  Sets that
    share a key within a part of the sets are linked there, and only one of
    them carries the key on.  So no key gathers more rows than there are parts,
    however many sets share it.
    """
    shards = math.ceil(n_shingles / SHARD_SHINGLES) or 1
    packed = pa.schema([("shard", pa.int32()), *((c, pa.binary()) for c in ("node", "size", "held", "token"))])
    counted = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("node", "size", "held", "token", "count"))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, size=HASHED_BYTES):
            # Different sets that are similar have percent / (100 - percent) shingles in common at least.
            sets = {set_id(s): s for s in shingle_sets(batch["text"], size) if len(s) * (100 - percent) >= percent}
            if not sets:
                continue
            n = np.array([len(s) for s in sets.values()])
            token = np.concatenate(list(sets.values()))
            shard = ((token >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)
            rows = _dealt(shard, np.array(list(sets), np.int64), n, np.repeat(np.arange(len(n)), n), token.astype(np.uint32))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), packed.types)], schema=packed)

    def count(rows: pa.Table) -> pa.Table:
        node, n, held = _joined(rows, "node", np.int64), _joined(rows, "size", np.int32), _joined(rows, "held", np.int32)
        once = np.zeros(len(node), bool)
        once[np.unique(node, return_index=True)[1]] = True  # equal sets count as one
        token = _joined(rows, "token", np.uint32)[np.repeat(once, held)]
        node, n, held = node[once], n[once], held[once]
        _, which, many = np.unique(token, return_inverse=True, return_counts=True)
        many = many[which]
        shared = many > 1
        owner, token = np.repeat(np.arange(len(node)), held)[shared], token[shared]
        whole = token.astype(np.uint64) | np.uint64(rows["shard"][0].as_py() << 32)
        part = (node.view(np.uint64) % np.uint64(shards)).astype(np.int32)[owner]
        dealt = list(_dealt(part, node, n, owner, whole, many[shared].astype(np.int32)))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*dealt), counted.types)], schema=counted) if dealt else counted.empty_table()

    def keyed(rows: pa.Table) -> pa.Table:
        node, at, which = np.unique(_joined(rows, "node", np.int64), return_index=True, return_inverse=True)
        key, owner = index_keys(np.repeat(which, _joined(rows, "held", np.int32)), _joined(rows, "token", np.uint64),
                                _joined(rows, "count", np.int32), _joined(rows, "size", np.int32)[at].astype(np.int64), percent)
        key, node = key.view(np.int64), node[owner]
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        new = np.diff(key, prepend=~key[:1]) != 0
        linked = np.unique(np.stack([node[1:][~new[1:]], node[:-1][~new[1:]]]), axis=1) if len(key) else np.zeros((2, 0), int)
        return pa.table([pa.array(np.concatenate((key[new], linked[0]))), pa.array(np.concatenate((node[new], linked[1]))),
                         pa.array(np.repeat([False, True], [new.sum(), linked.shape[1]]))], names=["key", "node", "linked"])

    def adjacent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_node = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            linked = batch["linked"].to_numpy(zero_copy_only=False).astype(bool)
            key, node = batch["key"].to_numpy(), batch["node"].to_numpy()
            a, b = key[linked], node[linked]
            key, node = key[~linked], node[~linked]
            if last_key is not None:
                key, node = np.append(last_key, key), np.append(last_node, node)
            same = key[1:] == key[:-1]
            if len(key):
                last_key, last_node = key[-1], node[-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((a, node[1:][same]))), pa.array(np.concatenate((b, node[:-1][same])))],
                names=["a", "b"])

    return (docs.select("text").mapInArrow(pack, "shard int, node binary, size binary, held binary, token binary")
            .groupBy("shard").applyInArrow(
                count, "part int, node binary, size binary, held binary, token binary, count binary")
            .groupBy("part").applyInArrow(keyed, "key long, node long, linked boolean")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(adjacent, "a long, b long").where("a <> b").distinct())


def join_similar(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id, set_id) for every row of ``docs`` (doc_id, text).

    Documents link when their shingle sets have a Jaccard similarity of at
    least ``percent`` / 100; a component is what links reach, named by its
    smallest doc_id.  Null, empty and blank texts have no shingles and link
    with nothing.  Repeated rows link with one another.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, size=HASHED_BYTES):
            sets = shingle_sets(batch["text"], size)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())],
                names=["doc_id", "n_shingles", "node"])

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, size=HASHED_BYTES):
            node = pa.array([set_id(s) if len(s) else None for s in shingle_sets(batch["text"], size)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, node], names=["doc_id", "text", "node"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = stored(docs.mapInArrow(measured, "doc_id long, n_shingles long, node long"))
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    near = stored(connected_components(candidate_links(docs, size, percent, total)))
    # One text for each distinct set that has a candidate.
    chosen = (rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
              .join(near, "node").select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("chosen_id"), "node", "root"))
    texts = (docs.mapInArrow(with_sets, "doc_id long, text string, node long")
             .withColumn("chosen_id", F.coalesce("doc_id", F.lit(_NO_ID)))
             .join(chosen, ["node", "chosen_id"]).select("root", "node", "text"))
    sizes = near.groupBy("root").agg(F.count("*").alias("n"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in group_runs(batches, ["root", "low", "high"]):
            node, keep = np.unique(group["node"].to_numpy(), return_index=True)
            if len(node) < 2:
                continue
            a, b = similar_pairs(shingle_sets(group["text"].combine_chunks().take(pa.array(keep)), size), percent)
            root = local_roots(len(node), a, b)
            some = np.flatnonzero(root != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[root[some]])], names=["a", "b"])

    links = in_blocks(texts, ["root"], sizes, BLOCK).mapInArrow(verify, "a long, b long")
    components = connected_components(links)
    named = (rows.join(components, "node", "left").withColumn("root", F.coalesce("root", "node")))
    lowest = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return (named.join(lowest, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"), F.col("node").alias("set_id")))


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sets with a Jaccard similarity of at least ``percent`` / 100."""
    m = len(sets)
    size = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(m), size)
    _, token, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[token] > 1
    _, token = np.unique(token[shared], return_inverse=True)
    owner = owner[shared]
    common = np.zeros((m, m), np.float32)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, 8192):
        at, to = np.searchsorted(token, [low, low + 8192])
        held = np.zeros((m, min(8192, int(token[-1]) + 1 - low)), np.float32)
        held[owner[at:to], token[at:to] - low] = 1
        common += held @ held.T
    both = common.astype(np.int64)
    a, b = np.nonzero(np.triu(100 * both >= percent * (size[:, None] + size[None, :] - both), 1))
    return a, b


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents under a Jaccard similarity of 0.9 on three-word shingles."""
    return join_similar(table(spark, data_dir, "documents"), size=3, percent=90).drop("set_id")
