"""A Merkle tree over a table, with an inclusion proof for every row.

Rows of a group form one tree, and the groups' top digests form the tree above
them.  A node first knows only the siblings it is hashed with.  Pointer jumping
then doubles what it knows: a node with a proof up to its ancestor d levels
above joins that ancestor's own proof, and the two make a proof of 2 d levels.
A tree of a billion rows needs five such joins.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.tables import stored, table
from offerlens.operators.joins import broadcast_if_small

BLOCK = 1024  # nodes that one task hashes up to a common ancestor at a time
SMALL = 20_000  # rows of a side that may be broadcast; a proof has up to about 2 kB
STEP = "array<struct<before: binary, after: binary>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row, as lower-case hex.

    A null is ``-``; any other value is its text's size in bytes, a colon and
    the text, so no two different rows are hashed from the same bytes.
    """
    def field(c: Column | str) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def proof_siblings(proof: Column | str) -> Column:
    """All sibling digests of a proof in one text, from the row's level up and left to right."""
    return F.array_join(F.transform(proof, lambda s: F.lower(F.concat(F.hex(s.before), F.hex(s.after)))), "")


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf digest and a proof lead to; it equals the tree's root only for the original leaf."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda own, s: F.sha2(
        F.concat(F.lower(F.hex(s.before)), own, F.lower(F.hex(s.after))), 256))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``at``, a row's place in its tree from 0, and ``n``, the tree's number of rows.

    Rows are range-partitioned, so a tree may span many tasks.  Only one count
    per tree and task is needed to go from places in a task to places in a tree.
    """
    order = ["tree", "place", "digest"]
    placed = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("serial", F.monotonically_increasing_id()))
    placed = placed.withColumn("part", F.shiftright("serial", 33))
    spans = placed.groupBy("tree", "part").agg(F.count("*").alias("size"), F.min("serial").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = spans.select("tree", "part", F.sum("size").over(tree).alias("n"),
                         (F.sum("size").over(earlier) - F.col("size") - F.col("first")).alias("shift"))
    return (placed.join(broadcast_if_small(spans, 10 * SMALL), ["tree", "part"])
            .select("row", "tree", "digest", "n", (F.col("serial") + F.col("shift")).alias("at")))


def _hash_blocks(nodes: DataFrame, level: int, levels: int, fan_out: int) -> DataFrame:
    """Nodes of up to ``levels`` levels from ``level``, each with the siblings it is hashed with.

    A node on which no further one of this call builds has no proof yet but a digest.
    """
    def climb(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree, n, first = (block[c][0].as_py() for c in ("tree", "n", "at"))
        width = -(-n // fan_out**level)  # nodes of the whole tree on this level
        digests = [d.hex().encode() for d in block["digest"].to_pylist()]
        out = {"level": [], "at": [], "digest": [], "proof": []}
        for step in range(levels + 1):
            last = step == levels or width == 1
            for i, own in enumerate(digests):
                low = i - i % fan_out
                run = digests[low:low + fan_out]
                out["level"].append(level + step)
                out["at"].append(first + i)
                out["digest"].append(bytes.fromhex(own.decode()) if last or level + step == 0 else None)
                out["proof"].append([] if last else [{
                    "before": bytes.fromhex(b"".join(run[:i - low]).decode()),
                    "after": bytes.fromhex(b"".join(run[i - low + 1:]).decode())}])
            if last:
                break
            digests = [hashlib.sha256(b"".join(digests[i:i + fan_out])).hexdigest().encode()
                       for i in range(0, len(digests), fan_out)]
            first, width = first // fan_out, -(-width // fan_out)
        rows = block["row"].combine_chunks()
        size = len(out["at"])
        return pa.table({
            "row": pa.concat_arrays([rows, pa.nulls(size - len(rows), rows.type)]),
            "tree": pa.array([tree] * size), "n": pa.array([n] * size), "top": pa.array([width == 1] * size),
            "level": pa.array(out["level"], pa.int32()), "at": pa.array(out["at"], pa.int64()),
            "digest": pa.array(out["digest"], pa.binary()),
            "proof": pa.array(out["proof"], pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())])))})

    row = nodes.schema["row"].dataType.simpleString()
    return (nodes.withColumn("block", F.expr(f"at div {fan_out**levels}")).groupBy("tree", "block")
            .applyInArrow(climb, f"row {row}, tree string, n long, top boolean, level int, at long, "
                                 f"digest binary, proof {STEP}"))


def _proofs(leaves: DataFrame, fan_out: int) -> tuple[DataFrame, DataFrame]:
    """Proofs of ``leaves`` (row, tree, place, digest) up to their tree's top, and the tops (tree, digest).

    ``row`` is a struct that the proofs carry along.
    """
    levels = 1
    while fan_out ** (levels + 1) <= BLOCK:
        levels += 1
    begun = nodes = _numbered(leaves)
    level, parts = 0, []
    while True:
        hashed = stored(_hash_blocks(begun, level, levels, fan_out))
        last = (F.col("level") == level + levels) & ~F.col("top")
        parts.append(hashed.where(~last))
        begun = hashed.where(last).select("row", "tree", "digest", "n", "at")
        level += levels
        if begun.isEmpty():
            break
    nodes = parts[0]
    for part in parts[1:]:
        nodes = nodes.unionByName(part)
    tops = nodes.where("top and size(proof) = 0").select("tree", "digest")
    height = nodes.agg(F.max("level")).first()[0] or 0
    nodes = nodes.select("row", "tree", "level", "at", "digest", "proof")
    known = 1
    while known < height:
        # Every node that stays knows ``known`` levels; so does the ancestor that many levels above it.
        above = nodes.where(F.col("level") % (2 * known) == known).select(
            "tree", (F.col("level") - known).alias("level"), F.col("at").alias("ancestor"), F.col("proof").alias("rest"))
        nodes = (nodes.where(F.col("level") % (2 * known) == 0)
                 .withColumn("ancestor", F.expr(f"at div {fan_out**known}"))
                 .join(broadcast_if_small(above, SMALL), ["tree", "level", "ancestor"], "left")
                 .withColumn("proof", F.concat("proof", F.coalesce("rest", F.array().cast(STEP))))
                 .drop("rest", "ancestor"))
        known *= 2
        nodes = stored(nodes)
    return nodes.where("level = 0").select("row", "tree", "digest", "proof"), tops


def merkle_proofs(rows: DataFrame, group: str, order: str, digest: str, fan_out: int = 2) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have a column of hex SHA-256 digests.

    Rows of one ``group`` stand in ascending ``order``; every ``fan_out``
    consecutive digests (the last run may have fewer, even one) are hashed into
    one until one is left, the subroot.  The subroots, in order of the group's
    UTF-8 bytes, are hashed into the root alike.  ``proof`` lists, level by
    level, the digests ``before`` and ``after`` the row's own; :func:`folded`
    recomputes the root from it.

    A null group is a group of its own and comes first, and so do null values
    of ``order``.  Ties stand by digest, so repeated rows give the same tree in
    any arrangement; each has a proof of its own.  An empty table gives no
    rows.  Columns named like the added ones are replaced.
    """
    leaves = rows.select(
        F.struct(*(F.col(c) for c in rows.columns if c not in ("subroot", "root", "proof"))).alias("row"),
        # The empty text stands for null; any other group begins with "=".
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("place"), F.unhex(digest).alias("digest"))
    proofs, tops = _proofs(stored(leaves), fan_out)
    above, root = _proofs(tops.select(F.struct("tree", "digest").alias("row"), F.lit("").alias("tree"),
                                      F.col("tree").alias("place"), "digest"), fan_out)
    top = root.first()  # the root alone
    above = above.select("row.tree", F.lower(F.hex("row.digest")).alias("subroot"), F.col("proof").alias("rest"))
    return proofs.join(broadcast_if_small(above, SMALL), "tree").select(
        "row.*", "subroot", F.lit(top.digest.hex() if top else None).cast("string").alias("root"),
        F.concat("proof", "rest").alias("proof"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents, and which of them no longer fit after a change.

    The change adds 1 to ``n_chars`` of every document whose id has a CRC-32
    that 7 divides.  Folding its new digest with the stored siblings must miss
    the root.
    """
    def leaf(n_chars: Column) -> Column:
        return row_digest("doc_id", "source", "lang", n_chars, "text")

    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
        F.when(changed & F.col("n_chars").isNotNull(), leaf(F.col("n_chars") + 1)).alias("changed_leaf"))
    manifest = merkle_proofs(docs, "lang", "doc_id", "leaf")
    return (manifest.withColumn("folded_root", folded(F.coalesce("changed_leaf", "leaf"), "proof"))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(proof_siblings("proof"), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
