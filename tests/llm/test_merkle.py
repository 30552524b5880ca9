"""Merkle proofs against a tree built in plain Python on small rows made up for the tests."""

import hashlib
import zlib
from collections import Counter, defaultdict

import pytest

from offerlens.llm import merkle


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(digests, fan_out):
    """(top, siblings of each digest up to it)."""
    siblings, place = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, at in enumerate(place):
            low = at - at % fan_out
            siblings[i] += [d for j, d in enumerate(digests[low:low + fan_out], low) if j != at]
        digests = [_hash("".join(digests[i:i + fan_out])) for i in range(0, len(digests), fan_out)]
        place = [at // fan_out for at in place]
    return digests[0], siblings


def _expected(rows, fan_out):
    """Counter of (key, leaf, subroot, root, siblings) for rows of (key, group, leaf)."""
    groups = defaultdict(list)
    for key, group, leaf in rows:
        groups[group].append((key is not None, key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in names:
        groups[g].sort(key=lambda r: (r[0], r[1] or 0, r[2]))
        trees[g] = _tree([leaf for *_, leaf in groups[g]], fan_out)
    root, above = _tree([trees[g][0] for g in names], fan_out)
    return Counter((key, leaf, trees[g][0], root, "".join(own + up)) for g, up in zip(names, above)
                   for (_, key, leaf), own in zip(groups[g], trees[g][1]))


@pytest.mark.parametrize(("fan_out", "block"), [(2, 4), (3, 9), (2, 1024)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, fan_out, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    groups = ["en"] * 37 + ["de"] * 16 + ["", None, None, "é", "z"] + ["fr"] * 9
    rows = [(i * 7 % 64, g, _leaf(i)) for i, g in enumerate(groups)]
    rows += [rows[3], rows[3], (None, "en", _leaf("x")), (5, "en", _leaf("y"))]
    df = spark.createDataFrame(rows, "key long, tree string, root string").repartition(5)
    got = merkle.merkle_proofs(df.withColumn("leaf", df.root), "tree", "key", "leaf", fan_out)
    assert got.columns == ["key", "tree", "leaf", "subroot", "root", "proof"]
    found = got.select("key", "leaf", "subroot", "root", merkle.proof_siblings("proof"),
                       merkle.folded("leaf", "proof"), merkle.folded(merkle.row_digest("leaf"), "proof")).collect()
    assert Counter(tuple(r)[:5] for r in found) == _expected(rows, fan_out)
    assert all(r[5] == r.root and r[6] != r.root for r in found)


def test_one_row_and_none(spark):
    schema = "key long, lang string, leaf string"
    assert merkle.merkle_proofs(spark.createDataFrame([], schema), "lang", "key", "leaf").collect() == []
    (row,) = merkle.merkle_proofs(spark.createDataFrame([(1, None, "ab" * 32)], schema), "lang", "key", "leaf").collect()
    assert (row.subroot, row.root, row.proof) == ("ab" * 32, "ab" * 32, [])


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_manifest_finds_changed_documents(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    leaves = {d.doc_id: _leaf(d.doc_id, d.source, d.lang, d.n_chars, d.text) for d in docs}
    proofs = _expected([(d.doc_id, d.lang, leaves[d.doc_id]) for d in docs], 2)
    got = merkle.document_manifest(spark, data_dir).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == Counter(
        (*p[:4], _hash(p[4])) for p in proofs.elements())
    changed = {d.doc_id for d in docs if zlib.crc32(str(d.doc_id).encode()) % 7 == 0 and d.n_chars is not None}
    assert {r.doc_id for r in got if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in got)
