"""Corpus operators against plain Python on small rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from brute import prose, roots, words

from offerlens.llm import (language, mixing, packing, passages, shingle_join, token_counts, url_filter,
                           tokenizing, vector_dedup)

ODD = [None, "", " \t\n", "one", "two  spaces here \x1c x", "a b", "a b", "<|endoftext|> x <|endoftext|>",
       "É è\n\n\nß 東京  end ", "x" * 5000]


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120)
    near = base.split()
    near[50] = "changed"
    passage = prose(2, 40)
    texts = [*ODD, base, base, " ".join(near), prose(3, 60) + "\n" + passage, passage + " " + prose(4, 70),
             prose(5, 9000), f"{passage} {passage}"]
    out = [(i, t, "src" + str(i % 3) if i % 5 else None, "other") for i, t in enumerate(texts)]
    return [*out, out[12], (None, base, None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents with an extra column named like one that operators add."""
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3)


def _tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_token_counts_equal_the_librarys(docs, rows):
    path, tokenizer = _tokenizer("byte_bpe_50k.json")
    expected = Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
                       for i, t, *_ in rows)
    assert Counter(map(tuple, token_counts.count_tokens(docs, path).collect())) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_odd_texts_equal_the_librarys(name):
    path, tokenizer = _tokenizer(name)
    pick = random.Random(3)
    some = ["a", "B", "ss", "ll", "ü", "e\u0301", "\u0301", "½", "1", " ", " ", " ", "\n", "\u00a0", "'s", "*", ".", ",",
            "_", ")", "<|endoftext|>", "<|ENDOFTEXT|>", "İ", "ΑΣ", "\x01", " \x01 "]
    texts = [*ODD, *("".join(pick.choice(some) for _ in range(30)) for _ in range(2000))]
    ids, first = tokenizing.UnitEncoder(path).ids(pa.array(texts, pa.string()), 1)
    for text, at, to in zip(texts, first[:-1], first[1:]):
        assert ids[at:to].tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], repr(text)


def test_url_parts_and_rules(spark):
    urls = ["http://A.Example.NET/en/x?y#z", "https://example.net/de/", "http://www.example.com/de/1", "http://net",
            "http://shop.org/fr/", "http://notexample.net.org/fr", "no scheme", "", None]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert (got[0]["host"], got[0]["path"]) == ("a.example.net", "/en/x")
    assert [got[i]["rule"] for i in range(9)] == ["example.net/en/", "net/", "example.com/de/", None, "org/fr/",
                                                  None, None, None, None]
    assert {r["verdict"] for r in got.values()} <= {"allow", "block"}
    assert (got[8]["host"], got[8]["path"]) == ("", "")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_model_learns_from_labels(spark):
    labelled = [(f"http://site{i}.example/{'a/' * (i % 4)}page", 0) for i in range(120)]
    labelled += [(f"http://x{i}.example/{i * 7919}?a=1&b={i * 104729}", 1) for i in range(120)]
    table = spark.createDataFrame(labelled, "url string, blocked int")
    pages = spark.createDataFrame([(0, "http://site500.example/a/page"), (1, "http://y7.example/99999?a=1&b=123456")],
                                  "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, (), table).collect()}
    assert got == {0: "allow", 1: "block"}


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null")
    right = found.selectExpr("avg(cast(lang = lang_pred as int)) share").first()["share"]
    assert right > 0.95


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de")], "text string, lang string")
    asked = spark.createDataFrame([(1, None), (2, " 12 .,"), (3, "the dog"), (4, "der hund")], "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(asked, language.learn_profiles(docs)).collect()}
    assert got[1] == got[2] == ("und", 0.0)
    assert (got[3][0], got[4][0]) == ("en", "de")


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(docs, rows, size, percent):
    sets = []
    for _, text, *_ in rows:
        found = words(text)
        found = ["".join(c.lower() if c.isascii() else c for c in w) for w in found]
        sets.append({tuple(found[i:i + size]) for i in range(len(found) - size + 1)} or ({tuple(found)} if found else set()))
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = roots(len(sets), links)
    ids = defaultdict(list)
    for (i, *_), r in zip(rows, root):
        ids[r] += [i] if i is not None else []
    expected = Counter((rows[i][0], len(sets[i]), min(ids[root[i]], default=None)) for i in range(len(rows)))
    got = shingle_join.join_similar(docs, size, percent).drop("set_id").collect()
    assert Counter(map(tuple, got)) == expected


def test_pairs_just_similar_enough_are_linked(spark):
    """The pair has 18 of 20 shingles in common; random samples of its shingles easily miss that."""
    text = prose(14877, 21)
    docs = spark.createDataFrame([(1, text), (2, text.rsplit(" ", 1)[0] + " changed")], "doc_id long, text string")
    assert {r["component_id"] for r in shingle_join.join_similar(docs, 3, 90).collect()} == {1}


@pytest.mark.parametrize("percent", [30, 50, 80, 90, 95])
@pytest.mark.parametrize("rare", [0, 8, 1000])
def test_all_similar_sets_share_a_key(monkeypatch, percent, rare):
    monkeypatch.setattr(shingle_join, "RARE", rare)
    draw = np.random.default_rng(percent)
    sets = []
    for n in [1, 2, 5, 9, 10, 19, 40, 63, 64, 130, 300, 700] * 3:
        base = draw.integers(0, 1 << 40, n, dtype=np.uint64)
        for _ in range(6):
            lacking = draw.permutation(n)[:round(n * (100 - percent) / 100 * draw.random())]
            sets.append(np.unique(np.append(np.delete(base, lacking), draw.integers(0, 1 << 40, draw.integers(0, 2 + n // 50), dtype=np.uint64))))
    size = np.array([len(s) for s in sets])
    token, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[which] > 1
    owner = np.repeat(np.arange(len(sets)), size)[shared]
    key, of = shingle_join.index_keys(owner, token[which][shared], count[which][shared], size, percent)
    keys = [set(key[of == i].tolist()) for i in range(len(sets))]
    pairs = list(zip(*shingle_join.similar_pairs(sets, percent)))
    assert len(pairs) > 50 and all(keys[a] & keys[b] for a, b in pairs if not np.array_equal(sets[a], sets[b]))


def test_large_groups_of_near_copies_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 8)
    base = prose(9, 300).split()
    texts = [" ".join([*base[:i], "new", *base[i + 1:]]) for i in range(0, 120, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = shingle_join.join_similar(docs, 3, 90).collect()
    assert len(got) == len(texts) and {r["component_id"] for r in got} == {0}


def test_vectors(spark):
    draw = np.random.default_rng(1)
    centre = draw.standard_normal((4, 16))
    vectors = [(centre[i % 4] + draw.standard_normal(16) * s).tolist() for i, s in enumerate([0.02, 0.1, 0.25] * 20)]
    vectors += [vectors[0], [0.0] * 16, [float("nan")] * 16, [None] * 16, [], None]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    good = np.array([v if i < 61 else [0.0] * 16 for i, v in enumerate(vectors)], np.float32).astype(float)
    unit = good / np.maximum(np.linalg.norm(good, axis=1, keepdims=True), 1e-9)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = roots(len(vectors), list(zip(*np.nonzero(linked))))
    got = {r["vec_id"]: r for r in vector_dedup.link_vectors(table).collect()}
    assert [got[i]["n_links"] for i in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(len(vectors))] == root


def test_estimated_cosines_are_within_their_bounds():
    draw = np.random.default_rng(2)
    units = draw.standard_normal((400, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    likely, bound = vector_dedup.estimated_cosines(*vector_dedup.binary_codes(units))
    off = likely - units @ units.T
    assert abs(off.mean()) < 0.005 and (np.abs(off) <= bound[:, None]).mean() > 0.99


def test_mix_meets_its_targets(docs, rows):
    got = mixing.mix_sources(docs).select("row.doc_id", "row.source", "row.size", mixing.F.col("size").alias("words"),
                                          "source_size", "target", "taken").collect()
    assert len(got) == len(rows) and {r["size"] for r in got} == {"other", None}
    total = sum(len(words(t)) for _, t, *_ in rows)
    by_source = defaultdict(list)
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["words"]
        by_source[r["source"]].append(r)
    assert sum(v[0]["target"] for v in by_source.values()) == pytest.approx(1.5 * total)
    for own in by_source.values():
        assert own[0]["source_size"] == sum(r["words"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) < 4
    again = mixing.mix_sources(docs.repartition(7)).select("row.doc_id", "taken").collect()
    assert Counter(map(tuple, again)) == Counter((r["doc_id"], r["taken"]) for r in got)
    mixed = mixing.mixed_documents(docs).select("text").collect()
    assert sum(len(words(r["text"])) for r in mixed) == sum(r["taken"] for r in got)


def test_repeated_passages(docs, rows):
    places = defaultdict(list)
    last = 1 << 63
    for i, text, *_ in rows:
        found = words(text)
        for s in range(len(found) - 19):
            places[tuple(found[s:s + 20])].append((last if i is None else i, s))
    expected = Counter()
    for i, text, *_ in rows:
        found, gone = words(text), set()
        for s in range(len(found) - 19):
            if min(places[tuple(found[s:s + 20])]) < (last if i is None else i, s):
                gone.update(range(s, s + 20))
        kept = " ".join(w for j, w in enumerate(found) if j not in gone)
        expected[i, len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    got = passages.cut_repeats(docs, shard_bytes=20_000).select(
        "row.doc_id", "n_words", "n_removed", passages.F.sha2("kept_text", 256)).collect()
    assert Counter(map(tuple, got)) == expected


@pytest.mark.parametrize("turned", [False, True])
def test_equal_rows_in_separate_partitions_are_cut_alike(spark, turned):
    """One of them stands beside a copy with a smaller id, the other does not."""
    text = prose(21, 60)
    parts = [[(1, text), (2, text)], [(2, text), (3, prose(22, 60))]]
    rows = sum(parts[::-1] if turned else parts, [])
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    got = passages.cut_repeats(docs).select("row.doc_id", "n_removed").collect()
    assert sorted(map(tuple, got)) == [(1, 0), (2, 60), (2, 60), (3, 0)]


def test_packed_pieces_restore_every_document(docs, rows):
    path, tokenizer = _tokenizer("word_bpe_49k.json")
    expected = Counter()
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for k in range(0, len(ids), 512):
            expected[i, k // 512, k, len(ids[k:k + 512]), zlib.crc32(ids[k:k + 512].tobytes())] += 1
    got = packing.pack(packing.tokenized_pieces(docs, path, 512), 512).collect()
    assert Counter(tuple(r)[:5] for r in got) == expected
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0
        assert sum(parts[-1]) <= 512


@pytest.mark.parametrize("counts", [{6: 1, 5: 2, 4: 3, 3: 2, 1: 1}, {10: 3}, {7: 5, 3: 5}, {9: 2, 2: 4}, {5: 3}, {}])
def test_packing_uses_every_piece_and_few_bins(counts):
    bins = packing.pack_lengths(counts, 10)
    used = Counter()
    for many, items in bins:
        assert many > 0 and sum(length * n for length, n in items) <= 10
        for length, n in items:
            used[length] += many * n
    assert used == Counter(counts)
    assert sum(n for n, _ in bins) <= -(-sum(k * v for k, v in counts.items()) // 10) + 2


def test_empty_tables(docs):
    none = docs.limit(0)
    assert mixing.mix_sources(none).count() == 0
    assert passages.cut_repeats(none).count() == 0
    assert shingle_join.join_similar(none, 3, 90).count() == 0


def test_windows_beyond_the_limit_are_refused(docs):
    for window in (3, 61):
        with pytest.raises(ValueError, match="window"):
            passages.cut_repeats(docs, window=window)


def test_predictions_replace_columns_of_their_names(spark):
    learned = spark.createDataFrame([(prose(i, 60), "xx") for i in range(3)], "text string, lang string")
    docs = spark.createDataFrame([(1, prose(1, 60), "old"), (2, None, "old")], "doc_id long, text string, score string")
    got = language.identify(docs, language.learn_profiles(learned))
    assert got.columns == ["doc_id", "text", "lang_pred", "score"]
    assert [r.lang_pred for r in got.orderBy("doc_id").select("lang_pred").collect()] == ["xx", "und"]
