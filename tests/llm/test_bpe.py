"""Trie encoding and decoding against the tokenizers library, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from offerlens.llm import bpe, tokenizing

ODD = [None, "", " ", " \t\n", "a", "don't  WE'LL 12,5%  x\x1cy\x85z", "<|endoftext|> x<|endoftext|><|endoftext|> \n",
       "É è\n\n\nß 東京 ́ ½² end  ", "x" * 5000, "=" * 700 + " " * 300 + "?", "наши слова, и ещё", "🦊🦊퟿"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return path, Tokenizer.from_file(path)


def test_ids_equal_the_librarys(tokenizer):
    path, library = tokenizer
    pick = random.Random(8)
    some = [*"aabBtehrsn", "in", "ing", "th", "ü", "é", "é", "½", "1", "23", " ", " ", " ", "\n", "\t", "\x1f", " ",
            " ", "'s", "'ll", "*", ".", ",", "_", "×", "я", "東", "<|endoftext|>", "\x00"]
    texts = [*ODD, *("".join(pick.choice(some) for _ in range(40)) for _ in range(4000))]
    ids, first = tokenizing.text_ids(pa.array(texts, pa.string()), bpe.TrieEncoder(path).encode)
    for text, at, to in zip(texts, first[:-1], first[1:]):
        assert ids[at:to].tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_words_of_many_merges_equal_the_librarys(tokenizer):
    """Few letters make long chains of overlapping merges, equal ones included."""
    path, library = tokenizer
    pick = random.Random(9)
    words = sorted({"".join(pick.choice(letters) for _ in range(pick.randint(1, 30)))
                    for letters in ("ab", "aé", "inge", "=-", "0") for _ in range(2000)})
    found = bpe.TrieEncoder(path).encode_words([w.encode() for w in words])
    for word in words:
        assert np.frombuffer(found[word.encode()], "<u4").tolist() == library.encode(
            word, add_special_tokens=False).ids, word


def test_round_trip_of_a_table(spark, tokenizer):
    path, library = tokenizer
    rows = [(i, t, 1) for i, t in enumerate(ODD)]
    rows += [rows[5], (None, "no id", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)
    decoded = bpe.decode_ids(bpe.encode_texts(docs, path), path)
    expected, digests = Counter(), Counter()
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        expected[i, tuple(ids), back] += 1
        digests[i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                hashlib.sha256(back.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in decoded.collect()) == expected
    assert all(text == (rows[i][1] or "") for i, _, text in expected if i is not None)
    assert Counter(map(tuple, bpe.round_trip_digests(docs, path).collect())) == digests
    assert bpe.encode_texts(docs.limit(0), path).collect() == []


def test_decoding_broken_and_unknown_ids(spark, tokenizer):
    path, library = tokenizer
    rows = [(1, library.encode("é東", add_special_tokens=False).ids[:-1] + [64]), (2, None), (3, []), (4, [50256, 99999, 64])]
    got = bpe.decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>"), path).collect()
    assert {r.doc_id: r.text for r in got} == {
        1: library.decode(rows[0][1], skip_special_tokens=False), 2: None, 3: "", 4: "<|endoftext|>a"}


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.TrieEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
