"""Byte-pair encoding by a trie of distinct words, and decoding.

The encoding of a text's prefix is that of a shorter prefix and one last token,
so one token per prefix is all that encoding needs to know.  A token may follow
another if merging the bytes of both ends in these two tokens; exactly one
token that ends a prefix may follow the encoding before it.  Sorted words are
the depth-first order of their trie, so the last tokens of a prefix that many
words share are found once and stay on the stack.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.tables import table
from offerlens.llm.tokenizing import Recent, text_ids
from offerlens.llm.words import text_chunks

NEVER = 1 << 40
MAX_KNOWN = 200_000  # words that a process remembers, and as many that it used before
LONG = 100  # bytes of words that are not remembered
# ASCII and the Latin letters after it, whose classes are the same in every version of Unicode.
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
_GAP = r" \t-\r"
_PLAIN = re.compile(f"[\\x00-\\x7f{_LETTER}]*")
_PRETOKEN = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[0-9]+| ?[^{_GAP}{_LETTER}0-9]+"
                       f"|[{_GAP}]+(?![^{_GAP}])|[{_GAP}]+")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, and its byte.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TrieEncoder:
    """Token ids of words under the merges of a byte-level BPE tokenizer file."""

    _shared: ClassVar[dict[str, TrieEncoder]] = {}

    def __init__(self, tokenizer_file: str):
        from tokenizers.pre_tokenizers import ByteLevel

        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        split = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if (spec["normalizer"] or not split.items() <= spec["pre_tokenizer"].items() or model["type"] != "BPE"
                or model["end_of_word_suffix"] or model["continuing_subword_prefix"] or model["ignore_merges"]):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
        self.pretokenizer = ByteLevel(add_prefix_space=False)
        self.letters = _byte_letters()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_split = re.compile("|".join(f"({re.escape(t)})" for t in self.added) or "(?!)")
        ids = {self._bytes(t): i for t, i in model["vocab"].items() if t not in self.added}
        self.names = {i: b for b, i in ids.items()} | {i: t.encode() for t, i in self.added.items()}
        # The merge that makes each token, and its place in the order of merges; bytes are there before any.
        size = max(self.names) + 1
        self.born, self.left, self.right = [-1] * size, [0] * size, [0] * size
        self.order: dict[tuple[int, int], int] = {}
        for place, merge in enumerate(model["merges"]):
            a, b = (ids[self._bytes(t)] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            made = ids[self.names[a] + self.names[b]]
            self.order[a, b] = place
            if self.born[made] < 0:
                self.born[made], self.left[made], self.right[made] = place, a, b
        self.ids = {b: i for b, i in ids.items() if len(b) == 1 or self.born[i] >= 0 and self.stay_apart(
            self.left[i], self.right[i], self.born[i])}
        # Sizes of the tokens that may end a prefix, longest first, by its last three bytes.
        self.sizes: dict[bytes, list[int]] = {}
        for name in sorted(self.ids, key=len, reverse=True):
            if len(name) > 2 and len(name) not in (some := self.sizes.setdefault(name[-3:], [])):
                some.append(len(name))
        for tail, some in self.sizes.items():
            some += [size for size in (2, 1) if tail[-size:] in self.ids]
        self.known_pairs: dict[int, bool] = {}
        self.known_words = Recent(MAX_KNOWN)

    @classmethod
    def shared(cls, tokenizer_file: str) -> TrieEncoder:
        """This process's encoder for a file; it outlives a task."""
        if tokenizer_file not in cls._shared:
            cls._shared[tokenizer_file] = cls(tokenizer_file)
        return cls._shared[tokenizer_file]

    def _bytes(self, token: str) -> bytes:
        return bytes([self.letters[c] for c in token])

    def stay_apart(self, a: int, b: int, until: int = NEVER) -> bool:
        """Whether merging the bytes of tokens a and b never joins the two before merge ``until``.

        Goes back in time from the two tokens: the one made last falls into its
        parts, of which the part at the border matters.  A pair at the border
        would have merged if its merge came before either token went into a
        larger one; of equal merges, the one farther left comes first.
        """
        end_a = end_b = until
        while True:
            merge = self.order.get((a, b), NEVER)
            if merge < end_a and merge <= end_b and merge < until:
                return False
            if self.born[a] > self.born[b]:
                end_a, a = self.born[a], self.right[a]
            elif self.born[b] >= 0:
                end_b, b = self.born[b], self.left[b]
            else:
                return True

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct non-empty words as little-endian 32-bit integers."""
        last = [0]  # the last token of each prefix of the present word
        before, out = b"", {}
        if len(self.known_pairs) > 500_000:
            self.known_pairs.clear()
        pairs, ids, sizes = self.known_pairs, self.ids, self.sizes
        for word in sorted(words):
            shared = _shared_prefix(before, word)
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for size in sizes.get(word[end - 3:end], (2, 1)) if end > 2 else (end, 1):
                    if size > end or (token := ids.get(word[end - size:end])) is None:
                        continue
                    if size == end:
                        break
                    pair = last[end - size] << 32 | token
                    apart = pairs.get(pair)
                    if apart is None:
                        apart = pairs[pair] = self.stay_apart(last[end - size], token)
                    if apart:
                        break
                last.append(token)
            found, end = [], len(word)
            while end:
                found.append(last[end])
                end -= len(self.names[last[end]])
            out[word] = np.array(found[::-1], "<u4").tobytes()
            before = word
        return out

    def pretokens(self, unit: str) -> list[bytes]:
        """Words of a unit that has no added token."""
        if _PLAIN.fullmatch(unit):
            return [w.encode() for w in _PRETOKEN.findall(unit)]
        return [self._bytes(w) for w, _ in self.pretokenizer.pre_tokenize_str(unit)]

    def encode(self, units: list[str]) -> list[bytes]:
        """Ids of each unit as little-endian 32-bit integers."""
        split: list[list[bytes | int]] = []
        for unit in units:
            if self.added_split.search(unit):
                parts: list[bytes | int] = []
                for part in filter(None, self.added_split.split(unit)):
                    parts += [self.added[part]] if part in self.added else self.pretokens(part)
                split.append(parts)
            else:
                split.append(self.pretokens(unit))
        words = {p for parts in split for p in parts if isinstance(p, bytes)}
        known, new = self.known_words.recall(words)
        known |= self.encode_words(new)
        self.known_words.remember({w: i for w, i in known.items() if len(w) < LONG})
        return [b"".join([known[p] if isinstance(p, bytes) else p.to_bytes(4, "little") for p in parts])
                for parts in split]


def _shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by bisection."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a.startswith(b[:middle]):
            low = middle
        else:
            high = middle - 1
    return low


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, ids)."""
    encoder = TrieEncoder.shared(tokenizer_file)
    for batch in text_chunks(batches):
        ids, first = text_ids(batch["text"], encoder.encode)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.astype(np.int32)))],
            names=["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    """(doc_id, ids) to (doc_id, ids, text)."""
    names = TrieEncoder.shared(tokenizer_file).names
    for batch in batches:
        ids = batch["ids"]
        tokens = [names.get(i, b"") for i in ids.flatten().to_numpy().tolist()]
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()).tolist()
        texts = [b"".join(tokens[a:b]).decode("utf-8", "replace") if known else None
                 for a, b, known in zip([0, *ends], ends, ids.is_valid().to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, pa.array(texts, pa.string())],
                                         names=["doc_id", "ids", "text"])


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text): the whole text's token ids, without added ones.

    A null text counts as empty and has no ids.  Strings of special tokens
    inside texts become these tokens.  Each task builds the trie of the distinct
    words of a few megabytes of text at a time, without those that its process
    has met lately; nothing is shuffled.  Repeated rows each get their result,
    an empty table gives none, and other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _encoded(batches, tokenizer_file), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``text`` to ``encoded`` (doc_id, ids): the tokens' bytes as UTF-8, special tokens included.

    Bytes that are not UTF-8 become replacement characters, ids without a token
    are skipped, and null ids give a null text.
    """
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decoded(batches, tokenizer_file), "doc_id long, ids array<int>, text string")


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every row of ``docs`` (doc_id, text) in one pass, and keep only digests.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit
    integers) and decoded_sha256 (of the decoded text in UTF-8), for odd rows
    as :func:`encode_texts` and :func:`decode_ids` do.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decoded(_encoded(batches, tokenizer_file), tokenizer_file):
            first = batch["ids"].offsets.to_numpy()
            raw = memoryview(batch["ids"].values.to_numpy().astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.diff(first).astype(np.int64)),
                pa.array([hashlib.sha256(raw[4 * a:4 * b]).hexdigest()
                          for a, b in zip(first[:-1].tolist(), first[1:].tolist())], pa.string()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in batch["text"].to_pylist()], pa.string()),
            ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip_digests(table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
