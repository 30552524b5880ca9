"""Token ids and counts of texts by way of their distinct units.

A unit is the text between two single spaces, with the space before it.  The
tokenizers used here never join or split differently across such a space, so a
text's tokens are those of its units in turn, and each distinct unit needs the
slow library call only once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Spaces in the widest sense; next to one of these a space does not end a unit.
_WIDE = r"[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]"
_ODD = f"^$|^{_WIDE}|{_WIDE}$"
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Inside a unit no token spans the end of a word before punctuation, or a single line break before a word.
# In lower case, the Turkish capital I ends with a mark that joins the punctuation.
_INNER_END = re.compile(r"(?<=[^\W\d_İ])(?=[.,;:!?*)\n])|(?<=\S\n)(?=[^\W\d_])")
MAX_KNOWN = 300_000
MARK = "\x01"


def text_units(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Units of each text as (units, text index, whether a space leads the unit).

    Units of one text stand together and in order.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    lists = pc.split_pattern(texts, " ")
    flat = lists.flatten().dictionary_encode()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), counts)
    first = np.concatenate(([0], np.cumsum(counts)))[:-1]
    lead = np.ones(len(flat), bool)
    lead[first] = False
    odd = pc.match_substring_regex(flat.dictionary, _ODD).to_numpy(zero_copy_only=False)
    odd_texts = np.unique(text[odd[flat.indices.to_numpy()]]) if len(flat) else []
    if not len(odd_texts):
        return flat, text, lead
    keep = ~np.isin(text, odd_texts)
    parts = [_SAFE_SPACE.split(t) for t in texts.take(pa.array(odd_texts)).to_pylist()]
    more = pa.array([u for p in parts for u in p], pa.large_string())
    sizes = [len(p) for p in parts]
    text = np.concatenate((text[keep], np.repeat(odd_texts, sizes)))
    begins = np.ones(len(more), bool)
    begins[np.concatenate(([0], np.cumsum(sizes)))[:-1]] = False
    lead = np.concatenate((lead[keep], begins))
    order = np.argsort(text, kind="stable")
    units = pa.concat_arrays([flat.filter(pa.array(keep)).cast(pa.large_string()), more])
    return units.take(pa.array(order)).dictionary_encode(), text[order], lead[order]


def text_ids(texts: pa.Array, encode: Callable[[list[str]], list[bytes]],
             end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array and where each text begins, one past the last included.

    ``encode`` gives the ids of distinct units as little-endian 32-bit integers.
    ``end_id`` follows each text if given.
    """
    units, text, lead = text_units(texts)
    code = units.indices.to_numpy().astype(np.int64) * 2 + lead
    distinct, code = np.unique(code, return_inverse=True)
    words = units.dictionary.take(pa.array(distinct >> 1)).to_pylist()
    found = encode([" " + w if spaced else w for w, spaced in zip(words, (distinct & 1).tolist())])
    flat = np.frombuffer(b"".join(found), "<u4")
    size = np.array([len(f) >> 2 for f in found], np.int64)
    begin = np.cumsum(size) - size
    taken = size[code]
    total = np.concatenate(([0], np.cumsum(taken)))
    tokens = flat[np.repeat(begin[code] - total[:-1], taken) + np.arange(total[-1])]
    ends = total[np.searchsorted(text, np.arange(len(texts)), "right")]
    if end_id is None:
        return tokens, np.concatenate(([0], ends))
    out = np.insert(tokens, ends, end_id).astype("<u4")
    return out, np.concatenate(([0], ends + np.arange(1, len(texts) + 1)))


class Recent:
    """Results by key in two generations: the older one goes when the younger is full.

    Keys that keep coming up are taken over, so common ones are never forgotten.
    """

    def __init__(self, size: int):
        self.size = size
        self.young: dict = {}
        self.old: dict = {}

    def recall(self, keys: set) -> tuple[dict, set]:
        """Known results of ``keys``, and the keys without one."""
        known = {k: self.young[k] for k in keys & self.young.keys()}
        known |= {k: self.old[k] for k in (keys & self.old.keys()) - known.keys()}
        return known, keys - known.keys()

    def remember(self, results: dict) -> None:
        self.young |= results
        if len(self.young) > self.size:
            self.young, self.old = {}, self.young


class UnitEncoder:
    """Token ids of units, whose parts each process remembers for a while."""

    _shared: ClassVar[dict[str, UnitEncoder]] = {}

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mark = self.tokenizer.encode(f" {MARK}", add_special_tokens=False).ids
        self.lowers = "Lowercase" in str(json.loads(self.tokenizer.to_str())["normalizer"])
        self.known = Recent(MAX_KNOWN)

    @classmethod
    def shared(cls, tokenizer_file: str) -> UnitEncoder:
        """This process's encoder for a file; it outlives a task."""
        if tokenizer_file not in cls._shared:
            cls._shared[tokenizer_file] = cls(tokenizer_file)
        return cls._shared[tokenizer_file]

    def encode(self, units: list[str]) -> list[bytes]:
        """Ids of each unit as little-endian 32-bit integers."""
        if self.lowers:  # case does not matter, except in special tokens
            units = [u.lower() if u.isascii() and "|" not in u else u for u in units]
        split = {u: _INNER_END.split(u) for u in units if not u[1:].isalpha()}
        known, new = self.known.recall({u for u in units if u not in split} | {p for s in split.values() for p in s})
        known |= self._encoded(new)
        self.known.remember(known)
        return [b"".join([known[p] for p in split[u]]) if u in split else known[u] for u in units]

    def _encoded(self, parts: set[str]) -> dict[str, bytes]:
        joinable = [p for p in parts if p[:1] == " " and MARK not in p and not p[1:2].isspace() and not p[-1].isspace()]
        out: dict[str, bytes] = {}
        for at in range(0, len(joinable), 1024):
            out |= self._encoded_together(joinable[at:at + 1024])
        rest = [p for p in parts if p not in out]
        for at in range(0, len(rest), 4096):
            some = rest[at:at + 4096]
            for part, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                out[part] = np.array(found.ids, "<u4").tobytes()
        return out

    def _encoded_together(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of parts that begin with a space, from one text of all of them.

        A mark between spaces follows each part.  Its own ids show where the part ends.
        """
        joined = f" {MARK}".join(parts) + f" {MARK}"
        (found,) = self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        to = np.flatnonzero(ids == self.mark[-1]) + 1
        if len(to) != len(parts):
            return {}  # the mark is no token of its own here, so each part is encoded by itself
        raw = ids.tobytes()
        begin = np.concatenate(([0], to[:-1])) * 4
        end = (to - len(self.mark)) * 4
        return {p: raw[a:b] for p, a, b in zip(parts, begin.tolist(), end.tolist())}

    def ids(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, ``end_id`` after each, and where each text begins."""
        return text_ids(texts, self.encode, end_id)
