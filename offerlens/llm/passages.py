"""Remove passages that already occurred elsewhere in the corpus.

A window is a run of consecutive words.  Every window chooses a phrase in it:
the short run of words with the lowest hash.  Windows with the same words
choose the same phrase, so one whose phrase occurs once cannot recur.  The
recurring phrases go to the shards of documents that hold them; each shard
compiles its phrases into an Aho-Corasick automaton and streams its documents
through it.  Windows whose phrase was found are then matched over the whole
corpus, and every window but the first of its kind is cut.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.tables import table
from offerlens.llm.words import HASHED_BYTES, mixed, runs_of, split_words, text_chunks

WINDOW = 20
PHRASE = 4
SHARD_BYTES = 8 << 20
PACKED_BYTES = 32 << 20
_LAST = (1 << 63) - 1
_HASH_BITS = 58  # of a window's hash; the other bits hold its place beside the phrase


def window_phrases(first: np.ndarray, hashes: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where windows begin, and where the phrase that each chooses begins."""
    ends = np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(np.arange(len(ends)) + window <= ends)
    if not len(starts):
        return starts, starts
    low = np.lib.stride_tricks.sliding_window_view(runs_of(hashes, phrase), window - phrase + 1)
    return starts, starts + low[starts].argmin(axis=1)


def recurring_phrases(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """(phrase, shard) of ``docs`` (shard, text): chosen phrases that occur twice or more in the corpus."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, size=HASHED_BYTES):
            words = split_words(batch["text"])
            at = np.unique(window_phrases(words.first, words.hashes(), window, phrase)[1])
            data = words.data.tobytes()
            phrases = [b" ".join(data[i:j].split()) for i, j in
                       zip(words.start[at].tolist(), words.end[at + phrase - 1].tolist())]
            text = np.searchsorted(words.first, at, "right") - 1
            rows = pa.table({"phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                             "shard": batch["shard"].take(pa.array(text))})
            counts = rows.group_by(["phrase", "shard"], use_threads=False).aggregate([([], "count_all")])
            yield from counts.rename_columns(["phrase", "shard", "n"]).combine_chunks().to_batches()

    # A phrase lists each shard once, so even the commonest has a short row.
    return (docs.select("shard", "text").mapInArrow(choose, "phrase string, shard int, n long")
            .groupBy("phrase").agg(F.sum("n").alias("n"), F.collect_set("shard").alias("shards"))
            .where("n > 1").select("phrase", F.explode("shards").alias("shard")))


def _packed(docs: DataFrame, shards: int, window: int) -> DataFrame:
    """(shard, rows): documents by shard, compressed many at a time.

    Equal texts go to the same shard.  Where a chunk holds several, the first
    goes there for all; the others are copies, marked with their number of
    words, and are spread over the shards.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, size=PACKED_BYTES):
            key, place = batch["text_key"].to_numpy(), batch["place"].to_numpy()
            order = np.lexsort((place, key))
            begins = np.flatnonzero(np.diff(key[order], prepend=~key[order][:1]))
            first = np.repeat(place[order][begins], np.diff(begins, append=len(order)))
            later = np.zeros(len(key), bool)
            later[order] = place[order] > first
            n_words = np.full(len(key), -1, np.int64)
            some = pa.array(np.flatnonzero(later))
            n_words[later] = split_words(batch["text"].take(some)).counts
            copy = n_words >= window
            shard = np.where(copy, batch["row_key"].to_numpy() % shards, key % shards).astype(np.int32)
            full = pa.table({**{c: batch[c] for c in ("row", "text", "place", "row_key")},
                             "copied": pa.array(np.where(copy, n_words, -1))})
            order = np.argsort(shard, kind="stable")
            full, ordered = full.take(pa.array(order)), shard[order]
            begins = np.flatnonzero(np.diff(ordered, prepend=-1))
            payloads = []
            for at, n in zip(begins.tolist(), np.diff(begins, append=len(ordered)).tolist()):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, full.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_table(full.slice(at, n).combine_chunks())
                payloads.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(ordered[begins]), pa.array(payloads, pa.binary())],
                                             names=["shard", "rows"])

    return docs.mapInArrow(pack, "shard int, rows binary")


def _unpacked(packed: pa.Table) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(rows.as_buffer()).read_all() for rows in packed["rows"]])


def _phrase_places(batch: pa.RecordBatch, words, automaton, phrase: int) -> np.ndarray:
    """For each word position, whether one of the automaton's phrases begins there."""
    found = np.zeros(len(words.start) + 1, bool)
    for i, text in enumerate(batch["text"].to_pylist()):
        parts = (text or "").encode().split()
        line = b" ".join([b"", *parts, b""]).decode()
        ends = [end for end, _ in automaton.iter(line)]
        if ends:
            after = np.cumsum([len(w.decode()) + 1 for w in parts])
            found[words.first[i] + np.searchsorted(after, ends) - phrase + 1] = True
    return found


def _occurrences(batch: pa.RecordBatch, automaton, window: int, phrase: int) -> tuple[np.ndarray, ...]:
    """Windows of ``batch`` whose phrase was found: phrase and window hash, row, start, start of the phrase."""
    words = split_words(batch["text"])
    hashes = words.hashes()
    starts, chosen = window_phrases(words.first, hashes, window, phrase)
    if len(starts):
        hit = _phrase_places(batch, words, automaton, phrase)[chosen]
        starts, chosen = starts[hit], chosen[hit]
    row = np.searchsorted(words.first, starts, "right") - 1
    return (runs_of(hashes, phrase)[chosen], runs_of(hashes, window)[starts] >> np.uint64(64 - _HASH_BITS),
            row, starts - words.first[row], chosen - words.first[row])


def repeated_windows(packed: DataFrame, phrases: DataFrame, window: int, phrase: int) -> DataFrame:
    """(shard, row_key, start, covered): windows that occurred earlier, as bits from word ``start`` on."""
    span = window - phrase + 1

    def locate(packed: pa.Table, found: pa.Table) -> pa.Table:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for p in found["phrase"].to_pylist():
            automaton.add_word(f" {p} ", True)
        if not len(automaton) or not packed.num_rows:
            return _FOUND.empty_table()
        automaton.make_automaton()
        texts = _unpacked(packed)
        # Equal rows share their fate, but only some may be marked as copies.
        open_rows = np.flatnonzero(texts["copied"].to_numpy() < 0)
        keep = open_rows[np.unique(texts["row_key"].to_numpy()[open_rows], return_index=True)[1]]
        parts = []
        for batch in text_chunks(iter(texts.select(["text", "row_key", "place"]).take(pa.array(keep)).combine_chunks().to_batches()), size=HASHED_BYTES):
            chosen, high, row, start, at = _occurrences(batch, automaton, window, phrase)
            parts.append((chosen, high, batch["row_key"].to_numpy()[row], batch["place"].to_numpy()[row], start, at))
        if not parts or not sum(len(x[0]) for x in parts):
            return _FOUND.empty_table()
        chosen, high, key, place, start, at = (np.concatenate(c) for c in zip(*parts))
        # Only a window's first occurrence in the shard has to be matched with
        # other shards; the later ones are decided here.
        order = np.lexsort((start, place, high, chosen))
        new = np.concatenate(([True], (high[order][1:] != high[order][:-1]) | (chosen[order][1:] != chosen[order][:-1])))
        head = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        later = np.zeros(len(order), bool)
        later[order] = (place[order] != place[head]) | (start[order] != start[head])
        # One row for the windows around each occurrence of a phrase.
        begins = np.flatnonzero((np.diff(key, prepend=~key[:1]) != 0) | (np.diff(at, prepend=-1) != 0))
        bit = (start - at + span - 1).astype(np.uint64)
        decided = np.bitwise_or.reduceat(np.where(later, np.uint64(1) << bit, np.uint64(0)), begins)
        open_ = np.add.reduceat((~later).astype(np.int64), begins)
        value = (high | (bit << np.uint64(_HASH_BITS)))[~later].view(np.int64)
        group = np.where(open_ > 0, chosen[begins], mixed(key[begins].view(np.uint64) + at[begins].astype(np.uint64)))
        shard = np.full(len(begins), packed["shard"][0].as_py(), np.int32)
        return pa.table([pa.array(group.view(np.int64)), pa.array(shard), pa.array(key[begins]), pa.array(place[begins]),
                         pa.array((at[begins] - span + 1).astype(np.int32)), pa.array(decided.view(np.int64)),
                         pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(open_))), pa.int32()), pa.array(value))],
                        schema=_FOUND)

    found = packed.groupBy("shard").cogroup(phrases.groupBy("shard")).applyInArrow(
        locate, "phrase long, shard int, row_key long, place long, start int, decided long, windows array<long>")
    each = (found.repartition("phrase").select("*", F.explode_outer("windows").alias("w")).drop("windows")
            .withColumn("bit", F.shiftrightunsigned("w", _HASH_BITS).cast("int"))
            .withColumn("hash", F.col("w").bitwiseAND((1 << _HASH_BITS) - 1)))
    # A window has at most one row per shard here, however often it occurs.
    order = Window.partitionBy("phrase", "hash").orderBy("place", F.col("start") + F.col("bit"))
    again = F.when(F.col("w").isNotNull() & (F.rank().over(order) > 1), F.expr("shiftleft(1L, bit)")).otherwise(F.lit(0))
    return (each.withColumn("covered", F.col("decided").bitwiseOR(again))
            .groupBy("phrase", "shard", "row_key", "start").agg(F.bit_or("covered").alias("covered"))
            .where("covered <> 0").drop("phrase"))


def cut_repeats(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE,
                shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(row, n_words, n_removed, kept_text) for every row of ``docs``, which has doc_id and text.

    A word goes if a window of ``window`` words over it begins earlier too: in
    a document with a smaller doc_id, or before it in the same one.  What is
    left is joined by single spaces.  ``row`` is the input row as a struct, so
    its column names cannot clash.  Rows with the same doc_id count as one
    document, so equal rows are kept or cut alike.  A null doc_id comes last.
    A null text has no words and gives an empty text.  ``window`` is at most 60.
    """
    if not phrase <= window <= 60:
        raise ValueError(f"window must be {phrase} to 60 words, not {window}")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = math.ceil(total / shard_bytes) or 1
    doc_id = F.col("doc_id").cast("long")
    whole = docs.select(F.struct("*").alias("row"), "text", F.coalesce(doc_id, F.lit(_LAST)).alias("place"),
                        F.xxhash64(doc_id, "text").alias("row_key"), F.xxhash64("text").alias("text_key"))
    packed = _packed(whole, shards, window)
    phrases = recurring_phrases(docs.where("text is not null").select(
        "text", F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int").alias("shard")), window, phrase)
    repeats = repeated_windows(packed, phrases, window, phrase)
    names = ["row", "n_words", "n_removed", "kept_text"]

    def cut(packed: pa.Table, repeats: pa.Table) -> pa.Table:
        rows = _unpacked(packed)
        key = repeats["row_key"].to_numpy()
        order = np.argsort(key, kind="stable")
        key, start = key[order], repeats["start"].to_numpy()[order]
        covered = repeats["covered"].to_numpy()[order].view(np.uint64)
        own = rows["row_key"].to_numpy()
        at, to = np.searchsorted(key, own), np.searchsorted(key, own, "right")
        counts, removed, kept = [], [], []
        for i, (text, copied) in enumerate(zip(rows["text"].to_pylist(), rows["copied"].to_pylist())):
            parts = (text or "").encode().split()
            left = [] if copied >= 0 else parts
            if copied < 0 and to[i] > at[i]:
                run, bit = np.nonzero((covered[at[i]:to[i], None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1))
                begin = start[at[i]:to[i]][run] + bit
                gone = np.zeros(len(parts) + 1, np.int64)
                np.add.at(gone, begin, 1)
                np.add.at(gone, begin + window, -1)
                left = [parts[j] for j in np.flatnonzero(np.cumsum(gone)[:-1] == 0)]
            counts.append(len(parts))
            removed.append(len(parts) - len(left))
            kept.append(b" ".join(left))
        return pa.table([rows["row"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                         pa.array(kept, pa.binary()).cast(pa.string())], names=names)

    return packed.groupBy("shard").cogroup(repeats.groupBy("shard")).applyInArrow(
        cut, f"row {whole.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept_text string")


_FOUND = pa.schema([("phrase", pa.int64()), ("shard", pa.int32()), ("row_key", pa.int64()), ("place", pa.int64()),
                    ("start", pa.int32()), ("decided", pa.int64()), ("windows", pa.list_(pa.int64()))])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 20 words or more that occurred earlier are cut."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs).select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
