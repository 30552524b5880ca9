"""Token counts of documents by way of the corpus's distinct pre-tokens.

Documents become pre-token frequencies, each distinct pre-token is tokenised
once, and its number of pieces joins the frequencies to give the sums.  No
document's ids are ever built.  Pre-tokens are dealt to shards by their hash,
and a chunk of documents sends each shard one compressed block.  Pre-tokens that
many documents of a chunk share are counted where they are, so a common word
never gathers the corpus's rows in one task.  The sums return as one block per
shard and chunk.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.tables import parallelism, table
from offerlens.llm.tokenizing import UnitEncoder, text_units
from offerlens.llm.words import text_chunks

CHUNK_BYTES = 16 << 20
SHARED_BY = 32  # documents of one chunk that make a pre-token common there


def _block(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def pretoken_frequencies(docs: DataFrame, tokenizer_file: str, shards: int) -> DataFrame:
    """Frequencies of the pre-tokens of ``docs`` (doc_id, text) as (shard, chunk, units, counts).

    ``units`` is a compressed block: each pre-token of a shard with the
    documents of one chunk that hold it, by position, and how often they do.
    A row with ``counts`` instead lists a chunk's documents: ids, UTF-8 sizes
    and the tokens of their common pre-tokens.
    """
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnitEncoder.shared(tokenizer_file)
        chunk = TaskContext.get().partitionId() << 32
        for batch in text_chunks(batches, size=CHUNK_BYTES):
            n = batch.num_rows
            units, text, lead = text_units(batch["text"])
            key = (units.indices.to_numpy().astype(np.int64) * 2 + lead) * n + text
            key, times = np.unique(key, return_counts=True)
            unit, text = np.divmod(key, n)
            begin = np.flatnonzero(np.diff(unit, prepend=-1))
            shared = np.diff(begin, append=len(unit))
            common = shared >= SHARED_BY
            names = units.dictionary.take(pa.array(unit[begin] >> 1))
            leads = (unit[begin] & 1).astype(bool)
            pieces = np.zeros(len(begin), np.int64)
            pieces[common] = _pieces(encoder, names.filter(pa.array(common)), leads[common])
            rare = np.repeat(~common, shared)
            offsets = pa.array(np.concatenate(([0], np.cumsum(shared[~common]))), pa.int32())
            names = names.filter(pa.array(~common))
            rows = pa.table({
                "unit": names, "lead": pa.array(leads[~common]),
                "docs": pa.ListArray.from_arrays(offsets, pa.array(text[rare], pa.int32())),
                "times": pa.ListArray.from_arrays(offsets, pa.array(times[rare], pa.int32()))})
            shard = (pd.util.hash_array(names.to_numpy(zero_copy_only=False)) % np.uint64(shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            rows, shard = rows.take(pa.array(order)), shard[order]
            at = np.flatnonzero(np.diff(shard, prepend=-1))
            blocks = [_block(rows.slice(a, size)) for a, size in zip(at, np.diff(at, append=len(shard)))]
            counts = _block(pa.table({
                "doc_id": batch["doc_id"], "n_bytes": pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64()),
                "n_tokens": np.bincount(text, np.repeat(pieces, shared) * times, n).astype(np.int64)}))
            yield pa.RecordBatch.from_arrays(
                [pa.array([*shard[at], chunk % shards], pa.int32()), pa.array([chunk] * (len(blocks) + 1), pa.int64()),
                 pa.array([*blocks, None], pa.binary()), pa.array([None] * len(blocks) + [counts], pa.binary())],
                names=["shard", "chunk", "units", "counts"])
            chunk += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        frequencies, "shard int, chunk long, units binary, counts binary")


def _pieces(encoder: UnitEncoder, units: pa.Array, lead: np.ndarray) -> np.ndarray:
    found = encoder.encode([" " + u if spaced else u for u, spaced in zip(units.to_pylist(), lead.tolist())])
    return np.array([len(f) >> 2 for f in found], np.int64)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs`` (doc_id, text).

    A null text counts as empty: no bytes, no tokens.  Rows that repeat, or
    share an id, each get their own result.  An empty table gives none, and
    other columns are ignored.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnitEncoder.shared(tokenizer_file)
        for batch in batches:
            for chunk, units, counts in zip(*(c.to_pylist() for c in batch.columns[1:])):
                if units:
                    rows = pa.ipc.open_stream(units).read_all().combine_chunks()
                    docs, times = (rows[c].combine_chunks() for c in ("docs", "times"))
                    pieces = _pieces(encoder, rows["unit"], rows["lead"].to_numpy())
                    found = np.bincount(docs.flatten().to_numpy(), np.repeat(pieces, np.diff(docs.offsets.to_numpy()))
                                        * times.flatten().to_numpy()).astype(np.int64)
                    doc = np.flatnonzero(found)
                    units = _block(pa.table({"doc": doc.astype(np.int32), "n_tokens": found[doc]}))
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int64()), "units": pa.array(
                    [units], pa.binary()), "counts": pa.array([counts], pa.binary())})

    def total(blocks: pa.Table) -> pa.Table:
        (counts,) = (c for c in blocks["counts"].to_pylist() if c)
        rows = pa.ipc.open_stream(counts).read_all()
        n_tokens = rows["n_tokens"].to_numpy().copy()
        for block in filter(None, blocks["units"].to_pylist()):
            part = pa.ipc.open_stream(block).read_all()
            n_tokens[part["doc"].to_numpy()] += part["n_tokens"].to_numpy()
        return rows.set_column(2, "n_tokens", pa.array(n_tokens))

    shards = parallelism(docs.sparkSession)
    packed = pretoken_frequencies(docs, tokenizer_file, shards)
    # All blocks of a shard meet in one task, which tokenises each of its pre-tokens once.
    # Their sums go back to their chunk, whose size is bounded.
    return (packed.repartitionById(shards, "shard").mapInArrow(tokens, "chunk long, units binary, counts binary")
            .groupBy("chunk").applyInArrow(total, "doc_id long, n_bytes long, n_tokens long"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
