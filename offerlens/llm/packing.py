"""Pack tokenised documents into fixed-length training sequences.

Pieces of equal length are interchangeable, so the packing is worked out on
the counts per length: at most ``capacity`` numbers, however large the corpus.
Martello-Toth dominance fixes bins that some best packing is known to contain,
best-fit decreasing packs the rest, and Spark then deals the pieces of each
length to the slots of that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.tables import stored, table
from offerlens.llm.tokenizing import UnitEncoder
from offerlens.llm.words import text_chunks

CAPACITY = 4096
END_ID = 1
RANGES = 1024


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Bins for ``counts[length]`` pieces of each length.

    Returns (number of bins, [(length, pieces of it in each bin), ...]) groups
    of bins with the same content.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    bins = _dominant_bins(left, capacity)
    open_bins: dict[int, list] = {}  # free room -> [(number of bins, content)]
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            room = min((r for r in open_bins if r >= length), default=capacity)
            many, content = open_bins[room].pop() if room in open_bins else (n, ())
            if room in open_bins and not open_bins[room]:
                del open_bins[room]
            each = min(room // length, n)
            used = min(many, n // each)
            n -= used * each
            if many > used and content:
                open_bins.setdefault(room, []).append((many - used, content))
            open_bins.setdefault(room - each * length, []).append((used, (content, length, each)))
    for groups in open_bins.values():
        for many, content in groups:
            items = []
            while content:
                content, length, each = content
                items.append((length, each))
            bins.append((many, items[::-1]))
    return bins


def _dominant_bins(left: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Take bins out of ``left`` that dominate every other bin with the same piece.

    A piece that nothing fits beside stands alone.  A pair that fills the bin
    exactly beats any other content beside either piece.  If only one piece
    fits beside a long one, the longest that fits is the best partner.
    """
    bins = []
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(left)[::-1].tolist():
            if not left[length]:
                continue
            lengths = np.flatnonzero(left)
            low = int(lengths[0])
            second = low if left[low] > 1 else int(lengths[1]) if len(lengths) > 1 else capacity
            room = capacity - length
            if room < low:
                bins.append((int(left[length]), [(length, 1)]))
                left[length] = 0
            elif left[room] and (room != length or left[length] > 1):
                if room == length:
                    n = int(left[length]) // 2
                    bins.append((n, [(length, 2)]))
                    left[length] -= 2 * n
                else:
                    n = int(min(left[length], left[room]))
                    bins.append((n, [(length, 1), (room, 1)]))
                    left[length] -= n
                    left[room] -= n
            elif low + second > room:
                partners = lengths[(lengths <= room) & ((lengths != length) | (left[lengths] > 1))]
                if not len(partners):
                    bins.append((1, [(length, 1)]))
                    left[length] -= 1
                else:
                    other = int(partners[-1])
                    n = int(left[length]) // 2 if other == length else int(min(left[length], left[other]))
                    bins.append((n, [(length, 2)] if other == length else [(length, 1), (other, 1)]))
                    left[length] -= 2 * n if other == length else n
                    left[other] -= 0 if other == length else n
            else:
                continue
            changed = True
    return bins


def _slots(bins: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Rows (length, first rank, pieces per bin, first bin, offset), sorted by length and rank."""
    rows, given, at = [], {}, 0
    for many, items in bins:
        offset = 0
        for length, each in items:
            rank = given.get(length, 0)
            rows.append((length, rank, each, at, offset))
            given[length] = rank + many * each
            offset += length * each
        at += many
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                     end_id: int = END_ID) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of at most ``capacity``.

    ``docs`` has (doc_id, text); a null text is empty and gives the end id
    alone.  Returns (doc_id, piece, start, length, ids_crc32).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnitEncoder.shared(tokenizer_file)
        for batch in text_chunks(batches):
            ids, first = encoder.ids(batch["text"], end_id)
            row, piece, start, length, crc = [], [], [], [], []
            for i in range(batch.num_rows):
                for k, at in enumerate(range(int(first[i]), int(first[i + 1]), capacity)):
                    to = min(at + capacity, int(first[i + 1]))
                    row.append(i)
                    piece.append(k)
                    start.append(at - int(first[i]))
                    length.append(to - at)
                    crc.append(zlib.crc32(ids[at:to]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with (doc_id, piece, start, length, ids_crc32).

    The pieces of one length are ranked by hash ranges, so a length that a
    third of all pieces share is spread over many tasks.  Repeated rows are
    packed as often as they occur.
    """
    pieces = stored(pieces.withColumn("key", F.xxhash64("doc_id", "piece", "ids_crc32"))
                    .withColumn("part", F.pmod("key", F.lit(RANGES))))
    parts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    # One row per length, so at most ``capacity`` rows.
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(pack_lengths(counts, capacity))
    upto = F.sum("n").over(Window.partitionBy("length").orderBy("part"))
    ranked = (pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("key")) - 1)
              .join(parts.select("length", "part", (upto - F.col("n")).alias("before")), ["length", "part"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (slots[:, 0] << 48) + slots[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            slot = slots[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            within = rank - slot[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 3] + within // slot[:, 2]),
                 pa.array(slot[:, 4] + within % slot[:, 2] * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = table(spark, data_dir, "documents")
    return pack(tokenized_pieces(docs, os.path.join(folder, "word_bpe_49k.json")))
