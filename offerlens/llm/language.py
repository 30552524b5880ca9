"""Language identification by rank-order profiles of character n-grams.

A language's profile is the ranking of its most frequent n-grams over all its
training texts.  A document's own ranking is compared with each profile: every
n-gram costs the distance between its two ranks, or the most if the profile
lacks it, and the language with the lowest total wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.tables import table
from offerlens.llm.words import text_chunks

PROFILE = 300
UNKNOWN = "und"
_GAP = ord(" ")


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else _GAP for c in range(0x110000)], np.uint32)


def ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter n-grams of one to three characters, lower-cased, as (text, n-gram, count).

    Anything between letters counts as one space.  N-grams may begin or end
    with it but not reach across.  An n-gram is three 21-bit code points in
    one integer.  Rows are sorted by text and n-gram.
    """
    lowered = [(t or "").lower() for t in texts.to_pylist()]
    codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letters()[codes]
    text = np.repeat(np.arange(len(lowered)), [len(t) + 1 for t in lowered])
    text = np.concatenate((text, text[-1:], text[-1:]))[:len(codes)]
    keep = (codes != _GAP) | np.concatenate(([True], codes[:-1] != _GAP))
    codes, text = codes[keep], text[keep]
    alphabet, small = np.unique(codes, return_inverse=True)
    width = len(alphabet) + 1
    small = small.astype(np.int64) + 1
    gap = int(np.searchsorted(alphabet, _GAP)) + 1
    solid = small != gap
    # Word-final spaces belong to the text before them, word-initial ones to the one after.
    two = small[:-1] * width + small[1:]
    three = two[:-1] * width + small[2:]
    grams = [(text[solid], small[solid]), (text[:-1][solid[:-1]], two[solid[:-1]]),
             (text[1:][solid[1:] & ~solid[:-1]], two[solid[1:] & ~solid[:-1]]),
             (text[1:-1][solid[1:-1]], three[solid[1:-1]])]
    key = np.concatenate([t * width**3 + g for t, g in grams])
    key.sort()
    begin = np.flatnonzero(np.diff(key, prepend=-1))
    count = np.diff(begin, append=len(key))
    text, gram = np.divmod(key[begin], width**3)
    points = np.concatenate(([0], alphabet)).astype(np.int64)
    wide = (points[gram // width**2] << 42) + (points[gram // width % width] << 21) + points[gram % width]
    return text, wide, count


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> DataFrame:
    """The ``size`` most frequent n-grams of each language: (lang, gram, place).

    ``docs`` has (text, lang); rows with a null in either teach nothing.  Equal
    counts rank by n-gram.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            langs = batch["lang"].dictionary_encode()
            text, gram, times = ngram_counts(batch["text"])
            lang = langs.indices.to_numpy()[text]
            order = np.lexsort((gram, lang))
            lang, gram, times = lang[order], gram[order], times[order]
            new = np.flatnonzero((np.diff(lang, prepend=-1) != 0) | (np.diff(gram, prepend=-1) != 0))
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang[new])), pa.array(gram[new]),
                 pa.array(np.add.reduceat(times, new) if len(new) else times)], names=["lang", "gram", "times"])

    counts = (docs.where("text is not null and lang is not null").select("text", "lang")
              .mapInArrow(count, "lang string, gram long, times long")
              .groupBy("lang", "gram").agg(F.sum("times").alias("times")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram")) - 1
    return counts.withColumn("place", place).where(F.col("place") < size).select("lang", "gram", "place")


def identify(docs: DataFrame, profiles: DataFrame, size: int = PROFILE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, by its ``text`` alone.

    The score is 1 less the mean rank distance as a share of the greatest one.
    A null text, one without letters, or an empty set of profiles gives
    ``und`` and score 0.  Equal distances go to the first language by name.
    Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    # One profile of fixed size per language: small however large the corpus.
    rows = sorted((r["lang"], r["gram"], r["place"]) for r in profiles.collect())
    known: dict[str, tuple] = {}
    for lang in sorted({r[0] for r in rows}):
        own = [r for r in rows if r[0] == lang]
        known[lang] = (np.array([r[1] for r in own]), np.array([r[2] for r in own]))
    names = pa.array([*known, UNKNOWN], pa.string())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            n = batch.num_rows
            text, gram, times = ngram_counts(batch["text"])
            order = np.lexsort((gram, -times, text))
            text, gram = text[order], gram[order]
            place = np.arange(len(text)) - np.searchsorted(text, text)
            top = place < size
            text, gram, place = text[top], gram[top], place[top]
            held = np.bincount(text, minlength=n)
            apart = np.full((len(known) + 1, n), np.inf)
            for i, (grams, places) in enumerate(known.values()):
                at = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
                off = np.where(grams[at] == gram, np.abs(places[at] - place), size)
                apart[i] = np.bincount(text, off, n) / np.maximum(held, 1) / size
            best = apart.argmin(axis=0)
            best[held == 0] = len(known)
            score = 1 - np.minimum(apart[best, np.arange(n)], 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, names.take(pa.array(best)), pa.array(score)],
                names=[*batch.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{schema}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    profiles = learn_profiles(docs.where(fifth != 0))
    inputs = docs.select("doc_id", F.coalesce(fifth == 0, F.lit(False)).alias("held_out"), "text")
    return identify(inputs, profiles).select("doc_id", "held_out", "lang_pred", "score")
