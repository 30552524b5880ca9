"""A training corpus from raw documents: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, data_dir) and returns a table that the next one
reads.  All but the last return the columns of documents, extra ones included.
An empty table passes every stage.  Documents with a null or blank text go in
the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm import mixing, packing, passages, quality, shingle_join
from offerlens.llm.tables import stored, table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
REPEATED_WORDS = 50


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep, judged by the labelled ones of ``data_dir``.

    Null, blank and short texts go.  Repeated rows are judged alike.
    """
    return quality.judge_quality(docs, quality.corpus_references(spark, data_dir)).where("kept").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates.

    Of rows equal in id and text one stays.  Texts without a word are like
    nothing else and stay.
    """
    groups = shingle_join.join_similar(docs, SHINGLE_WORDS, SIMILAR_PERCENT)
    ids = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    first = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy("text_key"))
    return (rows.join(ids, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
            .withColumn("copy", first).where("copy = 1").select("row.*"))


def documents_without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without long passages that occurred earlier; those with nothing left go.

    The first occurrence stays, in the document with the smallest id.  Texts
    without a word have nothing left.  ``n_chars`` follows the new text.
    """
    cut = passages.cut_repeats(docs, window=REPEATED_WORDS).where("n_removed < n_words")
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept_text"))
    return (cut.withColumn("new_text", text)
            .select(*[F.col("new_text").alias(c) if c == "text" else
                      F.length("new_text").cast("long").alias(c) if c == "n_chars" else
                      F.col(f"row.`{c}`").alias(c) for c in docs.columns]))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a null source is a source of its own."""
    return mixing.mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences.

    A null text is one end token; a repeated row is packed as often as it occurs.
    """
    return packing.pack(packing.tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality rules", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("substring dedup", documents_without_repeats),
    ("mixing sources", mixed_sources),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each stored before the next."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
