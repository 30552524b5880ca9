"""Mix sources of documents to target weights.

Every document gets a random key, a hash of its id and text.  Within a source
the documents stand in key order; sums of sizes over key ranges, then over the
one range that holds the cut, say where a source's word budget ends.  Only
that range is sorted, so no task sees a whole source.  Budgets above a
source's size repeat the source in whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.tables import WORD, stored, table, word_count
from offerlens.operators.joins import broadcast_if_small

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_EPOCHS = 2
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has (source, source_size), one row per source.  Sources in code
    point order, null last, get ``weights`` in turn and split ``share`` times
    all words by weight; a target stops at ``max_epochs`` times its source and
    the excess goes to the others by weight.  Adds ``target`` (double).
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))) + 1)
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("most", F.col("source_size") * float(max_epochs)))
    # Sources reach their limit in order of limit / weight.  The level is the
    # words per unit of weight once all sources before this one are full.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.sum("most").over(order) - F.col("most")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight")
    level = (F.sum("source_size").over(everything) * share - full_before) / open_weight
    levels = ranked.withColumn("level", level)
    common = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return (levels.withColumn("common", common)
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("common") * F.col("weight"), F.col("most"))).alias("target")))


def mixing_plan(sized: DataFrame, **targets) -> DataFrame:
    """Where each source is cut.

    ``sized`` has (source, size, key), one row per document.  Returns per
    source its size and target, the whole ``epochs``, and the ``cut`` key:
    documents below it are taken once more, those at it give ``cut_words``.
    """
    part = F.shiftright("key", 64 - RANGE_BITS)
    ranges = stored(sized.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words")))
    sources = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)
    sources = stored(
        sources.withColumn("epochs", F.when(F.col("source_size") > 0,
                                            F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)))
        .withColumn("rest", F.floor(F.col("target") - F.col("epochs") * F.col("source_size"))))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("part"))
    cut_range = (ranges.withColumn("before", upto - F.col("words")).alias("r")
                 .join(broadcast_if_small(sources.select(F.col("source").alias("s"), "rest"), 100_000),
                       F.col("source").eqNullSafe(F.col("s")))
                 .where("before <= rest and rest < before + words")
                 .select("s", F.col("part").alias("cut_part"), (F.col("rest") - F.col("before")).alias("left")))
    inside = (sized.withColumn("part", part)
              .join(broadcast_if_small(cut_range, 100_000),
                    F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("cut_part")))
              .groupBy("s", "left", "key").agg(F.sum("size").alias("words"), F.count("*").alias("same")))
    running = F.sum("words").over(Window.partitionBy("s").orderBy("key"))
    cuts = (inside.withColumn("before", running - F.col("words"))
            .where("before <= left and left < before + words")
            .select("s", F.col("key").alias("cut"),
                    F.floor((F.col("left") - F.col("before")) / F.col("same")).alias("cut_words")))
    return (sources.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left")
            .select(F.col("source").alias("mix_source"), "source_size", "target", "epochs", "cut", "cut_words"))


def random_key(doc_id: Column, text: Column, seed: int = 7) -> Column:
    """A document's place in its source's random order, the same on every run."""
    return F.xxhash64(F.lit(seed), doc_id, text)


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                **targets) -> DataFrame:
    """Words taken of each document: (row, size, source_size, target, epochs, taken).

    ``row`` is the input row as a struct, so its column names cannot clash.
    A null text has size 0 and gives nothing; a null source is a source of its
    own, last in order.  Rows equal in id and text share a cut evenly.  An
    empty table gives an empty result.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col(source).alias("in_source"),
                        word_count(F.col(text)).alias("size"), random_key(F.col(doc_id), F.col(text)).alias("key"))
    sized = stored(keyed.select(F.col("in_source").alias("source"), "size", "key"))
    plan = broadcast_if_small(stored(mixing_plan(sized, **targets)), 100_000)
    once_more = (F.when(F.col("key") < F.col("cut"), F.col("size"))
                 .when(F.col("key") == F.col("cut"), F.least("cut_words", "size")).otherwise(F.lit(0)))
    return (keyed.join(plan, F.col("in_source").eqNullSafe(F.col("mix_source")))
            .select("row", "size", "source_size", "target", "epochs",
                    (F.col("epochs") * F.col("size") + once_more).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``docs`` with a row for each time a document is taken.

    The document at a source's cut gives its first words, joined by spaces.
    """
    text = options.get("text", "text")
    mixed = mix_sources(docs, **options)
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(F.lit(0)).cast("int")
    part = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(F.lit(0)).cast("int")
    words = F.regexp_extract_all(F.col(f"row.{text}"), F.lit(f"({WORD})"))
    copies = F.concat(
        F.array_repeat(F.col(f"row.{text}"), whole),
        F.when(part > 0, F.array(F.array_join(F.slice(words, 1, part), " "))).otherwise(F.array().cast("array<string>")))
    return (mixed.withColumn("copy", F.explode(copies))
            .select(*[F.col("copy").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns]))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents, 1.5 times their size, takes of each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("row.doc_id", "size", "source_size", "target", "taken")
