"""Quality rules for documents, in Spark expressions only.

Two base rules catch short and self-repeating texts.  The others compare a
document with good documents of its own language: the shares of character
classes, and the shares of the language's commonest words.  The comparison is
the Jensen-Shannon distance (0 equal, 1 disjoint).  Texts too short for stable
shares are not compared, nor are those of a language without good documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.tables import GAP, table
from offerlens.operators.joins import broadcast_if_small

# Characters of each class, besides a-z; signs and the rest are counted apart.  Letters are those but capitals.
CLASS_PATTERNS = {"letter": r"[\p{L}\p{M}]", "upper": r"\p{Lu}", "digit": r"\p{Nd}", "gap": r"\s",
                  "mark": r"[.,;:!?'\"()\-]"}
SIGNS = "#*$%&|<>"
# One of these at the end of a word does not make it another one, nor does its case.
WORD_ENDS = ".,;:!?"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
RUN = 8
COMMON_WORDS = 20
MAX_BROADCAST_IDS = 2_000_000  # of good documents; more are joined by shuffle
MIN_GOOD_DOCUMENTS = 25  # of one language, for it to have a reference
MIN_CHARACTERS_COMPARED = 200
MIN_WORDS_COMPARED = 100
MAX_CLASS_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.3


@dataclass(frozen=True)
class Reference:
    """Ordinary prose of a language: its commonest words with their shares, and shares of character classes.

    Each list of shares ends with the share of all the rest.
    """

    words: list[str]
    word_shares: list[float]
    class_shares: list[float]


def words_of(text: Column) -> Column:
    """Words of a text as an array; null and blank texts give an empty one."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def with_repeated_words(docs: DataFrame, words: str, into: str, run: int = RUN) -> DataFrame:
    """Add the number of words inside runs of ``run`` words that occur twice or more in the same text.

    ``run`` is a power of two.

    Steps are columns of their own: an expression inside a lambda would be
    computed again for every word.
    """
    docs = docs.withColumn("_runs", F.transform(words, lambda w: F.xxhash64(w)))
    length = 1
    while length < run:  # runs of 1, 2, 4 and 8 words, each from two of half the length
        docs = docs.withColumn("_runs", _with_following("_runs", length))
        length *= 2
    docs = docs.withColumn("_runs", F.slice("_runs", F.lit(1), F.greatest(F.size(words) - (run - 1), F.lit(0))))
    # Equal runs stand together once sorted.  Most texts have none and skip it.
    unique = F.size(F.array_distinct("_runs")) == F.size("_runs")
    placed = F.zip_with("_runs", F.sequence(F.lit(1), F.size("_runs")),
                        lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    docs = docs.withColumn("_sorted", F.when(~unique, F.sort_array(placed)))
    n = F.size("_sorted")
    twice = F.zip_with(F.slice("_sorted", F.lit(1), n - 1), F.slice("_sorted", F.lit(2), n - 1),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull()))))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(-run).alias("last")),
        lambda s, p: F.struct((s["n"] + F.least(F.lit(run), p - s["last"])).alias("n"), p.alias("last")),
        lambda s: s["n"])
    return docs.withColumn(into, F.when(F.col("_sorted").isNull(), F.lit(0)).otherwise(covered))


def _with_following(hashes: str, step: int) -> Column:
    """Each hash combined with the one ``step`` places on."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def js_distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, base 2, of two arrays of shares; null if either is."""
    def half(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, reference, lambda p, q: half(p, q) + half(q, p))
    total = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2
    return F.sqrt(F.when(total < 0, 0.0).otherwise(total))  # rounding may lead below 0


def _with_class_counts(docs: DataFrame) -> DataFrame:
    """Add ``_classes``: characters of ``_body`` in each class, signs last, and their number ``_signs``."""
    body = F.col("_body")
    docs = docs.withColumns({
        "_signs": sum((_count(body, s) for s in SIGNS[1:]), _count(body, SIGNS[0])),
        # What is left without plain letters and spaces is short, and cheap to count in.
        "_rest": F.regexp_replace(body, "[a-z ]+", ""), "_spaces": _count(body, " ")})
    rest = {name: F.regexp_count("_rest", F.lit(pattern)) for name, pattern in CLASS_PATTERNS.items()}
    rest["letter"] += F.length(body) - F.length("_rest") - F.col("_spaces") - rest["upper"]
    rest["gap"] += F.col("_spaces")
    return docs.withColumn("_classes", F.array(*rest.values(), "_signs"))


def measure_references(docs: DataFrame, labels: DataFrame) -> dict[str, Reference]:
    """References of each language from good documents.

    ``docs`` has (doc_id, text, lang), and ``labels`` (doc_id, quality) with 1
    for good ones.  They are measured on all of these.  A language with fewer
    than ``MIN_GOOD_DOCUMENTS`` has none.
    """
    # Ids alone travel to the texts, unless there are very many.
    labelled = broadcast_if_small(labels.where("quality = 1").select("doc_id").distinct(), MAX_BROADCAST_IDS)
    good = (docs.where("lang is not null and text is not null").join(labelled, "doc_id", "left_semi")
            .select("lang", F.col("text").alias("_body"), words_of(F.col("text")).alias("_words")))
    good = _with_class_counts(good).select(
        "lang", "_words", "_classes", F.length("_body").alias("_length"), F.size("_words").alias("_n"))
    n_classes = len(CLASS_PATTERNS) + 1
    totals = good.groupBy("lang").agg(
        F.count("*").alias("docs"), F.sum("_n").alias("words"), F.sum("_length").alias("length"),
        F.array(*[F.sum(F.get("_classes", F.lit(i))) for i in range(n_classes)]).alias("classes"))
    totals = totals.where((F.col("docs") >= MIN_GOOD_DOCUMENTS) & (F.col("words") > 0))
    plain = F.regexp_replace(F.lower("word"), f"[{WORD_ENDS}]$", "")
    counts = (good.select("lang", F.explode("_words").alias("word")).select("lang", plain.alias("word")).where("word <> ''")
              .groupBy("lang", "word").agg(F.count("*").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    common = (counts.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS).groupBy("lang")
              .agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("common")))
    # One row per language with enough good documents.
    return {r.lang: Reference([c.word for c in r.common], _shares([c.n for c in r.common], r.words),
                              _shares(r.classes, r.length)) for r in totals.join(common, "lang").collect()}


def _shares(counts: list[int], total: int) -> list[float]:
    shares = [n / total for n in counts]
    return [*shares, max(1.0 - sum(shares), 0.0)]


def quality_measures(docs: DataFrame, references: dict[str, Reference]) -> DataFrame:
    """Add a struct column ``quality`` with every measure to ``docs`` (text, lang and others).

    A null text has no words.  Distances are null for texts too short to
    compare and for languages without a reference, null included.
    """
    # Each step is a column of its own, so Spark computes it once per text.
    out = docs.withColumns({"_body": F.coalesce("text", F.lit("")), "_words": words_of(F.col("text"))})
    out = _with_class_counts(with_repeated_words(out, "_words", "_repeated"))
    lines = F.filter(F.split("_body", "\n"), lambda s: F.regexp_like(s, F.lit(r"[^\x20\x09-\x0D]")))
    kind = "struct<words: array<string>, word_shares: array<double>, class_shares: array<double>>"
    known = [x for lang, r in references.items() for x in (F.lit(lang), F.struct(
        F.array(*[F.lit(f" {w} ") for w in r.words]).alias("words"), _doubles(r.word_shares).alias("word_shares"),
        _doubles(r.class_shares).alias("class_shares")))]
    reference = F.try_element_at(F.create_map(*known), F.col("lang")) if known else F.lit(None)
    # The words that references name, between two spaces each: a short text to count them in.
    named = [w + end for r in references.values() for w in r.words for end in ("", *WORD_ENDS)]
    hits = F.filter("_words", lambda w: F.lower(w).isin(named))
    hits = F.concat(F.lit(" "), F.translate(F.lower(F.array_join(hits, "  ")), WORD_ENDS, ""), F.lit(" "))
    out = out.withColumns({"_lines": lines, "_reference": reference.cast(kind), "_hits": hits})
    length, n_words = F.length("_body"), F.size("_words")
    compared = F.when(n_words >= MIN_WORDS_COMPARED, F.transform("_reference.words", lambda w: (
        F.octet_length("_hits") - F.octet_length(F.replace("_hits", w, F.lit("")))) / F.octet_length(w)))
    out = out.withColumn("_common", compared)
    out = out.withColumns({"_common": _with_rest("_common", n_words), "_classes": _with_rest("_classes", length)})
    measures = F.struct(
        n_words.cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("_signs").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.col("_repeated").cast("long").alias("n_repeat_words"),
        F.when(length >= MIN_CHARACTERS_COMPARED, js_distance(F.col("_classes"), F.col("_reference.class_shares")))
        .alias("class_distance"),
        js_distance(F.col("_common"), F.col("_reference.word_shares")).alias("word_distance"))
    # A generated column: filters on it stay above, and do not repeat its expressions.
    return out.select(*docs.columns, F.explode(F.array(measures)).alias("quality"))


def _doubles(values: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _with_rest(counts: str, total: Column) -> Column:
    """Shares of ``total``, with what the counts leave of it at the end; null for null counts."""
    shares = F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))
    return F.concat(shares, F.array(F.greatest(
        F.lit(1.0) - F.aggregate(shares, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))))


def _count(text: Column, part: str) -> Column:
    """Occurrences of ``part`` in a text, as it shrinks when they are taken out."""
    return ((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))) / len(part)).cast("int")


def judge_quality(docs: DataFrame, references: dict[str, Reference]) -> DataFrame:
    """(row, measures..., base_failed, kept) for every row of ``docs`` (text, lang and others).

    ``row`` is the input row as a struct, so its column names cannot clash.
    Null, empty and short texts fail the base rules.  A text whose language has
    no reference, or is null, is judged by the base rules alone.  Repeated rows
    are judged alike; an empty table gives an empty result.
    """
    judged = quality_measures(docs.select(F.struct("*").alias("row"), "text", "lang"), references)
    judged = judged.select("row", "quality.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    near = ((F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE)
            & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & near)


def corpus_references(spark: SparkSession, data_dir: str) -> dict[str, Reference]:
    """References from the labelled documents of a data folder."""
    return measure_references(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judge_quality(docs, corpus_references(spark, data_dir)).select("row.doc_id", "*").drop("row")
