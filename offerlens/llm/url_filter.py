"""Filter URLs by host and path rules, and by a learned model where no rule fits.

The model is a gradient-boosted tree ensemble over lexical features of the
URL: lengths, depth, digits, entropy, parameters, and how often URLs with the
same host suffix were blocked.  It learns from labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.tables import stored, table

# (verdict, host, path): a rule fits its host and all subdomains.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/"))
SAMPLE = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "hyphens",
            "entropy", "n_params", "has_fragment", "is_https", "suffix_rate"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest fitting rule as a struct (rule, verdict), else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features of ``url``, ``host`` and ``path``, but for the suffix rate; a null url counts as empty."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))

    def share(c: Column) -> Column:
        return (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size

    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda total, c: total - F.when(c != "", share(c) * F.log2(share(c))).otherwise(0.0))
    features = {
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "host_depth": F.regexp_count("host", F.lit(r"\.")), "path_depth": F.regexp_count("path", F.lit("/")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size, "hyphens": F.regexp_count("host", F.lit("-")),
        "entropy": entropy, "n_params": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "has_fragment": F.contains(url, F.lit("#")), "is_https": F.startswith(url, F.lit("https:"))}
    return urls.withColumns({name: value.cast("double") for name, value in features.items()}
                            | {"suffix": F.substring_index("host", ".", -1)})


def train_url_model(labelled: DataFrame, sample: int = SAMPLE) -> tuple[PipelineModel | None, dict[str, float], float]:
    """Fit on at most ``sample`` rows of (url, host, path, blocked), the same ones on every run.

    Returns the model, the blocked share by host suffix, and the share of all.
    There is no model if fewer than two rows or only one kind are labelled.
    """
    rows = stored(lexical_features(labelled).orderBy(F.xxhash64("url"), "url").limit(sample))
    share = {r["suffix"]: (r["blocked"], r["n"]) for r in
             rows.groupBy("suffix").agg(F.sum("blocked").alias("blocked"), F.count("*").alias("n")).collect()}
    total = sum(n for _, n in share.values())
    blocked = sum(b for b, _ in share.values())
    mean = blocked / total if total else 0.0
    # Suffixes with few URLs lean towards the overall share.
    rates = {suffix: (b + 10 * mean) / (n + 10) for suffix, (b, n) in share.items()}
    if not 0 < blocked < total:
        return None, rates, mean
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
              GBTClassifier(labelCol="blocked", maxIter=12, maxDepth=4, stepSize=0.3, subsamplingRate=0.8, seed=5)]
    return Pipeline(stages=stages).fit(_with_rate(rows, rates, mean).coalesce(8)), rates, mean


def _with_rate(urls: DataFrame, rates: dict[str, float], mean: float) -> DataFrame:
    spark = urls.sparkSession
    known = spark.createDataFrame(list(rates.items()), "suffix string, suffix_rate double")
    return (urls.join(F.broadcast(known), "suffix", "left")  # at most one row per sampled URL
            .withColumn("suffix_rate", F.coalesce("suffix_rate", F.lit(mean))))


def judge_urls(pages: DataFrame, rules: tuple = RULES, labelled: DataFrame | None = None,
               sample: int = SAMPLE) -> DataFrame:
    """(page_id, url, host, path, rule, verdict) of every row of ``pages`` (page_id, url).

    ``labelled`` has (url, blocked 0 or 1); without it the URLs that a rule
    decides teach the model.  If those are all of one kind, or there are none,
    the rest gets the more frequent verdict, ``allow`` when even.  A null url
    is judged as an empty one.  Repeated rows each get a result.
    """
    def parted(urls: DataFrame) -> DataFrame:
        host, path = url_parts(F.col("url"))
        return urls.withColumn("host", host).withColumn("path", path)

    urls = parted(pages.select("page_id", "url")).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        teaching = urls.where("found is not null").select(
            "url", "host", "path", (F.col("found.verdict") == "block").cast("double").alias("blocked"))
    else:
        teaching = parted(labelled.select("url", F.col("blocked").cast("double"))).where("url is not null and blocked is not null")
    model, rates, mean = train_url_model(teaching, sample)
    if model is None:
        judged = urls.withColumn("prediction", F.lit(float(mean > 0.5)))
    else:
        judged = model.transform(_with_rate(lexical_features(urls), rates, mean))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("page_id", "url", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", learned).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the model that the rules' URLs teach."""
    return judge_urls(table(spark, data_dir, "pages")).drop("url")
