"""Allow or block pages by their URL: rules first, else boosted trees on lexical features.

The trees are trained from labelled URLs. Without hand-made labels, a URL counts as unwanted if
its host contains one of a few telling words; the trees only see lengths, ratios and counts, so they
also recognise such hosts by form. Everything runs as SQL expressions and Spark ML.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.frames import let, read_table, stored

TRAINING_ROWS = 20_000  # the trees are fitted on at most this many different labelled URLs
UNWANTED_WORDS = ("casino", "bets", "poker", "adult", "porn", "spam", "viagra")
FEATURES = ("url_length", "host_length", "path_depth", "host_labels", "digit_ratio", "hyphens", "parameters",
            "host_entropy", "suffix_share", "suffix_unwanted")


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty for a null URL or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract("url", pattern, i), F.lit("")) for i in (1, 2))
    return pages.withColumns({"host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase), "path": path})


def matching_rule(rules: tuple[Rule, ...], result: str) -> Column:
    """The longest fitting rule of a host and path, or its verdict; null if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(str(rule) if result == "rule" else rule.verdict)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    def bits(chars: Column) -> Column:
        shares = F.transform(F.array_distinct(chars), lambda c: 1 - F.size(F.array_remove(chars, c)) / F.size(chars))
        return F.aggregate(shares, F.lit(0.0), lambda total, share: total - share * F.log2(share))

    return F.when(text == "", 0.0).otherwise(let(F.split(text, ""), bits))


def with_lexical_features(pages: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the columns of ``FEATURES``; ``suffixes`` has the statistics of host endings."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")

    def count(text: Column, chars: str) -> Column:
        return F.char_length(text) - F.char_length(F.translate(text, chars, ""))

    return (pages.withColumn("__suffix", F.substring_index("host", ".", -2))
            .join(suffixes, F.col("__suffix") == F.col("suffix"), "left")
            .withColumns({
                "url_length": F.char_length(url), "host_length": F.char_length(host), "path_depth": count(path, "/"),
                "host_labels": count(host, "."), "hyphens": count(host, "-"), "parameters": count(url, "=&"),
                "digit_ratio": count(url, string.digits) / F.greatest(F.char_length(url), F.lit(1)),
                "host_entropy": _entropy(host),
                "suffix_share": F.coalesce("suffix_share", F.lit(0.0)),
                "suffix_unwanted": F.coalesce("suffix_unwanted", F.lit(0.0)),
            }).drop("__suffix", "suffix"))


def suffix_statistics(labelled: DataFrame) -> DataFrame:
    """(suffix, suffix_share, suffix_unwanted): how common each two-part host ending is, and its share of unwanted URLs."""
    counts = labelled.groupBy(F.substring_index("host", ".", -2).alias("suffix")).agg(
        F.count(F.lit(1)).alias("urls"), F.avg("label").alias("suffix_unwanted"))
    total = counts.agg(F.sum("urls").alias("all_urls"))
    return counts.join(F.broadcast(total)).select("suffix", (F.col("urls") / F.col("all_urls")).alias("suffix_share"), "suffix_unwanted")


def label_by_words(pages: DataFrame, words: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """Add label: 1.0 if the host contains one of the words, else 0.0."""
    return pages.withColumn("label", F.col("host").rlike("|".join(words)).cast("double"))


def score_urls(pages: DataFrame, labelled: DataFrame, training_rows: int = TRAINING_ROWS, seed: int = 5) -> DataFrame:
    """Add ``unwanted``, the probability that a page with host and path is unwanted.

    ``labelled`` has url, host, path and label (0.0 or 1.0). Its statistics use all rows; the trees
    are fitted on at most ``training_rows`` different URLs, chosen by a hash. The rarer class gets up to half
    of them, and weights restore the share of each class. If only one class occurs, every page gets that
    class; without any label, 0.0.
    """
    suffixes = stored(suffix_statistics(labelled), "url_suffixes")
    urls = stored(labelled.select("url", "host", "path", "label").distinct(), "labelled_urls")
    totals = sorted((row["count"], row["label"]) for row in urls.groupBy("label").count().collect())
    if len(totals) < 2:
        return pages.withColumn("unwanted", F.lit(float(totals[0][1] if totals else 0.0)))
    (fewer, rare), (more, common) = totals
    rare_rows = min(fewer, training_rows // 2)
    rare_part, common_part = (
        urls.where(F.col("label") == label).orderBy(F.xxhash64(F.lit(seed), "url"), "url").limit(rows)
        .withColumn("weight", F.lit(total / min(total, rows)))
        for label, total, rows in ((rare, fewer, rare_rows), (common, more, training_rows - rare_rows)))
    sample = with_lexical_features(rare_part.unionByName(common_part), suffixes)
    sample = stored(sample.select(*FEATURES, "label", "weight").coalesce(2), "url_sample")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="__features")
    trees = GBTClassifier(featuresCol="__features", labelCol="label", weightCol="weight", maxIter=10, maxDepth=4, stepSize=0.3, seed=seed)
    trees.setPredictionCol("__class").setRawPredictionCol("__raw").setProbabilityCol("__probability")
    model = trees.fit(assembler.transform(sample))
    scored = model.transform(assembler.transform(with_lexical_features(pages, suffixes)))
    return scored.withColumn("unwanted", vector_to_array("__probability")[1]).select(*pages.columns, "unwanted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each page, by the longest fitting rule, else by the trees."""
    pages = with_url_parts(read_table(spark, data_dir, "pages").select("page_id", "url"))
    learned = F.when(F.col("unwanted") > 0.5, "block").otherwise("allow")
    return score_urls(pages, label_by_words(pages)).select(
        "page_id", "host", "path", matching_rule(RULES, "rule").alias("rule"),
        F.coalesce(matching_rule(RULES, "verdict"), learned).alias("verdict"), "unwanted")
