"""Mix sources to target weights by repeating documents a Poisson number of times.

Each document's count is drawn by inverting the Poisson distribution at a uniform number hashed
from its id and content, so a re-run or a recomputed task repeats the same documents equally often.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cartwheel.llm.frames import read_table, stored

EXPONENT = 0.7  # default weight of a source: its number of documents to this power
LARGEST_MEAN = 8.0  # larger means are drawn as sums of independent draws


@F.pandas_udf(ArrayType(DoubleType()))
def poisson_steps(mean: pd.Series) -> pd.Series:
    """P(count <= k) for k = 0, 1, ... up to where the rest is below double precision."""
    counts = np.arange(1, 64)
    return mean.map(lambda m: np.exp(-m) * np.cumprod(np.concatenate([[1.0], m / counts]))).map(np.cumsum)


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, exponent: float = EXPONENT) -> DataFrame:
    """(source, rate): mean repetitions that give each source its target share at an unchanged total.

    ``weights`` (source, weight) sets the shares, scaled to sum to 1 over the sources present; a
    source without a positive weight gets rate 0. By default shares follow counts to ``exponent``,
    which lifts small sources and lowers a dominant one. A null source is a source of its own.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("docs"))
    if weights is None:
        shares = counts.withColumn("weight", F.pow("docs", F.lit(exponent)))
    else:
        given = weights.groupBy(F.col("source").alias("given")).agg(F.max("weight").alias("weight"))
        shares = counts.join(given, F.col("source").eqNullSafe(F.col("given")), "left")
    shares = stored(shares.select("source", "docs", F.greatest(
        F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("weight")), "source_shares")
    total = shares.agg(F.sum("docs").alias("all_docs"), F.sum("weight").alias("all_weight"))
    return shares.join(F.broadcast(total)).select("source", F.coalesce(
        F.try_divide(F.col("weight") * F.col("all_docs"), F.col("all_weight") * F.col("docs")), F.lit(0.0)).alias("rate"))


def mix(docs: DataFrame, rates: DataFrame, key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Repeat each row of ``docs`` by its source's rate and shuffle all copies globally.

    Adds ``copy`` (1-based, replacing an input column of that name). Rows that are equal in all columns are
    drawn alike; those with a null key are drawn one by one, told apart by their place in the table. Sources missing from ``rates`` are dropped, as is a document that draws 0.
    The rates are stored first, so the join is broadcast only if their known size is small.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int")
    steps = stored(rates.withColumn("__parts", parts).select(
        F.col("source").alias("__source"), "__parts",
        poisson_steps(F.col("rate") / F.col("__parts")).alias("__steps")), "poisson_steps")

    def draw(part):
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "__drawn", part), 11) * F.lit(2.0**-53)
        return F.size(F.filter("__steps", lambda step: step <= uniform))

    count = F.aggregate(F.sequence(F.lit(1), F.col("__parts")), F.lit(0), lambda total, part: total + draw(part))
    # equal rows are spread too
    place = F.xxhash64(F.lit(seed), F.lit("place"), "__drawn", "__number", "copy")
    numbered = docs.withColumn("__number", F.monotonically_increasing_id())
    drawn = F.xxhash64(*docs.columns, F.when(F.col(key).isNull(), F.col("__number")))
    return (numbered.withColumn("__drawn", drawn).drop("copy").join(steps, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("__count", count).where("__count > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__count"))))
            .withColumn("__place", place)
            .repartition("__place").sortWithinPartitions("__place")
            .select(*[c for c in docs.columns if c != "copy"], "copy"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that small sources gain and dominant ones lose weight, in a shuffled order."""
    docs = read_table(spark, data_dir, "documents")
    return mix(docs, repetition_rates(docs))
