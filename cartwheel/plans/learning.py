"""Training sets and boosted-tree models.

Splits and samples are decided by a seeded hash of the row's keys, so they do not depend
on partitioning, task retries or row order. Models are Spark ML ``GBTClassifier``
pipelines; the feature order is recorded with the model so scoring uses the same vector.
"""

from __future__ import annotations

import json
import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import config
from cartwheel.functions.aggregates import count_where, safe_ratio

HASH_BUCKETS = 1_000_000
# Training rows per partition for the tree fits (about 40 MB of dense vectors at 1,300 features).
ROWS_PER_PARTITION = 4_000
LINEAR_PENALTY = 0.001


def unit_hash(keys: list[str], seed: int, salt: str = "") -> Column:
    """A number in [0, 1) from a seeded hash of the key columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(HASH_BUCKETS)) / F.lit(float(HASH_BUCKETS))


def class_balance(rows: DataFrame, label: str = "label") -> DataFrame:
    """Positives, negatives and positives / negatives (NULL without negatives)."""
    counts = rows.agg(count_where(F.col(label) == 1).alias("positives"),
                      count_where(F.col(label) == 0).alias("negatives"))
    return counts.select("positives", "negatives",
                         safe_ratio(F.col("positives"), F.col("negatives")).alias("ratio"))


def holdout_split(rows: DataFrame, keys: list[str], fraction: float = config.HOLDOUT_FRACTION,
                  seed: int = config.DEFAULT_SEED) -> DataFrame:
    """Adds ``holdout``: true for about ``fraction`` of the rows, chosen by key hash."""
    return rows.withColumn("holdout", unit_hash(keys, seed, "holdout") < F.lit(fraction))


def rebalance(rows: DataFrame, keys: list[str], repeat_positives: int = 16, keep_negatives: float = 0.15,
              seed: int = config.DEFAULT_SEED, label: str = "label") -> DataFrame:
    """Each positive repeated ``repeat_positives`` times; each negative kept with probability
    ``keep_negatives`` by key hash."""
    positives = (rows.where(F.col(label) == 1)
                 .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(repeat_positives)))).drop("_copy"))
    negatives = rows.where(F.col(label) == 0).where(unit_hash(keys, seed, "negatives") < F.lit(keep_negatives))
    return positives.unionByName(negatives)


def feature_columns(matrix: DataFrame, exclude=("user_id", "sku_id", "label", "holdout")) -> list[str]:
    """Numeric columns of a matrix in their order, keys and label excluded."""
    numeric = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)
    return [f.name for f in matrix.schema.fields if f.name not in exclude and isinstance(f.dataType, numeric)]


def fit_gbt(train: DataFrame, features: list[str], params: dict, seed: int = config.DEFAULT_SEED,
            label: str = "label") -> PipelineModel:
    """Assemble the listed features and fit a boosted-tree classifier with logistic loss.

    Every boosting round runs a few jobs over all partitions, so the rows are spread over
    as many partitions as their size needs (``ROWS_PER_PARTITION`` each) and no more. The fit
    reads its rows several times; they are assembled to vectors once and kept on disk until it ends."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol=label, lossType="logistic", seed=seed, **params)
    data = assembler.transform(train).select("features", F.col(label).cast("double").alias(label)).persist(StorageLevel.DISK_ONLY)
    partitions = max(1, math.ceil(data.count() / ROWS_PER_PARTITION))
    model = PipelineModel([assembler, gbt.fit(data.repartition(partitions))])
    data.unpersist()
    return model


def fit_linear(train: DataFrame, features: list[str], label: str = "label") -> PipelineModel:
    """A linear model with logistic loss over features that are scaled to [0, 1] already."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    linear = LogisticRegression(featuresCol="features", labelCol=label, regParam=LINEAR_PENALTY, standardization=False)
    return Pipeline(stages=[assembler, linear]).fit(train.select(*features, F.col(label).cast("double").alias(label)))


def linear_weights(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """The weight of every feature of a linear model, and its constant term as ``(intercept)``."""
    assembler, linear = model.stages
    rows = [(name, float(w)) for name, w in zip(assembler.getInputCols(), linear.coefficients)]
    return spark.createDataFrame([*rows, ("(intercept)", float(linear.intercept))], "feature string, weight double")


def score(model: PipelineModel, matrix: DataFrame, keys: list[str], extra: list[str] = ()) -> DataFrame:
    """Purchase probability per row of a matrix."""
    scored = model.transform(matrix)
    return scored.select(*keys, *extra, vector_to_array("probability")[1].alias("score"))


def logloss_curve(model: PipelineModel, sets: dict[str, DataFrame], label: str = "label") -> DataFrame:
    """Mean log loss per boosting round for each named set of rows.

    Spark's logistic loss is twice the usual log loss, so it is halved."""
    assembler, gbt = model.stages[0], model.stages[-1]
    assert isinstance(gbt, GBTClassificationModel)
    spark = next(iter(sets.values())).sparkSession
    rows = []
    for name, frame in sets.items():
        data = assembler.transform(frame.select(*assembler.getInputCols(), F.col(label).cast("double").alias("label")))
        losses = gbt.evaluateEachIteration(data)
        rows += [(i + 1, name, float(v) / 2.0) for i, v in enumerate(losses)]
    schema = T.StructType([T.StructField("round", T.IntegerType()), T.StructField("set", T.StringType()),
                           T.StructField("logloss", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def feature_importance(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """Features by importance (normalised to sum 1), rank 1 first, ties by name."""
    assembler, gbt = model.stages[0], model.stages[-1]
    weights = gbt.featureImportances.toArray()
    names = assembler.getInputCols()
    ordered = sorted(zip(names, (float(w) for w in weights)), key=lambda x: (-x[1], x[0]))
    total = sum(w for _, w in ordered) or 1.0
    rows = [(name, w / total, i + 1) for i, (name, w) in enumerate(ordered)]
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType()),
                           T.StructField("rank", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def feature_order(model: PipelineModel) -> list[str]:
    return list(model.stages[0].getInputCols())


def feature_order_json(model: PipelineModel) -> str:
    return json.dumps(feature_order(model))
