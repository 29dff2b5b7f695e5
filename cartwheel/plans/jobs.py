"""End-to-end model jobs: train at one cutoff, score at the next, merge, evaluate.

The training matrix is checkpointed once and reused by every fit that needs it; models,
feature orders, scores and results are written below the shared storage folder.
"""

from __future__ import annotations

import json

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.timecols import as_datetime
from cartwheel.plans import learning, matrices, ranking
from cartwheel.plans import candidates as cand
from cartwheel.session import at_once, path_exists

PAIR_KEYS = ["user_id", "sku_id"]
USER_KEYS = ["user_id"]


def area_under_roc(scored: DataFrame, label: str = "label", score: str = "score") -> float | None:
    """Holdout AUC, or None when the rows hold only one class."""
    classes = scored.select(label).distinct().count()
    if classes < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return evaluator.evaluate(scored.select(F.col(score).cast("double").alias(score),
                                            F.col(label).cast("double").alias(label)))


class PairModelRun:
    """Training matrix, split, model and scoring for the pair model at given cutoffs."""

    def __init__(self, spark: SparkSession, inputs: dict[str, DataFrame], store: str,
                 train_cutoff=config.TRAIN_CUTOFF, scoring_cutoff=config.SCORING_CUTOFF,
                 params: dict | None = None, seed: int = config.DEFAULT_SEED):
        self.spark, self.inputs, self.store = spark, inputs, store
        self.train_cutoff, self.scoring_cutoff = train_cutoff, scoring_cutoff
        self.params = params or config.PAIR_MODEL_PARAMS
        self.seed = seed
        self.common: dict = {}  # user blocks by cutoff that another run needs too
        self._train = self._model = self._scores = None

    def _matrix(self, cutoff, with_labels: bool) -> DataFrame:
        i = self.inputs
        return matrices.pair_matrix(i["actions"], i["shoppers"], i["products"], i["product_comments"], cutoff,
                                    with_labels=with_labels, common=self.common.get(cutoff))

    @property
    def started(self) -> bool:
        return self._train is not None

    @property
    def training_rows(self) -> DataFrame:
        if self._train is None:
            m = learning.holdout_split(self._matrix(self.train_cutoff, True), PAIR_KEYS, seed=self.seed)
            self._train = m.checkpoint(eager=True)
        return self._train

    @property
    def features(self) -> list[str]:
        return learning.feature_columns(self.training_rows)

    @property
    def model(self):
        if self._model is None:
            train = self.training_rows.where(~F.col("holdout"))
            self._model = learning.fit_gbt(train, self.features, self.params, self.seed)
            learning.save_model(self._model, f"{self.store}/pair_model")
            self.spark.createDataFrame([(json.dumps(self.features),)], "features string") \
                .write.mode("overwrite").json(f"{self.store}/pair_model_features")
        return self._model

    def holdout_scores(self) -> DataFrame:
        hold = self.training_rows.where(F.col("holdout"))
        return learning.score(self.model, hold, PAIR_KEYS, ["label"])

    def logloss(self) -> DataFrame:
        rows = self.training_rows
        return learning.logloss_curve(self.model, {"train": rows.where(~F.col("holdout")),
                                                   "holdout": rows.where(F.col("holdout"))})

    def scoring_scores(self) -> DataFrame:
        if self._scores is None:
            model, matrix = at_once(lambda: self.model, lambda: self._matrix(self.scoring_cutoff, False))
            self._scores = learning.score(model, matrix, PAIR_KEYS).checkpoint(eager=True)
        return self._scores

    def importance(self) -> DataFrame:
        return learning.feature_importance(self.model, self.spark)


def linear_baseline(spark: SparkSession, inputs: dict[str, DataFrame], store: str, train_cutoff, scoring_cutoff) -> DataFrame:
    """Pair candidates at the scoring cutoff with their label and the score of a linear model trained at the other cutoff.

    Both scaled matrices and the weights of the features are written to ``store``."""
    i = inputs

    def stored_matrix(cutoff) -> DataFrame:
        matrix = matrices.scaled_pair_matrix(i["actions"], i["shoppers"], i["products"], i["product_comments"], cutoff)
        path = f"{store}/scaled_matrix/{as_datetime(cutoff):%Y-%m-%d}"
        matrix.write.parquet(path)
        return spark.read.schema(matrix.schema).parquet(path)

    train, later = at_once(lambda: stored_matrix(train_cutoff), lambda: stored_matrix(scoring_cutoff))
    return linear_scores(train, later, f"{store}/linear_weights")


def linear_scores(train: DataFrame, later: DataFrame, weights_path: str) -> DataFrame:
    """Score one scaled matrix by a linear model trained on another. When nobody bought in the training rows
    there is nothing to learn: all scores are 0 and no weights are written."""
    if train.where(F.col("label") == 1).isEmpty():
        return later.select(*PAIR_KEYS, "label", F.lit(0.0).alias("score"))
    model = learning.fit_linear(train, learning.feature_columns(train))
    learning.linear_weights(model, later.sparkSession).write.parquet(weights_path)
    return learning.score(model, later, PAIR_KEYS, ["label"])


class UserModelRun:
    """One persisted user matrix shared by the three nested user models."""

    def __init__(self, spark: SparkSession, inputs: dict[str, DataFrame], store: str,
                 train_cutoff=config.TRAIN_CUTOFF, scoring_cutoff=config.SCORING_CUTOFF,
                 params: dict | None = None, seed: int = config.DEFAULT_SEED):
        self.spark, self.inputs, self.store = spark, inputs, store
        self.train_cutoff, self.scoring_cutoff = train_cutoff, scoring_cutoff
        self.params = params or config.USER_MODEL_PARAMS
        self.seed = seed
        self.common: dict = {}  # user blocks by cutoff that another run needs too
        self._train = self._scores = None
        self._models: dict[int, object] = {}

    def _matrix(self, cutoff, with_labels: bool) -> DataFrame:
        i = self.inputs
        return matrices.user_matrix(i["actions"], i["shoppers"], i["products"], cutoff, with_labels=with_labels,
                                    common=self.common.get(cutoff))

    @property
    def started(self) -> bool:
        return self._train is not None

    @property
    def training_rows(self) -> DataFrame:
        if self._train is None:
            m = learning.holdout_split(self._matrix(self.train_cutoff, True), USER_KEYS, seed=self.seed)
            self._train = m.checkpoint(eager=True)
        return self._train

    def feature_sets(self) -> dict[int, list[str]]:
        return matrices.user_feature_sets(self.training_rows)

    def model(self, k: int):
        if k not in self._models:
            train = self.training_rows.where(~F.col("holdout"))
            model = learning.fit_gbt(train, self.feature_sets()[k], self.params, self.seed)
            learning.save_model(model, f"{self.store}/user_model_{k}")
            self._models[k] = model
        return self._models[k]

    def fit_all(self) -> None:
        """Fit the three models at the same time; each has its own seed, so the outcome is that of one after another."""
        self.training_rows
        at_once(*[lambda k=k: self.model(k) for k in (0, 1, 2)])

    def class_balance(self) -> DataFrame:
        return learning.class_balance(self.training_rows)

    def holdout_scores(self) -> DataFrame:
        self.fit_all()
        hold = self.training_rows.where(F.col("holdout"))
        parts = [learning.score(self.model(k), hold, USER_KEYS, ["label"]).select(
            "user_id", F.lit(k).alias("model"), "label", "score") for k in (0, 1, 2)]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def scoring_scores(self) -> DataFrame:
        if self._scores is None:
            _, matrix = at_once(self.fit_all, lambda: self._matrix(self.scoring_cutoff, False).checkpoint(eager=True))
            parts = [learning.score(self.model(k), matrix, USER_KEYS).select("user_id", F.lit(k).alias("model"), "score")
                     for k in (0, 1, 2)]
            self._scores = parts[0].unionByName(parts[1]).unionByName(parts[2]).checkpoint(eager=True)
        return self._scores


def write_scores_csv(scores: DataFrame, path: str, order: list) -> None:
    """Scores as CSV with a header, best first."""
    scores.orderBy(*order).write.mode("overwrite").option("header", True).csv(path)


def pair_job(run: PairModelRun, store: str) -> DataFrame:
    """Score pair candidates at the scoring cutoff, write the scores, and keep each user's
    best catalogue item."""
    scores = run.scoring_scores()
    write_scores_csv(scores, f"{store}/pair_scores_csv", [F.col("score").desc(), "user_id", "sku_id"])
    best = ranking.best_item_per_user(scores, run.inputs["products"]).checkpoint(eager=True)
    write_scores_csv(best, f"{store}/best_items_csv", [F.col("score").desc(), "user_id"])
    return best


def user_jobs(run: UserModelRun, store: str) -> DataFrame:
    run.class_balance().write.mode("overwrite").json(f"{store}/class_balance")
    scores = run.scoring_scores()
    write_scores_csv(scores, f"{store}/user_scores_csv", ["model", F.col("score").desc(), "user_id"])
    return scores


def score_both(pairs: PairModelRun, users: UserModelRun, store: str) -> tuple[DataFrame, DataFrame]:
    """Each user's best item and the user scores, from runs for the same cutoffs that go on at the same time.

    The user blocks that both kinds of model read are computed once."""
    i, cutoffs = users.inputs, (users.train_cutoff, users.scoring_cutoff)
    if not (pairs.started or users.started):
        blocks = at_once(*[lambda c=c: matrices.common_user_blocks(i["actions"], i["shoppers"], i["products"], c) for c in cutoffs])
        pairs.common = users.common = dict(zip(cutoffs, blocks))
    best, scores = at_once(lambda: pair_job(pairs, f"{store}/pair"), lambda: user_jobs(users, f"{store}/user"))
    return best, scores


def submission(pair_best: DataFrame, user_scores: DataFrame, store: str,
               n_users: int = config.TOP_USERS, n_pairs: int = config.TOP_PAIR_USERS) -> DataFrame:
    """Blend the user models, cut the lists, unite them and attach each user's best item."""
    s = {k: user_scores.where(F.col("model") == k).select("user_id", "score") for k in (0, 1, 2)}
    blended = ranking.blend_scores(s[0], s[1], s[2])
    audience = ranking.audience_union(ranking.top_n_users(blended, pair_best, n_users, n_pairs))
    result = ranking.final_recommendations(audience, pair_best).checkpoint(eager=True)
    result.orderBy("user_id").write.mode("overwrite").option("header", True).csv(f"{store}/submission_csv")
    return result


def stored(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


__all__ = ["PairModelRun", "UserModelRun", "pair_job", "user_jobs", "linear_baseline", "score_both", "submission", "area_under_roc",
           "write_scores_csv", "stored", "cand"]
