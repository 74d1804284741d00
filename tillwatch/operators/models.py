"""Learned views of cashier behaviour: test-fail risk and behaviour profiles.

Features are per shop-cashier pair and come only from the sales: check rate,
logged pass rate, sales volume, and the spread of the cashier's category check
rates around their own baseline. Models are Spark ML estimators, so fitting
and scoring run on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import check_counters, ratio
from tillwatch.operators.signals import PAIR, category_stats_from_counters

FEATURES = [
    "check_rate",
    "pass_rate",
    "log_volume",
    "min_category_rate",
    "max_category_gap",
    "known_check_rate",
    "known_pass_rate",
]


def cashier_features(tx: DataFrame) -> DataFrame:
    """Numeric behaviour features per (store_number, user_id) with both keys set.

    Missing rates are filled with neutral values and flagged, so every pair
    gets a full vector.
    """
    keyed = tx.where(F.col("store_number").isNotNull() & F.col("user_id").isNotNull())
    counters = keyed.groupBy(*PAIR, "category").agg(*check_counters())
    categories = category_stats_from_counters(counters).groupBy(*PAIR).agg(
        F.min("category_check_rate").alias("_min_cat"),
        F.max(F.col("baseline_check_rate") - F.col("category_check_rate")).alias("_max_gap"),
    )
    pairs = counters.groupBy(*PAIR).agg(*[F.sum(c).alias(c) for c in ("rows", "check_known", "checks_completed", "pass_known", "passes")])
    joined = pairs.join(categories, PAIR, "left")
    check_rate = ratio("checks_completed", "check_known")
    pass_rate = ratio("passes", "pass_known")
    return joined.select(
        *PAIR,
        F.coalesce(check_rate, F.lit(0.0)).alias("check_rate"),
        F.coalesce(pass_rate, F.lit(1.0)).alias("pass_rate"),
        F.log1p(F.col("rows").cast("double")).alias("log_volume"),
        F.coalesce(F.col("_min_cat"), F.lit(0.0)).alias("min_category_rate"),
        F.coalesce(F.col("_max_gap"), F.lit(0.0)).alias("max_category_gap"),
        check_rate.isNotNull().cast("double").alias("known_check_rate"),
        pass_rate.isNotNull().cast("double").alias("known_pass_rate"),
    )


def test_fail_risk_model(
    tx: DataFrame, tests: DataFrame, pairs: DataFrame, today: DataFrame, holdout_days: int = 180
) -> DataFrame:
    """Fail risk in [0, 1] for each pair of ``pairs`` (store_number, user_id).

    Trained with logistic regression on visits dated before today -
    ``holdout_days`` (label 1 for a failed visit), joined to the features of
    the visited pair; later visits stay unseen for evaluation. Without any visit
    to learn from, every risk is 0.5.
    """
    features = cashier_features(tx)
    cutoff = F.date_sub(F.col("today"), holdout_days)
    visits = (
        tests.where(
            F.col("user_id").isNotNull()
            & F.col("test_purchase_date").isNotNull()
            & F.col("test_purchase_pass").isNotNull()
        )
        .join(F.broadcast(today), F.col("test_purchase_date") < cutoff)
        .select(*PAIR, (~F.col("test_purchase_pass")).cast("double").alias("label"))
    )
    train = visits.join(features, PAIR, "inner").persist()
    if train.isEmpty():
        return pairs.select(*PAIR, F.lit(0.5).alias("fail_risk"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    ).fit(train)
    train.unpersist()
    scored = model.transform(pairs.select(*PAIR).join(features, PAIR, "left").na.fill(0.0, FEATURES))
    return scored.select(*PAIR, vector_to_array("probability")[1].alias("fail_risk"))


def cashier_behaviour_clusters(tx: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Behaviour profile (cluster id) of each shop-cashier pair, with its features."""
    features = cashier_features(tx).persist()
    if features.isEmpty():
        return features.select(*PAIR, F.lit(0).cast("bigint").alias("cluster"), *FEATURES[:5])
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    ).fit(features)
    clustered = model.transform(features)
    return clustered.select(
        *PAIR,
        F.col("cluster").cast("bigint").alias("cluster"),
        "check_rate",
        "pass_rate",
        "log_volume",
        "min_category_rate",
        "max_category_gap",
    )
