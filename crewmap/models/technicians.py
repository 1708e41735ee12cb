"""Classify drivers as technicians based on their vehicles and on-call shift counts.

The technician flag normally comes from the staff list. Drivers never matched to an employee are not
flagged and do not appear on the map; a high score identifies likely technicians among them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from crewmap.operators.keyed import last_per_key, lookup_join, aggregate_by_key

_FEATURES = ["company", "make", "model", "fuel_type", "unit_type", "vehicles", "shifts"]
_NUM_HASH_FEATURES = 2**12

# Only enriched drivers have a meaningful label. One in five of them is held out for testing.
_SPLIT_EXPR = """
    CASE WHEN (access_group_short IS NOT NULL AND is_montor IN (0, 1)) IS NOT TRUE THEN 'unlabelled'
         WHEN driver_id % 5 = 0 THEN 'test'
         ELSE 'train' END
"""


def build_driver_features(
    drivers_df: DataFrame, vehicles_df: DataFrame, schedules_df: DataFrame
) -> DataFrame:
    """Return the ``split``, ``label`` and features for each driver. Count features are log-scaled."""
    vehicle_cols = ["make", "model", "fuel_type", "unit_type"]
    latest_vehicle_df = last_per_key(
        vehicles_df.select("driver_id", "last_updated", "vehicle_id", *vehicle_cols),
        "driver_id",
        ["last_updated", "vehicle_id"],
        "count(*) AS vehicles",
    )
    shift_counts_df = aggregate_by_key(
        schedules_df, "external_id", "count(*) AS shifts"
    )
    return lookup_join(
        drivers_df.join(latest_vehicle_df, "driver_id", "left"),
        shift_counts_df,
        "external_id",
    ).selectExpr(
        "driver_id",
        f"{_SPLIT_EXPR} AS split",
        "CAST(is_montor AS DOUBLE) AS label",
        "company",
        *vehicle_cols,
        "log1p(coalesce(vehicles, 0)) AS vehicles",
        "log1p(coalesce(shifts, 0)) AS shifts",
    )


def train(features_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the training split.

    Feature hashing avoids maintaining a vocabulary of makes and models. One featureless row per class
    acts as a prior, so a fleet with few labels or only one class still yields a usable model.
    """
    prior_df = features_df.sparkSession.range(0, 2, 1, 1).selectExpr(
        "CAST(id AS DOUBLE) AS label"
    )
    train_df = features_df.where("split = 'train'").unionByName(
        prior_df, allowMissingColumns=True
    )
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    classifier = LogisticRegression(
        regParam=0.003, standardization=False, maxIter=25, tol=1e-4
    )
    return Pipeline(stages=[hasher, classifier]).fit(train_df)


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict the probability that each driver is a technician."""
    probability = vector_to_array("probability")[1]
    return model.transform(features_df).select(
        "driver_id", "split", "label", probability.alias("score")
    )


def evaluate_scores(scores_df: DataFrame) -> DataFrame:
    """Return the test driver count and ROC AUC. The AUC is null unless both classes are present."""
    test_df = scores_df.where("split = 'test'")
    num_drivers, num_technicians = test_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    auc = "NULL"
    if 0 < num_technicians < num_drivers:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test_df)
    return scores_df.sparkSession.sql(
        f"SELECT {num_drivers}L AS test_drivers, DOUBLE({auc}) AS roc_area"
    )
