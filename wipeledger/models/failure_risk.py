"""Prediction of erasure failure probability from features known before the erasure starts."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions.values import whole_number
from wipeledger.models.training import (
    DEFAULT_CUTOFF,
    fit_linear_model,
    save_model,
    split_by_start,
    build_feature_tokens,
)
from wipeledger.session import materialize, new_scratch_path
from wipeledger.sources.archive import deduplicate_erasures
from wipeledger.sources.tables import load

LOCK_COLUMNS = ["find_my_iphone", "mdm_status"]
CATEGORICAL_COLUMNS = [
    *LOCK_COLUMNS,
    "manufacturer",
    "model",
    "target_type",
    "r_workstation",
]
BATTERY_COLUMNS = ["battery_capacity_health_level", "battery_temperature"]

# A battery gets one indicator feature for each threshold it crosses.
HEALTH_THRESHOLDS_PERCENT = (85, 75, 65, 55)
TEMPERATURE_THRESHOLDS_CELSIUS = (32, 34)


def train_risk_model(erasures: DataFrame) -> PipelineModel:
    """Fit a logistic regression on erasures with CATEGORICAL_COLUMNS, BATTERY_COLUMNS and `passed`."""
    label = (~F.col("passed")).cast("double").alias("label")
    examples = erasures.groupBy(_build_features(), label).agg(
        F.count("*").alias("weight")
    )
    return fit_linear_model(
        LogisticRegression(), examples, prior_labels=[0.0, 1.0], shrinkage=8.0
    )


def score_risk(model: PipelineModel, devices: DataFrame) -> DataFrame:
    """Add the failure probability as `risk`. The input must contain CATEGORICAL_COLUMNS and BATTERY_COLUMNS."""
    scored = model.transform(devices.select("*", _build_features()))
    return scored.select(
        *devices.columns, vector_to_array("probability")[1].alias("risk")
    )


def _build_features() -> Column:
    health, temperature = (
        F.nullifzero(whole_number(F.col(name))) for name in BATTERY_COLUMNS
    )
    health_features = {
        f"health_below_{threshold}": F.when(health < threshold, True)
        for threshold in HEALTH_THRESHOLDS_PERCENT
    }
    temperature_features = {
        f"warmer_than_{threshold}": F.when(temperature > threshold, True)
        for threshold in TEMPERATURE_THRESHOLDS_CELSIUS
    }
    # Cross locks with target type: a lock hinders erasing internal storage more than erasing a removable card.
    lock_features = {
        f"{lock}_by_target": F.concat_ws("|", "target_type", lock)
        for lock in LOCK_COLUMNS
    }
    return build_feature_tokens(
        *CATEGORICAL_COLUMNS, **health_features, **temperature_features, **lock_features
    )


def _compute_metrics(scored: DataFrame) -> dict:
    labelled = scored.withColumn("label", F.col("failed").cast("double"))
    aggregates = [
        F.count("*").alias("records"),
        F.avg("label").alias("failure_share"),
        F.avg("risk").alias("mean_risk"),
    ]
    metrics = labelled.agg(*aggregates).collect()[0].asDict()
    has_both_classes = 0 < (metrics["failure_share"] or 0) < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
        if has_both_classes
        else None
    )
    return metrics | {"area_under_roc": auc}


def predict_erasure_failure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict which erasures will fail, and save the model with its evaluation metrics.

    Trains on erasures that started before `cutoff`. Returns one row per later erasure, with its outcome
    and `risk`.
    """
    erasures = deduplicate_erasures(
        load(spark, data_dir, "erasure_records"),
        "started",
        "passed",
        *CATEGORICAL_COLUMNS,
        *BATTERY_COLUMNS,
    )
    train_df, test_df = split_by_start(erasures, cutoff)
    model = train_risk_model(train_df)
    scored = materialize(
        score_risk(model, test_df).select(
            "record_id", (~F.col("passed")).alias("failed"), "risk"
        )
    )
    save_model(
        spark,
        model,
        _compute_metrics(scored),
        f"{output or new_scratch_path(spark)}/model",
    )
    return scored
