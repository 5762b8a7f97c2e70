"""Duration prediction and outlier detection for successful erasures."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.models.training import (
    DEFAULT_CUTOFF,
    fit_linear_model,
    save_model,
    split_by_start,
    build_feature_tokens,
)
from wipeledger.operators.joins import join_skewed
from wipeledger.session import materialize, new_scratch_path
from wipeledger.sources.archive import get_timed_passes
from wipeledger.sources.tables import load

STANDARD_COLUMN = "erasure_standard_name"
CATEGORICAL_COLUMNS = [
    STANDARD_COLUMN,
    "target_type",
    "manufacturer",
    "model",
    "r_workstation",
]
PRIOR_SECONDS = (120, 600)

# A modified z-score is a deviation in units of 1.4826 median absolute deviations (MAD); beyond 3.5 it counts
# as an outlier (Iglewicz and Hoaglin, 1993).
MAD_SCALE_FACTOR = 1.4826
OUTLIER_THRESHOLD = 3.5
MIN_DEVIATION = 0.05


def train_duration_model(passes: DataFrame) -> PipelineModel:
    """Fit a linear regression to ln(`seconds`), so standard, size, model and workstation act multiplicatively."""
    examples = (
        passes.filter(F.col("seconds") > 0)
        .groupBy(_build_features())
        .agg(F.avg(F.ln("seconds")).alias("label"), F.count("*").alias("weight"))
    )
    priors = [math.log(prior) for prior in PRIOR_SECONDS]
    return fit_linear_model(
        LinearRegression(solver="l-bfgs"), examples, priors, shrinkage=1.0
    )


def score_duration(model: PipelineModel, devices: DataFrame) -> DataFrame:
    """Add `predicted_seconds`. The input must contain CATEGORICAL_COLUMNS and `capacity_bytes`."""
    scored = model.transform(devices.select("*", _build_features()))
    return scored.select(
        *devices.columns, F.exp("prediction").alias("predicted_seconds")
    )


def _build_features() -> Column:
    size_class = F.rint(F.log2("capacity_bytes")).cast("string")
    return build_feature_tokens(
        *CATEGORICAL_COLUMNS,
        size_class=size_class,
        workload=F.concat_ws("|", STANDARD_COLUMN, size_class),
    )


def _compute_metrics(scored: DataFrame) -> dict:
    abs_error = F.abs(F.col("predicted_seconds") - F.col("seconds"))
    metrics = scored.agg(
        F.count("*").alias("records"),
        F.avg((abs_error <= 0.3 * F.col("seconds")).cast("int")).alias(
            "share_within_30_percent"
        ),
        F.avg(abs_error).alias("mean_error_seconds"),
    )
    return metrics.collect()[0].asDict()


def predict_erasure_duration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict erasure durations, and save the model with its evaluation metrics.

    Trains on successful erasures that started before `cutoff`. Returns one row per later successful erasure, with
    its actual and predicted seconds.
    """
    passes = get_timed_passes(
        load(spark, data_dir, "erasure_records"),
        "started",
        "capacity_bytes",
        *CATEGORICAL_COLUMNS,
    )
    train_df, test_df = split_by_start(passes, cutoff)
    model = train_duration_model(train_df)
    scored = materialize(
        score_duration(model, test_df).select(
            "record_id", "seconds", "predicted_seconds"
        )
    )
    save_model(
        spark,
        model,
        _compute_metrics(scored),
        f"{output or new_scratch_path(spark)}/model",
    )
    return scored


def flag_suspicious_erasures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each successful erasure by how unusual its duration is for its device, standard and workstation.

    `score` is the modified z-score of the log ratio of actual to expected duration, within the standard.
    `finding` is `too_fast`, `too_slow` or `plausible`. An erasure that is too fast may not have erased anything.
    """
    records = load(spark, data_dir, "erasure_records")
    passes = materialize(
        get_timed_passes(records, "serial", "capacity_bytes", *CATEGORICAL_COLUMNS)
    )
    model = train_duration_model(passes)
    predictions = score_duration(model, passes).withColumnRenamed(
        "predicted_seconds", "expected_seconds"
    )
    residuals = materialize(
        predictions.withColumn(
            "deviation", F.log1p("seconds") - F.log1p("expected_seconds")
        )
    )

    # Predictions are less accurate without a valid capacity, so those erasures form separate peer groups.
    peers = residuals.withColumn(
        "peers",
        F.struct(STANDARD_COLUMN, (F.zeroifnull("capacity_bytes") > 0).alias("sized")),
    )
    peer_mad = peers.groupBy("peers").agg(
        F.percentile_approx(F.abs("deviation"), 0.5).alias("usual")
    )
    score = F.col("deviation") / (
        MAD_SCALE_FACTOR * F.greatest("usual", F.lit(MIN_DEVIATION))
    )
    finding = (
        F.when(score < -OUTLIER_THRESHOLD, "too_fast")
        .when(score > OUTLIER_THRESHOLD, "too_slow")
        .otherwise("plausible")
    )
    output_columns = [
        "record_id",
        "serial",
        "model",
        STANDARD_COLUMN,
        "r_workstation",
        "seconds",
        "expected_seconds",
    ]
    joined = join_skewed(peers, peer_mad, ["peers"], spread_by=["record_id"])
    return joined.select(
        *output_columns, score.alias("score"), finding.alias("finding")
    )
