"""Shared training utilities: time-based train/test split, feature hashing and model persistence."""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions.times import timestamp_ntz_literal
from wipeledger.session import materialize
from wipeledger.sinks.versions import VersionedFolder

DEFAULT_CUTOFF = "2024-05-15"
NUM_FEATURES = 2**17
# Training stops at this convergence tolerance, never at an iteration limit.
TOLERANCE = 1e-4
UNLIMITED_ITERATIONS = 2**31 - 1

log = logging.getLogger(__name__)


def split_by_start(erasures: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split erasures into those that `started` before the ISO date `cutoff` and those on or after it."""
    dated = materialize(erasures.dropna(subset=["started"]))
    is_before_cutoff = F.col("started") < timestamp_ntz_literal(cutoff)
    return dated.filter(is_before_cutoff), dated.filter(~is_before_cutoff)


def build_feature_tokens(*columns: str, **derived: Column) -> Column:
    """Encode categorical features as an array of tokens like `model=A1`, skipping nulls."""
    features = {name: F.col(name) for name in columns} | derived
    tokens = [
        F.concat(F.lit(f"{name}="), value.cast("string"))
        for name, value in features.items()
    ]
    return F.array_compact(F.array(*tokens)).alias("traits")


def fit_linear_model(
    estimator: Estimator,
    examples: DataFrame,
    prior_labels: Sequence[float],
    shrinkage: float,
) -> PipelineModel:
    """Fit a linear estimator on `traits`, `label` and `weight` until it converges.

    Feature hashing includes every token regardless of cardinality. `shrinkage` regularizes
    the coefficients of rare features towards zero. One featureless example per prior label keeps the fit
    well-defined when the training set is empty or has only one distinct label.
    """
    priors = examples.sparkSession.range(1, numPartitions=1).select(
        F.array().cast("array<string>").alias("traits"),
        F.explode(F.lit(list(prior_labels))).alias("label"),
        F.lit(1).alias("weight"),
    )
    train_df = materialize(examples.unionByName(priors))
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    encoder = HashingTF(
        numFeatures=NUM_FEATURES, inputCol="traits", outputCol="features"
    )
    estimator.setParams(
        weightCol="weight", standardization=False, regParam=shrinkage / total_weight
    )
    estimator.setParams(tol=TOLERANCE, maxIter=UNLIMITED_ITERATIONS)
    return PipelineModel([encoder, estimator.fit(encoder.transform(train_df))])


def save_model(
    spark: SparkSession, model: PipelineModel, metrics: dict, path: str
) -> None:
    """Publish a new model version at `path`, with its metrics and iteration count in the version metadata."""
    metrics = metrics | {"steps_to_converge": model.stages[-1].summary.totalIterations}
    log.info("Quality of %s: %s", path, metrics)
    VersionedFolder(spark, path).publish(model.save, quality=metrics)


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """Load the latest model version at `path` and its saved metrics."""
    folder = VersionedFolder(spark, path)
    return (
        PipelineModel.load(folder.current_paths()[-1]),
        folder.newest_note()["quality"],
    )
