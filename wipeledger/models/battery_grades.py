"""Battery resale grades from k-means clustering on health and charge cycles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.session import materialize, new_scratch_path
from wipeledger.sinks.tables import Table
from wipeledger.sources.archive import get_latest_battery_readings
from wipeledger.sources.tables import load

NUM_GRADES = 4
MEASURES = ("cycles", "health")
MAX_STARTS = 8
# Restart k-means while the clusters leave more than this fraction of the variance unexplained.
MAX_UNEXPLAINED_VARIANCE = 0.25


def train_grading_model(batteries: DataFrame) -> DataFrame:
    """Return the model as one row: the `spreads` that scale MEASURES and the scaled `centres`, best grade first.

    Features are scaled to unit variance. They are not mean-centred, as that does not affect distances.
    """
    stddevs, row_count = batteries.agg(
        F.array(*map(F.stddev_pop, MEASURES)), F.count("*")
    ).collect()[0]
    scales = [stddev or 1.0 for stddev in stddevs]
    points = materialize(
        batteries.groupBy(_scale_features(scales).alias("point")).agg(
            F.count("*").alias("weight")
        )
    )
    centres = [row.point for row in points.take(NUM_GRADES + 1)]
    if len(centres) > NUM_GRADES:
        centres = _fit_cluster_centres(
            points, total_scatter=row_count * sum(map(bool, stddevs))
        )

    mean_health = F.sum(
        F.col("point")[MEASURES.index("health")] * F.col("weight")
    ) / F.sum("weight")
    clusters = (
        points.groupBy(_nearest_centre_index(F.col("point"), centres).alias("centre"))
        .agg(mean_health.alias("health"))
        .collect()
    )
    sorted_centres = [
        centres[cluster.centre]
        for cluster in sorted(clusters, key=lambda cluster: -cluster.health)
    ]
    return batteries.sparkSession.range(1, numPartitions=1).select(
        F.lit(scales).alias("spreads"),
        F.lit(sorted_centres).cast("array<array<double>>").alias("centres"),
    )


def grade_batteries(batteries: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add a 1-based `grade` from the nearest cluster centre in the trained model."""
    scales, centres = model_df.first()
    return batteries.withColumn(
        "grade", _nearest_centre_index(_scale_features(scales), centres) + 1
    )


def _fit_cluster_centres(points: DataFrame, total_scatter: float) -> list[list[float]]:
    vectors = points.select(array_to_vector("point").alias("features"), "weight")
    runs = []
    for seed in range(MAX_STARTS):
        model = KMeans(
            k=NUM_GRADES,
            weightCol="weight",
            seed=seed,
            initSteps=2 + seed,
            tol=0.005,
            maxIter=200,
        ).fit(vectors)
        num_empty_clusters = NUM_GRADES - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        cost = model.summary.trainingCost
        runs.append(
            (
                num_empty_clusters,
                cost,
                [centre.tolist() for centre in model.clusterCenters()],
            )
        )
        if not num_empty_clusters and cost <= MAX_UNEXPLAINED_VARIANCE * total_scatter:
            break
    return min(runs)[-1]


def _scale_features(scales: list[float]) -> Column:
    return F.array(*[F.col(name) / scale for name, scale in zip(MEASURES, scales)])


def _nearest_centre_index(point: Column, centres: list[list[float]]) -> Column:
    """Return the 0-based index of the nearest cluster centre."""
    squared_distances = [
        sum((point[axis] - value) ** 2 for axis, value in enumerate(centre))
        for centre in centres
    ]
    distances = F.array(*squared_distances).cast("array<double>")
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def cluster_battery_grades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster batteries into four resale grades by health and charge cycles, and save the model.

    Returns one row per battery; grade 1 is the healthiest.
    """
    readings = get_latest_battery_readings(
        load(spark, data_dir, "erasure_records"), need_cycles=True
    )
    batteries = materialize(readings.select("battery_serial", *MEASURES))
    model_table = Table(spark, f"{output or new_scratch_path(spark)}/grading").replace(
        train_grading_model(batteries)
    )
    return grade_batteries(batteries, model_table.read())
