"""Battery condition and wear per device model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.sources.archive import get_latest_battery_readings
from wipeledger.sources.tables import load

WORN_BELOW_PERCENT = 80
MIN_BATTERIES_FOR_FIT = 5


def battery_health_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize battery health by model, for pricing erased stock.

    Returns one row per manufacturer and model, using each battery's latest valid reading. A battery is `worn` below
    80 percent of its design capacity.
    """
    readings = get_latest_battery_readings(
        load(spark, data_dir, "erasure_records"), need_cycles=False
    )
    return readings.groupBy("manufacturer", "model").agg(
        F.count("*").alias("batteries"),
        F.avg("health").alias("mean_health"),
        F.min("health").alias("min_health"),
        F.count_if(F.col("health") < WORN_BELOW_PERCENT).alias("worn"),
        F.avg("cycles").alias("mean_cycles"),
    )


def fit_battery_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's battery wear rate by linear regression of health on charge cycles.

    Returns one row per model with at least five batteries and two distinct cycle counts.
    """
    readings = get_latest_battery_readings(
        load(spark, data_dir, "erasure_records"), need_cycles=True
    ).dropna(subset=["model"])
    slope = F.regr_slope("health", "cycles")
    residual_variance = F.var_pop("health") - slope * F.covar_pop("health", "cycles")
    fits = readings.groupBy("model").agg(
        F.count("*").alias("batteries"),
        F.regr_intercept("health", "cycles").alias("intercept"),
        slope.alias("slope"),
        F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse"),
        (F.min("cycles") < F.max("cycles")).alias("varied"),
    )
    return fits.filter(
        F.col("varied") & (F.col("batteries") >= MIN_BATTERIES_FOR_FIT)
    ).drop("varied")
