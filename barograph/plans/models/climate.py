"""Cluster locations into temperature regimes by temperature mean and standard deviation."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.numbers import round_for_report
from barograph.operators.readings import latest_readings
from barograph.schemas import CELSIUS, LOCATION
from barograph.session import checkpoint, new_temp_path
from barograph.sources.dataset import read_table

NUM_REGIMES = 5
MIN_PROFILE_HOURS = 24


def build_climate_profiles(curated: DataFrame) -> DataFrame:
    """Return the temperature mean and standard deviation per location with 24+ latest readings."""
    profiles = (
        latest_readings(curated)
        .groupBy(LOCATION)
        .agg(
            F.count("*").alias("hours"),
            round_for_report(F.avg(CELSIUS)).alias("mean_celsius"),
            round_for_report(F.stddev_pop(CELSIUS)).alias("spread_celsius"),
        )
    )
    return profiles.filter(F.col("hours") >= MIN_PROFILE_HOURS).drop("hours")


def train_regimes(
    profiles: DataFrame, path: str, num_regimes: int = NUM_REGIMES
) -> None:
    """Fit and save a pipeline that standardises both features and runs k-means."""
    stages = [
        VectorAssembler(
            inputCols=["mean_celsius", "spread_celsius"], outputCol="profile"
        ),
        StandardScaler(inputCol="profile", outputCol="features", withMean=True),
        KMeans(k=num_regimes, predictionCol="cluster", seed=1),
    ]
    Pipeline(stages=stages).fit(profiles).save(path)


def assign_regimes(profiles: DataFrame, path: str) -> DataFrame:
    """Add each location's `cluster` using the model saved at `path`."""
    return (
        PipelineModel.load(path)
        .transform(profiles)
        .select(*profiles.columns, "cluster")
    )


def cluster_locations(curated: DataFrame, path: str) -> DataFrame:
    """Train the regime model, save it at `path`, and assign each location to a cluster."""
    profiles = checkpoint(build_climate_profiles(curated))
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    train_regimes(profiles, path)
    return assign_regimes(profiles, path)


def location_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster a dataset's locations into temperature regimes."""
    curated = read_table(spark, data_dir, "curated_forecasts")
    return cluster_locations(curated, new_temp_path(spark, "model"))
