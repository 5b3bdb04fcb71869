"""Forecast errors by lead time.

The store holds no observations, so each hour's same-day forecast serves as its outcome.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.numbers import round_for_report
from barograph.functions.utc import DAY, add_duration
from barograph.operators.readings import verified_forecasts, attach_outcomes
from barograph.schemas import CAPTURE_TIME, LOCATION, VALID_TIME
from barograph.sources.dataset import read_table


def errors_by_lead(curated: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean square error per location and lead day."""
    error = F.col("forecast_celsius") - F.col("outcome_celsius")
    return (
        verified_forecasts(curated)
        .groupBy(LOCATION, "lead_day")
        .agg(
            F.count("*").alias("pairs"),
            round_for_report(F.avg(error)).alias("bias"),
            round_for_report(F.avg(F.abs(error))).alias("mae"),
            round_for_report(F.sqrt(F.avg(error * error))).alias("rmse"),
        )
    )


def lead_time_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a dataset's forecast errors by lead day."""
    return errors_by_lead(read_table(spark, data_dir, "curated_forecasts"))


def skill_against_persistence(curated: DataFrame) -> DataFrame:
    """Compute the MAE skill score against a persistence baseline for each lead day.

    A reading's baseline is the last outcome at the same time of day before it was captured.
    """
    # Both sides of the join come from the same shuffle, which Spark reuses, so there is one scan.
    outcomes = attach_outcomes(curated).filter(
        F.col(CAPTURE_TIME) == F.col("outcome_capture")
    )
    baselines = outcomes.select(LOCATION, VALID_TIME, "outcome_celsius")
    baselines = baselines.toDF(LOCATION, "baseline_time", "baseline")
    baseline_time = add_duration(VALID_TIME, -(F.col("lead_day") + 1) * DAY)
    outcome = F.col("outcome_celsius")
    forecast_mae = F.avg(F.abs(F.col("forecast_celsius") - outcome))
    baseline_mae = F.avg(F.abs(F.col("baseline") - outcome))
    return (
        verified_forecasts(curated)
        .withColumn("baseline_time", baseline_time)
        .join(baselines, [LOCATION, "baseline_time"])
        .groupBy("lead_day")
        .agg(
            F.count("*").alias("pairs"),
            round_for_report(forecast_mae).alias("forecast_mae"),
            round_for_report(baseline_mae).alias("baseline_mae"),
            round_for_report(1 - F.try_divide(forecast_mae, baseline_mae)).alias(
                "skill"
            ),
        )
    )


def persistence_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a dataset's forecasts against the persistence baseline."""
    return skill_against_persistence(read_table(spark, data_dir, "curated_forecasts"))
