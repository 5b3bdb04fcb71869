"""Models that turn a raw forecast into a better one: corrected, as odds of frost, or as a band.

They learn from *cases*, readings whose outcome is known. Cases are aggregated before any fitting,
so the solvers see a small table however large the history is. Scoring uses only a case's location,
lead time and forecast.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.utc import timestamp_literal
from barograph.operators.joins import salted_join
from barograph.operators.readings import (
    READING_KEY,
    latest_readings,
    lead_day,
    verified_forecasts,
)
from barograph.operators.requests import FORECAST_DAYS
from barograph.schemas import CAPTURE_TIME, CELSIUS, LOCATION, VALID_TIME
from barograph.session import checkpoint, new_temp_path, stage
from barograph.sources.dataset import read_table

DEFAULT_TRAINING_END = datetime(2025, 1, 1)

# Larger errors come from broken values, not from the weather, and are clipped for training.
MAX_PLAUSIBLE_ERROR_CELSIUS = 15.0
# A location's or a lead day's own history gets half the say once it has this many cases.
SHRINKAGE_PRIOR_COUNT = 1000
# Beyond this distance from zero, a forecast leaves no doubt about frost.
FROST_FEATURE_CLIP_CELSIUS = 20.0


def _capped_lead_day() -> Column:
    return F.least("lead_day", F.lit(FORECAST_DAYS))


def _forecast_error() -> Column:
    return F.col("forecast_celsius") - F.col("outcome_celsius")


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.lit(-limit), F.least(value, F.lit(limit)))


def _build_lead_days(spark: SparkSession) -> DataFrame:
    days = spark.range(1, FORECAST_DAYS + 1, numPartitions=1)
    return days.select(F.col("id").cast("int").alias("lead_day"))


def _with_drift_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "features",
        array_to_vector(F.array(_capped_lead_day(), F.sqrt(_capped_lead_day()))),
    )


def train_bias_correction(cases: DataFrame, path: str) -> None:
    """Save a curve of the error over lead time, and each location's offset from that curve."""
    errors = checkpoint(
        cases.groupBy(LOCATION, _capped_lead_day().alias("lead_day")).agg(
            F.count("*").alias("cases"),
            F.sum(_clip(_forecast_error(), MAX_PLAUSIBLE_ERROR_CELSIUS)).alias("error"),
        )
    )
    # A faint prior of no error: without a history nothing is corrected, but it can't bend one.
    prior = _build_lead_days(cases.sparkSession).withColumns(
        {"cases": F.lit(0.01), "error": F.lit(0.0)}
    )
    by_lead = (
        errors.unionByName(prior, allowMissingColumns=True)
        .groupBy("lead_day")
        .agg(
            F.sum("cases").alias("cases"),
            (F.sum("error") / F.sum("cases")).alias("label"),
        )
    )
    regression = LinearRegression(
        weightCol="cases", predictionCol="drift", solver="normal"
    )
    curve = regression.fit(_with_drift_features(checkpoint(by_lead)))
    curve.save(f"{path}/curve")

    unexplained = F.sum(F.col("error") - F.col("drift") * F.col("cases"))
    offset = (unexplained / (F.sum("cases") + SHRINKAGE_PRIOR_COUNT)).alias("offset")
    offsets = (
        curve.transform(_with_drift_features(errors)).groupBy(LOCATION).agg(offset)
    )
    offsets.write.parquet(f"{path}/offsets")


def correct_bias(cases: DataFrame, path: str) -> DataFrame:
    """Add `corrected_celsius`. A location that the model hasn't seen gets the curve alone."""
    offsets = cases.sparkSession.read.parquet(f"{path}/offsets")
    located = salted_join(
        cases, offsets, [LOCATION], "left", spread_by=[CAPTURE_TIME, VALID_TIME]
    )
    drifting = LinearRegressionModel.load(f"{path}/curve").transform(
        _with_drift_features(located)
    )
    corrected = (
        F.col("forecast_celsius") - F.col("drift") - F.coalesce("offset", F.lit(0.0))
    )
    return drifting.select(*cases.columns, corrected.alias("corrected_celsius"))


def _with_frost_features(rows: DataFrame) -> DataFrame:
    """Errors grow about as the root of the lead time, so the forecast is measured in that unit."""
    spread = F.sqrt(_capped_lead_day())
    forecast = _clip(F.col("forecast_celsius"), FROST_FEATURE_CLIP_CELSIUS)
    return rows.withColumn(
        "features", array_to_vector(F.array(forecast / spread, 1 / spread))
    )


def train_frost_probability(cases: DataFrame, path: str) -> None:
    """Save a logistic regression of frost on the forecast and its lead time."""
    forecast = F.round(_clip(F.col("forecast_celsius"), FROST_FEATURE_CLIP_CELSIUS), 1)
    seen = cases.groupBy(
        _capped_lead_day().alias("lead_day"),
        forecast.alias("forecast_celsius"),
        (F.col("outcome_celsius") < 0).cast("double").alias("label"),
    ).count()
    # The prior, that a forecast of five degrees either side of zero comes true, keeps the model
    # sensible when the history has no frost, or nothing else.
    prior = _build_lead_days(cases.sparkSession).selectExpr(
        "lead_day",
        "stack(2, -5D, 1D, 5D, 0D) AS (forecast_celsius, label)",
        "1L AS count",
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-5, tol=1e-5)
    regression.fit(_with_frost_features(checkpoint(seen.unionByName(prior)))).save(path)


def predict_frost(cases: DataFrame, path: str) -> DataFrame:
    """Add `frost_probability`, the chance that the outcome is below zero."""
    scored = LogisticRegressionModel.load(path).transform(_with_frost_features(cases))
    probability = vector_to_array("probability")[1]
    return scored.select(*cases.columns, probability.alias("frost_probability"))


def train_intervals(cases: DataFrame, path: str, coverage: float = 0.8) -> None:
    """Save, for each lead day, the range that holds `coverage` of the errors.

    A lead day with few cases leans on the range of all cases, scaled by the root of the lead time.
    """
    tails = [(1 - coverage) / 2, (1 + coverage) / 2]
    ranges = checkpoint(
        cases.select(
            _capped_lead_day().alias("lead_day"),
            (-_forecast_error() / F.sqrt(_capped_lead_day())).alias("miss"),
        )
        .rollup("lead_day")
        .agg(
            F.count("*").alias("cases"),
            F.percentile_approx("miss", tails, 1000).alias("range"),
        )
    )
    overall = ranges.filter("lead_day IS NULL AND cases > 0").first()
    pooled = overall["range"] if overall else (-1.0, 1.0)
    trust = F.col("cases") / (F.col("cases") + SHRINKAGE_PRIOR_COUNT)

    def bound(side: int) -> Column:
        own_view = F.coalesce(trust * (F.col("range")[side] - pooled[side]), F.lit(0.0))
        return (pooled[side] + own_view) * F.sqrt("lead_day")

    model = _build_lead_days(cases.sparkSession).join(ranges, "lead_day", "left")
    model.select(
        "lead_day", bound(0).alias("low"), bound(1).alias("high")
    ).write.parquet(path)


def predict_intervals(cases: DataFrame, path: str) -> DataFrame:
    """Add `low_celsius` and `high_celsius`."""
    # The model has one row for each day of the forecast horizon.
    model = F.broadcast(
        cases.sparkSession.read.parquet(path).withColumnRenamed("lead_day", "lead")
    )
    return cases.join(model, _capped_lead_day() == F.col("lead")).select(
        *cases.columns,
        (F.col("forecast_celsius") + F.col("low")).alias("low_celsius"),
        (F.col("forecast_celsius") + F.col("high")).alias("high_celsius"),
    )


MODELS = {
    "bias": (train_bias_correction, correct_bias),
    "frost": (train_frost_probability, predict_frost),
    "interval": (train_intervals, predict_intervals),
}


def train_models(curated: DataFrame, path: str) -> None:
    """Train all three models on every case, and save them in the new folder `path`."""
    cases = stage(verified_forecasts(curated), "cases")
    for name, (train, _) in MODELS.items():
        train(cases, f"{path}/{name}")


def calibrate(curated: DataFrame, path: str) -> DataFrame:
    """Score the hours of the current forecast that have no outcome yet with the saved models."""
    upcoming = latest_readings(curated).select(
        *READING_KEY,
        lead_day().alias("lead_day"),
        F.col(CELSIUS).alias("forecast_celsius"),
    )
    scored = stage(upcoming.filter("lead_day >= 1"), "upcoming")
    for name, (_, score) in MODELS.items():
        scored = score(scored, f"{path}/{name}")
    return scored


def calibrated_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """A data set's current forecast, corrected and with odds of frost and a band from its past."""
    curated = read_table(spark, data_dir, "curated_forecasts")
    path = new_temp_path(spark, "models")
    train_models(curated, path)
    return calibrate(curated, path)


def backtest(
    curated: DataFrame,
    train: Callable[[DataFrame, str], None],
    score: Callable[[DataFrame, str], DataFrame],
    training_end: datetime = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train a model on the cases valid before `training_end`, and score all others with it."""
    cases = stage(verified_forecasts(curated), "cases")
    is_training = F.col(VALID_TIME) < timestamp_literal(training_end)
    path = new_temp_path(curated.sparkSession, "model")
    train(cases.filter(is_training), path)
    return score(cases.filter(~is_training), path)


def bias_correction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the bias correction on a data set."""
    curated = read_table(spark, data_dir, "curated_forecasts")
    return backtest(curated, train_bias_correction, correct_bias)


def frost_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the frost probability on a data set."""
    curated = read_table(spark, data_dir, "curated_forecasts")
    return backtest(curated, train_frost_probability, predict_frost)


def forecast_interval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 80% band on a data set."""
    curated = read_table(spark, data_dir, "curated_forecasts")
    return backtest(curated, train_intervals, predict_intervals)
