"""Build provider requests from the location config and fetch them with one retry."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.functions.columns import first_matching_label
from barograph.functions.documents import (
    has_success_status,
    is_successful_response,
    extract_error_reason,
)
from barograph.operators.bloom import bloom_filter_join
from barograph.operators.grouping import first_per_group
from barograph.schemas import COORDINATES, LOCATION, VARIABLES
from barograph.session import new_temp_path, stage
from barograph.sources.journal import JobJournal

# Time zone and forecast horizon sent with every request.
REQUEST_TIMEZONE = "GMT"
FORECAST_DAYS = 16

MAX_ATTEMPTS = 2
REQUEST_KEY = ["run_at", LOCATION]

_CALL_RESULT_COLUMNS = ("response_id", "http_status", "error_text")


class ForecastProvider(Protocol):
    """Interface for a service that handles forecast requests."""

    def call(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Send each request once and return responses matching `schemas.RESPONSES_SCHEMA`."""


def get_configured_locations(config: DataFrame) -> DataFrame:
    """Deduplicate the config by location name, keeping the row with the lowest id."""
    return first_per_group(config, [LOCATION], ["id"])


def format_requested_variables() -> Column:
    """Return a config row's enabled variables as a comma-separated string, in request order."""
    return F.concat_ws(",", *[F.when(F.col(name), name) for name in VARIABLES])


def plan_requests(config: DataFrame, forecast_days: int = FORECAST_DAYS) -> DataFrame:
    """Build the request parameters for each config row."""
    return config.select(
        LOCATION,
        *COORDINATES,
        format_requested_variables().alias("hourly"),
        F.lit(REQUEST_TIMEZONE).alias("timezone"),
        F.lit(forecast_days).alias("forecast_days"),
    )


@dataclass(frozen=True)
class FetchResult:
    """All responses from a fetch, plus a per-request summary that excludes response bodies.

    In each summary, `answer` is the first successful response and `last` is an array with the last
    response of each attempt. Any of these responses may be null.
    """

    responses: DataFrame
    summaries: DataFrame

    def outcomes(self) -> DataFrame:
        """Return one row per request, describing its first successful response or else its last."""
        first_success = F.col("answer")
        final_response = F.coalesce(
            first_success, *[F.col("last")[n] for n in reversed(range(MAX_ATTEMPTS))]
        )
        return self.summaries.select(
            *REQUEST_KEY,
            F.when(first_success.isNotNull(), "ok")
            .otherwise("failed")
            .alias("outcome"),
            F.coalesce(first_success.attempt, F.lit(MAX_ATTEMPTS)).alias("attempts"),
            *[
                final_response[name].alias(name)
                for name in (*_CALL_RESULT_COLUMNS, "body_bytes")
            ],
        )

    def answers(self) -> DataFrame:
        """Return the first successful response for each request, including its body.

        Few requests succeed more than once, so this anti-joins on the small set of duplicate ids.
        """
        successful = self.responses.filter("is_good")
        first_success_ids = self.summaries.select("answer.row_id")
        duplicate_ids = successful.select("row_id").join(
            first_success_ids, "row_id", "anti"
        )
        deduplicated = bloom_filter_join(
            successful, F.col("row_id"), stage(duplicate_ids, "surplus"), "anti"
        )
        return deduplicated.drop("row_id", "is_good", "provider_reason")

    def failures(self) -> DataFrame:
        """Return the failure cause of each attempt, for requests with no successful response."""
        failed = self.summaries.filter(F.isnull("answer"))
        attempts = failed.select(
            *REQUEST_KEY, F.posexplode("last").alias("place", "response")
        )
        response = F.col("response")
        causes = {
            "no_record": response.isNull(),
            "no_answer": response.http_status.isNull(),
            "http_error": ~has_success_status(response.http_status),
        }
        return attempts.select(
            *REQUEST_KEY,
            (F.col("place") + 1).alias("attempt"),
            *[response[name].alias(name) for name in _CALL_RESULT_COLUMNS],
            first_matching_label(causes, "not_json").alias("cause"),
            response.provider_reason.alias("provider_reason"),
        )


def fetch(
    requests: DataFrame,
    provider: ForecastProvider,
    journal: JobJournal | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> FetchResult:
    """Send every request, then retry once for those without a successful response.

    `requests` must be materialized planned requests with a `run_at` column. Each attempt is
    persisted to the journal immediately, so downstream steps, executor loss and reruns never repeat
    its provider calls. `transform` runs before the responses are persisted; it may add columns and
    may replace `body` with `payload`.
    """
    spark = requests.sparkSession
    journal = journal or JobJournal(spark, new_temp_path(spark, "fetch"))

    def run_attempt(pending: DataFrame, attempt: int) -> DataFrame:
        flagged = provider.call(pending, attempt).withColumn(
            "is_good", is_successful_response()
        )
        enriched = flagged.withColumns(
            {
                "body_bytes": F.octet_length("body").cast("bigint"),
                "provider_reason": F.when(
                    ~F.col("is_good"), extract_error_reason("body")
                ),
                "row_id": F.monotonically_increasing_id() * MAX_ATTEMPTS + attempt,
            }
        )
        return transform(enriched) if transform else enriched

    pending, attempts = requests, []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        attempts.append(
            journal.pin(f"attempt-{attempt}", partial(run_attempt, pending, attempt))
        )
        succeeded_keys = attempts[-1].filter("is_good").select(*REQUEST_KEY)
        pending = pending.join(succeeded_keys, REQUEST_KEY, "anti")
    responses = reduce(DataFrame.unionByName, attempts)
    return FetchResult(
        responses,
        journal.pin("summaries", partial(_summarize_responses, requests, responses)),
    )


def _summarize_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    order_cols = ["attempt", "response_id"]
    detail_cols = responses.drop(*REQUEST_KEY, *order_cols, "body", "payload").columns
    calls = responses.select(
        *REQUEST_KEY, F.struct(*order_cols, *detail_cols).alias("call")
    )
    call = F.col("call")
    last_per_attempt = [
        F.max(F.when(call.attempt == attempt, call))
        for attempt in range(1, MAX_ATTEMPTS + 1)
    ]
    return (
        calls.unionByName(requests.select(*REQUEST_KEY), allowMissingColumns=True)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.min(F.when(call.is_good, call)).alias("answer"),
            F.array(*last_per_attempt).alias("last"),
        )
    )
