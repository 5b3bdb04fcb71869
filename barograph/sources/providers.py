"""Forecast providers. A provider turns a DataFrame of requests into a DataFrame of responses."""

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.operators.requests import REQUEST_KEY
from barograph.schemas import LOCATION, RESPONSES_SCHEMA

# The query parameters of a forecast request.
REQUEST_PARAMETERS = (
    LOCATION,
    "latitude",
    "longitude",
    "hourly",
    "timezone",
    "forecast_days",
)

Transport = Callable[[str, float], tuple[int, bytes]]

_CALLS_PER_BATCH = 64
_CALL_RESULT_SCHEMA = (
    "started bigint, elapsed_ms int, http_status int, error_text string, body binary"
)
_CALL_RESULT_ARROW_TYPE = pa.struct(
    {
        "started": pa.int64(),
        "elapsed_ms": pa.int32(),
        "http_status": pa.int32(),
        "error_text": pa.string(),
        "body": pa.binary(),
    }
)


@dataclass(frozen=True)
class RecordedProvider:
    """Serves responses from a table of recorded calls, for replays and offline use."""

    responses: DataFrame

    def call(self, requests_df: DataFrame, attempt: int) -> DataFrame:
        """Return the recorded responses for `attempt`. A request may have none or several."""
        recorded_df = self.responses.filter(F.col("attempt") == attempt)
        return recorded_df.join(requests_df.select(*REQUEST_KEY), REQUEST_KEY, "semi")


def http_get(url: str, timeout: float) -> tuple[int, bytes]:
    """Send a GET request and return the status and body. Raises if no response is received."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status, response.read()
    except HTTPError as exc:
        return exc.code, exc.read()


def request_url(endpoint: str) -> Column:
    """Build the URL of a planned request from `endpoint` and the query parameter columns."""
    parameters = [
        F.concat(F.lit(f"{name}="), F.url_encode(F.col(name).cast("string")))
        for name in REQUEST_PARAMETERS
    ]
    separator = "&" if "?" in endpoint else "?"
    return F.concat(F.lit(endpoint + separator), F.concat_ws("&", *parameters))


@dataclass(frozen=True)
class HttpProvider:
    """Calls a live endpoint from the executors, at most `concurrency` calls at a time.

    Every action on the result resends the requests, so callers must materialize it before use.
    """

    endpoint: str
    concurrency: int = 10
    timeout_seconds: float = 60
    retry_delay_seconds: float = 1
    transport: Transport = http_get
    clock_ns: Callable[[], int] = time.time_ns

    def call(self, requests_df: DataFrame, attempt: int) -> DataFrame:
        """Return one response per request. Network failures produce a row instead of raising."""
        urls_df = requests_df.select(
            *REQUEST_KEY, request_url(self.endpoint).alias("url")
        )
        delay = self.retry_delay_seconds if attempt > 1 else 0
        calls_df = urls_df.repartition(
            self.concurrency, F.xxhash64(*REQUEST_KEY)
        ).mapInArrow(
            lambda batches: self._call_each(batches, delay),
            f"run_at timestamp, {LOCATION} string, call struct<{_CALL_RESULT_SCHEMA}>",
        )
        derived_columns = {
            "response_id": F.xxhash64(*REQUEST_KEY, F.lit(attempt)),
            "attempt": F.lit(attempt),
            "requested_at": F.timestamp_micros("started"),
            "body": F.try_validate_utf8(F.col("body").cast("string")),
        }
        return (
            calls_df.select(*REQUEST_KEY, "call.*")
            .withColumns(derived_columns)
            .select(*RESPONSES_SCHEMA)
        )

    def _call_each(
        self, batches: Iterable[pa.RecordBatch], delay: float
    ) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            if batch_index == 0:
                time.sleep(delay)
            for start in range(0, batch.num_rows, _CALLS_PER_BATCH):
                chunk = batch.slice(start, _CALLS_PER_BATCH)
                results = [self._call_one(url) for url in chunk["url"].to_pylist()]
                yield chunk.select(REQUEST_KEY).append_column(
                    "call", pa.array(results, _CALL_RESULT_ARROW_TYPE)
                )

    def _call_one(self, url: str) -> tuple:
        start_micros = self.clock_ns() // 1000
        start_monotonic = time.monotonic()
        status = error = body = None
        try:
            status, body = self.transport(url, self.timeout_seconds)
        except (OSError, HTTPException) as exc:
            error = f"{type(exc).__name__}: {exc}"
        return (
            start_micros,
            int((time.monotonic() - start_monotonic) * 1000),
            status,
            error,
            body,
        )
