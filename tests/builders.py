"""Test data builders. All locations and forecasts are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barograph.schemas import VARIABLES, ColumnTypes

START = datetime(2025, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(9,6)": pa.decimal128(9, 6),
}


def make_arrow_table(rows: Iterable[dict], schema: ColumnTypes) -> pa.Table:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: ColumnTypes
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def time_at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(hours=hours, **timedelta_kwargs)


def make_location(
    row_id: int, name: str, latitude: float = 0, longitude: float = 0, **flags
) -> dict:
    return {
        "id": row_id,
        "location_name": name,
        "latitude": Decimal(f"{latitude:.6f}"),
        "longitude": Decimal(f"{longitude:.6f}"),
        **dict.fromkeys(VARIABLES, True),
        **flags,
        "meta_created_at": time_at(-1000),
        "meta_updated_at": time_at(-500),
    }


def make_submission(
    row_id: int, name: str | None, batch: int | None = None, **overrides
) -> dict:
    return {
        "submission_id": row_id,
        "batch_id": row_id if batch is None else batch,
        "submitted_at": time_at(),
        "location_name": name,
        "latitude": "1.5",
        "longitude": "2.5",
        **dict.fromkeys(VARIABLES, True),
        **overrides,
    }


def make_document(
    temperatures: list | None, start: datetime = START, **overrides: object
) -> str:
    hours = [start + timedelta(hours=hour) for hour in range(len(temperatures or ()))]
    hourly = {
        "time": [f"{hour:%Y-%m-%dT%H:%M}" for hour in hours],
        "temperature_2m": temperatures,
    }
    return json.dumps(
        {"hourly_units": {"temperature_2m": "°C"}, "hourly": hourly | overrides}
    )


def make_response(
    row_id: int, name: str, run_at: datetime, body: str | None, **overrides
) -> dict:
    return {
        "response_id": row_id,
        "run_at": run_at,
        "location_name": name,
        "attempt": 1,
        "requested_at": run_at + timedelta(seconds=5),
        "elapsed_ms": 100,
        "http_status": 200,
        "error_text": None,
        "body": body,
        **overrides,
    }


def file_name(name: str, captured_at: datetime) -> str:
    return f"provider-16day-hourly-forecast_{quote(name, safe='')}_{captured_at:%Y%m%d%H%M}.json"


def object_key(name: str, captured_at: datetime) -> str:
    partition_format = "capture_year=%Y/capture_month=%m/capture_day=%d/capture_hour=%H/capture_minute=%M"
    return (
        f"forecast_raw/location_name={quote(name, safe='')}/{captured_at.strftime(partition_format)}/"
        f"{file_name(name, captured_at)}"
    )


def make_raw_object(
    name: str, captured_at: datetime, payload: str, **overrides
) -> dict:
    key = object_key(name, captured_at)
    return {
        "object_key": key,
        "stored_at": captured_at,
        "payload": payload,
        **overrides,
    }


def make_log_entry(
    row_id: int | None, name: str | None, digest: str, logged_at: datetime
) -> dict:
    return {
        "id": row_id,
        "file_name": name,
        "file_digest": digest,
        "meta_created_at": logged_at,
        "meta_updated_at": logged_at,
    }


def make_curated_row(
    name: str | None,
    captured_at: datetime | None,
    valid_time: datetime | None,
    celsius: float | None,
) -> dict:
    date_parts = ("year", "month", "day", "hour")
    return {
        "raw_object_key": file_name(name or "unknown", captured_at or START),
        "location_name": name,
        "capture_datetime_utc": captured_at,
        "valid_datetime_utc": valid_time,
        **{f"valid_{part}": getattr(valid_time, part, None) for part in date_parts},
        "temperature_2m_celsius": celsius,
    }
