"""Column names and schemas of the tables that the jobs read and write."""

ColumnTypes = dict[str, str]

LOCATION = "location_name"
SOURCE_FILE = "raw_object_key"
CAPTURE_TIME = "capture_datetime_utc"
VALID_TIME = "valid_datetime_utc"
CELSIUS = "temperature_2m_celsius"

# Maps the provider's hourly variables, in request order, to their curated column names.
MEASURES = {
    "temperature_2m": "temperature_2m_celsius",
    "relative_humidity_2m": "relative_humidity_2m_percentage",
    "precipitation": "precipitation_mm",
    "wind_speed_10m": "wind_speed_10m_kmh",
    "wind_direction_10m": "wind_direction_10m_degrees",
    "pressure_msl": "pressure_msl_hpa",
}
VARIABLES = tuple(MEASURES)

COORDINATES = ("latitude", "longitude")
COORDINATE_TYPE = "decimal(9,6)"

_FLAG_COLUMNS = dict.fromkeys(VARIABLES, "boolean")
_AUDIT_COLUMNS = {"meta_created_at": "timestamp", "meta_updated_at": "timestamp"}

CONFIG_SCHEMA: ColumnTypes = {
    "id": "bigint",
    LOCATION: "string",
    **dict.fromkeys(COORDINATES, COORDINATE_TYPE),
    **_FLAG_COLUMNS,
    **_AUDIT_COLUMNS,
}

SUBMISSIONS_SCHEMA: ColumnTypes = {
    "submission_id": "bigint",
    "batch_id": "bigint",
    "submitted_at": "timestamp",
    LOCATION: "string",
    **dict.fromkeys(COORDINATES, "string"),
    **_FLAG_COLUMNS,
}

RESPONSES_SCHEMA: ColumnTypes = {
    "response_id": "bigint",
    "run_at": "timestamp",
    LOCATION: "string",
    "attempt": "int",
    "requested_at": "timestamp",
    "elapsed_ms": "int",
    "http_status": "int",
    "error_text": "string",
    "body": "string",
}

LOG_SCHEMA: ColumnTypes = {
    "id": "bigint",
    "file_name": "string",
    "file_digest": "string",
    **_AUDIT_COLUMNS,
}

RAW_OBJECTS_SCHEMA: ColumnTypes = {
    "object_key": "string",
    "stored_at": "timestamp",
    "payload": "string",
}

MANIFESTS_SCHEMA: ColumnTypes = {
    "manifest_id": "bigint",
    "launched_at": "timestamp",
    "bucket_name": "string",
    "object_keys": "string",
}

CURATED_SCHEMA: ColumnTypes = {
    SOURCE_FILE: "string",
    LOCATION: "string",
    CAPTURE_TIME: "timestamp",
    VALID_TIME: "timestamp",
    "valid_year": "int",
    "valid_month": "int",
    "valid_day": "int",
    "valid_hour": "int",
    CELSIUS: "double",
}
CURATED_WIDE_SCHEMA: ColumnTypes = {
    **CURATED_SCHEMA,
    **dict.fromkeys(MEASURES.values(), "double"),
}

VALID_DATE_COLUMNS = ("valid_year", "valid_month", "valid_day")
CURATED_PARTITION_COLUMNS = (LOCATION, *VALID_DATE_COLUMNS)


def to_ddl(columns: ColumnTypes) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
