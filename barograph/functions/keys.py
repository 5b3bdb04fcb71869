"""Build and parse file names and object keys in the raw zone.

A document contains neither its location nor its capture time. Both are encoded in its object key:

    forecast_raw/location_name=<name>/capture_year=yyyy/capture_month=MM/capture_day=dd/
        capture_hour=HH/capture_minute=mm/<prefix>_<name>_yyyyMMddHHmm.json

The name is percent-encoded so that slashes and commas don't break paths or key lists.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barograph.functions.columns import ColumnOrName, as_column
from barograph.functions.utc import (
    MINUTE_STAMP_PATTERN,
    format_minute_stamp,
    parse_minute_stamp,
)
from barograph.schemas import CAPTURE_TIME, LOCATION, SOURCE_FILE

# Raw zone layout: top-level prefix, time partitions with their digit widths, and file name prefix.
RAW_PREFIX = "forecast_raw"
TIME_PARTITION_WIDTHS = {
    "capture_year": 4,
    "capture_month": 2,
    "capture_day": 2,
    "capture_hour": 2,
    "capture_minute": 2,
}
FILE_PREFIX = "provider-16day-hourly-forecast"

OBJECT_STORE_SCHEME = "s3a"

_FILE_NAME_PATTERN = r"(?s)^[^_]+_(.+)_(\d{12})\.json\z"


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def percent_encode(name: ColumnOrName) -> Column:
    """Encode every UTF-8 byte outside `A-Z a-z 0-9 - . _ ~` as `%XX`."""
    return _replace_all(F.url_encode(name), {"+": "%20", "*": "%2A", "%7E": "~"})


def unescape_name(escaped: ColumnOrName) -> Column:
    """Reverse one level of `percent_encode`, leaving plus signs and undecodable input unchanged."""
    escaped = as_column(escaped)
    plus_encoded = _replace_all(escaped, {"+": "%2B"})
    # The decoder replaces invalid UTF-8 with U+FFFD, so mask existing U+FFFD to detect errors.
    masked = F.try_url_decode(
        F.regexp_replace(plus_encoded, "(?i)%EF%BF%BD|\ufffd", "?")
    )
    is_decodable = ~escaped.rlike(r"%(?!\p{XDigit}{2})") & ~masked.contains("\ufffd")
    return F.when(is_decodable, F.try_url_decode(plus_encoded)).otherwise(escaped)


def build_file_name(location: ColumnOrName, captured_at: ColumnOrName) -> Column:
    """Build the raw file name for a capture."""
    return F.concat(
        F.lit(f"{FILE_PREFIX}_"),
        percent_encode(location),
        F.lit("_"),
        format_minute_stamp(captured_at),
        F.lit(".json"),
    )


def extract_file_name_day(file_name: ColumnOrName = "file_name") -> Column:
    """Extract yyyyMMdd from a file name's timestamp suffix as an integer, or 0 if there is none."""
    digits = F.regexp_extract(file_name, r"(\d{8})\d{4}\.json\z", 1)
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def extract_file_name_timestamp(file_name: ColumnOrName) -> Column:
    """Parse a file name's timestamp suffix, regardless of its prefix; null if there is none."""
    return parse_minute_stamp(F.regexp_extract(file_name, r"_(\d{12})\.json\z", 1))


def parse_file_name_capture_time(file_name: ColumnOrName) -> Column:
    """Parse the capture time from `<prefix>_<name>_<minute>.json`; null for other file names."""
    return parse_minute_stamp(F.regexp_extract(file_name, _FILE_NAME_PATTERN, 2))


def parse_file_name_location(file_name: ColumnOrName) -> Column:
    """Parse the location, which may contain underscores, from a file name; null if malformed."""
    location = unescape_name(F.regexp_extract(file_name, _FILE_NAME_PATTERN, 1))
    return F.when(parse_file_name_capture_time(file_name).isNotNull(), location)


def _format_object_key(
    encoded_name: Column, stamp: Column, file_name: ColumnOrName
) -> Column:
    path_template = "".join(
        f"/{column}=${group}" for group, column in enumerate(TIME_PARTITION_WIDTHS, 1)
    )
    return F.concat(
        F.lit(f"{RAW_PREFIX}/{LOCATION}="),
        encoded_name,
        F.regexp_replace(stamp, MINUTE_STAMP_PATTERN, f"{path_template}/"),
        file_name,
    )


def build_object_key(location: ColumnOrName, captured_at: ColumnOrName) -> Column:
    """Build the raw zone object key for a capture."""
    file_name = build_file_name(location, captured_at)
    return _format_object_key(
        percent_encode(location), format_minute_stamp(captured_at), file_name
    )


def file_name_to_object_key(file_name: ColumnOrName) -> Column:
    """Derive the object key from a file name, or return null if the name is malformed."""
    name, stamp = (
        F.regexp_extract(file_name, _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    return F.when(
        parse_file_name_capture_time(file_name).isNotNull(),
        _format_object_key(name, stamp, file_name),
    )


def build_object_uri(root: Column, key: ColumnOrName = "object_key") -> Column:
    """Build an object's full URI from the storage root and its key, without re-encoding the key."""
    return F.concat(root, F.lit("/"), key)


def build_bucket_uri(bucket: ColumnOrName = "bucket_name") -> Column:
    """Build the root URI of an object store bucket."""
    return F.concat(F.lit(f"{OBJECT_STORE_SCHEME}://"), bucket)


def _extract_partition_value(
    key: ColumnOrName, partition_col: str, value_pattern: str
) -> Column:
    return F.regexp_extract(key, f"(?:^|/){partition_col}=({value_pattern})/", 1)


def extract_key_file_name(key: ColumnOrName) -> Column:
    """Extract the last segment of an object key without decoding it."""
    return F.substring_index(key, "/", -1)


def parse_key_location(key: ColumnOrName) -> Column:
    """Parse the location from a key's partition path, or return null if it is missing."""
    return unescape_name(
        F.nullif(_extract_partition_value(key, LOCATION, "[^/]+"), F.lit(""))
    )


def parse_key_capture_time(key: ColumnOrName) -> Column:
    """Parse the capture time from a key's partitions; null if incomplete, unpadded or invalid."""
    parts = [
        _extract_partition_value(key, name, rf"\d{{{width}}}")
        for name, width in TIME_PARTITION_WIDTHS.items()
    ]
    return parse_minute_stamp(F.concat(*parts))


def build_lineage_columns(key: ColumnOrName) -> dict[str, Column]:
    """Build the curated columns that are derived from an object's key rather than its content."""
    return {
        SOURCE_FILE: extract_key_file_name(key),
        LOCATION: parse_key_location(key),
        CAPTURE_TIME: parse_key_capture_time(key),
    }
