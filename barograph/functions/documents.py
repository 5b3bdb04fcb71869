"""Strict parsing of the provider's JSON documents, inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barograph.functions.columns import ColumnOrName, as_column, let
from barograph.schemas import VARIABLES

MIN_HTTP_ERROR_STATUS = 400

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}
_HOURLY_FIELDS = [
    "time array<string>",
    *[f"{name} array<double>" for name in VARIABLES],
]
DOCUMENT_SCHEMA = f"hourly struct<{', '.join(_HOURLY_FIELDS)}>, mismatch string"
_HOURLY_VARIANT_SCHEMA = ", ".join(f"{name} variant" for name in ("time", *VARIABLES))
_UNITS_SCHEMA = (
    f"hourly_units struct<{', '.join(f'{name} string' for name in VARIABLES)}>"
)


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON object. Never null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is parsed as the first element of a two-element array. The second element is a sentinel holding
    the text's hash, and is only reached if exactly one complete value precedes it.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(wrapped, "array<struct<seal string>>", _STRICT_JSON_OPTIONS)

    def is_object_with_sentinel(items: Column) -> Column:
        return (
            (F.size(items) == 2)
            & F.get(items, 0).isNotNull()
            & (F.get(items, 1).seal == sentinel)
        )

    return F.coalesce(F.exists(F.array(parsed), is_object_with_sentinel), F.lit(False))


def has_success_status(http_status: ColumnOrName = "http_status") -> Column:
    """Check whether a response was received with a non-error HTTP status. Never null."""
    status = as_column(http_status)
    return status.isNotNull() & (status < MIN_HTTP_ERROR_STATUS)


def is_successful_response(
    http_status: ColumnOrName = "http_status", body: ColumnOrName = "body"
) -> Column:
    """Check for a non-error HTTP status and a body that is exactly one JSON object. Never null."""
    return has_success_status(http_status) & is_json_object(body)


def extract_error_reason(body: ColumnOrName) -> Column:
    """Extract the top-level `reason` string from a JSON object body, or null if there is none."""
    reason = F.from_json(body, "reason variant", _STRICT_JSON_OPTIONS).reason
    has_reason = is_json_object(body) & (F.schema_of_variant(reason) == "STRING")
    return F.when(has_reason, reason.cast("string"))


def parse_document(text: ColumnOrName) -> Column:
    """Parse the text with `DOCUMENT_SCHEMA`, or return null if it isn't exactly one JSON object.

    For duplicate keys the last value wins, as in the digest. Spark's parser also keeps the last
    value, but marks the record as corrupt if an earlier one has the wrong type. The rare document
    with a mismatch is therefore reparsed using only the last value of each key.
    """

    def parse(json_text: ColumnOrName) -> Column:
        return F.from_json(json_text, DOCUMENT_SCHEMA, _STRICT_JSON_OPTIONS)

    def reparse_on_mismatch(document: Column) -> Column:
        reparsed = F.when(
            document.mismatch.isNotNull(), parse(_parse_with_last_key_wins(text))
        )
        return F.coalesce(reparsed, document)

    return F.when(is_json_object(text), let(parse(text), reparse_on_mismatch))


def _parse_with_last_key_wins(text: ColumnOrName) -> Column:
    """Rebuild the JSON from each known field's last value; null if `hourly` is a non-object."""
    hourly = F.from_json(text, "hourly string", _STRICT_JSON_OPTIONS).hourly
    variant = F.from_json(text, "hourly variant", _STRICT_JSON_OPTIONS).hourly
    string_value = F.when(
        F.schema_of_variant(variant) == "STRING", variant.cast("string")
    )
    fields = F.from_json(
        hourly, f"{_HOURLY_VARIANT_SCHEMA}, mismatch string", _STRICT_JSON_OPTIONS
    )
    is_object = (
        hourly.startswith("{")
        & ~string_value.eqNullSafe(hourly)
        & fields.mismatch.isNull()
    )
    return F.when(
        hourly.isNull() | is_object, F.to_json(F.struct(fields.alias("hourly")))
    )


def is_readable(document: Column, text: ColumnOrName) -> Column:
    """Check that every known field of a parsed document is absent, null or of its declared type.

    Spark coerces any JSON value into a string field, so `hourly.time` is checked separately. Only
    a JSON string can start with a 2 and contain a colon; the rare document that fails this fast
    check is reparsed as a variant.
    """
    looks_like_strings = F.forall(
        document.hourly.time, lambda time: time.startswith("2") & time.contains(":")
    )
    raw_times = F.from_json(
        text, "hourly struct<time variant>", _STRICT_JSON_OPTIONS
    ).hourly.time
    is_string_array = F.schema_of_variant(raw_times).eqNullSafe("ARRAY<STRING>")
    has_string_times = F.when(~looks_like_strings, is_string_array).otherwise(True)
    return document.isNotNull() & document.mismatch.isNull() & has_string_times


def hourly_units(text: ColumnOrName) -> Column:
    """Extract a struct of each variable's unit, where the document specifies one."""
    return F.from_json(text, _UNITS_SCHEMA, _STRICT_JSON_OPTIONS).hourly_units


def count_non_null(array: ColumnOrName) -> Column:
    """Count the non-null elements of an array. Returns null for a null array."""
    return F.array_size(F.array_compact(array)).cast("bigint")


def has_hourly_object(text: ColumnOrName) -> Column:
    """Check for an `hourly` object, which distinguishes forecasts from other provider messages."""
    return F.from_json(text, "hourly struct<>", _STRICT_JSON_OPTIONS).hourly.isNotNull()
