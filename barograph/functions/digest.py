"""Content digests for identifying duplicate forecasts regardless of serialisation.

The digests in the ingestion log were computed from the output of Python's `json` module. Spark's
JSON writer formats numbers and non-ASCII characters differently, so canonicalisation runs in
Python as an Arrow UDF.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from barograph.functions.columns import ColumnOrName

# Top-level field that varies between responses containing the same forecast.
VOLATILE_FIELD = "generationtime_ms"

_STRING_OR_INFINITY = re.compile(r'("(?:[^"\\]|\\.)*")|Infinity')


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse_json_object(text: str | None) -> dict | None:
    """Parse the text into a dict, or return None if it isn't exactly one JSON object."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def canonicalise(text: str | None) -> str | None:
    """Return compact ASCII JSON with sorted keys and no volatile field; None for non-objects."""
    document = parse_json_object(text)
    if document is None:
        return None
    document.pop(VOLATILE_FIELD, None)
    canonical = json.dumps(
        document, sort_keys=True, separators=(",", ":"), check_circular=False
    )
    if "Infinity" in canonical:
        # Numbers that overflow a double are dumped as Infinity, which is not valid JSON.
        canonical = _STRING_OR_INFINITY.sub(
            lambda match: match[1] or "1e999", canonical
        )
    return canonical


@F.arrow_udf(StringType())
def canonical_text(texts: pa.Array) -> pa.Array:
    """Apply `canonicalise` to a string column."""
    return pa.array([canonicalise(text.as_py()) for text in texts], pa.string())


def digest_canonical_json(canonical_json: ColumnOrName) -> Column:
    """Return the lowercase hex SHA-256 of already canonicalised JSON."""
    return F.sha2(canonical_json, 256)


def digest_of(text: ColumnOrName) -> Column:
    """Canonicalise a JSON object and return its digest, or null for any other text."""
    return digest_canonical_json(canonical_text(text))
