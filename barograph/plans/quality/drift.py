"""Detect schema drift by tracking which fields and types the provider has sent, and when."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.digest import parse_json_object
from barograph.sources.dataset import read_table

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELD_COUNTS_SCHEMA = (
    "array<struct<field_path string, json_type string, occurrences bigint>>"
)
_FIELD_COUNTS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"field_path": pa.string(), "json_type": pa.string(), "occurrences": pa.int64()}
    )
)


def _count_fields(text: str) -> list[tuple[str, str, int]]:
    """Count a document's (field path, JSON type) pairs at any depth, which a fixed schema can't do."""
    counts = Counter()
    stack = [(key, [value]) for key, value in (parse_json_object(text) or {}).items()]
    while stack:
        path, values = stack.pop()
        type_counts = Counter(map(type, values))
        for python_type, count in type_counts.items():
            counts[path, _JSON_TYPES[python_type]] += count
        for value in values if dict in type_counts or list in type_counts else ():
            if isinstance(value, dict):
                stack.extend((f"{path}.{key}", [child]) for key, child in value.items())
            elif isinstance(value, list):
                stack.append((f"{path}[]", value))
    # JSON keys can contain unpaired surrogates, which can't be stored in a UTF-8 column.
    return [
        (path.encode(errors="replace").decode(), json_type, n)
        for (path, json_type), n in counts.items()
    ]


def _count_fields_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_count_fields(text) for text in texts.to_pylist()], _FIELD_COUNTS_ARROW_TYPE
    )


def field_census(objects: DataFrame) -> DataFrame:
    """Return one row per field path and JSON type, with counts and first and last seen times."""
    field_counts = F.inline(
        F.arrow_udf(_count_fields_batch, _FIELD_COUNTS_SCHEMA)("payload")
    )
    return (
        objects.select("stored_at", field_counts)
        .groupBy("field_path", "json_type")
        .agg(
            F.count("*").alias("object_count"),
            F.sum("occurrences").alias("value_count"),
            F.min("stored_at").alias("first_seen"),
            F.max("stored_at").alias("last_seen"),
        )
    )


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in a dataset's raw objects."""
    return field_census(read_table(spark, data_dir, "raw_objects"))
