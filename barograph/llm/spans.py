"""Redaction of typed text spans. Offsets are in code points, and the end is exclusive."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from barograph.llm.batches import map_batches, slice_batches

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def redact(df: DataFrame) -> DataFrame:
    """Replace each of a row's `spans` in `text` with its uppercased kind, such as `[EMAIL]`.

    Overlapping spans are merged and labeled by the earliest span, with ties going to the longest.
    Null texts and texts without spans are unchanged. `spans` is dropped, since its offsets no
    longer apply.
    """

    def redact_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = map(
                _redact_text, batch["text"].to_pylist(), batch["spans"].to_pylist()
            )
            texts = pa.array(list(texts), batch["text"].type)
            text_index = batch.schema.get_field_index("text")
            yield batch.set_column(text_index, "text", texts).drop_columns(["spans"])

    return map_batches(df, redact_batches, df.drop("spans").schema)


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(
        spans, key=lambda span: (span["start"], -span["end"], span["kind"])
    ):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
