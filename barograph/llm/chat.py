"""Format conversations for training, with a loss mask aligned by token offsets.

Each conversation is rendered in full and encoded once, with offsets for every token. Each turn's
character span is then located in the sorted token offsets by binary search.
"""

import json
import re
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from barograph.llm.batches import slice_batches
from barograph.llm.bpe import BatchTokenizer
from barograph.llm.vocabulary import BYTE_LEVEL, detect_vocabulary_kind
from barograph.llm.workers import broadcast_tokenizer

TURNS_PER_BLOCK = 4096
CHARS_PER_PART = 1 << 20

_CHARS_PER_BATCH = 1 << 19
_FORMATTED_SCHEMA = (
    "conv_id long, block long, part int, formatted string,"
    " token_ids array<int>, loss_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `start`, role, `separator`, text, `end`; each marker is a single token.

    Markers and `reserved` strings inside a role or text are escaped by inserting a backslash after
    their first character. If backslashes are already there, one more is added, so escaping is
    reversible.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        forbidden_chars = {"\\", *[control[:1] for control in self.controls]}
        if any(
            len(c) < 2 or c[0] == "\\" or forbidden_chars & set(c[1:])
            for c in self.controls
        ):
            raise ValueError(
                "Control strings must open with a character that none has inside."
            )

    @property
    def markers(self) -> list[str]:
        """The strings that delimit a turn."""
        return [self.start, self.separator, self.end]

    @property
    def controls(self) -> list[str]:
        """The control strings that must be escaped."""
        return [*self.markers, *self.reserved]

    @cached_property
    def _escape_place(self) -> str:
        return "|".join(
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        )

    def escape(self, text: str) -> str:
        """Escape all control strings in `text`."""
        return re.sub(self._escape_place, r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Restore the control strings escaped by `escape`."""
        return (
            re.sub(rf"({self._escape_place})\\", r"\1", text) if "\\" in text else text
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one (role, text) pair per turn."""
        start, separator, end = map(re.escape, self.markers)
        turns = re.findall(f"{start}(.*?){separator}(.*?){end}", formatted, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    def tokenizer(self, tokenizer_json: str) -> Tokenizer:
        """Build a tokenizer from its JSON definition, adding the markers as special tokens."""
        tokenizer = Tokenizer.from_str(tokenizer_json)
        unescaped = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        if unescaped := unescaped - set(self.controls):
            raise ValueError(
                f"The template must reserve the special tokens {sorted(unescaped)}."
            )
        tokenizer.add_special_tokens(self.markers)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        return tokenizer


def make_offset_encoder(
    tokenizer: Tokenizer,
) -> Callable[[list[str]], Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return a function that yields each text's token ids and (start, end) code point offsets.

    Plain byte-level tokens reproduce the text exactly, so offsets can be derived from token
    lengths. Other tokenizers fall back to their own offset tracking, which is slower.
    """
    tokenizer_json = tokenizer.to_str()
    if (
        tokenizer.decoder
        and detect_vocabulary_kind(json.loads(tokenizer_json)) == BYTE_LEVEL
    ):
        return BatchTokenizer(tokenizer_json).encode_with_offsets

    def encode(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for text in texts:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            yield np.int32(encoding.ids), np.int64(encoding.offsets).reshape(-1, 2)

    return encode


def turn_block_id(turns_per_block: int = TURNS_PER_BLOCK) -> Column:
    """Return the block id of a row's `turn`; always 0 for conversations of typical length."""
    return F.expr(f"coalesce(turn, 0) div {int(turns_per_block)}")


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    train_on_end: bool = False,
    turns_per_block: int = TURNS_PER_BLOCK,
    chars_per_part: int = CHARS_PER_PART,
) -> DataFrame:
    """Build `formatted`, `token_ids` and `loss_mask` from `conv_id`, `turn`, `role` and `text`.

    The mask covers exactly the texts of `trained_roles`, plus their end markers if `train_on_end`
    is set. Each conversation produces one row unless it is too large for a single task or row, in
    which case it is split at turn boundaries: one `block` per `turns_per_block` turn numbers,
    distributed across tasks, and a new `part` after `chars_per_part` characters. Concatenating the
    rows by block and part gives exactly the unsplit result, because no token crosses a marker.

    A null role or text is treated as empty. A null turn is treated as turn 0 and sorts first among
    those, and null ids form a single conversation. Ties on turn are broken by role and text, and
    duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    template.tokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    get_encoder = broadcast_tokenizer(
        turns.sparkSession,
        tokenizer_path,
        lambda text: make_offset_encoder(template.tokenizer(text)),
    )
    schema = to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA))

    def render_turns(rows: list[dict]) -> dict:
        rendered, trained_spans, offset = [], [], 0
        for row in rows:
            header = (
                template.start + template.escape(row["role"] or "") + template.separator
            )
            rendered.append(header + template.escape(row["text"] or "") + template.end)
            if row["role"] in trained_roles:
                end_trim = 0 if train_on_end else len(template.end)
                trained_spans.append(
                    (offset + len(header), offset + len(rendered[-1]) - end_trim)
                )
            offset += len(rendered[-1])
        return {"formatted": "".join(rendered), "trained": trained_spans}

    def format_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        parts = (
            {
                "conv_id": conv_id,
                "block": block,
                "part": part_index,
                **render_turns(part),
            }
            for (conv_id, block), group in groupby(rows, itemgetter("conv_id", "block"))
            for part_index, part in enumerate(
                _chunk_rows(group, "text", chars_per_part)
            )
        )
        for chunk in _chunk_rows(parts, "formatted", _CHARS_PER_BATCH):
            for part, (ids, offsets) in zip(
                chunk, get_encoder()([part["formatted"] for part in chunk])
            ):
                part.update(
                    token_ids=ids, loss_mask=mask_spans(offsets, part["trained"])
                )
            yield pa.RecordBatch.from_pylist(chunk, schema)

    block = turn_block_id(turns_per_block).alias("block")
    blocks = turns.select("conv_id", block, "turn", "role", "text").repartition(
        "conv_id", "block"
    )
    sort_keys = ["conv_id", F.coalesce("turn", F.lit(0)), "turn", "role", "text"]
    return blocks.sortWithinPartitions(*sort_keys).mapInArrow(
        format_partition, _FORMATTED_SCHEMA
    )


def mask_spans(token_spans: ArrayLike, spans: list[tuple[int, int]]) -> np.ndarray:
    """Return a boolean mask of the sorted `token_spans` that overlap any non-empty span."""
    starts, ends = np.ascontiguousarray(np.reshape(token_spans, (-1, 2)).T)
    mask = np.zeros(len(starts), bool)
    for start, end in spans:
        if start < end:
            mask[ends.searchsorted(start, "right") : starts.searchsorted(end)] = True
    return mask


def _chunk_rows(
    rows: Iterable[dict], column: str, target_chars: int
) -> Iterator[list[dict]]:
    """Yield chunks of consecutive rows with about `target_chars` characters in `column`.

    Each row counts as at least 32 characters.
    """
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += max(len(row[column] or ""), 32)
        if size >= target_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
