"""Byte-pair encoding (BPE) and decoding using forced-boundary splitting.

Two bytes that are not adjacent in any vocabulary token can never be merged, so a text can be split
between them, the fragments encoded independently, and their ids concatenated. The ids match those
of the tokenizers library. Neither encoding nor decoding requires a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from barograph.llm.batches import add_text_columns, build_list_array, map_batches
from barograph.llm.vocabulary import Vocabulary
from barograph.llm.workers import broadcast_tokenizer

_IDS_PER_SLICE = 1 << 19
# In UTF-8, these bytes continue a character; all other bytes start one.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def encode_texts(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Replace `text` with `token_ids`. If `with_decoded`, also add `decoded` as in `decode_ids`.

    No special tokens are added and there is no truncation or padding; a special token that appears
    in the text maps to its own id. Null or empty text yields an empty list. Duplicate rows and
    other columns are preserved.
    """
    get_tokenizer = broadcast_tokenizer(
        docs.sparkSession, tokenizer_path, BatchTokenizer
    )

    def encode(texts: pa.StringArray) -> list[pa.Array]:
        id_lists = get_tokenizer().encode(texts.to_pylist())
        return (
            [id_lists, get_tokenizer().decode(id_lists)] if with_decoded else [id_lists]
        )

    columns_ddl = "token_ids array<int>" + (", decoded string" if with_decoded else "")
    return add_text_columns(docs, encode, columns_ddl, keep_text=False)


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `token_ids` into a `decoded` column, keeping special tokens.

    If the vocabulary has no decoder, tokens are joined with spaces. Null, negative and unknown ids
    are skipped, a null list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_path, BatchTokenizer)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(
                len(batch) * _IDS_PER_SLICE // (len(batch["token_ids"].values) + 1), 1
            )
            for start in range(0, len(batch), step):
                chunk = batch.slice(start, step)
                yield chunk.append_column(
                    "decoded", get_tokenizer().decode(chunk["token_ids"])
                )

    df = df.drop("decoded")
    schema = StructType([*df.schema, StructField("decoded", StringType())])
    return map_batches(df, decode, schema)


class BatchTokenizer:
    """Encodes and decodes batches of texts within a single worker."""

    def __init__(self, tokenizer_json: str) -> None:
        vocabulary = self._vocabulary = Vocabulary(tokenizer_json)
        self._tokens = pa.array([*vocabulary.decoded_tokens(), None], pa.binary())
        self._separator = b"" if vocabulary.decodes_to_bytes else b" "

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct pre-token once per block."""
        ids = [pa.array([], pa.int32())]
        lengths = np.zeros(len(texts), np.int64)
        for row_indices, pretokens in self._vocabulary.splitter.split(texts):
            id_lists = self._vocabulary.encode(pretokens.dictionary).take(
                pretokens.indices
            )
            ids.append(id_lists.flatten())
            np.add.at(lengths, row_indices, np.diff(id_lists.offsets).astype(np.int64))
        return build_list_array(pa.concat_arrays(ids), lengths)

    def encode_with_offsets(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's token ids and their (start, end) offsets in code points.

        The vocabulary must round-trip its input bytes exactly. If a character is split across
        tokens, the offsets of each of those tokens include it.
        """
        for row in self.encode(texts):
            ids = row.values.to_numpy()
            n_spanned, n_started = self._extents.take(ids, axis=1)
            ends = n_started.cumsum()
            yield ids, np.array([ends - n_spanned, ends]).T

    @cached_property
    def _extents(self) -> np.ndarray:
        """The number of characters each token spans and the number that start in it, by id."""
        tokens = [token or b" " for token in self._tokens.to_pylist()]
        n_started = np.array(
            [len(token.translate(None, _UTF8_CONTINUATION_BYTES)) for token in tokens]
        )
        return np.array(
            [
                n_started + [token[0] in _UTF8_CONTINUATION_BYTES for token in tokens],
                n_started,
            ]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        null_id = len(self._tokens) - 1
        tokens = self._tokens.take(np.where((ids >= 0) & (ids < null_id), ids, null_id))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        if tokens.null_count:
            unknown_rows = np.repeat(np.arange(len(lengths)), lengths)[
                np.asarray(tokens.is_null())
            ]
            tokens = tokens.drop_null()
            lengths = lengths - np.bincount(unknown_rows, minlength=len(lengths))
        joined = pc.binary_join(build_list_array(tokens, lengths), self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
