"""A byte-level BPE vocabulary loaded from the `tokenizer.json` format for use on workers."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barograph.llm.merges import MergeTable, token_to_bytes
from barograph.llm.pre_tokens import PreTokenizer

BYTE_LEVEL = "byte-level"
WORD_LEVEL = "word-level"

# The pre-tokenizer and normalizer settings that identify a word-level tokenizer file.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class Vocabulary:
    """The pre-tokenizer (`splitter`), BPE `merges` and special tokens of a tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        if (kind := detect_vocabulary_kind(spec)) is None:
            raise ValueError(
                "Only plain byte-level BPE and its lower-casing form are supported."
            )
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._ids = spec["model"]["vocab"]
        self.splitter = PreTokenizer(self._special_ids, by_words=kind == WORD_LEVEL)
        self.merges = MergeTable(spec["model"])
        self.decodes_to_bytes = spec["decoder"] is not None

    def encode(self, pre_tokens: pa.StringArray) -> pa.ListArray:
        """Return the token IDs of each pre-token. A special token maps to its own single ID."""
        bpe_ids = self.merges.encode(pre_tokens)
        special_ids = pa.array(
            [[id_] for id_ in self._special_ids.values()], bpe_ids.type
        )
        special_indices = pc.index_in(
            pre_tokens, pa.array(list(self._special_ids), pa.string())
        )
        indices = pc.coalesce(
            special_indices, pa.array(len(special_ids) + np.arange(len(bpe_ids)))
        )
        return pa.concat_arrays([special_ids, bpe_ids]).take(indices)

    def decoded_tokens(self) -> list[bytes | None]:
        """Return each token's decoded bytes by ID, or its UTF-8 token string if there is no decoder."""
        decoded = {id_: token.encode() for token, id_ in self._special_ids.items()}
        for token, id_ in self._ids.items():
            decoded.setdefault(
                id_, token_to_bytes(token) if self.decodes_to_bytes else token.encode()
            )
        return [decoded.get(id_) for id_ in range(max(decoded) + 1)]


def detect_vocabulary_kind(spec: dict) -> str | None:
    """Return the vocabulary kind of a parsed tokenizer file, or None if it has unsupported options."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    is_word_level = splits == [_WORD_SPLIT]
    expected_normalizer = (
        {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        if is_word_level
        else None
    )
    unsupported_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if is_word_level else []),
    )
    if (
        model["type"] != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or (splits and not is_word_level)
        or byte_level.get("type") != "ByteLevel"
        or byte_level["add_prefix_space"]
        or byte_level.get("use_regex", True) == is_word_level
        or spec["normalizer"] != expected_normalizer
        or (spec["decoder"] or byte_level)["type"] != "ByteLevel"
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_options
        )
    ):
        return None
    return WORD_LEVEL if is_word_level else BYTE_LEVEL
