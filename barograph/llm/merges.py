"""Vectorized byte-pair encoding (BPE) merges over independent fragments.

Two bytes that are never adjacent in any token cannot be merged. Splitting at these boundaries gives
independent fragments, so a batch runs in lockstep: each iteration applies one merge per fragment.
"""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.models import BPE

from barograph.llm.batches import build_list_array, get_text_buffers

# Each merge costs one iteration, so longer fragments use the tokenizers library's priority queue.
MAX_VECTORIZED_LENGTH = 96

# Vocabularies map printable bytes to themselves and all other bytes to U+0100 and up.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {byte: byte for byte in range(256)} | dict(
    zip(_UNPRINTABLE_BYTES, range(256, 512))
)
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}

_NO_TOKEN = -1
_NO_RANK = 2**31 - 1


def token_to_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


class MergeTable:
    """BPE merge rules loaded from the `model` section of a tokenizer file."""

    def __init__(self, model: dict) -> None:
        vocab = self._ids = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        self._rules = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        ranks = {
            vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(self._rules)
        }
        self._pairs = pd.Index(np.fromiter(ranks, np.int64))
        self._ranks = np.array([*ranks.values(), _NO_RANK])
        self._merged = np.array([vocab[a + b] for a, b in self._rules], np.int64)

        alphabet = [chr(_BYTE_TO_CODE_POINT[byte]) for byte in range(256)]
        self._inner_ids = np.array([vocab.get(c, _NO_TOKEN) for c in alphabet])
        self._final_ids = np.array(
            [vocab.get(c + self._word_end, _NO_TOKEN) for c in alphabet]
        )
        # Every pair of adjacent bytes in a token was joined by some merge rule.
        self._joinable = np.zeros((256, 256), bool)
        for byte_pair in {a[-1] + b[0] for a, b in self._rules}:
            self._joinable[tuple(token_to_bytes(byte_pair))] = True

    def fragments(self, pre_tokens: pa.StringArray) -> np.ndarray:
        """Return each fragment's start and end byte offsets in the concatenated pre-tokens."""
        data, offsets = get_text_buffers(pre_tokens)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return np.column_stack([boundaries[:-1], boundaries[1:]])

    def encode(self, pre_tokens: pa.StringArray) -> pa.ListArray:
        """Return each pre-token's token IDs. Only its last fragment gets the end-of-word suffix."""
        data, offsets = get_text_buffers(pre_tokens)
        is_word_end = np.zeros(len(data) + 1, bool)
        is_word_end[offsets] = True
        ids = np.where(is_word_end[1:], self._final_ids[data], self._inner_ids[data])

        fragments = self.fragments(pre_tokens)
        is_long = fragments[:, 1] - fragments[:, 0] > MAX_VECTORIZED_LENGTH
        ids = self._merge_in_step(ids, fragments[~is_long])
        for start, end in fragments[is_long]:
            model = (
                self._final_model
                if is_word_end[end] and self._word_end
                else self._inner_model
            )
            tokens = model.tokenize(
                bytes(data[start:end]).decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            ids[start:end] = _NO_TOKEN
            ids[start : start + len(tokens)] = [token.id for token in tokens]

        positions = np.flatnonzero(ids != _NO_TOKEN)
        return build_list_array(
            ids[positions].astype(np.int32), np.diff(positions.searchsorted(offsets))
        )

    def _merge_in_step(self, ids: np.ndarray, fragments: np.ndarray) -> np.ndarray:
        """Apply merges until no rule matches, lowest rank first and leftmost on ties.

        Each token is stored at the position of its first byte, in a doubly linked list (`prev_pos`,
        `next_pos`). Links at either end of a fragment point to a sentinel that holds no token.
        """
        sentinel = len(ids)
        ids, positions = np.append(ids, _NO_TOKEN), np.arange(sentinel + 1)
        prev_pos = positions - 1
        next_pos = np.minimum(positions + 1, sentinel)
        prev_pos[fragments[:, 0]] = next_pos[fragments[:, 1] - 1] = sentinel

        def compute_priority(pos: np.ndarray) -> np.ndarray:
            return (
                self._ranks[
                    self._pairs.get_indexer(ids[pos] << 32 | ids[next_pos[pos]])
                ]
                << 32
                | pos
            )

        priority = compute_priority(positions)
        while len(fragments):
            best = np.minimum.reduceat(priority, fragments.ravel())[::2]
            can_merge = best >> 32 != _NO_RANK
            fragments = fragments.compress(can_merge, axis=0)
            best = best[can_merge]
            left = best & 0xFFFFFFFF
            right = next_pos[left]
            ids[left], ids[right], priority[right] = (
                self._merged[best >> 32],
                _NO_TOKEN,
                priority[sentinel],
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.concatenate([left, prev_pos[left]])
            priority[changed] = compute_priority(changed)
        return ids[:sentinel]

    @cached_property
    def _inner_model(self) -> BPE:
        return BPE(self._ids, self._rules, cache_capacity=0)

    @cached_property
    def _final_model(self) -> BPE:
        return BPE(
            self._ids, self._rules, cache_capacity=0, end_of_word_suffix=self._word_end
        )
