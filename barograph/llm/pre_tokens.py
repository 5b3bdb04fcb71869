"""Split texts into pre-tokens, the units within which BPE merges are applied.

A pre-token is a run of letters, numbers, symbols or whitespace, or an English contraction. Its
boundaries follow from the classes of adjacent characters, so they can be computed for a whole batch
of texts at once.
"""

import re
import sys
import unicodedata
from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers
from tokenizers.pre_tokenizers import Split

BLOCK_CHARS = 3 << 19

_UNCLASSED, _LETTER, _NUMBER, _SIGN, _SPACE, _SPECIAL, _GAP = range(7)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
# Suffixes that form a pre-token together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# A safe split point: no pre-token crosses this boundary.
_BLOCK_BOUNDARY_PATTERN = re.compile(r"(?<=\S) ")
# Characters that Python and the tokenizers library lowercase and compose identically, regardless
# of their Unicode versions: Latin, Greek except capital sigma, Cyrillic, punctuation, the euro
# sign, kana, Han and Hangul. Texts with any other character are normalized by the library.
STABLE_UNICODE_RANGES = [
    (0x0000, 0x03A1),
    (0x03A4, 0x052F),
    (0x2000, 0x2064),
    (0x20AC, 0x20AC),
    (0x3000, 0x30FF),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
]
_UNSTABLE_CHAR_PATTERN = re.compile(
    f"[^{''.join(f'{low:c}-{high:c}' for low, high in STABLE_UNICODE_RANGES)}]"
)


class PreTokenizer:
    """Split texts into pre-tokens, keeping each of the `special_tokens` intact.

    With `by_words`, text is NFC-normalized and lowercased, whitespace is dropped, and each digit is
    its own pre-token. Otherwise splitting is lossless, and a space attaches to the following run.
    """

    def __init__(self, special_tokens: Collection[str], by_words: bool) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._by_words = by_words
        self._classes = np.full(sys.maxunicode + 1, _UNCLASSED, np.uint8)

    def split(
        self, texts: Iterable[str], block_chars: int = BLOCK_CHARS
    ) -> Iterator[tuple[np.ndarray, pa.DictionaryArray]]:
        """Yield (row indices, pre-tokens) for each block of about `block_chars` characters."""
        block, size = [], 0
        for row_index, text in enumerate(texts):
            for segment, is_special in self._pieces(text, block_chars):
                block.append((row_index, segment, is_special))
                size += len(segment)
                if size >= block_chars:
                    yield self._split_block(*zip(*block))
                    block, size = [], 0
        if block:
            yield self._split_block(*zip(*block))

    def _pieces(self, text: str, block_chars: int) -> Iterator[tuple[str, bool]]:
        """Yield (segment, is_special) for special tokens and the normalized text between them."""
        for index, segment in enumerate(self._specials.split(text)):
            if index % 2:
                yield segment, True
                continue
            start = 0
            while start < len(segment):
                boundary = _BLOCK_BOUNDARY_PATTERN.search(segment, start + block_chars)
                chunk = segment[start : boundary.start() if boundary else None]
                yield _normalize_text(chunk) if self._by_words else chunk, False
                start += len(chunk)

    def _split_block(
        self,
        row_indices: tuple[int, ...],
        segments: tuple[str, ...],
        special_mask: tuple[bool, ...],
    ) -> tuple[np.ndarray, pa.DictionaryArray]:
        text = "\0".join([*segments, ""])
        sizes = [len(segment) + 1 for segment in segments]
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        separator_offsets = np.cumsum(sizes) - 1
        classes = self._classes_of(code_points)
        classes[np.repeat(special_mask, sizes)] = _SPECIAL
        classes[separator_offsets] = _GAP

        starts = np.flatnonzero(self._starts(code_points, classes))
        keep_mask = ~np.isin(
            classes[starts], [_GAP, _SPACE] if self._by_words else [_GAP]
        )
        counts = np.diff(starts[keep_mask].searchsorted(separator_offsets), prepend=0)
        return (
            np.repeat(row_indices, counts),
            _split_at_offsets(text, starts).filter(keep_mask).dictionary_encode(),
        )

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points using the tokenizers library's Unicode version, caching results."""
        classes = self._classes.take(code_points)
        if not len(uncached := np.unique(code_points[classes == _UNCLASSED])):
            return classes
        self._classes[uncached] = _SIGN
        for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
            matcher = Split(Regex(pattern), "removed", invert=True)
            matches = matcher.pre_tokenize_str("".join(map(chr, uncached)))
            self._classes[[ord(character) for character, _ in matches]] = char_class
        return self._classes.take(code_points)

    def _starts(self, code_points: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the characters that start a pre-token."""
        is_start = np.append(True, classes[1:] != classes[:-1])
        if self._by_words:
            is_start |= classes == _NUMBER
        else:
            is_leading_space = (classes[:-1] == _SPACE) & (classes[1:] < _SPACE)
            is_start[:-1] |= is_leading_space
            is_start[1:] &= ~(is_leading_space & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero(
            is_start & (code_points == ord("'")) & (classes == _SIGN)
        )
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start


def _normalize_text(text: str) -> str:
    """Apply NFC normalization and lowercasing, matching the tokenizers library."""
    if not _UNSTABLE_CHAR_PATTERN.search(text):
        composed = unicodedata.normalize("NFC", text)
        # A stable letter and a combining accent can compose to a character outside the stable ranges.
        if composed == text or not _UNSTABLE_CHAR_PATTERN.search(composed):
            return composed.lower()
    return normalizers.Sequence(
        [normalizers.NFC(), normalizers.Lowercase()]
    ).normalize_str(text)


def _split_at_offsets(text: str, starts: np.ndarray) -> pa.StringArray:
    """Split `text` into substrings that begin at the given character offsets."""
    data = np.frombuffer(text.encode(), np.uint8)
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80)[starts], len(data)).astype(
        np.int32
    )
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
