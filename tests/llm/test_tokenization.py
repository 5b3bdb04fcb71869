"""Tests for encoding, decoding and token counting, with the `tokenizers` library as the reference."""

import json
import sys
from itertools import batched, product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barograph.llm.bpe import BatchTokenizer, decode_ids, encode_texts
from barograph.llm.corpus import resolve_tokenizer_path
from barograph.llm.merges import MAX_VECTORIZED_LENGTH
from barograph.llm.pre_tokens import STABLE_UNICODE_RANGES
from barograph.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from barograph.llm.token_counts import (
    TokenCounter,
    count_tokens,
    build_token_count_lookup,
)
from barograph.llm.vocabulary import Vocabulary
from barograph.llm.workers import BoundedCache
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
)

LONG_TEXTS = [
    random_text(Random(4), 60_000).replace("ble ", "ble \n  "),
    "a" * 50_001,
    "thaner" * 9_000,
]
TEXTS = [*EDGE_CASE_TEXTS, *LONG_TEXTS]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path) -> Vocabulary:
    return Vocabulary(Path(path).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def codec(path) -> BatchTokenizer:
    return BatchTokenizer(Path(path).read_text(encoding="utf-8"))


def expected_ids(reference: Tokenizer, text: str | None) -> list[int]:
    return reference.encode(text or "", add_special_tokens=False).ids


def assert_same_ids(
    tokenizer: BatchTokenizer, reference: Tokenizer, texts: list[str]
) -> None:
    for text, ids in zip(texts, tokenizer.encode(texts).to_pylist(), strict=True):
        assert ids == expected_ids(reference, text), ascii(text)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text("ab'sΣ İ\n\t1.é\x1c\xa0")))
def test_encoding_matches_reference_for_arbitrary_texts(codec, library, texts):
    assert_same_ids(codec, library, texts)


def test_splitting_matches_reference_for_short_character_class_sequences(
    codec, library
):
    parts = ["'", "s", "l", "re", " ", "\n", "1", "\0", "<|endoftext|>"]
    assert_same_ids(
        codec, library, ["".join(text) for text in product(parts, repeat=5)]
    )


def test_encoding_matches_reference_for_stable_unicode_ranges(codec, library):
    for low, high in STABLE_UNICODE_RANGES:
        accent = "\N{COMBINING ACUTE ACCENT}"
        texts = [f"a{c:c}1{c:c}.{c:c} e{c:c}{accent} " for c in range(low, high + 1)]
        assert_same_ids(
            codec, library, ["".join(texts), *texts, *map(chr, range(low, high + 1))]
        )


def test_encoding_matches_reference_across_unicode_planes(codec, library):
    code_points = [
        *range(0, 0xD800, 7),
        *range(0xE000, 0x20000, 7),
        *range(0x20000, sys.maxunicode, 97),
    ]
    texts = [
        "".join(f"a{c:c}'s {c:c}" for c in batch) for batch in batched(code_points, 50)
    ]
    assert_same_ids(codec, library, texts)


def test_merge_order_matches_reference_for_all_fragment_lengths(codec, library):
    sizes = range(1, 2 * MAX_VECTORIZED_LENGTH)
    words = [
        (unit * size)[:size]
        for unit in ("a", "an", "thaner", "=", "é")
        for size in sizes
    ]
    assert_same_ids(codec, library, [*words, *[f"{word}qjoin" for word in words]])


def test_words_are_split_at_unmergeable_byte_pairs(vocabulary):
    fragments = vocabulary.merges.fragments(pa.array(["the", "iraqjoin"]))
    assert ["theiraqjoin"[start:end] for start, end in fragments] == [
        "the",
        "iraq",
        "join",
    ]


def test_pre_tokenization_is_independent_of_block_size(vocabulary):
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "Он  сказал:\xa0 \N{COMBINING ACUTE ACCENT}да \x85 it 's",
    ]

    def pre_tokenize(block_chars: int) -> list[tuple[int, str]]:
        blocks = vocabulary.splitter.split(texts, block_chars)
        return [pair for rows, words in blocks for pair in zip(rows, words.to_pylist())]

    assert pre_tokenize(1) == pre_tokenize(7) == pre_tokenize(10**6)


def test_counts_stay_exact_when_cache_overflows(path, library):
    counter = TokenCounter(Path(path).read_text(encoding="utf-8"), capacity=50)
    for size in (10, 20, 20, 500, 30):
        text = random_text(Random(size), size)
        assert counter.count([text], {}).tolist() == [len(expected_ids(library, text))]
        assert 0 < len(counter.cache) <= 50


def test_round_trip_matches_reference_without_shuffle(spark, path, library, capsys):
    result_df = decode_ids(encode_texts(make_documents_df(spark, TEXTS), path), path)
    ids = [expected_ids(library, text) for text in TEXTS]
    decoded = [library.decode(row, skip_special_tokens=False) for row in ids]
    assert collect_by_doc_id(result_df, "token_ids", "decoded") == list(
        zip(ids, decoded)
    )
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_decoding_skips_unknown_ids_and_handles_partial_characters(
    spark, path, library
):
    partial_ids = expected_ids(library, "𝒜")[:1]
    rows = [(0, None), (1, [None, -5, 70, 10**6, 71]), (2, partial_ids), (3, [])]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "doc_id int, token_ids array<int>"), path
    )
    assert collect_by_doc_id(decoded_df, "decoded") == [
        "",
        library.decode([70, 71]),
        library.decode(partial_ids),
        "",
    ]


def test_counts_match_reference_with_populated_or_empty_lookup(
    spark, path, library, capsys
):
    docs = make_documents_df(spark, TEXTS)
    populated_lookup = build_token_count_lookup(docs, path, entries=20)
    assert len(populated_lookup) == 20 and "th" in {
        word.strip() for word in populated_lookup
    }
    for lookup in (populated_lookup, {}):
        counts_df = count_tokens(docs, path, lookup)
        assert collect_by_doc_id(counts_df, "n_tokens") == [
            len(expected_ids(library, text)) for text in TEXTS
        ]
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_unsupported_tokenizer_option_is_rejected(path):
    spec = json.loads(Path(path).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "NFKC"}
    }
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(json.dumps(spec))


def test_bounded_cache_stays_within_capacity():
    cache = BoundedCache(len, capacity=3)
    assert [cache["x" * size] for size in range(100)] == list(range(100))
    assert 0 < len(cache) <= 3
