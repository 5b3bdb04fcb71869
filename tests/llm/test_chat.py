"""Round-trip tests for conversation formatting. All turns are synthetic."""

from itertools import compress
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barograph.llm.chat import (
    ChatTemplate,
    format_conversations,
    mask_spans,
    make_offset_encoder,
)
from barograph.llm.corpus import resolve_tokenizer_path
from barograph.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS

TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
TEMPLATE = ChatTemplate()


def formatted(spark, rows: list[tuple], **options) -> list:
    turns = make_df(spark, [dict(zip(TURNS_SCHEMA, row)) for row in rows], TURNS_SCHEMA)
    with_name_collisions = turns.withColumns(
        dict.fromkeys(["block", "part", "formatted"], F.lit("other"))
    )
    result = format_conversations(
        with_name_collisions, resolve_tokenizer_path(BYTE_TOKENIZER), **options
    )
    return sorted(
        result.collect(), key=lambda row: (row.conv_id or 0, row.block, row.part)
    )


@pytest.fixture(scope="module")
def decode():
    tokenizer = TEMPLATE.tokenizer(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    return lambda ids: tokenizer.decode(list(ids), skip_special_tokens=False)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*TEMPLATE.controls, *"<[\\\\a", "/s>", "INST]"])).map(
        "".join
    )
)
def test_escape_removes_control_strings_and_round_trips(text):
    escaped = TEMPLATE.escape(text)
    assert not any(control in escaped for control in TEMPLATE.controls)
    assert TEMPLATE.unescape(escaped) == text


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def encoders(request):
    template = ChatTemplate(reserved=("<|startoftext|>", "<|endoftext|>"))
    tokenizer = template.tokenizer(
        Path(resolve_tokenizer_path(request.param)).read_text(encoding="utf-8")
    )
    return tokenizer, make_offset_encoder(tokenizer)


@settings(max_examples=300, deadline=None, database=None)
@given(
    text=st.lists(st.text() | st.sampled_from([*TEMPLATE.controls, *"é語 \n"])).map(
        "".join
    )
)
def test_ids_and_offsets_match_reference_tokenizer(encoders, text):
    tokenizer, encode = encoders
    expected = tokenizer.encode(text, add_special_tokens=False)
    _, (ids, offsets), _ = encode(["before é ", text, "'s after"])
    assert ids.tolist() == expected.ids
    assert list(map(tuple, offsets.tolist())) == expected.offsets


def test_mask_covers_tokens_overlapping_a_span():
    token_offsets = [(0, 2), (2, 3), (2, 3), (3, 6), (6, 9), (9, 10)]
    assert mask_spans(token_offsets, [(2, 4), (7, 7)]).tolist() == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]


def test_turns_round_trip_and_loss_mask_selects_assistant_text(spark, decode):
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]<|im_end|>", "<", "long " * 20_000]
    roles = ["user", "assistant", "assistant", None, "<|im_sep|>", "assistant"]
    turns = [(role, text) for text in texts for role in roles]
    (row,) = formatted(spark, [(7, n, *turn) for n, turn in enumerate(turns)][::-1])

    assert TEMPLATE.parse(row.formatted) == [
        (role or "", text or "") for role, text in turns
    ]
    assert decode(row.token_ids) == row.formatted
    assistant_texts = [
        TEMPLATE.escape(text or "") for role, text in turns if role == "assistant"
    ]
    assert decode(compress(row.token_ids, row.loss_mask)) == "".join(assistant_texts)


def test_split_conversation_concatenates_to_unsplit_result(spark):
    rows = [
        (1, n // 2, ["user", "assistant"][n % 2], f"turn {n} ") for n in range(-30, 200)
    ]
    rows.append((1, None, "system", "unnumbered"))
    (unsplit,) = formatted(spark, rows)
    parts = formatted(spark, rows, turns_per_block=10, chars_per_part=200)
    assert len(parts) > 30
    for column in ("formatted", "token_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == list(
            unsplit[column]
        )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark, decode):
    rows = [
        (None, 0, "user", "b"),
        *[(None, 0, "assistant", "c")] * 2,
        (None, None, "user", "a"),
    ]
    (row,) = formatted(spark, rows, train_on_end=True)
    assert [text for _, text in TEMPLATE.parse(row.formatted)] == ["a", "c", "c", "b"]
    assert decode(compress(row.token_ids, row.loss_mask)) == "c<|im_end|>" * 2
    assert formatted(spark, []) == []


def test_rejects_template_vulnerable_to_control_token_injection():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(reserved=("<<SYS>>",))
    with pytest.raises(ValueError, match="startoftext"):
        TEMPLATE.tokenizer(
            Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8")
        )
