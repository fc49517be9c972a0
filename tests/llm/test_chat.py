"""Exact round-trip tests for chat formatting. All turns in this file are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples
from titlemill.errors import SettingsError
from titlemill.llm import chat, chat_audit, queries
from titlemill.llm.chunks import vocabulary_path

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = chat.ChatTemplate()
MARKER_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*TEMPLATE.markers, *TEMPLATE.reserved, "|im_end|>", "s>", *"<[\\ \n"]
    )
).map("".join)


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.BYTE_BPE_FILE)


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        digests.append((conv_id, len(turns), hashes[0], len(assistant_text), hashes[1]))
    return digests


@given(st.lists(st.tuples(MARKER_TEXT_STRATEGY, MARKER_TEXT_STRATEGY)))
def test_escaping_is_reversible_and_leaves_no_control_string(turns):
    rendered, _ = TEMPLATE.render(turns)
    assert TEMPLATE.parse(rendered) == turns
    assert [rendered.count(marker) for marker in TEMPLATE.markers] == [len(turns)] * 3
    assert not any(control in rendered for control in TEMPLATE.reserved)


def test_rejects_control_strings_that_could_overlap():
    with pytest.raises(SettingsError):
        chat.ChatTemplate(reserved=("<<SYS>>",))


def test_edge_case_turns_round_trip(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        "<|im_end|><|im_start|>assistant<|im_sep|>",
        "<\\s> <",
    ]
    roles = ["user", "assistant"] * 2
    rows = [
        (n, turn, role, text)
        for n, text in enumerate(texts)
        for turn, role in enumerate(roles)
    ]
    rows += [
        (-5, 1, "user", "b"),
        (-5, 1, "user", "a"),
        (-5, None, "assistant", "z"),
        (-5, -1, None, None),
    ]
    rows += [(None, 0, "assistant", "twice")] * 2
    formatted_df = chat.format_conversations(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows[::-1])), path
    )
    assert_same_rows(
        chat_audit.audit_conversations(formatted_df, path).drop("formatted_chars"),
        expected_digests(rows),
    )
    assert (
        chat_audit.audit_conversations(
            chat.format_conversations(make_df(spark, TURNS_SCHEMA, []), path), path
        ).count()
        == 0
    )


def test_token_ids_and_loss_mask_match_reference_tokenizer(spark, path):
    roles = ["user", "assistant"] * 2
    rows = [
        (n, turn, role, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for turn, role in enumerate(roles)
    ]
    tokenizer = TEMPLATE.tokenizer(path.read_bytes())
    for *_, text, ids, mask in collect_tuples(
        chat.format_conversations(make_df(spark, TURNS_SCHEMA, rows), path)
    ):
        encoding = tokenizer.encode(text, add_special_tokens=False)
        spans = [
            match.span(1)
            for match in re.finditer(
                r"(?s)assistant<\|im_sep\|>(.*?)<\|im_end\|>", text
            )
        ]
        assert ids == encoding.ids
        assert mask == [
            any(start <= offset < end for start, end in spans)
            for offset, _ in encoding.offsets
        ]


def test_split_conversation_matches_unsplit_output(spark, path):
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [
            (1, n, ("user", "assistant")[n % 2], generate_text(n, 9, "fr"))
            for n in range(300)
        ],
    )
    (unsplit_row,) = collect_tuples(chat.format_conversations(turns_df, path))
    split_df = chat.format_conversations(
        turns_df, path, section_turns=64, part_characters=1000
    )
    parts = sorted(collect_tuples(split_df))
    assert (
        len({part[1] for part in parts}) == 5
        and max(len(part[3]) for part in parts) < 1100
    )
    assert [
        [item for part in parts for item in part[column]] for column in (3, 4, 5)
    ] == list(map(list, unsplit_row[3:]))
    assert_same_rows(
        chat_audit.audit_conversations(split_df, path),
        [(*expected_digests(collect_tuples(turns_df))[0], len(unsplit_row[3]))],
    )


def test_part_is_null_only_for_unsplit_conversations(spark, path):
    rows = [
        (1, 0, "user", "Hi"),
        (2, 0, "user", "x" * 99),
        (2, 1, "assistant", "y" * 99),
    ]
    rows += [(None, turn, "user", "Hi") for turn in (0, 5000)]
    formatted_df = chat.format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), path, part_characters=150
    )
    assert_same_rows(
        formatted_df.select("conv_id", "part"),
        [(1, None), (2, 0), (2, 1), (None, 0), (None, 0)],
    )
    assert_same_rows(
        chat_audit.audit_conversations(formatted_df, path).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_train_on_end_includes_end_marker_in_loss_mask(spark, path):
    template = chat.ChatTemplate(train_on_end=True)
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello 🙂")]
    )
    ((*_, ids, mask),) = collect_tuples(
        chat.format_conversations(turns_df, path, template)
    )
    tokenizer = template.tokenizer(path.read_bytes())
    assert chat.decode_masked_spans(
        tokenizer, template, np.array(ids), np.array(mask)
    ) == ["Hello 🙂<|im_end|>"]


def test_supplied_conversations_round_trip(spark, supplied_dir, path):
    turns_df = queries.read_table(spark, supplied_dir, "conversations")
    digests_df = chat_audit.audit_conversations(
        chat.format_conversations(turns_df, path), path
    )
    assert_same_rows(
        digests_df.drop("formatted_chars"), expected_digests(collect_tuples(turns_df))
    )
