"""Tests for chat formatting. All conversation turns are synthetic."""

import itertools
import random
import re
from dataclasses import replace

import pytest

from moodwire import workspace
from moodwire.llm import chat
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    get_physical_plan,
    add_extra_columns,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_STRINGS = chat.INSTRUCT.control_strings


def render_and_parse(turns, template=chat.INSTRUCT, **options):
    conversations = chat.join_parts(chat.format_parts(turns, template, **options))
    parsed_columns = dict(
        turns=chat.parse("text", template),
        loss=chat.extract_trained_text("segments", template),
    )
    return {
        row.conv_id: row for row in conversations.withColumns(parsed_columns).collect()
    }


def test_loss_mask_covers_only_assistant_replies(spark):
    rows = [
        (1, 2, "assistant", "Hi</s>"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Hello"),
    ]
    formatted = render_and_parse(make_df(spark, rows, TURN_SCHEMA))[1]
    assert formatted.text == (
        "<s><<SYS>>\nBe brief\n<</SYS>>\n[INST] Hello [/INST][REPLY] Hi<␛/s></s>"
    )
    assert [text for text, loss in formatted.segments if loss] == ["Hi<␛/s>"]
    assert (formatted.valid, formatted.problem, formatted.n_turns) == (True, None, 3)


@pytest.mark.parametrize("turns_per_part", [2, chat.TURNS_PER_PART])
def test_arbitrary_texts_and_roles_round_trip(spark, turns_per_part):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        *"<>[]/␛\\$ \n\r ",
        "s>",
        "INST]",
        "SYS",
        "{role}",
        "$1",
        "😀",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(400)
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", None, "[TEXT] \n␛"]
    rows = [
        (n % 60, n, rng.choice(roles), text)
        for n, text in enumerate(adversarial_texts + EDGE_CASE_TEXTS)
    ]
    turns = add_extra_columns(
        make_df(spark, rows[::-1], TURN_SCHEMA), "part", "turns", "segments", "problem"
    )
    result = render_and_parse(turns, turns_per_part=turns_per_part)
    assert len(result) == 60
    for conv_id, row in result.items():
        expected_turns = [
            (role or "", text or "") for conv, _, role, text in rows if conv == conv_id
        ]
        assert (row.turns, row.n_turns) == (expected_turns, len(expected_turns))
        assert row.loss == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert row.text.count("<s>") == 1
        assert not any(
            c in text for c in CONTROL_STRINGS for text, loss in row.segments if loss
        )


@pytest.mark.parametrize("turns_per_part", [1, 2, chat.TURNS_PER_PART])
def test_state_machine_accepts_exactly_the_valid_role_orders(spark, turns_per_part):
    role_names = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    role_orders = [
        "".join(o)
        for size in range(1, 6)
        for o in itertools.product(role_names, repeat=size)
    ]
    rows = [
        (n, t, role_names[role], "x")
        for n, o in enumerate(role_orders)
        for t, role in enumerate(o, -1)
    ]
    turns = make_df(spark, rows, TURN_SCHEMA)
    result = render_and_parse(turns, turns_per_part=turns_per_part, mask_invalid=True)
    for conv_id, order in enumerate(role_orders):
        is_valid = bool(re.fullmatch("s?ua((u|t+)a)*", order))
        assert result[conv_id].valid == is_valid
        assert result[conv_id].loss == "x" * order.count("a") * is_valid
    assert result[role_orders.index("uau")].problem == "ends after question"
    assert (
        result[role_orders.index("uasua")].problem == "unexpected 'system' after answer"
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        *[(None, 0, "user", "a")] * 2,
    ]
    turns = render_and_parse(
        make_df(spark, [*rows, (None, 0, None, None)], TURN_SCHEMA)
    )[None].turns
    assert [text for _, text in turns] == ["", "a", "a", "b", "last"]
    assert render_and_parse(make_df(spark, [], TURN_SCHEMA)) == {}


def test_rows_with_same_turn_number_are_split_into_parts(spark, any_limits):
    unnumbered = [(None, None, "user", str(n // 9)) for n in range(30)]
    numbered = [
        (1, 0, "user", "q"),
        (1, 1, "assistant", "a"),
        *[(1, 2, "tool", "t")] * 11,
    ]
    numbered += [
        (1, 3, "assistant", "b"),
        (1, 4, "user", "r"),
        (1, 5, "assistant", "c"),
    ]
    parts = chat.format_parts(
        make_df(spark, (unnumbered + numbered)[::-1], TURN_SCHEMA), turns_per_part=4
    )
    parts = workspace.materialize(parts)
    assert max(part.n_turns for part in parts.collect()) == 4
    conversations = (
        chat.join_parts(parts).select("conv_id", "valid", chat.parse("text")).collect()
    )
    assert {conv_id: (valid, turns) for conv_id, valid, turns in conversations} == {
        None: (False, [row[2:] for row in unnumbered]),
        1: (True, [row[2:] for row in numbered]),
    }


def test_custom_template_can_include_end_marker_in_loss(spark):
    template = chat.Template(
        begin="",
        roles={
            "assistant": chat.RoleFormat(
                "<|bot|>", "<|end|>", loss=True, suffix_loss=True
            )
        },
        other_role=chat.RoleFormat("<|from|>{role}<|says|>", "<|end|>"),
        control_strings=("<|",),
        escape="\\",
    )
    rows = [(1, 0, "user", "a\\b<|end|>"), (1, 1, "assistant", "c")]
    formatted = render_and_parse(make_df(spark, rows, TURN_SCHEMA), template)[1]
    assert formatted.text == r"<|from|>user<|says|>a\\b<\|end|><|end|><|bot|>c<|end|>"
    assert (formatted.turns, formatted.loss) == (
        [turn[2:] for turn in rows],
        "c<|end|>",
    )


def test_template_rejects_markers_vulnerable_to_injection():
    with pytest.raises(ValueError, match="holds no control string"):
        replace(chat.INSTRUCT, roles={"user": chat.RoleFormat("User: ", "</s>")})


def test_formatting_uses_no_python_udfs(spark):
    conversations = chat.join_parts(
        chat.format_parts(make_df(spark, [(1, 0, "user", "x")], TURN_SCHEMA))
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(conversations))
