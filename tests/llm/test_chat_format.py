"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import re
from itertools import groupby

import pytest

from tests.comparing import assert_rows_equal, get_query_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tickframe.llm.chat_format import (
    ChatTemplate,
    format_chats,
    compute_round_trip_digests,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_expected_digests(rows):
    rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    rows.sort(key=lambda row: (str(row[0]), row[1] is None, row[1] or 0, *row[2:]))
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        turns = list(turns)
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_adversarial_turns_round_trip(spark, rng):
    fragments = "[INST] [/INST] <s> </s> [SYS] [/SYS] [ROLE] [SAYS] [/ROLE]".split()
    fragments += "[ < INST] /s> & &#38; &#91; &#60; #38; 😀".split()

    def generate_adversarial_text():
        return "".join(rng.choices([*fragments, "\n", " "], k=rng.randrange(7)))

    def generate_role():
        return rng.choice(
            [
                "user",
                "assistant",
                "assistant",
                "system",
                "tool",
                "",
                None,
                generate_adversarial_text(),
            ]
        )

    rows = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, *range(-3, 12)]),
            generate_role(),
            generate_adversarial_text(),
        )
        for _ in range(500)
    ]
    edge_cases = [*EDGE_CASE_TEXTS, generate_prose(rng, 100_000), "[x<" * 100_000]
    rows += [
        (50, turn, "assistant", text) for turn, text in enumerate(edge_cases)
    ] + rows[:20]
    segments = format_chats(
        with_conflicting_columns(
            spark.createDataFrame(rows, TURNS_SCHEMA), "segment", "turns"
        ),
        segment_turns=4,
    )
    assert_rows_equal(
        compute_round_trip_digests(segments).select(*DIGEST_COLUMNS),
        compute_expected_digests(rows),
    )


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "user", "a & [b]"),
        (1, 1, "assistant", "x</s> & y"),
        (1, 2, "tool", "&#91;"),
    ]
    segments = format_chats(spark.createDataFrame(rows, TURNS_SCHEMA))
    formatted = (
        "[INST]a & [b][/INST]<s>x&#60;/s> & y</s>[ROLE]tool[SAYS]&#38;#91;[/ROLE]"
    )
    assert_rows_equal(segments, [(1, 0, formatted, [{"start": 23, "end": 36}], 2)])
    assert not re.search("EvalPython|InPandas|InArrow", get_query_plan(segments))


def test_custom_template_round_trips_and_ambiguous_template_is_rejected(spark):
    template = ChatTemplate(
        (("assistant", "<|bot|>", "<|end|>"),), ("<|role|>", "<|text|>", "<|stop|>")
    )
    rows = [(1, 0, "user", "<|end|>"), (1, 1, "assistant", "<|bot|>")]
    segments = format_chats(spark.createDataFrame(rows, TURNS_SCHEMA), template)
    assert_rows_equal(
        compute_round_trip_digests(segments, template).select(*DIGEST_COLUMNS),
        compute_expected_digests(rows),
    )
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate((("user", "<<U>>", "<</U>>"),))


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_round_trip_digests(
            format_chats(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )
