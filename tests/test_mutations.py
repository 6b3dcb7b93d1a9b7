"""Differential fuzz tests that compare the decoders with Python's parsers on thousands of mutated inputs."""

import json
import random
import re
from datetime import datetime

from tests.building import utc_time, create_dataframe
from tests.comparing import collect_rows
from tickframe.functions.times import parse_event_time
from tickframe.operators.feed import route_frames
from tickframe.operators.messages import validate_messages
from tickframe.schemas import FRAME_SCHEMA, MESSAGE_SCHEMA, TRADES

JSON_FRAGMENTS = [
    *'{}[]:,"\\ \t\n\x00019.eE+-/é',
    "null",
    "true",
    "NaN",
    '"x"',
    "{}",
    "[1]",
    '"data":',
    "\\u0041",
    "",
]


def generate_mutations(
    seed_inputs: list[str], fragments: list[str], count: int = 6_000
) -> list[str]:
    rng = random.Random(0)
    mutations = []
    for text in rng.choices(seed_inputs, k=count):
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(fragments)
                + text[start + rng.choice([0, 1, 1, 3]) :]
            )
        mutations.append(text)
    return mutations


def parse_json_object(text: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def value_if_type(value: object, *types: type) -> object:
    return value if type(value) in types else None


def assert_no_mismatches(
    inputs: list[str], actual: list[tuple], expected: list[tuple]
) -> None:
    assert [
        case
        for case in zip(inputs, actual, expected, strict=True)
        if case[1] != case[2]
    ] == []


def test_message_decoding_matches_python_reference(spark):
    seed_inputs = [
        '{"symbol": "AAA", "price": 10.5, "extra": {"price": [1, 2]}, "quantity": 2e1}',
        '{"price":"1.5","symbol":{"a":1},"quantity":-3}',
        '{"quantity":[4],"price":7,"symbol":"é"}',
    ]
    mutations = generate_mutations(seed_inputs, JSON_FRAGMENTS)

    def compute_expected(text: str) -> tuple:
        body = parse_json_object(text)
        if body is None:
            return True, None, None, None
        numeric_values = (
            value_if_type(body.get(name), int, float) for name in ("price", "quantity")
        )
        return False, value_if_type(body.get("symbol"), str), *numeric_values

    messages_df = create_dataframe(
        spark,
        MESSAGE_SCHEMA,
        [(None, text.encode(), TRADES, 0, 0, utc_time("00:00")) for text in mutations],
    )
    decoded_df = validate_messages(messages_df, TRADES).selectExpr(
        "reason <=> 'not_json'", "symbol", "price", "quantity"
    )
    assert_no_mismatches(
        mutations, collect_rows(decoded_df), [*map(compute_expected, mutations)]
    )


def test_frame_routing_matches_python_reference(spark):
    seed_inputs = [
        '{"stream":"a@trade","data":{"e":"trade","E":1,"s":"AAA"}}',
        '{"data":{"s":1,"e":[]},"stream":"a@bookTicker"}',
        '{"e":"kline","s":"AAA","k":{"s":"B"}}',
        '{"data":1,"e":"trade","s":"AAA"}',
    ]
    mutations = generate_mutations(seed_inputs, JSON_FRAGMENTS)

    def compute_expected(text: str) -> tuple:
        envelope = parse_json_object(text)
        body = (
            None
            if envelope is None
            else value_if_type(envelope.get("data", envelope), dict)
        )
        if body is None:
            return "unreadable", None, None
        stream = value_if_type(envelope.get("stream"), str)
        kind = body["e"] if body.get("e") in ("trade", "kline") else "ignored"
        return (
            "quote" if "@bookTicker" in (stream or "") else kind,
            stream,
            value_if_type(body.get("s"), str),
        )

    routed_df = route_frames(
        create_dataframe(
            spark, FRAME_SCHEMA, [(0, utc_time("00:00"), text) for text in mutations]
        )
    )
    assert_no_mismatches(
        mutations,
        collect_rows(routed_df.drop("frame_id")),
        [*map(compute_expected, mutations)],
    )


def test_event_time_parsing_matches_python_reference(spark):
    mutations = generate_mutations(
        ["2024-02-28 23:50:50.000100", "1582-10-11 00:00:00.999999"],
        [*"0123456789-:. TZ+", ""],
    )

    def compute_expected(text: str) -> tuple:
        try:
            well_formed = re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}", text)
            return (well_formed and datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f"),)
        except ValueError:
            return (None,)

    parsed_df = create_dataframe(
        spark, {"text": "string"}, [(text,) for text in mutations]
    ).select(parse_event_time("text"))
    assert_no_mismatches(
        mutations, collect_rows(parsed_df), [*map(compute_expected, mutations)]
    )
