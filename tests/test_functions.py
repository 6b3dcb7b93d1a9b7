"""Tests for parsing timestamps, IDs, numbers and JSON. The malformed values are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.building import utc_time, create_dataframe
from tests.comparing import collect_rows
from tickframe.functions import times, values
from tickframe.functions.json_objects import (
    TEXT,
    JsonField,
    string_or_null,
    with_json_object,
)
from tickframe.operators.selection import Period


def assert_maps(spark, column_fn, expected: dict, input_type: str = "string") -> None:
    input_df = create_dataframe(
        spark, {"value": input_type}, [(value,) for value in expected]
    )
    assert (
        dict(
            collect_rows(
                input_df.select("value", column_fn(F.col("value")).alias("result"))
            )
        )
        == expected
    )


def test_parse_event_time_requires_exact_format(spark):
    invalid_inputs = [
        None,
        "",
        "2026-01-01 00:00:00",
        "2026-01-01 00:00:00.123",
        "2026-01-01T00:00:00.000000",
        "2026-01-01 00:00:00.000000Z",
        "2026-01-01 00:00:00.000000\n",
        "2026-01-01 00:00:00.0+0100",
        "2026-02-29 00:00:00.000000",
        "2026-01-01 24:00:00.000000",
        "2026-01-01 23:59:60.000000",
        "２０２６-01-01 00:00:00.000000",
    ]
    valid_cases = {
        f"{time:%F %T.%f}": time
        for time in (utc_time("00:00:59.999999"), datetime(2024, 2, 29))
    }
    assert_maps(
        spark, times.parse_event_time, {**dict.fromkeys(invalid_inputs), **valid_cases}
    )


def test_parse_candle_time_requires_second_precision(spark):
    expected = {
        "2026-01-01 00:01:00": utc_time("00:01"),
        "2026-01-01 00:01:00.000000": None,
        "2026-01-01": None,
    }
    assert_maps(spark, times.parse_candle_time, expected)


def test_floor_time_handles_bucket_boundaries_and_pre_epoch_timestamps(spark):
    expected = {
        utc_time("00:00:59.999999"): utc_time("00:00"),
        utc_time("00:01"): utc_time("00:01"),
        datetime(1969, 12, 31, 23, 59, 59): datetime(1969, 12, 31, 23, 59),
        None: None,
    }
    assert_maps(spark, times.floor_time, expected, "timestamp")


def test_date_extraction_and_formatting_use_utc(spark):
    end_of_day = utc_time("23:59:59.999999")
    pre_epoch = datetime(1969, 12, 31, 23)
    assert_maps(
        spark,
        times.utc_day,
        {end_of_day: date(2026, 1, 1), pre_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    expected = {end_of_day: "2026-01-01 23:59:59.999999"}
    assert_maps(
        spark,
        lambda time: times.format_utc(time, times.EVENT_TIME_FORMAT),
        expected,
        "timestamp",
    )


def test_epoch_times_out_of_range_are_null(spark):
    expected = {
        1_767_225_600_001: utc_time("00:00:00.001"),
        2**62: None,
        -(2**62): None,
    }
    assert_maps(spark, times.from_epoch_millis, expected, "bigint")


def test_parse_id_accepts_only_canonical_non_negative_integers(spark):
    invalid_inputs = [
        None,
        "",
        "007",
        "-1",
        "-0",
        "+5",
        " 5",
        "5\n",
        "1.0",
        "1e3",
        "٥",
        "1" + "0" * 18,
        "9" * 30,
    ]
    assert_maps(
        spark,
        values.parse_id,
        {**dict.fromkeys(invalid_inputs), "0": 0, "9" * 18: 10**18 - 1},
    )


def test_parse_decimal_rejects_non_finite_and_malformed_values(spark):
    invalid_inputs = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1f",
        "0x10",
        " 1",
        "1,5",
    ]
    assert_maps(
        spark,
        values.parse_decimal,
        {**dict.fromkeys(invalid_inputs), "0.50000000": 0.5, "-2": -2.0, "1E-3": 0.001},
    )


def _decode_json(spark, payloads: list[bytes | None]) -> list:
    fields = {
        "small": JsonField("b", "double"),
        "capital": JsonField("B", "double"),
        "name": JsonField("s", TEXT),
    }
    input_df = create_dataframe(
        spark, {"value": "binary"}, [(payload,) for payload in payloads]
    )
    parsed_df = with_json_object(
        input_df, "body", F.col("value").cast("string"), fields
    )
    body = F.col("body")
    return collect_rows(
        parsed_df.select(
            body.isNotNull(),
            body["small"],
            body["capital"],
            string_or_null(body["name"]),
        )
    )


def test_json_fields_are_case_sensitive_and_parsed_independently(spark):
    payloads = [
        b' {"B": 2, "b": 1, "s": "x"}\n',
        b'{"b": "1", "B": 2, "s": 7}',
        b'{"b": {"B": [5]}, "s": "y"}',
        b"{}",
    ]
    expected = [
        (True, 1.0, 2.0, "x"),
        (True, None, 2.0, None),
        (True, None, None, "y"),
        (True, None, None, None),
    ]
    assert _decode_json(spark, payloads) == expected


def test_json_parsing_requires_single_well_formed_object(spark):
    payloads = [
        None,
        b"",
        b"null",
        b"7",
        b'[{"b": 1}]',
        b'{"b": 1',
        b'{"b": 1} x',
        b'{"b": 1}{}',
        b'{"b": 1},{}',
    ]
    payloads += [
        b"{'b': 1}",
        b'{"b": NaN}',
        b'{"b": 01}',
        b'{"b": 1,}',
        b'{"s": "\xc3("}',
        b'{"b": 1, "s": tru}',
    ]
    payloads += [b'{"b": 1},{"_end":true}]}']
    assert _decode_json(spark, payloads) == [(False, None, None, None)] * len(payloads)


def test_period_parses_utc_offsets_and_widens_to_minute_boundaries():
    period = Period.between(
        "2026-01-01 01:01:30+01:00", "2026-01-01 00:05:00"
    ).widened()
    assert (period.start, period.end) == (
        utc_time("00:01").replace(tzinfo=UTC),
        utc_time("00:05:59.999999").replace(tzinfo=UTC),
    )


@pytest.mark.parametrize(
    "bounds",
    [(None, "2026-01-01"), ("soon", "2026-01-01"), ("2026-01-02", "2026-01-01")],
)
def test_period_rejects_missing_invalid_or_reversed_bounds(bounds):
    with pytest.raises(ValueError):
        Period.between(*bounds)
