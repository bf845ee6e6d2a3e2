"""Tests for column expressions, covering edge cases and parity with Python equivalents."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, concat, lit

from streamtables.functions import instants, wire_bytes
from streamtables.functions.json_objects import (
    as_text,
    coerce_to_long,
    to_json_object,
    parse_strict_object,
)
from streamtables.functions.profile_fields import (
    extract_email_domain,
    get_profile_field,
    parse_profile_fields,
)
from streamtables.functions.sketches import distinct_estimate, distinct_sketch
from streamtables.functions.text import tokens, words
from tests.support import make_dataframe, collect_sorted_rows


@pytest.fixture
def value(spark):
    return col("value")


def evaluate(spark, expression, values, value_type="string"):
    input_df = make_dataframe(spark, enumerate(values), f"id int, value {value_type}")
    return [
        result for _, result in collect_sorted_rows(input_df.select("id", expression))
    ]


def assert_maps(spark, expression, expected, value_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, value_type)))
        == expected
    )


def test_tokens_keep_leading_empty_token_and_drop_trailing(spark, value):
    expected = {
        "a b.": ["a", "b"],
        "a\n": ["a"],
        " a": ["", "a"],
        ".a.": ["", "a"],
        "\na": ["", "a"],
        "🌱A": ["", "a"],
        "": [""],
        "\n": [],
        "...": [],
        "don't": ["don", "t"],
        "Café x": ["caf", "x"],
        "a_b 1": ["a_b", "1"],
        "İz \u212a": ["i", "z", "k"],
        None: None,
    }
    assert_maps(spark, tokens(value), expected)
    assert_maps(spark, words(value), {".A b": ["a", "b"], "": []})


def test_parse_timestamp_accepts_only_valid_utc_timestamps(spark, value):
    expected = {
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        "2020-01-01T00:00:03.123999999Z": datetime(2020, 1, 1, 0, 0, 3, 123000),
        "1969-12-31T23:59:59.9999Z": datetime(1969, 12, 31, 23, 59, 59, 999000),
        "2020-01-01T00:00:00.5Z": datetime(2020, 1, 1, 0, 0, 0, 500000),
        "2023-02-29T00:00:00Z": None,
        "2020-01-01T24:00:00Z": None,
        "2020-01-01T00:00:60Z": None,
        "2020-01-01T00:00:00.Z": None,
        "2020-01-01T00:00:00.1234567890Z": None,
        "2020-01-01T00:00:00Z\n": None,
        "2020-01-01T00:00:00+00:00": None,
        "2020-01-01T00:00:00": None,
        "2020-01-01": None,
    }
    assert_maps(spark, instants.parse_timestamp(value), expected)


def test_timestamps_are_formatted_and_truncated_in_utc(spark, value):
    rng = random.Random(1)
    epoch = datetime(1970, 1, 1)
    timestamps = [
        epoch + timedelta(seconds=rng.uniform(-6e10, 2e11)) for _ in range(200)
    ]
    timestamps += [epoch, datetime(1969, 12, 31, 23, 59, 59, 999)]
    iso_strings = [
        ts.isoformat(timespec="milliseconds").removesuffix(".000") + "Z"
        for ts in timestamps
    ]
    hour_starts = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    dates = [ts.date() for ts in timestamps]

    assert (
        evaluate(spark, instants.format_timestamp(value), timestamps, "timestamp")
        == iso_strings
    )
    assert (
        evaluate(spark, instants.period_start(value, 3600), timestamps, "timestamp")
        == hour_starts
    )
    assert (
        evaluate(spark, instants.to_utc_date(value), timestamps, "timestamp") == dates
    )


def test_parse_strict_object_matches_python_on_malformed_json(spark, value):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    # The malformed inputs are synthetic.
    rng = random.Random(2)
    valid_json = '{"a":[1,-2.5e3,{"b":null}], "c":"x\\n\\u00e9","a":true}'
    inputs = [
        "",
        "null",
        "[{}]",
        "{}]",
        '{},{"_end":"1"}',
        "{'a':1}",
        '{"a":NaN}',
        '{"_end":[1]}',
    ]
    for _ in range(3000):
        start = rng.randrange(len(valid_json) + 1)
        replacement = "".join(rng.choices("{}[],:\"'\\ \t0e.x", k=rng.randrange(3)))
        inputs.append(
            valid_json[:start] + replacement + valid_json[start + rng.randrange(3) :]
        )

    for fields in ([], ["a"]):
        actual = evaluate(spark, parse_strict_object(value, fields).isNotNull(), inputs)
        assert [
            text
            for text, is_valid in zip(inputs, actual)
            if is_valid != is_json_object(text)
        ] == []


def test_json_fields_are_coerced_leniently(spark, value):
    field = parse_strict_object(concat(lit('{"x":9,"x":'), value, lit("}")), ["x"])["x"]
    expected_longs = {
        "12.9": 12,
        "-12.9": -12,
        "1.5e3": 1500,
        "9007199254740993.9": 9007199254740993,
        "1e30": 0,
        '"12"': 12,
        '"-12.90"': -12,
        '"12 cr"': 0,
        '"true"': 0,
        '""': 0,
        "true": 1,
        "false": 0,
        "null": 0,
        "[4]": 0,
        '{"x":4}': 0,
    }
    assert_maps(spark, coerce_to_long(field), expected_longs)
    assert_maps(
        spark, as_text(field), {'"7"': "7", '"\\u00e9"': "é", "7": None, "null": None}
    )


def test_to_json_object_is_compact_with_minimal_escaping(spark, value):
    names = [None, "", 'a"b\\c', "\t\n\r\b\f\x01", "/é🌱\x7f\u2028"]
    expected = [
        json.dumps({"n": name}, separators=",:", ensure_ascii=False) for name in names
    ]
    assert evaluate(spark, to_json_object(n=value), names) == expected


def test_profile_parsing_matches_python_split(spark, value):
    rng = random.Random(3)
    parts = ["Email=", "email=", " Email=", "A=", "=", ",", ",", "@", "x", "Y"]
    profiles = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(1000)]
    fields = [
        dict(p.split("=", 1) for p in text.split(",") if "=" in p) for text in profiles
    ]
    emails = [parsed.get("Email") for parsed in fields]
    domains = [
        email.rpartition("@")[2].lower() if "@" in (email or "") else "(none)"
        for email in emails
    ]

    assert [
        dict(parsed)
        for parsed in evaluate(spark, parse_profile_fields(value), profiles)
    ] == fields
    assert evaluate(spark, get_profile_field(value, "Email"), profiles) == emails
    assert evaluate(spark, extract_email_domain(value), profiles) == domains


def test_longs_and_text_round_trip_through_bytes(spark, value):
    encoded = {n: n.to_bytes(8, signed=True) for n in (0, 300, -1, 2**63 - 1, -(2**63))}
    decoded = {data: number for number, data in encoded.items()} | {
        b"": None,
        bytes(9): None,
    }
    decoded_text = {"é🌱".encode(): "é🌱", b"": "", b"\xc3": None, b"\xc0\x80": None}

    assert_maps(spark, wire_bytes.encode_long(value), encoded, "bigint")
    assert_maps(spark, wire_bytes.decode_long(value), decoded, "binary")
    assert_maps(spark, wire_bytes.decode_text(value), decoded_text, "binary")


def test_high_cardinality_estimate_is_accurate_and_ignores_order_and_duplicates(spark):
    def estimate_distinct(df):
        return df.agg(distinct_estimate(distinct_sketch("id"))).first()[0]

    baseline = estimate_distinct(spark.range(0, 200_000, 1, 3))
    assert abs(baseline - 200_000) < 6000
    assert (
        estimate_distinct(spark.range(199_999, -1, -1, 5).union(spark.range(50_000)))
        == baseline
    )
