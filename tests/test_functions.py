"""Test column functions against explicit expected values and the standard library."""

import csv
import itertools
import json
import random
import re
import sys
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodwire.functions import csv_fields, json_codec, labels, numbers, text, times
from tests.compare import collect_sorted_rows


def evaluate(frame, function, values, data_type="string"):
    """Apply a column function to a list of values."""
    df = frame(f"n int, x {data_type}", enumerate(values))
    return [
        value
        for _, value in sorted(
            collect_sorted_rows(df.select("n", function(F.col("x"))))
        )
    ]


def assert_cases(frame, function, cases, data_type="string"):
    assert dict(zip(cases, evaluate(frame, function, cases, data_type))) == cases


def test_clean_text_only_removes_characters(frame):
    cases = {
        None: "",
        "See https://a.example/x now!": "See  now!",
        "Don't buy state-of-the-art café": "Dont buy stateoftheart caf",
        "a\nb": "ab",
        "httpd and http": "and http",
        "HTTP://X.EXAMPLE": "HTTPX.EXAMPLE",
        "http://x\xa0kept": "kept",
        "ht-tpx": "httpx",
        "日本語": "",
    }
    assert_cases(frame, text.clean_text, cases)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("htp:/ aZ9!é\t\xa0\x1f ", max_size=14), min_size=200, max_size=200)
)
def test_clean_text_matches_two_pass_regex(frame, values):
    expected = [
        re.sub("[^A-Za-z0-9 .,!?]", "", re.sub(r"http\S+", "", v)).strip()
        for v in values
    ]
    assert evaluate(frame, text.clean_text, values) == expected


def test_strip_and_tokens_match_python_whitespace_handling(frame):
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    assert sorted(text.WHITE_SPACE) == spaces
    padded = [f"{space}a{space}b{space}" for space in [*spaces, "​"]]
    assert evaluate(frame, text.strip, padded) == [value.strip() for value in padded]
    assert evaluate(frame, text.tokens, padded) == [value.split() for value in padded]


def test_keywords_are_runs_of_at_least_three_ascii_letters(frame):
    assert_cases(
        frame,
        text.keywords,
        {None: [], "Don't café 4k GREAT great": ["don", "caf", "great", "great"]},
    )


def test_shorten_truncates_by_code_points(frame):
    assert_cases(frame, text.shorten, {None: None, "😀" * 81: "😀" * 80, " a ": " a "})


def test_split_fields_matches_csv_module(frame):
    lines = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product('a," ', repeat=size)
    ]
    lines.append('"' + 'long ""field"", ' * 6000 + '",end')
    expected = [next(csv.reader([line]), []) for line in lines]
    assert evaluate(frame, csv_fields.split_fields, lines) == expected


def test_only_trailing_carriage_returns_are_dropped(frame):
    assert_cases(
        frame, csv_fields.without_line_end, {"a\rb\r\r": "a\rb", "\r": "", "a ": "a "}
    )


def test_parse_comment_label(frame):
    valid = {"1": 1, "0": 0, "-1": -1, "01": 1, "-0": 0, "-" + "0" * 40 + "1": -1}
    invalid = dict.fromkeys(
        ["+1", "1.0", "--1", "2", "10", "", "-", "1\n", "١", "9" * 40, None]
    )
    assert_cases(frame, labels.parse_comment_label, valid | invalid)


def test_label_thresholds_are_inclusive(frame):
    cases = {0.05: "positive", 0.0499: "neutral", -0.0499: "neutral", -0.05: "negative"}
    assert_cases(frame, labels.label_of, cases, "double")
    assert_cases(
        frame,
        lambda score: labels.label_of(labels.restore_score(score)),
        cases,
        "float",
    )


def test_round_exact_matches_python_on_ratios_and_near_ties(frame):
    ratios = [
        k / n
        for n in (32, 160, 320, 480, 800, 20_000, 40_000)
        for k in range(-n, n + 1)
    ]
    values = [
        *ratios,
        1e300,
        2.5e15,
        *(random.Random(1).uniform(-9, 9) for _ in range(99)),
    ]
    assert evaluate(frame, lambda x: numbers.round_exact(x, 4), values, "double") == [
        round(value, 4) for value in values
    ]


def test_format_fixed_matches_python_on_all_scores(frame):
    scores = [-0.0, *(points / 10_000 for points in range(-10_000, 10_001))]
    formatted = evaluate(frame, lambda x: numbers.format_fixed(x, 3), scores, "double")
    assert formatted == [f"{score:.3f}" for score in scores]


def test_parse_time_assumes_utc_without_offset(frame):
    # 02:30 on this date doesn't exist in the session time zone (DST gap).
    timestamp = datetime(2025, 3, 9, 2, 30)
    valid = [
        "2025-03-09T02:30:00",
        "2025-03-09 02:30:00Z",
        "2025-03-09T04:30:00.0+02:00",
    ]
    valid += ["2025-03-09T02:30", "2025-03-08T23:30-03:00", "2025-03-09T03:30:00+0100"]
    invalid = [
        None,
        "",
        "junk",
        "2025",
        "10:15",
        "2025-02-30T10:15:00",
        "2025-03-09T25:00:00",
    ]
    cases = dict.fromkeys(valid, timestamp) | dict.fromkeys(invalid)
    assert_cases(frame, times.parse_time, cases | {"2025-03-09": datetime(2025, 3, 9)})


def test_format_time_and_utc_date_ignore_session_time_zone(frame):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 5, 30, 0, 120),
        datetime(2025, 11, 2, 6, 30, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
    ]
    formatted = {ts: ts.isoformat(timespec="microseconds") for ts in timestamps}
    assert_cases(frame, times.format_time, formatted, "timestamp")
    assert_cases(
        frame,
        times.utc_date,
        {ts: date(ts.year, ts.month, ts.day) for ts in timestamps},
        "timestamp",
    )


def test_only_well_formed_json_objects_are_decoded(frame):
    # Synthetic messages, deliberately malformed.
    cases = dict.fromkeys(
        [None, "", "null", "[{}]", "5", '{"a": "x"', '{"a": "x"} y', "{}{}", "{}}"]
    )
    cases |= dict.fromkeys(
        ["{'a': 'x'}", '{"n": NaN}', '{"a": "x",}', '{"a": x, "n": 1}', '{},"a":1']
    )
    cases |= {
        " {}\n": {"a": None, "n": None},
        '{"n": "0.5", "a": 12}': {"a": "12", "n": None},
        '{"n": {"n": 1}, "a": true, "b": [{"a": "no"}]}': {"a": "true", "n": None},
        '{"a": "first", "n": -2, "a": "last"}': {"a": "last", "n": -2.0},
    }
    assert_cases(
        frame, lambda value: json_codec.parse_object(value, "a string, n double"), cases
    )


def test_json_validation_matches_json_module_on_fuzzed_input(frame):
    # A valid synthetic message that is randomly corrupted below.
    valid_json = (
        '{"a": "x\\n", "list": [1, {"b": null}, [true]], "n": -1.5e3, "o": {"a": {}}}'
    )
    rng = random.Random(3)

    def corrupt_json() -> str:
        index = rng.randrange(len(valid_json))
        return (
            valid_json[:index]
            + rng.choice(["", *'{}[]",:\\ 1x'])
            + valid_json[index + rng.randrange(4) :]
        )

    def is_json_object(value: str) -> bool:
        try:
            return isinstance(json.loads(value), dict)
        except ValueError:
            return False

    values = [corrupt_json() for _ in range(5000)]
    schema = (
        "a string, list array<struct<b: string>>, n double, o struct<a: struct<c: int>>"
    )
    parsed_flags = evaluate(
        frame, lambda value: json_codec.parse_object(value, schema).isNotNull(), values
    )
    assert [
        value
        for value, is_parsed in zip(values, parsed_flags)
        if is_parsed != is_json_object(value)
    ] == []


@pytest.mark.parametrize("key", ["id", r"\u0069d"])
def test_numeric_literal_in_string_field_is_preserved_verbatim(frame, key):
    literals = [
        "1.50",
        "1e3",
        "-0",
        "20250303.5",
        "0.123456789012345678901234567890",
        "-1E+999",
        "7",
        "true",
    ]
    values = [
        f'{{"n": 1.50, "{key}" : {literal}, "t": "\\"id\\": 1.50"}}'
        for literal in literals
    ]
    decoded = evaluate(
        frame,
        lambda value: json_codec.parse_object(value, "id string, n double, t string"),
        values,
    )
    assert [(row["id"], row["n"], row["t"]) for row in decoded] == [
        (text, 1.5, '"id": 1.50') for text in literals
    ]


def test_parse_object_rejects_input_that_closes_json_wrapper(frame):
    # Synthetic inputs that inject closing array and object delimiters.
    values = [
        '{"id":"a"}],"complete":true}',
        '{"id":"a"}],"x":[1',
        '{"id":"a"},{}],"x":[1',
        '{"id":01.5}',
    ]
    assert (
        evaluate(
            frame, lambda value: json_codec.parse_object(value, "id string"), values
        )
        == [None] * 4
    )


def test_json_encoding_round_trips(frame):
    values = ["", 'tab\t "quote" \\ \r\n', "é😀 ", "]", None]
    encoded = evaluate(frame, json_codec.encode_value, values)
    assert all(line.isascii() for line in encoded)
    assert [json.loads(line) for line in encoded] == values
    assert (
        evaluate(frame, lambda line: json_codec.decode_value(line, "string"), encoded)
        == values
    )
