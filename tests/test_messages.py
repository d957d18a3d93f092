"""Tests for parsing raw JSON messages. The malformed messages are synthetic."""

import json
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from tagloom.operators.messages import (
    map_field,
    is_object_field,
    long,
    money_field,
    parse_messages,
    require_readable,
    filter_valid_records,
    text,
)
from tagloom.plans import changes, page_log, users
from tagloom.sources.topics import create_inline_messages
from tests.support import cdc_message, collect_sorted_tuples


def parse_field_values(spark, field, json_values):
    messages = create_inline_messages(
        spark, [f'{{"a": {{"b": {value}}}}}' for value in json_values]
    )
    return [row.field for row in parse_messages(messages, field=field).collect()]


def is_single_json_object(message: str) -> bool:
    try:
        return isinstance(json.loads(message, parse_constant=int), dict)
    except ValueError:
        return False


def test_readable_flag_matches_strict_parser_on_fuzzed_messages(spark):
    valid_message = '{"common":{"os":"a\\"b","n":-1.5e3},"page":{"item":[1,{"x":null}]},"ts":17,"z":"y"}'
    rng = Random(0)
    noise = [*"{}[]\",:\\' \t0x", "", "NaN"]
    fuzzed = [valid_message[:end] for end in range(len(valid_message))]
    for _ in range(20_000):
        characters = list(valid_message)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(characters) + 1)
            characters[pos : pos + rng.randrange(3)] = rng.choice(noise)
        fuzzed.append("".join(characters))
    fields = {
        "common": map_field("common"),
        "item": text("page.item"),
        "ts": long("ts"),
    }
    parsed = parse_messages(create_inline_messages(spark, fuzzed), **fields)
    mismatches = [
        row.value
        for row in parsed.collect()
        if row.readable != is_single_json_object(row.value)
    ]
    assert mismatches == []


def test_text_accepts_only_strings_and_numbers(spark):
    expected = {
        '"x"': "x",
        '""': "",
        "12": "12",
        "170.5": "170.5",
        "12345678.25": "12345678.25",
    }
    expected |= {'"true"': "true", '"{}"': "{}", '"1.5E3"': "1.5E3", '"\\u4e2d"': "中"}
    expected |= dict.fromkeys(["true", "{}", "[1]", "null"])
    assert parse_field_values(spark, text("a.b"), expected) == list(expected.values())


def test_long_accepts_quoted_and_unquoted_integers(spark):
    expected = {"12": 12, '"-12"': -12} | dict.fromkeys(
        ["12.0", '" 12"', "1e3", "true", "9" * 20]
    )
    assert parse_field_values(spark, long("a.b"), expected) == list(expected.values())


def test_money_is_exact_and_rounds_half_up(spark):
    expected = {
        '"1.005"': "1.01",
        "-1.005": "-1.01",
        "12345678901234.565": "12345678901234.57",
    }
    actual = parse_field_values(
        spark, money_field("a.b"), [*expected, '"free"', "99999999999999.999"]
    )
    assert actual == [*map(Decimal, expected.values()), None, None]


def test_type_mismatch_does_not_affect_other_fields(spark):
    messages = create_inline_messages(
        spark, ['{"a": [{"b": 1}], "n": 1}', '{"a": {}, "n": 2}']
    )
    parsed = parse_messages(messages, has_a=is_object_field("a"), n=long("n"))
    assert collect_sorted_tuples(parsed.select("n", "readable", "has_a")) == [
        (1, True, False),
        (2, True, True),
    ]


def test_strict_mode_error_identifies_malformed_message(spark):
    parsed = parse_messages(create_inline_messages(spark, ["{}", "{"]), n=long("n"))
    with pytest.raises(SparkRuntimeException, match="unreadable message at seq 2"):
        require_readable(parsed).count()


def test_invalid_user_records_have_rejection_reason(spark):
    feed = create_inline_messages(
        spark,
        [
            cdc_message("user_info", {"id": 1, "birthday": ""}, 5),
            cdc_message("user_info", {"id": 1}, 5).replace(
                "user_info", "user\\u005finfo"
            ),
            cdc_message("user_info", {"id": "x"}, 5),
            cdc_message("user_info", {"id": 1, "birthday": "May"}, 5),
            cdc_message("user_info", {"id": 1}, 5, source=None),
            cdc_message("user_info", {"id": 1}, 5)[:-1],
            cdc_message("user_info", None, 5, op="d", before={"id": 1}),
            cdc_message("task_run", {"id": 1, "table": "user_info"}, 5),
        ],
    )
    expected_reasons = [None, None, "no_key", "bad_birthday", "no_source", "unreadable"]
    parsed = users.parse_users(feed).select("seq", "fault")
    assert collect_sorted_tuples(parsed) == list(enumerate(expected_reasons, 1))


def test_truncated_message_is_reported_unless_from_another_table(spark):
    message = cdc_message("user_info", {"id": 1, "table": "other"}, 5)
    truncated = [message[:end] for end in range(len(message))]
    feed = create_inline_messages(
        spark, [*truncated, cdc_message("order_info", {"id": 1}, 5)[:-1]]
    )
    parsed = users.parse_users(feed).select("seq", "fault")
    assert collect_sorted_tuples(parsed) == [
        (seq, "unreadable") for seq in range(1, len(truncated) + 1)
    ]


def test_message_cannot_escape_json_wrapper(spark):
    suffixes = [",null]} junk", ',null],"x":[1', "]}", ',{"seal":true}]}', ",{}"]
    messages = create_inline_messages(
        spark, ['{"n": 1}' + suffix for suffix in suffixes]
    )
    assert not any(
        row.readable for row in parse_messages(messages, n=long("n")).collect()
    )


def test_text_preserves_number_formatting(spark):
    numbers = [
        "1.80",
        "-170.00",
        "170.0",
        "1e3",
        "1.5E+300",
        "1e999",
        "0.0001",
        "0." + "3" * 40,
    ]
    assert parse_field_values(spark, text("a.b"), numbers) == numbers
    multi_number_message = (
        '{"note": "\\"b\\": 2.50, -", "x": [-1.0e1], "a": {"c": 3, "b" : 1.80}}'
    )
    assert (
        parse_messages(
            create_inline_messages(spark, [multi_number_message]), b=text("a.b")
        )
        .first()
        .b
        == "1.80"
    )


def test_dedupe_events_ignores_key_order_in_device_info(spark):
    extras = [
        '{"w": 1, "h": [{"a": 1, "b": 2}]}',
        '{"h":[{"b":2,"a":1}],"w":1}',
        '{"w": 2}',
    ]
    extras += ['"[1, 2]"', '"[1,  2]"']
    messages = create_inline_messages(
        spark, [f'{{"common": {{"os": "iOS", "x": {x}}}}}' for x in extras]
    )
    events = page_log.dedupe_events(
        filter_valid_records(page_log.parse_events(messages))
    )
    assert collect_sorted_tuples(events.select("seq")) == [(1,), (3,), (4,), (5,)]


def test_all_jobs_accept_duplicate_json_keys(spark):
    message = cdc_message(
        "user_info", {"id": 1, "name": "a", "again": "b"}, 5, before=[]
    )
    feed = create_inline_messages(spark, [message.replace("again", "name")])
    assert changes.filter_relay_messages(feed).count() == 1
    assert users.user_records(feed).first().name == "b"
    assert json.loads(changes.extract_row_changes(feed).first().image) == {
        "id": 1,
        "name": "b",
    }
