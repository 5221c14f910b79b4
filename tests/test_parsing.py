"""Tests for parsing messages and file records against a schema. Malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from math import inf

from hypothesis import example, given
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustlake.functions.json_fit import build_exact_parse_steps
from gustlake.functions.times import parse_iso_timestamp, utc_day, utc_hour
from gustlake.operators.payloads import (
    validate_messages,
    parse_messages,
    readings_with_status,
)
from gustlake.telemetry import ENVELOPE_COLUMNS, FIELDS, OFFSET
from tests.comparing import assert_rows, collect_rows
from tests.plain_json import TEXTS, parse_json_object, is_same, split
from tests.samples import (
    START,
    make_envelope,
    make_envelopes_df,
    make_df,
    make_json_line,
    make_record,
)

SCHEMA = "id string, x double, y bigint, on boolean, box struct<x:double,id:string>, ys array<bigint>"

EDGE_CASES = [
    '{"id":"a","x":1.5,"y":2}',
    '{"id":"b","x":"bad","y":2}',
    '{"id":"c","x":"1.5","y":2.7}',
    '{"x":{"a":1},"y":2}',
    '{"x":[1,2],"y":2}',
    '{"x":"","y":""}',
    '{"id":7,"x":null,"y":true}',
    '{"x":"NaN"}',
    '{"x":NaN}',
    '{"x":"+INF","y":1e2}',
    '{"x":-0.0,"y":9223372036854775808}',
    '{"id":"d","X":1.5,"z":{"q":[1]}}',
    '{"id":"g","x":1,"x":2}',
    '{"x":1,"x":"bad"}',
    '{"x":"bad","x":1}',
    '{"x":1,"x":null}',
    '{"x":1,"z"\t:2}',
    '{"id":"\\":","z":1}',
    '{"\\u0078":1,"id":"\\\\"}',
    '{"box":{"x":"bad","id":"kept","z":0},"y":1}',
    '{"box":[{"x":1}],"ys":{"x":1},"y":1}',
    '{"ys":[1,"2",null,[3]],"y":1}',
    '{"id":"e","x":',
    '[{"id":"f"}]',
    '{"id":"a"} trailing',
    '{"id":"a"},{"id":"b"}',
    '{"id":"a"}]',
    '{"id":"a"},null]} junk',
    '{"id":"a"},null],"seal":0} junk',
    '{"id":01}',
    "{1:2}",
    '{"id":"#1, 2}","z":["#3",4]}',
    '{"id":"a"}}',
    '{"id":"a",}',
    "{'id':'a'}",
    '  {"id":"a"}  ',
    "{}",
    "null",
    "",
]


def make_indexed_records_df(spark, texts):
    return make_df(
        spark,
        "record string, at int",
        [(text, index) for index, text in enumerate(texts)],
    )


@given(texts=TEXTS)
@example(texts=EDGE_CASES)
def test_parse_messages_keeps_values_that_match_schema(spark, texts):
    schema = StructType.fromDDL(SCHEMA)
    log_df = make_envelopes_df(
        spark, [make_envelope(offset, text) for offset, text in enumerate(texts)]
    )
    parsed_rows = collect_rows(parse_messages(log_df, schema))
    assert len(parsed_rows) == len(texts)
    for *values, _partition, offset, _enqueued in parsed_rows:
        expected_fields, _ = split(
            parse_json_object(texts[offset], allow_repeats=True) or {}, schema
        )
        assert is_same(values, list(expected_fields.values())), texts[offset]


def test_number_in_string_column_is_parsed_in_one_pass_if_literal_is_unambiguous(spark):
    unambiguous = {'{"id": 4.19, "x": 1}': "4.19", '{"id":0}': "0"}
    ambiguous = ['{"id":1.50}', '{"id":-0}', '{"z":{"id":1.5},"id":1.50}']
    ambiguous += ['{"z":{"id":1.5},"\\u0069d":1.50}']
    df = make_indexed_records_df(spark, [*unambiguous, *ambiguous])
    for name, step in build_exact_parse_steps(
        F.col("record"), StructType.fromDDL(SCHEMA)
    ).items():
        df = df.withColumn(name, step)
    assert_rows(
        df.select("record", "exact.id"),
        (unambiguous | dict.fromkeys(ambiguous)).items(),
    )


def test_parsed_message_has_payload_fields_then_envelope_columns(spark):
    parsed_df = parse_messages(
        make_envelopes_df(spark, [make_envelope(2**40, make_json_line(), partition=3)])
    )
    assert parsed_df.columns == [*FIELDS, *ENVELOPE_COLUMNS]
    assert_rows(parsed_df, [(*make_record().values(), 3, 2**40, START)])


def test_invalid_payload_gets_first_matching_rejection_reason(spark):
    cases = [
        (None, "no_payload"),
        (b"", "no_payload"),
        (b'{"status":"\xff"}', "not_utf8"),
        (" ", "not_object"),
        (f"[{make_json_line()}]", "not_object"),
        (make_json_line(rotor_rpm="12"), "misfit"),
        (make_json_line(rotor_rpm="NaN", ROTOR_RPM="12", status=[1]), None),
    ]
    log_df = make_envelopes_df(
        spark,
        [make_envelope(offset, payload) for offset, (payload, _) in enumerate(cases)],
    )
    validated_df = validate_messages(log_df).select("offset", "reason")
    assert_rows(
        validated_df, [(offset, reason) for offset, (_, reason) in enumerate(cases)]
    )


def test_status_filter_matches_escaped_values(spark):
    texts = [
        make_json_line(status="FAULT"),
        make_json_line(status="FAULT").replace("FAULT", "F\\u0041ULT"),
        make_json_line(note="FAULT"),
        make_json_line(),
    ]
    log_df = make_envelopes_df(
        spark, [make_envelope(offset, text) for offset, text in enumerate(texts)]
    )
    assert_rows(
        readings_with_status(log_df, "WARN", "FAULT").select(OFFSET), [(0,), (1,)]
    )


def test_parse_iso_timestamp_requires_time_zone_and_valid_datetime(spark):
    valid = {
        "2026-03-07T00:00:00Z": START,
        "2026-03-07T05:45:00+05:45": START,
        "2026-03-06T16:00:00.000001-08:00": START.replace(microsecond=1),
    }
    invalid = [
        "2026-03-07T00:00:00",
        "2026-03-07 00:00:00Z",
        "2026-03-07T00:00:00Z\n",
        "2026-03-07T00:00:00.1234567Z",
        "2026-02-29T00:00:00Z",
        "2026-03-07T23:59:60Z",
        "2026-03-07T00:00:00+25:00",
        "",
        None,
    ]
    df = make_df(spark, "text string", [(text,) for text in (*valid, *invalid)])
    assert_rows(
        df.select("text", parse_iso_timestamp("text")),
        (dict.fromkeys(invalid) | valid).items(),
    )


def test_utc_day_and_hour_handle_pre_epoch_timestamps(spark):
    hour = datetime(1969, 12, 31, 23, tzinfo=UTC)
    df = make_df(
        spark, "at timestamp", [(hour.replace(minute=59, second=59, microsecond=9),)]
    )
    assert_rows(df.select(utc_day("at"), utc_hour("at")), [(hour.date(), hour)])
