"""Tests for parsing JSON clicks and envelopes. The malformed lines and records are synthetic."""

from __future__ import annotations

import json
import random
import uuid

from botsieve.operators import decoding
from botsieve.sources.events import clicks_from_events
from botsieve.sources.tables import SCHEMAS
from tests.support import START_EPOCH_S, timestamp_at, make_df, collect_rows

MALFORMED_ROW = (None, None, None, None, True)

DECODING_CASES = {
    '{"type":"click","ip":"a","event_time":5,"url":"u"}': ("click", "a", 5, "u", False),
    ' {"url" : "\\u00e9\\/", "x":{"ip":"inner"}, "event_time":-0}\t': (
        None,
        None,
        0,
        "é/",
        False,
    ),
    '{"ip":"a","event_time":5}],"x":[1': MALFORMED_ROW,
    '{"ip":"a","event_time":5}],"complete":true} junk': MALFORMED_ROW,
    '{"ip":"a"}],"items":[{},{"ip":"b"}': MALFORMED_ROW,
    '{"ip":"a","event_time":{"x":1,"x":2}}': (None, "a", None, None, False),
    '{"ip":"a","frame_mark":[1]}': (None, "a", None, None, False),
    "{}": (None, None, None, None, False),
    '{"IP":"a","Event_time":5}': (None, None, None, None, False),
    '{"ip":"a","event_time":"5"}': (None, "a", None, None, False),
    '{"ip":"a","event_time":5.0}': (None, "a", None, None, False),
    '{"ip":"a","event_time":5e0}': (None, "a", None, None, False),
    '{"ip":"a","event_time":[5]}': (None, "a", None, None, False),
    '{"ip":"a","event_time":9223372036854775807}': (None, "a", 2**63 - 1, None, False),
    '{"ip":"a","event_time":-9223372036854775808}': (None, "a", -(2**63), None, False),
    '{"ip":"a","event_time":9223372036854775808}': (None, "a", None, None, False),
    '{"ip":"a","ip":"b","event_time":5,"event_time":"x"}': (
        None,
        "b",
        None,
        None,
        False,
    ),
    '{"type":true,"ip":17,"url":{"a":[1]}}': ("true", "17", None, '{"a":[1]}', False),
    '{"ip":"a","event_time":5': MALFORMED_ROW,
    '{"ip":"a"} and more': MALFORMED_ROW,
    '{"ip":"a"},{"ip":"b"}': MALFORMED_ROW,
    '{"ip":"a"}]}': MALFORMED_ROW,
    '[{"ip":"a"}]': MALFORMED_ROW,
    "{'ip':'a'}": MALFORMED_ROW,
    '{"ip":"a","event_time":NaN}': MALFORMED_ROW,
    '{"ip":"a\t}': MALFORMED_ROW,
    "null": MALFORMED_ROW,
    "": MALFORMED_ROW,
}


def test_parse_clicks_extracts_fields_and_flags_malformed_lines(spark):
    parsed_df = decoding.parse_clicks(
        make_df(spark, [(line,) for line in DECODING_CASES], "line STRING"), "line"
    )
    assert {
        line: tuple(fields) for line, *fields in collect_rows(parsed_df)
    } == DECODING_CASES


def test_envelope_round_trip_preserves_payload(spark):
    lines = [*DECODING_CASES, ' "\\   😀 \x00 ', "x" * 50_000]
    records_df = decoding.wrap_envelope(
        make_df(spark, enumerate(lines), "number INT, line STRING")
    )
    for index, value, payload in collect_rows(decoding.unwrap_envelope(records_df)):
        assert json.loads(value) == {
            "schema": {"type": "string", "optional": False},
            "payload": lines[index],
        }
        assert payload == lines[index]


def test_rejection_reason_reports_first_failed_check(spark):
    def make_record(**fields) -> bytes:
        return json.dumps({"payload": json.dumps(fields)}).encode()

    reasons = {
        None: "no_payload",
        b'{"ip":"a","event_time":1}': "no_payload",
        b'{"payload":"{\\"ip\\":\\"\xff\\"}"}': "no_payload",
        b'{"payload":"[]"}': "bad_payload",
        make_record(): "no_ip",
        make_record(ip=""): "no_event_time",
        make_record(ip="a", event_time=-(2**63)): "late",
        make_record(ip="a", event_time=START_EPOCH_S - 601): "late",
        make_record(ip="a", event_time=START_EPOCH_S - 600): None,
        make_record(ip="a", event_time=START_EPOCH_S + 600): None,
        make_record(ip="a", event_time=START_EPOCH_S + 601): "future",
    }
    records_df = make_df(
        spark,
        [(value, timestamp_at(0.9)) for value in reasons],
        "record_value BINARY, appended_at TIMESTAMP",
    )
    validated_df = decoding.decode_records(records_df).select(
        "record_value",
        decoding.rejection_reason(),
        decoding.is_valid_click("appended_at"),
    )
    assert {value: rest for value, *rest in collect_rows(validated_df)} == {
        v: [r, r is None] for v, r in reasons.items()
    }


def test_schema_drift_infers_field_types_from_json_syntax(spark):
    line = (
        '{"a":"17","b":'
        + "9" * 50
        + ',"c":1.0,"d":1e999,"e":"{","f":{"x":1,"x":2},"g":1,"g":[],"h\\"":"\\\\"}'
    )
    long_line = '{"z":"' + 'x\\"' * 20_000 + '"}'
    lines_df = make_df(
        spark,
        [(timestamp_at(0), line), (timestamp_at(0), long_line)],
        "appended_at TIMESTAMP, line STRING",
    )
    assert dict(
        collect_rows(
            decoding.profile_schema_drift(lines_df).select("field_name", "json_type")
        )
    ) == {
        "a": "string",
        "b": "integer",
        "c": "number",
        "d": "number",
        "e": "string",
        "f": "object",
        "g": "array",
        'h"': "string",
        "z": "string",
    }


def test_event_id_is_deterministic_uuid_of_record_position(spark):
    records_df = make_df(
        spark,
        [(1, 23, "x"), (12, 3, "x"), (1, 23, "y")],
        "part INT, place INT, content STRING",
    )
    first_id, second_id, duplicate_id = (
        row[-1]
        for row in collect_rows(decoding.with_event_id(records_df, ["part", "place"]))
    )
    assert first_id == duplicate_id != second_id
    assert uuid.UUID(first_id).version == 3
    assert (
        collect_rows(
            decoding.with_event_id(records_df, ["part", "place"], "other-topic")
        )[0][-1]
        != first_id
    )


def test_conform_clicks_preserves_timestamps_across_dst_fall_back(spark):
    ambiguous_times = [1_730_611_800, 1_730_615_400]
    raw_df = make_df(
        spark,
        [(str(time),) for time in (*ambiguous_times, -1, "soon")],
        "event_time STRING",
    )
    assert [row[-2:] for row in collect_rows(decoding.conform_clicks(raw_df))] == [
        *((time, time * 1_000_000) for time in ambiguous_times),
        (-1, None),
        (None, None),
    ]


def test_converts_application_events_to_clicks(spark):
    events = [
        (1, timestamp_at(0.5), 70_000, "view", '{"k": 69, "j": 1}'),
        (2, timestamp_at(0), 0, None, "none"),
        (3, timestamp_at(0), 1, "view", None),
        (4, None, 1, "view", "1"),
        (5, timestamp_at(0), -1, "view", "1"),
    ]
    clicks_df = clicks_from_events(
        make_df(spark, events, SCHEMAS["events"]), "/p/"
    ).drop("datetime")
    assert collect_rows(clicks_df) == [
        ("1", "view", "10.1.17.112", "/p/69", START_EPOCH_S),
        ("2", None, "10.0.0.0", "/p/", START_EPOCH_S),
        ("3", "view", "10.0.0.1", None, START_EPOCH_S),
    ]


def test_malformed_flag_matches_json_parser_on_fuzzed_lines(spark):
    rng = random.Random(1)
    tokens = [
        *"{}[]\",:\\ 0-.e'",
        "null",
        '"items":',
        '"ip":',
        "]}",
        '],"items":[',
        "},{",
        "/*",
        "\t",
    ]

    def mutate(line: str) -> str:
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(line))
            line = (
                line[:index]
                + rng.choice(["", *tokens])
                + line[index + rng.randint(0, 2) :]
            )
        return line

    def is_json_object(line: str) -> bool:
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    lines = [
        *DECODING_CASES,
        *(mutate('{"ip":"a","event_time":5,"x":[{"y":"z"}]}') for _ in range(5_000)),
    ]
    lines = [
        (line,)
        for line in lines
        if line is not None and "NaN" not in line and "Infinity" not in line
    ]
    plain_df = decoding.parse_clicks(make_df(spark, lines, "payload STRING"))
    enveloped_df = decoding.decode_records(
        decoding.wrap_envelope(make_df(spark, lines, "line STRING"))
    )
    for parsed_df in (plain_df, enveloped_df):
        results = collect_rows(parsed_df.select("payload", "is_malformed"))
        assert len(results) == len(lines)
        assert [
            line
            for line, is_malformed in results
            if is_malformed == is_json_object(line)
        ] == []
