import json
from datetime import datetime

from tests.support import row_multiset, create_df, read_rows
from touchline.operators.messages import decode_messages, encode_events
from touchline.queries import events
from touchline.schemas import EVENT_VALUE_COLUMNS, LIVE_EVENTS, MESSAGES

EVENT = {
    "match_id": 2**40,
    "home_team": "Alder",
    "away_team": "Čedar",
    "event_type": "GOAL",
    "team": "Alder ",
    "minute": 63,
    "timestamp": "2024-03-10T02:30:05.123456",
}
EVENT_TIME = datetime(2024, 3, 10, 2, 30, 5, 123456)


def payload(**overrides) -> bytes:
    return json.dumps({**EVENT, **overrides}).encode()


def decode_payloads(spark, payloads):
    rows = [
        {"topic_offset": offset, "payload": content}
        for offset, content in enumerate(payloads)
    ]
    return (
        decode_messages(create_df(spark, MESSAGES, rows))
        .orderBy("topic_offset")
        .toArrow()
        .to_pylist()
    )


def test_invalid_messages_get_first_applicable_rejection_reason(spark):
    # The malformed messages are synthetic test data.
    cases = {
        None: "bad_json",
        b"": "bad_json",
        b"[" + payload() + b"]": "bad_json",
        payload()[:-1]: "bad_json",
        payload() + b"}": "bad_json",
        payload() + b"]": "bad_json",
        payload() + b"," + payload(): "bad_json",
        payload() + b',"end of document"] junk': "bad_json",
        payload().replace(b"GOAL", b"GO\xc3L"): "bad_json",
        payload().replace(b'"', b"'"): "bad_json",
        payload(minute=float("nan")): "bad_json",
        b"{}": "missing_key",
        payload(match_id="x").replace(b'"team"', b'"Team"'): "missing_key",
        payload(minute="45+2", team="x" * 101): "bad_value",
        payload(minute="-1"): "bad_value",
        payload(minute="5\n"): "bad_value",
        payload(minute=63.0): "bad_value",
        payload(minute=True): "bad_value",
        payload(minute=2**31): "bad_value",
        payload(match_id=str(2**63)): "bad_value",
        payload(timestamp="2024-02-30T10:00:00"): "bad_value",
        payload(timestamp="2024"): "bad_value",
        payload(timestamp="20240310T02300"): "bad_value",
        payload(timestamp=1723839665): "bad_value",
        payload(team="🏆" * 101): "too_long",
        payload(event_type="G" * 51): "too_long",
    }
    rows = decode_payloads(spark, cases)
    assert {row["payload"]: row["reason"] for row in rows} == cases
    assert all(row[column] is None for row in rows for column in EVENT_VALUE_COLUMNS)


def test_decodes_valid_message_variants(spark):
    cases = [
        (b" \n" + payload(source={"minute": 1}) + b"\n", "minute", 63),
        (payload(minute="063"), "minute", 63),
        (payload(minute=-1), "minute", -1),
        (payload(minute=None), "minute", None),
        (payload(match_id=str(2**63 - 1)), "match_id", 2**63 - 1),
        (payload(team=None), "team", None),
        (payload(team="🏆" * 100), "team", "🏆" * 100),
        (payload(), "event_time", EVENT_TIME),
        (payload(timestamp=EVENT["timestamp"] + "+05:30"), "event_time", EVENT_TIME),
        (
            payload(timestamp="2024-03-10T02:30:05Z"),
            "event_time",
            EVENT_TIME.replace(microsecond=0),
        ),
        (payload(timestamp="20240310T023005.123456+0530"), "event_time", EVENT_TIME),
        (
            payload(timestamp="20240310T0230Z"),
            "event_time",
            datetime(2024, 3, 10, 2, 30),
        ),
        (payload(timestamp="2024-03-10T02:30:05,123456"), "event_time", EVENT_TIME),
        (payload(timestamp="2024-03-10T02-05"), "event_time", datetime(2024, 3, 10, 2)),
        (payload(timestamp=None), "event_time", None),
    ]
    for row, (_, column, expected) in zip(
        decode_payloads(spark, [case[0] for case in cases]), cases, strict=True
    ):
        assert (row["reason"], row[column]) == (None, expected)


def test_published_messages_match_event_log(spark, export):
    expected = [
        (
            *(row[key] for key in list(EVENT)[:-1]),
            event_time and event_time.isoformat(timespec="microseconds"),
        )
        for row in read_rows(export, LIVE_EVENTS)
        for event_time in [row["event_time"]]
    ]
    published = events.encode_events(spark, export).collect()
    assert row_multiset(row[1:] for row in published) == row_multiset(expected)
    assert all(
        list(json.loads(row.payload).items()) == list(zip(EVENT, row[1:]))
        for row in published
    )


def test_encode_decode_round_trip(spark, odd):
    team_columns = ("home_team", "away_team", "team")
    valid_events = [
        row
        for row in odd["live_events"]
        if all(len(row[column] or "") <= 100 for column in team_columns)
    ]
    round_trip_df = decode_messages(
        encode_events(create_df(spark, LIVE_EVENTS, valid_events))
    )
    assert row_multiset(round_trip_df.select(*EVENT_VALUE_COLUMNS)) == row_multiset(
        map(row.get, EVENT_VALUE_COLUMNS) for row in valid_events
    )
