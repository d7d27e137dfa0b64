"""Small tables of dirty and edge-case data. All values, including the corrupted text, are synthetic test data."""

import json
import random
from datetime import datetime, timedelta

from touchline.operators.payloads import STANDING_FIELDS
from touchline.schemas import STANDING_VALUE_COLUMNS

LOADED_AT = datetime(2022, 7, 10, 6)
FEED_START = datetime(2024, 3, 10, 1)
BIGINT_BASE = 2**40
TEAM_IDS = [BIGINT_BASE + n for n in range(9)]
UNKNOWN_TEAM, NEW_TEAM = 7, 8
TEAM_NAMES = [
    "Alder",
    "alder ",
    "Birch",
    "Birch",
    "Čedar ⚽",
    "Дуб",
    "",
    'O\'Elm, "Old"',
    "Fir" * 60,
]
FEED_TEAM_NAMES = [
    *TEAM_NAMES,
    "Aldr",
    "Alders",
    "Alxer",
    "ALDER",
    "Cedar ⚽",
    "Čedar 🏆",
    "short1",
    "x",
    " ",
]
OUTCOMES = ["HOME_TEAM", "AWAY_TEAM", "DRAW"]

# Season boundaries, a time in the DST gap of some time zones, and the boundaries of the recent-weeks window.
KICK_OFFS = [
    datetime(2023, 6, 30, 23, 59, 59, 999999),
    datetime(2023, 7, 1),
    datetime(2023, 9, 2, 15),
    datetime(2023, 9, 2, 18),
    datetime(2023, 12, 31, 20),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 2, 17, 6),
    datetime(2025, 3, 10, 6),
    datetime(2025, 3, 10, 6, 0, 0, 1),
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "[]",
    "null",
    "<html>",
    '{"id": 1',
    '{"id": 1}}',
    '{"id": 1} x',
    "{'id': 1}",
]
EDGE_CASE_INTEGERS = [
    None,
    "7",
    "007",
    "-7",
    -7,
    "7.0",
    7.5,
    True,
    "seven",
    "",
    2**31,
    2**70,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "soon",
    "2024-02-30T10:00:00",
    "2024-03-10T02:30:00+05:30",
    "2024-08-16",
    1723839665,
]
MISSING = object()


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, skewed so that about a third of each table shares one hot key."""
    rng = _RandomDataGenerator(seed)
    events = _events(rng)
    tables = {
        "tracked_competitions": [
            {"code": "CUP", "name": "Cup"},
            {"code": "L1", "name": "First League"},
            {"code": "NEW", "name": "New League"},
            {"code": "LONG", "name": "L" * 101},
        ],
        "competitions": [
            {
                "id": n,
                "name": name,
                "code": code,
                "country": country,
                "created_at": LOADED_AT,
            }
            for n, (name, code, country) in enumerate(
                [
                    ("Cup", "CUP", None),
                    ("league", None, "Ardia"),
                    ("league", "X" * 21, "ARDIA"),
                ]
                + [
                    (name, "OLD", "Ardia")
                    for name in ("Éclair", "🏆", "￮", "Z" * 101, "", "Cup", "cup")
                ],
                start=1,
            )
        ],
        "teams": [
            {
                "id": team_id,
                "name": name,
                "short_name": rng.maybe(rng.choice(["short1", "Birch", "", "x"])),
                "tla": rng.maybe("T" * rng.randint(9, 11)),
                "created_at": LOADED_AT,
            }
            for team_id, name in zip(TEAM_IDS, TEAM_NAMES)
        ],
        "matches": [_generate_match(rng, BIGINT_BASE + n) for n in range(400)],
        "standings": [_generate_standing(rng, 3 * n) for n in range(300)],
        "live_events": events,
        "event_messages": _generate_messages(rng, events),
        "api_responses": _responses(rng),
    }
    return {
        **tables,
        "consumer_offsets": _generate_offset_commits(rng, tables["event_messages"]),
    }


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def hot(self, values):
        return self.maybe(values[0] if self.random() < 0.3 else self.choice(values))

    def team(self):
        return self.hot([*TEAM_IDS[:-1], UNKNOWN_TEAM])

    def spoilt(self, values: dict, rate: float = 0.03) -> dict:
        """Build a nested record from dotted field paths, randomly omitting or corrupting values."""
        record: dict = {}
        for path, value in values.items():
            if self.random() < rate:
                edge_cases = (
                    EDGE_CASE_INTEGERS
                    if isinstance(value, int)
                    else [None, "é" * 30, "é" * 31, "🏆" * 151]
                )
                edge_cases = (
                    EDGE_CASE_TIMESTAMPS
                    if path in ("utcDate", "timestamp")
                    else edge_cases
                )
                value = self.choice([MISSING, MISSING, *edge_cases])
            if value is not MISSING:
                *parents, key = path.split(".")
                node = record
                for parent in parents:
                    node = node.setdefault(parent, {})
                node[key] = value
        return record


def _generate_match(rng: _RandomDataGenerator, match_id: int) -> dict:
    return {
        "id": match_id,
        "competition_id": rng.hot([1, 2, 3, 99]),
        "home_team_id": rng.team(),
        "away_team_id": rng.team(),
        "matchday": rng.hot([1, -1, 2, 3, 5, 40]),
        "status": rng.maybe(
            rng.choice(["FINISHED"] * 16 + ["TIMED", "PAUSED", "finished", "S" * 31])
        ),
        "match_date": rng.maybe(rng.choice(KICK_OFFS)),
        "home_goals": rng.maybe(rng.randint(0, 3)),
        "away_goals": rng.maybe(rng.randint(0, 2)),
        "winner": rng.maybe(rng.choice(OUTCOMES * 6 + ["draw"])),
        "created_at": LOADED_AT,
    }


def _generate_standing(rng: _RandomDataGenerator, standing_id: int) -> dict:
    return {
        "id": standing_id,
        "competition_id": rng.hot([1, 1, 2, 3, 99]),
        "team_id": rng.team(),
        "season_year": rng.hot([2023, 2023, 2022, 2024]),
        **dict.fromkeys(STANDING_VALUE_COLUMNS, 0),
        "position": rng.hot([1, 2]),
        "points": rng.hot([0, 3]),
        "updated_at": rng.choice(KICK_OFFS),
    }


def _events(rng: _RandomDataGenerator) -> list[dict]:
    # Delays give gaps exactly at and just beyond the session and goal review thresholds.
    delays = [0, 0, 1, 180, 180.000001, 300, 1800, 3600, 5400.000001, 7200, 9000, 86400]
    events = []
    for _ in range(450):
        home = rng.hot(FEED_TEAM_NAMES)
        away = rng.hot(FEED_TEAM_NAMES[2:])
        events.append(
            {
                "match_id": rng.hot([*range(BIGINT_BASE, BIGINT_BASE + 25), 5]),
                "home_team": home,
                "away_team": away,
                "event_type": rng.hot(
                    ["GOAL", "GOAL", "RED_CARD", "YELLOW_CARD", "VAR_REVIEW", "goal"]
                ),
                "team": rng.choice([home, home, away, away, rng.hot(FEED_TEAM_NAMES)]),
                "minute": rng.maybe(rng.choice([-1, 0, 1, 15, 16, 45, 46, 90, 91])),
                "event_time": rng.maybe(
                    FEED_START + timedelta(seconds=rng.choice(delays))
                ),
            }
        )
    events += rng.choices(events, k=80)
    sentinel_timestamps = (datetime(1, 1, 1), datetime(1969, 12, 31, 23, 59, 59, 5))
    goal = {
        **events[0],
        "match_id": BIGINT_BASE,
        "event_type": "GOAL",
        "home_team": "Alder",
        "team": "Alder",
    }
    events += [{**goal, "event_time": event_time} for event_time in sentinel_timestamps]
    rng.shuffle(events)
    return [{"id": 2 * n, **event} for n, event in enumerate(events)]


def _generate_messages(rng: _RandomDataGenerator, events: list[dict]) -> list[dict]:
    payloads = [
        None if text is None else text.encode() for text in INVALID_JSON_OBJECTS
    ] + [b'{"team": "\xff"}']
    for event in events[:250]:
        values = {
            key: value
            for key, value in event.items()
            if key not in ("id", "event_time")
        }
        values["timestamp"] = event["event_time"] and event["event_time"].isoformat()
        record = rng.spoilt(values)
        payloads.append(json.dumps(record).encode())
        if rng.random() < 0.2:
            payloads.append(
                json.dumps(
                    record, ensure_ascii=False, sort_keys=True, indent=1
                ).encode()
            )
    rng.shuffle(payloads)
    messages, offsets = [], [0, 2**32 - 20, 2**14 - 5]
    for payload in payloads:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 30 + [2, 3, 2**14, 2**33])
        messages.append(
            {
                "topic_partition": partition,
                "topic_offset": offsets[partition],
                "broker_time": FEED_START + timedelta(minutes=rng.randint(0, 2000)),
                "payload": payload,
            }
        )
    return messages + rng.choices(messages, k=20)


def _generate_offset_commits(
    rng: _RandomDataGenerator, messages: list[dict]
) -> list[dict]:
    return [
        {
            "commit_id": n,
            "group_name": rng.hot(["store", "Store", "audit"]),
            "topic_partition": message["topic_partition"] + (n % 20 == 0),
            "next_offset": rng.maybe(
                message["topic_offset"] + rng.choice([-5, 0, 1, 1, 2**35])
            ),
            "committed_at": rng.choice([message, rng.choice(messages)])["broker_time"],
        }
        for n, message in enumerate(rng.choices(messages, k=200))
    ]


def _responses(rng: _RandomDataGenerator) -> list[dict]:
    def choose_team_id():
        return rng.choice([rng.team()] * 9 + [NEW_TEAM])

    def generate_team_payload() -> dict:
        name = rng.choice(TEAM_NAMES)
        values = {
            "id": rng.choice([*TEAM_IDS, NEW_TEAM]),
            "name": name,
            "shortName": name[:5],
        }
        return rng.spoilt({**values, "tla": name[:3], "crest": "crest.png"}, rate=0.1)

    def generate_match_payload() -> dict:
        match_row = _generate_match(
            rng, rng.hot(range(BIGINT_BASE + 380, BIGINT_BASE + 420)) or BIGINT_BASE
        )
        return rng.spoilt(
            {
                "id": match_row["id"],
                "homeTeam.id": choose_team_id(),
                "awayTeam.id": choose_team_id(),
                "matchday": match_row["matchday"],
                "status": match_row["status"],
                "utcDate": rng.choice(KICK_OFFS).isoformat() + "Z",
                "score.fullTime.home": rng.randint(0, 1),
                "score.fullTime.away": rng.maybe(0),
                "score.winner": rng.hot(OUTCOMES),
            }
        )

    def generate_standings_block() -> dict:
        entry = {field.path: rng.randint(-1, 2) for field in STANDING_FIELDS}
        table = [
            rng.spoilt({**entry, "team.id": choose_team_id()})
            for _ in range(rng.randint(0, 5))
        ]
        return {
            "type": rng.hot(["TOTAL", "TOTAL", "HOME", "total"]),
            "table": rng.maybe(table),
        }

    def generate_body(kind: str, competition_id: int) -> dict:
        if kind == "competition":
            values = {"id": competition_id, "area.name": rng.hot(["Ardia", "Belor"])}
        elif kind == "standings":
            values = {
                "season.startDate": rng.hot(
                    ["2023-08-01", "2024-08-01", "2023-08-01", "n/a"]
                )
            }
            return {
                **rng.spoilt(values),
                kind: rng.maybe(
                    [generate_standings_block(), generate_standings_block()]
                ),
            }
        else:
            generate_element = (
                generate_team_payload if kind == "teams" else generate_match_payload
            )
            return {
                kind: rng.maybe([generate_element() for _ in range(rng.randint(0, 24))])
            }
        return rng.spoilt(values, rate=0.15)

    responses = []
    for sync_id in (12, 10, 11):
        for code, competition_id in {
            "CUP": 1,
            "L1": 2,
            "NEW": 50,
            "LONG": 51,
            "cup": 52,
        }.items():
            for kind in ("competition", "teams", "matches", "standings") * 2:
                body_json = json.dumps(generate_body(kind, competition_id))
                responses.append(
                    {
                        "response_id": len(responses),
                        "sync_id": sync_id,
                        "code": code,
                        "kind": kind,
                        "fetched_at": datetime(
                            2025, 3, sync_id, 6, 0, 0, len(responses)
                        ),
                        "http_status": rng.choice([200] * 15 + [429]),
                        "body": (
                            rng.choice(INVALID_JSON_OBJECTS)
                            if rng.random() < 0.15
                            else body_json
                        ),
                    }
                )
    return responses
