from collections import Counter
from itertools import product

from tests.support import row_multiset, create_df, read_rows
from touchline.operators.names import find_misspelt_team_names
from touchline.queries import events
from touchline.schemas import LIVE_EVENTS, TEAMS


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_suggestions(live_events: list[dict], teams: list[dict]) -> list[tuple]:
    def normalise(name):
        return name.strip(" ").lower()

    known_names = {normalise(team["name"]) for team in teams}
    return [
        (name, team["id"], team["name"], count)
        for name, count in Counter(event["team"] for event in live_events).items()
        if name is not None and normalise(name) not in known_names
        for team in teams
        if is_one_edit_apart(normalise(name), normalise(team["name"]))
    ]


def test_suggestions_match_brute_force_reference(spark, export):
    expected = reference_suggestions(
        read_rows(export, LIVE_EVENTS), read_rows(export, TEAMS)
    )
    assert expected and row_multiset(
        events.misspelt_team_names(spark, export)
    ) == row_multiset(expected)


def test_finds_all_single_edits_in_short_and_very_long_names(spark):
    short_names = [
        "".join(chars)
        for length in range(5)
        for chars in product("aÉ🏆", repeat=length)
    ]
    long_name = "ab" * 1500
    names = [*short_names[1::3], long_name]
    typos = [
        *short_names,
        long_name[:-1],
        "x" + long_name,
        long_name[:1700] + "x" + long_name[1701:],
        long_name[:-2] + "ba",
    ]
    teams = [{"id": n, "name": name} for n, name in enumerate(names)]
    live_events = [{"team": name} for name in typos]
    result_df = find_misspelt_team_names(
        create_df(spark, LIVE_EVENTS, live_events), create_df(spark, TEAMS, teams)
    )
    assert row_multiset(result_df) == row_multiset(
        reference_suggestions(live_events, teams)
    )
