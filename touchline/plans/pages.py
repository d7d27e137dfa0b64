"""Report pages built from a store. Each page maps titles to DataFrames, in display order."""

from pyspark.sql import DataFrame

from touchline.operators import reports
from touchline.plans.live_page import read_latest_events
from touchline.schemas import COMPETITIONS, MATCHES, TEAM_STATS, TEAMS
from touchline.sources.lookups import read_competition_standings
from touchline.sources.store import Store

Page = dict[str, DataFrame]


def overview_page(store: Store) -> Page:
    matches_df = store.read(MATCHES)
    return {
        "Totals": reports.compute_overview_counts(
            matches_df, store.read(TEAMS), store.read(COMPETITIONS)
        ),
        "Goals by matchday": reports.compute_goals_per_matchday(matches_df),
    }


def standings_page(store: Store, competition: str | None = None) -> Page:
    """Return the named competition's league table, or the available competitions if no name is given."""
    competitions_df = store.read(COMPETITIONS)
    if competition is None:
        return {
            "Competitions": reports.list_competitions(competitions_df).orderBy("line")
        }
    competition_row = reports.resolve_competition_by_name(
        competitions_df, competition
    ).first()
    standings_df = read_competition_standings(
        store, competition_row.id if competition_row else None
    )
    league_table_df = reports.build_league_table(
        competitions_df, standings_df, store.read(TEAMS), competition
    )
    return {competition: league_table_df.orderBy("line")}


def live_page(store: Store) -> Page:
    events_df = read_latest_events(store)
    return {
        "Latest events": reports.latest_events(events_df),
        "Mix of event types": reports.compute_event_type_distribution(events_df),
    }


def teams_page(store: Store) -> Page:
    stats_df = store.read(TEAM_STATS)
    teams_df = store.read(TEAMS)
    return {
        "Best win rates": reports.top_teams(stats_df, teams_df),
        "All teams": reports.rank_team_performance(stats_df, teams_df).orderBy("line"),
    }
