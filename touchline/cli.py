"""Load, derive, check, stream and report league and match data on Spark."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.form import FORM_LENGTH
from touchline.plans import archive, daily, database, live_page, load, pages, refresh
from touchline.queries.catalog import get_all_queries
from touchline.queries.workspace import Workspace
from touchline.schemas import LIVE_EVENTS, MATCHES, STORE_TABLES
from touchline.session import build_session, build_file_stream_reader
from touchline.sources.jdbc import SETTINGS_PREFIX, Database
from touchline.sources.responses import read_responses, read_tracked, stream_responses
from touchline.sources.store import Store
from touchline.sources.topics import open_topic
from touchline.streaming import alerts, consumer, live, publisher, results, sessions

PAGES = {
    "overview": pages.overview_page,
    "standings": pages.standings_page,
    "live": pages.live_page,
    "teams": pages.teams_page,
}

LIVE_VIEWS = {
    live_page.LIVE_FEED.name: live.start_live_feed,
    live.SCOREBOARD.name: live.start_scoreboard,
    live.EVENT_RATES.name: live.start_event_rates,
    live.ENRICHED_EVENTS.name: live.start_event_enrichment,
    alerts.GOAL_REVIEWS.name: alerts.start_goal_reviews,
    sessions.MATCH_SESSIONS.name: sessions.start_match_sessions,
}

SQL_TABLES = (
    *STORE_TABLES,
    consumer.UNIQUE_EVENTS,
    consumer.UNIQUE_EVENT_REJECTS,
    live_page.LIVE_FEED,
    live_page.LIVE_FEED_TYPES,
    live.SCOREBOARD,
    live.EVENT_RATES,
    live.ENRICHED_EVENTS,
    alerts.GOAL_REVIEWS,
    sessions.MATCH_SESSIONS,
    results.MATCH_RESULTS,
    results.MATCH_RESULT_REJECTS,
    results.LIVE_TEAM_FORM,
)


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


_SETTING_ARG_OPTIONS = {
    "type": _setting,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}

ARGUMENTS = {
    "--conf": {**_SETTING_ARG_OPTIONS, "help": "a Spark setting"},
    "--store": {"required": True, "help": "the folder of the store"},
    "--start-from": {"help": "a table export that tables not yet written start from"},
    "--data": {"required": True, "help": "the folder of a table export or a store"},
    "--responses": {
        "required": True,
        "help": "saved responses: Parquet, or a folder of JSON files",
    },
    "--tracked": {
        "help": "the competitions to load, as Parquet or CSV (default: five major ones)"
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of quarantining it",
    },
    "--matches": {
        "required": True,
        "help": "a folder into which Parquet files of matches land",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the UTC time to check as of (default: now)",
    },
    "--form-length": {
        "type": int,
        "default": FORM_LENGTH,
        "help": "results in a team's form",
    },
    "--retries": {
        "type": int,
        "default": daily.RETRIES,
        "help": "retries of a failed stage",
    },
    "--retry-delay": {
        "type": float,
        "default": daily.RETRY_DELAY.total_seconds(),
        "help": "in seconds",
    },
    "--topic": {
        "required": True,
        "help": "kafka://HOST:PORT[/TOPIC], or the folder of a topic",
    },
    "--group": {
        "default": consumer.DEFAULT_GROUP,
        "help": "the name to save the position under",
    },
    "--from-earliest": {
        "action": "store_true",
        "help": "a new group also reads earlier messages",
    },
    "--unique": {
        "action": "store_true",
        "help": "fill unique_events instead of live_events",
    },
    "--every": {
        "help": 'run on, with a batch this often, e.g. "5 seconds" (default: catch up and end)'
    },
    "--competition": {"help": "the competition to show on the standings page"},
    "--param": {**_SETTING_ARG_OPTIONS, "help": "a value for :NAME in the statement"},
    "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
    "--output": {
        "help": "write the whole result as Parquet to this new folder instead"
    },
    "view": {"choices": LIVE_VIEWS},
    "page": {"choices": PAGES},
    "statement": {},
    "name": {
        "choices": get_all_queries(),
        "metavar": "name",
        "help": "see the command 'queries'",
    },
}


def _spark(args: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(dict(args.conf))


def _store(args: Namespace) -> Store:
    if args.start_from:
        return Store.from_export(_spark(args), args.store, args.start_from)
    return Store(_spark(args), args.store)


def _load_inputs(args: Namespace) -> tuple[DataFrame, DataFrame]:
    return read_responses(_spark(args), args.responses), read_tracked(
        _spark(args), args.tracked
    )


def _get_database(args: Namespace) -> Database:
    return Database.from_session(_spark(args)) or sys.exit(f"set {SETTINGS_PREFIX}url")


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def run_daily(args: Namespace) -> None:
    """Load new responses, refresh team statistics and form, and apply the quality gate."""
    metrics = daily.run_daily(
        _store(args),
        *_load_inputs(args),
        args.as_of or datetime.now(UTC),
        form_length=args.form_length,
        retries=args.retries,
        retry_delay=timedelta(seconds=args.retry_delay),
    )
    print(metrics)


def run_load(args: Namespace) -> None:
    """Load new responses into competitions, teams, matches and standings."""
    for table, changes in load.load_responses(
        _store(args), *_load_inputs(args), args.strict
    ).items():
        print(f"{table}: {changes.inserted} inserted, {changes.changed} changed")


def run_refresh(args: Namespace) -> None:
    """Recompute team statistics and form."""
    refresh.refresh_derived(_store(args), args.form_length)


def run_update_stats(args: Namespace) -> None:
    """Apply the matches that loads have changed to the statistics of their teams."""
    print(f"{refresh.update_team_stats(_store(args)).count()} teams changed")


def run_history(args: Namespace) -> None:
    """Recompute the history of standings."""
    refresh.refresh_standings_history(_store(args))


def run_coverage(args: Namespace) -> None:
    """Add new events to the daily coverage sketches."""
    refresh.update_feed_coverage(_store(args))


def run_gate(args: Namespace) -> None:
    """Fail unless team statistics exist."""
    print(daily.pass_quality_gate(_store(args), args.as_of or datetime.now(UTC)))


def run_consume(args: Namespace) -> None:
    """Append the topic's messages to the event log."""
    store = _store(args)
    messages_df = open_topic(args.topic).subscribe(
        store, args.group, from_latest=not args.from_earliest
    )
    start_query = (
        consumer.start_unique_events if args.unique else consumer.start_event_consumer
    )
    start_query(messages_df, store, args.every, args.group).awaitTermination()


def run_live(args: Namespace) -> None:
    """Append the topic's messages to the event log, and keep the live page current."""
    topic = open_topic(args.topic)
    from_latest = not args.from_earliest
    consumer.start_live_run(
        topic, _store(args), args.every, args.group, from_latest
    ).awaitTermination()


def run_follow(args: Namespace) -> None:
    """Keep a live view of the event log current."""
    store = _store(args)
    LIVE_VIEWS[args.view](
        store.table(LIVE_EVENTS).read_stream(), store, args.every
    ).awaitTermination()


def run_follow_results(args: Namespace) -> None:
    """Keep match results current as responses land."""
    spark = _spark(args)
    responses_df = stream_responses(spark, args.responses)
    tracked_df = read_tracked(spark, args.tracked)
    results.start_match_results(
        responses_df, tracked_df, _store(args), args.every
    ).awaitTermination()


def run_follow_form(args: Namespace) -> None:
    """Keep team form current as finished matches land."""
    matches_df = (
        build_file_stream_reader(_spark(args)).schema(MATCHES.ddl).parquet(args.matches)
    )
    results.start_team_form(
        matches_df, _store(args), args.every, args.form_length
    ).awaitTermination()


def run_publish_events(args: Namespace) -> None:
    """Send the events that have not been sent yet to a topic."""
    events_df = Workspace(_spark(args), args.data).stream(LIVE_EVENTS)
    publisher.start_publisher(
        events_df, open_topic(args.topic), _store(args), args.every
    ).awaitTermination()


def run_archive(args: Namespace) -> None:
    """Bring the monthly archive of the event log up to date."""
    print(f"{len(archive.archive_events(_store(args)))} months written")


def run_import_db(args: Namespace) -> None:
    """Copy the base tables from a relational database into the store."""
    database.import_tables(_get_database(args), _store(args))


def run_publish_db(args: Namespace) -> None:
    """Replace team statistics and form in a relational database."""
    database.publish_derived(_store(args), _get_database(args))


def run_superseded(args: Namespace) -> None:
    """List the store's folders that new readers no longer need."""
    store = _store(args)
    tables = (*SQL_TABLES, archive.ARCHIVED_MONTHS)
    for folder in chain(
        *map(store.superseded, tables), archive.list_superseded_editions(store)
    ):
        print(folder)


def run_report(args: Namespace) -> None:
    """Print a report page."""
    page_args = [args.competition] if args.page == "standings" else []
    for title, df in PAGES[args.page](_store(args), *page_args).items():
        print(title)
        df.show(args.rows, truncate=False)


def run_sql(args: Namespace) -> None:
    """Answer a SQL statement over the stored tables."""
    _write_or_show(_store(args).sql(args.statement, dict(args.param), SQL_TABLES), args)


def run_query(args: Namespace) -> None:
    """Run a named query."""
    _write_or_show(get_all_queries()[args.name](_spark(args), args.data), args)


def run_queries(_: Namespace) -> None:
    """List the named queries."""
    for name, query in get_all_queries().items():
        print(f"{name:28}{inspect.getdoc(query)}")


_STORE_ARGS = ("--store", "--start-from")
_INPUT_ARGS = ("--responses", "--tracked")

COMMANDS: dict[Callable[[Namespace], None], Sequence[str]] = {
    run_daily: (
        *_STORE_ARGS,
        *_INPUT_ARGS,
        "--as-of",
        "--form-length",
        "--retries",
        "--retry-delay",
    ),
    run_load: (*_STORE_ARGS, *_INPUT_ARGS, "--strict"),
    run_refresh: (*_STORE_ARGS, "--form-length"),
    run_update_stats: _STORE_ARGS,
    run_history: _STORE_ARGS,
    run_coverage: _STORE_ARGS,
    run_gate: (*_STORE_ARGS, "--as-of"),
    run_consume: (
        *_STORE_ARGS,
        "--topic",
        "--group",
        "--from-earliest",
        "--unique",
        "--every",
    ),
    run_live: (*_STORE_ARGS, "--topic", "--group", "--from-earliest", "--every"),
    run_follow: ("view", *_STORE_ARGS, "--every"),
    run_follow_results: (*_STORE_ARGS, *_INPUT_ARGS, "--every"),
    run_follow_form: (*_STORE_ARGS, "--matches", "--form-length", "--every"),
    run_publish_events: (*_STORE_ARGS, "--data", "--topic", "--every"),
    run_archive: _STORE_ARGS,
    run_import_db: _STORE_ARGS,
    run_publish_db: _STORE_ARGS,
    run_superseded: _STORE_ARGS,
    run_report: ("page", *_STORE_ARGS, "--competition", "--rows"),
    run_sql: ("statement", *_STORE_ARGS, "--param", "--rows", "--output"),
    run_query: ("name", "--data", "--rows", "--output"),
    run_queries: (),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in COMMANDS.items():
        name = handler.__name__.removeprefix("run_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--conf"):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    try:
        args.run(args)
    except (daily.QualityGateError, load.RejectedInputError) as error:
        print(f"touchline: {error}", file=sys.stderr)
        return 1
    return 0
