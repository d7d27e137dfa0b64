"""Streaming queries that each run until their exported source table is fully processed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.form import format_form
from touchline.plans.live_page import read_live_page
from touchline.queries.events import ACTING_SIDE, DECODED_MESSAGES
from touchline.queries.payloads import MATCH_RECORDS
from touchline.queries.reports import LATEST_EVENTS_SQL
from touchline.queries.teams import TEAM_FORM_SQL, TEAM_STATS_SQL
from touchline.queries.workspace import Workspace
from touchline.schemas import (
    COMPETITIONS,
    EVENT_VALUE_COLUMNS,
    LIVE_EVENTS,
    MATCHES,
    MESSAGE_METADATA_COLUMNS,
    MESSAGES,
    RESPONSES,
)
from touchline.sources.topics import ExportedTopic, get_start_offsets_table
from touchline.streaming import alerts, consumer, live, results, sessions


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic's messages into a new event log, and return the log."""
    data = Workspace(spark, data_dir)
    store = data.new_store()
    consumer.start_event_consumer(data.stream(MESSAGES), store).awaitTermination()
    return store.read(LIVE_EVENTS).select(
        *MESSAGE_METADATA_COLUMNS, *EVENT_VALUE_COLUMNS
    )


STREAM_INGEST_EVENTS_SQL = (
    f"SELECT * EXCLUDE (reason) FROM ({DECODED_MESSAGES}) WHERE reason IS NULL"
)


def stream_from_latest_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the topic as a new consumer group and return its starting offset for each partition."""
    store = Workspace(spark, data_dir).new_store()
    group = consumer.DEFAULT_GROUP
    messages = ExportedTopic(data_dir).subscribe(store, group, from_latest=True)
    consumer.start_event_consumer(messages, store, group=group).awaitTermination()
    return get_start_offsets_table(store, group).read()


STREAM_FROM_LATEST_OFFSET_SQL = """
SELECT topic_partition, max(topic_offset) + 1 AS next_offset FROM event_messages GROUP BY topic_partition
"""


def live_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's events to the log and return it with the live page's row numbers and type counts."""
    store = Workspace(spark, data_dir).new_store(LIVE_EVENTS)
    consumer.start_live_run(ExportedTopic(data_dir), store).awaitTermination()
    row_number = F.row_number().over(Window.orderBy(F.desc("id")))
    page = read_live_page(store).select("id", row_number.alias("line"), "type_count")
    return (
        store.read(LIVE_EVENTS)
        .select("id", *EVENT_VALUE_COLUMNS)
        .join(F.broadcast(page), "id", "left")
    )


LIVE_RUN_SQL = f"""
WITH log AS (
    SELECT id, {", ".join(EVENT_VALUE_COLUMNS)} FROM live_events
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM live_events)
           + row_number() OVER (ORDER BY broker_time, topic_partition, topic_offset), {", ".join(EVENT_VALUE_COLUMNS)}
    FROM ({STREAM_INGEST_EVENTS_SQL})
), page AS (
    SELECT id, (row_number() OVER (ORDER BY id DESC))::INTEGER AS line,
           count(*) OVER (PARTITION BY event_type) AS type_count
    FROM (FROM log ORDER BY id DESC LIMIT 50)
)
FROM log LEFT JOIN page USING (id)
"""


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic's messages and return the deduplicated events."""
    data = Workspace(spark, data_dir)
    store = data.new_store()
    consumer.start_unique_events(data.stream(MESSAGES), store).awaitTermination()
    return store.read(consumer.UNIQUE_EVENTS)


STREAM_DEDUP_EVENTS_SQL = f"SELECT DISTINCT {', '.join(EVENT_VALUE_COLUMNS)} FROM ({STREAM_INGEST_EVENTS_SQL})"


def stream_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log into the live page's two tables and return the page."""
    data = Workspace(spark, data_dir)
    store = data.new_store()
    live.start_live_feed(data.stream(LIVE_EVENTS), store).awaitTermination()
    return read_live_page(store)


STREAM_LIVE_FEED_SQL = f"""
SELECT * EXCLUDE (line), count(*) OVER (PARTITION BY event_type) AS type_count,
       type_count / count(*) OVER () AS type_share
FROM ({LATEST_EVENTS_SQL})
"""


def stream_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and maintain a running score and card counts per match."""
    data = Workspace(spark, data_dir)
    store = data.new_store()
    live.start_scoreboard(data.stream(LIVE_EVENTS), store).awaitTermination()
    return store.read(live.SCOREBOARD).drop("first_day")


STREAM_SCOREBOARD_SQL = f"""
SELECT match_id, count(*) AS events,
       count(*) FILTER (event_type = 'GOAL' AND {ACTING_SIDE} = 'HOME') AS home_goals,
       count(*) FILTER (event_type = 'GOAL' AND {ACTING_SIDE} = 'AWAY') AS away_goals,
       count(*) FILTER (event_type = 'YELLOW_CARD') AS yellow_cards,
       count(*) FILTER (event_type = 'RED_CARD') AS red_cards,
       max(minute) AS latest_minute, arg_max_null(event_type, id) AS last_event_type
FROM live_events WHERE match_id IS NOT NULL GROUP BY match_id
"""


def stream_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and count events by type in five-minute tumbling event-time windows."""
    data = Workspace(spark, data_dir)
    store = data.new_store()
    live.start_event_rates(data.stream(LIVE_EVENTS), store).awaitTermination()
    return store.read(live.EVENT_RATES)


STREAM_EVENT_RATES_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, event_type, count(*) AS events
FROM live_events WHERE event_time IS NOT NULL GROUP BY window_start, event_type
"""


def stream_match_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and sessionize each match's events to reveal gaps in the feed."""
    data = Workspace(spark, data_dir)
    store = data.new_store()
    sessions.start_match_sessions(data.stream(LIVE_EVENTS), store).awaitTermination()
    return store.read(sessions.MATCH_SESSIONS)


STREAM_MATCH_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY match_id ORDER BY event_time)
                           + INTERVAL 30 MINUTE AS after_silence
    FROM live_events WHERE match_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY match_id ORDER BY event_time) AS spell
    FROM marked
)
SELECT match_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(*) FILTER (event_type = 'GOAL') AS goals
FROM numbered GROUP BY match_id, spell
"""


def stream_enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and enrich each event with its stored match, competition and team."""
    data = Workspace(spark, data_dir)
    store = data.new_store(MATCHES, COMPETITIONS)
    live.start_event_enrichment(data.stream(LIVE_EVENTS), store).awaitTermination()
    return store.read(live.ENRICHED_EVENTS)


STREAM_ENRICH_EVENTS_SQL = """
SELECT e.id, match_id, event_type, m.id IS NOT NULL AS known_match, competition_id,
       c.name AS competition, matchday,
       CASE team WHEN home_team THEN home_team_id WHEN away_team THEN away_team_id END AS team_id
FROM live_events e
LEFT JOIN stored_matches m ON m.id = match_id
LEFT JOIN competitions c ON c.id = competition_id
"""


def stream_goal_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and emit an alert when a VAR review follows a goal within three minutes."""
    data = Workspace(spark, data_dir)
    store = data.new_store()
    alerts.start_goal_reviews(data.stream(LIVE_EVENTS), store).awaitTermination()
    return store.read(alerts.GOAL_REVIEWS)


STREAM_GOAL_REVIEWS_SQL = """
SELECT g.id AS goal_id, r.id AS review_id, match_id, team,
       g.event_time AS goal_time, r.event_time AS review_time
FROM live_events g JOIN live_events r USING (match_id, team)
WHERE g.event_type = 'GOAL' AND r.event_type = 'VAR_REVIEW'
  AND r.event_time BETWEEN g.event_time AND g.event_time + INTERVAL 180 SECOND
"""


def stream_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the saved responses with the latest status and score of every match."""
    data = Workspace(spark, data_dir)
    store = data.new_store(MATCHES)
    results.start_match_results(
        data.stream(RESPONSES), data.tracked, store
    ).awaitTermination()
    return store.read(results.MATCH_RESULTS).select("id", *MATCHES.updatable, "sync_id")


STREAM_MATCH_RESULTS_SQL = f"""
SELECT id, status, home_goals, away_goals, winner, sync_id
FROM (SELECT * FROM stored_matches
      UNION ALL BY NAME SELECT * FROM ({MATCH_RECORDS}) WHERE flaw IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY sync_id DESC NULLS LAST, response_id DESC, element_index DESC) = 1
"""


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the matches and maintain each team's game count and last five results."""
    data = Workspace(spark, data_dir)
    store = data.new_store()
    results.start_team_form(data.stream(MATCHES), store).awaitTermination()
    form = format_form("last_5_form").alias("last_5_form")
    return store.read(results.LIVE_TEAM_FORM).select("team_id", "games_played", form)


STREAM_TEAM_FORM_SQL = f"""
SELECT s.team_id, games_played, last_5_form
FROM ({TEAM_STATS_SQL}) s JOIN ({TEAM_FORM_SQL}) f ON s.team_id IS NOT DISTINCT FROM f.team_id
"""
