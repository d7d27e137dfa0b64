"""Batch queries over the event log and the event topic."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import events, feed_health, messages, names
from touchline.plans import archive
from touchline.plans.refresh import update_feed_coverage
from touchline.queries.payloads import integer_sql, is_unreadable_sql, time_sql
from touchline.queries.teams import sides_sql
from touchline.queries.workspace import Workspace
from touchline.schemas import (
    CONSUMER_OFFSETS,
    EVENT_VALUE_COLUMNS,
    FEED_COVERAGE,
    LIVE_EVENTS,
    MESSAGES,
)
from touchline.session import create_scratch_dir
from touchline.sources.topics import FolderTopic

ACTING_SIDE = "CASE team WHEN home_team THEN 'HOME' WHEN away_team THEN 'AWAY' END"

_DISTINCT_EVENTS = f"""
SELECT *, {ACTING_SIDE} AS side
FROM (SELECT min(id) AS event_id, {", ".join(EVENT_VALUE_COLUMNS)} FROM live_events GROUP BY ALL)
"""

DECODED_MESSAGES = f"""
WITH texts AS (
    SELECT *, try(decode(payload)) AS text FROM event_messages
), documents AS (
    SELECT *, (CASE WHEN json_valid(text) THEN text END)::JSON AS item FROM texts
), checked AS (
    SELECT *, {integer_sql("match_id", "BIGINT")} AS match_id, item->>'home_team' AS home_team,
           item->>'away_team' AS away_team, item->>'event_type' AS event_type,
           item->>'team' AS team, {integer_sql("minute", "INT")} AS minute,
           {time_sql("timestamp")} AS event_time,
           CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN NOT list_has_all(json_keys(item), ['match_id', 'home_team', 'away_team',
                     'event_type', 'team', 'minute', 'timestamp']) THEN 'missing_key'
                WHEN {is_unreadable_sql(match_id="match_id", minute="minute", event_time="timestamp")}
                     THEN 'bad_value'
                WHEN greatest(length(home_team), length(away_team), length(team)) > 100
                     OR length(event_type) > 50 THEN 'too_long'
           END AS reason
    FROM documents
)
SELECT topic_partition, topic_offset, broker_time,
       {", ".join(f"if(reason IS NULL, {name}, NULL) AS {name}" for name in EVENT_VALUE_COLUMNS)}, reason
FROM checked
"""


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each archived message into an event or a rejection reason."""
    decoded_df = messages.decode_messages(Workspace(spark, data_dir).messages)
    return decoded_df.drop("broker_time", "payload")


DECODE_EVENTS_SQL = f"SELECT * EXCLUDE (broker_time) FROM ({DECODED_MESSAGES})"


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event log to a file-backed topic and read the messages back."""
    topic = FolderTopic(create_scratch_dir(spark, "topic"))
    topic.publish(messages.encode_events(Workspace(spark, data_dir).events))
    return messages.inspect_messages(topic.table(spark).read())


def compact_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the event log by month and return a summary of each month."""
    store = Workspace(spark, data_dir).new_store(LIVE_EVENTS)
    archive.archive_events(store)
    return archive.summarise_archive(archive.read_archive(store))


COMPACT_EVENT_LOG_SQL = """
SELECT date_trunc('month', event_time)::DATE AS event_month, count(*) AS events,
       min(id) AS first_id, max(id) AS last_id, count(DISTINCT match_id) AS num_matches
FROM live_events GROUP BY event_month
"""


def event_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed's goal events against each match's final score."""
    workspace = Workspace(spark, data_dir)
    return events.reconcile_event_scores(workspace.events, workspace.matches)


EVENT_SCORE_RECONCILIATION_SQL = f"""
SELECT match_id, home_goals, away_goals,
       count(*) FILTER (event_type = 'GOAL' AND side = 'HOME') AS feed_home_goals,
       count(*) FILTER (event_type = 'GOAL' AND side = 'AWAY') AS feed_away_goals,
       count(*) FILTER (event_type = 'GOAL' AND side IS NULL) AS unassigned_goals,
       coalesce(home_goals = feed_home_goals AND away_goals = feed_away_goals, false) AS agrees
FROM stored_matches JOIN ({_DISTINCT_EVENTS}) ON match_id = id
WHERE status = 'FINISHED' GROUP BY match_id, home_goals, away_goals
"""


def goal_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running score after each goal, flagging goals that completed a comeback."""
    return events.build_goal_timeline(Workspace(spark, data_dir).events)


GOAL_TIMELINE_SQL = f"""
WITH scores AS (
    SELECT event_id, match_id, minute, side,
           count(*) FILTER (side = 'HOME') OVER so_far AS home_score,
           count(*) FILTER (side = 'AWAY') OVER so_far AS away_score
    FROM ({_DISTINCT_EVENTS}) WHERE event_type = 'GOAL' AND side IS NOT NULL AND match_id IS NOT NULL
    WINDOW so_far AS (
        PARTITION BY match_id ORDER BY minute NULLS LAST, event_time NULLS LAST, event_id)
)
SELECT *, if(side = 'HOME',
             home_score = away_score + 1 AND bool_or(home_score < away_score) OVER so_far,
             away_score = home_score + 1 AND bool_or(away_score < home_score) OVER so_far) AS comeback
FROM scores WINDOW so_far AS (PARTITION BY match_id ORDER BY home_score + away_score)
"""


def event_minute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each event type across 15-minute buckets of match time."""
    return events.event_minute_profile(Workspace(spark, data_dir).events)


EVENT_MINUTE_PROFILE_SQL = """
SELECT event_type,
       CASE WHEN minute > 90 THEN '91+'
            WHEN minute >= 1
                THEN ['1-15', '16-30', '31-45', '46-60', '61-75', '76-90'][(minute + 14) // 15]
            ELSE 'unknown' END AS band,
       count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS share
FROM live_events GROUP BY event_type, band
"""


def discipline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's yellow and red cards per competition, season and team."""
    workspace = Workspace(spark, data_dir)
    return events.build_discipline_table(workspace.events, workspace.matches)


DISCIPLINE_TABLE_SQL = f"""
SELECT competition_id, season_year, team_id, count(DISTINCT (s.id, s.side)) AS covered_games,
       count(*) FILTER (e.side = s.side AND event_type = 'YELLOW_CARD') AS yellow_cards,
       count(*) FILTER (e.side = s.side AND event_type = 'RED_CARD') AS red_cards
FROM ({sides_sql()}) s JOIN ({_DISTINCT_EVENTS}) e USING (match_id)
WHERE competition_id IS NOT NULL AND match_date IS NOT NULL AND team_id IS NOT NULL
GROUP BY competition_id, season_year, team_id
"""


def red_card_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the goals a team scored and conceded before and after each of its red cards."""
    return events.compute_red_card_impact(Workspace(spark, data_dir).events)


RED_CARD_IMPACT_SQL = f"""
WITH moments AS (
    SELECT * FROM ({_DISTINCT_EVENTS})
    WHERE match_id IS NOT NULL AND team IS NOT NULL AND minute IS NOT NULL
)
SELECT c.event_id, c.match_id, c.team, c.minute,
       count(*) FILTER (g.team = c.team AND g.minute <= c.minute) AS scored_before,
       count(*) FILTER (g.team <> c.team AND g.minute <= c.minute) AS conceded_before,
       count(*) FILTER (g.team = c.team AND g.minute > c.minute) AS scored_after,
       count(*) FILTER (g.team <> c.team AND g.minute > c.minute) AS conceded_after
FROM moments c LEFT JOIN moments g ON g.match_id = c.match_id AND g.event_type = 'GOAL'
WHERE c.event_type = 'RED_CARD' GROUP BY c.event_id, c.match_id, c.team, c.minute
"""

_FEED_NAMES = """
SELECT team AS feed_name, lower(trim(team, ' ')) AS plain, count(*) AS events
FROM live_events WHERE team IS NOT NULL GROUP BY team
"""


def event_team_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve feed team names to stored teams, reporting ambiguous and unmatched names."""
    workspace = Workspace(spark, data_dir)
    return names.resolve_event_teams(workspace.events, workspace.teams)


EVENT_TEAM_RESOLUTION_SQL = f"""
SELECT feed_name, events, matched_on, count(id) AS candidates,
       if(count(id) = 1, min(id), NULL) AS team_id
FROM ({_FEED_NAMES})
LEFT JOIN (SELECT id, 'name' AS matched_on, name AS spelling FROM teams
           UNION ALL SELECT id, 'short_name', short_name FROM teams)
    ON plain = lower(trim(spelling, ' ')) AND plain <> ''
GROUP BY feed_name, events, matched_on
QUALIFY row_number() OVER (PARTITION BY feed_name ORDER BY matched_on = 'short_name') = 1
"""


def misspelt_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unknown feed team names to stored teams, allowing a single typo."""
    workspace = Workspace(spark, data_dir)
    return names.find_misspelt_team_names(workspace.events, workspace.teams)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag, in offsets and seconds, at every offset commit."""
    workspace = Workspace(spark, data_dir)
    return feed_health.compute_consumer_lag(
        workspace.read(CONSUMER_OFFSETS), workspace.read(MESSAGES)
    )


CONSUMER_LAG_SQL = """
WITH places AS (
    SELECT DISTINCT topic_partition, topic_offset, broker_time FROM event_messages
), heads AS (
    SELECT *, max(topic_offset) OVER (PARTITION BY topic_partition ORDER BY broker_time) + 1 AS head_offset
    FROM places
)
SELECT commit_id, group_name, c.topic_partition, committed_at, head_offset, head_offset - next_offset AS offset_lag,
       greatest((epoch_us(committed_at) - epoch_us(n.broker_time)) / 1e6, 0) AS wait_seconds
FROM consumer_offsets c
ASOF LEFT JOIN heads h ON h.topic_partition = c.topic_partition AND committed_at >= h.broker_time
ASOF LEFT JOIN places n ON n.topic_partition = c.topic_partition AND next_offset <= n.topic_offset
WHERE next_offset IS NOT NULL
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for missing offsets and duplicate deliveries."""
    return feed_health.audit_topic_offsets(Workspace(spark, data_dir).read(MESSAGES))


TOPIC_OFFSET_AUDIT_SQL = """
SELECT topic_partition, count(*) AS deliveries, count(DISTINCT topic_offset) AS messages,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       sum(hole)::BIGINT AS missing_offsets, count(*) FILTER (hole > 0) AS gaps,
       max(hole) AS longest_gap
FROM (SELECT *, greatest(0, topic_offset - 1 - lag(topic_offset) OVER (
                    PARTITION BY topic_partition ORDER BY topic_offset)) AS hole
      FROM event_messages)
GROUP BY topic_partition
"""


def approx_live_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily coverage sketches and use them to estimate distinct matches and teams per period."""
    store = Workspace(spark, data_dir).new_store(LIVE_EVENTS)
    update_feed_coverage(store)
    return feed_health.estimate_coverage_by_period(store.read(FEED_COVERAGE))


def approx_event_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency from event time to broker time."""
    return feed_health.estimate_event_delays(Workspace(spark, data_dir).messages)


def approx_hot_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the match ids that account for at least 0.1% of the event log."""
    return feed_health.find_hot_matches(Workspace(spark, data_dir).events)


APPROX_HOT_MATCHES_SQL = """
SELECT match_id, count(*) AS approx_events, (sum(count(*)) OVER ())::BIGINT AS total_events
FROM live_events WHERE match_id IS NOT NULL GROUP BY match_id
QUALIFY 1000 * approx_events >= total_events
"""
