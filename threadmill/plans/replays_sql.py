"""DuckDB reference queries for the jobs in :mod:`threadmill.plans.replays`."""

from threadmill.plans.cleaning_sql import (
    CLEAN_EXPORT_FILES,
    RAW_EXPORT,
    ROOTS,
    LIKES_WITH_POST_TS,
)
from threadmill.plans.ingest_sql import DECODED_MESSAGES
from threadmill.plans.post_stats_sql import (
    ACTIVE_POST_STATS,
    POST_TOTALS,
    REPORT_LINES,
    TOTAL_AGGREGATES,
    snapshots,
)
from threadmill.plans.recommendations_sql import REPORT_TEXTS, ROSTER, best, scores
from threadmill.plans.shared_sql import (
    ACTIVITY,
    DELIVERIES,
    FEED_ACTIVITY,
    FEED_INTERACTIONS,
    ON_TIME_ACTIVITY,
    answers,
    window_end_sql,
    is_on_time_sql,
    build_query,
)

MESSAGE_ACTIVITY = f"""{DECODED_MESSAGES},
deliveries AS (SELECT * RENAME (message_id AS delivery_id) FROM decoded),
{ACTIVITY}"""
ON_TIME_INTERACTIONS = (
    f"timely AS (SELECT * FROM answers WHERE {is_on_time_sql('matched_ts', 60)})"
)
_SLIDING_WINDOW_END = (
    f"{window_end_sql('event_ts', 60)} + to_hours(unnest([0, 1, 2, 3])) AS window_end"
)

DECODE_TOPIC_MESSAGES = build_query(DECODED_MESSAGES, "SELECT * FROM decoded")

STREAM_DROP_REDELIVERIES = build_query(
    DELIVERIES,
    """SELECT * FROM deliveries
       QUALIFY row_number() OVER (
           PARTITION BY event_type, person_id, post_id, comment_id, reply_to_comment_id, event_ts
           ORDER BY arrival_ts, delivery_id) = 1""",
)

STREAM_LATE_EVENTS = build_query(
    DELIVERIES,
    f"""SELECT delivery_id, event_type, post_id, event_ts, arrival_ts,
               {window_end_sql("event_ts", 30)} AS window_end,
               (epoch_us(arrival_ts) - epoch_us(window_end)) // 1000 - 60000 AS late_by_ms
        FROM deliveries WHERE NOT {is_on_time_sql("arrival_ts", 30)}""",
)

STREAM_IDLE_WINDOWS = build_query(
    DECODED_MESSAGES,
    f"""windows AS (
        SELECT unnest(generate_series({window_end_sql("min(arrival_ts) - INTERVAL 60 SECOND", 30)},
                      {window_end_sql("max(arrival_ts)", 30)}, INTERVAL 30 MINUTE)) AS window_end
        FROM decoded
        UNION SELECT {window_end_sql("event_ts", 30)} FROM decoded WHERE event_ts > arrival_ts)""",
    f"judged AS (SELECT *, {is_on_time_sql('arrival_ts', 30)} AS timely FROM decoded)",
    """cells AS (
        SELECT *, window_end + INTERVAL 60 SECOND AS deadline FROM windows,
        (VALUES ('p', 'postStream'), ('c', 'commentStream'), ('l', 'likeStream'))
            AS topics(event_type, topic))""",
    f"""SELECT window_end - INTERVAL 30 MINUTE AS window_start, window_end, topic,
               count(*) FILTER (timely AND {window_end_sql("event_ts", 30)} = window_end) AS counted_events,
               count(*) FILTER (NOT timely AND arrival_ts < deadline
                                AND arrival_ts >= deadline - INTERVAL 30 MINUTE) AS late_events,
               max(arrival_ts) FILTER (arrival_ts < deadline) AS last_heard_ts
        FROM cells LEFT JOIN judged USING (event_type) GROUP BY window_end, topic""",
)

STREAM_RESOLVE_ROOTS = build_query(
    RAW_EXPORT,
    ROOTS,
    """SELECT comment_id, person_id, created_ts, post_id, reply_to_comment_id
       FROM nodes JOIN roots USING (comment_id)""",
)

STREAM_VALID_LIKES = build_query(
    RAW_EXPORT,
    LIKES_WITH_POST_TS,
    "SELECT * FROM timed_likes WHERE created_ts > post_ts",
)

STREAM_POST_WINDOWS = build_query(
    FEED_ACTIVITY,
    ON_TIME_ACTIVITY,
    f"""SELECT time_bucket(INTERVAL 30 MINUTE, event_ts) AS window_start,
               {window_end_sql("event_ts", 30)} AS window_end, post_id, {TOTAL_AGGREGATES}
        FROM timely GROUP BY 1, 2, 3""",
)

STREAM_POST_TOTALS = POST_TOTALS
STREAM_ACTIVE_POSTS = build_query(FEED_ACTIVITY, ON_TIME_ACTIVITY, snapshots("timely"))
REPAIR_LIVE_ACTIVE_POSTS = ACTIVE_POST_STATS
STREAM_LATE_CORRECTIONS = build_query(
    FEED_ACTIVITY,
    f"stats AS ({snapshots('activity')})",
    f"late AS (SELECT * FROM activity WHERE NOT {is_on_time_sql('arrival_ts', 30)})",
    """SELECT stats.*, count(arrival_ts) AS late_events, max(arrival_ts) AS last_late_ts
       FROM stats LEFT JOIN late ON late.post_id = stats.post_id AND event_ts < window_end
        AND arrival_ts >= window_end + INTERVAL 60 SECOND GROUP BY ALL""",
)
STREAM_ACTIVE_POST_REPORTS = build_query(
    MESSAGE_ACTIVITY,
    ON_TIME_ACTIVITY,
    f"stats AS ({snapshots('timely')})",
    REPORT_LINES,
)

STREAM_SLOWEST_TOPIC_STATS = build_query(
    MESSAGE_ACTIVITY,
    """clocked AS MATERIALIZED (
        SELECT *, max(event_ts) FILTER (event_type = 'c') OVER so_far AS comment_clock,
               max(event_ts) FILTER (event_type = 'l') OVER so_far AS like_clock,
               CASE WHEN comment_clock < like_clock THEN comment_clock
                    WHEN comment_clock >= like_clock THEN like_clock
               END - INTERVAL 60 SECOND AS closed_up_to
        FROM activity WINDOW so_far AS (ORDER BY arrival_ts, delivery_id))""",
    f"""timely AS MATERIALIZED (
        SELECT * FROM clocked
        QUALIFY (lag(closed_up_to) OVER (ORDER BY arrival_ts, delivery_id)
                 >= {window_end_sql("event_ts", 30)}) IS NOT TRUE)""",
    f"""SELECT *,
               (SELECT min(arrival_ts) FROM clocked WHERE closed_up_to >= window_end) AS closed_ts
        FROM ({snapshots("timely")})""",
)


def build_backlog_progress_query(rounds: int) -> str:
    """Build the query for each topic's cumulative totals after each of ``rounds`` rounds."""
    return build_query(
        DECODED_MESSAGES,
        """topics(topic) AS (VALUES ('postStream'), ('commentStream'), ('likeStream'))""",
        f"rounds AS (SELECT unnest(range(1, {rounds + 1})) AS round_no)",
        f"""taken AS MATERIALIZED (
            SELECT topic, event_type, event_ts, {window_end_sql("event_ts", 30)} AS window_end,
                   (row_number() OVER (PARTITION BY topic ORDER BY m.arrival_ts, message_id) - 1)
                   // ((count(*) OVER (PARTITION BY topic) - 1) // {rounds} + 1) + 1 AS turn
            FROM topic_messages m JOIN topics USING (topic)
            LEFT JOIN decoded USING (message_id))""",
        f"""closings AS (
            SELECT w.window_end,
                   greatest(coalesce(min(turn) FILTER (event_type = 'c'), {rounds}),
                            coalesce(min(turn) FILTER (event_type = 'l'), {rounds})) AS closed_in
            FROM (SELECT DISTINCT window_end FROM taken) w
            LEFT JOIN taken ON event_ts >= w.window_end + INTERVAL 60 SECOND GROUP BY 1)""",
        """judged AS MATERIALIZED (
            SELECT *, event_type <> 'p' AND closed_in < turn AS late
            FROM taken LEFT JOIN closings USING (window_end))""",
        """SELECT round_no, topics.topic, count(turn) AS messages_read,
                  count(turn) - count(event_type) AS rejected,
                  count(*) FILTER (late) AS late_events,
                  count(*) FILTER (NOT late) AS counted_events, max(event_ts) AS clock_ts,
                  (SELECT count(DISTINCT window_end) FROM judged
                   WHERE event_type <> 'p' AND NOT late AND closed_in <= round_no) AS reports_sent
           FROM (rounds CROSS JOIN topics)
           LEFT JOIN judged ON judged.topic = topics.topic AND turn <= round_no GROUP BY 1, 2""",
    )


STREAM_BACKLOG_PROGRESS = build_backlog_progress_query(10)

EXACT_ONLINE_PEOPLE = build_query(
    FEED_ACTIVITY,
    f"""SELECT window_end - INTERVAL 4 HOUR AS window_start, window_end, count(*) AS events,
               count(DISTINCT person_id) AS people
        FROM (SELECT person_id, {_SLIDING_WINDOW_END} FROM activity WHERE {is_on_time_sql("arrival_ts", 60)})
        GROUP BY window_end""",
)

STREAM_INTERACTIONS = build_query(
    FEED_INTERACTIONS,
    "SELECT delivery_id, kind, owner_id, actor_id, event_ts, matched_ts FROM answers",
)

STREAM_INTERACTIONS_RETAINED = build_query(
    FEED_ACTIVITY,
    answers("abs(epoch_us(p.arrival_ts) - epoch_us(c.arrival_ts)) <= 12 * 3600e6"),
    "SELECT delivery_id, kind, owner_id, actor_id, event_ts FROM answers",
)

STREAM_HOURLY_INTERACTIONS = build_query(
    FEED_INTERACTIONS,
    ON_TIME_INTERACTIONS,
    f"""SELECT date_trunc('hour', event_ts) AS window_start, {window_end_sql("event_ts", 60)} AS window_end,
               owner_id, actor_id, count(*) AS interactions
        FROM timely GROUP BY ALL""",
)

STREAM_SLIDING_PAIRS = build_query(
    FEED_INTERACTIONS,
    ON_TIME_INTERACTIONS,
    f"""SELECT window_end - INTERVAL 4 HOUR AS window_start, window_end, person_id, other_id,
               count(*) AS interactions
        FROM (SELECT owner_id AS person_id, actor_id AS other_id, {_SLIDING_WINDOW_END} FROM timely
              UNION ALL SELECT actor_id, owner_id, {_SLIDING_WINDOW_END} FROM timely)
        GROUP BY ALL""",
)

STREAM_WHO_TO_FOLLOW = build_query(
    FEED_INTERACTIONS,
    ON_TIME_INTERACTIONS,
    scores("timely"),
    best(),
    "SELECT * FROM best",
)
STREAM_ROSTER_WHO_TO_FOLLOW = f"WITH {ROSTER} FROM ({STREAM_WHO_TO_FOLLOW})"
STREAM_FOLLOW_REPORTS = build_query(
    MESSAGE_ACTIVITY,
    answers(),
    ON_TIME_INTERACTIONS,
    scores("timely"),
    best(),
    REPORT_TEXTS,
)

EXPORT_TO_RESULT_TOPICS = build_query(
    f"cleaned AS ({CLEAN_EXPORT_FILES})",
    """deliveries AS MATERIALIZED (
        SELECT *, event_ts AS arrival_ts, row_number() OVER () AS delivery_id FROM cleaned)""",
    ACTIVITY,
    answers(),
    ON_TIME_INTERACTIONS,
    scores("timely"),
    best(),
    f"stats AS ({snapshots('activity')})",
    f"""sent AS (
        SELECT 'resultStream1' AS topic, window_end,
               string_agg(line_text || chr(10), '' ORDER BY line_no) AS payload
        FROM ({REPORT_LINES}) GROUP BY window_end
        UNION ALL SELECT 'resultStream2', window_end, report FROM ({REPORT_TEXTS}))""",
    """SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY window_end) AS message_no,
              window_end, payload FROM sent""",
)
