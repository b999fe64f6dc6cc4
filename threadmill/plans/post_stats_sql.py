"""DuckDB SQL reference queries for the jobs in :mod:`threadmill.plans.post_stats`."""

from threadmill.plans.cleaning_sql import CLEANED_EXPORT, NEWLY_BANNED
from threadmill.plans.ingest_sql import CLEANED_FILES
from threadmill.plans.shared_sql import (
    ACTIVITY,
    FEED_ACTIVITY,
    FIRST_POSTS,
    KIND_COUNTS,
    ON_TIME_ACTIVITY,
    window_end_sql,
    build_query,
)

TOTAL_AGGREGATES = f"""{KIND_COUNTS}, count(DISTINCT person_id) AS unique_users,
    max(event_ts) AS last_activity_ts"""


def snapshots(
    source: str,
    window_minutes: int = 30,
    expiry_minutes: int = 720,
    refresh_minutes: int = 60,
) -> str:
    """Build a query for per-window active-post statistics over the activity in ``source``."""
    expiry_cutoff = f"window_end - INTERVAL {expiry_minutes} MINUTE"
    refresh_filter = f"FILTER (event_ts < time_bucket(INTERVAL {refresh_minutes} MINUTE, window_end))"
    return f"""
    SELECT window_end - INTERVAL {window_minutes} MINUTE AS window_start, window_end, post_id, {KIND_COUNTS},
           count(DISTINCT person_id) AS unique_users,
           if(max(event_ts) {refresh_filter} >= {expiry_cutoff}, count(DISTINCT person_id) {refresh_filter}, 0)
               AS unique_users_hourly,
           max(event_ts) AS last_activity_ts
    FROM (SELECT DISTINCT post_id, window_end
          FROM (SELECT DISTINCT {window_end_sql("event_ts", window_minutes)} AS window_end FROM {source})
          JOIN {source} ON event_ts >= {expiry_cutoff} AND event_ts < window_end)
    JOIN {source} USING (post_id)
    WHERE event_ts < window_end GROUP BY window_end, post_id"""


REPORT_LINES = """
    SELECT window_end, 0::BIGINT AS line_no,
           concat('WindowStart: ', strftime(window_start, '%Y-%m-%dT%H:%M:%SZ'),
                  ' WindowEnd: ', strftime(window_end, '%Y-%m-%dT%H:%M:%SZ'),
                  ' #results: ', count(*)) AS line_text
    FROM stats GROUP BY window_start, window_end
    UNION ALL
    SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY post_id),
           format('PostID: {} | ({},{},{},{},{})', post_id, comment_count, reply_count,
                  unique_users_hourly, epoch_us(last_activity_ts) // 1000,
                  strftime(last_activity_ts, '%Y-%m-%dT%H:%M:%SZ'))
    FROM stats"""

ACTIVE_POST_STATS = build_query(FEED_ACTIVITY, snapshots("activity"))
EXPORT_TO_ACTIVE_POSTS = build_query(CLEANED_EXPORT, ACTIVITY, snapshots("activity"))
FILES_TO_ACTIVE_POSTS = build_query(CLEANED_FILES, ACTIVITY, snapshots("activity"))
POST_STATS_REPORT = build_query(
    FEED_ACTIVITY, f"stats AS ({snapshots('activity')})", REPORT_LINES
)

REPAIR_LATE_WINDOWS = build_query(
    FEED_ACTIVITY,
    ON_TIME_ACTIVITY,
    f"live AS ({snapshots('timely')})",
    f"complete AS ({snapshots('activity')})",
    """SELECT fix.*, if(live.like_count IS NULL, 'insert', 'update') AS action
       FROM (SELECT * FROM complete EXCEPT SELECT * FROM live) fix
       LEFT JOIN live USING (window_end, post_id)""",
)

RESTATE_STATS_AFTER_BANS = build_query(
    CLEANED_EXPORT,
    NEWLY_BANNED,
    ACTIVITY,
    "remaining AS (SELECT * FROM activity ANTI JOIN doomed USING (comment_id))",
    f"earlier AS ({snapshots('activity')})",
    f"restated AS ({snapshots('remaining')})",
    """SELECT *, 'update' AS action FROM (SELECT * FROM restated EXCEPT SELECT * FROM earlier)
       UNION ALL SELECT *, 'delete' FROM earlier ANTI JOIN restated USING (window_end, post_id)""",
)

POST_TOTALS = build_query(
    FEED_ACTIVITY, f"SELECT post_id, {TOTAL_AGGREGATES} FROM activity GROUP BY 1"
)

RUNNING_POST_STATS = build_query(
    FEED_ACTIVITY,
    """SELECT delivery_id, post_id, event_ts,
              count(*) FILTER (kind = 'comment') OVER so_far AS comment_count,
              count(*) FILTER (kind = 'reply') OVER so_far AS reply_count,
              count(*) FILTER (kind = 'like') OVER so_far AS like_count,
              count(DISTINCT person_id) OVER so_far AS unique_users
       FROM activity WINDOW so_far AS (PARTITION BY post_id ORDER BY event_ts, delivery_id)""",
)

POST_WINDOW_TOTALS = build_query(
    FEED_ACTIVITY,
    f"""SELECT window_end - INTERVAL 30 MINUTE AS window_start, window_end, post_id, {TOTAL_AGGREGATES},
               lead(window_end) OVER (PARTITION BY post_id ORDER BY window_end) AS superseded_ts
        FROM (SELECT DISTINCT post_id, {window_end_sql("event_ts", 30)} AS window_end FROM activity)
        JOIN activity USING (post_id)
        WHERE event_ts < window_end GROUP BY window_end, post_id""",
)

ACTIVE_POSTS_NOW = build_query(
    FEED_ACTIVITY,
    FIRST_POSTS,
    f"""SELECT as_of_ts, post_id, author_id, {TOTAL_AGGREGATES}
        FROM (SELECT *, max({window_end_sql("event_ts", 30)}) OVER () AS as_of_ts FROM activity)
        LEFT JOIN first_posts USING (post_id)
        GROUP BY 1, 2, 3 HAVING max(event_ts) >= as_of_ts - INTERVAL 12 HOUR""",
)

ACTIVE_POST_COUNTS = build_query(
    FEED_ACTIVITY,
    f"""listed AS (
        SELECT window_start, window_end, last_activity_ts >= window_start AS touched,
               max(event_ts) FILTER (event_ts < window_start) AS before
        FROM ({snapshots("activity")}) JOIN activity USING (post_id)
        GROUP BY window_start, window_end, post_id, last_activity_ts)""",
    """SELECT window_start, window_end, count(*) AS active_posts,
              count(*) FILTER (touched) AS touched_posts,
              count(*) FILTER (touched AND before IS NULL) AS new_posts,
              count(*) FILTER (touched AND before < window_end - INTERVAL 12 HOUR) AS revived_posts
       FROM listed GROUP BY 1, 2""",
)

TRENDING_POSTS = build_query(
    FEED_ACTIVITY,
    f"""recent AS (
        SELECT window_end, post_id, count(DISTINCT person_id) AS recent_users,
               count(*) AS recent_events
        FROM (SELECT DISTINCT {window_end_sql("event_ts", 60)} AS window_end FROM activity)
        JOIN activity ON event_ts >= window_end - INTERVAL 12 HOUR AND event_ts < window_end
        GROUP BY 1, 2)""",
    """SELECT window_end,
              row_number() OVER (PARTITION BY window_end
                                 ORDER BY recent_users DESC, recent_events DESC, post_id) AS rank,
              post_id, recent_users, recent_events
       FROM recent QUALIFY rank <= 10""",
)

POST_ACTIVITY_SPELLS = build_query(
    FEED_ACTIVITY,
    """gaps AS (
        SELECT *, lag(event_ts) OVER (PARTITION BY post_id ORDER BY event_ts) AS before
        FROM activity)""",
    """spells AS (
        SELECT *, 1 + count(*) FILTER (event_ts > before + INTERVAL 12 HOUR)
                      OVER (PARTITION BY post_id ORDER BY event_ts) AS spell_no
        FROM gaps)""",
    """SELECT post_id, spell_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
              count(*) AS event_count, count(DISTINCT person_id) AS unique_users
       FROM spells GROUP BY 1, 2""",
)

POST_RESPONSE_TIMES = build_query(
    FEED_ACTIVITY,
    FIRST_POSTS,
    """waits AS (
        SELECT p.*, event_type, (epoch_us(event_ts) - epoch_us(posted_ts)) // 1000 AS wait
        FROM first_posts p
        LEFT JOIN activity a ON a.post_id = p.post_id AND event_ts > posted_ts)""",
    """SELECT post_id, author_id, posted_ts, count(wait) AS responses,
              min(wait) FILTER (event_type = 'c') AS first_comment_ms,
              min(wait) FILTER (event_type = 'l') AS first_like_ms,
              list(wait ORDER BY wait)[(count(*) + 1) // 2] AS half_life_ms
       FROM waits GROUP BY 1, 2, 3""",
)
