"""DuckDB reference queries for the jobs in :mod:`threadmill.plans.cleaning`."""

from threadmill.plans.ingest_sql import (
    BLACKLIST_LINES,
    COMMENT_EXPORT_LINES,
    LIKE_EXPORT_LINES,
    POST_EXPORT_LINES,
)
from threadmill.plans.shared_sql import build_query, to_utc

_SELECT_UTC = f"SELECT * REPLACE ({to_utc('created_ts')} AS created_ts)"
RAW_EXPORT = f"""raw_posts AS ({_SELECT_UTC} FROM posts),
raw_comments AS ({_SELECT_UTC} FROM post_comments),
raw_likes AS ({_SELECT_UTC} FROM post_likes),
bans AS (SELECT DISTINCT comment_id FROM blacklist WHERE comment_id IS NOT NULL)"""

ROOTS = """nodes AS (
    SELECT DISTINCT comment_id, person_id, created_ts, reply_to_post_id, reply_to_comment_id
    FROM raw_comments),
roots AS (
    SELECT comment_id, reply_to_post_id AS post_id, 0::BIGINT AS depth
    FROM nodes WHERE reply_to_post_id IS NOT NULL
    UNION ALL
    SELECT n.comment_id, r.post_id, r.depth + 1
    FROM roots r JOIN nodes n ON n.reply_to_comment_id = r.comment_id
    WHERE n.reply_to_post_id IS NULL)"""

_BANNED = """banned AS (
    SELECT comment_id, comment_id AS listed_id, 0::BIGINT AS distance FROM bans
    UNION ALL
    SELECT n.comment_id, b.listed_id, b.distance + 1
    FROM banned b JOIN nodes n ON n.reply_to_comment_id = b.comment_id
    WHERE n.comment_id NOT IN (SELECT comment_id FROM bans))"""

LIKES_WITH_POST_TS = """timed_likes AS (
    SELECT person_id, post_id, created_ts, post_ts FROM raw_likes
    LEFT JOIN (SELECT DISTINCT post_id, created_ts AS post_ts FROM raw_posts) USING (post_id))"""

_CLEANED = f"""{ROOTS}, {_BANNED}, {LIKES_WITH_POST_TS},
deliveries AS (
    SELECT 'c' AS event_type, person_id, post_id, comment_id, reply_to_comment_id,
           created_ts AS event_ts
    FROM raw_comments JOIN roots USING (comment_id) ANTI JOIN banned USING (comment_id)
    UNION ALL SELECT 'p', person_id, post_id, NULL, NULL, created_ts FROM raw_posts
    UNION ALL SELECT 'l', person_id, post_id, NULL, NULL, created_ts FROM timed_likes
    WHERE created_ts > post_ts)"""
CLEANED_EXPORT = f"{RAW_EXPORT},\n{_CLEANED}"

CLEAN_EXPORT = build_query(CLEANED_EXPORT, "SELECT * FROM deliveries")


def _first_version_sql(table: str, key: str) -> str:
    return f"""SELECT first.* FROM {table} JOIN (
        SELECT * FROM {table}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_name, line_id) = 1
    ) first USING ({key})"""


CLEAN_EXPORT_FILES = build_query(
    POST_EXPORT_LINES,
    COMMENT_EXPORT_LINES,
    LIKE_EXPORT_LINES,
    BLACKLIST_LINES,
    f"raw_posts AS ({_first_version_sql('post_export_lines', 'post_id')})",
    f"raw_comments AS ({_first_version_sql('comment_export_lines', 'comment_id')})",
    "raw_likes AS (SELECT * FROM like_export_lines)",
    "bans AS (SELECT DISTINCT comment_id FROM blacklist_lines)",
    _CLEANED,
    "SELECT * FROM deliveries",
)

PURGE_BLACKLISTED_COMMENTS = build_query(
    RAW_EXPORT,
    ROOTS,
    _BANNED,
    "SELECT * FROM raw_comments ANTI JOIN banned USING (comment_id)",
)

RESOLVE_ROOT_POSTS = build_query(
    RAW_EXPORT,
    ROOTS,
    """SELECT comment_id, person_id, created_ts, post_id, reply_to_comment_id, depth
       FROM raw_comments LEFT JOIN roots USING (comment_id)""",
)

FILTER_EARLY_LIKES = build_query(
    RAW_EXPORT,
    LIKES_WITH_POST_TS,
    "SELECT * EXCLUDE (post_ts) FROM timed_likes WHERE created_ts > post_ts",
)

NEWLY_BANNED = f"""{BLACKLIST_LINES},
doomed AS (
    SELECT comment_id FROM blacklist_lines
    UNION
    SELECT s.comment_id FROM doomed d JOIN deliveries s ON s.reply_to_comment_id = d.comment_id)"""

APPLY_NEW_BLACKLIST = build_query(
    CLEANED_EXPORT,
    NEWLY_BANNED,
    """SELECT comment_id, person_id, event_ts, post_id, reply_to_comment_id
       FROM deliveries ANTI JOIN doomed USING (comment_id) WHERE event_type = 'c'""",
)

BLACKLIST_CLOSURE = build_query(
    RAW_EXPORT,
    ROOTS,
    _BANNED,
    "SELECT *, comment_id IN (SELECT comment_id FROM nodes) AS has_row FROM banned",
)

UNRESOLVED_REPLIES = build_query(
    RAW_EXPORT,
    ROOTS,
    "rootless AS (SELECT * FROM nodes ANTI JOIN roots USING (comment_id))",
    """above AS (
        SELECT comment_id, comment_id AS last_id, reply_to_comment_id AS next_id FROM rootless
        UNION
        SELECT a.comment_id, r.comment_id, r.reply_to_comment_id
        FROM above a JOIN rootless r ON r.comment_id = a.next_id)""",
    """breaks AS (
        SELECT comment_id, 'no_parent' AS reason, last_id AS break_id
        FROM above WHERE next_id IS NULL
        UNION ALL
        SELECT comment_id, 'missing_parent', next_id
        FROM above WHERE next_id NOT IN (SELECT comment_id FROM nodes)
        UNION ALL
        SELECT comment_id, 'cycle', min(next_id) FROM above
        WHERE next_id IN (SELECT comment_id FROM above WHERE next_id = comment_id) GROUP BY 1)""",
    "SELECT comment_id, person_id, reason, break_id FROM rootless JOIN breaks USING (comment_id)",
)

CLEANING_AUDIT = build_query(
    CLEANED_EXPORT,
    """SELECT 'posts_read' AS stage, count(*) AS row_count FROM raw_posts
       UNION ALL SELECT 'comments_read', count(*) FROM raw_comments
       UNION ALL SELECT 'likes_read', count(*) FROM raw_likes
       UNION ALL SELECT 'comments_purged', count(*)
           FROM raw_comments JOIN banned USING (comment_id)
       UNION ALL SELECT 'comments_rootless', count(*)
           FROM raw_comments ANTI JOIN banned USING (comment_id) ANTI JOIN roots USING (comment_id)
       UNION ALL SELECT 'comments_kept', count(*) FROM deliveries WHERE event_type = 'c'
       UNION ALL SELECT 'likes_unknown_post', count(*) FROM timed_likes WHERE post_ts IS NULL
       UNION ALL SELECT 'likes_not_later', count(*) FROM timed_likes WHERE created_ts <= post_ts
       UNION ALL SELECT 'likes_kept', count(*) FROM deliveries WHERE event_type = 'l'""",
)

BLACKLIST_IMPACT = build_query(
    RAW_EXPORT,
    ROOTS,
    _BANNED,
    """SELECT post_id, count(*) AS comment_count, count(*) FILTER (distance = 0) AS listed_count,
              count(*) FILTER (distance > 0) AS swept_count,
              count(DISTINCT person_id) FILTER (distance >= 0)
              - count(DISTINCT person_id) FILTER (distance = 0) AS bystanders
       FROM nodes JOIN roots USING (comment_id) LEFT JOIN banned USING (comment_id)
       GROUP BY 1 HAVING count(distance) > 0""",
)

THREAD_SHAPES = build_query(
    RAW_EXPORT,
    ROOTS,
    """SELECT post_id, count(*) AS thread_size, count(*) FILTER (depth = 0) AS top_level,
              max(depth) AS max_depth, max(width) AS max_width,
              count(DISTINCT person_id) AS participants,
              min(created_ts) AS first_ts, max(created_ts) AS last_ts
       FROM (SELECT *, count(*) OVER (PARTITION BY post_id, depth) AS width
             FROM nodes JOIN roots USING (comment_id))
       GROUP BY 1""",
)

REPLY_SUBTREE_SIZES = build_query(
    RAW_EXPORT,
    ROOTS,
    """below AS (
        SELECT comment_id, comment_id AS member_id, 0::BIGINT AS steps FROM roots
        UNION ALL
        SELECT b.comment_id, n.comment_id, steps + 1
        FROM below b JOIN nodes n ON n.reply_to_comment_id = b.member_id
        WHERE n.reply_to_post_id IS NULL)""",
    """SELECT comment_id, count(*) FILTER (steps = 1) AS direct_replies,
              count(*) - 1 AS descendants, max(steps) AS height
       FROM below GROUP BY 1""",
)
