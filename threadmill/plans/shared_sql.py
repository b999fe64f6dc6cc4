"""Shared DuckDB CTEs and expressions for the ``*_sql`` modules.

These queries favour a direct implementation of each rule over performance. Timestamps are returned
as timezone-naive UTC.
"""


def build_query(*parts: str) -> str:
    """Build a query from CTEs and a final ``SELECT``."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def to_utc(column: str) -> str:
    """Return SQL that converts ``column`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def window_end_sql(column: str, minutes: int) -> str:
    """Return SQL for the end of the tumbling window of ``minutes`` that contains ``column``."""
    return f"(time_bucket(INTERVAL {minutes} MINUTE, {column}) + INTERVAL {minutes} MINUTE)"


def is_on_time_sql(arrival_column: str, minutes: int) -> str:
    """Return a SQL predicate that is true if a row arrived before its window closed."""
    return (
        f"{arrival_column} < {window_end_sql('event_ts', minutes)} + INTERVAL 60 SECOND"
    )


DELIVERIES = f"""deliveries AS (
    SELECT * REPLACE ({to_utc("event_ts")} AS event_ts, {to_utc("arrival_ts")} AS arrival_ts)
    FROM feed)"""

ACTIVITY = """activity AS (
    SELECT *, CASE WHEN event_type = 'l' THEN 'like' WHEN reply_to_comment_id IS NULL THEN 'comment'
                   ELSE 'reply' END AS kind
    FROM deliveries WHERE event_type IN ('c', 'l'))"""

ON_TIME_ACTIVITY = (
    f"timely AS (SELECT * FROM activity WHERE {is_on_time_sql('arrival_ts', 30)})"
)

KIND_COUNTS = """count(*) FILTER (kind = 'comment') AS comment_count,
    count(*) FILTER (kind = 'reply') AS reply_count,
    count(*) FILTER (kind = 'like') AS like_count"""

FIRST_POSTS = """first_posts AS (
    SELECT post_id, person_id AS author_id, event_ts AS posted_ts
    FROM deliveries WHERE event_type = 'p'
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrival_ts, delivery_id) = 1)"""


def answers(condition: str = "true") -> str:
    """Build a CTE joining each activity ``c`` to its first parent ``p`` matching ``condition``."""
    return f"""answers AS (
    SELECT c.delivery_id, c.kind, p.person_id AS owner_id, c.person_id AS actor_id, c.event_ts,
           greatest(c.arrival_ts, p.arrival_ts) AS matched_ts,
           p.event_ts AS parent_ts, p.post_id AS parent_post_id
    FROM activity c JOIN deliveries p
      ON p.event_type = if(c.kind = 'reply', 'c', 'p')
     AND if(p.event_type = 'c', p.comment_id, p.post_id)
       = if(c.kind = 'reply', c.reply_to_comment_id, c.post_id)
    WHERE {condition}
    QUALIFY row_number()
        OVER (PARTITION BY c.delivery_id ORDER BY p.arrival_ts, p.delivery_id) = 1)"""


FEED_ACTIVITY = f"{DELIVERIES},\n{ACTIVITY}"
FEED_INTERACTIONS = f"{FEED_ACTIVITY},\n{answers()}"

INTERACTION_COUNTS = """ties AS (
    SELECT person_id, other_id, count(*) AS interactions
    FROM (SELECT actor_id AS person_id, owner_id AS other_id FROM answers
          UNION ALL SELECT owner_id, actor_id FROM answers)
    WHERE person_id <> other_id GROUP BY ALL)"""

PROFILES = """places AS (
    SELECT person_id, place_id FROM person_places
    QUALIFY line_id = max(line_id) OVER (PARTITION BY person_id)),
studies AS (
    SELECT person_id, org_id FROM person_studies
    QUALIFY line_id = max(line_id) OVER (PARTITION BY person_id)),
tag_lists AS (
    SELECT person_id, list_sort(list(DISTINCT tag_id)) AS tags FROM interests GROUP BY ALL),
friend_lists AS (
    SELECT person_id, list_sort(list(DISTINCT friend_id)) AS friends FROM knows GROUP BY ALL),
profiles AS (
    SELECT person_id, is_target, place_id, org_id,
           coalesce(tags, []) AS tags, coalesce(friends, []) AS friends
    FROM (SELECT DISTINCT * FROM persons)
    FULL JOIN places USING (person_id) FULL JOIN studies USING (person_id)
    FULL JOIN tag_lists USING (person_id) FULL JOIN friend_lists USING (person_id))"""
