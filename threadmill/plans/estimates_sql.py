"""Exact DuckDB reference queries for the jobs in :mod:`threadmill.plans.estimates`."""

from threadmill.plans.shared_sql import FEED_ACTIVITY, build_query

APPROX_SIMILAR_INTERESTS = build_query(
    """tags AS (
        SELECT *, count(*) OVER (PARTITION BY person_id) AS held
        FROM (SELECT DISTINCT * FROM interests))""",
    """SELECT a.person_id, b.person_id AS other_id, count(*) AS common_tags,
              count(*) / (a.held + b.held - count(*)) AS similarity
       FROM tags a JOIN tags b ON a.tag_id = b.tag_id AND a.person_id < b.person_id
       GROUP BY a.person_id, b.person_id, a.held, b.held
       HAVING common_tags >= 2 AND similarity >= 0.5""",
)

EXACT_POST_AUDIENCE = build_query(
    FEED_ACTIVITY,
    """SELECT DISTINCT post_id, event_ts::DATE AS event_date, count(*) OVER so_far AS events,
              count(DISTINCT person_id) OVER so_far AS people
       FROM activity WINDOW so_far AS (PARTITION BY post_id ORDER BY event_ts::DATE)""",
)

EXACT_ARRIVAL_DELAYS = build_query(
    FEED_ACTIVITY,
    """SELECT event_ts::DATE AS event_date, event_type,
              list_sort(list(floor((epoch_us(arrival_ts) - epoch_us(event_ts)) / 1000)::BIGINT))
                  AS delays
       FROM deliveries GROUP BY 1, 2""",
)

EXACT_DAILY_POST_EVENTS = build_query(
    FEED_ACTIVITY,
    """SELECT event_ts::DATE AS event_date, post_id, count(*) AS events,
              sum(count(*)) OVER (PARTITION BY event_date)::BIGINT AS total
       FROM activity GROUP BY 1, 2""",
)
