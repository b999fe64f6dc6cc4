"""DuckDB reference queries for the jobs in :mod:`threadmill.plans.interactions`."""

from threadmill.plans.cleaning_sql import CLEANED_EXPORT, RAW_EXPORT, LIKES_WITH_POST_TS
from threadmill.plans.shared_sql import (
    ACTIVITY,
    FEED_ACTIVITY,
    FEED_INTERACTIONS,
    KIND_COUNTS,
    PROFILES,
    INTERACTION_COUNTS,
    window_end_sql,
    build_query,
)

EVENT_EDGES = build_query(
    FEED_ACTIVITY,
    """SELECT delivery_id, event_type AS kind, if(event_type = 'c', comment_id, NULL) AS event_id,
              if(activity.kind = 'reply', 'c', 'p') AS parent_kind,
              if(activity.kind = 'reply', reply_to_comment_id, post_id) AS parent_id,
              person_id, event_ts
       FROM activity
       UNION ALL
       SELECT delivery_id, 'p', post_id, NULL, NULL, person_id, event_ts
       FROM deliveries WHERE event_type = 'p'""",
)

PARENT_INTERACTIONS = build_query(
    FEED_INTERACTIONS,
    "SELECT delivery_id, kind, owner_id, actor_id, event_ts FROM answers",
)

PAIR_INTERACTION_COUNTS = build_query(
    FEED_INTERACTIONS,
    """SELECT person_id, other_id, count(*) FILTER (sends) AS sent,
              count(*) FILTER (NOT sends) AS received, count(*) AS interactions,
              min(event_ts) AS first_ts, max(event_ts) AS last_ts
       FROM (SELECT actor_id AS person_id, owner_id AS other_id, true AS sends, event_ts
             FROM answers
             UNION ALL SELECT owner_id, actor_id, false, event_ts FROM answers)
       GROUP BY 1, 2""",
)

ONLINE_PEOPLE_COUNTS = build_query(
    FEED_INTERACTIONS,
    f"""SELECT window_end, count(*) AS interactions,
               len(list_distinct(list(actor_id) || list(owner_id))) AS online_people,
               online_people - count(DISTINCT actor_id) AS passive_people,
               count(DISTINCT list_sort([actor_id, owner_id]))
                   FILTER (actor_id <> owner_id) AS pairs
        FROM (SELECT DISTINCT {window_end_sql("event_ts", 60)} AS window_end FROM answers)
        JOIN answers ON event_ts >= window_end - INTERVAL 4 HOUR AND event_ts < window_end
        GROUP BY 1""",
)

STRONGEST_TIES = build_query(
    FEED_INTERACTIONS,
    INTERACTION_COUNTS,
    """SELECT person_id,
              row_number()
                  OVER (PARTITION BY person_id ORDER BY interactions DESC, other_id) AS rank,
              other_id, interactions,
              EXISTS (FROM knows k WHERE k.person_id = t.person_id AND friend_id = other_id)
                  AS is_friend
       FROM ties t QUALIFY rank <= 5""",
)

AUTHOR_ENGAGEMENT = build_query(
    FEED_INTERACTIONS,
    """dated AS (
        SELECT *, event_ts::DATE AS event_date,
               min(event_ts::DATE) OVER (PARTITION BY owner_id, actor_id) AS first_date
        FROM answers WHERE owner_id <> actor_id)""",
    f"""days AS (
        SELECT owner_id AS author_id, event_date, {KIND_COUNTS}, count(DISTINCT actor_id) AS people,
               count(DISTINCT actor_id) FILTER (event_date = first_date) AS new_people
        FROM dated GROUP BY 1, 2)""",
    """SELECT *, sum(new_people) OVER (PARTITION BY author_id ORDER BY event_date)::BIGINT
                     AS audience
       FROM days""",
)

TAG_ENGAGEMENT = build_query(
    RAW_EXPORT,
    LIKES_WITH_POST_TS,
    """tagged AS (
        SELECT DISTINCT post_id, digits::BIGINT AS tag_id
        FROM (SELECT post_id, unnest(regexp_extract_all(tags, '[0-9]+')) AS digits FROM raw_posts)
        WHERE length(digits) <= 18)""",
    """SELECT t.tag_id, count(DISTINCT t.post_id) AS post_count, count(l.person_id) AS like_count,
              count(DISTINCT l.person_id) AS likers, count(i.person_id) AS interested_likes
       FROM tagged t
       LEFT JOIN timed_likes l ON l.post_id = t.post_id AND created_ts > post_ts
       LEFT JOIN (SELECT DISTINCT * FROM interests) i
              ON i.person_id = l.person_id AND i.tag_id = t.tag_id
       GROUP BY 1""",
)

FORUM_PLACE_ENGAGEMENT = build_query(
    CLEANED_EXPORT,
    ACTIVITY,
    f"""SELECT CASE grouping(forum_id, place_id) WHEN 0 THEN 'place' WHEN 1 THEN 'forum'
                    ELSE 'all' END AS grain,
               forum_id, place_id, count(DISTINCT post_id) AS post_count, {KIND_COUNTS},
               count(DISTINCT person_id) AS unique_users
        FROM (SELECT DISTINCT post_id, forum_id, place_id FROM raw_posts)
        LEFT JOIN activity USING (post_id)
        GROUP BY ROLLUP (forum_id, place_id)""",
)

INTERACTION_AFFINITY = build_query(
    FEED_INTERACTIONS,
    PROFILES,
    """SELECT (a.place_id = o.place_id) IS TRUE AS same_location,
              (a.org_id = o.org_id) IS TRUE AS same_org,
              list_has_any(a.tags, o.tags) IS TRUE AS shares_tag,
              list_contains(a.friends, owner_id) IS TRUE AS is_friend,
              count(DISTINCT (actor_id, owner_id)) AS pairs, count(*) AS interactions
       FROM answers
       LEFT JOIN profiles a ON a.person_id = actor_id LEFT JOIN profiles o ON o.person_id = owner_id
       WHERE actor_id <> owner_id GROUP BY 1, 2, 3, 4""",
)
