"""What the jobs in :mod:`threadmill.plans.recommendations` return, as DuckDB SQL.

These statements score every pair by brute force, which is what makes them a test of the shortlists.
"""

from threadmill.functions.scoring import Weights
from threadmill.plans.cleaning_sql import CLEANED_EXPORT
from threadmill.plans.ingest_sql import CLEANED_FILES, valid_lines_cte
from threadmill.plans.profiles_sql import SCAN_PROFILE_FILES
from threadmill.plans.shared_sql import (
    ACTIVITY,
    FEED_INTERACTIONS,
    PROFILES,
    window_end_sql,
    build_query,
)

TARGET_PAIRS = "p.is_target AND NOT c.is_target"
ALL_PAIRS = (
    "p.is_target IS NOT NULL AND c.is_target IS NOT NULL AND p.person_id <> c.person_id"
)


def _pair_features_sql(condition: str) -> str:
    return f"""{PROFILES},
pairs AS (
    SELECT p.person_id, c.person_id AS candidate_id,
           ((p.place_id = c.place_id) IS TRUE)::BIGINT AS same_location,
           ((p.org_id = c.org_id) IS TRUE)::BIGINT AS same_org,
           len(list_intersect(p.tags, c.tags)) AS common_tags,
           list_contains(p.friends, c.person_id) AS is_friend
    FROM profiles p JOIN profiles c ON {condition})"""


def scores(
    source: str = "answers",
    pairs: str = TARGET_PAIRS,
    only_newest: bool = False,
    weights: Weights = Weights(30, 30, 20, 10, 20, -10000),
    hours: int = 4,
) -> str:
    """The subquery ``scores``: every pair in every hour that holds an interaction of ``source``."""
    window_end = (
        f"{'max' if only_newest else 'DISTINCT'}({window_end_sql('event_ts', 60)})"
    )
    return f"""{_pair_features_sql(pairs)},
windows AS (SELECT {window_end} AS window_end FROM {source}),
recent AS (
    SELECT window_end, person_id, candidate_id, count(*) AS met
    FROM (SELECT actor_id AS person_id, owner_id AS candidate_id, event_ts FROM {source}
          UNION ALL SELECT owner_id, actor_id, event_ts FROM {source})
    JOIN windows ON event_ts >= window_end - INTERVAL {hours} HOUR AND event_ts < window_end
    GROUP BY ALL),
scores AS (
    SELECT window_end, person_id, candidate_id,
           if(is_online, {weights.online}, 0)::BIGINT AS online_points,
           coalesce(met, 0) AS interactions, same_location, same_org, common_tags,
           if(is_friend, {weights.friend}, 0)::BIGINT AS friend_penalty,
           online_points + {weights.interaction} * interactions
           + {weights.same_location} * same_location + {weights.same_org} * same_org
           + {weights.common_tag} * common_tags + friend_penalty AS score
    FROM (SELECT * FROM pairs JOIN windows ON window_end IS NOT NULL)
    LEFT JOIN recent USING (window_end, person_id, candidate_id)
    LEFT JOIN (SELECT DISTINCT window_end, candidate_id, true AS is_online FROM recent)
        USING (window_end, candidate_id))"""


def best(eligible: str = "true", k: int = 5) -> str:
    """The subquery ``best``: the first ``k`` eligible rows of ``scores`` per hour and person."""
    return f"""best AS (
    SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end, person_id,
           row_number() OVER (PARTITION BY window_end, person_id
                              ORDER BY score DESC, candidate_id) AS rank,
           * EXCLUDE (window_end, person_id)
    FROM scores WHERE {eligible} QUALIFY rank <= {k})"""


REPORT_TEXTS = r"""
    SELECT window_end,
           concat(E'\nWindowStart: ', strftime(window_start, '%Y-%m-%dT%H:%M:%SZ'),
                  ' WindowEnd: ', strftime(window_end, '%Y-%m-%dT%H:%M:%SZ'), E'\n',
                  string_agg(format('{} <---> {} ( {} , {} , {} , {} , {} , {} | Total: {} ) ',
                                    person_id, candidate_id, online_points, interactions,
                                    same_location, same_org, common_tags, friend_penalty, score)
                             || if(is_last, E'\n\n', E'\n'), '' ORDER BY person_id, rank)) AS report
    FROM (SELECT *, rank = max(rank) OVER (PARTITION BY window_end, person_id) AS is_last FROM best)
    GROUP BY window_start, window_end"""

WHO_TO_FOLLOW = build_query(FEED_INTERACTIONS, scores(), best(), "SELECT * FROM best")

_CLEANED_ANSWERS = f"""{ACTIVITY},
answers AS (
    SELECT owner_id, c.person_id AS actor_id, c.event_ts
    FROM activity c
    JOIN (SELECT event_type, coalesce(comment_id, post_id) AS id,
                 first(person_id ORDER BY event_ts, person_id) AS owner_id
          FROM deliveries GROUP BY ALL) p
      ON p.event_type = if(kind = 'reply', 'c', 'p')
     AND p.id = coalesce(c.reply_to_comment_id, c.post_id))"""

EXPORT_TO_WHO_TO_FOLLOW = build_query(
    CLEANED_EXPORT, _CLEANED_ANSWERS, scores(), best(), "SELECT * FROM best"
)

# Here the text files stand in for the tables of the same names.
ROSTER = f"""{valid_lines_cte("persons", "true", person_id=(1, "id"))},
{valid_lines_cte("targets", "true", person_id=(1, "id"))},
chosen AS (SELECT person_id FROM targets_lines),
persons AS (
    SELECT person_id, person_id IN (FROM chosen) AS is_target
    FROM (SELECT person_id FROM persons_lines UNION FROM chosen))"""
FILES_TO_WHO_TO_FOLLOW = f"""WITH facts AS ({SCAN_PROFILE_FILES}), {ROSTER},
knows AS (SELECT *, value_id AS friend_id FROM facts WHERE relation = 'knows'),
interests AS (SELECT *, value_id AS tag_id FROM facts WHERE relation = 'interests'),
person_places AS (
    SELECT *, 0 AS line_id, value_id AS place_id FROM facts WHERE relation = 'places'),
person_studies AS (
    SELECT *, 0 AS line_id, value_id AS org_id FROM facts WHERE relation = 'studies')
FROM ({build_query(CLEANED_FILES, _CLEANED_ANSWERS, scores(), best(), "SELECT * FROM best")})"""

WHO_TO_FOLLOW_ONLINE = build_query(
    FEED_INTERACTIONS,
    scores(),
    best("online_points > 0 AND friend_penalty = 0"),
    "SELECT * EXCLUDE (online_points, friend_penalty) FROM best",
)

WHO_TO_FOLLOW_EVERYONE = build_query(
    FEED_INTERACTIONS,
    scores(pairs=ALL_PAIRS, only_newest=True),
    best(),
    "SELECT * EXCLUDE (window_start) FROM best",
)

TARGET_CANDIDATE_SCORES = build_query(
    FEED_INTERACTIONS, scores(only_newest=True), "SELECT * FROM scores"
)

COLD_START_RECOMMENDATIONS = build_query(
    _pair_features_sql(
        f"{ALL_PAIRS} AND p.person_id NOT IN (SELECT person_id FROM feed)"
    ),
    """SELECT person_id,
              row_number() OVER (PARTITION BY person_id ORDER BY score DESC, candidate_id) AS rank,
              candidate_id, same_location, same_org, common_tags, score
       FROM (SELECT *, 20 * same_location + 10 * same_org + 20 * common_tags AS score FROM pairs)
       WHERE score > 0 AND NOT is_friend QUALIFY rank <= 5""",
)

FRIENDS_OF_FRIENDS = build_query(
    "links AS (SELECT DISTINCT * FROM knows WHERE person_id <> friend_id)",
    """paths AS (
        SELECT a.person_id, b.friend_id, count(*) AS mutual_friends
        FROM links a JOIN links b ON b.person_id = a.friend_id AND b.friend_id <> a.person_id
        GROUP BY ALL)""",
    """SELECT person_id,
              row_number()
                  OVER (PARTITION BY person_id ORDER BY mutual_friends DESC, friend_id) AS rank,
              friend_id AS candidate_id, mutual_friends
       FROM paths ANTI JOIN links USING (person_id, friend_id) QUALIFY rank <= 5""",
)

CLOSEST_INTERESTS = build_query(
    "tags AS (SELECT DISTINCT person_id, tag_id FROM interests)",
    """matches AS (
        SELECT a.person_id, b.person_id AS candidate_id, count(*) AS common_tags,
               string_agg(a.tag_id, ',' ORDER BY a.tag_id) AS tag_ids
        FROM tags a JOIN tags b ON a.tag_id = b.tag_id AND a.person_id <> b.person_id
        GROUP BY ALL)""",
    """SELECT person_id,
              row_number()
                  OVER (PARTITION BY person_id ORDER BY common_tags DESC, candidate_id) AS rank,
              candidate_id, common_tags, tag_ids
       FROM matches QUALIFY rank <= 5""",
)

RECOMMENDATION_REPORT = build_query(FEED_INTERACTIONS, scores(), best(), REPORT_TEXTS)

RECOMMENDATION_CHANGES = build_query(
    FEED_INTERACTIONS,
    scores(),
    best(),
    """earlier AS (
        SELECT next_end AS window_end, person_id, candidate_id, rank AS old_rank FROM best
        JOIN (SELECT *, lead(window_end) OVER (ORDER BY window_end) AS next_end FROM windows)
            USING (window_end)
        WHERE next_end IS NOT NULL)""",
    """SELECT window_end, person_id, candidate_id,
              CASE WHEN old_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
                   ELSE 'moved' END AS movement,
              old_rank, rank AS new_rank
       FROM best FULL JOIN earlier USING (window_end, person_id, candidate_id)
       WHERE old_rank IS DISTINCT FROM rank""",
)

_BACKTEST_HITS = """judged AS (
    SELECT *, EXISTS (
        FROM answers
        WHERE least(actor_id, owner_id) = least(person_id, candidate_id)
          AND greatest(actor_id, owner_id) = greatest(person_id, candidate_id)
          AND event_ts >= window_end AND event_ts < window_end + INTERVAL 4 HOUR) AS hit
    FROM best)"""

RECOMMENDATION_BACKTEST = build_query(
    FEED_INTERACTIONS,
    scores(),
    best(),
    _BACKTEST_HITS,
    """SELECT person_id, rank, count(*) AS shown, count(DISTINCT candidate_id) AS candidates,
              count(*) FILTER (hit) AS hits,
              count(*) FILTER (hit AND interactions = 0) AS fresh_hits, hits / shown AS hit_rate
       FROM judged GROUP BY 1, 2""",
)


def _list_hits_sql(weights: Weights) -> str:
    return build_query(
        FEED_INTERACTIONS,
        scores(weights=weights),
        best(),
        _BACKTEST_HITS,
        """SELECT window_end, person_id, list(candidate_id) AS listed, count(*) FILTER (hit) AS hits
           FROM judged GROUP BY ALL""",
    )


FOLLOW_WEIGHTS_TRIAL = f"""
    SELECT date_trunc('day', window_end)::TIMESTAMP AS day_start, count(*) AS lists,
           sum(len(a.listed))::BIGINT AS shown,
           sum(len(a.listed) - len(list_intersect(a.listed, b.listed)))::BIGINT AS replaced,
           sum(a.hits)::BIGINT AS current_hits, sum(b.hits)::BIGINT AS proposed_hits,
           count(*) FILTER (b.hits > a.hits) AS wins, count(*) FILTER (b.hits < a.hits) AS losses,
           current_hits / shown AS current_hit_rate, proposed_hits / shown AS proposed_hit_rate
    FROM ({_list_hits_sql(Weights(30, 30, 20, 10, 20, -10000))}) a
    JOIN ({_list_hits_sql(Weights(30, 60, 20, 10, 20, -10000))}) b USING (window_end, person_id)
    GROUP BY 1"""
