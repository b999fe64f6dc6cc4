"""DuckDB reference queries for the jobs in :mod:`threadmill.plans.graph`."""

from threadmill.plans.shared_sql import (
    FEED_INTERACTIONS,
    INTERACTION_COUNTS,
    build_query,
)


def _steps(initial_sql: str, step_sql: str, iterations: int) -> str:
    """Build CTEs ``step_0`` to ``step_<iterations>``; ``{last}`` in ``step_sql`` is the prior CTE."""
    bodies = [
        initial_sql,
        *(step_sql.format(last=f"step_{i}") for i in range(iterations)),
    ]
    return ",\n".join(
        f"step_{n} AS MATERIALIZED ({body})" for n, body in enumerate(bodies)
    )


MUTUAL_INTERACTION_GROUPS = build_query(
    FEED_INTERACTIONS,
    """links AS (
        SELECT actor_id AS person_id, owner_id AS other_id FROM answers WHERE actor_id <> owner_id
        INTERSECT SELECT owner_id, actor_id FROM answers)""",
    """reached AS (
        SELECT person_id, person_id AS seed FROM links GROUP BY 1 HAVING min(other_id) > person_id
        UNION
        SELECT other_id, seed FROM reached JOIN links USING (person_id) WHERE other_id > seed)""",
    """SELECT person_id, min(seed) AS group_id, count(*) OVER (PARTITION BY min(seed)) AS group_size
       FROM reached GROUP BY 1""",
)

INFLUENCE_RANK = build_query(
    FEED_INTERACTIONS,
    """links AS MATERIALIZED (
        SELECT actor_id, owner_id, count(*) / sum(count(*)) OVER (PARTITION BY actor_id) AS share
        FROM answers WHERE actor_id <> owner_id GROUP BY 1, 2)""",
    """people AS MATERIALIZED (
        SELECT *, count(*) OVER () AS n
        FROM (SELECT actor_id AS person_id FROM links UNION SELECT owner_id FROM links))""",
    _steps(
        "SELECT person_id, 1 / n AS influence FROM people",
        """SELECT person_id, 0.15 / n + 0.85 * (coalesce(received, 0) + (
                      SELECT coalesce(sum(influence), 0) FROM {last} silent
                      WHERE silent.person_id NOT IN (SELECT actor_id FROM links)) / n) AS influence
           FROM people LEFT JOIN (
               SELECT owner_id, sum(influence * share) AS received
               FROM {last} JOIN links ON actor_id = person_id GROUP BY 1
           ) ON owner_id = person_id""",
        20,
    ),
    "SELECT * FROM step_20",
)

INTERACTION_COMMUNITIES = build_query(
    FEED_INTERACTIONS,
    INTERACTION_COUNTS,
    _steps(
        "SELECT DISTINCT person_id, person_id AS community_id FROM ties",
        """SELECT t.person_id, community_id FROM ties t JOIN {last} l ON l.person_id = t.other_id
           GROUP BY 1, 2
           QUALIFY row_number()
               OVER (PARTITION BY t.person_id ORDER BY sum(interactions) DESC, community_id) = 1""",
        10,
    ),
    "SELECT *, count(*) OVER (PARTITION BY community_id) AS community_size FROM step_10",
)

RANDOM_WALK_RECOMMENDATIONS = build_query(
    FEED_INTERACTIONS,
    INTERACTION_COUNTS,
    """moves AS MATERIALIZED (
        SELECT person_id AS node, other_id,
               interactions / sum(interactions) OVER (PARTITION BY person_id) AS share
        FROM ties)""",
    _steps(
        """SELECT DISTINCT person_id, person_id AS node, 1::DOUBLE AS closeness
           FROM persons WHERE is_target""",
        """SELECT person_id, node, sum(closeness) AS closeness
           FROM (SELECT person_id, node, 0.15 * closeness AS closeness FROM step_0
                 UNION ALL
                 SELECT person_id, other_id, 0.85 * closeness * share
                 FROM {last} JOIN moves USING (node))
           GROUP BY 1, 2""",
        10,
    ),
    """SELECT person_id,
              row_number()
                  OVER (PARTITION BY person_id ORDER BY round(closeness, 9) DESC, node) AS rank,
              node AS candidate_id, closeness
       FROM step_10 s
       WHERE closeness > 0 AND node IN (SELECT person_id FROM persons WHERE NOT is_target)
         AND NOT EXISTS (FROM knows k WHERE k.person_id = s.person_id AND friend_id = node)
       QUALIFY rank <= 5""",
)

FRIEND_DISTANCES = build_query(
    """paths(person_id, other_id, hops, via_id) USING KEY (person_id, other_id) AS (
        SELECT DISTINCT person_id, friend_id, 1::BIGINT, friend_id FROM knows
        WHERE person_id <> friend_id
          AND person_id IN (SELECT person_id FROM persons WHERE is_target)
        UNION ALL
        SELECT p.person_id, k.friend_id, min(p.hops) + 1, min(p.via_id)
        FROM paths p JOIN knows k ON k.person_id = p.other_id AND k.friend_id <> p.person_id
        ANTI JOIN recurring.paths seen
            ON seen.person_id = p.person_id AND seen.other_id = k.friend_id
        GROUP BY 1, 2)""",
    "SELECT * FROM paths",
)
