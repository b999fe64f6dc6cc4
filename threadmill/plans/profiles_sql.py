"""DuckDB SQL reference queries for the jobs in :mod:`threadmill.plans.profiles`."""

from threadmill.plans.ingest_sql import valid_lines_cte
from threadmill.plans.shared_sql import PROFILES, build_query

_PROFILE_LINES = [
    valid_lines_cte(folder, "true", person_id=(1, "id"), value_id=(2, "id"))
    for folder in ("knows", "interests", "places", "studies")
]
_IS_LATEST_ROW = "row_number() OVER (PARTITION BY person_id ORDER BY file_name DESC, line_id DESC) = 1"
_DELIVERED_FACTS = f"""delivered AS (
    SELECT DISTINCT 'knows' AS relation, person_id, value_id FROM knows_lines
    UNION ALL SELECT DISTINCT 'interests', person_id, value_id FROM interests_lines
    UNION ALL (SELECT 'places', person_id, value_id FROM places_lines QUALIFY {_IS_LATEST_ROW})
    UNION ALL (SELECT 'studies', person_id, value_id FROM studies_lines QUALIFY {_IS_LATEST_ROW}))"""

SCAN_PROFILE_FILES = build_query(
    *_PROFILE_LINES, _DELIVERED_FACTS, "SELECT * FROM delivered"
)

PERSON_PROFILES = build_query(
    PROFILES,
    """SELECT person_id, is_target, place_id, org_id,
              coalesce(array_to_string(tags, ','), '') AS tag_ids,
              coalesce(array_to_string(friends, ','), '') AS friend_ids,
              len(tags) AS tag_count, len(friends) AS friend_count
       FROM profiles WHERE is_target IS NOT NULL""",
)

UPSERT_PERSON_PROFILES = build_query(
    *_PROFILE_LINES,
    _DELIVERED_FACTS,
    PROFILES,
    """held AS (
        SELECT DISTINCT 'knows' AS relation, person_id, friend_id AS value_id FROM knows
        UNION ALL SELECT DISTINCT 'interests', person_id, tag_id FROM interests
        UNION ALL SELECT 'places', person_id, place_id FROM places WHERE place_id IS NOT NULL
        UNION ALL SELECT 'studies', person_id, org_id FROM studies WHERE org_id IS NOT NULL)""",
    """SELECT coalesce(d.relation, h.relation) AS relation,
              coalesce(d.person_id, h.person_id) AS person_id,
              coalesce(d.value_id, h.value_id) AS value_id,
              CASE WHEN h.value_id IS NULL THEN 'added'
                   WHEN d.value_id <> h.value_id THEN 'replaced' ELSE 'kept' END AS status,
              if(d.value_id <> h.value_id, h.value_id, NULL) AS old_value_id
       FROM held h FULL JOIN delivered d
         ON d.relation = h.relation AND d.person_id = h.person_id
        AND if(d.relation IN ('places', 'studies'), 0, d.value_id)
          = if(h.relation IN ('places', 'studies'), 0, h.value_id)""",
)
