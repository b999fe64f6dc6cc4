"""DuckDB reference queries for the jobs in :mod:`threadmill.plans.ingest`."""

from threadmill.plans.shared_sql import (
    DELIVERIES,
    FEED_INTERACTIONS,
    build_query,
    to_utc,
)

_ID_CHECK = "regexp_full_match({0}, '[0-9]{{1,18}}')"
_TIMESTAMP_CHECK = r"""regexp_full_match({0},
        '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,9}})?Z')
    AND try_cast(left({0}, 19) AS TIMESTAMP) IS NOT NULL"""
# Maps each field type to its SQL templates: (validation predicate, parsing expression).
_FIELD_TYPES = {
    "id": (_ID_CHECK, "try_cast({0} AS BIGINT)"),
    "id?": (f"({{0}} = '' OR {_ID_CHECK})", "try_cast({0} AS BIGINT)"),
    "parent": (f"({{0}} = '-1' OR {_ID_CHECK})", "try_cast({0} AS BIGINT)"),
    "time": (_TIMESTAMP_CHECK, "try_cast(left(rtrim({0}, 'Z'), 23) AS TIMESTAMP)"),
    "text": ("true", "nullif({0}, '')"),
}


def valid_lines_cte(folder: str, width: str, **fields: tuple[str | int, str]) -> str:
    """Build the ``<folder>_lines`` CTE. Each field is (header name or 1-based position, type)."""
    predicates, select_exprs = [width], []
    for name, (source, field_type) in fields.items():
        if isinstance(source, str):
            predicates.append(f"list_contains(header, '{source}')")
            source = f"list_position(header, '{source}')"
        predicate, value_expr = (
            template.format(f"cells[{source}]") for template in _FIELD_TYPES[field_type]
        )
        predicates.append(predicate)
        select_exprs.append(f"{value_expr} AS {name}")
    table = "roster_lines" if folder in ("persons", "targets") else "file_lines"
    return f"""{folder}_lines AS (
    SELECT file_name, line_id, {", ".join(select_exprs)}
    FROM (SELECT file_name, line_id, string_split(line_text, '|') AS cells,
                 string_split(first_value(line_text) OVER file, '|') AS header
          FROM {table} WHERE folder = '{folder}'
          WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
          QUALIFY row_number() OVER file > 1)
    WHERE {" AND ".join(predicates)})"""


_MATCHES_HEADER_WIDTH = "len(cells) = len(header)"
_AUTHORSHIP_FIELDS = {
    "person_id": ("personId", "id"),
    "created_ts": ("creationDate", "time"),
    "location_ip": ("locationIP", "text"),
    "body_text": ("content", "text"),
}
POST_EXPORT_LINES = valid_lines_cte(
    "post_export",
    _MATCHES_HEADER_WIDTH,
    post_id=("id", "id"),
    **_AUTHORSHIP_FIELDS,
    tags=("tags", "text"),
    forum_id=("forumId", "id?"),
    place_id=("placeId", "id?"),
)
COMMENT_EXPORT_LINES = valid_lines_cte(
    "comment_export",
    _MATCHES_HEADER_WIDTH,
    comment_id=("id", "id"),
    **_AUTHORSHIP_FIELDS,
    reply_to_post_id=("reply_to_postId", "id?"),
    reply_to_comment_id=("reply_to_commentId", "id?"),
    place_id=("placeId", "id?"),
)
LIKE_EXPORT_LINES = valid_lines_cte(
    "like_export",
    "len(cells) = 3",
    person_id=(1, "id"),
    post_id=(2, "id?"),
    created_ts=(3, "time"),
)
BLACKLIST_LINES = valid_lines_cte(
    "blacklist", _MATCHES_HEADER_WIDTH, comment_id=("comment_id", "id")
)

_EVENT_TIME_FIELDS = {"event_ts": (3, "time"), "written": (3, "text")}
_LOAD_FILE_LINES = ",\n".join(
    [
        valid_lines_cte(
            "post_load",
            "true",
            post_id=(1, "id"),
            person_id=(2, "id"),
            **_EVENT_TIME_FIELDS,
        ),
        valid_lines_cte(
            "like_load",
            "true",
            person_id=(1, "id"),
            post_id=(2, "id"),
            **_EVENT_TIME_FIELDS,
        ),
        valid_lines_cte(
            "comment_load",
            "true",
            comment_id=(1, "id"),
            person_id=(2, "id"),
            **_EVENT_TIME_FIELDS,
            post_id=(4, "id"),
            parent=(5, "parent"),
        ),
        """loaded AS (
        SELECT 'p' AS event_type, 'postStream' AS topic, * FROM post_load_lines UNION ALL BY NAME
        SELECT 'l' AS event_type, 'likeStream' AS topic, * FROM like_load_lines UNION ALL BY NAME
        SELECT 'c' AS event_type, 'commentStream' AS topic, * FROM comment_load_lines)""",
    ]
)


def _extract_json_integer(name: str) -> str:
    last_position = f"len(names) + 1 - list_position(list_reverse(names), '{name}')"
    return f"try_cast(regexp_extract(members[{last_position}]::VARCHAR, '^-?[0-9]+$') AS BIGINT)"


DECODED_MESSAGES = f"""objects AS (
    SELECT *, json_keys(body) AS names, json_extract(body, '$.*') AS members
    FROM (SELECT *, if(json_valid(payload), payload, NULL) AS body FROM topic_messages)),
message_fields AS (
    SELECT message_id, {to_utc("arrival_ts")} AS arrival_ts,
           CASE topic WHEN 'postStream' THEN 'p' WHEN 'commentStream' THEN 'c'
                      WHEN 'likeStream' THEN 'l' END AS event_type,
           {_extract_json_integer("personId")} AS person_id, {_extract_json_integer("postId")} AS post_id,
           {_extract_json_integer("timestamp")} AS millis, {_extract_json_integer("commentId")} AS own,
           {_extract_json_integer("replyToCommentId")} AS parent
    FROM objects),
decoded AS (
    SELECT message_id, event_type, person_id, post_id,
           if(event_type = 'c', own, NULL) AS comment_id,
           if(event_type = 'c', nullif(parent, -1), NULL) AS reply_to_comment_id,
           epoch_ms(millis) AS event_ts, arrival_ts
    FROM message_fields
    WHERE person_id IS NOT NULL AND post_id IS NOT NULL AND millis BETWEEN 0 AND 9999999999999
      AND (event_type IN ('p', 'l') OR event_type = 'c' AND own IS NOT NULL AND parent IS NOT NULL)
)"""

_SELECT_DATA_COLUMNS = "SELECT * EXCLUDE (file_name, line_id)"
SCAN_POST_EXPORT = build_query(
    POST_EXPORT_LINES, f"{_SELECT_DATA_COLUMNS} FROM post_export_lines"
)
SCAN_COMMENT_EXPORT = build_query(
    COMMENT_EXPORT_LINES, f"{_SELECT_DATA_COLUMNS} FROM comment_export_lines"
)
SCAN_LIKE_EXPORT = build_query(
    LIKE_EXPORT_LINES,
    f"{_SELECT_DATA_COLUMNS}, epoch_ms(created_ts) AS created_ms FROM like_export_lines",
)
SCAN_BLACKLIST_FILES = build_query(
    BLACKLIST_LINES,
    "SELECT comment_id, count(*) AS times_listed FROM blacklist_lines GROUP BY ALL",
)

CLEANED_FILES = f"""{_LOAD_FILE_LINES},
deliveries AS (
    SELECT event_type, person_id, post_id, comment_id, nullif(parent, -1) AS reply_to_comment_id,
           event_ts
    FROM loaded)"""
SCAN_CLEANED_FILES = build_query(CLEANED_FILES, "SELECT * FROM deliveries")

PUBLISH_EVENTS = build_query(
    _LOAD_FILE_LINES,
    """SELECT topic, concat(
           '{"creationDate":"', written, '","timestamp":', epoch_ms(event_ts),
           ',"personId":', person_id, ',"eventType":"', event_type, '","postId":', post_id,
           ',"commentId":' || comment_id || ',"replyToCommentId":' || parent, '}') AS payload
       FROM loaded""",
)

TOPIC_HEALTH = build_query(
    DECODED_MESSAGES,
    f"""delays AS (
        SELECT topic, date_trunc('hour', {to_utc("m.arrival_ts")}) AS window_start,
               epoch_us(m.arrival_ts) // 1000 - epoch_ms(event_ts) AS delay
        FROM topic_messages m LEFT JOIN decoded USING (message_id))""",
    """SELECT topic, window_start, count(*) AS messages, count(*) - count(delay) AS rejected,
              count(*) FILTER (delay > 60000) AS delayed, max(delay) AS max_delay_ms
       FROM delays GROUP BY 1, 2""",
)

MERGE_MESSAGES_INTO_FEED = build_query(
    DELIVERIES,
    DECODED_MESSAGES,
    """SELECT event_type, person_id, post_id, comment_id, reply_to_comment_id, event_ts,
              min(arrival_ts) AS first_arrival_ts, count(*) AS deliveries
       FROM (SELECT * FROM deliveries UNION ALL BY NAME SELECT * FROM decoded) GROUP BY ALL""",
)

FEED_INTEGRITY_AUDIT = build_query(
    FEED_INTERACTIONS,
    """SELECT d.event_ts::DATE AS event_date, event_type, count(*) AS deliveries,
              count(*) - count(DISTINCT (person_id, post_id, comment_id, reply_to_comment_id,
                                         d.event_ts)) AS repeats,
              count(*) FILTER (event_type <> 'p' AND owner_id IS NULL) AS no_parent,
              count(*) FILTER (d.event_ts <= parent_ts) AS not_later,
              count(*) FILTER (post_id <> parent_post_id) AS wrong_root
       FROM deliveries d LEFT JOIN answers USING (delivery_id)
       WHERE event_type IN ('p', 'c', 'l') GROUP BY 1, 2""",
)
