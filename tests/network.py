"""Test data generators for a small social network with many edge cases.

All people, texts, addresses and malformed lines and messages are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at
from threadmill.sources.messages import EVENT_TOPICS
from threadmill.sources.tables import SCHEMAS

ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
PERSON_IDS = range(160)
VIRAL_POST_ID = 5_000_000_007
POST_IDS = [*range(30), VIRAL_POST_ID]
TEXTS = [
    None,
    "",
    " padded ",
    'a|b "c" \\',
    "two\nlines\r\n",
    "#hash",
    "null",
    "żółć 😀",
    '""',
]
TAG_TEXTS = [None, "", "[]", "[1, 2]", "[2,2 ,007]", "[0, 1234567890123456789]", "3;x4"]
DELAY_SECONDS = [
    0,
    1,
    30,
    59.999999,
    60,
    61,
    1860,
    3660,
    12 * 3600,
    12 * 3600 + 1e-6,
    -0.0005,
    -7200,
]
INVALID_IDS = ["", " 7", "7 ", "+7", "-1", "7.0", "n/a", "٧", "1234567890123456789"]
INVALID_TIMESTAMPS = [
    "",
    "2024-02-30T10:00:00Z",
    "2024-03-10T24:00:00Z",
    "2024-03-10T10:00:60Z",
    "2024-03-10 10:00:00Z",
    "2024-03-10T10:00:00",
    "2024-03-10T10:00:00.Z",
    "2024-03-10T10:00:00.1234567890Z",
    "2024-03-10T10:00:00+00:00",
]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet using the schema of the named input table."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in fields)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``data_dir``; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample a timestamp from two active periods over 12 hours apart, often at or near a window boundary."""
    half_hours = rng.choice([*range(0, 12), *range(20, 38), *range(64, 76)])
    offset = rng.choice(
        [0, 0, -1e-6, 1799.999, rng.uniform(0, 1800), rng.randrange(1800)]
    )
    return at(minutes=30 * half_hours, seconds=offset)


def _random_person_id(rng: random.Random) -> int:
    return rng.choice([1, rng.randrange(12), rng.randrange(60), 900])


def _random_post_id(rng: random.Random) -> int:
    return rng.choice([VIRAL_POST_ID, rng.randrange(34), rng.randrange(34)])


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    duplicated_rows = (
        rows + rng.choices(rows, k=len(rows) // 10) + [rows[3]] * (len(rows) // 3)
    )
    return rng.sample(duplicated_rows, len(duplicated_rows))


def _generate_reply_links(rng: random.Random) -> list[tuple]:
    """Generate ``(comment, post, parent)`` links with trees, a deep chain, cycles and dangling references."""
    links = [
        (
            (n, _random_post_id(rng), None)
            if n < 5 or rng.random() < 0.4
            else (n, None, rng.randrange(n))
        )
        for n in range(150)
    ]
    links += [(n, None, n + 1) for n in range(200, 270)] + [(270, VIRAL_POST_ID, None)]
    links += [(300, None, 300), (301, None, 303), (302, None, 301), (303, None, 302)]
    links += [
        (299, None, 302),
        (310, 3, 311),
        (311, None, 310),
        (320, None, 321),
        (321, None, 320),
    ]
    links += [(330, None, None), (331, None, 330), (340, None, 999), (341, None, 340)]
    return links + [(350, 4, 998), (351, None, 350), (360, 5, 7), (-4, None, 360)]


def _generate_export_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_common_fields() -> tuple:
        return (
            _random_person_id(rng),
            _random_timestamp(rng),
            rng.choice([None, "192.0.2.1"]),
            rng.choice(TEXTS),
        )

    def random_nullable_id() -> int | None:
        return rng.choice([None, 0, 1, 2])

    posts = [
        (
            post_id,
            *random_common_fields(),
            rng.choice(TAG_TEXTS),
            random_nullable_id(),
            random_nullable_id(),
        )
        for post_id in POST_IDS
    ]
    comments = [
        (n, *random_common_fields(), post_id, parent_id, random_nullable_id())
        for n, post_id, parent_id in _generate_reply_links(rng)
    ]
    likes = [
        (
            _random_person_id(rng),
            rng.choice([_random_post_id(rng)] * 9 + [None]),
            _random_timestamp(rng),
        )
        for _ in range(300)
    ]
    likes += [
        (2, post[0], post[2] + timedelta(microseconds=n))
        for post in posts
        for n in (0, 1)
    ]
    blacklisted_ids = [7, 7, 12, 40, 41, 230, 215, 320, 998, 5555, None, VIRAL_POST_ID]
    return {
        "posts": _with_duplicates(rng, posts),
        "post_comments": _with_duplicates(rng, comments),
        "post_likes": _with_duplicates(rng, likes),
        "blacklist": [(comment_id,) for comment_id in blacklisted_ids],
    }


def _generate_feed(rng: random.Random) -> list[tuple]:
    """Generate feed rows with id collisions across event types and conflicting authors per id."""
    events = [
        (
            "p",
            _random_person_id(rng),
            rng.choice(POST_IDS),
            None,
            None,
            _random_timestamp(rng),
        )
        for _ in range(70)
    ]
    events.append(("p", 1, VIRAL_POST_ID, None, None, at()))
    for _ in range(700):
        event_type = rng.choice("cccclllllxC")
        comment_id = (
            rng.choice([None, *range(250)])
            if event_type == "c" or rng.random() < 0.05
            else None
        )
        parent_id = (
            rng.randrange(260)
            if rng.random() < (0.5 if event_type == "c" else 0.05)
            else None
        )
        events.append(
            (
                event_type,
                _random_person_id(rng),
                _random_post_id(rng),
                comment_id,
                parent_id,
                _random_timestamp(rng),
            )
        )
    return [
        (
            n,
            *event,
            event[-1]
            + timedelta(seconds=rng.choice([5, 20, rng.choice(DELAY_SECONDS)])),
        )
        for n, event in enumerate(_with_duplicates(rng, events))
    ]


def _generate_messages(rng: random.Random, feed: list[tuple]) -> list[tuple]:
    mutations = [
        lambda text: None,
        lambda text: text[:-9],
        lambda text: f"{text} x",
        lambda text: f"[{text}]",
        lambda text: text.replace('"', "'"),
        lambda text: text.replace("postId", "postid"),
        lambda text: text[:-1] + ',"postId":"3"}',
        lambda text: text[:-1] + ',"personId":3.0}',
        lambda text: text[:-1] + ',"timestamp":-5}',
        lambda text: text[:-1] + ',"postId":9223372036854775808}',
        lambda text: text[:-1] + ',"extra":{"postId":"x"}} ',
        lambda text: ' {"postId":null,' + text[1:],
    ]
    rows = []
    for (
        n,
        event_type,
        person_id,
        post_id,
        comment_id,
        parent_id,
        event_time,
        arrival_time,
    ) in feed:
        fields = {
            "timestamp": int(event_time.timestamp() * 1000),
            "personId": person_id,
            "postId": post_id,
        }
        fields |= {
            "commentId": comment_id,
            "replyToCommentId": -1 if parent_id is None else parent_id,
        }
        payload = json.dumps(fields)
        payload = rng.choice(mutations)(payload) if rng.random() < 0.1 else payload
        rows.append(
            (n, EVENT_TOPICS.get(event_type, "otherStream"), arrival_time, payload)
        )
    return rows


def _generate_profile_tables(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate skewed profile tables.

    Most people share a place and some tags. Two know nearly everyone, and two have many tags.
    """
    knows = [
        (person_id, rng.randrange(20))
        for person_id in PERSON_IDS
        for _ in range(rng.randrange(5))
    ]
    knows += [
        (hub_id, friend_id) for hub_id in (1, 30) for friend_id in PERSON_IDS[:-3]
    ] + [(900, 1), (2, 900)]
    interests = [
        (person_id, tag)
        for person_id in PERSON_IDS
        for tag in range(3)
        if rng.random() < 0.7
    ]
    interests += [(rng.choice(PERSON_IDS), rng.randrange(3, 60)) for _ in range(200)]
    interests += [
        (person_id, tag) for person_id in (1, 8) for tag in range(person_id, 90)
    ] + [(900, 1)]

    def generate_history(values: list[int | None]) -> list[tuple]:
        rows = [(rng.choice(PERSON_IDS), rng.choice(values)) for _ in range(400)]
        return [(line_number, *row) for line_number, row in enumerate(rows)]

    return {
        "persons": _with_duplicates(
            rng, [(person_id, person_id in (0, 1, 5, 150)) for person_id in PERSON_IDS]
        ),
        "knows": _with_duplicates(rng, knows + [(3, -2), (3, 1 << 40)]),
        "interests": _with_duplicates(rng, interests),
        "person_places": generate_history([0, 0, 0, 0, 0, 1, 2, None]),
        "person_studies": generate_history([0, 1, 2, 3, None]),
    }


def _generate_file_lines(rng: random.Random) -> list[tuple]:
    def format_id(value: int | None) -> str:
        text = "" if value is None else str(value).zfill(rng.choice([1, 1, 6]))
        return rng.choice(INVALID_IDS) if rng.random() < 0.02 else text

    def make_timestamp() -> str:
        text = f"{_random_timestamp(rng):%Y-%m-%dT%H:%M:%S}{rng.choice(['', '.5', '.123', '.999999999'])}Z"
        return rng.choice(INVALID_TIMESTAMPS) if rng.random() < 0.05 else text

    def make_named_record(record_id: int, **extra_fields: str) -> dict[str, str]:
        fields = {
            "id": format_id(record_id),
            "personId": format_id(_random_person_id(rng)),
            "creationDate": make_timestamp(),
        }
        fields |= {
            "locationIP": "192.0.2.1",
            "content": rng.choice(["", ' "a ', "żółć"]),
        }
        return fields | {
            "placeId": format_id(rng.choice([None, 0])),
            "client": "x",
            **extra_fields,
        }

    def make_positional_record(*values: str) -> dict[str, str]:
        return {f"field{n}": value for n, value in enumerate(values)}

    def make_person_id() -> str:
        return format_id(_random_person_id(rng))

    records_by_folder = {
        "post_export": [
            make_named_record(post_id, tags="[1]", forumId=format_id(3))
            for post_id in POST_IDS * 2
        ],
        "comment_export": [
            make_named_record(
                n,
                reply_to_postId=format_id(post_id),
                reply_to_commentId=format_id(parent_id),
            )
            for n, post_id, parent_id in _generate_reply_links(rng)
            + _generate_reply_links(rng)
        ],
        "blacklist": [
            {"by": "x", "comment_id": format_id(rng.randrange(20, 280))}
            for _ in range(20)
        ],
        "like_export": [
            make_positional_record(
                make_person_id(), format_id(_random_post_id(rng)), make_timestamp()
            )
            for _ in range(200)
        ],
        "post_load": [
            make_positional_record(
                format_id(post_id), make_person_id(), make_timestamp(), "more"
            )
            for post_id in POST_IDS
        ],
        "like_load": [
            make_positional_record(
                make_person_id(), format_id(_random_post_id(rng)), make_timestamp()
            )
            for _ in range(100)
        ],
        "comment_load": [
            make_positional_record(
                format_id(n),
                make_person_id(),
                make_timestamp(),
                format_id(_random_post_id(rng)),
                format_id(rng.choice([-1, n // 2])),
            )
            for n in range(100)
        ],
    }
    for relation in ("knows", "interests", "places", "studies"):
        records_by_folder[relation] = [
            make_positional_record(make_person_id(), format_id(rng.randrange(4)))
            for _ in range(60)
        ]

    lines = []
    for folder, records in records_by_folder.items():
        for part, file_name in enumerate(["b.csv", "B é+1.csv", "a.csv"]):
            header = list(records[0])
            if "field0" not in header:
                rng.shuffle(header)
            texts = [
                "|".join(record[name] for name in header) for record in records[part::3]
            ]
            texts += ["", texts[0], texts[1][:5], f"{texts[2]}|stray", "|".join(header)]
            lines += [(folder, file_name, text) for text in ["|".join(header), *texts]]
    lines += [("blacklist", "nameless.csv", text) for text in ("Comment_Id", "3")]
    lines += [
        ("blacklist", "twice.csv", text) for text in ("comment_id|comment_id", "44|4")
    ]
    return [(n, *line) for n, line in enumerate(lines)]


def _generate_roster_lines() -> list[tuple]:
    """Generate a roster with malformed lines, an unknown target and no profile for most people."""
    files = {
        ("persons", "a.csv"): [
            "id|name",
            *(f"{n}|x" for n in range(2, 70)),
            "007",
            *INVALID_IDS,
        ],
        ("persons", "b.csv"): ["900", "0", "0", "id|name", " 1", "|1"],
        ("targets", "a.csv"): ["3", "1", "05|more", "5", "150", "8 ", "id"],
    }
    lines = [(*file, text) for file, texts in files.items() for text in texts]
    return [(n, *line) for n, line in enumerate(lines)]


def generate_edge_case_network(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    feed = _generate_feed(rng)
    streams = {"feed": feed, "topic_messages": _generate_messages(rng, feed)}
    tables = _generate_export_tables(rng) | streams | _generate_profile_tables(rng)
    return tables | {
        "file_lines": _generate_file_lines(rng),
        "roster_lines": _generate_roster_lines(),
    }
