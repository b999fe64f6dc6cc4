"""End-to-end tests from a small one-day export to both reports, with hand-computed results."""

import pytest

from tests.network import write_tables
from tests.support import at, report, collect_sorted_rows
from threadmill.operators import reports
from threadmill.operators.interactions import build_export_interactions
from threadmill.plans.cleaning import clean_export
from threadmill.plans.post_stats import export_to_active_posts
from threadmill.plans.recommendations import export_to_who_to_follow

POSTS = [(100, 1, at(0, 0)), (200, 2, at(0, 20)), (300, 3, at(1, 0))]
COMMENTS = [
    (11, 2, at(0, 5), 100, None),
    (12, 3, at(0, 10), None, 11),
    (13, 1, at(0, 40), None, 12),
    (14, 4, at(0, 45), 200, None),  # blacklisted
    (15, 5, at(0, 50), None, 14),  # purged because its parent is blacklisted
    (16, 4, at(1, 10), 100, None),
    (17, 5, at(1, 15), None, 99),  # orphan: its parent does not exist
    (
        200,
        6,
        at(13, 40),
        100,
        None,
    ),  # reactivates post 100; its id collides with post 200
]
LIKES = [
    (3, 200, at(0, 15)),  # earlier than its post
    (4, 200, at(0, 20)),  # same timestamp as its post
    (2, 100, at(0, 30)),  # on a window boundary
    (5, 200, at(1, 0)),
    (6, 999, at(2, 0)),  # references an unknown post
    (1, 200, at(14, 10)),  # reactivates a post between two refreshes
]


@pytest.fixture(scope="module")
def day(tmp_path_factory):
    places = [(1, 10), (2, 20), (3, 10), (4, 20), (5, 20), (6, 30), (7, 10)]
    studies = [(1, 0), (2, 0), (4, 50), (7, 0)]
    return write_tables(
        tmp_path_factory.mktemp("day"),
        posts=[(*post, None, None, None, None, None) for post in POSTS],
        post_comments=[(*row[:3], None, None, *row[3:], None) for row in COMMENTS],
        post_likes=LIKES,
        blacklist=[(14,)],
        persons=[(person, person == 1) for person in range(1, 8)],
        knows=[(1, 4), (2, 1)],
        interests=[(1, 7), (1, 8), (2, 9), (3, 7), (6, 7), (6, 8)],
        person_places=[(line, *row) for line, row in enumerate(places)],
        person_studies=[(line, *row) for line, row in enumerate(studies)],
    )


def test_cleaning_accounts_for_every_row(spark, day, tmp_path):
    events = clean_export(spark, day, tmp_path)
    valid_comments = collect_sorted_rows(
        events.filter("event_type = 'c'"), "comment_id", "post_id"
    )
    assert valid_comments == [(comment, 100) for comment in (11, 12, 13, 16, 200)]
    quarantined = spark.read.parquet(str(tmp_path / "quarantine/comments"))
    assert collect_sorted_rows(quarantined, "comment_id", "reason") == [
        (14, "purged"),
        (15, "purged"),
        (17, "rootless"),
    ]
    assert report(tmp_path) == {
        "posts": 3,
        "read/comments": 8,
        "comments": 5,
        "quarantine/comments": 3,
        "quarantine/comments/purged": 2,
        "quarantine/comments/rootless": 1,
        "read/likes": 6,
        "likes": 3,
        "quarantine/likes": 3,
        "quarantine/likes/not_later": 2,
        "quarantine/likes/unknown_post": 1,
    }
    assert collect_sorted_rows(
        build_export_interactions(events), "event_ts", "owner_id", "actor_id"
    ) == [
        (at(0, 5), 1, 2),
        (at(0, 10), 2, 3),
        (at(0, 30), 1, 2),
        (at(0, 40), 3, 1),
        (at(1, 0), 2, 5),
        (at(1, 10), 1, 4),
        (at(13, 40), 1, 6),
        (at(14, 10), 2, 1),
    ]


def test_active_posts_and_their_report(spark, day):
    stats = export_to_active_posts(spark, day)
    assert collect_sorted_rows(stats.drop("window_start")) == [
        (at(0, 30), 100, 1, 1, 0, 2, 0, at(0, 10)),
        (at(1, 0), 100, 1, 2, 1, 3, 3, at(0, 40)),
        (at(1, 30), 100, 2, 2, 1, 4, 3, at(1, 10)),
        (at(1, 30), 200, 0, 0, 1, 1, 0, at(1, 0)),
        (at(14, 0), 100, 3, 2, 1, 5, 5, at(13, 40)),
        (at(14, 30), 100, 3, 2, 1, 5, 5, at(13, 40)),
        (at(14, 30), 200, 0, 0, 2, 2, 0, at(14, 10)),
    ]
    pages = reports.paginate(reports.format_post_stats_lines(stats))
    assert dict(collect_sorted_rows(pages, "window_end", "report"))[at(1, 30)] == (
        "WindowStart: 2024-03-09T13:00:00Z WindowEnd: 2024-03-09T13:30:00Z #results: 2\n"
        "PostID: 100 | (2,2,3,1709989800000,2024-03-09T13:10:00Z)\n"
        "PostID: 200 | (0,0,0,1709989200000,2024-03-09T13:00:00Z)\n"
    )


def test_recommendations_and_their_report(spark, day):
    recommendations = export_to_who_to_follow(spark, day, k=6)
    ranked_by_window = {}
    for window_end, _, candidate, score in collect_sorted_rows(
        recommendations, "window_end", "rank", "candidate_id", "score"
    ):
        ranked_by_window.setdefault(window_end, []).append((candidate, score))
    assert ranked_by_window == {
        at(1): [(2, 100), (3, 100), (6, 40), (7, 30), (5, 0), (4, -10000)],
        at(2): [(2, 100), (3, 100), (6, 40), (5, 30), (7, 30), (4, -9940)],
        at(14): [(6, 100), (3, 40), (7, 30), (2, 10), (5, 0), (4, -10000)],
        at(15): [(6, 100), (2, 70), (3, 40), (7, 30), (5, 0), (4, -10000)],
    }
    assert dict(
        collect_sorted_rows(
            reports.format_recommendation_reports(recommendations.filter("rank <= 2"))
        )
    )[at(1)] == (
        "\nWindowStart: 2024-03-09T12:00:00Z WindowEnd: 2024-03-09T13:00:00Z\n"
        "1 <---> 2 ( 30 , 2 , 0 , 1 , 0 , 0 | Total: 100 ) \n"
        "1 <---> 3 ( 30 , 1 , 1 , 0 , 1 , 0 | Total: 100 ) \n\n"
    )
