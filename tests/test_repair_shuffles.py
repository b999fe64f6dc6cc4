"""A repair compares only the rows of potentially affected posts and leaves the rest unchanged."""

from tests.support import collect_sorted_rows
from threadmill.operators.post_stats import split_by_posts


def test_split_by_posts_separates_unaffected_posts_without_losing_rows(large):
    df = large.range(6000).selectExpr("id", "id DIV 3 AS post_id")
    candidate_df, unaffected_df = split_by_posts(df, large.range(100).toDF("post_id"))
    ids = collect_sorted_rows(candidate_df, "id")
    assert ids[:300] == list(zip(range(300))) and len(ids) < 400
    assert collect_sorted_rows(
        candidate_df.union(unaffected_df)
    ) == collect_sorted_rows(df)
