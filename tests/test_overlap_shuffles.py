"""Pairs already aggregated by person are not materialized and shuffled by person again."""

from tests.support import collect_sorted_rows
from threadmill.operators import joins, overlap


def test_pairs_are_materialized_once_for_high_frequency_trait_join(large, monkeypatch):
    def materialize_spy(df):
        materialized_columns.append(df.columns)
        return original_materialize(df)

    materialized_columns = []
    original_materialize = joins.materialize
    monkeypatch.setattr(joins, "materialize", materialize_spy)
    monkeypatch.setattr(overlap, "MATCHES_PER_TASK", 10)
    trait_expr = "explode(array('all', string(id DIV 2))) AS trait"
    traits = large.range(20).selectExpr("id AS person_id", trait_expr)
    empty_pairs = traits.selectExpr("person_id", "person_id AS candidate_id").limit(0)
    depths = overlap.compute_search_depths(
        large.range(20).toDF("person_id"), empty_pairs, 1
    )
    index = overlap.TraitIndex(
        traits, traits.toDF("candidate_id", "trait"), depths, crowd=4
    )
    pairs = index.overlaps({"shared": ""}, empty_pairs)
    assert sum("shared" in columns for columns in materialized_columns) == 1
    assert collect_sorted_rows(pairs.filter("shared > 1")) == [
        (n, n ^ 1, 2) for n in range(20)
    ]
