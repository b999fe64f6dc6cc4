"""Test sketches, exact comparison and near-duplicate grouping against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    store,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, make_df, collect_sorted_rows, sample_dir
from threadmill.llm import near_duplicates
from threadmill.llm.arrays import GOLDEN_RATIO_64, mix64
from threadmill.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    group_near_duplicates,
)
from threadmill.llm.queries import near_duplicate_groups
from threadmill.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from threadmill.llm.shingles import ShingleSets
from threadmill.llm.union_find import find_roots


def _apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def _signature_without_early_stop(hashes, num_slots):
    signature = [2**64 - 1] * num_slots
    for seed in hashes[:, None]:
        permutation = list(range(num_slots))
        for rank in range(num_slots):
            seed = mix64(seed)
            swap_index = rank + ((seed.item() >> 32) * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]],
                rank << 56 | (seed * GOLDEN_RATIO_64).item() >> 8,
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sizes = np.array([1, 0, 3, 20, 150])
    hashes = mix64(np.arange(sizes.sum(), dtype=np.uint64))
    hashes_by_doc = np.split(hashes, np.cumsum(sizes)[:-1])
    expected = [
        _signature_without_early_stop(doc_hashes, 16) for doc_hashes in hashes_by_doc
    ]
    assert ShingleSets(hashes, sizes).signatures(16).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    hashes = mix64(np.arange(2_000 * 40, dtype=np.uint64)).reshape(2_000, 40)
    batches = (
        ShingleSets(subset.ravel(), np.full(2_000, 30))
        for subset in (hashes[:, :30], hashes[:, 10:])
    )
    estimates = np.equal(*(batch.signatures(128) for batch in batches)).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / 128


def test_intersections_are_exact():
    rng = random.Random(0)
    base_text = random_text(rng, 40)
    texts = [_apply_random_edits(rng, base_text, n % 9) for n in range(20)] + [
        random_text(rng, n) for n in range(8)
    ]
    actual = ShingleSets.of(pa.array(texts), 1).intersections(len(texts))
    expected = [[len(set(a.split()) & set(b.split())) for b in texts] for a in texts]
    assert [row.tolist() for row in actual] == expected


def test_union_find_on_shuffled_chain_and_star_graphs(large):
    chain = random.Random(0).sample(range(40), 40)
    pairs = [*zip(chain, chain[1:], strict=False), *((999, n) for n in range(500, 600))]
    edges_df = make_df(
        large, "node long, parent long", [(max(p), min(p)) for p in pairs]
    )
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 500) for n in (*range(501, 600), 999)
    ]
    assert collect_sorted_rows(find_roots(edges_df)) == expected


def test_matches_sql_on_sample_data(spark):
    sf_dir = sample_dir("sf0.01")
    assert_matches_sql(
        near_duplicate_groups(spark, sf_dir), NEAR_DUPLICATE_GROUPS, sf_dir
    )


def test_splitting_large_buckets_into_blocks_loses_no_matches(large, tmp_path):
    rng = random.Random(1)
    base_text = random_text(rng, 200)
    passage = random_text(rng, 60)
    edit_chain = [random_text(rng, 150)]
    for _ in range(40):
        edit_chain.append(_apply_random_edits(rng, edit_chain[-1], 2))
    outliers = [_apply_random_edits(rng, base_text, 6) for _ in range(15)]
    texts = [
        *(_apply_random_edits(rng, base_text, n % 5) for n in range(120)),
        *edit_chain,
        *outliers,
    ]
    texts += [_apply_random_edits(rng, outlier, 1) for outlier in outliers]
    texts += [f"{passage} {random_text(rng, rng.randrange(1, 25))}" for _ in range(60)]
    rng.shuffle(texts)
    docs = with_conflicting_columns(
        documents(large, [*enumerate(texts), *edge_case_rows()]), "id", "kept", "group"
    )
    groups_df = group_near_duplicates(docs, Similarity(0.85), block_bytes=30_000)
    assert_matches_sql(
        groups_df, NEAR_DUPLICATE_GROUPS, store(tmp_path, documents=docs)
    )


def test_skips_cross_block_comparison_when_documents_only_share_a_passage(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates, "_outer_tiles", lambda _: pytest.fail("blocks are paired")
    )
    rng = random.Random(4)
    passage = random_text(rng, 70)
    docs = documents(
        spark, [(n, f"{passage} {random_text(rng, 30)}") for n in range(300)]
    )
    assert group_near_duplicates(docs, block_bytes=10_000).filter("kept").count() == 300


def test_deduplicates_pair_exactly_at_similarity_threshold(spark):
    words_a, words_b = (
        random_text(random.Random(seed), 104).split() for seed in (2, 3)
    )
    rows = [
        (1, words_a),
        (1, words_a),
        (2, words_a[:84]),
        (3, words_b),
        (4, words_b[:83]),
    ]
    rows += [(5, []), (6, [])]
    docs = with_conflicting_columns(
        documents(spark, [(n, " ".join(words)) for n, words in rows]), "key"
    )
    deduplicated_rows = collect_sorted_rows(drop_near_duplicates(docs), "doc_id", "key")
    assert deduplicated_rows == [(n, "mine") for n in (1, 3, 4, 5, 6)]


def test_id_with_conflicting_texts_is_not_grouped_and_keeps_both_texts(spark):
    text_a, text_b = (random_text(random.Random(seed), 80) for seed in (2, 3))
    rows = [(1, text_a), (2, text_a), (2, text_b), (3, text_b), (4, f"{text_b} too")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sorted(rows[:4])


def test_empty_input(spark):
    assert collect_sorted_rows(group_near_duplicates(documents(spark, []))) == []
