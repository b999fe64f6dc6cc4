"""Example-based tests for host rules and brute-force checks of mined rules. All URLs are synthetic."""

import random
import zlib
from itertools import combinations

import pytest

from tests.llm.corpus import collect_dicts, store, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows
from threadmill.llm.queries import page_url_verdicts, url_rule_quality
from threadmill.llm.url_filters import build_host_rules, classify_urls, mine_rules

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def mined(spark):
    rows = [(f"http://cheap.test/pills/{n}", True) for n in range(4)]
    for benign_prefix in ("cheap.test", "a.test/pills"):
        rows += [(f"http://{benign_prefix}/{n}", False) for n in range(4)]
    return mine_rules(
        make_df(
            spark,
            LABELLED_URLS_SCHEMA,
            [*rows, *rows, (None, True), ("http://a.test", None)],
        )
    )


def brute_force_minimal_rules(baskets, labels, needed):
    """Return the support and confidence of each minimal rule by enumerating all itemsets."""
    rules = {}
    for itemset in (
        itemset for size in range(1, 8) for itemset in combinations("abcdefg", size)
    ):
        matched_labels = [
            label for basket, label in zip(baskets, labels) if basket >= set(itemset)
        ]
        is_minimal = not any(set(antecedent) < set(itemset) for antecedent in rules)
        if is_minimal and sum(matched_labels) >= max(needed, 0.9 * len(matched_labels)):
            rules[itemset] = (
                sum(matched_labels) / len(baskets),
                sum(matched_labels) / len(matched_labels),
            )
    return rules


def mine_rules_from_baskets(spark, baskets, labels, **options):
    rows = [
        (f"://{n}/{'/'.join(b)}", label)
        for n, (b, label) in enumerate(zip(baskets, labels))
    ]
    rules = collect_dicts(
        mine_rules(make_df(spark, LABELLED_URLS_SCHEMA, rows), **options)
    )
    itemsets = [
        tuple(token.removeprefix("path:") for token in rule["pattern"])
        for rule in rules
    ]
    return dict(
        zip(itemsets, ((rule["support"], rule["confidence"]) for rule in rules))
    )


def test_mined_rules_are_minimal_high_confidence_itemsets(large):
    rng = random.Random(0)
    baskets = [set(rng.sample("abcdefg", 3)) for _ in range(400)]
    labels = [b >= set("ab") or b >= set("cde") or rng.random() < 0.1 for b in baskets]
    expected = brute_force_minimal_rules(baskets, labels, needed=8)
    assert mine_rules_from_baskets(large, baskets, labels, min_support=0.02) == expected
    assert ("a", "b") in expected


@pytest.mark.parametrize(
    ("size", "basket_tokens"), [("spark", 0), ("large", 3), ("spark", 7)]
)
def test_mines_all_rules_from_long_urls(request, size, basket_tokens):
    rng = random.Random(1)
    baskets = [set(rng.sample("abcdefg", rng.randint(1, 5))) for _ in range(600)]
    labels = [b >= set("ab") or b >= set("cdef") or rng.random() < 0.1 for b in baskets]
    expected = brute_force_minimal_rules(baskets, labels, needed=3)
    session = request.getfixturevalue(size)
    assert (
        mine_rules_from_baskets(session, baskets, labels, basket_tokens=basket_tokens)
        == expected
    )
    assert tuple("cdef") in expected


def test_pattern_invalidated_by_long_urls_is_replaced_by_superset(spark):
    baskets = [set("ab")] * 4 + [set("acd"), set("bcd")] * 2
    labels = [True] * 4 + [False] * 4
    assert mine_rules_from_baskets(spark, baskets, labels, basket_tokens=2) == {
        ("a", "b"): (0.5, 1.0)
    }


def test_mining_scales_to_urls_with_many_shared_tokens(spark):
    path = "/".join("x" * n for n in range(1, 60))
    rows = [
        (f"http://{h}.test/{path}/{n}", h == "bad")
        for n in range(5)
        for h in ("bad", "good")
    ]
    [rule] = collect_dicts(mine_rules(make_df(spark, LABELLED_URLS_SCHEMA, rows)))
    assert rule["pattern"] == ["host:bad"]


def test_applies_longest_host_rule_and_falls_back_to_mined_rules(either_size, mined):
    allowlist = ["good.net/en/", "cheap.test/pills/ok", "tie.org/"]
    blocklist = ["net/", "tie.org/", "net/"]
    long_path = "/" + "a/" * 50_000
    expected = [
        (
            "http://A.Good.NET/en/X?q=/y#z",
            "a.good.net",
            "/en/X",
            "good.net/en/",
            "allow",
        ),
        ("http://good.net/EN/", "good.net", "/EN/", "net/", "block"),
        ("http://nogood.net/en/", "nogood.net", "/en/", "net/", "block"),
        ("http://a.net?/", "a.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://tie.org/", "tie.org", "/", "tie.org/", "block"),
        (
            "http://cheap.test/pills/ok",
            "cheap.test",
            "/pills/ok",
            "cheap.test/pills/ok",
            "allow",
        ),
        ("http://very-cheap.org/PILLS", "very-cheap.org", "/PILLS", None, "block"),
        ("http://pills.org/cheap", "pills.org", "/cheap", None, "allow"),
        ("x://É.org/a://b.net/", "É.org", "/a://b.net/", None, "allow"),
        (f"http://a.org{long_path}", "a.org", long_path, None, "allow"),
        ("a.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages_df = make_df(
        either_size,
        "n int, url string",
        [(n, row[0]) for n, row in enumerate(expected)],
    )
    pages_df = with_conflicting_columns(pages_df, "found", "host", "verdict", "tokens")
    classified_df = classify_urls(
        pages_df, build_host_rules(either_size, allowlist, blocklist), mined
    )
    rows = collect_sorted_rows(
        classified_df, "n", "found", "url", "host", "path", "rule", "verdict"
    )
    assert rows == [(n, "mine", *row) for n, row in enumerate(expected)]


def test_two_token_rule_blocks_held_out_pages(spark, tmp_path):
    sites = [
        f"http://{host}.test/{path}"
        for host in ("cheap", "ok")
        for path in ("pills", "tea")
    ]
    urls = [f"{site}/{n}" for site in sites for n in range(60)]
    held_out = [url for url in urls if zlib.crc32(url.encode()) % 3 == 1]
    abusive = [url for url in held_out if url.startswith(sites[0])]
    # If these wrong labels leaked into training, the rule would miss the confidence threshold.
    mislabelled = {*abusive[:10], held_out[-1]}
    labels_df = make_df(
        spark,
        LABELLED_URLS_SCHEMA,
        [(u, u.startswith(sites[0]) != (u in mislabelled)) for u in urls],
    )
    pages_df = make_df(spark, "page_id long, url string", enumerate(urls))
    data_dir = store(tmp_path, pages=pages_df, url_labels=labels_df)

    blocked_df = page_url_verdicts(spark, data_dir).filter("verdict = 'block'")
    rule = "host:cheap path:pills"
    assert collect_sorted_rows(blocked_df, "page_id", "pattern") == [
        (n, rule) for n in range(60)
    ]
    true_positives, [metrics] = len(abusive) - 10, collect_dicts(
        url_rule_quality(spark, data_dir)
    )
    assert (metrics["urls"], metrics["precision"]) == (
        len(held_out),
        true_positives / len(abusive),
    )
    assert metrics["recall"] == true_positives / (true_positives + 1)


def test_empty_tables(spark):
    empty_df = make_df(spark, LABELLED_URLS_SCHEMA, [])
    empty_rules = build_host_rules(spark), mine_rules(empty_df)
    page_df = make_df(spark, "url string", [("http://a.test/",)])
    assert collect_sorted_rows(classify_urls(page_df, *empty_rules), "verdict") == [
        ("allow",)
    ]
    assert classify_urls(empty_df, *empty_rules).isEmpty()
