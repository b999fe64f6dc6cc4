"""Classify URLs using curated host rules and association rules mined from labelled URLs.

FP-growth finds sets of URL tokens associated with the "blocked" label. A set becomes a rule if it
meets the support and confidence thresholds and no proper subset does. An inverted index keys each
rule by its rarest token, so a URL is only checked against rules indexed under one of its tokens.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.frames import quoted_columns, unique_column_name
from threadmill.operators.joins import (
    semi_join,
    many_to_many_join,
    salted_join,
    union_all,
)
from threadmill.session import get_shuffle_partitions
from threadmill.sources.scratch import ScratchTable, materialize

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.002
MIN_URLS = 3
MIN_CONFIDENCE = 0.9
MAX_BASKET_TOKENS = 10

URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)([^#]*)"
# Sentinel item for the label. It cannot collide with a token, as every token contains a colon.
BLOCKED = "blocked"


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.nvl(url, F.lit("")), URL_PARTS_REGEX, group)


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return a URL's distinct words, each prefixed with its component, such as ``host:casino``."""

    def tokenize_part(tag: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{tag}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def build_host_rules(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build a ``rule, verdict`` DataFrame from entries such as ``example.org/docs/``."""
    rows = [{"rule": rule, "verdict": ALLOW} for rule in allow]
    rows += [{"rule": rule, "verdict": BLOCK} for rule in block]
    schema = pa.schema({"rule": pa.string(), "verdict": pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _tokenize_labelled_urls(labelled: DataFrame) -> DataFrame:
    """Deduplicate by ``url`` and add ``tokens``. A URL is ``blocked`` if any of its rows is."""
    by_url = labelled.select("url", "blocked").dropna().groupBy("url")
    return by_url.agg(F.max("blocked").alias("blocked")).withColumn(
        "tokens", tokenize_url("url")
    )


def _match_mined_rules(baskets: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Join each basket to the mined rules whose ``pattern`` is a subset of its ``tokens``."""
    probes = baskets.withColumn("anchor", F.explode_outer("tokens"))
    candidates = many_to_many_join(probes, mined_rules, ["anchor"])
    return candidates.filter(F.size(F.array_except("pattern", "tokens")) == 0)


def _tallies() -> list[Column]:
    return [F.count_if("blocked").alias("hits"), F.count("*").alias("urls")]


def _build_baskets(
    urls: DataFrame, frequent_tokens: DataFrame, basket_tokens: int
) -> DataFrame:
    """Build a basket of sorted frequent ``tokens`` per URL, with ``blocked`` and ``long`` flags."""
    exploded = urls.select("url", "blocked", F.explode("tokens").alias("token"))
    by_url = semi_join(exploded, frequent_tokens.select("token")).groupBy(
        "url", "blocked"
    )
    baskets = by_url.agg(F.sort_array(F.collect_list("token")).alias("tokens")).drop(
        "url"
    )
    return baskets.withColumn("long", F.size("tokens") > basket_tokens)


def _mine_fp_growth_patterns(
    baskets: DataFrame, num_baskets: int, min_hits: int, min_confidence: float
) -> DataFrame:
    """Run FP-growth on ``baskets`` and return each ``pattern`` that implies the blocked label."""
    items = F.when(F.col("blocked"), F.array_append("tokens", BLOCKED)).otherwise(
        F.col("tokens")
    )
    fp_growth = FPGrowth(
        minSupport=(min_hits - 0.5) / max(num_baskets, min_hits),
        minConfidence=min_confidence,
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    rules = fp_growth.fit(baskets.select(items.alias("items"))).associationRules
    blocking_rules = rules.filter(F.col("consequent")[0] == BLOCKED)
    return blocking_rules.select(F.sort_array("antecedent").alias("pattern"))


def _mine_long_basket_patterns(
    baskets: DataFrame, min_hits: int, min_confidence: float
) -> DataFrame:
    """Mine patterns that meet ``min_confidence``, including all minimal ones in long blocked baskets.

    Patterns are extended one token at a time and counted over all baskets. Extension stops once a
    pattern meets the threshold. A pattern is pruned if it is infrequent or its last token excluded
    no URL, since any extension would then match the same URLs without that token.
    """
    basket_counts = baskets.groupBy("tokens", "long").agg(*_tallies())
    frontier = basket_counts.selectExpr(
        "*", "slice(tokens, 1, 0) AS pattern", "bigint(NULL) AS before"
    )
    is_confident = (F.col("hits") / F.col("urls") >= min_confidence).alias("confident")
    agg_exprs = (
        "sum(hits) AS hits",
        "sum(urls) AS urls",
        "any(long AND hits > 0) AS wanted",
    )
    confident_patterns = []
    while True:
        exploded = materialize(frontier).select(
            "*", F.posexplode("tokens").alias("at", "token")
        )
        extended = exploded.selectExpr(
            *(
                "hits",
                "urls",
                "long",
                "before",
                "array_append(pattern, token) AS pattern",
            ),
            "slice(tokens, at + 2, size(tokens)) AS tokens",
        )
        pattern_counts = extended.groupBy("pattern", "before").agg(
            *map(F.expr, agg_exprs)
        )
        candidates = pattern_counts.filter(
            f"wanted AND hits >= {min_hits} AND urls IS DISTINCT FROM before"
        )
        level = ScratchTable(
            candidates.select("pattern", F.col("urls").alias("before"), is_confident),
            unsettled=F.count_if(~F.col("confident")),
        )
        confident_patterns.append(level.rows.filter("confident").select("pattern"))
        if not level.metrics["unsettled"]:
            return union_all(confident_patterns)
        patterns_to_extend = level.rows.filter("NOT confident").drop("confident")
        frontier = salted_join(extended.drop("before"), patterns_to_extend, ["pattern"])


def _add_anchor_tokens(patterns: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Add each pattern's ``anchor``, the token in it that occurs in the fewest URLs."""
    exploded = materialize(patterns).withColumn("token", F.explode("pattern"))
    rarest_token = F.min_by("token", F.struct("urls", "token")).alias("anchor")
    return materialize(
        salted_join(exploded, frequent_tokens, ["token"])
        .groupBy("pattern")
        .agg(rarest_token)
    )


def _validate_patterns(
    candidates: DataFrame, baskets: DataFrame, min_confidence: float
) -> DataFrame:
    """Return the minimal candidate patterns that meet ``min_confidence`` over all ``baskets``.

    Only minimal patterns are counted. When one fails, it is dropped and its supersets are
    considered in the next iteration.
    """
    below_threshold = F.col("hits") / F.col("urls") < min_confidence
    while True:
        subset_pairs = _match_mined_rules(
            candidates.selectExpr("pattern AS tokens"), candidates
        )
        supersets = (
            subset_pairs.filter("pattern <> tokens")
            .selectExpr("tokens AS pattern")
            .distinct()
        )
        minimal = materialize(candidates.join(supersets, "pattern", "left_anti"))
        matched = _match_mined_rules(baskets, minimal).groupBy("pattern", "anchor")
        pattern_counts = ScratchTable(
            matched.agg(*_tallies()), failed=F.count_if(below_threshold)
        )
        if not pattern_counts.metrics["failed"]:
            return pattern_counts.rows
        candidates = materialize(
            candidates.join(
                pattern_counts.rows.filter(below_threshold), "pattern", "left_anti"
            )
        )


def mine_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_urls: int = MIN_URLS,
    basket_tokens: int = MAX_BASKET_TOKENS,
) -> DataFrame:
    """Mine all minimal blocking rules from rows with a ``url`` and a boolean ``blocked`` label.

    Returns each rule's token ``pattern``, ``anchor``, ``support`` (the fraction of all URLs that
    match and are blocked, at least ``min_urls`` of them) and ``confidence`` (the fraction of
    matching URLs that are blocked). Both metrics are computed over all URLs and all their tokens.

    FP-growth would enumerate all ``2**n`` subsets of the ``n`` tokens that a site's URLs share. For
    URLs with more than ``basket_tokens`` frequent tokens, patterns are instead extended one token
    at a time, pruning redundant ones. The result does not depend on ``basket_tokens``.

    Rows with a null in either column are ignored. A duplicate URL counts once, as blocked if any of
    its rows is blocked. If no URLs are blocked, no rules are returned.
    """
    urls = ScratchTable(_tokenize_labelled_urls(labelled), count=F.count("*"))
    num_urls = max(urls.metrics["count"], 1)
    min_hits = max(min_urls, math.ceil(min_support * num_urls))

    exploded = urls.rows.select("blocked", F.explode("tokens").alias("token"))
    frequent_tokens = materialize(
        exploded.groupBy("token").agg(*_tallies()).filter(F.col("hits") >= min_hits)
    )
    baskets = ScratchTable(
        _build_baskets(urls.rows, frequent_tokens, basket_tokens),
        short=F.count_if(~F.col("long")),
        long_blocked=F.count_if(F.col("long") & F.col("blocked")),
    )
    short_baskets = baskets.rows.filter("NOT long")
    patterns = _mine_fp_growth_patterns(
        short_baskets, baskets.metrics["short"], min_hits, min_confidence
    )
    if baskets.metrics["long_blocked"]:
        patterns = patterns.union(
            _mine_long_basket_patterns(baskets.rows, min_hits, min_confidence)
        )
    rules = _validate_patterns(
        _add_anchor_tokens(patterns, frequent_tokens), baskets.rows, min_confidence
    )
    metric_exprs = f"hits / {num_urls} AS support", "hits / urls AS confidence"
    return rules.selectExpr("pattern", "anchor", *metric_exprs)


def evaluate_rules(labelled: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Evaluate ``mined_rules`` against labelled URLs, ideally a held-out set.

    Returns one row with the number of distinct ``urls``, how many are ``blocked``, ``flagged`` by a
    rule or both (``caught``), and ``precision`` and ``recall``, which are null on division by zero.
    """
    urls = materialize(_tokenize_labelled_urls(labelled))
    flagged = (
        _match_mined_rules(urls, mined_rules)
        .selectExpr("url", "true AS flagged")
        .distinct()
    )
    predicates = {"urls": "true", "blocked": "blocked", "flagged": "flagged"}
    predicates["caught"] = "blocked AND flagged"
    counts = urls.join(flagged, "url", "left").selectExpr(
        *(f"count_if({predicate}) AS {name}" for name, predicate in predicates.items())
    )
    metric_exprs = (
        "try_divide(caught, flagged) AS precision",
        "try_divide(caught, blocked) AS recall",
    )
    return counts.selectExpr("*", *metric_exprs)


def _match_host_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``url`` to its matching host rules, using host suffixes as join keys."""
    rules = rules.select("rule", "verdict").dropna()
    rule_url = F.concat(F.lit("://"), "rule")
    rules = rules.withColumns(
        {"domain": extract_host(rule_url), "prefix": extract_path(rule_url)}
    )
    rules = ScratchTable(rules, labels=F.max(F.size(F.split("domain", r"\."))))
    depths = range(1, (rules.metrics["labels"] or 1) + 1)
    suffixes = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in depths))
    )
    parsed = urls.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    candidates = many_to_many_join(
        parsed.withColumn("domain", F.explode(suffixes)), rules.rows, ["domain"]
    )
    return candidates.filter(F.startswith("path", "prefix"))


def classify_urls(
    pages: DataFrame, host_rules: DataFrame, mined_rules: DataFrame, url: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``pattern``, and ``verdict``.

    ``host_rules`` has the schema returned by ``build_host_rules``. A rule matches its host and all
    subdomains if the URL path starts with the rule's path. The longest rule takes precedence, and
    blocking rules win ties. If no host rule matches, a URL is blocked if it contains all tokens of
    a mined rule; ``pattern`` is the match with the highest confidence, then the highest support.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. All rows and
    other columns are preserved; existing columns with an output name are overwritten. Very long
    URLs are classified on all their tokens. Empty input returns no rows.
    """
    urls = materialize(pages.select(url).toDF("url").dropna().distinct())
    host_match = F.struct(F.length("rule").alias("length"), "verdict", "rule").alias(
        "curated"
    )
    mined_match = F.struct("confidence", "support", "pattern").alias("learned")
    matches = [
        _match_host_rules(urls, host_rules).select("url", host_match),
        _match_mined_rules(
            urls.withColumn("tokens", tokenize_url("url")), mined_rules
        ).select("url", mined_match),
    ]
    best_match = F.struct(
        F.max("curated").alias("curated"), F.max("learned").alias("learned")
    )
    match_col = unique_column_name(pages, "found")
    url_matches = materialize(
        union_all(matches).groupBy("url").agg(best_match).toDF(url, match_col)
    )
    mined_verdict = F.when(F.col(f"{match_col}.learned").isNull(), ALLOW).otherwise(
        BLOCK
    )
    output_cols = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": F.col(f"{match_col}.curated.rule"),
        "pattern": F.array_join(f"{match_col}.learned.pattern", " "),
        "verdict": F.nvl(f"{match_col}.curated.verdict", mined_verdict),
    }
    # A shuffle hash join avoids sorting the pages. Adaptive execution handles skew from a hot URL.
    joined = pages.join(url_matches.hint("shuffle_hash"), url, "left")
    return (
        joined.select(*quoted_columns(pages), match_col)
        .withColumns(output_cols)
        .drop(match_col)
    )
