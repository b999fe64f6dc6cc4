"""Remove boilerplate lines that occur on many different sites.

A line repeated within one site may be real content, while a line shared by many sites is typically
a cookie notice or a licence. HyperLogLog sketches estimate each line's distinct site count in one
aggregation, in which even the most common line produces one small row per task. Exact counts are
computed only for lines whose estimate is within the error margin of the threshold. Only built-in
Spark functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm.frames import document_key, materialize_ids, unique_column_name
from threadmill.operators.bloom import BloomFilter
from threadmill.operators.joins import (
    semi_join,
    many_to_many_join,
    salted_join,
    union_all,
)
from threadmill.operators.ranking import with_row_number
from threadmill.sources.scratch import ScratchTable, materialize

MIN_SITES = 5
SKETCH_BITS = 10
# Six standard errors of a sketch, relative to the count.
SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(1 << SKETCH_BITS)
TRIM_CHARACTERS = " \t\r\x0b\x0c"
SHINGLE_WORDS = 5
# Two texts that each share this fraction of their shingles have a Jaccard similarity >= 0.8.
NEAR_DUPLICATE_THRESHOLD = 8 / 9
ROUND_GROWTH_FACTOR = 32


def _lines(docs: DataFrame) -> DataFrame:
    """Explode ``id, text, origin`` rows into one row per non-blank line.

    Returns the ``line`` hash with its ``doc``, ``site``, ``position`` and length in ``bytes``.
    """
    keyed = docs.select(
        document_key("id", "text").alias("doc"),
        F.xxhash64("origin").alias("site"),
        "text",
    )
    exploded_lines = F.posexplode_outer(F.split("text", "\n")).alias("position", "line")
    lines = keyed.select("doc", "site", exploded_lines)
    lines = lines.withColumn("line", F.btrim("line", F.lit(TRIM_CHARACTERS))).filter(
        "line <> ''"
    )
    return lines.withColumns(
        {"bytes": F.octet_length("line"), "line": F.xxhash64("line")}
    )


def find_cross_site_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Return each ``line`` with at least ``min_sites`` distinct ``site`` values.

    ``lines`` should already be materialized.
    """
    error_margin = math.ceil(SKETCH_ERROR_MARGIN * min_sites)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS))
    line_stats = lines.groupBy("line").agg(
        estimate.alias("sites"), F.count("*").alias("occurrences")
    )
    is_candidate = (F.col("sites") >= min_sites - error_margin) & (
        F.col("occurrences") >= min_sites
    )
    line_stats = materialize(line_stats.filter(is_candidate).drop("occurrences"))
    is_certain = F.col("sites") >= min_sites + error_margin
    borderline = semi_join(
        lines.select("line", "site"), line_stats.filter(~is_certain).select("line")
    )
    exact_counts = borderline.groupBy("line").agg(
        F.count_distinct("site").alias("sites")
    )
    confirmed = exact_counts.filter(F.col("sites") >= min_sites)
    return materialize(line_stats.filter(is_certain).union(confirmed).select("line"))


def _with_shingles(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with its distinct ``shingles``. A text with too few words is one shingle."""
    tokenized = docs.withColumn(
        "words", F.expr(r"array_remove(split(lower(text), r'\s+'), '')")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1))
    )
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice("words", start, SHINGLE_WORDS))
    )
    return tokenized.withColumn("shingles", F.array_distinct(hashes)).drop(
        "text", "words"
    )


def _find_duplicate_candidates(
    docs: DataFrame, lines: DataFrame, shared_lines: DataFrame
) -> DataFrame:
    """Return each ``page`` (a text on a site) with over half its line bytes in ``shared_lines``.

    Each row includes the page's ``shingles`` and its blocking keys, ``traits``: the hashes of each
    shared line, of the set of shared lines and of the full text. Pages sort by their fraction of
    unshared content.
    """
    line_bytes = lines.selectExpr("doc", "bytes", "0 AS shared", "NULL AS line").union(
        shared_lines.selectExpr("doc", "0", "bytes", "line")
    )
    doc_stats = line_bytes.groupBy("doc").agg(
        F.expr("1 - sum(shared) / sum(bytes) AS own"),
        F.sort_array(F.collect_set("line")).alias("lines"),
    )
    mostly_shared = materialize(doc_stats.filter("own < 0.5"))
    texts = docs.select(
        document_key("id", "text").alias("doc"),
        F.xxhash64("origin").alias("site"),
        "text",
    )
    text_hashes = materialize_ids(mostly_shared.select("doc.text_hash"))
    candidates = texts.join(
        text_hashes, F.col("doc.text_hash") == F.col("text_hash"), "left_semi"
    )
    pages = _with_shingles(candidates).join(mostly_shared, "doc")
    blocking_keys = "concat(lines, array(xxhash64(lines), doc.text_hash)) AS traits"
    return materialize(
        pages.selectExpr("struct(own, doc, site) AS page", blocking_keys, "shingles")
    )


def _filter_unmatched_pages(
    pages: DataFrame, candidates: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Drop ``candidates`` that are near-duplicates of a lower-numbered ``original`` in ``pairs``."""
    originals = pages.selectExpr("number AS original", "shingles AS theirs")
    pairs = materialize(
        pairs.filter("original < number").select("number", "original").distinct()
    )
    joined = salted_join(pairs, originals, ["original"]).join(candidates, "number")
    min_overlap = NEAR_DUPLICATE_THRESHOLD * F.greatest(
        F.size("shingles"), F.size("theirs")
    )
    duplicates = joined.filter(
        F.size(F.array_intersect("shingles", "theirs")) >= min_overlap
    )
    return materialize(
        candidates.join(
            materialize_ids(duplicates.select("number").distinct()),
            "number",
            "left_anti",
        )
    )


def _select_prefix_shingles(page_shingles: DataFrame, pages: DataFrame) -> DataFrame:
    """Select each page's rarest shingles for prefix filtering.

    Any lower-numbered near-duplicate must contain at least one of them. A page with too many
    shingles absent from all lower-numbered pages gets no prefix, as it cannot be a duplicate.
    """
    aggregations = F.count("*").alias("pages"), F.min("number").alias("least")
    shingle_stats = materialize(
        page_shingles.groupBy("shingle").agg(*aggregations).filter("pages > 1")
    )
    min_overlap = F.ceil(NEAR_DUPLICATE_THRESHOLD * F.size("shingles")).alias("needed")
    exploded = pages.select(
        "number", min_overlap, F.explode("shingles").alias("shingle")
    )
    seen_earlier = salted_join(exploded, shingle_stats, ["shingle"]).filter(
        "least < number"
    )
    frequency_window = Window.partitionBy("number").orderBy(F.desc("pages"), "shingle")
    ranked = seen_earlier.withColumn("rank", F.row_number().over(frequency_window))
    return ranked.filter("rank >= needed").select("number", "shingle")


def _find_canonical_pages(pages: DataFrame) -> DataFrame:
    """Return the ``number`` of each page that has no lower-numbered near-duplicate.

    Most duplicates match the lowest-numbered page that shares one of their blocking keys. The
    remaining pages are compared with the pages containing their rarest shingles, in rounds of
    increasing size, until they match. This misses no near-duplicates and avoids an all-pairs
    comparison within large duplicate clusters.
    """
    blocking_keys = pages.selectExpr("number", "explode(traits) AS trait")
    first_per_block = materialize(
        blocking_keys.groupBy("trait").agg(F.min("number").alias("original"))
    )
    unmatched = _filter_unmatched_pages(
        pages,
        pages[["number", "shingles"]],
        salted_join(blocking_keys, first_per_block, ["trait"]),
    )
    page_shingles = pages.selectExpr("number", "explode(shingles) AS shingle")
    probes = ScratchTable(
        _select_prefix_shingles(page_shingles, unmatched), probes=F.count("*")
    )
    if not probes.metrics["probes"]:
        return unmatched.select("number")
    postings = materialize(
        semi_join(page_shingles, materialize(probes.rows.select("shingle").distinct()))
    )
    inverted_index = with_row_number(
        postings.withColumnRenamed("number", "original"), ["shingle"], ["original"]
    )
    round_expr = F.floor(F.log(float(ROUND_GROWTH_FACTOR), "rank"))
    inverted_index = ScratchTable(
        inverted_index.withColumn("round", round_expr), last=F.max("round")
    )
    for round_number in range(inverted_index.metrics["last"] + 1):
        active_probes = materialize(probes.rows.join(unmatched, "number", "left_semi"))
        if active_probes.isEmpty():
            break
        pairs = many_to_many_join(
            active_probes,
            inverted_index.rows.filter(F.col("round") == round_number),
            ["shingle"],
        )
        unmatched = _filter_unmatched_pages(pages, unmatched, pairs)
    return unmatched.select("number")


def _find_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Return the ``doc`` and ``site`` of each near-duplicate of a page that sorts earlier."""
    page_numbers = with_row_number(
        materialize(pages.select("page").distinct()), [], ["page"], "number"
    )
    numbered_pages = materialize(
        pages.join(page_numbers, "page").dropDuplicates(["page"])
    )
    duplicates = numbered_pages.join(
        _find_canonical_pages(numbered_pages), "number", "left_anti"
    )
    return materialize(duplicates.select("page.doc", "page.site"))


def _find_boilerplate_lines(
    docs: DataFrame, min_sites: int, spare_copies: bool
) -> DataFrame:
    """Return the ``doc`` and ``position`` of each line to remove from ``docs``."""
    lines = materialize(_lines(docs) if spare_copies else _lines(docs).drop("bytes"))
    cross_site_lines = find_cross_site_lines(lines, min_sites)
    if spare_copies:
        shared_lines = materialize(semi_join(lines, cross_site_lines))
        duplicates = _find_duplicate_pages(
            _find_duplicate_candidates(docs, lines, shared_lines)
        )
        deduplicated = salted_join(
            shared_lines, duplicates, ["doc", "site"], "left_anti"
        ).select("line", "site")
        lines = shared_lines
        cross_site_lines = find_cross_site_lines(materialize(deduplicated), min_sites)
    return semi_join(lines.select("doc", "position", "line"), cross_site_lines)


def _join_lines_to_remove(
    docs: DataFrame, removals: DataFrame, join_key: str
) -> DataFrame:
    """Left-join ``removals``, using a Bloom filter to avoid shuffling most unaffected texts."""
    table = ScratchTable(removals, docs=F.count("*"))
    text_hash = f"{join_key}.text_hash"
    bloom = BloomFilter.of(table.rows, text_hash, table.metrics["docs"])
    # A shuffle hash join built on the short position lists avoids sorting the texts.
    joined = bloom.sift(docs, text_hash).join(
        table.rows.hint("shuffle_hash"), join_key, "left"
    )
    return union_all([joined, bloom.rule_out(docs, text_hash)])


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    text: str = "text",
    site: str = "source",
    doc_id: str = "doc_id",
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from every text.

    Texts are split on line feeds, and lines are compared by a 64-bit hash after trimming
    whitespace. Blank lines are kept. Adds ``n_lines`` (before removal) and ``n_removed_lines``.

    By default, an article republished on many sites loses its lines in every copy. With
    ``spare_copies``, sites are recounted with near-duplicates excluded. Two texts of any length are
    near-duplicates if both consist mostly of cross-site lines and each shares at least
    ``NEAR_DUPLICATE_THRESHOLD`` of its shingles with the other. The one with the smaller fraction
    of unshared content still counts. The article is then preserved so that downstream deduplication
    can keep one copy, while a notice on otherwise distinct pages is removed even if it makes up
    most of each page.

    All rows with a null site count as one site. Null texts stay null, and null and empty texts have
    no lines. A text containing only boilerplate becomes empty. All rows are preserved, including
    duplicates and rows with null or non-unique ids. Other columns are preserved, except that
    existing columns with an output column's name are overwritten. Long texts are not truncated, and
    empty input produces empty output.
    """
    if min_sites < 2:
        raise ValueError(f"min_sites must be at least 2, got {min_sites}")
    key = document_key(doc_id, text)
    temp_col = unique_column_name(docs)
    removed_col = unique_column_name(docs, "removed")
    projected = docs.select(doc_id, text, site).toDF("id", "text", "origin")
    boilerplate = _find_boilerplate_lines(projected, min_sites, spare_copies)
    removals = (
        boilerplate.groupBy("doc")
        .agg(F.collect_set("position"))
        .toDF(temp_col, removed_col)
    )
    joined = _join_lines_to_remove(
        docs.withColumn(temp_col, key), removals, temp_col
    ).withColumn(temp_col, F.split(text, "\n"))
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(temp_col) - 1), removed_col
    )
    cleaned = F.array_join(
        F.transform(kept_positions, lambda position: F.col(temp_col)[position]), "\n"
    )
    return joined.withColumns(
        {
            text: F.when(F.col(removed_col).isNull(), F.col(text)).otherwise(cleaned),
            "n_lines": F.when(F.col(text) != "", F.size(temp_col))
            .otherwise(0)
            .cast("long"),
            "n_removed_lines": F.zeroifnull(F.array_size(removed_col)).cast("long"),
        }
    ).drop(temp_col, removed_col)
