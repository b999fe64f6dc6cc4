"""Detect benchmark contamination in a corpus with a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles, and a document can contain the window
only if it contains all of them. With shingles ordered by ascending corpus frequency, the prefix
that a document must match is therefore the single rarest shingle. Documents are joined to these
prefixes, length and position filters discard candidates where the window would not fit, and the
remaining candidates are verified word for word.

Only built-in Spark functions are used, and full texts are never shuffled. The first scan records
matching shingles only, to count their frequency. The second tokenizes just the documents that
contain a prefix and emits only the few words around each match. Common benchmark phrases therefore
add no text to the shuffle.
"""

from __future__ import annotations

import math
import string
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.frames import document_key, materialize_ids, unique_column_name
from threadmill.operators.bloom import BloomFilter
from threadmill.operators.joins import (
    semi_join,
    many_to_many_join,
    salted_join,
    union_all,
)
from threadmill.sources.scratch import ScratchTable, materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
SHINGLES_PER_SCAN = 4_000_000
# Matches every ASCII character except digits and a-z. Applied after lowercasing A-Z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    lowercased = F.translate(
        F.nvl(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.array_remove(F.split(lowercased, SEPARATORS), "")


def _starts(length: Column, size: Column | str) -> Column:
    """Explode the 0-based positions where ``size`` words fit in ``length``, or null if none."""
    last_start = length - (F.col(size) if isinstance(size, str) else size)
    return F.explode_outer(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))


def _extract_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows of each ``item_id`` as ``passage`` word arrays."""
    items = items.select("item_id", words("text").alias("words"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    exploded = items.withColumn("start", _starts(F.size("words"), "length")).filter(
        "length > 0"
    )
    return exploded.selectExpr(
        "item_id", "slice(words, start + 1, length) AS passage"
    ).distinct()


def _extract_shingles(windows: DataFrame) -> DataFrame:
    """Return the ``shingle`` hashes of each ``passage``, with their ``size`` and ``offset``."""
    size = F.least(F.size("passage"), F.lit(SHINGLE_WORDS))
    passages = windows.select("passage").distinct().withColumn("size", size)
    exploded = passages.withColumn("offset", _starts(F.size("passage"), "size"))
    return exploded.withColumn(
        "shingle", F.expr("xxhash64(slice(passage, offset + 1, size))")
    )


def _scan_for_shingles(
    docs: DataFrame, wanted: DataFrame, sizes: list[int], window_words: int
) -> DataFrame:
    """Find every occurrence of a ``wanted`` shingle, with the ``context`` a window could cover.

    Each document also gets exactly one row flagged ``first``, whether or not it matches a shingle.
    """
    tokenized = docs.select("doc", words("text").alias("words"))
    with_sizes = tokenized.withColumn("size", F.explode(F.lit(sizes)))
    exploded = with_sizes.withColumn("position", _starts(F.size("words"), "size"))
    hashed = exploded.withColumn(
        "own", F.expr("xxhash64(slice(words, position + 1, size))")
    )
    joined = hashed.join(F.broadcast(wanted), F.col("own") == F.col("shingle"), "left")
    context_radius = f"if(size < {SHINGLE_WORDS}, 0, {window_words} - size)"
    annotated = joined.withColumns(
        {
            "first": F.expr(f"size = {sizes[0]} AND nvl(position, 0) = 0"),
            "lead": F.expr(f"least(position, {context_radius})"),
        }
    )
    context = f"slice(words, position - lead + 1, lead + size + {context_radius})"
    return annotated.filter("first OR shingle IS NOT NULL").selectExpr(
        *("doc", "size(words) AS n_words", "first", "shingle", "position", "lead"),
        f"if(shingle IS NULL, NULL, array_join({context}, ' ')) AS context",
    )


def _build_chunked_scans(
    docs: DataFrame,
    wanted: ScratchTable,
    sizes: list[int],
    window_words: int,
    per_scan: int,
) -> list[DataFrame]:
    """Build one scan per chunk of ``wanted`` shingles to bound the broadcast size."""
    num_chunks = max(1, math.ceil(wanted.metrics["shingles"] / per_scan))
    shingles = wanted.rows.select("shingle")
    chunk_id = F.pmod("shingle", F.lit(num_chunks))
    return [
        _scan_for_shingles(docs, shingles.filter(chunk_id == i), sizes, window_words)
        for i in range(num_chunks)
    ]


def _select_rarest_shingles(shingles: DataFrame, sightings: DataFrame) -> DataFrame:
    """Select the rarest ``shingle`` of each ``passage``, with its ``offset`` and ``count``.

    Passages whose rarest shingle does not occur in the corpus are dropped.
    """
    counts = materialize(sightings.groupBy("shingle").count())
    with_counts = salted_join(shingles, counts, ["shingle"], "left").fillna(
        {"count": 0}
    )
    rarest = with_counts.groupBy("passage").agg(
        F.min(F.struct("count", "shingle", "offset")).alias("it")
    )
    return materialize(rarest.filter("it.count > 0").select("passage", "it.*"))


def _filter_candidate_docs(
    docs: DataFrame, sightings: DataFrame, wanted: ScratchTable
) -> DataFrame:
    """Keep the ``docs`` that contain a ``wanted`` shingle, plus Bloom filter false positives."""
    key = F.xxhash64("doc").alias("key")
    matched_keys = semi_join(sightings, wanted.rows.select("shingle")).select(key)
    bloom = BloomFilter.of(matched_keys, "key", wanted.metrics["sightings"] or 0)
    return bloom.sift(docs.select("*", key), "key")


def _verify_matches(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each exact match of a ``passage`` in a ``doc``, with its ``start`` word position."""
    candidates = many_to_many_join(occurrences, prefixes, ["shingle"])
    length_filter = "n_words >= size(passage)"
    position_filter = "position - offset BETWEEN 0 AND n_words - size(passage)"
    exact_match = "slice(split(context, ' '), greatest(lead - offset, 0) + 1, size(passage)) = passage"
    matches = (
        candidates.filter(length_filter).filter(position_filter).filter(exact_match)
    )
    return materialize(
        matches.selectExpr("doc", "position - offset AS start", "passage")
    )


def _aggregate_hits(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute ``n_hit``, ``item_ids`` and the merged ``spans`` for each ``doc`` with hits."""
    span = F.struct("start", F.size("passage").alias("length"))
    hits_by_doc = (
        many_to_many_join(hits, windows, ["passage"])
        .groupBy("doc")
        .agg(
            F.collect_set(span).alias("spans"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    hit_positions = (
        "flatten(transform(spans, s -> sequence(s.start, s.start + s.length - 1)))"
    )
    coverage = hits_by_doc.withColumn(
        "hit", F.sort_array(F.array_distinct(F.expr(hit_positions)))
    )
    coverage = coverage.withColumn(
        "after", F.transform("hit", lambda position: position + 1)
    )
    starts = F.array_except("hit", "after")
    ends = F.array_except("after", "hit")
    return coverage.select(
        "doc",
        F.size("hit").alias("n_hit"),
        F.sort_array("item_ids").alias("item_ids"),
        F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans"),
    )


def _search_benchmark_windows(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shingles_per_scan: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Search ``doc, text`` rows and return their word counts, their hits and the windows."""
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, got {window_words}")
    windows = materialize(_extract_windows(benchmark, window_words))
    shingles = ScratchTable(_extract_shingles(windows), sizes=F.collect_set("size"))
    unique_shingles = ScratchTable(
        shingles.rows.select("shingle").distinct(), shingles=F.count("*")
    )
    sizes = sorted(shingles.metrics["sizes"]) or [SHINGLE_WORDS]
    build_scans = partial(
        _build_chunked_scans,
        sizes=sizes,
        window_words=window_words,
        per_scan=shingles_per_scan,
    )
    columns = ("doc", "n_words", "first", "shingle")
    first_pass = [
        materialize(scan.select(*columns))
        for scan in build_scans(docs, unique_shingles)
    ]
    shingle_matches = (
        union_all(first_pass).filter("shingle IS NOT NULL").select("doc", "shingle")
    )

    prefixes = _select_rarest_shingles(shingles.rows, shingle_matches)
    metrics = {"shingles": F.count("*"), "sightings": F.sum("count")}
    rarest = ScratchTable(prefixes.select("shingle", "count").distinct(), **metrics)
    second_pass = build_scans(
        _filter_candidate_docs(docs, shingle_matches, rarest), rarest
    )
    occurrences = union_all(
        materialize(scan.filter("shingle IS NOT NULL")) for scan in second_pass
    )
    hits = _verify_matches(occurrences.drop("first"), prefixes.drop("count"))
    return first_pass[0].filter("first").select("doc", "n_words"), hits, windows


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
    doc_id: str = "doc_id",
    shingles_per_scan: int = SHINGLES_PER_SCAN,
) -> DataFrame:
    """Report each document's overlap with the ``item_id, text`` rows of ``benchmark``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A
    document word is a hit if it lies within an occurrence of a window. Returns the id, ``n_words``,
    ``n_hit``, the sorted ``item_ids`` of matching items, and the hit ``spans`` as half-open ranges
    of 0-based word positions.

    Each scan broadcasts up to roughly ``shingles_per_scan`` hashes, so larger benchmarks require
    additional scans.

    Null and empty texts have no words in either input. An item with a null id produces hits but is
    not listed, and duplicate items count once. Every document row produces one output row for its
    own text, including duplicate rows and rows with null or non-unique ids. Long texts are not
    truncated. Other columns are ignored. Empty ``docs`` produce no rows, and an empty benchmark
    produces no hits.
    """
    keyed = docs.select(document_key(doc_id, text), text).toDF("doc", "text")
    word_counts, hits, windows = _search_benchmark_windows(
        keyed, benchmark, window_words, shingles_per_scan
    )
    return word_counts.join(_aggregate_hits(hits, windows), "doc", "left").select(
        F.col("doc.id").alias(doc_id),
        F.col("n_words").cast("long"),
        F.zeroifnull("n_hit").cast("long").alias("n_hit"),
        *(F.nvl(name, F.array()).alias(name) for name in ("item_ids", "spans")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` whose text contains a benchmark window, preserving all columns.

    See ``find_contamination`` for windows and edge cases. Texts are identified by a 64-bit hash.
    """
    keyed = docs.select(F.xxhash64(text), text).toDF("doc", "text")
    _, hits, _ = _search_benchmark_windows(
        keyed, benchmark, window_words, SHINGLES_PER_SCAN
    )
    join_key = unique_column_name(docs)
    contaminated_hashes = materialize_ids(
        hits.select(F.col("doc").alias(join_key)).distinct()
    )
    return docs.join(
        contaminated_hashes, F.xxhash64(text) == F.col(join_key), "left_anti"
    )
