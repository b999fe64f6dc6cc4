"""Mine collocations: phrases that occur far more often than the counts of their parts predict.

Scoring a phrase requires the counts of all its prefixes, all its suffixes and its most frequent
extension. These come from a sort-merge instead of hash lookups. The counts for each n-gram length
form a stream, and all streams are sorted in *prefix order* and scanned together. Once the scan
passes a phrase, each shorter stream's cursor points at its prefix, and the next longer stream has
just passed its extensions. Repeating the merge in *suffix order*, with the words reversed, gives
the suffixes and left extensions.

The sorted streams are split into balanced range partitions, with cursor state carried across
partition boundaries. This avoids skew by spreading phrases that start with a very common word over
many tasks.

The layout follows Heafield et al., "Scalable modified Kneser-Ney language model estimation"
(2013).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.language_id import UNDETERMINED
from threadmill.llm.phrase_counts import frequent_phrases
from threadmill.operators.ranking import running_max, top_k
from threadmill.sources.scratch import materialize

MIN_COUNT = 100
MAX_WORDS = 5
SCORE_SCALE = 1000


def _merge_phrase_streams(
    counts: DataFrame, sort_key: Column, max_words: int, output_col: str
) -> DataFrame:
    """Merge the count streams of all n-gram lengths in ``sort_key`` order.

    Adds ``output_col`` with the counts of the key's prefixes of 0, 1, ... words. Updates
    ``extended`` to the maximum of its current value and the counts of the key's one-word extensions.

    Each phrase emits a start row at its key plus a space and an end row at its key plus ``!``.
    Since ``!`` sorts right after space and never occurs in a word, only the phrase's extensions
    fall between the two.
    """
    start_key = F.when(F.col("size") > 0, F.concat(sort_key, F.lit(" "))).otherwise("")
    stream = counts.withColumns(
        {"opening": start_key, "opens": F.explode(F.lit([True, False]))}
    )
    stream = stream.withColumn(
        "place",
        F.when(F.col("opens"), F.col("opening")).otherwise(
            F.concat(sort_key, F.lit("!"))
        ),
    )

    def build_entry(size: int, key: Column) -> Column:
        return F.when(
            F.expr(f"opens AND size = {size}"), F.struct(key.alias("key"), "count")
        )

    def get_prefix_key(size: int) -> Column:
        return F.concat(F.substring_index("opening", " ", size), F.lit(" "))

    prefix_cursors = {
        f"cursor_{n}": build_entry(n, F.col("opening")) for n in range(max_words)
    }
    extension_cursors = {
        f"passed_{n}": build_entry(n + 1, get_prefix_key(n))
        for n in range(1, max_words)
    }
    end_rows = running_max(
        stream, ["lang"], ["place"], **prefix_cursors, **extension_cursors
    ).filter("NOT opens")
    extension_counts = (
        F.expr(f"if({name}.key = opening, {name}.count, 0)")
        for name in extension_cursors
    )
    count_columns = {
        output_col: F.slice(
            F.array(*(f"{name}.count" for name in prefix_cursors)), 1, F.col("size")
        ),
        "extended": F.greatest("extended", *extension_counts),
    }
    return materialize(
        end_rows.withColumns(count_columns).select(*counts.columns, output_col)
    )


def _lowest_scoring_split() -> Column:
    """Return the lowest-scoring split's ``score``, position ``cut`` and counts ``l`` and ``r``."""

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(19, 0)")

    def score_split(position: Column) -> Column:
        left = F.col("heads")[position]
        right = F.col("tails")[F.col("size") - position]
        numerator = (
            to_decimal(F.col("count")) * to_decimal(F.col("heads")[0]) * SCORE_SCALE
        )
        score = F.call_function("div", numerator, to_decimal(left) * to_decimal(right))
        return F.struct(
            score.alias("score"),
            position.alias("cut"),
            left.alias("l"),
            right.alias("r"),
        )

    return F.array_min(
        F.transform(F.sequence(F.lit(1), F.col("size") - 1), score_split)
    )


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    absorb_percent: int = 100,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Score phrases of 2 to ``max_words`` words seen at least ``min_count`` times, per language.

    A-Z are lowercased, words are split on spaces and tabs, and phrases never span a line break or
    any of ``.,;:!?``. Overlapping occurrences are all counted.

    Returns ``lang``, ``phrase``, the phrase count ``a``, the language's total word count ``n``, and
    the lowest-scoring split: its word position ``cut``, the left and right part counts ``l`` and
    ``r``, and the ``score``, ``1000 * a * n / (l * r)``, computed exactly and rounded down. Ties go
    to the earliest split. A phrase is dropped if it is contained in a longer frequent phrase whose
    count is at least ``absorb_percent`` percent of its own.

    A null language becomes ``und``, null and empty texts contribute no words, invalid UTF-8 is
    decoded as replacement characters, and texts are never truncated. Rows are not deduplicated.
    Other columns are ignored, and empty input returns no rows.
    """
    if min_count < 1 or max_words < 2 or absorb_percent < 1:
        raise ValueError(
            "a phrase needs an occurrence and two words, and absorbing one a share"
        )
    language = F.nvl(F.col(lang).cast("string"), F.lit(UNDETERMINED))
    texts = docs.select(F.make_valid_utf8(language), F.make_valid_utf8(text)).toDF(
        "lang", "text"
    )
    counts = frequent_phrases(texts.dropna(), min_count, max_words)
    counts = materialize(counts.withColumn("extended", F.lit(0).cast("long")))
    reversed_phrase = F.array_join(F.reverse(F.split("phrase", " ")), " ")
    counts = _merge_phrase_streams(counts, F.col("phrase"), max_words, "heads")
    counts = _merge_phrase_streams(counts, reversed_phrase, max_words, "tails")
    retained_phrases = counts.filter(
        f"size >= 2 AND 100 * extended < {absorb_percent} * count"
    )
    return retained_phrases.withColumn("weakest", _lowest_scoring_split()).selectExpr(
        "lang", "phrase", "count AS a", "heads[0] AS n", "weakest.*"
    )


def top_collocations(collocations: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` per language, with their ``rank`` by score, then count, then phrase."""
    return top_k(collocations, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], k)
