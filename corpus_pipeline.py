"""Pipeline that turns raw documents into a clean, deduplicated corpus of SentencePiece token ids.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. Its result is written to Parquet and read back, so losing an executor never requires
recomputing more than part of one stage.

Every stage processes texts without truncation and returns empty output for empty input. All stages
except the last pass extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm import language_id
from threadmill.llm.decontamination import drop_contaminated
from threadmill.llm.frames import quoted_columns
from threadmill.llm.line_dedup import remove_boilerplate
from threadmill.llm.near_duplicates import drop_near_duplicates
from threadmill.llm.queries import encode_pieces, read_corpus_table
from threadmill.sources.scratch import new_scratch_path, scratch_scope

log = logging.getLogger(__name__)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous.

    The language model is trained on the distinct labeled texts. If there are none, the ambiguity
    check is skipped: every text containing a letter is kept and a warning is logged. Null and empty
    texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    model = language_id.train(docs)
    if not model.languages:
        log.warning(
            "no text has a language label, so only texts without a letter are dropped"
        )
        return docs.filter(language_id.has_letter("text"))
    scored_df = language_id.identify_language(
        docs.selectExpr("struct(*) AS doc", "text"), model
    )
    is_rejected = (
        scored_df.lang_pred == language_id.UNDETERMINED
    ) | scored_df.ambiguous
    return scored_df.filter(~is_rejected).select("doc.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contained nothing else.

    An article syndicated across many sources is not boilerplate: the next stage deduplicates it.
    Null sources count as a single source, so neither they nor duplicate rows inflate a line's
    source count. Null and empty texts pass through unchanged, and ``n_chars`` is recomputed.
    """
    passthrough_struct = F.struct(quoted_columns(docs.drop("text")))
    nested_df = docs.select("doc_id", "source", "text", passthrough_struct.alias("doc"))
    cleaned_df = remove_boilerplate(nested_df, spare_copies=True)
    cleaned_df = cleaned_df.filter("n_removed_lines = 0 OR text RLIKE r'\\S'")
    flat_df = cleaned_df.select("doc.*", "text").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return flat_df.select(quoted_columns(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate group.

    Exact duplicate rows are reduced to one. Null and blank texts are never matched with other
    documents, nor are rows whose id is null or is shared by different texts.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Matching uses only the text, so duplicate rows are either all kept or all dropped. Null and
    empty texts are kept. If the benchmark is empty, nothing is dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def to_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode back to the original text.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty
    texts produce no token ids.
    """
    return encode_pieces(docs)


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("sentence_pieces", to_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name).path
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
