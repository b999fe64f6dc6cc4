"""Queries that run each corpus operator on its full table with the project's standard settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm import language_id, sentence_pieces
from threadmill.llm.byte_bpe import ByteBpe
from threadmill.llm.chat import digest_conversations, format_conversations
from threadmill.llm.collocations import mine_collocations, top_collocations
from threadmill.llm.decontamination import find_contamination
from threadmill.llm.line_dedup import remove_boilerplate
from threadmill.llm.near_duplicates import Similarity, group_near_duplicates
from threadmill.llm.neighbours import find_nearest_neighbours
from threadmill.llm.packing import pack, with_model_inputs
from threadmill.llm.spelling import group_variants, explode_words
from threadmill.llm.token_counts import count_tokens
from threadmill.llm.token_files import read_tokens, write_tokens
from threadmill.llm.url_filters import (
    build_host_rules,
    classify_urls,
    mine_rules,
    evaluate_rules,
)
from threadmill.sources.scratch import new_scratch_path
from threadmill.sources.tables import get_table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Curated URL rules. Each matches a host (including its subdomains) and a path prefix.
ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")
# Hold out a third of the labelled URLs from rule mining to evaluate the mined rules.
HOLDOUT_PREDICATE = "crc32(url) % 3 = 1"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` using its stored schema."""
    return spark.read.parquet(get_table_path(spark, data_dir, table_name).path)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a third (``held_out``) from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions = language_id.identify_language(
        docs, language_id.train(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the context ``limit``."""
    tokenizer = ByteBpe(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def encode_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode ``docs`` with SentencePiece and return ``doc_id, n_pieces, piece_ids, round_trip``."""
    model = sentence_pieces.PieceModel(
        resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    n_pieces = F.size("piece_ids").cast("long").alias("n_pieces")
    return sentence_pieces.encode(docs, model).select(
        "doc_id", n_pieces, "piece_ids", "round_trip"
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode back to its text."""
    return encode_pieces(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of embeddings whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines (those shared by many sources) from each document."""
    cleaned_docs = remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned_docs.select("doc_id", "text", "n_lines", "n_removed_lines")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, and hash the matching item ids."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents, marking the lowest ``doc_id`` in each group as ``kept``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, Similarity(threshold))


def classify_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify ``pages`` with the curated URL rules, falling back to mined rules.

    The fallback rules are mined from the training split (two thirds) of ``labels``.
    """
    curated_rules = build_host_rules(pages.sparkSession, ALLOWED_URLS, BLOCKED_URLS)
    mined_rules = mine_rules(labels.filter(f"NOT {HOLDOUT_PREDICATE}"))
    classified_pages = classify_urls(
        pages.select("page_id", "url"), curated_rules, mined_rules
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "pattern"
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using curated rules and rules mined from ``url_labels``."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "url_labels")
    )
    return classify_pages(*tables)


def evaluate_on_holdout(labels: DataFrame) -> DataFrame:
    """Evaluate the rules that ``classify_pages`` mines against the holdout split of ``labels``."""
    return evaluate_rules(
        labels.filter(HOLDOUT_PREDICATE),
        mine_rules(labels.filter(f"NOT {HOLDOUT_PREDICATE}")),
    )


def url_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision and recall of the mined URL rules on held-out ``url_labels``."""
    return evaluate_on_holdout(read_corpus_table(spark, data_dir, "url_labels"))


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations, then hash the turns and the text selected by the loss mask."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return digest_conversations(format_conversations(turns))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end_id: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and checksum the ids."""
    path = output_dir or new_scratch_path(spark, "tokens").path
    tokenizer = ByteBpe(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    write_tokens(
        read_corpus_table(spark, data_dir, "documents"), path, tokenizer, end_id
    )
    stored_tokens = read_tokens(spark, path, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    end_id: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences of up to 1,024 tokens and return each piece's placement."""
    tokenizer = ByteBpe(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack(docs, tokenizer, end_id, as_bytes=True).select(
        "*", F.inline("pieces")
    )
    crc_expr = "crc32(substring(ids, 4 * offset + 1, 4 * length)) AS ids_crc32"
    placement_cols = ("sequence_id", "offset", "tier", "step", "device")
    return pieces.selectExpr(
        "doc_id", "start", "length", crc_expr, "doc_tokens", *placement_cols
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    end_id: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into padded training sequences with position ids and labels."""
    tokenizer = ByteBpe(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_model_inputs(pack(docs, tokenizer, end_id), pad_id=end_id)


def document_collocations(
    spark: SparkSession, data_dir: str, k: int = 2000
) -> DataFrame:
    """Return the top ``k`` frequent phrases per language, ranked by association score."""
    top_k = top_collocations(
        mine_collocations(read_corpus_table(spark, data_dir, "documents")), k
    )
    return top_k.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant in the documents to its more frequent canonical form."""
    return group_variants(
        explode_words(read_corpus_table(spark, data_dir, "documents"))
    )
