"""Compute exact token counts with a two-tier map-side lookup.

The first tier is a broadcast table of token counts for the most frequent pre-tokens. The second is
a per-worker cache, which the tokenizer populates on a miss. No shuffle is needed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import (
    hash_spans,
    lengths_to_offsets,
    spans_to_strings,
    struct_array,
    encode_utf8,
)
from threadmill.llm.byte_bpe import ByteBpe
from threadmill.llm.lookup import HashTable
from threadmill.llm.tasks import with_kernel_columns

TABLE_ENTRIES = 1 << 16
SAMPLE_TEXTS = 2_000
SAMPLE_TEXT_BYTES = 8 << 10
# Token counts must fit in the table's one-byte values.
MAX_ENTRY_BYTES = 255


def build_token_count_cache(
    docs: DataFrame,
    tokenizer: ByteBpe,
    text: str = "text",
    entries: int = TABLE_ENTRIES,
    sample_texts: int = SAMPLE_TEXTS,
) -> HashTable:
    """Build a token count lookup table for up to ``entries`` pre-tokens, at 18 bytes per entry.

    Uses the most frequent pre-tokens in the first ``sample_texts`` texts of up to 8 kB, which reads
    little data and avoids a shuffle. The sample affects only performance, never the counts, so one
    table can be reused across corpora. If the first rows are not representative, pass a random
    sample as ``docs``.
    """
    eligible_docs = docs.filter(F.octet_length(text).between(1, SAMPLE_TEXT_BYTES))
    sample = [
        row[0]
        for row in eligible_docs.select(F.make_valid_utf8(text)).take(sample_texts)
    ]
    table = HashTable(entries, np.uint8)
    if sample:
        raw, offsets = encode_utf8(pa.array(sample))
        boundaries = tokenizer.cuts(raw, offsets)
        cacheable = np.flatnonzero(np.diff(boundaries) <= MAX_ENTRY_BYTES)
        starts = boundaries[cacheable]
        sizes = np.diff(boundaries)[cacheable]
        hashes = hash_spans(raw, starts, sizes)
        _, first_indices, frequencies = np.unique(
            hashes, return_index=True, return_counts=True
        )
        top_indices = first_indices[np.argsort(-frequencies, kind="stable")[:entries]]
        _, token_counts = tokenizer.encode_pre_tokens(
            spans_to_strings(raw, starts[top_indices], sizes[top_indices])
        )
        table.put(hashes[top_indices], token_counts)
    return table


def _count(tokenizer: ByteBpe, frequent: HashTable, texts: pa.Array) -> pa.Array:
    raw, offsets = encode_utf8(texts)
    boundaries = tokenizer.cuts(raw, offsets)
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    token_counts = frequent.get(hash_spans(raw, starts, sizes)).astype(np.int64)
    misses = np.flatnonzero(token_counts == 0)
    encode = tokenizer.encode_pre_tokens
    token_counts[misses] = tokenizer.cache.lengths(
        raw, starts[misses], sizes[misses], encode
    )
    token_offsets = lengths_to_offsets(token_counts)[
        np.searchsorted(boundaries, offsets)
    ]
    return struct_array(n_bytes=np.diff(offsets), n_tokens=np.diff(token_offsets))


def count_tokens(
    docs: DataFrame,
    tokenizer: ByteBpe,
    text: str = "text",
    frequent: HashTable | None = None,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the UTF-8 byte count and token count of each full text.

    ``frequent`` must come from ``build_token_count_cache`` with the same tokenizer; by default it
    is built from ``docs``. Null and empty texts count as 0, and invalid UTF-8 is counted as
    replacement characters. All rows, including duplicates, and all other columns are preserved;
    existing columns with an output name are overwritten. Empty input returns no rows.
    """
    kernel = partial(
        _count, tokenizer, frequent or build_token_count_cache(docs, tokenizer, text)
    )
    return with_kernel_columns(
        docs, F.make_valid_utf8(text), kernel, "n_bytes long, n_tokens long"
    )
