"""Language identification using error-correcting output codes.

Each language has a codeword of +1/-1 values. One linear classifier over hashed byte n-grams
predicts each code position, and a text is assigned the language whose codeword has the lowest
weighted loss. Codewords differ in half of their positions, so a few classifier errors are
tolerated.

See Dietterich and Bakiri, "Solving multiclass learning problems via error-correcting output codes"
(1995), and Escalera, Pujol and Radeva, "Loss-weighted decoding for error-correcting output coding"
(2008).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm.arrays import binary_array, struct_array, encode_utf8
from threadmill.llm.tasks import with_kernel_columns
from threadmill.operators.ranking import top_k
from threadmill.sources.scratch import materialize

UNDETERMINED = "und"
TRAINING_ROWS = 3_000
MIN_MARGIN = 0.1

NGRAM_BYTES = (1, 2, 3)
FEATURE_BITS = 12
FEATURES = 1 << FEATURE_BITS
NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
MAX_EXHAUSTIVE_LANGUAGES = 6
RIDGE = 0.3
SOLVER_STEPS = 30
SHARPNESS = 4.0

# Lowercase A-Z, map ASCII non-letters to 0, and leave multi-byte characters unchanged.
_FOLDING = bytes(b if b >= 0x80 or chr(b).isalpha() else 0 for b in range(256)).lower()


def has_letter(text: str) -> Column:
    """Check whether a text contains a letter in any script. Texts without one have no language."""
    return F.col(text).rlike(r"\p{L}")


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: exhaustive for a few languages, otherwise Hadamard."""
    if num_languages <= 1:
        return np.ones((num_languages, 1))
    if num_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        return np.array(
            [(1, *rest) for rest in product((-1, 1), repeat=num_languages - 1)][:-1]
        ).T
    positions = np.arange(1, 1 << (num_languages - 1).bit_length())
    return np.where(
        np.bitwise_count(np.arange(num_languages)[:, None] & positions) % 2, -1, 1
    )


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative hashed n-gram frequencies."""
    # Padding prevents n-grams from crossing text boundaries.
    padding = " " * max(NGRAM_BYTES)
    raw, offsets = encode_utf8(
        pc.binary_join_element_wise(padding, texts.cast(pa.string()), "")
    )
    normalized = raw.translate(_FOLDING) + bytes(4)
    byte_windows = np.ndarray(len(raw), "<u4", normalized, strides=(1,)).copy()
    row_starts = np.repeat(np.arange(len(texts)) * FEATURES, np.diff(offsets))
    counts = np.zeros(len(texts) * FEATURES, np.int64)
    for size in NGRAM_BYTES:
        buckets = (
            byte_windows << 32 - 8 * size >> 8
        ) * NGRAM_MULTIPLIER >> 32 - FEATURE_BITS
        np.add.at(counts, row_starts + buckets, 1)
    frequencies = counts.reshape(-1, FEATURES).astype(np.float32)
    # N-grams without a letter hash to bucket 0 and carry no language signal.
    frequencies[:, 0] = 0
    frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    return np.sqrt(frequencies, out=frequencies)


@dataclass(frozen=True)
class LanguageModel:
    """The ``code`` matrix for ``languages`` and the ``weights`` of one classifier per position.

    ``trust`` holds the loss weight of each classifier for each language, proportional to the
    classifier's training accuracy on that language.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def losses(self, outputs: np.ndarray) -> np.ndarray:
        """Compute the weighted exponential loss of each row of classifier outputs per codeword."""
        pos_weights = self.trust * (self.code > 0)
        neg_weights = self.trust * (self.code < 0)
        return np.exp(-outputs) @ pos_weights.T + np.exp(outputs) @ neg_weights.T

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language scores as a softmax over the scaled negative losses."""
        losses = self.losses(ngram_features(texts).astype(np.float64) @ self.weights)
        odds = np.exp(
            SHARPNESS * (losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        )
        return odds / odds.sum(axis=1, keepdims=True)


def _ridge_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit ridge weights for all columns of ``targets`` at once using conjugate gradients."""
    residual = features.T @ targets.astype(np.float32)
    weights = np.zeros_like(residual)
    direction = residual.copy()
    tiny = np.finfo(np.float32).tiny
    for _ in range(SOLVER_STEPS):
        matvec = features.T @ (features @ direction) + RIDGE * direction
        residual_norm_sq = (residual**2).sum(axis=0)
        step_size = residual_norm_sq / ((direction * matvec).sum(axis=0) + tiny)
        weights += step_size * direction
        residual -= step_size * matvec
        direction = (
            residual + (residual**2).sum(axis=0) / (residual_norm_sq + tiny) * direction
        )
    return weights.astype(np.float64)


def _serialize_features(texts: pa.Array) -> pa.Array:
    features = ngram_features(texts)
    offsets = np.arange(len(texts) + 1) * FEATURES * features.itemsize
    return struct_array(features=binary_array(features, offsets))


def _select_smallest_hashes(keys: DataFrame, share: int) -> DataFrame:
    """Select the ``share`` smallest hashes per language, ranking at most about twice that many.

    A hash's level is the bit length of its offset from the minimum possible hash, so each level
    holds about as many hashes as all lower levels combined. The cumulative counts determine exactly
    which levels must be ranked.
    """
    with_levels = keys.withColumn(
        "level", F.length(F.bin(F.col("key").bitwiseXOR(-(2**63))))
    )
    count_below = F.sum("count").over(
        Window.partitionBy("lang").orderBy("level")
    ) - F.col("count")
    counts = (
        with_levels.groupBy("lang", "level").count().withColumn("lower", count_below)
    )
    # Safe to broadcast: at most 64 levels per language, and no more languages than training rows.
    required_levels = F.broadcast(counts.filter(F.col("lower") < share))
    candidates = with_levels.join(required_levels, ["lang", "level"], "left_semi")
    return top_k(candidates, ["lang"], ["key"], share).select("lang", "key")


def _sample_training_data(labelled: DataFrame, max_rows: int) -> pa.Table:
    """Featurize each language's distinct texts with the smallest hashes, up to ``max_rows`` total."""
    keyed = labelled.filter(has_letter("text")).withColumn(
        "key", F.xxhash64("lang", "text")
    )
    keys = materialize(keyed.select("lang", "key").distinct())
    num_languages = keys.select("lang").distinct().count()
    if num_languages > max_rows:
        raise ValueError(
            f"{max_rows} training rows are too few for {num_languages} languages"
        )
    sampled_keys = _select_smallest_hashes(keys, max_rows // max(num_languages, 1))
    texts = keyed.join(
        F.broadcast(sampled_keys), sampled_keys.columns, "left_semi"
    ).distinct()
    featurized = with_kernel_columns(
        texts, F.col("text"), _serialize_features, "features binary"
    )
    return featurized.drop("text").toArrow().sort_by("key")


def train(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_rows: int = TRAINING_ROWS,
) -> LanguageModel:
    """Fit a model on a sample of at most ``max_rows`` full texts, using 16 kB of features each.

    The sample is stratified with an equal quota per language and depends only on the set of texts
    and labels. Duplicate rows and rows with a null label or no letters therefore have no effect.
    If there are no usable rows, the model has no languages.
    """
    labelled = docs.select(
        F.col(text).alias("text"), F.col(label).cast("string").alias("lang")
    )
    sample = _sample_training_data(labelled.filter("lang IS NOT NULL"), max_rows)
    languages, label_ids = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32)
    features = features.reshape(-1, FEATURES)
    code = build_codewords(len(languages))
    weights = _ridge_regression(features, code[label_ids])
    num_correct = np.ones(code.shape)
    np.add.at(
        num_correct,
        label_ids,
        (features @ weights.astype(np.float32)) * code[label_ids] > 0,
    )
    loss_weights = num_correct / num_correct.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(languages.tolist()), code, weights, loss_weights)


def _predict(model: LanguageModel, min_margin: float, texts: pa.Array) -> pa.Array:
    is_scorable = texts.is_valid().to_numpy(zero_copy_only=False) & bool(
        model.languages
    )
    # Prepend two zero scores for "undetermined" so that there is always a best and a runner-up.
    scores = np.hstack(
        [np.zeros((len(texts), 2)), model.scores(texts) * is_scorable[:, None]]
    )
    runner_up, best = np.sort(scores, axis=1)[:, -2:].T
    labels = pa.array([UNDETERMINED, UNDETERMINED, *model.languages])
    return struct_array(
        lang_pred=labels.take(scores.argmax(axis=1)),
        score=best,
        ambiguous=is_scorable & (best - runner_up < min_margin),
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A prediction is ambiguous if the runner-up scores within ``min_margin``. Ties go to the language
    that sorts first. Long texts are not truncated. Null texts and texts without letters get
    ``und``, 0 and false, as do all texts if the model has no languages. All rows and columns are
    preserved, except that existing columns with an output column's name are overwritten. Empty
    input produces empty output.
    """
    valid_text = F.when(has_letter(text), F.col(text))
    schema = "lang_pred string, score double, ambiguous boolean"
    return with_kernel_columns(
        docs, valid_text, partial(_predict, model, min_margin), schema
    )
