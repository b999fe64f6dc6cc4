"""Tests for language identification: error-correcting codes, held-out accuracy and edge cases."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    collect_dicts,
    store,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows, sample_dir
from threadmill.llm import language_id
from threadmill.llm.language_id import (
    LanguageModel,
    build_codewords,
    identify_language,
    ngram_features,
    train,
)
from threadmill.llm.queries import document_languages, read_corpus_table

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcde", "bb": "fghij", "cc": "klmno", "dd": "pqrst", "ee": "äöüßé"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, random_text(rng, 60, ALPHABETS[lang]), lang)
        for n in range(30)
        for lang in ALPHABETS
    ]
    return train(
        documents(spark, [*rows, (1, None, "zz"), (2, "123", "zz"), (3, "abc", None)])
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 20, 100])
def test_hamming_distance_exceeds_half_the_codeword_length(languages):
    codewords = build_codewords(languages)
    assert (
        min((a != b).sum() for a, b in combinations(codewords, 2)) * 2
        > codewords.shape[1]
    )


def test_decoding_corrects_classifier_errors():
    codewords = build_codewords(6)
    decoder = LanguageModel(
        tuple("abcdef"), codewords, np.empty(0), np.ones(codewords.shape)
    )
    outputs = codewords * np.where(np.arange(codewords.shape[1]) < 7, -1, 1)
    assert decoder.losses(outputs).argmin(axis=1).tolist() == list(range(6))


def test_features_are_independent_of_other_texts_in_batch():
    texts = pa.array(["abc", "", "d", None, "ÉÈ ok"])
    unbatched_features = np.vstack(
        [ngram_features(texts[n : n + 1]) for n in range(len(texts))]
    )
    assert (ngram_features(texts) == unbatched_features).all()


def test_held_out_accuracy_is_high_without_label_leakage(spark, tmp_path):
    sf_dir = sample_dir("sf0.01")
    docs = read_corpus_table(spark, sf_dir, "documents")
    predictions_df = document_languages(spark, sf_dir)
    rows = collect_dicts(predictions_df.join(docs.select("doc_id", "lang"), "doc_id"))
    assert all(
        r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows
    )
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows if r["held_out"]]) > 0.98
    assert all(0 <= row["score"] <= 1 for row in rows)

    mislabeled_df = docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    )
    rerun_df = document_languages(spark, store(tmp_path, documents=mislabeled_df))
    assert collect_sorted_rows(rerun_df, "doc_id", "lang_pred") == collect_sorted_rows(
        predictions_df, "doc_id", "lang_pred"
    )


def _reference_scores(model, text):
    """Compute each language's score naively, one n-gram and one codeword position at a time."""
    normalized = re.sub(rb"[^a-z\x80-\xff]", b"\0", f"   {text}   ".encode().lower())
    ngrams = [
        normalized[i : i + size]
        for size in (1, 2, 3)
        for i in range(len(normalized) - 3)
    ]
    values = [int.from_bytes(ngram.rjust(3, b"\0"), "little") for ngram in ngrams]
    counts = Counter(
        value * int(language_id.NGRAM_MULTIPLIER) % 2**32 >> 20 for value in values
    )
    del counts[0]
    outputs = sum(
        math.sqrt(n / counts.total()) * model.weights[bucket]
        for bucket, n in counts.items()
    )
    raw_scores = {}
    for lang, codeword, loss_weights in zip(
        model.languages, model.code, model.trust, strict=True
    ):
        loss = sum(
            w * math.exp(-s * o)
            for s, w, o in zip(codeword, loss_weights, outputs, strict=True)
        )
        raw_scores[lang] = math.exp(-language_id.SHARPNESS * loss)
    return {
        lang: value / sum(raw_scores.values()) for lang, value in raw_scores.items()
    }


def test_predictions_match_reference_implementation(spark, model):
    rng = random.Random(2)
    alphabet = "".join(ALPHABETS.values()) + "ABC1."
    texts = [
        random_text(rng, 1 + n % 30, "".join(rng.sample(alphabet, 9)))
        for n in range(90)
    ]
    for row in collect_dicts(
        identify_language(documents(spark, list(enumerate(texts))), model)
    ):
        scores = _reference_scores(model, row["text"])
        second_best, best = sorted(scores.values())[-2:]
        assert row["score"] == pytest.approx(best, abs=1e-5) == scores[row["lang_pred"]]
        assert row["ambiguous"] == (best - second_best < language_id.MIN_MARGIN)


def test_many_duplicates_and_null_texts_do_not_change_model(spark):
    rng = random.Random(3)
    rows = [
        (n, random_text(rng, 20, ALPHABETS[lang]), lang)
        for n in range(30)
        for lang in ALPHABETS
    ]
    docs = documents(spark, rows).select("text", "lang")
    noise_df = spark.range(600_000).select(
        F.when(F.col("id") % 2 == 0, rows[0][1]), F.lit("aa")
    )
    baseline_model = train(docs, max_rows=100)
    noisy_model = train(docs.union(noise_df), max_rows=100)
    assert noisy_model.languages == tuple(ALPHABETS)
    assert noisy_model.weights == pytest.approx(baseline_model.weights)


@pytest.mark.parametrize("share", [1, 100])
def test_selects_smallest_hashes_without_ranking_all_rows(spark, monkeypatch, share):
    def spy_top_k(df, *args):
        ranked_counts.append(df.count())
        return original_top_k(df, *args)

    ranked_counts = []
    original_top_k = language_id.top_k
    monkeypatch.setattr(language_id, "top_k", spy_top_k)
    boundary_rows = [("bb", key) for key in (-(2**63), 1 - 2**63, -1, 0, 2**63 - 1)]
    majority_df = spark.range(50_000).selectExpr("'aa' AS lang", "xxhash64(id) AS key")
    keys_df = majority_df.union(make_df(spark, "lang string, key long", boundary_rows))
    assert (
        collect_sorted_rows(language_id._select_smallest_hashes(keys_df, share))
        == collect_sorted_rows(majority_df)[:share] + boundary_rows[:share]
    )
    assert ranked_counts[0] <= 3 * share + len(boundary_rows)


def test_scores_full_text_and_flags_even_mix_as_ambiguous(spark, model):
    rng = random.Random(1)
    skewed_text = (
        random_text(rng, 2_000, ALPHABETS["aa"])
        + " "
        + random_text(rng, 200_000, ALPHABETS["cc"])
    )
    mixed_text = (
        random_text(rng, 5_000, ALPHABETS["aa"])
        + " "
        + random_text(rng, 5_000, ALPHABETS["bb"])
    )
    skewed_row, mixed_row = collect_dicts(
        identify_language(documents(spark, [(1, skewed_text), (2, mixed_text)]), model)
    )
    assert (skewed_row["lang_pred"], skewed_row["ambiguous"]) == ("cc", False)
    assert mixed_row["ambiguous"] and mixed_row["lang_pred"] in ("aa", "bb")


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "score", "lang_pred", "features"
    )
    rows = collect_dicts(identify_language(docs, model))
    assert model.languages == tuple(ALPHABETS) and len(rows) == len(edge_case_rows())
    for row in rows:
        has_letter = any(char.isalpha() for char in row["text"] or "")
        assert row["lang_pred"] in (ALPHABETS if has_letter else ["und"])
        assert (row["score"] > 0, row["features"]) == (has_letter, "mine")


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "abc", "aa")] * 2, ("aa", 1.0))]
)
def test_model_with_zero_or_one_language(spark, rows, expected):
    model = train(documents(spark, rows))
    predictions_df = identify_language(documents(spark, [(1, "x")]), model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [expected]
    assert identify_language(documents(spark, []), model).isEmpty()
