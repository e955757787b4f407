"""Tests that the baseline is exact and the mixing model is normalized and fits held-out text."""

import dataclasses
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm import context_mixing, lm_scoring, queries
from carelake.llm.context_mixing import ContextConfig
from tests.helpers import collect_by_key, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    ascii_lower,
    prose,
    words_of,
)

TRAINING_TEXTS = [*map(prose, range(400)), *EDGE_CASE_TEXTS]
CONTEXTS = ContextConfig()


def reference_tokenize(text):
    return [*words_of(ascii_lower(text)), None]


def assert_baseline(row, text, counts):
    tokens = reference_tokenize(text)
    total = counts.total() + 0.5 * (len(counts) + 1)
    assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), counts.total())
    assert row["n_known"] == sum(token in counts for token in tokens)
    expected = sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
    assert row["base_score"] == pytest.approx(expected, rel=1e-11)


def bits_per_byte(mixer, texts):
    stream, offsets = context_mixing.to_byte_stream(pa.array(texts))
    bits, unscored = mixer.text_bits(stream, offsets)
    assert len(unscored.flatten()) == 0
    return bits.sum() / len(stream)


def get_bit_contexts(text):
    """Yield a (context, bit) pair for each bit of the text and each predictor."""
    data = "".join(f"{word} " for word in words_of(ascii_lower(text))).encode() + b"\n"
    last_non_ascii = None
    for i, byte in enumerate(data):
        history = data[max(i - 4, 0) : i].rjust(4, b"\0")
        word = history.rpartition(b" ")[2].rjust(4, b"\0")
        contexts = [
            (word, last_non_ascii),
            *((history[-order:], last_non_ascii) for order in (1, 2, 3)),
            history,
        ]
        bits = f"{byte:08b}"
        for bit_pos, bit in enumerate(bits):
            yield from (
                ((*context, bits[:bit_pos]), bit) for context in enumerate(contexts)
            )
        last_non_ascii = byte if byte >= 0x80 else last_non_ascii


def reference_match_predictions(text):
    """Yield the match model's (predicted bit, confidence level) per bit, or (0, 0) if no match."""
    tokens = [*(f"{word} ".encode() for word in words_of(ascii_lower(text))), b"\n"]
    next_tokens, match_length = {}, 0
    for i, token in enumerate(tokens):
        context = tuple(tokens[i - 3 : i]) if i >= 3 else i
        predicted_token, next_tokens[context] = next_tokens.get(context, b""), token
        actual, predicted = (
            "".join(f"{byte:08b}" for byte in t) for t in (token, predicted_token)
        )
        level = sum(match_length >= threshold for threshold in (0, 1, 4, 16))
        for bit_pos in range(len(actual)):
            prefix_matches = (
                bit_pos < len(predicted) and actual[:bit_pos] == predicted[:bit_pos]
            )
            yield (int(predicted[bit_pos]), level) if prefix_matches else (0, 0)
        match_length = match_length + 1 if token == predicted_token else 0


def reference_log_probability(text, counts, mixer):
    """Compute a text's log10 probability, reusing only the model's weights and corrections."""
    bit_contexts = list(get_bit_contexts(text))
    score = 0
    for i, (predicted_bit, level) in enumerate(reference_match_predictions(text)):
        contexts, (bit, *_) = zip(*bit_contexts[5 * i : 5 * i + 5])
        inputs = [
            math.log((counts[c, "1"] + 0.4) / (counts[c, "0"] + 0.4)) for c in contexts
        ]
        context_count = counts[contexts[-1], "0"] + counts[contexts[-1], "1"]
        weight_index = 12 * sum(
            context_count >= threshold for threshold in (1, 3, 10, 50, 500)
        )
        weight_index += 7 + level if level else i % 8
        log_odds = float(
            mixer.weights[weight_index] @ [*inputs, 3 * level * (2 * predicted_bit - 1)]
        )
        correction_index = (
            24 * int(f"1{contexts[0][-1]}", 2)
            + 12
            + min(max(math.floor(log_odds), -12), 11)
        )
        log_odds += float(mixer.corrections[correction_index])
        score -= math.log10(1 + math.exp(-log_odds if bit == "1" else log_odds))
    return score


@pytest.fixture(scope="module")
def model(spark):
    return lm_scoring.train(make_documents_df(spark, TRAINING_TEXTS), CONTEXTS)


@pytest.mark.parametrize("frequent_words", [0, 50, 10**6])
def test_baseline_is_exact_regardless_of_broadcast_word_count(
    spark, model, frequent_words
):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1000), junk(1), prose(1001, lines=3000)]
    docs_df = make_documents_df(
        spark, texts, row=["x"] * len(texts), score=["x"] * len(texts)
    )
    rows = collect_by_key(lm_scoring.score(docs_df, model, frequent_words), "doc_id")
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)
    )
    for doc_id, text in enumerate(texts):
        assert_baseline(rows[doc_id], text, counts)
        assert -math.inf < rows[doc_id]["score"] < 0 < rows[doc_id]["bits_per_byte"]


def test_per_context_counts_are_exact(spark):
    training_texts = [*TRAINING_TEXTS[:40], *EDGE_CASE_TEXTS, "x" * 70_000]
    mixer = lm_scoring.train(make_documents_df(spark, training_texts)).mixing
    counts = Counter(pair for text in training_texts for pair in get_bit_contexts(text))
    for text in [*EDGE_CASE_TEXTS, prose(1), prose(1000), junk(1)]:
        expected = [
            counts[context, bit]
            for context, _ in get_bit_contexts(text)
            for bit in "01"
        ]
        stream, _ = context_mixing.to_byte_stream(pa.array([text], pa.string()))
        ngrams = np.concatenate(list(mixer.contexts.grams(stream)))
        assert np.array_equal(mixer.counts(ngrams).ravel(), expected)


def test_scores_match_bit_by_bit_reference(spark, model):
    counts = Counter(pair for text in TRAINING_TEXTS for pair in get_bit_contexts(text))
    repeats = [
        f"{prose(7)} " * 3,
        f"{prose(8)} x {prose(8)[:200]}kalo {prose(8)}",
        "a b c d a b c",
    ]
    texts = [*EDGE_CASE_TEXTS, prose(1), junk(1), *repeats, *repeats]
    scores = collect_by_key(
        lm_scoring.score(make_documents_df(spark, texts), model), "doc_id", "score"
    )
    expected = {
        i: reference_log_probability(text, counts, model.mixing)
        for i, text in enumerate(texts)
    }
    assert scores == pytest.approx(expected, rel=1e-4)


def test_repetition_lowers_bits_per_byte_only_within_a_document(spark, sample_texts):
    mixer, _ = context_mixing.train(make_documents_df(spark, sample_texts))
    for passage in (prose(1), " ".join(f"слово{number}" for number in range(30))):
        single_copy_loss = bits_per_byte(mixer, [passage])
        assert bits_per_byte(mixer, [f"{passage} " * 200]) < single_copy_loss / 4
        assert bits_per_byte(mixer, [passage] * 200) == pytest.approx(single_copy_loss)


def test_pooled_learners_match_single_learner_loss(spark, sample_texts, monkeypatch):
    def compute_held_out_loss(ngrams_per_learner):
        monkeypatch.setattr(context_mixing, "_GRAMS_PER_LEARNER", ngrams_per_learner)
        mixer, _ = context_mixing.train(make_documents_df(spark, sample_texts[0::2]))
        return bits_per_byte(mixer, sample_texts[1::2])

    assert compute_held_out_loss(10_000) == pytest.approx(
        compute_held_out_loss(10**9), rel=0.02
    )


def test_unseen_contexts_give_identical_scores(spark):
    mixer = lm_scoring.train(make_documents_df(spark, TRAINING_TEXTS)).mixing
    # All these contexts end with the byte 0xFF, which never occurs in UTF-8 text.
    unseen = (
        b"\n\0\0a" + bytes([a, b]) + b"\xffe" for a in range(256) for b in range(256)
    )
    assert np.ptp(mixer.gram_bits(np.frombuffer(b"".join(unseen), "<u8"))) == 0


@pytest.mark.parametrize("frequent_followers", [0, 3000])
def test_scores_are_independent_of_broadcast_context_count(
    spark, model, frequent_followers
):
    split_model = lm_scoring.train(
        make_documents_df(spark, TRAINING_TEXTS), CONTEXTS, frequent_followers
    )
    assert len(split_model.mixing.frequent._cells) <= frequent_followers
    assert model.rare_contexts is None and split_model.rare_contexts.count() > 0
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), junk(1), prose(1001, lines=3000)]
    docs_df = make_documents_df(
        spark, texts, ids=[None, None, *(i // 2 for i in range(2, len(texts)))]
    )
    actual, expected = (
        sorted(
            (row["score"], row["bits_per_byte"])
            for row in records(lm_scoring.score(docs_df, m))
        )
        for m in (split_model, model)
    )
    assert actual == [pytest.approx(pair, rel=1e-9) for pair in expected]
    assert records(lm_scoring.score(make_documents_df(spark, []), split_model)) == []


@pytest.mark.parametrize("context", [b"\0\0\0\0", b"the ", b"kalo", b"\xff#?!"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = np.frombuffer(
        b"".join(bytes(3) + context + bytes([b]) for b in range(256)), "<u8"
    )
    assert np.exp2(-model.mixing.gram_bits(ngrams)).sum() == pytest.approx(1, abs=1e-5)


def test_ngrams_respect_document_boundaries_across_chunks(monkeypatch):
    monkeypatch.setattr(context_mixing, "_BYTES_AT_ONCE", 5)
    texts = [b"ab c\xa9defghi \n", b"\n", b"h \n", b"ijklmnopq \n"]
    ngrams = np.concatenate(
        list(CONTEXTS.grams(np.frombuffer(b"".join(texts), np.uint8)))
    )
    assert ngrams.tobytes() == b"".join(
        (b"\xa9" if 0xA9 in text[:i] else b"\n") + text[: i + 1][-5:].rjust(7, b"\0")
        for text in texts
        for i in range(len(text))
    )


def test_cached_costs_match_uncached_costs(model):
    stream, offsets = context_mixing.to_byte_stream(
        pa.array([prose(7, 300) + "\0" * 9])
    )
    expected = sum(
        model.mixing.gram_bits(ngrams).sum() for ngrams in CONTEXTS.grams(stream)
    )
    for _ in range(2):
        assert model.mixing.text_bits(stream, offsets)[0][0] == pytest.approx(
            expected, rel=1e-9
        )


def test_learned_mixer_outperforms_each_predictor_and_their_mean_on_held_out_text(
    model,
):
    held_out = [prose(seed) for seed in range(1000, 1100)]
    mixer = model.mixing
    learned_loss = bits_per_byte(mixer, held_out)
    one_hot_weights = np.eye(CONTEXTS.predictors)
    for weights in (*one_hot_weights, one_hot_weights.mean(axis=0)):
        fixed_mixer = dataclasses.replace(
            mixer,
            weights=0 * mixer.weights + weights,
            corrections=0 * mixer.corrections,
            _recent=None,
        )
        assert learned_loss < bits_per_byte(fixed_mixer, held_out)
    assert (
        learned_loss < 2 < 4 < bits_per_byte(mixer, [text[::-1] for text in held_out])
    )


def test_mixer_is_robust_to_high_frequency_ngrams(spark, sample_texts):
    for fold in range(3):
        training_texts = [text for i, text in enumerate(sample_texts) if i % 3 != fold]
        held_out = sample_texts[fold::3]
        mixer, _ = context_mixing.train(make_documents_df(spark, training_texts))
        uniform_mixer = dataclasses.replace(
            mixer,
            weights=0 * mixer.weights + 1 / CONTEXTS.predictors,
            corrections=0 * mixer.corrections,
        )
        assert bits_per_byte(mixer, held_out) < bits_per_byte(uniform_mixer, held_out)


def test_untrained_model_handles_null_ids_duplicate_ids_and_empty_input(spark):
    untrained = lm_scoring.train(make_documents_df(spark, []), CONTEXTS)
    rows = records(
        lm_scoring.score(
            make_documents_df(spark, ["a b"] * 3, ids=[1, 1, None]), untrained
        )
    )
    actual = [
        (r["n_tokens"], r["n_known"], r["base_score"], r["bits_per_byte"]) for r in rows
    ]
    assert actual == [pytest.approx((3, 0, 0, 8))] * 3
    assert records(lm_scoring.score(make_documents_df(spark, []), untrained)) == []


def test_sample_scoring_excludes_held_out_split_from_training(
    spark, sample, sample_texts
):
    rows = collect_by_key(queries.language_model_scores(spark, sample), "doc_id")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in range(len(sample_texts))
    ]
    training_texts = (
        text for text, is_held_out in zip(sample_texts, held_out) if not is_held_out
    )
    counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    for doc_id, text in enumerate(sample_texts):
        assert rows[doc_id]["held_out"] == held_out[doc_id]
        assert_baseline(rows[doc_id], text, counts)
