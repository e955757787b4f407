"""Tests for seed-and-extend substring deduplication against a brute-force window comparison."""

import random
from hashlib import sha256

import pytest

from carelake.llm import queries, substring_dedup
from tests.helpers import collect_by_key, get_physical_plan, records, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_substring_dedup,
    prose,
    random_words,
    words_of,
)

SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def numbered_text(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def make_overlapping_texts(seed):
    """Build texts from overlapping, sometimes modified slices of one long passage."""
    rng = random.Random(seed)
    passage, texts = random_words(rng, 300), []
    for _ in range(120):
        words = []
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(len(passage))
            words += (
                passage[start : start + rng.randint(5, 45)]
                + ["or", "so"][: rng.randint(0, 2)]
            )
        texts.append(rng.choice((" ", "\n", "\t ")).join(words))
    return [
        *texts,
        *rng.sample(texts, 20),
        *EDGE_CASE_TEXTS,
        "a b c " * 30,
        prose(3, 400) * 2,
    ]


def make_two_word_vocab_texts(seed):
    """Build texts from two words, so anchors often match and windows often nearly match."""
    rng = random.Random(seed)
    return [" ".join(rng.choices("HT", k=rng.randint(0, 60))) for _ in range(80)]


@pytest.mark.parametrize(
    ("texts", "min_words", "anchor_words"),
    [
        (make_overlapping_texts(1), 20, 8),
        (make_two_word_vocab_texts(2), 12, 3),
        (make_two_word_vocab_texts(3), 11, 11),
    ],
    ids=["patchwork", "short anchors", "whole windows"],
)
def test_substring_dedup_matches_brute_force(spark, texts, min_words, anchor_words):
    shuffled_ids = random.Random(0).sample(range(len(texts)), len(texts))
    docs_df = make_documents_df(
        spark, [texts[i] for i in shuffled_ids], ids=shuffled_ids
    )
    with settings(spark, SMALL_BATCH_CONF):
        rows = collect_by_key(
            substring_dedup.remove_repeats(docs_df, min_words, anchor_words), "doc_id"
        )
        repeats = records(
            substring_dedup.find_repeats(docs_df, min_words, anchor_words)
        )
    for doc_id, expected_words in enumerate(
        reference_substring_dedup(texts, min_words)
    ):
        row, n_words = rows[doc_id], len(words_of(texts[doc_id]))
        assert words_of(row["text"]) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            n_words,
            n_words - len(expected_words),
        )
        assert row["n_removed"] or row["text"] == texts[doc_id]
    assert repeats
    for doc_id, start, stop, source_id, source_start in (
        row.values() for row in repeats
    ):
        assert stop - start >= min_words and (source_id, source_start) < (doc_id, start)
        source_words = words_of(texts[source_id])[source_start:][: stop - start]
        assert words_of(texts[doc_id])[start:stop] == source_words


def test_repeats_are_maximal_and_at_least_twenty_words(spark):
    texts = [
        numbered_text(0, 200),
        f"A\n {numbered_text(30, 130)}\tB  C",
        numbered_text(0, 19),
        numbered_text(5, 25),
    ]
    repeats = records(substring_dedup.find_repeats(make_documents_df(spark, texts)))
    assert sorted(tuple(row.values()) for row in repeats) == [
        (1, 1, 101, 0, 30),
        (3, 0, 20, 0, 5),
    ]
    deduped_texts = collect_by_key(
        substring_dedup.remove_repeats(make_documents_df(spark, texts)),
        "doc_id",
        "text",
    )
    assert deduped_texts == {0: texts[0], 1: "A\n B  C", 2: texts[2], 3: ""}


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    text = numbered_text(0, 30)
    conflicting_cols = {
        name: ["mine"] * 5 for name in ("repeats", "place", "start", "a.b", "n_words")
    }
    docs_df = make_documents_df(
        spark,
        [text, text, "zzz", text, text],
        ids=[1, 1, 1, None, 2],
        **conflicting_cols,
    )
    rows = collect_by_key(substring_dedup.remove_repeats(docs_df), "doc_id")
    assert {doc_id: row["text"] for doc_id, row in rows.items()} == {
        1: text,
        None: text,
        2: "",
    }
    assert [rows[2][name] for name in conflicting_cols] == ["mine"] * 4 + [30]
    assert records(substring_dedup.remove_repeats(make_documents_df(spark, []))) == []


def test_sample_matches_brute_force_and_shuffles_texts_once(
    spark, sample, sample_texts
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = queries.repeated_passages(spark, sample)
        digests = collect_by_key(result_df, "doc_id", "kept_sha256")
    expected = (
        sha256(" ".join(words).encode()).hexdigest()
        for words in reference_substring_dedup(sample_texts)
    )
    assert digests == dict(enumerate(expected))
    assert get_physical_plan(result_df).count("PushedFilters: [IsNotNull(doc_id)]") == 1
