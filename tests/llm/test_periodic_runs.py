"""Tests that periodic runs match a brute-force search and collapse to their first period."""

import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.llm import periodic_runs, suffix_array
from tests.helpers import collect_by_key, get_physical_plan, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_periodic_texts,
    reference_periodic_runs,
    prose,
    words_of,
)

SEQUENCES = st.integers(1, 3).flatmap(
    lambda size: st.lists(st.integers(0, size - 1), max_size=70)
)


@settings(max_examples=300, deadline=None, database=None)
@given(SEQUENCES)
def test_suffix_array_and_branching_squares_match_brute_force(sequence):
    terminated = [*sequence, -1]
    suffixes = suffix_array.SuffixArray(np.array(terminated))
    assert suffixes.suffixes.tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    assert suffixes.suffixes[suffixes.inverse].tolist() == list(range(len(terminated)))
    assert sorted(zip(*suffixes.branching_squares())) == [
        (i, period)
        for i in range(len(sequence))
        for period in range(1, (len(sequence) - i) // 2 + 1)
        if terminated[i : i + period] == terminated[i + period : i + 2 * period]
        if terminated[i + period] != terminated[i + 2 * period]
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(SEQUENCES, st.integers(2, 8), st.integers(2, 4))
def test_runs_in_short_sequences_match_brute_force(sequence, min_words, min_repeats):
    start, stop, period = periodic_runs.find_runs(
        np.array([*sequence, -1]), min_words, min_repeats
    )
    assert list(zip(start, stop - start, period)) == reference_periodic_runs(
        sequence, min_words, min_repeats
    )


def test_suffixes_are_checked_in_batches_and_only_in_smaller_children(monkeypatch):
    monkeypatch.setattr(suffix_array, "_SUFFIXES_AT_ONCE", 7)
    sequence = random.Random(1).choices(range(2), k=500)
    start, stop, period = periodic_runs.find_runs(np.array([*sequence, -1]), 2, 2)
    assert list(zip(start, stop - start, period)) == reference_periodic_runs(
        sequence, 2, 2
    )
    children = suffix_array.SuffixArray(np.array([0] * 5000 + [-1])).smaller_children()
    assert (children.stop - children.start).sum() == 4999


def test_long_single_word_run_uses_bounded_memory_per_word():
    symbols = np.append(np.zeros(1_000_000, np.int64), -1)
    tracemalloc.start()
    try:
        runs = periodic_runs.find_runs(symbols, 24, 3)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert runs.T.tolist() == [[0, 1_000_000, 1]] and peak < 160 * len(symbols)


def test_collapsed_texts_match_brute_force(spark):
    texts = [*make_periodic_texts(), *EDGE_CASE_TEXTS, prose(1, 100)]
    collapsed_df = periodic_runs.collapse_runs(make_documents_df(spark, texts))
    rows = collect_by_key(collapsed_df, "doc_id")
    for doc_id, words in enumerate(map(words_of, texts)):
        runs = reference_periodic_runs(words)
        dropped = {
            pos
            for start, length, period in runs
            for pos in range(start + period, start + length)
        }
        expected_words = [word for pos, word in enumerate(words) if pos not in dropped]
        assert [tuple(run.values()) for run in rows[doc_id]["runs"]] == runs
        assert (rows[doc_id]["n_words"], rows[doc_id]["n_dropped"]) == (
            len(words),
            len(dropped),
        )
        assert words_of(rows[doc_id]["text"]) == expected_words
        assert runs or rows[doc_id]["text"] == texts[doc_id]
    assert "Exchange" not in get_physical_plan(collapsed_df)


def test_collapses_long_text_with_long_period(spark):
    phrase = " ".join(f"w{i}" for i in range(100_000))
    texts = [f"Start:\n\n{phrase} {phrase} {phrase} w0\tend ", "again " * 500_000]
    rows = collect_by_key(
        periodic_runs.collapse_runs(make_documents_df(spark, texts)), "doc_id"
    )
    assert rows[0]["runs"] == [{"start": 1, "length": 300_001, "period": 100_000}]
    assert rows[0]["text"] == f"Start:\n\n{phrase} end "
    assert (rows[1]["text"], rows[1]["n_dropped"]) == ("again ", 499_999)


def test_most_repeated_run_breaks_ties_by_earliest_start(spark):
    texts = [
        "a " * 24 + "b c " * 24 + "d " * 24,
        "b c " * 24 + "b " + "a " * 24,
        "plain",
    ]
    collapsed_df = periodic_runs.collapse_runs(make_documents_df(spark, texts))
    top_runs = collect_by_key(
        collapsed_df.withColumn("top", periodic_runs.most_repeated_run("runs")),
        "doc_id",
        "top",
    )
    assert top_runs == {
        0: {"start": 0, "length": 24, "period": 1},
        1: {"start": 0, "length": 49, "period": 2},
        2: None,
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    conflicting_cols = {
        name: ["mine"] * 3 for name in ("runs", "shortened", "computed")
    }
    docs_df = make_documents_df(
        spark, ["x " * 30] * 3, [None, 1, 1], **conflicting_cols
    )
    rows = records(periodic_runs.collapse_runs(docs_df))
    assert [(row["text"], row["shortened"], len(row["runs"])) for row in rows] == [
        ("x ", "mine", 1)
    ] * 3
    assert records(periodic_runs.collapse_runs(docs_df.limit(0))) == []
    null_text_df = periodic_runs.collapse_runs(make_documents_df(spark, [None]))
    assert collect_by_key(null_text_df, "text", "runs") == {None: []}
    # The text is deliberately not valid UTF-8.
    invalid_utf8_df = docs_df.limit(1).withColumn(
        "text", F.lit(b"\xff " * 30).cast("string")
    )
    assert (
        periodic_runs.collapse_runs(invalid_utf8_df).select(F.hex("text")).first()[0]
        == "FF20"
    )
    with pytest.raises(ValueError, match="at least twice"):
        periodic_runs.collapse_runs(docs_df, min_repeats=1)
