"""Tests that the filter audit matches applying the filters row by row in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import filter_audit
from tests.helpers import assert_same_rows, collect_by_key, records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, junk, prose, words_of


def reference_filter_audit(rows, names, flags=()):
    """Compute the expected audit from dicts with a ``part`` and a set of ``failed`` filters."""
    results = []
    for part in {row["part"] for row in rows}:
        part_rows, steps, shapley = (
            [row for row in rows if row["part"] == part],
            [],
            Counter(),
        )
        for order in permutations(names):
            remaining, already_removed = part_rows, []
            for step, name in enumerate(order, start=1):
                removed = [row for row in remaining if name in row["failed"]]
                remaining = [row for row in remaining if name not in row["failed"]]
                counts = {
                    "kept": len(remaining),
                    "removed": len(removed),
                    "redundant": sum(name in row["failed"] for row in already_removed),
                    "unique_fails": sum(row["failed"] == {name} for row in part_rows),
                    **{flag: sum(bool(row[flag]) for row in removed) for flag in flags},
                }
                steps.append(
                    {"part": part, "filter_order": "".join(order), "step": step}
                    | counts
                )
                already_removed += removed
                shapley[name] += len(removed)
        results += [
            row | {"shapley": shapley[row["filter_order"][row["step"] - 1]]}
            for row in steps
        ]
    return results


def reference_filter_failures(text):
    words, text = words_of(text), text or ""
    return {
        "too_short": len(words) < 200,
        "repetitive": 2 * len(set(words)) < len(words),
        "shouting": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "has_symbols": any(symbol in text for symbol in "#$%&*|"),
    }


@pytest.mark.parametrize("filters", [1, 3, 5, 8])
def test_counts_rows_passing_every_filter_subset(filters):
    mask_counts = np.random.default_rng(filters).integers(0, 50, (1 << filters, 2))
    masks = np.arange(len(mask_counts))
    expected = [
        mask_counts[(masks & subset) == 0].sum(axis=0).tolist() for subset in masks
    ]
    assert filter_audit.count_subset_survivors(mask_counts).tolist() == expected


@pytest.mark.parametrize("names", ["A", "ABCDE"])
def test_audit_matches_reference_with_nulls_and_duplicate_rows(spark, names):
    rng = random.Random(names)
    rows = [
        (
            rng.choice(["en", "en", "de", "", None]),
            *rng.choices([True, False, False, None], k=6),
        )
        for _ in range(300)
    ]
    rows += rows[:40] + [("lonely", *[False] * 6)]
    # These names deliberately collide with the audit's intermediate and output columns.
    columns = ["kept", "mask", "flags", "part", "step", "cells"]
    df = spark.createDataFrame(rows, ["shapley", *columns])
    audit_df = filter_audit.audit_filters(
        df, dict(zip(names, columns)), "shapley", {"lost": F.col("cells")}
    )
    reference_rows = [
        {
            "part": part or "",
            "failed": {n for n, fails in zip(names, flags) if fails},
            "lost": lost,
        }
        for part, *flags, lost in rows
    ]
    assert_same_rows(
        records(audit_df), reference_filter_audit(reference_rows, names, ["lost"])
    )


def test_two_filter_audit_matches_hand_computed_values(spark):
    rows = [(True, True)] * 3 + [(True, False)] * 2 + [(False, True), (False, False)]
    rows = spark.createDataFrame(rows, ["short", "rude"])
    audit_df = filter_audit.audit_filters(
        rows, {name: name for name in rows.columns}, F.lit(7), separator=">"
    )
    assert sorted(map(tuple, audit_df.collect())) == [
        ("7", "rude>short", 1, 3, 4, 0, 1, 5),
        ("7", "rude>short", 2, 1, 2, 3, 2, 7),
        ("7", "short>rude", 1, 2, 5, 0, 2, 7),
        ("7", "short>rude", 2, 1, 1, 3, 1, 5),
    ]


def test_text_filters_at_threshold_boundaries(spark):
    def make_text(distinct, total):
        return " ".join(f"w{i % distinct}" for i in range(total))

    texts = [
        *(
            make_text(distinct, total)
            for distinct, total in [(199, 199), (100, 200), (99, 200)]
        ),
        *("AAA" + "😀" * num_emoji for num_emoji in (96, 97)),
        "ÉÉÉ <b> @",
        *(f"a{symbol}" for symbol in "#$%&*|"),
        *(prose(1, 3000), prose(1, 3000), prose(1, 3000) + " ", junk(1), junk(2)),
        *EDGE_CASE_TEXTS * 2,
    ]
    filled_texts = [text or "" for text in texts]
    assert collect_by_key(
        filter_audit.flag_text_failures(make_documents_df(spark, texts)), "doc_id"
    ) == {
        i: {"doc_id": i}
        | reference_filter_failures(text)
        | {"is_copy": filled_texts.index(text or "") < i}
        for i, text in enumerate(texts)
    }


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    extra_columns = {
        name: list("abcde")
        for name in ("words", "digest", "first", "is_copy", "shouting")
    }
    docs_df = make_documents_df(
        spark, ["same"] * 5, [None, 4, 4, 9, 9], **extra_columns
    )
    actual = collect_by_key(filter_audit.flag_text_failures(docs_df), "words")
    assert [actual[key]["is_copy"] for key in "abcde"] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert (actual["b"]["digest"], actual["b"]["first"], actual["b"]["shouting"]) == (
        "b",
        "b",
        False,
    )


def test_accepts_empty_input_and_rejects_empty_filters(spark):
    flagged_df = filter_audit.flag_text_failures(make_documents_df(spark, []))
    failures = dict(zip("ABCDE", filter_audit.TEXT_FILTERS))
    assert records(filter_audit.audit_filters(flagged_df, failures, F.lit(None))) == []
    with pytest.raises(ValueError, match="from 1 to 8"):
        filter_audit.audit_filters(flagged_df, {}, "doc_id")
