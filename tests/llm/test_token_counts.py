"""Tests that incrementally updated token counts match a full re-encoding of the edited text."""

import random

from pyspark.sql import functions as F

from carelake.llm import token_counts
from carelake.llm.token_counts import SumTree
from tests.helpers import collect_by_key, records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose

EDIT_SCHEMA = "doc_id long, edit_no long, start long, removed long, inserted string"
# Synthetic insertions that merge, split or change the pre-tokens around an edit.
INSERTIONS = (
    "",
    " ",
    "  ",
    "\n\n",
    "'",
    "ll",
    "s",
    "7",
    "\xa0",
    "é😀",
    " a b ",
    "<|endoftext|>",
)


def apply_random_edits(rng, texts, edits_per_doc):
    """Apply random edits of varying size to ``texts`` in place and return the edits shuffled."""
    edits = []
    for doc_id, text in enumerate(texts):
        text = text or ""
        for edit_no in range(edits_per_doc):
            start = rng.randint(0, len(text))
            removed = rng.choice((0, 0, 1, 1, 2, 9, 400))
            inserted = (
                prose(edit_no, 12) if rng.random() < 0.06 else rng.choice(INSERTIONS)
            )
            text = text[:start] + inserted + text[start + removed :]
            edits.append((doc_id, edit_no, start, removed, inserted))
        texts[doc_id] = text
    return rng.sample(edits, len(edits))


def test_sum_tree_locate_skips_empty_leaves():
    tree = SumTree.over([0, 3, 0, 0, 2])
    assert [tree.locate(pos) for pos in (0, 2, 3, 4, 9)] == [
        (1, 0),
        (1, 0),
        (4, 3),
        (4, 3),
        (4, 3),
    ]
    tree.set(2, 4)
    assert tree.nodes == SumTree.over([0, 3, 4, 0, 2]).nodes and tree.total == 9


def test_token_counts_match_tokenizer(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, prose(1, lines=3000)]
    docs_df = make_documents_df(
        spark, texts, n_tokens=["old"] * len(texts), computed=[5] * len(texts)
    )
    rows = collect_by_key(token_counts.count_tokens(docs_df), "doc_id")
    assert [rows[i]["n_tokens"] for i in range(len(texts))] == [
        len(ids_of(t)) for t in texts
    ]
    assert {row["computed"] for row in rows.values()} == {5}


def test_counts_are_correct_after_two_edit_batches(spark, ids_of):
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, seed) for seed in range(40))]
    counts_df = token_counts.count_tokens(make_documents_df(spark, texts))
    for _ in range(2):
        edits_df = spark.createDataFrame(
            apply_random_edits(rng, texts, 60), EDIT_SCHEMA
        )
        counts_df = token_counts.apply_edits(counts_df, edits_df)
    rows = collect_by_key(counts_df, "doc_id")
    for doc_id, text in enumerate(texts):
        assert (rows[doc_id]["text"], rows[doc_id]["n_tokens"]) == (
            text,
            len(ids_of(text)),
        )
        token_tree = SumTree.from_bytes(rows[doc_id]["token_sums"])
        assert token_tree.nodes == SumTree.over(token_tree.leaves).nodes


def test_edit_reencodes_only_surrounding_text(spark):
    counts_df = token_counts.count_tokens(
        make_documents_df(spark, [prose(1, 2000), prose(2)])
    )
    edits_df = spark.createDataFrame([(0, 1, 100_000, 3, "new")], EDIT_SCHEMA)
    reencoded_chars = collect_by_key(
        token_counts.apply_edits(counts_df, edits_df), "doc_id", "reencoded_chars"
    )
    assert 0 < reencoded_chars[0] < 600 and reencoded_chars[1] == 0


def test_handles_edge_case_edits_and_rows(spark):
    counts_df = token_counts.count_tokens(
        make_documents_df(spark, ["b", "a", "a", "c"], ids=[1, 1, 1, None])
    )
    edits = [
        (1, None, -5, None, "<"),
        *[(1, 1, None, 0, "!")] * 2,
        (1, 2, 99, 99, "y"),
        (1, 2, 99, 99, "x"),
        (1, 3, 0, -1, None),
        (2, 1, 0, 0, "unknown"),
        (None, 1, 0, 0, "nameless"),
    ]
    edits = spark.createDataFrame(edits, EDIT_SCHEMA)
    rows = collect_by_key(token_counts.apply_edits(counts_df, edits), "doc_id")
    assert {doc_id: (row["text"], row["n_edits"]) for doc_id, row in rows.items()} == {
        1: ("<a!xy", 5),
        None: ("c", 0),
    }
    empty_df = token_counts.count_tokens(make_documents_df(spark, []))
    assert records(token_counts.apply_edits(empty_df, edits)) == []


def test_invalid_utf8_is_replaced_in_texts_and_edits(spark, ids_of):
    # These bytes are deliberately not valid UTF-8.
    invalid_utf8 = F.unhex(F.lit("61FF20C3")).cast("string")
    counts_df = token_counts.count_tokens(
        make_documents_df(spark, [""]).withColumn("text", invalid_utf8)
    )
    edits_df = spark.createDataFrame([(0, 1, 1, 1, "")], EDIT_SCHEMA).withColumn(
        "inserted", invalid_utf8
    )
    (row,) = records(token_counts.apply_edits(counts_df, edits_df))
    assert row["text"] == "aa\ufffd \ufffd \ufffd" and row["n_tokens"] == len(
        ids_of(row["text"])
    )
