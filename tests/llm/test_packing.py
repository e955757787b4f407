"""Tests that sequence packing preserves all tokens, leaves no gaps and minimizes padding."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np

from carelake.llm import packing, queries
from tests.helpers import assert_same_rows, records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose


def check_sequence_lengths(pieces, capacity):
    """Assert that pieces are contiguous and within capacity; return token counts by sequence."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sequence_lengths


def reassemble_token_ids(pieces):
    token_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(token_ids[piece["doc_id"]])
        assert len(piece["ids"]) == 4 * piece["length"]
        token_ids[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    return token_ids


def test_best_fill_matches_exhaustive_search():
    rng = random.Random(1)
    for _ in range(300):
        length_counts = {
            length: rng.randint(0, 5) for length in rng.sample(range(1, 40), 4)
        }
        capacity = rng.randint(0, 90)
        best_fill = packing.find_best_fill(length_counts.items(), capacity)
        choices = product(*(range(count + 1) for count in length_counts.values()))
        totals = (
            sum(n * length for n, length in zip(choice, length_counts))
            for choice in choices
        )
        assert sum(best_fill.elements()) == max(
            total for total in totals if total <= capacity
        )
        assert all(
            count <= length_counts[length] for length, count in best_fill.items()
        )


def test_plan_beats_first_fit_and_does_not_grow_with_corpus_size():
    # First-fit decreasing would pack 5 + 4, wasting a token and requiring a third sequence.
    for scale in (1, 10**12):
        plan = list(
            packing.plan_patterns({5: scale, 4: scale, 3: 3 * scale, 2: scale}, 10)
        )
        assert {pattern.tokens for pattern in plan} == {10} and len(plan) <= 3
        assert sum(pattern.sequences for pattern in plan) == 2 * scale


def test_edge_case_long_and_equal_length_documents_round_trip(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, lines=2000),
        *map(prose, range(30)),
        *["same length"] * 700,
    ]
    docs_df = make_documents_df(
        spark, texts, length=[0] * len(texts), ids_=["x"] * len(texts)
    )
    packed_df = packing.pack(docs_df, capacity=256)
    pieces = records(packed_df)
    assert reassemble_token_ids(pieces) == {
        i: ids_of(text) + [1] for i, text in enumerate(texts)
    }
    sequence_lengths = check_sequence_lengths(pieces, 256)
    assert_same_rows(
        records(packing.pack(docs_df.repartition(5), capacity=256)), pieces
    )

    rows = {
        row["sequence_id"]: row
        for row in records(packing.sequences(packed_df, 256, pad_id=-1))
    }
    for piece in pieces:
        token_ids = rows[piece["sequence_id"]]["input_ids"][piece["offset"] :][
            : piece["length"]
        ]
        assert token_ids == np.frombuffer(piece["ids"], "<u4").tolist()
    assert {
        key: 256 - row["input_ids"].count(-1) for key, row in rows.items()
    } == sequence_lengths
    assert {key: sum(row["lengths"]) for key, row in rows.items()} == sequence_lengths


def test_max_padding_controls_whether_documents_are_split(spark, ids_of):
    docs_df = make_documents_df(spark, [" word" * 39] * 16)
    split_pieces = records(packing.pack(docs_df, capacity=64))
    assert reassemble_token_ids(split_pieces) == dict.fromkeys(
        range(16), ids_of(" word" * 39) + [1]
    )
    assert list(check_sequence_lengths(split_pieces, 64).values()) == [64] * 10
    unsplit_pieces = records(packing.pack(docs_df, capacity=64, max_padding=1))
    assert list(check_sequence_lengths(unsplit_pieces, 64).values()) == [40] * 16


def test_packs_rows_with_duplicate_and_null_ids(spark):
    pieces = records(
        packing.pack(make_documents_df(spark, ["a b", "a b", "c"], ids=[7, 7, None]))
    )
    assert Counter((p["doc_id"], p["length"]) for p in pieces) == {
        (7, 3): 2,
        (None, 2): 1,
    }
    assert check_sequence_lengths(pieces, 2048) == {0: 8}
    assert records(packing.pack(make_documents_df(spark, []))) == []


def test_packed_sample_has_correct_checksums(spark, sample, sample_texts, ids_of):
    pieces = records(queries.packed_pieces(spark, sample))
    token_ids = [np.array(ids_of(text) + [1], "<u4") for text in sample_texts]
    for piece in pieces:
        doc_token_ids = token_ids[piece["doc_id"]]
        assert piece["doc_tokens"] == len(doc_token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            doc_token_ids[piece["start"] :][: piece["length"]]
        )
    sequence_lengths = check_sequence_lengths(pieces, 2048)
    assert (
        sum(map(len, token_ids))
        == sequence_lengths.total()
        > 0.995 * 2048 * len(sequence_lengths)
    )


def test_invalid_utf8_bytes_are_replaced(spark, ids_of):
    # The text is deliberately not valid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF2062' AS string) AS text")
    assert reassemble_token_ids(records(packing.pack(docs_df))) == {
        1: ids_of("a" + chr(0xFFFD) + " b") + [1]
    }
