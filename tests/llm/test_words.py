"""Vectorized word splitting, hashing and tokenization match per-text reference results."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from carelake.llm import arrays, frames, tokenization
from carelake.llm.words import Words
from tests.helpers import records
from tests.helpers import settings as session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    prose,
    words_of,
)

EDGE_CASE_STRINGS = st.text(
    " \t\n\r\x0b\x00\x1c\x85\xa0\u180e \u3000à'st1.é😀", max_size=30
)
BATCHES = st.lists(
    st.none() | EDGE_CASE_STRINGS | st.text(max_size=20), min_size=1, max_size=6
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return tokenization.Encoder(tokenizer_file.read_text(encoding="utf-8"))


@HYPOTHESIS_SETTINGS
@given(BATCHES)
@example(EDGE_CASE_TEXTS)
def test_word_splitting_hashing_and_spacing_match_reference(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.stops)
    ]
    assert actual == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))
    buffer, offsets = words.spaced()
    assert [
        buffer[start:end].tobytes().decode() for start, end in pairwise(offsets)
    ] == ["".join(f"{word} " for word in words_of(text)) + "\n" for text in texts]


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * i + "b" + "a" * (39 - i) for i in range(40)]
    variants += ["a" * n for n in range(1, 41)]
    assert len(set(Words(pa.array([" ".join(variants)])).hashes())) == 80


@HYPOTHESIS_SETTINGS
@given(BATCHES)
@example(EDGE_CASE_TEXTS)
def test_encoder_ids_match_reference_tokenizer(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    actual = [
        encoded.ids[start:end].tolist() for start, end in pairwise(encoded.ids_of_texts)
    ]
    assert actual == [ids_of(text) for text in texts]


def test_encoder_ids_are_correct_after_cache_eviction(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 3000)
    for text in map(prose, range(6)):
        assert encoder.encode(pa.array([text])).ids.tolist() == ids_of(text)


def test_encoder_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        tokenization.Encoder(
            tokenizer_file.with_name("word_bpe_49k.json").read_text("utf-8")
        )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_connected_component_labels_match_reference(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert arrays.label_components(
        20, left, right
    ).tolist() == reference_connected_components(20, edges)


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    def count_by_key(batch):
        return dict(
            zip(("key", "size"), np.unique(batch["key"].to_numpy(), return_counts=True))
        )

    df = spark.range(400).selectExpr("CAST(sqrt(id) AS long) AS key")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = records(
            frames.map_groups(df, "key", count_by_key, "key long, size long")
        )
    assert sorted((row["key"], row["size"]) for row in actual) == [
        (k, 2 * k + 1) for k in range(20)
    ]
