"""Tests for near-duplicate detection against a brute-force, all-pairs shingle set comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm import arrays, frames, near_dedup, queries, sketches
from carelake.llm.components import connected_components
from tests.helpers import collect_by_key, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_connected_components,
    reference_near_duplicate_components,
    numbered_words,
    prose,
    get_shingles,
    random_words,
)


def make_edge_case_corpus():
    rng = random.Random(4)
    base = random_words(rng, 150)
    passage = " ".join(random_words(rng, 80))
    variants = []
    for i in range(90):
        # Each variant mutates the base or another variant, spreading similarities around 0.75.
        variant = list(rng.choice([base, *variants[-6:]]))
        for pos in rng.sample(range(150), rng.randint(1, 6)):
            variant[pos] = f"edit{i}"
        variants.append(variant)
    texts = [
        *map(" ".join, variants),
        *(f"{passage} {numbered_words(f'own{n}x', 0, 8 + n)}" for n in range(30)),
        *(numbered_words("chain", 8 * step, 8 * step + 84) for step in range(25)),
        *(numbered_words("on", 0, 79), numbered_words("on", 0, 104)),
        *(numbered_words("under", 0, 78), numbered_words("under", 0, 104)),
        *("Two words", "two  WORDS", "words two", prose(1, 900), prose(1, 910)),
        *[prose(2)] * 40,
        *EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("block_docs", [near_dedup.BLOCK_DOCS, 6])
def test_components_match_brute_force(spark, block_docs):
    texts = make_edge_case_corpus()
    result_df = near_dedup.find_near_duplicates(
        make_documents_df(spark, texts), block_docs=block_docs
    )
    rows = sorted(tuple(row.values()) for row in records(result_df.drop("text_hash")))
    roots = enumerate(reference_near_duplicate_components(texts))
    assert rows == [
        (i, len(get_shingles(texts[i])), root, root == i) for i, root in roots
    ]


def test_large_bucket_shuffles_sketches_and_few_texts(spark, monkeypatch):
    rng = random.Random(8)
    parts = [numbered_words(f"part{n}x", 0, 12) for n in range(40)]
    texts = [
        " ".join([numbered_words("template", 0, 100), *rng.sample(parts, 6)])
        for _ in range(600)
    ]
    texts += [f"{text} and so on" for text in texts[:20]]
    original_map_groups = frames.map_groups
    shuffled_text_counts = []

    def spy_map_groups(df, *args):
        shuffled_text_counts.append(df.count() if "text" in df.columns else 0)
        return original_map_groups(df, *args)

    def find_components(**overrides):
        result_df = near_dedup.find_near_duplicates(
            docs_df, sketches.SimilarityConfig(**overrides), block_docs=20
        )
        return collect_by_key(result_df, "doc_id", "component_id")

    docs_df = make_documents_df(spark, texts)
    monkeypatch.setattr(frames, "map_groups", spy_map_groups)
    assert find_components() == dict(
        enumerate(reference_near_duplicate_components(texts))
    )
    assert 40 <= sum(shuffled_text_counts) < len(texts) / 4
    # Estimates never exceed 1, so with this margin a pair can only match by bypassing the sketches.
    assert find_components(margin=-0.3) == {i: i for i in range(len(texts))}


@pytest.mark.parametrize(
    ("shared", "tolerance"), [(300, 0.03), (360, 0.02), (392, 0.01), (400, 0)]
)
def test_odd_sketch_error_decreases_with_similarity(shared, tolerance):
    config = sketches.SimilarityConfig()

    def build_sketches(n_shingles):
        texts = pa.array(
            [numbered_words(f"pair{pair}x", 0, n_shingles + 4) for pair in range(200)]
        )
        return arrays.binary_to_matrix(
            sketches.sketch(texts, config)["sketch"], np.uint64
        )

    errors = (
        sketches.estimate_jaccard(build_sketches(400), build_sketches(shared), config)
        - shared / 400
    )
    assert np.sqrt(np.mean(errors**2)) <= tolerance and errors.min() > -config.margin


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(50, 99)), (45, 45)]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    roots = enumerate(reference_connected_components(100, edges))
    assert collect_by_key(components_df, "node", "root") == {
        node: root for node, root in roots if node != root
    }


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    texts = [prose(1), prose(1), prose(1) + " More.", prose(1), None, None]
    conflicting_cols = {name: ["mine"] * 6 for name in ("kept", "text_hash", "node")}
    docs_df = make_documents_df(
        spark, texts, ids=[4, 4, 9, None, 5, 6], **conflicting_cols
    )
    rows = collect_by_key(near_dedup.drop_near_duplicates(docs_df), "doc_id")
    assert set(rows) == {4, None, 5, 6}
    assert rows[4] == {"doc_id": 4, "text": prose(1)} | dict.fromkeys(
        conflicting_cols, "mine"
    )


def test_empty_input_returns_no_rows(spark):
    assert records(near_dedup.find_near_duplicates(make_documents_df(spark, []))) == []


def test_sample_components_match_brute_force(spark, sample, sample_texts):
    actual = collect_by_key(
        queries.near_duplicate_groups(spark, sample), "doc_id", "component_id"
    )
    assert actual == dict(enumerate(reference_near_duplicate_components(sample_texts)))
