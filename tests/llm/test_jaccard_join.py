"""Tests that the metric-space similarity join matches a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from carelake.llm import jaccard_join, private_shingles
from carelake.llm.block_join import BLOCK_DOCS, BlockJoin
from carelake.llm.jaccard_join import SimilarityJoin
from tests.helpers import collect_by_key, records, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_connected_components,
    numbered_words,
    prose,
    get_shingles,
    random_words,
)


def make_edge_case_corpus():
    rng = random.Random(13)
    base, variants = random_words(rng, 150), []
    for number in range(70):
        # Each variant edits the original or an earlier variant, so similarities straddle 0.8.
        variant = list(rng.choice([base, *variants[-6:]]))
        for position in rng.sample(range(150), rng.randint(1, 5)):
            variant[position] = f"edit{number}"
        variants.append(variant)
    parts = [numbered_words(f"part{number}x", 0, 30) for number in range(12)]
    composite_texts = [" ".join(rng.sample(parts, 9)) for _ in range(8)]
    texts = [
        *map(" ".join, variants),
        *parts,
        *composite_texts,
        *(f"{text} and more" for text in composite_texts),
        *(numbered_words("chain", 6 * step, 6 * step + 84) for step in range(40)),
        *(numbered_words("grows", 0, 20 + 3 * step) for step in range(25)),
        *(numbered_words("on", 0, 84), numbered_words("on", 0, 104)),
        *(numbered_words("under", 0, 83), numbered_words("under", 0, 104)),
        *("Two words", "two  WORDS", "words two", prose(1, 900), prose(1, 910)),
        *[prose(2)] * 40,
        *EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(texts, len(texts))


def reference_jaccard_pairs(shingle_sets, percent):
    return {
        (left, right): len(a & b) / len(a | b)
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
        if 100 * len(a & b) >= percent * len(a | b)
    }


@pytest.mark.parametrize(
    ("percent", "block_docs"), [(80, BLOCK_DOCS), (80, 5), (50, 40)]
)
def test_components_pairs_and_counts_match_brute_force(spark, percent, block_docs):
    texts = make_edge_case_corpus()
    shingle_sets = [get_shingles(text) for text in texts]
    edges = reference_jaccard_pairs(shingle_sets, percent)
    canonical_ids = [
        shingle_sets.index(s) if s else i for i, s in enumerate(shingle_sets)
    ]
    join = SimilarityJoin(
        make_documents_df(spark, texts), percent, block_docs=block_docs
    )

    roots = reference_connected_components(len(texts), edges)
    assert sorted(map(tuple, join.components().collect())) == [
        (i, len(shingle_sets[i]), roots[i], canonical_ids[i]) for i in range(len(texts))
    ]
    assert sorted(map(tuple, join.pairs().collect())) == [
        (*pair, edges[pair])
        for pair in edges
        if all(canonical_ids[node] == node for node in pair)
    ]
    degrees = Counter(node for pair in edges for node in pair)
    assert sorted(map(tuple, join.link_counts().collect())) == [
        (i, canonical_ids[i], degrees[i]) for i in range(len(texts))
    ]


def test_deduplicates_pairs_across_groups_and_blocks(spark):
    # All 60 texts are near-duplicates. The groups overlap, and the last fits in one block.
    groups = {1: range(0, 40), 2: range(20, 60), 3: range(0, 60, 2), 4: range(17, 23)}
    rows = [
        (group, doc_id, 97, f"{numbered_words('near', 0, 100)} own{doc_id}", doc_id + 1)
        for group, doc_ids in groups.items()
        for doc_id in doc_ids
    ]
    schema = "group long, doc_id long, n_shingles long, text string, weight long"
    join = BlockJoin(80, 5, block_docs=7)
    members_df = join.with_blocks(spark.createDataFrame(rows, schema))
    edges = {pair for doc_ids in groups.values() for pair in combinations(doc_ids, 2)}
    assert sorted(row[:2] for row in join.pairs(members_df).collect()) == sorted(edges)
    assert collect_by_key(join.degrees(members_df), "doc_id", "weight") == {
        i: sum(sum(pair) - i + 1 for pair in edges if i in pair) for i in range(60)
    }


def test_voronoi_regions_and_windows_match_hand_computed_values(spark):
    pivot_counts = {
        "inside": {1: 100},
        "on the border": {1: 60, 2: 40},
        "past the border": {1: 61, 2: 39},
        "across": {1: 45, 2: 55},
        "remote": {1: 20, **dict.fromkeys(range(3, 7), 20)},
    }
    overlaps = [
        (0, doc, pivot, n, 0)
        for doc in pivot_counts
        for pivot, n in pivot_counts[doc].items()
    ]
    overlaps += [(0, "apart", 1, 79, 0), (0, "apart", 9, 21, 21)]
    overlaps = spark.createDataFrame(
        overlaps, ["parent", "doc_id", "pivot", "held", "private"]
    )
    assignments = {
        (row.doc_id, row.region if row.region in (1, 2) else "outer", row.at_home)
        for row in jaccard_join.assign_voronoi_regions(overlaps, 80).collect()
    }
    assert assignments == {
        ("inside", 1, True),
        ("on the border", 1, True),
        ("on the border", 2, False),
        ("past the border", 1, True),
        ("across", 2, True),
        ("across", 1, False),
        ("remote", "outer", True),
    }


def test_recursive_partitioning_splits_long_chain_without_losing_pairs(spark):
    texts = [numbered_words("chain", 2 * step, 2 * step + 84) for step in range(300)]
    levels = list(
        jaccard_join.partition(
            make_documents_df(spark, texts), BlockJoin(80, 5, block_docs=20)
        )
    )
    groups = defaultdict(set)
    for row in (row for level in levels for row in level.collect()):
        groups[row.group].add(row.doc_id)
    candidate_pairs = {
        pair for group in groups.values() for pair in combinations(sorted(group), 2)
    }
    assert candidate_pairs >= set(
        reference_jaccard_pairs([get_shingles(text) for text in texts], 80)
    )
    assert len(levels) > 1 and max(map(len, groups.values())) < 60


@pytest.mark.parametrize("stride", [1, 2])
def test_private_shingles_are_never_overcounted(spark, stride):
    texts = make_edge_case_corpus()
    shingle_sets = [get_shingles(text) for text in texts]
    doc_freqs = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    exact_counts = [
        sum(doc_freqs[shingle] == 1 for shingle in shingles)
        for shingles in shingle_sets
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        lower_bounds = private_shingles.count_lower_bounds(
            make_documents_df(spark, texts), 5, 5_000_000, stride
        )
        lower_bounds = collect_by_key(lower_bounds, "doc_id", "private")
    assert all(count <= exact_counts[doc_id] for doc_id, count in lower_bounds.items())
    assert sum(lower_bounds.values()) == pytest.approx(
        sum(exact_counts) / stride, rel=0.1 * (stride - 1)
    )


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    text = prose(3, 20)
    texts = [text, text, text + " More.", text + " Less.", text, None]
    extra_columns = {
        name: ["mine"] * 6 for name in ("region", "group", "node", "component_id")
    }
    docs_df = make_documents_df(spark, texts, [4, 4, 9, 9, None, 2], **extra_columns)
    actual = collect_by_key(
        SimilarityJoin(docs_df).components(), "doc_id", "component_id"
    )
    assert actual == {4: 4, 9: 4, None: None, 2: 2}


def test_accepts_empty_input_and_rejects_zero_threshold(spark):
    join = SimilarityJoin(make_documents_df(spark, []))
    assert records(join.components()) == records(join.pairs()) == []
    with pytest.raises(ValueError, match="from 1 to 100"):
        SimilarityJoin(join.docs, percent=0)
