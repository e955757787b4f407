"""Tests that retrieval matches exhaustive scoring and flags exactly the contaminated documents."""

import math
import random

import numpy as np
import pytest

from carelake.llm import bm25, decontamination, queries
from tests.helpers import collect_by_key, get_physical_plan, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    random_words,
    sliding_windows,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


def make_benchmark_items(count):
    rng = random.Random("items")
    return [
        (n, " ".join(random_words(rng, 30)) + "?", f"it{n} is{n} so{n}")
        for n in range(count)
    ]


def get_leaked_item_ids(leaks_df):
    rows = sorted(records(leaks_df), key=lambda row: row["doc_id"] or 0)
    assert all(row["contaminated"] == bool(row["matches"]) for row in rows)
    return [[match["item_id"] for match in row["matches"]] for row in rows]


def test_bm25_weights_match_hand_computed_values():
    # Item 0 is "a a b" and item 1 is "b", so the mean length is 2.
    statistics = bm25.CollectionStats(
        2, 4, terms=np.array([7, 8]), holders=np.array([1, 2])
    )
    weights = statistics.weights(np.array([7, 7, 8, 8]), np.array([0, 0, 0, 1]))
    assert weights[:2].sum() == pytest.approx(math.log(2) * 2 * 2.2 / (2 + 1.2 * 1.375))
    assert weights[3] == pytest.approx(math.log(1.2) * 2.2 / (1 + 1.2 * 0.625))


@pytest.mark.parametrize("seed", range(5))
def test_block_max_wand_matches_exhaustive_scoring(seed):
    rng = np.random.default_rng(seed)
    impacts = rng.exponential(0.12, (60, 400)) * (
        rng.random((60, 400)) < rng.random((60, 1)) ** 3
    )
    hashes = rng.integers(0, 2**64, 70, np.uint64)
    term, item = np.nonzero(impacts)
    index = bm25.InvertedIndex(hashes[term], item, impacts[term, item], 400)
    query_term_mask = rng.random((300, 70)) < rng.random((300, 1)) / 3
    query, term = np.nonzero(query_term_mask)
    in_index, term_ids = index.look_up(hashes[term])
    expected = np.argwhere(query_term_mask[:, :60] @ impacts >= 1).tolist()
    assert (
        expected
        and sorted(index.retrieve(query[in_index], term_ids).tolist()) == expected
    )


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 4000])
def test_distinguishes_leaks_from_near_misses(spark, shard_bytes):
    items = make_benchmark_items(50)
    item_texts = [f"{question} {answer}" for _, question, answer in items]

    def perturb(text):
        return " ".join(
            "other" if i % 9 == 8 else word for i, word in enumerate(text.split())
        )

    cases = [
        (f"{prose(1, 3000)} {item_texts[3]}", [3]),
        (f"{item_texts[5]} {prose(2)} {item_texts[4]} {item_texts[5]}", [4, 5]),
        (item_texts[6].title().replace("Sse", "ße").replace(" ", ",\n“"), [6]),
        (perturb(item_texts[7]), [7]),
        (perturb(items[8][1]), []),
        (" ".join(item_texts[9].split()[5:17]), []),
        (" ".join(reversed(item_texts[10].split())), []),
        *(
            ("pad " * shift + " ".join(item_texts[11].split()[5:18]), [11])
            for shift in range(50, 135)
        ),
        *((text, []) for text in (*EDGE_CASE_TEXTS, *map(prose, range(2, 60)))),
    ]
    docs_df = make_documents_df(spark, [text for text, _ in cases])
    items_df = spark.createDataFrame(items, ITEM_SCHEMA)
    leaks_df = decontamination.find_leaks(docs_df, items_df, shard_bytes=shard_bytes)
    assert get_leaked_item_ids(leaks_df) == [expected for _, expected in cases]
    assert collect_by_key(leaks_df, "doc_id", "matches")[3] == [
        {"item_id": 7, "question_overlap": 0.9, "answer_overlap": 1.0}
    ]
    assert ("Exchange" in get_physical_plan(leaks_df)) == (
        shard_bytes < decontamination.SHARD_BYTES
    )


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 100])
def test_term_weights_use_global_statistics_across_shards(spark, shard_bytes):
    # Covering 15 of an item's 21 words requires 10 bigrams. In the worst case, these include
    # the four shared by all six items.
    suffixes = [" ".join(f"w{item}x{i}" for i in range(16)) for item in range(6)]
    items = [
        (item, f"say which of these is {words}", None)
        for item, words in enumerate(suffixes)
    ]
    items = spark.createDataFrame(items, ITEM_SCHEMA)
    config = decontamination.LeakConfig(64)
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, [f"is {suffixes[0]}"]), items, config, shard_bytes
    )
    assert get_leaked_item_ids(leaks_df) == [[0]]
    _, shards = decontamination._build_shards(items, config, shard_bytes)
    expected = 4 * math.log(1 + 0.5 / 6.5) + 6 * math.log(1 + 5.5 / 1.5)
    assert np.concatenate([shard.thresholds for shard in shards]) == pytest.approx(
        [expected] * 6
    )


def test_handles_short_answers_short_items_and_items_without_spaces(spark):
    items = [
        (1, "What is the capital city of France?", "Paris"),
        (2, "Antonym: ephemeral", None),
        (3, "法国的首都是哪里？", "巴黎"),
    ]
    cases = {
        "Question: What is the capital city of France? Answer: Paris": [1],
        "Paris! That is the reply to: what is the capital city of France?": [1],
        "What is the capital city of France? Nobody here knows.": [],
        f"What is the capital city of France? {prose(1, 40)} Paris": [],
        "We went to Paris.": [],
        "A quiz. ANTONYM - ephemeral.": [2],
        "An ephemeral antonym.": [],
        "请问法国的首都是哪里，答案是巴黎。": [3],
        "我去过巴黎。": [],
    }
    docs_df = make_documents_df(spark, list(cases))
    items = spark.createDataFrame(items, ITEM_SCHEMA)
    assert get_leaked_item_ids(decontamination.find_leaks(docs_df, items)) == list(
        cases.values()
    )


def reference_overlaps(words, question, answer, config):
    """Scan every frame and return the best overlaps among those that leak the item, or None."""

    def compute_overlap(part, frame):
        width = min(len(part), 3)
        ngrams = set(sliding_windows(frame, width))
        starts = [
            i
            for i, window in enumerate(sliding_windows(part, width))
            if window in ngrams
        ]
        return (
            len({i + offset for i in starts for offset in range(width)}) / len(part)
            if part
            else 1
        )

    item_words, matches = question + answer, []
    size = config.stride * (1 + math.ceil(1.5 * len(item_words) / config.stride))
    runs = set(sliding_windows(item_words, config.run_words))
    for frame in (
        words[start : start + size] for start in range(0, len(words), config.stride)
    ):
        overlaps = compute_overlap(question, frame), compute_overlap(answer, frame)
        if min(overlaps) >= config.min_overlap or runs & set(
            sliding_windows(frame, config.run_words)
        ):
            matches.append(overlaps)
    return max(matches) if matches and item_words else None


@pytest.mark.parametrize(
    "leak", [decontamination.LeakConfig(), decontamination.LeakConfig(8, 0.5, 16)]
)
def test_find_leaks_matches_brute_force(spark, leak):
    rng = random.Random(9)
    sizes = [(q, a) for q in (0, 1, 2, 3, 7, 30, 90) for a in (0, 1, 2, 9)]
    items = [
        (random_words(rng, question), random_words(rng, answer))
        for question, answer in sizes
    ]

    def add_noise(part):
        noise_rate = rng.choice([0, 0.1, 0.2])
        noisy_words = ["other" if rng.random() < noise_rate else word for word in part]
        return random_words(rng, rng.choice([0, 1, 5, 70])) + noisy_words

    texts = [
        sum(map(add_noise, rng.choice(items) + rng.choice(items)), [])
        for _ in range(150)
    ]
    item_rows = [(item_id, *map(" ".join, item)) for item_id, item in enumerate(items)]
    docs_df = make_documents_df(spark, list(map(" ".join, texts)))
    leaks_df = decontamination.find_leaks(
        docs_df, spark.createDataFrame(item_rows, ITEM_SCHEMA), leak
    )
    for doc_id, matches in collect_by_key(leaks_df, "doc_id", "matches").items():
        overlaps = enumerate(
            reference_overlaps(texts[doc_id], *item, leak) for item in items
        )
        assert [tuple(match.values()) for match in matches] == [
            (n, *o) for n, o in overlaps if o
        ]


def test_handles_nulls_duplicates_column_collisions_and_empty_inputs(spark):
    items = [
        (1, None, None),
        (2, "two words", ""),
        *[(3, None, "just these three")] * 2,
    ]
    items = spark.createDataFrame([*items, (None, "without an id", None)], ITEM_SCHEMA)
    texts = ["Two words", *["Just these three, without an id"] * 2]
    docs_df = make_documents_df(
        spark, texts, [None, 1, 1], matches=["old"] * 3, found=["mine"] * 3
    )
    leaks_df = decontamination.find_leaks(docs_df, items)
    assert get_leaked_item_ids(leaks_df) == [[2], [None, 3], [None, 3]]
    assert {row["found"] for row in records(leaks_df)} == {"mine"}
    for trivial_items_df in (
        items.limit(0),
        spark.createDataFrame([(1, "word", None)], ITEM_SCHEMA),
    ):
        assert get_leaked_item_ids(
            decontamination.find_leaks(docs_df, trivial_items_df)
        ) == [[], [], []]
    assert records(decontamination.find_leaks(docs_df.limit(0), items)) == []


def test_sample_leaks_match_substring_search(spark, sample, sample_texts):
    items = collect_by_key(queries.table(spark, sample, "benchmark"), "item_id", "text")
    actual = get_leaked_item_ids(queries.benchmark_leaks(spark, sample))
    expected = [
        sorted(key for key in items if items[key] in text) for text in sample_texts
    ]
    assert any(expected) and actual == expected
