"""Tests for the knowledge index and keyword search."""

import math
import random
import re
from functools import partial
from pathlib import Path

import pytest

from carelake.operators import knowledge, max_score
from carelake.operators import search as ranking
from carelake.operators.search import search
from carelake.plans.knowledge import (
    knowledge_index_load,
    knowledge_lookup,
    knowledge_search,
    knowledge_statistics,
    knowledge_upload,
    knowledge_withdraw,
)
from carelake.sources import articles as stored_articles
from carelake.sources import slots
from carelake.sources.incremental import UpsertTable, read_table
from carelake.sources.landing import Landing
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    records,
    settings,
    run_sql_spec,
)


def test_indexes_directory_of_markdown_files(spark, tmp_path, output):
    texts = {
        "10.md": "## \tGröße # \t\r\nBody\n",
        "2 + 100%.md": "\nUntitled",
        "_index.md": "# Contents",
        "empty.md": "",
    }
    (tmp_path / "articles").mkdir()
    for name, text in (texts | {"notes.txt": "ignored"}).items():
        (tmp_path / "articles" / name).write_bytes(text.encode())
    index = records(
        knowledge_index_load(spark, str(tmp_path / "articles"), output).orderBy("id")
    )
    assert [row["title"] for row in index] == ["Größe #", "", "Contents", "empty"]
    assert [(row["source"], row["content"]) for row in index] == list(texts.items())


def test_index_load_upserts_by_id(spark, landing, output, caplog):
    caplog.set_level("INFO", "carelake")
    landing_dir = landing(documents=[{"doc_id": n, "text": "old"} for n in (1, 2, 10)])
    for _ in range(2):
        index_df = knowledge_index_load(spark, landing_dir, output)
    assert collect_by_key(index_df, "id", "source") == {
        "doc0": "1.md",
        "doc1": "10.md",
        "doc2": "2.md",
    }
    index_df = knowledge_index_load(
        spark, landing(documents=[{"doc_id": 5, "text": "new"}]), output
    )
    assert collect_by_key(index_df, "id", "content") == {
        "doc0": "new",
        "doc1": "old",
        "doc2": "old",
    }
    assert "Stored 1 records" in caplog.text


def test_stored_index_is_searchable(spark, landing, output):
    texts = [
        "# Routers\nReset the router.",
        "# Bills\nA router costs extra.",
        "# Moving",
    ]
    documents = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    knowledge_index_load(spark, landing(documents=documents), output)
    hits_df = knowledge_lookup(spark, output, ["reset my router"], sources=["1.md"])
    assert sorted(
        (row.scope, row.position, row.title) for row in hits_df.collect()
    ) == [
        ("1.md", 1, "Bills"),
        ("all", 1, "Routers"),
        ("all", 2, "Bills"),
    ]
    assert "regexp_extract_all" not in get_physical_plan(hits_df)
    assert read_table(spark, f"{output}/knowledge_index").count() == 3


def test_search_with_small_query_blocks_matches_brute_force(spark, awkward):
    zone = Landing(spark, awkward)
    hits_df = search(
        zone.read("documents"), zone.read("benchmark"), ["src3"], terms_per_block=8
    )
    assert_same_rows(records(hits_df), run_sql_spec("knowledge_search", awkward))


def test_search_matches_end_of_long_article_and_breaks_ties_by_id(spark):
    rows = [(n, "filler " * 5_000 + "needle", None) for n in range(20, 0, -1)]
    articles_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    hits_df = search(
        articles_df,
        spark.createDataFrame([(1, "Needle?")], ["item_id", "text"]),
        limit=3,
    )
    assert collect_by_key(hits_df, "position", "doc_id") == {1: 1, 2: 2, 3: 3}


def test_search_computes_bm25_scores_and_rejects_reserved_source_name(spark):
    # Including its title, the first article is "wifi wifi slow wifi". The mean length is 2 tokens.
    rows = [(1, "WiFi\nslow wifi", "all"), (2, "bill", "x"), (3, None, None)]
    articles_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    queries_df = spark.createDataFrame(
        [(1, "wifi, wifi?"), (2, "Bill")], ["item_id", "text"]
    )
    idf = math.log(1 + 2.5 / 1.5)
    assert collect_by_key(
        search(articles_df, queries_df), "doc_id", "score"
    ) == pytest.approx(
        {1: idf * 2.2 * 3 / (3 + 1.2 * 1.75), 2: idf * 2.2 * 2 / (2 + 1.2)}
    )
    with pytest.raises(ValueError, match="without a filter"):
        search(articles_df, queries_df, ["all"])


def make_random_text(rng, max_words):
    """Generate text with skewed word frequencies: a few words are common and most are rare."""
    return " ".join(
        f"w{int(400 ** rng.random())}" for _ in range(rng.randint(1, max_words))
    )


def test_pruning_skips_most_pairs_without_changing_results(spark, landing, monkeypatch):
    rng = random.Random(4)
    texts = [
        f"{make_random_text(rng, 3)}\n{make_random_text(rng, 60)}" for _ in range(500)
    ]
    # Seven copies of an article create a tie that spans the top-5 cutoff.
    texts += texts[:50] * 6
    rng.shuffle(texts)
    queries = [make_random_text(rng, 25) for _ in range(40)] + [
        "w1",
        "w1 w2",
        "w399",
        "",
        None,
    ]
    landing_dir = landing(
        documents=[
            {"doc_id": n, "text": text, "source": f"src{n % 9}"}
            for n, text in enumerate(texts)
        ],
        benchmark=[{"item_id": n, "text": text} for n, text in enumerate(queries * 2)]
        * 2,
    )
    original_contenders = max_score.contenders
    candidate_counts = []

    def spy_contenders(postings, terms):
        candidate_counts.append(original_contenders(postings, terms).count())
        return original_contenders(postings, terms)

    monkeypatch.setattr(max_score, "contenders", spy_contenders)
    expected = run_sql_spec("knowledge_search", landing_dir)
    assert_same_rows(records(knowledge_search(spark, landing_dir)), expected)
    monkeypatch.setattr(max_score, "_DEFERRED_SHARE", 1.0)
    assert_same_rows(records(knowledge_search(spark, landing_dir)), expected)
    assert (
        candidate_counts[0] < len(queries) * len(texts) / 8
        and candidate_counts[0] < candidate_counts[1]
    )


def upload_texts(spark, warehouse_dir, texts):
    upload_df = spark.createDataFrame(list(texts.items()), "id string, content string")
    return tuple(knowledge_upload(spark, str(warehouse_dir), upload_df).first())


def read_index_tables(spark, warehouse_dir):
    index = stored_articles.KnowledgeIndex(spark, f"{warehouse_dir}/knowledge_index")
    return [
        records(table)
        for table in (index.read(), index.postings(), index.frequencies())
    ]


def test_incremental_uploads_match_full_load(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        stored_articles, "UpsertTable", partial(UpsertTable, snapshot_every=3)
    )
    rng, texts = random.Random(6), {}
    for _ in range(4):
        choices = [None, "", "same", *(make_random_text(rng, 20) for _ in range(9))]
        updates = {f"id {rng.randrange(25)}": rng.choice(choices) for _ in range(12)}
        upload_texts(spark, tmp_path / "grown", updates)
        texts |= updates
    upload_texts(spark, tmp_path / "fresh", texts)
    paths = [str(tmp_path / name) for name in ("grown", "fresh")]
    for actual, expected in zip(*(read_index_tables(spark, path) for path in paths)):
        assert_same_rows(actual, expected)
    queries = ["same", *(make_random_text(rng, 9) for _ in range(9))]
    assert_same_rows(
        *(records(knowledge_lookup(spark, path, queries)) for path in paths)
    )


def test_index_after_deletes_matches_full_load_of_remaining_articles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        stored_articles, "UpsertTable", partial(UpsertTable, snapshot_every=2)
    )
    rng, (actual_dir, expected_dir) = random.Random(9), (
        str(tmp_path / name) for name in ("shrunk", "fresh")
    )
    retained = {f"doc{n}": make_random_text(rng, 20) for n in range(20)}
    deleted = {
        "rare": "Unique\nw1",
        "copy": retained["doc3"],
        "empty": "",
        "null": None,
    }
    upload_texts(spark, actual_dir, retained | deleted)
    upload_texts(spark, expected_dir, retained)
    assert knowledge_withdraw(
        spark, actual_dir, [*deleted, "rare", "unknown", None]
    ).first() == (4,)
    for actual, expected in zip(
        read_index_tables(spark, actual_dir), read_index_tables(spark, expected_dir)
    ):
        assert_same_rows(actual, expected)
    queries = ["unique", retained["doc3"]]
    assert_same_rows(
        *(
            records(knowledge_lookup(spark, path, queries))
            for path in (actual_dir, expected_dir)
        )
    )

    paths_before = sorted(Path(actual_dir).rglob("*"))
    for ids in ("rare", []):
        assert knowledge_withdraw(spark, actual_dir, ids).first() == (0,)
    assert sorted(Path(actual_dir).rglob("*")) == paths_before


def test_index_can_be_emptied_and_repopulated(spark, output):
    with pytest.raises(LookupError, match="is missing"):
        knowledge_withdraw(spark, output, ["1"])
    upload_texts(spark, output, {"1": "first", "2": "second"})
    assert knowledge_withdraw(spark, output, spark.range(5)).first() == (2,)
    assert read_index_tables(spark, output) == [[], [], []]
    assert knowledge_lookup(spark, output, ["first"]).isEmpty()
    assert upload_texts(spark, output, {"1": "first"}) == (1, 1, 0)
    assert collect_by_key(
        knowledge_statistics(spark, output), "token", "article_count"
    ) == {"first": 1}


def test_candidate_shortlisting_does_not_change_results(spark, output, monkeypatch):
    rng = random.Random(8)
    texts = [
        f"{make_random_text(rng, 3)}\n{make_random_text(rng, 60)}" for _ in range(2000)
    ]
    # Seven copies of an article create a tie that spans the top-5 cutoff.
    rows = [
        (f"doc{n}", text, f"src{n % 9}")
        for n, text in enumerate(texts + texts[:200] * 6)
    ]
    knowledge_upload(
        spark, output, spark.createDataFrame(rows, ["id", "content", "source"])
    )
    queries = [make_random_text(rng, 12) for _ in range(10)] + [
        "w399",
        "unknown",
        "",
        None,
    ]
    for sources, max_filter_keys in (([], len(rows)), (["src3", "absent"], 0)):
        monkeypatch.setattr(slots, "MOST_KEYS_NAMED", max_filter_keys)
        run_lookup = partial(knowledge_lookup, spark, output, queries, sources)
        assert_same_rows(
            records(run_lookup(shortlist_postings=0)), records(run_lookup())
        )


def test_common_term_postings_are_fetched_only_for_candidates(
    spark, output, monkeypatch
):
    texts = {
        f"doc{n}": "Help\nhow do I " + ("reset" if n < 25 else "pay")
        for n in range(900)
    }
    upload_texts(spark, output, texts)
    upload_texts(spark, output, {"doc0": texts["doc899"]})
    original_postings = stored_articles.KnowledgeIndex.postings
    fetched_dfs = []

    def spy_postings(index, *filters):
        fetched_dfs.append(original_postings(index, *filters))
        return fetched_dfs[-1]

    monkeypatch.setattr(stored_articles.KnowledgeIndex, "postings", spy_postings)
    hits_df = knowledge_lookup(
        spark, output, ["How do I reset?"], shortlist_postings=1000
    )
    assert collect_by_key(hits_df, "position", "id") == {
        n: f"doc{n}" for n in range(1, 6)
    }
    assert [df.count() for df in fetched_dfs] == [24, 24, 24 * 5]

    index = stored_articles.KnowledgeIndex(spark, f"{output}/knowledge_index")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        sparse_lookup_df = index.read(
            spark.createDataFrame([("doc0",), ("doc99",)], ["id"])
        )
        assert "In(id, [doc0,doc99])" in get_physical_plan(sparse_lookup_df)


def test_upload_tokenizes_only_changed_articles(spark, output, monkeypatch):
    texts = {f"doc{n}": f"Title\nword{n} common" for n in range(30)}
    assert upload_texts(spark, output, texts) == (30, 30, 0)
    original_postings = ranking.postings
    tokenized_texts = []

    def spy_postings(articles_df, *args):
        tokenized_texts.append(sorted(row.text for row in articles_df.collect()))
        return original_postings(articles_df, *args)

    monkeypatch.setattr(ranking, "postings", spy_postings)
    assert upload_texts(spark, output, texts | {"extra": "common"}) == (1, 1, 0)
    assert upload_texts(spark, output, {"doc7": "Fresh"}) == (1, 0, 1)
    paths_before = sorted(Path(output).rglob("*"))
    assert upload_texts(spark, output, {"doc7": "Fresh"}) == (0, 0, 0)
    assert sorted(Path(output).rglob("*")) == paths_before
    assert tokenized_texts == [["common"], ["Fresh", texts["doc7"]]]

    hits_df = knowledge_lookup(spark, output, ["word7", "fresh", "title"], limit=3)
    assert [
        (row.item_id, row.id)
        for row in hits_df.orderBy("item_id", "position").collect()
    ] == [
        (1, "doc7"),
        *((2, f"doc{n}") for n in range(3)),
    ]
    statistics = collect_by_key(knowledge_statistics(spark, output), "token")
    assert "word7" not in statistics
    assert list(statistics["common"].values())[1:] == [
        30,
        31,
        31,
        (29 * 4 + 2 + 2) / 31,
    ]


def test_failed_upload_does_not_affect_index_or_next_upload(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        stored_articles, "UpsertTable", partial(UpsertTable, snapshot_every=2)
    )
    upload_texts(spark, tmp_path, {"a": "first"})
    tables_before = read_index_tables(spark, tmp_path)
    original_upsert = UpsertTable.upsert

    def fail_on_records_upsert(table, df, batch):
        if table.key == ["id"]:
            raise OSError("simulated fault")
        original_upsert(table, df, batch)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated fault"
    ):
        patch.setattr(UpsertTable, "upsert", fail_on_records_upsert)
        upload_texts(spark, tmp_path, {"a": "lost"})
    for actual, expected in zip(read_index_tables(spark, tmp_path), tables_before):
        assert_same_rows(actual, expected)
    upload_texts(spark, tmp_path, {"b": "second"})
    statistics_df = knowledge_statistics(spark, str(tmp_path))
    assert collect_by_key(statistics_df, "token", "df") == {"first": 1, "second": 1}
    with pytest.raises(Exception, match="has no id"):
        upload_texts(spark, tmp_path, {None: "nameless"})


def find_postings_shuffles(plans):
    return re.findall(r"Exchange \w+\([^\n]*token#[^\n]*doc_id#", "\n".join(plans))


def test_postings_are_written_in_bounded_partitions_without_shuffle(
    spark, output, monkeypatch, written_plans
):
    parallelism = spark.sparkContext.defaultParallelism
    texts = {f"doc{n}": "help\nme me" for n in range(40 * parallelism)}
    monkeypatch.setattr(ranking, "TEXT_BYTES_PER_TASK", 200)
    upload_texts(spark, output, texts)
    assert (
        len(list(Path(output, "knowledge_index/postings").rglob("*.parquet")))
        == 2 * parallelism
    )
    upload_texts(spark, output, {"doc0": "me"})
    assert not find_postings_shuffles(written_plans)
    occurrences = collect_by_key(
        knowledge_statistics(spark, output), "token", "occurrences"
    )
    assert occurrences == {"help": 2 * len(texts) - 2, "me": 2 * len(texts)}


def test_upload_deduplication_shuffles_only_for_duplicate_ids(spark):
    upload_df = spark.createDataFrame(
        [("a", "one"), ("b", "two"), ("b", "zwei")], ["id", "content"]
    )
    assert collect_by_key(
        knowledge.normalize_uploaded_records(upload_df), "id", "content"
    ) == {"a": "one", "b": "zwei"}
    unique_df = knowledge.normalize_uploaded_records(
        upload_df.where("content <> 'zwei'")
    )
    assert "Exchange" not in get_physical_plan(unique_df)
    assert collect_by_key(unique_df, "id", "content") == {"a": "one", "b": "two"}


def test_filtering_index_records_preserves_assigned_ids(spark):
    rows = [("2.md", "two", "late"), ("10.md", "ten", "early")]
    articles_df = spark.createDataFrame(rows, ["source", "content", "origin"])
    filtered_df = knowledge.build_index_records(articles_df, "origin").where(
        "origin = 'late'"
    )
    assert collect_by_key(filtered_df, "id", "content") == {"doc1": "two"}


def test_search_after_delete_does_not_shuffle_postings(spark, output, written_plans):
    upload_texts(
        spark, output, {"a": "router reset", "b": "router bill", "c": "router"}
    )
    knowledge_withdraw(spark, output, ["a", "b"])
    upload_texts(spark, output, {"b": "reset"})
    written_plans.clear()
    hits_df = knowledge_lookup(spark, output, ["router", "reset", "bill"])
    assert collect_by_key(hits_df, "item_id", "id") == {0: "c", 1: "b"}
    assert not find_postings_shuffles(written_plans)


def test_scoring_partition_count_scales_with_pair_count(spark, monkeypatch):
    articles_df = spark.range(20).selectExpr(
        "id AS doc_id", "'router' AS text", "'faq' AS source"
    )
    original_contenders = max_score.contenders
    partition_counts = []

    def spy_contenders(documents_df, terms):
        partition_counts.append(documents_df.rdd.getNumPartitions())
        return original_contenders(documents_df, terms)

    monkeypatch.setattr(max_score, "contenders", spy_contenders)
    monkeypatch.setattr(max_score, "_POSTINGS_PER_TASK", 1)
    queries_df = spark.createDataFrame([(1, "router")], ["item_id", "text"])
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert collect_by_key(
            search(articles_df, queries_df, limit=2), "position", "doc_id"
        ) == {1: 0, 2: 1}
    assert min(partition_counts) >= 20
