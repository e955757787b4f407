"""Tests that packed output reflects every pipeline stage and clean documents are unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import records
from tests.llm.corpus import make_documents_df, junk, prose
from tests.llm.test_packing import check_sequence_lengths, reassemble_token_ids

BENCHMARK_ITEM = prose(5000, lines=2)


def write_corpus(data_dir, docs, labels):
    ids = pa.array([doc[0] for doc in docs], pa.int64())
    texts = [doc[1] for doc in docs]
    nulls = pa.nulls(len(docs), pa.string())
    tables = {
        "documents": {
            "doc_id": ids,
            "text": pa.array(texts, pa.string()),
            "n_chars": nulls.cast(pa.int64()),
            **dict.fromkeys(
                ("lang", "source", "kept", "n_removed", "contaminated"), nulls
            ),
        },
        "labels": {
            "doc_id": pa.array(labels.keys(), pa.int64()),
            "quality": pa.array(labels.values(), pa.int64()),
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_end_to_end(spark, tmp_path, ids_of):
    clean_docs = {i: prose(i, lines=12) for i in range(40)} | {
        None: prose(99),
        40: prose(40, 2000),
    }
    low_quality_docs = {100 + i: junk(i + 500) for i in range(30)}
    repeated_passage = "\n".join(clean_docs[3].split("\n")[:4])
    injected_docs = [
        (200, junk(777)),
        (201, None),
        (202, ""),
        (0, clean_docs[0]),
        (203, clean_docs[1]),
        (204, f"{clean_docs[2]} One more word."),
        (205, f"{prose(205, 12)}\n{repeated_passage}"),
        (206, f"{prose(206)}\n{BENCHMARK_ITEM}\n{prose(207)}"),
        (208, repeated_passage),
    ]
    labels = dict.fromkeys(range(30), 1) | dict.fromkeys(low_quality_docs, 0)
    data_dir = write_corpus(
        tmp_path,
        [*clean_docs.items(), *low_quality_docs.items(), *injected_docs],
        labels,
    )
    pieces = records(corpus_pipeline.run(spark, data_dir))
    expected = clean_docs | {205: f"{prose(205, 12)}\n"}
    assert reassemble_token_ids(pieces) == {
        doc_id: ids_of(text) + [1] for doc_id, text in expected.items()
    }
    assert check_sequence_lengths(pieces, 2048)


def test_all_stages_handle_empty_input(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], {})
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_dfs = [
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert [records(df) for df in result_dfs] == [[]] * 5
    assert {tuple(df.columns) for df in result_dfs[:-1]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [None, 3, 3, 4, 5]),
        ("near_dedup", [None, 1, 2, 3, 5]),
        ("substring_dedup", [None, 1, 2, 3, 5]),
        ("decontamination", [None, 1, 2, 3, 3, 4, 5]),
        ("packing", [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, expected
):
    texts = {
        None: prose(3),
        1: None,
        2: "",
        3: prose(3),
        4: prose(3),
        5: prose(5, 3000),
    }
    ids = [*texts, 3]
    conflicting_names = (
        "kept",
        "text_hash",
        "n_removed",
        "n_words",
        "contaminated",
        "matches",
        "start",
    )
    conflicting_cols = {column: ["mine"] * len(ids) for column in conflicting_names}
    docs_df = make_documents_df(
        spark, [texts[doc_id] for doc_id in ids], ids, **conflicting_cols
    )
    rows = records(
        dict(corpus_pipeline.STAGES)[name](
            spark, docs_df, write_corpus(tmp_path, [], {})
        )
    )
    if name == "packing":
        rows = [row for row in rows if row["start"] == 0]
        assert {row["doc_tokens"] for row in rows if row["doc_id"] in (1, 2)} == {1}
    else:
        null_row = dict.fromkeys(corpus_pipeline.DOCUMENT_COLUMNS)
        assert all(
            r == null_row | {"doc_id": r["doc_id"], "text": texts[r["doc_id"]]}
            for r in rows
        )
    assert (
        sorted((row["doc_id"] for row in rows), key=lambda doc_id: doc_id or 0)
        == expected
    )
