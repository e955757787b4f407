"""Tests that reading a large CSV file in parallel splits matches Python's ``csv`` module."""

import csv
import random
from itertools import pairwise

import pytest

from carelake.sources import split_csv
from carelake.sources.flat_files import CsvFolder
from tests.helpers import assert_same_rows, get_physical_plan, records, settings

COLUMNS = ["feedback_id", "comment", "account_id"]
SPLIT_BYTES = 2000


@pytest.fixture(autouse=True)
def small_splits(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}):
        yield


@pytest.fixture
def passes(monkeypatch):
    """Capture the materialized result of each parsing pass over the files."""
    results, original_parse = [], split_csv._parsed

    def parse_spy(*args):
        results.append(original_parse(*args))
        return results[-1]

    monkeypatch.setattr(split_csv, "_parsed", parse_spy)
    return results


def make_random_rows(num_rows, seed=1):
    rng = random.Random(seed)
    tokens = [
        "plain",
        " é😀 ",
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\r\n",
        "\\",
        '",\n"',
        "#",
        "F1,x,A1",
    ]
    rows = [
        [
            f"F{seed}-{n}",
            *("".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(2)),
        ]
        for n in range(num_rows)
    ]
    # Include a value that spans several splits and whose lines look like CSV records.
    rows[num_rows // 2][1] = "F2,not a record,A2\n" * 400
    return rows


def write(path, rows, header=COLUMNS, encoding="utf-8", **dialect):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows([header, *rows])


def read_with_python_csv(*paths):
    rows = []
    for path in paths:
        with path.open(newline="", encoding="utf-8-sig") as file:
            rows += [
                {key: row[key] or None for key in COLUMNS}
                for row in csv.DictReader(file)
            ]
    return rows


@pytest.mark.parametrize(
    "dialect",
    [
        {"lineterminator": "\n"},
        {"lineterminator": "\r\n"},
        {"lineterminator": "\n", "quoting": csv.QUOTE_ALL, "encoding": "utf-8-sig"},
    ],
)
def test_reads_single_file_with_multiline_values(spark, tmp_path, dialect, passes):
    path = tmp_path / "fact_feedback.csv"
    write(path, make_random_rows(600), **dialect)
    result_df = CsvFolder(spark, tmp_path).read("fact_feedback", COLUMNS)
    assert "FileScan csv" not in get_physical_plan(result_df)
    assert_same_rows(records(result_df), read_with_python_csv(path))
    num_splits = split_csv._resolve_quote_state(passes[-1]).count()
    assert num_splits >= path.stat().st_size // SPLIT_BYTES > 10
    assert len(passes) == 2


def test_correctly_inferred_quote_state_needs_one_pass_and_no_shuffle(
    spark, tmp_path, passes, written_plans
):
    path = tmp_path / "fact_feedback.csv"
    write(
        path,
        [[f"F{n}", 'They said "soon",\nand\nnobody came', f"A{n}"] for n in range(500)],
    )
    result_df = CsvFolder(spark, tmp_path).read("fact_feedback", COLUMNS)
    assert_same_rows(records(result_df), read_with_python_csv(path))
    assert len(written_plans) == 1 and "Exchange" not in written_plans[0]
    assert split_csv._resolve_quote_state(passes[0]).where("inside").count() > 2
    assert passes[0].where("value IS NOT NULL").isEmpty()


def test_split_can_start_and_end_at_any_line(tmp_path, monkeypatch):
    monkeypatch.setattr(split_csv, "_BLOCK_BYTES", 64)
    rows = make_random_rows(40)[:20]
    write(tmp_path / "rows.csv", rows, lineterminator="\n")
    lines = (tmp_path / "rows.csv").read_bytes().split(b"\n")[:-1]
    for split_size in range(1, len(lines) + 1):
        parsed_rows = []
        partial_record = ""
        quote_count = 0
        for start, stop in pairwise(range(0, len(lines) + split_size, split_size)):
            split_id = (0, start)
            split = split_csv._Split(lines[start:stop])
            assert split.fits(quote_count % 2 == 1)
            summary_batch, *batches = split_csv._parse_split(
                split_id, split, COLUMNS, [split_id] * (quote_count % 2)
            )
            summary = summary_batch["summary"][0].as_py()
            quote_count = quote_count + summary["quotes"]
            partial_record = partial_record + summary["head"]
            if summary["tail"] is not None:
                parsed_rows += csv.reader([partial_record])
                partial_record = summary["tail"]
            for batch in batches:
                parsed_rows += map(
                    list, zip(*(batch[c].fill_null("").to_pylist() for c in COLUMNS))
                )
        assert parsed_rows == [COLUMNS, *rows] and not partial_record


def test_malformed_records_match_single_task_read(spark, tmp_path):
    # Synthetic bad records: too few and too many fields, a bare CR, a mid-file BOM, invalid UTF-8.
    malformed = [
        b"F1,short",
        b'F2,"a\nb",A2,x',
        b"F3,a\rb,A3",
        b"\xef\xbb\xbfF4,,",
        b"F5,\xff,A5",
        b",,",
    ]
    lines = [
        b"",
        ",".join(COLUMNS).encode(),
        *(line for line in malformed for _ in range(700)),
    ]
    (tmp_path / "fact_feedback.csv").write_bytes(b"\n".join(lines))
    split_df = CsvFolder(spark, tmp_path).read("fact_feedback", COLUMNS)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        unsplit_df = CsvFolder(spark, tmp_path).read("fact_feedback", COLUMNS)
        assert "FileScan csv" in get_physical_plan(
            unsplit_df
        ) and "FileScan csv" not in get_physical_plan(split_df)
        assert_same_rows(records(split_df), records(unsplit_df))


def test_reads_multiple_files_with_blank_lines_and_no_trailing_newline(spark, tmp_path):
    paths = [tmp_path / "fact_feedback" / f"{name}.csv" for name in ("a b", "c")]
    for seed, path in enumerate(paths):
        write(
            path,
            [[], *make_random_rows(100, seed), [], ["last", "x", "y\nz"]],
            lineterminator="\n",
        )
        path.write_bytes(path.read_bytes()[:-1])
    result_df = CsvFolder(spark, tmp_path).read("fact_feedback", COLUMNS)
    assert_same_rows(records(result_df), read_with_python_csv(*paths))
    write(paths[1], make_random_rows(3), header=COLUMNS[::-1], lineterminator="\n")
    with pytest.raises(ValueError, match="has the header"):
        CsvFolder(spark, tmp_path).read("fact_feedback")


@pytest.mark.parametrize(
    ("record", "last"),
    [
        ('F1,a 5" screen,A1\nF2,"two\nlines",A2\n', ""),
        ("F1,nothing quoted,A1\n", 'F2,x,"cut off'),
    ],
)
def test_stray_quotes_are_logged_and_parsed_correctly(
    spark, tmp_path, caplog, record, last
):
    path = tmp_path / "fact_feedback.csv"
    path.write_text(",".join(COLUMNS) + "\n" + record * 200 + last)
    result_df = CsvFolder(spark, tmp_path).read("fact_feedback", COLUMNS)
    assert_same_rows(records(result_df), read_with_python_csv(path))
    assert "stray quotes" in caplog.text


def test_small_files_use_native_csv_reader(spark, tmp_path):
    for file_index in range(8):
        write(tmp_path / "fact_feedback" / f"{file_index}.csv", [["F", "x" * 500, "A"]])
    assert "FileScan csv" in get_physical_plan(
        CsvFolder(spark, tmp_path).read("fact_feedback")
    )
