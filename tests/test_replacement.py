"""Tests that a failed run leaves the last committed tables readable and mutually consistent."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carelake.operators import billing as billing_rules
from carelake.plans import billing, graph, loading
from carelake.sources import files
from carelake.sources.landing import Landing
from carelake.sources.warehouse import MissingTableError, Warehouse
from tests.helpers import collect_by_key


def inject_write_failure(df):
    """Add a column that raises a simulated error only when the DataFrame is written."""
    return df.withColumn(
        "fault", F.raise_error(F.lit("simulated fault")).cast("string")
    )


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@pytest.fixture
def warehouse(spark, output):
    loading.tables_replace(
        spark, output, {"gold.a": spark.range(1), "silver.b": spark.range(2)}
    )
    return Warehouse(spark, output)


def test_multi_table_replace_is_atomic(spark, warehouse, output):
    mtimes_before = get_file_mtimes(output)
    wider_df = spark.range(5).withColumn("more", F.lit("x"))
    with pytest.raises(Exception, match="simulated fault"):
        loading.tables_replace(
            spark,
            output,
            {"gold.a": wider_df, "silver.b": inject_write_failure(wider_df)},
        )
    assert get_file_mtimes(output) == mtimes_before

    report_df = loading.tables_replace(
        spark, output, {"gold.a": wider_df, "silver.b": wider_df.limit(3)}
    )
    assert collect_by_key(report_df, "table_name", "row_count") == {
        "gold.a": 5,
        "silver.b": 3,
    }
    assert warehouse.read("gold", "a").columns == ["id", "more"]
    assert {path.name for path in Path(output).iterdir()} == {
        "gold",
        "silver",
        "_replaced",
    }
    (backup_path,) = Path(output).glob("_replaced/*/silver/b")
    assert spark.read.parquet(str(backup_path)).count() == 2


def test_table_stays_readable_while_replacement_is_staged_from_it(warehouse):
    with warehouse.replacement() as staged:
        staged.add("silver", "b", warehouse.read("silver", "b").where("id > 0"))
        assert warehouse.read("silver", "b").count() == 2
    assert warehouse.read("silver", "b").count() == 1


def test_partial_table_swap_is_rolled_back(spark, warehouse, output, monkeypatch):
    mtimes_before = get_file_mtimes(output)
    original_move = files.move

    def fail_on_last_table(spark, source, target):
        if "_staging" in source and source.endswith("silver/b"):
            raise OSError("simulated fault")
        original_move(spark, source, target)

    monkeypatch.setattr(files, "move", fail_on_last_table)
    with pytest.raises(OSError, match="simulated fault"):
        warehouse.publish_all(
            {("gold", "a"): spark.range(7), ("silver", "b"): spark.range(7)}
        )
    assert get_file_mtimes(output) == mtimes_before


def test_failed_billing_run_preserves_previous_invoice_lines(
    spark, awkward, output, monkeypatch
):
    billing.billing_run(spark, awkward, output)
    mtimes_before = get_file_mtimes(output)
    monkeypatch.setattr(
        billing_rules, "invoice_totals", lambda *_: inject_write_failure(spark.range(1))
    )
    with pytest.raises(Exception, match="simulated fault"):
        billing.billing_run(spark, awkward, output)
    assert get_file_mtimes(output) == mtimes_before


def test_missing_event_table_error_names_load_job(spark, landing, output):
    loading.gold_curate(spark, landing(), output)
    with pytest.raises(MissingTableError, match="run the job outage_events_load"):
        graph.graph_edges(spark, output)


TABLES = [("gold", "a"), ("gold", "added"), ("silver", "b")]
OLD_ROW_COUNTS = {("gold", "a"): 1, ("silver", "b"): 2}
# One rename for the swap record, two to back up old tables, three for new tables, one to commit.
NUM_RENAMES = 7


def publish(spark, output, num_rows):
    Warehouse(spark, output).publish_all(
        dict.fromkeys(TABLES, spark.range(num_rows, numPartitions=1))
    )


def count_rows_with_new_reader(spark, output):
    reader = Warehouse(spark, output)
    tables = [
        (layer, name) for layer in ("gold", "silver") for name in reader.names(layer)
    ]
    assert tables == [table for table in TABLES if reader.has(*table)]
    return {table: reader.read(*table).count() for table in tables}


@contextmanager
def storage_dying_after(monkeypatch, renames):
    """Simulate a storage failure: allow ``renames`` renames, then fail. All removals fail."""
    original_move, completed_moves = files.move, []

    def raise_storage_error(*_):
        raise OSError("simulated fault")

    def move_or_fail(*args):
        completed_moves.append(
            original_move(*args)
            if len(completed_moves) < renames
            else raise_storage_error()
        )

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated fault"
    ):
        patch.setattr(files, "move", move_or_fail)
        patch.setattr(files, "remove", raise_storage_error)
        yield


@pytest.mark.parametrize("renames", range(NUM_RENAMES))
def test_publish_recovers_from_crash_at_any_rename(
    spark, warehouse, output, monkeypatch, renames
):
    with storage_dying_after(monkeypatch, renames):
        publish(spark, output, 7)
    mtimes_after_crash = get_file_mtimes(output)
    assert count_rows_with_new_reader(spark, output) == OLD_ROW_COUNTS
    assert get_file_mtimes(output) == mtimes_after_crash
    publish(spark, output, 8)
    assert count_rows_with_new_reader(spark, output) == dict.fromkeys(TABLES, 8)
    assert not list(Path(output).glob("_switch-*"))


def test_recovery_resumes_after_crash_at_any_rename(
    spark, warehouse, output, monkeypatch
):
    with storage_dying_after(monkeypatch, NUM_RENAMES - 1):
        publish(spark, output, 7)
    for _ in range(NUM_RENAMES):
        with storage_dying_after(monkeypatch, 1):
            publish(spark, output, 8)
        assert count_rows_with_new_reader(spark, output) == OLD_ROW_COUNTS
    publish(spark, output, 9)
    assert count_rows_with_new_reader(spark, output) == dict.fromkeys(TABLES, 9)


def test_reader_sees_consistent_snapshot_between_renames(
    spark, warehouse, output, monkeypatch
):
    original_move, snapshots = files.move, []

    def move_then_read(*args):
        original_move(*args)
        snapshots.append(count_rows_with_new_reader(spark, output))

    monkeypatch.setattr(files, "move", move_then_read)
    publish(spark, output, 7)
    assert snapshots == [OLD_ROW_COUNTS] * (NUM_RENAMES - 1) + [
        dict.fromkeys(TABLES, 7)
    ]


def test_query_sees_consistent_tables_during_concurrent_swaps(spark, output):
    publish(spark, output, 1)
    reader = Warehouse(spark, output)
    with ThreadPoolExecutor() as pool:
        write_future = pool.submit(
            lambda: [publish(spark, output, num_rows) for num_rows in range(2, 8)]
        )
        while not write_future.done():
            assert (
                len(
                    reader.undisturbed(
                        lambda: {reader.read(*t).count() for t in TABLES}
                    )
                )
                == 1
            )
    write_future.result()


def test_interrupted_swap_allows_unrelated_publish_and_recovery(
    spark, warehouse, output, monkeypatch
):
    with storage_dying_after(monkeypatch, 5):
        publish(spark, output, 7)
    warehouse.publish("bronze", "other", spark.range(4))
    assert not Path(output, "silver/b").exists()
    restored_df = loading.warehouse_recover(spark, output)
    assert sorted(collect_by_key(restored_df, "table_name")) == [
        "gold.a",
        "gold.added",
        "silver.b",
    ]
    assert {
        table: spark.read.parquet(warehouse.path(*table)).count()
        for table in OLD_ROW_COUNTS
    } == OLD_ROW_COUNTS
    assert warehouse.read("bronze", "other").count() == 4


def test_failed_import_preserves_landing_zone(spark, landing, monkeypatch):
    landing_zone = Landing(spark, landing(benchmark=[{"item_id": 1}]))
    with storage_dying_after(monkeypatch, 3):
        landing_zone.replace({"benchmark": spark.range(5).toDF("item_id")})
    assert (
        "benchmark" in landing_zone.names()
        and landing_zone.read("benchmark").count() == 1
    )
