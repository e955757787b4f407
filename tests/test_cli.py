"""Tests for the command-line interface."""

from functools import wraps

import pytest
from pyspark.sql import SparkSession

from carelake import cli
from carelake.jobs import jobs
from carelake.plans.profiles import customer_360, profile_lookup
from tests.helpers import collect_by_key


@pytest.fixture(autouse=True)
def running_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", lambda: SparkSession.builder)


@pytest.mark.parametrize("name", jobs())
def test_help_prints_job_docstring(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert jobs()[name].__doc__.split()[0] in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, landing, output):
    landing_dir = landing(dim_account=[{"account_id": "A", "open_date": "2027-01-01"}])
    options = ["--as-of", "2028-01-01", "--max-periods", "2", "--save", output]
    cli.main(["billing_periods", landing_dir, *options])
    assert collect_by_key(spark.read.parquet(output), "period_no", "is_first_bill") == {
        0: True,
        1: False,
    }


def test_prints_result_without_save_option(landing, capsys):
    query = "SELECT upper(:word) AS said, count(*) AS customers FROM dim_customer"
    cli.main(["run_sql", landing(), query, "--parameters", '{"word": "hello"}'])
    assert "HELLO" in capsys.readouterr().out


def test_retries_report_when_tables_are_republished_mid_run(
    spark, landing, tmp_path, monkeypatch
):
    warehouse_dir = str(tmp_path / "warehouse")
    save_path = str(tmp_path / "saved")
    attempts = []

    def publish_profile(last_name):
        customers = [{"customer_id": "C", "last_name": last_name}]
        accounts = [{"account_id": "A", "customer_id": "C"}]
        customer_360(
            spark, landing(dim_customer=customers, dim_account=accounts), warehouse_dir
        )

    @wraps(profile_lookup)
    def lookup_and_republish_once(session, **kwargs):
        attempts.append(profile_lookup(session, **kwargs))
        if len(attempts) == 1:
            publish_profile("New")
        return attempts[-1]

    publish_profile("Old")
    monkeypatch.setattr(
        cli, "jobs", lambda: {"profile_lookup": lookup_and_republish_once}
    )
    cli.main(
        ["profile_lookup", warehouse_dir, "--customer-ids", "C", "--save", save_path]
    )
    assert collect_by_key(
        spark.read.parquet(save_path), "customer_id", "last_name"
    ) == {"C": "New"}
    assert len(attempts) == 2
