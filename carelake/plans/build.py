"""End-to-end pipeline from landing files to customer profiles, in four resumable stages."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.plans import loading, scoring
from carelake.plans.inputs import AS_OF, resolve_output_warehouse
from carelake.session import map_concurrently, create_literal_df
from carelake.sources import files
from carelake.sources.landing import Landing
from carelake.sources.schemas import (
    CARE_TABLES,
    CHURN_SCORES,
    PROFILES,
    RECOMMENDATIONS,
    STRING,
    LONG,
    struct_type,
)
from carelake.sources.warehouse import BRONZE, GOLD, Warehouse

log = logging.getLogger(__name__)

STAGES = ("setup", "bronze", "gold", "scores")
BUILT_TABLES = (
    *((BRONZE, name) for name in CARE_TABLES),
    *((GOLD, name) for name in (*CARE_TABLES, CHURN_SCORES, RECOMMENDATIONS, PROFILES)),
)

_PROGRESS_FILE = "build_progress.json"


class StageFailedError(RuntimeError):
    """Raised when a build stage fails. Downstream stages are not started."""

    def __init__(self, stage: str):
        super().__init__(
            f"Build stage {stage!r} failed; fix the cause and resume the build"
        )
        self.stage = stage


def get_finished_stages(warehouse: Warehouse) -> list[str]:
    """Return the stages whose warehouse outputs are complete and up to date."""
    progress = files.read_json(warehouse.spark, f"{warehouse.root}/{_PROGRESS_FILE}")
    return progress["finished"] if progress else []


def _record_progress(warehouse: Warehouse, finished: list[str]) -> None:
    files.write_json(
        warehouse.spark, f"{warehouse.root}/{_PROGRESS_FILE}", {"finished": finished}
    )


def run_stages(
    landing: Landing,
    warehouse: Warehouse,
    as_of: date,
    stages: Sequence[str] = STAGES,
    resume: bool = False,
    stand_in_labels: bool = False,
    buckets: int | None = None,
) -> list[str]:
    """Run the selected stages in build order and return the ones that were executed.

    With ``resume``, finished stages are skipped. Starting a stage marks it and all downstream
    stages as unfinished, because their outputs become stale.
    """
    if unknown := [stage for stage in stages if stage not in STAGES]:
        raise ValueError(f"Unknown build stages {unknown}; choose from {list(STAGES)}")
    actions = {
        "setup": lambda: loading.prepare_warehouse(landing, warehouse),
        "bronze": lambda: loading.copy_to_bronze(landing, warehouse),
        "gold": lambda: loading.promote_to_gold(warehouse, buckets),
        "scores": lambda: scoring.publish_model_scores_and_profile(
            warehouse.tables(), warehouse, as_of, stand_in_labels
        ),
    }
    finished, executed = get_finished_stages(warehouse), []
    for index, stage in enumerate(STAGES):
        if stage not in stages or (resume and stage in finished):
            continue
        finished = [upstream for upstream in STAGES[:index] if upstream in finished]
        _record_progress(warehouse, finished)
        log.info("Starting build stage %s", stage)
        try:
            actions[stage]()
        except Exception as error:
            raise StageFailedError(stage) from error
        finished.append(stage)
        executed.append(stage)
        _record_progress(warehouse, finished)
    return executed


def warehouse_build(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    as_of: date = AS_OF,
    stages: Sequence[str] = STAGES,
    resume: bool = False,
    stand_in_labels: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Build bronze, gold, scores and profiles, and return the row count of each table.

    ``stages`` selects a subset of setup, bronze, gold and scores. ``resume`` continues an
    interrupted build, skipping its finished stages. Without observed churn labels, the scores
    stage fails unless ``stand_in_labels`` allows training on synthetic labels. See
    ``gold_curate`` for ``buckets``.
    """
    warehouse = resolve_output_warehouse(spark, output)
    run_stages(
        Landing(spark, landing),
        warehouse,
        as_of,
        stages,
        resume,
        stand_in_labels,
        buckets,
    )
    existing_tables = [table for table in BUILT_TABLES if warehouse.has(*table)]
    report = map_concurrently(
        spark, lambda table: (*table, warehouse.read(*table).count()), existing_tables
    )
    return create_literal_df(
        spark, report, struct_type(layer=STRING, table_name=STRING, row_count=LONG)
    )
