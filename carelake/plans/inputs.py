"""Input sources for reports: a landing folder, or a warehouse built from one."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import churn_rules, offers
from carelake.operators.console import CustomerIds, filter_by_customers
from carelake.operators.profile import (
    BILLING_COLUMNS,
    PROFILE_COLUMNS,
    build_profiles,
    refresh_billing_columns,
)
from carelake.sources import incremental, slots
from carelake.sources.landing import Landing
from carelake.sources.schemas import (
    BILLING_LEDGER,
    BUILT_INVOICES,
    CHURN_SCORES,
    PROFILES,
    RECOMMENDATIONS,
)
from carelake.sources.warehouse import GOLD, Warehouse
from carelake.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# Default business date. Jobs never read the system clock, so reruns are deterministic.
AS_OF = date(2026, 6, 30)

# Path of the invoice stream's ledger of received records, relative to the warehouse root.
STREAMED_LEDGER_PATH = "streams/profile_refresh/ledger"


class Source:
    """Provides tables, scores and profiles, read from a warehouse or computed on the fly."""

    def __init__(self, spark: SparkSession, folder: str, as_of: date = AS_OF):
        self.as_of = as_of
        self._warehouse = Warehouse(spark, folder)
        self.published = self._warehouse.names(GOLD)
        self.tables = (
            self._warehouse if self.published else Landing(spark, folder)
        ).tables()

    def scores(self) -> DataFrame:
        """Return the published churn scores, falling back to the scorecard."""
        if CHURN_SCORES in self.published:
            return self._warehouse.read(GOLD, CHURN_SCORES)
        if self.published:
            log.warning(
                "%s has no churn scores; using the scorecard", self._warehouse.root
            )
        return churn_rules.scorecard_scores(self.tables, self.as_of)

    def recommendations(self) -> DataFrame:
        """Return the cross-sell recommendations, computing them if none are published."""
        if RECOMMENDATIONS in self.published:
            return self._warehouse.read(GOLD, RECOMMENDATIONS)
        return offers.recommendations(self.tables, self.as_of)

    def profiles(
        self, columns: Sequence[str] = PROFILE_COLUMNS, customer_ids: CustomerIds = None
    ) -> DataFrame:
        """Return the given customer profile columns, optionally filtered by customer.

        Published profiles are merged with streamed invoices missing from their batch build. For a
        short list of customer ids, an account filter is pushed down to both ledger scans.
        """
        if PROFILES in self.published:
            return self._warehouse.undisturbed(
                lambda: self._served(columns, customer_ids)
            )
        scores_df = self.scores() if self.published else None
        profiles_df = build_profiles(
            self.tables, self.as_of, scores=scores_df, columns=columns
        )
        return filter_by_customers(profiles_df, customer_ids)

    def _served(self, columns: Sequence[str], customer_ids: CustomerIds) -> DataFrame:
        profiles_df = filter_by_customers(
            self._warehouse.read(GOLD, PROFILES), customer_ids
        )
        spark = self._warehouse.spark
        path = f"{self._warehouse.root}/{STREAMED_LEDGER_PATH}"
        if set(columns).isdisjoint(BILLING_COLUMNS) or not incremental.is_table(
            spark, path
        ):
            return profiles_df.select(*columns)
        has_literal_ids = not isinstance(customer_ids, DataFrame | None)
        account_filter = (
            slots.build_pushdown_filter(profiles_df, "account_id")
            if has_literal_ids
            else F.lit(True)
        )
        ledger_df = self._warehouse.read(GOLD, BILLING_LEDGER).where(account_filter)
        built_invoices_df = self._warehouse.read(GOLD, BUILT_INVOICES).where(
            account_filter
        )
        streamed_df = incremental.open_table(spark, path).read(
            narrowed=lambda df: df.where(account_filter)
        )
        return refresh_billing_columns(
            profiles_df, ledger_df, built_invoices_df, streamed_df
        ).select(*columns)


def resolve_output_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    """Return the warehouse at ``output``, defaulting to a new one in the shared folder."""
    return Warehouse(spark, resolve_output_folder(spark, output, "warehouse"))
