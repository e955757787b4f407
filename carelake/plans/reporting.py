"""Business reporting: measures, glossary terms, ad hoc SQL and referential integrity checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from carelake.operators import audit, glossary
from carelake.operators.measures import (
    HEADLINE_MEASURES,
    format_measures,
    evaluate_measures,
)
from carelake.plans.inputs import AS_OF, Source
from carelake.session import create_literal_df
from carelake.sources import catalog, incremental
from carelake.sources.event_feeds import FEEDS
from carelake.sources.schemas import (
    CARE_TABLES,
    CHURN_SCORES,
    NESTED_TABLES,
    PROFILES,
    RECOMMENDATIONS,
    SHARED_TABLES,
    STRING,
    LONG,
    struct_type,
)
from carelake.sources.tables import Tables
from carelake.sources.warehouse import Warehouse, count_table_rows

BILLED_BY_LAST_NAME_SQL = """
WITH billing AS (
    SELECT account_id, count(*) AS invoices, sum(CAST(amount AS DECIMAL(18, 2))) AS total
    FROM fact_invoice
    WHERE period_end >= :since
    GROUP BY account_id
)
SELECT account_id, last_name, invoices, CAST(total AS DOUBLE) AS billed
FROM billing JOIN dim_account USING (account_id) JOIN dim_customer USING (customer_id)
WHERE contains(last_name, :name_part)
"""


def _with_derived_tables(inputs: Source) -> Tables:
    derived_tables = {
        CHURN_SCORES: inputs.scores,
        RECOMMENDATIONS: inputs.recommendations,
        PROFILES: inputs.profiles,
    }
    return inputs.tables.including(derived_tables)


def measure_report(
    spark: SparkSession,
    source: str,
    measures: Sequence[str] = tuple(HEADLINE_MEASURES),
    by: dict | None = None,
    where: dict | None = None,
    displayed: bool = False,
) -> DataFrame:
    """Evaluate measures, grouped and filtered by fields from their own or related tables.

    ``by`` maps output columns to ``table.column`` fields; ``where`` maps fields to allowed values.
    If ``displayed`` is true, the measures are returned as strings in their display formats.
    """
    report_df = evaluate_measures(
        _with_derived_tables(Source(spark, source)), measures, by, where
    )
    return format_measures(report_df) if displayed else report_df


def business_measures(spark: SparkSession, source: str) -> DataFrame:
    """Compute the twelve headline business measures over all data."""
    return measure_report(spark, source)


def measures_by_region_segment(spark: SparkSession, source: str) -> DataFrame:
    """Compute the twelve headline measures by region and customer segment."""
    group_by = {"region": "dim_geography.region", "segment": "dim_customer.segment"}
    return measure_report(spark, source, by=group_by)


def measures_by_account_status(spark: SparkSession, source: str) -> DataFrame:
    """Compute account-level measures for urban areas by account status and credit class.

    The two account counts apply their own status filter, so their values repeat across statuses.
    """
    measures = (
        "active_accounts",
        "suspended_accounts",
        "monthly_recurring_revenue",
        "total_billed",
        "open_balance",
        "first_bill_count",
        "avg_csat",
    )
    group_by = {
        "status": "dim_account.status",
        "credit_class": "dim_account.credit_class",
    }
    return measure_report(
        spark, source, measures, group_by, where={"dim_geography.urban_flag": True}
    )


def revenue_by_product_plan(spark: SparkSession, source: str) -> DataFrame:
    """Compute active subscriptions and monthly revenue by product and plan; retired IDs are null."""
    group_by = {
        "product_id": "dim_product.product_id",
        "plan_id": "dim_plan.plan_id",
        "product_name": "dim_product.name",
        "plan_name": "dim_plan.name",
    }
    revenue_df = measure_report(
        spark, source, ("subscriptions", "monthly_recurring_revenue"), group_by
    )
    return revenue_df.where(F.col("subscriptions") > 0)


def offer_acceptance_by_promotion(spark: SparkSession, source: str) -> DataFrame:
    """Compute the offer acceptance rate by promotion and channel."""
    group_by = {
        "promotion_id": "dim_promotion.promotion_id",
        "channel": "fact_offer.channel",
        "promotion_name": "dim_promotion.name",
        "promotion_type": "dim_promotion.type",
    }
    return measure_report(
        spark, source, ("offers", "accepted", "offer_acceptance_rate"), group_by
    )


def register_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """Register a warehouse in the Spark catalog so SQL can query e.g. ``gold.customer_360``."""
    registered = catalog.register(Warehouse(spark, warehouse))
    return create_literal_df(
        spark, registered, struct_type(layer=STRING, table_name=STRING)
    )


def run_sql(
    spark: SparkSession,
    source: str,
    statement: str,
    parameters: dict | None = None,
    register: bool = False,
) -> DataFrame:
    """Run a SQL query against the gold tables, exposed as temporary views of the same name.

    ``parameters`` are bound to the ``:name`` markers and are never interpolated into the
    statement. An unbound marker raises an error that names it. If ``register`` is true, the
    warehouse is first registered in the catalog so table names can also be qualified by layer.
    """
    if register:
        register_tables(spark, source)
    inputs = Source(spark, source)
    tables = _with_derived_tables(inputs)
    derived_names = (
        *NESTED_TABLES,
        *SHARED_TABLES,
        *FEEDS,
        CHURN_SCORES,
        RECOMMENDATIONS,
        PROFILES,
    )
    for name in dict.fromkeys([*CARE_TABLES, *derived_names, *inputs.published]):
        # Loading a table triggers a file listing, so only load tables named in the statement.
        if name in statement.lower():
            tables.rows(name).createOrReplaceTempView(name)
    return spark.sql(statement, args=parameters or {})


def gold_sql_query(
    spark: SparkSession,
    source: str,
    name_part: str = "O'",
    since: date = date(2026, 1, 1),
) -> DataFrame:
    """Run a saved query for billing since a date, filtered by a substring of the last name."""
    return run_sql(
        spark, source, BILLED_BY_LAST_NAME_SQL, {"name_part": name_part, "since": since}
    )


def glossary_terms(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    terms: Sequence[str] = tuple(glossary.TERMS),
) -> DataFrame:
    """Return the records that match each business glossary term."""
    return glossary.resolve_terms(Source(spark, source).tables, terms, as_of)


def table_manifest(spark: SparkSession, source: str) -> DataFrame:
    """List the deduplicated row count and columns of every care, nested and event table."""
    tables = Source(spark, source).tables
    dfs = {name: tables.rows(name) for name in (*CARE_TABLES, *NESTED_TABLES, *FEEDS)}
    report_rows = [
        (name, count, dfs[name].columns)
        for name, count in count_table_rows(dfs).items()
    ]
    schema = struct_type(
        table_name=STRING, records=LONG, column_names=ArrayType(STRING)
    )
    return create_literal_df(spark, report_rows, schema)


def streamed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current rows of a streaming sink table, whether or not the stream is running."""
    return incremental.read_table(spark, folder)


def relationship_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report missing and orphaned foreign keys that affect profiles, measures and the graph."""
    return audit.relationship_audit(Source(spark, source).tables)
