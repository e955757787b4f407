"""The billing run: monthly billing periods, charge lines and invoice totals.

Dates are assigned to periods by month arithmetic, so subscriptions and adjustments join to one
schedule row per account instead of needing a range join against every period.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.arrays import map_code_to_label
from carelake.functions.numeric import exact_sum, percent_of
from carelake.functions.temporal import monthly_anchor, whole_months_between
from carelake.functions.text import format_padded_id
from carelake.operators.joins import lookup
from carelake.operators.ranking import with_group_row_number
from carelake.session import union_by_name
from carelake.sources.tables import Tables

# Charge categories, in the order they appear on a statement.
RECURRING, ONE_TIME, USAGE, CREDIT = CATEGORIES = (
    "recurring",
    "one-time",
    "usage",
    "credit",
)
LINE_COLUMNS = ("account_id", "period_no", "category", "source_id", "amount")

# Statement descriptions by charge type. Recurring charges are prefixed with the product id.
_MONTHLY_SERVICE = "monthly service"
_DESCRIPTIONS = {
    "activation": "One-time activation fee",
    "proration": "Partial month proration",
    USAGE: "Data usage overage",
    CREDIT: "Goodwill/service credit",
}


@dataclass(frozen=True)
class BillingTerms:
    """Commercial terms for a billing run.

    An account is billed for its first ``max_periods`` months. A subscription is charged in every
    period from its start date. Charges stop after the period containing its end date only if
    ``honor_end_date`` is set.
    """

    max_periods: int = 12
    activation_fee: float = 35.0
    proration_percent: int = 20
    days_to_pay: int = 20
    honor_end_date: bool = False


STANDARD_TERMS = BillingTerms()


def build_schedules(
    tables: Tables, as_of: date, terms: BillingTerms = STANDARD_TERMS
) -> DataFrame:
    """Return the monthly ``anchor`` and number of ``periods`` for each account with an open date.

    There is one period per whole month up to ``as_of``, with a minimum of one and a cap of
    ``terms.max_periods``.
    """
    anchors_df = tables.rows(
        "dim_account",
        "account_id",
        monthly_anchor("open_date").alias("anchor"),
        where=F.col("open_date").isNotNull(),
    )
    capped_months = F.least(
        whole_months_between("anchor", F.lit(as_of)), F.lit(terms.max_periods)
    )
    return anchors_df.withColumn(
        "periods", F.greatest(capped_months, F.lit(1)).cast("long")
    )


def filter_billable_schedules(schedule_df: DataFrame, tables: Tables) -> DataFrame:
    """Filter schedules to accounts that have ever had a subscription."""
    subscribers_df = (
        tables.deliveries("fact_subscription").select("account_id").distinct()
    )
    return schedule_df.join(subscribers_df, "account_id", "left_semi")


def periods(schedule_df: DataFrame) -> DataFrame:
    """Return one row per account and period, with no gaps or overlaps. Period 0 is the first bill."""
    period_numbers = F.sequence(F.lit(0), F.col("periods") - 1)
    period_no = F.col("period_no").cast("int")
    return schedule_df.withColumn("period_no", F.explode(period_numbers)).select(
        "account_id",
        "period_no",
        F.add_months("anchor", period_no).alias("period_start"),
        F.date_sub(F.add_months("anchor", period_no + 1), 1).alias("period_end"),
        (period_no == 0).alias("is_first_bill"),
    )


def get_invoice_adjustments(tables: Tables) -> DataFrame:
    """Return the usage and credit lines of issued invoices, dated at the invoice's period end."""
    adjustment_lines = F.filter(
        "invoice_lines", lambda line: line.category.isin(USAGE, CREDIT)
    )
    lines = tables.rows(
        "fact_invoice",
        "invoice_id",
        "account_id",
        "period_end",
        F.inline(adjustment_lines),
    )
    return lines.select(
        "account_id",
        F.col("period_end").alias("day"),
        "category",
        F.concat_ws("/", "invoice_id", "invoice_line_id").alias("source_id"),
        "amount",
    )


def _period_number(day: str) -> Column:
    return whole_months_between("anchor", day).cast("long")


def _build_first_bill_fees(
    schedule_df: DataFrame, spans_df: DataFrame, terms: BillingTerms
) -> DataFrame:
    initial_spans_df = spans_df.where(F.col("first") == 0)
    opening_mrc_df = initial_spans_df.groupBy("account_id").agg(
        exact_sum("mrc").alias("opening")
    )
    proration_base = F.coalesce("opening", F.lit(0.0)) + terms.activation_fee
    fees = F.create_map(
        F.lit("activation"),
        F.lit(terms.activation_fee),
        F.lit("proration"),
        percent_of(proration_base, terms.proration_percent),
    )
    return schedule_df.join(opening_mrc_df, "account_id", "left").select(
        "account_id",
        F.lit(0).cast("long").alias("period_no"),
        F.lit(ONE_TIME).alias("category"),
        F.explode(fees).alias("source_id", "amount"),
    )


def build_charge_lines(
    schedule_df: DataFrame,
    subscriptions: DataFrame,
    adjustments_df: DataFrame,
    terms: BillingTerms = STANDARD_TERMS,
) -> DataFrame:
    """Build the charge lines for every scheduled period, each with a ``description``.

    The result has a recurring line for each started subscription, activation and proration fees
    on the first bill, and the adjustments dated within a period. Null amounts are billed as 0.
    Subscriptions with a null start date and adjustments with a null date are not billed.
    """
    last_period = F.col("periods") - 1
    if terms.honor_end_date:
        last_period = F.least(last_period, _period_number("end_date"))
    started_df = subscriptions.where(F.col("start_date").isNotNull())
    spans_df = (
        lookup(started_df, schedule_df, "account_id", "inner")
        .withColumns(
            {
                "first": F.greatest(_period_number("start_date"), F.lit(0)),
                "last": last_period,
            }
        )
        .where(F.col("first") <= F.col("last"))
    )
    recurring_lines_df = spans_df.select(
        "account_id",
        F.explode(F.sequence("first", "last")).alias("period_no"),
        F.lit(RECURRING).alias("category"),
        F.col("subscription_id").alias("source_id"),
        F.col("mrc").alias("amount"),
        "product_id",
    )
    adjustment_lines_df = (
        lookup(adjustments_df, schedule_df, "account_id", "inner")
        .withColumn("period_no", _period_number("day"))
        .where(F.col("period_no").between(0, F.col("periods") - 1))
        .select(*LINE_COLUMNS)
    )
    lines = union_by_name(
        [
            recurring_lines_df,
            _build_first_bill_fees(schedule_df, spans_df, terms),
            adjustment_lines_df,
        ]
    )
    charge_type = F.when(F.col("category") == ONE_TIME, F.col("source_id")).otherwise(
        F.col("category")
    )
    service_label = F.concat_ws(" ", "product_id", F.lit(_MONTHLY_SERVICE))
    described_df = lines.withColumn(
        "description", map_code_to_label(charge_type, _DESCRIPTIONS, service_label)
    )
    return described_df.withColumn("amount", F.coalesce("amount", F.lit(0.0))).drop(
        "product_id"
    )


def with_invoice_id(rows: DataFrame) -> DataFrame:
    """Prepend a deterministic ``invoice_id`` derived from the account and period."""
    invoice_id = format_padded_id(
        F.concat("account_id", F.lit("-")), "period_no", digits=3
    )
    return rows.select(invoice_id.alias("invoice_id"), "*")


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add deterministic ``invoice_id`` and ``invoice_line_id`` columns."""
    line_id = F.concat_ws("/", "invoice_id", "category", "source_id")
    return with_invoice_id(lines).withColumn("invoice_line_id", line_id)


def invoice_totals(
    periods_df: DataFrame, lines: DataFrame, terms: BillingTerms = STANDARD_TERMS
) -> DataFrame:
    """Build one invoice per account and period, with its due date, line count and exact total."""
    totals_df = lines.groupBy("account_id", "period_no").agg(
        F.count("*").alias("line_count"), exact_sum("amount").alias("amount")
    )
    invoices = periods_df.join(totals_df, ["account_id", "period_no"], "left").select(
        "account_id",
        "period_no",
        "period_start",
        "period_end",
        F.date_add("period_end", terms.days_to_pay).alias("due_date"),
        "is_first_bill",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
    )
    return with_invoice_id(invoices)


def build_statements(
    invoices: DataFrame, lines: DataFrame, owners_df: DataFrame
) -> DataFrame:
    """Join each line to its invoice and customer, numbering lines by category and then source id."""
    period_keys = ["account_id", "period_no"]
    sort_keys = [
        F.array_position(F.lit(list(CATEGORIES)), F.col("category")),
        "source_id",
    ]
    numbered_df = with_group_row_number(
        lines, period_keys, sort_keys
    ).withColumnRenamed("position", "line_no")
    headers_df = invoices.select(
        *period_keys, "due_date", F.col("amount").alias("invoice_amount")
    )
    return lookup(
        numbered_df,
        headers_df.join(owners_df, "account_id", "left"),
        period_keys,
        "inner",
    ).select(
        *period_keys,
        "line_no",
        "customer_id",
        "invoice_id",
        "due_date",
        "invoice_amount",
        "invoice_line_id",
        "description",
        "amount",
    )
