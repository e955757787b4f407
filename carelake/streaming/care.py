"""Streaming jobs for the care teams: message routing and updates to the profile's billing data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.conditional import is_true
from carelake.functions.numeric import exact_difference
from carelake.functions.temporal import utc_hour
from carelake.operators import ledger, routing
from carelake.operators.glossary import is_unpaid
from carelake.operators.rollups import LATEST_INVOICE_COLUMN_MAP
from carelake.plans.inputs import AS_OF, Source
from carelake.session import map_concurrently, create_empty_df, union_by_name
from carelake.sources.curation import parse_temporal_fields
from carelake.sources.incremental import TOMBSTONE_COLUMN
from carelake.sources.schemas import BILLING_LEDGER, BUILT_INVOICES
from carelake.sources.warehouse import GOLD, Warehouse
from carelake.sources.workspace import materialize
from carelake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamingJob,
    cached,
    current,
)

_OPEN_INVOICE = "open_invoice"
_PUBLISHED_INVOICES = "published_invoices"


def message_routing(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    as_of: date = AS_OF,
    source: str | None = None,
) -> DataFrame:
    """Route each incoming message exactly once to its journey's queue, recording the reason.

    Profiles are snapshotted from ``source`` (default: the landing folder) when the stream starts.
    Returns hourly message and handoff counts for each queue.
    """
    job = StreamingJob(spark, "message_routing", landing, output, pace)
    profiles_df = Source(spark, source or landing, as_of).profiles(
        routing.SIGNAL_COLUMNS
    )
    signals_df = materialize(routing.get_profile_signals(profiles_df))
    contacts_df = parse_temporal_fields(job.read("fact_contact"), "fact_contact")
    passthrough_columns = (
        "contact_id",
        "customer_id",
        "contact_ts",
        "handoff_to_agent",
    )
    matches_df = routing.match_keywords(
        contacts_df, *passthrough_columns
    ).dropDuplicates(["contact_id"])
    schema = routing.route(matches_df, signals_df).schema
    queues_table = job.append_table("queues", schema, partition_by=["journey"])
    job.run(
        matches_df,
        lambda batch, batch_id: queues_table.append(
            routing.route(batch, signals_df), batch_id
        ),
    )
    return (
        queues_table.read()
        .groupBy(utc_hour("contact_ts").alias("hour_start"), "journey")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("handoff_to_agent").alias("handoffs"),
        )
    )


def _running_billing_status(
    accounts: DataFrame, published_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return each account's customer, latest invoice and unpaid balance over all invoices so far.

    A duplicate invoice can affect the balance but not which invoice is latest, so only unpaid
    invoice IDs need deduplication state. Later payments of those invoices are supplied by
    ``accounts`` and subtracted from the totals.
    """
    invoices_df = union_by_name(
        [published_df, incoming_df.withColumn("streamed", F.lit(True))]
    )
    unpaid_filter = is_true(is_unpaid())
    deduped_unpaid_df = invoices_df.where(unpaid_filter).dropDuplicates(["invoice_id"])
    return (
        union_by_name([accounts, deduped_unpaid_df, invoices_df.where(~unpaid_filter)])
        .groupBy("account_id")
        .agg(
            *map(current, ("customer_id", "paid_ct", "paid_amount")),
            *ledger.billing_status_aggregates(F.col("streamed")),
        )
        .select(
            "account_id",
            "customer_id",
            "newest.*",
            (F.col("unpaid_ct") - F.zeroifnull("paid_ct")).alias("unpaid_ct"),
            exact_difference("open_balance", F.zeroifnull("paid_amount")).alias(
                "open_balance"
            ),
        )
    )


def _build_ledger_entries(batch: DataFrame) -> DataFrame:
    """What a batch adds to the streamed ledger: its unpaid invoices, and its new latest ones."""
    unpaid_df = (
        batch.where(F.col(_OPEN_INVOICE).isNotNull())
        .select(*ledger.LEDGER_COLUMNS, _OPEN_INVOICE)
        .distinct()
    )
    latest_df = batch.where("streamed").select(
        "account_id", *LATEST_INVOICE_COLUMN_MAP.values()
    )
    # Rebalance to avoid many small files, since the ledger is read for every profile served.
    return union_by_name([unpaid_df, latest_df.toDF(*ledger.LEDGER_COLUMNS)]).hint(
        "rebalance"
    )


def profile_refresh(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    source: str | None = None,
) -> DataFrame:
    """Keep the billing columns of a stored profile up to date as invoices stream in.

    Each run resumes from the profile published in the ``output`` warehouse: its accounts and
    ledger seed Spark's keyed state, and duplicate invoices are counted once. Invoices that the
    stream has already counted are deducted from the balance if the published build marks them as
    paid. Without a build, accounts come from the landing folder and start with no invoices.
    ``source`` overrides the folder that accounts are read from.

    Each micro-batch reads and writes only the accounts it has invoices for. The job also maintains
    its own ledger, which warehouse reports merge with the ledger of the currently published build.
    """
    job = StreamingJob(spark, "profile_refresh", landing, output, pace)
    warehouse = Warehouse(spark, job.warehouse)
    incoming_df = parse_temporal_fields(
        job.read("fact_invoice"), "fact_invoice"
    ).select(*ledger.LEDGER_COLUMNS)
    if warehouse.has(GOLD, BILLING_LEDGER):
        source = source or warehouse.root
        build_tables = dict.fromkeys(
            (GOLD, name) for name in (BILLING_LEDGER, BUILT_INVOICES)
        )
        billing_ledger_df, built_invoices_df = warehouse.read_all(build_tables)
    else:
        source = source or landing
        billing_ledger_df = create_empty_df(spark, incoming_df.schema)
        built_invoices_df = billing_ledger_df.select(ledger.LEDGER_KEY)
    published_df = job.read_static(_PUBLISHED_INVOICES, billing_ledger_df, "invoice_id")
    published_df = published_df.where(F.col("account_id").isNotNull()).select(
        *ledger.LEDGER_COLUMNS
    )
    unpaid_df = incoming_df.withColumn(_OPEN_INVOICE, ledger.unpaid_invoice_id()).where(
        F.col(_OPEN_INVOICE).isNotNull()
    )
    key_columns = ["account_id", _OPEN_INVOICE]
    ledger_table = job.upsert_table(
        "ledger", unpaid_df.schema, key=key_columns, cluster_by=key_columns
    )

    counted_df = union_by_name(
        [job.delivered(_PUBLISHED_INVOICES), ledger_table.read()]
    )
    owners_df = Source(spark, source).profiles(("account_id", "customer_id"))
    owners_df = owners_df.join(
        ledger.aggregate_payments(counted_df, billing_ledger_df, built_invoices_df),
        "account_id",
        "left",
    )
    accounts_df = job.read_static("accounts", owners_df, "account_id")

    status_df = _running_billing_status(accounts_df, published_df, incoming_df)
    profile_schema = status_df.drop("last_period_end", "streamed").schema
    profile_table = job.upsert_table(
        "billing_profile", profile_schema, key=["account_id"]
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as cached_df:
            updates_df = cached_df.where(F.col(_OPEN_INVOICE).isNull())
            changes = {
                profile_table: updates_df.withColumn(
                    TOMBSTONE_COLUMN, F.col("customer_id").isNull()
                ),
                ledger_table: _build_ledger_entries(cached_df),
            }
            map_concurrently(
                spark, lambda table: table.upsert(changes[table], batch_id), changes
            )

    job.run(union_by_name([status_df, unpaid_df]), upsert_batch, mode="update")
    return profile_table.read()
