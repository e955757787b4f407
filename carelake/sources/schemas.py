"""Schemas for all tables. Dates and timestamps land as strings and are parsed during curation."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct_type(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def struct_array_type(**fields: DataType) -> ArrayType:
    """Build an array-of-structs type for nested child records."""
    return ArrayType(struct_type(**fields))


def _to_landed_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return struct_type(
            **{field.name: _to_landed_type(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_landed_type(data_type.elementType))
    return STRING if data_type in (DATE, TIMESTAMP) else data_type


@dataclass(frozen=True)
class TableSpec:
    """The definition of a customer care table.

    ``key`` is the primary key; if None, the whole row identifies a record. ``repeats`` means the
    source may deliver duplicates, which are always exact copies. ``cluster_by`` is the sort order
    of the stored curated table.
    """

    key: str | None
    repeats: bool
    schema: StructType
    cluster_by: tuple[str, ...] = ()

    @property
    def landed_schema(self) -> StructType:
        """The source schema, with dates and timestamps as strings."""
        return _to_landed_type(self.schema)


CARE_TABLES = {
    "dim_geography": TableSpec(
        key="geo_id",
        repeats=False,
        schema=struct_type(
            geo_id=STRING,
            zip=STRING,
            city=STRING,
            state=STRING,
            region=STRING,
            latitude=DOUBLE,
            longitude=DOUBLE,
            urban_flag=BOOLEAN,
            coverage=struct_array_type(
                coverage_id=STRING,
                technology=STRING,
                max_down_mbps=LONG,
                max_up_mbps=LONG,
            ),
        ),
    ),
    "dim_catalog": TableSpec(
        key="catalog_id",
        repeats=False,
        schema=struct_type(
            catalog_id=STRING,
            kind=STRING,
            name=STRING,
            category=STRING,
            product_id=STRING,
            speed_mbps=DOUBLE,
            data_gb=DOUBLE,
            price=DOUBLE,
            terms=STRING,
        ),
    ),
    "dim_customer": TableSpec(
        key="customer_id",
        repeats=False,
        schema=struct_type(
            customer_id=STRING,
            first_name=STRING,
            last_name=STRING,
            email=STRING,
            phone=STRING,
            date_of_birth=DATE,
            segment=STRING,
            geo_id=STRING,
            tenure_months=LONG,
            contact_pref=STRING,
            marketing_opt_in=BOOLEAN,
        ),
    ),
    "dim_account": TableSpec(
        key="account_id",
        repeats=False,
        schema=struct_type(
            account_id=STRING,
            customer_id=STRING,
            status=STRING,
            open_date=DATE,
            autopay=BOOLEAN,
            paperless_billing=BOOLEAN,
            credit_class=STRING,
            close_date=DATE,
            churn_label=LONG,
            offers=struct_array_type(
                offer_id=STRING,
                promotion_id=STRING,
                presented_date=DATE,
                status=STRING,
                channel=STRING,
            ),
        ),
    ),
    "fact_subscription": TableSpec(
        key="subscription_id",
        repeats=False,
        schema=struct_type(
            subscription_id=STRING,
            account_id=STRING,
            product_id=STRING,
            plan_id=STRING,
            device_id=STRING,
            start_date=DATE,
            end_date=DATE,
            status=STRING,
            mrc=DOUBLE,
        ),
    ),
    "fact_invoice": TableSpec(
        key="invoice_id",
        repeats=True,
        cluster_by=("account_id",),
        schema=struct_type(
            invoice_id=STRING,
            account_id=STRING,
            period_start=DATE,
            period_end=DATE,
            due_date=DATE,
            amount=DOUBLE,
            paid=BOOLEAN,
            paid_date=DATE,
            is_first_bill=BOOLEAN,
            invoice_lines=struct_array_type(
                invoice_line_id=STRING,
                description=STRING,
                category=STRING,
                amount=DOUBLE,
            ),
        ),
    ),
    "fact_daily_reading": TableSpec(
        key=None,
        repeats=True,
        cluster_by=("account_id", "reading_date", "circuit_id"),
        schema=struct_type(
            account_id=STRING,
            circuit_id=LONG,
            reading_date=DATE,
            gb_used=DOUBLE,
            minutes_used=LONG,
            latency_ms=DOUBLE,
            packet_loss_pct=DOUBLE,
            uptime_pct=DOUBLE,
        ),
    ),
    "fact_outage": TableSpec(
        key="outage_id",
        repeats=True,
        schema=struct_type(
            outage_id=STRING,
            geo_id=STRING,
            start_time=TIMESTAMP,
            end_time=TIMESTAMP,
            severity=STRING,
            duration_hours=DOUBLE,
            resolved=BOOLEAN,
            root_cause=STRING,
        ),
    ),
    "fact_work_order": TableSpec(
        key="work_order_id",
        repeats=True,
        cluster_by=("account_id",),
        schema=struct_type(
            work_order_id=STRING,
            account_id=STRING,
            type=STRING,
            opened_date=DATE,
            closed_date=DATE,
            status=STRING,
            priority=STRING,
            resolution=STRING,
            appointments=struct_array_type(
                appointment_id=STRING,
                window_start=TIMESTAMP,
                window_end=TIMESTAMP,
                status=STRING,
                technician=STRING,
            ),
        ),
    ),
    "fact_contact": TableSpec(
        key="contact_id",
        repeats=True,
        cluster_by=("customer_id",),
        schema=struct_type(
            contact_id=STRING,
            customer_id=STRING,
            channel=STRING,
            reason=STRING,
            contact_ts=TIMESTAMP,
            handoff_to_agent=BOOLEAN,
            duration_min=LONG,
            message=STRING,
        ),
    ),
    "fact_feedback": TableSpec(
        key="feedback_id",
        repeats=True,
        schema=struct_type(
            feedback_id=STRING,
            account_id=STRING,
            csat=LONG,
            nps=LONG,
            comment=STRING,
            feedback_date=DATE,
        ),
    ),
}

# Schemas of all landing zone tables: the care tables, raw event lines, page views, help
# articles and search queries.
LANDED_SCHEMAS = {
    **{name: spec.landed_schema for name, spec in CARE_TABLES.items()},
    "event_lines": struct_type(
        file_name=STRING, line_no=LONG, feed=STRING, raw_line=STRING
    ),
    "events": struct_type(event_id=LONG, ts=TIMESTAMP, user_id=LONG, event_type=STRING),
    "documents": struct_type(doc_id=LONG, text=STRING, source=STRING),
    "benchmark": struct_type(item_id=LONG, text=STRING),
    "care_requests": struct_type(request_id=LONG, customer_id=STRING, message=STRING),
}

CHURN_SCORES = "ml_churn_score"
RECOMMENDATIONS = "ml_crosssell_reco"
PROFILES = "customer_360"
BILLING_LEDGER = "billing_ledger"
BUILT_INVOICES = "built_invoice_ids"


class NestedTableSpec(NamedTuple):
    """A child table stored as an array column of its parent table."""

    parent: str
    column: str


NESTED_TABLES = {
    "fact_coverage": NestedTableSpec("dim_geography", "coverage"),
    "fact_offer": NestedTableSpec("dim_account", "offers"),
    "fact_invoice_line": NestedTableSpec("fact_invoice", "invoice_lines"),
    "fact_appointment": NestedTableSpec("fact_work_order", "appointments"),
}


class SharedTableSpec(NamedTuple):
    """A logical table projected from a wider physical table, optionally filtered by ``kind``.

    ``columns`` maps logical column names to physical column names.
    """

    table: str
    columns: dict[str, str]
    kind: str | None = None

    @property
    def condition(self) -> str:
        """The SQL predicate that selects this table's rows from the physical table."""
        return f"kind = '{self.kind}'" if self.kind else "true"


def _build_catalog_spec(
    kind: str, *passthrough: str, **renamed: str
) -> SharedTableSpec:
    columns = {
        f"{kind}_id": "catalog_id",
        **dict(zip(passthrough, passthrough)),
        **renamed,
    }
    return SharedTableSpec("dim_catalog", columns, kind)


def _build_daily_series_spec(date_column: str, *metrics: str) -> SharedTableSpec:
    columns = {
        "account_id": "account_id",
        date_column: "reading_date",
        **dict(zip(metrics, metrics)),
    }
    return SharedTableSpec("fact_daily_reading", columns)


SHARED_TABLES = {
    "dim_product": _build_catalog_spec(
        "product", "name", "category", monthly_price="price"
    ),
    "dim_plan": _build_catalog_spec(
        "plan", "product_id", "name", "speed_mbps", "data_gb", "price"
    ),
    "dim_device": _build_catalog_spec(
        "device", model="name", type="category", monthly_price="price"
    ),
    "dim_promotion": _build_catalog_spec("promotion", "name", "terms", type="category"),
    "fact_usage_data": _build_daily_series_spec("usage_date", "gb_used"),
    "fact_usage_voice": _build_daily_series_spec("usage_date", "minutes_used"),
    "fact_service_metric": _build_daily_series_spec(
        "metric_date", "latency_ms", "packet_loss_pct", "uptime_pct"
    ),
}


class ForeignKey(NamedTuple):
    """A many-to-one relationship. The join key has the same name in both tables."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("dim_customer", "geo_id", "dim_geography"),
    ForeignKey("fact_outage", "geo_id", "dim_geography"),
    ForeignKey("dim_account", "customer_id", "dim_customer"),
    ForeignKey("fact_contact", "customer_id", "dim_customer"),
    ForeignKey(CHURN_SCORES, "customer_id", "dim_customer"),
    ForeignKey("fact_subscription", "account_id", "dim_account"),
    ForeignKey("fact_invoice", "account_id", "dim_account"),
    ForeignKey("fact_daily_reading", "account_id", "dim_account"),
    ForeignKey("fact_work_order", "account_id", "dim_account"),
    ForeignKey("fact_feedback", "account_id", "dim_account"),
    ForeignKey("fact_offer", "account_id", "dim_account"),
    ForeignKey(RECOMMENDATIONS, "account_id", "dim_account"),
    ForeignKey("fact_subscription", "product_id", "dim_product"),
    ForeignKey("fact_subscription", "plan_id", "dim_plan"),
    ForeignKey("fact_subscription", "device_id", "dim_device"),
    ForeignKey("fact_offer", "promotion_id", "dim_promotion"),
    ForeignKey("fact_invoice_line", "invoice_id", "fact_invoice"),
)


def get_flat_schema(name: str) -> StructType:
    """Return a table's flat-file schema, where nested arrays are split into separate tables."""
    if name == CHURN_SCORES:
        return struct_type(
            customer_id=STRING,
            account_id=STRING,
            churn_probability=DOUBLE,
            risk_band=STRING,
            top_reason=STRING,
            scored_date=DATE,
        )
    if name in SHARED_TABLES:
        table, columns, _ = SHARED_TABLES[name]
        return struct_type(
            **{alias: LANDED_SCHEMAS[table][c].dataType for alias, c in columns.items()}
        )
    if name in NESTED_TABLES:
        parent, column = NESTED_TABLES[name]
        schema = LANDED_SCHEMAS[parent]
        return StructType([schema[0], *schema[column].dataType.elementType])
    return StructType(
        [f for f in LANDED_SCHEMAS[name] if not isinstance(f.dataType, ArrayType)]
    )
