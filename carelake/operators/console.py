"""Care console queries: lookups, search, profile cards, alerts, briefings and account details."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.arrays import array_of_non_nulls, map_code_to_label
from carelake.functions.conditional import any_of, is_in, is_true
from carelake.functions.numeric import whole_percent
from carelake.functions.text import (
    format_fixed_point,
    initials,
    money_text,
    null_to_empty,
)
from carelake.operators.churn_rules import is_high_risk
from carelake.operators.invoices import invoice_history
from carelake.operators.joins import lookup
from carelake.operators.ranking import first_per_key, top_n_per_group
from carelake.operators.service import usage_series, work_order_history
from carelake.session import union_by_name
from carelake.sources.tables import Tables

CustomerIds = str | Iterable[str] | DataFrame | None

DEFAULT_SEARCH_LIMIT = 10
PAGE_SIZE = 500
MAX_INLINED_PRODUCTS = 500


def filter_by_customers(df: DataFrame, customer_ids: CustomerIds) -> DataFrame:
    """Filter by a customer id, an iterable of ids or a DataFrame of ids. ``None`` keeps all rows."""
    if customer_ids is None:
        return df
    if isinstance(customer_ids, DataFrame):
        ids_df = customer_ids.select("customer_id").distinct()
        return lookup(df, ids_df, "customer_id", "left_semi")
    return df.where(is_in("customer_id", customer_ids))


def get_primary_accounts(df: DataFrame, customer_ids: CustomerIds = None) -> DataFrame:
    """Return the row with the lowest account id for each customer. Unknown ids are ignored."""
    return first_per_key(
        filter_by_customers(df, customer_ids), "customer_id", "account_id"
    )


SEARCH_COLUMNS = (
    "customer_id",
    "account_id",
    "first_name",
    "last_name",
    "city",
    "state",
    "account_status",
)


def search_customers(
    profiles_df: DataFrame, terms: Sequence[str], limit: int = DEFAULT_SEARCH_LIMIT
) -> DataFrame:
    """Return up to ``limit`` accounts per term whose customer id, first or last name contains it.

    Matching is case-insensitive and literal (no wildcards). All terms are evaluated in one scan.
    """
    search_fields = {
        f"lower_{name}": F.lower(name)
        for name in ("customer_id", "first_name", "last_name")
    }
    matching_terms = F.filter(
        F.lit(list(dict.fromkeys(terms))).cast("array<string>"),
        lambda term: any_of(
            F.col(field).contains(F.lower(term)) for field in search_fields
        ),
    )
    lowercased_df = profiles_df.withColumns(search_fields)
    matches_df = lowercased_df.select(
        F.explode(matching_terms).alias("term"), *SEARCH_COLUMNS
    )
    top_matches_df = top_n_per_group(
        matches_df, ["term"], ["customer_id", "account_id"], limit
    )
    return top_matches_df.select("term", "position", *SEARCH_COLUMNS)


def _parse_product_list() -> Column:
    tokens = F.transform(
        F.split(null_to_empty("product_list"), ","), lambda token: F.trim(token)
    )
    return F.array_remove(tokens, "")


def with_product_names(
    profiles_df: DataFrame,
    products_df: DataFrame,
    most_inlined: int = MAX_INLINED_PRODUCTS,
) -> DataFrame:
    """Add the names of the listed and recommended products. Unknown ids pass through unchanged.

    A catalog of up to ``most_inlined`` products is inlined in the query plan as literals to avoid
    a shuffle. Larger catalogs are joined.
    """
    names_df = products_df.select("product_id", "name")
    names_by_id = dict(names_df.limit(most_inlined + 1).collect())
    if len(names_by_id) > most_inlined:
        return _with_joined_product_names(profiles_df, names_df)
    product_names = F.transform(
        _parse_product_list(), lambda code: map_code_to_label(code, names_by_id, code)
    )
    recommended_id = F.col("top_crosssell_product")
    return profiles_df.withColumns(
        {
            "product_names": F.array_join(product_names, ", "),
            "top_crosssell_product_name": map_code_to_label(
                recommended_id, names_by_id, recommended_id
            ),
        }
    )


def _with_joined_product_names(
    profiles_df: DataFrame, names_df: DataFrame
) -> DataFrame:
    product_lists_df = profiles_df.select("product_list").distinct()
    exploded_df = product_lists_df.select(
        "*", F.posexplode(_parse_product_list()).alias("place", "product_id")
    )
    labels = F.collect_list(
        F.struct("place", F.coalesce("name", "product_id").alias("label"))
    )
    named_lists_df = (
        lookup(exploded_df, names_df, "product_id")
        .groupBy("product_list")
        .agg(F.array_join(F.sort_array(labels).label, ", ").alias("product_names"))
    )
    id_col = "top_crosssell_product"
    name_col = "top_crosssell_product_name"
    enriched_df = lookup(
        lookup(profiles_df, named_lists_df, "product_list"),
        names_df.toDF(id_col, name_col),
        id_col,
    )
    return enriched_df.withColumns(
        {
            "product_names": null_to_empty("product_names"),
            name_col: F.coalesce(name_col, id_col),
        }
    )


CARD_COLUMNS = (
    "account_id",
    "first_name",
    "last_name",
    "product_list",
    "total_mrc",
    "open_balance",
    "last_invoice_amount",
    "last_invoice_paid",
    "churn_probability",
    "top_crosssell_product",
)


def profile_cards(profiles_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Format each profile for display."""
    payment_label = F.when(F.col("last_invoice_paid"), "current").otherwise(
        "payment due"
    )
    return with_product_names(profiles_df, products_df).select(
        "account_id",
        "product_names",
        "top_crosssell_product_name",
        initials("first_name", "last_name").alias("initials"),
        money_text("total_mrc").alias("mrc_text"),
        money_text("open_balance").alias("balance_text"),
        money_text("last_invoice_amount").alias("last_invoice_text"),
        whole_percent("churn_probability").alias("risk_percent"),
        payment_label.alias("payment_label"),
    )


SIGNAL_COLUMNS = (
    "account_id",
    "last_invoice_is_first_bill",
    "last_invoice_paid",
    "risk_band",
    "churn_top_reason",
    "recent_outage_exposure",
    "top_crosssell_product",
)


def _build_alert(signal: str, level: str, detail: Column | None = None) -> Column:
    fields = {"signal": signal, "level": level, "detail": detail}
    return F.struct(
        *(F.lit(value).cast("string").alias(name) for name, value in fields.items())
    )


def account_signals(profiles_df: DataFrame) -> DataFrame:
    """Return each account's alerts in display order, or a single ``no_flags`` row if it has none.

    A first bill with a null payment status is treated as unpaid.
    """
    is_first_bill_unpaid = F.col("last_invoice_is_first_bill") & ~is_true(
        "last_invoice_paid"
    )
    crosssell_product = F.col("top_crosssell_product")
    active_alerts = array_of_non_nulls(
        F.when(is_first_bill_unpaid, _build_alert("unpaid_first_bill", "warn")),
        F.when(
            is_high_risk(), _build_alert("high_risk", "bad", F.col("churn_top_reason"))
        ),
        F.when(F.col("recent_outage_exposure"), _build_alert("recent_outage", "bad")),
        F.when(
            crosssell_product.isNotNull(),
            _build_alert("crosssell", "info", crosssell_product),
        ),
    )
    alerts_df = profiles_df.select(
        "account_id", F.posexplode_outer(active_alerts).alias("place", "alert")
    )
    return alerts_df.select(
        "account_id",
        (F.coalesce("place", F.lit(0)).cast("long") + 1).alias("position"),
        F.coalesce("alert", _build_alert("no_flags", "ok")).alias("alert"),
    ).select("account_id", "position", "alert.*")


BRIEFING_COLUMNS = (
    *SIGNAL_COLUMNS,
    "customer_id",
    "first_name",
    "last_name",
    "last_invoice_amount",
    "open_balance",
    "top_crosssell_score",
)

# Templates for the lines of a briefing.
_FIRST_BILL_TEMPLATE = (
    "- This is their FIRST bill: %s (includes one-time activation + proration)."
)
_BALANCE_TEMPLATE = "- Open balance: %s."
_RISK_TEMPLATE = "- HIGH churn risk (%s). Consider a retention/loyalty credit."
_OUTAGE_TEMPLATE = "- Recent outage in their area — a service credit may apply."
_CROSS_SELL_TEMPLATE = "- Cross-sell opportunity: %s (score %s)."


def build_profile_briefings(profiles_df: DataFrame) -> DataFrame:
    """Build a short briefing per account: the customer's name, then one line per talking point."""
    crosssell_product = F.col("top_crosssell_product")
    balance = F.col("open_balance")
    first_bill_line = F.format_string(
        _FIRST_BILL_TEMPLATE, money_text("last_invoice_amount", "$?")
    )
    score_text = format_fixed_point("top_crosssell_score", 3)
    briefing = F.concat_ws(
        "\n",
        F.trim(F.concat_ws(" ", "first_name", "last_name")),
        F.when(F.col("last_invoice_is_first_bill"), first_bill_line),
        F.when(balance != 0, F.format_string(_BALANCE_TEMPLATE, money_text(balance))),
        F.when(is_high_risk(), F.format_string(_RISK_TEMPLATE, "churn_top_reason")),
        F.when(F.col("recent_outage_exposure"), _OUTAGE_TEMPLATE),
        F.when(
            crosssell_product.isNotNull(),
            F.format_string(_CROSS_SELL_TEMPLATE, crosssell_product, score_text),
        ),
    )
    return profiles_df.select("account_id", "customer_id", briefing.alias("briefing"))


def with_churn_record(
    profiles_df: DataFrame, as_of: date, scores_df: DataFrame | None
) -> DataFrame:
    """Add the ``churn`` struct from the published scores if given, otherwise from the profile."""
    if scores_df is not None:
        churn_df = scores_df.select("account_id", F.struct("*").alias("churn"))
        return profiles_df.join(churn_df, "account_id", "left").select(
            *profiles_df.columns, "churn"
        )
    top_reason = F.col("churn_top_reason").alias("top_reason")
    scored_date = F.lit(as_of).alias("scored_date")
    churn_struct = F.struct(
        "customer_id",
        "account_id",
        "churn_probability",
        "risk_band",
        top_reason,
        scored_date,
    )
    return profiles_df.withColumn("churn", churn_struct)


def _paginate(list_dfs: Mapping[str, DataFrame], page_size: int) -> DataFrame:
    """Collect each list into an array per account and ``page``, adding page and entry counts."""
    page = F.ceil(F.col("position") / page_size).alias("page")
    entries_df = union_by_name(
        df.select("account_id", page, F.struct(*df.columns[1:]).alias(name))
        for name, df in list_dfs.items()
    )
    page_arrays = (F.sort_array(F.collect_list(name)).alias(name) for name in list_dfs)
    account_window = Window.partitionBy("account_id")
    totals = {
        f"total_{name}": F.sum(F.size(name)).over(account_window) for name in list_dfs
    }
    pages_df = entries_df.groupBy("account_id", "page").agg(*page_arrays)
    return pages_df.withColumns({"pages": F.max("page").over(account_window), **totals})


def get_account_details(
    tables: Tables,
    profiles_df: DataFrame,
    customer_ids: CustomerIds = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the paginated details of each customer's primary account.

    ``profiles_df`` must include the ``churn`` struct. Lists are not truncated: invoices and work
    orders are sorted newest first, and usage oldest first. Each row holds up to ``page_size``
    entries per list, so most customers fit in one row and larger ones span multiple ``pages``.
    ``profile`` and ``churn`` are populated on page 1 only.
    """
    primary_df = get_primary_accounts(profiles_df, customer_ids)
    if customer_ids is not None and not isinstance(customer_ids, DataFrame):
        # At most one account is collected per requested id, and filtering on them prunes the scans.
        tables = tables.for_accounts(
            row[0] for row in primary_df.select("account_id").collect()
        )
    enriched_df = with_product_names(primary_df, tables.rows("dim_product"))
    profile = F.struct(*enriched_df.drop("churn").columns).alias("profile")
    list_dfs = {
        "invoices": invoice_history(tables, limit=None),
        "work_orders": work_order_history(tables, limit=None),
        "days": usage_series(tables),
    }
    total_cols = [f"total_{name}" for name in list_dfs]
    details_df = (
        enriched_df.select("customer_id", "account_id", profile, "churn")
        .join(_paginate(list_dfs, page_size), "account_id", "left")
        .fillna({"page": 1, "pages": 1, **dict.fromkeys(total_cols, 0)})
        .withColumns({name: F.coalesce(name, F.array()) for name in list_dfs})
    )

    def keep_on_first_page(name: str) -> Column:
        # Arrow readers reject a null struct whose fields are declared non-nullable.
        nullable_struct = F.col(name).cast(
            details_df.schema[name].dataType.toNullable()
        )
        return F.when(F.col("page") == 1, nullable_struct).alias(name)

    def drop_usage_field(field_name: str) -> Column:
        return F.transform("days", lambda day: day.dropFields("position", field_name))

    return details_df.select(
        "customer_id",
        "account_id",
        "page",
        "pages",
        *total_cols,
        keep_on_first_page("profile"),
        keep_on_first_page("churn"),
        "invoices",
        "work_orders",
        drop_usage_field("minutes_used").alias("usage_data"),
        drop_usage_field("gb_used").alias("usage_voice"),
    )
