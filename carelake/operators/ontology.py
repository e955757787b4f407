"""Business entities and their relationships, mapped to the underlying tables."""

from __future__ import annotations

from typing import NamedTuple


class Entity(NamedTuple):
    """An entity type backed by a table, with one instance per row identified by the key column."""

    name: str
    table: str
    key: str
    synonyms: tuple[str, ...] = ()


class Relationship(NamedTuple):
    """A directed relationship, read from the table of ``holder``, which has the foreign key."""

    name: str
    source: Entity
    target: Entity
    holder: Entity

    @property
    def parent(self) -> Entity:
        """The entity referenced by the foreign key in ``holder``."""
        return self.source if self.holder == self.target else self.target


# Entity definitions and their business synonyms.
CUSTOMER = Entity(
    "Customer",
    "dim_customer",
    "customer_id",
    ("subscriber", "account holder", "client"),
)
ACCOUNT = Entity("Account", "dim_account", "account_id", ("billing account",))
GEOGRAPHY = Entity(
    "Geography", "dim_geography", "geo_id", ("location", "service area", "zip")
)
COVERAGE = Entity(
    "Coverage", "fact_coverage", "coverage_id", ("available service", "speeds")
)
PRODUCT = Entity(
    "Product", "dim_product", "product_id", ("service", "line of business")
)
PLAN = Entity("Plan", "dim_plan", "plan_id", ("rate plan", "tariff"))
SUBSCRIPTION = Entity("Subscription", "fact_subscription", "subscription_id")
INVOICE = Entity("Invoice", "fact_invoice", "invoice_id", ("bill", "statement"))
WORK_ORDER = Entity(
    "WorkOrder",
    "fact_work_order",
    "work_order_id",
    ("ticket", "service request", "truck roll"),
)
APPOINTMENT = Entity(
    "Appointment", "fact_appointment", "appointment_id", ("visit", "technician window")
)
CONTACT = Entity(
    "Contact", "fact_contact", "contact_id", ("interaction", "call", "chat")
)
OUTAGE_EVENT = Entity("OutageEvent", "outage_events", "event_id")
WEB_SESSION = Entity("WebSession", "web_sessions", "session_id")

ENTITIES = (
    CUSTOMER,
    ACCOUNT,
    GEOGRAPHY,
    COVERAGE,
    PRODUCT,
    PLAN,
    SUBSCRIPTION,
    INVOICE,
    WORK_ORDER,
    APPOINTMENT,
    CONTACT,
    OUTAGE_EVENT,
    WEB_SESSION,
)


def _one_to_many(name: str, source: Entity, target: Entity) -> Relationship:
    return Relationship(name, source, target, holder=target)


def _many_to_one(name: str, source: Entity, target: Entity) -> Relationship:
    return Relationship(name, source, target, holder=source)


RELATIONSHIPS = (
    _one_to_many("customer_owns_account", CUSTOMER, ACCOUNT),
    _many_to_one("customer_has_location", CUSTOMER, GEOGRAPHY),
    _one_to_many("customer_is_contacted", CUSTOMER, CONTACT),
    _one_to_many("customer_has_outage_event", CUSTOMER, OUTAGE_EVENT),
    _one_to_many("customer_has_web_session", CUSTOMER, WEB_SESSION),
    _one_to_many("account_has_subscription", ACCOUNT, SUBSCRIPTION),
    _one_to_many("account_has_invoice", ACCOUNT, INVOICE),
    _one_to_many("account_has_workorder", ACCOUNT, WORK_ORDER),
    _many_to_one("subscription_for_product", SUBSCRIPTION, PRODUCT),
    _many_to_one("subscription_has_plan", SUBSCRIPTION, PLAN),
    _one_to_many("workorder_has_appointment", WORK_ORDER, APPOINTMENT),
    _one_to_many("geo_has_coverage", GEOGRAPHY, COVERAGE),
    _many_to_one("outage_event_in_geography", OUTAGE_EVENT, GEOGRAPHY),
)


def entity_named(name: str) -> Entity:
    """Look up an entity by name or synonym, case-insensitively."""
    for entity in ENTITIES:
        if name.casefold() in (entity.name.casefold(), *entity.synonyms):
            return entity
    raise ValueError(
        f"Unknown entity {name!r}; choose from {[e.name for e in ENTITIES]}"
    )


def get_relationship(name: str) -> Relationship:
    """Look up a relationship by name."""
    by_name = {relationship.name: relationship for relationship in RELATIONSHIPS}
    if name not in by_name:
        raise ValueError(f"Unknown relationship {name!r}; choose from {list(by_name)}")
    return by_name[name]
