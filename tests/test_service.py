"""Tests for line quality, usage, outages and related offers, with hand-computed expected values."""

from datetime import date, datetime

from carelake.plans import sales, service
from tests.helpers import collect_by_key, records

CUSTOMER = {"customer_id": "C", "geo_id": "G"}
ACCOUNT = {"account_id": "A", "customer_id": "C", "status": "active"}


def make_reading(day, circuit=1, **metrics):
    return {
        "account_id": "A",
        "circuit_id": circuit,
        "reading_date": f"2026-06-{day:02}",
    } | metrics


def test_days_are_classified_as_healthy_unhealthy_or_unknown(spark, landing):
    boundary_metrics = {
        "uptime_pct": 99.5,
        "latency_ms": 44.99,
        "packet_loss_pct": 0.99,
    }
    readings = [
        make_reading(1, **boundary_metrics),
        make_reading(2, **boundary_metrics | {"latency_ms": 45.0}),
        make_reading(3, **boundary_metrics),
        make_reading(3, circuit=2),
        make_reading(4, packet_loss_pct=1.0),
    ]
    health_df = service.service_health(spark, landing(fact_daily_reading=readings))
    health_flags = [
        row["healthy"] for row in records(health_df.orderBy("reading_date"))
    ]
    assert health_flags == [True, False, None, False]


def test_averages_round_half_up(spark, landing):
    readings = [
        make_reading(1, uptime_pct=1.0, latency_ms=20.0),
        make_reading(2, uptime_pct=1.01, latency_ms=20.1),
    ]
    folder = landing(fact_daily_reading=readings)
    assert service.service_quality(spark, folder).first()[1:] == (2, 1.01, 20.1)
    assert (
        service.service_quality(spark, folder, since=date(2026, 6, 2)).first().readings
        == 1
    )


def test_usage_sums_circuits_per_day_and_treats_null_as_zero(spark, landing):
    readings = [
        make_reading(1, gb_used=0.1),
        make_reading(1, circuit=2, gb_used=0.2),
        make_reading(5),
    ]
    folder = landing(dim_account=[ACCOUNT], fact_daily_reading=readings + readings[:1])
    assert service.usage_summary(spark, folder).first()[1:] == (
        2,
        0.3,
        0.15,
        0.3,
        0,
        0.0,
        0,
    )
    series_df = service.usage_series(spark, folder, since=date(2026, 6, 2))
    assert [tuple(row) for row in series_df.collect()] == [
        ("A", date(2026, 6, 5), 1, None, None)
    ]


def test_outage_windows_cover_24_hours_of_contacts_and_prior_week_of_readings(
    spark, landing
):
    contact_times = ["10 11:59:59", "10 12:00", "11 11:59:59", "11 12:00"]
    outage = {"outage_id": "O", "geo_id": "G", "start_time": "2026-06-10 12:00"}
    folder = landing(
        dim_customer=[CUSTOMER],
        dim_account=[ACCOUNT],
        fact_outage=[outage | {"resolved": True, "duration_hours": 1.15}],
        fact_contact=[
            {"contact_id": time, "customer_id": "C", "contact_ts": f"2026-06-{time}"}
            for time in contact_times
        ],
        fact_daily_reading=[
            make_reading(day, uptime_pct=float(day)) for day in (2, 3, 9, 10, 11)
        ],
    )
    assert service.outage_aftermath(spark, folder).first()[3:] == (
        1,
        2,
        1,
        0,
        10.0,
        6.0,
    )
    (impact,) = records(service.outage_impacts(spark, folder))
    assert impact["affected_service"] == "Internet"
    assert impact["restored_time"] == datetime(2026, 6, 10, 13, 9)


def test_fastest_plan_requires_fiber_and_upgrade_selects_next_tier(spark, landing):
    plan = {"kind": "plan", "name": "Plan", "product_id": "PROD_INT"}
    subscription = {
        "subscription_id": "S",
        "account_id": "A",
        "product_id": "PROD_INT",
        "plan_id": "60",
    }
    folder = landing(
        dim_catalog=[
            plan | {"catalog_id": str(speed), "speed_mbps": speed, "price": speed / 10}
            for speed in (60, 250, 900, 2000)
        ],
        dim_geography=[
            {
                "geo_id": area,
                "coverage": [{"technology": technology, "max_down_mbps": 2000}],
            }
            for area, technology in [("G", "Cable"), ("H", "Fiber")]
        ],
        dim_customer=[CUSTOMER],
        dim_account=[ACCOUNT],
        fact_subscription=[subscription | {"status": "active"}],
    )
    max_speed_df = (
        sales.plan_availability(spark, folder).groupBy("geo_id").max("speed_mbps")
    )
    assert dict(max_speed_df.collect()) == {"G": 900, "H": 2000}
    assert sales.upgrade_candidates(spark, folder).first()[3:] == ("250", 19.0, 0.0)


def test_account_can_qualify_for_all_three_retention_offers(spark, landing):
    folder = landing(
        dim_customer=[CUSTOMER],
        dim_account=[ACCOUNT | {"status": "suspended"}],
        fact_subscription=[
            {
                "subscription_id": "S",
                "account_id": "A",
                "status": "active",
                "mrc": 33.33,
            }
        ],
        fact_outage=[
            {"outage_id": "O", "geo_id": "G", "start_time": "2026-06-20 12:00"}
        ],
        fact_contact=[
            {"contact_id": contact_id, "customer_id": "C", "reason": "cancel_request"}
            for contact_id in "12"
        ],
    )
    offers = collect_by_key(
        sales.retention_offers(spark, folder), "cause", "offer_value"
    )
    assert offers == {"outage": 15.0, "high_risk": 30.0, "cancel_intent": 40.0}
