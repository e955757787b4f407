"""Generate a small landing dataset with a high density of edge cases.

All names, messages and malformed lines are synthetic. Values are sampled from small pools at and
around every boundary, so that ties, nulls and orphan records occur in many combinations.
"""

import random
from datetime import datetime, timedelta

BAD_DATES = [
    None,
    "",
    "n/a",
    "2026-02-30",
    "31/05/2026",
    "2026-6-1",
    " 2026-06-01",
    "2026-06-01\n",
]
BAD_TIMES = [
    None,
    "",
    "2026-06-31 10:15",
    "2026-06-20 24:00",
    "2026-06-20",
    "2026-06-20T10:00",
]
DATES = [
    "2024-02-29",
    "2025-06-30",
    "2026-01-01",
    "2026-01-31",
    "2026-03-28",
    "2026-05-15",
    "2026-05-16",
    "2026-06-15",
    "2026-06-16",
    "2026-06-29",
    "2026-06-30",
    "2026-07-04",
]
TIMES = [
    "2026-05-30 23:59:59",
    "2026-05-31 00:00",
    "2026-06-15 23:00",
    "2026-06-15 23:59:59",
    "2026-06-16 00:00",
    "2026-06-16 00:00:01",
    "2026-06-16 01:00",
    "2026-06-17 00:00:00",
    "2026-06-30 23:59",
    "2026-07-01 00:00",
]
NAMES = [
    None,
    "",
    " Mara ",
    "O'Marr",
    "o'neil",
    "Østby",
    'say "hi", ok',
    "two\nlines",
    "cr\r\nlf",
    "lone\rreturn",
    "back\\slash\\",
    "100%",
    "#r_1",
    "𝒜stral",
    "李",
]
MESSAGES = [
    None,
    "",
    "billing",
    "slow internet",
    "my ADDRESS changed",
    "No  service, no\nservice",
    "first bill: charged a late fee, refund the overcharge payment due",
    "Hej, hur mår du?",
]
FLAGS = [True, True, False, False, None]
AMOUNTS = [None, 0.0, 0.01, 0.1, 0.2, 0.3, -5.0, 35.0, 35.0, 70.07, 1234.5]
PRODUCTS = ["PROD_INT"] * 2 + [
    "PROD_MOB",
    "PROD_TV",
    "PROD_VOICE",
    "prod_mob",
    "PROD_TV ",
    None,
]
PLANS = {"P60": 60.0, "P250": 250.0, "P250B": 250.0, "P2000": 2000.0, "PNONE": None}
PROMOTIONS = {
    "PROMO_A": "acquisition",
    "PROMO_XSELL_1": "crosssell",
    "PROMO_RET_1": "retention",
}
WORDS = [
    "the",
    "the",
    "the",
    "Router",
    "reset",
    "bill",
    "Größe",
    "x2",
    "fee",
    "line",
    "of",
    "...",
]


class _RandomDataGenerator(random.Random):
    def pick(self, *pools):
        """Sample a value from the first pool 85% of the time, otherwise from the last."""
        return self.choice(pools[0] if self.random() < 0.85 else pools[-1])

    def some(self, max_size, make_item):
        """Return a list of zero to ``max_size`` generated items, or None."""
        size = self.randint(-1, max_size)
        return None if size < 0 else [make_item(index) for index in range(size)]

    def with_copies(self, rows):
        """Return the rows shuffled, with a fifth duplicated and eight extra copies of the first."""
        all_rows = rows + self.sample(rows, len(rows) // 5) + rows[:1] * 8
        self.shuffle(all_rows)
        return all_rows


def _make_catalog():
    categories = {
        "PROD_INT": "internet",
        "PROD_MOB": "mobile",
        "PROD_TV": "tv",
        "PROD_VOICE": "x",
    }
    entries = [
        *(
            {"catalog_id": k, "kind": "product", "category": v}
            for k, v in categories.items()
        ),
        *(
            {"catalog_id": k, "kind": "promotion", "category": v}
            for k, v in PROMOTIONS.items()
        ),
        *(
            {
                "catalog_id": k,
                "kind": "plan",
                "product_id": "PROD_INT",
                "speed_mbps": v,
                "price": v,
            }
            for k, v in PLANS.items()
        ),
        {
            "catalog_id": "PMOB",
            "kind": "plan",
            "product_id": "PROD_MOB",
            "speed_mbps": 5.0,
        },
        {"catalog_id": "DEV", "kind": "device", "price": 4.35},
        {"catalog_id": "DEVFREE", "kind": "device"},
    ]
    return [entry | {"name": f"Name of {entry['catalog_id']}"} for entry in entries]


def _make_dimensions(rng, geo_ids, customer_ids):
    def make_coverage(index):
        return {
            "coverage_id": f"COV{index}{rng.randint(0, 9)}",
            "technology": rng.choice(["Fiber", "Fiber", "Cable", "fiber", None]),
            "max_down_mbps": rng.choice([None, 0, 59, 60, 250, 2000, 5000]),
        }

    def make_offer(index):
        return {
            "offer_id": f"OFF{index}",
            "promotion_id": rng.choice([*PROMOTIONS, "P60", None]),
            "presented_date": rng.pick(DATES, BAD_DATES),
            "status": rng.choice(["accepted", "Accepted", "declined", None]),
            "channel": rng.choice(["web", None]),
        }

    return {
        "dim_catalog": _make_catalog(),
        "dim_geography": [
            {
                "geo_id": f"G{n}",
                "zip": f"0{n:04}",
                "city": rng.choice(NAMES),
                "region": rng.choice(["North", "north", None]),
                "urban_flag": rng.choice(FLAGS),
                "coverage": rng.some(3, make_coverage),
            }
            for n in range(12)
        ],
        "dim_customer": [
            {
                "customer_id": f"C{n}",
                "first_name": rng.choice(NAMES),
                "last_name": rng.choice(NAMES),
                "date_of_birth": rng.pick(["1899-12-31", "1980-02-29"], BAD_DATES),
                "segment": rng.choice(["Consumer", "Premium", None]),
                "geo_id": rng.choice(geo_ids),
                "tenure_months": rng.choice([None, -1, 0, 5, 6, 48, 49, 60, 61]),
            }
            for n in range(60)
        ],
        "dim_account": [
            {
                "account_id": f"A{n}",
                "customer_id": rng.choice(
                    [customer_id for customer_id in customer_ids if customer_id]
                ),
                "status": rng.pick(
                    ["active"] * 4 + ["suspended"], ["cancelled", "Active", None]
                ),
                "open_date": rng.pick(DATES, BAD_DATES),
                "autopay": rng.choice(FLAGS),
                "credit_class": rng.choice(["A", "B", "C", "D", None]),
                "churn_label": rng.choice([0, 0, 1, 2, None]),
                "offers": rng.some(2, make_offer),
            }
            for n in range(120)
        ],
    }


def _make_billing_facts(rng, account_ids):
    def make_invoice_line(index):
        return {
            "invoice_line_id": f"L{index}",
            "description": rng.choice(NAMES),
            "category": rng.choice(
                ["recurring", "one-time", "usage", "credit", "Usage", None]
            ),
            "amount": rng.choice(AMOUNTS),
        }

    subscriptions = [
        {
            "subscription_id": f"S{n}",
            "account_id": rng.choice(account_ids),
            "product_id": rng.choice(PRODUCTS),
            "plan_id": rng.choice([*PLANS, "PMOB", "DEV", None]),
            "device_id": rng.choice(["DEV", "DEVFREE", "P60", None]),
            "start_date": rng.pick(DATES, BAD_DATES),
            "end_date": rng.pick(BAD_DATES, DATES),
            "status": rng.pick(["active"], ["cancelled", "active ", None]),
            "mrc": rng.choice(AMOUNTS),
        }
        for n in range(350)
    ]
    invoices = [
        {
            "invoice_id": f"I{n}",
            "account_id": rng.choice(account_ids),
            "period_end": rng.pick(DATES, BAD_DATES),
            "due_date": rng.pick(DATES[-5:], BAD_DATES),
            "amount": rng.choice(AMOUNTS),
            "paid": rng.choice(FLAGS),
            "is_first_bill": rng.choice(FLAGS),
            "invoice_lines": rng.some(3, make_invoice_line),
        }
        for n in range(450)
    ]
    return {
        "fact_subscription": subscriptions,
        "fact_invoice": rng.with_copies(invoices),
    }


def _make_service_facts(rng, geo_ids, account_ids):
    def make_appointment(index):
        return {
            "appointment_id": f"AP{index}-{rng.randint(0, 40)}",
            "window_start": rng.pick(TIMES, BAD_TIMES),
            "window_end": rng.pick(TIMES, BAD_TIMES),
            "status": rng.choice(["scheduled", None]),
        }

    reading_dates = ["2026-06-08", "2026-06-09", "2026-06-15", "2026-06-16"]
    readings = [
        {
            "account_id": rng.choice(account_ids),
            "circuit_id": rng.randint(1, 2),
            "reading_date": rng.pick(reading_dates, BAD_DATES),
            "gb_used": rng.choice([None, 0.1, 0.2]),
            "minutes_used": rng.choice([None, 7]),
            "latency_ms": rng.choice([None, 20.05, 44.99, 45.0]),
            "packet_loss_pct": rng.pick([0.99], [None, 1.0]),
            "uptime_pct": rng.choice([None, 98.5, 98.99, 99.0, 99.01, 99.5, 99.5]),
        }
        for _ in range(600)
    ]
    outages = [
        {
            "outage_id": f"O{n}",
            "geo_id": rng.choice(geo_ids),
            "start_time": rng.pick(TIMES, BAD_TIMES),
            "duration_hours": rng.choice([None, 0.01, 1.15, 30.0]),
            "resolved": rng.choice([True, True, True, False, None]),
            "root_cause": rng.choice(["Storm", None]),
        }
        for n in range(30)
    ]
    work_orders = [
        {
            "work_order_id": f"W{n}",
            "account_id": rng.choice(account_ids),
            "opened_date": rng.pick(DATES, BAD_DATES),
            "status": rng.choice(["open", "open", "Open", "closed", None]),
            "resolution": rng.choice(NAMES),
            "appointments": rng.some(2, make_appointment),
        }
        for n in range(100)
    ]
    return {
        "fact_daily_reading": rng.with_copies(readings),
        "fact_outage": rng.with_copies(outages),
        "fact_work_order": rng.with_copies(work_orders),
    }


def _make_engagement_facts(rng, customer_ids, account_ids):
    reasons = [
        "billing_question",
        "billing_question",
        "cancel_request",
        "Cancel_request",
        None,
    ]
    contacts = [
        {
            "contact_id": f"K{n}",
            "customer_id": rng.choice(customer_ids),
            "channel": rng.choice(["agent", "web", None]),
            "reason": rng.choice(reasons),
            "contact_ts": rng.pick(TIMES, BAD_TIMES),
            "handoff_to_agent": rng.choice(FLAGS),
            "message": rng.choice(MESSAGES),
        }
        for n in range(220)
    ]
    responses = [
        {"feedback_id": f"F{n}", "account_id": rng.choice(account_ids), "csat": csat}
        for n, csat in enumerate([None, 2, 3, 5] * 40)
    ]
    return {
        "fact_contact": rng.with_copies(contacts),
        "fact_feedback": rng.with_copies(responses),
    }


def _make_event_lines(rng, geo_ids, customer_ids):
    def random_time():
        return rng.pick(TIMES, BAD_TIMES)

    def random_number():
        return rng.pick(
            ["0.1", "0.2", "-3", "007", "1.125"], ["", "1e3", "+1", ".5", "1.", " 2"]
        )

    def random_flag():
        return rng.pick(["true", "FALSE"], ["", "yes", "1", "true "])

    def make_outage():
        leading_fields = [
            f"E{rng.randint(0, 70)}",
            rng.choice(customer_ids),
            rng.choice(geo_ids),
            random_time(),
        ]
        status = rng.choice(["Detected", "Resolved", ""])
        return [
            *leading_fields,
            ' "Storm',
            "Minor",
            status,
            "TV",
            random_number(),
            random_time(),
            random_flag(),
        ]

    def make_session():
        leading_fields = [
            f"E{rng.randint(0, 150)}",
            rng.choice(customer_ids),
            random_time(),
            random_time(),
            random_number(),
        ]
        views = rng.choice([random_number(), "9" * 18, "1" * 19])
        device = rng.choice(["Phone", "phone", ""])
        page = rng.choice(["/a", "/b", ""])
        return [
            *leading_fields,
            device,
            "b",
            "o",
            "/",
            page,
            views,
            "",
            random_flag(),
            random_flag(),
        ]

    def to_raw_line(fields):
        line = ",".join(field or "" for field in fields)
        return rng.pick(
            [line], [None, "", " ", line + ",", line[line.index(",") :], line[:9]]
        )

    lines = [
        {
            "file_name": f"{feed}_{file_no}.csv",
            "line_no": n,
            "feed": feed,
            "raw_line": to_raw_line(make_fields()),
        }
        for feed, make_fields in [
            ("outage_events", make_outage),
            ("web_sessions", make_session),
            ("other", make_outage),
        ]
        for file_no in (9, 10, 11)
        for n in range(1, 70)
    ]
    return rng.with_copies(lines)


def _make_shared_tables(rng):
    def random_text(max_words):
        words = rng.choices(WORDS + ["\n", "\r"], k=rng.randint(0, max_words))
        return rng.choice(["", "# ", " ## \t"]) + " ".join(words)

    views = [
        {
            "event_id": rng.randint(0, 3),
            "user_id": rng.choice([1, 1, 2, 3, 4, None]),
            "ts": rng.pick([datetime(1969, 12, 31, 12) + offset + jitter], [None]),
            "event_type": rng.choice(["view", "signup", "purchase", "Signup", None]),
        }
        for _ in range(200)
        for offset in [timedelta(minutes=30 * rng.randint(0, 60))]
        for jitter in [timedelta(microseconds=rng.choice([0, 0, 1, -1]))]
    ]
    return {
        "events": rng.with_copies(views),
        "documents": [
            {
                "doc_id": n,
                "text": rng.pick([random_text(12)], [None, "", "the Router"]),
                "source": rng.choice(["src3", "src30", "all", None]),
            }
            for n in range(-2, 110)
        ],
        "benchmark": [
            {"item_id": n, "text": random_text(6) + " unheard"} for n in range(25)
        ],
    }


def make_edge_case_tables(seed):
    """Generate all landing tables, with a third of rows on one hot area, customer or account."""
    rng = _RandomDataGenerator(seed)
    geo_ids = [f"G{n}" for n in range(14)] + ["G1"] * 7 + [None]
    customer_ids = [f"C{n}" for n in range(64)] + ["C1"] * 32 + [None] * 3
    account_ids = [f"A{n}" for n in range(126)] + ["A1"] * 63
    tables = {
        **_make_dimensions(rng, geo_ids, customer_ids),
        **_make_billing_facts(rng, account_ids),
        **_make_service_facts(rng, geo_ids, account_ids),
        **_make_engagement_facts(rng, customer_ids, account_ids),
        **_make_shared_tables(rng),
        "event_lines": _make_event_lines(rng, geo_ids, customer_ids),
    }
    raw_customer_ids = customer_ids + ["", "c1", " C1"]
    requests = [
        {
            "request_id": n,
            "customer_id": rng.choice(raw_customer_ids),
            "message": contact["message"],
        }
        for n, contact in enumerate(tables["fact_contact"])
    ]
    return tables | {"care_requests": rng.with_copies(requests)}
