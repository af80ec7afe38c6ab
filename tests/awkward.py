"""Small random edge-case feeds, constrained only by each table's delivery guarantees.

Values are drawn from small pools, so ties, key collisions and boundary values are common. All
names and addresses are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from hashlib import sha256

from readerbase.sources import schemas
from readerbase.sources.store_schema import MODEL_FEATURES, MODEL_RUNS, PRIOR_STORE

# These ids sort differently by code point and by UTF-16 code unit, and one is also a device id.
USERS = [
    *(f"u{number}" for number in range(26)),
    "",
    "U1",
    "u1 ",
    "d1",
    "ｕ",
    "\U0001d42e",
]
DEVICES = [*(f"d{number}" for number in range(60)), "", "D1", "d" * 65]
EMAILS = [
    *(f"reader{number}@mail.example" for number in range(40)),
    " Reader1@mail.example ",
    "zoë@mail.example",
    "ZOË@MAIL.EXAMPLE",
    "\treader2@mail.example",
    "é" * 254,
    "e" * 255,
]
# Timestamps around the previous run, plus gaps of exactly and just over 30 minutes during a
# daylight saving time transition.
TIMES = [
    *(
        datetime(2026, 5, 25) + timedelta(days=days)
        for days in (-30, -4, -3, -1, 0, 1, 9)
    ),
    datetime(2026, 5, 24, 23, 59, 59, 999_999),
    *(datetime(2026, 3, 8, 1, 30) + timedelta(minutes=30 * step) for step in range(4)),
    datetime(2026, 3, 8, 3, 30, 0, 1),
]
DAYS = [
    date(2026, 6, 1) + timedelta(days=days) for days in (-400, -31, -1, 0, 1, 30, 31)
]
RATES = [
    "0",
    "0.0313",
    "0.1499",
    "0.15",
    "0.2",
    "0.25",
    "0.35",
    "0.5",
    "0.5001",
    "0.8",
    "1",
]
SCORES = ["0.3999", "0.4", "0.4005", "0.9"]

_VALUES_BY_COLUMN = {
    "user_id": USERS + ["u0"] * 12,
    "user_pseudo_id": DEVICES + ["d0"] * 30,
    "session_id": ["s0", "s1", "s2", "s3", ""],
    "event_name": [*"abcdefghijk", "A", "a ", ""],
    "email": EMAILS,
    "hashed_email": [
        variant
        for digest in (
            sha256(email.strip(" ").lower().encode()).hexdigest() for email in EMAILS
        )
        for variant in (digest, digest, f" {digest.upper()}")
    ],
    "external_id": [*USERS, " U2 ", "guest"],
    "billing_customer_id": [f"b{number}" for number in range(60)],
    "currency": ["USD"] * 8 + ["EURO"],
    "engagement_time_msec": [0, -5, 5, 1005, 9_999, 10_000, 2**31 - 1],
    "match_confidence": ["0", "0.699", "0.7", "0.899", "0.9", "1"],
    "open_rate": [*RATES, "-0.2", "1.5"],
    "click_through_rate": [*RATES, "-0.0005", "9.9999"],
    "total_sessions": [0, 4, 5, 5, 6, 40, 40],
    "persona_label": [
        "loyalist",
        "sports_focused",
        "sports_focused",
        "Loyalist",
        "",
        "other",
    ],
    "cluster_id": [0, 1, 1, 7],
    "age_score": [3],
}
_VALUES_BY_TYPE = {
    "string": ["x", "X", "ab", "", 'a,"b"'],
    "boolean": [True, True, False],
    "smallint": [0, 0, 1, 6],
    "int": [0, 1, 2, 3, 1_000_000],
    "date": DAYS,
    "timestamp_ntz": TIMES,
    "decimal(5,4)": RATES,
    "decimal(6,4)": SCORES,
}
_AMOUNTS = ["0", "0.01", "9.99", "14.50", "-20.01"]


def make_edge_case_tables(seed):
    """Generate partially specified rows for every table except the archived exports."""
    rng = random.Random(seed)

    def random_value(field):
        nullable = not field.required or field.name in ("income_score", "has_children")
        if nullable and rng.random() < 0.25:
            return None
        if field.allowed:
            return rng.choice([*field.allowed] * 6 + [field.allowed[0].title(), ""])
        return rng.choice(
            _VALUES_BY_COLUMN.get(field.name)
            or _VALUES_BY_TYPE.get(field.type, _AMOUNTS)
        )

    def random_row(table, key):
        return {field.name: random_value(field) for field in table.fields} | {
            table.key: key
        }

    def make_feed(table, keys):
        rows = [random_row(table, key) for key in keys]
        if table.delivery is schemas.DeliveryMode.CHANGES:
            rows = [
                random_row(table, key) | {"updated_at": updated_at}
                for key in keys
                for updated_at in rng.sample(TIMES, rng.randint(1, 3))
            ]
        if table is schemas.PUSH_SUBSCRIBERS:
            rows = [
                row | {"user_id": None} if rng.random() < 0.3 else row for row in rows
            ]
        if table.delivery is not schemas.DeliveryMode.SNAPSHOT:
            rows += rng.choices(rows, k=len(rows) // 4) + [rows[0]] * 20
        return rng.sample(rows, len(rows))

    def make_model_run(run_id):
        def random_vector(pool):
            return rng.choices(pool, k=len(MODEL_FEATURES))

        centroids = [
            random_vector([-1.0, -0.3, 0.0, 0.0, 0.5, 0.5, 0.9, 2.0]) for _ in range(4)
        ]
        return {
            "run_id": run_id,
            "status": "approved" if run_id % 2 else rng.choice(["rejected", "failed"]),
            "silhouette": rng.choice([None, "0.30", "0.35", "0.3501"]),
            "runtime_seconds": rng.choice([None, 10, 20, 41]),
            "scaler_mean": random_vector([0.0, 0.37, 1.1]),
            "scaler_std": random_vector([0.0, 0.7, 1.3, 900_000.0]),
            "centroids": [*centroids, centroids[1]],
        }

    sizes = dict.fromkeys(schemas.DEPENDENT_FEEDS, 70) | {schemas.WEB_EVENTS: 150}
    tables = {
        table: make_feed(table, [f"k{n}" for n in range(size)])
        for table, size in sizes.items()
    }
    return tables | {
        schemas.USER_ACCOUNTS: make_feed(schemas.USER_ACCOUNTS, rng.sample(USERS, 27)),
        PRIOR_STORE: make_feed(PRIOR_STORE, rng.sample(USERS, 29)),
        MODEL_RUNS: [make_model_run(run_id) for run_id in rng.sample(range(1, 11), 10)],
        schemas.USER_REQUESTS: [
            {
                "request_id": request_id,
                "request_type": "erase" if request_id % 3 == 0 else "lookup",
                "user_ids": rng.choices([*USERS, None, None, "stranger"], k=request_id),
            }
            for request_id in range(9)
        ],
    }
