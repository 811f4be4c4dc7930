"""Generate raw tables with nulls, duplicates, ties, malformed data and boundary values.

All data is synthetic, including the payment references and the corrupted lines.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

TICK, MINUTE, HOUR, DAY = (
    timedelta(**{unit: 1}) for unit in ("microseconds", "minutes", "hours", "days")
)
ZERO_DURATION = timedelta()

# The dates cover a leap day, two daylight saving transitions and an inactivity gap of over two weeks.
DAYS = [
    datetime(2024, 1, 20) + offset * DAY
    for offset in (*range(18), *range(36, 54), *range(68, 74))
]
TIMES_OF_DAY = [
    ZERO_DURATION,
    TICK,
    150 * MINUTE,
    12 * HOUR,
    DAY - 30 * MINUTE,
    DAY - 5 * MINUTE,
    DAY - TICK,
]
EVENT_GAPS = [
    ZERO_DURATION,
    ZERO_DURATION,
    TICK,
    MINUTE,
    5 * MINUTE,
    5 * MINUTE + TICK,
    30 * MINUTE,
    30 * MINUTE + TICK,
    DAY,
]
DELAYS = [
    *[ZERO_DURATION] * 6,
    HOUR,
    7 * DAY,
    7 * DAY + TICK,
    -10 * MINUTE,
    -10 * MINUTE - TICK,
]

LEAST_ID, GREATEST_ID = -(2**63), 2**63 - 1
HOT_ACCOUNT = 7
LISTED_ACCOUNTS = [LEAST_ID, GREATEST_ID, *range(-3, 60)]
KNOWN_ACCOUNTS = [*LISTED_ACCOUNTS, 900, 901, *[HOT_ACCOUNT] * 35]
ACCOUNTS = [*KNOWN_ACCOUNTS, *[None] * 8]
PRODUCTS = [*range(30), *[12] * 10, 999, None]

COUNTRIES = [
    "US",
    "US",
    "us",
    " DE ",
    "NA",
    "",
    " ",
    None,
    "unknown",
    "US\n",
    '"A,B"',
    "\tFR",
    "a\\b",
    "x\r\ny",
]
PLANS = ["free", "free", "plus", "Plus", "closed", "unknown", "", None]
EVENT_NAMES = [
    *["product_view", "cart_add", "checkout", "error", "search"] * 3,
    "page_view",
    " Search ",
    "CHECKOUT",
]
EVENT_NAMES += ["share", "\terror", "", " ", None]
CLIENTS = [None, {}, {"platform": "", "app_version": ""}, {"platform": "unknown"}]
CLIENTS += [
    {"platform": name, "app_version": version}
    for name in ("web", "ios")
    for version in ("4.9", "4.10", None)
]
PAGES = [
    *(f"/p/{n}" for n in range(12)),
    "/",
    "/",
    "/P/1",
    "/～",
    "/\U0001f600",
    " ",
    "",
    "/" * 9000,
]
QUERY_STRINGS = [
    *[""] * 6,
    "?",
    "#top",
    "?utm_campaign=Spring",
    "?a=1&utm_campaign=fall#x",
    "?utm_campaign=(none)",
]
QUERY_STRINGS += [
    "?utm_campaign=&utm_campaign=second",
    "#a?utm_campaign=hidden",
    "?xutm_campaign=no",
    "?utm_campaign=a%20b",
]
QUERY_STRINGS += [
    "?next=/?utm_campaign=inner",
    "?utm_campaign=a=b?c&utm_campaign=d",
    "?&utm_campaign= Fall",
]
FLAGS = [
    None,
    [],
    ["dark"],
    ["dark", "dark", None],
    ["Dark", "fast "],
    [None],
    ["", "fast"],
]
SEARCH_TERMS = [
    '"Red  Shoes "',
    '"red shoes"',
    '"CAF\\u00c9"',
    '"café"',
    '"a\\tb \\"c\\""',
    '" "',
    "5",
    "null",
    '["x"]',
]
HITS = [
    "0",
    "0",
    "7",
    "-2",
    '"3"',
    "2.0",
    "1e2",
    "null",
    "true",
    "9223372036854775807",
    "9223372036854775808",
]
EDGE_CASE_PROPS = [
    None,
    "",
    "{}",
    "null",
    '"term"',
    '{"term": "cut',
    '[{"term": "listed"}]',
    '{"term": "tail"} x',
]
EDGE_CASE_PROPS += [
    "{'term': 'single'}",
    '{"term": "flat", "result": 4}',
    '{"Term": "case"}',
    '{"a": {"term": "deep"}}',
]
EDGE_CASE_PROPS += [
    ' {"term": "padded", "result": [{"hits": 0}]} ',
    '{"term": "two"},{"term": "values"}',
]
AMOUNTS = [
    *["60.00", "40.00", "0.05", "19.99"] * 3,
    "-60.00",
    "-0.05",
    "0.00",
    "100.00",
    "9999999999.99",
    None,
]
CURRENCIES = [*["USD", "EUR"] * 4, "JPY", "LATE", "usd", "XXX", "", None]

INVALID_LINES = [
    "",
    "   ",
    "\t",
    "provider_ref,settled_on,currency,gross,fee,memo",
    '"provider_ref",settled_on,currency,gross,fee,memo',
    "r1,2024-02-01,USD,1.00,0.10",
    "r1,2024-02-01,USD,1.00,0.10,a,b",
    'r1,2024-02-01,USD,1.00,0.10,"open',
    'r1,2024-02-01,USD,1.00,0.10,"closed"early',
    'r1,2024-02-01,USD,1.00,0.10,in"side',
    'r1,2024-02-01,USD,1.00,0.10, "padded"',
    ",2024-02-01,USD,1.00,0.10,",
    '"",2024-02-01,USD,1.00,0.10,',
    "r1,2023-02-29,USD,1.00,0.10,",
    "r1,2024-2-1,USD,1.00,0.10,",
    "r1,2024-02-01 ,USD,1.00,0.10,",
    "r1,2024-02-01,usd,1.00,0.10,",
    "r1,2024-02-01,USD,+1.00,0.10,",
    "r1,2024-02-01,USD,1.0,0.10,",
    "r1,2024-02-01,USD,12345678901.00,0.10,",
    "r1,2024-02-01,USD,1.00,١.00,",
    'r1,2024-02-01,"USD\n",1.00,0.10,',
]
MEMOS = [
    "",
    '""',
    "card",
    " padded ",
    '"a, ""b"""',
    "back\\",
    '"\\"',
    "\U0001f600",
    '"' + '""x' * 5000 + '"',
]

NON_NULLABLE_COLUMNS = {
    "usage_log": ["event_id", "received_ts"],
    "accounts": ["account_id", "signup_ts"],
    "account_changes": ["change_id", "account_id", "changed_ts", "received_ts", "op"],
    "payments": ["payment_id", "paid_ts", "received_ts"],
    "settlement_lines": ["line_id", "file_name", "line"],
    "exposures": ["exposure_id", "exposed_ts", "experiment"],
    "fx_rates": ["rate_date", "currency"],
    "product_tree": ["node_id"],
    "campaign_spend": ["spend_id", "spend_date", "reported_ts"],
    "lineitem": ["l_orderkey"],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate unordered rows for every raw table, keyed by table name."""
    rng = Random(seed)
    usage_log = _generate_usage_log(rng)
    payments = _generate_payments(rng, usage_log)
    return {
        "usage_log": _add_duplicates(rng, usage_log),
        "accounts": _generate_accounts(rng),
        "account_changes": _add_duplicates(rng, _generate_changes(rng, usage_log)),
        "payments": _add_duplicates(rng, payments),
        "settlement_lines": _generate_settlement_lines(rng, payments),
        "exposures": _add_duplicates(rng, _generate_exposures(rng, payments)),
        "fx_rates": _generate_fx_rates(rng),
        "product_tree": _generate_product_tree(rng),
        "campaign_spend": _generate_campaign_spend(rng),
        "lineitem": _generate_line_items(rng),
    }


def generate_null_tables() -> dict[str, list[dict]]:
    """Generate the edge-case tables with every nullable column left null."""
    tables = generate_edge_case_tables()
    return {
        name: [
            {column: row[column] for column in NON_NULLABLE_COLUMNS[name]}
            for row in tables[name]
        ]
        for name in tables
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows, add many copies of the first row and shuffle the result."""
    all_rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 3)
    return rng.sample(all_rows, len(all_rows))


def _ids(rng: Random, count: int) -> list[int]:
    return rng.sample([LEAST_ID, GREATEST_ID, *range(-70, count - 72)], count)


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(DAYS) + rng.choice(TIMES_OF_DAY)


def _to_decimal(text: str | None) -> Decimal | None:
    return text and Decimal(text)


def _generate_usage_log(rng: Random) -> list[dict]:
    choice, rows = rng.choice, []
    for _ in range(220):
        event_ts = _random_timestamp(rng)
        account_id = choice(ACCOUNTS)
        client = choice(CLIENTS)
        device_id = choice(
            [f"own{account_id}"] * 8 + [f"d{rng.randrange(40)}"] * 3 + ["", None]
        )
        for _ in range(rng.randint(1, 12)):
            event_ts += choice(EVENT_GAPS)
            search_props = f'{{"term": {choice(SEARCH_TERMS)}, "result": {{"hits": {choice(HITS)}}}}}'
            rows.append(
                {
                    "received_ts": event_ts + choice(DELAYS),
                    "event_ts": choice(
                        [event_ts] * 30
                        + [None, datetime(1970, 1, 1), datetime(2034, 5, 5)]
                    ),
                    "account_id": account_id,
                    "device_id": device_id,
                    "event_name": choice(EVENT_NAMES),
                    "country": choice(COUNTRIES),
                    "client": client,
                    "url": choice(
                        [choice(PAGES) + choice(QUERY_STRINGS)] * 20 + [None]
                    ),
                    "response_ms": choice(
                        [rng.randrange(50)] * 6 + [0, -1, 2**31 - 1, None]
                    ),
                    "flags": choice(FLAGS),
                    "props": choice(
                        [search_props, search_props, choice(EDGE_CASE_PROPS)]
                    ),
                }
            )
    # Ensure the heavily duplicated first row passes every report's filters.
    rows[0] |= {
        "event_ts": rows[0]["received_ts"],
        "account_id": 3,
        "device_id": "own3",
        "url": "/?utm_campaign=fall",
    }
    rows[0] |= {"event_name": "checkout", "response_ms": 5, "flags": ["dark"]}
    return [
        row | {"event_id": event_id}
        for event_id, row in zip(_ids(rng, len(rows)), rows)
    ]


def _generate_accounts(rng: Random) -> list[dict]:
    choice = rng.choice
    time_zones = [
        "America/New_York",
        "Europe/Berlin",
        "Asia/Kathmandu",
        "Etc/GMT+5",
        "europe/berlin",
        "Mars/Base",
    ]
    # Include a long chain, a cycle with a descendant and a self-referral.
    referrers = {n: n + 1 for n in range(20, 45)} | {
        45: 900,
        50: 51,
        51: 52,
        52: 50,
        53: 52,
        54: 54,
    }
    return [
        {
            "account_id": account_id,
            "signup_ts": _random_timestamp(rng)
            + choice([ZERO_DURATION, ZERO_DURATION, -20 * DAY, -400 * DAY, 60 * DAY]),
            "plan_name": choice(PLANS),
            "country": choice(COUNTRIES),
            "time_zone": (
                time_zones[0]
                if account_id == HOT_ACCOUNT
                else choice([*time_zones, "CET", "+02:00", "", None])
            ),
            "channel": choice(
                ["ads", "ads", "invite", "signed_out", "unknown", "", None]
            ),
            "referrer_id": referrers.get(
                account_id, choice([None, HOT_ACCOUNT, choice(KNOWN_ACCOUNTS)])
            ),
        }
        for account_id in LISTED_ACCOUNTS
    ]


def _generate_changes(rng: Random, usage_log: list[dict]) -> list[dict]:
    choice, rows = rng.choice, []
    account_timestamps = [
        (row["account_id"], row["event_ts"])
        for row in usage_log
        if row["account_id"] and row["event_ts"]
    ][::12]
    account_timestamps += [
        (choice(KNOWN_ACCOUNTS), _random_timestamp(rng)) for _ in range(40)
    ]
    for change_id in _ids(rng, 220):
        account_id, changed_ts = choice(account_timestamps)
        op = choice([*["upsert"] * 6, "delete", "delete", "touch", "UPSERT"])
        attributes = (
            {}
            if op == "delete"
            else {"plan_name": choice(PLANS), "country": choice(COUNTRIES)}
        )
        timestamps = {"changed_ts": changed_ts, "received_ts": _random_timestamp(rng)}
        rows.append(
            {"change_id": change_id, "account_id": account_id, "op": op}
            | timestamps
            | attributes
        )
    return rows


def _generate_payments(rng: Random, usage_log: list[dict]) -> list[dict]:
    choice, rows = rng.choice, []
    events = [
        row for row in usage_log if row["event_ts"] and row["event_ts"].year == 2024
    ]
    for payment_id in _ids(rng, 600):
        event = choice(events)
        paid_ts = event["event_ts"] + choice(
            [*EVENT_GAPS, -TICK, 7 * DAY, 7 * DAY + TICK]
        )
        rows.append(
            {
                "payment_id": payment_id,
                "paid_ts": choice([paid_ts] * 40 + [paid_ts - 100 * DAY]),
                "received_ts": paid_ts + choice(DELAYS),
                "account_id": choice([event["account_id"]] * 9 + [choice(ACCOUNTS)]),
                "product_id": choice(PRODUCTS),
                "status": choice([*["settled"] * 12, "failed", "Settled", None]),
                "amount": _to_decimal(choice(AMOUNTS)),
                "currency": choice(CURRENCIES),
                "provider_ref": choice(
                    [f"r{payment_id}"] * 15 + ["r1", "R1", "", None]
                ),
            }
        )
    rows[0] |= {
        "status": "settled",
        "amount": Decimal("60.00"),
        "currency": "USD",
        "account_id": 3,
        "product_id": 1,
    }
    return rows


def _generate_settlement_lines(rng: Random, payments: list[dict]) -> list[dict]:
    choice, lines = rng.choice, list(INVALID_LINES)
    for row in rng.sample(payments, 400):
        settled_on = (
            row["paid_ts"] + choice([ZERO_DURATION, DAY, 3 * DAY, 40 * DAY])
        ).date()
        currency = choice([row["currency"]] * 9 + ["CHF"])
        gross = choice([row["amount"]] * 9 + ["007.50"])
        fields = [
            row["provider_ref"],
            settled_on,
            currency,
            gross,
            choice(["0.30", "-0.00", "1.25"]),
        ]
        lines.append(
            ",".join(
                [
                    *(choice(["{}", "{}", '"{}"']).format(field) for field in fields),
                    choice(MEMOS),
                ]
            )
        )
    lines = _add_duplicates(rng, lines[::-1])
    return [
        {"line_id": line_id, "file_name": f"{line_id // 100}.csv", "line": line}
        for line_id, line in enumerate(lines)
    ]


def _generate_exposures(rng: Random, payments: list[dict]) -> list[dict]:
    choice, rows = rng.choice, []
    arms = {
        "banner": ["control", "b"],
        "Banner": ["control", "b", "c"],
        "no_control": ["b", "Control"],
    }
    for exposure_id in _ids(rng, 300):
        payment = choice(payments)
        experiment = choice(list(arms))
        assigned_arm = arms[experiment][
            (payment["account_id"] or 0) % len(arms[experiment])
        ]
        rows.append(
            {
                "exposure_id": exposure_id,
                "exposed_ts": payment["paid_ts"]
                - choice([ZERO_DURATION, -TICK, 14 * DAY, 14 * DAY - TICK, DAY]),
                "account_id": payment["account_id"],
                "experiment": experiment,
                "arm": (
                    assigned_arm
                    if experiment == "banner"
                    else choice([assigned_arm] * 10 + ["b", None])
                ),
            }
        )
    for row, account_id, arm in zip(
        rows[1:], (800, 801, 802, 803, 804), ("control", "control", "b", "b", "alone")
    ):
        row |= {"experiment": "no_buyers", "account_id": account_id, "arm": arm}
    return rows


def _generate_fx_rates(rng: Random) -> list[dict]:
    rates = ["1.100000", "0.500000", "0.006789", "1.234567", None]
    start_dates = {
        "EUR": date(2024, 1, 10),
        "JPY": date(2024, 1, 25),
        "LATE": date(2024, 3, 1),
        "USD": date(2024, 2, 1),
    }
    return [
        {
            "rate_date": start_date + offset * DAY,
            "currency": currency,
            "usd_rate": _to_decimal(rng.choice(rates)),
        }
        for currency, start_date in start_dates.items()
        for offset in rng.sample(range(25), 12)
    ]


def _generate_product_tree(rng: Random) -> list[dict]:
    # Include two roots, a missing parent, a cycle with a descendant and a self-loop.
    parents = {node: rng.randrange(max(node - 3, 0), node) for node in range(2, 24)}
    parents |= {
        0: None,
        1: None,
        24: 999,
        25: 26,
        26: 27,
        27: 25,
        28: 27,
        29: 29,
        40: 1,
    }
    return [
        {
            "node_id": node,
            "parent_id": parents[node],
            "title": rng.choice(["Toys", None]),
        }
        for node in parents
    ]


def _generate_campaign_spend(rng: Random) -> list[dict]:
    choice = rng.choice
    rows = [
        {
            "spend_id": spend_id,
            "campaign": choice(
                ["spring", "SPRING", "Fall", " fall", "(none)", "unseen", "", None]
            ),
            "spend_date": choice(DAYS[:4]).date(),
            "reported_ts": choice(DAYS[4:6]),
            "cost_usd": _to_decimal(choice(["10.00", "25.50", "0.00", None])),
        }
        for spend_id in range(90)
    ]
    return [
        *rows,
        rows[0] | {"spend_id": -1, "campaign": "never_priced", "cost_usd": None},
    ]


def _generate_line_items(rng: Random) -> list[dict]:
    choice, cutoff = rng.choice, datetime(1998, 9, 2)
    return [
        {
            "l_orderkey": 1,
            "l_quantity": choice(quantities),
            "l_discount": choice([0.0, 0.05, None]),
            "l_returnflag": flag,
            "l_linestatus": choice(["O", "o", None]),
            "l_shipdate": choice([cutoff, cutoff + TICK, cutoff - DAY, None]),
        }
        for flag, quantities in {
            "A": [1.0, 2.5, None],
            "N": [None],
            None: [1.0, float("nan")],
        }.items()
        for _ in range(30)
    ]
