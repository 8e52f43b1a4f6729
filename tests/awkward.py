"""Small randomized feeds with frequent ties, corrections, nulls and malformed text.

All data, including the personal details and the corrupted text, is synthetic.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from random import Random

from tests.builders import (
    PAYMENT_HEADER,
    make_balance,
    make_loan,
    make_payment,
    make_quote_response,
    response,
    make_upload,
    utc,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    'say "hi", \\ok',
    "two\nlines\r\n",
    "#x",
    "ñ😀",
    ":null",
]

_NAN, _INFINITY = float("nan"), float("inf")
_CURRENCIES = ["PHP", "PHP", "PHP", "USD", "EUR", "ALL"]
_FIRST_NAMES = ["Ana", " ANA", "Anna", "Hana", "Añá", "😀na", "Bo", "B", "", None]


@cache
def awkward_feeds(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case records for every feed, keyed by feed name."""
    random = Random(seed)
    loans = _generate_loans(random)
    return {
        "fx_responses": _generate_responses(random),
        "loan_records": _add_duplicates(random, loans + _make_invalid_loans()),
        "payment_records": _add_duplicates(
            random, _generate_payments(random, loans) + _make_invalid_payments()
        ),
        "trial_balances": _add_duplicates(random, _generate_balances(random)),
        "loan_uploads": _make_loan_uploads(),
        "payment_uploads": _generate_payment_uploads(random),
        "late_snapshots": _generate_late_snapshots(random),
        "currency_lookup": [
            {"currency": "PHP", "customer_location": "Philippines", "market": "Local"},
            {"currency": "USD", "customer_location": ' "US", A\\ ', "market": "Global"},
            {"currency": "NA", "customer_location": "null", "market": ""},
        ],
    }


def _add_duplicates(random: Random, records: list[dict]) -> list[dict]:
    with_duplicates = records + random.choices(records, k=len(records) // 10)
    random.shuffle(with_duplicates)
    return with_duplicates


def _generate_lineage(random: Random, event_time: datetime, suffix: str) -> dict:
    landed_at = utc(str(event_time.date())) + timedelta(
        days=random.choice([1, 1, 1, 2, 4, 5, 70])
    )
    return {
        "landed_at": landed_at + timedelta(microseconds=random.choice([0, 0, 0, 1])),
        "source_file": random.choice(["a", "b", "Z", "é"]) + suffix,
    }


def _generate_loans(random: Random) -> list[dict]:
    days = [
        date(2023, 10, 1) + timedelta(days=random.randrange(320)) for _ in range(30)
    ]
    days += [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 7, 28),
    ]
    records = []
    for loan_number in range(90):
        for _ in range(random.choice([1, 1, 2, 3])):
            day = random.choice(days)
            records.append(
                make_loan(
                    random.choice(["L{}", "L{}", " L{} "]).format(loan_number),
                    random.choice([f"{day}", f" {day.month}/{day.day}/{day.year}"]),
                    currency=random.choice([*_CURRENCIES, " eur", "", None]),
                    customer_location=random.choice(EDGE_CASE_STRINGS),
                    first_name=random.choice(_FIRST_NAMES),
                    last_name=random.choice(["Cruz", "Crus", "Cr", "Li"]),
                    psn=random.choice([None, " ", "P0", f" P{random.randrange(25)}"]),
                    dob=random.choice(
                        ["1990-01-02", "1/2/1990", "1985-5-5", "0000-00-00"]
                    ),
                    email=random.choice(
                        [f" U{random.randrange(99)}+t@Example.org", "+@x", "a@@b"]
                    ),
                    phone=random.choice(
                        [f"(555) 010-{random.randrange(70)}", "555010", None]
                    ),
                    principal_amount=random.choice([1000.0, 2.675, 25000.004, 499.995]),
                    apr_pct=random.choice([20.0, 5.985, -0.004, 999.995, _NAN, None]),
                    term_months=random.choice([1, 2, 3, 3, 6, 12]),
                    monthly_emi=random.choice([400.0, 400.005, 100.0, 0.005]),
                    internal_credit_score=random.choice([None, 449, 450, 700, 850]),
                    risk_tier=random.choice(["A", "a", "C", None]),
                    lat=random.choice([None, 14.5]),
                    lon=random.choice([None, 121.0]),
                    destination_bank=random.choice(EDGE_CASE_STRINGS),
                    **random.choice(
                        [{}, {}, {"gps_coordinates": None}, {"contact": None}]
                    ),
                    **_generate_lineage(
                        random, utc(str(day)), random.choice([".json", ".json.tmp"])
                    ),
                )
            )
    return records


def _make_invalid_loans() -> list[dict]:
    dates = [
        "2024-02-30",
        "31/01/2024",
        "2024-01-05\n",
        "1899-12-31",
        "٢٠٢٤-01-05",
        " ",
        None,
    ]
    amounts = [0.004, -1.0, 1e12, 999999999999.995, _NAN, _INFINITY, None]
    return [
        *(make_loan(loan_id) for loan_id in (None, "  ")),
        *(make_loan("L1", raw_date, landed_at=utc("2024-09-30")) for raw_date in dates),
        *(make_loan("bad", principal_amount=amount) for amount in amounts),
        *(make_loan(" L2", monthly_emi=amount) for amount in amounts),
        *(make_loan("l3", term_months=term) for term in (0, 601, None)),
        make_loan(
            "L4",
            loan_terms=None,
            borrower_details=None,
            device_metadata=None,
            source_file="",
        ),
    ]


def _generate_payments(random: Random, loans: list[dict]) -> list[dict]:
    records = []
    for index in range(500):
        loan = random.choice(loans[:1] if index % 3 == 0 else loans)
        event_time = loan["landed_at"].replace(microsecond=0) + timedelta(
            days=random.choice([-75, -1, 28, 29, 44, 45, 46, 60, 125, 170]),
            seconds=random.choice([-600, -1, 0, 0, 600, 601, 2400, 4201, 21600]),
        )
        base_fields = {
            "transaction_id": f"txn-{random.randrange(450)}",
            "loan_reference_id": random.choice([loan["loan_id"]] * 9 + ["UNMATCHED"]),
            "currency": random.choice([loan["currency"] or "php"] * 9 + ["EUR"]),
            "customer_location": random.choice(EDGE_CASE_STRINGS),
            "payment_channel": random.choice(
                ["Wallet", "Wallet", "wallet", " Bank", "", None]
            ),
        }
        amount = random.choice(
            ["400", "400.00", "200.0", " 100.00 ", "0.01", "1234.56"]
        )
        for _ in range(random.choice([1, 1, 2, 3])):
            status = random.choice(
                ["SETTLED", "settled ", "SETTLED", "FAILED", "PENDING"]
            )
            timestamp = event_time + timedelta(days=random.choice([0, 0, 0, 0, -35]))
            lineage = _generate_lineage(random, event_time, ".csv")
            records.append(
                make_payment(
                    amount,
                    f"{timestamp:%F %T}",
                    status=status,
                    **base_fields,
                    **lineage,
                )
            )
    return records


def _make_invalid_payments() -> list[dict]:
    amounts = [
        "0.00",
        "-1",
        "1.234",
        "1e3",
        "1,000",
        "5.",
        ".5",
        "1" * 13,
        "7\n",
        "٧",
        "",
        None,
    ]
    timestamps = ["2024-02-30 10:00:00", "2024-03-01 24:00:00", "2024-03-01T10:00:00"]
    timestamps += ["2024-3-1 1:00:00", "2100-01-01 00:00:00", "2024-03-01", None]
    return [
        *(make_payment(amount) for amount in amounts),
        *(make_payment(at=timestamp) for timestamp in timestamps),
        make_payment(
            None,
            None,
            transaction_id=" ",
            loan_reference_id="",
            currency=None,
            status="NEW",
        ),
        make_payment(status=" REVERSED", source_file=""),
        make_payment(currency=" "),
    ]


def _generate_responses(random: Random) -> list[dict]:
    records = []
    for _ in range(90):
        fetch_date = date(2023, 12, 1) + timedelta(days=random.choice(range(0, 245, 8)))
        quote_date = fetch_date - timedelta(days=random.choice([0, 0, 0, 1, 3, 11]))
        rates = {
            "PHP": random.choice([56.12344, 56.12345, 55, 0, -1.5, None, "57"]),
            "EUR": random.choice([0.9, 0.91005, 1e-7]),
            "USD": 1,
            **random.choice(
                [{}, {"php": 2}, {" X.Y": {"a": 1}}, {"N": [1]}, {"T": True}]
            ),
        }
        base = random.choice(["USD"] * 6 + ["EUR", "usd", None])
        quoted_at = (
            f"{quote_date} {random.choice(['00:00', '00:00', '12:00', '23:59:59'])}"
        )
        records.append(
            make_quote_response(quoted_at, rates, base, f"{fetch_date} 23:59:59.999999")
        )
    bodies = [
        None,
        "",
        "null",
        "[{}]",
        "{}",
        "{} {}",
        '{"rates": {"PHP": 5',
        "<html>",
        ' {\r\n"base_code": "USD",\n"rates": {"PHP": 1.5e1, "a\\"b": 2}}\n',
        '{"time_last_update_unix": "1700000000", "rates": [1], "Base_Code": "USD"}',
        '{"time_last_update_unix": 1700000000000, "base_code": "USD", "rates": {"JPY": 150}}',
        '{"time_last_update_unix": 1.7e9, "rates": "{\\"PHP\\": 1}", "note": null}',
        '{"rates": {}, "time_last_update_unix": -1}',
    ]
    records += [response(body) for body in bodies]
    return records + [
        response(records[0]["body"], status=code) for code in (203, 500, None)
    ]


def _generate_balances(random: Random) -> list[dict]:
    return [
        make_balance(
            loan_id,
            day,
            random.choice(["1200.00", "1199.99", "1200.02", "0", "-0.01", None]),
            charges_balance=random.choice([Decimal(0)] * 5 + [None]),
            core_status=random.choice(["Active", "Active", "ACTIVE", "Closed", None]),
            exported_at=utc(day) + timedelta(days=delay),
        )
        for loan_id in [
            *(f"L{loan_number}" for loan_number in range(30)),
            " L1",
            "ghost",
        ]
        for day in (
            "2023-12-31",
            "2024-02-29",
            "2024-04-30",
            "2024-05-01",
            "2024-08-15",
        )
        for delay in random.choice([[], [1], [1], [1, 90]])
    ]


def _generate_late_snapshots(random: Random) -> list[dict]:
    days = [
        "2023-12-31",
        "2024-01-15",
        "2024-02-29",
        "2024-04-30",
        "2024-05-01",
        "2024-09-30",
    ]
    return [
        {
            "snapshot_id": snapshot_id,
            "loan_id": f"L{random.randrange(33)}",
            "balance_date": date.fromisoformat(day),
            "core_status": random.choice(["Active", "Active", "Closed", None]),
            "exported_at": random.choice(
                [utc(day) + timedelta(days=90), utc("2024-07-02")]
            ),
        }
        for snapshot_id, day in enumerate(random.choices(days, k=150), start=-20)
    ]


def _make_loan_uploads() -> list[dict]:
    valid_loan = {
        name: value
        for name, value in make_loan(first_name="Añá").items()
        if name != "landed_at"
    }
    lines = [
        json.dumps(valid_loan),
        "  ",
        '{"loan_id": "x", "loan_terms": {"term_months": "3", "monthly_emi": 5}, "extra": [1]}',
        '{"loan_terms": {"term_months": 3.0, "principal_amount": [1], "monthly_emi": 2.5}}',
        '{"loan_terms": {"term_months": 2147483648, "monthly_emi": "NaN"}, "currency": ""}',
        '{"device_metadata": {"gps_coordinates": [{"lat": 1}]}, "loan_terms": "", "loan_id": "y"}',
        '{"loan_id": "cut',
        '{"loan_id": "z"} x',
        "null",
        "\t",
    ]
    contents = ("\n".join(lines), "\r\n".join(lines) + "\r\n", "", None)
    return [make_upload(content) for content in contents]


def _generate_payment_uploads(random: Random) -> list[dict]:
    headers = [PAYMENT_HEADER] * 4 + [
        "\ufeff" + PAYMENT_HEADER.title(),
        "TXNRef#,a,A,",
        "",
    ]
    lines = [
        "T1,L1,5.00,PHP,,Wallet,SETTLED,2024-03-01 10:00:00",
        '"T2"," L,1 ","","a""b",""""," ",\\,x\ry',
        'T3,L1,5,PHP,a"b,Wallet,SETTLED,now',
        'T4,L1,5,PHP,"open,Wallet,SETTLED,now',
        ",,,,,,,",
        ",,,,,,,,",
        " ",
        "",
    ]
    uploads = [
        make_upload(
            random.choice(["\n", "\r\n"]).join(
                [random.choice(headers), *random.sample(lines, 5)]
            ),
            f"2024-03-0{random.randint(1, 7)}",
            random.choice("abcA"),
            random.choice([9, 10]),
        )
        for _ in range(18)
    ]
    emptied_file_versions = [f"{PAYMENT_HEADER}\n{lines[0]}", None, "", PAYMENT_HEADER]
    return uploads + [
        make_upload(content, "2024-03-09") for content in emptied_file_versions
    ]
