"""Small hand-built tables with hand-derived expectations.

All rows are invented for these tests.  The March 2023 ledger covers the
window edges, repeated features, numeric code order, unmatched transfer
requests, an unknown user, a reused id across feeds and a zero-volume
combination; the 2016 archive covers the lifetime and window scopes of the
cohort checks.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mixlens import schemas
from mixlens.sources.tables import Tables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def m(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


LOADED = ts("2023-04-01 00:00:00")

# tx_id, created_at, user, type, amount, balance, request, remittance, card, offline
LEDGER_ROWS = [
    (1, "2023-03-01 00:00:00", 1, 1, 100.00, 100.00, 100, None, None, None),
    (2, "2023-03-02 10:00:00", 1, 2, -30.00, 70.00, None, None, 1, False),
    (3, "2023-03-02 11:00:00", 1, 15, 3.00, 73.00, None, None, None, None),
    (4, "2023-03-05 10:00:00", 2, 1, 200.00, 200.00, None, None, None, None),
    (5, "2023-03-06 10:00:00", 2, 2, -50.00, 150.00, None, None, 1, False),
    (6, "2023-03-07 10:00:00", 2, 2, -20.00, 130.00, None, None, 1, False),
    (7, "2023-03-07 11:00:00", 2, 15, 2.01, 132.01, None, None, None, None),
    (8, "2023-03-22 09:00:00", 3, 1, 40.00, 40.00, 100, None, None, None),
    (9, "2023-03-22 23:59:59", 3, 1, -10.00, 30.00, 100, None, None, None),
    (10, "2023-03-10 10:00:00", 4, 18, -15.00, 5.00, None, None, None, None),
    (11, "2023-03-23 00:00:00", 1, 9, 1.00, 74.00, None, None, None, None),
    (12, "2023-02-28 23:59:59", 5, 8, -5.00, 0.00, None, None, None, None),
    (13, "2023-03-10 10:00:00", 99, 18, -7.00, 1.00, None, None, None, None),
]

EXTERNAL_ROWS = [
    (1, "2023-03-11 10:00:00", 4, 2, -25.00),
    (2, "2023-03-12 10:00:00", 5, 14, 0.00),
]

USER_ROWS = [
    (1, 1, "1993-03-01"),
    (2, 1, "2003-03-01"),
    (3, 0, "1980-01-01"),
    (4, 1, None),
    (5, 1, "1983-03-01"),
]

# Display names used by the tests (codes as refined by the report's rules).
CATALOG_ROWS = [
    ("1.00", 1, "Bank Transfer (Deposit)"),
    ("2.00", 2, "Card (ATM Withdraw)"),
    ("2.12", 2, "Card (POS|Online Tx.)"),
    ("4.00", 4, "Mobile Deposit"),
    ("14.00", 14, "Bill Payment"),
    ("15.00", 15, "Cashback Reward"),
    ("18.00", 18, "CityRingTravelCard Topup"),
]

# user: {month: [(feature_type, amount), ...]} for the 2016 archive, dated on the 15th.
ARCHIVE_PLAN = {
    10: {"2016-08": [(3, 10), (8, -4)]},
    11: {"2016-07": [(3, 10)], "2016-08": [(8, -6)]},
    12: {"2016-07": [(9, 1)], "2016-08": [(3, 20), (8, -5)]},
    13: {"2016-07": [(0, 2)], "2016-08": [(3, 30), (8, -7)]},
    14: {"2016-08": [(0, 1), (3, 40), (8, -8)]},
}


def ledger_df(spark, rows=LEDGER_ROWS):
    data = [
        (tx, ts(c), u, t, m(a), m(b), r, rem, card, off, LOADED)
        for tx, c, u, t, a, b, r, rem, card, off in rows
    ]
    return spark.createDataFrame(data, schemas.LEDGER)


def external_df(spark, rows=EXTERNAL_ROWS):
    data = [(tx, ts(c), u, t, m(a), None, LOADED) for tx, c, u, t, a in rows]
    return spark.createDataFrame(data, schemas.EXTERNAL)


def archive_df(spark):
    data = []
    tx = 1000
    for user, months in ARCHIVE_PLAN.items():
        for month, items in months.items():
            for feature, amount in items:
                tx += 1
                data.append((tx, ts(f"{month}-15 12:00:00"), user, feature, m(amount)))
    return spark.createDataFrame(data, schemas.ARCHIVE)


def tables(spark) -> Tables:
    users = spark.createDataFrame(
        [(u, t, d(b), ts("2020-01-01 00:00:00")) for u, t, b in USER_ROWS], schemas.USERS
    )
    requests = spark.createDataFrame(
        [(100, 0, ts("2023-02-01 00:00:00")), (101, 1, ts("2023-02-01 00:00:00"))], schemas.REQUESTS
    )
    catalog = spark.createDataFrame([(Decimal(c), r, label) for c, r, label in CATALOG_ROWS], schemas.CATALOG)
    return Tables(
        ledger=ledger_df(spark),
        external=external_df(spark),
        archive=archive_df(spark),
        users=users,
        requests=requests,
        catalog=catalog,
    )
