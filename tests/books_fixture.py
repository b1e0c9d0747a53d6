"""A small hand-worked ledger: fiscal years 1-4 are the calendar years 2016-2019.

Every amount's expected contribution was worked out by hand from the rules;
the rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from cashbasis.settings import Settings
from cashbasis.sources.books import SCHEMAS, TABLES, Books

SETTINGS = Settings(
    enabled=True, first_year_id=2, ar_account=1190, revenue_account=4990, ap_account=2190, expense_account=6990
)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def m(text: str) -> Decimal:
    return Decimal(text)


def fiscal_years():
    return [(i, dt.date(2015 + i, 1, 1), dt.date(2015 + i, 12, 31), False) for i in range(1, 5)]


def periods():
    rows = []
    for y in range(1, 5):
        rows.append((10 * y + 1, y, dt.date(2015 + y, 6, 30), False))
        rows.append((10 * y + 2, y, dt.date(2015 + y, 12, 31), 10 * y + 2 == 32))
    return rows


def ar_items():
    return [
        (1, 10, "I", "1001", d("2018-01-01"), d("2018-01-01"), m("1500.00"), m("250.00"), True, None),
        (2, 10, "D", "1002", d("2018-12-31"), d("2018-12-31"), m("200.00"), m("0.00"), True, None),
        (3, 11, "C", "1003", d("2018-06-01"), d("2018-06-01"), m("300.00"), m("120.00"), True, None),
        (4, 11, "R", "1004", d("2018-07-01"), d("2018-07-01"), m("500.00"), m("80.00"), True, None),
        (5, 12, "I", "1005", d("2018-11-01"), d("2018-11-01"), m("700.00"), m("700.00"), False, None),
        (6, 11, "I", "0901", d("2017-12-15"), d("2017-12-15"), m("1000.00"), m("655.00"), True, None),
        (7, 11, "C", "0902", d("2017-12-20"), d("2017-12-20"), m("40.00"), m("40.00"), False, None),
        (8, 12, "I", "0801", d("2016-05-01"), d("2016-05-01"), m("60.00"), m("60.00"), False, None),
        (9, 10, "I", "1006", d("2018-12-30"), d("2019-01-01"), m("90.00"), m("0.00"), True, None),
    ]


def ar_applications():
    return [
        (1, "K", "501", -1, 6, "I", "0901", m("400.00"), d("2018-02-01"), d("2018-02-02"), False),
        (2, "C", "1003", 3, 6, "I", "0901", m("120.00"), d("2018-06-02"), d("2018-06-02"), False),
        (3, "R", "1004", 4, 6, "I", "0901", m("80.00"), d("2018-07-02"), d("2018-07-02"), False),
        (4, "C", "0902", 7, 6, "I", "0901", m("40.00"), d("2018-01-10"), d("2018-01-10"), False),
        (5, "K", "502", -1, 6, "I", "0901", m("999.00"), d("2018-03-01"), d("2018-03-01"), True),
        (6, "K", "503", -1, 1, "I", "1001", m("250.00"), d("2018-04-01"), d("2018-04-01"), False),
        (7, "K", "504", -1, 8, "I", "0801", m("60.00"), d("2018-12-31"), d("2019-01-02"), False),
        (8, None, "505", None, 6, "I", "0901", m("15.00"), d("2018-08-01"), d("2018-08-01"), False),
        (9, "K", "506", -1, 5, "I", "1005", m("700.00"), d("2019-01-15"), d("2019-01-15"), False),
    ]


def ap_items():
    return [
        (1, 20, "V", "2001", d("2018-03-01"), d("2018-03-01"), m("900.00"), m("100.00"), True),
        (2, 20, "D", "2002", d("2018-04-01"), d("2018-04-01"), m("50.00"), m("0.00"), True),
        (3, 21, "C", "2003", d("2018-05-01"), d("2018-05-01"), m("200.00"), m("75.00"), True),
        (4, 21, "V", "1901", d("2017-11-01"), d("2017-11-01"), m("600.00"), m("445.00"), True),
    ]


def ap_applications():
    return [
        (1, "K", "701", -1, 4, "V", "1901", m("300.00"), d("2018-01-20"), False),
        (2, "C", "2003", 3, 4, "V", "1901", m("75.00"), d("2018-05-02"), False),
        (3, "R", "702", -1, 4, "V", "1901", m("30.00"), d("2018-06-01"), False),
        (4, "K", "703", -1, 4, "V", "1901", m("40.00"), d("2019-01-02"), False),
        (5, "K", "704", -1, 4, "V", "1901", m("500.00"), d("2018-09-01"), True),
        (6, "K", "705", -1, 1, "V", "2001", m("100.00"), d("2018-10-01"), False),
    ]


def tables(**changes) -> dict[str, list]:
    rows = {
        "fiscal_years": fiscal_years(),
        "periods": periods(),
        "ar_items": ar_items(),
        "ap_items": ap_items(),
        "ar_applications": ar_applications(),
        "ap_applications": ap_applications(),
        "cash_receipts": [],
        "ledger": [],
    }
    rows.update(changes)
    return rows


def make_books(spark: SparkSession, **changes) -> Books:
    rows = tables(**changes)
    return Books(**{name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in TABLES})


def write_books(spark: SparkSession, folder: str, skip: tuple[str, ...] = (), **changes) -> str:
    """Write the tables (all but ``skip``) as ``<folder>/<name>.parquet``; return the folder."""
    rows = tables(**changes)
    for name in TABLES:
        if name in skip:
            continue
        spark.createDataFrame(rows[name], SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
