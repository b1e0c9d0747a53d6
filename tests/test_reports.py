"""Reports around the conversion, on small made-up inputs."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

from books_fixture import SETTINGS, d, m, make_books
from cashbasis.operators import audit, calendar, detail, guard
from cashbasis.sources.books import SCHEMAS


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_detail_table_rerun_and_partial_overwrite(spark, scratch):
    books = make_books(spark)
    path = os.path.join(scratch, "detail")
    detail.write_adjustment_detail(books, SETTINGS, path)
    first = _rows(spark.read.parquet(path), "year_id", "adjustment", "id", "counted", "line")
    detail.write_adjustment_detail(books, SETTINGS, path)
    again = _rows(spark.read.parquet(path), "year_id", "adjustment", "id", "counted", "line")
    assert first == again and len(set(again)) == len(again)
    assert {r[0] for r in first} == {2, 3, 4}

    # Rewrite only year 4, from books where item 9 (dated in year 4) is paid off.
    from books_fixture import ar_items

    items = [row if row[0] != 9 else row[:7] + (m("90.00"), False, None) for row in ar_items()]
    later = dataclasses.replace(SETTINGS, first_year_id=4)
    detail.write_adjustment_detail(make_books(spark, ar_items=items), later, path)
    after = _rows(spark.read.parquet(path), "year_id", "adjustment", "id", "counted", "line")
    assert [r for r in after if r[0] != 4] == [r for r in first if r[0] != 4]
    assert not [r for r in after if r[0] == 4 and r[1] == "ar_open"]


def test_calendar_findings(spark):
    years = [
        (1, d("2020-01-01"), d("2020-12-31"), False),
        (2, d("2021-01-01"), d("2021-06-30"), False),
        (3, d("2021-06-01"), d("2021-12-31"), False),
        (4, d("2022-03-01"), d("2022-12-31"), False),
    ]
    periods = [
        (11, 1, d("2020-12-31"), False),
        (12, 1, d("2020-12-31"), False),
        (21, 2, d("2021-06-30"), False),
        (31, 3, d("2022-01-31"), False),
        (99, 9, d("2020-05-31"), False),
    ]
    found = audit.calendar_validation(
        spark.createDataFrame(years, SCHEMAS["fiscal_years"]), spark.createDataFrame(periods, SCHEMAS["periods"])
    )
    got = _rows(found, "kind", "year_id", "other_id")
    assert got == sorted([
        ("overlap", 3, 2),
        ("gap", 3, 4),
        ("shared_prefix", 3, 2),
        ("no_periods", 4, None),
        ("period_outside", 3, 31),
        ("period_outside", 9, 99),
        ("tied_last_period", 1, None),
    ], key=lambda t: (t[0], t[1], -1 if t[2] is None else t[2]))


def test_default_first_year(spark):
    years = spark.createDataFrame(
        [(1, d("2023-01-01"), d("2023-12-31"), True), (2, d("2024-01-01"), d("2024-12-31"), False)],
        SCHEMAS["fiscal_years"],
    )
    assert calendar.default_first_year(years, dt.date(2024, 6, 15)).first().year_id == 2
    assert calendar.default_first_year(years, dt.date(2023, 6, 15)).first().year_id is None


def test_unapplied_cash_note_review(spark):
    from books_fixture import ar_items

    base = ar_items()
    # Made-up credit memos noted as unapplied cash, with near-miss notes.
    extra = [
        (20, 11, "C", "2020", d("2018-03-01"), d("2018-03-01"), m("50.00"), m("0.00"), True, "Unapplied from K-1"),
        (21, 11, "C", "2021", d("2018-03-02"), d("2018-03-02"), m("60.00"), m("0.00"), True, "unapplied from K-2 \n"),
        (22, 11, "C", "2022", d("2018-03-03"), d("2018-03-03"), m("70.00"), m("0.00"), False, "Unapplied from K-3"),
        (23, 11, "C", "2023", d("2018-03-04"), d("2018-03-04"), m("80.00"), m("0.00"), True, "Unapplied from K-4"),
        (24, 11, "C", "2024", d("2018-03-05"), d("2018-03-05"), m("90.00"), m("0.00"), True, "Unapplied from K-5"),
        (25, 11, "C", "2025", d("2018-03-06"), d("2018-03-06"), m("95.00"), m("0.00"), True, "Unapplied from K-6"),
    ]
    receipts = [
        (1, 11, d("2018-03-01"), "K", "1", m("50.00"), False),
        (2, 11, d("2018-03-02"), "K", "2", m("60.00"), False),
        (3, 11, d("2018-03-03"), "K", "3", m("70.00"), False),
        (5, 11, d("2018-03-05"), "K", "5", m("90.00"), True),
        (6, 11, d("2018-03-07"), "K", "6", m("95.00"), False),
    ]
    books = make_books(spark, ar_items=base + extra, cash_receipts=receipts)
    hits = _rows(guard.unapplied_credit_memos(books.ar_items, books.cash_receipts), "id", "receipt_id")
    assert hits == [(20, 1)]
    review = {r.id: (r.reference, r.receipts, r.reason)
              for r in guard.unapplied_cash_note_review(books.ar_items, books.cash_receipts).collect()}
    assert review == {
        21: ("K-2", 1, "note_text"),
        22: ("K-3", 1, "not_open"),
        23: ("K-4", 0, "no_receipt"),
        24: ("K-5", 1, "void_receipt"),
        25: ("K-6", 1, "amount_or_date"),
    }
