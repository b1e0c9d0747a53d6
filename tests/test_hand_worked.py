"""The conversion on a small ledger whose every amount was worked out by hand."""

from __future__ import annotations

import dataclasses
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from books_fixture import SETTINGS, d, m, make_books
from cashbasis.operators import adjustments as adj
from cashbasis.operators import calendar, detail, journal
from cashbasis.plans.adjustment import cash_basis_adjustment
from cashbasis.settings import UnappliedCashError, UnsetAccountError

EXPECTED_TOTALS = {
    2: (Decimal("345.00"), None, Decimal("155.00"), None),
    3: (Decimal("1270.00"), Decimal("660.00"), Decimal("725.00"), Decimal("375.00")),
    4: (Decimal("90.00"), Decimal("700.00"), None, Decimal("40.00")),
}


def totals(books, settings=SETTINGS):
    rows = adj.adjustment_totals(books, settings).collect()
    return {r.year_id: (r.ar_open, r.ar_prior, r.ap_open, r.ap_prior) for r in rows}


def test_totals_per_year(spark):
    assert totals(make_books(spark)) == EXPECTED_TOTALS


def test_single_total_queries_agree(spark):
    books = make_books(spark)
    got = {r.year_id: r.ar_prior for r in adj.ar_prior_settlements(books, SETTINGS).collect()}
    assert got == {y: t[1] for y, t in EXPECTED_TOTALS.items()}
    got = {r.year_id: r.ap_open for r in adj.ap_open_balance(books, SETTINGS).collect()}
    assert got == {y: t[2] for y, t in EXPECTED_TOTALS.items()}


def test_eligible_years_start_at_first_year(spark):
    books = make_books(spark)
    ids = sorted(r.year_id for r in calendar.eligible_years(books.fiscal_years, SETTINGS).collect())
    assert ids == [2, 3, 4]


@pytest.mark.parametrize(
    "settings",
    [
        dataclasses.replace(SETTINGS, enabled=False),
        dataclasses.replace(SETTINGS, enabled=None),
        dataclasses.replace(SETTINGS, first_year_id=None),
        dataclasses.replace(SETTINGS, first_year_id=99),
    ],
)
def test_disabled_or_unknown_first_year_gives_nothing(spark, settings):
    books = make_books(spark)
    assert calendar.eligible_years(books.fiscal_years, settings).count() == 0
    assert cash_basis_adjustment(books, settings, [3]).count() == 0


def test_journal_for_2018(spark):
    books = make_books(spark)
    rows = cash_basis_adjustment(books, SETTINGS, [3]).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, 9))
    assert [r.account_id for r in rows] == [1190, 4990, 1190, 4990, 2190, 6990, 2190, 6990]
    assert [r.amount for r in rows] == [
        m("1270.00"), m("-1270.00"), m("-660.00"), m("660.00"),
        m("-725.00"), m("725.00"), m("375.00"), m("-375.00"),
    ]
    assert {(r.docnumber, r.source, r.doctype, r.distdate, r.sequence) for r in rows} == {
        ("CSHACC-2018-001", "G/L", "JE", d("2018-12-31"), 1)
    }
    assert sum(r.amount for r in rows) == 0
    assert rows[0].notes.startswith("Year Ending 2018-12-31 AR Cash Accounting Adjustment; AR reversal\n\n")
    assert rows[1].notes.startswith("Year Ending 2018-12-31 Rev. Cash Accounting Adjustment; AR reversal")
    assert rows[6].notes.startswith(
        "Year Ending 2018-12-31 AP Cash Accounting Adjustment; Open Last Year/Closed This Year"
    )


def test_detail_lines_and_notes(spark):
    books = make_books(spark)
    notes = {
        (r.year_id, r.adjustment): r.notes
        for r in detail.adjustment_notes(detail.all_detail(books, SETTINGS)).collect()
    }
    header = "\n\nDocument Details:\n" + "-" * 45 + "\n"
    assert notes[(3, "ar_open")] == header + (
        "I-1001 / 2018-01-01 / 1,250.00\n"
        "D-1002 / 2018-12-31 / 200.00\n"
        "C-1003 / 2018-06-01 / -180.00\n"
    )
    assert notes[(3, "ap_prior")] == header + (
        "K-701 / 2018-01-20 / 300.00 applied to V-1901 / 2017-11-01 on 2018-01-20\n"
        "C-2003 / 2018-05-01 / 75.00 applied to V-1901 / 2017-11-01 on 2018-05-02\n"
        "R-702 / 2018-06-01 / 30.00 applied to V-1901 / 2017-11-01 on 2018-06-01\n"
    )


def test_payable_deposit_listed_but_not_counted(spark):
    books = make_books(spark)
    rows = {r.id: r for r in detail.ap_prior_detail(books, SETTINGS).filter("year_id = 3").collect()}
    assert rows[3].counted == 0 and rows[3].line.startswith("R-702 / 2018-06-01 / 30.00")


def test_detail_sums_to_totals(spark):
    books = make_books(spark)
    for r in detail.detail_total_reconciliation(books, SETTINGS).collect():
        assert r.matches, r


def test_period_reopened_and_closed_again(spark):
    books = make_books(spark)
    lines = journal.journal_lines(books, SETTINGS, calendar.requested_years(books.fiscal_years, SETTINGS, [3]))
    actions = journal.period_actions(books.periods, journal.years_with_lines(lines)).collect()
    assert [(a.year_id, a.period_id, a.reopen, a.reclose) for a in actions] == [(3, 32, True, True)]


def _guard_books(spark, receipt):
    """Credit memo 3 noted as unapplied cash, with one made-up receipt."""
    from books_fixture import ar_items

    items = [row if row[0] != 3 else row[:9] + ("Unapplied from K-77",) for row in ar_items()]
    return make_books(spark, ar_items=items, cash_receipts=[receipt])


def test_guard_blocks_close(spark):
    books = _guard_books(spark, (1, 11, d("2018-06-01"), "K", "77", m("300.00"), False))
    with pytest.raises(UnappliedCashError):
        cash_basis_adjustment(books, SETTINGS, [4])


@pytest.mark.parametrize(
    "receipt",
    [
        (1, 11, d("2018-06-01"), "K", "77", m("300.00"), True),
        (1, 11, d("2018-06-01"), "K", "77", m("300.01"), False),
        (1, 11, d("2018-06-01"), "K", "77", m("300.00"), None),
    ],
)
def test_guard_passes_void_or_different_receipt(spark, receipt):
    books = _guard_books(spark, receipt)
    assert cash_basis_adjustment(books, SETTINGS, [3]).count() == 8


def test_zero_total_writes_no_lines(spark):
    from books_fixture import ar_items

    items = [
        (3, 11, "C", "1003", d("2018-06-01"), d("2018-06-01"), m("1570.00"), m("120.00"), True, None)
        if row[0] == 3 else row
        for row in ar_items()
    ]
    books = make_books(spark, ar_items=items)
    rows = cash_basis_adjustment(books, SETTINGS, [3]).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, 7))
    assert rows[0].amount == m("-660.00")


def test_null_docnumber_drops_line_not_amount(spark):
    from books_fixture import ar_items

    items = [row if row[0] != 2 else row[:3] + (None,) + row[4:] for row in ar_items()]
    books = make_books(spark, ar_items=items)
    assert totals(books)[3] == EXPECTED_TOTALS[3]
    rows = {r.id: r.line for r in detail.ar_open_detail(books, SETTINGS).filter("year_id = 3").collect()}
    assert rows[2] is None
    note = detail.adjustment_notes(detail.all_detail(books, SETTINGS)).filter(
        "year_id = 3 AND adjustment = 'ar_open'"
    ).first().notes
    assert "D-" not in note and "I-1001" in note


def test_unset_account_fails(spark):
    books = make_books(spark)
    with pytest.raises(UnsetAccountError):
        cash_basis_adjustment(books, dataclasses.replace(SETTINGS, ap_account=-1), [3])


def test_unset_account_fails_before_notes_are_made(spark, monkeypatch):
    def no_notes(*_):
        raise AssertionError("the notes of a refused journal are not needed")

    books = make_books(spark)
    monkeypatch.setattr("cashbasis.plans.adjustment.journal_lines", no_notes)
    for account in ("ar_account", "revenue_account", "ap_account", "expense_account"):
        with pytest.raises(UnsetAccountError):
            cash_basis_adjustment(books, dataclasses.replace(SETTINGS, **{account: -1}), [3])


def test_account_that_no_line_needs_may_stay_unset(spark):
    books = make_books(spark, ap_items=[], ap_applications=[])
    journal = cash_basis_adjustment(books, dataclasses.replace(SETTINGS, ap_account=-1, expense_account=-1), [3])
    assert {r.account_id for r in journal.collect()} == {1190, 4990}


def test_customer_totals_add_up(spark):
    books = make_books(spark)
    per_customer = adj.customer_open_balance(books, SETTINGS).groupBy("year_id").agg(
        F.sum("ar_open").alias("t")
    )
    assert {r.year_id: r.t for r in per_customer.collect()} == {2: m("345.00"), 3: m("1270.00"), 4: m("90.00")}


def test_placeholder_source_item_dates_the_line(spark):
    from books_fixture import ar_items

    # An item stored under the placeholder id -1, dated in 2018.
    placeholder = (-1, 10, "R", "0000", d("2018-03-03"), d("2018-03-03"), m("1.00"), m("1.00"), False, None)
    books = make_books(spark, ar_items=ar_items() + [placeholder])
    rows = {r.id: r for r in detail.ar_prior_detail(books, SETTINGS).filter("year_id = 3").collect()}
    assert rows[1].line == "K-501 / 2018-03-03 / 400.00 applied to I-0901 / 2017-12-15 on 2018-02-02\n"
    assert rows[7].line == "K-504 / 2018-03-03 / 60.00 applied to I-0801 / 2016-05-01 on 2019-01-02\n"
    assert totals(books)[3] == EXPECTED_TOTALS[3]


def test_notes_keep_every_line_across_id_blocks(spark):
    from cashbasis.operators.detail import NOTES_BLOCK, adjustment_summaries

    ids = [5, NOTES_BLOCK + 1, NOTES_BLOCK + 2, 3 * NOTES_BLOCK, 3 * NOTES_BLOCK + 9]
    lines = ["a\n", "", "b\n", None, "c\n"]
    rows = [(7, "ar_open", i, m("1.00"), line) for i, line in zip(ids, lines)]
    df = spark.createDataFrame(rows, "year_id bigint, adjustment string, id bigint, counted decimal(19,2), line string")
    row = adjustment_summaries(df).first()
    assert row.total == m("5.00")
    assert row.text == "\n\nDocument Details:\n" + "-" * 45 + "\n" + "a\nb\nc\n"
