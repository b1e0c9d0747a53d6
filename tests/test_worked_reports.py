"""The reports on the small ledger of ``books_fixture``, each with rows worked out by hand."""

from __future__ import annotations

import pytest

from books_fixture import SETTINGS, ap_applications, ar_applications, ar_items, d, m, make_books
from cashbasis.operators import adjustments as adj
from cashbasis.operators import audit, calendar, numbering


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def line(sequence, docnumber, account, amount, date="2018-12-31", number=1):
    """One made-up ledger line."""
    return (sequence, docnumber, number, "G/L", "JE", account, m(amount), d(date), None)


@pytest.fixture(scope="module")
def books(spark):
    return make_books(spark)


def test_net_effect(books):
    assert rows(adj.net_cash_basis_effect(books, SETTINGS)) == {
        (2, m("-345.00"), m("155.00")), (3, m("-610.00"), m("350.00")), (4, m("610.00"), m("-40.00")),
    }


def test_settlements_by_source(books):
    # The reversed K applications and those to documents of the same year are left out.
    assert rows(adj.prior_settlements_by_source(books, SETTINGS)) == {
        ("AR", 3, "K", 2, m("460.00"), m("460.00")),
        ("AR", 3, "C", 2, m("160.00"), m("120.00")),
        ("AR", 3, "R", 1, m("80.00"), m("80.00")),
        ("AR", 3, None, 1, m("15.00"), m("0.00")),
        ("AR", 4, "K", 1, m("700.00"), m("700.00")),
        ("AP", 3, "K", 1, m("300.00"), m("300.00")),
        ("AP", 3, "C", 1, m("75.00"), m("75.00")),
        ("AP", 3, "R", 1, m("30.00"), m("0.00")),
        ("AP", 4, "K", 1, m("40.00"), m("40.00")),
    }


def test_uncounted_applications(books):
    found = adj.uncounted_applications(books, SETTINGS).select("side", "year_id", "id", "target_paid", "reason")
    assert rows(found) == {
        ("AR", 3, 4, m("40.00"), "credit_outside_year"),
        ("AR", 3, 8, m("15.00"), "unknown_source"),
        ("AP", 3, 3, m("30.00"), "ap_deposit"),
    }


def test_settlements_of_items_before_the_conversion(books):
    assert rows(adj.settlements_of_pre_cash_items(books, SETTINGS)) == {("AR", 3, 1, m("60.00"))}


def test_vendor_balances(books):
    assert rows(adj.vendor_open_balance(books, SETTINGS)) == {
        (2, 21, 1, m("155.00")), (3, 20, 2, m("850.00")), (3, 21, 1, m("-125.00")),
    }


def test_balances_at_each_year_end(books):
    # Invoice 5 was paid in 2019, so it is still open at the end of 2018.
    assert rows(adj.year_end_open_balance(books, SETTINGS)) == {
        (2, 2, m("960.00")), (3, 4, m("1970.00")), (4, 1, m("90.00")),
    }
    assert rows(adj.year_end_open_balance(books, SETTINGS, adj.AP)) == {
        (2, 1, m("600.00")), (3, 3, m("725.00")), (4, 0, None),
    }


def test_rows_outside_every_year(spark):
    early, late = [
        (i, 10, "I", str(i), d(day), d(day), m("5.00"), m("0.00"), True, None)
        for i, day in ((50, "2015-05-05"), (51, "2021-01-01"))
    ]
    outside = (60, "K", "900", -1, 4, "V", "1901", m("1.00"), d("2020-02-02"), False)
    books = make_books(spark, ar_items=ar_items() + [early, late], ap_applications=ap_applications() + [outside] * 2)
    assert rows(audit.rows_outside_fiscal_years(books)) == {
        ("ar_items", 2, d("2015-05-05"), d("2021-01-01")),
        ("ap_applications", 1, d("2020-02-02"), d("2020-02-02")),
    }


def test_orphans_and_copies(spark):
    orphan = (20, "K", "900", -1, 99, "I", "none", m("7.00"), d("2018-02-02"), d("2018-02-02"), False)
    changed = (*orphan[:2], "901", *orphan[3:])
    first = ar_applications()[0]
    books = make_books(spark, ar_applications=ar_applications() + [orphan, changed, first, first])
    assert rows(audit.orphan_applications(books)) == {("AR", 20, 99, m("7.00"), False)}
    assert rows(audit.duplicate_application_rows(books)) == {("AR", 20, 2, False), ("AR", 1, 3, True)}
    once = books.applications_once("ar_applications", "target_paid")
    assert once.count() == len(ar_applications()) + 1
    assert rows(adj.ar_prior_settlements(books, SETTINGS)) == {(2, None), (3, m("660.00")), (4, m("700.00"))}


def test_year_status_and_account_totals(spark):
    ledger = [
        line(5, "CSHACC-2018-001", 1190, "10.00"),
        line(5, "CSHACC-2018-001", 4990, "-10.00", number=2),
        line(6, "JE-6", 1190, "2.50", "2018-03-01"),
        line(7, "JE-7", 1190, "9.00", "2021-03-01"),
    ]
    books = make_books(spark, ledger=ledger)
    assert rows(audit.cash_basis_year_status(books, SETTINGS)) == {
        (1, False, False, None, None, None),
        (2, True, False, None, None, "CSHACC-2017-001"),
        (3, True, False, "CSHACC-2018-001", 5, "CSHACC-2018-002"),
        (4, True, False, None, None, "CSHACC-2019-001"),
    }
    # The line dated 2021 is in no fiscal year.
    assert rows(audit.ledger_account_totals(books.ledger, books.fiscal_years)) == {
        (3, 1190, 2, m("12.50")), (3, 4990, 1, m("-10.00")),
    }
    assert rows(numbering.unbalanced_journals(books.ledger)) == {(6, 1, m("2.50")), (7, 1, m("9.00"))}


def test_next_number_already_taken(spark):
    # Numbers keep three digits: after 999 comes 000, which an earlier journal has.
    ledger = [line(1, "CSHACC-2018-999", 1190, "1.00"), line(2, "CSHACC-2018-000", 1190, "1.00")]
    books = make_books(spark, ledger=ledger)
    years = calendar.eligible_years(books.fiscal_years, SETTINGS)
    assert rows(numbering.taken_doc_numbers(books.ledger, years)) == {
        (2, "CSHACC-2017-001", 0, False, False),
        (3, "CSHACC-2018-000", 1, True, False),
        (4, "CSHACC-2019-001", 0, False, False),
    }
