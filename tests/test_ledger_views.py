"""Trial balance, numbering audit and notes pages on hand-worked rows."""

from __future__ import annotations

import pytest

from books_fixture import SETTINGS, ar_applications, ar_items, d, fiscal_years, m, make_books
from cashbasis.functions.text import REVERSAL_NOTE
from cashbasis.operators.audit import cash_basis_trial_balance
from cashbasis.operators.calendar import prepare_calendar, with_defaults
from cashbasis.operators.detail import all_detail
from cashbasis.operators.journal import journal_lines, journal_note_pages
from cashbasis.operators.numbering import adjustment_number_gaps
from cashbasis.settings import Settings
from cashbasis.sources.books import SCHEMAS


def _ledger(spark, rows):
    """(sequence, docnumber, account, amount, day, notes) rows as ledger lines."""
    return spark.createDataFrame(
        [(s, n, i, "G/L", "JE", a, m(x), d(day), notes) for i, (s, n, a, x, day, notes) in enumerate(rows, 1)],
        SCHEMAS["ledger"],
    )


def test_trial_balance_on_both_bases(spark):
    ledger = _ledger(spark, [
        (1, "J-1", 1000, "10.00", "2015-03-01", None),  # before the first fiscal year
        (2, "J-2", 1000, "5.00", "2017-06-01", None),
        (3, "CSHACC-2017-001", 1000, "-2.00", "2017-12-31", None),
        (4, "cshacc-2017-009", 1000, "1.00", "2018-01-01", None),  # another case: no adjustment
        (5, "CSHACC-2018-001", 2000, "7.00", "2018-12-31", None),
        (6, None, 3000, "4.00", "2020-01-01", None),  # after the last fiscal year
    ])
    years = spark.createDataFrame(fiscal_years(), SCHEMAS["fiscal_years"])
    found = {(r.year_id, r.account_id): tuple(map(str, tuple(r)[2:])) for r in cash_basis_trial_balance(ledger, years).collect()}
    assert found == {
        (1, 1000): ("0.00", "0.00", "10.00", "10.00"),
        (2, 1000): ("5.00", "3.00", "15.00", "13.00"),
        (3, 1000): ("1.00", "1.00", "16.00", "14.00"),
        (4, 1000): ("0.00", "0.00", "16.00", "14.00"),
        (3, 2000): ("0.00", "7.00", "0.00", "7.00"),
        (4, 2000): ("0.00", "0.00", "0.00", "7.00"),
    }


def test_missing_reused_wrapped_and_stray_numbers(spark):
    reversal = REVERSAL_NOTE + "CSHACC-2017-003"
    ledger = _ledger(spark, [
        (1, "CSHACC-2017-003", 1, "1.00", "2017-12-31", None),
        (2, "CSHACC-2017-003", 1, "-1.00", "2017-12-31", reversal),  # a reversal is no reuse
        (3, "CSHACC-2017-004", 1, "1.00", "2017-12-31", None),
        (4, "CSHACC-2017-004", 1, "1.00", "2017-12-31", None),
        (5, "CSHACC-2017-007", 1, "1.00", "2017-12-31", None),
        (6, "CSHACC-2018-000", 1, "1.00", "2018-12-31", None),
        (7, "CSHACC-2018-001\n", 1, "1.00", "2018-12-31", None),
        (8, "cshacc-2018-001", 1, "1.00", "2018-12-31", None),
        (9, "J-1", 1, "1.00", "2018-12-31", None),
    ])
    assert {tuple(r) for r in adjustment_number_gaps(ledger).collect()} == {
        ("missing", "CSHACC-2017-001", "CSHACC-2017-002", 0),
        ("missing", "CSHACC-2017-005", "CSHACC-2017-006", 0),
        ("reused", "CSHACC-2017-004", "CSHACC-2017-004", 2),
        ("wrapped", "CSHACC-2018-000", "CSHACC-2018-000", 1),
        ("stray", "CSHACC-2018-001\n", "CSHACC-2018-001\n", 1),
        ("stray", "cshacc-2018-001", "cshacc-2018-001", 1),
    }


@pytest.mark.parametrize("per_page", [1, 2, 100])
def test_joined_pages_are_the_whole_notes(spark, per_page):
    # Items far apart in id lie in different blocks; one has no number, so its line is left out.
    far = [(70_000 * i, 10, "I", None if i == 2 else f"9{i}", d("2018-02-01"), d("2018-02-01"), m("3.00"), m("0.00"), True, None) for i in range(1, 5)]
    books = make_books(spark, ar_items=[*ar_items(), *far])
    years = prepare_calendar(books.fiscal_years, SETTINGS)
    pages = {}
    for r in journal_note_pages(all_detail(books, SETTINGS, years), SETTINGS, years, per_page).collect():
        pages.setdefault((r.year_id, r.line_no, r.account_id), {})[r.page] = r
    whole = {(r.year_id, r.line_no, r.account_id): r.notes for r in journal_lines(books, SETTINGS, years).collect()}
    assert {k: "".join(v[n].notes for n in sorted(v)) for k, v in pages.items()} == whole
    for found in pages.values():
        assert sorted(found) == list(range(1, len(found) + 1)) and {r.pages for r in found.values()} == {len(found)}
    assert max(map(len, pages.values())) == {1: 6, 2: 3, 100: 1}[per_page]


def test_notes_without_any_line_are_one_null_page(spark):
    items = [(1, 10, "I", None, d("2018-02-01"), d("2018-02-01"), m("3.00"), m("0.00"), True, None)]
    books = make_books(spark, ar_items=items, ar_applications=[], ap_items=[], ap_applications=[])
    years = prepare_calendar(books.fiscal_years, SETTINGS)
    rows = journal_note_pages(all_detail(books, SETTINGS, years), SETTINGS, years).collect()
    assert [(r.line_no, r.page, r.pages, r.notes) for r in sorted(rows)] == [(1, 1, 1, None), (2, 1, 1, None)]


def test_cash_without_a_dated_source_item_shows_its_post_date(spark):
    undated = [(4, 11, "R", "1004", None, d("2018-07-01"), m("500.00"), m("80.00"), True, None)]
    books = make_books(spark, ar_items=[row for row in ar_items() if row[0] != 4] + undated)
    years = prepare_calendar(books.fiscal_years, SETTINGS)
    line = all_detail(books, SETTINGS, years).filter("adjustment = 'ar_prior' and id = 3").first().line
    assert line == "R-1004 / 2018-07-02 / 80.00 applied to I-0901 / 2017-12-15 on 2018-07-02\n"
    assert ar_applications()[2][9] == d("2018-07-02")


def test_missing_settings_get_defaults_and_given_ones_stay(spark):
    years = spark.createDataFrame(fiscal_years(), SCHEMAS["fiscal_years"])
    new = with_defaults(Settings(enabled=None, ar_account=5), years, d("2018-12-31"))
    assert (new.enabled, new.first_year_id, new.ar_account) == (True, 3, 5)
    kept = with_defaults(Settings(enabled=False, first_year_id=1), years, d("2018-12-31"))
    assert (kept.enabled, kept.first_year_id) == (False, 1)
    assert with_defaults(Settings(enabled=None), years, d("2025-01-01")).first_year_id is None
