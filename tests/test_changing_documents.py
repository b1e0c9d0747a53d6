"""Open balances from a stream of changes, and cash traced through credit memos, on hand-worked rows."""

from __future__ import annotations


import pytest

from books_fixture import SETTINGS, d, fiscal_years, m, make_books
from cashbasis.operators.adjustments import AR
from cashbasis.operators.cash_origin import cash_shares, settlement_cash_origin
from cashbasis.sources.books import SCHEMAS
from cashbasis.streaming.open_balances import CHANGES, current_balances, keep_open_balances


def _change(side, id, version, day, amount="10.00", paid="0.00", is_open=True, deleted=False, doctype="D"):
    return (side, id, version, deleted, doctype, d(day) if day else None, m(amount), m(paid), is_open)


def test_newer_versions_replace_older_ones_across_a_restart(spark, scratch):
    years = spark.createDataFrame(fiscal_years(), SCHEMAS["fiscal_years"])

    def deliver(*rows):
        spark.createDataFrame(rows, CHANGES).coalesce(1).write.mode("append").parquet(scratch + "/changes")
        stream = spark.readStream.schema(CHANGES).parquet(scratch + "/changes")
        keep_open_balances(stream, years, SETTINGS, scratch + "/progress", scratch + "/totals")
        return {(r.side, r.year_id): (r["items"], r.open_balance) for r in current_balances(spark, scratch + "/totals").collect()}

    assert deliver(
        _change("AR", 1, 1, "2017-05-01"),
        _change("AR", 2, 2, "2018-05-01", "7.00"),  # arrives before its first version
        _change("AR", 300, 1, "2018-05-01", "4.00", doctype="C"),
        _change("AP", 1, 1, "2018-05-01", "5.00", doctype="V"),
        _change("AP", 2, 1, "2016-05-01"),  # not an eligible year
        _change("AR", 5, 1, None),
    ) == {("AR", 2): (1, m("10.00")), ("AR", 3): (2, m("3.00")), ("AP", 3): (1, m("5.00"))}
    assert deliver(
        _change("AR", 1, 2, "2018-01-01", "10.00", "2.50"),  # moves to another year, partly paid
        _change("AR", 2, 1, "2017-05-01", "99.00"),  # late and old
        _change("AR", 300, 1, "2018-05-01", "4.00", doctype="C"),  # repeated
        _change("AP", 1, 3, "2018-05-01", "5.00", deleted=True, doctype="V"),
        _change("AP", 1, 2, "2018-05-01", "6.00", doctype="V"),  # older than the deletion
    ) == {("AR", 3): (3, m("10.50"))}


def _application(id, source, source_id, target, paid, reversed=False):
    return (id, source, "s", source_id, target, "I", "t", m(paid), d("2018-05-01"), d("2018-05-01"), reversed)


@pytest.fixture()
def circling(spark):
    """Invoices 101-105 (made up for the test), whose payments are partly credits of each other."""
    items = [(i, 10, "I", str(i), d("2017-01-01"), d("2017-01-01"), m("100.00"), m("0.00"), True, None) for i in range(101, 107)]
    memos = [(i, 10, "C", str(i), d("2018-02-01"), d("2018-02-01"), m("100.00"), m("0.00"), True, None) for i in range(1, 6)]
    apps = [
        _application(1, "K", -1, 101, "25.00"), _application(2, "C", 1, 101, "75.00"),  # 1 credits 102
        _application(3, "C", 2, 102, "100.00"),  # 2 credits 101: all of its money comes from 101
        _application(4, "C", 3, 103, "100.00"),  # 3 credits 103 itself: circling money only
        _application(5, "K", -1, 104, "50.00"), _application(6, "W", None, 104, "50.00"),
        _application(7, "C", 4, 105, "80.00"), _application(7, "C", 4, 105, "80.00"),  # 4 credits 104; delivered twice
        _application(8, "C", 5, 105, "20.00"),  # 5 credits 106, never paid
        _application(9, "K", -1, 105, "60.00", reversed=True),
    ]
    credits = spark.createDataFrame([(1, 102), (2, 101), (3, 103), (4, 104), (5, 106), (99, 105)], "memo long, credited long")
    return make_books(spark, ar_items=[*items, *memos], ar_applications=apps), credits


def test_chains_end_at_cash_and_circles_end(spark, circling):
    books, credits = circling
    shares = {r.credited: r.share for r in cash_shares(books, AR, credits).collect()}
    expected = {101: 1.0, 102: 1.0, 104: 0.5, 105: 0.4}
    assert {k: v for k, v in shares.items() if v} == pytest.approx(expected, abs=1e-8)


def test_settlements_by_cash_and_by_credit(spark, circling):
    books, credits = circling
    links = {"AR": credits, "AP": credits.filter("false")}
    rows = {(r.side, r.year_id): tuple(r)[2:] for r in settlement_cash_origin(books, SETTINGS, links).collect()}
    assert rows["AR", 3][:2] == (m("75.00"), m("375.00"))
    # 75 by way of 102, 100 by way of 101, 80 halves of 104.
    assert rows["AR", 3][2] == pytest.approx(75 + 100 + 40, abs=1e-5)
    assert rows["AR", 4] == (m("0.00"), m("0.00"), 0.0)
    assert len(rows) == 6 and rows["AP", 3][2] == 0.0
