"""Subledgers at past year ends and the proof built on them, worked out by hand on the small ledger."""

from __future__ import annotations

import os

from books_fixture import SETTINGS, ar_applications, ar_items, d, m, make_books
from cashbasis.operators.adjustments import AR
from cashbasis.operators.subledger import (
    cash_basis_proof,
    items_as_of,
    write_year_end_subledger,
    year_end_subledger,
)


def _balances(df):
    return {(r.side, r.year_id, r.id): (r.paid, r.balance) for r in df.collect()}


def test_documents_stay_until_they_are_paid(spark):
    found = _balances(year_end_subledger(make_books(spark), SETTINGS))
    assert {k[1:]: v[1] for k, v in found.items() if k[0] == "AR"} == {
        (2, 6): m("1000.00"), (2, 7): m("40.00"), (2, 8): m("60.00"),
        (3, 1): m("1250.00"), (3, 2): m("200.00"), (3, 3): m("180.00"), (3, 4): m("420.00"), (3, 5): m("700.00"),
        (3, 6): m("345.00"),
        (4, 1): m("1250.00"), (4, 2): m("200.00"), (4, 3): m("180.00"), (4, 4): m("420.00"), (4, 6): m("345.00"),
        (4, 9): m("90.00"),
    }
    assert {k[1:]: v for k, v in found.items() if k[0] == "AP"} == {
        (2, 4): (m("0.00"), m("600.00")),
        (3, 1): (m("100.00"), m("800.00")), (3, 2): (m("0.00"), m("50.00")), (3, 3): (m("75.00"), m("125.00")),
        (3, 4): (m("405.00"), m("195.00")),
        (4, 1): (m("100.00"), m("800.00")), (4, 2): (m("0.00"), m("50.00")), (4, 3): (m("75.00"), m("125.00")),
        (4, 4): (m("445.00"), m("155.00")),
    }


def test_copies_count_once_and_overpaid_documents_show(spark):
    more = (10, "K", "507", -1, 2, "D", "1002", m("250.00"), d("2018-12-31"), d("2018-12-31"), False)
    books = make_books(spark, ar_applications=[*ar_applications(), more, more])
    found = _balances(year_end_subledger(books, SETTINGS))
    assert found["AR", 3, 2] == (m("250.00"), m("-50.00"))


def test_no_dates_and_no_rows_give_an_empty_snapshot(spark):
    assert items_as_of(make_books(spark), AR, []).count() == 0
    empty = make_books(spark, ar_items=[], ap_items=[], ar_applications=[], ap_applications=[])
    assert year_end_subledger(empty, SETTINGS).count() == 0
    proof = cash_basis_proof(empty, SETTINGS).collect()
    assert len(proof) == 6 and all(r.difference == 0 and r.late_close == 0 for r in proof)


def test_snapshots_are_written_by_side_and_year(spark, scratch):
    books, path = make_books(spark), os.path.join(scratch, "snapshots")
    write_year_end_subledger(books, SETTINGS, path)
    assert {"side=AR", "side=AP"} <= set(os.listdir(path))
    assert "year_id=3" in os.listdir(os.path.join(path, "side=AR"))
    assert _balances(spark.read.parquet(path)) == _balances(year_end_subledger(books, SETTINGS))


def test_proof_explains_the_difference_by_the_late_close(spark):
    found = {(r.side, r.year_id): tuple(r)[2:] for r in cash_basis_proof(make_books(spark), SETTINGS).collect()}
    assert found["AR", 2] == (m("960.00"), m("615.00"), m("0.00"), m("615.00"), m("615.00"))
    assert found["AR", 3] == (m("2100.00"), m("1490.00"), m("790.00"), m("700.00"), m("700.00"))
    assert found["AR", 4] == (m("90.00"), m("700.00"), m("700.00"), m("0.00"), m("0.00"))
    assert found["AP", 3] == (m("750.00"), m("400.00"), m("400.00"), m("0.00"), m("0.00"))


def test_closing_at_once_leaves_no_late_part(spark):
    """With the documents as they stood on the last day, today's balances are those of the year's end."""
    items = [row for row in ar_items() if row[5] <= d("2018-12-31")]
    apps = [row for row in ar_applications() if row[8] <= d("2018-12-31")]
    paid = {}
    for row in apps:
        if row[10] is False:
            for key in {row[4], row[3] if row[1] in ("C", "R") else row[4]}:
                paid[key] = paid.get(key, m("0.00")) + row[7]
    items = [(*r[:7], paid.get(r[0], m("0.00")), r[6] != paid.get(r[0], m("0.00")), None) for r in items]
    proof = cash_basis_proof(make_books(spark, ar_items=items, ar_applications=apps), SETTINGS)
    assert {r.late_close for r in proof.filter("side = 'AR' and year_id = 3").collect()} == {m("0.00")}
