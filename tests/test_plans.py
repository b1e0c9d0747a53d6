"""The physical plans stay Spark-native: no Python UDFs, no Cartesian products,
the calendar is broadcast, and filters and column pruning reach the scans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from cashbasis.operators import adjustments as adj
from cashbasis.operators import calendar, detail, guard, numbering
from cashbasis.plans import runbook
from cashbasis.sources.books import load_books

S = runbook.COMPANY


@pytest.fixture(scope="module")
def books(spark, data_dir):
    return load_books(spark, os.path.join(data_dir, "sf0.01"))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _plans(books):
    cal = calendar.prepare_calendar(books.fiscal_years, S)
    return {
        "totals": adj.adjustment_totals(books, S, cal),
        "ar_prior_detail": detail.prior_detail(books, S, adj.AR, cal),
        "notes": detail.adjustment_notes(detail.all_detail(books, S, cal)),
        "customers": adj.customer_open_balance(books, S),
        "guard": guard.unapplied_credit_memos(books.ar_items, books.cash_receipts),
        "numbers": numbering.next_doc_numbers(books.ledger, cal),
    }


def test_no_python_and_no_cartesian(books):
    for name, df in _plans(books).items():
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_calendar_join_is_broadcast_hash(books):
    plan = _plan(adj.adjustment_totals(books, S))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan or "BroadcastExchange" in plan


def test_filters_and_columns_reach_the_scan(books):
    text = _plan(adj.open_balance(books, S, adj.AR))
    assert "EqualTo(is_open,true)" in text
    assert "GreaterThanOrEqual(distdate," in text and "LessThanOrEqual(distdate," in text
    schemas = [line for line in text.splitlines() if line.strip().startswith("ReadSchema:") and "is_open" in line]
    assert schemas and all("notes" not in line for line in schemas)


def test_guard_prefix_filter_is_pushed(books):
    text = _plan(guard.unapplied_credit_memos(books.ar_items, books.cash_receipts))
    assert "StringStartsWith(notes,Unapplied from )" in text
