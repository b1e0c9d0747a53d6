"""Results between closes, the collections forecast and partly applied receipts, on made-up books."""

from __future__ import annotations

import itertools
import time

from hypothesis import given
from hypothesis import strategies as st

from books_fixture import SETTINGS, ar_items, d, m, make_books
from cashbasis.operators.collections_forecast import next_year_collections
from cashbasis.operators.interim import interim_results
from cashbasis.operators.partial_receipts import adding_up, partly_applied_receipts


def test_interim_results_of_a_year(spark):
    rows = interim_results(make_books(spark), SETTINGS).filter("side = 'AR' and year_id = 3").collect()
    assert {tuple(r)[2:] for r in rows} == {
        (d("2018-06-30"), m("1200.00"), m("1070.00"), m("520.00"), m("650.00"), m("650.00")),
        (d("2018-12-31"), m("2100.00"), m("1970.00"), m("660.00"), m("790.00"), m("140.00")),
    }


def test_interim_results_without_documents(spark):
    empty = make_books(spark, ar_items=[], ap_items=[], ar_applications=[], ap_applications=[])
    rows = interim_results(empty, SETTINGS).collect()
    assert len(rows) == 2 * 3 * 2 and all(r.to_date == r.in_period == 0 for r in rows)


def invoice(number, day):
    return (number, 10, "I", str(number), d(day), d(day), m("100.00"), m("0.00"), True, None)


def payment(number, target, day, amount="100.00", reversed_=False):
    return (number, "K", "1", -1, target, "I", str(target), m(amount), d(day), d(day), reversed_)


def test_forecast_follows_the_year_before_and_nothing_later(spark):
    # Half of the invoices of December 2018 were paid within a year.
    items = [invoice(i, "2018-12-20") for i in range(40)] + [invoice(100, "2019-12-20")]
    paid = [payment(i, i, "2019-02-01") for i in range(20)]
    later = [*paid, payment(900, 100, "2020-01-05"), payment(901, 30, "2020-01-05")]
    for applications in (paid, later):
        books = make_books(spark, ar_items=items, ar_applications=applications, ap_items=[], ap_applications=[])
        rows = next_year_collections(books, [(4, d("2019-12-31"))]).collect()
        assert {r.id for r in rows} == {*range(20, 40), 100}
        assert all(r.balance == 100 and abs(r.expected - 50) < 1e-9 for r in rows)


def test_forecast_without_history_or_years(spark):
    books = make_books(spark, ar_items=[invoice(1, "2019-12-20")], ar_applications=[], ap_items=[], ap_applications=[])
    assert [r.expected for r in next_year_collections(books, [(4, d("2019-12-31"))]).collect()] == [0.0]
    assert next_year_collections(books, []).collect() == []


@given(st.integers(1, 90), st.lists(st.integers(1, 40), max_size=8))
def test_amounts_adding_up_equal_brute_force(total, amounts):
    chosen = adding_up(total, amounts)
    possible = any(sum(c) == total for n in range(1, len(amounts) + 1) for c in itertools.combinations(amounts, n))
    assert (chosen is not None) == possible
    if chosen is not None:
        assert len(set(chosen)) == len(chosen) and sum(amounts[i] for i in chosen) == total


@given(st.integers(1, 3000), st.lists(st.integers(1, 200), min_size=30, max_size=90), st.sampled_from([1, 7, 100]))
def test_many_amounts_adding_up_equal_all_sums(total, amounts, unit):
    amounts = [amount * unit for amount in amounts]
    sums = {0}
    for amount in amounts:
        sums |= {s + amount for s in sums if s + amount <= total}
    chosen = adding_up(total, amounts)
    assert (chosen is not None) == (total in sums)
    if chosen is not None:
        assert len(set(chosen)) == len(chosen) and sum(amounts[i] for i in chosen) == total


def test_a_busy_day_is_searched_quickly():
    # Made-up payments of one day, in cents: up to 20,000.00 each.
    amounts = [1 + i * i * 7919 % 2_000_000 for i in range(1, 1001)]
    start = time.monotonic()
    for share in (0.02, 0.3, 0.6, 0.95):
        total = int(sum(amounts) * share)
        assert sum(amounts[i] for i in adding_up(total, amounts)) == total
    assert time.monotonic() - start < 20


def test_memo_is_the_rest_of_a_partly_applied_receipt(spark):
    memo = lambda number, amount, open_=True: (
        number, 10, "C", str(number), d("2018-03-01"), d("2018-03-01"), m(amount), m("0.00"), open_, None
    )
    items = [*ar_items(), memo(50, "30.00"), memo(51, "31.00"), memo(52, "30.00", False)]
    applications = [
        payment(1, 1, "2018-03-01", "45.00"), payment(1, 1, "2018-03-01", "45.00"), payment(2, 2, "2018-03-01", "25.00"),
        payment(3, 1, "2018-03-01", "10.00"), payment(4, 1, "2018-03-02", "1.00"), payment(5, 5, "2018-03-01", "14.00"),
        payment(6, 1, "2018-03-01", "69.00", True),
    ]
    books = make_books(spark, ar_items=items, ar_applications=applications)
    receipts = spark.createDataFrame(
        [(7, 10, d("2018-03-01"), m("100.00"))], "receipt_id long, cust_id long, distdate date, amount decimal(28,2)"
    )
    # 100 less the payments of 45 and 25 leaves 30; no payments leave 31.
    rows = partly_applied_receipts(books, receipts).collect()
    assert [(r.id, r.receipt_id, r.applied, sorted(r.application_ids)) for r in rows] == [(50, 7, m("70.00"), [1, 2])]
