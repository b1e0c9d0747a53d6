"""Properties on random small books, checked against a brute-force version.

The books are made up for the tests: random document codes (stray lower case
and unknown codes included), NULL flags, copies of applications, missing
targets and placeholder sources.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cashbasis.operators import adjustments as adj
from cashbasis.operators import detail
from cashbasis.plans.adjustment import cash_basis_adjustment
from cashbasis.settings import Settings
from cashbasis.sources.books import SCHEMAS, TABLES, Books

SETTINGS = Settings(True, 2, 1190, 4990, 2190, 6990)
YEARS = [
    (1, dt.date(2016, 1, 1), dt.date(2016, 12, 31), True),
    (2, dt.date(2017, 1, 1), dt.date(2017, 12, 31), False),
    (3, dt.date(2018, 1, 1), dt.date(2018, 6, 30), False),
    (4, dt.date(2018, 7, 1), dt.date(2019, 6, 30), False),
]
PERIODS = [(10 * y, y, end, False) for y, _, end, _ in YEARS]

dates = st.dates(dt.date(2015, 10, 1), dt.date(2019, 9, 30))
money = st.decimals(min_value=Decimal("-50"), max_value=Decimal("500"), places=2)
flags = st.sampled_from([True, False, None])


@st.composite
def books_rows(draw):
    n = draw(st.integers(1, 12))
    ar, ap = [], []
    for i in range(1, n + 1):
        ar.append((i, draw(st.sampled_from([1, 2, 3])), draw(st.sampled_from(["I", "D", "C", "R", "i"])),
                   draw(st.sampled_from([f"A{i}", None])), draw(dates), draw(dates), draw(money), draw(money),
                   draw(flags), None))
        ap.append((i, draw(st.sampled_from([7, 8])), draw(st.sampled_from(["V", "D", "C", "R", "v"])),
                   f"P{i}", draw(dates), draw(dates), draw(money), draw(money), draw(flags)))
    ids = st.one_of(st.integers(1, n + 2), st.sampled_from([-1, None]))
    sources = st.sampled_from(["K", "R", "C", "W", "k", None])
    ar_apps, ap_apps = [], []
    for a in range(1, draw(st.integers(0, 14)) + 1):
        ar_apps.append((100 + a, draw(sources), f"S{a}", draw(ids), draw(st.integers(1, n + 1)), "I", "T",
                        draw(money), draw(dates), draw(dates), draw(flags)))
        ap_apps.append((200 + a, draw(sources), f"S{a}", draw(ids), draw(st.integers(1, n + 1)), "V", "T",
                        draw(money), draw(dates), draw(flags)))
    copies = draw(st.lists(st.integers(0, max(0, len(ar_apps) - 1)), max_size=3)) if ar_apps else []
    ar_apps += [ar_apps[c] for c in copies]
    ap_apps += [ap_apps[c] for c in copies]
    return {"ar_items": ar, "ap_items": ap, "ar_applications": ar_apps, "ap_applications": ap_apps}


def _books(spark, rows, partitions=None):
    tables = {"fiscal_years": YEARS, "periods": PERIODS, "cash_receipts": [], "ledger": [], **rows}
    out = {}
    for name in TABLES:
        df = spark.createDataFrame(tables[name], SCHEMAS[name])
        out[name] = df.repartition(partitions) if partitions else df
    return Books(**out)


def brute_force(rows):
    """The four totals per eligible year, by plain Python over the rows."""
    first_start = YEARS[1][1]
    result = {}
    for year_id, start, end, _ in YEARS:
        if start < first_start:
            continue
        sums = []
        for items_name, apps_name, positive, counted, place in (
            ("ar_items", "ar_applications", ("I", "D"), ("K", "R"), 8),
            ("ap_items", "ap_applications", ("V", "D"), ("K",), 8),
        ):
            items = {r[0]: r for r in rows[items_name]}
            open_rows = [r for r in rows[items_name] if r[-2 if items_name == "ar_items" else -1] is True
                         and start <= r[5] <= end]
            total = None
            for r in open_rows:
                bal = r[6] - r[7]
                add = bal if r[2] in positive else (-bal if r[2] == "C" else Decimal(0))
                total = add if total is None else total + add
            sums.append(total)
            prior = None
            for a in {r[0]: r for r in rows[apps_name]}.values():
                day = a[place]
                if a[-1] is not False or not (start <= day <= end):
                    continue
                target = items.get(a[4])
                if target is None or not target[5] < start:
                    continue
                src = items.get(a[3]) if a[3] is not None else None
                if a[1] in counted:
                    add = a[7]
                elif a[1] == "C" and a[3] is not None and a[3] > 0 and src is not None and start <= src[5] <= end:
                    add = a[7]
                else:
                    add = Decimal(0)
                prior = add if prior is None else prior + add
            sums.append(prior)
        result[year_id] = (sums[0], sums[1], sums[2], sums[3])
    return result


def _totals(books):
    return {r.year_id: (r.ar_open, r.ar_prior, r.ap_open, r.ap_prior)
            for r in adj.adjustment_totals(books, SETTINGS).collect()}


common = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@common
@given(rows=books_rows())
def test_totals_match_brute_force_and_ignore_partitioning(spark, rows):
    want = brute_force(rows)
    assert _totals(_books(spark, rows)) == want
    assert _totals(_books(spark, rows, partitions=3)) == want


@common
@given(rows=books_rows())
def test_detail_adds_up_and_journals_balance(spark, rows):
    books = _books(spark, rows)
    assert all(r.matches for r in detail.detail_total_reconciliation(books, SETTINGS).collect())
    journal = cash_basis_adjustment(books, SETTINGS, [2, 3, 4])
    sums = journal.groupBy("sequence").agg(F.sum("amount").alias("s")).collect()
    assert all(r.s == 0 for r in sums)
    assert journal.select("sequence").distinct().count() == journal.select("year_id").distinct().count()
