"""The named jobs with another company's settings and years."""

from __future__ import annotations

import dataclasses
import datetime as dt

from cashbasis.operators.calendar import with_first_year
from cashbasis.plans import jobs, runbook
from cashbasis.settings import Settings

OTHER = Settings(first_year_id=3, ar_account=1, revenue_account=2, ap_account=3, expense_account=4)


def test_job_posts_to_given_accounts_in_given_years(spark, data_dir):
    books = f"{data_dir}/sf0.001"
    usual = jobs.journal_lines(spark, books, years=[9]).orderBy("line_no").collect()
    other = jobs.journal_lines(spark, books, settings=OTHER, years=[9]).orderBy("line_no").collect()
    assert {r.year_id for r in other} == {9}
    assert [r.amount for r in other] == [r.amount for r in usual]
    accounts = {1190: 1, 4990: 2, 2190: 3, 6990: 4}
    assert [r.account_id for r in other] == [accounts[r.account_id] for r in usual]


def test_unset_first_year_becomes_the_open_year_of_the_day(spark):
    years = spark.createDataFrame(
        [(1, dt.date(2023, 1, 1), dt.date(2023, 12, 31), True), (2, dt.date(2024, 1, 1), dt.date(2024, 12, 31), False)],
        "year_id long, start_date date, end_date date, closed boolean",
    )
    unset = dataclasses.replace(OTHER, first_year_id=None)
    assert with_first_year(unset, years, dt.date(2024, 6, 15)).first_year_id == 2
    assert with_first_year(unset, years, dt.date(2023, 6, 15)).first_year_id is None
    assert with_first_year(runbook.COMPANY, years, dt.date(2024, 6, 15)) == runbook.COMPANY
