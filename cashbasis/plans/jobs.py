"""Named jobs over a books folder, each a function of ``(spark, books_dir)``.

Every job reads the books in ``books_dir`` (``<name>.parquet`` per table),
applies the given settings and years (those of ``runbook`` unless told
otherwise) and returns a DataFrame with fixed column names and types.  Jobs
that write (posting, closing, the detail table) write only into a fresh folder
under the session's shared checkpoint directory and return what they wrote,
read back; the books folder itself is never changed.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cashbasis.operators import adjustments as adj
from cashbasis.operators import audit, calendar, collections_forecast, detail, guard, interim, journal, numbering, subledger
from cashbasis.plans import closing, runbook
from cashbasis.streaming import settlements as streaming
from cashbasis.plans.adjustment import cash_basis_adjustment as _adjustment
from cashbasis.sources.literal import literal_table
from cashbasis.plans.adjustment import reverse_adjustment as _reversal
from cashbasis.settings import UNSET_ACCOUNT, Settings, UnsetAccountError
from cashbasis.sources.books import load_books as read_books
from cashbasis.sources.books import load_report, table_path
from cashbasis.sources.checkpoint import materialize
from cashbasis.sources.store import BookStore, new_run_dir


def _typed(df: DataFrame, columns: str) -> DataFrame:
    """Select ``columns`` ("name type, ...") from ``df``, cast to those types."""
    out = []
    for part in re.split(r",\s*(?![^()]*\))", columns):
        name, kind = part.split()
        out.append(F.col(name).cast(kind).alias(name))
    return df.select(*out)


def _books(spark: SparkSession, books_dir: str):
    return read_books(spark, books_dir)


def _store(spark: SparkSession, books_dir: str, label: str) -> BookStore:
    return BookStore(source=books_dir, postings=new_run_dir(spark, label))


# Source and calendar

def load_books(spark: SparkSession, books_dir: str) -> DataFrame:
    """Rows, distinct keys and money total of each of the eight tables."""
    return _typed(load_report(_books(spark, books_dir)),
                  "table_name string, rows bigint, keys bigint, amount_total decimal(38,2)")


def eligible_years(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Fiscal years starting on or after the first cash-basis year."""
    return calendar.eligible_years(_books(spark, books_dir).fiscal_years, settings)


def assign_fiscal_year(spark: SparkSession, books_dir: str) -> DataFrame:
    """Every receivable tagged with each fiscal year containing its distdate."""
    b = _books(spark, books_dir)
    return calendar.fiscal_year_of_items(b.ar_items, b.fiscal_years)


def last_periods(spark: SparkSession, books_dir: str) -> DataFrame:
    """Each fiscal year's last accounting period, ties to the highest id."""
    return calendar.last_periods(_books(spark, books_dir).periods)


def default_first_year(spark: SparkSession, books_dir: str, as_of: dt.date = runbook.FIRST_YEAR_AS_OF) -> DataFrame:
    """The open fiscal year containing a date."""
    return calendar.default_first_year(_books(spark, books_dir).fiscal_years, as_of)


def calendar_validation(spark: SparkSession, books_dir: str) -> DataFrame:
    """Overlaps, gaps, shared number prefixes and period problems of the calendar."""
    b = _books(spark, books_dir)
    return audit.calendar_validation(b.fiscal_years, b.periods)


def rows_outside_fiscal_years(spark: SparkSession, books_dir: str) -> DataFrame:
    """Subledger rows whose placing date is in no fiscal year."""
    return audit.rows_outside_fiscal_years(_books(spark, books_dir))


# Totals

def ar_open_balance(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Signed unpaid total of open receivables per eligible year."""
    return adj.ar_open_balance(_books(spark, books_dir), settings)


def ar_prior_settlements(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Total applied during each year to earlier receivables."""
    return adj.ar_prior_settlements(_books(spark, books_dir), settings)


def ap_open_balance(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Signed unpaid total of open payables per eligible year."""
    return adj.ap_open_balance(_books(spark, books_dir), settings)


def ap_prior_settlements(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Total applied during each year to earlier payables, placed by post date."""
    return adj.ap_prior_settlements(_books(spark, books_dir), settings)


def cash_adjustment_totals(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """The four totals side by side per eligible year."""
    return adj.adjustment_totals(_books(spark, books_dir), settings)


def net_cash_basis_effect(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Net credit on revenue and on expense per eligible year."""
    return adj.net_cash_basis_effect(_books(spark, books_dir), settings)


def customer_open_balance(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Open receivable total per year and customer."""
    return adj.customer_open_balance(_books(spark, books_dir), settings)


def vendor_open_balance(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Open payable total per year and vendor."""
    return adj.vendor_open_balance(_books(spark, books_dir), settings)


def prior_settlements_by_source(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Prior settlements per side, year and source type, applied and counted."""
    return adj.prior_settlements_by_source(_books(spark, books_dir), settings)


def uncounted_applications(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Prior settlements that move money but add nothing, with the reason."""
    return adj.uncounted_applications(_books(spark, books_dir), settings)


def settlements_of_pre_cash_items(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY
) -> DataFrame:
    """Prior settlements of documents dated before the first cash-basis year."""
    return adj.settlements_of_pre_cash_items(_books(spark, books_dir), settings)


def ap_year_end_open_balance(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Payables unpaid at each eligible year's end, rebuilt from applications dated by then."""
    return adj.year_end_open_balance(_books(spark, books_dir), settings, adj.AP)


def year_end_open_balance(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Receivables unpaid at each year end, rebuilt from applications."""
    return adj.year_end_open_balance(_books(spark, books_dir), settings)


# Subledgers at past dates

def year_end_subledger(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Write both subledgers as they stood at each year's end (partitioned by side and year) and read them back."""
    path = new_run_dir(spark, "year-end-subledger")
    subledger.write_year_end_subledger(_books(spark, books_dir), settings, path)
    columns = (
        "side string, year_id bigint, id bigint, party_id bigint, doctype string, docnumber string, docdate date, "
        "distdate date, amount decimal(18,2), paid decimal(28,2), balance decimal(28,2)"
    )
    return _typed(spark.read.schema(columns).parquet(path), columns)


def cash_basis_proof(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Converted revenue and expense against the cash applied, per side and year, with the part due to late closes."""
    return subledger.cash_basis_proof(_books(spark, books_dir), settings)


def interim_cash_basis_results(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Cash-basis revenue and expense for every accounting period, as if the year ended with it."""
    return interim.interim_results(_books(spark, books_dir), settings)


def next_year_collections(
    spark: SparkSession, books_dir: str, years: Sequence[int] = runbook.FORECAST_YEARS
) -> DataFrame:
    """What is expected to be paid, in the year after, on each document unpaid at the end of ``years``."""
    b = _books(spark, books_dir)
    ends = b.fiscal_years.filter(F.col("year_id").isin(*years)).select("year_id", "end_date").collect()
    return collections_forecast.next_year_collections(b, [(r.year_id, r.end_date) for r in ends])


# Audit detail

def ar_open_detail(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Audit row and text line per receivable behind the open balance."""
    return detail.ar_open_detail(_books(spark, books_dir), settings)


def ar_prior_detail(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Audit row and text line per application behind the receivable prior settlements."""
    return detail.ar_prior_detail(_books(spark, books_dir), settings)


def ap_open_detail(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Audit row and text line per payable behind the open balance."""
    return detail.ap_open_detail(_books(spark, books_dir), settings)


def ap_prior_detail(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Audit row and text line per application behind the payable prior settlements."""
    return detail.ap_prior_detail(_books(spark, books_dir), settings)


def adjustment_notes(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """The document-details text per year and adjustment."""
    return detail.adjustment_notes(detail.all_detail(_books(spark, books_dir), settings))


def detail_total_reconciliation(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Per year and adjustment, detail sum against total, shown and dropped lines."""
    return detail.detail_total_reconciliation(_books(spark, books_dir), settings)


def write_adjustment_detail(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Write the detail table (partitioned by year and adjustment) and read it back."""
    path = new_run_dir(spark, "adjustment-detail")
    detail.write_adjustment_detail(_books(spark, books_dir), settings, path)
    return _typed(
        spark.read.parquet(path),
        "year_id bigint, adjustment string, id bigint, counted decimal(19,2), line string",
    )


# Guard

def unapplied_credit_memos(spark: SparkSession, books_dir: str) -> DataFrame:
    """Open credit memos that are really unapplied cash (the close guard)."""
    b = _books(spark, books_dir)
    return guard.unapplied_credit_memos(b.ar_items, b.cash_receipts)


def unapplied_cash_note_review(spark: SparkSession, books_dir: str) -> DataFrame:
    """Credit memos noted as unapplied cash that the guard does not match, with why."""
    b = _books(spark, books_dir)
    return guard.unapplied_cash_note_review(b.ar_items, b.cash_receipts)


# Numbering and ledger views

def _eligible(b, settings: Settings):
    return calendar.eligible_years(b.fiscal_years, settings)


def next_doc_numbers(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Next adjustment number per eligible year from the ledger history."""
    b = _books(spark, books_dir)
    return numbering.next_doc_numbers(b.ledger, _eligible(b, settings))


def latest_adjustments(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Newest adjustment number per year as a reversal sees it."""
    b = _books(spark, books_dir)
    return numbering.latest_adjustments(b.ledger, _eligible(b, settings))


def active_adjustments(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """The one journal a reversal would undo, per year."""
    b = _books(spark, books_dir)
    return numbering.active_adjustments(b.ledger, _eligible(b, settings))


def taken_doc_numbers(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Years whose next number is already used, and shared prefixes."""
    b = _books(spark, books_dir)
    return numbering.taken_doc_numbers(b.ledger, _eligible(b, settings))


def adjustment_history(spark: SparkSession, books_dir: str) -> DataFrame:
    """One row per adjustment-numbered journal with size, date, net and reversal flag."""
    return numbering.adjustment_history(_books(spark, books_dir).ledger)


def unbalanced_journals(spark: SparkSession, books_dir: str) -> DataFrame:
    """Ledger journals that do not sum to zero."""
    return numbering.unbalanced_journals(_books(spark, books_dir).ledger)


def ledger_account_totals(spark: SparkSession, books_dir: str) -> DataFrame:
    """Ledger lines and net per fiscal year and account."""
    b = _books(spark, books_dir)
    return audit.ledger_account_totals(b.ledger, b.fiscal_years)


def cash_adjustment_account_net(spark: SparkSession, books_dir: str) -> DataFrame:
    """Net of all adjustments and reversals per year and account."""
    b = _books(spark, books_dir)
    return audit.cash_adjustment_account_net(b.ledger, b.fiscal_years)


def cash_basis_year_status(spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY) -> DataFrame:
    """Per year eligibility, closed flag, active adjustment and next number."""
    return audit.cash_basis_year_status(_books(spark, books_dir), settings)


def orphan_applications(spark: SparkSession, books_dir: str) -> DataFrame:
    """Applications whose target document is missing."""
    return audit.orphan_applications(_books(spark, books_dir))


def duplicate_application_rows(spark: SparkSession, books_dir: str) -> DataFrame:
    """Application ids delivered more than once, and whether the copies agree."""
    return audit.duplicate_application_rows(_books(spark, books_dir))


# Journal

def _close_years(b, settings: Settings, years: Sequence[int]):
    return calendar.prepare_calendar(b.fiscal_years, settings, years)


def journal_lines(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY, years: Sequence[int] = runbook.CLOSE_YEARS
) -> DataFrame:
    """Offsetting lines of the close years' totals; fails if an account is unset."""
    b = _books(spark, books_dir)
    chosen = _close_years(b, settings, years)
    journal.check_needed_accounts(b, settings, chosen)
    lines = journal.journal_lines(b, settings, chosen)
    return _typed(lines, "year_id bigint, line_no int, account_id bigint, amount decimal(18,2), notes string")


def journal_notes_capped(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY, years: Sequence[int] = runbook.CLOSE_YEARS
) -> DataFrame:
    """The journal lines' complete notes, in pages of at most 100 detail lines."""
    b = _books(spark, books_dir)
    chosen = _close_years(b, settings, years)
    lines = materialize(detail.all_detail(b, settings, chosen), "detail-lines")
    return journal.journal_note_pages(lines, settings, chosen)


def _years_with_lines(b, settings: Settings, years: Sequence[int]):
    return journal.years_with_nonzero_totals(adj.adjustment_totals(b, settings, _close_years(b, settings, years)))


def assign_sequences(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY, years: Sequence[int] = runbook.CLOSE_YEARS
) -> DataFrame:
    """New ledger sequences for the close years that get journal lines."""
    b = _books(spark, books_dir)
    return journal.assign_sequences(b.ledger, _years_with_lines(b, settings, years))


def period_actions(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY, years: Sequence[int] = runbook.CLOSE_YEARS
) -> DataFrame:
    """Last periods to reopen and re-close for the close years; fails on a missing period."""
    b = _books(spark, books_dir)
    actions = journal.period_actions(b.periods, _years_with_lines(b, settings, years))
    # One row per close year: computed once, checked, returned as literals.
    actions = literal_table(spark, actions.collect(), actions.schema)
    journal.check_periods(actions)
    return actions


def cash_basis_adjustment(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY, years: Sequence[int] = runbook.CLOSE_YEARS
) -> DataFrame:
    """The numbered, sequenced, balanced year-end journal for the close years."""
    return _adjustment(_books(spark, books_dir), settings, years)


def reverse_adjustment(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY, years: Sequence[int] = runbook.REVERSE_YEARS
) -> DataFrame:
    """Negated copy of each requested year's active adjustment."""
    return _reversal(_books(spark, books_dir), settings, years)


# Posting and the year workflow

def post_journal(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY, years: Sequence[int] = runbook.CLOSE_YEARS
) -> DataFrame:
    """Post the close years' journal to a fresh store; the ledger after posting."""
    store = _store(spark, books_dir, "post-journal")
    books = store.load(spark)
    adjustment = _adjustment(books, settings, years)
    return closing.post_journal_to_store(spark, store, adjustment)


def close_years(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY, years: Sequence[int] = runbook.CLOSE_YEARS
) -> DataFrame:
    """Post the journal of each open requested year and mark it closed."""
    store = _store(spark, books_dir, "close-years")
    return closing.close_years(spark, store, settings, years)


def reopen_years(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY, years: Sequence[int] = runbook.REOPEN_YEARS
) -> DataFrame:
    """Reopen closed years and post the reversal of their active adjustment."""
    store = _store(spark, books_dir, "reopen-years")
    return closing.reopen_years(spark, store, settings, years)


def reclose_year(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY, year: int = runbook.RECLOSE_YEAR
) -> DataFrame:
    """Close, reopen and close again one year; the lines each step added."""
    store = _store(spark, books_dir, "reclose-year")
    closing.close_years(spark, store, settings, [year])
    closing.reopen_years(spark, store, settings, [year])
    closing.close_years(spark, store, settings, [year])
    posted = closing.posted_by_run(spark, store)
    return _typed(
        posted,
        "step int, sequence bigint, docnumber string, line_no int, account_id bigint, "
        "amount decimal(18,2), distdate date, notes string",
    )


def restate_closed_years(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY, years: Sequence[int] = runbook.RESTATE_YEARS
) -> DataFrame:
    """Reverse closed years' adjustments, post new ones, and show per account what changed."""
    return closing.restate_years(spark, _store(spark, books_dir, "restate-years"), settings, years)


def first_close_after_setup(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.NEW_COMPANY,
    years: Sequence[int] = runbook.CLOSE_YEARS, setup_day: dt.date = runbook.SETUP_DAY,
) -> DataFrame:
    """A new company's first close: missing settings get their defaults first; the ledger lines it added."""
    store = _store(spark, books_dir, "first-close")
    complete = calendar.with_defaults(settings, store.load(spark).fiscal_years, setup_day)
    closing.close_years(spark, store, complete, years)
    return _typed(
        closing.posted_by_run(spark, store),
        "year_id bigint, sequence bigint, docnumber string, line_no int, source string, doctype string, "
        "account_id bigint, amount decimal(18,2), distdate date, notes string",
    )


def close_years_with_unset_account(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY, years: Sequence[int] = runbook.CLOSE_YEARS
) -> DataFrame:
    """Try the close with each adjustment account unset in turn: whether it refuses, and what it changed."""
    accounts = ("ar_account", "revenue_account", "ap_account", "expense_account")
    books = _books(spark, books_dir)
    lines = _adjustment(books, settings, years).groupBy("account_id").count().collect()  # one row per account
    needed = {r.account_id: r["count"] for r in lines}
    rows = []
    for account in accounts:
        store = _store(spark, books_dir, "unset-account")
        try:
            closing.close_years(spark, store, dataclasses.replace(settings, **{account: UNSET_ACCOUNT}), years)
            refused = False
        except UnsetAccountError:
            refused = True
        before = books.fiscal_years.filter("closed = false").select("year_id")
        closed = store.load(spark).fiscal_years.filter("closed").join(before, "year_id").count()
        added = store.posted_ledger(spark).count()
        rows.append((account, needed.get(getattr(settings, account), 0), refused, added, closed))
    schema = "setting string, needed bigint, refused boolean, lines_added bigint, years_closed bigint"
    return literal_table(spark, rows, T.StructType.fromDDL(schema))


def cash_basis_trial_balance(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY, years: Sequence[int] = runbook.CLOSE_YEARS
) -> DataFrame:
    """Post the close years' journal, then every account's movement and balance on accrual and cash basis."""
    ledger = post_journal(spark, books_dir, settings, years)
    return audit.cash_basis_trial_balance(ledger, _books(spark, books_dir).fiscal_years)


def adjustment_number_gaps(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY, years: Sequence[int] = runbook.CLOSE_YEARS
) -> DataFrame:
    """Missing, reused, wrapped and stray adjustment numbers once the close years' journal is posted."""
    return numbering.adjustment_number_gaps(post_journal(spark, books_dir, settings, years))


def close_years_in_order(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY, years: Sequence[int] = runbook.IN_ORDER_YEARS
) -> DataFrame:
    """Close the years one after another; all lines the closes added."""
    store = _store(spark, books_dir, "close-in-order")
    for year in years:
        closing.close_years(spark, store, settings, [year])
    return _typed(
        closing.posted_by_run(spark, store),
        "year_id bigint, sequence bigint, docnumber string, line_no int, account_id bigint, "
        "amount decimal(18,2), distdate date, notes string",
    )


# Streaming

def _stream_prior(spark: SparkSession, books_dir: str, side, settings: Settings) -> DataFrame:
    b = _books(spark, books_dir)
    run = new_run_dir(spark, f"stream-{side.name.lower()}-prior")
    return streaming.run_to_end(
        spark, side, table_path(books_dir, side.applications), b.table(side.items), b.fiscal_years, settings,
        checkpoint_path=run + "/checkpoint", result_path=run + "/result",
    )


def streaming_ar_prior_settlements(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY
) -> DataFrame:
    """Receivable prior settlements per year, kept by a stream over the applications."""
    return _stream_prior(spark, books_dir, adj.AR, settings)


def streaming_ap_prior_settlements(
    spark: SparkSession, books_dir: str, settings: Settings = runbook.COMPANY
) -> DataFrame:
    """Payable prior settlements per year, kept by a stream over the applications."""
    return _stream_prior(spark, books_dir, adj.AP, settings)
