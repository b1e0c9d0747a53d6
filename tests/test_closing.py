"""Closing and reopening years through a book store, on the hand-worked ledger."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from books_fixture import SETTINGS, d, m, write_books
from cashbasis.operators.audit import cash_adjustment_account_net
from cashbasis.plans import closing
from cashbasis.plans.adjustment import cash_basis_adjustment
from cashbasis.plans.posting import append_journal, post_journal
from cashbasis.settings import PostingError, UnappliedCashError
from cashbasis.sources.store import BookStore


def _store(spark, scratch, **changes) -> BookStore:
    books = write_books(spark, os.path.join(scratch, "books"), **changes)
    return BookStore(source=books, postings=os.path.join(scratch, "postings"))


def _closed(store, spark):
    return {r.year_id: r.closed for r in store.load(spark).fiscal_years.collect()}


def test_close_reopen_close_again(spark, scratch):
    store = _store(spark, scratch)
    closing.close_years(spark, store, SETTINGS, [3])
    assert _closed(store, spark)[3] is True
    closing.reopen_years(spark, store, SETTINGS, [3])
    assert _closed(store, spark)[3] is False
    periods = {r.period_id: r.closed for r in store.load(spark).periods.collect()}
    assert periods[32] is False
    closing.close_years(spark, store, SETTINGS, [3])

    posted = closing.posted_by_run(spark, store).orderBy("sequence", "line_no").collect()
    by_seq = {}
    for r in posted:
        by_seq.setdefault(r.sequence, []).append(r)
    assert sorted(by_seq) == [1, 2, 3]
    assert {r.docnumber for r in by_seq[1]} == {"CSHACC-2018-001"}
    assert {r.docnumber for r in by_seq[2]} == {"CSHACC-2018-001"}
    assert {r.docnumber for r in by_seq[3]} == {"CSHACC-2018-002"}
    assert [r.amount for r in by_seq[2]] == [-r.amount for r in by_seq[1]]
    assert {r.notes for r in by_seq[2]} == {"Reversing Cash Accounting Entries: CSHACC-2018-001"}
    assert [r.amount for r in by_seq[3]] == [r.amount for r in by_seq[1]]
    assert _closed(store, spark)[3] is True


def test_close_then_reopen_nets_to_zero(spark, scratch):
    store = _store(spark, scratch)
    closing.close_years(spark, store, SETTINGS, [2, 3, 4])
    closing.reopen_years(spark, store, SETTINGS, [2, 3, 4])
    books = store.load(spark)
    net = cash_adjustment_account_net(books.ledger, books.fiscal_years).collect()
    assert net and all(r.net == 0 for r in net)
    assert all(r.journals == 2 for r in net)


def test_closed_years_are_skipped(spark, scratch):
    store = _store(spark, scratch)
    closing.close_years(spark, store, SETTINGS, [3])
    closing.close_years(spark, store, SETTINGS, [3])
    assert closing.posted_by_run(spark, store).select("sequence").distinct().count() == 1


def test_closing_in_order_equals_closing_together(spark, scratch):
    together = cash_basis_adjustment(_store(spark, os.path.join(scratch, "a")).load(spark), SETTINGS, [2, 3, 4])
    store = _store(spark, os.path.join(scratch, "b"))
    for year in (2, 3, 4):
        closing.close_years(spark, store, SETTINGS, [year])
    cols = ["year_id", "sequence", "docnumber", "line_no", "account_id", "amount", "distdate", "notes"]
    one = sorted(tuple(r) for r in together.select(*cols).collect())
    seq = sorted(tuple(r) for r in closing.posted_by_run(spark, store).select(*cols).collect())
    assert one == seq


def test_failed_check_writes_nothing(spark, scratch):
    from books_fixture import ar_items

    items = [
        row if row[0] != 3 else row[:9] + ("Unapplied from K-77",)
        for row in ar_items()
    ]
    # A made-up receipt matching credit memo 3, so the guard fires.
    receipt = (1, 11, d("2018-06-01"), "K", "77", m("300.00"), False)
    store = _store(spark, scratch, ar_items=items, cash_receipts=[receipt])
    with pytest.raises(UnappliedCashError):
        closing.close_years(spark, store, SETTINGS, [3])
    assert not os.path.exists(store.postings)


def test_resume_after_partial_append(spark, scratch):
    store = _store(spark, scratch)
    run = closing.plan_close(spark, store, SETTINGS, [2, 3, 4])
    lines = closing.staged_lines(spark, store, run.run_id)
    append_journal(lines.filter(F.col("year_id") == 2), store.path("ledger"))
    assert _closed(store, spark)[3] is False
    finished = closing.resume_unfinished_runs(spark, store)
    assert [r.run_id for r in finished] == [run.run_id]
    posted = store.posted_ledger(spark)
    assert posted.count() == lines.count()
    assert posted.select("sequence", "line_no").distinct().count() == posted.count()
    assert all(_closed(store, spark)[y] for y in (2, 3, 4))
    assert closing.resume_unfinished_runs(spark, store) == []


def test_post_journal_refuses_taken_number_and_unbalanced(spark, scratch):
    store = _store(spark, scratch)
    books = store.load(spark)
    journal = cash_basis_adjustment(books, SETTINGS, [3])
    after = post_journal(books.ledger, journal)
    assert after.count() == 8
    with pytest.raises(PostingError, match="sequences already in the ledger"):
        post_journal(after, journal)
    renumbered = journal.withColumn("sequence", F.lit(99).cast("bigint"))
    with pytest.raises(PostingError, match="document numbers already used"):
        post_journal(after, renumbered)
    unbalanced = journal.withColumn("amount", F.when(F.col("line_no") == 1, F.col("amount") + 1).otherwise(F.col("amount")))
    with pytest.raises(PostingError, match="unbalanced"):
        post_journal(books.ledger, unbalanced.withColumn("amount", F.col("amount").cast("decimal(18,2)")))


def test_only_a_missing_folder_counts_as_an_empty_table(spark, scratch):
    from pathlib import Path

    from cashbasis.sources.store import read_if_there

    assert read_if_there(spark, scratch + "/nowhere") is None
    Path(scratch, "ledger.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_there(spark, scratch + "/ledger.parquet")


def _periods(store, spark):
    return {r.period_id: r.closed for r in store.load(spark).periods.collect()}


def test_close_leaves_each_period_as_it_was(spark, scratch):
    store = _store(spark, scratch)
    before = _periods(store, spark)
    assert before[22] is False and before[32] is True
    closing.close_years(spark, store, SETTINGS, [2, 3])
    assert _periods(store, spark) == before
    closing.reopen_years(spark, store, SETTINGS, [3])
    closing.close_years(spark, store, SETTINGS, [3])
    # The reopening left the period open, so the second close does, too.
    assert _periods(store, spark) == before | {32: False}


def test_year_status_is_written_last(spark, scratch, monkeypatch):
    store = _store(spark, scratch)
    record = closing.record_periods

    def stop_before_closing(spark, store, run, closed):
        if closed:
            raise RuntimeError("stopped by the test")
        record(spark, store, run, closed)

    monkeypatch.setattr(closing, "record_periods", stop_before_closing)
    with pytest.raises(RuntimeError, match="stopped"):
        closing.close_years(spark, store, SETTINGS, [3])
    assert _closed(store, spark)[3] is False and _periods(store, spark)[32] is False
    monkeypatch.undo()
    closing.resume_unfinished_runs(spark, store)
    assert _closed(store, spark)[3] is True and _periods(store, spark)[32] is True


def _late_payment():
    """The small ledger with one more payment for item 6, found after year 3 was closed."""
    from books_fixture import ar_applications

    late = (20, "K", "520", -1, 6, "I", "0901", m("5.00"), d("2018-12-30"), d("2018-12-30"), False)
    return [*ar_applications(), late]


def _corrected_store(spark, scratch):
    """Years 2 and 3 closed on the small ledger; then the books get a late payment."""
    first = _store(spark, os.path.join(scratch, "first"))
    closing.close_years(spark, first, SETTINGS, [2, 3])
    corrected = write_books(spark, os.path.join(scratch, "corrected"), ar_applications=_late_payment())
    return BookStore(source=corrected, postings=first.postings)


def _restated(rows):
    return {(r.year_id, r.account_id): tuple(r)[2:] for r in rows}


def test_restating_closed_years_shows_what_changed(spark, scratch):
    store = _corrected_store(spark, scratch)
    found = _restated(closing.restate_years(spark, store, SETTINGS, [2, 3, 4]).collect())
    assert {year for year, _ in found} == {2, 3}  # year 4 is not closed
    assert found[3, 1190] == ("CSHACC-2018-001", "CSHACC-2018-002", m("610.00"), m("605.00"), m("-5.00"))
    assert found[3, 4990] == ("CSHACC-2018-001", "CSHACC-2018-002", m("-610.00"), m("-605.00"), m("5.00"))
    assert all(found[2, account][-1] == 0 for account in (1190, 4990, 2190, 6990) if (2, account) in found)
    assert _closed(store, spark)[2] is True and _closed(store, spark)[3] is True
    added = store.posted_ledger(spark).filter("sequence > 2").groupBy("account_id").agg(F.sum("amount").alias("net"))
    change = {account: sum(v[-1] for (_, a), v in found.items() if a == account) for _, account in found}
    assert {r.account_id: r.net for r in added.collect()} == change


def test_restatement_stopped_half_way_ends_with_the_years_closed(spark, scratch):
    store = _corrected_store(spark, scratch)
    runs = closing.plan_restatement(spark, store, SETTINGS, [3])
    closing.finish_run(spark, store, runs[0])  # the job stops after the reversal
    assert _closed(store, spark)[3] is False
    assert [run.kind for run in closing.resume_unfinished_runs(spark, store)] == [closing.CLOSE]
    assert _closed(store, spark)[3] is True
    assert _restated(closing.restated_accounts(spark, store, runs).collect())[3, 1190][-1] == m("-5.00")
    assert closing.restate_years(spark, store, SETTINGS, [4]).count() == 0


def test_restatement_that_cannot_close_reopens_nothing(spark, scratch):
    import dataclasses

    from cashbasis.settings import UnsetAccountError

    store = _corrected_store(spark, scratch)
    lines = store.posted_ledger(spark).count()
    with pytest.raises(UnsetAccountError):
        closing.restate_years(spark, store, dataclasses.replace(SETTINGS, revenue_account=-1), [3])
    assert _closed(store, spark)[3] is True and store.posted_ledger(spark).count() == lines
