"""Year-end close and reopen over a ``BookStore``.

Closing a year posts its cash-basis journal and then marks the year closed;
reopening marks it open and posts the reversal of its active adjustment.
Parquet has no multi-table transaction, so each run goes through fixed steps,
each an append:

1. compute the journal and run every check (nothing is written on failure);
2. stage: one write of the run's plan (one marker row per year) and its
   journal lines to ``staged/``;
3. open the last periods for posting, and post the staged lines to ``ledger/``
   that are not there yet;
4. record the new status: for a close, first of the periods that it opened
   (closed again), then of the years;
5. record the run as done in ``runs/``.

A run that stopped after step 2 is finished by ``resume_unfinished_runs``:
steps 3-5 are repeated, and step 3 appends only lines whose
(sequence, line_no) is not yet in the ledger, so no journal is posted twice.
A single writer per store is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cashbasis.operators.journal import TOTAL, check_periods, period_actions
from cashbasis.plans.adjustment import JOURNAL_COLUMNS, cash_basis_adjustment, reverse_adjustment
from cashbasis.plans.posting import LEDGER_COLUMNS, append_journal, check_posting, ledger_rows
from cashbasis.settings import Settings
from cashbasis.sources.books import SCHEMAS
from cashbasis.sources.literal import literal_table
from cashbasis.sources.store import RUNS, STAGED, YEAR_STATUS, BookStore

CLOSE = "close"
REOPEN = "reopen"


@dataclass(frozen=True)
class Run:
    run_id: str
    kind: str
    step: int
    year_ids: tuple[int, ...]


def _year_ids(df: DataFrame) -> tuple[int, ...]:
    # Year ids are control data of the calendar's size, not subledger rows.
    return tuple(sorted(int(r.year_id) for r in df.select("year_id").distinct().collect()))


def _staged_rows(spark: SparkSession, run: Run, journal: DataFrame) -> DataFrame:
    markers = literal_table(
        spark, [(run.run_id, y) for y in run.year_ids],
        T.StructType([T.StructField("run_id", T.StringType()), T.StructField("year_id", T.LongType())]),
    )
    marker_rows = markers.select(
        "run_id", "year_id", *[F.lit(None).cast(STAGED[c].dataType).alias(c) for c in LEDGER_COLUMNS]
    )
    lines = journal.select(
        F.lit(run.run_id).alias("run_id"), F.col("year_id").cast("bigint"),
        *[F.col(c).cast(STAGED[c].dataType) for c in LEDGER_COLUMNS],
    )
    return marker_rows.unionByName(lines).select(
        "*", F.lit(run.kind).alias("kind"), F.lit(run.step).cast("bigint").alias("step")
    ).select(*STAGED.names)


def _stage(spark: SparkSession, store: BookStore, *planned: tuple[Run, DataFrame]) -> None:
    """Write the plans of one or more runs at once: all of them are staged, or none."""
    rows = None
    for run, journal in planned:
        part = _staged_rows(spark, run, journal)
        rows = part if rows is None else rows.unionByName(part)
    rows.write.mode("append").parquet(store.path("staged"))


def plan_close(
    spark: SparkSession, store: BookStore, settings: Settings, year_ids: Iterable[int]
) -> Run | None:
    """Steps 1 and 2 of a close: compute, check and stage.  ``None`` if no year is open."""
    books = store.load(spark)
    wanted = [int(y) for y in year_ids]
    open_years = books.fiscal_years.filter(
        F.col("year_id").isin(wanted) & (F.col("closed") == F.lit(False))
    )
    ids = _year_ids(open_years)
    if not ids:
        return None
    journal = cash_basis_adjustment(books, settings, ids)
    check_posting(books.ledger, journal, check_numbers=True)
    run = Run(uuid.uuid4().hex, CLOSE, store.next_step(spark), ids)
    _stage(spark, store, (run, journal))
    return run


def plan_reopen(
    spark: SparkSession, store: BookStore, settings: Settings, year_ids: Iterable[int]
) -> Run | None:
    """Steps 1 and 2 of a reopen.  ``None`` if no requested year is closed."""
    books = store.load(spark)
    wanted = [int(y) for y in year_ids]
    closed_years = books.fiscal_years.filter(
        F.col("year_id").isin(wanted) & (F.col("closed") == F.lit(True))
    )
    ids = _year_ids(closed_years)
    if not ids:
        return None
    journal = reverse_adjustment(books, settings, ids)
    check_periods(period_actions(books.periods, journal.select("year_id").distinct()))
    check_posting(books.ledger, journal, check_numbers=False)
    run = Run(uuid.uuid4().hex, REOPEN, store.next_step(spark), ids)
    _stage(spark, store, (run, journal))
    return run


def staged_lines(spark: SparkSession, store: BookStore, run_id: str) -> DataFrame:
    staged = store.staged(spark).filter(F.col("run_id") == F.lit(run_id))
    return staged.filter(F.col("sequence").isNotNull()).select(*JOURNAL_COLUMNS)


def post_staged_lines(spark: SparkSession, store: BookStore, run: Run) -> None:
    """Step 3: append the run's staged lines that the ledger does not hold yet."""
    lines = staged_lines(spark, store, run.run_id)
    posted = store.read_or_none(spark, "ledger", SCHEMAS["ledger"])
    if posted is None:
        append_journal(lines, store.path("ledger"))
        return
    missing = lines.join(posted.select("sequence", "line_no"), ["sequence", "line_no"], "left_anti")
    if not missing.isEmpty():
        append_journal(missing, store.path("ledger"))


def record_periods(spark: SparkSession, store: BookStore, run: Run, closed: bool) -> None:
    """Open, or close again, the last periods that the run's lines are posted to.

    Only periods that were closed when the run began are touched, so a period
    that an earlier reopening left open stays open.
    """
    years = staged_lines(spark, store, run.run_id).select("year_id").distinct()
    actions = period_actions(store.periods(spark, before_step=run.step), years).filter("reopen")
    status = actions.select("period_id", F.lit(closed).alias("closed"), F.lit(run.step).cast("bigint").alias("step"))
    status.write.mode("append").parquet(store.path("period_status"))


def record_status(spark: SparkSession, store: BookStore, run: Run) -> None:
    """Step 4: a close closes the periods it opened for posting; the run's years come last."""
    closed = run.kind == CLOSE
    if closed:
        record_periods(spark, store, run, closed=True)
    rows = [(y, closed, run.step) for y in run.year_ids]
    literal_table(spark, rows, YEAR_STATUS).write.mode("append").parquet(store.path("year_status"))


def mark_done(spark: SparkSession, store: BookStore, run: Run) -> None:
    """Step 5."""
    literal_table(spark, [(run.run_id, run.kind, run.step, "done")], RUNS).write.mode("append").parquet(
        store.path("runs")
    )


def finish_run(spark: SparkSession, store: BookStore, run: Run) -> None:
    """Steps 3 to 5; safe to repeat."""
    record_periods(spark, store, run, closed=False)
    post_staged_lines(spark, store, run)
    record_status(spark, store, run)
    mark_done(spark, store, run)


def unfinished_runs(spark: SparkSession, store: BookStore) -> list[Run]:
    """Runs that were staged but never recorded as done, oldest first."""
    staged_table = store.read_or_none(spark, "staged", STAGED)
    if staged_table is None:
        return []
    staged = staged_table.select("run_id", "kind", "step", "year_id").distinct()
    done = store.runs(spark).filter(F.col("state") == F.lit("done")).select("run_id")
    pending = staged.join(done, "run_id", "left_anti").collect()
    runs: dict[str, Run] = {}
    for r in pending:
        prev = runs.get(r.run_id)
        years = (prev.year_ids if prev else ()) + (int(r.year_id),)
        runs[r.run_id] = Run(r.run_id, r.kind, int(r.step), tuple(sorted(set(years))))
    return sorted(runs.values(), key=lambda run: run.step)


def resume_unfinished_runs(spark: SparkSession, store: BookStore) -> list[Run]:
    """Finish every staged run that stopped part way; returns the runs finished."""
    runs = unfinished_runs(spark, store)
    for run in runs:
        finish_run(spark, store, run)
    return runs


def close_years(
    spark: SparkSession, store: BookStore, settings: Settings, year_ids: Iterable[int]
) -> DataFrame:
    """Post the cash-basis journal of each requested open year, then mark them closed.

    Years already closed are skipped.  Returns the fiscal years after the job.
    Any failed check raises before anything is written.
    """
    resume_unfinished_runs(spark, store)
    run = plan_close(spark, store, settings, year_ids)
    if run is not None:
        finish_run(spark, store, run)
    return store.load(spark).fiscal_years


def reopen_years(
    spark: SparkSession, store: BookStore, settings: Settings, year_ids: Iterable[int]
) -> DataFrame:
    """Reopen requested closed years and post the reversal of each active adjustment.

    Years already open are skipped; each reversed year's last period is left
    open.  Returns the fiscal years after the job.
    """
    resume_unfinished_runs(spark, store)
    run = plan_reopen(spark, store, settings, year_ids)
    if run is not None:
        finish_run(spark, store, run)
    return store.load(spark).fiscal_years


def plan_restatement(
    spark: SparkSession, store: BookStore, settings: Settings, year_ids: Iterable[int]
) -> tuple[Run, Run] | None:
    """Plan and stage a reopening and a new close of the same closed years, together.

    The new journal takes its sequences and numbers after those of the
    reversal.  Every check of both runs comes first, so a restatement that
    cannot be closed again never reopens a year.  ``None`` if no year is closed.
    """
    books = store.load(spark)
    wanted = [int(y) for y in year_ids]
    ids = _year_ids(books.fiscal_years.filter(F.col("year_id").isin(wanted) & (F.col("closed") == F.lit(True))))
    if not ids:
        return None
    reversal = reverse_adjustment(books, settings, ids)
    check_periods(period_actions(books.periods, reversal.select("year_id").distinct()))
    check_posting(books.ledger, reversal, check_numbers=False)
    reopened = books.with_tables(ledger=books.ledger.unionByName(ledger_rows(reversal)))
    journal = cash_basis_adjustment(reopened, settings, ids)
    check_posting(reopened.ledger, journal, check_numbers=True)
    step = store.next_step(spark)
    reopen, close = Run(uuid.uuid4().hex, REOPEN, step, ids), Run(uuid.uuid4().hex, CLOSE, step + 1, ids)
    _stage(spark, store, (reopen, reversal), (close, journal))
    return reopen, close


def restate_years(
    spark: SparkSession, store: BookStore, settings: Settings, year_ids: Iterable[int]
) -> DataFrame:
    """Reverse the posted adjustment of each requested closed year and post a new one.

    Years that are not closed are skipped.  The reversal and the new close are
    staged in one write: if the job stops anywhere after it, also between the
    two, ``resume_unfinished_runs`` finishes both and the years end closed.
    Returns what changed, one row per year and account (see ``restated_accounts``).
    """
    resume_unfinished_runs(spark, store)
    runs = plan_restatement(spark, store, settings, year_ids)
    for run in runs or ():
        finish_run(spark, store, run)
    return restated_accounts(spark, store, runs)


def restated_accounts(spark: SparkSession, store: BookStore, runs: tuple[Run, Run] | None) -> DataFrame:
    """Per year and account: what the reversed journal had posted, what the new one posts, and the change.

    Each line also names the year's old and new document number, NULL where the
    year has no such journal.  Both journals are a few lines per year.
    """
    run_ids = [run.run_id for run in runs or ()]
    lines = store.staged(spark).filter(F.col("run_id").isin(run_ids) & F.col("sequence").isNotNull())
    old, new = F.col("kind") == F.lit(REOPEN), F.col("kind") == F.lit(CLOSE)
    year = Window.partitionBy("year_id")
    numbered = lines.withColumns(
        {
            "old_docnumber": F.max(F.when(old, F.col("docnumber"))).over(year),
            "new_docnumber": F.max(F.when(new, F.col("docnumber"))).over(year),
        }
    )
    posted = F.coalesce(F.sum(F.when(old, -F.col("amount"))), F.lit(0))
    restated = F.coalesce(F.sum(F.when(new, F.col("amount"))), F.lit(0))
    return numbered.groupBy("year_id", "account_id", "old_docnumber", "new_docnumber").agg(
        posted.cast(TOTAL).alias("posted"), restated.cast(TOTAL).alias("restated"), (restated - posted).cast(TOTAL).alias("change")
    )


def posted_by_run(spark: SparkSession, store: BookStore) -> DataFrame:
    """Ledger lines this store's runs posted, with the run's year, kind and step."""
    staged = store.staged(spark).filter(F.col("sequence").isNotNull()).select(
        "sequence", "line_no", "year_id", "kind", "step"
    )
    posted = store.posted_ledger(spark)
    return posted.join(staged, ["sequence", "line_no"], "inner")


def post_journal_to_store(spark: SparkSession, store: BookStore, journal: DataFrame) -> DataFrame:
    """Validate and append a journal to the store's ledger; returns the ledger after."""
    books = store.load(spark)
    check_posting(books.ledger, journal, check_numbers=True)
    append_journal(ledger_rows(journal), store.path("ledger"))
    return store.load(spark).ledger
