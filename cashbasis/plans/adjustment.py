"""The complete cash-basis journal and its reversal.

``cash_basis_adjustment`` composes the pieces for any number of years:
guard, totals and notes, numbering, sequences and the period checks.  The
journal is a few lines per year, so once its numbers are drawn from the
ledger it is materialised with ``checkpoint`` in the session's shared
checkpoint folder.  That fixes the numbers (re-reading a ledger that has been
appended to would otherwise renumber them), cuts the lineage, and lets the
checks run against the small result instead of the subledgers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cashbasis.functions.text import REVERSAL_NOTE
from cashbasis.operators.calendar import prepare_calendar, year_table
from cashbasis.operators.guard import check_unapplied_cash
from cashbasis.operators.journal import (
    assign_doc_numbers,
    assign_sequences,
    check_needed_accounts,
    check_periods,
    journal_lines,
    period_actions,
    years_with_lines,
)
from cashbasis.operators.numbering import active_adjustments
from cashbasis.settings import Settings
from cashbasis.sources.books import Books
from cashbasis.sources.checkpoint import materialize
from cashbasis.sources.literal import literal_table

JOURNAL_COLUMNS = (
    "year_id", "sequence", "docnumber", "line_no", "source", "doctype", "account_id", "amount",
    "distdate", "notes",
)


def number_journal(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Give the year lines their sequence and document number; add the fixed columns.

    The numbers are drawn from the ledger for the few years with lines and
    held as literals, so the journal keeps them after the ledger is appended to.
    """
    years = years_with_lines(lines)
    drawn = assign_sequences(ledger, years).join(assign_doc_numbers(ledger, years), "year_id")
    # One row per fiscal year with lines: drawn once, then held as literals.
    numbers = literal_table(ledger.sparkSession, drawn.collect(), drawn.schema)
    numbered = lines.join(F.broadcast(numbers), "year_id")
    return numbered.select(
        "year_id", "sequence", "docnumber", "line_no", F.lit("G/L").alias("source"),
        F.lit("JE").alias("doctype"), "account_id", "amount", F.col("end_date").alias("distdate"),
        "notes",
    )


def cash_basis_adjustment(
    books: Books,
    settings: Settings,
    year_ids: Iterable[int] | None = None,
) -> DataFrame:
    """The numbered, sequenced and balanced year-end journal for the requested years.

    Years that are not eligible give nothing.  Fails, returning nothing, when an
    open credit memo is really unapplied cash, when a year with lines has no
    accounting period, or when a line needs an account that is not set.
    """
    years = prepare_calendar(books.fiscal_years, settings, year_ids)
    if years.first_day is None:
        return _empty_journal(books)
    check_unapplied_cash(books.ar_items, books.cash_receipts)
    check_needed_accounts(books, settings, years)
    lines = materialize(journal_lines(books, settings, years), "journal-lines")
    check_periods(period_actions(books.periods, years_with_lines(lines)))
    return number_journal(books.ledger, lines)


def _empty_journal(books: Books) -> DataFrame:
    return books.ledger.filter(F.lit(False)).select(
        F.lit(None).cast("bigint").alias("year_id"), *[c for c in JOURNAL_COLUMNS if c != "year_id"]
    )


def reverse_adjustment(
    books: Books, settings: Settings, year_ids: Iterable[int] | None = None
) -> DataFrame:
    """The negated copy of each requested year's active adjustment, dated at year end.

    A year with no active adjustment gives nothing.  Reversals keep the
    document number; years are given new sequences ``s + rank`` by start date.
    The active journals are at most one per year: their sequences are read
    from the ledger through a literal filter, and the small year table is
    broadcast to them.
    """
    years = prepare_calendar(books.fiscal_years, settings, year_ids)
    active = active_adjustments(books.ledger, years).select(
        "year_id", F.col("sequence").alias("_old")
    ).join(year_table(years).select("year_id", "start_date", "end_date"), "year_id")
    seqs = assign_sequences(books.ledger, active.select("year_id", "start_date"))
    # At most one journal per fiscal year is reversed: collect the pairs and
    # read only those sequences from the ledger (a literal IN filter that
    # Parquet statistics use to skip row groups).
    pairs = active.join(seqs, "year_id").select(
        "year_id", "end_date", "_old", F.col("sequence").alias("_new")
    ).collect()
    targets = literal_table(
        books.ledger.sparkSession,
        [(r.year_id, r.end_date, r._old, r._new) for r in pairs],
        T.StructType([
            T.StructField("year_id", T.LongType()), T.StructField("end_date", T.DateType()),
            T.StructField("_old", T.LongType()), T.StructField("_new", T.LongType()),
        ]),
    )
    lines = books.ledger.filter(F.col("sequence").isin([r._old for r in pairs]))
    reversed_lines = lines.join(F.broadcast(targets), lines["sequence"] == targets["_old"], "inner")
    return materialize(
        reversed_lines.select(
            "year_id", F.col("_new").alias("sequence"), "docnumber", "line_no", "source", "doctype",
            "account_id", (-F.col("amount")).cast("decimal(18,2)").alias("amount"),
            F.col("end_date").alias("distdate"),
            F.concat(F.lit(REVERSAL_NOTE), F.col("docnumber")).alias("notes"),
        )
    )
