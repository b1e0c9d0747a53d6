"""Posting journals to the ledger: validate everything, then append once.

A journal is refused, and nothing is written, when its lines do not sum to
zero, when its sequence already occurs in the ledger, or (for new
adjustments) when its document number is already used.  Old unbalanced
journals in the ledger are not checked.

The new journals are a handful of sequences, so the existence checks
broadcast them against the ledger; the ledger is only scanned, never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashbasis.settings import PostingError
from cashbasis.sources.books import SCHEMAS

LEDGER_COLUMNS = tuple(f.name for f in SCHEMAS["ledger"].fields)


def posting_problems(ledger: DataFrame, journal: DataFrame, check_numbers: bool = True) -> list[str]:
    """Reasons the journal cannot be posted; empty when it can.

    A journal holds at most a few sequences and document numbers per fiscal
    year, so they are collected and given to the ledger scan as literal
    ``IN`` filters.  Parquet statistics then skip every row group that cannot
    hold them, and the large ledger is neither shuffled nor read in full.
    """
    keys = journal.groupBy("sequence", "docnumber").agg(F.sum("amount").alias("_net")).collect()
    problems = []
    unbalanced = sorted({r.sequence for r in keys if r._net != 0})
    if unbalanced:
        problems.append("unbalanced journals: " + ", ".join(map(str, unbalanced)))
    sequences = sorted({r.sequence for r in keys})
    if sequences:
        clash = ledger.filter(F.col("sequence").isin(sequences)).select("sequence").distinct().limit(20).collect()
        if clash:
            problems.append("sequences already in the ledger: " + ", ".join(sorted(str(r.sequence) for r in clash)))
    numbers = sorted({r.docnumber for r in keys if r.docnumber is not None})
    if check_numbers and numbers:
        taken = ledger.filter(F.col("docnumber").isin(numbers)).select("docnumber").distinct().limit(20).collect()
        if taken:
            problems.append("document numbers already used: " + ", ".join(sorted(r.docnumber for r in taken)))
    return problems


def check_posting(ledger: DataFrame, journal: DataFrame, check_numbers: bool = True) -> None:
    problems = posting_problems(ledger, journal, check_numbers)
    if problems:
        raise PostingError("; ".join(problems))


def ledger_rows(journal: DataFrame) -> DataFrame:
    """The journal in the ledger's columns and types (``year_id`` dropped)."""
    return journal.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["ledger"].fields])


def append_journal(journal: DataFrame, ledger_path: str) -> None:
    """One append of the journal lines to a ledger table folder."""
    ledger_rows(journal).write.mode("append").parquet(ledger_path)


def post_journal(ledger: DataFrame, journal: DataFrame, check_numbers: bool = True) -> DataFrame:
    """The ledger after posting: every given row unchanged, plus the journal's lines.

    Validation runs first; on any problem this raises and returns nothing.
    """
    check_posting(ledger, journal, check_numbers)
    return ledger.unionByName(ledger_rows(journal))
