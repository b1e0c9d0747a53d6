"""The subledgers as they stood at past dates, and what follows from them.

Documents carry only today's paid amount.  ``items_as_of`` rebuilds what was
paid by each of a list of dates from the applications, and so the unpaid
documents of that day.

Plan shape: the applications are summed per document in one pass, with one
running sum for each date, so a document that very many applications name is
combined map side and shuffled once.  The sums meet the documents in one join,
and each document is then repeated only for the dates at which it was unpaid.
The dates are a few per fiscal year and do not grow with the books.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashbasis.operators.adjustments import (
    SIDES,
    TOTAL,
    Side,
    open_balance,
    prior_settlements,
)
from cashbasis.operators.calendar import FiscalCalendar, assign_fiscal_year, prepare_calendar, year_table
from cashbasis.settings import Settings
from cashbasis.sources.books import Books

# Documents that are used up by being applied to others, not by being paid.
SOURCE_TYPES = ("C", "R")

SNAPSHOT_COLUMNS = (
    "side", "year_id", "id", "party_id", "doctype", "docnumber", "docdate", "distdate", "amount", "paid", "balance",
)


def document_role(doctype: str) -> Column:
    """How applications name a document: its own type as a source, or 'target'."""
    return F.when(F.col(doctype).isin(*SOURCE_TYPES), F.col(doctype)).otherwise(F.lit("target"))


def applied_entries(books: Books, side: Side) -> DataFrame:
    """What each application uses up: (item, role, day, target_paid), once per application id.

    An application pays its target; one from a credit memo or deposit also
    uses up that document.  Reversed applications drop (NULL drops them too).
    """
    apps = books.applications_once(
        side.applications, "source_doctype", "source_id", "target_id", "target_paid", "reversed", side.place_date
    ).filter(F.col("reversed") == F.lit(False))
    source = F.when(F.col("source_doctype").isin(*SOURCE_TYPES), F.col("source_id"))
    both = F.array(
        F.struct(F.col("target_id").alias("item"), F.lit("target").alias("role")),
        F.struct(source.alias("item"), F.col("source_doctype").alias("role")),
    )
    return apps.select(F.inline(both), F.col(side.place_date).alias("day"), "target_paid").filter("item is not null")


def items_as_of(books: Books, side: Side, dates: Sequence[tuple[int, dt.date]]) -> DataFrame:
    """Documents dated by, and not fully paid at, each of ``dates`` ((year_id, day) pairs).

    Columns: ``SNAPSHOT_COLUMNS``.  ``paid`` and ``balance`` are as of the day;
    the documents' current paid amount and open flag play no part.
    """
    items = books.table(side.items)
    if not dates:  # no snapshot to take: no rows, with the same columns
        items, dates = items.filter(F.lit(False)), [(0, dt.date.today())]
    sums = applied_entries(books, side).groupBy("item", "role").agg(
        *[
            F.sum(F.when(F.col("day") <= F.lit(day), F.col("target_paid"))).alias(f"_paid{i}")
            for i, (_, day) in enumerate(dates)
        ]
    )
    dated = items.filter(F.col("distdate") <= F.lit(max(day for _, day in dates)))
    matched = dated.join(sums, (F.col("id") == F.col("item")) & (document_role("doctype") == F.col("role")), "left")
    snapshots = F.array(*[
        F.struct(
            F.lit(year_id).cast("bigint").alias("year_id"), F.lit(day).alias("_day"),
            F.coalesce(F.col(f"_paid{i}"), F.lit(0)).cast(TOTAL).alias("_paid"),
        )
        for i, (year_id, day) in enumerate(dates)
    ])
    unpaid = F.filter(snapshots, lambda s: (F.col("distdate") <= s["_day"]) & (F.col("amount") != s["_paid"]))
    return matched.withColumn("_snapshot", F.explode(unpaid)).select(
        F.lit(side.name).alias("side"), F.col("_snapshot.year_id").alias("year_id"), "id",
        F.col(side.party).alias("party_id"), "doctype", "docnumber", "docdate", "distdate", "amount",
        F.col("_snapshot._paid").alias("paid"),
        (F.col("amount") - F.col("_snapshot._paid")).cast(TOTAL).alias("balance"),
    )


def _year_ends(years: DataFrame | FiscalCalendar) -> list[tuple[int, dt.date]]:
    # One row per fiscal year: control data, not subledger rows.
    return [(r.year_id, r.end_date) for r in year_table(years).select("year_id", "end_date").collect()]


def year_end_subledger(books: Books, settings: Settings, years: FiscalCalendar | None = None) -> DataFrame:
    """Both subledgers at each eligible year's end: one row per side, year and unpaid document.

    A document is carried into every later year's snapshot until its balance is 0.
    """
    years = prepare_calendar(books.fiscal_years, settings) if years is None else years
    ends = _year_ends(years)
    receivable, payable = (items_as_of(books, side, ends) for side in SIDES)
    return receivable.unionByName(payable)


def write_year_end_subledger(
    books: Books, settings: Settings, path: str, writers_per_partition: int = 64, rows_per_file: int = 5_000_000
) -> None:
    """Write the snapshots as a new table at ``path``, partitioned by side and year.

    Each (side, year) is dealt over several tasks, so that a snapshot with most
    of the rows is not written by one.
    """
    spread = F.pmod(F.xxhash64("id"), F.lit(int(writers_per_partition)))
    (
        year_end_subledger(books, settings)
        .repartition("side", "year_id", spread)
        .write.partitionBy("side", "year_id")
        .option("maxRecordsPerFile", rows_per_file)
        .parquet(path)
    )


def signed(side: Side, value: Column) -> Column:
    """``value`` for the side's positive document types, its negation for credit memos, else 0."""
    return (
        F.when(F.col("doctype").isin(*side.positive_types), value)
        .when(F.col("doctype") == F.lit("C"), -value)
        .otherwise(F.lit(0))
    )


def _proof_of_side(books: Books, settings: Settings, side: Side, years: FiscalCalendar) -> DataFrame:
    items = assign_fiscal_year(books.table(side.items).select("doctype", "distdate", "amount"), "distdate", years)
    booked = items.groupBy("year_id").agg(F.sum(signed(side, F.col("amount"))).alias("booked"))

    apps = books.applications_once(side.applications, "source_doctype", "target_paid", "reversed", side.place_date)
    paid = apps.filter((F.col("reversed") == F.lit(False)) & F.col("source_doctype").isin(*side.counted_sources))
    cash = assign_fiscal_year(paid, side.place_date, years).groupBy("year_id").agg(F.sum("target_paid").alias("cash"))

    own = year_table(years).select("year_id", "start_date")
    at_end = (
        items_as_of(books, side, _year_ends(years))
        .join(F.broadcast(own), "year_id")  # one row per fiscal year
        .filter(F.col("distdate") >= F.col("start_date"))
        .groupBy("year_id")
        .agg(F.sum(signed(side, F.col("balance"))).alias("at_end"))
    )

    open_now = open_balance(books, settings, side, years).toDF("year_id", "open_now")
    settled = prior_settlements(books, settings, side, years).toDF("year_id", "settled")
    out = year_table(years).select("year_id")
    for part in (booked, cash, at_end, open_now, settled):
        out = out.join(F.broadcast(part), "year_id", "left")  # one row per fiscal year each
    money = {c: F.coalesce(F.col(c), F.lit(0)).cast(TOTAL) for c in ("booked", "cash", "at_end", "open_now", "settled")}
    cash_basis = money["booked"] - money["open_now"] + money["settled"]
    return out.select(
        F.lit(side.name).alias("side"), "year_id", money["booked"].alias("booked"),
        cash_basis.cast(TOTAL).alias("cash_basis"), money["cash"].alias("cash"),
        (cash_basis - money["cash"]).cast(TOTAL).alias("difference"),
        (money["at_end"] - money["open_now"]).cast(TOTAL).alias("late_close"),
    )


def cash_basis_proof(books: Books, settings: Settings) -> DataFrame:
    """Per side and eligible year: converted revenue or expense against the cash really applied.

    ``booked`` is the accrual result, ``cash_basis`` what the conversion makes
    of it and ``cash`` the money applied in the year.  ``late_close`` is the
    part of the ``difference`` that comes from taking out today's unpaid
    balances instead of those at the year's end.
    """
    years = prepare_calendar(books.fiscal_years, settings)
    receivable, payable = (_proof_of_side(books, settings, side, years) for side in SIDES)
    return receivable.unionByName(payable)
