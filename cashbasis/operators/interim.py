"""Cash-basis results between year-end closes.

For every accounting period, ``interim_results`` gives what the conversion
would make of the year had it ended with that period: the booked revenue or
expense, less what was unpaid on that day, plus what earlier years' documents
brought in.

Plan shape: everything that moves a result does so from one day on.  A document
counts from its own date, a payment of it from the later of both dates, and a
credit memo that settles an earlier document from the day on which both the
memo and its application are in the year.  So each table is read once and added
up by year and day, whatever the number of periods.  Those daily totals are no
more than the days of the calendar; only they meet the periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashbasis.operators.adjustments import SIDES, TOTAL, Side, prior_applications
from cashbasis.operators.calendar import FiscalCalendar, assign_fiscal_year, prepare_calendar, year_table
from cashbasis.operators.subledger import applied_entries, document_role, signed
from cashbasis.settings import Settings
from cashbasis.sources.books import Books

MEASURES = ("booked", "used", "settled")


def _by_day(rows: DataFrame, day: str, name: str, value: Column) -> DataFrame:
    """The totals of ``value`` per year and day, as year_id, day and ``name``."""
    return rows.groupBy("year_id", F.col(day).alias("day")).agg(F.sum(value).cast(TOTAL).alias(name))


def _used_by_day(books: Books, side: Side, years: FiscalCalendar) -> DataFrame:
    """What was paid on, or used up of, documents of the same year, from the day it counts.

    Applications are added up per document and day before they meet the
    documents, so one that very many applications name is a row a day.
    """
    entries = applied_entries(books, side).groupBy("item", "role", "day").agg(F.sum("target_paid").alias("applied"))
    items = books.table(side.items).select("id", "doctype", "distdate")
    used = items.join(entries, (F.col("id") == F.col("item")) & (document_role("doctype") == F.col("role")))
    dated = used.filter("day is not null").withColumn("_from", F.greatest("distdate", "day"))
    placed = assign_fiscal_year(dated, "_from", years).filter(F.col("distdate") >= F.col("start_date"))
    return _by_day(placed, "_from", "used", signed(side, F.col("applied")))


def _settled_by_day(books: Books, side: Side, years: FiscalCalendar) -> DataFrame:
    """What applications to earlier years' documents bring in, from the day it counts."""
    rows = prior_applications(books, years, side)
    credit_date = F.when(F.col("source_doctype") == "C", F.col("source_distdate"))
    return _by_day(
        rows.withColumn("_from", F.greatest(F.col(side.place_date), credit_date)), "_from", "settled", F.col("counted")
    )


def period_ends(periods: DataFrame, years: DataFrame | FiscalCalendar) -> DataFrame:
    """(year_id, period_end) for the distinct ends of each year's periods that lie in the year."""
    spans = year_table(years).select("year_id", "start_date", F.col("end_date").alias("_year_end"))
    return (
        periods.select("year_id", F.col("end_date").alias("period_end"))
        .join(spans, "year_id")
        .filter(F.col("period_end").between(F.col("start_date"), F.col("_year_end")))
        .select("year_id", "period_end")
        .distinct()
    )


def _results_of_side(books: Books, side: Side, years: FiscalCalendar) -> DataFrame:
    items = assign_fiscal_year(books.table(side.items).select("doctype", "distdate", "amount"), "distdate", years)
    daily = _by_day(items, "distdate", "booked", signed(side, F.col("amount")))
    for part in (_used_by_day(books, side, years), _settled_by_day(books, side, years)):
        daily = daily.unionByName(part, allowMissingColumns=True)
    daily = daily.groupBy("year_id", "day").agg(*[F.sum(c).alias(c) for c in MEASURES])

    ends = period_ends(books.periods, years).withColumnRenamed("year_id", "_year")
    so_far = (F.col("_year") == F.col("year_id")) & (F.col("day") <= F.col("period_end"))
    sums = ends.join(daily, so_far, "left").groupBy(F.col("_year").alias("year_id"), "period_end").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL).alias(c) for c in MEASURES]
    )
    order = Window.partitionBy("year_id").orderBy("period_end")  # a few periods per year
    to_date = F.col("used") + F.col("settled")  # booked, less (booked - used), plus settled
    return sums.select(
        F.lit(side.name).alias("side"), "year_id", "period_end", "booked",
        (F.col("booked") - F.col("used")).cast(TOTAL).alias("unpaid"), "settled", to_date.cast(TOTAL).alias("to_date"),
        (to_date - F.coalesce(F.lag(to_date).over(order), F.lit(0))).cast(TOTAL).alias("in_period"),
    )


def interim_results(books: Books, settings: Settings) -> DataFrame:
    """Per side, eligible year and period end: the year's cash-basis result so far and in the period.

    ``to_date`` is ``booked`` less ``unpaid`` plus ``settled``, each as of the
    period's end; today's paid amounts and open flags play no part.  The
    ``in_period`` results of a year add up to its last ``to_date``.  Periods
    ending on one day are one row, those ending outside their year none.
    """
    years = prepare_calendar(books.fiscal_years, settings)
    receivable, payable = (_results_of_side(books, side, years) for side in SIDES)
    return receivable.unionByName(payable)
