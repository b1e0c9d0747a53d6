"""The fiscal calendar: eligible years, year membership and last periods.

A date is in a fiscal year when ``start_date <= date <= end_date``.  Instead of
a range join against the years (a nested-loop join), membership is an
equi-join on the date against ``calendar_days``: one row per (day, year).  Its
size is the span of the calendar in days (about 365 per year), independent of
the data, so Spark broadcasts it and every subledger row is placed by one hash
probe inside generated code.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashbasis.settings import Settings
from cashbasis.sources.literal import literal_table

YEAR_COLUMNS = ("year_id", "start_date", "end_date", "closed")

@dataclass(frozen=True)
class FiscalCalendar:
    """The fiscal years a job works on, prepared once for all its joins.

    ``years`` is prepared once, so every plan of the job reads it as a small
    leaf instead of re-deriving it from the calendar table.  ``first_day`` and
    ``last_day`` bound every placing date; as literals they are pushed into
    the Parquet scans.  Spark sees the size of ``days`` and broadcasts it.
    """

    years: DataFrame
    days: DataFrame
    first_day: dt.date | None
    last_day: dt.date | None


def prepare_calendar(
    fiscal_years: DataFrame, settings: Settings | None = None, year_ids=None
) -> FiscalCalendar:
    """Prepare the eligible (or requested) years and their day calendar once.

    Without ``settings`` every fiscal year is included.  The fiscal calendar
    is a dimension whose size does not grow with the books, so its rows are
    brought to the driver (with their bounds) and every plan of the job reads
    them as a small local table.
    """
    if settings is None:
        years = fiscal_years.select(*YEAR_COLUMNS)
    else:
        years = requested_years(fiscal_years, settings, year_ids)
    rows = years.collect()
    starts = [r.start_date for r in rows if r.start_date is not None]
    ends = [r.end_date for r in rows if r.end_date is not None]
    years = literal_table(fiscal_years.sparkSession, rows, years.schema)
    days = calendar_days(years)
    return FiscalCalendar(years, days, min(starts, default=None), max(ends, default=None))


def year_table(years: "DataFrame | FiscalCalendar") -> DataFrame:
    """The year rows of a calendar, or the DataFrame itself."""
    return years.years if isinstance(years, FiscalCalendar) else years


def eligible_years(fiscal_years: DataFrame, settings: Settings) -> DataFrame:
    """Years starting on or after the start of the first cash-basis year.

    None when the conversion is disabled, its first year is unset or unknown.
    The first year's start is a scalar subquery: Spark runs it once and pushes
    the comparison into the scan.
    """
    years = fiscal_years.select(*YEAR_COLUMNS)
    if not settings.enabled or settings.first_year_id is None:
        return years.filter(F.lit(False))
    first_start = (
        fiscal_years.filter(F.col("year_id") == F.lit(settings.first_year_id))
        .select("start_date")
        .scalar()
    )
    return years.filter(F.col("start_date") >= first_start)


def requested_years(fiscal_years: DataFrame, settings: Settings, year_ids) -> DataFrame:
    """Eligible years restricted to the given ids (all eligible years for ``None``)."""
    years = eligible_years(fiscal_years, settings)
    if year_ids is None:
        return years
    return years.filter(F.col("year_id").isin([int(y) for y in year_ids]))


def calendar_days(years: DataFrame) -> DataFrame:
    """One row per (day, year) for every day a year covers, ends included.

    Columns: ``day``, ``year_id``, ``start_date``, ``end_date``.  Overlapping
    years give a day several rows, so a date in two years is placed in both.
    """
    span = F.when(
        F.col("start_date") <= F.col("end_date"),
        F.sequence(F.col("start_date"), F.col("end_date"), F.expr("INTERVAL 1 DAY")),
    ).otherwise(F.array().cast("array<date>"))
    return years.select(
        F.explode(span).alias("day"), "year_id", "start_date", "end_date"
    )


def assign_fiscal_year(df: DataFrame, date_col: str, years: "DataFrame | FiscalCalendar") -> DataFrame:
    """Tag each row with every year containing ``date_col`` (rows in no year drop).

    Adds ``year_id``, ``start_date`` and ``end_date``.  The scan is first bounded
    by the earliest start and latest end of the years (literals for a prepared
    calendar, scalar subqueries otherwise), which Parquet uses to skip row
    groups; then each row is placed by a hash join with the day calendar.
    """
    if isinstance(years, FiscalCalendar):
        if years.first_day is None:
            return df.filter(F.lit(False)).join(
                years.days.withColumnRenamed("day", "_day"), F.col(date_col) == F.col("_day")
            ).drop("_day")
        lo, hi = F.lit(years.first_day), F.lit(years.last_day)
        days = years.days
    else:
        lo = years.agg(F.min("start_date")).scalar()
        hi = years.agg(F.max("end_date")).scalar()
        days = calendar_days(years)
    days = days.withColumnRenamed("day", "_day")
    bounded = df.filter(F.col(date_col).between(lo, hi))
    return bounded.join(days, bounded[date_col] == days["_day"], "inner").drop("_day")


def fiscal_year_of_items(items: DataFrame, fiscal_years: DataFrame) -> DataFrame:
    """(id, year_id) for every item and every fiscal year containing its distdate."""
    return assign_fiscal_year(items.select("id", "distdate"), "distdate", fiscal_years).select(
        "id", "year_id"
    )


def in_no_year(df: DataFrame, date_col: str, fiscal_years: "DataFrame | FiscalCalendar") -> DataFrame:
    """Rows whose ``date_col`` lies in no fiscal year (NULL dates included)."""
    source = fiscal_years.days if isinstance(fiscal_years, FiscalCalendar) else calendar_days(fiscal_years)
    days = source.select(F.col("day").alias("_day")).distinct()
    return df.join(days, df[date_col] == days["_day"], "left_anti")


def last_periods(periods: DataFrame) -> DataFrame:
    """Each year's period with the latest end date; ties go to the highest id."""
    order = Window.partitionBy("year_id").orderBy(
        F.col("end_date").desc_nulls_first(), F.col("period_id").desc()
    )
    return (
        periods.withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") == 1)
        .select("year_id", "period_id", "end_date", "closed")
    )


def default_first_year(fiscal_years: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """The open year containing ``as_of`` (today by default): exactly one row.

    ``year_id`` is NULL when no open year contains the date; several matches
    make the job fail, because Spark raises when a scalar subquery returns more
    than one row.
    """
    day = F.current_date() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(as_of))
    matches = fiscal_years.filter(
        (F.col("closed") == F.lit(False)) & day.between(F.col("start_date"), F.col("end_date"))
    ).select("year_id")
    one = fiscal_years.sparkSession.range(1)
    return one.select(matches.scalar().cast("bigint").alias("year_id"))


def with_defaults(settings: Settings, fiscal_years: DataFrame, as_of: dt.date | None = None) -> Settings:
    """``settings`` with what a newly set-up company has not chosen filled in.

    An unset ``enabled`` becomes true and an unset first year the open one that
    contains ``as_of``; given settings stay.
    """
    enabled = True if settings.enabled is None else settings.enabled
    return with_first_year(dataclasses.replace(settings, enabled=enabled), fiscal_years, as_of)


def with_first_year(settings: Settings, fiscal_years: DataFrame, as_of: dt.date | None = None) -> Settings:
    """``settings`` with an unset first year filled by ``default_first_year``.

    For setting a company up: the conversion then starts with the open year
    that contains ``as_of`` (today by default).  A first year that is set
    stays, and it stays unset when no open year contains the date.
    """
    if settings.first_year_id is not None:
        return settings
    return dataclasses.replace(settings, first_year_id=default_first_year(fiscal_years, as_of).first()["year_id"])
