"""Checks and flat views of the books around the conversion.

These reports do not change any amount; they show what the adjustments
would silently skip (rows outside every year, orphan or repeated
applications), whether the calendar is sound, and ledger totals to compare
books before and after a close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashbasis.functions.text import DOC_PREFIX
from cashbasis.operators.adjustments import SIDES
from cashbasis.operators.calendar import assign_fiscal_year, calendar_days, eligible_years, in_no_year
from cashbasis.operators.numbering import active_adjustments, latest_adjustments, next_doc_numbers
from cashbasis.settings import Settings
from cashbasis.sources.books import Books

TOTAL = "decimal(28,2)"


def ledger_account_totals(ledger: DataFrame, fiscal_years: DataFrame) -> DataFrame:
    """Per fiscal year and account: line count and net amount (positive is credit).

    A hot account is combined map side before the shuffle.
    """
    placed = assign_fiscal_year(ledger.select("account_id", "amount", "distdate"), "distdate", fiscal_years)
    return placed.groupBy("year_id", "account_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(TOTAL).alias("net")
    )


def cash_basis_trial_balance(ledger: DataFrame, fiscal_years: DataFrame) -> DataFrame:
    """Every account's movement and balance at each year's end, on accrual and on cash basis.

    Cash basis counts every line; accrual basis leaves out the lines numbered
    like adjustments (exact case), reversals included.  An account appears from
    the first year end on or after its first line; no account is reset.

    The ledger is scanned once and summed per account and day, map side first.
    Only these daily sums, whose number is bounded by accounts and days, are
    then repeated for the year ends that they count towards.
    """
    adjusting = F.coalesce(F.col("docnumber").startswith(DOC_PREFIX), F.lit(False))
    daily = ledger.groupBy("account_id", "distdate").agg(
        F.coalesce(F.sum(F.when(~adjusting, F.col("amount"))), F.lit(0)).alias("accrual"), F.sum("amount").alias("cash")
    )
    years = fiscal_years.select("year_id", "start_date", "end_date")
    # One row per fiscal year: held as literals beside each daily sum.
    ends = F.array(*[
        F.struct(F.lit(y).cast("bigint").alias("year_id"), F.lit(s).alias("start"), F.lit(e).alias("end"))
        for y, s, e in years.collect()
    ])
    placed = daily.withColumn("_year", F.explode(F.filter(ends, lambda y: F.col("distdate") <= y["end"])))
    in_year = F.col("distdate") >= F.col("_year.start")

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL).alias(name)

    return placed.groupBy(F.col("_year.year_id").alias("year_id"), "account_id").agg(
        total(F.when(in_year, F.col("accrual")), "accrual_net"), total(F.when(in_year, F.col("cash")), "cash_net"),
        total(F.col("accrual"), "accrual_balance"), total(F.col("cash"), "cash_balance"),
    )


def cash_adjustment_account_net(ledger: DataFrame, fiscal_years: DataFrame) -> DataFrame:
    """Per fiscal year and account: net of all adjustments and reversals (exact-case prefix)."""
    lines = ledger.filter(F.col("docnumber").startswith(DOC_PREFIX)).select(
        "sequence", "account_id", "amount", "distdate"
    )
    placed = assign_fiscal_year(lines, "distdate", fiscal_years)
    return placed.groupBy("year_id", "account_id").agg(
        F.count_distinct("sequence").alias("journals"), F.sum("amount").cast(TOTAL).alias("net")
    )


def orphan_applications(books: Books) -> DataFrame:
    """Applications (one per id) whose target document is missing from its subledger."""
    parts = []
    for side in SIDES:
        apps = books.applications_once(side.applications, "target_id", "target_paid", "reversed")
        items = books.table(side.items).select(F.col("id").alias("_item"))
        orphans = apps.join(items, apps["target_id"] == items["_item"], "left_anti")
        parts.append(orphans.select(F.lit(side.name).alias("side"), *orphans.columns))
    return parts[0].unionByName(parts[1])


def duplicate_application_rows(books: Books) -> DataFrame:
    """Application ids delivered more than once, and whether all copies agree.

    Rows are first counted per distinct row (NULLs equal), which combines
    identical copies map side before any shuffle, so even an id delivered a
    huge number of times costs one partial row per task.  Counting those
    variants per id then gives the copies and whether they are all identical.
    """
    parts = []
    for side in SIDES:
        apps = books.table(side.applications)
        variants = apps.groupBy(*apps.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = variants.groupBy("id").agg(
            F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants")
        )
        parts.append(
            per_id.filter(F.col("copies") > 1).select(
                F.lit(side.name).alias("side"), "id", "copies", (F.col("_variants") == 1).alias("identical")
            )
        )
    return parts[0].unionByName(parts[1])


def rows_outside_fiscal_years(books: Books) -> DataFrame:
    """Per subledger table: rows whose placing date lies in no fiscal year."""
    specs = [
        ("ar_items", "distdate", False),
        ("ap_items", "distdate", False),
        ("ar_applications", "distdate", True),
        ("ap_applications", "postdate", True),
    ]
    parts = []
    for name, date_col, repeated in specs:
        rows = in_no_year(books.table(name).select("id", date_col), date_col, books.fiscal_years)
        counted = F.count_distinct("id") if repeated else F.count(F.lit(1))
        parts.append(
            rows.agg(
                counted.alias("rows"), F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")
            ).select(F.lit(name).alias("table_name"), "rows", "first_date", "last_date")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.filter(F.col("rows") > 0)


def calendar_validation(fiscal_years: DataFrame, periods: DataFrame) -> DataFrame:
    """Findings about the calendar: kind, year_id, other_id.

    * ``overlap``: two years share a date (year_id the later-starting one);
      found by placing each year's start date on the day calendar;
    * ``gap``: days between a year's end and the next-starting year's start
      that no year covers;
    * ``shared_prefix``: two years ending in the same calendar year;
    * ``no_periods``, ``period_outside``, ``tied_last_period``.
    """
    years = fiscal_years.select("year_id", "start_date", "end_date")
    days = calendar_days(years).select(F.col("day"), F.col("year_id").alias("other_id"), F.col("start_date").alias("_other_start"))
    later_first = (F.col("start_date") > F.col("_other_start")) | (
        (F.col("start_date") == F.col("_other_start")) & (F.col("year_id") > F.col("other_id"))
    )
    overlap = (
        years.join(days, years["start_date"] == days["day"])
        .filter((F.col("year_id") != F.col("other_id")) & later_first)
        .select(F.lit("overlap").alias("kind"), "year_id", "other_id")
    )

    order = Window.orderBy("start_date", "year_id")
    covered = years.select(
        "year_id", "start_date", "end_date",
        F.max("end_date").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_reach"),
        F.lead("year_id").over(order).alias("other_id"),
        F.lead("start_date").over(order).alias("_next_start"),
    )
    gap = covered.filter(
        F.col("other_id").isNotNull() & (F.date_add(F.col("_reach"), 1) < F.col("_next_start"))
    ).select(F.lit("gap").alias("kind"), "year_id", "other_id")

    ends = years.select(
        F.col("year_id").alias("other_id"), F.year("end_date").alias("_cal"),
        F.col("start_date").alias("_other_start"),
    )
    shared = (
        years.select("year_id", "start_date", F.year("end_date").alias("_cal"))
        .join(ends, "_cal")
        .filter((F.col("year_id") != F.col("other_id")) & later_first)
        .select(F.lit("shared_prefix").alias("kind"), "year_id", "other_id")
    )

    no_periods = years.join(periods.select("year_id"), "year_id", "left_anti").select(
        F.lit("no_periods").alias("kind"), "year_id", F.lit(None).cast("bigint").alias("other_id")
    )

    p = periods.select("period_id", "year_id", F.col("end_date").alias("_p_end"))
    outside = (
        p.join(years, "year_id", "left")
        .filter(F.col("start_date").isNull() | ~F.col("_p_end").between(F.col("start_date"), F.col("end_date")))
        .select(F.lit("period_outside").alias("kind"), "year_id", F.col("period_id").alias("other_id"))
    )

    latest = Window.partitionBy("year_id")
    tied = (
        periods.select("year_id", "end_date", F.max("end_date").over(latest).alias("_last"))
        .filter(F.col("end_date") == F.col("_last"))
        .groupBy("year_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(F.lit("tied_last_period").alias("kind"), "year_id", F.lit(None).cast("bigint").alias("other_id"))
    )
    out = overlap
    for part in (gap, shared, no_periods, outside, tied):
        out = out.unionByName(part)
    return out


def cash_basis_year_status(books: Books, settings: Settings) -> DataFrame:
    """One line per fiscal year: eligible, closed, latest and active adjustment, next number."""
    eligible = eligible_years(books.fiscal_years, settings)
    latest = latest_adjustments(books.ledger, eligible)
    active = active_adjustments(books.ledger, eligible).select(
        "year_id", F.col("sequence").alias("active_sequence")
    )
    nxt = next_doc_numbers(books.ledger, eligible).select("year_id", "next_docnumber")
    flags = eligible.select("year_id", F.lit(True).alias("_eligible"))
    return (
        books.fiscal_years.select("year_id", "closed")
        .join(flags, "year_id", "left")
        .join(latest, "year_id", "left")
        .join(active, "year_id", "left")
        .join(nxt, "year_id", "left")
        .select(
            "year_id", F.coalesce(F.col("_eligible"), F.lit(False)).alias("eligible"), "closed",
            "latest_docnumber", "active_sequence", "next_docnumber",
        )
    )
