"""From adjustment totals to numbered, sequenced journal lines.

Each non-zero total gives two offsetting lines; a year's lines share one
ledger sequence and one document number.  Positive amounts are credits.

The totals and the notes text come from one pass over the audit detail: each
(year, adjustment) group sums ``counted`` and joins ``line`` together, so the
subledgers are read once for both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashbasis.functions.text import DETAIL_HEADER, counter_text, iso_date
from cashbasis.operators.adjustments import adjustment_totals
from cashbasis.operators.calendar import FiscalCalendar, last_periods, year_table
from cashbasis.operators.detail import ADJUSTMENTS, NOTES_BLOCK, adjustment_summaries, all_detail
from cashbasis.operators.numbering import prefix_counters
from cashbasis.settings import MissingPeriodError, Settings, UnsetAccountError
from cashbasis.sources.books import Books

TOTAL = "decimal(28,2)"


@dataclass(frozen=True)
class LinePair:
    """The two lines one adjustment total writes."""

    adjustment: str
    first_account: str  # settings field of the first line's account
    first_sign: int  # sign of the total on the first line; the second line has the opposite
    second_account: str
    first_label: str
    second_label: str
    reason: str


# The four adjustments in line order: lines 1-2, 3-4, 5-6 and 7-8 when all are present.
LINE_PAIRS = (
    LinePair("ar_open", "ar_account", 1, "revenue_account", "AR", "Rev.", "AR reversal"),
    LinePair("ar_prior", "ar_account", -1, "revenue_account", "AR", "Rev.", "Open Last Year/Closed This Year"),
    LinePair("ap_open", "ap_account", -1, "expense_account", "AP", "Exp.", "AP reversal"),
    LinePair("ap_prior", "ap_account", 1, "expense_account", "AP", "Exp.", "Open Last Year/Closed This Year"),
)


def _account(settings: Settings, field: str) -> Column:
    value = getattr(settings, field)
    return F.lit(value if settings.account_is_set(value) else None).cast("bigint")


def journal_lines(
    books: Books, settings: Settings, years: DataFrame | FiscalCalendar
) -> DataFrame:
    """Offsetting account lines for each year of ``years`` with non-zero totals.

    Columns: year_id, start_date, end_date, line_no, account_id, amount, notes.
    ``account_id`` is NULL where the needed account is not configured
    (``check_accounts`` turns that into an error). 
    """
    return lines_of_totals(adjustment_summaries(all_detail(books, settings, years)), settings, years).drop("adjustment")


def lines_of_totals(summaries: DataFrame, settings: Settings, years: DataFrame | FiscalCalendar) -> DataFrame:
    """The line pairs of (year_id, adjustment, total, text) rows, with the adjustment each line is for.

    ``notes`` is the line's own heading followed by ``text``.
    """
    summaries = summaries.filter(F.col("total").isNotNull() & (F.col("total") != F.lit(0)))
    order = F.create_map(*[x for i, p in enumerate(LINE_PAIRS) for x in (F.lit(p.adjustment), F.lit(i))])
    pairs = F.array(*[
        F.struct(
            F.lit(p.adjustment).alias("adjustment"),
            F.lit(k).alias("half"),
            (_account(settings, p.first_account) if k == 0 else _account(settings, p.second_account)).alias("account_id"),
            F.lit(p.first_sign if k == 0 else -p.first_sign).alias("sign"),
            F.lit(p.first_label if k == 0 else p.second_label).alias("label"),
            F.lit(p.reason).alias("reason"),
        )
        for p in LINE_PAIRS
        for k in (0, 1)
    ])
    rank = F.row_number().over(Window.partitionBy("year_id").orderBy("_order"))
    present = (
        summaries.withColumn("_order", order[F.col("adjustment")])
        .withColumn("_pair", rank)
        .join(year_table(years).select("year_id", "start_date", "end_date"), "year_id")
    )
    exploded = present.select("*", F.explode(pairs).alias("_line")).filter(
        F.col("_line.adjustment") == F.col("adjustment")
    )
    heading = F.concat(
        F.lit("Year Ending "), iso_date(F.col("end_date")), F.lit(" "), F.col("_line.label"),
        F.lit(" Cash Accounting Adjustment; "), F.col("_line.reason"), F.col("text"),
    )
    return exploded.select(
        "year_id", "start_date", "end_date", "adjustment",
        (F.col("_pair") * 2 - 1 + F.col("_line.half")).cast("int").alias("line_no"),
        F.col("_line.account_id").alias("account_id"),
        (F.col("total") * F.col("_line.sign")).cast("decimal(18,2)").alias("amount"),
        heading.alias("notes"),
    )


def journal_note_pages(
    detail: DataFrame, settings: Settings, years: DataFrame | FiscalCalendar, lines_per_page: int = 100
) -> DataFrame:
    """The journal lines' notes in pages of at most ``lines_per_page`` detail lines, none left out.

    ``detail`` is ``all_detail`` written as a table, as it is read twice.  Lines
    are numbered within blocks of ids by many tasks; running counts over the
    blocks turn that into one numbering per year and adjustment.  No whole
    notes text is ever built.

    Columns: year_id, line_no, page, pages, account_id, notes.
    """
    group = ["year_id", "adjustment"]
    texts = detail.withColumn("_block", F.floor(F.col("id") / F.lit(NOTES_BLOCK)))
    printed = texts.filter(F.col("line") != F.lit(""))
    counts = printed.groupBy(*group, "_block").agg(F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_block", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
    in_block = F.row_number().over(Window.partitionBy(*group, "_block").orderBy("id"))
    page = F.floor((F.col("_rank") + F.col("_before") - 1) / F.lit(lines_per_page)) + 1
    paged = printed.withColumn("_rank", in_block).join(offsets, [*group, "_block"]).select(*group, page.alias("page"), "id", "line")

    heads = detail.groupBy(*group).agg(
        F.sum("counted").cast(TOTAL).alias("total"),
        F.max(F.when(F.col("line").isNotNull(), F.lit(DETAIL_HEADER))).alias("text"),
        F.count(F.when(F.col("line") != F.lit(""), F.lit(1))).alias("_printed"),
    )
    pages = F.greatest(F.lit(1), F.ceil(F.col("_printed") / F.lit(lines_per_page))).alias("pages")
    # Every note has a first page, also one without detail lines.
    first = heads.select(*group, F.lit(1).alias("page"), F.lit(None).cast("bigint").alias("id"), F.lit("").alias("line"))
    texts_of_pages = paged.unionByName(first).groupBy(*group, "page").agg(
        F.expr("listagg(line, '') WITHIN GROUP (ORDER BY id)").alias("_text")
    )
    # Eight lines per fiscal year at most.
    lines = lines_of_totals(heads, settings, years).join(heads.select(*group, pages), group)
    return texts_of_pages.join(F.broadcast(lines), group).select(
        "year_id", "line_no", F.col("page").cast("int").alias("page"), F.col("pages").cast("int").alias("pages"),
        "account_id",
        F.when(F.col("page") == 1, F.concat("notes", "_text")).otherwise(F.col("_text")).alias("notes"),
    )


def check_accounts(lines: DataFrame) -> None:
    """Fail if a line needs an adjustment account that is not configured."""
    if not lines.filter(F.col("account_id").isNull()).isEmpty():
        raise UnsetAccountError("a cash-basis journal line needs an adjustment account that is not set")


def check_needed_accounts(books: Books, settings: Settings, years: DataFrame | FiscalCalendar) -> None:
    """``check_accounts`` for the lines the journal will have, before their notes are put together.

    The totals alone tell which lines there are.  Nothing is read if every account is set.
    """
    accounts = (settings.ar_account, settings.revenue_account, settings.ap_account, settings.expense_account)
    if all(map(settings.account_is_set, accounts)):
        return
    totals = adjustment_totals(books, settings, years).select(
        "year_id",
        F.inline(F.array(*[F.struct(F.lit(a).alias("adjustment"), F.col(a).alias("total")) for a in ADJUSTMENTS])),
        F.lit("").alias("text"),
    )
    check_accounts(lines_of_totals(totals, settings, years))


def assign_sequences(ledger: DataFrame, years_with_lines: DataFrame) -> DataFrame:
    """One new sequence per year, ``s + rank`` by start date, ``s`` the greatest in the ledger.

    The ranking runs over the years only (a few rows), not over ledger lines.
    """
    top = F.coalesce(ledger.agg(F.max("sequence")).scalar(), F.lit(0).cast("bigint"))
    rank = F.row_number().over(Window.orderBy("start_date", "year_id"))
    return years_with_lines.select("year_id", (top + rank).cast("bigint").alias("sequence"))


def assign_doc_numbers(ledger: DataFrame, years_with_lines: DataFrame) -> DataFrame:
    """Document numbers for the years with lines, consecutive within a shared prefix.

    The earliest-starting year of a prefix takes the next free counter
    ``n + 1``; each later year of the same prefix the following one.
    """
    counters = prefix_counters(ledger, years_with_lines)
    rank = F.row_number().over(Window.partitionBy("prefix").orderBy("start_date", "year_id"))
    return counters.select(
        "year_id",
        F.concat(F.col("prefix"), F.lit("-"), counter_text(F.col("n") + rank)).alias("docnumber"),
    )


def period_actions(periods: DataFrame, years_with_lines: DataFrame) -> DataFrame:
    """Per year with lines: its last period, and whether it must be reopened and re-closed.

    ``period_id`` is NULL for a year with no period; ``check_periods`` fails on it.
    """
    last = last_periods(periods)
    return years_with_lines.select("year_id").join(last, "year_id", "left").select(
        "year_id", "period_id",
        F.coalesce(F.col("closed"), F.lit(False)).alias("reopen"),
        F.coalesce(F.col("closed"), F.lit(False)).alias("reclose"),
    )


def check_periods(actions: DataFrame) -> None:
    """Fail when a year that gets lines has no accounting period."""
    missing = actions.filter(F.col("period_id").isNull()).select("year_id").limit(5).collect()
    if missing:
        ids = ", ".join(str(r.year_id) for r in missing)
        raise MissingPeriodError(f"fiscal years with journal lines but no period: {ids}")


def years_with_nonzero_totals(totals: DataFrame) -> DataFrame:
    """Years whose adjustment totals give journal lines: any total non-zero.

    Equal to ``years_with_lines`` of the journal, without building its notes.
    """
    nonzero = None
    for name in ADJUSTMENTS:
        test = F.coalesce(F.col(name) != F.lit(0), F.lit(False))
        nonzero = test if nonzero is None else nonzero | test
    return totals.filter(nonzero).select("year_id", "start_date", "end_date")


def years_with_lines(lines: DataFrame) -> DataFrame:
    return lines.select("year_id", "start_date", "end_date").distinct()


__all__ = [
    "ADJUSTMENTS", "LINE_PAIRS", "assign_doc_numbers", "assign_sequences",
    "check_accounts", "check_needed_accounts", "check_periods", "journal_lines", "journal_note_pages",
    "lines_of_totals", "period_actions", "years_with_lines",
]
