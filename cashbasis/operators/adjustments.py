"""The four cash-basis adjustment totals and the rows behind them.

For every eligible fiscal year:

* open balance (AR and AP): the signed unpaid total of open items whose
  ``distdate`` is in the year; this revenue or expense is taken out;
* prior settlements (AR and AP): the total applied during the year to items
  dated before the year's start; this revenue or expense is brought in.

Receivables and payables share one implementation, parameterised by ``Side``.
Years are a grouping key, so one job computes any number of years.

Plan shape for the settlements, at scale:

1. read the applications once per id (``Books.applications_once``: a hash
   aggregation that already drops copies map side), without reversed ones;
2. place them in a year by a broadcast hash join on the date
   (``calendar.assign_fiscal_year``);
3. join the target item on ``target_id`` (a shuffle join of two large tables;
   Spark turns it into a broadcast join when the items are small, and splits
   the partition of a document that very many applications name);
4. look up the source item, which decides whether a credit memo counts, in one
   left join for all rows; placeholder ids such as ``-1`` are salted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashbasis.operators.calendar import FiscalCalendar, assign_fiscal_year, prepare_calendar, year_table
from cashbasis.settings import Settings
from cashbasis.sources.books import Books


@dataclass(frozen=True)
class Side:
    """What differs between the receivable and the payable side."""

    name: str  # 'AR' or 'AP'
    items: str  # table of documents
    applications: str  # table of applications
    party: str  # customer or vendor column
    positive_types: tuple[str, ...]  # document types whose balance adds
    place_date: str  # application date that places it in a year
    counted_sources: tuple[str, ...]  # source types that always count
    listed_sources: tuple[str, ...]  # source types shown in the audit text without a source item


AR = Side("AR", "ar_items", "ar_applications", "cust_id", ("I", "D"), "distdate", ("K", "R"), ("K", "R"))
AP = Side("AP", "ap_items", "ap_applications", "vend_id", ("V", "D"), "postdate", ("K",), ("K", "R"))
SIDES = (AR, AP)

# What the totals need of an application, besides its id and date.
TOTAL_COLUMNS = ("source_doctype", "source_id", "target_id", "target_paid", "reversed")

# Parts that the rows of a placeholder source id are dealt into.
SALTS = 64

OPEN_COUNTED = "decimal(19,2)"
TOTAL = "decimal(28,2)"
ZERO_MONEY = "decimal(18,2)"


def signed_balance(side: Side) -> Column:
    """``amount - paid`` for positive types, its negation for credit memos, else 0."""
    balance = F.col("amount") - F.col("paid")
    return (
        F.when(F.col("doctype").isin(*side.positive_types), balance)
        .when(F.col("doctype") == F.lit("C"), -balance)
        .otherwise(F.lit(0))
        .cast(OPEN_COUNTED)
    )


def open_items(items: DataFrame, years: DataFrame | FiscalCalendar, side: Side) -> DataFrame:
    """Open items placed in a year, with their signed contribution ``counted``.

    Columns: year_id, start_date, end_date, id, party, doctype, docnumber,
    docdate, amount, paid, counted.  ``is_open`` false or NULL drops the item.
    """
    picked = items.filter(F.col("is_open") == F.lit(True)).select(
        "id", F.col(side.party).alias("party"), "doctype", "docnumber", "docdate",
        "distdate", "amount", "paid",
    )
    placed = assign_fiscal_year(picked, "distdate", years)
    return placed.select(
        "year_id", "start_date", "end_date", "id", "party", "doctype", "docnumber",
        "docdate", "amount", "paid", signed_balance(side).alias("counted"),
    )


def application_counted(side: Side) -> Column:
    """What a qualifying application adds; needs ``source_item_id`` from the source lookup."""
    paid = F.col("target_paid")
    credit_matched = (F.col("source_doctype") == F.lit("C")) & (F.col("source_item_id") > 0)
    return (
        F.when(F.col("source_doctype").isin(*side.counted_sources), paid)
        .when(credit_matched, paid)
        .otherwise(F.lit(0).cast(ZERO_MONEY))
        .cast("decimal(18,2)")
    )


def prior_applications(
    books: Books, years: DataFrame | FiscalCalendar, side: Side, with_source_dates: bool = False
) -> DataFrame:
    """Qualifying applications to earlier years' items, one row per (year, id).

    An application qualifies for year Y when it is not reversed (NULL drops it),
    its placing date is in Y and its target item has a ``distdate`` before Y
    starts.  ``counted`` is what it adds to the year's settlement total.

    Columns: year_id, start_date, end_date, the application's columns,
    target_distdate, target_docdate, source_item_id, source_distdate,
    source_docdate, counted.
    ``source_item_id`` is the matched source item (id = source_id and
    ``distdate`` in Y) or NULL.  Without ``with_source_dates`` only credit memo
    sources are looked up and only the columns that totals need are read.

    Copies go before the target join, so Spark can split that join where one
    document is the target of very many applications.
    """
    items = books.table(side.items)
    columns = () if with_source_dates else (*TOTAL_COLUMNS, side.place_date)
    apps = books.applications_once(side.applications, *columns).filter(F.col("reversed") == F.lit(False))
    placed = assign_fiscal_year(apps, side.place_date, years)
    targets = items.select(
        F.col("id").alias("_target_item"),
        F.col("distdate").alias("target_distdate"),
        F.col("docdate").alias("target_docdate"),
    )
    qualified = (
        placed.join(targets, F.col("target_id") == F.col("_target_item"))
        .filter(F.col("target_distdate") < F.col("start_date"))
        .drop("_target_item")
    )

    # Applications without a source to look up, and placeholder ids such as -1, are a large share of
    # all rows.  A salt spreads them; the few items with such ids are repeated once per salt.
    needs = (F.col("source_doctype") == F.lit("C")) & (F.col("source_id") > 0)
    if with_source_dates:
        needs = needs | F.col("source_doctype").isin(*side.listed_sources)
    real = F.coalesce(needs & (F.col("source_id") > 0), F.lit(False))
    asked = qualified.withColumns(
        {
            "_source": F.when(needs, F.col("source_id")),
            "_salt": F.when(real, F.lit(0)).otherwise(F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")),
        }
    )
    every_salt = F.sequence(F.lit(0), F.lit(SALTS - 1))
    sources = items.select(
        F.col("id").alias("source_item_id"),
        F.col("distdate").alias("source_distdate"),
        F.col("docdate").alias("source_docdate"),
        F.explode(F.when(F.col("id") > 0, F.array(F.lit(0))).otherwise(every_salt)).alias("_item_salt"),
    )
    matched = (
        (F.col("_source") == F.col("source_item_id"))
        & (F.col("_salt") == F.col("_item_salt"))
        & F.col("source_distdate").between(F.col("start_date"), F.col("end_date"))
    )
    return (
        asked.join(sources, matched, "left")
        .drop("_source", "_salt", "_item_salt")
        .withColumn("counted", application_counted(side))
    )


def _per_year(years: DataFrame | FiscalCalendar, rows: DataFrame, name: str, value: Column) -> DataFrame:
    """One row per year of ``years``; ``name`` is NULL where no row qualifies.

    The totals hold at most one row per fiscal year, a size bounded by the
    calendar, so they are broadcast to the year table.
    """
    totals = rows.groupBy("year_id").agg(value.cast(TOTAL).alias(name))
    return year_table(years).select("year_id").join(F.broadcast(totals), "year_id", "left").select("year_id", name)


def open_balance(books: Books, settings: Settings, side: Side, years: DataFrame | FiscalCalendar | None = None) -> DataFrame:
    """Per eligible year, the signed unpaid total of open items (A1/A3)."""
    years = prepare_calendar(books.fiscal_years, settings) if years is None else years
    rows = open_items(books.table(side.items), years, side)
    name = "ar_open" if side is AR else "ap_open"
    return _per_year(years, rows, name, F.sum("counted"))


def prior_settlements(
    books: Books, settings: Settings, side: Side, years: DataFrame | FiscalCalendar | None = None
) -> DataFrame:
    """Per eligible year, the total applied to earlier years' items (A2/A4)."""
    years = prepare_calendar(books.fiscal_years, settings) if years is None else years
    rows = prior_applications(books, years, side)
    name = "ar_prior" if side is AR else "ap_prior"
    return _per_year(years, rows, name, F.sum("counted"))


def ar_open_balance(books: Books, settings: Settings) -> DataFrame:
    return open_balance(books, settings, AR)


def ap_open_balance(books: Books, settings: Settings) -> DataFrame:
    return open_balance(books, settings, AP)


def ar_prior_settlements(books: Books, settings: Settings) -> DataFrame:
    return prior_settlements(books, settings, AR)


def ap_prior_settlements(books: Books, settings: Settings) -> DataFrame:
    return prior_settlements(books, settings, AP)


def adjustment_totals(books: Books, settings: Settings, years: DataFrame | FiscalCalendar | None = None) -> DataFrame:
    """The four totals side by side, one row per year (NULL where nothing qualifies)."""
    years = prepare_calendar(books.fiscal_years, settings) if years is None else years
    out = year_table(years).select("year_id", "start_date", "end_date")
    # Each part has one row per year (bounded by the calendar): broadcast joins.
    for part in (
        open_balance(books, settings, AR, years),
        prior_settlements(books, settings, AR, years),
        open_balance(books, settings, AP, years),
        prior_settlements(books, settings, AP, years),
    ):
        out = out.join(F.broadcast(part), "year_id", "left")
    return out.select("year_id", "start_date", "end_date", "ar_open", "ar_prior", "ap_open", "ap_prior")


def net_cash_basis_effect(books: Books, settings: Settings) -> DataFrame:
    """Net credit the journal puts on revenue and on expense, per eligible year."""
    t = adjustment_totals(books, settings)

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0).cast(TOTAL))

    return t.select(
        "year_id",
        (z("ar_prior") - z("ar_open")).cast("decimal(29,2)").alias("revenue_credit"),
        (z("ap_open") - z("ap_prior")).cast("decimal(29,2)").alias("expense_credit"),
    )


def party_open_balance(books: Books, settings: Settings, side: Side) -> DataFrame:
    """Per eligible year and customer (or vendor), the signed unpaid total.

    A customer may hold a large share of the rows; the grouping combines map
    side first, so a hot party costs one partial row per task before the shuffle.
    """
    years = prepare_calendar(books.fiscal_years, settings)
    rows = open_items(books.table(side.items), years, side)
    name = "ar_open" if side is AR else "ap_open"
    return rows.groupBy("year_id", F.col("party").alias(side.party)).agg(
        F.count(F.lit(1)).alias("items"), F.sum("counted").cast(TOTAL).alias(name)
    )


def customer_open_balance(books: Books, settings: Settings) -> DataFrame:
    return party_open_balance(books, settings, AR)


def vendor_open_balance(books: Books, settings: Settings) -> DataFrame:
    return party_open_balance(books, settings, AP)


def _tagged_prior(books: Books, settings: Settings) -> DataFrame:
    years = prepare_calendar(books.fiscal_years, settings)
    parts = [
        prior_applications(books, years, s).select(
            F.lit(s.name).alias("side"), "year_id", "id", "source_doctype", "source_id",
            "target_id", "target_paid", "target_distdate", "source_item_id", "counted",
        )
        for s in SIDES
    ]
    return parts[0].unionByName(parts[1])


def prior_settlements_by_source(books: Books, settings: Settings) -> DataFrame:
    """Qualifying settlements per side, year and source type: applied and counted."""
    rows = _tagged_prior(books, settings)
    return rows.groupBy("side", "year_id", "source_doctype").agg(
        F.count(F.lit(1)).alias("applications"),
        F.sum("target_paid").cast(TOTAL).alias("applied"),
        F.sum("counted").cast(TOTAL).alias("counted"),
    )


def uncounted_applications(books: Books, settings: Settings) -> DataFrame:
    """Qualifying settlements that move money yet add nothing, with the reason."""
    rows = _tagged_prior(books, settings).filter(
        (F.col("target_paid") != F.lit(0)) & (F.col("counted") == F.lit(0))
    )
    reason = (
        F.when(F.col("source_doctype") == F.lit("C"), F.lit("credit_outside_year"))
        .when((F.col("side") == F.lit("AP")) & (F.col("source_doctype") == F.lit("R")), F.lit("ap_deposit"))
        .otherwise(F.lit("unknown_source"))
    )
    return rows.select(
        "side", "year_id", "id", "source_doctype", "source_id", "target_id", "target_paid",
        reason.alias("reason"),
    )


def settlements_of_pre_cash_items(books: Books, settings: Settings) -> DataFrame:
    """Settlements of targets dated before the first cash-basis year, per side and year.

    Revenue or expense from such items is brought in although the conversion
    never took it out.
    """
    first_start = (
        books.fiscal_years.filter(F.col("year_id") == F.lit(settings.first_year_id))
        .select("start_date")
        .scalar()
    )
    rows = _tagged_prior(books, settings).filter(F.col("target_distdate") < first_start)
    return rows.groupBy("side", "year_id").agg(
        F.count(F.lit(1)).alias("applications"), F.sum("counted").cast(TOTAL).alias("counted")
    )


def year_end_open_balance(books: Books, settings: Settings, side: Side = AR) -> DataFrame:
    """Documents unpaid at each eligible year's end, rebuilt from applications.

    Receivables by default; ``side=AP`` does the same for payables, dating
    their applications by post date.
    Invoices (vouchers) and debit memos are reduced by the applications targeting them,
    credit memos by the applications they are the source of; only
    applications dated by the year's end count, and the current ``paid`` and
    ``is_open`` play no part.  Applications are first summed per (item, kind,
    date) so a document with many applications is one row per day before the
    join.
    """
    years = prepare_calendar(books.fiscal_years, settings)
    items = assign_fiscal_year(
        books.table(side.items).filter(F.col("doctype").isin(*side.positive_types, "C")).select(
            "id", "doctype", "distdate", "amount"
        ),
        "distdate",
        years,
    )
    apps = books.applications_once(side.applications, *TOTAL_COLUMNS, side.place_date)
    credit = F.when(F.col("source_doctype") == F.lit("C"), F.col("source_id"))
    entries = F.array(
        F.struct(F.col("target_id").alias("key"), F.lit("T").alias("kind")),
        F.struct(credit.alias("key"), F.lit("S").alias("kind")),
    )
    keyed = (
        apps.filter(F.col("reversed") == F.lit(False))
        .select(F.inline(entries), F.col(side.place_date).alias("distdate"), "target_paid")
        .filter(F.col("key").isNotNull())
    )
    daily = keyed.groupBy("key", "kind", "distdate").agg(F.sum("target_paid").alias("paid_on_day"))
    item_kind = F.when(F.col("doctype") == F.lit("C"), F.lit("S")).otherwise(F.lit("T"))
    keyed_items = items.select("year_id", "end_date", "id", "doctype", "amount", item_kind.alias("item_kind"))
    cond = (
        (keyed_items["id"] == daily["key"])
        & (keyed_items["item_kind"] == daily["kind"])
        & (daily["distdate"] <= keyed_items["end_date"])
    )
    applied = (
        keyed_items.join(daily, cond, "left")
        .groupBy("year_id", "id", "doctype", "amount")
        .agg(F.coalesce(F.sum("paid_on_day"), F.lit(0)).alias("applied"))
    )
    balance = F.col("amount") - F.col("applied")
    contribution = F.when(F.col("doctype") == F.lit("C"), -balance).otherwise(balance)
    name = "ar_open_at_end" if side is AR else "ap_open_at_end"
    per_year = applied.groupBy("year_id").agg(
        F.count(F.when(balance != F.lit(0), F.lit(1))).alias("items"),
        F.sum(contribution).cast(TOTAL).alias(name),
    )
    return year_table(years).select("year_id").join(per_year, "year_id", "left").select(
        "year_id", F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"), name
    )
