"""Tracing settlements through credit memos back to the cash behind them.

A credit memo that settles an item gives back what was paid for the invoice it
credits.  That invoice may itself have been settled by other credit memos, so
the cash share of an invoice is defined through the shares of others:

    share(invoice) = (cash applied + sum of credits applied * their invoice's share) / all applied

Chains end at cash or at nothing.  The least solution is wanted, as money that
only circles between invoices is no cash; it is reached from zero by repeating
the rule, each repetition following all chains one step further.

Only invoices that a credit memo names take part, and all applications between
two of them are summed into one weighted link first.  A round is one join of
the links with the current shares.  Every few rounds the shares are written to
the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashbasis.operators.adjustments import SIDES, TOTAL, Side, prior_applications
from cashbasis.operators.calendar import FiscalCalendar, prepare_calendar, year_table
from cashbasis.settings import Settings
from cashbasis.sources.books import Books
from cashbasis.sources.checkpoint import materialize

# Rounds between two written states.
ROUNDS_PER_WRITE = 4


def _one_more_round(own_cash: DataFrame, links: DataFrame, shares: DataFrame) -> DataFrame:
    passed_on = links.join(shares, "credited").select("invoice", (F.col("weight") * F.col("share")).alias("share"))
    return own_cash.unionByName(passed_on).groupBy(F.col("invoice").alias("credited")).agg(F.sum("share").alias("share"))


def cash_shares(books: Books, side: Side, credits: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """The part, 0 to 1, of each credited invoice that was paid by cash in the end.

    ``credits`` has one row per credit memo: ``memo`` and the ``credited``
    invoice.  Returns (credited, share); an invoice without cash behind it may
    be missing.  The rounds end when no share grows by more than ``tolerance``.
    """
    apps = books.applications_once(
        side.applications, "source_doctype", "source_id", "target_id", "target_paid", "reversed"
    ).filter((F.col("reversed") == F.lit(False)) & (F.col("target_paid") > 0))
    wanted = credits.select(F.col("credited").alias("target_id")).distinct()
    paid = apps.join(wanted, "target_id", "left_semi")
    is_cash = F.col("source_doctype").isin(*side.counted_sources)
    credit = F.when(F.col("source_doctype") == F.lit("C"), F.col("source_id"))
    # One row per invoice and credit memo applied to it, and one for all the rest.
    summed = materialize(
        paid.groupBy(F.col("target_id").alias("invoice"), credit.alias("memo")).agg(
            F.sum("target_paid").alias("applied"), F.sum(F.when(is_cash, F.col("target_paid"))).alias("cash")
        ),
        "applied-to-invoices",
    )
    totals = summed.groupBy("invoice").agg(
        F.sum("applied").cast("double").alias("total"), F.sum("cash").cast("double").alias("cash")
    )
    own_cash = materialize(
        totals.filter("cash > 0").select("invoice", (F.col("cash") / F.col("total")).alias("share")), "cash-shares"
    )
    links = materialize(
        summed.join(credits, "memo")
        .groupBy("invoice", "credited")
        .agg(F.sum("applied").cast("double").alias("applied"))
        .join(totals.select("invoice", "total"), "invoice")
        .select("invoice", "credited", (F.col("applied") / F.col("total")).alias("weight")),
        "credit-links",
    )
    shares = own_cash.withColumnRenamed("invoice", "credited")
    while True:
        before = shares
        for _ in range(ROUNDS_PER_WRITE):
            shares = _one_more_round(own_cash, links, shares)
        shares = materialize(shares, "cash-shares")
        growth = shares.join(before.withColumnRenamed("share", "_before"), "credited", "left").agg(
            F.max(F.col("share") - F.coalesce("_before", F.lit(0.0)))
        )
        if (growth.first()[0] or 0.0) <= tolerance:
            return shares


def settlement_cash_origin(books: Books, settings: Settings, credits: Mapping[str, DataFrame]) -> DataFrame:
    """Per side and eligible year: prior settlements by cash, by credit memos, and the cash behind the latter.

    ``credits`` maps each side's name to its (memo, credited) links.
    """
    years = prepare_calendar(books.fiscal_years, settings)
    parts = [_origin_of_side(books, side, years, credits[side.name]) for side in SIDES]
    return parts[0].unionByName(parts[1])


def _origin_of_side(books: Books, side: Side, years: FiscalCalendar, credits: DataFrame) -> DataFrame:
    shares = credits.join(cash_shares(books, side, credits), "credited").select("memo", "share")
    settled = prior_applications(books, years, side).filter(F.col("target_paid") > 0)
    credited = F.col("source_doctype") == F.lit("C")
    # Summed per credit memo first, so that a memo applied very often meets its share once.
    by_memo = settled.groupBy("year_id", F.when(credited, F.col("source_id")).alias("memo")).agg(
        F.sum(F.when(F.col("source_doctype").isin(*side.counted_sources), F.col("target_paid"))).alias("direct"),
        F.sum(F.when(credited, F.col("target_paid"))).alias("credited"),
    )
    sums = by_memo.join(shares, "memo", "left").groupBy("year_id").agg(
        F.sum("direct").alias("direct"), F.sum("credited").alias("credited"),
        F.sum(F.col("credited").cast("double") * F.col("share")).alias("behind"),
    )
    return year_table(years).select("year_id").join(F.broadcast(sums), "year_id", "left").select(
        F.lit(side.name).alias("side"), "year_id",
        F.coalesce("direct", F.lit(0)).cast(TOTAL).alias("direct_cash"),
        F.coalesce("credited", F.lit(0)).cast(TOTAL).alias("credited"),
        F.coalesce("behind", F.lit(0.0)).alias("cash_behind_credits"),
    )
