"""How much of what is unpaid at a year's end will be paid in the year after.

The forecast follows the ageing report that credit departments use: documents
of like age, untouched or partly paid, are paid at like rates.  The rates come
from the books as they stood one, two and three times 365 days before the
year's end, each followed for 365 days, so nothing dated after the year's end
plays a part.

Plan shape: one pass rebuilds all snapshots (``subledger.items_as_of``); a
document's snapshots then meet in one shuffle by document.  The rates are a row
per kind of document and year, whatever the size of the books.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashbasis.operators.adjustments import SIDES, Side
from cashbasis.operators.subledger import items_as_of
from cashbasis.sources.books import Books

YEAR = dt.timedelta(days=365)
#: Earlier snapshots that the rates are learned from.
HISTORY = 3
#: A document's age group is the number of these ages, in days, that it has reached.
AGES = (30, 60, 90, 120, 180, 365, 730)
#: A group's rate starts from that of its side, as if seen in this many documents.
PRIOR = 5.0


def _snapshots(books: Books, side: Side, year_ends: Sequence[tuple[int, dt.date]]) -> DataFrame:
    """Documents to be paid at each year's end and at the ``HISTORY`` dates before it.

    ``back`` counts the years before the end, and ``share`` is the part of the
    balance paid in the 365 days after the snapshot (NULL for the year's end).
    """
    steps = HISTORY + 1
    dates = [(year_id * steps + back, end - back * YEAR) for year_id, end in year_ends for back in range(steps)]
    day = F.element_at(F.create_map(*[F.lit(x) for pair in dates for x in pair]), F.col("_date").cast("int"))
    unpaid = (
        items_as_of(books, side, dates)
        .withColumnRenamed("year_id", "_date")
        .filter(F.col("doctype").isin(*side.positive_types))
        .select(
            "side", F.floor(F.col("_date") / steps).alias("year_id"), (F.col("_date") % steps).alias("back"), "id",
            "balance", (F.col("paid") != 0).alias("touched"), F.date_diff(day, F.col("distdate")).alias("_age"),
        )
    )
    # A document that is missing a year later is fully paid by then.
    later = Window.partitionBy("year_id", "id").orderBy(F.col("back").desc())
    still = F.when(F.lead("back").over(later) == F.col("back") - 1, F.lead("balance").over(later)).otherwise(F.lit(0))
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - (F.col("_still") / F.col("balance")).cast("double")))
    age = sum((F.col("_age") >= limit).cast("int") for limit in AGES)
    return (
        unpaid.withColumn("_still", still)
        .filter(F.col("balance") > 0)
        .select("side", "year_id", "back", "id", "balance", "touched", age.alias("age"),
                F.when(F.col("back") > 0, share).alias("share"))
    )


def next_year_collections(books: Books, year_ends: Sequence[tuple[int, dt.date]]) -> DataFrame:
    """The amount expected to be paid within 365 days on each document unpaid at a year's end.

    ``year_ends`` are (year_id, end_date) pairs.  Columns: side, year_id, id,
    balance, expected (0 to ``balance``).  Credit memos and other documents that
    are used up rather than paid are left out.  Without any history nothing is
    expected.
    """
    receivable, payable = (_snapshots(books, side, year_ends) for side in SIDES)
    rows = receivable.unionByName(payable)
    groups = ["side", "year_id", "touched", "age"]
    paid = rows.filter("back > 0").groupBy(*groups).agg(F.sum("share").alias("_paid"), F.count("share").alias("_seen"))
    whole = Window.partitionBy("side", "year_id")  # a few groups each
    overall = F.sum("_paid").over(whole) / F.sum("_seen").over(whole)
    rates = paid.select(*groups, ((F.col("_paid") + PRIOR * overall) / (F.col("_seen") + PRIOR)).alias("_rate"), overall.alias("_overall"))
    sides = rates.groupBy("side", "year_id").agg(F.max("_overall").alias("_overall"))
    rate = F.coalesce(F.col("_rate"), F.col("_overall"), F.lit(0.0))
    return (
        rows.filter("back = 0")
        .join(F.broadcast(rates.drop("_overall")), groups, "left")  # at most 16 rows per side and year
        .join(F.broadcast(sides), ["side", "year_id"], "left")
        .select("side", "year_id", "id", "balance", (F.col("balance").cast("double") * rate).alias("expected"))
    )
