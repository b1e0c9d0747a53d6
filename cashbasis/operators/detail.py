"""Audit detail behind each adjustment total, and the notes text built from it.

Every row that enters a total gives one detail row with its contribution
``counted`` and a text ``line``.  Rows that contribute nothing print an empty
line (payable deposits excepted: they are listed although they count 0).  A
NULL document number or date makes the whole line NULL; the row's amount
still counts.

``adjustment_notes`` joins the lines of a year and adjustment in id order
under a fixed header.  The text has no length cap, so it is built in two
levels: lines are first joined per block of consecutive ids in parallel, then
the blocks are joined in block order.  The last step only concatenates
pre-built chunks; the detail tables themselves are the scalable output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashbasis.functions.text import DETAIL_HEADER, iso_date, money
from cashbasis.operators.adjustments import AP, AR, SIDES, TOTAL, Side, adjustment_totals, open_items, prior_applications
from cashbasis.operators.calendar import FiscalCalendar, prepare_calendar, year_table
from cashbasis.settings import Settings
from cashbasis.sources.books import Books
from cashbasis.sources.checkpoint import materialize
from cashbasis.sources.store import read_if_there

ADJUSTMENTS = ("ar_open", "ar_prior", "ap_open", "ap_prior")

# Ids per block of the first aggregation level of the notes text.
NOTES_BLOCK = 1 << 16

# Tasks writing each (year, adjustment) partition of the detail table, and the
# most rows one file of it holds.
WRITERS_PER_PARTITION = 64
ROWS_PER_FILE = 5_000_000


def _item_line(side: Side) -> Column:
    shown = F.col("doctype").isin(*side.positive_types, "C") & (F.col("counted") != F.lit(0))
    text = F.concat(
        F.col("doctype"), F.lit("-"), F.col("docnumber"), F.lit(" / "), iso_date(F.col("docdate")),
        F.lit(" / "), money(F.col("counted")), F.lit("\n"),
    )
    return F.when(shown, text).otherwise(F.lit(""))


def open_detail(books: Books, settings: Settings, side: Side, years: DataFrame | FiscalCalendar | None = None) -> DataFrame:
    """One row per (year, item) behind the open balance: counted and line."""
    years = prepare_calendar(books.fiscal_years, settings) if years is None else years
    rows = open_items(books.table(side.items), years, side)
    return rows.select("year_id", "id", "counted", _item_line(side).alias("line"))


def _application_line(side: Side) -> Column:
    listed = F.col("source_doctype").isin(*side.listed_sources)
    credit = (F.col("source_doctype") == F.lit("C")) & (F.col("source_item_id") > 0)
    shown = (F.col("target_paid") != F.lit(0)) & (listed | credit)
    # Cash and deposits without a dated source item show the day they were posted.
    source_date = F.coalesce(F.col("source_docdate"), F.when(listed, F.col("postdate")))
    text = F.concat(
        F.col("source_doctype"), F.lit("-"), F.col("source_docnumber"), F.lit(" / "),
        iso_date(source_date), F.lit(" / "), money(F.col("target_paid")), F.lit(" applied to "),
        F.col("target_doctype"), F.lit("-"), F.col("target_docnumber"), F.lit(" / "),
        iso_date(F.col("target_docdate")), F.lit(" on "), iso_date(F.col("postdate")), F.lit("\n"),
    )
    return F.when(shown, text).otherwise(F.lit(""))


def prior_detail(books: Books, settings: Settings, side: Side, years: DataFrame | FiscalCalendar | None = None) -> DataFrame:
    """One row per (year, application) behind the prior settlements."""
    years = prepare_calendar(books.fiscal_years, settings) if years is None else years
    rows = prior_applications(books, years, side, with_source_dates=True)
    return rows.select("year_id", "id", "counted", _application_line(side).alias("line"))


def ar_open_detail(books: Books, settings: Settings) -> DataFrame:
    return open_detail(books, settings, AR)


def ap_open_detail(books: Books, settings: Settings) -> DataFrame:
    return open_detail(books, settings, AP)


def ar_prior_detail(books: Books, settings: Settings) -> DataFrame:
    return prior_detail(books, settings, AR)


def ap_prior_detail(books: Books, settings: Settings) -> DataFrame:
    return prior_detail(books, settings, AP)


def all_detail(books: Books, settings: Settings, years: DataFrame | FiscalCalendar | None = None) -> DataFrame:
    """The four detail sets tagged by adjustment: year_id, adjustment, id, counted, line."""
    years = prepare_calendar(books.fiscal_years, settings) if years is None else years
    parts = {
        "ar_open": open_detail(books, settings, AR, years),
        "ar_prior": prior_detail(books, settings, AR, years),
        "ap_open": open_detail(books, settings, AP, years),
        "ap_prior": prior_detail(books, settings, AP, years),
    }
    out = None
    for name in ADJUSTMENTS:
        part = parts[name].select(
            "year_id", F.lit(name).alias("adjustment"), "id",
            F.col("counted").cast("decimal(19,2)").alias("counted"), "line",
        )
        out = part if out is None else out.unionByName(part)
    return out


def adjustment_summaries(detail: DataFrame) -> DataFrame:
    """Per (year, adjustment): ``total`` and the notes ``text`` from one aggregation.

    The text is the header followed by every non-NULL line in id order; it is
    NULL when all lines are.  It is built in two levels (blocks of ids, then
    blocks in order), so the joining work is spread over tasks.
    """
    blocks = detail.groupBy(
        "year_id", "adjustment", F.floor(F.col("id") / F.lit(NOTES_BLOCK)).alias("_block")
    ).agg(
        F.sum("counted").alias("_sum"),
        F.expr("listagg(line, '') WITHIN GROUP (ORDER BY id)").alias("_chunk"),
    )
    joined = blocks.groupBy("year_id", "adjustment").agg(
        F.sum("_sum").cast(TOTAL).alias("total"),
        F.expr("listagg(_chunk, '') WITHIN GROUP (ORDER BY _block)").alias("_text"),
    )
    return joined.select(
        "year_id", "adjustment", "total", F.concat(F.lit(DETAIL_HEADER), F.col("_text")).alias("text")
    )


def adjustment_notes(detail: DataFrame) -> DataFrame:
    """Per (year, adjustment): the document-details text of the journal lines."""
    return adjustment_summaries(detail).select("year_id", "adjustment", F.col("text").alias("notes"))


def detail_total_reconciliation(books: Books, settings: Settings) -> DataFrame:
    """Per year and adjustment: total, detail sum, row counts and whether they agree."""
    years = prepare_calendar(books.fiscal_years, settings)
    totals = adjustment_totals(books, settings, years)
    long_totals = totals.select(
        "year_id",
        F.explode(
            F.array(*[
                F.struct(F.lit(a).alias("adjustment"), F.col(a).cast(TOTAL).alias("total"))
                for a in ADJUSTMENTS
            ])
        ).alias("_t"),
    ).select("year_id", "_t.adjustment", "_t.total")
    sums = all_detail(books, settings, years).groupBy("year_id", "adjustment").agg(
        F.sum("counted").cast(TOTAL).alias("detail_sum"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("line") != F.lit(""), F.lit(1))).alias("shown"),
        F.count(F.when(F.col("line").isNull(), F.lit(1))).alias("dropped"),
    )
    out = long_totals.join(sums, ["year_id", "adjustment"], "left")
    return out.select(
        "year_id", "adjustment", "total", "detail_sum",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("shown"), F.lit(0)).cast("bigint").alias("shown"),
        F.coalesce(F.col("dropped"), F.lit(0)).cast("bigint").alias("dropped"),
        F.col("total").eqNullSafe(F.col("detail_sum")).alias("matches"),
    )


def write_adjustment_detail(
    books: Books, settings: Settings, path: str, writers_per_partition: int = WRITERS_PER_PARTITION
) -> None:
    """Write the four detail sets as one table partitioned by year and adjustment.

    Every partition of the years written is replaced, including adjustments
    that have no rows any more, and other years stay as they are; a rerun
    gives the same table.  A new table is written in one partitioned write.
    Into an existing one, the detail is computed once into the shared work
    folder; the target folder is registered as an external table for the
    duration of the write, and each year is replaced by one
    ``INSERT OVERWRITE ... PARTITION (year_id = <year>, adjustment)``.  Years
    are a handful of calendar rows, not data.
    """
    spark = books.fiscal_years.sparkSession
    years = prepare_calendar(books.fiscal_years, settings)
    year_ids = [r.year_id for r in year_table(years).select("year_id").collect()]
    if not year_ids:
        return
    detail = all_detail(books, settings, years)
    if read_if_there(spark, path) is None:
        # A new table has no earlier partitions to clear: one partitioned write.
        spread = F.pmod(F.xxhash64("id"), F.lit(int(writers_per_partition)))
        (
            detail.repartition("year_id", "adjustment", spread)
            .write.partitionBy("year_id", "adjustment")
            .option("maxRecordsPerFile", ROWS_PER_FILE)
            .parquet(path)
        )
        return
    staged = materialize(detail, "adjustment-detail")
    suffix = uuid.uuid4().hex
    table, view = f"adjustment_detail_{suffix}", f"adjustment_detail_rows_{suffix}"
    staged.createOrReplaceTempView(view)
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table} (id BIGINT, counted DECIMAL(19,2), line STRING, year_id BIGINT, adjustment STRING) "
        f"USING parquet PARTITIONED BY (year_id, adjustment) LOCATION '{location}' "
        f"OPTIONS (maxRecordsPerFile '{ROWS_PER_FILE}')"
    )
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        for year_id in year_ids:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (year_id = {int(year_id)}, adjustment) "
                f"SELECT id, counted, line, adjustment FROM {view} WHERE year_id = {int(year_id)} "
                f"DISTRIBUTE BY adjustment, pmod(xxhash64(id), {int(writers_per_partition)})"
            )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(view)


__all__ = [
    "ADJUSTMENTS", "SIDES", "adjustment_notes", "adjustment_summaries", "all_detail", "ap_open_detail", "ap_prior_detail",
    "ar_open_detail", "ar_prior_detail", "detail_total_reconciliation", "open_detail",
    "prior_detail", "write_adjustment_detail",
]
