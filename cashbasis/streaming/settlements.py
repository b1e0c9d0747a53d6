"""Prior-year settlements kept current while applications arrive as a stream.

Applications are read with Structured Streaming from a folder of Parquet
files (or one table file); items and the fiscal calendar are static.  Each
micro-batch goes through the same rules as the batch totals:

1. reversed applications drop; the rest are placed in an eligible year by a
   stream-static join with the day calendar;
2. a stream-static join with the target items keeps settlements of items
   dated before the year;
3. ``dropDuplicates`` on (year, application id) keeps one copy per id across
   all batches, so a copy arriving later never counts twice;
4. credit-memo sources are looked up in the static items (the only source
   that changes an amount);
5. a streaming aggregation sums per year.

The result is one row per year.  Every batch writes all of it to a new folder
and readers take the newest one, so there is always a whole result to read.
Progress, the ids seen and the running sums live in the
checkpoint folder: a restart resumes from there without losing or
double-counting rows.  For very large streams, run the session with the
RocksDB state store so the ids seen are kept on disk.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cashbasis.operators.adjustments import AP, AR, TOTAL, Side, application_counted
from cashbasis.operators.calendar import calendar_days, eligible_years
from cashbasis.settings import Settings
from cashbasis.sources.books import SCHEMAS
from cashbasis.sources.literal import literal_table
from cashbasis.sources.store import read_if_there


def read_application_stream(
    spark: SparkSession, side: Side, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of applications from a folder of Parquet files or a single table file."""
    reader = spark.readStream.schema(SCHEMAS[side.applications])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if not path.rstrip("/").endswith(".parquet"):
        # A landing folder; arriving files may be grouped in sub-folders.
        return reader.option("recursiveFileLookup", "true").parquet(path)
    # A table stored as ``<name>.parquet`` (one file or a folder): the file
    # source lists folders, so the table is named by a glob that matches
    # exactly that name (``name.parque[t]``) under its parent folder.
    table = path.rstrip("/")
    parent = table.rsplit("/", 1)[0] if "/" in table else "."
    return reader.option("basePath", parent).parquet(table[:-1] + "[" + table[-1] + "]")


def settlements_stream(
    applications: DataFrame, items: DataFrame, fiscal_years: DataFrame, settings: Settings, side: Side
) -> DataFrame:
    """Streaming per-year prior settlements (year_id and the side's total)."""
    years = eligible_years(fiscal_years, settings)
    days = calendar_days(years).withColumnRenamed("day", "_day")
    apps = applications.filter(F.col("reversed") == F.lit(False))
    placed = apps.join(days, apps[side.place_date] == days["_day"], "inner").drop("_day")
    targets = items.select(F.col("id").alias("_target_item"), F.col("distdate").alias("_target_distdate"))
    qualified = (
        placed.join(targets, placed["target_id"] == targets["_target_item"], "inner")
        .filter(F.col("_target_distdate") < F.col("start_date"))
        .dropDuplicates(["year_id", "id"])
    )
    # Rows without a source to look up get a negative id of their own: it matches nothing and spreads them.
    credit = (F.col("source_doctype") == F.lit("C")) & (F.col("source_id") > 0)
    nothing = -1 - F.pmod(F.xxhash64("id"), F.lit(1 << 31))
    asked = qualified.withColumn("_source", F.when(credit, F.col("source_id")).otherwise(nothing))
    sources = items.filter(F.col("id") > 0).select(
        F.col("id").alias("source_item_id"), F.col("distdate").alias("_source_distdate")
    )
    matched = (F.col("_source") == F.col("source_item_id")) & F.col("_source_distdate").between(
        F.col("start_date"), F.col("end_date")
    )
    rows = asked.join(sources, matched, "left").withColumn("counted", application_counted(side))
    return rows.groupBy("year_id").agg(F.sum("counted").cast(TOTAL).alias(_total_name(side)))


def _total_name(side: Side) -> str:
    return "ar_prior" if side is AR else "ap_prior"


def current_totals(spark: SparkSession, side: Side, result_path: str) -> DataFrame:
    """The totals of the newest batch under ``result_path``; empty before the first one."""
    schema = f"year_id bigint, {_total_name(side)} {TOTAL}"
    batches = read_if_there(spark, result_path, f"{schema}, batch bigint")
    if batches is None:
        return literal_table(spark, [], T.StructType.fromDDL(schema))
    newest = batches.agg(F.max("batch")).first()[0]
    return batches.filter(F.col("batch") == F.lit(newest)).drop("batch")


def start_settlements_stream(
    spark: SparkSession,
    side: Side,
    applications_path: str,
    items: DataFrame,
    fiscal_years: DataFrame,
    settings: Settings,
    checkpoint_path: str,
    result_path: str,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = False,
) -> StreamingQuery:
    """Start the stream; each batch adds its totals to ``result_path`` as one file (see ``current_totals``)."""
    stream = read_application_stream(spark, side, applications_path, max_files_per_trigger)
    totals = settlements_stream(stream, items, fiscal_years, settings, side)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # One row per fiscal year.  A batch that is repeated after a failure replaces only its own folder.
        batch.coalesce(1).write.mode("overwrite").parquet(f"{result_path}/batch={batch_id}")

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(
    spark: SparkSession,
    side: Side,
    applications_path: str,
    items: DataFrame,
    fiscal_years: DataFrame,
    settings: Settings,
    checkpoint_path: str,
    result_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume everything available now, stop, and return the result table."""
    query = start_settlements_stream(
        spark, side, applications_path, items, fiscal_years, settings, checkpoint_path, result_path,
        max_files_per_trigger, trigger_once=True,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_totals(spark, side, result_path)
