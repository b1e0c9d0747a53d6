"""Open receivable and payable totals kept current while documents change.

Every change is a whole new version of a document, or its deletion.  Versions
may arrive in any order and more than once, so the stream keeps, for each
document, the newest version seen and what that version adds to the totals.  A
newer one takes the old contribution back, in the year it counted in, before
it adds its own; repeats and late old versions change nothing.

1. The contribution of a change is worked out by built-in functions: its ledger
   day and signed unpaid amount in cents, or nothing for a closed or deleted
   document.
2. ``applyInPandasWithState`` holds a few bytes per document, in one state row
   for each 256 consecutive ids, and emits signed differences.
3. Each batch places the differences in fiscal years, adds them to the totals
   of the batch before and writes the whole result to a folder of its own.  A
   batch repeated after a failure replaces only its own folder.

State and progress live in the checkpoint folder.  A state row has a fixed size
whatever a customer or year holds, so there is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cashbasis.operators.adjustments import AP, AR, TOTAL, signed_balance
from cashbasis.operators.calendar import FiscalCalendar, assign_fiscal_year, prepare_calendar
from cashbasis.settings import Settings
from cashbasis.sources.books import MONEY
from cashbasis.sources.literal import literal_table
from cashbasis.sources.store import read_if_there

#: One change of a document; ``version`` rises with each change of the same document.
CHANGES = T.StructType(
    [
        T.StructField("side", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("doctype", T.StringType()),
        T.StructField("distdate", T.DateType()),
        T.StructField("amount", MONEY),
        T.StructField("paid", MONEY),
        T.StructField("is_open", T.BooleanType()),
    ]
)
TOTALS = f"side string, year_id bigint, items bigint, open_balance {TOTAL}"

#: Consecutive ids that share one state row, so that their changes are compared as arrays.
IDS_PER_GROUP = 256


def balance_differences(changes: DataFrame) -> DataFrame:
    """A stream of signed differences (side, day, items, cents) from a stream of ``CHANGES``."""
    size = IDS_PER_GROUP
    entry = np.dtype([("version", "<i8"), ("cents", "<i8"), ("day", "<i4"), ("counts", "?")])

    def differences(key: tuple[str, int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """What the changes of one group's documents add to, and take back from, the totals."""
        known = np.zeros(size, entry)
        known["version"] = np.iinfo(np.int64).min
        if state.exists:
            known = np.frombuffer(state.get[0], entry)
        newest = known.copy()
        for batch in batches:
            batch = batch.sort_values("version").drop_duplicates("place", keep="last")
            batch = batch[batch["version"].to_numpy() > newest["version"][batch["place"]]]
            for name in entry.names:
                newest[name][batch["place"]] = batch[name]
        changed = newest["version"] > known["version"]
        if not changed.any():
            return
        state.update((newest.tobytes(),))
        for rows, sign in ((known, -1), (newest, 1)):
            rows = rows[changed & rows["counts"]]
            if len(rows):
                yield pd.DataFrame({"side": key[0], "day": rows["day"], "items": sign, "cents": sign * rows["cents"]})

    balance = F.when(F.col("side") == AR.name, signed_balance(AR)).otherwise(signed_balance(AP))
    counts = ~F.coalesce("deleted", F.lit(False)) & F.coalesce("is_open", F.lit(False)) & F.col("distdate").isNotNull()
    valued = changes.select(
        "side", F.floor(F.col("id") / size).alias("group"), F.pmod("id", F.lit(size)).cast("int").alias("place"),
        "version", F.coalesce((balance * 100).cast("bigint"), F.lit(0)).alias("cents"),
        F.coalesce(F.unix_date("distdate"), F.lit(0)).alias("day"), counts.alias("counts"),
    )
    return valued.groupBy("side", "group").applyInPandasWithState(
        differences, "side string, day int, items bigint, cents bigint", "documents binary", "append",
        GroupStateTimeout.NoTimeout,
    )


def _newest(spark: SparkSession, result_path: str, before: int | None = None) -> DataFrame:
    batches = read_if_there(spark, result_path, f"{TOTALS}, batch bigint")
    if batches is None:
        return literal_table(spark, [], T.StructType.fromDDL(TOTALS))
    if before is not None:
        batches = batches.filter(F.col("batch") < before)
    newest = batches.agg(F.max("batch")).first()[0]
    return batches.filter(F.col("batch") == F.lit(newest)).drop("batch")


def current_balances(spark: SparkSession, result_path: str) -> DataFrame:
    """Items and open balance per side and year after the newest batch; years without open items have no row."""
    return _newest(spark, result_path).filter("items > 0")


def _add_batch(differences: DataFrame, batch_id: int, years: FiscalCalendar, result_path: str) -> None:
    spark = differences.sparkSession
    dated = differences.select("side", F.date_from_unix_date("day").alias("day"), "items", "cents")
    changed = assign_fiscal_year(dated, "day", years).select(
        "side", "year_id", "items", (F.col("cents").cast("decimal(20,0)") / 100).cast(TOTAL).alias("open_balance")
    )
    totals = _newest(spark, result_path, before=batch_id).unionByName(changed).groupBy("side", "year_id").agg(
        F.sum("items").alias("items"), F.sum("open_balance").cast(TOTAL).alias("open_balance")
    )
    # Two rows per fiscal year at most.
    totals.coalesce(1).write.mode("overwrite").parquet(f"{result_path}/batch={batch_id}")


def keep_open_balances(
    changes: DataFrame, fiscal_years: DataFrame, settings: Settings, checkpoint_path: str, result_path: str
) -> DataFrame:
    """Apply every change available now and return the totals.

    A later call with the same paths resumes behind the last change applied.
    """
    years = prepare_calendar(fiscal_years, settings)
    query = (
        balance_differences(changes)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, batch_id: _add_batch(batch, batch_id, years, result_path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_balances(fiscal_years.sparkSession, result_path)
