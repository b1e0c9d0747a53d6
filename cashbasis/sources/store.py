"""A books folder plus an append-only postings folder.

The base books are never rewritten.  Everything a close or reopen changes is
appended under ``postings``:

``ledger/``        journal lines posted by this library (same schema as the ledger)
``year_status/``   (year_id, closed, step): a fiscal year's closed flag as of a step
``period_status/`` (period_id, closed, step): the same for accounting periods
``staged/``        journals validated and numbered, written before they are posted
``runs/``          (run_id, kind, step, state): which runs finished

Reading the books through a store gives the base ledger plus the posted lines
and the calendar with the newest status of each year and period.  Appends are
the only writes, so a large ledger is never copied, and a run that stopped
part way can be finished from what it staged (see ``plans.closing``).
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cashbasis.sources.books import SCHEMAS, Books, load_books
from cashbasis.sources.literal import literal_table

YEAR_STATUS = T.StructType(
    [
        T.StructField("year_id", T.LongType()),
        T.StructField("closed", T.BooleanType()),
        T.StructField("step", T.LongType()),
    ]
)
PERIOD_STATUS = T.StructType(
    [
        T.StructField("period_id", T.LongType()),
        T.StructField("closed", T.BooleanType()),
        T.StructField("step", T.LongType()),
    ]
)
STAGED = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("year_id", T.LongType()),
    ]
    + list(SCHEMAS["ledger"].fields)
    + [T.StructField("kind", T.StringType()), T.StructField("step", T.LongType())]
)
RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("step", T.LongType()),
        T.StructField("state", T.StringType()),
    ]
)


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: ``spark.checkpoint.dir``.

    Only a local session may do without one: it gets a folder under its
    warehouse directory.  On a cluster each executor would write to its own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work directory, unique to one run."""
    return shared_work_dir(spark).rstrip("/") + f"/{label}-{uuid.uuid4().hex}"


def read_if_there(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such folder.

    Any other error (no permission, no connection) is raised: taking it for an
    empty table would post journals twice.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


@dataclass(frozen=True)
class BookStore:
    """Books read from ``source``; postings appended under ``postings``."""

    source: str
    postings: str
    _base: dict = field(default_factory=dict, init=False, repr=False, compare=False, hash=False)

    def base_books(self, spark: SparkSession) -> Books:
        """The base books, read (and their schemas checked) once per store.

        The base folder is never written by the store, so its tables can be
        reused by every step of a run.
        """
        if "books" not in self._base:
            self._base["books"] = load_books(spark, self.source)
        return self._base["books"]

    def path(self, name: str) -> str:
        return os.path.join(self.postings, name)

    def read_or_none(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame | None:
        return read_if_there(spark, self.path(name), schema)

    def _read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        df = self.read_or_none(spark, name, schema)
        return df if df is not None else literal_table(spark, [], schema)

    def posted_ledger(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "ledger", SCHEMAS["ledger"])

    def year_status(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "year_status", YEAR_STATUS)

    def period_status(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "period_status", PERIOD_STATUS)

    def staged(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "staged", STAGED)

    def runs(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "runs", RUNS)

    def load(self, spark: SparkSession) -> Books:
        """The books as they stand after every posting in this store."""
        base = self.base_books(spark)
        ledger, years = base.ledger, base.fiscal_years
        posted = self.read_or_none(spark, "ledger", SCHEMAS["ledger"])
        if posted is not None:
            ledger = ledger.unionByName(posted)
        year_status = self.read_or_none(spark, "year_status", YEAR_STATUS)
        if year_status is not None:
            years = _apply_status(years, year_status, "year_id")
        return base.with_tables(ledger=ledger, fiscal_years=years, periods=self.periods(spark))

    def periods(self, spark: SparkSession, before_step: int | None = None) -> DataFrame:
        """The accounting periods with their newest status, or that from before a step."""
        periods = self.base_books(spark).periods
        status = self.read_or_none(spark, "period_status", PERIOD_STATUS)
        if status is None:
            return periods
        if before_step is not None:
            status = status.filter(F.col("step") < F.lit(before_step))
        return _apply_status(periods, status, "period_id")

    def next_step(self, spark: SparkSession) -> int:
        """One more than the greatest step of any staged run."""
        staged = self.read_or_none(spark, "staged", STAGED)
        if staged is None:
            return 1
        # Every status change and run record carries the step of a staged run.
        top = staged.agg(F.max("step")).first()[0]
        return int(top or 0) + 1


def _apply_status(table: DataFrame, status: DataFrame, key: str) -> DataFrame:
    """Overlay the newest recorded ``closed`` flag per key onto a calendar table.

    A close opens a period for posting and closes it again in one step, so of
    two flags of the same step the closed one is the newer.
    """
    newest = (
        status.withColumn(
            "_rank", F.row_number().over(Window.partitionBy(key).orderBy(F.desc("step"), F.desc("closed")))
        )
        .filter(F.col("_rank") == 1)
        .select(F.col(key), F.col("closed").alias("_closed"))
    )
    cols = [F.coalesce(F.col("_closed"), F.col("closed")).alias("closed") if c == "closed" else F.col(c)
            for c in table.columns]
    return table.join(newest, key, "left").select(*cols)
