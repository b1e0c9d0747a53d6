"""Reading the books: the eight subledger, ledger and calendar tables.

Each table is read with a fixed schema.  The stored schema is checked first
(from the Parquet footers, no data is read), so a missing table, a missing
column or a column of another type fails the job before any work is done.
Money stays ``DECIMAL(18,2)`` throughout.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cashbasis.settings import SchemaError

MONEY = T.DecimalType(18, 2)

_L, _I, _S, _D, _B = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "fiscal_years": _schema(("year_id", _L), ("start_date", _D), ("end_date", _D), ("closed", _B)),
    "periods": _schema(("period_id", _L), ("year_id", _L), ("end_date", _D), ("closed", _B)),
    "ar_items": _schema(
        ("id", _L), ("cust_id", _L), ("doctype", _S), ("docnumber", _S), ("docdate", _D),
        ("distdate", _D), ("amount", MONEY), ("paid", MONEY), ("is_open", _B), ("notes", _S),
    ),
    "ap_items": _schema(
        ("id", _L), ("vend_id", _L), ("doctype", _S), ("docnumber", _S), ("docdate", _D),
        ("distdate", _D), ("amount", MONEY), ("paid", MONEY), ("is_open", _B),
    ),
    "ar_applications": _schema(
        ("id", _L), ("source_doctype", _S), ("source_docnumber", _S), ("source_id", _L),
        ("target_id", _L), ("target_doctype", _S), ("target_docnumber", _S),
        ("target_paid", MONEY), ("distdate", _D), ("postdate", _D), ("reversed", _B),
    ),
    "ap_applications": _schema(
        ("id", _L), ("source_doctype", _S), ("source_docnumber", _S), ("source_id", _L),
        ("target_id", _L), ("target_doctype", _S), ("target_docnumber", _S),
        ("target_paid", MONEY), ("postdate", _D), ("reversed", _B),
    ),
    "cash_receipts": _schema(
        ("receipt_id", _L), ("cust_id", _L), ("distdate", _D), ("fundstype", _S),
        ("docnumber", _S), ("amount", MONEY), ("is_void", _B),
    ),
    "ledger": _schema(
        ("sequence", _L), ("docnumber", _S), ("line_no", _I), ("source", _S), ("doctype", _S),
        ("account_id", _L), ("amount", MONEY), ("distdate", _D), ("notes", _S),
    ),
}

TABLES = tuple(SCHEMAS)

# The column whose exact sum the load report shows for each table.
AMOUNT_COLUMNS = {
    "ar_items": "amount",
    "ap_items": "amount",
    "cash_receipts": "amount",
    "ledger": "amount",
    "ar_applications": "target_paid",
    "ap_applications": "target_paid",
}


@dataclass(frozen=True)
class Books:
    """The eight book tables as DataFrames with their documented schemas."""

    fiscal_years: DataFrame
    periods: DataFrame
    ar_items: DataFrame
    ap_items: DataFrame
    ar_applications: DataFrame
    ap_applications: DataFrame
    cash_receipts: DataFrame
    ledger: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def applications_once(self, name: str, *columns: str) -> DataFrame:
        """``id`` and the named columns (default: all) of an application table, one row per id.

        Rows repeated under one id are delivered copies, equal in every column,
        so a ``distinct`` keeps one of each; it drops copies map side first, and
        Spark moves later filters below it.  ``table`` has the rows as delivered.
        """
        rows = self.table(name)
        return (rows.select("id", *columns) if columns else rows).distinct()

    def with_tables(self, **tables: DataFrame) -> "Books":
        return replace(self, **tables)


def table_path(source: str, name: str) -> str:
    """Location of one table inside a books folder (``<source>/<name>.parquet``)."""
    return os.path.join(source, f"{name}.parquet")


def check_schema(name: str, stored: T.StructType) -> None:
    """Fail unless every documented column is stored with the documented type."""
    have = {f.name: f.dataType for f in stored.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in have:
            raise SchemaError(f"table {name} has no column {field.name}")
        if have[field.name] != field.dataType:
            raise SchemaError(
                f"column {name}.{field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one book table from Parquet, validating and fixing its schema."""
    try:
        stored = spark.read.parquet(path)
    except Exception as exc:  # the analyzer reports a missing path as an AnalysisException
        raise SchemaError(f"table {name} cannot be read at {path}: {exc}") from exc
    check_schema(name, stored.schema)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_books(spark: SparkSession, source: str) -> Books:
    """Read the eight tables of a books folder with fixed names and types.

    Reading a stored schema is a small Spark job per table; the eight run
    concurrently.
    """
    with ThreadPoolExecutor(max_workers=len(TABLES)) as pool:
        futures = {name: pool.submit(read_table, spark, table_path(source, name), name) for name in TABLES}
        return Books(**{name: future.result() for name, future in futures.items()})


def load_report(books: Books) -> DataFrame:
    """One row per table: rows read, distinct keys and the exact money total."""
    parts = []
    for name in TABLES:
        df = books.table(name)
        key = SCHEMAS[name].fields[0].name
        money = AMOUNT_COLUMNS.get(name)
        total = F.sum(F.col(money)) if money else F.lit(None)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.col(key)).alias("keys"),
                total.cast("decimal(38,2)").alias("amount_total"),
            ).select(F.lit(name).alias("table_name"), "rows", "keys", "amount_total")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
