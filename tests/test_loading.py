"""Reading the books: fixed schemas, and failures before any work is done."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from books_fixture import SETTINGS, make_books, periods, write_books
from cashbasis.plans.adjustment import cash_basis_adjustment
from cashbasis.settings import MissingPeriodError, SchemaError
from cashbasis.sources.books import load_books, load_report


def test_load_report_counts_rows_keys_and_money(spark, scratch):
    folder = write_books(spark, os.path.join(scratch, "books"))
    rows = {r.table_name: r for r in load_report(load_books(spark, folder)).collect()}
    assert rows["ar_applications"].rows == 9 and rows["ar_applications"].keys == 9
    assert str(rows["ap_items"].amount_total) == "1750.00"
    assert rows["fiscal_years"].amount_total is None


def test_missing_table_fails(spark, scratch):
    folder = write_books(spark, os.path.join(scratch, "books"), skip=("ledger",))
    with pytest.raises(SchemaError, match="ledger"):
        load_books(spark, folder)


def test_missing_column_and_wrong_type_fail(spark, scratch):
    folder = os.path.join(scratch, "books")
    write_books(spark, folder)
    items = spark.read.parquet(os.path.join(folder, "ar_items.parquet"))
    items.drop("paid").write.parquet(os.path.join(scratch, "no_paid"))
    items.withColumn("amount", F.col("amount").cast("double")).write.parquet(os.path.join(scratch, "double"))

    from cashbasis.sources.books import read_table

    with pytest.raises(SchemaError, match="no column paid"):
        read_table(spark, os.path.join(scratch, "no_paid"), "ar_items")
    with pytest.raises(SchemaError, match="amount is double"):
        read_table(spark, os.path.join(scratch, "double"), "ar_items")


def test_year_with_lines_but_no_period_fails(spark):
    books = make_books(spark, periods=[p for p in periods() if p[1] != 3])
    with pytest.raises(MissingPeriodError):
        cash_basis_adjustment(books, SETTINGS, [3])
