"""Adjustment document numbers and the ledger's adjustment history.

Numbers look like ``CSHACC-<calendar year of the fiscal year end>-<nnn>``.

* A new adjustment continues the greatest existing number with its prefix,
  comparing the prefix case-insensitively (``next_doc_numbers``).
* A reversal looks at numbers with the prefix in exact case and undoes the
  newest one only when exactly one journal carries it (``active_adjustments``).

Both read only the ledger lines whose number starts like an adjustment, and
reduce them to one row per prefix before meeting the (small) year table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashbasis.operators.calendar import year_table
from cashbasis.functions.text import DOC_PREFIX, PREFIX_LENGTH, REVERSAL_NOTE, counter_text, doc_prefix, trailing_counter

TOTAL = "decimal(28,2)"


def _years_with_prefix(years) -> DataFrame:
    return year_table(years).select("year_id", "start_date", "end_date", doc_prefix(F.col("end_date")).alias("prefix"))


def prefix_counters(ledger: DataFrame, years: DataFrame) -> DataFrame:
    """Per year: prefix and ``n``, the counter of the greatest number with that prefix.

    Candidates are numbers whose upper-case form starts with the prefix; the
    greatest is taken in binary order of the stored text.  ``n`` is 0 when there
    is no candidate or it does not end in a hyphen and digits.
    """
    upper_key = F.substring(F.upper(F.col("docnumber")), 1, PREFIX_LENGTH)
    candidates = (
        ledger.select("docnumber")
        .filter(F.substring(F.upper(F.col("docnumber")), 1, len(DOC_PREFIX)) == F.lit(DOC_PREFIX))
        .groupBy(upper_key.alias("prefix"))
        .agg(F.max("docnumber").alias("greatest"))
    )
    return _years_with_prefix(years).join(candidates, "prefix", "left").select(
        "year_id", "start_date", "end_date", "prefix",
        F.when(F.col("greatest").isNull(), F.lit(0)).otherwise(trailing_counter(F.col("greatest"))).alias("n"),
    )


def next_doc_numbers(ledger: DataFrame, years: DataFrame) -> DataFrame:
    """Per year, computed alone: the number the next adjustment would take."""
    c = prefix_counters(ledger, years)
    return c.select(
        "year_id", "prefix",
        F.concat(F.col("prefix"), F.lit("-"), counter_text(F.col("n") + F.lit(1))).alias("next_docnumber"),
    )


def _exact_adjustment_lines(ledger: DataFrame) -> DataFrame:
    # A plain prefix test is pushed into the Parquet scan.
    return ledger.filter(F.col("docnumber").startswith(DOC_PREFIX))


def latest_adjustments(ledger: DataFrame, years: DataFrame) -> DataFrame:
    """Per year: the newest number as a reversal sees it (exact case), or NULL.

    The greatest last three characters among numbers starting with the prefix,
    rebuilt as ``<prefix>-<those three>``.
    """
    latest = (
        _exact_adjustment_lines(ledger)
        .select("docnumber")
        .groupBy(F.substring(F.col("docnumber"), 1, PREFIX_LENGTH).alias("prefix"))
        .agg(F.max(F.substring(F.col("docnumber"), -3, 3)).alias("_suffix"))
    )
    return _years_with_prefix(years).join(latest, "prefix", "left").select(
        "year_id",
        F.when(F.col("_suffix").isNotNull(), F.concat(F.col("prefix"), F.lit("-"), F.col("_suffix")))
        .alias("latest_docnumber"),
    )


def active_adjustments(ledger: DataFrame, years: DataFrame) -> DataFrame:
    """Per year: the one journal a reversal would undo, if exactly one carries the newest number."""
    latest = latest_adjustments(ledger, years).filter(F.col("latest_docnumber").isNotNull())
    lines = _exact_adjustment_lines(ledger).select("docnumber", "sequence")
    carried = (
        latest.join(lines, latest["latest_docnumber"] == lines["docnumber"], "inner")
        .groupBy("year_id", "latest_docnumber")
        .agg(F.count_distinct("sequence").alias("_journals"), F.max("sequence").alias("sequence"))
    )
    return carried.filter(F.col("_journals") == F.lit(1)).select(
        "year_id", F.col("latest_docnumber").alias("docnumber"), "sequence"
    )


def taken_doc_numbers(ledger: DataFrame, years: DataFrame) -> DataFrame:
    """Per year: whether the next number already exists, and whether the prefix is shared."""
    nxt = next_doc_numbers(ledger, years)
    lines = _exact_adjustment_lines(ledger).select("docnumber", "sequence")
    uses = (
        nxt.join(lines, nxt["next_docnumber"] == lines["docnumber"], "inner")
        .groupBy("year_id")
        .agg(F.count_distinct("sequence").alias("uses"))
    )
    years = year_table(years)
    sharing = (
        years.groupBy(F.year("end_date").alias("_cal"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    flags = years.select("year_id", F.year("end_date").alias("_cal")).join(sharing, "_cal").select(
        "year_id", (F.col("_n") > 1).alias("shares_prefix")
    )
    return (
        nxt.join(uses, "year_id", "left")
        .join(flags, "year_id", "left")
        .select(
            "year_id", "next_docnumber",
            F.coalesce(F.col("uses"), F.lit(0)).cast("bigint").alias("uses"),
            (F.coalesce(F.col("uses"), F.lit(0)) > 0).alias("taken"),
            "shares_prefix",
        )
    )


def adjustment_number_gaps(ledger: DataFrame) -> DataFrame:
    """Missing, reused, wrapped and stray adjustment numbers in the ledger.

    * ``missing``: a longest run of numbers of one prefix that no line carries,
      between 001 and the greatest carried one;
    * ``reused``: a number that two or more journals carry, reversals aside;
    * ``wrapped``: a number ending in 000, which follows 999;
    * ``stray``: a number that starts like an adjustment's, in any case, but
      isn't of the form prefix, hyphen and three digits.

    Columns: kind, first_docnumber, last_docnumber, journals.  Only lines
    numbered like adjustments are read past the scan, and they are reduced to
    one row per number before the runs are looked for.
    """
    lines = ledger.filter(F.substring(F.upper(F.col("docnumber")), 1, len(DOC_PREFIX)) == F.lit(DOC_PREFIX))
    journals = lines.groupBy("sequence").agg(
        F.collect_set("docnumber").alias("_numbers"),
        F.coalesce(F.max(F.col("notes").startswith(REVERSAL_NOTE)), F.lit(False)).alias("_reversal"),
    )
    carried = (
        journals.select(F.explode("_numbers").alias("docnumber"), "_reversal")
        .groupBy("docnumber")
        .agg(F.count(F.lit(1)).alias("journals"), F.count(F.when(~F.col("_reversal"), F.lit(1))).alias("_new"))
        .withColumn("_proper", F.col("docnumber").rlike(rf"\A{DOC_PREFIX}[0-9]{{4}}-[0-9]{{3}}\z"))
        .withColumn("_n", F.when(F.col("_proper"), F.substring("docnumber", -3, 3).cast("int")))
    )
    kinds = F.filter(
        F.array(
            F.when(~F.col("_proper"), F.lit("stray")),
            F.when(F.col("_proper") & (F.col("_new") > 1), F.lit("reused")),
            F.when(F.col("_n") == 0, F.lit("wrapped")),
        ),
        lambda kind: kind.isNotNull(),
    )
    odd = carried.select(
        F.explode(kinds).alias("kind"), F.col("docnumber").alias("first_docnumber"),
        F.col("docnumber").alias("last_docnumber"), "journals",
    )
    prefix = F.substring("docnumber", 1, PREFIX_LENGTH)
    previous = F.coalesce(F.lag("_n").over(Window.partitionBy("_prefix").orderBy("_n")), F.lit(0))
    runs = (
        carried.filter("_n > 0")
        .select(prefix.alias("_prefix"), "_n")
        .withColumn("_previous", previous)
        .filter("_n - _previous > 1")
    )
    missing = runs.select(
        F.lit("missing").alias("kind"),
        F.concat("_prefix", F.lit("-"), counter_text(F.col("_previous") + 1)).alias("first_docnumber"),
        F.concat("_prefix", F.lit("-"), counter_text(F.col("_n") - 1)).alias("last_docnumber"),
        F.lit(0).cast("bigint").alias("journals"),
    )
    return missing.unionByName(odd)


def adjustment_history(ledger: DataFrame) -> DataFrame:
    """One row per journal numbered like an adjustment (prefix in any case)."""
    lines = ledger.filter(
        F.substring(F.upper(F.col("docnumber")), 1, len(DOC_PREFIX)) == F.lit(DOC_PREFIX)
    )
    return lines.groupBy("sequence").agg(
        F.min("docnumber").alias("docnumber"),
        F.count(F.lit(1)).alias("lines"),
        F.min("distdate").alias("distdate"),
        F.sum("amount").cast(TOTAL).alias("net"),
        F.coalesce(F.max(F.col("notes").startswith(REVERSAL_NOTE)), F.lit(False)).alias("is_reversal"),
    )


def unbalanced_journals(ledger: DataFrame) -> DataFrame:
    """Journals whose lines, repeated lines included, do not sum to exactly zero."""
    return (
        ledger.groupBy("sequence")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(TOTAL).alias("imbalance"))
        .filter(F.col("imbalance") != F.lit(0))
    )
