"""The unapplied-cash guard of the year-end close.

Some companies book unapplied customer cash as a credit memo noted
``Unapplied from <fundstype>-<docnumber>``.  Such a memo books to receivables
like any customer credit, so the conversion cannot tell it apart and refuses
to close while one is open.

The match is an equi-join on customer, date, amount and the reference taken
from the note, so a customer with many documents does not form one hot key:
its rows spread over the distinct references.  Only open credit memos whose
note starts with the fixed text reach the join (a prefix filter pushed into
the Parquet scan).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashbasis.settings import UnappliedCashError

NOTE_TEXT = "Unapplied from "

# The reference runs from after the fixed text to the very end of the note,
# trailing blanks and newlines included ((?s) lets '.' match a newline, \z is
# the true end).
_NOTE_PATTERN = r"(?s)^Unapplied from (.+)\z"


def _receipt_key() -> Column:
    return F.concat(F.col("fundstype"), F.lit("-"), F.col("docnumber"))


def unapplied_credit_memos(ar_items: DataFrame, cash_receipts: DataFrame) -> DataFrame:
    """(item id, receipt id) pairs of open credit memos that match a live receipt."""
    memos = ar_items.filter(
        (F.col("is_open") == F.lit(True))
        & (F.col("doctype") == F.lit("C"))
        & F.col("notes").startswith(NOTE_TEXT)
    ).select(
        "id", "cust_id", "distdate", "amount",
        F.regexp_extract(F.col("notes"), _NOTE_PATTERN, 1).alias("_ref"),
    ).filter(F.col("_ref") != F.lit(""))
    receipts = cash_receipts.filter(F.col("is_void") == F.lit(False)).select(
        "receipt_id",
        F.col("cust_id").alias("_cust"),
        F.col("distdate").alias("_date"),
        F.col("amount").alias("_amount"),
        _receipt_key().alias("_key"),
    )
    cond = (
        (memos["cust_id"] == receipts["_cust"])
        & (memos["distdate"] == receipts["_date"])
        & (memos["amount"] == receipts["_amount"])
        & (memos["_ref"] == receipts["_key"])
    )
    return memos.join(receipts, cond, "inner").select("id", "receipt_id")


def check_unapplied_cash(ar_items: DataFrame, cash_receipts: DataFrame) -> None:
    """Abort the close when any open credit memo is really unapplied cash."""
    hits = unapplied_credit_memos(ar_items, cash_receipts)
    if not hits.isEmpty():
        sample = ", ".join(str(r.id) for r in hits.select("id").limit(5).collect())
        raise UnappliedCashError(
            "open credit memos noted as unapplied cash match live receipts "
            f"(items {sample}); apply or reclassify them before closing"
        )


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def unapplied_cash_note_review(ar_items: DataFrame, cash_receipts: DataFrame) -> DataFrame:
    """Credit memos noted as unapplied cash that the guard does not match, with why.

    ``reference`` is the trimmed text after the note's fixed words;
    ``receipts`` counts the customer's receipts carrying that reference.
    """
    stripped = _strip(F.col("notes"))
    noted = ar_items.filter(
        (F.col("doctype") == F.lit("C"))
        & F.lower(stripped).startswith(NOTE_TEXT.lower())
    ).select(
        "id", "cust_id", "is_open", "notes",
        _strip(F.substring(stripped, len(NOTE_TEXT) + 1, 1 << 30)).alias("reference"),
    )
    matched = unapplied_credit_memos(ar_items, cash_receipts).select("id").distinct()
    unmatched = noted.join(matched, "id", "left_anti")
    # The noted memos are few; join them to the receipts first and count per memo,
    # rather than grouping the whole receipts table.
    receipts = cash_receipts.select(
        "receipt_id", F.col("cust_id").alias("_cust"), _receipt_key().alias("_key"), "is_void"
    )
    joined = (
        unmatched.join(
            receipts,
            (unmatched["cust_id"] == receipts["_cust"]) & (unmatched["reference"] == receipts["_key"]),
            "left",
        )
        .groupBy("id", "cust_id", "is_open", "notes", "reference")
        .agg(
            F.count("receipt_id").alias("_receipts"),
            F.count(F.when(F.col("is_void") == F.lit(False), F.lit(1))).alias("_live"),
        )
    )
    count = F.col("_receipts").cast("bigint")
    live = F.col("_live")
    exact_note = F.coalesce(
        F.col("notes") == F.concat(F.lit(NOTE_TEXT), F.col("reference")), F.lit(False)
    )
    reason = (
        F.when(~F.coalesce(F.col("is_open"), F.lit(False)), F.lit("not_open"))
        .when(~exact_note, F.lit("note_text"))
        .when(count == F.lit(0), F.lit("no_receipt"))
        .when(live == F.lit(0), F.lit("void_receipt"))
        .otherwise(F.lit("amount_or_date"))
    )
    return joined.select("id", "cust_id", "reference", count.alias("receipts"), reason.alias("reason"))
