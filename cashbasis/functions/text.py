"""Column expressions for the audit text and the adjustment document numbers.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Document numbers of cash-basis adjustments start with this text, followed by
# the calendar year of the fiscal year's end, a hyphen and a three-digit counter.
DOC_PREFIX = "CSHACC-"

# Length of "CSHACC-" plus a four-digit year.
PREFIX_LENGTH = len(DOC_PREFIX) + 4

# Header placed before the document lines of an adjustment's notes:
# two newlines, "Document Details:", a newline, 45 hyphens and a newline.
DETAIL_HEADER = "\n\nDocument Details:\n" + "-" * 45 + "\n"

# Notes of a reversing journal: this text followed by the reversed number.
REVERSAL_NOTE = "Reversing Cash Accounting Entries: "


def money(amount: Column) -> Column:
    """Two decimals, comma-grouped thousands, leading minus: ``-1,250.00``.

    The amounts printed already carry exactly two decimals, so no rounding
    takes place; ``format_number`` formats decimals exactly.
    """
    return F.format_number(amount, 2)


def iso_date(day: Column) -> Column:
    """A date as ``YYYY-MM-DD``."""
    return F.date_format(day, "yyyy-MM-dd")


def doc_prefix(end_date: Column) -> Column:
    """``CSHACC-<calendar year of the fiscal year's end>``."""
    return F.concat(F.lit(DOC_PREFIX), F.lpad(F.year(end_date).cast("string"), 4, "0"))


def counter_text(n: Column) -> Column:
    """The last three characters of ``'000'`` followed by ``n``.

    Only ``n`` modulo 1000 decides them, so very long counters never overflow.
    """
    return F.lpad((F.pmod(n, F.lit(1000))).cast("string"), 3, "0")


def trailing_counter(docnumber: Column) -> Column:
    """Final ASCII digits after the last hyphen, modulo 1000; 0 without them.

    ``\\z`` anchors at the very end, so a trailing newline does not count as
    the end of the number.
    """
    digits = F.regexp_extract(docnumber, r"-([0-9]+)\z", 1)
    last3 = F.substring(digits, -3, 3)
    return F.coalesce(F.nullif(last3, F.lit("")).cast("int"), F.lit(0))
