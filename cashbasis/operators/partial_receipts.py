"""Credit memos that are the unapplied rest of a partly applied receipt.

The close guard finds a credit memo that holds a whole unapplied receipt.  If
part of the receipt was applied to documents, the memo holds only the rest and
its amount matches no receipt.  Here a memo is explained as its customer's
receipt of that day less some of the customer's payments of that day.

Plan shape: receipts meet open memos on customer and day, which leaves few
candidates.  These and the payments are gathered in one row per customer and
day, so a busy day's payments are there once, not once per memo.  Which of them
add up is then found inside the task.
"""

from __future__ import annotations

import bisect
import math
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cashbasis.operators.adjustments import AR, TOTAL
from cashbasis.sources.books import Books

#: How many small amounts are tried first for what large amounts leave open.
FIRST_TRIED = 32

#: Sums of equal amounts, each with the positions of those amounts.
Bundles = list[tuple[int, list[int]]]


def adding_up(total: int, amounts: list[int]) -> list[int] | None:
    """Positions of one or more of the positive ``amounts`` that add up to the positive ``total``; None if none do."""
    return adding_up_to_each([total], amounts)[total]


def adding_up_to_each(totals: Iterable[int], amounts: list[int]) -> dict[int, list[int] | None]:
    """``adding_up`` for several totals of the same amounts."""
    whole, step, bundles, found = sum(amounts), math.gcd(*amounts), _bundles(amounts), {}
    for total in set(totals):
        spare = whole - total
        if spare < 0 or total % step:
            found[total] = None
        elif spare < total // 8:  # few amounts are left out: look for those
            left_out = _fill(spare, bundles)
            found[total] = None if left_out is None else sorted(set(range(len(amounts))).difference(left_out))
        else:
            found[total] = _fill(total, bundles)
    return found


def _bundles(amounts: list[int]) -> Bundles:
    """Bundles of 1, 2, 4, ... equal amounts, smallest sum first; they give any number of each amount."""
    equal = defaultdict(list)
    for position, amount in enumerate(amounts):
        equal[amount].append(position)
    bundles = []
    for amount, positions in equal.items():
        start, size = 0, 1
        while start < len(positions):
            bundle = positions[start : start + size]
            bundles.append((amount * len(bundle), bundle))
            start, size = start + size, 2 * size
    return sorted(bundles)


def _fill(total: int, bundles: Bundles) -> list[int] | None:
    """Positions of the bundles that add up to ``total``; None if none do.

    Large bundles fill most of the total, and the smallest ones are searched for
    an exact rest.  If they have none, twice as many are searched, in the end all
    of them, so no combination is missed.
    """
    fitting = bundles[: bisect.bisect_right(bundles, total, key=lambda bundle: bundle[0])]
    tried = FIRST_TRIED
    while True:
        small, large = fitting[:tried], fitting[tried:]
        middle = sum(amount for amount, _ in small) // 2
        rest, chosen = total, []
        for amount, positions in reversed(large):
            if rest - large[0][0] < middle:
                break
            if rest - amount >= middle:
                rest -= amount
                chosen += positions
        exact = _exactly(rest, small)
        if exact is not None:
            return chosen + exact
        if not large:
            return None
        tried *= 2


def _exactly(total: int, bundles: Bundles) -> list[int] | None:
    """What ``_fill`` finds, by all sums of the bundles.

    Sums are bits of one large number.  The sums of one half of the bundles meet
    what the other half leaves of the total; each half is then solved by itself,
    so only two such numbers are held at a time.
    """
    if not total:
        return []
    if total > sum(amount for amount, _ in bundles):
        return None
    if len(bundles) == 1:
        return bundles[0][1] if bundles[0][0] == total else None
    one, other = bundles[: len(bundles) // 2], bundles[len(bundles) // 2 :]
    sums, up_to_total, left = 1, (2 << total) - 1, 1 << total
    for amount, _ in one:
        sums |= sums << amount & up_to_total
    for amount, _ in other:
        left |= left >> amount
    both = sums & left
    if not both:
        return None
    part = (both & -both).bit_length() - 1
    return _exactly(part, one) + _exactly(total - part, other)


@F.udf(T.ArrayType(T.ArrayType(T.LongType())), useArrow=True)
def _fitting_ids(totals, amounts, ids):
    """For each of a day's totals: the ids of payments that add up to it, or null."""
    totals, ids = [int(t) for t in totals], [int(i) for i in ids]
    chosen = adding_up_to_each(totals, [int(a) for a in amounts])
    return [None if chosen[t] is None else [ids[i] for i in chosen[t]] for t in totals]


def _cents(money: Column) -> Column:
    return (money * 100).cast("bigint")


def partly_applied_receipts(books: Books, receipts: DataFrame) -> DataFrame:
    """Open credit memos explained as a receipt less some of its applications.

    ``receipts`` has receipt_id, cust_id, distdate and amount, the whole money
    received.  One row per memo and receipt of the same customer and day:
    ``applied`` is the part of the receipt that the payments ``application_ids``
    used up.  Several choices of payments may fit; one is given.  A customer's
    payments of one day are looked at together, however many they are.
    """
    memos = books.ar_items.filter((F.col("is_open") == F.lit(True)) & (F.col("doctype") == "C"))
    candidates = (
        memos.select("id", "cust_id", "distdate", F.col("amount").alias("_rest"))
        .join(receipts.select("receipt_id", "cust_id", "distdate", "amount"), ["cust_id", "distdate"])
        .withColumn("applied", (F.col("amount") - F.col("_rest")).cast(TOTAL))
        .filter(F.col("applied") > 0)
        .select("cust_id", "distdate", F.struct("id", "receipt_id", "applied").alias("_candidate"))
    )
    paid = books.applications_once(
        AR.applications, "source_doctype", "target_id", "target_paid", "postdate", "reversed"
    ).filter((F.col("reversed") == F.lit(False)) & (F.col("source_doctype") == "K") & (F.col("target_paid") > 0))
    targets = books.ar_items.select(F.col("id").alias("target_id"), "cust_id")
    payments = paid.withColumnRenamed("id", "_application").join(targets, "target_id").select(
        "cust_id", F.col("postdate").alias("distdate"),
        F.struct(_cents(F.col("target_paid")).alias("cents"), "_application").alias("_payment"),
    )
    days = (
        candidates.unionByName(payments, allowMissingColumns=True)
        .groupBy("cust_id", "distdate")
        .agg(F.collect_list("_candidate").alias("_candidates"), F.collect_list("_payment").alias("_payments"))
        .filter((F.size("_candidates") > 0) & (F.size("_payments") > 0))
    )
    totals = F.transform("_candidates", lambda c: _cents(c["applied"]))
    fitting = _fitting_ids(totals, F.col("_payments.cents"), F.col("_payments._application"))
    return (
        days.select("_candidates", fitting.alias("application_ids"))
        .select(F.explode(F.arrays_zip("_candidates", "application_ids")).alias("_found"))
        .select("_found._candidates.*", "_found.application_ids")
        .filter("application_ids is not null")
    )
