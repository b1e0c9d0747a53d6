"""Adjustment numbering and the journal a reversal would undo, for a year ending in 2018."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cashbasis.operators import numbering
from cashbasis.sources.books import SCHEMAS

CASES = [
    ("", "001", None),
    ("CSHACC-2018-001:10", "002", 10),
    ("CSHACC-2018-001:10 CSHACC-2018-001:11", "002", None),
    ("CSHACC-2018-001:10 CSHACC-2018-002:12 CSHACC-2018-002:13", "003", None),
    ("CSHACC-2017-005:10", "001", None),
    ("CSHACC-2018-999:10", "000", 10),
    ("CSHACC-2018-999:10 CSHACC-2018-999:11 CSHACC-2018-000:12", "000", None),
    ("cshacc-2018-004:10", "005", None),
    ("CSHACC-2018-001:10 CSHACC-2018-X:12", "001", None),
]


def _ledger(spark, spec: str):
    rows = []
    for pair in spec.split():
        doc, seq = pair.split(":")
        for line in (1, 2):
            amount = Decimal("10.00") if line == 1 else Decimal("-10.00")
            rows.append((int(seq), doc, line, "G/L", "JE", 1000 + line, amount, dt.date(2018, 12, 31), None))
    return spark.createDataFrame(rows, SCHEMAS["ledger"])


def _years(spark):
    return spark.createDataFrame([(1, dt.date(2018, 1, 1), dt.date(2018, 12, 31), False)], SCHEMAS["fiscal_years"])


@pytest.mark.parametrize("spec,next_suffix,to_reverse", CASES)
def test_numbering_cases(spark, spec, next_suffix, to_reverse):
    ledger, years = _ledger(spark, spec), _years(spark)
    nxt = numbering.next_doc_numbers(ledger, years).first()
    assert nxt.prefix == "CSHACC-2018"
    assert nxt.next_docnumber == f"CSHACC-2018-{next_suffix}"
    active = numbering.active_adjustments(ledger, years).collect()
    assert [r.sequence for r in active] == ([] if to_reverse is None else [to_reverse])


def test_long_counter_and_trailing_newline(spark):
    years = _years(spark)
    ledger = _ledger(spark, "CSHACC-2018-00000000000000000000041:5")
    assert numbering.next_doc_numbers(ledger, years).first().next_docnumber == "CSHACC-2018-042"
    rows = [(5, "CSHACC-2018-007\n", 1, "G/L", "JE", 1, Decimal("0.00"), dt.date(2018, 12, 31), None)]
    ledger = spark.createDataFrame(rows, SCHEMAS["ledger"])
    assert numbering.next_doc_numbers(ledger, years).first().next_docnumber == "CSHACC-2018-001"


def test_latest_rebuilds_from_last_three_characters(spark):
    years = _years(spark)
    ledger = _ledger(spark, "CSHACC-2018-001:10 CSHACC-2018-X:12")
    assert numbering.latest_adjustments(ledger, years).first().latest_docnumber == "CSHACC-2018-8-X"


def test_history_and_balance(spark):
    ledger = _ledger(spark, "CSHACC-2018-001:10 cshacc-2018-002:11 JE-1:12")
    history = {r.sequence: r for r in numbering.adjustment_history(ledger).collect()}
    assert set(history) == {10, 11}
    assert history[10].lines == 2 and history[10].net == 0 and not history[10].is_reversal
    assert numbering.unbalanced_journals(ledger).count() == 0
