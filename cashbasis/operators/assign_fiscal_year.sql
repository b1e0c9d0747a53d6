-- Every receivable with each fiscal year containing its ledger date.
SELECT i.id, y.year_id FROM ar_items i JOIN fiscal_years y ON i.distdate BETWEEN y.start_date AND y.end_date
