"""The company's year-end runbook: its settings and the years each job touches.

``COMPANY`` holds the cash-basis settings kept with these books: the
conversion is on, fiscal year 3 is the first cash-basis year, and the
adjustments post to AR 1190, revenue 4990, AP 2190 and expense 6990.

The year lists say which fiscal years the standard runs of the jobs in
``cashbasis.plans.jobs`` act on.  Change them here, not in the jobs.
"""

from __future__ import annotations

import datetime as dt

from cashbasis.settings import Settings

COMPANY = Settings(
    enabled=True,
    first_year_id=3,
    ar_account=1190,
    revenue_account=4990,
    ap_account=2190,
    expense_account=6990,
)

# Open years the year-end close converts and closes.
CLOSE_YEARS = (6, 7, 8, 9, 10)

# Years whose active adjustment the reversal report negates.
REVERSE_YEARS = (3, 4, 5)

# Closed years the reopen job reopens.
REOPEN_YEARS = (4, 5)

# Year used by the close, reopen, close-again rehearsal.
RECLOSE_YEAR = 9

# Years closed one after another by the sequential close.
IN_ORDER_YEARS = (8, 9, 10)

# Date whose open fiscal year is the default first cash-basis year.
FIRST_YEAR_AS_OF = dt.date(2024, 6, 15)

# Closed years whose subledgers were corrected and whose adjustments are posted anew.
RESTATE_YEARS = (3, 4, 5)

# A newly set-up company: only its adjustment accounts are known yet.
NEW_COMPANY = Settings(
    enabled=None, first_year_id=None, ar_account=1195, revenue_account=4995, ap_account=2195, expense_account=6995
)

# The day that company is set up; the open year containing it becomes its first.
SETUP_DAY = dt.date(2021, 9, 15)

# Years whose unpaid documents the collections forecast covers.
FORECAST_YEARS = (8, 9, 10)
