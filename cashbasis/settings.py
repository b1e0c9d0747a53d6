"""Job settings for the cash-basis conversion.

The conversion is driven by six values that a company keeps with its books:
whether the conversion is on, the first fiscal year it applies to, and the
four adjustment accounts the year-end journal posts to.
"""

from __future__ import annotations

from dataclasses import dataclass

# Account id used by the books for "no account configured".
UNSET_ACCOUNT = -1


@dataclass(frozen=True)
class Settings:
    """Cash-basis settings.

    ``first_year_id`` names the fiscal year from which on the conversion runs;
    every year starting on or after that year's start is eligible.  Accounts
    left at ``UNSET_ACCOUNT`` (or ``None``) make a close fail as soon as a
    journal line would need them.
    """

    enabled: bool | None = True
    first_year_id: int | None = None
    ar_account: int | None = UNSET_ACCOUNT
    revenue_account: int | None = UNSET_ACCOUNT
    ap_account: int | None = UNSET_ACCOUNT
    expense_account: int | None = UNSET_ACCOUNT

    def account_is_set(self, account: int | None) -> bool:
        return account is not None and account != UNSET_ACCOUNT


class CashBasisError(RuntimeError):
    """Raised when a check of the conversion fails; nothing has been written."""


class UnappliedCashError(CashBasisError):
    """Open credit memos that are really unapplied customer cash block a close."""


class MissingPeriodError(CashBasisError):
    """A year that gets journal lines has no accounting period to post in."""


class UnsetAccountError(CashBasisError):
    """A journal line needs an adjustment account that is not configured."""


class PostingError(CashBasisError):
    """A journal cannot be posted: it does not balance or its number is taken."""


class SchemaError(CashBasisError):
    """A book table is missing, lacks a column or has a column of another type."""
