"""SQL expressions for monetary amounts and annuities."""

from __future__ import annotations

from bankstrata.model.columns import MONEY, MONEY_TOTAL


def to_money(expression: str) -> str:
    """Cast to the money type, rounding half away from zero to whole cents; null on overflow."""
    return f"try_cast({expression} AS {MONEY})"


def total(amount: str, where: str = "true") -> str:
    """Compute the exact sum of `amount` over rows matching `where`, or 0 if there are no values."""
    return f"CAST(coalesce(sum(if({where}, {amount}, NULL)), 0) AS {MONEY_TOTAL})"


def monthly_rate(annual_rate_pct: str) -> str:
    return f"(CAST({annual_rate_pct} AS double) / 1200)"


def annuity_factor(annual_rate_pct: str, term_months: str) -> str:
    """Compute the present value of a monthly payment of 1; null unless rate and term are positive."""
    rate = monthly_rate(annual_rate_pct)
    factor = f"(1 - pow(1 + {rate}, -CAST({term_months} AS double))) / {rate}"
    return f"CASE WHEN {annual_rate_pct} > 0 AND {term_months} > 0 THEN {factor} END"


def annuity_payment(principal: str, annual_rate_pct: str, term_months: str) -> str:
    """Compute the fixed monthly payment that repays `principal`."""
    return f"({principal} / {annuity_factor(annual_rate_pct, term_months)})"


def annuity_principal(payment: str, annual_rate_pct: str, term_months: str) -> str:
    """Compute the principal repaid by a fixed monthly `payment`."""
    return f"({payment} * {annuity_factor(annual_rate_pct, term_months)})"
