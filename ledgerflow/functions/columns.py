"""Business columns as native Spark expressions.

Each function returns a ``Column``; none runs Python per row, so every rule
stays inside whole-stage generated code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The declared e-mail address pattern. The final anchor is ``\z`` rather than
# ``$`` so a trailing newline does not pass, as in other regex dialects.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

# Spend rules and their edges.
PREMIUM_SPEND = 1000.0  # is_premium: strictly above this
TIER_EDGES = (("Premium", 1000.0), ("Gold", 500.0))  # spend tier, upper edge inclusive
TIER_DEFAULT = "Standard"
SEGMENT_EDGES = (500.0, 1000.0)  # spend segment, lower edge inclusive
SEGMENT_LABELS = ("Basic", "Regular", "Premium")
ORDER_SIZE_LABELS = ("Small", "Medium", "Large")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value)


def band_lower_inclusive(c, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by ascending edges: below edges[0] is labels[0], ... at or above the last
    edge is labels[-1]. NULL stays NULL."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    if list(edges) != sorted(edges):
        raise ValueError("edges must ascend")
    c = _col(c)
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(c < F.lit(edge), label) if expr is None else expr.when(c < F.lit(edge), label)
    return expr.when(c.isNotNull(), labels[-1])


def band_upper_inclusive(c, rules: Sequence[tuple[str, float]], default: str) -> Column:
    """First rule whose bound ``c`` strictly exceeds wins; otherwise (NULL included) ``default``."""
    c = _col(c)
    expr = None
    for label, bound in rules:
        expr = F.when(c > F.lit(bound), label) if expr is None else expr.when(c > F.lit(bound), label)
    return expr.otherwise(default)


def spend_tier(total_spent="total_spent") -> Column:
    """Premium above 1000, Gold above 500, otherwise Standard (NULL spend too)."""
    return band_upper_inclusive(total_spent, TIER_EDGES, TIER_DEFAULT)


def spend_segment(total_spent="total_spent") -> Column:
    """Basic below 500, Regular below 1000, Premium from 1000; NULL stays NULL."""
    return band_lower_inclusive(total_spent, SEGMENT_EDGES, SEGMENT_LABELS)


def order_size(amount="total_amount", low: float = 100.0, high: float = 1000.0) -> Column:
    """Small below ``low``, Medium below ``high``, Large from ``high``; NULL stays NULL."""
    return band_lower_inclusive(amount, (low, high), ORDER_SIZE_LABELS)


def is_premium(total_spent="total_spent", threshold: float = PREMIUM_SPEND) -> Column:
    """True when spend is above the threshold; NULL spend is not premium."""
    return F.coalesce(_col(total_spent) > F.lit(threshold), F.lit(False))


def customer_age(birth_date="birth_date", as_of=None, days_per_year: float = 365.0) -> Column:
    """Whole days from birth to ``as_of`` divided by ``days_per_year`` (a fraction)."""
    ref = F.current_date() if as_of is None else _date_lit(as_of)
    return F.datediff(ref, _col(birth_date)).cast("double") / F.lit(float(days_per_year))


def email_valid(email="email", pattern: str = EMAIL_PATTERN) -> Column:
    """Whole-string match of the address pattern, no trimming; NULL is invalid."""
    return F.coalesce(_col(email).rlike(pattern), F.lit(False))


def phone_standard(phone="phone") -> Column:
    """North American numbers as ``+1`` and ten digits; anything else NULL."""
    digits = F.regexp_replace(_col(phone), r"[^0-9]", "")
    return (
        F.when(F.length(digits) == 10, F.concat(F.lit("+1"), digits))
        .when((F.length(digits) == 11) & digits.startswith("1"), F.concat(F.lit("+"), digits))
    )


def date_parts(ts="order_date", parts: Sequence[str] = ("year", "month", "day")) -> dict[str, Column]:
    """Calendar parts of a date or timestamp, for partition layouts."""
    fns = {"year": F.year, "month": F.month, "day": F.dayofmonth}
    return {p: fns[p](_col(ts)) for p in parts}


def normalized_text(c) -> Column:
    """Trimmed, lower-cased text for case- and space-insensitive matching."""
    return F.lower(F.trim(_col(c)))


def wall_time(value):
    """A date, datetime or ISO text as a timestamp without zone, whatever the session's time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")
