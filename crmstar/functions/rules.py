"""Row-level business rules for CRM deals, as Spark Column expressions.

Every rule is defined once here and used by the loaders, the deal view and
the reports, so a flag means the same thing everywhere. All rules are built-in
Spark expressions: they stay inside whole-stage code generation and never call
Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status labels that mark a closed deal as won, and as lost.
WON_STATUSES = ("Closed Won", "Won", "Closed Deal")
LOST_STATUSES = ("Closed Lost", "Lost", "Churned Customer")

# Risk levels by probability: at least 75 is confident, at least 50 moderate.
HIGH_CONFIDENCE_FROM = 75
MODERATE_FROM = 50
RISK_LEVELS = ("High Confidence", "Moderate", "High Risk")

# Probability buckets as (low, high, label), bounds inclusive; anything that
# falls in none of them (fractions in the gaps, out-of-range values, null)
# lands in the last label.
PROBABILITY_BUCKETS = ((0, 25, "0-25%"), (26, 50, "26-50%"), (51, 75, "51-75%"))
OTHER_BUCKET = "76-100%"

# Longest label a dimension accepts: org size 50 characters, the others 100.
ORG_SIZE_MAX_LENGTH = 50
LABEL_MAX_LENGTH = 100

# The report window of the dashboard: leads acquired in calendar 2024.
REPORT_FROM = date(2024, 1, 1)
REPORT_TO = date(2024, 12, 31)

# Placeholders the match-back uses for missing close dates and numbers.
MATCH_NULL_DATE = date(1900, 1, 1)
MATCH_NULL_NUMBER = Decimal(0)


@dataclass(frozen=True)
class Rules:
    """The business constants as one value, so callers can vary them."""

    won_statuses: tuple[str, ...] = WON_STATUSES
    lost_statuses: tuple[str, ...] = LOST_STATUSES
    high_confidence_from: int = HIGH_CONFIDENCE_FROM
    moderate_from: int = MODERATE_FROM
    report_from: date = REPORT_FROM
    report_to: date = REPORT_TO


DEFAULT_RULES = Rules()


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_key(label: Column | str) -> Column:
    """Matching key of a label: trailing spaces removed, then lower-cased.

    Leading spaces are kept, so ' SaaS' and 'SaaS' are different labels.
    """
    return F.lower(F.rtrim(col(label)))


def label_in(label: Column | str, values: tuple[str, ...] | list[str]) -> Column:
    """Label equals one of values, ignoring case and trailing spaces."""
    return label_key(label).isin([v.rstrip(" ").lower() for v in values])


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def is_won(status: Column | str, actual_close: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Has a close date and a won status label; never null."""
    return _false_if_null(col(actual_close).isNotNull() & label_in(status, rules.won_statuses))


def is_lost(status: Column | str, actual_close: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Has a close date and a lost status label; never null."""
    return _false_if_null(col(actual_close).isNotNull() & label_in(status, rules.lost_statuses))


def is_open(actual_close: Column | str) -> Column:
    """Has no close date, whatever the status label says."""
    return col(actual_close).isNull()


def expected_value(value: Column | str, probability: Column | str) -> Column:
    """value x probability / 100, exact as decimal(27,6); null if either is null."""
    return col(value) * col(probability) * F.lit(Decimal("0.01"))


def stored_expected_value(value: Column | str, probability: Column | str) -> Column:
    """Expected value rounded half away from zero to cents, as the forecast fact stores it."""
    return expected_value(value, probability).cast("decimal(18,2)")


def risk_level(probability: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """'High Confidence' from 75, 'Moderate' from 50, else (null included) 'High Risk'."""
    p = col(probability)
    return (
        F.when(p >= rules.high_confidence_from, F.lit(RISK_LEVELS[0]))
        .when(p >= rules.moderate_from, F.lit(RISK_LEVELS[1]))
        .otherwise(F.lit(RISK_LEVELS[2]))
    )


def probability_bucket(probability: Column | str) -> Column:
    """Bucket label; gaps such as 25.50, out-of-range values and null fall in '76-100%'."""
    p = col(probability)
    out = None
    for low, high, label in PROBABILITY_BUCKETS:
        cond = p.between(low, high)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(OTHER_BUCKET))


def is_late(actual_close: Column | str, expected_close: Column | str) -> Column:
    """Both close dates exist and the actual one is later; an open deal is never late."""
    return _false_if_null(col(actual_close) > col(expected_close))


def days_to_close(lead_date: Column | str, actual_close: Column | str) -> Column:
    """Calendar days from lead to close; may be negative, null if a date is missing."""
    return F.datediff(col(actual_close), col(lead_date))


def is_closed(won: Column | str, lost: Column | str) -> Column:
    """Won or lost. Not the negation of open: a close date with another status is neither."""
    return col(won) | col(lost)


def is_high_probability(probability: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Probability at least 75; null never qualifies."""
    return _false_if_null(col(probability) >= rules.high_confidence_from)


def is_high_risk(probability: Column | str, late: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Probability below 50 or late, closed deals included; null probability alone is not."""
    return _false_if_null(col(probability) < rules.moderate_from) | col(late)


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(col(d), "month")


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(col(d), "week")


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """100 x numerator / denominator, rounded half away from zero to 2 decimals.

    Null when the denominator is 0. The division is exact decimal arithmetic
    (scale 14), so the rounding matches exact rational rounding for any
    denominator below 10^12.
    """
    n = col(numerator).cast("decimal(20,0)")
    d = col(denominator).cast("decimal(20,0)")
    return F.try_divide(n * F.lit(Decimal(100)), d).cast("decimal(10,2)")


def round_average(avg: Column, precision: int, scale: int = 6) -> Column:
    """Keep an average to its decimal places, rounded half up."""
    return avg.cast(f"decimal({precision},{scale})")
