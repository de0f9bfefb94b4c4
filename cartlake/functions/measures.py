"""Predicates and aggregate expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, trim
from pyspark.sql.types import DecimalType

from cartlake.schemas import CART_ADD, PURCHASE, VIEW

MONEY_TOTAL = DecimalType(28, 2)


def is_event(event_type: str) -> Column:
    """Check whether ``event_type`` exactly matches the given value. A null type evaluates to false."""
    return col("event_type").eqNullSafe(event_type)


def funnel_counts() -> list[Column]:
    """Return the ``view_count``, ``cart_adds`` and ``purchases`` aggregate expressions."""
    steps = {"view_count": VIEW, "cart_adds": CART_ADD, "purchases": PURCHASE}
    return [
        count_if(is_event(event_type)).alias(name) for name, event_type in steps.items()
    ]


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(amount), lit(0))


def money_total(amount: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, returning 0 when there are no values."""
    return total(amount).cast(MONEY_TOTAL)


def is_missing(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""
