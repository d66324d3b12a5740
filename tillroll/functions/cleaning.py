"""Cleaning rules for text codes and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
QUANTITY = T.DecimalType(12, 3)
RATE = T.DecimalType(4, 2)
AMOUNT = T.DecimalType(18, 4)

# Customer segments the dimension accepts, after trimming and upper-casing.
SEGMENTS = ("RETAIL", "TRADE", "WHOLESALE", "STAFF")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: Column | str) -> Column:
    """A code compared without surrounding blanks or case: trimmed, upper-cased."""
    return F.upper(F.trim(_col(c)))


def money(c: Column | str) -> Column:
    """Money as decimal(12,2), rounded half-up."""
    return _col(c).cast(MONEY)
