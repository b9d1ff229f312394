"""Display formats for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(c: Column) -> Column:
    """An integer with ',' every three digits: 2500000 gives '2,500,000'. Null stays null."""
    return F.format_number(c.cast("long"), 0)


def two_decimals(c: Column) -> Column:
    """A double with two decimals and thousands separators, rounded half-even from its binary value.

    0.125 gives '0.12' and 2.675 gives '2.67' (its binary value lies below the half). Null stays null.
    """
    return F.format_number(c.cast("double"), 2)
