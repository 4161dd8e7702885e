"""Bar features that are independent of currency and price level."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_positive

# Added to a range before taking its logarithm, since a bar's high may equal its low.
RANGE_FLOOR = 1e-4


def log_of(name: str) -> Column:
    """Return the natural logarithm of a column; null unless the value is finite and positive."""
    return F.when(is_positive(name), F.log(name))


def log_range() -> Column:
    """Return ``ln(high / low)``; null unless both are finite and ``high >= low > 0``."""
    is_valid = (
        is_positive("high") & is_positive("low") & (F.col("high") >= F.col("low"))
    )
    return F.when(is_valid, F.log(F.try_divide("high", "low")))


def activity(range_col: Column) -> Column:
    """Log-transform a log range so that it is approximately normally distributed."""
    return F.log(range_col + RANGE_FLOOR)
