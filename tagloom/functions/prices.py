"""Price bands and exact decimal discount calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tagloom.functions.columns import ColumnOrName, as_column, first_matching_label

# Order total thresholds between the low/mid and mid/high bands.
PRICE_THRESHOLDS = (1000, 4000)


def price_band(
    total: ColumnOrName, thresholds: tuple[int, int] = PRICE_THRESHOLDS
) -> Column:
    """Bucket a total as ``low`` (below the thresholds), ``mid`` (strictly between) or ``high``.

    A total equal to the lower threshold falls through to ``high``. A null total is treated as 0.
    """
    amount = coalesce(total, lit(0))
    lower, upper = thresholds
    return first_matching_label(
        {"low": amount < lower, "mid": (amount > lower) & (amount < upper)}, "high"
    )


def discounted_price(price: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply two ``decimal(20, 6)`` values exactly and round half up to two decimal places.

    A direct product needs 40 digits, so Spark would first round it to its maximum precision of 38.
    To avoid double rounding, the rate's integer and fractional parts are multiplied separately,
    and the fractional product is truncated to six decimal places.
    """
    price, rate = as_column(price), as_column(rate)
    fraction = (rate % 1).cast("decimal(6, 6)")
    integer_product = price * (rate - fraction).cast("decimal(14, 0)")
    fractional_product = price * fraction
    truncated = (fractional_product - fractional_product % expr("0.000001BD")).cast(
        "decimal(20, 6)"
    )
    return F.round(integer_product + truncated, 2)


def two_decimals(number: ColumnOrName) -> Column:
    """Format a decimal as a string with two decimal places, rounding half up."""
    return F.round(number, 2).cast("string")
