"""Exact decimal arithmetic and human-readable size formatting.

Rounded values determine severities and appear in finding messages, so they are computed as
decimals and rounded once, half up.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size units, each 1024 times the previous one, and the threshold at which formatting switches
# to the next unit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
NEXT_UNIT_THRESHOLD = 10240


def round_half_up(value: Column, places: int) -> Column:
    """Cast `value` to a decimal, rounding half up based on its string representation."""
    return value.cast(f"decimal(38,{places})")


def widen_to_decimal(counter: Column) -> Column:
    """Cast an integer to a decimal so that sums of 64-bit counters cannot overflow."""
    return counter.cast("decimal(38,0)")


def total(column: str) -> Column:
    """Sum a column, treating nulls as zero, and alias the result to the column name."""
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)


def divide_half_up(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide a non-negative value by a count with exact half-up rounding; null for a zero divisor.

    Spark's decimal division already rounds to six places, so double rounding would turn 98.9949996
    into 99.00. Subtracting the remainder first makes the division exact.
    """
    doubled_divisor = widen_to_decimal(divisor) * 2
    scaled_dividend = dividend * F.lit(2 * 10**places).cast("decimal(10,0)") + divisor
    floored_dividend = scaled_dividend - F.try_mod(scaled_dividend, doubled_divisor)
    return round_half_up(
        F.try_divide(floored_dividend, doubled_divisor * 10**places), places
    )


def percent(part: Column, whole: Column) -> Column:
    """Return 100 * part / whole to two decimal places, or null if `whole` is zero."""
    return divide_half_up(widen_to_decimal(part) * 100, whole, 2)


def share_percent(part: Column, whole: Column) -> Column:
    """Return `percent` as decimal(5,2). Assumes `part` does not exceed `whole`."""
    return percent(part, whole).cast("decimal(5,2)")


def hit_percent(blocks_hit: Column, blocks_read: Column) -> Column:
    """Return the cache hit percentage, or null if no blocks were accessed."""
    return share_percent(blocks_hit, widen_to_decimal(blocks_hit) + blocks_read)


def size_label(size_bytes: Column) -> Column:
    """Format a byte count in the smallest unit where it rounds to less than 10240, e.g. '10 MB'."""
    unit_index = F.lit(0)
    for exponent in range(len(SIZE_UNITS) - 1):
        unit_index += (
            size_bytes >= NEXT_UNIT_THRESHOLD * 1024**exponent - 1024**exponent // 2
        ).cast("int")
    half_units = F.call_function("shiftright", size_bytes, unit_index * 10 - 1)
    scaled_size = F.when(unit_index == 0, size_bytes).otherwise(
        F.shiftright(half_units + 1, 1)
    )
    return F.concat(
        scaled_size.cast("string"),
        F.lit(" "),
        F.get(F.lit(list(SIZE_UNITS)), unit_index),
    )
