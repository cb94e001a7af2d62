"""Binary search in a sorted array, as a built-in column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_index(sorted_array: Column, value: Column) -> Column:
    """Return the index of the last element that is at most ``value``, or 0 if there is none."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, next_index) <= value, next_index).otherwise(
            index
        )

    bits = F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0), F.lit(-1))
    return F.aggregate(bits, F.lit(0), advance)


def contains(sorted_array: Column, value: Column) -> Column:
    """Check in logarithmic time whether an ascending array has ``value``; false if it is null."""
    return F.get(sorted_array, floor_index(sorted_array, value)).eqNullSafe(value)
