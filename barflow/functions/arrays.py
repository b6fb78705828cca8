"""Array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions.times import as_column


def last_elements(array: Column | str, count: int) -> Column:
    """Return the last `count` elements, or the whole array if it is shorter."""
    return F.slice(array, F.greatest(F.size(array) - count + 1, F.lit(1)), count)


def array_sum(
    array: Column | str, transform: Callable[[Column], Column] = lambda x: x
) -> Column:
    return F.aggregate(array, F.lit(0.0), lambda acc, x: acc + transform(x))


def array_to_columns(
    array: Column | str, length: int, prefix: str = "x"
) -> list[Column]:
    """Return the first `length` elements as separate columns, named x0, x1, ... by default."""
    array = as_column(array)
    return [F.get(array, i).alias(f"{prefix}{i}") for i in range(length)]


def consecutive_runs(numbers: Column | str) -> Column:
    """Return the maximal runs of consecutive integers in a sorted, deduplicated array as (`low`, `high`) structs."""
    numbers = as_column(numbers)
    run_starts = F.filter(
        numbers, lambda n, i: ~F.get(numbers, i - 1).eqNullSafe(n - 1)
    )
    run_ends = F.filter(
        numbers, lambda n, i: ~(F.get(numbers, i + 1) - 1).eqNullSafe(n)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda low, high: F.struct(low.alias("low"), high.alias("high")),
    )
