"""Array helpers that treat a null array as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def length(items: Column | str) -> Column:
    """Return the number of elements."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("long")


def total(items: Column | str, get_amount: Callable[[Column], Column]) -> Column:
    """Sum ``get_amount`` over the elements, treating nulls as 0."""
    zero = F.lit(0).cast("long")
    summed = F.aggregate(
        items, zero, lambda acc, item: acc + F.coalesce(get_amount(item), zero)
    )
    return F.coalesce(summed, zero)


def any_of(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Check whether any element satisfies ``predicate``. Never returns null."""
    return F.coalesce(F.exists(items, predicate), F.lit(False))


def entries(text: Column | str) -> Column:
    """Split a comma-separated string, stripping the whitespace after each comma."""
    return F.split(text, r",\s*")
