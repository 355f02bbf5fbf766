"""Array helpers that complement Spark's built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    explode,
    get,
    lit,
    sequence,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does no subexpression elimination inside lambdas, so an expression referenced in one is
    otherwise recomputed for every element. Aggregating over an empty array binds it without copying it.
    """
    return aggregate(F.array(), value, lambda acc, _: acc, lambda bound: body(bound))


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive column expression so that it is evaluated exactly once per row.

    The optimizer inlines a plain column's expression into every filter or join that references it. It
    cannot do so across a generator, even one that emits a single row.
    """
    return explode(F.array(value))


def group_consecutive(items: Column, key: str) -> Column:
    """Group a sorted array of structs into subarrays with the same ``key`` field, in linear time."""

    def split_groups(array: Column) -> Column:
        boundaries = transform(
            array,
            lambda item, i: when(~item[key].eqNullSafe(get(array, i + 1)[key]), i),
        )
        return let(
            F.filter(boundaries, lambda index: index.isNotNull()),
            lambda end_indices: _split_array(array, end_indices),
        )

    return let(items, split_groups)


def _split_array(array: Column, end_indices: Column) -> Column:
    def get_slice(end: Column, i: Column) -> Column:
        start = coalesce(get(end_indices, i - 1) + 1, lit(0))
        # Built-in slice() copies the whole array on each call.
        return transform(sequence(start, end), lambda index: get(array, index))

    return transform(end_indices, get_slice)


def count_below(boundaries: Column, num_boundaries: int, value: Column) -> Column:
    """Count the elements of the sorted array ``boundaries`` that are less than ``value``, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(num_boundaries.bit_length()))])

    def binary_search(target: Column) -> Column:
        return aggregate(
            steps,
            lit(0),
            lambda acc, step: when(
                get(boundaries, acc + step - 1) < target, acc + step
            ).otherwise(acc),
        )

    return let(value, binary_search)
