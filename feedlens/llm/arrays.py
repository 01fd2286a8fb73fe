"""Array expressions that scale near-linearly with text length."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_POWERS_OF_TWO = [1 << power for power in range(31)]


def _sql_literal(value: object) -> str:
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, Mapping):
        return f"map({', '.join(_sql_literal(part) for pair in value.items() for part in pair)})"
    if isinstance(value, Sequence):
        return f"array({', '.join(map(_sql_literal, value))})"
    return f"{value!r}D" if isinstance(value, float) else str(int(value))


def nested_literal(value: Sequence | Mapping) -> Column:
    """Build a literal from nested lists and dicts; ``lit`` would call the JVM once per element."""
    return F.expr(_sql_literal(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates expressions inside a lambda for every element, and may inline named columns
    into it. Only the variable of an enclosing lambda is never recomputed.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def _strides(items: Column) -> Column:
    return F.slice(nested_literal(_POWERS_OF_TWO), 1, F.length(F.bin(F.size(items))))


def count_below(sorted_array: Column, limit: Column) -> Column:
    """Count the elements less than ``limit`` in an ascending array, using binary search.

    Both arguments should be plain column references or variables from ``bind``.
    """

    def search_step(acc: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, acc + stride - 1) < limit, acc + stride
        ).otherwise(acc)

    return F.aggregate(F.reverse(_strides(sorted_array)), F.lit(0), search_step)


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Return whether an ascending array contains the non-null ``value``.

    The array should be a plain column reference or a variable from ``bind``.
    """
    return bind(
        value, lambda x: F.get(sorted_array, count_below(sorted_array, x)).eqNullSafe(x)
    )


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of ``values`` with ``merge`` in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                merge(acc[i - stride], value)
            ),
        )

    return bind(values, lambda bound: F.aggregate(_strides(bound), bound, scan_step))
