"""Building blocks for native expressions over whole texts, none of which is quadratic in a text's length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    coalesce,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

from tablestats.functions import ColumnOrName, as_column


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(as_column(text), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def all_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once per row.

    A column of its own would not do: the optimizer inlines columns into filters and into lambdas, where they are
    computed again for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def count_where(items: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, condition))


def positions_where(items: Column, condition: Callable[[Column], Column]) -> Column:
    return array_compact(
        transform(items, lambda item, index: when(condition(item), index))
    )


def total(numbers: Column, data_type: str = "bigint") -> Column:
    return aggregate(
        numbers, lit(0).cast(data_type), lambda so_far, number: so_far + number
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array combined with all before it, in log n passes that double their reach."""

    def widen(partial: Column, level: Column) -> Column:
        reach = call_function("shiftleft", lit(1), level)
        return transform(
            partial,
            lambda own, i: when(i >= reach, combine(partial[i - reach], own)).otherwise(
                own
            ),
        )

    def levels(items: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(items), lit(1))).cast("int"))

    return let(values, lambda items: aggregate(levels(items), items, widen))
