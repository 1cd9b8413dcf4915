"""Small building blocks for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` uses it.

    A plain column inside a lambda function is computed again for each element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_total(numbers: Column) -> Column:
    """Sums of all earlier elements, one per element, as an array of ints.

    Growing an array copies it, so runs of bounded length are summed first.
    """
    def grow(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0)),
                           lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

    def of_runs(runs: Column) -> Column:
        starts = grow(F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda s, x: s + x)))
        return let(starts, lambda at: F.flatten(F.transform(
            runs, lambda run, i: F.transform(F.slice(grow(run), 1, F.size(run)),
                                             lambda s: s + F.get(at, i)))))

    def split(values: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / RUN).cast("int")),
                           lambda i: F.slice(values, i * RUN + 1, F.lit(RUN)))
        return F.when(F.size(values) > 0, let(runs, of_runs)).otherwise(F.array().cast("array<int>"))

    return let(numbers, split)
