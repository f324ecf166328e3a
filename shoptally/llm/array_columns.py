"""Let bindings and prefix scans, which Spark's built-in array functions lack."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the cumulative sums or maxima of a non-empty array of non-negative integers.

    Appending to an array copies it, so the n values are scanned in chunks of size sqrt(n),
    followed by a scan over the chunk totals.
    """

    def scan_from_zero(elements):
        def append_total(acc, x):
            return F.array_append(acc, combine(F.element_at(acc, -1), x))

        return F.aggregate(elements, F.lit([0]).cast("array<int>"), append_total)

    def scan_chunks(array):
        size = F.ceil(F.sqrt(F.size(array))).cast("int")
        starts = F.sequence(F.lit(1), F.size(array), size)
        return F.transform(
            starts, lambda i: F.slice(scan_from_zero(F.slice(array, i, size)), 2, size)
        )

    def merge_chunks(chunks):
        prefixes = scan_from_zero(
            F.transform(chunks, lambda chunk: F.element_at(chunk, -1))
        )
        adjusted_chunks = F.zip_with(
            chunks,
            F.slice(prefixes, 1, F.size(chunks)),
            lambda chunk, prefix: F.transform(
                chunk, lambda total: combine(prefix, total)
            ),
        )
        return F.flatten(adjusted_chunks)

    return bind(bind(values, scan_chunks), merge_chunks)
