"""General-purpose column expressions."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap named columns for a ``select`` so that downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions into it. A
    generator blocks this predicate pushdown, and this one yields exactly one row per input row.
    """
    return F.inline(F.array(F.struct(*columns)))


def literal(value: object) -> Column:
    """Like ``lit``, but supports dates before year 1000, which PySpark cannot pass to the JVM."""
    return (
        F.lit(value.isoformat()).cast("date") if type(value) is date else F.lit(value)
    )


def null_safe_isin(column: str, values: Iterable) -> Column:
    """Like ``isin``, except that a ``None`` among the values matches null."""
    values = list(values)
    in_values = F.col(column).isin(
        [literal(value) for value in values if value is not None]
    )
    return in_values | F.col(column).isNull() if None in values else in_values


def first_matching_label(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first matching condition, or ``default`` if none match."""
    labels = [F.when(condition, label) for label, condition in cases.items()]
    return F.coalesce(*labels, F.lit(default).cast("string"))


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all matching conditions, or null if none match."""
    labels = [F.when(condition, label) for label, condition in cases.items()]
    return F.nullif(F.concat_ws(",", *labels), F.lit(""))
