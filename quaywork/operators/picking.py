"""Select one complete row per key.

These functions use aggregates instead of ranking windows. With map-side partial aggregation, even
a key that is repeated a billion times shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(columns: Sequence[str]) -> list[Column | str]:
    """Build an ``order_by`` that sorts by ``columns``, each ascending with nulls last."""
    return [expr for name in columns for expr in (F.col(name).isNull(), name)]


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus ``aggregates`` over the key's rows."""
    return _select_row_per_key(F.min, rows, keys, order_by, aggregates)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order_by``, plus ``aggregates`` over the key's rows."""
    return _select_row_per_key(F.max, rows, keys, order_by, aggregates)


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep the first row per non-null key, ordered by all other columns ascending, nulls last."""
    non_key_columns = [name for name in rows.columns if name != key]
    return first_per_key(
        rows.filter(F.col(key).isNotNull()), [key], nulls_last(non_key_columns)
    )


def _select_row_per_key(agg_func, rows, keys, order_by, aggregates) -> DataFrame:
    key_and_sort_columns = {
        *keys,
        *(expr for expr in order_by if isinstance(expr, str)),
    }
    remaining_columns = [
        name for name in rows.columns if name not in key_and_sort_columns
    ]
    selected_row = agg_func(F.struct(*order_by, *remaining_columns)).alias("picked")
    grouped = rows.groupBy(*keys).agg(selected_row, *aggregates)
    columns = [name if name in keys else f"picked.{name}" for name in rows.columns]
    return grouped.select(*columns, *grouped.columns[len(keys) + 1 :])
