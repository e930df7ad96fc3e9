"""Writer for partitioned Parquet datasets outside the catalog."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from quaywork.catalog.tables import partitioned_write, rebalance_by_partition
from quaywork.storage.location import Location


def replace_folders(
    df: DataFrame,
    root: str,
    column: str,
    *,
    covering: Iterable = (),
    regroup: bool = True,
) -> None:
    """Overwrite the ``column=value`` partitions present in ``df``, preserving the others.

    ``covering`` lists the partition values (dates or numbers) that ``df`` is meant to replace.
    An existing partition listed there is emptied if ``df`` has no rows for it.
    """
    root_dir = Location(df.sparkSession, root)
    covered_partitions = {f"{column}={value}" for value in covering}.intersection(
        root_dir.names()
    )
    files_before = {name: (root_dir / name).names() for name in covered_partitions}
    df = rebalance_by_partition(df, [column]) if regroup else df
    with partitioned_write(df.sparkSession):
        df.write.partitionBy(column).mode("overwrite").parquet(root)
    for name, files in files_before.items():
        if (root_dir / name).names() == files:
            df.drop(column).limit(0).write.mode("overwrite").parquet(
                (root_dir / name).uri
            )
