"""Statistics per load date, cached until that date's files change."""

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.functions.columns import null_safe_isin
from quaywork.storage.journal import Ledger


def compute_partition_stats(
    df: DataFrame, cache: Ledger, **sums: Column
) -> dict[str, dict]:
    """Return ``rows`` (count), ``files`` (file name digest) and ``sums`` per non-empty load date.

    ``df`` must be a file scan and may be filtered only by ``load_dt``. If the files are partitioned
    by that column, the statistics are saved in ``cache``, and a date is rescanned only when its
    file names, sizes or modification times change.
    """
    digests = _listing_digests(df)
    stat_names = ("rows", "files", *sums)
    if digests is None:
        return _measure(df, sums)

    stats_by_day = {
        day: cache.entries.get(digest, {}) for day, digest in digests.items()
    }
    if uncached_days := [
        day for day, stats in stats_by_day.items() if set(stat_names) - stats.keys()
    ]:
        new_stats = _measure(df.filter(null_safe_isin("load_dt", uncached_days)), sums)
        stats_by_day |= {
            day: new_stats.get(day, dict.fromkeys(stat_names)) for day in uncached_days
        }
        cache.update({digests[day]: stats_by_day[day] for day in uncached_days})
    return {
        day: {n: stats[n] for n in stat_names}
        for day, stats in stats_by_day.items()
        if stats["rows"]
    }


def _measure(df: DataFrame, sums: dict[str, Column]) -> dict[str, dict]:
    sums = {"rows": F.count("*"), **sums}
    file_stats = df.groupBy("load_dt", F.col("_metadata.file_name").alias("file")).agg(
        *(agg_expr.alias(name) for name, agg_expr in sums.items())
    )
    daily_stats = file_stats.groupBy("load_dt").agg(
        F.struct(
            *(F.sum(n).alias(n) for n in sums),
            F.bit_xor(F.xxhash64("file")).alias("files"),
        )
    )
    return {day: stats.asDict() for day, stats in daily_stats.collect()}


def _listing_digests(df: DataFrame) -> dict[str, str] | None:
    """Return a digest of the file listing and read configuration for each load date with files.

    Uses Spark's file index, since it tracks each partition's location. No files are opened.
    Returns ``None`` unless the files are partitioned by load date.
    """
    plan = df.select("_metadata.file_name")._jdf.queryExecution().sparkPlan()
    scan = plan.collectLeaves().head()
    relation = scan.relation()
    if list(relation.partitionSchema().names()) != ["load_dt"]:
        return None
    read_config = (
        relation.toString(),
        relation.dataSchema().json(),
        relation.options().toString(),
    )
    digests = {}
    for partition in _iter_scala_seq(
        relation.location().listFiles(scan.partitionFilters(), scan.dataFilters())
    ):
        files = sorted(
            (file.getPath().toString(), file.getLen(), file.getModificationTime())
            for file in _iter_scala_seq(partition.files())
        )
        if files:
            load_dt = (
                None
                if partition.values().isNullAt(0)
                else partition.values().getString(0)
            )
            digests[load_dt] = hashlib.sha256(
                repr((read_config, files)).encode()
            ).hexdigest()
    return digests


def _iter_scala_seq(scala_sequence) -> Iterator:
    items = scala_sequence.iterator()
    while items.hasNext():
        yield items.next()
