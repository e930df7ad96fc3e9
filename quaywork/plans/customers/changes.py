"""Track customer changes across drops: current state, a change feed and SCD Type 2 history.

Drops are deduplicated to one row per id and date before any window function runs, so the size of
an id's window partition is bounded by the number of drops.
"""

from datetime import date, timedelta
from itertools import batched, groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructType

from quaywork.catalog.merged import MergedTable
from quaywork.catalog.quarantine import quarantine_lines
from quaywork.catalog.tables import (
    create_table,
    describe,
    read_table,
    replace_partitions,
    set_properties,
)
from quaywork.errors import SourceNotFoundError
from quaywork.functions.columns import all_matching_labels
from quaywork.operators.picking import last_per_key, deduplicate_by_key
from quaywork.schemas import CUSTOMER, CUSTOMER_COLUMNS, schema_of
from quaywork.sinks.parquet import replace_folders
from quaywork.sources.csv import parse_csv, well_formed
from quaywork.sources.drops import (
    parse_drop_customers,
    drop_name,
    list_landing,
    read_dated_lines,
)
from quaywork.sources.parquet import read_parquet
from quaywork.storage.location import Location

VERSIONS_SCHEMA = schema_of(
    CUSTOMER, version_no=IntegerType(), valid_from=DateType(), valid_to=DateType()
)

_VALUE_COLUMNS = CUSTOMER_COLUMNS[1:]
_MERGED_DATES_PROPERTY = "quaywork.merged_dates"
_DROPS_PER_COMPARISON = 31


def customers_by_day(lines: DataFrame) -> DataFrame:
    """Return one row per ``drop_date`` and non-null id, keeping the last line of duplicates."""
    return _latest_per_day(parse_drop_customers(lines))


def seed_customers(master: DataFrame, table: str) -> None:
    """Seed the table maintained by :func:`upsert_drops` from a customer master.

    Duplicate ids resolve to the row that sorts first. Seeding never overwrites an id's existing
    seed row or a row delivered by a drop.
    """
    seed_df = deduplicate_by_key(master, "id").withColumn(
        "drop_date", F.lit(None).cast("date")
    )
    _current_customers(master.sparkSession, table).add(_to_change_records(seed_df))


def upsert_drops(
    spark: SparkSession,
    source_root: str,
    table: str,
    quarantine: str,
    drop_dates: list[date] | None = None,
) -> None:
    """Upsert drops into the customer table by id, so a partial drop never removes customers.

    For each id, the last line of the latest drop replaces the whole row, regardless of merge order
    or batching. ``change_kind`` compares it with the seed row: ``inserted``, ``updated``,
    ``unchanged`` or ``not_delivered``. Only the delivered rows are written. Rows without an id are
    quarantined.
    """
    days = (
        list_landing(spark, source_root).drop_dates
        if drop_dates is None
        else drop_dates
    )
    parsed_df = parse_csv(read_dated_lines(spark, source_root, days), CUSTOMER)
    well_formed_df = parsed_df.filter(F.isnull("defect"))
    missing_id_df = well_formed_df.filter(F.isnull("id"))
    quarantine_lines(
        missing_id_df, quarantine, "drop_date", "missing_id", covering=days
    )

    valid_df = well_formed_df.filter(F.isnotnull("id")).select(
        *CUSTOMER_COLUMNS, "drop_date", "line_id"
    )
    latest_df = last_per_key(valid_df, ["id"], ["drop_date", "line_id"])
    _current_customers(spark, table).add(_to_change_records(latest_df))


def write_change_feed(
    spark: SparkSession, source_root: str, feed: str, since: date | None = None
) -> DataFrame:
    """Diff consecutive full drops into inserts, updates and deletes, partitioned by drop date.

    A delete carries the old values, and an update lists its ``changed_columns``. With ``since``,
    only the drops from that date on, plus the preceding one, are read. Partitions from that date
    on are overwritten, even if they no longer have any changes. Returns the whole feed.
    """
    days = list_landing(spark, source_root).drop_dates
    Location(spark, feed).make_folder()
    for batch in batched(
        (day for day in days if not since or day >= since), _DROPS_PER_COMPARISON
    ):
        input_dates = days[max(days.index(batch[0]) - 1, 0) : days.index(batch[-1]) + 1]
        customers = well_formed(
            read_dated_lines(spark, source_root, input_dates), CUSTOMER
        )
        changes_df = diff_drops(customers, input_dates).filter(
            F.col("drop_date") >= batch[0]
        )
        replace_folders(changes_df, feed, "drop_date", covering=batch)
    schema_ddl = f"drop_date date, change_kind string, {CUSTOMER.toDDL()}, changed_columns string"
    return read_parquet(spark, feed, StructType.fromDDL(schema_ddl))


def diff_drops(customers: DataFrame, days: list[date]) -> DataFrame:
    """Return changes between consecutive drops in ``days``. ``customers`` must have ``line_id``.

    One aggregation collects each id's last line for every date, so there is a single shuffle. The
    dates are passed separately because an empty drop must still delete every customer.
    """
    record = F.struct("line_id", F.struct(*_VALUE_COLUMNS).alias("values"))
    by_day = F.array(
        *(F.max(F.when(F.col("drop_date") == day, record))["values"] for day in days)
    )
    daily_values_df = (
        customers.filter(F.isnotnull("id")).groupBy("id").agg(by_day.alias("by_day"))
    )

    def pair_with_previous(current: Column, index: Column) -> Column:
        day = F.get(F.lit(days), index)
        previous = F.get("by_day", index - 1)
        return F.struct(
            day.alias("drop_date"), previous.alias("before"), current.alias("now")
        )

    previous, current = F.col("before"), F.col("now")
    change_kind = (
        F.when(previous.isNull(), "insert")
        .when(current.isNull(), "delete")
        .otherwise("update")
    )
    changed_columns = all_matching_labels(
        {name: ~current[name].eqNullSafe(previous[name]) for name in _VALUE_COLUMNS}
    )
    return (
        daily_values_df.select(
            "id", F.inline(F.transform("by_day", pair_with_previous))
        )
        .filter(~current.eqNullSafe(previous))
        .select(
            "drop_date",
            change_kind.alias("change_kind"),
            "id",
            *(
                F.coalesce(current, previous)[name].alias(name)
                for name in _VALUE_COLUMNS
            ),
            F.when(change_kind == "update", changed_columns).alias("changed_columns"),
        )
    )


def merge_versions(
    spark: SparkSession, source_root: str, table: str, through: date | None = None
) -> list[date]:
    """Merge all unprocessed drops into the SCD Type 2 customer history.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). The table is
    partitioned by ``valid_to``, so merging the newest drop reads and rewrites only open versions.
    A late-arriving drop rebuilds the history from its date on, so the later drops must still be
    available. Drops after ``through`` are deferred. Returns the newly merged dates.
    """
    create_table(spark, table, VERSIONS_SCHEMA, ["valid_to"])
    merged_dates = _parse_date_ranges(
        describe(spark, table).properties.get(_MERGED_DATES_PROPERTY, "")
    )
    landed_dates = list_landing(spark, source_root).drop_dates
    new_dates = [
        day
        for day in landed_dates
        if day not in merged_dates and day <= (through or date.max)
    ]
    if not new_dates:
        return new_dates
    replay_dates = sorted(
        day for day in merged_dates.union(new_dates) if day >= new_dates[0]
    )
    if missing_drops := [
        drop_name(day) for day in replay_dates if day not in landed_dates
    ]:
        raise SourceNotFoundError(
            f"the late {drop_name(new_dates[0])} cannot be merged without {missing_drops}"
        )

    still_valid = F.isnull("valid_to") | (F.col("valid_to") >= new_dates[0])
    reopened_df = read_table(spark, table).filter(
        still_valid & (F.col("valid_from") < new_dates[0])
    )
    customers = _latest_per_day(
        well_formed(read_dated_lines(spark, source_root, replay_dates), CUSTOMER)
    )
    affected_partitions = [None, *(day for day in landed_dates if day >= new_dates[0])]
    versions_df = _extend_versions(reopened_df.drop("valid_to"), customers)
    replace_partitions(versions_df, table, ["valid_to"], covering=affected_partitions)
    set_properties(
        spark,
        table,
        {_MERGED_DATES_PROPERTY: _format_date_ranges(merged_dates.union(new_dates))},
    )
    return new_dates


def _latest_per_day(customers: DataFrame) -> DataFrame:
    valid_df = customers.filter(F.isnotnull("id"))
    return last_per_key(valid_df, ["id", "drop_date"], ["line_id"]).drop("line_id")


def _current_customers(spark: SparkSession, table: str) -> MergedTable:
    """Return the table of each id's first seed row and latest delivery (by drop, then merge)."""
    change_kind_expr = """CASE WHEN start IS NULL THEN 'inserted' WHEN delivered IS NULL THEN 'not_delivered'
        WHEN delivered = start THEN 'unchanged' ELSE 'updated' END AS change_kind"""
    value_exprs = (
        f"coalesce(delivered, start).{name} AS {name}" for name in _VALUE_COLUMNS
    )
    return MergedTable(
        spark,
        table,
        key="id",
        combine={
            "start": "min_by(start, segment) FILTER (WHERE start IS NOT NULL)",
            "delivered": "max_by(delivered, struct(drop_date, segment))",
            "drop_date": "max(drop_date)",
        },
        shown=["id", *value_exprs, "drop_date", change_kind_expr],
    )


def _to_change_records(customers: DataFrame) -> DataFrame:
    """Pack values into ``delivered`` for rows with a ``drop_date``, or ``start`` for seed rows."""
    values = F.struct(*_VALUE_COLUMNS)
    has_drop_date = F.isnotnull("drop_date")
    structs = F.when(~has_drop_date, values).alias("start"), F.when(
        has_drop_date, values
    ).alias("delivered")
    return customers.select("id", *structs, "drop_date")


def _extend_versions(open_versions_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Close open versions whose values change in a later drop, and append the new versions."""
    updates_df = customers.withColumnRenamed("drop_date", "valid_from")
    timeline_df = open_versions_df.unionByName(updates_df, allowMissingColumns=True)
    window = Window.partitionBy("id").orderBy("valid_from")
    values = F.struct(*CUSTOMER_COLUMNS)
    first_version_no = F.coalesce(F.first("version_no").over(window), F.lit(1))
    return (
        timeline_df.withColumn(
            "differs", ~values.eqNullSafe(F.lag(values).over(window))
        )
        .filter("differs")
        .select(
            *CUSTOMER_COLUMNS,
            (first_version_no + F.row_number().over(window) - 1).alias("version_no"),
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
        )
    )


def _format_date_ranges(days: set[date]) -> str:
    """Run-length encode dates, e.g. ``2024-03-01+5``, to keep years of daily drops compact."""
    runs = groupby(enumerate(sorted(days)), lambda pair: pair[1].toordinal() - pair[0])
    spans = ([day for _, day in run] for _, run in runs)
    return " ".join(f"{span[0]}+{len(span)}" for span in spans)


def _parse_date_ranges(text: str) -> set[date]:
    spans = (span.split("+") for span in text.split())
    return {
        date.fromisoformat(start) + timedelta(n)
        for start, length in spans
        for n in range(int(length))
    }
