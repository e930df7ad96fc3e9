"""Load customer files into tables with quarantining, schema evolution or a bulk backfill."""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType

from quaywork.catalog.quarantine import quarantine_lines
from quaywork.catalog.tables import (
    create_table,
    overwrite_table,
    read_table,
    replace_partitions,
    sql_name,
)
from quaywork.functions.columns import first_matching_label
from quaywork.operators.reconcile import LineCounts, reconcile_line_counts
from quaywork.schemas import CUSTOMER, CUSTOMER_COLUMNS, schema_of
from quaywork.sources.csv import parse_csv
from quaywork.sources.drops import (
    LandingListing,
    parse_drop_customers,
    list_landing,
    filter_to_drop_files,
    read_drop_lines,
)

_FIELD_COUNT = len(CUSTOMER)
_WIDE_LINE_SCHEMA = schema_of(CUSTOMER, extra_field=StringType())
_NARROW_TABLE_SCHEMA = schema_of(
    CUSTOMER, field_count=IntegerType(), drop_date=DateType()
)


def load_with_quarantine(lines: DataFrame, table: str, quarantine: str) -> LineCounts:
    """Load customer lines, requiring id and first name, and quarantine every rejected line.

    Both tables are overwritten. The quarantine holds ``line_id``, ``file_name``, ``line`` and the
    first ``reason`` that applies: ``too_few_fields``, ``too_many_fields``, ``bad_id``,
    ``bad_age``, ``missing_id`` or ``missing_first_name``.
    """
    spark = lines.sparkSession
    null_checks = {
        "missing_id": F.isnull("id"),
        "missing_first_name": F.isnull("custfname"),
    }
    reason = first_matching_label(
        {**_layout_error_conditions(_FIELD_COUNT), **null_checks}
    )
    parsed_df = parse_csv(lines, CUSTOMER).withColumn("reason", reason)

    overwrite_table(
        parsed_df.filter(F.isnull("reason")).select(*CUSTOMER_COLUMNS), table
    )
    rejected_df = parsed_df.filter(F.isnotnull("reason")).select(
        "line_id", "file_name", "reason", "line"
    )
    overwrite_table(rejected_df.hint("rebalance"), quarantine)
    return reconcile_line_counts(
        lines, read_table(spark, table), read_table(spark, quarantine)
    )


def load_widening(
    spark: SparkSession,
    source_root: str,
    table: str,
    quarantine: str,
    drop_dates: list[date] | None = None,
) -> None:
    """Load drops with an optional sixth field, evolving the schema when it first appears.

    The table is partitioned by ``drop_date`` and starts with the customer columns and
    ``field_count``. Adding ``extra_field`` is a metadata-only change, so older rows are not
    rewritten and read it as null. Lines that match neither schema are quarantined.
    """
    days = (
        list_landing(spark, source_root).drop_dates
        if drop_dates is None
        else drop_dates
    )

    def parse_drops(dates: list[date]) -> DataFrame:
        lines = filter_to_drop_files(read_drop_lines(spark, source_root, dates))
        reason = first_matching_label(_layout_error_conditions(len(_WIDE_LINE_SCHEMA)))
        return parse_csv(lines, _WIDE_LINE_SCHEMA).withColumn("reason", reason)

    def load_drops(dates: list[date]) -> None:
        if dates:
            columns = read_table(spark, table).columns
            valid_df = parse_drops(dates).filter(F.isnull("reason")).select(*columns)
            replace_partitions(
                valid_df, table, ["drop_date"], covering=dates, regroup=False
            )

    # The pass that writes the quarantine also finds the first drop that needs the new column.
    observation = Observation()
    is_wide = F.isnull("reason") & (F.col("field_count") > _FIELD_COUNT)
    first_wide_metric = (
        F.min(F.when(is_wide, F.col("drop_date"))).cast("string").alias("first_wide")
    )
    rejected_df = (
        parse_drops(days)
        .observe(observation, first_wide_metric)
        .filter(F.isnotnull("reason"))
    )
    quarantine_lines(
        rejected_df,
        quarantine,
        "drop_date",
        F.col("reason"),
        covering=days,
        regroup=False,
    )
    first_wide_date = observation.get["first_wide"]
    narrow_dates = [
        day for day in days if not first_wide_date or day.isoformat() < first_wide_date
    ]

    create_table(spark, table, _NARROW_TABLE_SCHEMA, ["drop_date"])
    load_drops(narrow_dates)
    if first_wide_date and "extra_field" not in read_table(spark, table).columns:
        spark.sql(f"ALTER TABLE {sql_name(table)} ADD COLUMN extra_field STRING")
    load_drops([day for day in days if day not in narrow_dates])


def backfill_drops(spark: SparkSession, source_root: str, table: str) -> LandingListing:
    """Load all drops in a folder into a table partitioned by ``drop_date``, in a single job.

    Only partitions for the dates found are overwritten. Returns those dates and the ignored files.
    """
    landing = list_landing(spark, source_root)
    customers = parse_drop_customers(
        read_drop_lines(spark, source_root, landing.drop_dates)
    )
    output_df = customers.select(*CUSTOMER_COLUMNS, "drop_date")
    replace_partitions(
        output_df, table, ["drop_date"], covering=landing.drop_dates, regroup=False
    )
    return landing


def _layout_error_conditions(max_fields: int) -> dict[str, Column]:
    return {
        "too_few_fields": F.col("field_count") < _FIELD_COUNT,
        "too_many_fields": F.col("field_count") > max_fields,
        "bad_id": F.col("bad_column") == "id",
        "bad_age": F.col("bad_column") == "custage",
    }
