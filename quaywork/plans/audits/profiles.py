"""Exact table profiles, used as baselines for validating loads and migrations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from quaywork.catalog.tables import describe, read_table, sql_name
from quaywork.functions.dates import load_date
from quaywork.functions.numbers import finite_or_null
from quaywork.functions.text import is_blank
from quaywork.schemas import TRANSACTION

DRIFT_COLUMNS = ("category", "state", "spendby")

# Each value is stored in the struct field matching its type, so numbers never compare as strings.
_VALUE_FIELD_TYPES = {"text": StringType(), "whole": LongType(), "real": DoubleType()}


def measure_columns(spark: SparkSession, table: str) -> DataFrame:
    """Return the position, type, null count and string bytes of each column in a catalog table."""
    df = read_table(spark, table)
    partition_by = describe(spark, table).partition_by

    def build_stats_struct(position: int, column: StructField) -> Column:
        value = F.col(sql_name(column.name))
        is_string = isinstance(column.dataType, StringType)
        text_bytes = (
            F.zeroifnull(F.sum(F.octet_length(value))) if is_string else F.lit(None)
        )
        return F.struct(
            F.lit(table.rpartition(".")[2]).alias("table_name"),
            F.lit(position).alias("column_no"),
            F.lit(column.name).alias("column_name"),
            F.lit(column.dataType.simpleString()).alias("column_type"),
            F.lit(column.name in partition_by).alias("is_partition"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            text_bytes.cast("long").alias("text_bytes"),
        )

    column_stats = [
        build_stats_struct(position, column)
        for position, column in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def profile_columns(history: DataFrame) -> DataFrame:
    """Profile every transaction column per load date, and overall under a null ``load_dt``.

    The history is scanned once and aggregated to counts per value and date. All metrics,
    including exact distinct counts, are derived from that aggregate. Integers are grouped into
    buckets of 64 with a bitmap of the values present, so an ID column needs no entry per row.
    """
    unpivoted_df = history.select(
        "load_dt", F.inline(F.array(*map(_to_value_struct, TRANSACTION)))
    )
    bit_mask = F.expr("shiftleft(1L, int(coalesce(whole, 0) & 63))")
    unpivoted_df = unpivoted_df.withColumns(
        {"whole": F.col("whole").bitwiseAND(-64), "bits": bit_mask}
    )
    bitmap = F.bit_or("bits").alias("bits")
    daily_df = unpivoted_df.groupBy("column_name", *_VALUE_FIELD_TYPES, "load_dt").agg(
        F.count("*").alias("rows"), bitmap
    )
    overall_df = daily_df.groupBy("column_name", *_VALUE_FIELD_TYPES).agg(
        F.sum("rows").alias("rows"), bitmap
    )

    is_null = F.isnull("text") & F.isnull("whole") & F.isnull("real")
    string_columns = [
        column.name
        for column in TRANSACTION
        if column.dataType == _VALUE_FIELD_TYPES["text"]
    ]
    bit_string = F.bin("bits")
    min_offset = F.instr(F.reverse(bit_string), "1") - 1
    max_offset = F.length(bit_string) - 1

    def decode_number(bit_offset: Column) -> Column:
        return F.coalesce(
            (F.col("whole") + bit_offset).cast("double"), finite_or_null("real")
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    blank_count = F.when(
        F.col("column_name").isin(string_columns),
        count_rows_where(is_blank(F.col("text"))),
    )
    return (
        daily_df.unionByName(overall_df, allowMissingColumns=True)
        .groupBy("load_dt", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            F.sum(F.when(~is_null, F.bit_count("bits")).otherwise(0)).alias(
                "distinct_count"
            ),
            blank_count.alias("blank_count"),
            F.max(F.length("text")).alias("max_length"),
            F.min(decode_number(min_offset)).alias("min_number"),
            F.max(decode_number(max_offset)).alias("max_number"),
        )
    )


def score_drift(history: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Score daily drift in the distributions of category, state and payment method.

    ``distance`` is the total variation distance from the preceding ``baseline_days`` calendar
    days: 0 for identical distributions and 1 for distributions with no values in common.
    """
    unpivoted_df = history.unpivot(
        "load_dt", list(DRIFT_COLUMNS), "column_name", "value"
    )
    value_counts_df = _compare_to_baseline(
        unpivoted_df, ["column_name", "value"], baseline_days
    )
    # Safe to broadcast: there is only one small row per load date.
    daily_totals_df = (
        _compare_to_baseline(history, [], baseline_days)
        .toDF("day", "row_count", "baseline_rows")
        .filter(F.col("row_count") > 0)
    )
    proportion_diff = F.abs(
        F.col("own") / F.col("row_count") - F.try_divide("earlier", "baseline_rows")
    )
    return (
        value_counts_df.join(F.broadcast(daily_totals_df), "day")
        .groupBy("day", "column_name", "row_count", "baseline_rows")
        .agg(
            F.when(F.col("baseline_rows") > 0, F.count_if(F.col("earlier") == 0)),
            F.sum(proportion_diff) / 2,
        )
        .withColumn("day", F.col("day").cast("string"))
        .toDF(
            "load_dt",
            "column_name",
            "row_count",
            "baseline_rows",
            "new_values",
            "distance",
        )
    )


def _to_value_struct(column: StructField) -> Column:
    value_fields = [
        (
            F.col(column.name)
            if column.dataType == data_type
            else F.lit(None).cast(data_type)
        ).alias(field_name)
        for field_name, data_type in _VALUE_FIELD_TYPES.items()
    ]
    return F.struct(F.lit(column.name).alias("column_name"), *value_fields)


def _compare_to_baseline(
    df: DataFrame, keys: list[str], baseline_days: int
) -> DataFrame:
    """Count rows per key for each calendar ``day`` (``own``) and its baseline (``earlier``)."""
    counts_df = df.groupBy("load_dt", *keys).count()
    exploded_df = counts_df.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
    )
    current_count = F.when(F.col("later") == 0, F.col("count")).otherwise(0)
    return exploded_df.groupBy(
        F.date_add(load_date(), "later").alias("day"), *keys
    ).agg(
        F.sum(current_count).alias("own"),
        F.sum(F.col("count") - current_count).alias("earlier"),
    )
