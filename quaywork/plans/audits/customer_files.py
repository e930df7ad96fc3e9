"""Pre-load and pre-export audits of customer files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.functions.columns import all_matching_labels, first_matching_label
from quaywork.functions.dates import TimestampFormat
from quaywork.functions.delimited import PLAIN_NULL, split_csv_line
from quaywork.functions.numbers import parse_strict_integer
from quaywork.functions.text import is_blank, null_if_empty, trimmed
from quaywork.schemas import CUSTOMER, CUSTOMER_COLUMNS
from quaywork.sources.csv import well_formed
from quaywork.sources.drops import DROP_PREFIX
from quaywork.sources.lines import filter_non_blank

_INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}


def audit_arrivals(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Report whether each scheduled run's file drop was ``on_time``, ``late`` or ``missing``.

    A file is complete when its last line has arrived. Files with no matching run are reported as
    ``unexpected``.
    """
    files = lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"), F.max("arrived_at").alias("complete_at")
    )
    expected = runs.withColumn(
        "file_name", TimestampFormat.DAY.column(F.to_date("run_ts"), DROP_PREFIX)
    )
    is_late = F.col("complete_at") > F.col("run_ts")
    status = first_matching_label(
        {
            "unexpected": F.isnull("run_id"),
            "missing": F.isnull("complete_at"),
            "late": is_late,
        },
        default="on_time",
    )
    return expected.join(files, "file_name", "full").select(
        "run_id",
        "file_name",
        status.alias("status"),
        F.zeroifnull("line_count").alias("line_count"),
        F.when(is_late, (F.col("complete_at") - F.col("run_ts")).cast("long")).alias(
            "seconds_late"
        ),
    )


def find_key_conflicts(lines: DataFrame) -> DataFrame:
    """Find duplicate ids within each file and the columns in which their rows differ."""
    customers = well_formed(lines.select("file_name", "line"), CUSTOMER).filter(
        F.isnotnull("id")
    )
    variants = customers.groupBy("file_name", *CUSTOMER_COLUMNS).count()
    # Wrap values in a struct so that min and max treat null as a distinct value.
    conflict_conditions = {
        name: F.min(F.struct(name)) != F.max(F.struct(name))
        for name in CUSTOMER_COLUMNS[1:]
    }
    return (
        variants.groupBy("file_name", "id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("variants"),
            all_matching_labels(conflict_conditions).alias("differing_columns"),
        )
        .filter(F.col("row_count") > 1)
    )


def infer_layouts(lines: DataFrame, min_percent: int = 95) -> DataFrame:
    """Profile each headerless file by field position and suggest a type for every field.

    The suggestion is the narrowest integer type that fits at least ``min_percent`` of the non-empty
    values, falling back to ``string``.
    """
    fields = filter_non_blank(lines).select(
        "file_name", F.posexplode(split_csv_line("line"))
    )
    values = fields.select(
        "file_name",
        (F.col("pos") + 1).alias("field_no"),
        null_if_empty(F.col("col")).alias("value"),
        parse_strict_integer(F.col("col")).alias("number"),
    )

    def meets_fit_threshold(bits: int) -> Column:
        in_range_count = F.count_if(
            F.col("number").between(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)
        )
        return (in_range_count > 0) & (
            in_range_count * 100 >= F.count("value") * min_percent
        )

    candidate_types = {
        name: meets_fit_threshold(bits) for name, bits in _INTEGER_BITS.items()
    }
    return values.groupBy("file_name", "field_no").agg(
        F.count("*").alias("present"),
        F.count("value").alias("filled"),
        F.count("number").alias("integers"),
        F.max(F.length("value")).alias("max_length"),
        first_matching_label(candidate_types, default="string").alias("suggested_type"),
    )


def audit_export_fidelity(customers: DataFrame) -> DataFrame:
    """Count the strings that a CSV or text export would alter or corrupt for a line-based reader.

    ``least_id`` is the lowest customer id with each ``effect``, as an example to investigate.
    """
    string_columns = [name for name, dtype in customers.dtypes if dtype == "string"]
    unpivoted = customers.unpivot("id", string_columns, "column_name", "value").dropna(
        subset="value"
    )
    value = F.col("value")
    effects_by_format = {
        "csv": {
            "nulled": is_blank(value),
            "split": trimmed(value).rlike("[\r\n]"),
            "trimmed": trimmed(value) != value,
        },
        "text": {
            "split": value.rlike("[\r\n]"),
            "shifted": value.contains(","),
            "nulled": value == PLAIN_NULL,
        },
    }
    effect_structs = [
        F.struct(
            F.lit(name).alias("export_format"),
            first_matching_label(cases, "intact").alias("effect"),
        )
        for name, cases in effects_by_format.items()
    ]
    return (
        unpivoted.select("id", "column_name", F.inline(F.array(*effect_structs)))
        .groupBy("export_format", "column_name", "effect")
        .agg(F.count("*").alias("value_count"), F.min("id").alias("least_id"))
    )
