"""Read headerless CSV as raw strings or with an explicit schema.

Spark's ``DROPMALFORMED`` mode validates only the columns a query uses, so a count and a full read
of the same file can disagree. This module validates the whole line regardless of column pruning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from quaywork.functions.columns import with_pushdown_barrier, first_matching_label
from quaywork.functions.delimited import split_csv_line
from quaywork.functions.numbers import parse_strict_integer
from quaywork.schemas import schema_of
from quaywork.sources.lines import filter_non_blank, read_text
from quaywork.storage.location import Location


def split_csv(lines_df: DataFrame, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Split each non-blank line, adding ``field_count`` and its leading fields as string columns.

    Empty or missing fields are null.
    """
    field_exprs = [
        f"nullif(get(fields, {i}), '') AS `{name}`" for i, name in enumerate(names)
    ]
    split_df = filter_non_blank(lines_df).withColumn(
        "fields", split_csv_line("line", sep)
    )
    return split_df.selectExpr(
        *lines_df.columns, "size(fields) AS field_count", *field_exprs
    )


def parse_csv(lines_df: DataFrame, schema: StructType, sep: str = ",") -> DataFrame:
    """Parse each non-blank line into typed columns by position, keeping malformed lines.

    Adds the schema's columns, ``field_count`` and two error columns that are null for valid lines.
    ``bad_column`` names the first column that fails to cast. ``defect`` is ``too_few_fields``,
    ``too_many_fields`` or ``bad_<column>``. All columns are treated as nullable.
    """
    cast_types = {
        c.name: c.dataType for c in schema if not isinstance(c.dataType, StringType)
    }
    raw_names = {name: f"{name}_text" for name in cast_types}
    casts = {
        name: _cast_field(F.col(raw_names[name]), dtype)
        for name, dtype in cast_types.items()
    }
    cast_failed = {
        name: F.isnull(name) & F.isnotnull(raw) for name, raw in raw_names.items()
    }
    defect = F.expr(f"""CASE WHEN field_count < {len(schema)} THEN 'too_few_fields'
            WHEN field_count > {len(schema)} THEN 'too_many_fields'
            ELSE concat('bad_', bad_column) END AS defect""")
    return (
        split_csv(lines_df, [raw_names.get(name, name) for name in schema.names], sep)
        .withColumns(casts)
        .withColumn("bad_column", first_matching_label(cast_failed))
        .select(
            *lines_df.columns,
            with_pushdown_barrier(*schema.names, "field_count", "bad_column", defect),
        )
    )


def well_formed(lines_df: DataFrame, schema: StructType, sep: str = ",") -> DataFrame:
    """Return the lines that match ``schema``, replacing ``line`` with the parsed columns."""
    passthrough_columns = [name for name in lines_df.columns if name != "line"]
    valid_df = parse_csv(lines_df, schema, sep).filter(F.col("defect").isNull())
    return valid_df.select(*passthrough_columns, *schema.names)


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType, sep: str = ","
) -> DataFrame:
    """Read a CSV file or directory, dropping lines that do not match ``schema``."""
    # Parse with positional names so schema columns cannot collide with intermediate columns.
    positional_schema = schema_of(
        **{f"_c{i}": field.dataType for i, field in enumerate(schema)}
    )
    return well_formed(read_text(spark, path), positional_schema, sep).toDF(
        *schema.names
    )


def read_raw_csv(
    spark: SparkSession, path: str, sep: str = ",", width: int | None = None
) -> DataFrame:
    """Read the non-blank lines of a file or directory as string columns ``_c0``, ``_c1``, etc.

    Rows are null-padded or truncated to ``width``, which defaults to the first line's field count.
    """
    width = first_line_width(spark, path, sep) if width is None else width
    names = [f"_c{position}" for position in range(width)]
    return split_csv(read_text(spark, path), names, sep).select(*names)


def first_line_width(spark: SparkSession, path: str, sep: str = ",") -> int:
    """Return the field count of the first non-blank line in a file or directory, or 0 if none."""
    for part_file in Location(spark, path).required().files():
        lines_df = filter_non_blank(read_text(spark, part_file.uri))
        first_row = lines_df.select(F.size(split_csv_line("line", sep))).head()
        if first_row:
            return first_row[0]
    return 0


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType, *, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV export that Spark wrote with ``schema``.

    ``line_breaks`` enables multiline quoted values, at the cost of reading each file in a single
    task. Disable it for data that cannot contain line breaks.
    """
    reader = spark.read.schema(schema).options(multiLine=line_breaks, lineSep="\n")
    return reader.csv(Location(spark, path).literal)


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_strict_integer(text, data_type)
    return text.try_cast(data_type)
