"""Parse unquoted delimited text. Every line becomes a row, and invalid fields become null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaywork.functions.columns import with_pushdown_barrier
from quaywork.functions.delimited import plain_fields_sql, plain_value_sql


def column_sql(schema: StructType) -> dict[str, str]:
    """Map each column in ``schema`` to the SQL that parses it from the ``fields`` array."""
    return {
        field.name: plain_value_sql(f"get(fields, {index})", field.dataType)
        for index, field in enumerate(schema)
    }


def split_plain_fields(sep: str = ",") -> Column:
    """Split the ``line`` column on every occurrence of ``sep``."""
    return F.expr(plain_fields_sql("line", sep))


def with_typed_fields(
    lines: DataFrame, fields: Column, schema: StructType
) -> DataFrame:
    """Add the raw ``fields`` array and the typed columns parsed from it."""
    typed_cols = {name: F.expr(sql) for name, sql in column_sql(schema).items()}
    return lines.select("*", with_pushdown_barrier(fields.alias("fields"))).withColumns(
        typed_cols
    )


def parse_plain_text(lines: DataFrame, schema: StructType, sep: str = ",") -> DataFrame:
    """Add ``fields`` and the schema's columns. Missing fields are null; extra ones are ignored."""
    return with_typed_fields(lines, split_plain_fields(sep), schema)
