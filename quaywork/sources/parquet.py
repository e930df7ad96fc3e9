"""Read Parquet directories with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quaywork.storage.location import Location


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet using the column order and types of ``schema``, including partition columns.

    The schema applies even if the directory is empty.
    """
    return (
        spark.read.schema(schema)
        .parquet(Location(spark, path).literal)
        .select(*schema.names)
    )
