"""Read customer snapshots: JSON Lines directories named ``cust_output_json_<yyyyMMddHHmmss>``."""

from pyspark.sql import DataFrame, SparkSession

from quaywork.sources.lines import read_lines
from quaywork.storage.location import Location

SNAPSHOT_PREFIX = "cust_output_json_"

# Spark writes this empty marker file to the output directory once all write tasks have committed.
SUCCESS_MARKER = "_SUCCESS"


def list_snapshots(
    spark: SparkSession, root: str, prefix: str = SNAPSHOT_PREFIX
) -> dict[str, bool]:
    """Map each snapshot directory name, oldest first, to whether its write completed."""
    root_dir = Location(spark, root).required()
    names = sorted(name for name in root_dir.names() if name.startswith(prefix))
    return {name: (root_dir / name / SUCCESS_MARKER).exists() for name in names}


def read_snapshot_lines(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Read the named snapshots into ``folder`` and ``line`` columns."""
    return read_lines(spark, root, names).selectExpr("file_name AS folder", "line")
