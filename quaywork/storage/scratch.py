"""Materialize intermediate results on shared storage so they survive executor loss."""

import itertools
import tempfile
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from quaywork.errors import JobError
from quaywork.storage.location import Location, TempFolder

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame on shared storage, with its row count and estimated in-memory size in bytes."""

    rows: DataFrame
    count: int
    size: int


class ScratchSpace(TempFolder):
    """A job's working folder below ``spark.checkpoint.dir``.

    Use it in a ``with`` block, unless the job returns a DataFrame that still reads from it.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(Location(spark, shared_folder(spark)), "quaywork_")
        self._numbers = itertools.count()

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and read the result back to truncate the lineage."""
        output_dir = self / f"stored-{next(self._numbers)}"
        rows.write.parquet(output_dir.uri)
        return self.spark.read.schema(rows.schema).parquet(output_dir.literal)

    def store(self, rows: DataFrame) -> MaterializedFrame:
        """Materialize ``rows`` with :meth:`write`, collecting count and size in the same pass."""
        observation = Observation()
        aggs = F.count("*").alias("count"), F.sum(
            _estimate_row_size(rows.schema)
        ).alias("size")
        materialized_df = self.write(rows.observe(observation, *aggs))
        metrics = observation.get
        return MaterializedFrame(
            materialized_df, metrics["count"], metrics["size"] or 0
        )


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise JobError("set spark.checkpoint.dir to a folder that every executor can reach")


def _estimate_row_size(schema: StructType) -> Column:
    size = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            size += F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    return size
