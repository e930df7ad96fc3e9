"""Schemas for customers, transactions and the raw line records of their source files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def schema_of(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by nullable ``columns``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or ()), *new_fields])


CUSTOMER = schema_of(
    id=LongType(),
    custfname=StringType(),
    custlname=StringType(),
    custage=ShortType(),
    custprofession=StringType(),
)
TRANSACTION = schema_of(
    txnno=LongType(),
    txndate=StringType(),
    custno=LongType(),
    amount=DoubleType(),
    category=StringType(),
    product=StringType(),
    city=StringType(),
    state=StringType(),
    spendby=StringType(),
)
HISTORY = schema_of(TRANSACTION, load_dt=StringType())

CUSTOMER_COLUMNS = tuple(CUSTOMER.names)
TRANSACTION_COLUMNS = tuple(TRANSACTION.names)
HISTORY_COLUMNS = tuple(HISTORY.names)

# Line records store text files as one row per line; line_id is unique and orders a file's lines.
CUSTOMER_LINES = schema_of(
    line_id=LongType(),
    file_name=StringType(),
    arrived_at=TimestampNTZType(),
    line=StringType(),
)
TRANSACTION_LINES = schema_of(
    line_id=LongType(),
    load_dt=StringType(),
    arrived_at=TimestampNTZType(),
    line=StringType(),
)
SNAPSHOT_LINES = schema_of(
    line_id=LongType(), folder=StringType(), finished=BooleanType(), line=StringType()
)

RUN_CALENDAR = schema_of(run_id=LongType(), run_ts=TimestampNTZType())
