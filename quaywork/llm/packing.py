"""Bin-pack tokenized documents into training sequences, splitting only those that are too long.

Only a histogram of lengths is collected to the driver. :mod:`quaywork.llm.packing_plan` turns it
into slots for each length, and the chunks of each length are ranked to look up their slots.
"""

import math
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywork.errors import JobError
from quaywork.llm.corpus import let
from quaywork.llm.packing_plan import Plan, plan_packing
from quaywork.llm.tokens import ID_BYTES, tokenize
from quaywork.storage.scratch import ScratchSpace

_GROUPS_PER_PARTITION = 8


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Pack documents using :func:`split_into_chunks` and :func:`assign_chunks_to_sequences`."""
    return assign_chunks_to_sequences(
        split_into_chunks(docs, tokenizer_file, capacity, end_id), capacity
    )


def split_into_chunks(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (offset in the document),
    ``length`` and ``ids`` for each chunk. ``end_id`` is appended to every document, so a null or
    empty text yields a single one-token chunk. Only documents longer than ``capacity`` are split,
    into full chunks and a remainder. Rows with null or duplicate ids are processed like any other.
    """

    def build_chunks(ids: Column) -> Column:
        num_tokens = (F.octet_length(ids) / ID_BYTES).cast("long")

        def build_chunk(start: Column) -> Column:
            first_byte = (start * ID_BYTES + 1).cast("int")
            return F.struct(
                (start / capacity).cast("int").alias("piece"),
                start.alias("start"),
                F.least(num_tokens - start, F.lit(capacity)).alias("length"),
                F.substring(ids, first_byte, capacity * ID_BYTES).alias("ids"),
            )

        return F.transform(
            F.sequence(F.lit(0), num_tokens - 1, F.lit(capacity)), build_chunk
        )

    tokenized = tokenize(docs, tokenizer_file, end_id)
    return tokenized.select("doc_id", F.inline(let(F.col("ids"), build_chunks)))


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Existing ``sequence_id`` and ``offset``
    columns are replaced; other columns are passed through. The assignment is deterministic for
    the same rows and the same number of shuffle partitions.
    """
    spark = chunks.sparkSession
    chunks = ScratchSpace(spark).write(chunks.drop("sequence_id", "offset"))
    histogram = _length_histogram(chunks, capacity)

    # Salt frequent lengths into several groups to avoid skewed window partitions.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokens = histogram * np.arange(capacity + 1)
    num_salts = -(
        -tokens // max(math.ceil(tokens.sum() / partitions / _GROUPS_PER_PARTITION), 1)
    )
    length = F.col("length").cast("int")
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.get(_long_array(num_salts), length))
    group = F.get(_long_array(np.cumsum(num_salts) - num_salts), length) + salt

    group_sizes = np.zeros(num_salts.sum(), np.int64)
    for group_id, size in chunks.groupBy(group).count().collect():
        group_sizes[group_id] = size
    lookup_bc = spark.sparkContext.broadcast(
        (
            np.cumsum(group_sizes) - group_sizes,
            _build_slot_table(plan_packing(histogram)),
        )
    )

    @F.arrow_udf("sequence_id long, offset long")
    def find_slot(group_ids: pa.Array, row_numbers: pa.Array) -> pa.Array:
        group_starts, slots = lookup_bc.value
        ranks = group_starts[group_ids.to_numpy()] + row_numbers.to_numpy() - 1
        matched_slots = slots[:, np.searchsorted(slots[0], ranks, side="right") - 1]
        first_rank, chunk_length, first_sequence, first_offset, per_sequence = (
            matched_slots
        )
        sequence_idx, slot_idx = np.divmod(ranks - first_rank, per_sequence)
        columns = [
            first_sequence + sequence_idx,
            first_offset + slot_idx * chunk_length,
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    salted = chunks.select(F.struct("*").alias("row"), group.alias("group"))
    window = Window.partitionBy("group").orderBy(
        "row.doc_id", "row.piece", F.xxhash64("row")
    )
    ranked = salted.withColumn("number", F.row_number().over(window))
    return ranked.withColumn("place", find_slot("group", "number")).select(
        "row.*", "place.*"
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return the packed ``ids`` and the chunks' ``doc_ids`` and ``lengths`` per ``sequence_id``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in chunks.groupBy(valid_length).count().collect():
        if length is None:
            raise JobError(f"{count} pieces do not have a length from 1 to {capacity}")
        histogram[length] = count
    return histogram


def _long_array(values: np.ndarray) -> Column:
    """Build an array literal from a single string to avoid one Py4J call per element."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast("array<long>")


def _build_slot_table(plan: Plan) -> np.ndarray:
    """Build the slot lookup table, with one column per pattern and length, ordered by chunk rank.

    Its rows are the first rank, the chunk length, the first sequence, the offset within the
    sequence, and the number of chunks of that length in each of the pattern's sequences.
    """
    slots, first_sequence = [], 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(pattern):
            num_chunks = len(list(run))
            slots.append(
                (length, first_sequence, offset, num_chunks, num_chunks * num_sequences)
            )
            offset += num_chunks * length
        first_sequence += num_sequences
    *fields, sizes = np.array(sorted(slots), np.int64).reshape(-1, 5).T
    return np.stack([np.cumsum(sizes) - sizes, *fields])
