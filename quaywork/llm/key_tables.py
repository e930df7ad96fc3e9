"""Count the keys (words, n-grams) in a corpus, and sum lookup table values over each text's keys.

The lookup table grows with the corpus and is never collected. Only a bounded number of its most
frequent keys is broadcast, which resolves nearly all occurrences map-side and removes the skew.
The rare keys are looked up with a join.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywork.llm.corpus import Batches, slices, select_texts
from quaywork.operators.lookup import lookup_join
from quaywork.session import SharedSettings
from quaywork.storage.scratch import ScratchSpace, MaterializedFrame

# Maps a column of texts to the keys of each text. Must return at least one key per text.
KeyExtractor = Callable[[pa.Array], pa.ListArray]

MAX_FREQUENT_KEYS = 1 << 20

_MAX_FREQUENT_KEY_LENGTH = 32
_SLICE_BYTES = 1 << 20
_MAX_COUNTS_IN_MEMORY = 1 << 20
_COUNTS_PER_BATCH = 1 << 15

# Sending a batch to Python keeps several copies of it in memory, all outside the executor's heap.
small_batches = SharedSettings(
    {"spark.sql.execution.arrow.maxBytesPerBatch": str(_SLICE_BYTES)}
)


def count_keys(docs: DataFrame, extract_keys: KeyExtractor, key_type: str) -> DataFrame:
    """Return each ``key`` and its ``count`` over all texts, pre-aggregating within each task.

    Materialize the result inside the ``small_batches`` context.
    """

    def count_partition(batches: Batches) -> Batches:
        buffer: list[pa.Table] = []
        for batch in _iter_text_slices(batches):
            buffer.append(_value_counts(extract_keys(batch["text"]).flatten()))
            if sum(map(len, buffer)) > 2 * _MAX_COUNTS_IN_MEMORY:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _MAX_COUNTS_IN_MEMORY:
                    yield from buffer.pop().to_batches(_COUNTS_PER_BATCH)
        if buffer:
            yield from _merge_counts(buffer).to_batches(_COUNTS_PER_BATCH)
        buffer.clear()
        pa.default_memory_pool().release_unused()

    partial_counts = select_texts(docs).mapInArrow(
        count_partition, f"key {key_type}, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_values(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    table: MaterializedFrame,
    resolve_unknown: Callable[[DataFrame], DataFrame] | None = None,
    frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Look up each text's keys in ``table`` and sum their values.

    Returns ``doc_id``, ``text_hash``, ``n_keys``, ``n_valued`` (keys with a value) and ``total``
    for each row. ``table`` has columns ``key``, ``count`` and ``value``. If given,
    ``resolve_unknown`` receives the distinct keys missing from it and assigns them a ``value``.
    """
    spark = docs.sparkSession
    scratch = ScratchSpace(docs.sparkSession)
    frequent_bc = spark.sparkContext.broadcast(
        _collect_frequent_keys(table.rows, frequent_keys)
    )

    def sum_frequent_values(batches: Batches) -> Batches:
        for batch in _iter_text_slices(batches):
            sums = _sum_known_values(extract_keys(batch["text"]), frequent_bc.value)
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "text_hash")} | sums
            )

    key_type = table.rows.schema["key"].dataType.simpleString()
    doc_sums = select_texts(docs, F.xxhash64("text").alias("text_hash")).mapInArrow(
        sum_frequent_values,
        "doc_id long, text_hash long, n_keys long, n_valued long, total double, "
        f"rare array<{key_type}>",
    )
    with small_batches(spark):
        doc_sums = scratch.write(
            doc_sums.withColumn("row_no", F.monotonically_increasing_id())
        )

    rare_keys = doc_sums.select("row_no", F.explode("rare").alias("key"))
    lookup = MaterializedFrame(
        table.rows.select("key", "value"), table.count, table.size
    )
    if resolve_unknown:
        unknown_keys = (
            rare_keys.select("key").distinct().join(lookup.rows, "key", "anti")
        )
        extra = scratch.store(resolve_unknown(scratch.write(unknown_keys)))
        combined = lookup.rows.unionByName(extra.rows)
        lookup = MaterializedFrame(
            combined, lookup.count + extra.count, lookup.size + extra.size
        )

    matched = lookup_join(rare_keys, lookup, ["key"]).dropna(subset="value")
    partials = matched.select(
        "row_no", F.lit(1).alias("n_valued"), F.col("value").alias("total")
    )
    partials = doc_sums.drop("rare").unionByName(partials, allowMissingColumns=True)
    passthrough_cols = (
        F.max(name).alias(name) for name in ("doc_id", "text_hash", "n_keys")
    )
    sum_cols = (F.sum(name).alias(name) for name in ("n_valued", "total"))
    return partials.groupBy("row_no").agg(*passthrough_cols, *sum_cols).drop("row_no")


def _iter_text_slices(batches: Batches) -> Batches:
    """Yield slices of the batches, releasing unused Arrow pool memory after each one."""
    for batch in slices(batches, _SLICE_BYTES):
        yield batch
        pa.default_memory_pool().release_unused()


def _value_counts(keys: pa.Array) -> pa.Table:
    """Count each key. Integers are counted by sorting, using far less memory than a hash table."""
    if pa.types.is_integer(keys.type):
        columns = np.unique(keys.to_numpy(), return_counts=True)
    else:
        columns = pc.value_counts(keys).flatten()
    return pa.table(list(columns), names=["key", "count"])


def _merge_numeric_counts(counts: list[pa.Table]) -> pa.Table:
    keys = np.concatenate([part["key"].to_numpy() for part in counts])
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    sums = np.zeros(len(keys), np.int64)
    for part in counts:
        sums[np.searchsorted(keys, part["key"].to_numpy())] += part["count"].to_numpy()
    return pa.table({"key": keys, "count": sums})


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    if pa.types.is_integer(counts[0]["key"].type):
        return _merge_numeric_counts(counts)
    combined = pa.concat_tables(counts)
    keys = combined["key"].combine_chunks().dictionary_encode()
    sums = np.zeros(len(keys.dictionary), np.int64)
    np.add.at(sums, keys.indices.to_numpy(), combined["count"].to_numpy())
    return pa.table({"key": keys.dictionary, "count": sums})


def _collect_frequent_keys(table: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` frequent short keys and their values, using a histogram of counts."""
    eligible = table.filter(
        F.octet_length(F.col("key").cast("string")) <= _MAX_FREQUENT_KEY_LENGTH
    )
    bucket = F.floor(4 * F.log2("count"))
    total_keys, cutoff = 0, -1
    for bucket_id, num_keys in sorted(
        eligible.groupBy(bucket).count().collect(), reverse=True
    ):
        total_keys += num_keys
        if total_keys > limit:
            cutoff = bucket_id
            break
    return (
        eligible.filter(bucket > cutoff)
        .select("key", "value")
        .toArrow()
        .combine_chunks()
    )


def _sum_known_values(
    keys: pa.ListArray, lookup: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's key count, count and sum of ``lookup`` matches, and unmatched keys."""
    encoded = keys.flatten().dictionary_encode()
    codes = pc.index_in(lookup["key"], value_set=encoded.dictionary)
    by_code = np.full(len(encoded.dictionary), np.nan)
    by_code[codes.drop_null().to_numpy()] = (
        lookup["value"].filter(codes.is_valid()).to_numpy()
    )

    values = by_code[encoded.indices.to_numpy()]
    missing = np.flatnonzero(np.isnan(values))
    values[missing] = 0
    offsets = np.concatenate(
        [[0], np.cumsum(keys.value_lengths().to_numpy(), dtype=np.int64)]
    )
    rare_offsets = np.searchsorted(missing, offsets)
    rare_keys = encoded.take(missing).dictionary_decode()
    return {
        "n_keys": np.diff(offsets),
        "n_valued": np.diff(offsets - rare_offsets),
        "total": np.add.reduceat(values, offsets[:-1]),
        "rare": pa.ListArray.from_arrays(pa.array(rare_offsets, pa.int32()), rare_keys),
    }
