"""Sketch-based estimates of distinct counts, percentiles, heavy hitters and set membership."""

import json
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quaywork.catalog.tables import read_table
from quaywork.functions.dates import load_date
from quaywork.functions.numbers import finite_or_null
from quaywork.operators.merge import merge_into
from quaywork.operators.partitions import merge_sketches, partial_sketches
from quaywork.operators.sequences import QUANTILE_SKETCH_SIZE
from quaywork.schemas import schema_of
from quaywork.sources.parquet import read_parquet
from quaywork.sources.transactions import parse_transactions
from quaywork.storage.location import Location
from quaywork.storage.scratch import ScratchSpace

PERCENTILES = (1, 25, 50, 75, 99)
KEY_COLUMNS = ("custno", "category", "product", "city", "state")

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_DISTINCT_PRECISION = 14

# With this many counters a frequency is overestimated by at most 0.1% of all rows.
_MAX_TRACKED_VALUES = 3000
_HEAVY_HITTER_FRACTION = 0.0075

# Five keys per 64-bit word, with five bits each, give a false positive rate of about 0.9%.
_BLOOM_KEYS_PER_WORD = 5
_BLOOM_NUM_HASHES = 5
_BLOOM_MIN_WORDS = 1024
_BLOOM_SCHEMA = schema_of(word_no=LongType(), bits=LongType())
_BLOOM_LAYOUT_FILE = "_layout.json"


def sketch_customers(history: DataFrame, table: str) -> None:
    """Upsert one HyperLogLog sketch of customer numbers per load date into ``table``."""
    sketch = F.hll_sketch_agg("custno", _DISTINCT_PRECISION).alias("sketch")
    partials = partial_sketches(history, ["load_dt"], sketch)
    sketches = partials.groupBy("load_dt").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    with ScratchSpace(history.sparkSession) as scratch:
        changes = scratch.store(
            sketches.withColumn("load_year", F.year(load_date()))
        ).rows
        merge_into(changes, table, ["load_dt"], "load_year")


def estimate_customers(spark: SparkSession, table: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct customers from the stored sketches.

    The unpartitioned windows process only one small row per load date.
    """
    date_window = Window.orderBy(F.unix_date(load_date()))

    def estimate_distinct_since(day_offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(
                date_window.rangeBetween(day_offset, Window.currentRow)
            )
        )

    return read_table(spark, table).select(
        "load_dt",
        F.hll_sketch_estimate("sketch").alias("day_customers"),
        estimate_distinct_since(-6).alias("week_customers"),
        estimate_distinct_since(Window.unboundedPreceding).alias("total_customers"),
    )


def estimate_amount_percentiles(history: DataFrame) -> DataFrame:
    """Estimate percentiles of the finite amounts per load date, and overall under a null date.

    Sketches are built once per date and then merged to produce the overall sketch.
    """
    partials = partial_sketches(
        history.filter(finite_or_null("amount").isNotNull()),
        ["load_dt"],
        F.count("*").alias("amounts"),
        F.kll_sketch_agg_double("amount", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = partials.rollup("load_dt").agg(
        F.sum("amounts").alias("value_count"),
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    amounts = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in PERCENTILES])
    )
    percentile_pairs = F.arrays_zip(
        F.lit(list(PERCENTILES)).alias("pct"), amounts.alias("amount")
    )
    exploded = merged.select("load_dt", "value_count", F.inline(percentile_pairs))
    return exploded.select("load_dt", "pct", "value_count", "amount")


def find_heavy_keys(history: DataFrame) -> DataFrame:
    """Find the heavy hitters in the candidate key columns, in one pass and fixed memory.

    Every value in at least 1% of the rows is reported, including null. Values below 0.5% never are.
    """

    def build_top_k_aggs(func_name: str) -> list[Column]:
        return [
            F.expr(f"{func_name}({key}, {_MAX_TRACKED_VALUES}) AS {key}")
            for key in KEY_COLUMNS
        ]

    row_count = F.count("*").alias("rows")
    partials = partial_sketches(
        history, [], row_count, *build_top_k_aggs("approx_top_k_accumulate")
    )
    merged = merge_sketches(
        partials, F.sum("rows").alias("rows"), *build_top_k_aggs("approx_top_k_combine")
    )

    def estimate_top_k(key: str) -> Column:
        top_k = F.expr(
            f"approx_top_k_estimate({key}, {math.ceil(2 / _HEAVY_HITTER_FRACTION)})"
        )
        values = top_k.cast("array<struct<key_value: string, row_estimate: bigint>>")
        return F.struct(F.lit(key).alias("column_name"), values.alias("top"))

    return (
        merged.select("rows", F.inline(F.array(*map(estimate_top_k, KEY_COLUMNS))))
        .select("rows", "column_name", F.inline("top"))
        .filter(F.col("row_estimate") >= _HEAVY_HITTER_FRACTION * F.col("rows"))
        .drop("rows")
    )


def summarise_numbers(history: DataFrame, folder: str) -> None:
    """Write a Bloom filter of loaded transaction numbers to a new folder (about two bytes per row).

    All bits for a key fall into one 64-bit word, and each word is stored as a Parquet row, so the
    filter is built and probed in parallel and never has to fit on one machine.
    """
    txn_numbers = history.select("txnno").dropna()
    num_words = max(
        _BLOOM_MIN_WORDS, math.ceil(txn_numbers.count() / _BLOOM_KEYS_PER_WORD)
    )
    bloom_filter = txn_numbers.groupBy(_bloom_word_index(num_words)).agg(
        F.bit_or(_bloom_word_mask()).alias("bits")
    )
    # Sorted word indexes take almost no space with Parquet v2 delta encoding.
    writer = bloom_filter.sortWithinPartitions("word_no").write.option(
        "parquet.writer.version", "v2"
    )
    writer.parquet(folder)
    layout_file = Location(history.sparkSession, folder) / _BLOOM_LAYOUT_FILE
    layout_file.write_text(json.dumps({"words": num_words}))


def screen_numbers(lines: DataFrame, folder: str) -> DataFrame:
    """Flag incoming transaction numbers as ``maybe_loaded`` using only the stored Bloom filter.

    There are no false negatives, and the false positive rate is about 1%.
    """
    spark = lines.sparkSession
    num_words = json.loads(
        (Location(spark, folder) / _BLOOM_LAYOUT_FILE).required().read_text()
    )["words"]
    by_txnno = parse_transactions(lines).filter(F.isnotnull("txnno")).groupBy("txnno")
    incoming = by_txnno.agg(F.count("*").alias("line_count")).select(
        "*", _bloom_word_index(num_words)
    )
    all_bits_set = (
        F.zeroifnull("bits").bitwiseAND(_bloom_word_mask()) == _bloom_word_mask()
    )
    probed = incoming.join(
        read_parquet(spark, folder, _BLOOM_SCHEMA), "word_no", "left"
    )
    return probed.select("txnno", "line_count", all_bits_set.alias("maybe_loaded"))


def _bloom_word_index(num_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("word"), "txnno"), num_words).alias("word_no")


def _bloom_word_mask() -> Column:
    # Each six-bit slice of the hash selects one of the word's 64 bits.
    bit_masks = (
        F.expr(f"shiftleft(1L, int(shiftright(xxhash64('bits', txnno), {6 * i}) & 63))")
        for i in range(_BLOOM_NUM_HASHES)
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
