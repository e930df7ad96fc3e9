"""A skew-aware left join for facts with hot keys and a lookup table of any size."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.operators.grouped_join import join_in_groups
from quaywork.operators.partitions import worth_regrouping
from quaywork.storage.scratch import ScratchSpace, MaterializedFrame

_MAX_HOT_KEYS = 500
_SAMPLE_FRACTION = 0.01
_BLOCK_BITS = (4, 10, 16)
_BITMAP_BITS = 10
# A bitmap avoids shuffling all facts, so it may exceed the broadcast threshold by this factor.
_BITMAP_SIZE_FACTOR = 4


def fits_broadcast(frame: MaterializedFrame) -> bool:
    """Whether the measured size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = frame.rows.sparkSession._jsparkSession.sessionState().conf()
    return frame.size <= conf.autoBroadcastJoinThreshold()


def lookup_join(
    facts: DataFrame,
    lookup: MaterializedFrame,
    keys: Sequence[str],
    grouped_by: str | None = None,
) -> DataFrame:
    """Left-join ``facts`` to ``lookup``, which must have one row per key.

    A lookup within the broadcast threshold is broadcast in full. Otherwise only its hot-key rows
    are broadcast, so facts with those keys (including null keys) avoid a shuffle, and the rest use
    a shuffle join. Hot keys are detected by sampling, which affects the plan but not the result.

    With ``grouped_by``, the shuffle join also clusters the facts for a write partitioned by it.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        joined = facts.join(F.broadcast(lookup.rows), keys, "left")
    else:
        is_hot = F.xxhash64(*keys).isin(_find_hot_key_hashes(facts, keys))
        broadcast_joined = facts.filter(is_hot).join(
            F.broadcast(lookup.rows.filter(is_hot)), keys, "left"
        )
        if grouped_by:
            shuffle_joined = join_in_groups(
                facts.filter(~is_hot), lookup, keys, grouped_by
            )
            if worth_regrouping(facts, [grouped_by]):
                broadcast_joined = broadcast_joined.hint("rebalance", F.col(grouped_by))
        else:
            shuffle_joined = facts.filter(~is_hot).join(
                lookup.rows.hint("merge"), keys, "left"
            )
        joined = broadcast_joined.unionByName(shuffle_joined)
    return joined.select(
        *facts.columns, *(c for c in lookup.rows.columns if c not in keys)
    )


def prefilter_by_keys(
    facts: DataFrame, filter_keys: MaterializedFrame, key: str, scratch: ScratchSpace
) -> DataFrame:
    """Prefilter ``facts`` by integer ``filter_keys`` before a shuffle. May keep false positives.

    The key range is pushed down to the scan for file skipping. Facts in that range are semi-joined
    to a broadcast of the keys or, if there are too many, a bitmap of them. If the bitmap is also
    too large, progressively coarser blocks of consecutive keys are used instead.
    """
    min_key, max_key = filter_keys.rows.agg(F.min(key), F.max(key)).first()
    in_range = facts.filter(F.col(key).between(min_key, max_key))
    block_filter = _build_block_filter(filter_keys, key, scratch)
    return in_range.join(*block_filter, "semi") if block_filter else in_range


def split_by_keys(
    facts: DataFrame,
    filter_keys: MaterializedFrame,
    key: str,
    scratch: ScratchSpace,
    *,
    drop_certain: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split facts, without a shuffle, into those :func:`prefilter_by_keys` might keep and the rest.

    Use ``drop_certain`` when deleting the matching facts. If the keys or their bitmap can be
    broadcast, the filter is exact, so the first DataFrame is then empty and requires no scan.
    """
    exact_filter = _build_exact_filter(filter_keys, key, scratch)
    if exact_filter and drop_certain:
        return facts.limit(0), facts.join(*exact_filter, "anti")
    if block_filter := exact_filter or _build_coarse_filter(filter_keys, key, scratch):
        return facts.join(*block_filter, "semi"), facts.join(*block_filter, "anti")
    return facts.filter(F.isnotnull(key)), facts.filter(F.isnull(key))


def _build_block_filter(
    filter_keys: MaterializedFrame, key: str, scratch: ScratchSpace
) -> tuple[DataFrame, Column] | None:
    """Return the most selective broadcast filter and its join condition, or ``None`` if none fits."""
    return _build_exact_filter(filter_keys, key, scratch) or _build_coarse_filter(
        filter_keys, key, scratch
    )


def _build_exact_filter(
    filter_keys: MaterializedFrame, key: str, scratch: ScratchSpace
) -> tuple[DataFrame, Column] | None:
    """Return a broadcast and join condition matching exactly the keys, or ``None`` if too large."""
    if fits_broadcast(filter_keys):
        keys = filter_keys.rows.select(F.col(key).alias("wanted_key"))
        return F.broadcast(keys), F.col(key) == F.col("wanted_key")
    return _build_bitmap_filter(filter_keys, key, scratch)


def _build_coarse_filter(
    filter_keys: MaterializedFrame, key: str, scratch: ScratchSpace
) -> tuple[DataFrame, Column] | None:
    """Return a broadcast and join condition matching whole key blocks, or ``None`` if too large."""
    for bits in _BLOCK_BITS:
        block = F.shiftright(key, bits)
        blocks = filter_keys.rows.select(block.alias("wanted_block"))
        distinct_blocks = scratch.store(blocks.distinct())
        if fits_broadcast(distinct_blocks):
            return F.broadcast(distinct_blocks.rows), block == F.col("wanted_block")
    return None


def _build_bitmap_filter(
    filter_keys: MaterializedFrame, key: str, scratch: ScratchSpace
) -> tuple[DataFrame, Column] | None:
    """Return a broadcast bitmap of non-empty key blocks and its join condition, if it fits."""
    block = F.shiftright(key, _BITMAP_BITS)
    word_indices = range(1 << _BITMAP_BITS - 6)
    word_index = F.shiftright(key, 6).bitwiseAND(len(word_indices) - 1).cast("int")
    bit_mask = F.expr(f"shiftleft(1L, int(`{key}` & 63))")
    word_aggs = (
        F.bit_or(F.when(word_index == n, bit_mask).otherwise(0)).alias(f"wanted_{n}")
        for n in word_indices
    )
    bitmap = scratch.store(
        filter_keys.rows.groupBy(block.alias("wanted_block")).agg(*word_aggs)
    )
    if not fits_broadcast(replace(bitmap, size=bitmap.size // _BITMAP_SIZE_FACTOR)):
        return None
    word = F.get(F.array(*(f"wanted_{n}" for n in word_indices)), word_index)
    return F.broadcast(bitmap.rows), (block == F.col("wanted_block")) & (
        word.bitwiseAND(bit_mask) != 0
    )


def _find_hot_key_hashes(facts: DataFrame, keys: list[str]) -> list[int]:
    sample = facts.select(F.xxhash64(*keys).alias("key")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    hot_keys = (
        sample.groupBy("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .limit(_MAX_HOT_KEYS)
    )
    return [row.key for row in hot_keys.collect()]
