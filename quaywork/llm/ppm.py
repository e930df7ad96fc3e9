"""Score texts with byte-level prediction by partial matching (PPM).

This is a pretrained PPM model with escape method C and symbol exclusion (Cleary and Witten, 1984;
Moffat, 1990). Each byte is predicted from the longest context seen in training. If the byte never
followed that context, the model applies the escape probability and backs off to the next shorter
context, excluding the bytes already ruled out. After the empty context, it falls back to a uniform
distribution over the remaining bytes.

The context trie is stored as a distributed table. A node's key packs its bytes into an integer,
with a leading sentinel bit that encodes the length. The byte 0xFF, which never occurs in UTF-8,
pads the initial context and is predicted as the end-of-text marker.

:func:`score_adaptively` needs no training: it predicts each byte from the preceding text.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.llm.corpus import Batches, slices, select_texts, to_utf8_bytes
from quaywork.llm.key_tables import (
    MAX_FREQUENT_KEYS,
    count_keys,
    small_batches,
    sum_values,
)
from quaywork.operators.lookup import lookup_join
from quaywork.storage.scratch import ScratchSpace, MaterializedFrame

_BOUNDARY = b"\xff"
_ALPHABET_SIZE = 256
_MAX_ORDER = 6
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class PpmModel:
    """A trie of contexts of up to ``order`` bytes.

    ``edges`` holds the ``count`` of each (context, next byte) pair. ``contexts`` holds the
    ``total`` of those counts, the number of ``distinct`` next bytes, and ``mass_below``: the total
    count of those bytes in the next shorter context, which is excluded after an escape.
    """

    order: int
    edges: MaterializedFrame
    contexts: MaterializedFrame


def train_ppm(train_docs: DataFrame, order: int = 5) -> PpmModel:
    """Train a model by counting each byte in all its contexts. ASCII letters are lowercased."""
    _check_order(order)
    scratch = ScratchSpace(train_docs.sparkSession)
    ngram_counts = count_keys(train_docs, partial(_ngram_keys, order=order), "long")
    suffixes = F.array(
        *(_last_bytes(F.col("key"), size + 1) for size in range(order + 1))
    )
    edges = ngram_counts.select(F.posexplode(suffixes).alias("depth", "key"), "count")
    with small_batches(train_docs.sparkSession):
        edges = scratch.store(
            edges.groupBy("depth", "key").agg(F.sum("count").alias("count"))
        )

    # At most 256 edges back off to the same shorter edge, so this join has no hot keys.
    backoff_keys = F.array(
        *(_last_bytes(F.col("key"), size) for size in range(order + 1))
    )
    backoff_counts = edges.rows.select(
        F.col("key").alias("shorter"), F.col("count").alias("below")
    )
    keyed_edges = edges.rows.withColumn("shorter", F.get(backoff_keys, "depth"))
    joined = keyed_edges.join(backoff_counts, "shorter", "left")
    contexts = joined.groupBy(_context_of(F.col("key")).alias("key")).agg(
        F.sum("count").alias("total"),
        F.count("*").alias("distinct"),
        F.zeroifnull(F.sum("below")).alias("mass_below"),
    )
    return PpmModel(order, edges, scratch.store(contexts))


def score_ppm(
    docs: DataFrame, model: PpmModel, frequent_keys: int = MAX_FREQUENT_KEYS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_bytes``, ``score`` and ``bits_per_byte`` for each row.

    The score is the log10 probability of the text and its end marker, i.e. its negated code length.
    A null or empty text is scored on the end marker only. A model trained on no rows assigns every
    byte a probability of 1/256.
    """
    max_order_edges = model.edges.rows.filter(F.col("depth") == model.order)
    contexts = model.contexts.rows.withColumnRenamed("key", "context")
    known_ngrams = max_order_edges.withColumn(
        "context", _context_of(F.col("key"))
    ).join(contexts, "context")
    probability = F.col("count") / (F.col("total") + F.col("distinct"))
    known_ngrams = known_ngrams.select(
        "key", "count", F.log10(probability).alias("value")
    )

    sums = sum_values(
        docs,
        partial(_ngram_keys, order=model.order),
        ScratchSpace(docs.sparkSession).store(known_ngrams),
        partial(_score_ngrams, model=model),
        frequent_keys,
    )
    return sums.select(
        "doc_id",
        "text_hash",
        (F.col("n_keys") - 1).alias("n_bytes"),
        F.col("total").alias("score"),
        (-F.col("total") / F.log10(F.lit(2)) / F.col("n_keys")).alias("bits_per_byte"),
    )


def score_adaptively(
    docs: DataFrame, order: int = 5, max_contexts: int = 1 << 19
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``score`` and ``bits_per_byte`` using a per-row model.

    The model starts empty and is updated after each byte is scored, so repetitive text costs few
    bits and noise costs many, in any language. To bound memory, it resets once it exceeds
    ``max_contexts``. A null or empty text costs eight bits for the end marker. Null and duplicate
    ids are passed through.
    """
    _check_order(order)

    def score_batches(batches: Batches) -> Batches:
        for batch in slices(batches, _SLICE_BYTES):
            bits = [
                _adaptive_bits(text, order, max_contexts)
                for text in to_utf8_bytes(batch["text"])
            ]
            yield batch.set_column(1, "bits", pa.array(bits, pa.float64()))

    texts = select_texts(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    return texts.mapInArrow(
        score_batches, "doc_id long, bits double, n_bytes long"
    ).select(
        "doc_id",
        "n_bytes",
        (-F.col("bits") * math.log10(2)).alias("score"),
        (F.col("bits") / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def _check_order(order: int) -> None:
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {_MAX_ORDER}")


def _adaptive_bits(text: bytes, order: int, max_contexts: int) -> float:
    padded = _BOUNDARY * order + text.lower() + _BOUNDARY
    trie: dict[bytes, dict[int, int]] = {}
    bits = 0.0
    for pos in range(order, len(padded)):
        if len(trie) > max_contexts:
            trie.clear()
        path = [
            trie.setdefault(padded[start:pos], {})
            for start in range(pos - order, pos + 1)
        ]
        bits -= math.log2(_context_path_probability(path, byte := padded[pos]))
        for counts in path:
            counts[byte] = counts.get(byte, 0) + 1
    return bits


def _context_path_probability(path: list[dict[int, int]], byte: int) -> float:
    """Return the probability of ``byte`` given per-context counts, longest context first.

    Assumes each context contains all the bytes of the previous one.
    """
    escape_probability = 1.0
    excluded: Collection[int] = ()
    for counts in path:
        if n_candidates := len(counts) - len(excluded):
            denominator = (
                sum(counts.values()) - sum(map(counts.get, excluded)) + n_candidates
            )
            if byte in counts:
                return escape_probability * counts[byte] / denominator
            escape_probability = escape_probability * n_candidates / denominator
            excluded = counts
    return escape_probability / (_ALPHABET_SIZE - len(excluded))


def _ngram_keys(column: pa.Array, order: int) -> pa.ListArray:
    """Return each text's n-gram keys: one per byte and end marker, with ``order`` context bytes."""
    lowercased = [text.lower() for text in to_utf8_bytes(column)]
    offsets = np.cumsum([0, *(len(text) + 1 for text in lowercased)])
    keys = np.empty(offsets[-1], np.int64)
    for text, start, end in zip(lowercased, offsets, offsets[1:]):
        padded = _BOUNDARY * 7 + text + _BOUNDARY
        keys[start:end] = np.ndarray(end - start, ">i8", padded, strides=1)
    sentinel_bit = 1 << 8 * (order + 1)
    keys &= sentinel_bit - 1
    keys |= sentinel_bit
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), keys)


def _last_bytes(key: Column, size: int) -> Column:
    sentinel_bit = 1 << 8 * size
    return key.bitwiseAND(sentinel_bit - 1).bitwiseOR(sentinel_bit)


def _context_of(edge: Column) -> Column:
    return F.shiftright(edge, 8)


def _score_ngrams(grams: DataFrame, model: PpmModel) -> DataFrame:
    """Compute the log10 probability ``value`` of each ``key`` from the nodes on its backoff path.

    Context keys are negated so that a single join fetches both edges and contexts.
    """
    edges = model.edges.rows.select("key", "count")
    nodes = edges.unionByName(
        model.contexts.rows.withColumn("key", -F.col("key")), allowMissingColumns=True
    )
    nodes = replace(
        model.edges, rows=nodes, size=model.edges.size + model.contexts.size
    )

    depths = range(model.order + 1)
    suffixes = F.array(*(_last_bytes(F.col("key"), depth + 1) for depth in depths))
    lookups = grams.select(
        F.col("key").alias("gram"), F.posexplode(suffixes).alias("depth", "edge")
    )
    join_keys = F.array("edge", -_context_of(F.col("edge")))
    lookups = lookup_join(
        lookups.withColumn("key", F.explode(join_keys)), nodes, ["key"]
    )

    def aggregate_level(depth: int) -> Column:
        stats = (
            F.zeroifnull(F.max(F.when(F.col("depth") == depth, F.col(name)))).alias(
                name
            )
            for name in ("count", "total", "distinct", "mass_below")
        )
        return F.struct(*stats)

    paths = lookups.groupBy("gram").agg(
        F.array(*map(aggregate_level, reversed(depths))).alias("levels")
    )
    return paths.select(
        F.col("gram").alias("key"),
        _backoff_log_probability(F.col("levels")).alias("value"),
    )


def _backoff_log_probability(levels: Column) -> Column:
    """Return a byte's log10 probability from its counts, ordered from longest to empty context."""

    def make_state(
        probability: Column, done: Column, mass: Column, symbols: Column
    ) -> Column:
        fields = {
            "probability": probability,
            "done": done,
            "mass": mass,
            "symbols": symbols,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def merge(acc: Column, level: Column) -> Column:
        n_candidates = level["distinct"] - acc["symbols"]
        denominator = level["total"] - acc["mass"] + n_candidates
        found = level["count"] > 0
        factor = F.when(found, level["count"]).otherwise(n_candidates) / denominator
        # A context with no new candidate bytes is skipped with no escape cost.
        probability = acc["probability"] * F.when(n_candidates > 0, factor).otherwise(1)
        next_state = make_state(
            probability, found, level["mass_below"], level["distinct"]
        )
        return F.when(acc["done"], acc).otherwise(next_state)

    def finish(acc: Column) -> Column:
        remaining = F.when(acc["done"], 1).otherwise(_ALPHABET_SIZE - acc["symbols"])
        return F.log10(acc["probability"] / remaining)

    zero = F.lit(0).cast("long")
    return F.aggregate(
        levels, make_state(F.lit(1.0), F.lit(False), zero, zero), merge, finish
    )
