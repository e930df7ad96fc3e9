"""Detect near-duplicate documents with SimHash (Charikar, 2002) and vantage-point trees.

Exact duplicates share a fingerprint and are aggregated first, so each fingerprint is searched once.
The top levels of a tree partition the fingerprints into overlapping shards, and a tree within each
shard runs an exact search for pairs. Each shard emits one edge per fingerprint instead of all pairs.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaywork.llm.corpus import Batches, slices, select_texts, to_utf8_bytes
from quaywork.llm.vantage import ShardTree, find_component_roots
from quaywork.operators.components import find_connected_components
from quaywork.operators.lookup import lookup_join
from quaywork.storage.scratch import ScratchSpace, MaterializedFrame

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SLICE_BYTES = 1 << 20
_HASHES_PER_VOTE = 1 << 15
_SHARD_SIZES = 2048, 1_000_000
_SAMPLE_PER_SHARD = 128
_MAX_SAMPLE_SIZE = 2_000_000


def simhash(text: bytes, shingle_size: int = SHINGLE_WORDS) -> int:
    """Return a signed fingerprint of the bits set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a
    shingle counts. A text shorter than ``shingle_size`` words forms a single shingle, and a text
    with no words hashes to zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_size, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance`` (at most
    five). Each connected component is identified by its smallest id. Null, empty and blank texts
    have fingerprint zero and are linked like any other. Every row counts as a document, even with a
    null or duplicate id. ``component_id`` is null if all ids in the component are null.
    """
    return _with_components(docs, shingle_size, max_distance).select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Deduplicate to one row per :func:`near_duplicate_groups` component, preserving all columns.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by content
    hashes.
    """
    grouped = _with_components(docs, shingle_size, max_distance)
    canonical_keys = grouped.filter(F.col("identity") == F.col("first")).select(
        "identity"
    )
    row_key = _row_key(F.col("doc_id").cast("long"), F.xxhash64("text"))
    # Match the key types exactly so that the join and the window share one shuffle of the texts.
    row_key = row_key.cast(canonical_keys.schema["identity"].dataType)
    rows = docs.select(row_key.alias("identity"), F.struct("*").alias("row"))
    window = Window.partitionBy("identity").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    ranked = rows.join(canonical_keys, "identity", "semi").withColumn(
        "nth", F.row_number().over(window)
    )
    return ranked.filter(F.col("nth") == 1).select("row.*")


def link_fingerprints(fingerprints: MaterializedFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` that transitively connect fingerprints within ``max_distance``."""
    tree = _fit_shards(fingerprints, max_distance)

    def assign_shards(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            shards, members = zip(
                *tree.route(batch["fingerprint"].to_numpy().view(np.uint64))
            )
            shard_ids = np.repeat(shards, [len(points) for points in members])
            points = np.concatenate(members).view(np.int64)
            yield pa.record_batch({"shard": shard_ids, "fingerprint": points})

    def find_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        roots = points[find_component_roots(points.view(np.uint64), max_distance)]
        return pa.table({"a": roots[roots != points], "b": points[roots != points]})

    assigned = fingerprints.rows.select("fingerprint").mapInArrow(
        assign_shards, "shard long, fingerprint long"
    )
    shards = assigned.repartition(tree.shard_count, "shard").groupBy("shard")
    return shards.applyInArrow(find_edges, "a long, b long")


def _fit_shards(fingerprints: MaterializedFrame, max_distance: int) -> ShardTree:
    """Choose vantage points from a bounded sample, targeting at least one shard per core."""
    cores = fingerprints.rows.sparkSession.sparkContext.defaultParallelism
    shard_size = int(np.clip(fingerprints.count // cores, *_SHARD_SIZES))
    fraction = min(
        _SAMPLE_PER_SHARD / shard_size, _MAX_SAMPLE_SIZE / max(fingerprints.count, 1)
    )
    sample = fingerprints.rows.select("fingerprint").sample(fraction, seed=0).toArrow()
    points = sample["fingerprint"].to_numpy().view(np.uint64)
    return ShardTree.fit(points, max_distance, fraction * shard_size)


def _row_key(doc_id, text_hash):
    """Build a row key that sorts by id, nulls last, and has null-safe equality."""
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def _with_components(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity`` and ``fingerprint``, and its component's size and ``first`` key."""

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in slices(batches, _SLICE_BYTES):
            hashes = [
                simhash(text, shingle_size) for text in to_utf8_bytes(batch["text"])
            ]
            yield batch.set_column(1, "fingerprint", pa.array(hashes, pa.int64()))

    scratch = ScratchSpace(docs.sparkSession)
    rows = select_texts(docs, F.xxhash64("text").alias("text_hash")).mapInArrow(
        compute_fingerprints, "doc_id long, fingerprint long, text_hash long"
    )
    row_key = _row_key(F.col("doc_id"), F.col("text_hash"))
    rows = scratch.write(rows).withColumn("identity", row_key)

    fingerprint_aggs = F.min("identity").alias("first"), F.count("*").alias("copies")
    fingerprints = scratch.store(rows.groupBy("fingerprint").agg(*fingerprint_aggs))
    nodes = fingerprints.rows.withColumnRenamed("fingerprint", "id")
    edges = link_fingerprints(fingerprints, max_distance)
    nodes = scratch.write(find_connected_components(nodes, edges, scratch))

    # Most documents are singletons and need no entry in the lookup tables that are joined back.
    duplicates = nodes.filter((F.col("group_size") > 1) | (F.col("copies") > 1))
    component_aggs = F.min("first").alias("first"), F.sum("copies").alias(
        "component_size"
    )
    components = scratch.store(duplicates.groupBy("group_id").agg(*component_aggs))
    members = duplicates.select(F.col("id").alias("fingerprint"), "group_id")
    members = scratch.store(
        lookup_join(members, components, ["group_id"]).drop("group_id")
    )
    singleton_defaults = {
        "first": F.coalesce("first", "identity"),
        "component_size": F.coalesce("component_size", F.lit(1)),
    }
    return lookup_join(rows, members, ["fingerprint"]).withColumns(singleton_defaults)
