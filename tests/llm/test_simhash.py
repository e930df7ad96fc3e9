import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quaywork.llm import queries
from quaywork.llm.simhash import drop_near_duplicates, link_fingerprints
from quaywork.llm.vantage import (
    ShardTree,
    find_component_roots,
    find_pairs_within_radius,
)
from quaywork.session import settings
from quaywork.storage.scratch import ScratchSpace
from tests.llm.corpora import read_texts
from tests.plans import get_shuffled_columns


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_near_pairs(points: np.ndarray, radius: int) -> set[tuple[int, int]]:
    within_radius = np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    return set(map(tuple, np.argwhere(within_radius).tolist()))


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Return random fingerprints, chains of their near-duplicates, and one dense cluster."""
    rng = np.random.default_rng(5)
    layers = [rng.integers(0, 2**64, 700, np.uint64)]
    for _ in range(6):
        flips = np.uint64(1) << rng.integers(0, 64, (3, 700), np.uint64)
        flips[2] *= rng.random(700) < 0.3
        layers.append(layers[-1] ^ np.bitwise_xor.reduce(flips))
    return np.unique(
        np.concatenate([*layers, layers[0][0] ^ np.arange(1024, dtype=np.uint64)])
    )


def test_simhash_groups_match_brute_force(spark, corpus):
    ids, texts = zip(*read_texts(corpus)) if read_texts(corpus) else ((), ())
    fingerprints = np.array([reference_simhash(text) for text in texts], np.uint64)
    roots = reference_connected_components(
        len(ids), brute_force_near_pairs(fingerprints, 2)
    )
    expected = Counter()
    for doc_id, fingerprint, root in zip(ids, fingerprints, roots):
        members = [
            other_id for other_id, other_root in zip(ids, roots) if other_root == root
        ]
        min_doc_id = min(
            (member for member in members if member is not None), default=None
        )
        expected[doc_id, f"{fingerprint:016x}", min_doc_id, len(members)] += 1
    assert (
        Counter(map(tuple, queries.simhash_groups(spark, corpus).collect())) == expected
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_tree_search_matches_brute_force(points, radius):
    expected = brute_force_near_pairs(points, radius)
    actual = np.hstack(list(find_pairs_within_radius(points, radius))).T.tolist()
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert find_component_roots(
        points, radius
    ).tolist() == reference_connected_components(len(points), expected)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_every_near_pair_is_colocated_in_a_shard(points, radius):
    shards = [
        members for _, members in ShardTree.fit(points[::5], radius, 60).route(points)
    ]
    assert len(shards) > 20
    actual = set()
    for members in shards:
        indices = np.searchsorted(points, members)
        actual |= {
            (indices[a], indices[b]) for a, b in brute_force_near_pairs(members, radius)
        }
    assert actual == brute_force_near_pairs(points, radius)


def test_large_near_duplicate_cluster_is_split_across_shards():
    flips = np.uint64(1) << np.random.default_rng(6).integers(
        0, 64, (6, 30_000), np.uint64
    )
    cluster = np.unique(np.bitwise_xor.reduce(flips))
    tree = ShardTree.fit(cluster[::10], 2, leaf_points=300)
    assert max(len(members) for _, members in tree.route(cluster)) < len(cluster) / 5


def test_sparse_edges_preserve_connected_components(spark, points):
    table = pa.table({"fingerprint": points.view(np.int64)})
    edges = link_fingerprints(
        ScratchSpace(spark).store(spark.createDataFrame(table)), 2
    ).collect()
    pairs = np.searchsorted(points, np.array(edges).view(np.uint64)).tolist()
    expected = brute_force_near_pairs(points, 2)
    assert reference_connected_components(
        len(points), pairs
    ) == reference_connected_components(len(points), expected)
    assert len(edges) < len(expected) / 2


def test_deduplication_keeps_one_original_row_per_group(spark, odd_corpus, either_join):
    docs_df = queries.read_input(spark, odd_corpus, "documents")
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and set(rows) <= set(
        docs_df.collect()
    )
    id_counts = Counter(row.doc_id for row in rows)
    assert [id_counts[n] for n in (-5, 20, 100, 101, 102)] == [1, 0, 1, 0, 0]
    assert (id_counts[3], id_counts[4], id_counts[None]) == (1, 2, 1)


def test_texts_are_shuffled_once(spark, odd_corpus):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(
            queries.read_input(spark, odd_corpus, "documents")
        )
        assert (
            sum(
                bool(cols & {"text", "row"})
                for cols in get_shuffled_columns(deduplicated_df)
            )
            == 1
        )
