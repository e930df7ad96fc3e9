import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from quaywork.catalog.tables import read_table
from quaywork.errors import DataValidationError
from quaywork.operators.as_of import as_of_join
from quaywork.operators.components import find_connected_components, build_edges_by_key
from quaywork.operators.counting import preview
from quaywork.operators.lookup import lookup_join, prefilter_by_keys
from quaywork.operators.merge import BLOCK_COLUMN, with_key_block, merge_into
from quaywork.operators.partitions import partition_sizes, resize_partitions
from quaywork.operators.picking import deduplicate_by_key
from quaywork.operators.reconcile import (
    reconcile_line_counts,
    differing_partitions,
    reconcile_counts,
)
from quaywork.operators.sampling import sample_per_group
from quaywork.operators.sequences import (
    compress_to_ranges,
    compute_range_boundaries,
    with_preceding_max,
)
from quaywork.session import settings, create_small_df
from quaywork.storage.scratch import ScratchSpace
from tests import brute_force
from tests.comparing import assert_rows_equal, to_tuples
from tests.files import list_data_files

# One third of the rows share a hot key, and another third have a null key.
SKEWED_KEY_EXPR = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


def test_lookup_join_returns_each_fact_row_once(spark, scratch, either_join):
    facts_df = spark.range(6000).selectExpr("id", SKEWED_KEY_EXPR)
    lookup = scratch.store(
        spark.range(3000).selectExpr("id AS key", "id * 2 AS double")
    )
    expected = [
        (n, key, key * 2 if key and key < 3000 else None)
        for n, key in to_tuples(facts_df)
    ]
    assert_rows_equal(lookup_join(facts_df, lookup, ["key"]), expected)


def test_lookup_join_without_broadcast_avoids_skew_on_hot_and_null_keys(spark, scratch):
    facts_df = spark.range(0, 60_000, numPartitions=8).selectExpr(SKEWED_KEY_EXPR)
    lookup = scratch.store(spark.range(60_000).selectExpr("id AS key", "id AS value"))
    with settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.autoBroadcastJoinThreshold": "1k"}
    ):
        sizes = to_tuples(partition_sizes(lookup_join(facts_df, lookup, ["key"])))
    assert (
        sum(count for _, count in sizes) == 60_000
        and max(count for _, count in sizes) < 6000
    )


def test_prefilter_keeps_all_target_keys_with_few_false_positives(spark, scratch):
    target_keys = [-50_000, *range(1000, 9000), 49_999]
    stored_keys = scratch.store(
        create_small_df(spark, [(n,) for n in target_keys], "id long")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        filtered_df = prefilter_by_keys(
            spark.range(-90_000, 90_000), stored_keys, "id", scratch
        )
        actual_keys = {n for (n,) in to_tuples(filtered_df)}
    assert actual_keys >= set(target_keys) and len(actual_keys) < len(target_keys) + 100


def test_as_of_join_returns_latest_state_including_nulls(spark, scratch, either_join):
    day1, day2, day3, day4 = (date(2024, 3, day) for day in (1, 2, 3, 4))
    changes = [(1, day2, "old"), (1, day4, None)]
    states_df = create_small_df(spark, changes, "k int, since date, v string")
    expected = [
        (1, day1, None, None),
        (1, day2, day2, "old"),
        (1, day3, day2, "old"),
        (1, day3, day2, "old"),
        (1, day4, day4, None),
        (1, None, None, None),
        (None, day4, None, None),
    ]
    facts_df = create_small_df(spark, [row[:2] for row in expected], "k int, day date")
    assert_rows_equal(
        as_of_join(facts_df, states_df, "k", "day", "since", scratch), expected
    )


def test_deduplicate_by_key_sorts_nulls_last_and_text_by_code_point(spark):
    rows = [
        (1, None, 1),
        (1, "𠮷", 2),
        (1, "￮", None),
        (1, "￮", 9),
        (None, "a", 1),
        (2, None, None),
    ]
    deduplicated_df = deduplicate_by_key(
        create_small_df(spark, rows, "k int, text string, n int"), "k"
    )
    assert_rows_equal(deduplicated_df, [(1, "￮", 9), (2, None, None)])


def test_connected_components_on_long_chain_star_and_random_edges(spark, scratch):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(-(2**63), n) for n in range(400, 700)]
    edges += [(rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(150)]
    vertex_ids = [-(2**63), *range(1000)]
    components_df = find_connected_components(
        create_small_df(spark, [(n,) for n in vertex_ids], "id long"),
        create_small_df(spark, edges, "a long, b long"),
        scratch,
    )
    assert_rows_equal(components_df, brute_force.connected_groups(vertex_ids, edges))


def test_shared_keys_connect_ids_without_generating_all_pairs(
    spark, scratch, either_join
):
    members = [(n, "hot") for n in range(50)] + [
        (49, "tail"),
        (60, "tail"),
        (70, None),
        (71, None),
    ]
    members = create_small_df(spark, members, "id long, key string")
    edges_df = build_edges_by_key(members, ["key"], scratch)
    assert edges_df.count() == 50
    components_df = find_connected_components(
        members.select("id").distinct(), edges_df, scratch
    )
    assert_rows_equal(components_df.drop("id").distinct(), [(0, 51), (70, 1), (71, 1)])


def test_merge_upserts_and_deletes_in_affected_blocks_only(spark, db, tmp_path):
    def merge_and_list_files(rows, blocks):
        changes_df = create_small_df(spark, rows, "k long, v int")
        changes_df = with_key_block(
            changes_df, f"{db}.t", "k", block_keys=4, blocks=blocks
        )
        merge_into(changes_df, f"{db}.t", ["k"], BLOCK_COLUMN, keep=F.col("v") > 0)
        return set(list_data_files(tmp_path / "warehouse" / "t"))

    files_before = merge_and_list_files(
        [(None, 1), *((k, 1) for k in range(100))], blocks=15
    )
    files_after = merge_and_list_files([(None, 2), (0, 0), (100, 3)], blocks=3)
    expected = [(None, 2), (100, 3), *((k, 1) for k in range(1, 100))]
    assert_rows_equal(read_table(spark, f"{db}.t").drop(BLOCK_COLUMN), expected)
    assert len(files_before) == 16 and len(files_before - files_after) <= 3


def test_fingerprints_detect_differences_missed_by_counts_and_sums(spark):
    nan = float("nan")
    cases = {
        "equal": (
            [("a", "", 0.0), (None, "b", nan)],
            [(None, "b", nan), ("a", "", -0.0)],
        ),
        "null moved": ([(None, "a", 1.0)], [("a", None, 1.0)]),
        "text moved": ([("ab", "c", 1.0)], [("a", "bc", 1.0)]),
        "emptied": ([(None, "a", 1.0)], [("", "a", 1.0)]),
        "swapped": (
            [("a", "x", 1.0), ("b", "x", 2.0)],
            [("a", "x", 2.0), ("b", "x", 1.0)],
        ),
        "pairs": ([("a", "x", 1.0)] * 2, [("b", "x", 1.0)] * 2),
    }

    def build_df(side):
        rows = [(name, *row) for name, case in cases.items() for row in case[side]]
        return create_small_df(spark, rows, "name string, a string, b string, x double")

    expected = dict.fromkeys(cases.keys() - {"equal"}, "content_differs")
    assert differing_partitions(build_df(0), build_df(1), "name") == expected


def test_count_mismatch_is_reported_and_raises_only_in_strict_mode(spark):
    assert_rows_equal(reconcile_counts(spark.range(3), spark.range(0)), [(3, 0, False)])
    assert_rows_equal(
        reconcile_counts(spark.range(3), spark.range(3), strict=True), [(3, 3, True)]
    )
    with pytest.raises(DataValidationError):
        reconcile_counts(spark.range(3), spark.range(2), strict=True)


def test_missing_line_fails_reconciliation(spark):
    lines_df = create_small_df(spark, [("a",), ("b",), (" ",)], "line string")
    assert reconcile_line_counts(lines_df, spark.range(1), spark.range(1)).blank == 1
    with pytest.raises(DataValidationError):
        reconcile_line_counts(lines_df, spark.range(1), spark.range(0))


def test_compressed_ranges_cover_exactly_the_input_values(spark):
    existing = {-(2**63), -65, -64, -1, 0, *range(60, 200), 2**63 - 1}
    incoming = {-2, -1, 1, 199, 200, 2**63 - 2}
    dfs = (
        create_small_df(spark, [(None,), *zip(values)], "n long")
        for values in (existing, incoming)
    )
    ranges = to_tuples(compress_to_ranges(*dfs))
    actual = [
        (is_existing, n)
        for is_existing, low, high in ranges
        for n in range(low, high + 1)
    ]
    assert_rows_equal(actual, [(n in existing, n) for n in existing | incoming])


def test_preceding_max_propagates_across_all_null_ranges(spark, scratch):
    value_col = F.when(F.col("id").isin(5, 900), F.col("id"))
    with settings(spark, NO_COALESCE_CONF):
        actual = to_tuples(
            with_preceding_max(spark.range(1000), "id", value_col, "before", scratch)
        )
    assert_rows_equal(
        actual, [(n, 900 if n > 900 else 5 if n > 5 else None) for n in range(1000)]
    )


def test_range_boundaries_preserve_precision_for_large_integers(spark):
    boundaries = compute_range_boundaries(spark.range(2**62, 2**62 + 200_000), "id", 4)
    assert [(n - 2**62) / 200_000 for n in boundaries] == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.002
    )


def test_sample_has_exact_size_and_is_independent_of_partitioning(
    spark, scratch, either_join
):
    input_df = spark.range(200_003).selectExpr(
        "id", "if(id < 3, 'small', 'large') AS name"
    )

    def collect_sample(df):
        return sorted(
            to_tuples(sample_per_group(df, "name", "id", lambda _: F.lit(500), scratch))
        )

    sample = collect_sample(input_df)
    assert sample == collect_sample(
        input_df.repartition(5).sortWithinPartitions(F.desc("id"))
    )
    assert [row[1:] for row in sample] == [("small", 1.0)] * 3 + [
        ("large", 400.0)
    ] * 500


def test_resize_partitions_with_and_without_shuffle(spark):
    skewed_df = spark.range(0, 1000, numPartitions=4).filter("id < 300")
    assert_rows_equal(
        partition_sizes(resize_partitions(skewed_df, 2)), [(0, 150), (1, 150)]
    )
    assert_rows_equal(
        partition_sizes(resize_partitions(skewed_df, 2, shuffle=False)), [(0, 300)]
    )
    with pytest.raises(ValueError):
        resize_partitions(skewed_df, 0)


def test_preview_with_and_without_sort_order(spark):
    assert_rows_equal(preview(spark.range(100), 2, ["id:desc"]), [(1, 99), (2, 98)])
    assert [row.row_no for row in preview(spark.range(100), 3).collect()] == [1, 2, 3]


def test_prefilter_is_exact_for_many_sparse_keys(spark, scratch):
    key_rows = [(n,) for n in (-(2**63), *range(-9000, 9000, 7), 2**63 - 1)]
    stored_keys = scratch.store(create_small_df(spark, key_rows, "id long"))
    edge_cases_df = create_small_df(
        spark, [key_rows[0], key_rows[-1], (None,)], "id long"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        assert_rows_equal(
            prefilter_by_keys(
                spark.range(-9000, 9000).union(edge_cases_df),
                stored_keys,
                "id",
                scratch,
            ),
            key_rows,
        )
