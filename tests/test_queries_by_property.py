"""Check queries with no single exact result using brute force, error bounds or held-out rows."""

import math
import statistics
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from quaywork.queries import all_queries
from quaywork.queries.plain_sql import with_line_formats
from quaywork.schemas import CUSTOMER
from quaywork.sinks.lines import encode_file_name
from quaywork.storage.location import piece_order
from tests.brute_force import WHITE_SPACE, clipped_limits, connected_groups
from tests.comparing import assert_rows_equal, run_sql, to_tuples

QUERIES = all_queries()


@pytest.fixture
def result(spark, data_dir):
    return lambda name: to_tuples(QUERIES[name](spark, str(data_dir)))


@pytest.fixture
def select(data_dir):
    return lambda sql: to_tuples(run_sql(data_dir, with_line_formats(sql)))


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_resize_partitions_balances_rows_across_files(result, select):
    [(total,)] = select("SELECT count(*) FROM txn_history")
    rows = result("resize_partitions")
    assert [row[:2] for row in rows] == [
        (n, i) for n in (1, 2, 10) for i in range(1, n + 1)
    ]
    for num_files, sizes in group_by_key((row[0], row[2]) for row in rows).items():
        assert sum(sizes) == total
        assert all(
            abs(size - total / num_files) <= max(0.05 * total / num_files, 2)
            for size in sizes
        )
    assert {row[3] for row in rows} == {total}


def test_raw_scan_infers_column_count_from_first_line_of_first_file(
    spark, data_dir, select
):
    lines = select("SELECT file_name, line_id, f FROM csv_lines")
    first_line = min(
        lines,
        key=lambda row: (piece_order(encode_file_name(row[0])), row[1]),
        default=None,
    )
    num_columns = len(first_line[2]) if first_line else 0
    raw_df = QUERIES["csv_scan_raw"](spark, str(data_dir))
    assert raw_df.columns == [f"_c{index}" for index in range(num_columns)]
    assert_rows_equal(
        raw_df.collect(),
        [(fields + [None] * num_columns)[:num_columns] for _, _, fields in lines],
    )


def test_dataset_inspect_returns_source_rows_and_consistent_counts(result, select):
    lines = [fields for (fields,) in select("SELECT f FROM csv_lines ORDER BY line_id")]
    num_columns = len(lines[0]) if lines else 0
    select_as_text = "SELECT id::VARCHAR, custfname, custlname, custage::VARCHAR, custprofession FROM"
    datasets = {
        "raw_files": [
            tuple(fields + [None] * num_columns)[:num_columns] for fields in lines
        ],
        "typed_files": select(f"{select_as_text} well_formed"),
        "table": select(f"{select_as_text} cust_master"),
    }
    profiles = group_by_key(
        (row[0], row[1:]) for row in sorted(result("dataset_inspect"))
    )
    assert len(profiles["raw_files"]) == num_columns
    for name in ("typed_files", "table"):
        expected_schema = [
            (n, c.name, c.dataType.simpleString()) for n, c in enumerate(CUSTOMER, 1)
        ]
        assert [column[:3] for column in profiles[name]] == expected_schema
    for name, rows in datasets.items():
        for _, _, _, total, num_partitions, max_partition_rows, *_ in profiles[name]:
            assert (
                max_partition_rows
                <= total
                == len(rows)
                <= max_partition_rows * num_partitions
            )
        preview_rows = list(zip(*(column[6:] for column in profiles[name])))
        assert Counter(preview_rows[: len(rows)]) <= Counter(rows)


def test_synced_files_match_source_checksums(result, select):
    lines_by_file = group_by_key(
        select("SELECT file_name, encode(line) FROM cust_drop_lines")
    )
    expected = [
        (
            name,
            len(lines),
            sum(len(line) + 1 for line in lines),
            sum(map(zlib.crc32, lines)),
            True,
        )
        for name, lines in lines_by_file.items()
    ]
    assert_rows_equal(result("verbatim_folder_sync"), expected)


def test_exported_ranges_are_disjoint_complete_and_balanced(result, select):
    counts = Counter(txnno for (txnno,) in select("SELECT txnno FROM txn_history"))
    ranges = sorted(result("balanced_range_export"))
    if null_key_count := counts.pop(None, 0):
        assert ranges.pop(0) == (0, None, None, null_key_count)
    assert sum(row[3] for row in ranges) == counts.total()
    assert all(
        previous[2] < current[1] for previous, current in zip(ranges, ranges[1:])
    )
    for range_id, low, high, row_count in ranges:
        assert 1 <= range_id <= 10 and low in counts and high in counts
        assert row_count == sum(
            count for txnno, count in counts.items() if low <= txnno <= high
        )
        assert row_count <= 0.12 * counts.total() + max(counts.values())


def test_audit_sample_has_exact_size_and_is_unbiased(result, select):
    lines = select("SELECT line_id, load_dt, line FROM txn_drop_lines ORDER BY line_id")
    line_ids_by_day = group_by_key((line[1], line[0]) for line in lines)
    sample = result("audit_sample")
    assert len(set(sample)) == len(sample) and {row[:3] for row in sample} <= set(lines)

    bias = 0.0
    for day, line_ids in line_ids_by_day.items():
        day_sample = [row for row in sample if row[1] == day]
        total = len(line_ids)
        assert len(day_sample) == min(total, max(10, math.ceil(total / 100)))
        assert {row[3] for row in day_sample} == {total / len(day_sample)}
        first_half = set(line_ids[: total // 2])
        bias += (
            sum(row[0] in first_half for row in day_sample)
            - len(day_sample) * len(first_half) / total
        )
    assert abs(bias) <= 2 * math.sqrt(len(sample))


def test_approx_distinct_customers_is_within_five_percent(result, select):
    customers_by_day = group_by_key(
        select("SELECT load_dt::DATE, custno FROM txn_history")
    )
    rows = result("approx_distinct_customers")
    assert len(rows) == len(customers_by_day)
    for load_dt, *estimates in rows:
        window_end = date.fromisoformat(load_dt)
        for estimate, window_days in zip(estimates, (1, 7, math.inf), strict=True):
            customers = {
                c
                for day, ids in customers_by_day.items()
                if 0 <= (window_end - day).days < window_days
                for c in ids
            }
            exact_count = len(customers - {None})
            assert abs(estimate - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )


def test_amount_percentile_rank_error_is_within_half_a_percent(result, select):
    amounts = select(
        "SELECT load_dt, amount FROM txn_history WHERE isfinite(amount) ORDER BY 2"
    )
    amounts_by_day = group_by_key(
        [*amounts, *((None, amount) for _, amount in amounts)]
    )
    quantiles_by_day = group_by_key(
        (row[0], row[1:]) for row in result("approx_amount_quantiles")
    )
    assert quantiles_by_day.keys() == amounts_by_day.keys()
    for day, quantiles in quantiles_by_day.items():
        values, size = sorted(amounts_by_day[day]), len(amounts_by_day[day])
        assert [row[:2] for row in quantiles] == [
            (pct, size) for pct in (1, 25, 50, 75, 99)
        ]
        assert [row[2] for row in quantiles] == sorted(row[2] for row in quantiles)
        for pct, _, amount in quantiles:
            lower_rank = bisect_left(values, amount)
            upper_rank = bisect_right(values, amount)
            assert lower_rank < upper_rank
            assert lower_rank <= (pct / 100 + 0.005) * size + 1
            assert upper_rank >= (pct / 100 - 0.005) * size - 1


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(result, select):
    [(total,)] = select("SELECT count(*) FROM txn_history")
    exact_counts = Counter()
    for column in ("custno", "category", "product", "city", "state"):
        exact_counts.update(
            select(f"SELECT '{column}', {column}::VARCHAR FROM txn_history")
        )
    rows = result("approx_heavy_keys")
    estimates = {row[:2]: row[2] for row in rows}
    assert len(estimates) == len(rows)
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.005 * total
            and abs(estimate - exact_counts[key]) <= 0.005 * total
        )


def test_already_loaded_check_has_no_false_negatives_and_few_false_positives(
    result, select
):
    loaded_keys = {txnno for (txnno,) in select("SELECT txnno FROM txn_history")}
    rows = result("approx_already_loaded")
    incoming = select(
        "SELECT txnno, count(*) FROM waiting WHERE txnno IS NOT NULL GROUP BY 1"
    )
    assert_rows_equal([row[:2] for row in rows], incoming)
    assert all(flag is True for txnno, _, flag in rows if txnno in loaded_keys)
    new_key_flags = [flag for txnno, _, flag in rows if txnno not in loaded_keys]
    assert sum(new_key_flags) <= 0.02 * len(new_key_flags) + 5


def test_amount_limits_match_brute_force_clipping(result, select):
    amounts = group_by_key(
        select("SELECT category, amount FROM loaded WHERE finite_amount > 0")
    )
    expected = [
        (category, *clipped_limits(values)) for category, values in amounts.items()
    ]
    assert_rows_equal(result("amount_limits_clipped"), expected)


def test_cash_model_outperforms_base_rate_on_held_out_rows(result, select):
    rows = result("spendby_imputation")
    history = select(
        "SELECT txnno, load_dt, amount, category, state, spendby FROM txn_history"
    )
    expected = []
    for *fields, spendby in history:
        label = (spendby or "").strip(WHITE_SPACE).lower()
        held_out = fields[0] is not None and fields[0] % 5 == 0
        expected.append(
            (*fields, label if label in ("cash", "credit") else None, held_out)
        )
    assert_rows_equal([row[:-1] for row in rows], expected)
    assert all(0 < row[-1] < 1 for row in rows)
    assert all(
        len(set(probs)) == 1
        for probs in group_by_key((repr(r[2:5]), r[-1]) for r in rows).values()
    )

    outcomes = group_by_key(
        (held_out, (label == "cash", p)) for *_, label, held_out, p in rows if label
    )
    if len(outcomes[True]) >= 200:
        base_rate = statistics.mean(is_cash for is_cash, _ in outcomes[False])
        model_loss = -sum(
            math.log(p if is_cash else 1 - p) for is_cash, p in outcomes[True]
        )
        baseline_loss = -sum(
            math.log(base_rate if is_cash else 1 - base_rate)
            for is_cash, _ in outcomes[True]
        )
        assert model_loss <= 0.9 * baseline_loss


def test_age_model_outperforms_mean_on_held_out_customers(result, select):
    rows = result("customer_age_imputation")
    valid_age_expr = "CASE WHEN custage BETWEEN 16 AND 110 THEN custage END"
    expected = select(f"SELECT id, {valid_age_expr}, id % 5 = 0 FROM master_customers")
    assert_rows_equal([row[:3] for row in rows], expected)
    for _, age, _, estimate, imputed_age in rows:
        assert 16 <= estimate <= 110 and imputed_age == (
            age or math.floor(estimate + 0.5)
        )

    ages = group_by_key(
        (held_out, (age, estimate)) for _, age, held_out, estimate, _ in rows if age
    )
    if len(ages[True]) >= 100:
        training_mean = statistics.mean(age for age, _ in ages[False])
        model_error = sum(abs(age - estimate) for age, estimate in ages[True])
        assert model_error <= 0.8 * sum(
            abs(age - training_mean) for age, _ in ages[True]
        )


def test_segments_are_compact_and_customers_map_to_nearest_centroid(result, select):
    rows = result("customer_segments")
    expected = select("""SELECT custno, count(*), avg(amount),
            (SELECT max(load_dt)::DATE FROM txn_history) - max(load_dt)::DATE
        FROM loaded WHERE finite_amount > 0 AND custno IS NOT NULL GROUP BY custno""")
    assert_rows_equal([row[:4] for row in rows], expected)
    if not rows:
        return
    features = np.log1p([row[1:4] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in rows]) - 1
    assert set(segments) == set(range(6))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = squared_distances[np.arange(len(rows)), segments]
    assert np.mean(assigned_distances <= squared_distances.min(axis=1) + 1e-12) >= 0.95
    assert assigned_distances.sum() <= 0.4 * (features**2).sum()


def test_linkage_assigns_each_id_to_exactly_one_person(result, select):
    rows = result("customer_fuzzy_linkage")
    ids = select("SELECT id FROM well_formed UNION SELECT id FROM cust_master")
    assert_rows_equal([row[:1] for row in rows], set(ids) - {(None,)})
    for person_id, members in group_by_key((row[1], row) for row in rows).items():
        assert person_id == min(member[0] for member in members)
        for _, _, size, rule, probability in members:
            assert size == len(members)
            assert (
                (rule, probability) == (None, None) if size == 1 else probability >= 0.9
            )
