from quaywork.plans.audits.profiles import profile_columns
from tests.comparing import assert_rows_equal
from tests.costs import measured
from tests.files import make_history, make_sequential_history


def collect_numeric_profile(history_df) -> list[tuple]:
    return [
        (
            row.load_dt,
            row.null_count,
            row.distinct_count,
            row.min_number,
            row.max_number,
        )
        for row in profile_columns(history_df).collect()
        if row.column_name == "txnno"
    ]


def test_profiles_id_column_without_shuffling_every_row(spark):
    with measured(spark) as metrics:
        actual = collect_numeric_profile(
            make_sequential_history(spark, 50_000, txnno="id - 70")
        )
    assert_rows_equal(
        actual, [(day, 0, 50_000, -70.0, 49_929.0) for day in ("2024-01-01", None)]
    )
    assert metrics["shuffled_rows"] < 5000


def test_distinct_counts_are_exact_at_block_and_int64_boundaries(spark):
    ids_by_day = {
        "a": [-(2**63), -1, -1, None],
        "b": [-1, 0, 63],
        "c": [63, 64, 2**63 - 1],
        "d": [None],
    }
    history_df = make_history(
        spark, [(n, day) for day, ids in ids_by_day.items() for n in ids]
    )
    assert set(collect_numeric_profile(history_df)) == {
        ("a", 1, 2, -(2.0**63), -1.0),
        ("b", 0, 3, -1.0, 63.0),
        ("c", 0, 3, 63.0, 2.0**63),
        ("d", 1, 0, None, None),
        (None, 2, 6, -(2.0**63), 2.0**63),
    }
