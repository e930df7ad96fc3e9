import pytest

from quaywork.catalog.tables import overwrite_table, read_table
from quaywork.plans.history import merges
from quaywork.session import settings
from tests.comparing import assert_rows_equal
from tests.costs import measured
from tests.files import make_history, make_sequential_history, write_lines


def test_sparse_corrections_do_not_shuffle_unchanged_rows(spark, db, tmp_path):
    table = f"{db}.history"
    pending_dir = tmp_path / "waiting"
    day = "2024-02-01"
    overwrite_table(make_sequential_history(spark, 20_000), table, ["load_dt"])
    change_types = dict.fromkeys(range(0, 20_000, 100), "replaced") | {
        20_000: "inserted"
    }
    write_lines(pending_dir / f"load_dt={day}" / "txns", *map(str, change_types))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        with measured(spark) as merge_metrics:
            changes = merges.merge_corrections(
                spark, str(pending_dir), table, f"{db}.rejected"
            )
        assert merge_metrics["shuffled_rows"] < 5000
        with measured(spark) as labeling_metrics:
            labeled_df = merges.with_change_type(
                read_table(spark, table), changes, [day]
            )
            expected = [(n, change_types.get(n, "kept")) for n in range(20_001)]
            assert_rows_equal(labeled_df.select("txnno", "change_kind"), expected)
        assert labeling_metrics["shuffled_rows"] < 1000


@pytest.mark.parametrize("limit", ["10m", "2k"], ids=["keys", "bitmap"])
def test_merge_scans_history_once_to_match_and_once_to_rewrite(
    spark, db, tmp_path, limit
):
    table = f"{db}.history"
    pending_dir = tmp_path / "waiting"
    overwrite_table(make_sequential_history(spark, 20_000), table, ["load_dt"])
    write_lines(
        pending_dir / "load_dt=2024-02-01" / "txns", *map(str, range(0, 20_000, 100))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}), measured(
        spark
    ) as metrics:
        merges.merge_corrections(spark, str(pending_dir), table, f"{db}.rejected")
    assert metrics["read_rows"] < 2.5 * 20_000


@pytest.mark.parametrize(
    ("limit", "step"),
    [("10m", 2), ("1k", 2), ("1k", 2000), ("-1", 2)],
    ids=["keys", "bitmap", "blocks", "shuffle"],
)
def test_merge_replaces_only_rows_with_corrected_keys(spark, db, tmp_path, limit, step):
    table = f"{db}.history"
    pending_dir = tmp_path / "waiting"
    earlier_day = "2024-01-01"
    day = "2024-02-01"
    later_day = "2024-03-01"
    corrected_keys = [-(2**63), *range(-20 * step, 20 * step, step), 2**63 - 2]
    unchanged_rows = 2 * [
        (None, earlier_day),
        (None, day),
        (1, later_day),
        *((n + 1, earlier_day) for n in corrected_keys),
    ]
    history_df = make_history(
        spark, unchanged_rows + 2 * [(n, earlier_day) for n in corrected_keys]
    )
    overwrite_table(history_df, table, ["load_dt"])
    write_lines(
        pending_dir / f"load_dt={day}" / "txns",
        "",
        "1",
        *map(str, 2 * [*corrected_keys, 10**9]),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        changes = merges.merge_corrections(
            spark, str(pending_dir), table, f"{db}.rejected"
        )
    upserted_rows = [(n, day) for n in (*corrected_keys, 10**9)]
    assert_rows_equal(
        read_table(spark, table).select("txnno", "load_dt"),
        unchanged_rows + upserted_rows,
    )
    assert_rows_equal(
        changes.rows, [*((n, "replaced") for n in corrected_keys), (10**9, "inserted")]
    )
