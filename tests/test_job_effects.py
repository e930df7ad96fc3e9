"""Tests for job behaviour not visible in result rows: file layout, side outputs and validation."""

from datetime import datetime

import pytest

from quaywork.catalog.tables import NULL_PARTITION, describe, read_table
from quaywork.errors import DataValidationError, DestinationExists
from quaywork.models.ages import impute_ages
from quaywork.plans.audits.inspection import inspect_dataset
from quaywork.plans.audits.transaction_files import load_repairing_quotes
from quaywork.plans.history.loads import file_by_sale_day
from quaywork.plans.history.reads import preview_newest
from quaywork.plans.reports import enrichment
from quaywork.plans.reports.spending import export_sales_rollup
from quaywork.schemas import CUSTOMER
from quaywork.session import settings, create_small_df
from tests.comparing import assert_rows_equal
from tests.files import make_history, list_visible_names, write_lines
from tests.plans import get_shuffle_keys

DAY = "2024-03-05"


@pytest.fixture
def history(spark):
    return make_history(
        spark, [(1, "2024-03-01", DAY), (2, "never", DAY)], "custno txndate load_dt"
    )


@pytest.fixture
def customers(spark):
    return create_small_df(
        spark, [(1, "a", "b", 30, "c"), (2, "a", "b", None, "c")], CUSTOMER
    )


def test_suspect_lines_are_quarantined_unchanged(spark, db):
    lines = enumerate(["1,,,,,,,,", '2,,,,,"a,b",,,', ' 3,"short'])
    schema = "line_id long, line string, load_dt string"
    lines_df = create_small_df(spark, [(*line, DAY) for line in lines], schema)
    load_repairing_quotes(lines_df, f"{db}.t", f"{db}.suspect")
    assert_rows_equal(
        read_table(spark, f"{db}.suspect"), [(2, "suspect", ' 3,"short', DAY)]
    )


def test_preview_reports_the_schema(history):
    columns = preview_newest(history).columns
    assert list(columns.items())[2:4] == [("custno", "bigint"), ("amount", "double")]


def test_rows_are_partitioned_by_sale_date(db, tmp_path, history):
    file_by_sale_day(history, f"{db}.t")
    partition_dirs = list_visible_names(tmp_path / "warehouse" / "t")
    assert partition_dirs == ["sale_dt=2024-03-01", f"sale_dt={NULL_PARTITION}"]


def test_imputed_ages_are_not_written_to_default_partition(
    db, tmp_path, history, customers
):
    impute_ages(customers, history, f"{db}.t")
    assert list_visible_names(tmp_path / "warehouse" / "t") == ["filled_age=30"]


def test_enrichment_uses_broadcast_limit_partitions_by_date_and_validates_row_count(
    spark, db, history, customers, monkeypatch
):
    original_overwrite = enrichment.overwrite_table

    def overwrite_with_missing_rows(df, *args, **kwargs):
        assert get_shuffle_keys(df) == []
        original_overwrite(df.limit(1), *args, **kwargs)

    monkeypatch.setattr(enrichment, "overwrite_table", overwrite_with_missing_rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}), pytest.raises(
        DataValidationError
    ):
        enrichment.publish_enriched(
            history, customers, f"{db}.t", broadcast_megabytes=1
        )
    assert describe(spark, f"{db}.t").partition_by == ["load_dt"]


def test_sales_rollup_is_exported_to_new_timestamped_folder(tmp_path, history):
    args = history, str(tmp_path / "sales_"), datetime(2024, 3, 5, 10, 20, 45)
    export_sales_rollup(*args)
    assert list_visible_names(tmp_path) == ["sales_20240305102045"]
    with pytest.raises(DestinationExists):
        export_sales_rollup(*args)


def test_inspect_dataset_reports_input_partition_stats(spark, tmp_path):
    write_lines(tmp_path / "a", " x ,1", " x ,1")
    write_lines(tmp_path / "b", " x ,1")
    assert_rows_equal(
        inspect_dataset(spark, str(tmp_path), count=4),
        [
            (1, "_c0", "string", 3, 2, 2, " x ", " x ", " x ", None),
            (2, "_c1", "string", 3, 2, 2, "1", "1", "1", None),
        ],
    )
