import os
from functools import partial

import pytest

from quaywork.catalog.tables import append_rows, create_table, overwrite_table
from quaywork.errors import DataValidationError
from quaywork.plans.transfers import exports
from quaywork.plans.transfers.exports import ExportResult
from quaywork.schemas import HISTORY
from tests.costs import measured
from tests.files import (
    make_history,
    read_folder_lines,
    make_sequential_history,
    write_lines,
)

FIRST, SECOND = "2024-01-01", "2024-01-02"


@pytest.fixture
def table(db) -> str:
    return f"{db}.history"


@pytest.fixture
def export(spark, table, tmp_path):
    return partial(exports.export_changed_dates, spark, table, str(tmp_path / "out"))


def test_unchanged_partitions_are_not_read(spark, table, export):
    overwrite_table(make_sequential_history(spark, 1000), table, ["load_dt"])
    assert export() == {FIRST: ExportResult("txns_010124", 1000)}
    append_rows(make_history(spark, [(1, SECOND)]), table)
    with measured(spark) as incremental_metrics:
        assert export() == {SECOND: ExportResult("txns_010224", 1)}
    with measured(spark) as noop_metrics:
        assert export() == {}
    assert incremental_metrics["read_rows"] <= 3 and noop_metrics["read_rows"] == 0


def test_exports_null_and_duplicate_rows_from_cached_table(
    spark, table, tmp_path, export
):
    create_table(spark, table, HISTORY, ["load_dt"])
    spark.catalog.cacheTable(table)
    assert export() == {}
    for expected_count in (3, 6):
        append_rows(make_history(spark, [(None, FIRST), (7, FIRST), (7, FIRST)]), table)
        assert export() == {FIRST: ExportResult("txns_010124", expected_count)}
    spark.catalog.uncacheTable(table)
    assert read_folder_lines(tmp_path / "out").count('{"load_dt":"2024-01-01"}') == 2


def test_detects_file_changes_in_custom_partition_location(
    spark, table, tmp_path, export
):
    file = write_lines(tmp_path / "elsewhere" / "txns", "")
    create_table(spark, table, HISTORY, ["load_dt"], file_format="csv")
    spark.sql(
        f"ALTER TABLE {table} ADD PARTITION (load_dt = '{FIRST}') LOCATION '{file.parent}'"
    )
    assert export() == {}
    for lines in (["1"], ["1", "2"]):
        write_lines(file, *lines)
        assert export() == {FIRST: ExportResult("txns_010124", len(lines))}
    os.utime(file, (0, 0))
    assert export() == {}
    write_lines(file, "123")
    assert export() == {FIRST: ExportResult("txns_010124", 1)}


def test_partition_failing_row_count_validation_is_retried_on_next_run(
    spark, table, export, monkeypatch
):
    overwrite_table(make_history(spark, [(1, FIRST), (2, SECOND)]), table, ["load_dt"])
    with monkeypatch.context() as patch, pytest.raises(DataValidationError):
        patch.setattr(exports, "count_by", lambda *_: {FIRST: 1})
        export()
    assert export() == {SECOND: ExportResult("txns_010224", 1)}
