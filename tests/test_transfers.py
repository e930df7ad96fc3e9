import gzip
import json
import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from quaywork.catalog.published import publish
from quaywork.catalog.tables import overwrite_table, read_table, replace_partitions
from quaywork.errors import (
    DataValidationError,
    DestinationExists,
    JobError,
    JobStopped,
    SourceNotFoundError,
)
from quaywork.plans.transfers import copies
from quaywork.plans.transfers.copies import (
    Copy,
    TransferResult,
    copy_inbound,
    copy_outbound,
)
from quaywork.plans.transfers.exports import (
    export_changed_dates,
    export_number_ranges,
    export_table,
)
from quaywork.plans.transfers.migration import (
    export_tables,
    import_tables,
    migrate_tables,
)
from quaywork.plans.transfers.sync import sync_folder
from quaywork.progress import StopAfter
from quaywork.schemas import CUSTOMER
from quaywork.session import settings, create_small_df
from quaywork.sinks.files import FILE_PER_SPLIT
from tests.comparing import assert_rows_equal, to_tuples
from tests.files import (
    list_data_files,
    make_history,
    read_folder_lines,
    list_visible_names,
    write_lines,
)

DAY = date(2024, 3, 5)
FIXED_TIMESTAMP = datetime(2024, 3, 5, 10, 20, 45, 678000)


def test_transfer_writes_one_timestamped_file_and_rejects_overwrite(spark, tmp_path):
    write_lines(tmp_path / "in" / "a", "", ' 1 ,"x, \\"y\\""')
    write_lines(tmp_path / "in" / "b", "2", "3,É,cut")
    args = spark, str(tmp_path / "in"), str(tmp_path / "data_"), FIXED_TIMESTAMP
    assert copies.transfer_validated(*args) == TransferResult(
        "data_20240305102045", 2, 3, 3, True
    )
    output_dir = tmp_path / "data_20240305102045"
    with pytest.raises(DestinationExists):
        copies.transfer_validated(*args, files=3)
    assert len(list_data_files(output_dir)) == 1
    assert sorted(read_folder_lines(output_dir)) == ['1,"x, \\"y\\""', "2,", "3,É"]


def test_transfer_reports_missing_row_and_raises_in_strict_mode(
    spark, tmp_path, monkeypatch
):
    original_write_csv = copies.write_csv

    def write_with_missing_row(df, path, files):
        return original_write_csv(df.limit(1), path, files=files) + 1

    monkeypatch.setattr(copies, "write_csv", write_with_missing_row)
    source = str(write_lines(tmp_path / "in", "1,a", "2,b"))
    assert not copies.transfer_validated(
        spark, source, str(tmp_path / "a"), FIXED_TIMESTAMP
    ).matched
    with pytest.raises(DataValidationError):
        copies.transfer_validated(
            spark, source, str(tmp_path / "b"), FIXED_TIMESTAMP, strict=True
        )


def test_missing_source_is_skipped_inbound_but_fails_outbound(spark, tmp_path):
    args = spark, str(tmp_path / "in"), str(tmp_path / "out"), DAY
    assert copy_inbound(*args) == Copy("custs_030524", "absent")
    with pytest.raises(SourceNotFoundError):
        copy_outbound(*args)
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("copy", [copy_inbound, copy_outbound])
def test_daily_copy_is_never_overwritten(spark, tmp_path, copy):
    args = spark, str(tmp_path / "in"), str(tmp_path / "out"), DAY
    write_lines(tmp_path / "in" / "custs_030524", "1,first")
    assert copy(*args) == Copy("custs_030524", "copied", 2, 1)
    write_lines(tmp_path / "in" / "custs_030524", "2,second")
    with pytest.raises(DestinationExists):
        copy(*args)
    assert read_folder_lines(tmp_path / "out") == ["1,first"]


def test_outbound_copy_applies_schema_and_file_count(spark, tmp_path):
    write_lines(
        tmp_path / "custs_030524", "short", *(f"{n},a,b,30,c" for n in range(9))
    )
    result = copy_outbound(
        spark, str(tmp_path), str(tmp_path / "out"), DAY, files=3, schema=CUSTOMER
    )
    assert result.rows == 9 and len(list_data_files(tmp_path / "out")) == 3


def test_export_overwrites_only_target_date(spark, db, tmp_path):
    for row_count, day in [(10, date(2024, 3, 4)), (10, DAY), (100, DAY)]:
        overwrite_table(
            spark.range(row_count).selectExpr("id", "'x' AS text").coalesce(1),
            f"{db}.t",
        )
        export_table(spark, f"{db}.t", str(tmp_path / "out"), day)
    assert len(read_folder_lines(tmp_path / "out" / "custs_030424")) == 10
    part_files = list_data_files(tmp_path / "out" / "custs_030524")
    assert [len(part.read_text().splitlines()) for part in part_files] == [50, 50]


@pytest.mark.parametrize(
    "how, files", [({}, 2), ({"files": 3}, 3), ({"files": FILE_PER_SPLIT}, 1)]
)
def test_view_export_writes_requested_file_count(spark, db, tmp_path, how, files):
    publish(spark.range(100).selectExpr("id", "'x' AS text").coalesce(1), f"{db}.t")
    export_table(spark, f"{db}.t", str(tmp_path / "out"), DAY, **how)
    assert len(list_data_files(tmp_path / "out")) == files


@pytest.mark.parametrize("hidden", ["_x", ".x", "pieces/_x"])
def test_copies_skip_marker_files_but_fail_on_hidden_data(spark, tmp_path, hidden):
    for name in ("pieces/a", "pieces/_SUCCESS", "_SUCCESS"):
        write_lines(tmp_path / "in" / name, "1,a")
    source = str(tmp_path / "in")
    assert (
        copies.transfer_validated(
            spark, source, str(tmp_path / "a"), FIXED_TIMESTAMP
        ).source_rows
        == 1
    )
    write_lines(tmp_path / "in" / hidden, "2,b")
    with pytest.raises(JobError, match="cannot read"):
        copies.transfer_validated(spark, source, str(tmp_path / "b"), FIXED_TIMESTAMP)
    with pytest.raises(JobError, match="cannot read"):
        sync_folder(spark, source, str(tmp_path / "c"))


def test_sync_preserves_byte_order_marks_and_reports_byte_mismatches(spark, tmp_path):
    bom_file = write_lines(
        tmp_path / "in" / "marked é", "\ufefffirst", "second", "\ufeffthird"
    )
    (tmp_path / "in" / "unended").write_bytes(b"a\nb")
    (tmp_path / "in" / "packed.gz").write_bytes(gzip.compress(b"a\n"))
    report_df = sync_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), piece_lines=2
    )
    assert_rows_equal(
        report_df.select("file_name", "byte_count", "matched"),
        [(bom_file.name, 25, True), ("unended", 4, True), ("packed.gz", 2, False)],
    )
    assert read_folder_lines(tmp_path / "out" / bom_file.name) == [
        "\ufefffirst",
        "second",
        "\ufeffthird",
    ]


def test_sync_is_byte_exact_and_resumes_after_partial_copy(spark, tmp_path):
    sources = [
        write_lines(tmp_path / "in" / "a", "", ' "odd",\t', "carriage\r", "砚"),
        write_lines(tmp_path / "in" / "b"),
        write_lines(tmp_path / "in" / "c [1]+%", *(f"line {n}" for n in range(2000))),
        write_lines(tmp_path / "in" / "d [1]+%", *(f"other {n}" for n in range(2000))),
    ]
    args = spark, str(tmp_path / "in"), str(tmp_path / "out")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        with pytest.raises(JobStopped):
            sync_folder(*args, batch_files=1, on_step=StopAfter("partly_copied", 2))
        assert 0 < len(read_folder_lines(tmp_path / "out" / sources[2].name)) < 2000
        steps = []
        report_df = sync_folder(
            *args, piece_lines=100, on_step=lambda *step: steps.append(step)
        )

    assert [name for step, name in steps if step == "copied"] == [
        path.name for path in sources[2:]
    ]
    assert_rows_equal(
        report_df.select("file_name", "byte_count", "matched"),
        [(path.name, path.stat().st_size, True) for path in sources],
    )
    for source in sources:
        part_files = list_data_files(tmp_path / "out" / source.name)
        assert b"".join(part.read_bytes() for part in part_files) == source.read_bytes()


def test_sync_recopies_modified_file(spark, tmp_path):
    for text, mtime in [
        ("first", 1000),
        ("second version", 1000),
        ("as long as 2nd", 2000),
    ]:
        os.utime(write_lines(tmp_path / "in" / "a", text), (mtime, mtime))
        sync_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert read_folder_lines(tmp_path / "out") == [text]


def test_sync_does_not_overwrite_untracked_files(spark, tmp_path):
    write_lines(tmp_path / "in" / "a", "ours")
    write_lines(tmp_path / "out" / "a", "theirs")
    with pytest.raises(DestinationExists):
        sync_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert read_folder_lines(tmp_path / "out") == ["theirs"]


def test_migration_export_is_self_contained_and_lossless(spark, db, tmp_path):
    rows = [
        (1, "", " a\r\n", None, "砚"),
        (None, None, None, 3, None),
        (None, None, None, 3, None),
    ]
    overwrite_table(create_small_df(spark, rows, CUSTOMER), f"{db}.t", ["custage"])
    original_df = read_table(spark, f"{db}.t")
    schema = original_df.schema
    expected = to_tuples(original_df)
    export_tables(spark, [f"{db}.t"], str(tmp_path / "bucket"))
    spark.sql(f"DROP TABLE {db}.t")

    assert import_tables(spark, str(tmp_path / "bucket"), f"{db}_new") == [
        f"{db}_new.t"
    ]
    assert spark.table(f"{db}_new.t").schema == schema
    assert spark.sql(f"SHOW PARTITIONS {db}_new.t").count() == 2
    assert_rows_equal(spark.table(f"{db}_new.t"), expected)


def test_migration_skips_completed_tables_and_rejects_untracked_targets(
    spark, db, tmp_path
):
    tables = [f"{db}.a", f"{db}.b"]
    for table in [*tables, f"{db}_taken.a"]:
        overwrite_table(spark.range(3), table)
    export_dir, steps = str(tmp_path / "bucket"), []
    with pytest.raises(JobStopped):
        migrate_tables(
            spark, tables, export_dir, f"{db}_new", on_step=StopAfter("imported")
        )
    migrate_tables(
        spark, tables, export_dir, f"{db}_new", on_step=lambda *step: steps.append(step)
    )
    assert steps == [("imported", f"{db}_new.b")]
    with pytest.raises(DestinationExists):
        import_tables(spark, export_dir, f"{db}_taken")


def test_migration_detects_data_modified_after_export(spark, db, tmp_path):
    overwrite_table(spark.range(3), f"{db}.t")
    export_tables(spark, [f"{db}.t"], str(tmp_path / "bucket"))
    [data_dir] = (tmp_path / "bucket" / "data").iterdir()
    spark.range(1, 4).write.mode("overwrite").parquet(str(data_dir))
    with pytest.raises(DataValidationError):
        import_tables(spark, str(tmp_path / "bucket"), f"{db}_new")


def test_incremental_export_detects_replaced_partition_of_equal_size(
    spark, db, tmp_path
):
    def load_and_export(*rows):
        replace_partitions(make_history(spark, rows), f"{db}.h", ["load_dt"])
        return list(export_changed_dates(spark, f"{db}.h", str(tmp_path / "out")))

    assert load_and_export((1, "2024-03-04"), (2, "2024-03-05")) == [
        "2024-03-04",
        "2024-03-05",
    ]
    unchanged_files = list_data_files(tmp_path / "out" / "txns_030424")
    assert load_and_export((3, "2024-03-05")) == ["2024-03-05"]
    assert load_and_export((4, "1924-03-05")) == ["1924-03-05"]
    assert load_and_export() == []
    assert list_data_files(tmp_path / "out" / "txns_030424") == unchanged_files
    assert sorted(read_folder_lines(tmp_path / "out" / "txns_030524")) == [
        '{"txnno":3,"load_dt":"2024-03-05"}',
        '{"txnno":4,"load_dt":"1924-03-05"}',
    ]


def test_range_export_sorts_each_file_and_writes_a_manifest(spark, tmp_path):
    history_df = make_history(
        spark, [(n * 7919 % 1000 or None, "2024-03-05") for n in range(1000)]
    )
    manifest = export_number_ranges(
        history_df, str(tmp_path / "out"), ranges=3
    ).collect()
    assert [tuple(row) for row in manifest[:2]] == [
        (0, None, None, 1),
        (1, 1, 333, 333),
    ]
    assert list_visible_names(tmp_path / "out") == [
        f"range_no={range_no}" for range_no in range(4)
    ]
    stored_manifest = json.loads((tmp_path / "out" / "_manifest.json").read_text())
    assert stored_manifest == [row.asDict() for row in manifest]
    for file in list_data_files(tmp_path / "out"):
        txn_numbers = pq.read_table(file)["txnno"].drop_null().to_pylist()
        assert txn_numbers == sorted(txn_numbers)
