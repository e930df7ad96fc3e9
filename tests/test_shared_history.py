"""Test that a history table created by any job is compatible with all the other jobs."""

from datetime import date, datetime
from functools import partial

import pytest

from quaywork.catalog.tables import (
    create_table,
    overwrite_table,
    list_partition_values,
    read_table,
)
from quaywork.errors import JobError, JobStopped
from quaywork.plans.history.cycle import DayReport, run_history_cycle
from quaywork.plans.history.loads import catch_up, load_day, reload_dates
from quaywork.plans.history.maintenance import archive_expired
from quaywork.plans.history.merges import merge_corrections
from quaywork.plans.history.reads import read_latest_days
from quaywork.plans.transfers.exports import export_changed_dates
from quaywork.plans.transfers.migration import migrate_tables
from quaywork.progress import StopAfter
from quaywork.schemas import HISTORY, TRANSACTION_LINES
from quaywork.session import create_small_df
from quaywork.storage.journal import Journal
from quaywork.streaming.feed import StreamRun
from quaywork.streaming.transactions import load_history
from tests.comparing import assert_rows_equal
from tests.files import (
    list_data_files,
    make_history,
    read_folder_lines,
    list_visible_names,
    write_lines,
)

OLD = "2023-01-01"
FIRST = "2024-03-01"
SECOND = "2024-03-02"


@pytest.fixture(params=["text", "csv", "stream"])
def history(request, spark, db, tmp_path) -> str:
    table = f"{db}.history"
    line_by_day = {OLD: "1", FIRST: "2"}
    if request.param == "stream":
        records = [
            (int(line), day, datetime(2024, 3, 1), line)
            for day, line in line_by_day.items()
        ]
        create_small_df(spark, records, TRANSACTION_LINES).write.parquet(
            str(tmp_path / "feed")
        )
        load_history(
            spark,
            str(tmp_path / "feed"),
            table,
            StreamRun(str(tmp_path / "checkpoint")),
        )
        return table
    if request.param == "csv":
        create_table(
            spark, table, HISTORY, ["load_dt"], file_format="csv", options={"sep": "|"}
        )
    for day, line in line_by_day.items():
        source_file = str(write_lines(tmp_path / day, line))
        location = str(tmp_path / "external")
        load_day(
            spark,
            source_file,
            f"{db}.staging",
            table,
            location,
            date.fromisoformat(day),
            move=True,
        )
        assert not (tmp_path / day).exists()
    return table


def test_history_supports_load_prune_export_archive_and_migrate(
    spark, db, tmp_path, history
):
    def write_pending(folder, day, line):
        return str(
            write_lines(tmp_path / folder / f"load_dt={day}" / "part", line).parents[1]
        )

    assert catch_up(
        spark, write_pending("new", SECOND, "3"), history, str(tmp_path / "journal")
    )
    reload_dates(spark, write_pending("resent", FIRST, "4"), history)
    merge_corrections(
        spark, write_pending("corrected", SECOND, "3,mended"), history, f"{db}.rejected"
    )
    expected = [(4, None, FIRST), (3, "mended", SECOND)]
    assert_rows_equal(
        read_latest_days(spark, history).select("txnno", "txndate", "load_dt"), expected
    )

    assert list(export_changed_dates(spark, history, str(tmp_path / "out"))) == [
        OLD,
        FIRST,
        SECOND,
    ]
    assert archive_expired(spark, history, str(tmp_path / "archive")) == [OLD]
    [migrated_table] = migrate_tables(
        spark, [history], str(tmp_path / "bucket"), f"{db}_new"
    )
    assert list_partition_values(spark, migrated_table) == [FIRST, SECOND]
    assert_rows_equal(
        read_table(spark, migrated_table).select("txnno", "txndate", "load_dt"),
        expected,
    )


def test_unpartitioned_table_is_rejected_before_any_write(spark, db, tmp_path):
    overwrite_table(make_history(spark, [(1, OLD)]), f"{db}.t")
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_lines(source_dir / f"load_dt={FIRST}" / "part", "2")
    jobs = [
        lambda: read_latest_days(spark, f"{db}.t"),
        lambda: catch_up(spark, str(source_dir), f"{db}.t", str(output_dir)),
        lambda: reload_dates(spark, str(source_dir), f"{db}.t"),
        lambda: export_changed_dates(spark, f"{db}.t", str(output_dir)),
        lambda: archive_expired(spark, f"{db}.t", str(output_dir)),
    ]
    for job in jobs:
        with pytest.raises(JobError, match="not partitioned"):
            job()
    assert not output_dir.exists()


@pytest.fixture
def cycle(spark, db, tmp_path):
    create_table(spark, f"{db}.history", HISTORY, ["load_dt"], file_format="csv")
    for day, line in [(OLD, "1,,,2.5"), (FIRST, "2,,,4")]:
        write_lines(tmp_path / "waiting" / f"load_dt={day}" / "part", line, "")
    pending_dir, *output_dirs = (
        str(tmp_path / name) for name in ("waiting", "out", "archive", "journal")
    )
    return partial(
        run_history_cycle,
        spark,
        pending_dir,
        f"{db}.staging",
        f"{db}.history",
        *output_dirs,
    )


def test_cycle_moves_source_file_and_resumes_interrupted_day_first(tmp_path, cycle):
    [source_file] = list_data_files(tmp_path / "waiting" / f"load_dt={OLD}")
    inode = source_file.stat().st_ino
    with pytest.raises(JobStopped):
        cycle(date.fromisoformat(OLD), on_step=StopAfter("staged"))
    assert [file.stat().st_ino for file in list_data_files(tmp_path / "warehouse")] == [
        inode
    ]

    assert cycle(date.fromisoformat(FIRST)) == DayReport(FIRST, 0, 2, 2, 1, 2, 4.0, 2)
    assert cycle(date.fromisoformat(OLD)) == DayReport(OLD, 1, 2, 2, 1, 2, 2.5, 0)
    assert list_visible_names(tmp_path / "out") == ["txns_010123", "txns_030124"]


def test_cycle_recovers_from_crash_before_each_journal_write(
    tmp_path, cycle, monkeypatch
):
    original_record = Journal.record
    crashed_keys = set()

    def crash_once_per_key(journal, key, payload):
        if key.startswith(OLD) and key not in crashed_keys:
            crashed_keys.add(key)
            raise JobStopped(key)
        original_record(journal, key, payload)

    monkeypatch.setattr(Journal, "record", crash_once_per_key)
    for _ in range(6):
        with pytest.raises(JobStopped):
            cycle(date.fromisoformat(OLD))
    assert cycle(date.fromisoformat(OLD)) == DayReport(OLD, 1, 2, 2, 1, 2, 2.5, 0)
    assert len(read_folder_lines(tmp_path / "out")) == 2
