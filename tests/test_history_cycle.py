from datetime import date

import pytest

from quaywork.catalog.tables import (
    append_rows,
    create_table,
    drop_partitions,
    replace_partitions,
)
from quaywork.errors import DataValidationError, JobStopped
from quaywork.plans.history import cycle
from quaywork.plans.history.cycle import DayReport
from quaywork.plans.history.loads import text_history_table
from quaywork.plans.transfers.exports import export_changed_dates
from quaywork.progress import StopAfter
from quaywork.schemas import HISTORY
from tests.costs import measured
from tests.files import make_history, write_lines

OLD = "2023-01-01"
FIRST = "2024-03-01"
SECOND = "2024-03-02"
THIRD = "2024-03-03"


@pytest.fixture
def history(request, spark, db, tmp_path) -> str:
    table_name = f"{db}.history"
    if getattr(request, "param", "csv") == "text":
        text_history_table(spark, table_name, str(tmp_path / "external")).create()
    else:
        create_table(spark, table_name, HISTORY, ["load_dt"], file_format="csv")
    return table_name


@pytest.fixture
def run(spark, db, tmp_path, history):
    landing_dir, *output_dirs = (
        str(tmp_path / name) for name in ("waiting", "out", "archive", "journal")
    )

    def land_and_run(day: str, *lines: str, **kwargs) -> DayReport:
        if lines:
            write_lines(tmp_path / "waiting" / f"load_dt={day}" / "part", *lines)
        args = (
            landing_dir,
            f"{db}.staging",
            history,
            *output_dirs,
            date.fromisoformat(day),
        )
        return cycle.run_history_cycle(spark, *args, **kwargs)

    return land_and_run


def test_run_reads_only_rows_for_its_load_date(spark, run):
    for day in (OLD, FIRST):
        run(day, *1000 * ["1,,,2"])
    with measured(spark) as metrics:
        assert run(SECOND, *10 * ["2,,,3"]) == DayReport(
            SECOND, 0, 10, 10, 2, 1010, 2030.0, 1000
        )
    # Up to five reads per row: staging count, append, append validation, export, export validation.
    assert metrics["read_rows"] <= 5 * 10


@pytest.mark.parametrize("history", ["csv", "text"], indirect=True)
def test_report_counts_malformed_rows_and_sums_only_finite_amounts(run):
    # Synthetic malformed lines.
    malformed_lines = ["", "none", "1,,,NaN", "1,,,NaN", "2,,,-Infinity"]
    assert run(FIRST, *malformed_lines) == DayReport(FIRST, 0, 5, 5, 1, 5, None, 0)
    assert run(SECOND, *malformed_lines, ",,,1.5", ",,,-1.5") == DayReport(
        SECOND, 0, 7, 7, 2, 12, 0.0, 0
    )


@pytest.mark.parametrize("history", ["csv", "text"], indirect=True)
def test_changes_by_other_jobs_are_exported_and_reported(spark, tmp_path, history, run):
    def make_df(*rows):
        return make_history(spark, list(rows), "amount load_dt")

    append_rows(make_df((64.0, "2024-02-29")), history)
    assert run(FIRST, "1,,,1") == DayReport(FIRST, 0, 1, 1, 2, 2, 65.0, 0)
    with pytest.raises(JobStopped):
        run(SECOND, "2,,,2", on_step=StopAfter("appended"))
    append_rows(make_df((4.0, SECOND), (8.0, THIRD)), history)
    replace_partitions(make_df((16.0, FIRST)), history, ["load_dt"])
    drop_partitions(spark, history, ["2024-02-29"])
    assert run(SECOND) == DayReport(SECOND, 0, 1, 2, 3, 4, 30.0, 0)
    assert export_changed_dates(spark, history, str(tmp_path / "out"), [SECOND]) == {}


def test_archived_row_count_includes_preexisting_rows(spark, tmp_path, run):
    make_history(spark, [(1, OLD), (2, None)]).write.parquet(str(tmp_path / "archive"))
    assert run(FIRST, "3").archived_rows == 2


def test_run_fails_before_export_if_append_loses_rows(tmp_path, run, monkeypatch):
    monkeypatch.setattr(cycle, "append_staged", lambda *_: None)
    with pytest.raises(DataValidationError):
        run(FIRST, "1")
    assert not (tmp_path / "out").exists()
