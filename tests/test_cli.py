import json
import os
from datetime import UTC, datetime

import pytest

from quaywork import cli
from quaywork.catalog.lasting import lasting_catalog
from quaywork.catalog.tables import overwrite_table
from quaywork.schemas import RUN_CALENDAR
from quaywork.session import create_isolated_session, create_small_df
from tests.comparing import assert_rows_equal
from tests.files import read_folder_lines, write_lines


@pytest.fixture
def call(spark, capsys):
    def run_cli(command: str):
        exit_code = cli.main(command.split())
        return exit_code, capsys.readouterr()

    return run_cli


def test_every_job_has_a_help_page(capsys):
    parser = cli.build_parser()
    for group, jobs in cli.JOBS.items():
        for job in jobs:
            with pytest.raises(SystemExit) as exit_info:
                parser.parse_args([group, job.__name__.replace("_", "-"), "--help"])
            assert exit_info.value.code == 0 and "usage" in capsys.readouterr().out


def test_copy_prints_result_and_exits_nonzero_on_failure(call, tmp_path):
    write_lines(tmp_path / "custs_030524", "1,a")
    command = (
        f"transfer copy-outbound --source-root {tmp_path} --destination-root {tmp_path}/out"
        " --run-date 2024-03-05"
    )
    exit_code, captured = call(command)
    assert exit_code == 0 and json.loads(captured.out)["rows"] == 1
    exit_code, captured = call(command)
    assert exit_code == 1 and "DestinationExists" in captured.err


def test_run_cycle_then_reconcile_counts(spark, call, db, tmp_path):
    write_lines(tmp_path / "in" / "custs_030524", "1,a,b,30,c")
    call(
        f"customers run-cycle --runs 2024-03-05T10:20 7@2024-03-06 --source-root {tmp_path}/in"
        f" --copy-root {tmp_path}/copy --table {db}.t --export-root {tmp_path}/out"
        f" --journal {tmp_path}/journal"
    )
    assert read_folder_lines(tmp_path / "out" / "custs_030624") == ["1,a,b,30,c"]
    audit_command = f"audit reconcile-counts --source {db}.t --target {db}.t --strict"
    call(f"--output {tmp_path}/counts {audit_command}")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/counts"), [(1, 1, True)])


def test_audits_accept_raw_text_files(spark, call, db, tmp_path):
    input_file = write_lines(tmp_path / "landing" / "custs_030524", "1,a,b,30,c")
    arrival_time = datetime(2024, 3, 5, 10, 1, tzinfo=UTC).timestamp()
    os.utime(input_file, (arrival_time, arrival_time))
    overwrite_table(
        create_small_df(spark, [(1, datetime(2024, 3, 5, 10))], RUN_CALENDAR),
        f"{db}.runs",
    )
    audit_command = (
        f"audit audit-arrivals --lines text:{input_file.parent} --runs {db}.runs"
    )
    call(f"--output {tmp_path}/out {audit_command}")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), [(1, input_file.name, "late", 1, 60)]
    )

    write_lines(tmp_path / "waiting" / "load_dt=2024-03-05" / "part", "x,,,,,,,,")
    call(
        f"audit audit-parse-losses --lines text:{tmp_path}/waiting --quarantine {db}.losses"
    )
    losses_df = spark.table(f"{db}.losses").select("issue", "load_dt")
    assert_rows_equal(losses_df, [("lost_txnno", "2024-03-05")])


def test_loaded_table_can_be_inspected_and_persists_across_sessions(
    spark, call, db, tmp_path
):
    write_lines(tmp_path / "in" / "custs_030524", "1,Ada,b,30,c", "2,Bo,b,30,c")
    source_args = f"--source-root {tmp_path}/in --run-date 2024-03-05"
    call(f"customers refresh-table {source_args} --table {db}.t")
    preview_output = call(f"audit preview --rows {db}.t --count 1 --order-by id:desc")[
        1
    ].out
    assert "Bo" in preview_output and "Ada" not in preview_output
    assert "partition_no" in call(f"audit partition-sizes --rows {db}.t")[1].out
    assert "smallint" in call(f"audit inspect-dataset --dataset {db}.t")[1].out

    new_session = create_isolated_session(spark)
    with lasting_catalog(new_session):
        assert new_session.table(f"{db}.t").count() == 2


def test_runs_predefined_query_by_name(call, sample_dir):
    exit_code, captured = call(f"query --name preview --data-dir {sample_dir}")
    assert exit_code == 0 and "row_no" in captured.out
    assert call(f"query --name nothing --data-dir {sample_dir}")[0] == 1
