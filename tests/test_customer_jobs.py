"""Tests for customer jobs on small daily drops. All records and malformed lines are synthetic."""

from datetime import date, datetime

import pytest

from quaywork.catalog.tables import overwrite_table, read_table
from quaywork.errors import DestinationExists, JobStopped, SourceNotFoundError
from quaywork.operators.reconcile import LineCounts
from quaywork.plans.customers import changes
from quaywork.plans.customers.changes import (
    diff_drops,
    merge_versions,
    seed_customers,
    upsert_drops,
    write_change_feed,
)
from quaywork.plans.customers.cycle import Run, RunReport, run_cycle
from quaywork.plans.customers.loads import (
    backfill_drops,
    load_widening,
    load_with_quarantine,
)
from quaywork.plans.customers.refresh import refresh_guarded, refresh_table
from quaywork.plans.customers.snapshots import ingest_and_publish, restore_snapshot
from quaywork.progress import StopAfter
from quaywork.schemas import CUSTOMER
from quaywork.session import create_small_df
from quaywork.sources.csv import well_formed
from quaywork.sources.drops import read_dated_lines
from quaywork.sources.lines import read_lines
from quaywork.storage.journal import Journal
from tests.comparing import assert_rows_equal, to_tuples
from tests.files import (
    list_data_files,
    read_folder_lines,
    list_visible_names,
    write_lines,
    corrupt_files,
)
from tests.plans import get_shuffle_keys


def march(day: int) -> date:
    return date(2024, 3, day)


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def land(tmp_path):
    return lambda day, *lines: write_lines(
        tmp_path / "landing" / f"custs_03{day:02d}24", *lines
    )


def test_refresh_skips_missing_drop_but_loads_empty_drop(spark, db, landing, land):
    overwrite_table(spark.range(2), f"{db}.t")
    land(2, "malformed")
    assert refresh_table(spark, landing, f"{db}.t", march(1)).status == "absent"
    assert read_table(spark, f"{db}.t").count() == 2
    assert refresh_table(spark, landing, f"{db}.t", march(2)).status == "loaded"
    assert (
        read_table(spark, f"{db}.t").schema == CUSTOMER
        and spark.table(f"{db}.t").isEmpty()
    )


def test_refresh_thresholds_are_inclusive_and_decisions_are_final(
    spark, db, tmp_path, landing, land
):
    def run_refresh():
        decisions = refresh_guarded(
            spark, landing, f"{db}.t", str(tmp_path / "journal")
        )
        return {day.day: decision.decision for day, decision in decisions.items()}

    for day, num_valid, num_malformed in [
        (2, 95, 5),
        (3, 94, 6),
        (4, 75, 0),
        (5, 76, 0),
    ]:
        land(day, *[f"{day},a,b,30,c"] * num_valid, *["bad"] * num_malformed, "")
    expected = {2: "loaded", 3: "rejected_malformed", 4: "rejected_shrunk", 5: "loaded"}
    assert run_refresh() == expected
    land(1, *["1,a,b,30,c"] * 100)
    assert run_refresh() == {1: "rejected_outdated", **expected}
    assert_rows_equal(read_table(spark, f"{db}.t").select("id"), [(5,)] * 76)


@pytest.fixture
def cycle(spark, db, tmp_path, landing, land):
    land(1, "1,a,b,30,c", "bad")
    overwrite_table(create_small_df(spark, [], CUSTOMER), f"{db}.t")
    runs = [Run(datetime(2024, 3, 1, 15), 1), Run(datetime(2024, 3, 1, 10), 2)]
    store, bucket, journal = (
        str(tmp_path / name) for name in ("store", "bucket", "journal")
    )
    return lambda **kwargs: run_cycle(
        spark, runs, landing, store, f"{db}.t", bucket, journal, **kwargs
    )


CYCLE_REPORTS = [
    RunReport(2, "copied", "custs_030124", 1, "custs_030124", 1),
    RunReport(1, "present", "custs_030124", 1, "custs_030124", 1),
]
CYCLE_STEPS = ["looked", "copied", "refreshed", "exported"]


@pytest.mark.parametrize("step", CYCLE_STEPS)
def test_cycle_resumes_without_repeating_completed_steps(cycle, step):
    with pytest.raises(JobStopped):
        cycle(on_step=StopAfter(step))
    resumed_steps = []
    assert (
        cycle(on_step=lambda step_name, _: resumed_steps.append(step_name))
        == CYCLE_REPORTS
    )
    assert resumed_steps == (CYCLE_STEPS * 2)[CYCLE_STEPS.index(step) + 1 :]


def test_cycle_recovers_from_crash_between_copy_and_journal_write(cycle, monkeypatch):
    original_record = Journal.record

    def crash_on_copy(journal, key, payload):
        if key.endswith("copied"):
            raise JobStopped(key)
        original_record(journal, key, payload)

    with monkeypatch.context() as patch, pytest.raises(JobStopped):
        patch.setattr(Journal, "record", crash_on_copy)
        cycle()
    assert cycle() == CYCLE_REPORTS


def test_published_snapshot_layout_and_restore(spark, db, tmp_path):
    source = write_lines(
        tmp_path / "source", "1, Ada ,,34,Pilot", "2,Bo,Ray,,Chef", "bad"
    )
    prefix = str(tmp_path / "out" / "cust_output_json_")
    csv_dir = tmp_path / "out" / "cust_csv"
    args = (
        spark,
        str(source),
        f"{db}.t",
        prefix,
        str(csv_dir),
        datetime(2024, 3, 5, 10, 20, 45),
    )
    snapshot = tmp_path / "out" / ingest_and_publish(*args).snapshot
    assert snapshot.name == "cust_output_json_20240305102045"
    assert len(list_data_files(snapshot)) == len(list_data_files(csv_dir)) == 2

    write_lines(source, "3,Cy,Reed,28,Nurse")
    with pytest.raises(DestinationExists):
        ingest_and_publish(*args)
    assert sorted(read_folder_lines(csv_dir)) == ["1,Ada,,Pilot,34", "2,Bo,Ray,Chef,"]

    write_lines(
        tmp_path / "out" / "cust_output_json_20990101000000" / "part-0", '{"id": 9}'
    )
    write_lines(snapshot / "part-9", "", '{"id": "cut')
    result = restore_snapshot(
        spark, str(tmp_path / "out"), f"{db}.restored", f"{db}.rejected"
    )
    assert (result.snapshot, result.lines) == (snapshot.name, LineCounts(2, 1, 1))
    assert_rows_equal(spark.table(f"{db}.restored"), to_tuples(spark.table(f"{db}.t")))


def test_load_with_quarantine_accounts_for_every_input_line(spark, db, landing, land):
    land(1, "1, ,b,30,c", ",a,b,30,c", "2,,b,30,c", "", "x,a,b,y,c")
    line_counts = load_with_quarantine(
        read_lines(spark, landing), f"{db}.t", f"{db}.rejected"
    )
    assert line_counts == LineCounts(accepted=1, rejected=3, blank=1)
    reasons_df = spark.table(f"{db}.rejected").orderBy("line_id").select("reason")
    assert to_tuples(reasons_df) == [
        ("missing_id",),
        ("missing_first_name",),
        ("bad_id",),
    ]


def test_schema_evolves_only_when_needed_without_rewriting_files(
    spark, db, tmp_path, landing, land
):
    land(1, "1,a,b,30,c", "x,a,b,30,c,unfit")
    load_widening(spark, landing, f"{db}.t", f"{db}.rejected")
    assert "extra_field" not in spark.table(f"{db}.t").columns
    original_files = list_data_files(tmp_path / "warehouse" / "t")

    land(2, "2,a,b,30,c,vip", "3,a,b,30,c")
    load_widening(spark, landing, f"{db}.t", f"{db}.rejected", [march(2)])
    df = read_table(spark, f"{db}.t").select("id", "field_count", "extra_field")
    assert_rows_equal(df, [(1, 5, None), (2, 6, "vip"), (3, 5, None)])
    assert set(original_files) < set(list_data_files(tmp_path / "warehouse" / "t"))
    assert_rows_equal(
        read_table(spark, f"{db}.rejected").select("line"), [("x,a,b,30,c,unfit",)]
    )


def test_backfill_overwrites_only_dates_present_in_source(
    spark, db, tmp_path, landing, land
):
    write_lines(tmp_path / "older" / "custs_030124", "1,a,b,30,c")
    write_lines(tmp_path / "older" / "custs_030224", "2,a,b,30,c")
    backfill_drops(spark, str(tmp_path / "older"), f"{db}.t")
    land(2, "bad")
    write_lines(land(3, "3,a,b,30,c").with_suffix(".tmp"), "4,a,b,30,c")
    for _ in range(2):
        assert backfill_drops(spark, landing, f"{db}.t").ignored == ["custs_030324.tmp"]
    assert_rows_equal(read_table(spark, f"{db}.t").select("id"), [(1,), (3,)])


def test_upsert_ignores_older_and_repeated_drops(spark, db, landing, land):
    land(1, "1,old,b,30,c", "3,only,b,30,c")
    land(2, "1,first,b,30,c", "1,last,,,", ",nobody,b,30,c")
    for day in (2, 1, 2):
        upsert_drops(spark, landing, f"{db}.t", f"{db}.rejected", [march(day)])
    df = read_table(spark, f"{db}.t").select(
        "custfname", "custage", "drop_date", "change_kind"
    )
    assert_rows_equal(
        df, [("last", None, march(2), "inserted"), ("only", 30, march(1), "inserted")]
    )
    assert_rows_equal(
        read_table(spark, f"{db}.rejected").select("line"), [(",nobody,b,30,c",)]
    )


def test_change_feed_can_be_written_incrementally(spark, tmp_path, landing, land):
    drops = {1: ["1,a,b,30,c"], 2: ["1,a,B,,c"], 4: [], 5: ["1,a,B,,c"]}
    for day, lines in drops.items():
        land(day, *lines)
        feed_df = write_change_feed(
            spark, landing, str(tmp_path / "feed"), since=march(day)
        )
    assert_rows_equal(
        feed_df.selectExpr("day(drop_date)", "change_kind", "changed_columns"),
        [
            (1, "insert", None),
            (2, "update", "custlname,custage"),
            (4, "delete", None),
            (5, "insert", None),
        ],
    )
    assert list_visible_names(tmp_path / "feed") == [
        f"drop_date={march(day)}" for day in drops
    ]


def test_merge_versions_is_idempotent_after_lost_table_properties_update(
    spark, db, landing, land, monkeypatch
):
    for day, name in enumerate(["a", "b", None, "b", "a", "a"], start=1):
        land(day, f"1,{name},,," if name else "")
    assert merge_versions(spark, landing, f"{db}.t", through=march(1)) == [march(1)]
    with monkeypatch.context() as patch:
        patch.setattr(changes, "set_properties", lambda *_: None)
        merge_versions(spark, landing, f"{db}.t")
    assert len(merge_versions(spark, landing, f"{db}.t")) == 5
    assert merge_versions(spark, landing, f"{db}.t") == []
    assert_rows_equal(
        read_table(spark, f"{db}.t").select(
            "custfname", "version_no", "valid_from", "valid_to"
        ),
        [
            ("a", 1, march(1), march(2)),
            ("b", 2, march(2), march(5)),
            ("a", 3, march(5), None),
        ],
    )


@pytest.mark.parametrize("job", ["refresh", "ingest", "restore"])
def test_unreadable_input_leaves_existing_table_unchanged(
    spark, db, tmp_path, landing, job
):
    overwrite_table(spark.range(2), f"{db}.t")
    drop_dir = tmp_path / "landing" / "custs_030124"
    write_lines(drop_dir / "_SUCCESS")
    corrupt_files([drop_dir / "piece.gz"])
    output_args = str(tmp_path / "json_"), str(tmp_path / "csv"), datetime(2024, 3, 1)
    jobs = {
        "refresh": lambda: refresh_table(spark, landing, f"{db}.t", march(1)),
        "ingest": lambda: ingest_and_publish(spark, landing, f"{db}.t", *output_args),
        "restore": lambda: restore_snapshot(
            spark, landing, f"{db}.t", f"{db}_q.t", prefix=""
        ),
    }
    with pytest.raises(Exception, match="piece.gz"):
        jobs[job]()
    assert_rows_equal(read_table(spark, f"{db}.t"), [(0,), (1,)])
    assert list_visible_names(tmp_path / "warehouse") == ["t"]


@pytest.mark.parametrize("batches", [[[1, 2, 3]], [[1], [2], [3]], [[3], [1], [3, 2]]])
def test_change_kinds_do_not_depend_on_order_or_batching(
    spark, db, landing, land, batches
):
    seed_rows = [(n, "a", None, None, None) for n in (1, 2, 3)]
    seed_customers(create_small_df(spark, seed_rows, CUSTOMER), f"{db}.t")
    for day in (1, 2, 3):
        land(day, "1,b,,,", f"2,{'a' if day == 3 else 'b'},,,", "4,new,,,")
    for days in batches:
        upsert_drops(
            spark, landing, f"{db}.t", f"{db}.rejected", list(map(march, days))
        )
    expected = [(1, "updated"), (2, "unchanged"), (3, "not_delivered"), (4, "inserted")]
    assert_rows_equal(
        read_table(spark, f"{db}.t").select("id", "change_kind"), expected
    )


@pytest.mark.parametrize("order", [(1, 3, 4, 2), (4, 2, 3, 1)])
def test_late_arriving_drops_are_versioned_in_date_order(
    spark, db, landing, land, order
):
    drops = {
        1: ["1,a,,,"],
        2: ["1,b,,,", "2,new,,,"],
        3: ["1,b,,,"],
        4: ["1,a,,,", "2,new,,,"],
    }
    for day in order:
        land(day, *drops[day])
        assert merge_versions(spark, landing, f"{db}.t") == [march(day)]
    versions_df = read_table(spark, f"{db}.t")
    assert_rows_equal(
        versions_df.selectExpr(
            "custfname", "version_no", "day(valid_from)", "day(valid_to)"
        ),
        [("a", 1, 1, 2), ("b", 2, 2, 4), ("a", 3, 4, None), ("new", 1, 2, None)],
    )


def test_late_arriving_drop_raises_if_newer_drops_are_missing(
    spark, db, tmp_path, landing, land
):
    write_lines(tmp_path / "elsewhere" / "custs_030324", "1,a,,,")
    merge_versions(spark, str(tmp_path / "elsewhere"), f"{db}.t")
    land(2, "1,b,,,")
    with pytest.raises(SourceNotFoundError):
        merge_versions(spark, landing, f"{db}.t")


def test_corrected_drop_removes_stale_changes_from_feed(spark, tmp_path, landing, land):
    land(1, "1,a,,,")
    for line in ("1,typo,,,", "1,a,,,"):
        land(2, line)
        feed_df = write_change_feed(spark, landing, str(tmp_path / "feed"))
    assert_rows_equal(
        feed_df.select("drop_date", "change_kind"), [(march(1), "insert")]
    )


def test_diff_drops_uses_single_shuffle_and_numeric_line_ids(spark, landing, land):
    days = [march(day) for day in (1, 2) if land(day, "1,a,,,")]
    customers_df = well_formed(read_dated_lines(spark, landing, days), CUSTOMER)
    assert "string" not in dict(customers_df.dtypes)["line_id"]
    assert get_shuffle_keys(diff_drops(customers_df, days)) == ["id"]
