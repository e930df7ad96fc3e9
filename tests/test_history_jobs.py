from datetime import date

import pytest

from quaywork.catalog.tables import (
    list_partition_values,
    read_table,
    replace_partitions,
)
from quaywork.errors import DataValidationError, JobStopped, SourceNotFoundError
from quaywork.plans.audits.sketches import (
    estimate_customers,
    screen_numbers,
    sketch_customers,
    summarise_numbers,
)
from quaywork.plans.history import maintenance
from quaywork.plans.history.loads import (
    catch_up,
    load_day,
    project_with_load_date,
    reload_dates,
)
from quaywork.plans.history.maintenance import (
    archive_expired,
    compact_to_columnar,
    repair_replica,
)
from quaywork.plans.history.merges import append_new_only, merge_corrections
from quaywork.plans.history.reads import read_latest_days
from quaywork.plans.reports.spending import refresh_spending
from quaywork.progress import StopAfter
from tests.comparing import assert_rows_equal
from tests.files import (
    list_data_files,
    make_history,
    read_folder_lines,
    list_visible_names,
    write_lines,
    corrupt_files,
)
from tests.plans import get_shuffle_keys

FIRST = "2024-03-01"
SECOND = "2024-03-02"
THIRD = "2024-03-03"


@pytest.fixture
def waiting(tmp_path) -> str:
    return str(tmp_path / "waiting")


@pytest.fixture
def send(tmp_path):
    def write_landing_file(day, *lines, name="part"):
        return write_lines(tmp_path / "waiting" / f"load_dt={day}" / name, *lines)

    return write_landing_file


@pytest.fixture
def history(spark, db, tmp_path):
    class HistoryTable:
        name = f"{db}.history"
        folder = tmp_path / "warehouse" / "history"

        def fill(self, *rows):
            replace_partitions(make_history(spark, rows), self.name, ["load_dt"])

        def numbers(self):
            return read_table(spark, self.name).select("txnno", "load_dt")

        def files(self, day):
            return list_data_files(self.folder / f"load_dt={day}")

    return HistoryTable()


def test_daily_load_appends_replaces_and_fails_on_missing_source(
    spark, db, tmp_path, history
):
    def load(source, day, **kwargs):
        location = str(tmp_path / "external")
        load_day(
            spark, str(source), f"{db}.staging", history.name, location, day, **kwargs
        )

    first_file = write_lines(tmp_path / "one", "1.9,,x,2E1")
    second_file = write_lines(tmp_path / "two", "2")
    load(first_file, date(2024, 3, 1))
    load(first_file, date(2024, 3, 1))
    load(first_file, date(2024, 3, 2))
    load(second_file, date(2024, 3, 2), replace=True)
    with pytest.raises(SourceNotFoundError):
        load(tmp_path / "three", date(2024, 3, 3))

    assert_rows_equal(history.numbers(), [(1, FIRST), (1, FIRST), (2, SECOND)])
    assert_rows_equal(spark.table(f"{db}.staging").select("txnno"), [(2,)])
    assert read_folder_lines(tmp_path / "external")[0] == "1.9,,x,2E1"
    assert first_file.exists() and second_file.exists()


def test_load_date_is_required(spark):
    with pytest.raises(TypeError):
        project_with_load_date(spark.range(1), ["id"], "")


@pytest.mark.parametrize("stop", [("file_moved", 1), ("file_moved", 2), ("loaded", 1)])
def test_catch_up_appends_each_file_exactly_once_after_interruption(
    spark, tmp_path, history, waiting, send, stop
):
    history.fill((1, FIRST))
    send(FIRST, "1", name="a")
    send(FIRST, "2", name="b")
    send(SECOND, "3")
    args = spark, waiting, history.name, str(tmp_path / "journal")
    with pytest.raises(JobStopped):
        catch_up(*args, on_step=StopAfter(*stop))
    send(THIRD, "4")
    catch_up(*args)
    assert catch_up(*args) == []
    assert_rows_equal(
        history.numbers(), [(1, FIRST), (1, FIRST), (2, FIRST), (3, SECOND), (4, THIRD)]
    )


def test_reload_overwrites_only_dates_present_in_source(spark, history, waiting, send):
    history.fill((1, FIRST), (2, SECOND), (3, THIRD))
    original_files = history.files(FIRST)
    send(SECOND, "9")
    send(THIRD)
    reload_dates(spark, waiting, history.name)
    assert_rows_equal(history.numbers(), [(1, FIRST), (9, SECOND)])
    assert history.files(FIRST) == original_files


def test_append_new_only_quarantines_once_and_keeps_existing_files(
    spark, db, history, waiting, send
):
    history.fill((7, FIRST))
    original_files = history.files(FIRST)
    send(FIRST, "007", "8", "none")
    counts = [
        append_new_only(spark, waiting, history.name, f"{db}.rejected").count
        for _ in "12"
    ]
    assert counts == [1, 0] and set(original_files) < set(history.files(FIRST))
    assert_rows_equal(history.numbers(), [(7, FIRST), (8, FIRST)])
    assert_rows_equal(read_table(spark, f"{db}.rejected").select("line"), [("none",)])


def test_merge_corrections_drops_emptied_and_skips_unaffected_partitions(
    spark, db, history, waiting, send
):
    history.fill((1, FIRST), (1, FIRST), (2, THIRD))
    original_files = history.files(THIRD)
    send(SECOND, "1,early", "1,late", "2,outdated", "3,new")
    for _ in range(2):
        merge_corrections(spark, waiting, history.name, f"{db}.rejected")
        assert_rows_equal(
            read_table(spark, history.name).select("txnno", "txndate", "load_dt"),
            [(1, "late", SECOND), (3, "new", SECOND), (2, None, THIRD)],
        )
    assert list_partition_values(spark, history.name) == [SECOND, THIRD]
    assert history.files(THIRD) == original_files


def test_read_latest_days_prunes_older_partitions(spark, history):
    history.fill((1, "2024-02-25"), (2, "2024-02-26"), (3, THIRD))
    write_lines(
        history.files("2024-02-25")[0], "made up for the test: not a Parquet file"
    )
    assert_rows_equal(
        read_latest_days(spark, history.name).select("txnno"), [(2,), (3,)]
    )


def test_compaction_sizes_files_and_replaces_table_only_if_row_counts_match(
    spark, db, waiting, send, monkeypatch
):
    for hour in range(5):
        send(FIRST, *(f"{n},{'x' * 100}" for n in range(5000)), name=f"hour-{hour}")
        send(SECOND, "", name=f"hour-{hour}")
    report_df = compact_to_columnar(spark, waiting, f"{db}.compact", file_megabytes=1)
    assert_rows_equal(
        report_df.drop("text_bytes"), [(FIRST, 5, 25_000), (SECOND, 5, 5)]
    )
    files = spark.table(f"{db}.compact").inputFiles()
    assert 1 < sum(FIRST in file for file in files) <= 3
    assert sum(SECOND in file for file in files) == 1

    original_parse = maintenance.history_rows
    monkeypatch.setattr(
        maintenance, "history_rows", lambda df: original_parse(df).filter("txnno >= 0")
    )
    with pytest.raises(DataValidationError):
        compact_to_columnar(spark, waiting, f"{db}.compact")
    assert spark.table(f"{db}.compact").count() == 25_005


@pytest.mark.parametrize("step", ["copied", "verified"])
def test_archive_resumes_and_deletes_expired_partition_files(
    spark, tmp_path, history, step
):
    history.fill((1, FIRST), (1, FIRST), (2, SECOND), (3, THIRD))
    args = spark, history.name, str(tmp_path / "archive")
    with pytest.raises(JobStopped):
        archive_expired(*args, keep_days=2, on_step=StopAfter(step))
    assert history.numbers().count() == 4
    assert archive_expired(*args, keep_days=2) == [FIRST]
    assert archive_expired(*args, keep_days=2) == []
    assert list_visible_names(history.folder) == [
        f"load_dt={SECOND}",
        f"load_dt={THIRD}",
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "archive")).select("txnno"), [(1,), (1,)]
    )


def test_archive_never_overwrites_verified_partition(spark, tmp_path, history):
    history.fill((1, FIRST), (3, THIRD))
    archive_expired(spark, history.name, str(tmp_path / "archive"), keep_days=1)
    history.fill((2, FIRST))
    with pytest.raises(DataValidationError):
        archive_expired(spark, history.name, str(tmp_path / "archive"), keep_days=1)
    assert_rows_equal(history.numbers(), [(2, FIRST), (3, THIRD)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "archive")).select("txnno"), [(1,)]
    )


def test_repair_replica_skips_matching_partitions_and_is_idempotent(spark, history):
    history.fill((1, FIRST), (9, SECOND), (9, "2024-03-09"))
    original_files = history.files(FIRST)
    source_rows = [(1, FIRST), (2, SECOND), (3, THIRD)]
    repairs = (
        repair_replica(make_history(spark, source_rows), history.name)
        .orderBy("load_dt")
        .collect()
    )
    assert [row.repair for row in repairs] == ["kept", "replaced", "copied", "dropped"]
    assert_rows_equal(history.numbers(), source_rows)

    repaired_files = list_data_files(history.folder)
    repair_replica(make_history(spark, source_rows), history.name)
    assert (
        list_data_files(history.folder) == repaired_files
        and history.files(FIRST) == original_files
    )


def test_spending_refresh_excludes_replaced_rows_after_interruption(spark, db):
    def refresh(*rows, **kwargs):
        transactions_df = make_history(spark, rows, "custno amount load_dt")
        refresh_spending(transactions_df, f"{db}.summary", f"{db}.daily", **kwargs)

    refresh((1, 5.0, FIRST), (1, 99.0, SECOND), (2, 7.0, SECOND), (None, None, SECOND))
    batch = (3, 1.0, SECOND), (1, 2.0, THIRD), (4, None, THIRD)
    with pytest.raises(JobStopped):
        refresh(*batch, on_step=StopAfter("shares_written"))
    for _ in range(2):
        refresh(*batch)
        assert_rows_equal(
            read_table(spark, f"{db}.summary"),
            [
                (1, 2, 7.0, 5.0, 2, THIRD),
                (3, 1, 1.0, 1.0, 1, SECOND),
                (4, 1, None, None, 1, THIRD),
            ],
        )


def test_spending_refresh_reads_only_replaced_partition(spark, db, tmp_path):
    def refresh(*rows):
        transactions_df = make_history(spark, rows, "custno amount load_dt")
        refresh_spending(transactions_df, f"{db}.summary", f"{db}.daily")

    refresh((1, 5.0, FIRST), (2, 1.0, FIRST), (1, 99.0, SECOND))
    corrupt_files(
        list_data_files(tmp_path / "warehouse" / "daily" / f"load_dt={FIRST}")
    )
    refresh((2, 3.0, SECOND))
    expected = [(1, 1, 5.0, 5.0, 1, FIRST), (2, 2, 4.0, 3.0, 2, SECOND)]
    assert_rows_equal(read_table(spark, f"{db}.summary"), expected)


def test_spending_is_recomputed_on_exhausted_max_candidates_or_precision_loss(
    spark, db
):
    days = [f"2024-03-{day:02d}" for day in range(1, 9)]
    rows_by_date = {day: [(1, float(index), day)] for index, day in enumerate(days)}
    rows_by_date[days[0]].append((2, 0.5, days[0]))
    rows_by_date[days[7]].append((2, 1e300, days[7]))
    batches = [
        dict(rows_by_date),
        {days[7]: [(1, -9.0, days[7])]},
        dict.fromkeys(days[4:7], []),
    ]
    for batch in [*batches, {days[7]: []}]:
        rows_by_date |= batch
        batch_df = make_history(spark, sum(batch.values(), []), "custno amount load_dt")
        refresh_spending(
            batch_df, f"{db}.summary", f"{db}.daily", load_dates=list(batch)
        )
        expected = []
        for custno in (1, 2):
            _, amounts, dates = zip(
                *(row for row in sum(rows_by_date.values(), []) if row[0] == custno)
            )
            count = len(dates)
            expected.append(
                (custno, count, sum(amounts), max(amounts), count, max(dates))
            )
        assert_rows_equal(read_table(spark, f"{db}.summary"), expected)


def test_deduplicate_shuffles_only_duplicate_keys_and_validates_row_count(
    spark, db, monkeypatch
):
    original_first_per_key = maintenance.first_per_key
    input_counts = []
    original_overwrite = maintenance.overwrite_table
    write_calls = []

    def spy_first_per_key(df, *args):
        input_counts.append(df.count())
        return original_first_per_key(df, *args)

    def overwrite_with_missing_rows(df, *args, **kwargs):
        write_calls.append((get_shuffle_keys(df), kwargs))
        original_overwrite(df.filter("txnno <=> 1"), *args, **kwargs)

    monkeypatch.setattr(maintenance, "overwrite_table", overwrite_with_missing_rows)
    monkeypatch.setattr(maintenance, "worth_regrouping", lambda *_: False)
    monkeypatch.setattr(maintenance, "first_per_key", spy_first_per_key)
    rows = [(1, FIRST), (1, SECOND), (2, FIRST), (3, SECOND), (None, THIRD)]
    with pytest.raises(DataValidationError):
        maintenance.deduplicate(make_history(spark, rows), f"{db}.t")
    assert input_counts == [2] and write_calls == [
        (["load_dt", "txnno"], {"regroup": False})
    ]
    assert list_partition_values(spark, f"{db}.t") == [SECOND]


def test_customer_sketches_can_be_built_incrementally(spark, db):
    for day, start_id in [(FIRST, 900_000), (FIRST, 0), (SECOND, 50_000)]:
        df = spark.range(start_id, start_id + 100_000).selectExpr(
            "id AS custno", f"'{day}' AS load_dt"
        )
        sketch_customers(df, f"{db}.sketches")
    _, *estimates = (
        estimate_customers(spark, f"{db}.sketches").orderBy("load_dt").collect()[-1]
    )
    assert estimates == pytest.approx([100_000, 150_000, 150_000], rel=0.03)


def test_txnno_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    summarise_numbers(
        spark.range(500_000).selectExpr("id * 2 AS txnno"), str(tmp_path / "filter")
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        <= 2.2 * 500_000
    )
    lines_df = spark.range(200_000).selectExpr("string(id) AS line")
    flagged_df = screen_numbers(lines_df, str(tmp_path / "filter")).filter(
        "maybe_loaded"
    )
    assert flagged_df.filter("txnno % 2 = 0").count() == 100_000
    assert flagged_df.filter("txnno % 2 = 1").count() <= 1200
