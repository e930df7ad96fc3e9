"""Streaming tests for failures and out-of-order data. Results are compared with SQL elsewhere."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from functools import partial

import pytest

from quaywork.catalog.tables import list_partition_values, read_table
from quaywork.errors import DestinationExists
from quaywork.queries.streams import feeds
from quaywork.schemas import CUSTOMER_LINES, TRANSACTION_LINES
from quaywork.session import settings, create_small_df
from quaywork.streaming.closing import close_sale_days
from quaywork.streaming.customers import ingest_customers
from quaywork.streaming.feed import StreamRun
from quaywork.streaming.replica import reconcile_continuously
from quaywork.streaming.transactions import load_history, pass_on_once
from tests.comparing import assert_rows_equal
from tests.costs import measured
from tests.files import (
    list_data_files,
    make_history,
    make_sequential_history,
    corrupt_files,
)


@pytest.fixture
def feed(tmp_path) -> str:
    return str(tmp_path / "feed")


@pytest.fixture
def deliver(spark, feed):
    def append_records(*records, schema=TRANSACTION_LINES):
        create_small_df(spark, records, schema).coalesce(1).write.mode(
            "append"
        ).parquet(feed)

    return append_records


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"))


def make_input_row(day: int, line_id: int, line: str) -> tuple:
    return line_id, f"2024-03-{day:02d}", datetime(2024, 3, day, 12), line


def test_ingest_writes_table_and_quarantine_once_across_restarts(
    spark, db, feed, deliver, run
):
    timestamp = datetime(2024, 3, 5)
    for first_id, name in [(0, "custs_030524"), (10, "stray"), (20, "custs_010100")]:
        lines = enumerate(["1,a,b,30,c", "bad", " "], start=first_id)
        deliver(
            *((line_id, name, timestamp, line) for line_id, line in lines),
            schema=CUSTOMER_LINES,
        )
        for _ in range(2):
            ingest_customers(spark, feed, f"{db}.t", f"{db}.rejected", run)
    assert_rows_equal(read_table(spark, f"{db}.t").select("line_id"), [(0,), (20,)])
    assert_rows_equal(
        read_table(spark, f"{db}.rejected").select("line_id"), [(1,), (21,)]
    )


def test_rejects_new_checkpoint_for_populated_table(
    spark, db, tmp_path, feed, deliver, run
):
    deliver(make_input_row(1, 1, "1"))
    load_history(spark, feed, f"{db}.t", run)
    with pytest.raises(DestinationExists):
        load_history(spark, feed, f"{db}.t", StreamRun(str(tmp_path / "other")))


def test_history_load_can_run_continuously(spark, db, feed, deliver, run):
    def count_loaded_rows():
        return (
            spark.catalog.tableExists(f"{db}.t")
            and read_table(spark, f"{db}.t").count()
        )

    def wait_for_row_count(expected_count):
        deadline = time.monotonic() + 40
        while count_loaded_rows() != expected_count:
            assert time.monotonic() < deadline and not job.done()
            time.sleep(0.2)

    deliver(make_input_row(1, 1, "1"))
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            load_history, spark, feed, f"{db}.t", replace(run, interval="1 second")
        )
        try:
            wait_for_row_count(1)
            deliver(make_input_row(2, 2, "2"))
            wait_for_row_count(2)
        finally:
            for query in spark.streams.active:
                query.stop()
        job.result()


def test_dedup_drops_duplicates_but_keeps_corrections_after_restart(
    spark, db, feed, deliver, run
):
    history_df = make_history(spark, [(1, "2024-01-01")])
    for lines in (["1", "7,a", "none"], ["007,a", "7,b", "1,b"]):
        deliver(
            *(make_input_row(1, line_id, line) for line_id, line in enumerate(lines))
        )
        pass_on_once(history_df, feed, f"{db}.t", f"{db}.rejected", run)
    emitted_df = read_table(spark, f"{db}.t").select("txnno", "txndate", "batch_id")
    assert_rows_equal(emitted_df, [(7, "a", 0), (7, "b", 1), (1, "b", 1)])
    assert_rows_equal(read_table(spark, f"{db}.rejected").select("line"), [("none",)])


def test_dedup_of_old_record_reads_only_its_key_block(
    spark, db, tmp_path, feed, deliver, run
):
    history_dir = tmp_path / "history"
    make_history(spark, [(n, "2024-01-01") for n in range(40)]).write.parquet(
        str(history_dir)
    )
    job = partial(
        pass_on_once,
        spark.read.parquet(str(history_dir)),
        feed,
        f"{db}.t",
        f"{db}.rejected",
    )
    deliver(make_input_row(1, 1, "40"))
    job(run, block_keys=10)
    index = tmp_path / "warehouse" / "t_seen"
    for folder in (
        history_dir,
        index / "key_block=1",
        index / "key_block=2",
        index / "key_block=3",
    ):
        corrupt_files(list_data_files(folder))
    deliver(
        make_input_row(2, 2, "5"),
        make_input_row(2, 3, "40"),
        make_input_row(2, 4, "41"),
    )
    job(run)
    assert_rows_equal(read_table(spark, f"{db}.t").select("txnno"), [(40,), (41,)])


def test_reconciliation_reads_only_key_blocks_in_batch(spark, db, tmp_path, run):
    def load_and_reconcile(**keys_by_side):
        for side, keys in keys_by_side.items():
            df = make_history(spark, [(n, "2024-03-01") for n in keys])
            df.coalesce(1).write.mode("append").parquet(str(tmp_path / side))
        paths = str(tmp_path / "source"), str(tmp_path / "target")
        reconcile_continuously(
            spark, *paths, f"{db}.t", f"{db}.counts", run, block_keys=10
        )

    load_and_reconcile(source=[1, 2, 11, 12], target=[1])
    counts_dir = tmp_path / "warehouse" / "counts"
    corrupt_files(list_data_files(counts_dir / "key_block=2024-03-01_0"))
    load_and_reconcile(target=[11, 12])
    assert_rows_equal(read_table(spark, f"{db}.t").select("txnno"), [(2,)])
    assert len(list_data_files(counts_dir / "key_block=2024-03-01_1")) == 1


def test_skewed_load_date_is_counted_by_multiple_tasks(spark, db, tmp_path, feed, run):
    df = spark.range(0, 300_000, numPartitions=8)
    df.selectExpr("xxhash64(id) AS txnno", "'2024-03-01' AS load_dt").write.parquet(
        feed
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "600k"}):
        tables = f"{db}.differences", f"{db}.counts"
        reconcile_continuously(spark, feed, feed, *tables, run, blocks=1)
    assert len(list_data_files(tmp_path / "warehouse" / "counts")) > 2
    assert read_table(spark, f"{db}.differences").isEmpty()


def test_closed_days_are_immutable_and_open_days_are_bounded(
    spark, db, feed, deliver, run
):
    def run_batch(*records):
        deliver(*records)
        close_sale_days(
            spark, feed, f"{db}.closed", f"{db}.open", f"{db}.diverted", run
        )
        return sorted(
            row.line_id for row in read_table(spark, f"{db}.closed").collect()
        )

    assert (
        run_batch(
            make_input_row(1, 1, "1,2024-03-01"), make_input_row(1, 2, "2,2042-03-01")
        )
        == []
    )
    assert (
        run_batch(
            make_input_row(4, 3, "3,2024-03-01"), make_input_row(4, 4, "4,2024-03-02")
        )
        == []
    )
    assert run_batch(
        make_input_row(5, 5, "5,2024-03-01"), make_input_row(5, 6, "")
    ) == [1, 3]
    # Delayed file: the record is on time by its timestamp, but its sale day is already closed.
    assert run_batch(make_input_row(2, 7, "7,2024-03-01")) == [1, 3]

    assert list_partition_values(spark, f"{db}.open") == ["2024-03-02"]
    diverted_df = read_table(spark, f"{db}.diverted").select("line_id", "reason")
    assert_rows_equal(
        diverted_df, [(2, "future"), (5, "late"), (6, "undated"), (7, "late")]
    )


def test_dedup_of_sparse_keys_does_not_shuffle_unrelated_rows(
    spark, db, feed, deliver, run
):
    job = partial(
        pass_on_once,
        make_sequential_history(spark, 20_000),
        feed,
        f"{db}.t",
        f"{db}.rejected",
    )
    deliver(make_input_row(1, 1, "20000"))
    job(run)
    lines = [*map(str, range(0, 20_001, 32)), "63,mended", "-1", "-1"]
    deliver(
        *(
            make_input_row(2, line_id, line)
            for line_id, line in enumerate(lines, start=2)
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}), measured(
        spark
    ) as metrics:
        job(run)
    assert_rows_equal(
        read_table(spark, f"{db}.t").select("txnno"), [(20_000,), (63,), (-1,)]
    )
    assert metrics["shuffled_rows"] < 2000
