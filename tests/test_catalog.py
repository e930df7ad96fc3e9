import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import IntegerType, StringType

from quaywork.catalog.lasting import lasting_catalog
from quaywork.catalog.merged import MergedTable
from quaywork.catalog.published import list_versions, publish
from quaywork.catalog.staged import StagedAppends
from quaywork.catalog.tables import (
    NULL_PARTITION,
    append_rows,
    describe,
    drop_partitions,
    overwrite_table,
    list_partition_values,
    read_table,
    replace_partitions,
    set_properties,
    warn_of_passing_catalog,
)
from quaywork.catalog.text_tables import TextTable
from quaywork.errors import (
    DataValidationError,
    DestinationExists,
    JobStopped,
    SourceNotFoundError,
)
from quaywork.schemas import schema_of
from quaywork.session import create_isolated_session, settings, create_small_df
from quaywork.storage.journal import Journal
from quaywork.storage.location import Location
from quaywork.storage.scratch import ScratchSpace
from tests.comparing import assert_rows_equal
from tests.files import (
    list_data_files,
    read_folder_lines,
    list_visible_names,
    write_lines,
)

TWO_COLUMN_SCHEMA = schema_of(n=IntegerType(), text=StringType())


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, TWO_COLUMN_SCHEMA)


def test_overwrite_replaces_schema_and_partitions(spark, db, tmp_path, pairs):
    overwrite_table(spark.range(3).selectExpr("id", "7 AS n"), f"{db}.t", ["n"])
    overwrite_table(pairs((1, "a"), (None, "b")), f"{db}.t", ["n"])
    assert_rows_equal(read_table(spark, f"{db}.t"), [("a", 1), ("b", None)])
    assert list_visible_names(tmp_path / "warehouse" / "t") == [
        "n=1",
        f"n={NULL_PARTITION}",
    ]


def test_overwrite_creates_a_missing_database(spark, db, pairs):
    overwrite_table(pairs((1, "a")), f"{db}_new.t")
    assert read_table(spark, f"{db}_new.t").count() == 1


def test_append_matches_columns_by_position(spark, db, pairs):
    overwrite_table(pairs((1, "a")), f"{db}.t", ["text"])
    append_rows(pairs((1, "a"), (2, "b")).toDF("text", "n"), f"{db}.t")
    assert_rows_equal(read_table(spark, f"{db}.t"), [(1, "a"), (1, "a"), (2, "b")])


def test_replace_partitions_preserves_other_partitions(spark, db, tmp_path, pairs):
    special_chars = "it's a/b=c\\"
    replace_partitions(
        pairs((1, "a"), (2, "b"), (3, special_chars), (4, None)), f"{db}.t", ["text"]
    )
    assert list_partition_values(spark, f"{db}.t") == ["a", "b", special_chars]
    original_files = list_data_files(tmp_path / "warehouse" / "t" / "text=a")

    updated_df = (
        read_table(spark, f"{db}.t")
        .filter("text = 'b'")
        .selectExpr("text", "n * 10 AS n")
    )
    replace_partitions(
        updated_df, f"{db}.t", ["text"], covering=["b", special_chars, None, "unknown"]
    )
    assert_rows_equal(read_table(spark, f"{db}.t"), [(1, "a"), (20, "b")])
    assert list_data_files(tmp_path / "warehouse" / "t" / "text=a") == original_files


def test_skewed_partition_gets_multiple_files_and_small_partition_gets_one(
    spark, db, tmp_path
):
    day_expr = "if(id % 3 = 0, 0, id % 50 + 1) AS day"
    df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS n", day_expr
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "600k"}):
        replace_partitions(df, f"{db}.t", ["day"])
    file_counts = Counter(
        f.parent.name for f in list_data_files(tmp_path / "warehouse" / "t")
    )
    assert file_counts["day=0"] > 2 and min(file_counts.values()) == 1


def test_replace_partitions_rejects_mismatched_partitioning(spark, db, pairs):
    overwrite_table(pairs((1, "a")), f"{db}.t")
    with pytest.raises(ValueError, match="not partitioned"):
        replace_partitions(pairs((2, "b")), f"{db}.t", ["text"])
    assert_rows_equal(read_table(spark, f"{db}.t"), [(1, "a")])


def test_replace_partitions_rejects_table_after_interrupted_swap(spark, db, tmp_path):
    df = spark.range(200).selectExpr("1 AS n", "id")
    table_dir = tmp_path / "warehouse" / "t"
    markers = set()
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(replace_partitions, df, f"{db}.t", ["id"])
        while not write_future.done():
            markers.update(table_dir.glob(".*/_SUCCESS"))
            time.sleep(0.001)
    # Restore the temporary marker to simulate a crash during the partition swap.
    write_lines(markers.pop())
    with pytest.raises(DataValidationError, match="may lack partitions"):
        replace_partitions(df, f"{db}.t", ["id"])


def test_text_table_load_replaces_rows_and_preserves_source_files(spark, db, tmp_path):
    table = TextTable(spark, f"{db}.t", TWO_COLUMN_SCHEMA, sep="|")
    table.create()
    table.load(str(write_lines(tmp_path / "first", "1|a")))
    table.load(str(write_lines(tmp_path / "second", "2|b,c", "", "x|")))
    table.create()
    with pytest.raises(SourceNotFoundError):
        table.load(str(tmp_path / "third"))
    assert_rows_equal(
        spark.sql(f"SELECT * FROM {db}.t"), [(2, "b,c"), (None, None), (None, "")]
    )
    assert (tmp_path / "first").exists() and (tmp_path / "second").exists()


def test_text_table_create_rejects_existing_non_text_table(spark, db, pairs):
    overwrite_table(pairs((1, "a")), f"{db}.t")
    with pytest.raises(DestinationExists):
        TextTable(spark, f"{db}.t", TWO_COLUMN_SCHEMA).create()


def test_dropping_external_text_table_preserves_data(spark, db, tmp_path, pairs):
    table = TextTable(
        spark, f"{db}.t", TWO_COLUMN_SCHEMA, ("day",), str(tmp_path / "external")
    )
    table.create()
    table.append(pairs((None, ""), (1, None)).selectExpr("*", "'2024-03-05'"))
    table.drop()
    assert sorted(read_folder_lines(tmp_path / "external" / "day=2024-03-05")) == [
        "1,\\N",
        "\\N,",
    ]

    table.create()
    assert table.read().count() == 0
    table.recover_partitions()
    assert_rows_equal(table.read(), [(None, "", "2024-03-05"), (1, None, "2024-03-05")])


def test_text_table_view_prunes_partitions(spark, db, tmp_path):
    write_lines(tmp_path / "external" / "day=new" / "part", "1,a")
    write_lines(
        tmp_path / "external" / "day=old" / "part.gz",
        "made up for the test: not a gzip file",
    )
    table = TextTable(
        spark, f"{db}.t", TWO_COLUMN_SCHEMA, ("day",), str(tmp_path / "external")
    )
    table.create()
    table.recover_partitions()
    assert_rows_equal(table.read().filter("day = 'new'"), [(1, "a", "new")])


@pytest.mark.parametrize("text", ["a,b", "a\nb"])
def test_text_table_rejects_values_with_delimiter_or_newline(spark, db, pairs, text):
    table = TextTable(spark, f"{db}.t", TWO_COLUMN_SCHEMA)
    table.create()
    with pytest.raises(Exception, match="separator or a line break"):
        table.append(pairs((1, text)))


def test_publish_is_atomic_for_concurrent_readers(spark, db):
    def make_version_df(version):
        return spark.range(1000 + version).selectExpr(f"{version} AS number")

    def publish_versions():
        for version in range(1, 9):
            publish(make_version_df(version), f"{db}.t")

    publish(make_version_df(0), f"{db}.t")
    reader, seen_versions = spark.newSession(), set()
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(publish_versions)
        while not write_future.done():
            [(version, row_count)] = (
                reader.table(f"{db}.t").groupBy("number").count().collect()
            )
            assert row_count == 1000 + version
            seen_versions.add(version)
        write_future.result()
    assert len(seen_versions) > 1 and reader.table(f"{db}.t").count() == 1008
    assert len(list_versions(spark, f"{db}.t")) == 9


def test_version_failing_validation_is_not_published(spark, db, pairs):
    def reject(_df):
        raise DataValidationError("unfit")

    publish(pairs((1, "a")), f"{db}.t")
    with pytest.raises(DataValidationError):
        publish(pairs((2, "b")), f"{db}.t", check=reject)
    assert_rows_equal(spark.table(f"{db}.t"), [(1, "a")])


def test_overwrite_can_read_from_target_and_preserves_data_on_failure(spark, db, pairs):
    overwrite_table(pairs((1, "a")), f"{db}.t", ["text"])
    updated_df = read_table(spark, f"{db}.t").selectExpr("n + 1 AS n", "text")
    overwrite_table(updated_df, f"{db}.t", ["text"])
    with pytest.raises(Exception, match="unwritable"):
        overwrite_table(
            spark.range(1).selectExpr("int(raise_error('unwritable')) AS n"), f"{db}.t"
        )
    assert_rows_equal(read_table(spark, f"{db}.t"), [(2, "a")])


def test_staged_append_is_resumable_and_idempotent(
    spark, db, tmp_path, pairs, monkeypatch
):
    overwrite_table(pairs((0, "a")), f"{db}.t", ["text"])
    appends = StagedAppends(spark, f"{db}.t", "text")
    journal = Journal(spark, str(tmp_path / "j"))
    original_move_to = Location.move_to

    def fail_on_partition_b(source, target):
        if "text=b" in target.uri:
            raise JobStopped(target.uri)
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(JobStopped):
        patch.setattr(Location, "move_to", fail_on_partition_b)
        appends.append(pairs((1, "a"), (2, "b")), journal, "first")
    for _ in range(2):
        appends.append(pairs((1, "a"), (2, "b")), journal, "first")
    assert_rows_equal(read_table(spark, f"{db}.t"), [(0, "a"), (1, "a"), (2, "b")])


def test_merged_table_defers_compaction_for_small_batches(spark, db, tmp_path):
    table = MergedTable(
        spark, f"{db}.t", "id", {"n": "sum(n)"}, ["id", "n"], keep="n != 0"
    )
    changes_dir = tmp_path / "warehouse" / "t_changes"

    def add_batch(batch_id, size, n=1):
        table.add(
            spark.range(0, size, numPartitions=1).selectExpr("id", f"{n}L AS n"),
            batch_id,
        )

    add_batch(0, 50_000)
    initial_files = set(list_data_files(changes_dir))
    for batch_id in (1, 2, 3, 4, 5, 6, 7, 8, 8):
        add_batch(batch_id, 40)
    assert initial_files < set(list_data_files(changes_dir))
    for _ in range(2):
        add_batch(9, 49_999, n=-1)
    assert list_visible_names(changes_dir) == ["segment=19"]
    add_batch(None, 1)
    totals_df = read_table(spark, f"{db}.t").groupBy("n").count()
    assert_rows_equal(totals_df, [(9, 1), (8, 39), (1, 1)])


def test_catalog_persists_table_changes_across_sessions(spark, tmp_path):
    def run_in_new_session(job):
        session = create_isolated_session(spark)
        assert not session.catalog.databaseExists("shop")
        with lasting_catalog(session, str(tmp_path)):
            return job(session)

    def create_tables(session):
        session.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}/shop é'")
        df = create_small_df(session, [(1, "a"), (2, "b")], TWO_COLUMN_SCHEMA)
        for name in ("shop.kept", "shop.replaced", "shop.dropped"):
            overwrite_table(df, name, ["text"])
        set_properties(session, "shop.kept", {"note": "it's here"})
        text_table = TextTable(
            session,
            "shop.text",
            TWO_COLUMN_SCHEMA,
            ("day",),
            str(tmp_path / "external é"),
        )
        text_table.create()
        text_table.append(df.selectExpr("*", "text"))

    def modify_tables(session):
        session.sql("DROP TABLE shop.dropped")
        overwrite_table(session.range(1), "shop.replaced")
        for name in ("shop.kept", "shop.text"):
            drop_partitions(session, name, ["a"])

    def verify_tables(session):
        assert describe(session, "shop.kept").properties["note"] == "it's here"
        assert_rows_equal(session.table("shop.kept"), [(2, "b")])
        assert_rows_equal(session.table("shop.text"), [(2, "b", "b")])
        assert_rows_equal(session.table("shop.replaced"), [(0,)])
        assert not session.catalog.tableExists("shop.dropped")

    for job in (create_tables, modify_tables, verify_tables):
        run_in_new_session(job)
    assert list_visible_names(tmp_path / "shop é") == ["kept", "replaced"]


def test_warns_when_catalog_is_not_persistent(spark, db, tmp_path, caplog):
    warn_of_passing_catalog.cache_clear()
    with lasting_catalog(spark, str(tmp_path)):
        TextTable(spark, f"{db}.kept", TWO_COLUMN_SCHEMA).create()
    assert "later runs" not in caplog.text
    TextTable(spark, f"{db}.passing", TWO_COLUMN_SCHEMA).create()
    assert "later runs" in caplog.text


def test_merged_table_aggregates_only_requested_and_null_keys(spark, db):
    table = MergedTable(spark, f"{db}.totals", "id", {"n": "sum(n)"}, ["id", "n"])
    for ids in ([None, *range(100)], [None, 7, 50]):
        table.add(create_small_df(spark, [(key, 1) for key in ids], "id long, n long"))
    with ScratchSpace(spark) as scratch:
        requested_keys, empty_keys = (
            scratch.store(spark.range(7, end, 83)) for end in (100, 0)
        )
        assert_rows_equal(
            table.combined_for(requested_keys, scratch), [(None, 2), (7, 2), (90, 1)]
        )
        assert_rows_equal(table.combined_for(empty_keys, scratch), [(None, 2)])
