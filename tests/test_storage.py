import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from quaywork.errors import DestinationExists, JobError
from quaywork.session import SharedSettings
from quaywork.storage.journal import Journal, Ledger
from quaywork.storage.location import Location, TempFolder
from quaywork.storage.scratch import ScratchSpace, shared_folder
from tests.files import write_lines


def test_journal_records_are_write_once_and_persist_across_instances(spark, tmp_path):
    Journal(spark, str(tmp_path / "journal")).record("a/b: é", {"rows": 1})
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.keys() == ["a/b: é"] and "other" not in journal
    with pytest.raises(DestinationExists):
        journal.record("a/b: é", {"rows": 2})
    assert journal["a/b: é"] == {"rows": 1}


def test_key_value_store_keeps_latest_value_per_key(spark, tmp_path):
    for n in range(12):
        Ledger(spark, str(tmp_path)).update({"latest": n, f"key {n % 2}": n})
    assert Ledger(spark, str(tmp_path)).entries == {
        "latest": 11,
        "key 0": 10,
        "key 1": 11,
    }


def test_temp_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    sibling_file = write_lines(tmp_path / "kept", "x")
    with TempFolder(Location(spark, str(tmp_path)), "_work-") as folder:
        (folder / "note").write_text("x")
    assert list(tmp_path.iterdir()) == [sibling_file]


def test_scratch_materializes_rows_in_shared_folder_and_reports_size(spark):
    with ScratchSpace(spark) as scratch:
        stored = scratch.store(
            spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
        )
        assert scratch.uri.startswith(shared_folder(spark))
        assert stored.count == stored.rows.count() == 10
        assert 10_000 < stored.size < 11_000
    assert not Path(urlparse(scratch.uri).path).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_shared_settings_are_restored_only_after_last_context_exits(spark):
    key = "spark.sql.sources.partitionOverwriteMode"
    dynamic_overwrite = SharedSettings({key: "dynamic"})
    entered = threading.Event()
    exit_requested = threading.Event()

    def hold_first_context():
        with dynamic_overwrite(spark):
            entered.set()
            exit_requested.wait(30)

    thread = threading.Thread(target=hold_first_context)
    thread.start()
    assert entered.wait(30)
    with dynamic_overwrite(spark):
        exit_requested.set()
        thread.join()
        assert spark.conf.get(key) == "dynamic"
    assert spark.conf.get(key, None) is None
