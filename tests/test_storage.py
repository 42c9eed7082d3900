"""Test output publishing, the load ledger and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from stayflow.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialized,
    release_materialized,
    get_checkpoint_dir,
)
from stayflow.sinks.ledger import Ledger
from stayflow.storage import REPLACED_FOLDER, Storage, join
from stayflow.targets import Targets
from stayflow.tasks import TaskStorage
from tests.builders import day, list_visible_names


def test_paths_are_joined_without_duplicate_slashes():
    assert (
        join("s3a://bucket/out/", "/bookings/", "a.csv")
        == "s3a://bucket/out/bookings/a.csv"
    )


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    names = sorted(["a b", "c,d", "100%", "é🌞", "two\nlines"])
    for name in names:
        (tmp_path / name).touch()
    assert Storage(spark).names(str(tmp_path)) == names
    assert Storage(spark).names(str(tmp_path / "absent")) == []


def test_publish_backs_up_replaced_files(spark, tmp_path):
    table_dir = tmp_path / "table"
    table_dir.mkdir()
    for path in (
        table_dir / "swapped",
        table_dir / "cleared",
        table_dir / "untouched",
        tmp_path / "new",
    ):
        path.write_text(path.name)

    Storage(spark).publish(
        str(table_dir),
        {"swapped": str(tmp_path / "new"), "cleared": None, "never there": None},
    )

    assert list_visible_names(table_dir) == ["swapped", "untouched"]
    assert (table_dir / "swapped").read_text() == "new"
    assert sorted(
        path.read_text() for path in table_dir.glob(f"{REPLACED_FOLDER}/*/*")
    ) == ["cleared", "swapped"]


def test_publish_rolls_back_on_failed_move(spark, tmp_path):
    (tmp_path / "day").write_text("earlier")
    with pytest.raises((OSError, Py4JJavaError)):
        Storage(spark).publish(str(tmp_path), {"day": str(tmp_path / "absent")})
    assert (tmp_path / "day").read_text() == "earlier"


def test_write_note_does_not_overwrite_existing_file(spark, tmp_path):
    storage = Storage(spark)
    storage.write_note(str(tmp_path), "note", "première")
    with pytest.raises(FileExistsError):
        storage.write_note(str(tmp_path), "note", "second")
    assert storage.read_note(str(tmp_path / "note")) == "première"


def test_ledger_detects_new_changed_and_reopened_days(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    fingerprints = {day(1): 5, day(2): 0, day(3): 7}
    assert ledger.outdated(fingerprints) == list(fingerprints)
    ledger.finish(fingerprints)
    ledger.reopen([day(3), day(9)])

    reloaded_ledger = Ledger(spark, str(tmp_path / "ledger"))
    assert reloaded_ledger.finished() == {day(1): 5, day(2): 0}
    assert reloaded_ledger.outdated(fingerprints | {day(1): 6, day(4): 1}) == [
        day(1),
        day(3),
        day(4),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in files)


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_trial_run_archives_landed_files_outside_scratch_dir(spark):
    trial_targets = Targets.trial(spark)
    assert not Path(trial_targets.retired).is_relative_to(
        Path(trial_targets.warehouse).parent
    )


def test_release_deletes_only_materialized_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    with materialized(source_df) as materialized_df:
        path, *_ = materialized_df.inputFiles()
        assert Storage(spark).exists(path)
    release_materialized(source_df)
    assert not Storage(spark).exists(path) and source_df.count() == 3


def test_task_storage_uses_session_s3_config(spark, configure):
    # Dummy credentials used only in this test.
    configure(
        {
            "fs.s3a.access.key": "no-key",
            "fs.s3a.secret.key": "no-secret",
            "fs.s3a.endpoint.region": "eu-west-1",
        }
    )
    storage = TaskStorage.of(spark)
    file_system, path = storage.resolve("s3a://bucket/landing zone/a.csv")
    assert (file_system.region, path) == ("eu-west-1", "bucket/landing zone/a.csv")
    assert "no-secret" not in repr(storage)
