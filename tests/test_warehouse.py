"""Commits are atomic, isolated and non-destructive."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from nightledger.storage.files import Folder
from nightledger.storage.scratch import materialize, new_scratch_location

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_conflicting_commit_does_not_overwrite_existing_commit(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("commit", b"first")
    with pytest.raises(FileExistsError):
        folder.publish("commit", b"second")
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "commit": "first"
    }


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_location(SimpleNamespace(sparkContext=context, conf={}), "rows")
