"""Check that scratch tables use the checkpoint directory and only library-owned ones are deleted."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from stressledger.sources.filesystem import StoragePath
from stressledger.sources.scratch import materialize, scratch_scope, get_checkpoint_dir


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a stub SparkSession that only holds configuration."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"


def test_only_local_mode_falls_back_to_local_checkpoint_dir():
    assert Path(get_checkpoint_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", {}))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_external_dir_cannot_be_used_as_temporary_or_deleted(spark, tmp_path):
    external_dir = StoragePath(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        external_dir.create_temporary()
    external_dir.release_temporary()
    assert tmp_path.exists()
