from types import SimpleNamespace

import pytest

from adweave.errors import SettingsError
from adweave.storage import Location, WorkFolder, materialize, get_shared_folder


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_work_folder_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with WorkFolder(Location(spark, tmp_path)) as folder:
        assert folder.keep(spark.range(3)).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
