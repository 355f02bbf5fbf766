from types import SimpleNamespace

import pytest

from daybook.runtime.files import Folder
from daybook.runtime.session import configured
from daybook.runtime.threads import run_concurrently
from daybook.runtime.workspace import new_folder


def test_new_folder_returns_unique_paths_under_checkpoint_dir(spark):
    first_path = new_folder(spark, "x")
    second_path = new_folder(spark, "x")
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert first_path != second_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(session, "x")


def test_local_session_sets_default_checkpoint_dir_once():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: "".join(checkpoint_dirs),
    )
    folders = [
        new_folder(SimpleNamespace(conf={}, sparkContext=context), "x")
        for _ in range(2)
    ]
    assert len(checkpoint_dirs) == 1
    assert all(folder.startswith(checkpoint_dirs[0]) for folder in folders)


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    for name in ("draft", "final"):
        folder.write_text(name, f"{name} é")
    with pytest.raises(FileExistsError):
        folder.publish("draft", "final")
    assert folder.read_text("final") == "final é"


def test_settings_are_restored_on_context_exit(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "3", "own.setting": "x"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("own.setting", None),
    ) == ("8", None)


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
