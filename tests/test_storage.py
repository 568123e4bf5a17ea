"""Tests for visibility and cleanup of scratch space and versioned outputs."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from meritflow import InputError
from meritflow.concurrency import run_concurrently
from meritflow.storage import versions as versioning
from meritflow.storage.files import Folder
from meritflow.storage.scratch import materialize, scratch_scope, get_shared_folder
from meritflow.storage.versions import Versions, read_current_table, replace_table


def location(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_scope_deletes_only_its_own_tables_across_threads(spark):
    unscoped_path = location(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_path,) = run_concurrently(
            spark, lambda: location(materialize(spark.range(3)))
        )
        assert scoped_path.exists() and scoped_path.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert unscoped_path.exists() and not scoped_path.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_folder_discard_preserves_files_it_did_not_create(spark, tmp_path):
    (tmp_path / "theirs").write_text("keep")
    Folder(spark, str(tmp_path)).discard("theirs")
    assert (tmp_path / "theirs").read_text() == "keep"


def test_version_is_invisible_until_committed(spark, output):
    with pytest.raises(InputError, match="no table"):
        read_current_table(spark, output)
    replace_table(spark.range(1), output)
    store = Versions(spark, output)
    pending_version = store.begin()
    spark.range(2).write.parquet(pending_version.path)
    assert read_current_table(spark, output).count() == 1
    store.commit(pending_version)
    assert read_current_table(spark, output).count() == 2


def test_latest_version_lookup_does_not_list_older_commit_pages(
    spark, output, monkeypatch
):
    monkeypatch.setattr(versioning, "PAGE_SIZE", 3)
    store = Versions(spark, output)
    for _ in range(10):
        store.commit(store.begin())
    assert [version.number for version in store.committed()] == list(range(1, 11))
    assert store.find(4).number == 4 and store.find(11) is None

    patterns, original_glob = [], Folder.glob
    monkeypatch.setattr(
        Folder, "glob", lambda *args: patterns.append(args[1]) or original_glob(*args)
    )
    assert store.latest().number == 10
    assert patterns == ["_commits*", "_commits-00000003/*.json"]
