"""Test how the shared checkpoint and staging directory is resolved and validated on a cluster."""

import pytest

from curbcount.sources import workspace
from curbcount.sources.workspace import checkpoint, get_shared_folder, stage


@pytest.fixture
def configure(spark, settings):
    """Yield a function that sets the checkpoint directory for the duration of one test."""
    original_dir = get_shared_folder(spark)
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    yield lambda checkpoint_dir: settings({"spark.checkpoint.dir": str(checkpoint_dir)})
    spark.sparkContext.setCheckpointDir(original_dir)


@pytest.mark.parametrize(
    "master, scheme, cores",
    [("spark://head:7077", "file://", 6), ("yarn", "", 2), ("k8s://head", "file:", 40)],
)
def test_mounted_checkpoint_dir_needs_no_extra_config(
    spark, configure, monkeypatch, tmp_path, master, scheme, cores
):
    configure(f"{scheme}{tmp_path}")
    monkeypatch.setattr(spark.sparkContext, "master", master)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    staged_df = stage(checkpoint(spark.range(3)))
    assert sorted(staged_df.collect()) == [(0,), (1,), (2,)]
    assert all(str(tmp_path) in path for path in staged_df.inputFiles())
    assert not list(tmp_path.rglob("marker"))


def test_rejects_checkpoint_dir_inaccessible_to_executors(
    spark, configure, on_cluster, monkeypatch, tmp_path
):
    read_text = type(spark.read).text

    def delete_marker_after_listing(reader, paths):
        marker_df = read_text(reader, paths)
        next(tmp_path.rglob("marker")).unlink()
        return marker_df

    configure(tmp_path)
    monkeypatch.setattr(type(spark.read), "text", delete_marker_after_listing)
    with pytest.raises(RuntimeError, match="not all executors see"):
        stage(spark.range(3))


def test_access_check_is_cached_and_skipped_for_declared_mounts(
    spark, configure, on_cluster, settings, monkeypatch, tmp_path
):
    configure(tmp_path / "tried")
    get_shared_folder(spark)
    monkeypatch.setattr(workspace, "create_text", lambda *_: pytest.fail("tried again"))
    assert get_shared_folder(spark) == str(tmp_path / "tried")
    configure(tmp_path / "declared")
    settings({"spark.curbcount.checkpointDirIsMounted": "true"})
    assert get_shared_folder(spark) == str(tmp_path / "declared")


def test_cluster_without_checkpoint_dir_falls_back_to_warehouse(
    spark, configure, on_cluster, monkeypatch
):
    configure("")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    staged_df = stage(checkpoint(spark.range(3)))
    assert staged_df.count() == 3
    assert all(warehouse_dir in path for path in staged_df.inputFiles())
