import pytest

from tripweave import workspace
from tripweave.workspace import (
    cached,
    checkpointed,
    generate_scratch_path,
    session_settings,
    get_checkpoint_dir,
    spilled,
)


@pytest.mark.parametrize("keep", [checkpointed, spilled])
def test_intermediate_results_use_configured_checkpoint_dir(
    spark, monkeypatch, tmp_path, keep
):
    conf = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, name, default=None: conf.get(name, default)
    )

    assert keep(spark.range(10)).count() == 10
    assert any(path.name.startswith("part-") for path in tmp_path.rglob("*"))


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "is_local", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda _, name, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)


def test_scratch_paths_are_unique(spark):
    assert generate_scratch_path(spark, "trial") != generate_scratch_path(
        spark, "trial"
    )


def test_cached_unpersists_on_exception(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_session_settings_are_restored(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.tripweave.trial": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.tripweave.trial", None) is None
