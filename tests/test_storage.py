"""Tests for shared scratch storage, session settings and the versioned table."""

from unittest.mock import Mock

import pytest

from shoptally.session import using_settings
from shoptally.sources import tables
from shoptally.sources.storage import materialize, scratch_dir, get_shared_root
from shoptally.sources.versioned import VersionedTable
from tests.support import assert_rows_equal


@pytest.fixture
def table(spark, tmp_path):
    """Create a versioned table with keys 0 to 39, ten per file."""
    table = VersionedTable(spark, str(tmp_path), "id bigint, note string")
    table.overwrite(spark.range(40, numPartitions=4).selectExpr("id", "'old' AS note"))
    return table


def test_scratch_dirs_and_checkpoints_use_configured_directory(spark, shared_dir):
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert len(set(shared_dir.glob("*/rdd-*")) - checkpoints_before) == 1
    assert scratch_dir(spark, "work").startswith(f"{shared_dir}/work-")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(session)


def test_settings_are_restored_after_exception(spark):
    settings = {"spark.sql.shuffle.partitions": 3, "spark.sql.files.minPartitionNum": 5}
    with pytest.raises(KeyError), using_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_rejects_allowed_values_exceeding_size_limit(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_ALLOWED_VALUES", 5)
    with pytest.raises(ValueError, match="allowed_values"):
        tables.read_allowed_values(spark, awkward_dir)


def test_replace_rewrites_only_files_with_matching_keys(spark, table):
    files_before = set(table.files())
    snapshot_df = table.read()
    table.replace(
        spark.range(11, 14), spark.range(12, 14).selectExpr("id", "'new' AS note")
    )
    expected = [
        (key, "new" if key in (12, 13) else "old") for key in range(40) if key != 11
    ]
    assert_rows_equal(table.read(), expected)
    assert len(files_before & set(table.files())) == 3
    assert_rows_equal(snapshot_df, [(key, "old") for key in range(40)])


def test_merge_fails_when_concurrent_writer_commits_first(spark, table):
    def simulate_concurrent_write(existing_df):
        table.overwrite(spark.range(1).selectExpr("id", "'other writer' AS note"))
        return existing_df

    with pytest.raises(RuntimeError, match="another writer"):
        table.merge(spark.range(5), simulate_concurrent_write)
    assert_rows_equal(table.read(), [(0, "other writer")])
