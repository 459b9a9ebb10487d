"""Scratch directories and session settings."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from refinery import files
from refinery.session import create_scratch_dir, clone_session, settings

TIME_ZONE_KEY = "spark.sql.session.timeZone"


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_temporary_scope_removes_only_dirs_created_within_it(spark):
    unscoped_dir = create_scratch_dir(spark, "rows")
    with files.temporary_scope():
        scoped_dir = create_scratch_dir(spark, "rows")
        assert files.exists(spark, scoped_dir)
    assert files.exists(spark, unscoped_dir) and not files.exists(spark, scoped_dir)


def test_cloned_session_inherits_settings_without_modifying_parent(spark):
    with settings(spark, {TIME_ZONE_KEY: "Asia/Tokyo"}):
        clone = clone_session(spark, {"spark.sql.shuffle.partitions": "2"})
    assert (
        clone.conf.get(TIME_ZONE_KEY),
        clone.conf.get("spark.sql.shuffle.partitions"),
    ) == ("Asia/Tokyo", "2")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_write_text_atomic_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text_atomic(spark, f"{tmp_path}/note", "first ✓")
    with pytest.raises(FileExistsError):
        files.write_text_atomic(spark, f"{tmp_path}/note", "second")
    assert files.read_text(spark, f"{tmp_path}/note") == "first ✓"
