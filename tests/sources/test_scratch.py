from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallymill.sources.scratch import (
    CHECKPOINT_DIR,
    get_scratch_root,
    short_lived_stages,
    stage,
)


def get_staging_dir(staged_df) -> Path:
    return Path(urlparse(staged_df.inputFiles()[0]).path).parent


def test_staging_and_checkpoints_use_shared_dir(spark, tmp_path):
    shared_dir = spark.conf.get(CHECKPOINT_DIR)
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert get_staging_dir(stage(spark.range(3))).is_relative_to(shared_dir)
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_context_manager_removes_only_its_own_staging_dirs(spark):
    existing_dir = get_staging_dir(stage(spark.range(3)))
    with short_lived_stages():
        outer_dir = get_staging_dir(stage(spark.range(3)))
        with short_lived_stages():
            inner_dir = get_staging_dir(stage(spark.range(3)))
        assert outer_dir.exists() and not inner_dir.exists()
    assert existing_dir.exists() and not outer_dir.exists()
