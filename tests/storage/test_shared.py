from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from paytally.storage.parallel import run_in_parallel
from paytally.storage.shared import (
    cached,
    checkpoint_reliably,
    scratch_tables,
    get_checkpoint_dir,
)
from tests.support.results import values


def cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session({}))


def test_checkpoint_is_readable_after_source_files_are_deleted(spark):
    with scratch_tables(spark) as materialize:
        source_df = materialize(spark.range(3))
        files = [Path(urlsplit(url).path) for url in source_df.inputFiles()]
        assert all(file.exists() for file in files)
        checkpointed_df = checkpoint_reliably(source_df)
    assert not any(file.exists() for file in files)
    assert values(checkpointed_df) == [0, 1, 2]


def test_cached_dataframe_is_unpersisted_on_failure(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(3)) as df:
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
