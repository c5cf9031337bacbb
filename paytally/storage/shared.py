"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from paytally.storage.folders import Folder, escape_glob

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="paytally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that truncates lineage by writing Parquet files, which are deleted on exit.

    A checkpoint inherits its plan's size estimate, which grows rapidly in iterative self-joins.
    A table read back from Parquet has accurate size statistics.
    """
    folder = Folder(spark, get_checkpoint_dir(spark))
    with folder.draft() as temp_dir:

        def materialize(rows: DataFrame) -> DataFrame:
            path = folder.path_of(f"{temp_dir}/{uuid.uuid4().hex}")
            rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(escape_glob(path))

        yield materialize


@contextmanager
def cached(rows: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block, keeping its lineage to recompute lost partitions.

    The cache is populated up front because concurrent writes would otherwise each compute the rows.
    Pass ``eager=False`` if the block starts with a full scan.
    """
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()
