"""Shared working directory for intermediate results that must survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="stockcurves-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's files."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table, by default in the shared directory, and read it back.

    Unlike a checkpoint, the table supports column pruning and predicate pushdown.
    """
    spark = df.sparkSession
    path = path or new_work_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
