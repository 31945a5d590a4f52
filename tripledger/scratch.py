"""Working storage that outlives executors: the shared folder named by ``spark.checkpoint.dir``."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tripledger.files import HadoopFileSystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if no checkpoint directory is set.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tripledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    shared_dir = get_shared_dir(spark)
    fs = HadoopFileSystem(spark, shared_dir)
    scratch_dir = fs.own_folder(f"{shared_dir.rstrip('/')}/tripledger-{purpose}-")
    fs.make_folder(scratch_dir)
    fs.remove_own_folders_at_exit()
    return scratch_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
