"""Jobs return the same results after executor loss removes shuffle files and cached blocks."""

import time
from datetime import date
from pathlib import Path

from tests.compare import assert_same_rows
from tripledger.schedule import Schedule
from tripledger.scratch import checkpointed

JUNE = Schedule(date(2021, 6, 1), date(2021, 6, 30))


def simulate_executor_loss(spark):
    """Drop the shuffle outputs and cached blocks of the local session's only executor, as Spark does on executor loss."""
    env = spark._jsc.sc().env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_checkpoint_survives_executor_loss(spark):
    df = checkpointed(spark.range(10).distinct())
    simulate_executor_loss(spark)
    assert_same_rows(df, spark.range(10))
