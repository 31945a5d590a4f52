"""Jobs that group entire tables by all columns scale the task count, not the task size, with their input."""

import uuid
from contextlib import contextmanager

import pytest

from tests.compare import assert_same_rows
from tests.rows import arrow_table, at, feed_row, create_df, raw_row, write_file
from tripledger.audits.intervals import catch_up_counts
from tripledger.audits.reconciliation import compare_source_to_raw
from tripledger.schedule import YEAR_2021
from tripledger.schemas import SOURCE_SCHEMA
from tripledger.session import setting

NUM_FILES = 40


@pytest.fixture
def source(spark, tmp_path):
    """Return a DataFrame over files that each contain one unique trip and one trip common to all files."""
    for file_index in range(NUM_FILES):
        table = arrow_table(
            [feed_row(), feed_row(minutes=100 + file_index)], SOURCE_SCHEMA
        )
        write_file(tmp_path / "source" / f"{file_index}.parquet", table)
    return spark.read.parquet(str(tmp_path / "source"))


@contextmanager
def a_task_for_each_file(spark):
    """Make Spark plan the enclosed block as if each file were 16 MB.

    Assert that the widest stage has at least one task per file and that the block leaves the Spark config unchanged.
    """
    job_group = uuid.uuid4().hex
    tracker = spark.sparkContext.statusTracker()
    with setting(spark, "spark.sql.files.openCostInBytes", "16m"):
        conf_before = spark.conf.getAll
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert spark.conf.getAll == conf_before
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= NUM_FILES
    )


def test_catch_up_counts_parallelism_scales_with_input_size(spark, source):
    with a_task_for_each_file(spark):
        counts = catch_up_counts(
            source, create_df(spark, [raw_row("2021-06-02")]), YEAR_2021
        ).filter("source_rows > 0")
        assert_same_rows(
            counts,
            [
                (
                    at("2021-03-01 23:00"),
                    2 * NUM_FILES,
                    2 * NUM_FILES,
                    NUM_FILES + 1,
                    0,
                    NUM_FILES + 1,
                )
            ],
        )


def test_reconciliation_parallelism_scales_with_input_size(spark, source):
    raw = create_df(spark, [raw_row(), raw_row(), raw_row(minutes=5)])
    with a_task_for_each_file(spark):
        counts = compare_source_to_raw(source, raw, YEAR_2021).filter(
            "expected_rows > 0"
        )
        assert_same_rows(
            counts, [(at("2021-03-01 23:00"), NUM_FILES + 1, 3, NUM_FILES, 1, 1)]
        )
