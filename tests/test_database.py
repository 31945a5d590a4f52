"""Tests for JDBC loads, using the embedded database that ships with Spark and opens no port."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from tests.rows import at, feed_row, create_df, write_landing_files, raw_row, values
from tripledger.schedule import Schedule
from tripledger.sources import sandbox
from tripledger.sources.warehouse import RAW_TABLE

MARCH = Schedule(date(2021, 3, 1), date(2021, 3, 31))
STORED_ROWS = [raw_row(), raw_row(None), raw_row("2008-12-31 23:59:59.000001")]


@pytest.fixture
def database(spark, landing):
    """Create a database with one March interval loaded, and a landing file covering that interval and one more."""
    write_landing_files(
        landing,
        feed_row(vendorid=2),
        feed_row("2021-03-14 02:30"),
        feed_row("2021-03-14 02:30"),
    )
    database = sandbox.database(spark)
    database.replace(RAW_TABLE, create_df(spark, STORED_ROWS))
    return database


def test_rows_are_written_in_batches_of_500(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    batch_sizes = []

    def jdbc_spy(writer, url, table, mode, properties):
        batch_sizes.append(properties["batchsize"])
        original_jdbc(writer, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", jdbc_spy)
    assert (
        database.replace("numbers", spark.range(1201, numPartitions=1)),
        batch_sizes,
    ) == (1201, ["500"])


def test_rewrites_table_when_task_retry_duplicates_rows(spark, database, monkeypatch):
    original_write = database._write
    duplicate_dfs = [spark.range(2), spark.range(0)]
    monkeypatch.setattr(
        database,
        "_write",
        lambda table, df, mode: original_write(
            table, df.union(duplicate_dfs.pop(0)), mode
        ),
    )
    assert database.replace("numbers", spark.range(4)) == 4
    assert values(database.read("numbers"), "id") == [0, 1, 2, 3]
