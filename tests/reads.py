"""Helpers for counting the rows Spark reads."""

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.sources.tables import Table


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``counter`` each time a row is read."""
    return df.filter(
        F.udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()()
    )


def count_reads(table: Table, monkeypatch: pytest.MonkeyPatch) -> Accumulator:
    """Return an accumulator that counts subsequent row reads from any version of ``table``."""
    counter = table.spark.sparkContext.accumulator(0)
    original_read = Table.read

    def read_with_counter(self, parts=None):
        return (
            with_read_counter(original_read(self, parts), counter)
            if self.path == table.path
            else original_read(self, parts)
        )

    monkeypatch.setattr(Table, "read", read_with_counter)
    return counter
